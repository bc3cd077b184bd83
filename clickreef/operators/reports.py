"""The eighteen numbered report questions on users, traffic, funnels and campaigns.

Each report is a small DataFrame function. Reports over a funnel or a visit
summary take that table as input, so a caller that persists the funnel or the
summary computes it once and feeds every report from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickreef.functions.metrics import int_div, percent, ratio_percent, round_half_up, whole_percent
from clickreef.functions.text import casefold_rtrim
from clickreef.model import Clickstream
from clickreef.operators.lookups import with_event_names, with_pages

# --------------------------------------------------------------------- users


def user_count(users: DataFrame) -> DataFrame:
    """Distinct non-NULL users."""
    return users.agg(F.count_distinct("user_id").alias("total_users"))


def _cookies_per_user(users: DataFrame) -> DataFrame:
    return (
        users.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("cookie_id").alias("c"))
    )


def avg_cookies_per_user(users: DataFrame, corrected: bool = False) -> DataFrame:
    """Average distinct cookies per user.

    In the classic definition the sum is divided by the user count as integers before the cast,
    so 2.9 becomes 2.0; ``corrected=True`` gives the true mean to two places.
    """
    agg = _cookies_per_user(users).agg(F.sum("c").alias("s"), F.count("*").alias("n"))
    if corrected:
        mean = F.try_divide(F.col("s").cast("decimal(20,0)"), F.nullif(F.col("n"), F.lit(0)))
        return agg.select(round_half_up(mean).alias("avg_cookies"))
    return agg.select(int_div("s", "n").cast("double").alias("avg_cookies"))


# ------------------------------------------------------------------- traffic


def monthly_visits(events: DataFrame, corrected: bool = False) -> DataFrame:
    """Distinct visits per calendar month of the event.

    In the classic definition the same month of different years merges; ``corrected=True``
    adds the year to the key.
    """
    ev = events.filter(F.col("event_time").isNotNull())
    keys = [F.month("event_time").alias("month_number"), F.date_format("event_time", "MMMM").alias("months")]
    order = ["month_number"]
    if corrected:
        keys = [F.year("event_time").alias("year")] + keys
        order = ["year", "month_number"]
    return ev.groupBy(*keys).agg(F.count_distinct("visit_id").alias("visits")).orderBy(*order)


def event_type_counts(cs: Clickstream) -> DataFrame:
    """Events per known event type, in code order."""
    ev = with_event_names(cs.events.select("event_type"), cs.event_types, "inner")
    return (
        ev.groupBy("event_type", "event_name")
        .agg(F.count("*").alias("counts"))
        .orderBy("event_type")
    )


def _visit_flags(cs: Clickstream, **flags: Column) -> DataFrame:
    """Per non-NULL visit, ``bool_or`` of each named condition over its rows."""
    ev = with_event_names(
        cs.events.select("visit_id", "page_id", "event_type").filter(F.col("visit_id").isNotNull()),
        cs.event_types,
    )
    return ev.groupBy("visit_id").agg(
        *[F.coalesce(F.bool_or(c), F.lit(False)).alias(name) for name, c in flags.items()]
    )


def purchase_visit_rate(cs: Clickstream) -> DataFrame:
    """Percentage of all visits (any event type) that contain a purchase."""
    flags = _visit_flags(cs, bought=F.col("event_name") == cs.vocabulary.purchase)
    agg = flags.agg(F.count_if("bought").alias("n"), F.count("*").alias("d"))
    return agg.select(percent("n", "d").alias("purchase_prcnt"))


def checkout_abandonment(cs: Clickstream, corrected: bool = False) -> DataFrame:
    """Checkout abandonment.

    Classic definition: ``100 - round(100 * purchase events / non-purchase checkout
    events, 2)``, which compares event totals and can go negative.
    ``corrected=True``: of visits that viewed the checkout page, the
    percentage with no purchase.
    """
    v = cs.vocabulary
    name = F.col("event_name")
    if corrected:
        flags = _visit_flags(
            cs,
            viewed=(name == v.page_view) & (F.col("page_id") == v.checkout_page),
            bought=name == v.purchase,
        )
        agg = flags.agg(
            F.count_if("viewed").alias("total_checkout"),
            F.count_if(F.col("viewed") & F.col("bought")).alias("total_purchases"),
        )
        return agg.select(
            "total_checkout",
            "total_purchases",
            percent(F.col("total_checkout") - F.col("total_purchases"), "total_checkout").alias("prcnt"),
        )
    ev = with_event_names(cs.events.select("page_id", "event_type"), cs.event_types, "inner")
    agg = ev.agg(
        F.count_if((F.col("page_id") == v.checkout_page) & (name != v.purchase)).alias("total_checkout"),
        F.count_if(name == v.purchase).alias("total_purchases"),
    )
    rounded = F.round(ratio_percent("total_purchases", "total_checkout"), 2)
    return agg.select(
        "total_checkout", "total_purchases", (F.lit(100) - rounded).cast("double").alias("prcnt")
    )


def top_pages(cs: Clickstream, k: int = 3, corrected: bool = False) -> DataFrame:
    """Pages with the most events.

    In the classic definition every event type counts as a view; ``corrected=True`` counts
    Page View events only.
    """
    ev = cs.events.select("visit_id", "page_id", "event_type")
    if corrected:
        ev = with_event_names(ev, cs.event_types, "inner").filter(
            F.col("event_name") == cs.vocabulary.page_view
        )
    ev = with_pages(ev, cs.pages, "inner", columns=["page_name"])
    return (
        ev.groupBy("page_name")
        .agg(F.count("visit_id").alias("visits"))
        .orderBy(F.desc("visits"), F.asc("page_name"))
        .limit(k)
    )


def category_engagement(cs: Clickstream) -> DataFrame:
    """Page views and cart adds per non-NULL product category."""
    v = cs.vocabulary
    ev = with_event_names(cs.events.select("page_id", "event_type"), cs.event_types, "inner")
    ev = with_pages(ev, cs.pages, "inner", columns=["product_category"]).filter(
        F.col("product_category").isNotNull()
    )
    return ev.groupBy("product_category").agg(
        F.count_if(F.col("event_name") == v.page_view).alias("views"),
        F.count_if(F.col("event_name") == v.add_to_cart).alias("cart_adds"),
    )


def top_products_by_purchase(cs: Clickstream, k: int = 3, purchase_code: int = 3) -> DataFrame:
    """Purchase events per product of the page they occur on.

    Purchases happen on the order page, which has no product, so this
    typically yields one row with a NULL ``product_id``.
    """
    ev = cs.events.select("visit_id", "page_id", "event_type").filter(
        F.col("event_type") == purchase_code
    )
    ev = with_pages(ev, cs.pages, "inner", columns=["product_id"])
    return (
        ev.groupBy("product_id")
        .agg(F.count("visit_id").alias("purchase_count"))
        .orderBy(F.desc("purchase_count"), F.asc_nulls_first("product_id"))
        .limit(k)
    )


# -------------------------------------------------------- funnel-based reports


def _leader(label: str, measure: str) -> Column:
    # Largest measure wins; ties go to the smallest label (NULL first).
    return F.min_by(F.col(label), F.struct((-F.col(measure)).alias("m"), F.col(label).alias("l")))


def funnel_leaders(funnel: DataFrame, label: str, corrected: bool = False) -> DataFrame:
    """The leading label on views, cart adds, carts not purchased and purchases.

    In the classic definition the "not purchased" question sorts on ``cart_adds``;
    ``corrected=True`` sorts it on ``cart_add_not_purchase``.
    """
    not_purchased = "cart_add_not_purchase" if corrected else "cart_adds"
    return funnel.agg(
        _leader(label, "page_views").alias("most_viewed"),
        _leader(label, "cart_adds").alias("most_cart_adds"),
        _leader(label, not_purchased).alias("most_cart_adds_not_purchased"),
        _leader(label, "cart_add_purchase").alias("most_purchased"),
    )


def most_abandoned(funnel: DataFrame, label: str) -> DataFrame:
    """The label most often added to cart and then not purchased."""
    return funnel.agg(_leader(label, "cart_add_not_purchase").alias("most_abandoned"))


def view_to_purchase(funnel: DataFrame, label: str) -> DataFrame:
    """Bought carts as a percentage of page views for every row, highest first."""
    return funnel.select(
        F.col(label).alias("product"),
        percent("cart_add_purchase", "page_views").alias("view_purchase_prcnt"),
    ).orderBy(F.desc("view_purchase_prcnt"), F.asc("product"))


def avg_view_to_cart(funnel: DataFrame) -> DataFrame:
    """Unweighted mean over rows of ``100 * cart_adds / page_views``, rounded once."""
    return funnel.filter(F.col("page_views") > 0).agg(
        round_half_up(F.avg(ratio_percent("cart_adds", "page_views"))).alias("avg_rate_viewtocart")
    )


def avg_cart_to_purchase(funnel: DataFrame) -> DataFrame:
    """Unweighted mean over rows of ``100 * cart_add_purchase / cart_adds``, rounded once."""
    return funnel.filter(F.col("cart_adds") > 0).agg(
        round_half_up(F.avg(ratio_percent("cart_add_purchase", "cart_adds"))).alias(
            "avg_rate_carttopurchase"
        )
    )


# ------------------------------------------------- visit-summary-based reports


def campaign_user_impressions(visits: DataFrame) -> DataFrame:
    """Per (campaign, user): visits with and without an ad impression."""
    return visits.groupBy("campaign", "user_id").agg(
        F.count_if(F.col("impressions") > 0).alias("impressions_count"),
        F.count_if(F.col("impressions") == 0).alias("no_impressions_count"),
    )


def ad_click_purchase_share(visits: DataFrame, corrected: bool = False) -> DataFrame:
    """Of visits with an impression and a purchase, the share that also clicked.

    In the classic definition counts must equal exactly 1 and the percentage is truncated;
    ``corrected=True`` tests ``> 0`` and rounds to two places.
    """
    if corrected:
        d = (F.col("impressions") > 0) & (F.col("purchase") > 0)
        n = d & (F.col("click") > 0)
        agg = visits.agg(F.count_if(n).alias("n"), F.count_if(d).alias("d"))
        return agg.select(percent("n", "d").alias("purchase_percentage_on_clicking_impressions"))
    d = (F.col("impressions") == 1) & (F.col("purchase") == 1)
    n = d & (F.col("click") == 1)
    agg = visits.agg(F.count_if(n).alias("n"), F.count_if(d).alias("d"))
    return agg.select(whole_percent("n", "d").alias("purchase_percentage_on_clicking_impressions"))


def purchase_ad_exposure_mix(visits: DataFrame, corrected: bool = False) -> DataFrame:
    """Of purchasing visits, the shares by (impression, click) exposure.

    Each column holds what its name says. In the classic definition counts must equal
    exactly 1 (or 0) and percentages are truncated; ``corrected=True`` tests
    ``> 0`` and rounds to two places.
    """
    imp, clk, pur = F.col("impressions"), F.col("click"), F.col("purchase")
    if corrected:
        t, yes_i, no_i, yes_c, no_c = pur > 0, imp > 0, imp == 0, clk > 0, clk == 0
        rate = percent
    else:
        t, yes_i, no_i, yes_c, no_c = pur == 1, imp == 1, imp == 0, clk == 1, clk == 0
        rate = whole_percent
    agg = visits.agg(
        F.count_if(t).alias("t"),
        F.count_if(t & yes_i & yes_c).alias("a"),
        F.count_if(t & yes_i & no_c).alias("b"),
        F.count_if(t & no_i & yes_c).alias("c"),
    )
    return agg.select(
        rate("a", "t").alias("rate_of_impressions_and_click"),
        rate("b", "t").alias("rate_of_impressions_but_notclick"),
        rate("c", "t").alias("rate_of_notimpressions_but_click"),
    )


def campaign_visit_share(visits: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each campaign's whole-number percentage of all campaign-attributed visits.

    One row per campaign name, 0 for a campaign without visits.
    """
    counts = visits.filter(F.col("campaign").isNotNull()).groupBy("campaign").agg(
        F.count("*").alias("n")
    )
    names = campaigns.select(F.col("campaign_name").alias("campaign")).distinct()
    # Both sides have one row per campaign: a fixed-size result.
    per_campaign = names.join(counts, "campaign", "left").fillna(0, ["n"])
    total = F.sum("n").over(Window.partitionBy())
    return per_campaign.select("campaign", whole_percent("n", total).alias("percentage"))


def campaign_visits_by_name(
    visits: DataFrame, campaigns: DataFrame, requested: list[str]
) -> DataFrame:
    """Attributed visits for campaign names as typed, ignoring case and trailing spaces."""
    spark = visits.sparkSession
    req = spark.createDataFrame([(r,) for r in requested], "requested string").withColumn(
        "_key", casefold_rtrim("requested")
    )
    names = campaigns.select(F.col("campaign_name").alias("campaign")).distinct().withColumn(
        "_key", casefold_rtrim("campaign")
    )
    counts = visits.filter(F.col("campaign").isNotNull()).groupBy("campaign").agg(
        F.count("*").alias("visits")
    )
    matched = req.join(names, "_key", "left").join(counts, "campaign", "left")
    return matched.select(
        "requested", "campaign", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits")
    )


def campaign_performance(visits: DataFrame) -> DataFrame:
    """Per campaign: visits and the shares with an impression, a click and a purchase.

    Ranked with a dense rank on the purchase share, highest first.
    """
    agg = visits.filter(F.col("campaign").isNotNull()).groupBy("campaign").agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("impressions") > 0).alias("_i"),
        F.count_if(F.col("click") > 0).alias("_c"),
        F.count_if(F.col("purchase") > 0).alias("_p"),
    )
    rated = agg.select(
        "campaign",
        "visits",
        percent("_i", "visits").alias("impression_rate"),
        percent("_c", "visits").alias("click_rate"),
        percent("_p", "visits").alias("conversion_rate"),
    )
    # One row per campaign: ranking the small aggregate needs no partitioning.
    rank = F.dense_rank().over(Window.orderBy(F.desc("conversion_rate")))
    return rated.withColumn("rank", rank.cast("int"))
