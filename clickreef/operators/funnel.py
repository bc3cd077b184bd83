"""Product and category funnels.

A product counts as *bought* when it was carted in a visit that has a purchase
(purchase events carry no product). The funnel is built in one pass:

1. Decode events with the (broadcast) lookups and aggregate per
   (visit, funnel key). Partial aggregation runs map-side, so a visit holding
   a large share of all rows is combined before the shuffle.
2. The per-visit purchase flag is a window over the *aggregated* rows of a
   visit (a handful per visit), so a hot visit never lands whole in one task.
3. Roll up to the output key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickreef.model import Clickstream
from clickreef.operators.lookups import with_event_names, with_pages


def visit_grain(
    cs: Clickstream,
    keys: list[str],
    require_known_type: bool = True,
    events: DataFrame | None = None,
) -> DataFrame:
    """Per (visit, keys) on product pages: views ``v``, adds ``a``, ``purchased``, ``visit_start``.

    ``keys`` are page columns (``page_name``, ``product_category``, ``product_id``).
    With ``require_known_type`` a row joins only when its type code is known, as
    an inner join to ``event_types`` would. ``purchased`` looks at every row of
    the visit on any page; a NULL visit never purchases. ``visit_start`` is the
    earliest event time of all rows of the visit.
    """
    v = cs.vocabulary
    ev = (events if events is not None else cs.events).select(
        "visit_id", "page_id", "event_type", "event_time"
    )
    joined = with_pages(with_event_names(ev, cs.event_types), cs.pages, columns=sorted(
        set(keys) | {"product_id"}
    ))
    on_product = F.col("product_id").isNotNull()
    if require_known_type:
        on_product = on_product & F.col("event_name").isNotNull()
    grouped = joined.groupBy(
        "visit_id",
        on_product.alias("in_funnel"),
        *[F.when(on_product, F.col(k)).alias(k) for k in keys],
    ).agg(
        F.count_if(on_product & (F.col("event_name") == v.page_view)).alias("v"),
        F.count_if(on_product & (F.col("event_name") == v.add_to_cart)).alias("a"),
        F.bool_or(F.col("event_name") == v.purchase).alias("_has_purchase"),
        F.min("event_time").alias("_first_time"),
    )
    per_visit = Window.partitionBy("visit_id")
    return (
        grouped.withColumn(
            "purchased",
            F.col("visit_id").isNotNull()
            & F.coalesce(F.bool_or("_has_purchase").over(per_visit), F.lit(False)),
        )
        .withColumn("visit_start", F.min("_first_time").over(per_visit))
        .filter("in_funnel")
        .drop("in_funnel", "_has_purchase", "_first_time")
    )


def rollup_funnel(grain: DataFrame, keys: list[str], corrected: bool = False) -> DataFrame:
    """Sum a visit grain to the funnel's four counts per ``keys``.

    In the classic definition a (visit, page) group counts as abandoned or bought only when it
    has exactly one add; ``corrected=True`` counts one or more adds.
    """
    carted = (F.col("a") >= 1) if corrected else (F.col("a") == 1)
    return grain.groupBy(*keys).agg(
        F.sum("v").cast("bigint").alias("page_views"),
        F.sum("a").cast("bigint").alias("cart_adds"),
        F.count_if(carted & ~F.col("purchased")).alias("cart_add_not_purchase"),
        F.count_if(carted & F.col("purchased")).alias("cart_add_purchase"),
    )


def product_funnel(cs: Clickstream, corrected: bool = False) -> DataFrame:
    """Views, cart adds, abandoned and bought carts per product page name."""
    grain = visit_grain(cs, ["page_name"])
    return rollup_funnel(grain, ["page_name"], corrected)


def category_funnel(cs: Clickstream, corrected: bool = False) -> DataFrame:
    """The same four counts per product category, judged per (visit, category, page)."""
    grain = visit_grain(cs, ["product_category", "page_name"])
    return rollup_funnel(grain, ["product_category"], corrected)


def visit_product_purchase_flags(cs: Clickstream) -> DataFrame:
    """Per (visit, product): views, adds and whether the visit purchased."""
    grain = visit_grain(cs, ["product_id"], require_known_type=False)
    return grain.filter(F.col("visit_id").isNotNull()).select(
        "visit_id",
        "product_id",
        F.col("v").alias("views"),
        F.col("a").alias("adds"),
        "purchased",
    )


def top_products_bought(cs: Clickstream, k: int = 3) -> DataFrame:
    """Products ranked on (visit, product) pairs carted in a purchasing visit."""
    flags = visit_product_purchase_flags(cs)
    return (
        flags.filter((F.col("adds") > 0) & F.col("purchased"))
        .groupBy("product_id")
        .agg(F.count("*").alias("purchase_count"))
        .orderBy(F.desc("purchase_count"), F.asc("product_id"))
        .limit(k)
    )


def product_funnel_by_campaign(cs: Clickstream) -> DataFrame:
    """The corrected product funnel split by the campaign of each visit's start day."""
    from clickreef.operators.campaigns import attach_campaign

    grain = visit_grain(cs, ["page_name"]).filter(F.col("visit_id").isNotNull())
    labelled = attach_campaign(grain, "visit_start", cs.campaigns, inclusive=True)
    return rollup_funnel(
        labelled.withColumnRenamed("campaign_name", "campaign"),
        ["campaign", "page_name"],
        corrected=True,
    )


def campaign_product_lift(cs: Clickstream) -> DataFrame:
    """Per campaign and promoted product: cart and purchase rates inside the
    campaign against visits that start on no campaign day.

    A visit counts for every campaign running on the day it starts, and for a product when it has a row on one of the product's
    pages; it carted when it added the product at least once, and bought when
    it carted and purchased. Rates are percentages of those visits to two places.
    """
    from clickreef.functions.metrics import percent
    from clickreef.operators.campaigns import attach_every_campaign

    grain = visit_grain(cs, ["product_id"], require_known_type=False).filter(F.col("visit_id").isNotNull())
    labelled = attach_every_campaign(grain, "visit_start", cs.campaigns)
    per_side = labelled.groupBy("campaign_id", "product_id").agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("a") > 0).alias("carted"),
        F.count_if((F.col("a") > 0) & F.col("purchased")).alias("bought"),
    )
    inside = per_side.filter(F.col("campaign_id").isNotNull())
    outside = per_side.filter(F.col("campaign_id").isNull()).select(
        "product_id",
        F.col("visits").alias("out_visits"),
        F.col("carted").alias("out_carted"),
        F.col("bought").alias("out_bought"),
    )
    promoted = cs.campaigns.select(
        "campaign_id", "campaign_name", F.col("products").alias("product_id")
    ).distinct()
    rows = promoted.join(inside, ["campaign_id", "product_id"], "left").join(outside, "product_id", "left")
    counts = ["visits", "carted", "bought", "out_visits", "out_carted", "out_bought"]
    rows = rows.fillna(0, counts)
    return rows.select(
        "campaign_id",
        "campaign_name",
        "product_id",
        *[F.col(c).cast("bigint").alias(c) for c in counts],
        percent("carted", "visits").alias("cart_rate"),
        percent("out_carted", "out_visits").alias("out_cart_rate"),
        percent("bought", "visits").alias("buy_rate"),
        percent("out_bought", "out_visits").alias("out_buy_rate"),
    )


def campaign_weekday_lift(cs: Clickstream) -> DataFrame:
    """Per campaign and promoted product: cart and purchase rates inside the
    campaign against a baseline of non-campaign days matched on weekday.

    Visits, carts and purchases are counted as in :func:`campaign_product_lift`,
    but each side is split by the ISO weekday of the visit's start. The
    expected rate weights each weekday's non-campaign rate by the campaign's
    own visits on that weekday (direct standardisation), so a campaign that
    runs over weekends is not credited with the weekend traffic pattern.
    Weekdays with no non-campaign visits are left out of the comparison;
    ``matched_visits`` says how many campaign visits it covers, and the lifts
    (observed minus expected among those visits, in percentage points) use
    only them. Expected rates and lifts are unrounded; NULL when there is
    nothing to compare.
    """
    from clickreef.functions.metrics import percent
    from clickreef.operators.campaigns import attach_every_campaign

    grain = visit_grain(cs, ["product_id"], require_known_type=False).filter(F.col("visit_id").isNotNull())
    labelled = attach_every_campaign(grain, "visit_start", cs.campaigns)
    per_weekday = labelled.groupBy(
        "campaign_id", "product_id", F.weekday("visit_start").alias("weekday")
    ).agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("a") > 0).alias("carted"),
        F.count_if((F.col("a") > 0) & F.col("purchased")).alias("bought"),
    )
    inside = per_weekday.filter(F.col("campaign_id").isNotNull())
    outside = per_weekday.filter(F.col("campaign_id").isNull()).select(
        "product_id",
        "weekday",
        F.col("visits").alias("_out_visits"),
        F.col("carted").alias("_out_carted"),
        F.col("bought").alias("_out_bought"),
    )
    # Both sides hold at most seven rows per (campaign, product).
    matched = F.col("_out_visits") > 0
    visits = F.col("visits").cast("double")

    def expected(count: str):
        return F.sum(F.when(matched, visits * F.col(count) / F.col("_out_visits")))

    sides = inside.join(outside, ["product_id", "weekday"], "left").groupBy("campaign_id", "product_id").agg(
        F.sum("visits").alias("visits"),
        F.sum("carted").alias("carted"),
        F.sum("bought").alias("bought"),
        F.sum(F.when(matched, F.col("visits"))).alias("matched_visits"),
        F.sum(F.when(matched, F.col("carted"))).alias("_matched_carted"),
        F.sum(F.when(matched, F.col("bought"))).alias("_matched_bought"),
        expected("_out_carted").alias("_exp_carted"),
        expected("_out_bought").alias("_exp_bought"),
    )
    promoted = cs.campaigns.select(
        "campaign_id", "campaign_name", F.col("products").alias("product_id")
    ).distinct()
    counts = ["visits", "carted", "bought", "matched_visits"]
    rows = promoted.join(sides, ["campaign_id", "product_id"], "left").fillna(0, counts)

    def share(n: str, d: str):
        return F.when(F.col(d) > 0, 100.0 * F.col(n).cast("double") / F.col(d))

    exp_cart = share("_exp_carted", "matched_visits")
    exp_buy = share("_exp_bought", "matched_visits")
    return rows.select(
        "campaign_id",
        "campaign_name",
        "product_id",
        *[F.col(c).cast("bigint").alias(c) for c in counts],
        percent("carted", "visits").alias("cart_rate"),
        percent("bought", "visits").alias("buy_rate"),
        exp_cart.alias("expected_cart_rate"),
        exp_buy.alias("expected_buy_rate"),
        (share("_matched_carted", "matched_visits") - exp_cart).alias("cart_lift"),
        (share("_matched_bought", "matched_visits") - exp_buy).alias("buy_lift"),
    )
