"""What brings customers to buy: traffic sources, adverts and the way to the checkout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickreef.functions.metrics import percent
from clickreef.model import Clickstream
from clickreef.operators.campaigns import attach_every_campaign
from clickreef.operators.cleaning import deduplicate_events
from clickreef.operators.history import month_of
from clickreef.operators.lookups import with_event_names, with_pages
from clickreef.operators.visits import lowest_user_per_cookie, visit_summary_corrected

DAY_MICROS = 86_400_000_000


def micros(time: Column) -> Column:
    """Microseconds since 1970; the session runs in UTC, so no time is skipped or repeated."""
    return F.unix_micros(time.cast("timestamp"))


def engagement_dashboard(cs: Clickstream) -> DataFrame:
    """Visits, users, carts and purchases by month, campaign and product category, with every subtotal.

    Distinct visits and users can't be added up over categories, as one visit
    touches several. So each visit has one row for all categories together and one for
    each it touches; both are reduced to one row for each user before the subtotals
    over months and campaigns are taken.
    """
    visits = visit_summary_corrected(cs).select(
        "visit_id", "user_id", month_of(F.col("visit_start_time")).alias("month"), "campaign",
        (F.col("cart_adds") > 0).cast("int").alias("cart"), (F.col("purchase") > 0).cast("int").alias("bought"),
    )
    pages = with_pages(cs.events.where("visit_id is not null").select("visit_id", "page_id"), cs.pages)
    touched = visits.join(pages.select("visit_id", "product_category").distinct(), "visit_id").withColumn("all_categories", F.lit(False))
    whole = visits.withColumns({"product_category": F.lit(None).cast("string"), "all_categories": F.lit(True)})
    keys = ["all_categories", "product_category"]
    reduced = touched.unionByName(whole).groupBy(*keys, "month", "campaign", "user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("cart").alias("carts"), F.sum("bought").alias("bought")
    )
    both = [F.col(k) for k in keys]
    month, campaign = F.col("month"), F.col("campaign")
    sets = [[*both, month, campaign], [*both, month], [*both, campaign], both]
    totals = reduced.groupingSets(sets, *both, month, campaign).agg(
        F.grouping("month").alias("no_month"), F.grouping("campaign").alias("no_campaign"), F.sum("visits").alias("visits"),
        F.count_distinct("user_id").alias("users"), F.sum("carts").alias("cart_visits"), F.sum("bought").alias("purchasing_visits"),
    )
    return totals.select(
        (F.col("no_month") == 1).alias("all_months"), (F.col("no_campaign") == 1).alias("all_campaigns"), "all_categories",
        "month", "campaign", "product_category", "visits", "users", "cart_visits", "purchasing_visits",
    )


def traffic_source(url: Column) -> Column:
    """The ``utm_source`` of an address in lower case, ``direct`` without one."""
    source = F.lower(F.regexp_extract(url, "[?&]utm_source=([^&#]*)", 1))
    return F.when(F.coalesce(source, F.lit("")) == "", "direct").otherwise(source)


def channel_attribution(cs: Clickstream, days: int = 30) -> DataFrame:
    """Credit each purchasing visit to the sources of the user's visits in the ``days`` days before it.

    No pairs of visits are built: a window over each user's visits counts the touches of a
    purchasing visit, and a second one, looking ahead, adds up the shares that a visit earns from later ones.
    """
    first = cs.events.where("visit_id is not null").groupBy("visit_id").agg(
        F.min_by(traffic_source(F.col("page_url")), F.struct("event_time", "event_id")).alias("source")
    )
    visits = visit_summary_corrected(cs).select("visit_id", "user_id", micros(F.col("visit_start_time")).alias("start"), (F.col("purchase") > 0).alias("bought"))
    visits = visits.join(first, "visit_id")
    # visits without a user are alone: a key of their own keeps them out of one large group
    visits = visits.withColumn("alone", F.when(F.col("user_id").isNull(), F.col("visit_id")))
    history = Window.partitionBy("user_id", "alone").orderBy("start")
    before = history.rangeBetween(-days * DAY_MICROS, -1)
    after = history.rangeBetween(1, days * DAY_MICROS)
    seen = visits.select(
        "*", (F.count(F.lit(1)).over(before) + 1).alias("touches"), F.min(F.struct("start", "visit_id", "source")).over(before).alias("earliest")
    )
    share = F.when(F.col("bought"), 1 / F.col("touches")).otherwise(0.0)
    shared = seen.withColumn("share", share).withColumn("earned", F.col("share") + F.coalesce(F.sum("share").over(after), F.lit(0.0)))
    own = F.struct(
        F.col("source"), F.lit(1).alias("visit"), F.lit(0).alias("first"), F.col("bought").cast("int").alias("last"), F.col("earned").alias("equal")
    )
    opened = F.struct(
        F.coalesce("earliest.source", "source").alias("source"), F.lit(0).alias("visit"), F.lit(1).alias("first"), F.lit(0).alias("last"), F.lit(0.0).alias("equal")
    )
    credits = shared.select(F.explode(F.when(F.col("bought"), F.array(own, opened)).otherwise(F.array(own))).alias("credit")).select("credit.*")
    return credits.groupBy("source").agg(
        F.sum("visit").alias("visits"), F.sum("first").alias("first_touch"), F.sum("last").alias("last_touch"), F.sum("equal").alias("equal_share")
    )


def ad_click_purchase_window(cs: Clickstream, hours: tuple[int, ...] = (1, 24, 72)) -> DataFrame:
    """Per campaign, purchases within some hours after an ad click, against users who only saw the ad.

    A purchase needs only the latest ad before it. Time is cut into slices as
    long as the longest window, and an ad also counts in the slice after its
    own, so that each slice of a user is worked on by itself, however active the user is.
    """
    v = cs.vocabulary
    rows = with_event_names(deduplicate_events(cs.events), cs.event_types, "inner")
    rows = rows.where(F.col("event_name").isin(v.ad_click, v.ad_impression, v.purchase)).select("event_name", "cookie_id", "event_time")
    rows = rows.join(lowest_user_per_cookie(cs.users), "cookie_id").select("user_id", "event_name", "event_time", micros(F.col("event_time")).alias("at"))
    ads = attach_every_campaign(rows.where(F.col("event_name") != v.purchase), "event_time", cs.campaigns).where("campaign_id is not null")
    clicked = F.col("event_name") == v.ad_click
    groups = ads.groupBy("campaign_id", "user_id").agg(F.bool_or(clicked).alias("click"))
    length = max(hours) * 3_600_000_000
    part = F.floor(F.col("at") / F.lit(length))
    # clicks count for users who clicked, impressions for the others
    shown = ads.select("campaign_id", "user_id", "at", clicked.alias("is_click")).distinct().join(groups, ["campaign_id", "user_id"]).where("is_click = click")
    shown = shown.select("campaign_id", "user_id", "click", F.explode(F.array(part, part + 1)).alias("part"), "at", F.lit(0).alias("bought"))
    bought = rows.where(F.col("event_name") == v.purchase).groupBy("user_id", "at").agg(F.count(F.lit(1)).alias("bought"))
    bought = bought.join(groups, "user_id").select("campaign_id", "user_id", "click", part.alias("part"), "at", "bought")
    in_order = Window.partitionBy("campaign_id", "user_id", "part").orderBy("at", "bought").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("bought") == 0, F.col("at")), ignorenulls=True).over(in_order)
    gaps = shown.union(bought).withColumn("gap", F.col("at") - latest).where("bought > 0 and gap is not null")
    per_user = gaps.groupBy("campaign_id", "click", "user_id").agg(
        *[F.sum(F.when(F.col("gap") <= h * 3_600_000_000, F.col("bought")).otherwise(0)).alias(f"within_{h}") for h in hours]
    )
    windows = F.explode(F.array(*[F.struct(F.lit(h).alias("window_hours"), F.col(f"within_{h}").alias("bought")) for h in hours])).alias("w")
    found = per_user.select("campaign_id", "click", windows).select("campaign_id", "click", "w.*").groupBy("campaign_id", "click", "window_hours").agg(
        F.sum("bought").alias("purchases"), F.count_if(F.col("bought") > 0).alias("purchasing_users")
    )
    sizes = groups.groupBy("campaign_id", "click").agg(F.count(F.lit(1)).alias("users"))
    every = cs.campaigns.select("campaign_id").distinct().select("campaign_id", F.explode(F.array(F.lit(True), F.lit(False))).alias("click"))
    every = every.select("*", F.explode(F.array(*map(F.lit, hours))).alias("window_hours"))
    filled = every.join(sizes, ["campaign_id", "click"], "left").join(found, ["campaign_id", "click", "window_hours"], "left").fillna(0, ["users", "purchases", "purchasing_users"])
    return filled.select(
        "campaign_id", F.when(F.col("click"), "click").otherwise("impression_only").alias("ad_group"), "window_hours", "users", "purchases", "purchasing_users",
        percent("purchasing_users", "users").alias("purchase_rate"),
    )


def exact_quantiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """``rows`` and exact quantiles of ``value`` for each group: the smallest value that a percentage of the rows don't exceed.

    Groups may be of any size: rows are first counted by whole number, which
    shows in which one each quantile lies, and only the values there are put in order.
    """
    whole = F.floor(value).alias("whole")
    counts = df.groupBy(*keys, whole).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    running = counts.select(
        "*", F.sum("n").over(group).alias("rows"), F.sum("n").over(group.orderBy("whole").rowsBetween(Window.unboundedPreceding, 0)).alias("upto")
    )
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("rows") * p / F.lit(100).cast("decimal(3,0)")).alias("rank")) for name, p in percents.items()])).alias("q")
    holds = running.select("*", wanted).where("q.rank <= upto and q.rank > upto - n")
    holds = holds.select(*keys, "whole", "rows", F.col("q.name").alias("name"), (F.col("q.rank") - F.col("upto") + F.col("n")).alias("rank"))
    values = df.groupBy(*keys, whole, value).agg(F.count(F.lit(1)).alias("times")).join(holds, [*keys, "whole"])
    upto = F.sum("times").over(Window.partitionBy(*keys, "name").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    hits = values.withColumn("upto", upto).where("rank <= upto and rank > upto - times")
    return hits.groupBy(*keys).agg(F.first("rows").alias("rows"), *[F.max(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents])


def checkout_dwell(cs: Clickstream) -> DataFrame:
    """Per product category carted, the time from the first cart add to the purchase, or to the last look at the checkout."""
    v = cs.vocabulary
    rows = with_event_names(cs.events.where("visit_id is not null").select("visit_id", "page_id", "event_type", "event_time"), cs.event_types, "inner")
    named = F.col("event_name")
    at_checkout = (named == v.page_view) & (F.col("page_id") == v.checkout_page)
    visits = rows.groupBy("visit_id").agg(
        F.min(F.when(named == v.add_to_cart, F.col("event_time"))).alias("carted"),
        F.max(F.when(at_checkout, F.col("event_time"))).alias("checkout"),
        F.bool_or(named == v.purchase).alias("buys"),
    ).where("carted is not null")
    purchases = rows.where(named == v.purchase).select("visit_id", "event_time").distinct()
    bought = purchases.join(visits, "visit_id").where("event_time >= carted").groupBy("visit_id", "carted").agg(F.min("event_time").alias("until"))
    left = visits.where("not buys and checkout >= carted").select("visit_id", "carted", F.col("checkout").alias("until"))
    ended = bought.withColumn("outcome", F.lit("purchase")).union(left.withColumn("outcome", F.lit("no_purchase")))
    dwell = (micros(F.col("until")) - micros(F.col("carted"))) / 1e6
    categories = with_pages(rows.where(named == v.add_to_cart), cs.pages, "inner").where("product_category is not null").select("visit_id", "product_category").distinct()
    timed = ended.select("visit_id", "outcome", dwell.alias("dwell")).join(categories, "visit_id")
    found = exact_quantiles(timed, ["product_category", "outcome"], "dwell", {"median_seconds": 50, "p90_seconds": 90})
    return found.withColumnRenamed("rows", "visits")
