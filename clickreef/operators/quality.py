"""Data-quality checks and approximate dashboard counts."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreef.functions.text import is_blank
from clickreef.model import Clickstream
from clickreef.operators.activity import seconds_between
from clickreef.operators.campaigns import attach_campaign
from clickreef.operators.lookups import with_pages

PROBLEMS = [
    "missing_visit",
    "missing_cookie",
    "unknown_cookie",
    "missing_page",
    "unknown_page",
    "missing_type",
    "unknown_type",
    "missing_time",
]


def orphan_event_report(cs: Clickstream) -> DataFrame:
    """Events with missing or unresolvable keys, one row per problem code.

    Events are reduced to per-(visit, cookie) problem counts first; only
    those rows meet the cookie list of ``shop_users``. One row per visit then
    tells how many visits each problem touches.
    """
    pages = cs.pages.select("page_id", F.lit(True).alias("_page_ok"))
    types = cs.event_types.select("event_type", F.lit(True).alias("_type_ok"))
    ev = cs.events.select("visit_id", "cookie_id", "page_id", "event_type", "event_time")
    ev = ev.join(pages, "page_id", "left").join(types, "event_type", "left")
    row_flags = {
        "missing_visit": is_blank("visit_id"),
        "missing_cookie": is_blank("cookie_id"),
        "missing_page": F.col("page_id").isNull(),
        "unknown_page": F.col("page_id").isNotNull() & F.col("_page_ok").isNull(),
        "missing_type": F.col("event_type").isNull(),
        "unknown_type": F.col("event_type").isNotNull() & F.col("_type_ok").isNull(),
        "missing_time": F.col("event_time").isNull(),
    }
    per_vc = ev.groupBy("visit_id", "cookie_id").agg(
        F.count("*").alias("rows_all"), *[F.count_if(c).alias(p) for p, c in row_flags.items()]
    )
    known = cs.users.select("cookie_id").distinct().withColumn("_known", F.lit(True))
    per_vc = per_vc.join(known, "cookie_id", "left").withColumn(
        "unknown_cookie",
        F.when(~is_blank("cookie_id") & F.col("_known").isNull(), F.col("rows_all")).otherwise(F.lit(0)),
    )
    per_visit = per_vc.groupBy("visit_id").agg(*[F.sum(p).alias(p) for p in PROBLEMS])
    visit_ok = ~is_blank("visit_id")
    agg = per_visit.agg(
        *[F.sum(p).cast("bigint").alias(f"{p}__rows") for p in PROBLEMS],
        *[F.count_if(visit_ok & (F.col(p) > 0)).alias(f"{p}__visits") for p in PROBLEMS],
    )
    stacked = ", ".join(f"'{p}', `{p}__rows`, `{p}__visits`" for p in PROBLEMS)
    out = agg.select(F.expr(f"stack({len(PROBLEMS)}, {stacked}) as (problem, rows, visits)"))
    return out.select(
        "problem",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("visits").cast("bigint").alias("visits"),
    )


def event_campaign_attribution(cs: Clickstream) -> DataFrame:
    """Label every event with the campaign running on its day and whether it promotes the page's product."""
    ev = with_pages(cs.events.select("event_id", "event_time", "page_id"), cs.pages, columns=["product_id"])
    labelled = attach_campaign(ev, "event_time", cs.campaigns, inclusive=True, keep_products=True)
    promoted = F.coalesce(F.array_contains("campaign_products", F.col("product_id")), F.lit(False))
    return labelled.select(
        "event_id", "event_time", "campaign_id", "campaign_name", promoted.alias("promoted")
    )


# Target relative standard deviation for HyperLogLog++: 1%, so estimates stay
# well within 5% of the exact count.
APPROX_RSD = 0.01


def approx_daily_visitors(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct non-blank cookies and visits per event date."""
    cookie = F.when(~is_blank("cookie_id"), F.col("cookie_id"))
    return events.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.approx_count_distinct(cookie, rsd).alias("visitors"),
        F.approx_count_distinct("visit_id", rsd).alias("visits"),
    )


def approx_distinct_cookies_by_page(cs: Clickstream, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct non-blank cookies per page name."""
    ev = with_pages(cs.events.select("cookie_id", "page_id"), cs.pages, "inner", columns=["page_name"])
    cookie = F.when(~is_blank("cookie_id"), F.col("cookie_id"))
    return ev.groupBy("page_name").agg(F.approx_count_distinct(cookie, rsd).alias("cookies"))


def approx_visit_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of events per visit and of visit duration."""
    per_visit = events.filter(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(
        F.count("*").alias("e"),
        seconds_between("min(event_time)", "max(event_time)").alias("d"),
    )
    qs = [0.5, 0.9, 0.99]
    agg = per_visit.agg(
        F.percentile_approx("e", qs, accuracy).alias("eq"),
        F.percentile_approx("d", qs, accuracy).alias("dq"),
    )
    names = ["p50", "p90", "p99"]
    return agg.select(
        *[F.col("eq")[i].cast("bigint").alias(f"events_{n}") for i, n in enumerate(names)],
        *[F.col("dq")[i].cast("double").alias(f"duration_{n}") for i, n in enumerate(names)],
    )


LATE_THRESHOLD_DAYS = (1, 2)


def _impact_reports() -> list[tuple[str, str, Callable[[Clickstream], DataFrame]]]:
    from clickreef.operators.activity import daily_traffic
    from clickreef.operators.funnel import product_funnel
    from clickreef.operators.visits import visit_summary_corrected

    return [
        ("visit_summary_corrected", "visit_id", visit_summary_corrected),
        ("daily_traffic", "event_date", daily_traffic),
        ("product_funnel_corrected", "page_name", lambda c: product_funnel(c, corrected=True)),
    ]


def late_event_impact(cs: Clickstream, thresholds_days: tuple[int, ...] = LATE_THRESHOLD_DAYS) -> DataFrame:
    """How much late rows move the core reports.

    For each report and threshold N: the report's rows over all events, how
    many of its rows change when events that reached the collector more than
    N days after they happened are left out (a row changes when any column
    differs or it exists on one side only; keys compare NULL-safe), and how
    many events and distinct visits are that late. Events with no event or
    receive time cannot be judged and always count as on time.

    Every report is built once for each threshold and once over all events.
    Its key occurs once in each version, so one aggregation by key puts the
    versions of a row side by side and counts those that differ.
    """
    lag = seconds_between("event_time", "received_time")
    compared = []
    for report, key, build in _impact_reports():
        full = build(cs)
        versions = [full.select(F.lit(0).alias("late_after_days"), F.col(key).alias("key"), F.struct(*full.columns).alias("row"))]
        for days in thresholds_days:
            part = build(cs.with_events(cs.events.filter(~F.coalesce(lag > days * 86400, F.lit(False)))))
            versions.append(part.select(F.lit(days).alias("late_after_days"), F.col(key).alias("key"), F.struct(*full.columns).alias("row")))
        of = {days: F.max(F.when(F.col("late_after_days") == days, F.col("row"))).alias(f"row_{days}") for days in (0, *thresholds_days)}
        beside = reduce(DataFrame.unionByName, versions).groupBy("key").agg(*of.values())
        counts = beside.agg(
            F.count("row_0").alias("rows"),
            *[F.count_if(~F.col("row_0").eqNullSafe(F.col(f"row_{days}"))).alias(f"changed_{days}") for days in thresholds_days],
        )
        changed = F.explode(F.array(*[F.struct(F.lit(days).alias("late_after_days"), F.col(f"changed_{days}").alias("changed_rows")) for days in thresholds_days]))
        compared.append(counts.select(F.lit(report).alias("report"), "rows", changed.alias("c")).select("report", "rows", "c.*"))
    late = cs.events.select(
        "visit_id",
        F.explode(
            F.array(*[F.when(lag > days * 86400, F.lit(days)) for days in thresholds_days])
        ).alias("late_after_days"),
    ).filter(F.col("late_after_days").isNotNull())
    late_counts = late.groupBy("late_after_days").agg(
        F.count("*").alias("late_events"), F.count_distinct("visit_id").alias("late_visits")
    )
    out = reduce(DataFrame.unionByName, compared).join(late_counts, "late_after_days", "left")
    return out.select(
        "report",
        F.col("late_after_days").cast("int").alias("late_after_days"),
        "rows",
        "changed_rows",
        F.coalesce("late_events", F.lit(0)).cast("bigint").alias("late_events"),
        F.coalesce("late_visits", F.lit(0)).cast("bigint").alias("late_visits"),
    )
