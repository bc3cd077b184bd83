"""Traffic and user activity: days, hours, visit lengths, users, cohorts, segments.

Anything that reaches users goes through the cookie. Events are first reduced
to one row per (visit, cookie) -- or per (day, visit, cookie) -- by a partial
aggregation, and only those rows are joined to ``shop_users``, so the join
never sees raw events and a hot cookie is one row by the time it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickreef.functions.metrics import percent
from clickreef.model import Clickstream
from clickreef.operators.lookups import with_event_names
from clickreef.operators.sequences import rows_before_first


def seconds_between(start: str, end: str) -> Column:
    """``end - start`` in seconds with the fraction, for zone-less timestamps."""
    return (F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(1_000_000.0)).cast("double")


def _purchase_flag(cs: Clickstream) -> Column:
    return F.coalesce(F.col("event_name") == cs.vocabulary.purchase, F.lit(False))


def _user_cookies(users: DataFrame) -> DataFrame:
    return users.select("user_id", "cookie_id").distinct()


def daily_traffic(cs: Clickstream) -> DataFrame:
    """Per event date: events, visits, users reached through cookies, purchasing visits."""
    ev = with_event_names(
        cs.events.select("visit_id", "cookie_id", "event_type", "event_time"), cs.event_types
    )
    per_vc = ev.groupBy(
        F.to_date("event_time").alias("event_date"), "visit_id", "cookie_id"
    ).agg(F.count("*").alias("_rows"), F.bool_or(_purchase_flag(cs)).alias("_bought"))
    days = per_vc.groupBy("event_date").agg(
        F.sum("_rows").cast("bigint").alias("events"),
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct(F.when(F.col("_bought"), F.col("visit_id"))).alias("purchasing_visits"),
    )
    cookies = per_vc.select("event_date", "cookie_id").distinct()
    users = (
        cookies.join(_user_cookies(cs.users), "cookie_id")
        .groupBy("event_date")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    out = days.join(users, days["event_date"].eqNullSafe(users["event_date"]), "left")
    return out.select(
        days["event_date"],
        "events",
        "visits",
        F.coalesce(users["users"], F.lit(0)).alias("users"),
        "purchasing_visits",
    )


def visit_durations(events: DataFrame) -> DataFrame:
    """Per visit: first and last event time, duration, events and distinct pages."""
    agg = events.filter(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count("*").alias("events"),
        F.count_distinct("page_id").alias("pages"),
    )
    return agg.select(
        "visit_id",
        "first_event_time",
        "last_event_time",
        seconds_between("first_event_time", "last_event_time").alias("duration_seconds"),
        "events",
        "pages",
    )


def time_to_purchase(cs: Clickstream) -> DataFrame:
    """For purchasing visits: time and events from the visit's start to its first purchase."""
    ev = with_event_names(
        cs.events.select("visit_id", "event_type", "event_time").filter(F.col("visit_id").isNotNull()),
        cs.event_types,
    )
    firsts = ev.groupBy("visit_id").agg(
        F.min("event_time").alias("visit_start"),
        F.min(F.when(_purchase_flag(cs), F.col("event_time"))).alias("first_purchase_time"),
    ).filter(F.col("first_purchase_time").isNotNull())
    before = rows_before_first(ev, ev, _purchase_flag(cs), order_cols=("event_time",), table=cs.events)
    before = before.filter(F.col("_first").isNotNull())
    before = before.groupBy("visit_id").agg(F.count("*").alias("events_before_purchase"))
    return firsts.join(before, "visit_id", "left").select(
        "visit_id",
        "visit_start",
        "first_purchase_time",
        seconds_between("visit_start", "first_purchase_time").alias("seconds_to_purchase"),
        F.coalesce("events_before_purchase", F.lit(0)).cast("bigint").alias("events_before_purchase"),
    )


def peak_activity(events: DataFrame) -> DataFrame:
    """Events and distinct visits per ISO weekday (1 = Monday) and hour."""
    ev = events.filter(F.col("event_time").isNotNull())
    return ev.groupBy(
        (F.weekday("event_time") + 1).cast("int").alias("weekday"),
        F.hour("event_time").cast("int").alias("hour"),
    ).agg(F.count("*").alias("events"), F.count_distinct("visit_id").alias("visits"))


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per event date: events, those over 1 hour and over 24 hours late, worst delay."""
    ev = events.filter(F.col("event_time").isNotNull() & F.col("received_time").isNotNull())
    lag = seconds_between("event_time", "received_time")
    return ev.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count("*").alias("events"),
        F.count_if(lag > 3600).alias("late_1h"),
        F.count_if(lag > 86400).alias("late_1d"),
        F.max(lag).alias("max_lag_seconds"),
    )


def _visit_cookie_activity(cs: Clickstream) -> DataFrame:
    ev = with_event_names(
        cs.events.select("visit_id", "cookie_id", "event_type", "event_time"), cs.event_types
    )
    return ev.groupBy("cookie_id", "visit_id").agg(
        F.count("*").alias("_rows"),
        F.bool_or(_purchase_flag(cs)).alias("_bought"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
    )


def user_activity_summary(cs: Clickstream) -> DataFrame:
    """Per user: cookies, visits, events, purchasing visits, first and last activity."""
    act = _visit_cookie_activity(cs)
    uc = _user_cookies(cs.users)
    joined = uc.join(act, "cookie_id", "left")
    return joined.groupBy("user_id").agg(
        F.count_distinct("cookie_id").alias("cookies"),
        F.count_distinct("visit_id").alias("visits"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("events"),
        F.count_distinct(F.when(F.col("_bought"), F.col("visit_id"))).alias("purchasing_visits"),
        F.min("_first").alias("first_event_time"),
        F.max("_last").alias("last_event_time"),
    )


def week_start(ts: str) -> Column:
    """The Monday of the ISO week holding ``ts``."""
    return F.date_sub(F.to_date(ts), F.weekday(ts))


def weekly_cohort_retention(cs: Clickstream) -> DataFrame:
    """Of the users first seen in a week, how many are active k weeks later."""
    weeks = (
        cs.events.filter(F.col("event_time").isNotNull())
        .select("cookie_id", week_start("event_time").alias("week"))
        .distinct()
    )
    active = weeks.join(_user_cookies(cs.users), "cookie_id").select("user_id", "week").distinct()
    cohort = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    tagged = active.join(cohort, "user_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    sizes = cohort.groupBy("cohort_week").agg(F.count("*").alias("cohort_users"))
    counts = tagged.groupBy("cohort_week", "week_offset").agg(
        F.count_distinct("user_id").alias("active_users")
    )
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_users", "active_users"
    )


def returning_visitor_share(cs: Clickstream) -> DataFrame:
    """Per ISO week: visits of known users, how many are returning, and the
    purchase rates of first-time and returning visits.

    A visit belongs to the lowest user_id over its cookies (as in the
    corrected visit summary) and starts at its earliest event; it is
    *returning* when its week is later than the week of that user's first
    visit. Visits reaching no user, or with no event time, are left out.
    Events are reduced to (visit, cookie) rows before the user join, and the
    user's first week is an aggregation joined back rather than a window, so
    a user with very many visits is never one window partition.
    """
    lowest = cs.users.groupBy("cookie_id").agg(F.min("user_id").alias("user_id"))
    act = _visit_cookie_activity(cs).filter(F.col("visit_id").isNotNull())
    per_visit = (
        act.join(lowest, "cookie_id", "left")
        .groupBy("visit_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("_first").alias("_start"),
            F.bool_or("_bought").alias("_bought"),
        )
        .filter(F.col("user_id").isNotNull() & F.col("_start").isNotNull())
        .withColumn("week_start", week_start("_start"))
    )
    firsts = per_visit.groupBy("user_id").agg(F.min("week_start").alias("_first_week"))
    tagged = per_visit.join(firsts, "user_id").withColumn("_ret", F.col("week_start") > F.col("_first_week"))
    ret, new, bought = F.col("_ret"), ~F.col("_ret"), F.col("_bought")
    weeks = tagged.groupBy("week_start").agg(
        F.count("*").alias("visits"),
        F.count_if(ret).alias("returning_visits"),
        F.count_if(new).alias("_new"),
        F.count_if(new & bought).alias("_new_bought"),
        F.count_if(ret & bought).alias("_ret_bought"),
    )
    return weeks.select(
        "week_start",
        "visits",
        "returning_visits",
        percent("returning_visits", "visits").alias("returning_share"),
        percent("_new_bought", "_new").alias("first_time_purchase_rate"),
        percent("_ret_bought", "returning_visits").alias("returning_purchase_rate"),
    )


CONVERSION_HORIZON_DAYS = (1, 7, 30)


def cohort_conversion(cs: Clickstream, horizons: tuple[int, ...] = CONVERSION_HORIZON_DAYS) -> DataFrame:
    """Weekly cohorts of users by first visit, and how many purchase within N days of it.

    A user's first visit is the earliest event of any of their cookies; the
    user converts within N days when a Purchase event of any of their cookies
    is earlier than that first event plus N times 24 hours (a purchase in the
    first event itself counts for every horizon). Events are reduced to one
    row per cookie -- earliest event, earliest purchase -- before the join to
    ``shop_users``, so a hot cookie is a single row by the time it is shuffled,
    and the per-user and per-week steps are partial aggregations.

    The newest cohorts have had fewer days to convert; their longer horizons
    are lower bounds until the data covers them.
    """
    ev = with_event_names(
        cs.events.select("cookie_id", "event_type", "event_time").filter(F.col("event_time").isNotNull()),
        cs.event_types,
    )
    per_cookie = ev.groupBy("cookie_id").agg(
        F.min("event_time").alias("_first"),
        F.min(F.when(_purchase_flag(cs), F.col("event_time"))).alias("_first_purchase"),
    )
    per_user = (
        per_cookie.join(_user_cookies(cs.users), "cookie_id")
        .groupBy("user_id")
        .agg(F.min("_first").alias("_first"), F.min("_first_purchase").alias("_first_purchase"))
    )
    lag = seconds_between("_first", "_first_purchase")
    counts = per_user.groupBy(week_start("_first").alias("cohort_week")).agg(
        F.count("*").alias("cohort_users"),
        *[F.count_if(lag < days * 86400).alias(f"purchased_{days}d") for days in horizons],
    )
    return counts.select(
        "cohort_week",
        "cohort_users",
        *[f"purchased_{days}d" for days in horizons],
        *[percent(f"purchased_{days}d", "cohort_users").alias(f"share_{days}d") for days in horizons],
    )


def user_segment_profile(cs: Clickstream, attribute: str = "age_band") -> DataFrame:
    """Users, visits and purchasing visits per user attribute (the smallest non-NULL value)."""
    bands = cs.users.groupBy("user_id").agg(F.min(attribute).alias(attribute))
    users_per_band = bands.groupBy(attribute).agg(F.count("*").alias("users"))
    # A visit purchases if any of its rows does, whichever cookie sent it; the
    # window spans the few (visit, cookie) rows of one visit.
    act = (
        _visit_cookie_activity(cs)
        .filter(F.col("visit_id").isNotNull())
        .withColumn("_bought", F.bool_or("_bought").over(Window.partitionBy("visit_id")))
    )
    user_visits = (
        act.join(_user_cookies(cs.users), "cookie_id")
        .groupBy("user_id", "visit_id")
        .agg(F.bool_or("_bought").alias("_bought"))
    )
    visits = (
        user_visits.join(bands, "user_id")
        .groupBy(attribute)
        .agg(
            F.count_distinct("visit_id").alias("visits"),
            F.count_distinct(F.when(F.col("_bought"), F.col("visit_id"))).alias("purchasing_visits"),
        )
    )
    out = users_per_band.join(
        visits, users_per_band[attribute].eqNullSafe(visits[attribute]), "left"
    )
    return out.select(
        users_per_band[attribute],
        "users",
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce("purchasing_visits", F.lit(0)).cast("bigint").alias("purchasing_visits"),
    )


def multi_user_visits(cs: Clickstream) -> DataFrame:
    """Visits whose cookies lead to two or more users."""
    vc = cs.events.filter(F.col("visit_id").isNotNull()).select("visit_id", "cookie_id").distinct()
    joined = vc.join(_user_cookies(cs.users), "cookie_id", "left")
    agg = joined.groupBy("visit_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.array_sort(F.collect_set("user_id")).alias("user_ids"),
        F.count_distinct("cookie_id").alias("cookies"),
    )
    return agg.filter(F.col("users") >= 2)
