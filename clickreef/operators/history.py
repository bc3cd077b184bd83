"""Month-end figures that stay as they were known when the month was closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickreef.functions.metrics import percent
from clickreef.model import Clickstream
from clickreef.operators.lookups import with_event_names

SCORECARD_SCHEMA = T.StructType(
    [
        T.StructField("month_start", T.DateType()),
        T.StructField("visits", T.LongType()),
        T.StructField("users", T.LongType()),
        T.StructField("cart_visits", T.LongType()),
        T.StructField("purchasing_visits", T.LongType()),
        T.StructField("purchase_rate", T.DoubleType()),
    ]
)


def month_of(time: Column) -> Column:
    return F.to_date(F.date_trunc("month", time))


def close_of(month_start: Column, grace_days: int) -> Column:
    """The moment a month closes: midnight, ``grace_days`` days after its end."""
    return F.date_add(F.add_months(month_start, 1), grace_days).cast("timestamp_ntz")


def monthly_scorecards(cs: Clickstream, grace_days: int = 2, stored: DataFrame | None = None) -> DataFrame:
    """The key figures of every closed month that ``stored`` doesn't have yet.

    A month is closed once an event was received at or after its close, and
    its figures use only the events received before. Events are reduced to one row
    for each month, visit and cookie before anything is counted.
    """
    v = cs.vocabulary
    now = cs.events.agg(F.max("received_time").alias("now"))
    events = cs.events.select("visit_id", "cookie_id", "event_type", "received_time", month_of(F.col("event_time")).alias("month_start"))
    in_time = events.where(F.col("received_time") < close_of(F.col("month_start"), grace_days))
    named = with_event_names(in_time, cs.event_types)
    reduced = named.groupBy("month_start", "visit_id", "cookie_id").agg(
        F.coalesce(F.bool_or(F.col("event_name") == v.add_to_cart), F.lit(False)).alias("cart"),
        F.coalesce(F.bool_or(F.col("event_name") == v.purchase), F.lit(False)).alias("bought"),
    )
    visits = reduced.groupBy("month_start", "visit_id").agg(F.bool_or("cart").alias("cart"), F.bool_or("bought").alias("bought"))
    known = F.col("visit_id").isNotNull()
    counts = visits.groupBy("month_start").agg(
        F.count("visit_id").alias("visits"),
        F.count_if(known & F.col("cart")).alias("cart_visits"),
        F.count_if(known & F.col("bought")).alias("purchasing_visits"),
    )
    accounts = cs.users.select("cookie_id", "user_id").distinct()
    users = reduced.select("month_start", "cookie_id").distinct().join(accounts, "cookie_id")
    users = users.groupBy("month_start").agg(F.count_distinct("user_id").alias("users"))
    closed = counts.join(now, F.col("now") >= close_of(F.col("month_start"), grace_days))
    if stored is not None:
        closed = closed.join(stored.select("month_start"), "month_start", "left_anti")
    return closed.join(users, "month_start", "left").select(
        "month_start", "visits", F.coalesce("users", F.lit(0).cast("bigint")).alias("users"), "cart_visits", "purchasing_visits",
        percent("purchasing_visits", "visits").alias("purchase_rate"),
    )
