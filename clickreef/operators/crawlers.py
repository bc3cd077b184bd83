"""Find automated visits and take them out of the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreef.functions.text import is_blank


def event_counts(events: DataFrame, visits: DataFrame, parts: int = 64) -> DataFrame:
    """Distinct event ids of each of ``visits``, in ``parts`` that add up, as a crawler's events can be too many for one task."""
    spread = visits.select("visit_id", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    keyed = events.select("visit_id", "event_id", F.pmod(F.xxhash64("event_id"), F.lit(parts)).cast("int").alias("part"))
    return keyed.join(spread, ["visit_id", "part"]).groupBy("visit_id", "part").agg(F.count_distinct("event_id").alias("events"))


def crawler_visits(events: DataFrame, most_events: int = 1000, most_hours: float = 24) -> DataFrame:
    """Visits with over ``most_events`` events or lasting over ``most_hours`` hours, and the limits they broke.

    Only visits with that many rows at all have their distinct event ids counted. Blank visit ids stand for no single visit.
    """
    named = events.where(~is_blank("visit_id")).select("visit_id", "event_id", "event_time")
    visits = named.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")
    )
    long = F.col("last_event") > F.col("first_event") + F.expr(f"INTERVAL '{int(most_hours * 3600)}' SECOND")
    suspects = visits.where((F.col("rows") > most_events) | long)
    ids = event_counts(named, suspects).groupBy("visit_id").agg(F.sum("events").alias("events"))
    busy = F.col("events") > most_events
    broken = F.concat_ws(", ", F.when(busy, f"over {most_events} events"), F.when(long, f"over {most_hours:g} hours"))
    return suspects.join(ids, "visit_id").where(busy | long).select("visit_id", "events", "first_event", "last_event", broken.alias("limit_broken"))


def without_visits(events: DataFrame, visits: DataFrame) -> DataFrame:
    """The rows of ``events`` outside ``visits``; rows without a visit stay."""
    return events.join(visits.select("visit_id"), "visit_id", "left_anti").select(*events.columns)
