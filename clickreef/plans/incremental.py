"""Incremental jobs: validated event landing and the daily visit-summary merge."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickreef.functions.text import is_blank
from clickreef.model import EVENT_COLUMNS, Clickstream
from clickreef.operators import visits
from clickreef.plans import visits as plan_visits
from clickreef.session import run_folder
from clickreef.sources.tables import load_clickstream
from clickreef.streaming.events import read_event_stream

# ---------------------------------------------------------------- landing


def validate_events(events: DataFrame, event_types: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a valid row, else why it is quarantined.

    Valid: non-blank visit and cookie, an event time, a known type code and a
    known page.
    """
    types = event_types.select("event_type", F.lit(True).alias("_type_ok"))
    page_ids = pages.select("page_id", F.lit(True).alias("_page_ok"))
    checked = events.join(types, "event_type", "left").join(page_ids, "page_id", "left")
    reasons = F.array_compact(
        F.array(
            F.when(is_blank("visit_id"), F.lit("blank visit_id")),
            F.when(is_blank("cookie_id"), F.lit("blank cookie_id")),
            F.when(F.col("event_time").isNull(), F.lit("missing event_time")),
            F.when(F.col("_type_ok").isNull(), F.lit("unknown event_type")),
            F.when(F.col("_page_ok").isNull(), F.lit("unknown page_id")),
        )
    )
    return checked.select(
        *EVENT_COLUMNS, F.when(F.size(reasons) > 0, F.concat_ws("; ", reasons)).alias("reason")
    )


def run_ingest(
    spark: SparkSession,
    cs: Clickstream,
    source_folder: str,
    out: str,
    once: bool = True,
    file_name: str = "site_events.parquet",
):
    """Land events from ``source_folder`` into ``out/events`` partitioned by event date.

    Runs as a checkpointed stream over the arriving files: valid rows are
    appended to the event table, invalid ones to ``out/quarantine`` with their
    reasons. The file sinks commit each batch exactly once, so a run stopped at
    any point and restarted stores every input row exactly as often as it
    occurs. Repeated rows are kept.
    """
    stream = read_event_stream(spark, source_folder, file_name=file_name)
    checked = validate_events(stream, cs.event_types, cs.pages)
    valid = checked.filter(F.col("reason").isNull()).select(
        *EVENT_COLUMNS, F.to_date("event_time").alias("event_date")
    )
    bad = checked.filter(F.col("reason").isNotNull())
    queries = []
    for df, name, parts in ((valid, "events", ["event_date"]), (bad, "quarantine", [])):
        w = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", os.path.join(out, name))
            .option("checkpointLocation", os.path.join(out, "_checkpoints", name))
        )
        if parts:
            w = w.partitionBy(*parts)
        w = w.trigger(availableNow=True) if once else w
        queries.append(w.start())
    if once:
        for q in queries:
            q.awaitTermination()
    return queries


def ingest_site_events(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "ingest_site_events")
    run_ingest(spark, load_clickstream(spark, folder), folder, out)
    return spark.read.parquet(os.path.join(out, "events")).select(*EVENT_COLUMNS, "event_date")


# ------------------------------------------------------------ daily merge


class VisitSummaryStore:
    """The stored visit summary, kept current by merging daily batches.

    Merge-on-read: each batch is reduced to mergeable per-visit state (sums,
    minimums, unsorted cart entries) and written to its own partition
    ``root/partials/received_day=<day>``. A commit record listing the applied
    days is written after the partitions (``root/_applied``), so the stored
    table -- the merge by ``visit_id`` of the compacted base and every
    committed partition -- never sees half a batch. A batch costs a write of
    its own size, not a rewrite of the whole table.

    Re-applying a committed batch is a no-op; a batch interrupted before its
    commit record is written again (its partition is overwritten, never
    appended). :meth:`compact` folds committed partitions into a new base.
    All bookkeeping goes through Spark, so ``root`` may be on any file system
    Spark writes to.
    """

    def __init__(self, spark: SparkSession, cs: Clickstream, root: str):
        self.spark, self.cs, self.root = spark, cs, root
        self._applied_dir = os.path.join(root, "_applied")
        self._compacted_dir = os.path.join(root, "_compacted")
        self._partials = os.path.join(root, "partials")
        self._bases = os.path.join(root, "base")

    def _records(self, folder: str) -> list[date]:
        try:
            df = self.spark.read.option("recursiveFileLookup", "true").schema("day date").json(folder)
            return sorted(r["day"] for r in df.distinct().collect())
        except AnalysisException:
            return []

    def _record(self, folder: str, days: list[date]) -> None:
        key = f"{days[0].isoformat()}_{days[-1].isoformat()}_{len(days)}"
        rows = self.spark.createDataFrame([(d,) for d in days], "day date")
        rows.coalesce(1).write.mode("overwrite").json(os.path.join(folder, key))

    def applied_days(self) -> list[date]:
        return self._records(self._applied_dir)

    def _base(self, folded: list[date]) -> str:
        return os.path.join(self._bases, f"days={len(folded)}")

    def state(self) -> DataFrame | None:
        """Merged visit state over the base and every committed partition that is not folded into it."""
        applied = self.applied_days()
        folded = self._records(self._compacted_dir)
        parts = [self.spark.read.parquet(self._base(folded))] if folded else []
        pending = sorted(set(applied) - set(folded))
        if pending:
            log = self.spark.read.parquet(self._partials)
            parts.append(
                log.filter(F.col("received_day").isin([F.lit(d) for d in pending])).drop("received_day")
            )
        if not parts:
            return None
        return visits.merge_visit_states(*parts)

    def table(self) -> DataFrame:
        """The stored visit summary after the newest applied batch."""
        return visits.render_visit_state(self.state(), self.cs)

    def apply(self, day: date, batch: DataFrame) -> bool:
        """Merge the events received on ``day`` into the stored summary."""
        if day in self.applied_days():
            return False
        partial = visits.visit_state(self.cs, batch).withColumn("received_day", F.lit(day))
        self._write_partials(partial)
        self._record(self._applied_dir, [day])
        return True

    def apply_backlog(self, events: DataFrame, days: list[date]) -> list[date]:
        """Apply many pending daily batches with one pass over ``events``.

        Every day's partial state is computed in the same job and written to
        its own partition; one commit record then lists all of them.
        """
        todo = sorted(set(days) - set(self.applied_days()))
        if not todo:
            return []
        keyed = events.withColumn("received_day", F.to_date("received_time")).filter(
            F.col("received_day").isin([F.lit(d) for d in todo])
        )
        self._write_partials(visits.visit_state(self.cs, keyed, by=["received_day"]))
        self._record(self._applied_dir, todo)
        return todo

    def _write_partials(self, partial: DataFrame) -> None:
        (
            partial.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("received_day")
            .parquet(self._partials)
        )

    def compact(self) -> date | None:
        """Fold every committed partition into a new base; reads then start from it."""
        applied = self.applied_days()
        if set(applied) - set(self._records(self._compacted_dir)):
            self.state().write.mode("overwrite").parquet(self._base(applied))
            self._record(self._compacted_dir, applied)
        return applied[-1] if applied else None


def received_days(events: DataFrame) -> list[date]:
    """First and last calendar day of ``received_time``, expanded to every day between."""
    bounds = events.agg(
        F.min(F.to_date("received_time")).alias("lo"), F.max(F.to_date("received_time")).alias("hi")
    ).first()
    if bounds is None or bounds["lo"] is None:
        return []
    n = (bounds["hi"] - bounds["lo"]).days
    return [bounds["lo"] + timedelta(days=i) for i in range(n + 1)]


def batch_of(events: DataFrame, day: date) -> DataFrame:
    """The events received on ``day``; arrival-ordered files prune by row-group statistics."""
    lo = F.lit(day.isoformat()).cast("timestamp_ntz")
    hi = F.lit((day + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return events.filter((F.col("received_time") >= lo) & (F.col("received_time") < hi))


def run_upsert(spark: SparkSession, cs: Clickstream, root: str, days: list[date] | None = None) -> DataFrame:
    """Apply every not-yet-applied daily batch in order, resuming after a stop.

    A backlog of days is applied in one pass (:meth:`VisitSummaryStore.apply_backlog`).
    """
    store = VisitSummaryStore(spark, cs, root)
    store.apply_backlog(cs.events, days if days is not None else received_days(cs.events))
    return store.table()


def visit_summary_upsert(spark: SparkSession, folder: str) -> DataFrame:
    cs = load_clickstream(spark, folder)
    return run_upsert(spark, cs, run_folder(spark, "visit_summary_upsert"))


# ----------------------------------------------------------- checking SQL

VISIT_SUMMARY_UPSERT_SQL = plan_visits.VISIT_SUMMARY_CORRECTED_SQL

INGEST_SITE_EVENTS_SQL = """
SELECT e.*, CAST(e.event_time AS DATE) AS event_date
FROM site_events e
WHERE NOT regexp_full_match(coalesce(e.visit_id, ''), '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*')
  AND NOT regexp_full_match(coalesce(e.cookie_id, ''), '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*')
  AND e.event_time IS NOT NULL
  AND e.event_type IN (SELECT event_type FROM event_types)
  AND e.page_id IN (SELECT page_id FROM page_hierarchy)
"""
