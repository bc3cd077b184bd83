"""Incremental streaming funnel and campaign counts.

Both results are small (one row per product page or per campaign) but depend
on per-visit facts that change as rows arrive: a late purchase moves a visit's
carts from abandoned to bought, and a late earlier event can move a visit to
another campaign. Results are versioned by batch id, so a replayed batch
rebuilds the same version instead of adding twice.

The funnel's stream emits only the *change* of the result per batch, from
Spark's built-in stateful operators (deduplication and a stream-stream join);
``foreachBatch`` adds it to the stored result. The campaign counts are taken
from a log of each visit's start and purchases, which a streaming aggregation
keeps current.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickreef.model import Clickstream
from clickreef.operators.campaigns import attach_campaign
from clickreef.operators.lookups import with_event_names, with_pages
from clickreef.streaming.events import campaign_visit_counts, compact_log, drop_resent, latest_rows

FUNNEL_DELTA = T.StructType(
    [
        T.StructField("page_name", T.StringType()),
        T.StructField("page_views", T.LongType()),
        T.StructField("cart_adds", T.LongType()),
        T.StructField("cart_add_not_purchase", T.LongType()),
        T.StructField("cart_add_purchase", T.LongType()),
    ]
)

FUNNEL_COLUMNS = [f.name for f in FUNNEL_DELTA.fields]


def _delta_rows(df: DataFrame, views, adds, not_bought, bought) -> DataFrame:
    return df.select(
        "page_name",
        *[
            (F.lit(c) if isinstance(c, int) else c).cast("bigint").alias(name)
            for name, c in zip(FUNNEL_COLUMNS[1:], (views, adds, not_bought, bought))
        ],
    )


def funnel_delta_stream(stream: DataFrame, cs: Clickstream) -> DataFrame:
    """Per batch, the change of the corrected funnel, as rows to be summed per page.

    The funnel splits into parts that Spark's own stateful operators keep,
    with no per-visit Python:

    * views and adds are sums of the arriving rows (no state);
    * a (visit, product page) pair counts once as *carted* when its first add
      arrives -- a streaming ``dropDuplicates`` on the pair emits it exactly
      once, as +1 not-purchased;
    * a carted pair moves to *purchased* when it meets a purchase of its
      visit -- a stream-stream inner join of the carted pairs with the
      purchasing visits emits each match exactly once, whichever side arrives
      first, as -1 not-purchased and +1 purchased.

    State is one entry per carted pair and per purchasing visit, kept in the
    JVM state store; a hot visit holds at most one entry per product page.
    Resent copies are removed only for the sums; the pair and buyer
    deduplications absorb them by their own keys.
    Rows without a visit form one pair per page and never purchase, since a
    NULL key never joins.
    """
    v = cs.vocabulary
    name = F.col("event_name")

    def decoded(df: DataFrame) -> DataFrame:
        return with_pages(
            with_event_names(df, cs.event_types, "inner"), cs.pages, columns=["page_name", "product_id"]
        )

    counted = decoded(drop_resent(stream)).filter(F.col("product_id").isNotNull())
    counted = _delta_rows(counted, (name == v.page_view).cast("int"), (name == v.add_to_cart).cast("int"), 0, 0)
    rows = decoded(stream.select("visit_id", "page_id", "event_type"))
    carted = (
        rows.filter(F.col("product_id").isNotNull() & (name == v.add_to_cart))
        .select("visit_id", "page_name")
        .dropDuplicates(["visit_id", "page_name"])
    )
    buyers = (
        rows.filter(name == v.purchase)
        .select(F.col("visit_id").alias("_buyer"))
        .dropDuplicates(["_buyer"])
    )
    bought = carted.join(buyers, carted["visit_id"] == buyers["_buyer"])
    return counted.unionByName(_delta_rows(carted, 0, 0, 1, 0)).unionByName(
        _delta_rows(bought, 0, 0, -1, 1)
    )


def visit_start_stream(stream: DataFrame, cs: Clickstream) -> DataFrame:
    """Per batch, the start and the purchases so far of each touched visit."""
    kept = drop_resent(stream).filter(F.col("visit_id").isNotNull())
    rows = with_event_names(kept.select("visit_id", "event_time", "event_type"), cs.event_types)
    return rows.groupBy("visit_id").agg(
        F.min("event_time").alias("visit_start"),
        F.count_if(F.col("event_name") == cs.vocabulary.purchase).alias("purchase"),
    )


class VersionedResult:
    """A small result table stored as one version per streaming batch id."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark, self.root, self.keys = spark, root, keys

    def _path(self, batch_id: int) -> str:
        return os.path.join(self.root, f"batch_id={batch_id}")

    def _all(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.root)
        except AnalysisException:
            return None

    def before(self, batch_id: int) -> DataFrame | None:
        """The newest stored version older than ``batch_id``.

        A batch runs only after the one before it was written (a failed batch
        is retried under the same id), so that version is read directly and a
        batch costs the same however many versions are stored. Listing every
        version is the fallback, e.g. for a result folder started on a
        checkpoint that had already run batches.
        """
        if batch_id > 0:
            try:
                return self.spark.read.parquet(self._path(batch_id - 1))
            except AnalysisException:
                pass
        stored = self._all()
        if stored is None:
            return None
        older = stored.filter(F.col("batch_id") < batch_id)
        newest = older.agg(F.max("batch_id").alias("batch_id"))
        return older.join(newest, "batch_id").drop("batch_id")

    def add(self, batch_id: int, changes: DataFrame, measures: list[str]) -> None:
        previous = self.before(batch_id)
        merged = changes if previous is None else previous.unionByName(changes)
        total = merged.groupBy(*self.keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
        self.store(batch_id, total)

    def store(self, batch_id: int, total: DataFrame) -> None:
        total.write.mode("overwrite").parquet(self._path(batch_id))

    def latest(self) -> DataFrame:
        stored = self.spark.read.parquet(self.root)
        newest = stored.agg(F.max("batch_id").alias("batch_id"))
        return stored.join(newest, "batch_id").drop("batch_id")


def run_funnel_delta_stream(stream: DataFrame, cs: Clickstream, out: str, checkpoint: str, once: bool = True):
    """Keep the corrected product funnel at ``out`` current, one version per batch."""
    result = VersionedResult(stream.sparkSession, out, ["page_name"])
    measures = FUNNEL_COLUMNS[1:]

    def write_batch(df: DataFrame, batch_id: int) -> None:
        result.add(batch_id, df, measures)

    w = funnel_delta_stream(stream, cs).writeStream.outputMode("append").foreachBatch(write_batch)
    w = w.option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if once else w).start()
    if once:
        q.awaitTermination()
    return result


def run_campaign_delta_stream(
    stream: DataFrame, cs: Clickstream, out: str, checkpoint: str, once: bool = True, compact_every: int = 50
):
    """Keep visits and purchasing visits per campaign of the visit's start current at ``out``.

    The touched visits of each batch are logged in ``out/_visits``, and the
    counts are taken from the newest row of every visit. Every
    ``compact_every`` batches the log is folded into a base.
    """
    spark = stream.sparkSession
    result, log = VersionedResult(spark, out, ["campaign"]), os.path.join(out, "_visits")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(log, f"batch_id={batch_id}"))
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_log(log, spark, ["visit_id"], batch_id)
        labelled = attach_campaign(latest_rows(log, spark, ["visit_id"]), "visit_start", cs.campaigns, inclusive=True)
        result.store(batch_id, campaign_visit_counts(labelled.withColumnRenamed("campaign_name", "campaign")))

    w = visit_start_stream(stream, cs).writeStream.outputMode("update").foreachBatch(write_batch)
    w = w.option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if once else w).start()
    if once:
        q.awaitTermination()
    return result


def without_empty_rows(df: DataFrame, measure: str) -> DataFrame:
    """Drop result rows whose count fell back to zero (e.g. a campaign all of whose visits moved)."""
    return df.filter(F.col(measure) != 0)
