"""Mix document sources to target weights with weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickreef.llm.corpus import WORD, stored

#: Rows of a source that one task puts in order; longer sources are cut into this many at a time.
ROWS_PER_SLOT = 512


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget_share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """Each source's share of the budget, in words.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null
    last, take the ``weights`` in turn. The budget is ``budget_share`` of all
    words. A source gets at most ``repeats`` times its own size; what it can't
    use is shared among the others by weight. Returns ``source``,
    ``source_size`` and ``target``. The windows here see one row per source.
    """
    every = Window.partitionBy(F.lit(0))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last()))
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank - 1) % len(weights) + 1))
    weighed = weighed.withColumn("most", F.col("source_size") * F.lit(float(repeats)))
    # Water level: budget per unit of weight once the sources below it are full. It is the
    # highest of the levels that arise as sources fill up from the least room per weight.
    filling = every.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    below = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * budget_share - F.coalesce(F.sum("most").over(below), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onward))
    level = F.max("level").over(every)
    return levels.select("source", "source_size", F.least(F.col("most"), level * F.col("weight")).alias("target"))


def mix_schedule(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget_share: float = 1.5, repeats: int = 2, seed: int = 7
) -> DataFrame:
    """The copies of documents that a mix of all sources takes, with their virtual finish times.

    Every source is shuffled by a hash and served in that order, up to
    ``repeats`` times over. A copy's virtual finish time is the source's words
    served so far divided by its target, so all sources run out of budget at
    time 1. The copy in service at that moment is taken if over half of it has
    been served, which leaves a source within half a document of its target.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Null and blank texts
    have size 0 and are never taken; a null source is a source of its own.
    Returns one row per document and possible copy: ``doc_id``, ``size``,
    ``source_size``, ``target``, ``copy``, ``finish`` and ``taken`` (boolean).
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sized, weights, budget_share, repeats)
    slots = sized.count() // ROWS_PER_SLOT + 1
    copies = sized.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("copy"))
    copies = copies.withColumn("place", F.xxhash64("doc_id", "copy", F.lit(seed)))
    copies = copies.withColumn("slot", F.pmod("place", F.lit(slots)))
    # Running total in two steps: whole slots first, then the rows of each slot.
    earlier = Window.partitionBy("source", "copy").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = copies.groupBy("source", "copy", "slot").agg(F.sum("size").alias("words"))
    starts = starts.select("source", "copy", "slot", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    starts = starts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    within = Window.partitionBy("source", "copy", "slot").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = copies.withColumn("served", F.sum("size").over(within))
    same = [placed[c].eqNullSafe(starts[c]) for c in ("source", "copy", "slot")]
    served = F.col("served") + F.col("before") + F.col("source_size") * placed["copy"]
    return placed.join(starts, same).select(
        "doc_id", "size", "source_size", "target", placed["copy"],
        F.when(F.col("target") > 0, served / F.col("target")).alias("finish"),
        ((F.col("size") > 0) & (served - F.col("size") / 2 <= F.col("target"))).alias("taken"),
    )


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``,
    one row per document id (rows that repeat an id are summed).
    """
    taken = F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken")
    first = F.col("copy") == 0
    return mix_schedule(docs).groupBy("doc_id").agg(
        F.sum(F.when(first, F.col("size"))).alias("size"), F.max("source_size").alias("source_size"),
        F.max("target").alias("target"), taken,
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed training set: ``docs`` in order of virtual finish time, repeated documents repeated.

    Adds ``copy`` (0 for a document's first appearance) and ``finish`` to the
    columns of ``docs``; a column of ``docs`` with one of these names is replaced.
    Rows that repeat an id, or have none, are documents of their own.
    """
    rows = docs.drop("copy", "finish")
    # Rows with equal keys are alike in all that the schedule reads, so any of them can take any of their places.
    key = F.xxhash64("doc_id", "source", F.coalesce("text", F.lit("")))
    plan = mix_schedule(docs.select(key.alias("doc_id"), "source", "text")).where("taken")
    places = plan.groupBy(F.col("doc_id").alias("key"), "copy").agg(F.sort_array(F.collect_list("finish")).alias("finish"))
    places = places.groupBy("key").agg(F.collect_list(F.struct("copy", "finish")).alias("places"))
    document = F.col("document")
    placed = rows.select(key.alias("row_key"), F.struct(*rows.columns).alias("document")).join(places, F.col("row_key") == F.col("key"))
    alike = Window.partitionBy("row_key").orderBy("row_key")
    placed = placed.withColumn("number", F.row_number().over(alike)).select("document", "number", F.explode("places").alias("place"))
    placed = placed.withColumn("finish", F.get(F.col("place.finish"), F.col("number") - 1)).where("finish is not null")
    placed = placed.orderBy("finish", document["doc_id"])
    return placed.select(*[document[name].alias(name) for name in rows.columns], "place.copy", "finish")
