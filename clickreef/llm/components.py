"""Connected components of a link table, as repeated contraction joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreef.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` (bigint), one row per undirected
    link, in any order and with repeats. Returns ``node`` and ``component``;
    nodes without a link to another node have no row.

    Each pass points every node at its smallest neighbour, follows that pointer
    once more, and joins the links onto the nodes pointed at. Links inside one
    contracted node vanish, so the link table at least halves with each pass.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = None
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        nearest = ends.groupBy(F.col("e.a").alias("node")).agg(F.min("e.b").alias("low"))
        nearest = stored(nearest.select("node", F.least("node", "low").alias("to")))
        onward = nearest.select(F.col("node").alias("to"), F.col("to").alias("next"))
        pointer = stored(nearest.join(onward, "to").select("node", F.col("next").alias("to")))
        if labels is None:
            labels = pointer.select("node", F.col("to").alias("component"))
        else:
            moved = pointer.select(F.col("node").alias("component"), "to")
            labels = stored(
                labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            )
        from_a = pointer.select(F.col("node").alias("a"), F.col("to").alias("ta"))
        from_b = pointer.select(F.col("node").alias("b"), F.col("to").alias("tb"))
        links = links.join(from_a, "a").join(from_b, "b").where("ta <> tb")
        links = stored(links.select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct())
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
