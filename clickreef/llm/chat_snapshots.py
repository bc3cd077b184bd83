"""Collapse logged chat snapshots to whole conversations and render them for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chat_markup(role: Column, text: Column) -> Column:
    """One turn in ChatML. Markers that occur inside the text are opened with a space, so they stay plain text."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1|>")
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), plain, F.lit("<|im_end|>\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Keep the conversations that no longer one begins with, and render each as one text.

    A chat service logs a conversation again after every turn, so most logged
    conversations are beginnings of longer ones. Each turn gets a rolling hash
    of all turns up to it (two 64-bit hashes over position, role and text). A
    conversation whose last hash occurs inside a longer one is dropped; of
    identical conversations the lowest ``conv_id`` stays.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Rows repeated
    exactly count once, null turn numbers come last and ties are ordered by role
    and text. A null role renders as ``unknown``, a null text as empty. Rows with
    a null ``conv_id`` form one conversation. Returns ``conv_id``, ``n_turns``,
    ``n_logged`` (identical conversations, itself included) and ``text``.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("place", F.row_number().over(in_order))
    content = ["place", F.isnull("role"), "role", F.isnull("text"), "text"]
    hashed = placed.select(
        "conv_id", "place",
        F.bit_xor(F.xxhash64(*content)).over(so_far).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), *content)).over(so_far).alias("h2"),
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    prefix = ["place", "h1", "h2"]
    beginnings = hashed.where("place < n_turns").select(*prefix).distinct()
    whole = hashed.where("place = n_turns").groupBy(*prefix).agg(
        F.min("conv_id").alias("kept_id"), F.count(F.lit(1)).alias("n_logged")
    )
    kept = whole.join(beginnings, prefix, "left_anti").select("kept_id", F.col("place").alias("n_turns"), "n_logged")
    lines = placed.select("conv_id", F.struct("place", chat_markup(F.col("role"), F.col("text")).alias("line")).alias("turn"))
    lines = lines.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
    return lines.groupBy("conv_id", "n_turns", "n_logged").agg(
        F.array_join(F.array_sort(F.collect_list("turn"))["line"], "").alias("text")
    )
