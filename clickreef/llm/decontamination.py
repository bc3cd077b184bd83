"""Find documents that contain benchmark items, with DataFrame functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreef.llm.corpus import sized

#: Words in a shingle; an item with fewer words is one shingle.
SHINGLE_WORDS = 5
#: Largest number of item shingles that is sent to every executor; beyond it the join shuffles.
BROADCAST_SHINGLES = 500_000
#: Bits by which a window's SimHash may differ from its item's. Similarity 0.8 differs by about 10 of 64.
RADIUS = 23


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def shingle_hashes(words: Column, width: Column) -> Column:
    """A hash of each run of ``width`` words; no element when there are fewer."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - width + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))


def simhash(hashed: DataFrame, keys: list[str]) -> DataFrame:
    """The 64-bit SimHash of the ``shingle`` values of each group, as ``print``; repeats weigh more."""
    votes = [F.sum(F.getbit("shingle", F.lit(b)) * 2 - 1).alias(f"bit{b}") for b in range(64)]
    bits = [F.when(F.col(f"bit{b}") > 0, F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(0) for b in range(64)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return hashed.groupBy(*keys).agg(*votes).select(*keys, total.cast("bigint").alias("print"))


def hamming_blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into one block more than ``RADIUS``: within the radius, one block must agree."""
    masks = [sum(1 << b for b in range(k, 64, RADIUS + 1)) for k in range(RADIUS + 1)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.struct(F.lit(k).alias("block"), fingerprint.bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Each document and benchmark item that it contains, word for word or nearly so.

    A document contains an item if some window of it, as long as the item,
    shares ``similarity`` of their five-word shingles (the sum of the smaller
    counts over the sum of the larger ones). Windows are laid wherever one
    shingle of the item occurs in the document. Their SimHashes are looked up
    in blocks among the fingerprints of the items they share a shingle with;
    those within ``RADIUS`` bits are compared shingle by shingle.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; A-Z and other letters match in either case. Null and blank texts
    match nothing. Rows that repeat an id and text count once; different texts
    under one id, or without an id, are items of their own. Returns
    ``doc_id``, ``item_id``, ``start_word`` (0 for the first) and ``similarity``
    of the best window.
    """
    items = benchmark.select("item_id", word_list(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = items.withColumn("item", F.xxhash64(F.isnull("item_id"), "item_id", "words"))
    ids = items.select("item", "item_id")
    items = items.select("*", F.size("words").alias("n_words"), F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("width"))
    marks = items.select("item", "n_words", "width", F.posexplode(shingle_hashes(F.col("words"), F.col("width"))).alias("at", "shingle"))
    widths = [row.width for row in marks.select("width").distinct().collect()]  # at most SHINGLE_WORDS of them
    if marks.count() <= BROADCAST_SHINGLES:
        marks = F.broadcast(marks)

    texts = docs.select(F.col("doc_id"), word_list(F.col("text")).alias("words"))
    found = [
        texts.select("doc_id", F.posexplode(shingle_hashes(F.col("words"), F.lit(w))).alias("place", "shingle")).withColumn("width", F.lit(w))
        for w in widths or [SHINGLE_WORDS]
    ]
    found = reduce(DataFrame.union, found)
    hits = found.join(marks, ["shingle", "width"])
    windows = hits.select("doc_id", "item", "n_words", "width", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start_word")).distinct()
    windows = sized(windows, "benchmark_windows")

    # few documents share a shingle with an item; only their texts are shuffled
    texts = docs.select("doc_id", "text").join(windows.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", word_list(F.col("text")).alias("words"))
    inside = F.slice("words", F.col("start_word") + 1, F.col("n_words"))
    windows = windows.join(texts, "doc_id").select("doc_id", "item", "start_word", "width", F.xxhash64("words").alias("version"), inside.alias("words"))
    key = ["doc_id", "item", "start_word", "version"]
    shingles = windows.select(*key, F.posexplode(shingle_hashes(F.col("words"), F.col("width"))).alias("at", "shingle")).distinct()

    item_blocks = simhash(marks, ["item"]).select("item", F.col("print").alias("item_print"), F.explode(hamming_blocks(F.col("print"))).alias("part"))
    window_blocks = simhash(shingles, key).select(*key, "print", F.explode(hamming_blocks(F.col("print"))).alias("part"))
    close = window_blocks.join(item_blocks, ["item", "part"])
    close = close.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select(*key).distinct()

    item_counts = marks.groupBy("item", "shingle").agg(F.count(F.lit(1)).alias("in_item"))
    item_sizes = marks.groupBy("item").agg(F.count(F.lit(1)).alias("item_size"))
    counts = shingles.join(close, key, "left_semi").groupBy(*key, "shingle").agg(F.count(F.lit(1)).alias("in_window"))
    shared = counts.join(item_counts, ["item", "shingle"], "left").groupBy(*key).agg(
        F.sum("in_window").alias("size"), F.sum(F.least("in_window", F.coalesce("in_item", F.lit(0)))).alias("shared")
    )
    alike = F.col("shared") / (F.col("size") + F.col("item_size") - F.col("shared"))
    scored = shared.join(item_sizes, "item").select("doc_id", "item", "start_word", alike.alias("similarity"))
    best = F.max_by("start_word", F.struct("similarity", -F.col("start_word"))).alias("start_word")
    return scored.where(F.col("similarity") >= similarity).join(ids, "item").groupBy("doc_id", "item_id").agg(best, F.max("similarity").alias("similarity"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item; rows and columns as in ``docs``."""
    leaks = benchmark_matches(docs, benchmark, similarity).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")
