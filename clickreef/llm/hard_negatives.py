"""Hard negatives for contrastive training: rows of another class that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickreef.llm.corpus import shuffle_partitions, stored

#: Rows that one task compares with the anchors, which pass by in batches.
BLOCK_ROWS = 65_536
#: Below this many rows a block isn't worth a task of its own.
SMALL_BLOCK = 2_048
#: Scores are cut to this size, so that a hundred times a score is still a bigint.
LARGEST_SCORE = 9 * 10**16
#: Scores held at once.
SCORES_AT_ONCE = 4_000_000

PAIR = "anchor_id bigint, score bigint, other_id bigint"


def usable(embedding: Column) -> Column:
    """True for a vector without null, NaN or infinite components; null vectors give false."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows; shorter vectors are filled up with zeros."""
    ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(ends)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(values)) - ends[row]] = values
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of ``a`` and ``b``; beyond 2^53 they are rounded."""
    width = min(a.shape[1], b.shape[1])
    return np.clip(a[:, :width] @ b[:, :width].T, -LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)


def best(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` positions of ``among`` with the highest scores; of equal scores the first positions."""
    if len(among) > count:
        least = np.partition(scores[among], len(among) - count)[len(among) - count]
        among = among[scores[among] >= least]
    return among[np.argsort(-scores[among], kind="stable")[:count]]


def in_window(negative, positive, low: int, high: int):
    return (low * positive <= 100 * negative) & (100 * negative <= high * positive)


def blocks_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each batch of anchors with the block of rows that came before it in the partition, ordered by id."""
    number, parts, block = None, [], None
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
        cuts = np.flatnonzero(np.diff(columns[0]) | np.diff(columns[1])) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
            if low == high:
                continue
            part = [c[low:high] for c in columns]
            vectors = matrix(batch.column(4)[low:high])
            if part[0][0] != number:
                number, parts, block = part[0][0], [], None
            if part[1][0] == 0:
                parts.append((part[2], part[3], vectors))
                continue
            if block is None and parts:
                width = max(p[2].shape[1] for p in parts)
                ids, labels = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
                order = np.argsort(ids, kind="stable")
                filled = np.concatenate([np.pad(p[2], ((0, 0), (0, width - p[2].shape[1]))) for p in parts])
                block, parts = (ids[order], labels[order], filled[order]), []
            step = max(SCORES_AT_ONCE // len(block[0]), 1) if block is not None else len(vectors)
            for at in range(0, len(vectors) if block is not None else 0, step):
                few = slice(at, at + step)
                yield block, part[2][few], part[3][few], vectors[few], batch.column(5)[low:high][few]


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another class within a score window.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; ``anchor`` is a
    condition on them. Components are compared as ``floor(scale * x)``, a
    score is the integer inner product with the anchor, and ties go to the
    smaller ``vec_id``. An anchor's positives are its ``positives`` best other
    rows of the same label. A negative has another label and scores ``low`` to
    ``high`` percent of the positive; the ``negatives`` best are returned, ranked
    from 1.

    Every anchor meets every row: rows are dealt into blocks, and the anchors
    pass by each block. A block sends on only its best positives and the best
    negatives of each window, which are all that can be among the best of the
    whole table. Their scores are shuffled by anchor and sorted by descending
    score, so that a single pass over the stream opens a window at each positive and
    fills it with the negatives that follow. No anchor's rows are held in memory.

    Rows with a null id, label or vector or any null, NaN or infinite component take no
    part. Vectors of different lengths are compared as if filled up with zeros.
    Rows that repeat an id count as further rows, but never as an anchor's own
    positives; a repeated anchor counts once.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = stored(
        vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), whole.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("is_anchor")
        )
    )
    count = rows.count()
    blocks = max(-(-count // BLOCK_ROWS), min(shuffle_partitions(rows), -(-count // SMALL_BLOCK)), 1)
    anchors = rows.where("is_anchor").dropDuplicates(["vec_id"]).drop("is_anchor")

    def met(anchors: DataFrame, find) -> DataFrame:
        """Let ``anchors`` pass by all blocks and return the pairs that ``find`` picks in each."""
        dealt = rows.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("passing"), "vec_id", "label", "vector",
            F.lit(None).cast("array<bigint>").alias("windows"),
        )
        passing = anchors.select(
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("passing"), "vec_id", "label", "vector", "windows"
        )

        def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (ids, labels, block), anchor_ids, anchor_labels, wanted, windows in blocks_of_rows(batches):
                scores = inner_products(wanted, block)
                found = [find(s, ids, labels, a, c, w.as_py()) for s, a, c, w in zip(scores, anchor_ids, anchor_labels, windows)]
                sizes = [len(f) for f in found]
                at = np.concatenate(found).astype(np.int64)
                turn = np.repeat(np.arange(len(found)), sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor_ids[turn]), pa.array(scores[turn, at]), pa.array(ids[at])], ["anchor_id", "score", "other_id"]
                )

        together = dealt.union(passing).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "passing")
        return together.mapInArrow(pairs, PAIR)

    def nearest_of_label(scores, ids, labels, own_id, own_label, _):
        return best(scores, np.flatnonzero((labels == own_label) & (ids != own_id)), positives)

    def below_positives(scores, ids, labels, own_id, own_label, windows):
        other = labels != own_label
        picked = [best(scores, np.flatnonzero(other & in_window(scores, p, low, high)), negatives) for p in set(windows)]
        return np.unique(np.concatenate(picked))

    in_order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    near = met(anchors.withColumn("windows", F.lit(None).cast("array<bigint>")), nearest_of_label)
    near = stored(near.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= positives).drop("place"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("windows"))
    below = met(anchors.join(windows, "vec_id"), below_positives)

    def fill_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, opened = None, []
        for batch in batches:
            out = []
            for own_id, score, negative, other_id in zip(*(c.to_pylist() for c in batch.columns)):
                if own_id != current:
                    current, opened = own_id, []
                if not negative:
                    opened.append([other_id, score, 0])
                    continue
                for window in opened:
                    if window[2] < negatives and in_window(score, window[1], low, high):
                        window[2] += 1
                        out.append((own_id, window[0], window[2], other_id, window[1], score))
            columns = list(zip(*out)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    keys = near.select("anchor_id", "score", F.lit(False).alias("negative"), "other_id").union(
        below.select("anchor_id", "score", F.lit(True), "other_id")
    )
    keys = keys.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "other_id")
    return keys.mapInArrow(
        fill_windows, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    )
