"""Language identification by code lengths from variable-order context trees over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreef.llm.corpus import flat_bytes, fold

#: Most bytes before a byte that its chance depends on.
DEPTH = 4
BLANK = 32
#: Bytes that are scored in one go.
BLOCK = 1 << 20


def letters(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit(""))).cast("binary")


def contexts(values: np.ndarray, ends: np.ndarray, low: int, high: int) -> np.ndarray:
    """Code of each byte from ``low`` to ``high`` with those before it; a text starts after blanks.

    The nearest byte before it comes first in the code, the byte itself last,
    so that codes with a common context lie side by side when sorted.
    """
    begin = max(low - DEPTH, 0)
    here = np.r_[np.full(DEPTH - (low - begin), BLANK, np.uint8), values[begin:high]].astype(np.int64)
    code = here[DEPTH:].copy()
    starts = ends[:-1][np.diff(ends) > 0]
    starts = starts[(starts > low - DEPTH) & (starts < high)] - low
    for back in range(1, DEPTH + 1):
        before = here[DEPTH - back : len(here) - back].copy()
        first = (starts[:, None] + np.arange(back)).ravel()
        before[first[(first >= 0) & (first < len(before))]] = BLANK
        code |= before << 8 * (DEPTH + 1 - back)
    return code


def shortened(code: np.ndarray, depth: int) -> np.ndarray:
    """``code`` with only the nearest ``depth`` bytes before each byte."""
    return code >> 8 * (DEPTH + 1 - depth) << 8 | code & 255


class ContextTree:
    """Bits to code each byte after the bytes before it, from one language's counts.

    A byte not seen after its context escapes to the shorter one, with a chance
    of (different bytes seen) / (bytes seen + different ones); the last resort
    is one of all 256 bytes alike. Only what was seen is stored.
    """

    def __init__(self, code: np.ndarray, count: np.ndarray):
        self.levels = []
        for depth in range(DEPTH, -1, -1):
            seen, place = np.unique(shortened(code, depth), return_inverse=True)
            n = np.bincount(place, count)
            known, first, kinds = np.unique(seen >> 8, return_index=True, return_counts=True)
            size = np.add.reduceat(n, first) + kinds
            bits = np.log2(np.repeat(size, kinds) / n)
            self.levels.append((depth, seen, bits.astype(np.float32), known, np.log2(size / kinds).astype(np.float32)))

    def code_lengths(self, code: np.ndarray) -> np.ndarray:
        """Bits for each of ``code``, which is fastest when sorted."""
        total, left = np.zeros(len(code)), np.arange(len(code))
        for depth, seen, bits, known, escape in self.levels:
            wanted = shortened(code[left], depth)
            at = np.minimum(np.searchsorted(seen, wanted), len(seen) - 1)
            found = seen[at] == wanted
            total[left[found]] += bits[at[found]]
            left, wanted = left[~found], wanted[~found] >> 8
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            total[left] += np.where(known[at] == wanted, escape[at], 0)
        total[left] += 8
        return total


def fit_languages(texts: DataFrame, sample_docs: int = 5000) -> dict[str, ContextTree]:
    """Learn a context tree for each ``lang`` of ``texts`` from at most about ``sample_docs`` rows of that language.

    Rows with a null text or language teach nothing.
    """
    texts = texts.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {row.lang: row["count"] for row in texts.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    langs = sorted(sizes)
    share = F.create_map(*(F.lit(x) for lang in langs for x in (lang, min(sample_docs / sizes[lang], 1.0))))
    place = F.create_map(*(F.lit(x) for k, lang in enumerate(langs) for x in (lang, k)))
    drawn = F.xxhash64("doc_id", F.lit("sample")).bitwiseAND(F.lit(2**31 - 1)) < share[F.col("lang")] * 2**31
    sample = texts.where(drawn).select(place[F.col("lang")].alias("lang"), letters(F.col("text")).alias("text"))

    def context_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ends = flat_bytes(batch.column(1))
            owner = np.repeat(np.asarray(batch.column(0)).astype(np.int64), np.diff(ends))
            for low in range(0, len(values), BLOCK):
                high = min(low + BLOCK, len(values))
                code, n = np.unique(owner[low:high] << 8 * (DEPTH + 1) | contexts(values, ends, low, high), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["code", "n"])

    rows = sample.mapInArrow(context_counts, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    code, n = rows["code"].to_numpy(), rows["n"].to_numpy()
    owner, code = code >> 8 * (DEPTH + 1), code & (1 << 8 * (DEPTH + 1)) - 1
    return {lang: ContextTree(code[owner == k], n[owner == k]) for k, lang in enumerate(langs) if (owner == k).any()}


def identify_languages(docs: DataFrame, folds: int = 4, held_out: int = 2, sample_docs: int = 5000) -> DataFrame:
    """Predict the language of every text as the one whose model codes it shortest.

    Learns from the ``lang`` of rows outside fold ``held_out``, at most about
    ``sample_docs`` of each language; ``docs`` needs ``doc_id``, ``text`` and
    ``lang``. Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the
    predicted language's share of the probability that all models give the
    text. A null text, a text without a letter, and every text when there is
    nothing to learn from gets ``und`` and 0.
    """
    in_fold = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(docs.where(~in_fold), sample_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, trees = list(model.value), list(model.value.values())
        for batch in batches:
            values, ends = flat_bytes(batch.column(3))
            cost = np.zeros((len(langs), batch.num_rows))
            for low in range(0, len(values), BLOCK):
                high = min(low + BLOCK, len(values))
                code, place = np.unique(contexts(values, ends, low, high), return_inverse=True)
                first, last = np.searchsorted(ends, low, "right") - 1, np.searchsorted(ends, high, "left")
                rows = np.arange(first, last)
                rows = rows[ends[rows + 1] > ends[rows]]
                heads = np.maximum(ends[rows], low) - low
                for k, tree in enumerate(trees):
                    cost[k, rows] += np.add.reduceat(tree.code_lengths(code)[place], heads)
            known = np.asarray(batch.column(2)) if langs else np.zeros(batch.num_rows, bool)
            score, best = np.zeros(batch.num_rows), np.zeros(batch.num_rows, int)
            if langs:
                best = cost.argmin(axis=0)
                score = 1 / np.exp2(np.maximum(cost.min(axis=0) - cost, -1000)).sum(axis=0)
            names = pa.array([langs[b] if k else "und" for b, k in zip(best, known)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), names, pa.array(np.where(known, score, 0.0))],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("bigint"), in_fold.alias("held_out"), has_letter.alias("known"), letters(F.col("text")).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, held_out boolean, lang_pred string, score double")
