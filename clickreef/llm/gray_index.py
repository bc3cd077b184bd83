"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreef.llm.components import connected_components
from clickreef.llm.corpus import shuffle_partitions, stored

#: The index compares fingerprints that agree in two of these four blocks of bits.
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
#: Nodes of the index have this many children.
FANOUT = 16
#: Pairs of a query and an index node compared in one go.
FRONTIER = 1 << 20


def shingle_hashes(text: bytes | None, length: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``length`` words; of the whole sequence when it is shorter."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(length))) if len(words) >= length else [words]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(b" ".join(run), 42) for run in runs), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The 64-bit majority of ``hashes``: a bit is set if over half of them set it; 0 for none."""
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes.astype(">u8"), len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``print``, the document's SimHash as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(shingle_hashes(t.as_py(), shingle_words)) for t in batch.column(1)]
            prints = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "print"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id bigint, print bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_levels(codes: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The index over ``codes``, which are sorted by group and Gray rank, from the leaves upward.

    A level is (starts, pattern, mask) of its nodes: the first code below each
    node, the bits that all codes below it share, and which bits those are. The
    last level has one node for each group.
    """
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    starts, shared = np.arange(len(codes)), np.full(len(codes), ~np.uint64(0))
    levels = [(starts, codes, shared)]
    while len(starts) > len(first):
        node_group = np.searchsorted(first, starts, "right") - 1
        at = np.arange(len(starts)) - np.searchsorted(starts, first)[node_group]
        heads = np.flatnonzero(at % FANOUT == 0)
        _, pattern, mask = levels[-1]
        ones, zeros = np.bitwise_and.reduceat(pattern & mask, heads), np.bitwise_and.reduceat(~pattern & mask, heads)
        starts = starts[heads]
        levels.append((starts, ones, ones | zeros))
    return levels


def close_pairs(codes: np.ndarray, group: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``codes`` in one group and at most ``distance`` bits apart, in blocks.

    Each code starts at its group's top node. A node's bits that its parent does
    not share yet add to the differences so far; past ``distance`` the whole
    node is dropped.
    """
    levels = index_levels(codes, group)
    tops = np.searchsorted(levels[-1][0], np.arange(len(codes)), "right") - 1
    work = [(len(levels) - 1, part, tops[part], np.zeros(len(part), np.uint8)) for part in np.array_split(np.arange(len(codes)), len(codes) // FRONTIER + 1)]
    while work:
        level, query, node, apart = work.pop()
        starts, pattern, mask = levels[level]
        if level + 1 < len(levels):
            up = np.searchsorted(levels[level + 1][0], starts[node], "right") - 1
            fresh = mask[node] & ~levels[level + 1][2][up]
        else:
            fresh = mask[node]
        apart = apart + np.bitwise_count((codes[query] ^ pattern[node]) & fresh)
        near = apart <= distance
        query, node, apart = query[near], node[near], apart[near]
        if level == 0:
            yield query[query < node], node[query < node]
            continue
        below = levels[level - 1][0]
        low = np.searchsorted(below, starts[node])
        high = np.searchsorted(below, np.r_[starts, len(codes)][node + 1])
        # a pair is found from its first code, so nodes wholly before the query are left out
        low = np.maximum(low, np.searchsorted(below, query, "right") - 1)
        many = np.maximum(high - low, 0)
        for part in np.array_split(np.arange(len(query)), many.sum() // FRONTIER + 1):
            n = many[part]
            child = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[part], n)
            work.append((level - 1, np.repeat(query[part], n), child, np.repeat(apart[part], n)))


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the classes of ``a`` and ``b`` pairwise; ``label`` points each place to the lowest of its class."""
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(onward := label[label], label):
            label[:] = onward


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links that join all fingerprints at most ``distance`` (up to 2) bits apart.

    ``prints`` has distinct ``print`` values with a number ``node`` for each.
    Two of four 16-bit blocks must agree between such fingerprints, so each one
    is filed under its six pairs of blocks and compared only with those that
    share one. Returns ``a`` and ``b``: within a file the links form a tree,
    as a dense group of n fingerprints would otherwise give n * n links.
    """
    if not 0 <= distance <= BLOCKS - 2:
        raise ValueError(f"distance must be 0 to {BLOCKS - 2}")
    pairs = list(combinations(range(BLOCKS), 2))
    masks = [sum(((1 << BLOCK_BITS) - 1) << BLOCK_BITS * block for block in pair) for pair in pairs]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    filed = prints.select(
        "node", "print",
        F.explode(F.array(*(F.struct(F.lit(k).alias("file"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(signed)))).alias("at"),
    ).select("node", "print", "at.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[np.asarray(c) for c in batch.columns] for batch in batches]
        if not columns:
            return
        node, code, file, key = (np.concatenate(c) for c in zip(*columns))
        code = code.view(np.uint64)
        order = np.lexsort((gray_rank(code), key, file))
        node, code, file, key = node[order], code[order], file[order], key[order]
        group = np.cumsum(np.r_[True, (file[1:] != file[:-1]) | (key[1:] != key[:-1])])
        label = np.arange(len(code))
        for a, b in close_pairs(code, group, distance):
            join_labels(label, a, b)
        tied = np.flatnonzero(label != np.arange(len(code)))
        yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[label[tied]])], ["a", "b"])

    dealt = filed.repartition(shuffle_partitions(prints), "file", "key")
    return dealt.mapInArrow(run, "a bigint, b bigint")


def simhash_classes(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose SimHashes are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Words
    are runs of bytes other than ASCII white space, A-Z lower-cased. Null, empty
    and blank texts have fingerprint zero, which links like any other. Returns
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    lowest document id of the group; one row for each row of ``docs``.
    """
    prints = stored(fingerprints(docs, shingle_words))
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")))
    classes = connected_components(fingerprint_links(distinct, distance))
    classes = distinct.join(classes, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_class(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The document with the lowest id of each group; rows and columns as in ``docs``.

    Documents without an id come after all others, in the order of a hash of
    their text. Rows that share an id, or the text where they have none, count
    as one document and stay or go together.
    """
    highest = F.lit(2**62)
    row_id = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text").bitwiseAND(highest - 1) + highest)
    classes = simhash_classes(docs.select(row_id.alias("doc_id"), "text"), shingle_words, distance)
    kept = classes.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    document = F.col("document")
    rows = docs.select(F.struct(*docs.columns).alias("document"), row_id.alias("row_id"))
    return rows.join(kept, F.col("row_id") == F.col("kept_id"), "left_semi").select(*[document[name].alias(name) for name in docs.columns])
