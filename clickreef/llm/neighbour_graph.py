"""Near-duplicate embeddings by NN-descent: neighbours of neighbours are likely neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreef.llm.components import connected_components
from clickreef.llm.corpus import bounded_sample, shuffle_partitions, stored
from clickreef.llm.gray_index import join_labels

#: Vectors compared with one another when the first lists are made.
CHUNK = 64
#: Random orders of all vectors from which the first lists are made.
ORDERS = 8
#: Length of a neighbour list; a list that holds only links doubles.
NEIGHBOURS = 8
#: Most neighbours of one vector that are compared with one another in a pass.
MEETING = 48
#: Vectors of one component that are compared with as many others in a task.
TILE = 1024
PAIRS = "a bigint, b bigint, cosine float"


def matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for v in column), np.float64).reshape(len(column), -1)


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``, the vector scaled to length 1 as packed doubles; null where a vector has no direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for value in batch.column(1):
                vector = np.array(value.as_py() or [], float)  # null components become nan
                largest = np.abs(vector).max(initial=0)
                usable = np.isfinite(vector).all() and largest > 0
                vector = vector / largest if usable else vector
                units.append((vector / np.linalg.norm(vector)).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["vec_id", "unit"])

    return embeddings.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(run, "vec_id bigint, unit binary")


def pair_rows(ids: np.ndarray, units: np.ndarray, threshold: float, best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``best`` other vectors of each one, and links that join all that are linked among them."""
    cosine = units @ units.T
    np.fill_diagonal(cosine, -2)
    near = np.argsort(-cosine, axis=1)[:, : min(best, len(ids) - 1)]
    a, b = np.repeat(np.arange(len(ids)), near.shape[1]), near.ravel()
    linked = np.nonzero(np.triu(cosine >= threshold))
    if len(linked[0]):
        # a spanning set of links: its ends need not be linked directly, so their real cosine is not used
        label = np.arange(len(ids))
        join_labels(label, *linked)
        tied = np.flatnonzero(label != np.arange(len(ids)))
        a, b = np.r_[a, tied], np.r_[b, label[tied]]
        value = np.r_[cosine[a[: -len(tied)], b[: -len(tied)]], np.full(len(tied), 2.0)]
    else:
        value = cosine[a, b]
    return ids[a], ids[b], value.astype(np.float32)


def first_pairs(vectors: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Compare each vector with those beside it in several orders by random directions."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = matrix(batch.column(1))
            for order in range(ORDERS):
                planes = np.random.default_rng((seed, order)).standard_normal((units.shape[1], 24))
                code = (units @ planes > 0) @ (1 << np.arange(24))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(code), order)), pa.array(code), *batch.columns], ["ord", "code", "vec_id", "unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, units = np.asarray(batch.column(2)), matrix(batch.column(3))
            for low in range(0, len(ids), CHUNK):
                rows = pair_rows(ids[low : low + CHUNK], units[low : low + CHUNK], threshold, NEIGHBOURS // 2)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["a", "b", "cosine"])

    place = ["ord", "code", F.xxhash64("vec_id", "ord", F.lit(seed))]
    coded = vectors.mapInArrow(codes, "ord bigint, code bigint, vec_id bigint, unit binary")
    return coded.repartitionByRange(shuffle_partitions(vectors), *place).sortWithinPartitions(*place).mapInArrow(compare, PAIRS)


def nearest_lists(pairs: DataFrame, threshold: float, length: int) -> DataFrame:
    """The nearest neighbours of each vector among ``pairs``; lists full of links keep twice as many."""
    ranked = F.array_sort(F.collect_set(F.struct((-F.col("cosine")).alias("far"), F.col("b").alias("b"))))
    lists = pairs.where("a <> b and cosine <= 1.5").groupBy("a").agg(ranked.alias("near"))
    full = F.coalesce(F.get("near", F.lit(length - 1))["far"] <= -threshold, F.lit(False))
    kept = F.slice("near", 1, F.when(full, 2 * length).otherwise(length))
    return lists.select("a", F.explode(kept).alias("n")).select("a", F.col("n.b").alias("b"), (-F.col("n.far")).cast("float").alias("cosine"))


def neighbours_of_neighbours(lists: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Let the neighbours of each vector meet, in both directions, and compare them with one another."""
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")
    order = F.struct(F.xxhash64("e.a", "e.b").alias("h"), F.col("e.b").alias("b"))
    met = lists.select(ends).groupBy(F.col("e.a").alias("a")).agg(F.slice(F.array_sort(F.collect_set(order)), 1, MEETING).alias("met"))
    met = met.select("a", F.explode("met.b").alias("vec_id")).union(met.select("a", F.col("a").alias("vec_id")))
    groups = met.join(vectors, "vec_id").groupBy("a").agg(F.collect_list(F.struct("vec_id", "unit")).alias("met"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for group in batch.column(0):
                members = group.values
                found.append(pair_rows(np.asarray(members.field("vec_id")), matrix(members.field("unit")), threshold, 3))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b", "cosine"])

    return groups.select("met").mapInArrow(compare, PAIRS)


def audited_links(vectors: DataFrame, threshold: float, sample: int, seed: int) -> DataFrame:
    """All links of about ``sample`` vectors, by comparing them with every vector."""
    chosen = bounded_sample(vectors.withColumn("pick", F.xxhash64("vec_id", F.lit(seed))), "pick", sample).select("vec_id", "unit").collect()
    ids = np.array([row.vec_id for row in chosen])
    asked = np.frombuffer(b"".join(row.unit for row in chosen), np.float64).reshape(max(len(ids), 1), -1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, query = np.nonzero(matrix(batch.column(1)) @ asked.T >= threshold if len(ids) else np.zeros((0, 0)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[query].astype(np.int64)), pa.array(np.asarray(batch.column(0))[row])], ["a", "b"])

    return vectors.mapInArrow(compare, "a bigint, b bigint").where("a <> b")


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Exact number of rows that each vector links with in its component, in tiles of bounded size.

    ``members`` has ``vec_id``, ``unit``, ``copies`` (rows with this vector) and
    ``component``. A component of many tiles is compared tile by tile, so that
    no task holds it whole. A vector's own rows are not counted.
    """
    sizes = members.groupBy("component").agg((F.count(F.lit(1)) / TILE).cast("int").alias("last"))
    tiled = members.join(sizes, "component").withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("last") + 1).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    asking = tiled.select("component", "tile", other, "vec_id", "unit", "copies", F.lit(True).alias("asks"))
    asked = tiled.select("component", F.col("tile").alias("other"), F.explode(F.sequence(F.lit(0), F.col("last"))).alias("tile"), "vec_id", "unit", "copies", F.lit(False).alias("asks"))

    def count(tile: pa.Table) -> pa.Table:
        asks = tile["asks"].to_numpy()
        units, ids = matrix(tile["unit"].combine_chunks()), tile["vec_id"].to_numpy()
        linked = units[asks] @ units[~asks].T >= threshold
        linked &= ids[asks][:, None] != ids[~asks][None, :]
        return pa.table({"vec_id": ids[asks], "n": linked @ tile["copies"].to_numpy()[~asks]})

    # dealt by tile: after the join, all tiles of a component would otherwise stay in one task
    pairs = asking.unionByName(asked).repartition("component", "tile", "other").groupBy("component", "tile", "other").applyInArrow(count, "vec_id bigint, n bigint")
    return pairs.groupBy("vec_id").agg(F.sum("n").alias("n_links"))


def linked_groups(distinct: DataFrame, threshold: float, passes: int, recall: float, audit: int) -> DataFrame:
    """``key``, ``n_links`` and ``component`` of different vectors of one length.

    ``distinct`` has ``key``, ``vec_id``, ``unit`` and ``copies``, the number of rows with this vector.
    """
    vectors = distinct.select("vec_id", "unit")
    links, pairs, seed = None, None, 0
    while True:
        fresh = stored(first_pairs(vectors, threshold, seed))
        found = fresh.where(F.col("cosine") >= threshold).select("a", "b")
        links = found if links is None else links.union(found)
        pairs = fresh if pairs is None else pairs.union(fresh)
        for step in range(passes):
            lists = stored(nearest_lists(pairs, threshold, NEIGHBOURS << step))
            fresh = stored(neighbours_of_neighbours(lists, vectors, threshold))
            links = links.union(fresh.where(F.col("cosine") >= threshold).select("a", "b"))
            pairs = lists.union(fresh)
        classes = stored(connected_components(links))
        truth = stored(audited_links(vectors, threshold, audit, seed))
        ends = [classes.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab"]
        together = truth.join(ends[0], "a", "left").join(ends[1], "b", "left")
        shares = together.groupBy("a").agg(F.avg(F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False)).cast("int")).alias("share"))
        share, least = shares.agg(F.avg("share"), F.min("share")).first()
        if share is None or share >= recall:
            break
        links, seed = links.union(truth), seed + 1
    if share is not None and least < 1:
        known = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
        classes = stored(connected_components(known.union(truth)))
    members = distinct.join(classes, F.col("vec_id") == F.col("node")).select("vec_id", "unit", "copies", "component")
    counted = count_links(members, threshold)
    groups = distinct.select("key", "vec_id", "copies").join(classes.withColumnRenamed("node", "vec_id"), "vec_id", "left").join(counted, "vec_id", "left")
    return groups.select("key", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))


def link_embeddings(embeddings: DataFrame, threshold: float = 0.9, passes: int = 3, recall: float = 0.99, audit: int = 500) -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more and group what is linked.

    Neighbour lists start from vectors that lie side by side in random orders.
    In each of ``passes``, the neighbours of every vector are compared with one
    another and the lists keep the nearest. Then about ``audit`` vectors are
    compared with all others, and the links found join the rest. Unless the
    search had put ``recall`` of a vector's links in its component, on average
    over the audited vectors that have links, it goes on from new random orders.
    Each vector counts alike there, so a large group can't hide that small ones
    are missed. Finally each vector's links are counted exactly in its
    component. Exact copies take part as one vector until then.

    ``embeddings`` needs ``vec_id`` and ``embedding``. Vectors that are null,
    empty, zero or hold a null or non-finite component link with nothing.
    Vectors of different lengths don't link with one another; each length is
    searched by itself. Rows that repeat an id count once. Returns ``vec_id``,
    ``n_links``, ``component_id`` (lowest id that links lead to) and ``kept``
    (whether that is the vector itself).
    """
    units = stored(unit_vectors(embeddings).groupBy("vec_id").agg(F.max("unit").alias("unit")))
    usable = units.where("unit is not null").withColumn("key", F.md5("unit"))
    distinct = stored(usable.groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.max("unit").alias("unit"), F.count(F.lit(1)).alias("copies")))
    size = F.length("unit")
    several = [row["size"] for row in distinct.groupBy(size.alias("size")).count().where("count > 1").orderBy("size").collect()]
    groups = distinct.where(~size.isin(several)).select("key", (F.col("copies") - 1).alias("n_links"), F.col("vec_id").alias("component"))
    for bytes_each in several:
        groups = groups.union(linked_groups(distinct.where(size == bytes_each), threshold, passes, recall, audit))
    result = units.select("vec_id", F.md5("unit").alias("key")).join(groups, "key", "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
