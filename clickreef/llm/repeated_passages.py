"""Remove passages that occur more than once in a corpus, by sorting suffixes with hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickreef.llm.corpus import stored

#: Bytes of the runs that mark places in a text where suffixes are compared.
MARK = 64
#: Base of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of a text that are hashed in one go.
SEGMENT = 1 << 15
#: Most contexts of one mark that are sorted in one task; more are sorted over the whole cluster.
TOGETHER = 2048


@cache
def power_table(base: int, bits: int) -> np.ndarray:
    table = np.full(1 << bits, base, np.uint64)
    table[0] = 1
    return np.cumprod(table)


def powers(base: int, n: int) -> np.ndarray:
    return power_table(base, n.bit_length())[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all 64 bits."""
    values = values.copy()
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values ^= values >> np.uint64(33)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(33)
    return values


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.empty(blocks * width, np.uint64)
    padded[: len(values)], padded[len(values) :] = values, np.iinfo(np.uint64).max
    padded = padded.reshape(blocks, width)
    onward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(backward[:last], onward[width - 1 : width - 1 + last])


class Marks:
    """Places of a text, chosen by content, such that every ``length`` bytes hold one; with hashes of what is around them.

    Two equal runs of ``length`` bytes have a mark at the same place in them,
    so only texts around equal marks need comparing. A run belongs to one mark
    alone: the one with from ``near`` to ``far`` bytes of the run before it.
    """

    def __init__(self, text: bytes, length: int):
        self.before, codes = length - MARK, np.frombuffer(text, np.uint8)
        at, near, far = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        key, context = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for low in range(0, len(codes) - length + 1, SEGMENT):
            # one segment, with what its marks can reach on either side
            begin, end = max(low - length, 0), min(low + SEGMENT + 2 * length, len(codes))
            part = codes[begin:end].astype(np.uint64) + np.uint64(1)
            back = powers(INVERSE, len(part) + 1)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * powers(BASE, len(part)), out=sums[1:])
            grams = mixed((sums[MARK:] - sums[:-MARK]) * back[: len(part) - MARK + 1])
            first, last = low - begin, min(low + SEGMENT, len(codes) - length + 1) - begin
            reach = grams[first : last + length - MARK]
            place = np.arange(len(reach), dtype=np.uint64)
            least = window_minimum(reach >> np.uint64(24) << np.uint64(24) | place, length - MARK + 1)
            # the place of the least never moves back
            new = np.ones(len(least), bool)
            np.not_equal(least[1:], least[:-1], out=new[1:])
            found = (least[new] & np.uint64((1 << 24) - 1)).astype(np.int64) + first
            left = np.minimum(found + begin, self.before)
            right = np.minimum(len(codes) - begin - found, length)
            around = (sums[found + right] - sums[found - left]) * back[found - left]
            at.append(found + begin)
            opens = np.flatnonzero(new)
            far.append(found + begin - low - opens)
            near.append(found + begin - low - np.r_[opens[1:], len(new)] + 1)
            key.append(grams[found])
            context.append(mixed(around + mixed((left * 4096 + right).astype(np.uint64))))
        self.at, keep = np.unique(np.concatenate(at), return_index=True)
        self.key, self.context = (np.concatenate(x)[keep].view(np.int64) for x in (key, context))
        # a mark of two segments is listed twice, with its foremost runs first
        again = np.r_[keep[1:], sum(map(len, at))][: len(keep)] - 1
        self.far, self.near = np.concatenate(far)[keep], np.concatenate(near)[again]
        self.left = np.minimum(self.at, self.before)
        self.right = np.minimum(len(codes) - self.at, length)


class Contexts:
    """Texts around equal marks, grouped by mark, compared by prefix hashes; ``rows`` has the columns left, right, near and far."""

    def __init__(self, group: np.ndarray, rows: pa.RecordBatch | pa.Table):
        self.group, self.near, self.far = group, np.asarray(rows["near"]), np.asarray(rows["far"])
        left, right = rows["left"].to_pylist(), rows["right"].to_pylist()
        self.sides = [self.hashed([x[::-1] for x in left]), self.hashed(right)]

    @staticmethod
    def hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        width = int(size.max(initial=0)) + 1
        codes = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(len(texts), width)
        sums = np.zeros((len(texts), width + 1), np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(BASE, width), axis=1, out=sums[:, 1:])
        return codes, size, sums

    def common(self, side: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of ``a`` and ``b`` on one side, by binary search over prefix hashes."""
        _, size, sums = self.sides[side]
        low, high = np.zeros(len(a), np.int64), np.minimum(size[a], size[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = sums[a, middle] == sums[b, middle]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def precedes(self, side: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the text of ``a`` sorts before that of ``b``; equal ones go by their number."""
        codes, size, _ = self.sides[side]
        shared = self.common(side, a, b)
        ends_a, ends_b = shared == size[a], shared == size[b]
        here = np.where(ends_a, -1, codes[a, shared].astype(int)) - np.where(ends_b, -1, codes[b, shared].astype(int))
        return np.where(here == 0, a < b, here < 0)

    def order(self, side: int) -> np.ndarray:
        """Mergesort of the texts within each group; runs of all groups are merged at once."""
        n = len(self.group)
        first = np.flatnonzero(np.r_[True, self.group[1:] != self.group[:-1]])
        start = first[np.searchsorted(first, np.arange(n), "right") - 1]
        end = np.r_[first[1:], n][np.searchsorted(first, np.arange(n), "right") - 1]
        order, width = np.arange(n), 1
        while n and width < (end - start).max():
            place = np.arange(n)
            run = (place - start) // width
            own = start + run * width
            other = start + (run ^ 1) * width
            low, high = np.minimum(other, end), np.minimum(other + width, end)
            floor = low.copy()
            while (low < high).any():
                open_ = np.flatnonzero(low < high)
                middle = (low[open_] + high[open_]) // 2
                before = self.precedes(side, order[middle], order[open_])
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            merged = np.empty(n, np.int64)
            merged[np.minimum(own, other) + (place - own) + (low - floor)] = order
            order, width = merged, 2 * width
        return order

    def shared_outside(self, side: int) -> np.ndarray:
        """The most that each text can share with one outside, when these texts are a stretch of a longer sorted list.

        Whatever shares more with a text outside shares it with the first or the last one here too.
        """
        most, rows = np.zeros(len(self.group), np.int64), np.arange(len(self.group))
        for end in (0, len(rows) - 1):
            shared = self.common(side, rows, np.full(len(rows), end))
            most = np.maximum(most, np.where(self.group == self.group[end], shared, 0))
        return most

    def most_shared(self, side: int, part_of_more: bool = False) -> np.ndarray:
        """The most that each text shares with any other of its group: no other shares more than a sorted neighbour.

        When these texts are ``part_of_more``, a stretch of a longer sorted
        list, the first and the last one may share all they have with a text
        outside.
        """
        order, size = self.order(side), self.sides[side][1]
        before, after = order[:-1], order[1:]
        shared = np.where(self.group[before] == self.group[after], self.common(side, before, after), 0)
        most = np.zeros(len(order), np.int64)
        np.maximum.at(most, before, shared)
        np.maximum.at(most, after, shared)
        if part_of_more:
            most[order[[0, -1]]] = size[order[[0, -1]]]
        return most


class Windows:
    """All runs of ``length`` bytes that belong to the marks and may occur twice, given the most each text shares on either side."""

    def __init__(self, contexts: Contexts, back: np.ndarray, on: np.ndarray, length: int):
        self.contexts, self.length = contexts, length
        back = np.minimum(back, contexts.far)
        count = np.maximum(back - np.maximum(length - on, contexts.near) + 1, 0)
        self.row = np.repeat(np.arange(len(count)), count)
        self.before = np.repeat(back + np.cumsum(count) - count, count) - np.arange(count.sum())
        (_, _, left), (_, _, right) = contexts.sides
        place = (contexts.group[self.row] * 1024 + self.before).astype(np.uint64)
        code = mixed(left[self.row, self.before] + mixed(right[self.row, length - self.before] + mixed(place)))
        self.order = np.argsort(code)
        code = code[self.order]
        self.first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]][: len(code)])
        self.times = np.diff(np.r_[self.first, len(code)])

    def extents(self) -> tuple[np.ndarray, np.ndarray]:
        """How far before and after its mark each text belongs to a run found twice."""
        one = np.repeat(self.order[self.first], self.times)
        other = np.repeat(self.order[np.minimum(self.first + 1, max(len(self.order) - 1, 0))], self.times)
        partner = np.empty(len(self.order), np.int64)
        partner[self.order] = np.where(self.order == one, other, one)
        twice = np.empty(len(self.order), bool)
        twice[self.order] = np.repeat(self.times > 1, self.times)
        left = np.flatnonzero(twice)
        while True:
            # windows of a text are listed from the foremost to the last
            _, foremost = np.unique(self.row[left], return_index=True)
            last = np.r_[foremost[1:], len(left)][: len(foremost)] - 1
            ends = np.unique(np.r_[foremost, last])
            false = ends[~self.equal(left[ends], partner[left[ends]])]
            if not len(false):
                break
            left = np.delete(left, false)
        back, on = np.zeros((2, len(self.contexts.group)), np.int64)
        back[self.row[left[foremost]]] = self.before[left[foremost]]
        on[self.row[left[last]]] = self.length - self.before[left[last]]
        return back, on

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the bytes behind equal hashes are equal."""
        sound = np.ones(len(a), bool)
        for side, size in ((0, self.before[a]), (1, self.length - self.before[a])):
            codes = self.contexts.sides[side][0]
            for part in np.array_split(np.arange(len(a)), len(a) // 4096 + 1):
                differs = codes[self.row[a[part]]] != codes[self.row[b[part]]]
                sound[part] &= ~(differs & (np.arange(codes.shape[1]) < size[part, None])).any(axis=1)
        return sound


def marked(texts: DataFrame, length: int) -> DataFrame:
    """Each different mark and context of each text, how often the text has it (1 or 2), and one place.

    ``place`` holds the mark's offset and, in 10 bits each, ``near``, ``far`` and the bytes that follow up to ``length``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, version, text in zip(np.asarray(batch.column(0)), np.asarray(batch.column(1)), batch.column(2)):
                text = text.as_py()
                if len(text) >= length:
                    marks = Marks(text, length)
                    _, one, n = np.unique(marks.context, return_index=True, return_counts=True)
                    found.append((np.full(len(one), doc), np.full(len(one), version), marks.key[one], marks.context[one], np.minimum(n, 2), ((marks.at << 10 | marks.near) << 10 | marks.far)[one] << 10 | marks.right[one]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], names)

    names = ["doc_id", "version", "key", "context", "n", "place"]
    return texts.mapInArrow(run, ", ".join(f"{name} bigint" for name in names))


def shared_extents(texts: DataFrame, marks: DataFrame, length: int, together: int) -> DataFrame:
    """For each context: how many bytes before and after its mark belong to a repeated run."""
    contexts = marks.groupBy("key", "context").agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "version", "place")).alias("one"))
    same = Window.partitionBy("key")
    contexts = contexts.select(
        "key", "context", "n", "one.*", F.count(F.lit(1)).over(same).alias("kinds"),
        F.sum("n").over(same).alias("uses"), F.min("n").over(same).alias("rarest"),
    )
    contexts = stored(contexts.where("uses > 1"))
    at = F.shiftright("place", 30)
    near, far, after = (F.shiftright("place", bits).bitwiseAND(F.lit(1023)) for bits in (20, 10, 0))
    before = F.least(at, F.lit(length - MARK))
    repeated = contexts.where("n > 1").select("key", "context", before.alias("back"), after.alias("on"))

    # one text for each context of the marks that have several
    texts = contexts.where("kinds > 1 and rarest = 1").join(texts, ["doc_id", "version"]).select(
        "key", "context", "kinds", near.alias("near"), far.alias("far"),
        F.substring("text", at - before + 1, before).alias("left"), F.substring("text", at + 1, after).alias("right"),
    )
    # a mark in many contexts is mostly part of a short common phrase, which is too short to remove. Of any run of
    # ``length`` bytes around it, one of these two stretches is a part, so only texts that share a stretch are compared.
    step = (length - MARK + 1) // 2
    stretches = []
    for low, high in ((0, step), (step, length - MARK)):
        held = (F.length("left") >= low) & (F.length("right") >= length - high) & (F.col("near") <= high) & (F.col("far") >= low)
        shared = F.xxhash64(F.lit(low), F.substring("left", F.length("left") - low + 1, F.lit(low)), F.substring("right", F.lit(1), F.lit(length - high)))
        stretches.append(F.when(held, F.struct(shared.alias("part"), F.greatest("near", F.lit(low)).alias("near"), F.least("far", F.lit(high)).alias("far"))))
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("part"), "near", "far"))
    part = F.explode(F.when(F.col("kinds") <= together, whole).otherwise(F.array_compact(F.array(*stretches))))
    texts = texts.select("key", "context", "left", "right", part.alias("in")).select("key", "context", "left", "right", "in.*")
    texts = texts.withColumn("alike", F.count(F.lit(1)).over(Window.partitionBy("key", "part"))).where("alike > 1")
    few = compared_together(texts.where(F.col("alike") <= together), length)
    many = compared_across(texts.where(F.col("alike") > together), length)
    return repeated.union(few.union(many).groupBy("key", "context").agg(F.max("back").alias("back"), F.max("on").alias("on")))


def compared_together(texts: DataFrame, length: int) -> DataFrame:
    """Extents of the repeated runs in groups that fit in one task."""
    groups = texts.groupBy("key", "part").agg(F.collect_list(F.struct("context", "left", "right", "near", "far")).alias("texts"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in bounded_runs(batch.column(1), 4096):
                keys, lists = batch.column(0)[low:high], batch.column(1)[low:high]
                rows, group = pa.RecordBatch.from_struct_array(lists.flatten()), np.repeat(np.arange(high - low), lists.value_lengths())
                contexts = Contexts(group, rows)
                back, on = Windows(contexts, contexts.most_shared(0), contexts.most_shared(1), length).extents()
                hit = np.flatnonzero(back + on)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.asarray(keys)[group[hit]]), rows["context"].take(pa.array(hit)), pa.array(back[hit]), pa.array(on[hit])],
                    ["key", "context", "back", "on"],
                )

    return groups.select("key", "texts").mapInArrow(compare, "key bigint, context bigint, back bigint, on bigint")


def compared_across(texts: DataFrame, length: int) -> DataFrame:
    """Extents of the repeated runs in groups of any size.

    The cluster sorts the texts before the marks, then those after them. Sorted
    neighbours tell how much a text can share on either side, which leaves few
    runs that may be repeated. Tasks settle the runs they hold twice. Only runs
    that a task's first or last text shares on one side can occur in another
    task too; those are counted over all tasks by a 128-bit digest.
    """

    def grouped(batch: pa.RecordBatch) -> Contexts:
        key, part = np.asarray(batch["key"]), np.asarray(batch["part"])
        group = np.cumsum(np.r_[False, (key[1:] != key[:-1]) | (part[1:] != part[:-1])])
        return Contexts(group, batch)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            most = grouped(batch).most_shared(0, part_of_more=True)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(most)], [*batch.schema.names, "most"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            contexts = grouped(batch)
            windows = Windows(contexts, np.asarray(batch["most"]), contexts.most_shared(1, part_of_more=True), length)
            back, on = windows.extents()
            hit = np.flatnonzero(back + on)
            one = windows.order[windows.first]
            elsewhere = length - windows.before[one] <= contexts.shared_outside(1)[windows.row[one]]
            one, held = one[elsewhere], windows.times[elsewhere]
            row, before = windows.row[one], windows.before[one]
            left, right = batch["left"], batch["right"]
            runs = [blake2b(left[r].as_py()[-b:] * (b > 0) + right[r].as_py()[: length - b], digest_size=16).digest() for r, b in zip(row.tolist(), before.tolist())]
            own = [f"{i}".encode() for i in hit.tolist()]
            rows = np.r_[hit, row]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array(rows)), batch["context"].take(pa.array(rows)), pa.array(np.r_[back[hit], before]),
                    pa.array(np.r_[on[hit], length - before]), pa.array(np.r_[np.full(len(hit), 2), np.minimum(held, 2)]), pa.array(own + runs, pa.binary()),
                ],
                ["key", "context", "back", "on", "n", "run"],
            )

    # one character for each byte, so that the text can be reversed
    backward = F.reverse(F.decode("left", "ISO-8859-1"))
    texts = texts.select("key", "part", "context", "left", "right", "near", "far")
    kind = "key bigint, part bigint, context bigint, left binary, right binary, near bigint, far bigint, most bigint"
    texts = texts.repartitionByRange("key", "part", backward).sortWithinPartitions("key", "part", backward).mapInArrow(bound, kind)
    texts = texts.repartitionByRange("key", "part", "right").sortWithinPartitions("key", "part", "right")
    found = texts.mapInArrow(compare, "key bigint, context bigint, back bigint, on bigint, n bigint, run binary")
    times = F.sum("n").over(Window.partitionBy("key", "run"))
    return found.withColumn("times", times).where("times > 1").select("key", "context", "back", "on")


def bounded_runs(lists: pa.ListArray, most: int) -> Iterator[tuple[int, int]]:
    """Cut a column of lists into runs of rows with about ``most`` elements."""
    total = np.cumsum(np.asarray(lists.value_lengths()))
    cuts = np.unique(np.r_[0, np.searchsorted(total, np.arange(most, total[-1] if len(total) else 0, most)) + 1, len(total)])
    yield from zip(cuts[:-1].tolist(), cuts[1:].tolist())


def without_repeats(docs: DataFrame, length: int = 400, together: int = TOGETHER) -> DataFrame:
    """Remove every byte that lies in a run of ``length`` bytes found at two or more places of the corpus.

    Runs may overlap or lie in one document, but never cross documents, and all
    are judged on the texts as given. Marks chosen by content say where equal
    runs can be. The texts around equal marks are sorted in both directions,
    comparing suffixes by prefix hashes and binary search; matches are verified
    byte by byte.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty. Returns
    one row for each row of ``docs``: ``doc_id``, ``version`` (a hash of the
    text), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining
    bytes.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("bigint"), text.alias("text")).select("doc_id", F.xxhash64("text").alias("version"), "text")
    marks = marked(texts, length)
    extents = shared_extents(texts, marks, length, together).where(F.col("back") + F.col("on") >= length)
    cuts = marks.select("version", "key", "context").join(extents, ["key", "context"])
    cuts = cuts.groupBy("version").agg(F.collect_set(F.struct("context", "back", "on")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cuts in zip(batch.column(2), batch.column(3)):
                rows.append(cut_text(text.as_py(), cuts.values, length) if cuts.is_valid else (text.as_py(), 0))
            kept, spans = [r[0] for r in rows], [r[1] for r in rows]
            size = np.fromiter((len(t.as_py()) for t in batch.column(2)), np.int64)
            removed = size - np.fromiter(map(len, kept), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(size), pa.array(removed), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "version", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = "doc_id bigint, version bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return texts.join(cuts, "version", "left").select("doc_id", "version", "text", "cuts").mapInArrow(run, kind)


def cut_text(text: bytes, cuts: pa.StructArray, length: int) -> tuple[bytes, int]:
    """The bytes outside all cuts, and the number of separate runs removed."""
    marks = Marks(text, length)
    context, back, on = (np.asarray(cuts.field(f)) for f in ("context", "back", "on"))
    # a context that is repeated as a whole may be listed with a shorter run too; the longest comes first
    order = np.lexsort((-back - on, context))
    at = np.minimum(np.searchsorted(context[order], marks.context), len(order) - 1)
    known = context[order][at] == marks.context
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, marks.at[known] - back[order][at[known]], 1)
    np.add.at(change, marks.at[known] + on[order][at[known]], -1)
    removed = np.cumsum(change)[:-1] > 0
    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), spans


def removal_report(docs: DataFrame, together: int = TOGETHER) -> DataFrame:
    """What ``without_repeats`` removes from each document, with the SHA-256 of what it keeps."""
    rows = without_repeats(docs, together=together)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def readable_rest(docs: DataFrame, length: int = 256) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; documents that were repeats as a whole are dropped.

    A passage is ``length`` bytes long or more, which takes in those of 50 words. A cut may split a
    character; what is left of it is dropped too. A column ``n_chars`` is brought up to date. Untouched
    texts, null and empty ones included, stay as they are, and so do further columns of any name.
    """
    cut = without_repeats(docs, length).where("n_removed > 0").dropDuplicates(["doc_id", "version"]).select(
        "doc_id", "version", (F.col("n_removed") == F.col("n_bytes")).alias("whole"),
        F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "").alias("rest"),
    )
    document = F.col("document")
    version = F.xxhash64(F.coalesce(document["text"], F.lit("")).cast("binary"))
    kept = docs.select(F.struct(*docs.columns).alias("document"))
    kept = kept.join(cut, (document["doc_id"] == F.col("doc_id")) & (version == F.col("version")), "left").where("whole is null or not whole")
    changed = {"text": F.coalesce("rest", document["text"])}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("rest").isNull(), document["n_chars"]).otherwise(F.length("rest").cast("bigint"))
    return kept.select(*[changed.get(name, document[name]).alias(name) for name in docs.columns])
