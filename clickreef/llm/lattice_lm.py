"""Likelihood of texts under a word model that falls back to a lattice of subword pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickreef.llm.corpus import fold, stored

END = b" "  # counts as a token; no word holds a blank
WORD_START = "▁"
#: Multiplier of the hash that stands for a run of bytes (odd, from the golden ratio).
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Words that are scored in one go.
BLOCK_WORDS = 20_000


class PieceLattice:
    """Unigram pieces with log chances; a word's likelihood sums over all its segmentations.

    Runs of bytes are looked up by hash. Any single byte can stand for itself,
    so every word has a segmentation.
    """

    def __init__(self, pieces: list[bytes], chance: np.ndarray):
        self.longest = max(map(len, pieces))
        keys = np.array([self.hash_all([p])[0][0, len(p)] for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.place, self.chance = keys[order], order, chance

    @staticmethod
    def hash_all(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Rolling hash of the beginnings of each word, and the words' lengths."""
        length = np.fromiter(map(len, words), np.int64)
        width = int(length.max(initial=1))
        codes = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        rolled = np.zeros((len(words), width + 1), np.uint64)
        for i in range(width):
            rolled[:, i + 1] = rolled[:, i] * STEP + codes[:, i].astype(np.uint64) + np.uint64(1)
        return rolled, length

    def edges(self, words: list[bytes]) -> tuple[list[tuple[int, int, np.ndarray, np.ndarray]], np.ndarray]:
        """Pieces that fit the words: (start, end, words, pieces) in order of their end, and the words' lengths."""
        rolled, length = self.hash_all(words)
        powers = STEP ** np.arange(self.longest + 1, dtype=np.uint64)
        found = []
        for end in range(1, rolled.shape[1]):
            for size in range(1, min(self.longest, end) + 1):
                rows = np.flatnonzero(length >= end)
                key = rolled[rows, end] - rolled[rows, end - size] * powers[size]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                fits = self.keys[at] == key
                if fits.any():
                    found.append((end - size, end, rows[fits], self.place[at[fits]]))
        return found, length

    def forward(self, words: list[bytes]) -> tuple[np.ndarray, list, np.ndarray]:
        """Log sum of the chances of all segmentations of each beginning of each word."""
        found, length = self.edges(words)
        total = np.full((len(words), int(length.max(initial=1)) + 1), -np.inf)
        total[:, 0] = 0
        for start, end, rows, pieces in found:
            total[rows, end] = np.logaddexp(total[rows, end], total[rows, start] + self.chance[pieces])
        return total, found, length

    def log_chance(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's marginal chance."""
        score = np.empty(len(words))
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for block in np.array_split(np.array(order, int), len(order) // BLOCK_WORDS + 1):
            for part in split_by_size(words, block):
                total, _, length = self.forward([words[i] for i in part])
                score[part] = total[np.arange(len(part)), length]
        return score

    def pieces_used(self, words: list[bytes]) -> float:
        """Number of pieces in all words together, each word's averaged over its segmentations by their chance."""
        used = 0.0
        order = np.array(sorted(range(len(words)), key=lambda i: len(words[i])), int)
        for part in split_by_size(words, order):
            total, found, length = self.forward([words[i] for i in part])
            pieces = np.zeros(total.shape)
            for start, end, rows, fits in found:
                share = np.exp(total[rows, start] + self.chance[fits] - total[rows, end])
                pieces[rows, end] += share * (pieces[rows, start] + 1)
            used += pieces[np.arange(len(part)), length].sum()
        return used


def split_by_size(words: list[bytes], order: np.ndarray) -> Iterator[np.ndarray]:
    """Cut ``order`` (by length) so that a part's longest word times its number of words stays bounded."""
    low = 0
    while low < len(order):
        high = min(low + BLOCK_WORDS, len(order))
        while high > low + 1 and len(words[order[high - 1]]) * (high - low) > 40 * BLOCK_WORDS:
            high = low + (high - low) // 2
        yield order[low:high]
        low = high


def read_pieces(model_file: str) -> PieceLattice:
    """The pieces of a public vocabulary, without word-start marks and lower-cased, weighted by its scores.

    The vocabulary's scores are ranks, so a piece's weight is one over its rank
    (Zipf's law). Every byte is added as a last resort.
    """
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file)
    weights: dict[bytes, float] = {}
    for i in range(vocabulary.get_piece_size()):
        if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i)):
            piece = vocabulary.id_to_piece(i).replace(WORD_START, "").encode().lower()
            if piece:
                weights[piece] = weights.get(piece, 0) + 1 / (10 - min(vocabulary.get_score(i), 0))
    for b in range(256):
        weights.setdefault(bytes([b]), 1e-6)
    chance = np.log(np.array(list(weights.values())) / sum(weights.values()))
    return PieceLattice(list(weights), chance)


def tokens(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def token_counts(docs: DataFrame) -> DataFrame:
    """For each block of documents and each token in it: ``count``, the token's count in all training documents.

    ``docs`` has ``block``, ``text`` and ``held_out``. Tokens are counted in
    their block first, so a token crosses the network once for each block,
    however often it occurs. ``first`` marks one row of every token.
    """

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        seen: dict[bytes, int] = {}
        for text, held_out in zip(rows["text"], rows["held_out"].to_pylist()):
            for word in tokens(text.as_py()) + [END]:
                seen[word] = seen.get(word, 0) + (not held_out)
        return pa.table({"block": pa.array([key[0].as_py()] * len(seen), pa.int32()), "token": pa.array(list(seen), pa.binary()), "own": pa.array(list(seen.values()), pa.int64())})

    rows = docs.groupBy("block").applyInArrow(count, "block int, token binary, own bigint")
    same = Window.partitionBy("token")
    return rows.select("block", "token", F.sum("own").over(same).alias("count"), (F.min("block").over(same) == F.col("block")).alias("first"))


def pieces_a_word(words: DataFrame, lattice: PieceLattice) -> float:
    """Average number of pieces over all ``words`` (one binary column); 2 if there are none."""
    model = words.sparkSession.sparkContext.broadcast(lattice)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used = model.value.pieces_used(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([used]), pa.array([batch.num_rows])], ["used", "n"])

    used, n = words.mapInArrow(measure, "used double, n bigint").agg(F.sum("used"), F.sum("n")).first()
    return used / n if n else 2.0


def score_texts(docs: DataFrame, model_file: str, folds: int = 5, held_out: int = 1, rows_per_block: int = 4000) -> DataFrame:
    """Log-10 likelihood of every whole text, under token counts alone and under the subword lattice.

    Tokens are runs of bytes other than ASCII white space, A-Z lower-cased, and
    one end. Counts come from all texts outside fold ``held_out``. The base
    score adds 0.5 to each count. The model takes a counted token as one piece
    with chance c / (N + V) and adds, with the remaining chance V / (N + V),
    every way to write it in pieces of the vocabulary in ``model_file``; a word
    ends after each piece with a chance learned from all words that occur once,
    which are the most like unseen ones. The pieces' weights are the vocabulary's.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.
    """
    in_fold = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))
    blocks = docs.count() // rows_per_block + 1
    blocked = docs.select(
        F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(blocks)).cast("int").alias("block"),
        F.col("doc_id").cast("bigint"), in_fold.alias("held_out"), F.col("text").cast("binary").alias("text"),
    )
    counts = stored(token_counts(blocked))
    once = F.col("first") & (F.col("count") > 0)
    total, kinds = counts.where(once).agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    lattice = read_pieces(model_file)
    pieces = pieces_a_word(counts.where(once & (F.col("count") == 1)).select("token"), lattice)
    # a word of k pieces: k - 1 times it goes on, then it ends
    onward = np.log(max(1 - 1 / pieces, 1e-6))
    ends = np.log(1 / pieces) - onward
    lattice.chance = lattice.chance + onward
    model = docs.sparkSession.sparkContext.broadcast(lattice)

    def score(key: tuple, texts: pa.Table, known: pa.Table) -> pa.Table:
        names = known["token"].to_pylist()
        count = known["count"].to_numpy()
        place = {name: i for i, name in enumerate(names)}
        base = np.log10((count + 0.5) / (total + 0.5 * (kinds + 1)))
        spelled = np.exp(model.value.log_chance(names) + ends)
        chance = np.log10((count + kinds * spelled + 1e-300) / max(total + kinds, 1))
        found = []
        for text in texts["text"]:
            at = np.array([place[w] for w in tokens(text.as_py())] + [place[END]])
            found.append((len(at), int((count[at] > 0).sum()), base[at].sum(), chance[at].sum()))
        n_tokens, n_known, base_score, score = zip(*found)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
            "train_tokens": pa.array([total] * len(found), pa.int64()), "base_score": pa.array(base_score), "score": pa.array(score),
        })

    kind = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return blocked.groupBy("block").cogroup(counts.select("block", "token", "count").groupBy("block")).applyInArrow(score, kind)
