"""Tag toxic spans with a linear-chain conditional random field and score documents by them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreef.llm.corpus import bounded_sample, fold

TOKEN = re.compile(r"[^\W\d_]+")
#: A token is described by its first letters, from this many up to this many, and by the whole word.
STEMS = range(3, 13)
#: Words whose evidence a task remembers.
REMEMBERED = 300_000
#: Tokens in one training chain.
CHAIN = 32


def token_features(word: str) -> list[str]:
    return [word[:n] for n in STEMS if n < len(word)] + [word + "$"]


def document_features(text: str) -> set[str]:
    return {f for word in set(TOKEN.findall(text.lower())) for f in token_features(word)}


class Evidence(dict):
    """Weight of the strongest toxic feature of each word, 0 for ordinary words; remembers recent words."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon
        self.heads = {f[: STEMS[0]].rstrip("$") for f in lexicon}

    def __missing__(self, word: str) -> float:
        lower = word.lower()
        value = 0.0
        if lower[: STEMS[0]] in self.heads:
            value = max(self.lexicon.get(f, 0.0) for f in token_features(lower))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value
        return value


@dataclass
class Tagger:
    """A two-state chain (0 ordinary, 1 toxic) and a logistic score over its marginals."""

    lexicon: dict[str, float]
    weights: np.ndarray  # bias, evidence present, evidence; moves 0-1, 1-0, 1-1
    scale: np.ndarray  # of the document score

    def marginals(self, places: list[int], evidence: list[float], length: int) -> np.ndarray:
        """Chance that each token with evidence is toxic, by forward-backward over all ``length`` tokens.

        Tokens without evidence all have the same potentials, so a run of them
        is one power of the step matrix.
        """
        bias, present, slope, *_ = self.weights
        moves = move_matrix(self.weights)
        step = moves * np.exp([0.0, bias])
        values, vectors = np.linalg.eig(step)
        inverse = np.linalg.inv(vectors)
        values = values / np.abs(values).max()
        gaps = np.diff([-1, *places, length]) - 1
        runs = [(vectors * values**int(gap)) @ inverse for gap in gaps]
        hits = [moves * np.array([1.0, np.exp(min(bias + present + slope * x, 50))]) for x in evidence]
        forward, state = [], np.array([1.0, 0.0])
        for run, hit in zip(runs, hits):
            state = state @ run @ hit
            state = state / state.sum()
            forward.append(state)
        back, backward = np.ones(2), []
        for k in range(len(hits) - 1, -1, -1):
            back = runs[k + 1] @ back
            back = back / back.sum()
            backward.append(back)
            back = hits[k] @ back
        joint = np.array(forward) * np.array(backward[::-1])
        return joint[:, 1] / joint.sum(axis=1)

    def toxic_tokens(self, words: list[str], known: Evidence) -> tuple[float, set[int]]:
        """Expected number of toxic tokens, and the places of those that are likelier toxic than not."""
        evidence = [known[w] for w in words]
        places = [i for i, x in enumerate(evidence) if x]
        if not places:
            return 0.0, set()
        chances = self.marginals(places, [evidence[i] for i in places], len(words))
        return float(chances.sum()), {i for i, p in zip(places, chances) if p >= 0.5}

    def read(self, text: str | None, known: Evidence) -> tuple[float, list[tuple[int, int]]]:
        """Score of a text and its toxic spans as (start, end) character offsets."""
        toxic, tagged = self.toxic_tokens(TOKEN.findall(text or ""), known)
        spans = [m.span() for i, m in enumerate(TOKEN.finditer(text)) if i in tagged] if tagged else []
        return document_score(self.scale, toxic), spans


def move_matrix(weights: np.ndarray) -> np.ndarray:
    return np.exp([[0.0, weights[3]], [weights[4], weights[5]]])


def document_score(scale: np.ndarray, toxic: float) -> float:
    return float(1 / (1 + np.exp(-(scale[0] + scale[1] * np.log(toxic + 0.01)))))


def toxic_lexicon(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Features found in toxic documents far more often than chance allows, with their log odds.

    A feature in n documents is kept if a random choice of n documents would
    hold so many toxic ones with a chance under one in ten times the number of
    features (by the Chernoff bound).
    """
    share = float(np.clip(toxic.mean(), 1e-6, 1 - 1e-6)) if len(toxic) else 0.5
    bad = Counter(f for text, t in zip(texts, toxic) if t for f in document_features(text))
    bad = Counter({f: n for f, n in bad.items() if n > 2})
    candidates = {}  # of each word, those features that are common enough in toxic documents
    good: Counter[str] = Counter()
    for text, t in zip(texts, toxic):
        if not t:
            words = set(TOKEN.findall(text.lower()))
            candidates.update((w, [f for f in token_features(w) if f in bad]) for w in words if w not in candidates)
            good.update({f for w in words for f in candidates[w]})
    lexicon = {}
    for feature, n_bad in bad.items():
        n = n_bad + good[feature]
        rate = n_bad / n
        surprise = n_bad * np.log(rate / share) + (good[feature] * np.log((1 - rate) / (1 - share)) if rate < 1 else 0)
        odds = np.log((n_bad + 0.5) / (good[feature] + 0.5)) - np.log(share / (1 - share))
        if odds > 2 and surprise > np.log(10 * len(bad)):
            lexicon[feature] = float(odds)
    return lexicon


def train_chain(evidence: np.ndarray, tags: np.ndarray, used: np.ndarray, times: np.ndarray, steps: int = 120) -> np.ndarray:
    """Maximum-likelihood weights from tagged tokens by gradient ascent; each row is a chain that occurs ``times`` times."""
    times = times[:, None] / times.sum()
    weights = np.array([-3.0, 1.0, 1.0, 0.0, 0.0, 0.0])
    moment, speed = np.zeros(6), np.zeros(6)
    present = (evidence > 0).astype(float)
    n, length = evidence.shape
    pair = 2 * tags[:, :-1] + tags[:, 1:]
    linked = used[:, 1:]
    for step in range(1, steps + 1):
        move = move_matrix(weights)
        odds = np.exp(np.clip(weights[0] + weights[1] * present + weights[2] * evidence, -50, 50))
        local = np.stack([np.ones_like(odds), odds], axis=2)
        forward, backward = np.empty((n, length, 2)), np.ones((n, length, 2))
        forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for i in range(1, length):
            state = (forward[:, i - 1] @ move) * local[:, i]
            state = np.where(used[:, i, None], state, forward[:, i - 1])
            forward[:, i] = state / state.sum(axis=1, keepdims=True)
        for i in range(length - 2, -1, -1):
            state = (local[:, i + 1] * backward[:, i + 1]) @ move.T
            state = np.where(used[:, i + 1, None], state, 1.0)
            backward[:, i] = state / state.sum(axis=1, keepdims=True)
        chance = forward * backward
        chance = chance[:, :, 1] / chance.sum(axis=2)
        both = forward[:, :-1, :, None] * move * (local[:, 1:] * backward[:, 1:])[:, :, None, :]
        both = both / both.sum(axis=(2, 3), keepdims=True)
        error = np.where(used, tags - chance, 0.0) * times
        slope = np.array([error.sum(), (error * present).sum(), (error * evidence).sum()] + [(((pair == k) - both[:, :, k // 2, k % 2]) * linked * times).sum() for k in (1, 2, 3)])
        slope = slope - 0.001 * weights
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        weights = weights + 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return weights


def train_scale(amount: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Logistic regression of the document label on the log of the expected number of toxic tokens.

    Each document stands for ``times`` labelled ones.
    """
    rows = np.stack([np.ones(len(amount)), np.log(amount + 0.01)], axis=1)
    scale = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-rows @ scale))
        slope = rows.T @ (times * (toxic - chance)) - 0.1 * scale
        curve = (rows * (times * chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(2)
        scale = scale + np.linalg.solve(curve, slope)
    return scale


def fit_tagger(docs: DataFrame, labels: DataFrame, sample_docs: int = 1500, sample_chars: int = 50_000) -> Tagger:
    """Learn the tagger from at most about ``sample_docs`` toxic and three times as many other documents.

    Documents are labelled, tokens are not: a token counts as tagged toxic if
    its document is toxic and the word or its beginning is in the toxic
    lexicon. Texts over ``sample_chars`` characters are left out of the sample.
    The document score keeps to the labels' true ratio, however many are drawn.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where("text is not null").where(F.length("text") <= sample_chars).select("doc_id", "text")
    rows, stands_for = [], np.ones(2)
    for toxic, most in ((1, sample_docs), (0, 3 * sample_docs)):
        alike = known.where(F.col("toxic") == toxic)
        chosen = bounded_sample(alike, "doc_id", most)
        stands_for[toxic] = alike.count() / max(chosen.count(), 1)
        rows += [(row.doc_id, row.text, toxic) for row in texts.join(chosen, "doc_id").select("doc_id", "text").collect()]
    rows.sort()
    toxic = np.array([row[2] for row in rows], dtype=float)
    lexicon = toxic_lexicon([row[1] for row in rows], toxic)
    known_words = Evidence(lexicon)
    chains: Counter[tuple[bytes, int, bool]] = Counter()
    for _, text, bad in rows:
        evidence = np.array([known_words[w] for w in TOKEN.findall(text)], float)
        parts = np.split(evidence, range(CHAIN, len(evidence), CHAIN))
        chains.update((part.tobytes(), len(part), bool(bad and part.any())) for part in parts)
    weights = np.zeros(6)
    if chains:
        evidence = np.stack([np.pad(np.frombuffer(part), (0, CHAIN - n)) for part, n, _ in chains])
        tags = (evidence > 0) * np.array([[int(bad)] for _, _, bad in chains])
        used = np.arange(CHAIN) < np.array([[n] for _, n, _ in chains])
        weights = train_chain(evidence, tags, used, np.array(list(chains.values()), float))
    tagger = Tagger(lexicon, weights, np.zeros(2))
    amounts = [tagger.toxic_tokens(TOKEN.findall(text), known_words)[0] for _, text, _ in rows]
    tagger.scale = train_scale(np.array(amounts), toxic, stands_for[toxic.astype(int)]) if len(rows) else np.array([-5.0, 0.0])
    return tagger


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, sample_docs: int = 1500) -> DataFrame:
    """Score every whole text for toxicity and mark its toxic words.

    Learns from the labelled documents outside fold ``held_out``. ``docs`` needs
    ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic``. Null
    texts count as empty and get the score of a text without toxic words;
    null labels teach nothing. Returns ``doc_id``, ``held_out``, ``score``,
    ``predicted`` (1 from 0.5) and ``spans``, the character offsets of toxic words.
    """
    in_fold = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))
    model = docs.sparkSession.sparkContext.broadcast(fit_tagger(docs.where(~in_fold), labels.where(~in_fold), sample_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Evidence(model.value.lexicon)
        for batch in batches:
            read = [model.value.read(t.as_py(), known) for t in batch.column(2)]
            score = np.array([r[0] for r in read], float)
            spans = pa.array([[{"start": a, "end": b} for a, b in r[1]] for r in read], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), spans],
                ["doc_id", "held_out", "score", "predicted", "spans"],
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), in_fold.alias("held_out"), "text")
    kind = "doc_id bigint, held_out boolean, score double, predicted int, spans array<struct<start: int, end: int>>"
    return texts.mapInArrow(run, kind)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents not predicted toxic; rows and columns as in ``docs``."""
    rejected = score_toxicity(docs, labels).where("predicted = 1").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")
