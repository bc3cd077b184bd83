"""Text quality by a vote of the nearest labelled texts in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreef.llm.corpus import bounded_sample, fold

#: Terms describe how a text is written, not what it says, so that they carry over between
#: languages: runs of three byte classes, and how often a word repeats an earlier one.
CLASSES = 13
REPEAT_LAGS = (1, 2, 3)
TERMS = CLASSES**3 + len(REPEAT_LAGS) + 1
#: Similarities of texts and labelled texts computed in one go.
BLOCK_TEXTS = 256


def byte_classes() -> np.ndarray:
    """Class of each byte: letter (as is every byte of a non-ASCII character), capital, digit, space, line end, marks."""
    kind = np.zeros(256, np.int32)
    kind[:128] = 5 + np.arange(128) % 8
    for chars, number in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b"0123456789", 2), (b" \t", 3), (b"\r\n", 4)):
        kind[list(chars)] = number
    return kind


def term_vector(text: bytes | None, kind: np.ndarray) -> np.ndarray:
    """Share of each term in a text; all zero for an empty one."""
    terms = np.zeros(TERMS, np.float32)
    if not text:
        return terms
    code = kind[np.frombuffer(text, np.uint8)]
    if len(code) > 2:
        terms[: CLASSES**3] = np.bincount((code[:-2] * CLASSES + code[1:-1]) * CLASSES + code[2:], minlength=CLASSES**3) / (len(code) - 2)
    words = text.split()
    for k, lag in enumerate(REPEAT_LAGS):
        terms[CLASSES**3 + k] = sum(map(bytes.__eq__, words, words[lag:])) / max(len(words), 1)
    terms[-1] = 1 / (1 + len(words))
    return np.sqrt(terms)


def latent_space(vectors: np.ndarray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection of the term vectors onto their strongest directions (a truncated SVD)."""
    centre = vectors.mean(axis=0)
    spread = (vectors - centre).astype(np.float64)
    used = np.flatnonzero(spread.any(axis=0))
    _, axes = np.linalg.eigh(spread[:, used].T @ spread[:, used])
    axes = axes[:, ::-1][:, :dimensions]
    projection = np.zeros((vectors.shape[1], axes.shape[1]), np.float32)
    projection[used] = axes
    return centre, projection


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def score_quality(
    docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, sample_docs: int = 4000,
    dimensions: int = 24, neighbours: int = 15, accept: float = 0.7,
) -> DataFrame:
    """Score every whole text by the labels of the most similar labelled texts.

    At most about ``sample_docs`` labelled texts outside fold ``held_out`` span
    the latent space and vote; their vectors (under 1 MB) go to every executor.
    Each text is compared with all of them; the ``neighbours`` with the largest
    cosine vote with their ``quality``, weighted by cosine.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality``. Null texts count as empty. Null labels teach nothing; without
    any label every score is 0.5. Returns ``doc_id``, ``held_out``, ``score``
    (0 to 1) and ``predicted`` (1 from ``accept``).
    """
    in_fold = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = bounded_sample(known.where(~in_fold), "doc_id", sample_docs)
    kind = byte_classes()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [term_vector(t.as_py(), kind).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["quality", "terms"])

    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(known, "doc_id")
    rows = sample.select(F.col("quality").cast("double"), "text").mapInArrow(vectors, "quality double, terms binary").collect()
    rows.sort(key=lambda row: (bytes(row.terms), row.quality))
    if rows:
        terms = np.frombuffer(b"".join(row.terms for row in rows), np.float32).reshape(-1, TERMS)
        centre, projection = latent_space(terms, dimensions)
        placed = unit_rows((terms - centre) @ projection)
        model = (centre, projection, placed.T.copy(), np.array([row.quality for row in rows]))
    else:
        model = None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.empty(0)]
            for low in range(0, batch.num_rows, BLOCK_TEXTS):
                texts = batch.column(2)[low : low + BLOCK_TEXTS]
                if shared.value is None:
                    scores.append(np.full(len(texts), 0.5))
                    continue
                centre, projection, placed, quality = shared.value
                terms = np.stack([term_vector(t.as_py(), kind) for t in texts])
                cosine = unit_rows((terms - centre) @ projection) @ placed
                near = np.argpartition(-cosine, min(neighbours, len(quality)) - 1, axis=1)[:, :neighbours]
                weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6)
                scores.append((weight * quality[near]).sum(axis=1) / weight.sum(axis=1))
            score = np.clip(np.concatenate(scores).astype(np.float64), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= accept).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), in_fold.alias("held_out"), F.col("text").cast("binary"))
    return texts.mapInArrow(votes, "doc_id bigint, held_out boolean, score double, predicted int")
