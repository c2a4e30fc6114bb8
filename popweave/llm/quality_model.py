"""A quality classifier: support vectors over naive Bayes features.

A text is described by which n-grams it has: its words, and runs of one to three
word shapes (``Aa`` for a capitalised word, ``a$`` for one that ends in dollar
signs, ``=`` for one that repeats the word before it). Each indicator is scaled
by how much more often good texts have it than bad ones, as naive Bayes would
weigh it, and a linear model is fitted to the scaled indicators under hinge loss
by dual coordinate descent. A logistic curve, fitted on labelled texts that the
model didn't see, turns margins into probabilities.

Defined cases: a null or empty text has no n-grams and scores as the curve says
for a margin of 0; rows with a null label or key teach nothing; with labels of
one kind only (or none) every text gets their smoothed share.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.llm import tables
from popweave.llm.words import (
    LOWER,
    NOT_SPACE,
    hash_spans,
    map_batches,
    mix,
    split_words,
    text_of_word,
    text_slices,
    window_hashes,
)
from popweave.session import broadcast_if_small

# Labelled texts that the model is fitted on, chosen by a hash of their key.
TRAINING_TEXTS = 8000
# N-grams share this many indicators.
BITS = 18
THRESHOLD = 0.3

_BYTE = np.arange(256)
_SHAPE = _BYTE.astype(np.uint8)
_SHAPE[(_BYTE >= 97) & (_BYTE <= 122) | (_BYTE >= 128)] = ord("a")
_SHAPE[(_BYTE >= 65) & (_BYTE <= 90)] = ord("A")
_SHAPE[(_BYTE >= 48) & (_BYTE <= 57)] = ord("0")


class Model(NamedTuple):
    """``weights`` and the ``scale`` of each indicator; slope and offset of the
    logistic curve."""

    weights: np.ndarray
    scale: np.ndarray
    slope: float
    offset: float


def indicators(column: pa.Array):
    """Slices of the texts: the first row, the distinct indicators of all texts
    one after the other, and where each text's begin."""
    for texts in text_slices(column):
        words = split_words(texts, NOT_SPACE)
        number = text_of_word(words)
        spelled = hash_spans(LOWER[texts.data], words.starts, words.ends)
        shape = _SHAPE[texts.data]
        turns = np.ones(len(shape) + 1, bool)
        turns[1:-1] = shape[1:] != shape[:-1]
        turns[words.starts] = True
        place = np.r_[0, np.cumsum(turns[:-1])]
        shapes = hash_spans(shape[turns[:-1]], place[words.starts], place[words.ends])
        shapes[1:][(spelled[1:] == spelled[:-1]) & (number[1:] == number[:-1])] = 1
        grams = [(number, spelled)]
        for size in (1, 2, 3):
            runs = window_hashes(shapes, size)
            inside = number[size - 1 :] == number[: len(runs)] if len(runs) else np.zeros(0, bool)
            grams.append((number[: len(runs)][inside], mix(runs[inside] + np.uint64(size))))
        found = np.concatenate([(n.astype(np.int64) << BITS) | (g >> np.uint64(64 - BITS)).astype(np.int64) for n, g in grams])
        found.sort()
        found = found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found
        first = np.searchsorted(found, np.arange(len(texts.offsets)) << BITS)
        yield texts.first_row, found & ((1 << BITS) - 1), first


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, good: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of the linear model with the least hinge loss, by dual coordinate
    descent over texts of length 1."""
    values = [scale[r] / max(np.sqrt((scale[r] ** 2).sum()), 1e-9) for r in rows]
    sizes = np.array([(v**2).sum() for v in values])
    sign = np.where(good, 1.0, -1.0)
    weights, dual = np.zeros(len(scale)), np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(np.flatnonzero(sizes > 0)):
            slack = 1 - sign[i] * (weights[rows[i]] @ values[i])
            new = min(max(dual[i] + slack / sizes[i], 0.0), cost)
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return weights


def _margins(found: np.ndarray, first: np.ndarray, weights: np.ndarray, scale: np.ndarray) -> np.ndarray:
    total = lambda x: np.diff(np.r_[0.0, np.cumsum(x, dtype=np.float64)][first])
    return total(weights[found] * scale[found]) / np.maximum(np.sqrt(total(scale[found] ** 2)), 1e-9)


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton's method with a small
    penalty that keeps them finite."""
    x = np.c_[margins, np.ones(len(margins))]
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (good - p) - 0.01 * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -3, 3)
    return float(beta[0]), float(beta[1])


def learn_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """Fit the model on at most ``texts`` labelled documents, read whole."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.select("doc_id", (F.col("quality") == 1).alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)

    def described(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = [found[a:b].astype(np.int32).tobytes() for _, found, first in indicators(batch["text"]) for a, b in zip(first, first[1:])]
        return pa.record_batch({"doc_id": batch["doc_id"], "good": batch["good"], "found": pa.array(own, pa.binary())})

    sample = docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").select("doc_id", "good", "text")
    rows = sample.mapInArrow(map_batches(described), "doc_id bigint, good boolean, found binary").orderBy("doc_id", "found").collect()
    good = np.array([r["good"] for r in rows], bool)
    found = [np.frombuffer(r["found"], np.int32) for r in rows]
    size = 1 << BITS
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(size), np.zeros(size), 0.0, float(np.log(share / (1 - share))))
    unseen = np.arange(len(rows)) % 5 == 0
    if len(set(good[unseen])) < 2 or len(set(good[~unseen])) < 2:
        unseen = np.zeros(len(rows), bool)  # too few of a kind to hold any back
    fit = np.flatnonzero(~unseen)
    counts = np.ones((2, size))
    for i in fit:
        counts[int(good[i]), found[i]] += 1
    counts /= counts.sum(1, keepdims=True)
    scale = np.log(counts[1] / counts[0])
    weights = fit_hinge([found[i] for i in fit], scale, good[fit])
    curve = np.flatnonzero(unseen) if unseen.any() else fit
    first = np.r_[0, np.cumsum([len(found[i]) for i in curve])]
    slope, offset = fit_curve(_margins(np.concatenate([found[i] for i in curve]), first, weights, scale), good[curve])
    return Model(weights.astype(np.float32), scale.astype(np.float32), slope, offset)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights, scale, slope, offset = shared.value
        margins = np.concatenate([_margins(found, first, weights, scale) for _, found, first in indicators(batch["text"])])
        return pa.record_batch({"doc_id": batch["doc_id"], "score": (1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))).astype(np.float64)})

    return docs.select("doc_id", "text").mapInArrow(map_batches(scored), "doc_id bigint, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out
    fifth."""
    docs = tables.documents(spark, tables_dir)
    held_out = tables.in_fold("doc_id", 5, 0)
    model = learn_quality(docs, tables.labels(spark, tables_dir).where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
