"""Toxicity scores from confirmed toxic examples and unlabelled text.

The classifier is linear over hashed words and word beginnings.  It minimises
the non-negative positive-unlabelled risk: unlabelled text stands in for clean
text after the share of toxic text hidden in it has been taken off, and that
difference is kept from turning negative, which would mean overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm import words as W

FEATURES = 1 << 20
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
TOXIC_SAMPLE = 3000  # texts the classifier is fitted on, about
UNLABELLED_SAMPLE = 9000
LEAST_TEXTS = 3  # toxic texts that hold a feature, for it to be used
RATIO = 20  # a feature is used if toxic texts hold it so many times as often as clean ones


class ToxicityModel(NamedTuple):
    """Weights of the features, and the bias."""

    weights: np.ndarray
    bias: float


def _features(hasher: W.WordHasher, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every word, one row per kind of feature, and where each text's words start."""
    words = hasher([text.lower() for text in raw])
    kinds = np.stack([words.hashes, *words.prefixes]) + np.arange(1 + len(BEGINNINGS), dtype=np.uint64)[:, None]
    return (W.mix(kinds) >> np.uint64(44)).astype(np.int32), words.first


def _sampled(docs: DataFrame, wanted: int, text: str, key: str, useful: np.ndarray) -> list[np.ndarray]:
    """The distinct ``useful`` features of about ``wanted`` whole texts, chosen by a hash of the key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = W.WordHasher(BEGINNINGS)
        for batch in W.slices(batches, text):
            kinds, first = _features(hasher, W.as_bytes(batch.column(text)))
            sets = (np.unique(kinds[:, a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist()))
            yield pa.RecordBatch.from_arrays([pa.array([found[useful[found]].tobytes() for found in sets], pa.binary())], names=["found"])

    share = wanted / max(1, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64(key, F.lit("toxicity sample")), F.lit(1 << 30)) < share * (1 << 30)).select(text)
    return [np.frombuffer(found, np.int32) for found in sorted(row[0] for row in chosen.mapInArrow(run, "found binary").collect())]


def _frequencies(rows: list[np.ndarray]) -> np.ndarray:
    """How many of the texts hold each feature; counted text by text, so that the sample is never held twice."""
    held = np.zeros(FEATURES, np.int64)
    for found in rows:
        held[found] += 1
    return held


def _shares(docs: DataFrame, text: str, useful: np.ndarray) -> np.ndarray:
    """The share of all texts that hold each ``useful`` feature, and 1 for the others; every task adds up an array before anything is sent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = W.WordHasher(BEGINNINGS), np.zeros(FEATURES, np.int64)
        for batch in W.slices(batches, text):
            kinds, first = _features(hasher, W.as_bytes(batch.column(text)))
            kind, word = np.nonzero(useful[kinds])
            row = np.searchsorted(first, word, "right") - 1
            held += np.bincount(np.unique(row * FEATURES + kinds[kind, word]) % FEATURES, minlength=FEATURES)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], names=["feature", "n"])

    found = docs.select(text).mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    shares = np.where(useful, 0.0, 1.0)
    shares[found["feature"].to_numpy()] = found["n"].to_numpy() / max(1, docs.count())
    return shares


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], among: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, penalty: float = 0.0002, ridge: float = 0.0002) -> ToxicityModel:
    """Minimise the non-negative risk over sets of features; ``prior`` is the share of toxic text among the unlabelled.

    ``among`` is the share of all texts that hold each feature, so which features are used does not depend on the sample.
    """
    weights = np.zeros(FEATURES, np.float32)
    if not toxic or not unlabelled:
        return ToxicityModel(weights, -1.0)
    common = _frequencies(toxic)
    # Only features much more frequent in toxic text can speak for toxicity; how frequent they are in clean text
    # follows from the unlabelled texts less the toxic ones hidden there.
    clean = np.maximum(among - prior * common / len(toxic), 0) / (1 - prior)
    used = np.flatnonzero((common >= LEAST_TEXTS) & (common / len(toxic) > RATIO * (clean + 1 / len(unlabelled))))
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        at = [found[found >= 0] for found in (place[row] for row in rows)]
        return np.repeat(np.arange(len(rows)), [len(a) for a in at]), np.concatenate(at)

    sides = [(*matrix(rows), len(rows)) for rows in (toxic, unlabelled)]
    w, moment, scale = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        chance = [1 / (1 + np.exp(-(np.bincount(row, w[at], n) + w[-1]))) for row, at, n in sides]

        def slope(side: int, values: np.ndarray) -> np.ndarray:
            row, at, n = sides[side]
            return np.append(np.bincount(at, values[row], len(used)), values.sum()) / n

        # Logistic losses: -log(p) for toxic, -log(1 - p) for clean.
        clean_risk = -np.log(1 - chance[1] + 1e-9).mean() + prior * np.log(1 - chance[0] + 1e-9).mean()
        change = prior * slope(0, chance[0] - 1)
        if clean_risk > 0:
            change += slope(1, chance[1]) - prior * slope(0, chance[0])
        change[:-1] += penalty * np.sign(w[:-1]) + ridge * w[:-1]
        moment, scale = 0.9 * moment + 0.1 * change, 0.99 * scale + 0.01 * change**2
        w -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    w[:-1][np.abs(w[:-1]) < 0.05] = 0
    weights[used] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> ToxicityModel:
    """Learn from the texts of ``docs`` and the labels given for some of them.

    Texts labelled 1 are the confirmed examples; the unlabelled side is a
    sample of all texts.  The share of toxic text is taken from the labels.
    """
    known = docs.select(key, text).join(labels.where(F.col(label).isNotNull()).select(key, label), key)
    prior = labels.agg(F.avg(label)).first()[0] or 0.0
    toxic = _sampled(known.where(F.col(label) == 1), TOXIC_SAMPLE, text, key, np.ones(FEATURES, bool))
    # Features that are rare in toxic text are never used, so the larger sample leaves them behind.
    useful = _frequencies(toxic) >= LEAST_TEXTS
    unlabelled = _sampled(docs, UNLABELLED_SAMPLE, text, key, useful)
    # What the sample holds half as often as toxic text, or more, is far from speaking for toxicity and needs no exact count.
    candidates = useful & (_frequencies(toxic) * max(1, len(unlabelled)) > 2.0 * _frequencies(unlabelled) * len(toxic))
    return train(toxic, unlabelled, _shares(docs, text, candidates), min(max(prior, 1e-3), 0.9))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the chance that a whole text is toxic, and drop the text; an empty text gets the lowest chance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = W.WordHasher(BEGINNINGS)
        for batch in W.slices(batches, text):
            kinds, first = _features(hasher, W.as_bytes(batch.column(text)))
            word = np.flatnonzero((model.weights[kinds] != 0).any(0))
            row = np.searchsorted(first, word, "right") - 1
            pairs = np.unique(row.astype(np.int64)[None, :] * FEATURES + kinds[:, word])
            total = np.bincount(pairs // FEATURES, model.weights[pairs % FEATURES], batch.num_rows) + model.bias
            rest = [n for n in batch.schema.names if n != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(1 / (1 + np.exp(-total)))], names=[*rest, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(run, W.with_fields(docs.drop(text), score=T.DoubleType()))
