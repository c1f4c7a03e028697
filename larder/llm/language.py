"""Language identification with a sparse multinomial logistic regression.

Features are hashed character n-grams of a text's letters, weighted by term
and document frequency.  The weights are learnt with the
follow-the-regularised-leader rule under an elastic-net penalty, so that most
stay exactly zero; a temperature fitted on rows the training did not see then
makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm import words as W

FEATURES = 1 << 16
LENGTHS = (1, 2, 3)  # of the n-grams
SAMPLE_PER_LANGUAGE = 1500  # texts that the weights are fitted on, about; document frequencies cover every training row
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """A fitted model: one weight per feature and language, already divided by the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


class NgramCounter:
    """Counts the hashed character n-grams of texts."""

    def __init__(self) -> None:
        letters = np.full(0x110000, 32, np.uint32)
        for code in range(0x110000):
            if (char := chr(code)).isalpha():
                letters[code] = ord(char.lower()[0])
        self.letters = letters

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The features of a text, and how often each occurs; none if it has no letter."""
        codes = self.letters[np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
        codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
        if len(codes) < 3:
            return np.zeros(0, np.int64), np.zeros(0)
        grams, rolled = [], np.zeros(len(codes), np.uint32)
        for length in range(1, max(LENGTHS) + 1):
            rolled = (rolled[: len(codes) - length + 1] + codes[length - 1 :] + np.uint32(length)) * np.uint32(0x9E3779B1)
            if length in LENGTHS:
                grams.append((rolled ^ (rolled >> np.uint32(15))) >> np.uint32(8) & np.uint32(FEATURES - 1))
        count = np.bincount(np.concatenate(grams), minlength=FEATURES)
        found = np.flatnonzero(count)
        return found, count[found]


def _weigh(found: np.ndarray, count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(count) * idf[found]
    return values / np.sqrt((values * values).sum())


def document_frequencies(docs: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """The number of texts, and how many of them hold each feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, total = NgramCounter(), np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for raw in W.as_bytes(batch.column(text)):
                total[counter(raw)[0]] += 1
                total[-1] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["feature", "n"])

    total = np.zeros(FEATURES + 1)
    for feature, n in docs.select(text).mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        total[feature] = n
    return int(total[-1]), total[:-1]


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights (features x classes) and biases to rows of (features, values, class)."""
    lead, squares = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at) -> np.ndarray:
        pull = np.sign(lead[at]) * l1 - lead[at]
        return np.where(np.abs(lead[at]) <= l1, 0.0, pull / ((1 + np.sqrt(squares[at])) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            found, values, label = rows[k]
            at, x = np.append(found, FEATURES), np.append(values, 1.0)
            now = weights(at)
            error = _softmax(x @ now)
            error[label] -= 1
            slope = x[:, None] * error
            step = (np.sqrt(squares[at] + slope * slope) - np.sqrt(squares[at])) / rate
            lead[at] += slope - step * now
            squares[at] += slope * slope
    final = weights(slice(None))
    return final[:-1], final[-1]


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def fit(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from all rows of ``docs`` with a label; None if there are none.

    Document frequencies come from every row.  The weights are fitted on about
    ``sample`` whole texts of each language, chosen by a hash of ``key``; a
    fifth of those is kept aside for the temperature.
    """
    docs = docs.where(F.col(label).isNotNull())
    sizes = {row[0]: row[1] for row in docs.groupBy(label).count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    total, held = document_frequencies(docs, text)
    idf = np.log((1 + total) / (1 + held)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        for batch in batches:
            rows = [counter(raw) for raw in W.as_bytes(batch.column(text))]
            columns = [pa.array([r[i].astype(np.int32).tobytes() for r in rows], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *columns], names=["label", "found", "count"])

    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, sample / n)))[F.col(label)]
    chosen = docs.where(_uniform(F.col(key)) < share).select(F.col(label).alias("label"), text)
    rows = []
    for name, found, count in sorted(chosen.mapInArrow(features, "label string, found binary, count binary").collect()):
        found, count = np.frombuffer(found, np.int32), np.frombuffer(count, np.int32)
        if len(found):
            rows.append((found, _weigh(found, count, idf), languages.index(name)))
    unseen, seen = rows[::5], [row for k, row in enumerate(rows) if k % 5]
    weights, bias = train_ftrl(seen, len(languages))
    scores = np.array([values @ weights[found] + bias for found, values, _ in unseen]).reshape(-1, len(languages))
    labels = [label for *_, label in unseen]
    losses = {t: -np.log(_softmax(scores / t)[range(len(labels)), labels] + 1e-12).sum() for t in np.geomspace(0.1, 10, 41)}
    heat = min(losses, key=losses.get)
    return LanguageModel(languages, idf, weights / heat, bias / heat)


def _uniform(key: Column) -> Column:
    """A repeatable number from 0 to 1 for each key."""
    return F.pmod(F.xxhash64(key, F.lit("language sample")), F.lit(1 << 30)) / float(1 << 30)


def predict(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Replace the text by ``lang_pred`` and its probability ``score``.

    A text that is missing or has no letter is ``und`` with score 0, as is
    every text if nothing could be learnt.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        for batch in batches:
            names, scores = [], []
            for raw in W.as_bytes(batch.column(text)):
                found, count = counter(raw)
                if model is None or not len(found):
                    names.append(UNKNOWN), scores.append(0.0)
                    continue
                chances = _softmax(_weigh(found, count, model.idf) @ model.weights[found] + model.bias)
                names.append(model.languages[int(chances.argmax())]), scores.append(float(chances.max()))
            rest = [n for n in batch.schema.names if n != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*rest, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.mapInArrow(run, W.with_fields(docs.drop(text), lang_pred=T.StringType(), score=T.DoubleType()))
