"""Score texts with a log-bilinear language model.

The words before a token predict a vector: each has a vector of its own, scaled
by its distance, and they are added up.  A token is likely if its output vector
points the same way.  The outputs are the most frequent words, the end of a
text, and groups of rarer words that begin alike; they are dealt to classes, so
that a token's normalised log-probability takes two small softmaxes, its class
and its place in it.  Inside a group, a word has the probability that its count
gives it.

The vectors are learnt by noise-contrastive estimation: telling the next token
from noise that follows the overall frequencies.  A class is so small that the
expected value over all its noise replaces single noise words.  Every task
learns from its own texts, and the results are averaged, several times over.

Counts of all words cover the whole corpus and stay in Spark; only words above
a fixed share of it, thus a bounded number, are sent to the tasks.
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
from larder.llm.staging import materialise

CLASSES = 64
CLASS_SIZE = 64
GROUPS = 512  # of rarer words, by their first bytes
BEGINNING = 3  # bytes
SENT = 500_000  # a word is sent to the tasks if it makes up more than one in so many tokens
CONTEXT = 4
WIDTH = 16
NOISE = 8.0  # noise tokens for each real one
ROUNDS = 4
LEAST_BATCH, MOST_BATCH = 512, 1 << 14  # tokens a step: a quarter of those seen so far, within these limits
RATE = 0.2
END = 0  # stands for the end of a text among the hashed words


class Vocabulary(NamedTuple):
    """Corpus counts, and which output stands for each word that the tasks know."""

    tokens: int  # in the corpus, ends included
    types: int
    words: np.ndarray  # hashes, sorted
    counts: np.ndarray
    outputs: np.ndarray  # of each word; a word without its own output has -1 and goes by its group
    mass: np.ndarray  # of each output, one row per class: count plus one for each word, and one for unseen ones
    groups: np.ndarray  # the output of each group
    end: int


class Weights(NamedTuple):
    """The vectors of the model.  Those of outputs and classes end in a bias."""

    inputs: np.ndarray  # one row per output
    outputs: np.ndarray  # the same, by class and place in it
    classes: np.ndarray
    distances: np.ndarray


def _hashed(hasher: W.WordHasher, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and group of every word, A-Z as a-z, and where each text's words start."""
    words = hasher([text.lower() for text in W.as_bytes(column)])
    return words.hashes, (words.prefixes[0] % np.uint64(GROUPS)).astype(np.int64), words.first


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (hashed), ``group`` and ``n`` of every distinct token; each text ends with one more token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = W.WordHasher((BEGINNING,))
        for batch in W.slices(batches, text):
            hashes, group, _ = _hashed(hasher, batch.column(text))
            word, at, n = np.unique(hashes, return_index=True, return_counts=True)
            columns = np.append(word, np.uint64(END)).view(np.int64), np.append(group[at], 0), np.append(n, batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "group", "n"])

    found = docs.select(text).mapInArrow(run, "word long, group long, n long")
    return found.groupBy("word").agg(F.first("group").alias("group"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Choose the outputs, and collect the words that the tasks must know: at most ``SENT``, whatever the corpus."""
    rare = counts.where(F.col("word") != END).groupBy("group").agg(F.count(F.lit(1)).alias("types"), F.sum("n").alias("tokens")).collect()
    ends = sum(row.n for row in counts.where(F.col("word") == END).collect())
    tokens, types = ends + sum(r.tokens for r in rare), (ends > 0) + sum(r.types for r in rare)
    sent = counts.where((F.col("word") != END) & (F.col("n") * SENT > tokens)).select("word", "group", "n").toArrow()
    word, group, n = (sent[name].to_numpy() for name in sent.column_names)
    word = word.view(np.uint64)
    # Outputs go round the classes from the most frequent word on, so that all classes are used alike.
    size = CLASSES * CLASS_SIZE
    spot = np.arange(size).reshape(CLASS_SIZE, CLASSES).T.argsort(None)
    own = np.lexsort((word, -n))[: size - GROUPS - 1]
    outputs = np.full(len(word), -1)
    outputs[own] = spot[GROUPS + 1 : GROUPS + 1 + len(own)]
    mass = np.zeros(size)
    mass[spot[0]] = ends + 1
    mass[spot[1 : GROUPS + 1]] = 1
    for row in rare:
        mass[spot[1 + row.group]] += row.tokens + row.types
    mass[outputs[own]] = n[own] + 1
    np.subtract.at(mass, spot[1 + group[own]], n[own] + 1)
    order = np.argsort(word)
    return Vocabulary(tokens, types, word[order], n[order], outputs[order], mass.reshape(CLASSES, CLASS_SIZE), spot[1 : GROUPS + 1], int(spot[0]))


def _sequences(hashes: np.ndarray, group: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Outputs of all tokens with ``CONTEXT`` ends before each text, and the places of the tokens.

    Also returns each word's place in the vocabulary, or -1, and where each text's tokens start.
    """
    known = np.minimum(np.searchsorted(vocabulary.words, hashes), max(0, len(vocabulary.words) - 1))
    known = np.where(vocabulary.words[known] == hashes, known, -1) if len(vocabulary.words) else np.full(len(hashes), -1)
    output = np.where(known >= 0, vocabulary.outputs[known], -1) if len(vocabulary.words) else known
    output = np.where(output >= 0, output, vocabulary.groups[group])
    texts, length = len(first) - 1, np.diff(first) + 1
    start = np.cumsum(length) - length
    place = np.arange(length.sum()) + CONTEXT * np.repeat(np.arange(1, texts + 1), length)
    sequence = np.full(len(place) + CONTEXT * texts, vocabulary.end)
    is_word = np.ones(len(place), bool)
    is_word[start + length - 1] = False
    sequence[place[is_word]] = output
    return sequence, place, known, start


def start_weights(seed: int = 0) -> Weights:
    """Small random vectors; the model then gives every token its overall frequency."""
    inputs = np.random.default_rng(seed).normal(0, 0.1, (CLASSES * CLASS_SIZE, WIDTH)).astype(np.float32)
    zeros = lambda *shape: np.zeros(shape, np.float32)
    return Weights(inputs, zeros(CLASSES, CLASS_SIZE, WIDTH + 1), zeros(CLASSES, WIDTH + 1), np.ones((CONTEXT, WIDTH), np.float32))


def _predicted(weights: Weights, sequence: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vector that the tokens before each place predict, and a one for the bias.

    Also returns the input vectors of the stretch that the places look back
    on, and where in it each place's context begins.
    """
    low = place[0] - CONTEXT
    seen, begin = weights.inputs[sequence[low : place[-1]]], place - place[0]
    vector = np.ones((len(place), WIDTH + 1), np.float32)
    vector[:, :WIDTH] = sum(part * scale for part, scale in zip(_by_distance(seen), weights.distances))[begin]
    return vector, seen, begin


def _by_distance(stretch: np.ndarray) -> list[np.ndarray]:
    """For each distance, nearest first, the rows of a stretch that far before each of its places."""
    return [stretch[CONTEXT - 1 - i : len(stretch) - i] for i in range(CONTEXT)]


def _members(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each class that has any."""
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    edges = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    return ((c, order[edges[c] : edges[c + 1]]) for c in range(CLASSES) if edges[c] < edges[c + 1])


def log_probabilities(weights: Weights, mass: np.ndarray, sequence: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The natural log-probability of the output at each place, normalised over all outputs."""
    found = np.zeros(len(place))

    def share(x: np.ndarray, outputs: np.ndarray, mass: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Log of the wanted output's part in the mass, after each mass has been scaled by its score."""
        scaled = np.exp(x @ outputs.T)
        return np.log(scaled[np.arange(len(x)), wanted] * mass[wanted] / (scaled @ mass))

    inner_share = (mass / np.maximum(mass.sum(1, keepdims=True), 1)).astype(np.float32)
    class_share = (mass.sum(1) / mass.sum()).astype(np.float32)
    for begin in range(0, len(place), MOST_BATCH):
        part = place[begin : begin + MOST_BATCH]
        vector, _, _ = _predicted(weights, sequence, part)
        wanted, inner = np.divmod(sequence[part], CLASS_SIZE)
        found[begin : begin + MOST_BATCH] = share(vector, weights.classes, class_share, wanted)
        for c, rows in _members(wanted):
            found[begin + rows] += share(vector[rows], weights.outputs[c], inner_share[c], inner[rows])
    return found


class Learner:
    """Noise-contrastive steps with a rate that falls for each weight as its squared slopes add up (AdaGrad)."""

    def __init__(self, weights: Weights, squared: Weights, mass: np.ndarray):
        self.weights, self.squared = (Weights(*(a.copy() for a in arrays)) for arrays in (weights, squared))
        self.noise = (NOISE * mass / np.maximum(mass.sum(1, keepdims=True), 1)).astype(np.float32)
        self.class_noise = (NOISE * mass.sum(1) / mass.sum()).astype(np.float32)
        self.tokens = 0

    def read(self, sequence: np.ndarray, place: np.ndarray) -> None:
        """Learn from the tokens at some places, batch by batch."""
        begin = 0
        while begin < len(place):
            end = begin + min(max(LEAST_BATCH, self.tokens // 4), MOST_BATCH)
            self.step(sequence, place[begin:end])
            begin = end

    def step(self, sequence: np.ndarray, place: np.ndarray) -> None:
        """Move the weights towards telling the tokens at some places from noise."""
        w = self.weights
        slopes = Weights(*(np.zeros_like(a) for a in w))
        vector, seen, begin = _predicted(w, sequence, place)
        wanted, inner = np.divmod(sequence[place], CLASS_SIZE)

        def told(x: np.ndarray, outputs: np.ndarray, noise: np.ndarray, real: np.ndarray) -> np.ndarray:
            """Slope of the log-likelihood that real tokens are called real and noise is called noise."""
            with np.errstate(over="ignore"):  # an endless doubt makes a chance of 0
                doubt = np.exp(x @ -outputs.T)
            doubt *= NOISE
            doubt += 1  # one over the chance to be called real
            slope, at = -noise / doubt, (np.arange(len(x)), real)
            slope[at] += 1 - 1 / doubt[at]
            return slope

        slope = told(vector, w.classes, self.class_noise, wanted)
        slopes.classes[:] = slope.T @ vector
        back = slope @ w.classes
        for c, rows in _members(wanted):
            own = vector[rows]
            slope = told(own, w.outputs[c], self.noise[c], inner[rows])
            slopes.outputs[c] = slope.T @ own
            back[rows] += slope @ w.outputs[c]
        wide, spread = np.zeros((begin[-1] + 1, WIDTH), np.float32), np.zeros_like(seen)
        wide[begin] = back[:, :WIDTH]
        for slope, scale, before, part in zip(slopes.distances, w.distances, _by_distance(seen), _by_distance(spread)):
            slope[:] = np.einsum("ij,ij->j", wide, before)
            part += wide * scale
        cells = sequence[place[0] - CONTEXT : place[-1], None] * WIDTH + np.arange(WIDTH)
        slopes.inputs.ravel()[:] = np.bincount(cells.ravel(), spread.ravel(), w.inputs.size)
        for weight, slope, squared in zip(w, slopes, self.squared):
            slope /= len(place)
            squared += slope * slope
            weight += RATE * slope / np.sqrt(squared)
        self.tokens += len(place)


class LanguageModel(NamedTuple):
    """What scoring needs: all counts as a table, the words that tasks know, and the learnt vectors."""

    counts: DataFrame
    vocabulary: Vocabulary
    weights: Weights


PIECE = 64  # weights are averaged as rows of so many


def _learn(docs: DataFrame, text: str, vocabulary: Vocabulary, weights: Weights, squared: Weights) -> tuple[Weights, Weights]:
    """Let every task learn from its texts, starting from the given state, and average the results by the tokens seen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, learner = W.WordHasher((BEGINNING,)), Learner(weights, squared, vocabulary.mass)
        for batch in W.slices(batches, text):
            sequence, place, _, _ = _sequences(*_hashed(hasher, batch.column(text)), vocabulary)
            learner.read(sequence, place)
        if learner.tokens:
            flat = np.concatenate([w.ravel() for w in (*learner.weights, *learner.squared)])
            rows = np.append(flat, np.zeros(-len(flat) % PIECE, np.float32))
            columns = [pa.array(np.arange(len(rows) // PIECE)), pa.array(np.full(len(rows) // PIECE, float(learner.tokens))), pa.FixedSizeListArray.from_arrays(rows, PIECE).cast(pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["at", "tokens", "values"])

    found = docs.select(text).mapInArrow(run, "at long, tokens double, values array<float>")
    mean = F.array(*(F.sum(F.col("values")[i] * F.col("tokens")) / F.sum("tokens") for i in range(PIECE)))
    rows = found.groupBy("at").agg(mean.alias("values")).orderBy("at").collect()
    if not rows:
        return weights, squared
    flat, shapes = np.concatenate([np.array(row["values"], np.float32) for row in rows]), [*weights, *squared]
    parts = [part.reshape(a.shape) for part, a in zip(np.split(flat, np.cumsum([a.size for a in shapes])), shapes)]
    return Weights(*parts[: len(weights)]), Weights(*parts[len(weights) :])


def fit(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 0) -> LanguageModel:
    """Count all words of ``docs`` and learn from all its texts, a part of them in each round."""
    counts = materialise(count_words(docs, text), "word-counts")
    known, weights = vocabulary(counts), start_weights(seed)
    squared = Weights(*(np.full_like(w, 1e-6) for w in weights))
    for turn in range(ROUNDS):
        part = docs.where(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(ROUNDS)) == turn)
        weights, squared = _learn(part, text, known, weights, squared)
    return LanguageModel(counts, known, weights)


def score(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text; a missing one is empty and has one token, its end.

    Returns the id, ``n_tokens``, ``n_known`` (seen in the corpus),
    ``base_score`` and ``score``: the log10 probability by the counts alone,
    with one added to each, and by the model.
    """
    _, known, weights = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, log_mass = W.WordHasher((BEGINNING,)), np.log10(np.maximum(known.mass.ravel(), 1e-300))
        grouped = np.zeros(known.mass.size, bool)
        grouped[known.groups] = True
        ends = int(round(known.mass.ravel()[known.end])) - 1
        for batch in W.slices(batches, text):
            hashes, group, first = _hashed(hasher, batch.column(text))
            sequence, place, found, start = _sequences(hashes, group, first, known)
            is_word = np.ones(len(place), bool)
            is_word[np.append(start[1:], len(place)) - 1] = False
            count = np.full(len(place), ends)
            count[is_word] = np.where(found >= 0, np.append(known.counts, 0)[found], 0)
            by_count = np.log10(count + 1.0)
            in_group = grouped[sequence[place]]
            by_model = log_probabilities(weights, known.mass, sequence, place) / np.log(10) + in_group * (by_count - log_mass[sequence[place]])
            rest = found < 0  # words whose counts the tasks don't have
            offsets = np.concatenate([[0], np.cumsum(rest)])[first].astype(np.int32)
            add_up = lambda values: pa.array(np.add.reduceat(values, start))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(first) + 1), add_up((count > 0).astype(np.int64)), add_up(by_count), add_up(by_model),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[rest].view(np.int64)))],
                names=["id", "n_tokens", "n_known", "by_count", "by_model", "rest"],
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias(text))
    long, double = T.LongType(), T.DoubleType()
    schema = W.with_fields(rows.select("id"), n_tokens=long, n_known=long, by_count=double, by_model=double, rest=T.ArrayType(long))
    found = materialise(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    # A word that the corpus lacks adds log10(0 + 1) and drops out of the join.
    rare = model.counts.where(F.col("n") * SENT <= known.tokens).select("word", F.log10(F.col("n") + 1.0).alias("log"))
    missed = found.select("row", F.explode("rest").alias("word")).join(rare, "word").groupBy("row").agg(F.sum("log").alias("log"), F.count(F.lit(1)).alias("seen"))
    log, seen = (F.coalesce(name, F.lit(0)) for name in ("log", "seen"))
    return found.join(missed, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_known") + seen).alias("n_known"),
        (F.col("by_count") + log - F.col("n_tokens") * np.log10(known.tokens + known.types + 1.0)).alias("base_score"), (F.col("by_model") + log).alias("score"),
    )
