"""Quality rules for documents: fixed limits first, then robust outliers within each language and source.

Each document becomes a short vector of transformed text statistics.  For
every group the minimum-covariance-determinant estimate is found by
concentration steps over all its rows: keep the three quarters nearest to the
current centre, fit centre and covariance on them, repeat.  A document whose
Mahalanobis distance exceeds the cut is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm import words as W
from larder.llm.staging import materialise

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: The statistics and the least spread each is given: differences below it never count as unusual.
SPREAD = {"length": 0.5, "word_length": 0.12, "symbols": 0.05, "capitals": 0.07, "dup_lines": 0.15, "repeats": 0.15}
CORE = 0.75  # share of a group's rows that the estimate rests on
STEPS = 4
CUT = 33.1  # squared distance that one in 100,000 rows of a normal law with six statistics exceeds
GROUP_ROWS = 200  # the rows of a smaller group are judged by all rows of its language, or by all there are


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Count words, characters, symbols, repeated lines and repeated three-word windows of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, capitals = W.WordHasher(), bytes(range(65, 91))
        for batch in W.slices(batches, text):
            raw = W.as_bytes(batch.column(text))
            words, rows = hasher(raw), []
            three = words.hashes[:-2] * np.uint64(3) + W.mix(words.hashes[1:-1]) + W.mix(words.hashes[2:] + np.uint64(1))
            for data, start, end in zip(raw, words.first[:-1].tolist(), words.first[1:].tolist()):
                string = data.decode("utf-8", "replace")
                lines = [line for line in string.split("\n") if line.strip(" \t\x0b\x0c\r")]
                repeated = 0
                if end - start > 3:
                    _, inverse, count = np.unique(three[start : end - 2], return_inverse=True, return_counts=True)
                    found = np.flatnonzero(count[inverse] > 1)
                    repeated = len(np.unique(np.concatenate([found, found + 1, found + 2])))
                rows.append((
                    end - start,
                    len(string) - sum(map(string.count, " \t\n\x0b\x0c\r")),
                    sum(map(string.count, SYMBOLS)),
                    len(lines) - len(set(lines)),
                    repeated,
                    len(lines),
                    len(data) - len(data.translate(None, capitals)),
                ))
            columns = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
            keep = [batch.column(n) for n in batch.schema.names if n != text]
            names = [n for n in batch.schema.names if n != text]
            yield pa.RecordBatch.from_arrays([*keep, *map(pa.array, columns)], names=[*names, *COUNTS])

    return docs.mapInArrow(run, W.with_fields(docs.drop(text), **dict.fromkeys(COUNTS, T.LongType())))


def _vector() -> dict[str, Column]:
    """The transformed statistics of a document with at least one word."""
    words, part = F.greatest("n_words", F.lit(1)), lambda a, b: F.sqrt(F.col(a) / F.greatest(b, F.lit(1)))
    return {
        "length": F.log(words),
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / words),
        "symbols": part("n_symbols", "word_chars"),
        "capitals": part("n_capitals", "word_chars"),
        "dup_lines": part("n_dup_lines", "n_lines"),
        "repeats": part("n_repeat_words", "n_words"),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's statistics from its group's ``centre`` under ``inverse``."""
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(SPREAD)]
    size = len(off)
    return reduce(add, [off[i] * off[j] * F.col("inverse")[i * size + j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)])


def _fit(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """One concentration step for every group, from sums per group and ring of distance."""
    names, size = list(SPREAD), len(SPREAD)
    ring = F.floor(16 * F.log2(1 + _distance())).cast("int").alias("ring")
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = (
        rows.join(estimate, "group").select("group", ring, *names).groupBy("group", "ring")
        .agg(F.count(F.lit(1)).alias("n"), *(F.sum(n).alias(f"s{i}") for i, n in enumerate(names)),
             *(F.sum(F.col(names[i]) * F.col(names[j])).alias(f"s{i}_{j}") for i, j in pairs))
    )
    floor, median = np.array(list(SPREAD.values())) ** 2, 5.348  # median of the chi-squared law with six degrees of freedom

    def solve(rings: pd.DataFrame) -> pd.DataFrame:
        rings = rings.sort_values("ring", ignore_index=True)
        reached = rings.n.cumsum()
        core = rings[: int(np.searchsorted(reached, CORE * reached.iloc[-1])) + 1]
        total = core.drop(columns=["group", "ring"]).sum()
        centre = np.array([total[f"s{i}"] for i in range(size)]) / total.n
        spread = np.zeros((size, size))
        for i, j in pairs:
            spread[i, j] = spread[j, i] = total[f"s{i}_{j}"] / total.n - centre[i] * centre[j]
        spread = spread * 1.6 + np.diag(floor)  # the nearest three quarters spread less than the whole
        return pd.DataFrame({"group": [rings.group[0]], "centre": [centre], "inverse": [np.linalg.inv(spread).ravel()]})

    return sums.groupBy("group").applyInPandas(solve, "group string, centre array<double>, inverse array<double>")


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Judge every document; returns the id, the counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    three-word windows that occur twice.  ``distance``: the squared robust
    distance of the rest within their group; ``kept`` if it is at most
    ``CUT``.  A missing text has no words and fails.  A missing language or
    source is a group of its own.
    """
    counted = text_statistics(docs.select(id_column, *groups, text), id_column, text)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    keys = [F.to_json(F.struct(*groups[:k])) for k in range(len(groups), 0, -1)]
    counted = materialise(
        counted.select(id_column, *COUNTS, failed.alias("base_failed"), *(k.alias(f"_key{i}") for i, k in enumerate(keys))), "statistics"
    )
    passed = counted.where("not base_failed").select("*", *(c.alias(n) for n, c in _vector().items()))
    group = F.lit("all")
    for i in reversed(range(len(keys))):
        sizes = passed.groupBy(f"_key{i}").count().where(F.col("count") >= GROUP_ROWS).select(f"_key{i}", F.lit(True).alias(f"_large{i}"))
        passed = passed.join(sizes, f"_key{i}", "left")
        group = F.when(F.col(f"_large{i}"), F.concat(F.lit(f"{i}"), f"_key{i}")).otherwise(group)
    # A row counts in its own group, and in the wider ones that smaller groups are judged by.
    wider = F.explode(F.array(*(F.concat(F.lit(f"{i}"), f"_key{i}") for i in range(len(keys))), F.lit("all"))).alias("group")
    passed = passed.withColumn("own", group)
    rows = passed.select(id_column, "own", wider, *SPREAD).join(passed.select(F.col("own").alias("group")).distinct(), "group", "left_semi")
    rows = materialise(rows, "vectors")
    # The first centre is the median of each statistic; its spread is that of the middle half.
    middle = rows.groupBy("group").agg(*(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in SPREAD))
    width = [F.pow((F.col(n)[2] - F.col(n)[0]) / 1.35, 2) + s * s for n, s in SPREAD.items()]
    cells = [1 / width[i] if i == j else F.lit(0.0) for i in range(len(width)) for j in range(len(width))]
    estimate = middle.select("group", F.array(*(F.col(n)[1] for n in SPREAD)).alias("centre"), F.array(*cells).alias("inverse"))
    for _ in range(STEPS):
        estimate = materialise(_fit(rows, estimate), "estimates")
    judged = rows.where("own = group").join(estimate, "group").select(id_column, _distance().alias("distance"))
    return counted.join(judged, id_column, "left").select(
        id_column, *COUNTS, "base_failed", "distance", F.coalesce(~F.col("base_failed") & (F.col("distance") <= CUT), F.lit(False)).alias("kept")
    )
