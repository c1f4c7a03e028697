"""Importance resampling: draw the documents whose words look most like a target collection.

Words fall into hashed buckets.  A bucket's gain says how much more frequent
it is in the target texts than in the corpus, and a document weighs the sum of
the gains of its words.  Weights with Gumbel noise on top, highest first, are a
draw without replacement in proportion to the importance.

The cut between drawn and undrawn documents is found by distributed
quickselect: every pass takes a few random rows as pivots, counts exactly how
many rows lie below, at and above each, and goes on between two of them.  Only
the drawn documents are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm import words as W
from larder.llm.staging import materialise

BUCKETS = 10_000
PIVOTS = 24

#: Letters, digits and all bytes beyond ASCII make words; A-Z count as a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _bucketed(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of some texts, and how many words each text has."""
    texts = pa.array([text.translate(_FOLD) for text in W.as_bytes(column)], pa.binary()).cast(pa.string())
    found = pc.ascii_split_whitespace(texts)
    words = found.flatten()
    filled = pc.greater(pc.binary_length(words), 0)  # white space at an edge leaves an empty word
    row = pc.list_parent_indices(found).filter(filled).to_numpy()
    coded = words.filter(filled).dictionary_encode()
    bucket = np.array([zlib.crc32(word) % buckets for word in coded.dictionary.cast(pa.binary()).to_pylist()], np.int64)
    return bucket[coded.indices.to_numpy()], np.bincount(row, minlength=len(texts))


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts; every task adds up an array before anything is sent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in W.slices(batches, text):
            total += np.bincount(_bucketed(batch.column(text), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down; one is added to every count."""
    buckets = len(corpus)
    ratio = (target + 1.0) * (float(corpus.sum()) + buckets) / ((corpus + 1.0) * (float(target.sum()) + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, text: str = "text") -> DataFrame:
    """Replace the text by ``n_features``, its number of words, and ``weight``, the sum of their gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, text):
            bucket, size = _bucketed(batch.column(text), len(gain))
            sums = np.concatenate([[0], np.cumsum(gain[bucket])])
            end = np.cumsum(size)
            rest = [n for n in batch.schema.names if n != text]
            columns = [*(batch.column(n) for n in rest), pa.array(size), pa.array(sums[end] - sums[end - size])]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, "n_features", "weight"])

    return docs.mapInArrow(run, W.with_fields(docs.drop(text), n_features=T.LongType(), weight=T.LongType()))


def gumbel(id_column: str, seed: int) -> Column:
    """A thousand times a Gumbel variate that depends on the id and the seed alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def smallest(rows: DataFrame, key: str, count: int, seed: int = 0) -> DataFrame:
    """The ``count`` rows with the smallest ``key``, found without sorting.

    Keys must be distinct.  ``rows`` is read once per pass, and a pass leaves
    about one row in ``PIVOTS``; the driver only sees pivots and counts.
    """
    if count <= 0:
        return rows.limit(0)
    left, rest, turn = rows, count, 0
    while True:
        turn += 1
        drawn = left.orderBy(F.xxhash64(key, F.lit(seed + turn)), key).select(key).limit(PIVOTS)
        pivots = [_literal(row[0], rows.schema[key].dataType) for row in drawn.orderBy(key).collect()]
        if not pivots:
            return rows
        # A row above i pivots and at or above j of them lies between two pivots if i = j, and is a pivot if not.
        above = reduce(add, [(F.col(key) > p).cast("int") for p in pivots])
        reached = reduce(add, [(F.col(key) >= p).cast("int") for p in pivots])
        parts = left.groupBy(above.alias("above"), reached.alias("reached")).count().orderBy("above", "reached").collect()
        for part in parts:
            if rest <= part["count"]:
                break
            rest -= part["count"]
        else:
            return rows
        if part.above < part.reached:
            return rows.where(F.col(key) <= pivots[part.above])
        if part.above > 0:
            left = left.where(F.col(key) > pivots[part.above - 1])
        if part.above < len(pivots):
            left = left.where(F.col(key) < pivots[part.above])


def _literal(value: T.Row, kind: T.StructType) -> Column:
    """A composite key as a constant of exactly its own type."""
    return F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(value, kind)))


def ranked(rows: DataFrame, key: str) -> DataFrame:
    """Add ``rank``, from 1 in order of ``key``: ranges are sorted side by side, and each starts where the one before ends."""
    ranges = materialise(rows.repartitionByRange(key).withColumn("_range", F.spark_partition_id()), "ranges")
    before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")  # one row per range
    starts = ranges.groupBy("_range").count().select("_range", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return ranges.withColumn("_place", place).join(F.broadcast(starts), "_range").withColumn("rank", F.col("_before") + F.col("_place")).drop("_range", "_before", "_place")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Weigh every document against the texts of ``target`` and draw ``percent`` per cent of those with ``least_words`` words.

    Returns the id, ``n_features``, ``weight``, ``score`` (weight plus noise)
    and ``rank``: 1 for the highest score, null if not drawn.  Ties go to the
    smaller id, a missing id first.  A missing text has no words and weighs 0.  Rows that repeat
    an id and a text tie, and are drawn one by one.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target, text))
    weighed = weigh(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")), gain, "text")
    scored = materialise(
        weighed.withColumn("score", F.col("weight") + gumbel("id", seed)).withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    fit = scored.where(F.col("n_features") >= least_words).select(F.struct((-F.col("score")).alias("score"), "id", "row").alias("key"))
    winners = ranked(smallest(fit, "key", fit.count() * percent // 100, seed), "key").select(F.col("key.row").alias("row"), "rank")
    return scored.join(winners, "row", "left").select(F.col("id").alias(id_column), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
