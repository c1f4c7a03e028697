"""How filters that run one after the other share out their removals, for every order they could run in.

Each document fails some set of the filters: its mask.  A filter at place p of
an order removes what fails it and was still there, so a document goes at the
smallest place among the filters that it fails.  For all masks and orders at
once that is a min-plus product of two small matrices.  Only the number of
documents per mask is ever needed, so the documents are read once, however
many orders there are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import words as W
from larder.llm.staging import materialise

FILTERS = "ABCDE"
#: What a text must be to fail each of the first four filters; the fifth is an earlier text that is equal.
LEAST_WORDS = 50
LEAST_DISTINCT = 65  # per cent of the words
MOST_CAPITALS = 5  # per cent of the characters
SYMBOLS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(65, 91))
CONTINUED = bytes(range(128, 192))  # bytes that go on with a character
WEIGHTS = ("documents", "good", "toxic")


def text_failures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by ``failed``, one bit per filter of the first four, and ``digest``, equal for equal texts only."""

    def failures(data: bytes) -> int:
        words = data.split()  # at the six ASCII spaces
        characters = len(data.translate(None, CONTINUED))
        capitals = len(data) - len(data.translate(None, CAPITALS))
        return (
            (len(words) < LEAST_WORDS)
            + 2 * (100 * len(set(words)) < LEAST_DISTINCT * len(words))
            + 4 * (100 * capitals > MOST_CAPITALS * characters)
            + 8 * bool(SYMBOLS.search(data))
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, text):
            raw = W.as_bytes(batch.column(text))
            rest = [n for n in batch.schema.names if n != text]
            found = [pa.array([failures(data) for data in raw], pa.int32()), pa.array([hashlib.sha256(data).digest() for data in raw], pa.binary())]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), *found], names=[*rest, "failed", "digest"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop(text).schema), "failed int", "digest binary"])
    return docs.mapInArrow(run, schema)


def mask_counts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Documents per ``part`` and ``mask``, and how many of them are labelled good and toxic.

    All copies of a text fail the same filters but the last, which spares the
    one with the smallest id.  So the copies are counted as all less the first
    ones, and no document ever has to find its copies again.
    """
    known = labels.groupBy(F.col(id_column).alias("_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = text_failures(docs.select(F.col(id_column).alias("_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text")), "text")
    one = lambda name: F.coalesce(name, F.lit(False)).cast("long").alias(name)
    doc = F.struct("part", "failed", one("good"), one("toxic")).alias("doc")
    rows = materialise(judged.join(known, "_id", "left").select("_id", "digest", doc), "failures")
    # Missing ids come last; of rows that repeat an id and a text, all but one count as copies.
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("_id").isNull().alias("unknown"), "_id", "doc")).alias("first"), F.count(F.lit(1)).alias("n"))
    every = rows.groupBy("doc").agg(F.count(F.lit(1)).alias("n")).select("doc", "n", F.lit(0).alias("spared"))
    spared = first.groupBy("first.doc").agg(F.count(F.lit(1)).alias("n")).select("doc", F.lit(0).alias("n"), F.col("n").alias("spared"))
    both = every.union(spared).groupBy("doc").agg(F.sum("n").alias("n"), F.sum("spared").alias("spared"))
    split = both.select("doc", F.explode(F.array(
        F.struct(F.col("doc.failed").alias("mask"), F.col("spared").alias("n")), F.struct((F.col("doc.failed") + 16).alias("mask"), (F.col("n") - F.col("spared")).alias("n"))
    )).alias("of"))
    return split.groupBy("doc.part", "of.mask").agg(
        F.sum("of.n").alias("documents"), F.sum(F.col("of.n") * F.col("doc.good")).alias("good"), F.sum(F.col("of.n") * F.col("doc.toxic")).alias("toxic")
    )


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters (one row each), and the place, from 0, at which each order removes each mask.

    The place of what fails nothing is the number of filters.
    """
    orders = np.array(list(permutations(range(filters))))
    places = np.argsort(orders, 1)  # where each filter stands: the inverse permutation
    fails = np.arange(2**filters)[:, None] >> np.arange(filters) & 1 == 1
    cost = np.where(fails, 0, filters)
    return orders, np.minimum((places[:, None, :] + cost[None, :, :]).min(2), filters)


def audit(counts: DataFrame, names: str = FILTERS) -> DataFrame:
    """What every filter does at every step of every order, per part.

    ``counts`` has ``part``, ``mask`` and the columns of ``WEIGHTS``.  Returns one
    row per part, order and step, zeros included: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter but went before),
    ``unique_fails`` (fail its filter only), ``good_lost`` and ``toxic_lost``
    (labelled documents among the removed), and ``shapley``: what the filter
    removes over all orders together.
    """
    size = len(names)
    orders, gone = removal_steps(size)
    fails = np.arange(2**size)[:, None] >> np.arange(size) & 1
    labels = ["".join(names[f] for f in order) for order in orders]

    def of_part(weights: np.ndarray) -> np.ndarray:
        """The eight numbers of each order and step, from counts per weight and mask."""
        at = (np.arange(len(orders))[:, None] * (size + 1) + gone).ravel()
        # Whole numbers below 2**53 stay exact in the scattered sums.
        removed = np.stack([np.bincount(at, np.tile(w, len(orders)), len(orders) * (size + 1)).reshape(-1, size + 1)[:, :size] for w in weights]).astype(np.int64)
        failing, alone = (weights[0] @ fails)[orders], weights[0][1 << orders]
        kept = weights[0].sum() - np.cumsum(removed[0], 1)
        shapley = np.bincount(orders.ravel(), removed[0].ravel(), size).astype(np.int64)[orders]
        return np.stack([kept, removed[0], failing - removed[0], alone, removed[1], removed[2], shapley]).reshape(7, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, masks, *weights in zip(*(column.to_pylist() for column in batch.columns)):
                table = np.zeros((len(WEIGHTS), 2**size), np.int64)
                table[:, masks] = weights
                rows = len(orders) * size
                columns = [pa.array([part] * rows), pa.array(np.repeat(labels, size)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)))]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, of_part(table))], names=names_out)

    names_out = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names_out[3:])
    rows = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *WEIGHTS)).alias("rows"))  # at most one per mask
    return rows.select("part", *(F.col(f"rows.{name}").alias(name) for name in ("mask", *WEIGHTS))).mapInArrow(run, schema)
