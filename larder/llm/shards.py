"""Uniform shuffle of a table larger than memory, in two passes.

The first pass scatters the rows over buckets by a seeded hash of their id;
there are so many buckets that each fits in memory.  The second pass puts each
bucket in a random order (Fisher-Yates) and deals the buckets, end to end,
into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.words import with_fields

BUCKET_BYTES = 32 << 20


def row_bytes(text: str = "text") -> F.Column:
    """Stored size of a row: the UTF-8 bytes of its text, and eight for its id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def shuffle_rows(
    docs: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows with ``shard`` (from 0) and ``slot`` (their place in the shard, from 0).

    The order depends on the ids, the seed and ``bucket_bytes`` alone, so a
    lost task is repeated with the same outcome.  Rows that repeat an id share
    a bucket.  Columns already called ``shard`` or ``slot`` are replaced.  One
    number per bucket is held on the driver: 8 bytes for each 32 MB of text.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes(text)).alias("bytes")).first()
    buckets = max(shards, math.ceil((total.bytes or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(id_column, F.lit(seed)), F.lit(buckets)).cast("int").alias("_bucket")
    counts = np.zeros(buckets, np.int64)
    for found, count in docs.select(bucket).groupBy("_bucket").count().collect():
        counts[found] = count
    before, rows = np.cumsum(counts) - counts, total.n

    def deal(key: tuple, table: pa.Table) -> pa.Table:
        at = key[0].as_py()
        order = np.argsort(table[id_column].to_numpy(), kind="stable")
        np.random.default_rng([seed, at]).shuffle(order)  # numpy's shuffle is Fisher-Yates
        place = before[at] + np.arange(len(order))
        shard = place * shards // rows
        slot = place + (-rows * shard) // shards  # less the first place of the shard, rows * shard / shards rounded up
        shuffled = table.drop_columns("_bucket").take(pa.array(order))
        return shuffled.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64()))

    schema = with_fields(docs, shard=T.IntegerType(), slot=T.LongType())
    return docs.select("*", bucket).groupBy("_bucket").applyInArrow(deal, schema)


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write one folder per shard, rows in slot order within each file, and return the written table."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return shuffled.sparkSession.read.schema(shuffled.schema).parquet(path)
