"""Writing stage tables to files.

Every write replaces its target, so a rerun never appends a second copy.  A
write whose target is one of the tables the DataFrame reads is refused before
anything is written: overwriting a table from a read of itself deletes the
input first and leaves an empty or partial table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from larder.session import fresh_path


def normalized(path: str) -> str:
    """A path in a comparable form (scheme-less local paths made absolute)."""
    return _norm(path)


def _norm(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = p[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
    if "://" not in p:
        p = os.path.normpath(os.path.abspath(p))
    return p


def source_relations(df: DataFrame) -> list:
    """The stored tables that the analysed plan of ``df`` reads; a cached DataFrame still names them there."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = [leaves.apply(i) for i in range(leaves.size())]
    return [leaf.relation() for leaf in found if leaf.getClass().getSimpleName() == "LogicalRelation"]


def reads_from(df: DataFrame, target: str) -> bool:
    """True when ``df`` reads a folder or file at, below or above ``target``."""
    t = _norm(target) + "/"
    for relation in source_relations(df):
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            roots = relation.location().rootPaths()
            paths = [_norm(roots.apply(i).toString()) + "/" for i in range(roots.size())]
            if any(p.startswith(t) or t.startswith(p) for p in paths):
                return True
    return False


def exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def overwrite(df: DataFrame, target: str, distribute_by: str | list[str] | None = None,
              parts: int | None = None, partition_by: str | list[str] | None = None,
              fmt: str = "parquet") -> None:
    """Replace the table at ``target`` with the rows of ``df``.

    ``distribute_by`` hash-partitions the rows by those columns first, so all
    rows of one key land in one file of the output (``parts`` files at most;
    by default the session's shuffle width).  ``partition_by`` writes one
    folder per value, e.g. per day.

    Rows that replace an existing table are computed in full below the
    checkpoint folder first, so a job that fails leaves the old table alone.
    If the last step fails, when the old table may be gone, the error names
    the folder where the new rows are whole.
    """
    if reads_from(df, target):
        raise ValueError(f"refusing to overwrite {target!r}: it is also the source being read")
    spark, staged = df.sparkSession, None
    if exists(spark, target):
        staged = fresh_path(spark, "replacement")
        df.write.parquet(staged)
        df = spark.read.schema(df.schema).parquet(staged)
    out = df
    if distribute_by is not None:
        keys = [distribute_by] if isinstance(distribute_by, str) else list(distribute_by)
        out = out.repartition(parts, *keys) if parts else out.repartition(*keys)
    writer = out.write.mode("overwrite").format(fmt)
    if partition_by is not None:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    try:
        writer.save(target)
    except Exception as error:
        if staged is None:
            raise
        raise OSError(f"replacing {target!r} failed; its new rows are whole in {staged!r}") from error


def read(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table."""
    return spark.read.format(fmt).load(path)
