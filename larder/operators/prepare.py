"""Row-level preparation of a stage table: ids, dropping incomplete rows, previews, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.values import all_present


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique, non-consecutive 64-bit key, replacing any column of that name.

    The value is ``partition index * 2^33 + row offset``, so it depends on how
    the input is split.  It is only stable once written: write the result
    before any other job reads it (see ``larder.sources.tables.overwrite``).
    """
    rest = [c for c in df.columns if c != name]
    return df.select(*rest, F.monotonically_increasing_id().alias(name))


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column of ``subset`` (default: all).

    NULL is missing everywhere, NaN in floating columns.  Infinities, negative
    numbers, empty strings and the text 'NaN' are values and are kept.  The
    predicate is a conjunction of ``IS NOT NULL`` and ``NOT isnan`` terms, so
    the null checks reach the Parquet scan.
    """
    return df.where(all_present(df, subset))


def preview(df: DataFrame, n: int = 5, order_by: str | list[str] = "id") -> DataFrame:
    """The first ``n`` rows by ``order_by``: a per-partition top-n, then a merge."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*keys).limit(n)


def row_count(df: DataFrame) -> int:
    """Number of rows (an action)."""
    return df.count()
