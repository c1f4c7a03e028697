"""Column predicates about missing and invalid values.

Spark ranks NaN above every number in ``max`` and keeps it through ``avg``,
so the jobs decide explicitly which of NULL, NaN and the infinities count as
missing.  All predicates here are plain column expressions: they stay inside
whole-stage code generation and simple ones are pushed to the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_floating(df: DataFrame, name: str) -> bool:
    """True for a DOUBLE or FLOAT column, the types that can hold NaN."""
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def present(col: Column, floating: bool = True) -> Column:
    """True when ``col`` is not NULL and, for floating columns, not NaN."""
    cond = col.isNotNull()
    if floating:
        cond = cond & ~F.isnan(col)
    return cond


def finite(col: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return present(col) & (F.abs(col) != F.lit(float("inf")))


def all_present(df: DataFrame, subset: list[str] | None = None) -> Column:
    """True when every column of ``subset`` (default: all columns) has a value."""
    names = list(subset) if subset is not None else df.columns
    if not names:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [present(F.col(n), is_floating(df, n)) for n in names])
