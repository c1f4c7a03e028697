"""Identity of a metric series.

A series is a metric name plus its labels.  Samples carry ``namespace``,
``pod`` and ``container`` as columns and every other label in a ``labels``
map.  The text form shown to users is

    metric{key="value",...}

with the three column labels and every map entry whose value is not empty,
keys sorted, values copied exactly.  Map entries named like a column label are
ignored, so the columns win.

Maps cannot be grouping keys, and building the text needs higher-order
functions that run interpreted, row by row.  Jobs therefore group, partition
and count by ``series_key``, an exact struct of the same parts whose common
case (no empty or shadowed label) is plain generated code, and render the
text with ``render_series`` only on the rows they return.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

COLUMN_LABELS = ("namespace", "pod", "container")


def _entry(key: str, value: Column) -> Column:
    return F.struct(F.lit(key).alias("key"), value.alias("value"))


def _identifying(e: Column) -> Column:
    return (e["value"] != F.lit("")) & ~e["key"].isin(*COLUMN_LABELS)


def label_entries(labels: str = "labels") -> Column:
    """Sorted ``array<struct<key, value>>`` of the map entries that identify a series.

    Only rows holding an empty value or a key shadowed by a column label pay
    for the filter; the others keep their sorted entries as they are.
    """
    entries = F.sort_array(F.map_entries(F.col(labels)))
    clean = ~F.array_contains(F.map_values(F.col(labels)), F.lit("")) & ~F.arrays_overlap(
        F.map_keys(F.col(labels)), F.array(*[F.lit(k) for k in COLUMN_LABELS]))
    return F.when(clean, entries).otherwise(F.filter(entries, _identifying))


def series_key(metric: str = "metric", labels: str = "labels", namespace: str = "namespace",
               pod: str = "pod", container: str = "container") -> Column:
    """``struct<metric, namespace, pod, container, entries>``: one value per series."""
    return F.struct(
        F.col(metric).alias("metric"), F.col(namespace).alias("namespace"), F.col(pod).alias("pod"),
        F.col(container).alias("container"), label_entries(labels).alias("entries"))


def series_id(key: Column) -> Column:
    """Two hashes of 64 bits that stand for a ``series_key`` value where rows must be narrow.

    Two of ten million series get the same id with a chance of about 1 in 10^25.
    """
    missing = [key[part].isNull() for part in ("metric", *COLUMN_LABELS, "entries")]  # a hash skips NULLs
    return F.struct(F.xxhash64(key, *missing).alias("a"), F.xxhash64(F.lit(1), key, *missing).alias("b"))


def entry_of(key: Column, name: str) -> Column:
    """The value of one label of a ``series_key`` value; NULL if the series lacks it."""
    return F.get(F.filter(key["entries"], lambda e: e["key"] == F.lit(name)), F.lit(0))["value"]


def render_series(key: Column) -> Column:
    """The ``metric{key="value",...}`` text of a ``series_key`` value."""
    fixed = F.array(
        _entry("namespace", key["namespace"]),
        _entry("pod", key["pod"]),
        _entry("container", key["container"]),
    )
    entries = F.sort_array(F.concat(fixed, key["entries"]))
    body = F.array_join(
        F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"'))), ",")
    return F.concat(key["metric"], F.lit("{"), body, F.lit("}"))


def series_text(metric: str = "metric", labels: str = "labels", namespace: str = "namespace",
                pod: str = "pod", container: str = "container") -> Column:
    """The ``metric{key="value",...}`` text of a sample's series, computed per row."""
    return render_series(series_key(metric, labels, namespace, pod, container))


def sorted_label_entries(labels: str = "labels") -> Column:
    """The whole label map as a sorted entry array, usable as a grouping key."""
    return F.sort_array(F.map_entries(F.col(labels)))


def legend(template: str) -> Column:
    """A text column from a legend template such as ``{{pod}} ({{container}})``.

    Each ``{{name}}`` is replaced by the column of that name (an empty string
    when it is NULL); everything else is copied as is.
    """
    parts = re.split(r"\{\{\s*([A-Za-z_][A-Za-z0-9_]*)\s*\}\}", template)
    cols = []
    for i, part in enumerate(parts):
        if i % 2:
            cols.append(F.coalesce(F.col(part).cast("string"), F.lit("")))
        elif part:
            cols.append(F.lit(part))
    return F.concat(*cols) if cols else F.lit("")
