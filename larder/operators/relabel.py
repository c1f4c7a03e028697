"""Relabelling of label maps, as a scrape configuration applies it to discovered targets.

Rules run in order over a ``MAP<STRING,STRING>`` column.  Regexes match the
whole string; a rule that does not match changes nothing.

* ``labelmap``: every label whose name matches ``regex`` is copied to the
  name given by ``replacement`` (default ``$1``), replacing a label of that
  name; the source label stays.
* ``replace``: the values of ``source_labels`` joined by ``separator`` (a
  missing label reads as empty) are matched against ``regex`` (default
  ``(.*)``); on a match ``target_label`` is set to ``replacement`` with
  groups substituted.

Every rule is a map expression (``map_filter``, ``transform_keys``,
``map_concat``, ``regexp_replace``) evaluated by Spark on each row, without
Python; targets are few (one per node), so their cost does not grow with the
samples.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The node-target relabelling of the cadvisor scrape job: copy node labels,
# send scrapes through the API server, and proxy to each node's cadvisor.
NODE_TARGET_RULES = (
    {"action": "labelmap", "regex": "__meta_kubernetes_node_label_(.+)"},
    {"target_label": "__address__", "replacement": "kubernetes.default.svc:443"},
    {"source_labels": ["__meta_kubernetes_node_name"], "regex": "(.+)",
     "target_label": "__metrics_path__", "replacement": "/api/v1/nodes/${1}/proxy/metrics/cadvisor"},
)

ZONE_LABEL = "topology_kubernetes_io_zone"


def _java_replacement(replacement: str) -> str:
    """``${1}`` group references as Java's ``$1``."""
    return re.sub(r"\$\{(\d+)\}", r"$\1", replacement)


def _anchored(regex: str) -> str:
    return f"^(?:{regex})$"


def _set(labels: Column, name: str, value: Column) -> Column:
    """``labels`` with ``name`` set to ``value`` (replacing an existing entry)."""
    rest = F.map_filter(labels, lambda k, v: k != F.lit(name))
    return F.map_concat(rest, F.create_map(F.lit(name), value))


def labelmap(labels: Column, regex: str, replacement: str = "$1") -> Column:
    """Copy every label whose whole name matches ``regex`` to the name ``replacement`` gives."""
    pattern = _anchored(regex)
    repl = _java_replacement(replacement)
    copies = F.transform_keys(
        F.map_filter(labels, lambda k, v: k.rlike(pattern)),
        lambda k, v: F.regexp_replace(k, pattern, repl),
    )
    rest = F.map_filter(labels, lambda k, v: ~F.array_contains(F.map_keys(copies), k))
    return F.map_concat(rest, copies)


def replace(labels: Column, target_label: str, replacement: str = "$1",
            source_labels: Sequence[str] = (), regex: str = "(.*)", separator: str = ";") -> Column:
    """Set ``target_label`` from the joined ``source_labels`` when their text wholly matches ``regex``."""
    pattern = _anchored(regex)
    if source_labels:
        parts = [F.coalesce(labels.getItem(s), F.lit("")) for s in source_labels]
        source = F.concat_ws(separator, *parts)
    else:
        source = F.lit("")
    value = F.regexp_replace(source, pattern, _java_replacement(replacement))
    return F.when(source.rlike(pattern), _set(labels, target_label, value)).otherwise(labels)


def apply_rule(labels: Column, rule: Mapping) -> Column:
    """One relabelling rule (``labelmap`` or ``replace``) applied to a label map column."""
    action = rule.get("action", "replace")
    if action == "labelmap":
        return labelmap(labels, rule["regex"], rule.get("replacement", "$1"))
    if action == "replace":
        return replace(labels, rule["target_label"], rule.get("replacement", "$1"),
                       rule.get("source_labels", ()), rule.get("regex", "(.*)"), rule.get("separator", ";"))
    raise ValueError(f"unsupported relabel action {action!r}")


def apply_rules(df: DataFrame, rules: Sequence[Mapping], source: str = "labels", target: str = "labels") -> DataFrame:
    """Apply ``rules`` in order to the map column ``source``, giving ``target``."""
    labels = F.col(source)
    for rule in rules:
        labels = apply_rule(labels, rule)
    return df.withColumn(target, labels)


def node_zones(targets: DataFrame, rules: Sequence[Mapping] = NODE_TARGET_RULES,
               zone_label: str = ZONE_LABEL) -> DataFrame:
    """``(node_name, zone)``: the zone label of each node's latest target row.

    Ties in discovery time go to the greatest zone text.  One row per node;
    the table grows with the number of nodes, not with the samples.
    """
    final = apply_rules(targets, rules, source="meta_labels", target="final")
    latest = F.max(F.struct(F.col("discovered_at"), F.col("final").getItem(zone_label).alias("zone")))
    return final.groupBy("node_name").agg(latest.alias("m")).select("node_name", F.col("m.zone").alias("zone"))
