"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Give every end of a link the smallest id it can reach.

    ``links`` has columns ``a`` and ``b``.  Returns ``id``, ``component``
    for each id in a link.  Alternates two contractions until nothing moves:
    every node sends its larger neighbours to its smallest one, then every
    node sends its smaller neighbours there.  Each round is an aggregate and
    a join on the node id; the number of rounds grows with the logarithm of
    the longest chain, and no component meets in one task.
    """
    edges = materialise(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links"
    )
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"), (F.col("m") != F.col("u")).alias("moved"))
            .groupBy("u", "v").agg(F.max("moved").alias("moved"))
        )
        large = materialise(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
            F.col("m").alias("v"),
            ((F.col("v") != F.col("m")) | F.col("moved")).alias("moved"),
        )
        small = materialise(small.groupBy("u", "v").agg(F.max("moved").alias("moved")), "links")
        edges = small.select("u", "v")
        if small.where("moved").isEmpty():
            break
    tops = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(tops)
