"""Mix sources to target weights by whole numbers of equal-sized blocks.

Every source's documents are laid end to end in a seeded order and cut into
blocks of equally many words.  Blocks are awarded one after the other to the
source with the highest quotient, target / (2 * blocks so far + 1)
(Sainte-Laguë).  Because an award is never taken back, the blocks of any
prefix of shards are themselves a fair mix, which gives each shard a whole
quota per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.staging import materialise
from larder.llm.words import count_words

MOST_BLOCK_WORDS = 256
LEAST_BLOCKS = 16  # blocks are so small that the smallest target has so many
MOST_REPEATS = 3
SLICES = 1024  # each source's order is summed in so many parts, so that a large source is not one task


def target_sizes(sizes: DataFrame, weights: tuple[int, ...], most: int = MOST_REPEATS) -> DataFrame:
    """Share the total size out by weight; no source gets more than ``most`` times its size.

    ``sizes`` has ``source`` and ``source_size``.  The weights are dealt to
    the sources in code point order, a missing source last, and start again
    when used up.  What a source cannot take is shared by weight among the
    rest.  Adds ``place`` (from 1) and ``target``.
    """
    every = Window.partitionBy()  # one row per source
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cap, weight = F.col("source_size") * F.lit(float(most)), F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1)
    rows = sizes.withColumn("place", place).withColumn("cap", cap).withColumn("weight", weight.cast("double"))
    # By cap per unit of weight, the sources that stop at their cap come first; the others share one level.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(every) - before) / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level).withColumn("level", F.when(F.col("cap") > F.col("weight") * F.col("level"), F.struct(F.col("cap") / F.col("weight"), "place", "level")))
    shared = F.min("level").over(every)["level"]
    return rows.select("source", "source_size", "place", F.coalesce(F.least("cap", F.col("weight") * shared), "cap").alias("target"))


def block_quotas(targets: DataFrame, blocks: Column, shards: int) -> DataFrame:
    """Award ``blocks`` blocks by highest quotient; returns ``source``, ``place``, ``shard`` and ``quota``.

    Only the awards that are in doubt are ranked, about two per source and
    shard: the rest follow from the divisors between which the last award lies.
    """
    houses = targets.where("target > 0").select("*", blocks.alias("blocks")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("house")
    ).withColumn("seats", F.floor(F.col("blocks") * F.col("house") / shards))
    house = Window.partitionBy("house")
    half, total = F.count(F.lit(1)).over(house) / 2, F.sum("target").over(house)
    seats = lambda size: F.greatest(F.floor(F.col("target") * size / F.col("total") + 0.5), F.lit(0)).cast("long")
    houses = houses.withColumn("half", half).withColumn("total", total)
    houses = houses.withColumn("sure", seats(F.col("seats") - F.col("half"))).withColumn("most", seats(F.col("seats") + F.col("half")) + 1)
    houses = houses.withColumn("open", F.col("seats") - F.sum("sure").over(house))
    asked = houses.select("*", F.explode(F.sequence("sure", "most")).alias("k"))
    rank = F.row_number().over(house.orderBy(F.desc(F.col("target") / (2 * F.col("k") + 1)), "place"))
    won = asked.withColumn("won", (rank <= F.col("open")).cast("long")).groupBy("source", "place", "house").agg((F.first("sure") + F.sum("won")).alias("held"))
    earlier = F.lag("held", 1, 0).over(Window.partitionBy("place").orderBy("house"))
    return won.select("source", "place", (F.col("house") - 1).alias("shard"), (F.col("held") - earlier).alias("quota"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...], shards: int = 8, seed: int = 0, id_column: str = "doc_id", text: str = "text", source: str = "source",
    block_words: int = MOST_BLOCK_WORDS,
) -> DataFrame:
    """Say how many words of each document the mix takes, and for which shards.

    Returns the id, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (repeats counted) and ``shards``, where each repeat begins.  Every
    shard takes its own quota of each source, one after the other in the
    seeded order.  The mix is as large as the input.  Blocks have at most
    ``block_words`` words, and fewer where a target is small.  A
    source with fewer words than its quota is gone through again, at most
    three times in all.  Texts without words have size 0 and nothing taken.
    The same rows, seed and block size give the same mix.
    """
    order = F.xxhash64(id_column, F.lit(seed))
    sized = docs.select(F.col(id_column), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), order.alias("order"))
    sized = materialise(sized.withColumn("slice", F.pmod("order", F.lit(SLICES))), "sizes")
    slices = materialise(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    targets = materialise(target_sizes(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights), "targets")
    total, least = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.min(F.when(F.col("target") > 0, F.col("target")))).first()
    block = max(1, min(block_words, int((least or 0) / LEAST_BLOCKS)))
    held = F.sum("quota").over(Window.partitionBy("place").orderBy("shard")) * block
    quotas = block_quotas(targets, F.lit(round(total / block)), shards).select("place", held.alias("words"))
    quotas = quotas.groupBy("place").agg(F.max("words").alias("words"), F.array_sort(F.collect_list("words")).alias("ends"))  # one per shard
    words = F.least(F.coalesce("words", F.lit(0)), F.col("source_size") * MOST_REPEATS)
    plan = targets.join(quotas, "place", "left").select(F.col("source").alias("_source"), "source_size", "target", words.alias("words"), "ends")
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    offsets = slices.select("source", "slice", before.alias("before")).join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_source"), F.col("slice").alias("_slice"), "before", "source_size", "target", "words", "ends"
    )
    inside = Window.partitionBy("source", "slice").orderBy("order", id_column).rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("end", F.sum("size").over(inside)).join(
        offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    )
    whole = F.greatest("source_size", F.lit(1))
    passes, rest = F.floor(F.col("words") / whole), F.col("words") % whole
    partly = F.greatest(F.least(F.col("before") + F.col("end"), rest) - (F.col("before") + F.col("end") - F.col("size")), F.lit(0))
    begin = F.col("before") + F.col("end") - F.col("size")
    repeats = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda k: begin + k * F.col("source_size")), lambda at: (at < F.col("words")) & (F.col("size") > 0))
    shard = F.transform(repeats, lambda at: F.size(F.filter("ends", lambda end: end <= at)))
    return placed.select(
        id_column, "source", "size", "source_size", "target", (passes * F.col("size") + partly).cast("long").alias("taken"), shard.alias("shards")
    )
