"""Prepare a training corpus from the documents table, stage by stage.

Each stage is a function of (spark, docs, tables_dir) and returns a DataFrame.
``run`` writes every stage's result to the shared checkpoint folder before the
next stage reads it, so a lost executor never costs more than one stage.

Rows that repeat an id count as one document: they stay or go together.  Rows
without an id are neither compared nor dropped as duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import lines, mixing, near_duplicates, queries, toxicity
from larder.llm.staging import materialise
from larder.llm.words import WORD
from larder.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity.score(rows, model).where("score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that an earlier document has too, and documents that consist of nothing else."""
    return lines.remove_lines(docs, lines.repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their weights: a document appears as often as the mix takes it, a part counting as a whole."""
    taken = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS).where("taken > 0")
    copies = taken.groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
    wanted = docs.where(F.col("text").rlike(WORD)).join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    repeated = wanted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the corpus: one row of token ids per document."""
    return queries.bpe.encode(docs, queries.tokenizer_file()).select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the tokenised corpus."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
