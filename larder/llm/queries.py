"""Jobs over a folder of tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, filter_audit, importance, language, language_model, lines, mixing, near_duplicates, nearest, quality, shards, surrogates, toxicity
from larder.llm.staging import materialise
from larder.session import fresh_path, read_table

SOURCE_WEIGHTS = (5, 2, 1)


def tokenizer_file() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _crc(column: str) -> F.Column:
    return F.crc32(F.col(column).cast("string"))


def private_details_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with keyed surrogates in place of private details.

    The key comes from SURROGATE_KEY; without it a random one is drawn, and
    nobody can link the surrogates to the details later.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_private_details(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards of equal row counts: where each row went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    written = shards.write_shards(shards.shuffle_rows(docs, 24, seed=1), fresh_path(spark, "llm-shards"))
    return written.select(
        "doc_id", shards.row_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    return token_digests(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode the texts of ``docs`` (doc_id, text)."""
    tokens = bpe.encode(docs, tokenizer_file()).select("doc_id", "ids")
    return bpe.decode(tokens, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality limits and are no outliers of their language and source."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at 5 : 2 : 1 takes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(_crc("doc_id"), F.lit(4)) == 2
    model = language.fit(docs.where(~held_out))
    return language.predict(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), size=3, percent=85)


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the lines that repeat an earlier line of the corpus up to one word."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    repeated = lines.repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed_lines"))
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return docs.select("doc_id").join(repeated, "doc_id", "left").select("doc_id", F.size(removed).alias("n_removed"), removed.alias("removed_lines"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, by a model that never saw the labels of a fifth of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(_crc("doc_id"), F.lit(5)) == 0
    model = toxicity.fit(docs.where(~held_out), read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest others, by inner product of whole-number vectors, of every fiftieth vector."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = read_table(spark, tables_dir, "embeddings").where(nearest.is_complete(F.col("embedding")))
    vectors = materialise(rows.select("vec_id", whole.alias("embedding")), "vectors")
    found = nearest.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document looks like the benchmark texts, and the tenth that is drawn for it."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source in each of the 120 orders they can run in."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return filter_audit.audit(filter_audit.mask_counts(docs, labels))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, by a language model that never saw a seventh of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(_crc("doc_id"), F.lit(7)) == 2
    model = language_model.fit(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
