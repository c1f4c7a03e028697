"""The corpus pipeline on a small table that the test builds, odd rows included."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int"
WORDS = [f"w{k}" for k in range(400)]


def prose(seed, count=120):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Forty toxic documents (made up: two words stand for insults), a hundred clean ones, copies and odd rows."""
    texts = {k: prose(k) + (" grobian lump" if k < 40 else "") for k in range(140)}
    texts |= {140: texts[100], 141: texts[101].replace(texts[101].split()[50], "changed", 1), 142: None, 143: "", 144: prose(144, 20_000)}
    rows = [(k, text, "en", "ab"[k % 2], len(text or ""), 7) for k, text in texts.items()]
    rows += [rows[60], (None, prose(200), None, None, None, None), (None, None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 40)) for k in range(120)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df):
    return sorted((row.doc_id for row in df.select("doc_id").collect()), key=lambda k: (k is None, k))


def test_toxic_documents_go_and_rows_stay_as_they_are(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert kept.schema == docs.schema and kept.exceptAll(docs).isEmpty()
    assert ids(kept) == [*range(40, 61), *range(60, 145), None, None]


def test_one_of_each_group_stays(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id >= 40 or doc_id is null")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(40, 61), *range(60, 140), 142, 143, 144, None, None]


def test_mix_repeats_whole_documents_at_most_three_times(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id between 50 and 70 or doc_id is null or text is null")
    found = ids(corpus_pipeline.mix(spark, docs, tables))
    assert 142 not in found and all(found.count(k) <= 3 * (1 + (k == 60)) for k in found)


def test_whole_run_returns_tokens(spark, tables):
    pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = corpus_pipeline.run(spark, tables).collect()
    assert found and all(row.n_tokens == len(row.ids) > 0 for row in found)
    assert not {row.doc_id for row in found} & {*range(40), 140, 142, 143}
