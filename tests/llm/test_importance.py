"""Importance resampling against a plain version, on small tables that the tests build."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.llm import importance

SCHEMA = "doc_id long, text string, row int, id int, key string, score string, n int"


def table(spark, texts, ids=None):
    """One row per text, with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, 1, 2, "x", "y", 3) for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def plain(texts, target, percent, least, seed, buckets=10_000):
    """Every document's id, features, weight, score and rank, by sorting all scores."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bucket = lambda word: zlib.crc32(word.encode()) % buckets
    s, t = (Counter(bucket(w) for text in side for w in words(text)) for side in (texts, target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    rows = {}
    for k, text in enumerate(texts):
        found = words(text)
        weight = sum(gain(bucket(w)) for w in found)
        h = int(hashlib.sha256(f"{seed}:{k}".encode()).hexdigest()[:8], 16)
        rows[k] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    fit = sorted((k for k in rows if rows[k][0] >= least), key=lambda k: (-rows[k][2], k))
    ranks = {k: n + 1 for n, k in enumerate(fit[: len(fit) * percent // 100])}
    return {k: (*row, ranks.get(k)) for k, row in rows.items()}


def test_drawn_documents_equal_a_plain_version(spark):
    rng = random.Random(3)
    letters = ["ab", "Cd", "é", "Ж", "7", "x1", "日本", "qu"]
    texts = [rng.choice([" ", ", ", "-", "\n\t"]).join("".join(rng.choices(letters, k=2)) for _ in range(rng.randint(5, 60))) for _ in range(700)]
    texts += [None, "", " ,; ", "\x1f\x85 a_b`c{d", "one", "wörd " * 20_000, texts[0]]
    target = [" ".join(rng.choices(["abab", "x17", "жé"], k=30)), None, ""]
    found = importance.resample(table(spark, texts), table(spark, target), percent=30, least_words=20)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found.collect()} == plain(texts, target, 30, 20, 2024)


@pytest.mark.parametrize("count", [0, 1, 2, 37, 499, 500, 900])
def test_smallest_keys_are_found_exactly_among_ties(spark, count):
    rows = spark.range(500).select(F.struct((F.col("id") % 3).alias("score"), F.nullif(F.col("id") % 50, F.lit(0)).alias("id"), F.col("id").alias("row")).alias("key"))
    every = sorted((k % 3, k % 50 or -1, k) for k in range(500))
    found = importance.smallest(rows, "key", count, seed=count).collect()
    assert sorted((r.key.score, r.key.id or -1, r.key.row) for r in found) == every[:count]


def test_rows_that_repeat_an_id_are_drawn_one_by_one(spark):
    texts = [" ".join("abcdefghijklmnopqrstuvwxyz")] * 40
    found = importance.resample(table(spark, texts, [7] * 39 + [None]), table(spark, ["a b"]), percent=50).collect()
    assert sorted(r.rank for r in found if r.rank) == list(range(1, 21))


def test_empty_tables_give_empty_results(spark):
    assert importance.resample(table(spark, []), table(spark, [])).collect() == []
    assert [r.rank for r in importance.resample(table(spark, ["too short"]), table(spark, [])).collect()] == [None]
