"""Exact top-k search compared with scoring every pair."""

import numpy as np

from larder.llm import nearest


def test_top_k_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    values = np.random.default_rng(1).integers(-9, 9, (400, 20)).astype(float)
    values[50:90] = values[0]  # many ties
    rows = [(k, v.tolist(), 1) for k, v in enumerate(values)]
    odd = [(900, None, 1), (901, [None] * 20, 1), (902, [float("nan")] * 20, 1), (903, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = nearest.top_k(df, df.where("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, 400, 10):
        scores = values @ values[query]
        best = [k for k in np.lexsort((np.arange(400), -scores)) if k != query][:5]
        expected += [(query, rank + 1, k, scores[k]) for rank, k in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    assert nearest.top_k(df.where("false"), df.where("false"), 5).count() == 0
