"""The language model: exact counts, normalised probabilities, and better scores on unseen text than counts alone give."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from larder.llm import language_model

SCHEMA = "doc_id long, text string, n int, row int, id int, word string, rest string, log double"


def table(spark, texts, first=0):
    """One row per text, with columns whose names the operator uses itself."""
    return spark.createDataFrame([(first + k, t, 1, 2, 3, "x", "y", 4.0) for k, t in enumerate(texts)], SCHEMA)


def tokens(text):
    """Lower-cased words, then one end."""
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("sent", [500_000, 300, 1])
def test_counts_and_base_scores_equal_a_plain_version(spark, monkeypatch, sent):
    monkeypatch.setattr(language_model, "SENT", sent)  # from most words known to the tasks to none
    rng = random.Random(1)
    words = ["The", "the", "É", "é", "x\x85y", "日本", *(f"w{k}" for k in range(300))]
    texts = [" ".join(rng.choices(words, rng.choices([1, 9], k=len(words)), k=rng.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " \n\t", texts[0], "long text " * 30_000]
    unseen = ["never seen the", None, "w1 w1 new new new", *texts]
    counts = Counter(t for text in texts for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    model = language_model.fit(table(spark, texts))
    found = {r.doc_id: r for r in language_model.score(table(spark, unseen), model).collect()}
    assert model.vocabulary.tokens == total and len(found) == len(unseen)
    for k, text in enumerate(unseen):
        own = tokens(text)
        assert (found[k].n_tokens, found[k].n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert found[k].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own))
        assert found[k].score < 0


def test_probabilities_add_up_to_one(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdefgh", k=30)) for _ in range(200)]
    _, known, weights = language_model.fit(table(spark, texts))
    used = np.flatnonzero(known.mass.ravel())
    before = rng.choices(used.tolist(), k=language_model.CONTEXT)
    sequence = np.concatenate([[*before, output] for output in used])
    place = np.arange(language_model.CONTEXT, len(sequence), language_model.CONTEXT + 1)
    assert np.exp(language_model.log_probabilities(weights, known.mass, sequence, place)).sum() == pytest.approx(1, abs=1e-4)


def test_context_helps_on_unseen_text(spark):
    rng, sides = random.Random(3), ([f"a{k}" for k in range(200)], [f"b{k}" for k in range(200)])
    texts = [" ".join(rng.choices(sides[k % 2], k=100)) for k in range(3000)]
    model = language_model.fit(table(spark, texts[:2500]))
    rows = language_model.score(table(spark, texts[2500:]), model).collect()
    # Two languages of equal size: to know which one it is saves a bit for every word but the first.
    gained = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gained > 0.75 * math.log10(2)


def test_empty_tables(spark):
    model = language_model.fit(table(spark, []))
    assert language_model.score(table(spark, []), model).collect() == []
    only = language_model.score(table(spark, ["one", None]), model).collect()
    assert [(r.n_known, r.base_score) for r in only] == [(0, 0.0)] * 2 and all(math.isfinite(r.score) for r in only)
