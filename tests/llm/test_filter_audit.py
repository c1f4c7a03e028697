"""The filter audit against filters that really run one after the other, on small tables that the tests build."""

from __future__ import annotations

import random
import re
from itertools import permutations

from larder.llm import filter_audit

FIELDS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def tables(spark, docs, labels):
    """Documents of (id, text, source) with columns whose names the operator uses itself, and labels."""
    rows = [(*d, 1, "x", 2, "y") for d in docs]
    return (spark.createDataFrame(rows, "doc_id long, text string, source string, failed int, digest string, mask int, part string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def failures(docs):
    """The filters that each document fails."""
    found = {}
    for k, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found[k] = {name for name, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any(j < k and (other or "") == text for j, other, _ in docs),
        }.items() if bad}
    return found


def plain(docs, labels):
    """Run all 120 orders over the documents themselves."""
    fails, marks, rows = failures(docs), {k: (q, t) for k, q, t in labels}, {}
    for part in {s or "" for *_, s in docs}:
        own, total = [k for k, _, s in docs if (s or "") == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                failing = {k for k in own if name in fails[k]}
                out = failing & left
                left -= out
                total[name] += len(out)
                lost = [sum(marks.get(k, (0, 0))[i] == 1 for k in out) for i in (0, 1)]
                rows[part, "".join(order), step] = [len(left), len(out), len(failing - out), sum(fails[k] == {name} for k in own), *lost]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_every_order_equals_filters_that_really_run(spark):
    rng = random.Random(5)
    vocabulary = ["alpha", "Beta", "ГАММА", "日本", "100%", "x", "NATO", *(f"w{k}" for k in range(90))]
    texts = [" ".join(rng.choices(rng.choice([vocabulary, vocabulary[-80:], vocabulary[-40:]]), k=rng.randint(30, 80))) for _ in range(90)]
    texts += [None, "", " \n", "A", "A", *rng.choices(texts, k=30), "long text " * 20_000, "\x1c \x85".join(map(str, range(60)))]
    docs = [(k, text, rng.choice(["a", "b", "b", None, ""])) for k, text in enumerate(texts)]
    rng.shuffle(docs)
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 150, 2)]
    found = filter_audit.audit(filter_audit.mask_counts(*tables(spark, docs, labels))).collect()
    assert len(found) == len({s or "" for *_, s in docs}) * 600
    assert {(r.part, r.filter_order, r.step): (*(r[f] for f in FIELDS), r.shapley) for r in found} == plain(docs, labels)


def test_repeated_ids_count_as_copies_and_missing_ids_come_last(spark):
    text = " ".join(map(str, range(60)))
    docs = [(None, text, "a"), (3, text, "b"), (3, text, "b")]
    found = {(r.part, r.step): r.removed for r in filter_audit.audit(filter_audit.mask_counts(*tables(spark, docs, []))).where("filter_order = 'EABCD'").collect()}
    assert (found["a", 1], found["b", 1]) == (1, 1)


def test_an_empty_table_has_no_parts(spark):
    assert filter_audit.audit(filter_audit.mask_counts(*tables(spark, [], []))).count() == 0
