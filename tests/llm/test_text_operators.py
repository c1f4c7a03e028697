"""Operators on text compared with plain Python versions, on small tables that the tests build."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from larder.llm import bpe, language, lines, mixing, near_duplicates, quality, shards, surrogates, toxicity

SCHEMA = "doc_id long, text string, source string, lang string, shard string, n int, count int, node int, key int"
WORDS = [f"w{k}" for k in range(400)]


def table(spark, texts, sources=("a",), langs=("en",)):
    """One row per text, with columns whose names the operators use themselves."""
    rows = [(k, t, sources[k % len(sources)], langs[k % len(langs)], "x", 1, 2, 3, 4) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=1, count=30):
    """Random prose with copies, near copies, and missing, empty, blank and very long texts."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(60, 200))) for _ in range(count)]
    near = texts[0].split(" ")
    near[10] = "changed"
    return [*texts, texts[0], texts[1], " ".join(near), texts[2].upper(), None, "", " \n\t", "one", "one two", "one two", " ".join(rng.choices(WORDS, k=30_000))]


OPERATORS = {
    "near duplicates": lambda df: near_duplicates.near_duplicates(df),
    "lines": lambda df: lines.remove_lines(df, lines.repeated_lines(df)),
    "quality": lambda df: quality.quality_verdicts(df),
    "mix": lambda df: mixing.mix_sources(df, (5, 2, 1)),
    "shuffle": lambda df: shards.shuffle_rows(df, 3),
    "surrogates": lambda df: surrogates.replace_private_details(df, "k"),
    "languages": lambda df: language.predict(df, language.fit(df)),
    "toxicity": lambda df: toxicity.score(df, toxicity.fit(df, df.selectExpr("doc_id", "1 as toxic"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(spark, name):
    assert OPERATORS[name](table(spark, [])).count() == 0


@pytest.mark.parametrize("name", [n for n in OPERATORS if n != "lines"])
def test_every_row_gets_a_result(spark, name):
    texts = odd_texts()
    assert OPERATORS[name](table(spark, texts, ("a", None), ("en", None))).count() == len(texts)


def components(texts, size, percent):
    """Brute force: compare every pair of shingle sets, then follow the links."""
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    rng, texts = random.Random(3), odd_texts()
    for _ in range(60):  # edited copies on both sides of the threshold
        words = rng.choice(texts[:6]).split(" ")
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    found = near_duplicates.near_duplicates(table(spark, texts), size, percent).orderBy("doc_id").collect()
    sizes, groups = components(texts, size, percent)
    assert [(r.n_shingles, r.component_id, r.kept) for r in found] == [(s, g, g == k) for k, (s, g) in enumerate(zip(sizes, groups))]


def test_crowded_nodes_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_LIMIT", 10)
    monkeypatch.setattr(near_duplicates, "DEEPEST", 2)
    base, texts = random.Random(5).choices(WORDS, k=200), []
    for k in range(60):
        words = list(base)
        words[3 * k + 1] = "changed"
        texts.append(" ".join(words))
    found = near_duplicates.near_duplicates(table(spark, texts), 3, 85).collect()
    assert {r.component_id for r in found} == {0}


def crowd_on_one_template(pairs):
    """Minwise tokens of forms with two usual answers at every place; rows 2k and 2k + 1 are about 80% alike."""
    rng, rows = random.Random(8), []
    for _ in range(pairs):
        first = [2 * place + (rng.random() < 0.2) for place in range(near_duplicates.TOKENS)]
        rows += [first, [token if rng.random() < 0.8 else rng.getrandbits(30) for token in first]]
    return rows


def test_close_pairs_meet_inside_a_crowd_on_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_LIMIT", 20)
    rows, nodes = crowd_on_one_template(300), {}
    for row in near_duplicates.small_nodes(spark.createDataFrame(list(enumerate(rows)), "id long, tokens array<int>")).collect():
        nodes.setdefault(row.id, set()).add(row.node)
    apart = sum(not nodes.get(k, set()) & nodes.get(k + 1, set()) for k in range(0, len(rows), 2))
    assert apart <= 3


def test_repeated_lines_equal_a_plain_search(spark):
    rng, made = random.Random(2), []
    for _ in range(40):
        words = rng.choices(WORDS, k=rng.randint(5, 30))
        made.append(words)
        other = list(words)
        at = rng.randrange(len(other))
        other[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], ["new", "er"]])
        made.append(other)
    texts = ["\n".join(" ".join(w) for w in rng.choices(made, k=4)) for _ in range(50)]

    def near(a, b):
        start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[start + 1 :] == b[start + 1 :] or a[start:] == b[start + 1 :] or a[start + 1 :] == b[start:]

    seen, expected = [], set()
    for doc, text in enumerate(texts):
        for line, words in enumerate(w.split() for w in text.split("\n")):
            if words in seen or len(words) >= lines.MIN_WORDS and any(near(words, old) for old in seen if len(old) >= lines.MIN_WORDS):
                expected.add((doc, line))
            seen.append(words)
    found = lines.repeated_lines(table(spark, texts)).collect()
    assert {(r.doc_id, r.line_no) for r in found} == expected


def test_short_and_unspaced_lines_are_compared(spark):
    texts = ["All rights reserved.\n\n今天早上我们一起去学校上课", "All rights  reserved.\n\n今天早上我们一起去公校上课", "All rights deserved.\n明天下雨"]
    assert {(r.doc_id, r.line_no) for r in lines.repeated_lines(table(spark, texts)).collect()} == {(1, 0), (1, 2)}


def test_quality_counts_and_outliers(spark):
    texts = [*odd_texts(4, 300), *(" ".join(f"{w}%%%" for w in random.Random(k).choices(WORDS, k=90)) for k in range(5))]
    found = {r.doc_id: r for r in quality.quality_verdicts(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = (text or "").split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        assert (found[k].n_words, found[k].word_chars, found[k].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert not (found[k].base_failed and found[k].kept)
    assert all(found[k].kept for k in range(300)) and not any(found[len(texts) - k].kept for k in range(1, 6))


def test_shards_are_a_repeatable_even_shuffle(spark):
    texts = odd_texts()
    first, again = ({r.doc_id: (r.shard, r.slot, r.text) for r in shards.shuffle_rows(table(spark, texts), 4, 9, bucket_bytes=4096).collect()} for _ in "ab")
    assert first == again and [first[k][2] for k in range(len(texts))] == texts
    counts = Counter(shard for shard, *_ in first.values())
    assert max(counts.values()) - min(counts.values()) <= 1
    assert {(s, n) for s, n, _ in first.values()} == {(s, n) for s, count in counts.items() for n in range(count)}


def test_mix_reaches_its_targets(spark):
    texts = [" ".join(random.Random(k).choices(WORDS, k=200 + k)) for k in range(300)] + [None, ""]
    rows = mixing.mix_sources(table(spark, texts, ("b", "a", "a", "a", "a", "a", "c", None)), (5, 2, 1), block_words=50).collect()
    assert sum(r.target for r in {r.source: r for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 50 and own[0].target <= 3 * own[0].source_size
        assert all(0 <= r.taken <= 3 * r.size for r in own)


def test_block_quotas_are_the_highest_quotients(spark):
    from pyspark.sql import functions as F

    targets = {"a": 530.0, "b": 240.0, "c": 130.0, "d": 7.0, "e": 93.0}
    df = spark.createDataFrame([(s, k, t) for k, (s, t) in enumerate(targets.items())], "source string, place int, target double")
    found = {(r.source, r.shard): r.quota for r in mixing.block_quotas(df, F.lit(40), 4).collect()}
    for shard in range(4):
        held = Counter()
        for _ in range(10 * (shard + 1)):
            held[max(targets, key=lambda s: targets[s] / (2 * held[s] + 1))] += 1
        assert {s: sum(found[s, k] for k in range(shard + 1)) for s in targets} == {s: held[s] for s in targets}


def test_surrogates_hide_details_and_keep_who_is_who(spark):
    # All names, numbers and addresses are made up for this test.
    texts = [
        "Ask Mrs Ada Lovelace (ada.l@mail.test) or call +1 (212) 555-0100.", "Mrs Lovelace uses 10.1.2.3 and 4111 1111 1111 1111",
        "Г-жа Анна Петрова", "no details, only 12 words", None, "",
        *(f"write to {k:02d}@mail.test" for k in range(100)),
    ]
    found = [r.text for r in surrogates.replace_private_details(table(spark, texts), "key").orderBy("doc_id").collect()]
    assert found[3:6] == texts[3:6]
    for secret in ("Ada", "Lovelace", "ada.l", "555-0100", "10.1.2.3", "4111 1111", "Анна", "Петрова"):
        assert not any(secret in (text or "") for text in found)
    assert found[0].split()[3] == found[1].split()[1], "one person keeps one name"
    assert found[0].startswith("Ask Mrs ") and "+1 (" in found[0] and "@example." in found[0]
    assert found[2].startswith("Г-жа ") and found[2].endswith("ва")
    assert len(set(found[6:])) == 100 and not set(found[6:]) & set(texts)


def test_surrogates_follow_the_format_of_each_mention(spark):
    # The address, card number and token are made up for this test.
    token = "0123456789abcdef" * 2
    texts = [f"a.b@mail.test 4111 1111 1111 1111 {token}", f"A.B@MAIL.TEST 4111111111111111 {token.upper()}!!"]
    low, high = (r.text for r in surrogates.replace_private_details(table(spark, texts), "key").orderBy("doc_id").collect())
    mail, *card, secret = low.split(" ")
    assert high == f"{mail.upper()} {''.join(card)} {secret.upper()}!!"
    assert low == low.lower() and [len(part) for part in card] == [4] * 4 and secret != token and "a.b@" not in mail


def test_untitled_names_and_marked_keys_are_replaced(spark):
    # The person and the keys are made up for this test.
    keys = ["AKIA" + "Q7" * 8, "ghp_" + "aB3x" * 9, "sk-" + "Zk9w" * 6, "Xy7" * 12]
    texts = ["Ada came. Mrs Ada Lovelace called. Lovelace said: LOVELACE's, not Lovelaces.", " ".join(keys)]
    person, secrets = surrogates.replace_private_details(table(spark, texts), "key").orderBy("doc_id").collect()
    first, last = person.text.split(" ")[3:5]
    assert person.text == f"{first} came. Mrs {first} {last} called. {last} said: {last.upper()}'s, not Lovelaces."
    assert "Ada" not in (first, last) and (person.n_replaced, secrets.n_replaced) == (4, 4)
    found = secrets.text.split(" ")
    assert [len(k) for k in found] == [len(k) for k in keys] and not set(found) & set(keys)
    assert [k[:n] for k, n in zip(found, (4, 4, 3))] == ["AKIA", "ghp_", "sk-"]


def test_one_person_keeps_one_name_with_and_without_titles(spark):
    # The people are made up for this test.
    texts = ["Mrs Ada Lovelace called. Mrs Ada left.", "We saw Mr Stone and Gareth Stone, not President Stone. Gareth left."]
    ada, stone = (r.text for r in surrogates.replace_private_details(table(spark, texts), "key").orderBy("doc_id").collect())
    first, family = ada.split(" ")[1:3]
    assert ada == f"Mrs {first} {family} called. Mrs {first} left." and "Ada" not in ada and "Lovelace" not in ada
    family, given = stone.split(" ")[3], stone.split(" ")[5]
    assert stone == f"We saw Mr {family} and {given} {family}, not President {family}. {given} left."
    assert not {"Stone", "Gareth"} & {family, given} and family != given


def test_short_numbers_get_different_surrogates_though_most_are_taken(spark):
    numbers = [f"+1 {k:04d}" for k in range(6000)]  # made-up numbers: six tenths of all of their length
    found = [r.text for r in surrogates.replace_private_details(table(spark, numbers), "key").collect()]
    assert len(set(found)) == len(numbers) and not set(found) & set(numbers)
    assert all(text.startswith("+1 ") and text[3:].isdigit() for text in found)


def test_languages_are_told_apart_on_unseen_text(spark):
    rng, parts = random.Random(1), {"xx": ["ka", "lo", "mi"], "yy": ["schu", "ber", "ent"], "zz": ["да", "не", "по"]}
    word = lambda lang: "".join(rng.choices(parts[lang], k=3))
    texts = [" ".join(word(lang) for _ in range(40)) for _ in range(80) for lang in parts]
    df = table(spark, texts, langs=tuple(parts))
    model = language.fit(df.where("doc_id < 180"))
    found = language.predict(df.where("doc_id >= 180"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    assert (model.weights == 0).mean() > 0.5
    assert [tuple(r) for r in language.predict(table(spark, [None, "12 %"]), model).select("lang_pred", "score").collect()] == [("und", 0.0)] * 2


def test_toxic_words_are_learnt_from_positive_and_unlabelled_text(spark):
    rng = random.Random(1)
    toxic = [k % 5 == 0 for k in range(600)]
    texts = [" ".join(rng.choices(WORDS, k=50) + ["grobian", "lump"] * bad) for bad in toxic]  # words that stand for insults here
    df = table(spark, texts)
    labels = spark.createDataFrame([(k, int(toxic[k])) for k in range(400)], "doc_id long, toxic int")
    found = toxicity.score(df.where("doc_id >= 400"), toxicity.fit(df.where("doc_id < 400"), labels)).collect()
    assert sum((r.score >= 0.5) == toxic[r.doc_id] for r in found) >= 0.98 * len(found)


def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return path, Tokenizer.from_file(path)


def test_joined_halves_equal_the_whole_encoding():
    _, whole = tokenizer()
    rng = random.Random(7)
    bits = ["a", "the", "'s", "'re", "'", "!", "..", "23", " ", "\n", "é", "é", "😀", "日本", "<|endoftext|>", "<|", "İ", " ", "ing", "S", "xxxxxxxxx"]
    for _ in range(800):
        text = "".join(rng.choices(rng.sample(bits, rng.randint(1, len(bits))), k=rng.randint(0, 60)))
        found = bpe.TextEncoder(whole, piece=rng.choice([4, 8, 16])).encode([text])[0].tolist()
        assert found == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_tokens_decode_as_the_library_does(spark):
    path, whole = tokenizer()
    texts = odd_texts()
    found = bpe.decode(bpe.encode(table(spark, texts), path, piece=256), path).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, whole.decode(ids, skip_special_tokens=False))


def test_small_sources_reach_their_targets_and_shards_their_quotas(spark):
    # Ten sources of 20 words, and a large one: their targets are far below a full block.
    texts = ["a b c d"] * 50 + [" ".join(WORDS)] * 40
    rows = mixing.mix_sources(table(spark, texts, tuple(f"s{k % 10}" for k in range(50)) + ("z",) * 40), (1,), shards=4).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.1 * own[0].target
    words = Counter()
    for r in rows:
        assert len(r.shards) == -(-r.taken // r.size)
        for shard in r.shards:
            words[shard] += r.size
    assert set(words) == {0, 1, 2, 3} and max(words.values()) - min(words.values()) <= 2 * len(WORDS)


def test_junk_alone_in_a_small_source_is_rejected(spark):
    prose = [" ".join(random.Random(k).choices(WORDS, k=100)) for k in range(400)]
    junk = " ".join(f"{w}%%%" for w in WORDS[:90])
    found = quality.quality_verdicts(table(spark, [*prose, junk, prose[0] + " end"], ("large",) * 400 + ("small", "tiny"))).collect()
    assert [r.doc_id for r in found if not r.kept] == [400]
