"""Replace private details in texts by keyed surrogates of the same kind and look.

The same detail gets the same surrogate everywhere, so a reader can still
follow who is who; different details never share one; and no surrogate is a
detail that really occurs in the texts.  Without the key the surrogates cannot
be linked to the details.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.staging import materialise

#: Forms of address before a personal name: Latin script, then Cyrillic; of women, then of men.
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|Signora|Г-жа|Госпожа"
MALE_TITLES = "Mr|Herr|Monsieur|Sr|Señor|Signor|Г-н|Господин"
#: Words that stand before a family name without being a first name.
RANKS = (
    "Dr|Doctor|Prof|Professor|President|Senator|Minister|Chancellor|Mayor|Judge|Justice|Sir|Lord|Lady|Dame|King|Queen|"
    "Prince|Princess|Captain|Colonel|General|Sergeant|Officer|Father|Sister|Brother|Uncle|Aunt|The|And|But|When|If|As"
)
NAME = r"\p{Lu}\p{L}+"
WORD = rf"(?<!\p{{L}}){NAME}"

#: Beginnings by which services mark their keys and tokens; surrogates keep them.
KEY_MARKS = r"AIza|gh[opsur]_|github_pat_|glpat-|hf_|npm_|xox[a-z]-|eyJ|[spr]k[-_](?=[A-Za-z_-]*[0-9])"

#: How each kind of detail looks.  Tried in this order at every position.
PATTERNS = {
    "email": r"[A-Za-z0-9_%+-][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,}|A[KS]IA[0-9A-Z]{16})\b"
    rf"|\b(?:{KEY_MARKS})[A-Za-z0-9_-]{{16,}}(?:\.[A-Za-z0-9_-]+)*"
    r"|\b(?=[A-Za-z0-9]{32})(?=[A-Za-z]*[0-9])(?=[a-z0-9]*[A-Z])(?=[A-Z0-9]*[a-z])[A-Za-z0-9]+\b",
    "ip": r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b",
    "card": r"\b[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}\b",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}\b|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b|\b[0-9]{3}-[0-9]{3}-[0-9]{4}\b",
    "person": rf"\b(?:{FEMALE_TITLES}|{MALE_TITLES})\b\.? {NAME}(?: {NAME})?",
}
ANY = "|".join(PATTERNS.values())

#: Attempts at a surrogate before giving up, and those after which numbers grow longer.
ATTEMPTS, SAME_LENGTH = 40, 3
#: Place of names that stand outside the details; they are replaced word by word.
OUTSIDE = 2**31 - 1

LATIN = ["ba", "co", "de", "fi", "ga", "lo", "mi", "na", "pe", "ri", "sa", "to", "ve", "zu", "hal", "ker"]
CYRILLIC = ["ба", "во", "ге", "ди", "жа", "ло", "ми", "на", "пе", "ри", "са", "то", "ву", "зе", "кар", "лен"]


def _kind(value: Column) -> Column:
    """Which pattern a found detail follows."""
    return reduce(lambda other, name: F.when(value.rlike(f"^(?:{PATTERNS[name]})$"), F.lit(name)).otherwise(other), reversed(PATTERNS), F.lit("secret"))


def _number(seed: Column, place: Column | int, below: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(place) if isinstance(place, int) else place), F.lit(below)).cast("int")


def _look_alike(value: Column, seed: Column) -> Column:
    """Replace each digit by a digit and each letter by one of its case, and keep everything else."""
    pick = lambda letters, at: F.substring(F.lit(letters), 1 + _number(seed, at, len(letters)), F.lit(1))
    swap = lambda c, at: (
        F.when(c.between("0", "9"), pick("0123456789", at))
        .when(c.between("a", "z"), pick("abcdefghijklmnopqrstuvwxyz", at))
        .when(c.between("A", "Z"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", at)).otherwise(c)
    )
    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _invented(kind: Column, value: Column, entity: Column, role: Column, attempt: Column, key: str) -> Column:
    """The surrogate that a detail gets at its so-many-th attempt; ``value`` is one way it is written."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, role, entity, attempt.cast("string")), 256)
    more = F.substring(F.conv(F.substring(seed, 1, 12), 16, 10), F.lit(1), 2 * attempt)  # later attempts are longer
    longer_number = F.substring(more, F.lit(1), F.greatest(F.lit(0), 2 * (attempt - SAME_LENGTH)))
    hexes = F.array_join(F.transform(F.split(value, ""), lambda c, at: F.substring(F.lit("0123456789abcdef"), 1 + _number(seed, at, 16), F.lit(1))), "")
    mark = F.regexp_extract(value, rf"^(A[KS]IA|{KEY_MARKS}|)", 1)
    token = F.concat(mark, _look_alike(F.substring(value, F.length(mark) + 1, F.length(value)), seed))
    head = F.regexp_extract(value, r"^(\+[0-9]{1,3}(?=[ .(-])|)", 1)  # the country stays
    host = F.element_at(F.array(*map(F.lit, ("example.com", "example.net", "example.org"))), 1 + _number(seed, 99, 3))
    octets = F.concat_ws(".", *(_number(seed, k, 254) + 1 for k in range(4)))

    def name(syllables: list[str], female: str, male: str) -> Column:
        part = lambda k: F.element_at(F.array(*map(F.lit, syllables)), 1 + _number(seed, k, len(syllables)))
        longer = F.array_join(F.transform(F.sequence(F.lit(3), 3 + attempt), lambda k: F.element_at(F.array(*map(F.lit, syllables)), 1 + _number(seed, k, len(syllables)))), "")
        return F.initcap(F.concat(part(0), part(1), part(2), F.when(attempt > 0, longer).otherwise(F.lit("")), F.when(role.startswith("female"), F.lit(female)).otherwise(F.lit(male))))

    return (
        F.when(kind == "email", F.concat(_look_alike(F.substring_index(value, "@", 1), seed), more, F.lit("@"), host))
        .when(kind == "ip", octets)
        .when(kind == "phone", F.concat(head, _look_alike(F.substring(value, F.length(head) + 1, F.length(value)), seed), longer_number))
        .when(kind == "card", _look_alike(value, seed))
        .when(kind == "person", F.when(value.rlike(r"\p{IsCyrillic}"), name(CYRILLIC, "ва", "в")).otherwise(name(LATIN, "na", "n")))
        .when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), hexes).otherwise(token)
    )


def _same(kind: Column, value: Column) -> Column:
    """What two writings of one detail have in common."""
    return F.when(kind.isin("phone", "card"), F.regexp_replace(value, "[^0-9]", "")).otherwise(F.lower(value))


def _written_like(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate in the format of one mention: its separators between the digits, or all capitals.

    Digits beyond those of the mention follow at its end.
    """
    digits = F.regexp_replace(surrogate, "[^0-9]", "")
    nth = lambda at: F.length(F.regexp_replace(F.substring(value, F.lit(1), at + 1), "[^0-9]", ""))
    poured = F.array_join(F.transform(F.split(value, ""), lambda c, at: F.when(c.between("0", "9"), F.substring(digits, nth(at), F.lit(1))).otherwise(c)), "")
    poured = F.concat(poured, F.substring(digits, F.length(F.regexp_replace(value, "[^0-9]", "")) + 1, F.length(digits)))
    shouted = (value == F.upper(value)) & (value != F.lower(value))
    return F.when(kind.isin("phone", "card"), poured).when(shouted, F.upper(surrogate)).otherwise(surrogate)


def mentions(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every private detail in the texts: ``_key`` of the row, ``at`` (its place among the row's details), ``part``, ``kind``, ``role``, ``value``, ``entity``.

    A personal name is one detail per word, so that "Mrs Ada Lovelace" and
    "Mrs Lovelace" stay one person; its title says the gender.  A name alone
    after a title is a family name, unless the same text has it as a first name.
    First names before a family name found in the text are details too, with
    ``at`` set to ``OUTSIDE``.
    """
    found = docs.where(F.col(text).rlike(f"[@0-9]|{PATTERNS['secret']}|{PATTERNS['person']}")).select(
        "_key", F.posexplode(F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("at", "whole")
    ).withColumn("kind", _kind(F.col("whole")))
    names = F.slice(F.split("whole", " "), 2, 9)
    gender = F.when(F.col("whole").rlike(f"^(?:{FEMALE_TITLES})\\b"), "female").otherwise("male")
    parts = F.when(F.col("kind") == "person", names).otherwise(F.array("whole"))
    found = found.select("*", gender.alias("gender"), F.size(parts).alias("parts"), F.posexplode(parts).alias("part", "value"))
    # The family name comes last; only Cyrillic ones have a form for each gender.
    role = F.when(F.col("kind") != "person", "").when(
        (F.col("part") < F.col("parts") - 1) | F.col("value").rlike(r"\p{IsCyrillic}"), F.col("gender")
    ).otherwise("family")
    found = found.select(
        "_key", "at", "part", "kind", role.alias("role"), "value", _same(F.col("kind"), F.col("value")).alias("entity"),
        "gender", (F.col("part") == F.col("parts") - 1).alias("last"),
    )
    found = materialise(found, "titled")
    people = found.where("kind = 'person'")
    families = people.where("last").groupBy("_key", F.col("entity").alias("family")).agg(F.min("gender").alias("role"))
    untitled = _first_names(docs.where(F.col(text).rlike(PATTERNS["person"])), text).join(families, ["_key", "family"]).select(
        "_key", F.lit(OUTSIDE).alias("at"), F.lit(0).alias("part"), F.lit("person").alias("kind"), "role", "value",
        F.lower("value").alias("entity"), F.col("role").alias("gender"), F.lit(False).alias("last"),
    ).distinct()
    untitled = materialise(untitled, "untitled")
    found = found.unionByName(untitled)
    firsts = people.where("not last").unionByName(untitled).groupBy("_key", "entity").agg(F.min("role").alias("first_role"))
    found = found.join(firsts.withColumn("kind", F.lit("person")), ["_key", "kind", "entity"], "left")
    role = F.when((F.col("role") == "family") | (F.col("at") == OUTSIDE), F.coalesce("first_role", "role")).otherwise(F.col("role"))
    return found.select("_key", "at", "part", "kind", role.alias("role"), "value", "entity")


def _first_names(docs: DataFrame, text: str) -> DataFrame:
    """Capitalised words inside sentences, each with the capitalised word after it: ``_key``, ``value``, ``family`` in small letters."""
    pair = F.lit(rf"(?<=[\p{{Ll}},;] )(?!(?:{FEMALE_TITLES}|{MALE_TITLES}|{RANKS})\b)({NAME})(?= ({NAME}))")
    first, family = F.regexp_extract_all(text, pair, F.lit(1)), F.regexp_extract_all(text, pair, F.lit(2))
    pairs = docs.select("_key", F.explode(F.arrays_zip(first.alias("value"), family.alias("family"))).alias("pair"))
    return pairs.select("_key", "pair.value", F.lower("pair.family").alias("family"))


def choose_surrogates(found: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct detail: ``kind``, ``role``, ``entity``, ``surrogate``.

    Attempts that clash with another detail's surrogate, or with a detail that
    occurs, are repeated until none does.  Later attempts are longer, so that
    short numbers find room even where most of their length are taken.
    """
    entities = materialise(found.groupBy("kind", "role", "entity").agg(F.max("value").alias("value")), "entities")  # small letters sort last
    real = entities.select("kind", F.col("entity").alias("taken")).distinct()
    state = entities.withColumn("attempt", F.lit(0))
    for _ in range(ATTEMPTS):
        made = state.withColumn("surrogate", _invented(F.col("kind"), F.col("value"), F.col("entity"), F.col("role"), F.col("attempt"), key))
        made = made.withColumn("taken", _same(F.col("kind"), F.col("surrogate")))
        first = F.row_number().over(Window.partitionBy("kind", "taken").orderBy("attempt", "role", "entity"))
        made = made.withColumn("again", first > 1).join(real.withColumn("real", F.lit(True)), ["kind", "taken"], "left")
        made = materialise(made.withColumn("again", F.col("again") | F.col("real").isNotNull()).drop("real", "taken"), "surrogates")
        if made.where("again").isEmpty():
            return made.select("kind", "role", "entity", "surrogate")
        state = made.withColumn("attempt", F.col("attempt") + F.col("again").cast("int")).drop("surrogate", "again")
    raise ValueError(f"no free surrogate for some details after {ATTEMPTS} attempts; the first kind is {made.where('again').first()['kind']}")


def replace_private_details(docs: DataFrame, key: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Return the rows with surrogates in their texts, and ``n_replaced``, how many details were replaced.

    E-mail addresses move to reserved example domains.  Phone and card numbers
    keep the separators of each mention, and phones their country.  What is
    written in capitals stays in capitals.  Names keep their script,
    and the gender that their title tells; a name found after a title is replaced
    wherever else the same text has it, and so is a first name that stands before it
    inside a sentence.  People never named with a title stay.  Missing and clean texts stay as
    they are.  Repeated rows are treated alike.  A column already called
    ``n_replaced`` is replaced.
    """
    rows = docs.drop("n_replaced").withColumn("_key", F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash")))
    found = materialise(mentions(rows, text), "mentions")
    named = found.join(choose_surrogates(found, key), ["kind", "role", "entity"])
    people = named.where("kind = 'person'").groupBy("_key", "entity").agg(F.min(F.struct("at", "part", "surrogate"))["surrogate"].alias("surrogate"))
    people = people.groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_people"))
    named = named.withColumn("surrogate", _written_like(F.col("kind"), F.col("value"), F.col("surrogate")))
    swaps = named.where(F.col("at") < OUTSIDE).groupBy("_key").agg(F.array_sort(F.collect_set(F.struct("at", "part", "surrogate"))).alias("_swaps"))
    details, gaps = F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), F.split(text, ANY, -1)

    def rebuilt(detail: Column, at: Column) -> Column:
        words = F.array_join(F.transform(F.filter("_swaps", lambda s: s["at"] == at), lambda s: s["surrogate"]), " ")
        title = F.regexp_extract(detail, rf"^((?:{FEMALE_TITLES}|{MALE_TITLES})\b\.? |)", 1)
        return F.concat(title, words)

    def renamed(word: Column) -> Column:
        return _written_like(F.lit("person"), word, F.element_at("_people", F.lower(word)))

    def without_names(gap: Column) -> Column:
        words = F.regexp_extract_all(gap, F.lit(WORD), F.lit(0))
        parts = F.zip_with(F.split(gap, WORD, -1), words, lambda before, word: F.concat(before, F.coalesce(renamed(word), word, F.lit(""))))
        return F.when(F.col("_people").isNull(), gap).otherwise(F.array_join(parts, ""))

    changed = F.array_join(F.zip_with(F.transform(gaps, without_names), F.transform(details, rebuilt), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    untitled = F.filter(F.regexp_extract_all(F.array_join(gaps, "\n"), F.lit(WORD), F.lit(0)), lambda word: F.element_at("_people", F.lower(word)).isNotNull())
    count = F.size(F.array_distinct(F.transform("_swaps", lambda s: s["at"]))) + F.when(F.col("_people").isNull(), 0).otherwise(F.size(untitled))
    joined = rows.join(swaps.join(people, "_key", "left"), "_key", "left").withColumn("n_replaced", F.when(F.col("_swaps").isNull(), 0).otherwise(count))
    return joined.withColumn(text, F.when(F.col("_swaps").isNotNull(), changed).otherwise(F.col(text))).select(*docs.drop("n_replaced").columns, "n_replaced")
