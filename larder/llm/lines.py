"""Remove lines that repeat an earlier line of the corpus, up to one changed word.

Deletion neighbourhood: a line is emitted once per word, with that word left
out, as a hashed key.  Two lines that differ by one replaced word share the
key that leaves out its place; a line with one word more shares a key with the
whole of the shorter one.  Equal keys are joined, the word edit distance is
verified, and the earliest line stays.

Short lines are only compared as a whole, since one word is much of them.

Only lines that can have such a neighbour emit keys.  One edit leaves the
first or the last half of a line as it is, so a line whose halves occur in no
other line is set aside first.  It also leaves three of a line's quarters as
they are, so a line only emits keys for a quarter around which another line is
equal.  Neither loses anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import materialise
from larder.llm.words import WORD

MIN_WORDS = 7  # shorter lines must be equal, as one changed word can make them another line
LONGER, WHOLE = 1, 2  # what a key stands for, if not a line with one place left out
SPACE = r"[\x20\x09-\x0D]+"
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _words(line: Column) -> Column:
    """The words of a line; in scripts written without spaces, every letter counts as a word."""
    # All these scripts lie far up, which takes one comparison a letter to rule out.
    unspaced = (F.octet_length(line) > F.length(line)) & line.rlike(r"[^\x00-\x{DFF}]") & line.rlike(UNSPACED)
    spaced = reduce(lambda text, space: F.replace(text, F.lit(space), F.lit(" ")), "\t\v\f\r", line)
    parts = F.when(unspaced, F.split(line, f"{SPACE}|(?<={UNSPACED})|(?={UNSPACED})")).otherwise(F.split(spaced, " "))
    return F.array_remove(parts, "")


def _halves(words: Column, size: Column) -> Column:
    """Hashes of the line's beginnings and ends that an edit may leave whole; lengths snap to steps so that lines one word apart agree."""
    length = lambda n: F.when(n < 16, F.floor(n / 2)).otherwise(4 * F.floor(n / 8)).cast("int")
    ends = [(length(n), end) for n in (size, size - 1) for end in ("first", "last")]
    part = lambda n, end: F.slice(words, F.lit(1) if end == "first" else size - n + 1, n)
    return F.array_distinct(F.array(*(F.xxhash64(F.lit(end), n, part(n, end)) for n, end in ends)))


def _quarters(hashes: Column) -> Column:
    """The quarters of a line of hashed words that an edit may change: a hash of all ``around`` it, and its places from ``begin`` to ``end``.

    A line meets others of its length, and as the ``longer`` one those with a word less.
    """

    def quarter(j: int, longer: int) -> Column:
        length = F.size(hashes) - longer  # of the shorter line
        begin, after = F.floor(length * j / 4).cast("int"), F.floor(length * (j + 1) / 4).cast("int")
        left, right = F.slice(hashes, F.lit(1), begin), F.slice(hashes, after + 1 + longer, length - after)
        return F.struct(F.xxhash64(length, F.lit(j), left, F.lit(0), right).alias("around"), F.lit(bool(longer)).alias("longer"), begin.alias("begin"), (after - 1 + longer).alias("end"))

    return F.array(*(quarter(j, longer) for longer in (0, 1) for j in range(4)))


def _variants(hashes: Column, longer: Column, begin: Column, end: Column) -> Column:
    """The keys of a line without one word, for the words from ``begin`` to ``end``; a key that shall meet a whole line names no place."""
    key = lambda at: F.xxhash64(F.when(longer, -1).otherwise(at), F.slice(hashes, F.lit(1), at), F.slice(hashes, at + 2, F.size(hashes)))
    return F.transform(F.sequence(begin, end), key)


def _within_one_edit(a: Column, b: Column) -> Column:
    """True if one inserted, dropped or replaced word turns ``a`` into ``b``."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    start = F.array_position(F.concat(same, F.array(F.lit(False))), False).cast("int")  # first difference, from 1
    rest = lambda words, skip: F.slice(words, start + skip, F.size(words) + 1)
    return (rest(a, 1) == rest(b, 1)) | (rest(a, 0) == rest(b, 1)) | (rest(a, 1) == rest(b, 0))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Find the lines that an earlier line equals; from ``min_words`` words on, up to one word.

    Lines are ordered by document id and place in the text.  White space does
    not count, and blank lines stay.  Returns the id and ``line_no`` (from 0) of every line to
    remove.  Missing texts have no lines.  Ids are taken to be unique: of rows
    that repeat an id and a text, all keep or lose the same lines.
    """
    line = docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    words = line.where(F.col("line").rlike(WORD)).select("id", "line_no", _words(F.col("line")).alias("words"))
    halves = F.when(F.size("words") >= min_words, _halves(F.col("words"), F.size("words")))
    lines = materialise(
        words.select(F.struct("id", "line_no").alias("at"), F.xxhash64("words").alias("line"), halves.alias("halves")), "lines"
    )
    firsts = materialise(lines.groupBy("line").agg(F.min("at").alias("at"), F.any_value("halves").alias("halves")), "first-lines")
    halves = firsts.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("half")
    suspects = halves.join(shared, "half", "left_semi").select("line").distinct()
    places = firsts.join(suspects, "line", "left_semi").groupBy("at.id").agg(F.collect_list(F.struct("at.line_no", "line")).alias("places"))
    fetched = docs.select(F.col(id_column).alias("id"), F.split(text, "\n").alias("all")).join(places, "id").select("id", "all", F.explode("places").alias("p"))
    found = fetched.select(F.col("p.line").alias("line"), F.struct("id", "p.line_no").alias("at"), _words(F.element_at("all", F.col("p.line_no") + 1)).alias("words"))
    # The hashes are stored, as every key of a line goes through them again.
    texts = materialise(found.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).dropDuplicates(["line"]), "suspect-lines")
    quarters = texts.select("line", F.explode(_quarters(F.col("hashes"))).alias("q")).select("line", "q.*")
    around = quarters.groupBy("around").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("around")
    parts = quarters.join(around, "around", "left_semi").select(F.col("line").alias("own"), "longer", "begin", "end").distinct()
    me = F.struct("at", "line").alias("me")
    variants = texts.join(parts, F.col("line") == F.col("own")).select(
        me, F.col("longer").cast("int").alias("role"), F.explode(_variants(*map(F.col, ("hashes", "longer", "begin", "end")))).alias("key")
    )
    whole = texts.select(me, F.lit(WHOLE).alias("role"), F.xxhash64(F.lit(-1), "hashes").alias("key"))
    keys = materialise(variants.union(whole), "line-keys")
    of = lambda role: F.min(F.when(role, F.col("me")))
    groups = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), of(F.col("role") == WHOLE).alias("whole"), of(F.col("role") != WHOLE).alias("other")
    ).where("n > 1")
    partner = F.when(F.col("role") == LONGER, F.col("whole")).otherwise(F.col("other"))
    near = keys.join(groups, "key").select("me", partner.alias("partner")).where("partner.at < me.at").distinct()
    near = near.join(texts.select(F.col("line").alias("x"), F.col("words").alias("a")), F.col("me.line") == F.col("x"))
    near = near.join(texts.select(F.col("line").alias("y"), F.col("words").alias("b")), F.col("partner.line") == F.col("y"))
    near = near.where(_within_one_edit(F.col("a"), F.col("b"))).select(F.col("me.line").alias("line"), F.lit(True).alias("near")).distinct()
    judged = firsts.select("line", F.col("at").alias("first")).join(near, "line", "left")
    judged = judged.join(lines.select("line", "at"), "line").where((F.col("at") != F.col("first")) | F.col("near"))
    return judged.select(F.col("at.id").alias(id_column), F.col("at.line_no").alias("line_no"))


def remove_lines(docs: DataFrame, repeated: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Take the lines of ``repeated`` out of the texts, and drop documents of which nothing but white space is left by that."""
    gone = repeated.groupBy(F.col(id_column).alias("_id")).agg(F.collect_set("line_no").alias("_gone"))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("_gone", at)), "\n")
    joined = docs.join(gone, F.col(id_column) == F.col("_id"), "left")
    cut = joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left))
    return cut.where(F.col("_gone").isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)
