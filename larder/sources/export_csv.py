"""Raw CSV product exports held as a table of physical lines.

Each row is ``(file_name, line_no, line)``.  Lines are cleaned (a leading byte
order mark and one trailing carriage return removed, nothing trimmed), the
first line of a file is its header, and records are parsed with Spark's CSV
parser (``from_csv``, RFC 4180 quoting with doubled quotes) into typed
columns.  Everything runs as column expressions over the line table; the only
driver-side values are the header's column names and their inferred types.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOM = "\ufeff"  # byte order mark some exports start with
# With doubled quotes taken out first: a quoted field starting a field, or an unterminated one running
# to the end of the line; a quote inside an unquoted field is an ordinary character.
QUOTED_FIELD = '(?:^|(?<=,))"[^"]*(?:"|\\z)'
LINE_BLOCK = 10_000
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Types tried in order when inferring a column; the first every value fits wins.
INFERRED_TYPES = ("INT", "BIGINT", "DOUBLE", "BOOLEAN", "TIMESTAMP", "STRING")
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
SPECIAL_DOUBLES = ("NaN", "Infinity", "+Infinity", "-Infinity")
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"


def cleaned(line: str | Column = "line") -> Column:
    """The line without a leading byte order mark and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    no_bom = F.when(c.startswith(BOM), F.substring(c, 2, 1 << 30)).otherwise(c)
    return F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - F.lit(1))).otherwise(no_bom)


def field_count(text: Column) -> Column:
    """Number of RFC 4180 fields: commas outside quoted fields, plus one."""
    unquoted = F.regexp_replace(F.replace(text, F.lit('""'), F.lit("")), QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def annotate(lines: DataFrame) -> DataFrame:
    """Lines with ``clean`` text, ``fields`` count and the raw markers of each line."""
    return lines.select(
        "file_name", "line_no", "line",
        cleaned("line").alias("clean"),
        F.col("line").startswith(BOM).alias("bom"),
        F.col("line").endswith("\r").alias("crlf"),
    ).withColumn("fields", field_count(F.col("clean")))


def file_headers(annotated: DataFrame) -> DataFrame:
    """``(file_name, header, header_fields, header_bom)`` from each file's first line.

    A partially aggregated ``min`` over ``(line_no, ...)`` per file: no file,
    however long, is collected in one place.
    """
    first = F.min(F.struct("line_no", "clean", "fields", "bom"))
    return annotated.groupBy("file_name").agg(first.alias("h")).select(
        "file_name", F.col("h.clean").alias("header"), F.col("h.fields").alias("header_fields"),
        F.col("h.bom").alias("header_bom"))


def with_header(annotated: DataFrame) -> DataFrame:
    """Each line with its file's header columns.

    The header is copied to every block of a file's lines, and lines meet it
    by file and block, so that one very long file is spread over many tasks.
    """
    block = F.floor(F.col("line_no") / LINE_BLOCK).alias("block")
    heads = annotated.select("file_name", block).distinct().join(file_headers(annotated), "file_name")
    return annotated.select("*", block).join(heads, ["file_name", "block"]).drop("block")


def with_previous_line(annotated: DataFrame) -> DataFrame:
    """Each line with the cleaned text of the line just before it (``prev_clean``).

    An equi-join on ``(file_name, line_no - 1)`` rather than a window per
    file, so a very long file is spread over many tasks; the previous side
    holds one row per line even if a line was stored twice.
    """
    prev = annotated.groupBy("file_name", (F.col("line_no") + 1).alias("line_no")).agg(
        F.min("clean").alias("prev_clean"))
    return annotated.join(prev, ["file_name", "line_no"], "left")


def quality_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, headers, blanks, well-formed records, malformed lines,
    records repeating the line before them, byte order mark and CRLF counts."""
    ann = annotate(lines)
    data = with_previous_line(with_header(ann))
    is_header = F.col("clean") == F.col("header")
    is_blank = (F.col("clean") == F.lit("")) & ~is_header
    other = ~is_header & ~is_blank
    is_record = other & (F.col("fields") == F.col("header_fields"))
    is_malformed = other & (F.col("fields") != F.col("header_fields"))
    is_duplicate = is_record & F.col("prev_clean").isNotNull() & (F.col("clean") == F.col("prev_clean"))
    return data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_header).alias("header_lines"),
        F.count_if(is_blank).alias("blank_lines"),
        F.count_if(is_record).alias("records"),
        F.count_if(is_malformed).alias("malformed"),
        F.count_if(is_duplicate).alias("duplicates"),
        F.max("header_bom").alias("has_bom"),
        F.count_if("crlf").alias("crlf_lines"),
    )


@dataclass(frozen=True)
class ExportSchema:
    """Column names and inferred types of a product export."""
    names: list[str]
    types: list[str]

    def ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in zip(self.names, self.types))


def header_names(lines: DataFrame) -> list[str]:
    """Column names from the first line of the first file (by name)."""
    ann = annotate(lines)
    first = ann.agg(F.min(F.struct("file_name", "line_no", "clean", "fields")).alias("h")).first()["h"]
    if first is None:
        raise ValueError("no export lines")
    spark = lines.sparkSession
    parsed = spark.range(1).select(
        F.from_csv(F.lit(first["clean"]), _string_schema(first["fields"]), CSV_OPTIONS).alias("h")).first()["h"]
    return [("" if v is None else v) for v in parsed]


def _string_schema(n: int) -> str:
    return ", ".join(f"c{i} STRING" for i in range(n))


def records(lines: DataFrame, n_fields: int) -> DataFrame:
    """Data lines parsed into ``c0..c{n-1}`` strings (empty fields NULL).

    Blank lines and lines equal to their file's header are skipped; the
    header itself included.
    """
    ann = annotate(lines)
    data = with_header(ann).where((F.col("clean") != F.lit("")) & (F.col("clean") != F.col("header")))
    parsed = data.select("file_name", "line_no",
                         F.from_csv(F.col("clean"), _string_schema(n_fields), CSV_OPTIONS).alias("r"))
    return parsed.select("file_name", "line_no",
                         *[F.nullif(F.col(f"r.c{i}"), F.lit("")).alias(f"c{i}") for i in range(n_fields)])


def _fits(v: Column) -> dict[str, Column]:
    integer = v.rlike(INTEGER_TEXT)
    return {
        "INT": integer & v.try_cast("int").isNotNull(),
        "BIGINT": integer & v.try_cast("bigint").isNotNull(),
        "DOUBLE": v.rlike(DECIMAL_TEXT) | v.isin(*SPECIAL_DOUBLES),
        "BOOLEAN": F.lower(v).isin("true", "false"),
        "TIMESTAMP": v.rlike(TIMESTAMP_TEXT) & v.try_cast("timestamp").isNotNull(),
    }


def infer_types(recs: DataFrame, n_fields: int) -> DataFrame:
    """One row per column: ``(position, inferred_type)``.

    One aggregate counts, per column and candidate type, the non-NULL values
    that do not fit; the first candidate without misfits is the type.
    """
    aggs = []
    for i in range(n_fields):
        v = F.col(f"c{i}")
        aggs.append(F.count(v).alias(f"n{i}"))
        for t, ok in _fits(v).items():
            aggs.append(F.count_if(v.isNotNull() & ~ok).alias(f"{t}{i}"))
    wide = recs.agg(*aggs)
    structs = []
    for i in range(n_fields):
        chosen = F.lit("STRING")
        for t in reversed(INFERRED_TYPES[:-1]):
            chosen = F.when(F.col(f"{t}{i}") == 0, F.lit(t)).otherwise(chosen)
        chosen = F.when(F.col(f"n{i}") == 0, F.lit("STRING")).otherwise(chosen)
        structs.append(F.struct(F.lit(i + 1).alias("position"), chosen.alias("inferred_type")))
    return wide.select(F.inline(F.array(*structs)))


def infer_schema(lines: DataFrame) -> ExportSchema:
    """Header names of the first file and the inferred type of every column over all files."""
    names = header_names(lines)
    recs = records(lines, len(names))
    rows = infer_types(recs, len(names)).orderBy("position").collect()
    return ExportSchema(names, [r["inferred_type"] for r in rows])


def typed_records(lines: DataFrame, schema: ExportSchema) -> DataFrame:
    """Parsed records with the header's column names and inferred types."""
    recs = records(lines, len(schema.names))
    cols = [F.col(f"c{i}").cast(t).alias(n) for i, (n, t) in enumerate(zip(schema.names, schema.types))]
    return recs.select(*cols)


def join_lines(lines: DataFrame) -> DataFrame:
    """Put the lines of each record together: ``file_name``, ``first_line``, ``lines`` and ``record``.

    A line feed inside quotes belongs to the field, so a record begins where
    an even number of quotes lies before.  Quotes are counted within blocks of
    lines, and each block goes on from the count of the blocks before, so a
    file of any length is spread over many tasks.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    block = F.floor(F.col("line_no") / LINE_BLOCK)
    rows = lines.select("file_name", "line_no", "line", quotes.alias("quotes"), block.alias("block"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("file_name", "block").orderBy("line_no")
    totals = rows.groupBy("file_name", "block").agg(F.sum("quotes").alias("n"))
    totals = totals.select("file_name", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    before = F.col("before") + F.coalesce(F.sum("quotes").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = rows.join(totals, ["file_name", "block"]).withColumn("start", F.when(before % 2 == 0, F.col("line_no")))
    # The lines at the head of a block may belong to a record that began in an earlier one.
    last = marked.groupBy("file_name", "block").agg(F.max("start").alias("start")).select("file_name", "block", F.max("start").over(earlier).alias("open"))
    owned = marked.withColumn("own", F.max("start").over(inside)).join(last, ["file_name", "block"])
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return owned.groupBy("file_name", F.coalesce("own", "open").alias("first_line")).agg(parts.alias("parts")).select(
        "file_name", "first_line", F.size("parts").cast("long").alias("lines"), F.array_join("parts.line", "\n").alias("record"))


def multiline_records(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Records whose quoted fields may hold line breaks, as text columns; empty fields are NULL, all others exactly as written."""
    fields = F.from_csv("record", _string_schema(len(names)), CSV_OPTIONS | {"multiLine": "true"}).alias("r")
    return join_lines(lines).select("file_name", "first_line", "lines", fields).select(
        "file_name", "first_line", "lines", *(F.nullif(F.col(f"r.c{i}"), F.lit("")).alias(name) for i, name in enumerate(names)))
