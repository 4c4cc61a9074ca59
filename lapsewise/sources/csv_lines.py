"""CSV exports of the panel: strict parsing of raw lines with a quarantine, and plain CSV reads.

The raw export lines arrive as a table (file name, line number, text).  Each
line is classified with native string and regular-expression functions, so a
file of any size is parsed in parallel across its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.schema import CSV_LINES_SCHEMA, PANEL_COLUMNS, PANEL_SCHEMA

HEADER = ",".join(PANEL_COLUMNS)

# Stands for a comma between fields while a line is split; two noncharacters that no text may hold.
_SEPARATOR = "\ufdd0\ufdd1"
_DATE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

_DATE_FIELDS = ("month_date", "discontinuation_date")
_INT_FIELDS = ("tenure_months", "sip_amount", "age", "discontinued")
_NUMBER_FIELDS = ("nav_value",)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads the export-line table (source_file, line_number, line) with its explicit schema."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(path)


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads panel CSV files with a header and day-first dates, failing on any malformed record."""
    return (
        spark.read.schema(PANEL_SCHEMA)
        .option("header", True)
        .option("dateFormat", "d-M-yyyy")
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def split_fields(text: Column) -> Column:
    """The fields of a CSV line, or NULL where its quotes don't fit.

    Quotes cut the line into pieces that lie outside and inside of quotes by
    turns; only commas outside separate fields.  A field has no quotes, or is
    quoted as a whole with doubled quotes inside.  The line is read a fixed number of times,
    whatever its length.
    """
    pieces = F.split(text, '"', -1)
    outside = F.transform(pieces, lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit(_SEPARATOR))).otherwise(p))
    raw = F.split(F.array_join(outside, '"'), _SEPARATOR, -1)
    inner = lambda f: F.substring(f, F.lit(2), F.length(f) - 2)
    plain = lambda f: ~F.contains(f, F.lit('"'))
    quoted = lambda f: (F.length(f) >= 2) & f.startswith('"') & f.endswith('"') & plain(F.replace(inner(f), F.lit('""'), F.lit("")))
    values = F.transform(raw, lambda f: F.when(plain(f), f).otherwise(F.replace(inner(f), F.lit('""'), F.lit('"'))))
    return F.when((F.size(pieces) % 2 == 1) & F.forall(raw, lambda f: plain(f) | quoted(f)), values)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind`` ('header', 'empty', 'valid' or 'invalid'), ``reason`` and the parsed ``fields``.

    A leading U+FEFF and a trailing carriage return are ignored.  A data line
    is valid when it splits into exactly 14 fields, its dates are empty or
    real day-month-year dates, its integers are empty or optionally signed
    digits that fit 32 bits, and its NAV is empty or a decimal number.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\uFEFF", ""), r"\r$", "")
    staged = lines.withColumn("_text", text)
    staged = staged.withColumn("fields", split_fields(F.col("_text")))
    idx = {c: i for i, c in enumerate(PANEL_COLUMNS)}

    def fld(c: str) -> Column:
        return F.col("fields")[idx[c]]

    def blank(c: str) -> Column:
        return fld(c) == ""

    bad_date = F.lit(False)
    for c in _DATE_FIELDS:
        ok = blank(c) | (fld(c).rlike(_DATE) & F.try_to_date(fld(c), "d-M-yyyy").isNotNull())
        bad_date = bad_date | ~ok
    bad_int = F.lit(False)
    for c in _INT_FIELDS:
        ok = blank(c) | (fld(c).rlike(_INTEGER) & F.expr(f"try_cast(fields[{idx[c]}] AS INT)").isNotNull())
        bad_int = bad_int | ~ok
    bad_num = F.lit(False)
    for c in _NUMBER_FIELDS:
        bad_num = bad_num | ~(blank(c) | fld(c).rlike(_DECIMAL))
    n = F.size("fields")
    reason = (
        F.when(F.col("fields").isNull(), F.lit("bad_quoting"))
        .when(n != len(PANEL_COLUMNS), F.lit("field_count"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_int, F.lit("bad_integer"))
        .when(bad_num, F.lit("bad_number"))
    )
    kind = (
        F.when(F.col("_text") == HEADER, F.lit("header"))
        .when(F.col("_text") == "", F.lit("empty"))
        .when(reason.isNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    return staged.withColumn("kind", kind).withColumn("reason", F.when(kind == "invalid", reason)).drop("_text")


def typed_rows(classified: DataFrame) -> DataFrame:
    """The valid lines as typed panel rows tagged with file and line number; empty fields are NULL."""
    idx = {c: i for i, c in enumerate(PANEL_COLUMNS)}
    cols = []
    for field in PANEL_SCHEMA.fields:
        raw = F.col("fields")[idx[field.name]]
        value = F.when(raw != "", raw)
        if field.name in _DATE_FIELDS:
            value = F.to_date(value, "d-M-yyyy")
        elif field.name != "investor_id" and field.dataType.simpleString() != "string":
            value = value.cast(field.dataType)
        cols.append(value.alias(field.name))
    return classified.filter(F.col("kind") == "valid").select("source_file", "line_number", *cols)


def quarantine(classified: DataFrame) -> DataFrame:
    """Invalid lines with file, line number, text and reason."""
    return classified.filter(F.col("kind") == "invalid").select("source_file", "line_number", "line", "reason")


def load_report(classified: DataFrame) -> DataFrame:
    """Per file: all lines, headers, empty lines, valid and invalid lines; the parts add up."""
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "empty").alias("empty_lines"),
        F.count_if(F.col("kind") == "valid").alias("valid_lines"),
        F.count_if(F.col("kind") == "invalid").alias("invalid_lines"),
    )


def ingest_lines(lines: DataFrame, panel_path: str, quarantine_path: str) -> DataFrame:
    """Parses export lines, writes the typed rows and the quarantine, and returns the load report.

    The classification is checkpointed once so the two writes and the report
    read the same parsed lines without parsing again.
    """
    classified = classify_lines(lines).checkpoint()
    typed_rows(classified).write.mode("overwrite").parquet(panel_path)
    quarantine(classified).write.mode("overwrite").parquet(quarantine_path)
    return load_report(classified)
