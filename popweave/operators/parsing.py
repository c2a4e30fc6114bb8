"""Turning landed text lines into typed locality records.

A *lines* table has at least ``source_file``, ``byte_offset`` and ``value``
(the line text without its line end). Three parse policies exist because
downstream jobs were written against three different rules for dirty input:

* strict  -- trim, split into at most three fields, reject short lines and bad
  numbers (used by the ingest audit);
* lenient -- never reject: missing text becomes ``'N/A'`` and a missing or bad
  number becomes 0 (used by the SQL reports);
* gated   -- keep lines with at least three fields, a bad number becomes 0
  (used by the top-N report).

All of them are plain column expressions, so a parse is one narrow,
code-generated projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popweave.functions.text import (
    COMMA,
    COMMA_AND_SPACES,
    field,
    java_trim,
    join_fields,
    parse_grouped_long,
    parse_long,
    quoted_fields,
    split_dropping_trailing,
    split_limited,
)

MISSING_TEXT = "N/A"

# Outcome labels of the strict parse.
BLANK = "blank"
FORMAT = "format"
NUMBER = "number"
OK = "ok"

LINE_KEYS = ["source_file", "byte_offset"]
RECORD_COLUMNS = ["state", "locality", "population"]


def _text(value: str | Column) -> Column:
    """The line text, with a missing line read as an empty one."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c, F.lit(""))


def _keys(df: DataFrame) -> list[str]:
    return [k for k in LINE_KEYS if k in df.columns]


def clean_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Trim every line as ``String.trim()`` does and drop the lines left empty."""
    trimmed = java_trim(_text(value))
    return lines.select(*_keys(lines), trimmed.alias(value)).where(F.col(value) != "")


def strict_columns(value: str | Column = "value") -> dict[str, Column]:
    """The strict parse as named columns: ``strict_status`` is one of
    ``blank``, ``format``, ``number`` or ``ok``; the three record fields are
    filled whenever the line has three fields, the population only when the
    third field is a valid number."""
    trimmed = java_trim(_text(value))
    parts = split_limited(trimmed, COMMA, 3)
    number = parse_long(F.get(parts, 2))
    status = (
        F.when(trimmed == "", F.lit(BLANK))
        .when(F.size(parts) < 3, F.lit(FORMAT))
        .when(number.isNull(), F.lit(NUMBER))
        .otherwise(F.lit(OK))
    )
    return {
        "strict_status": status,
        "state": F.get(parts, 0),
        "locality": F.get(parts, 1),
        "population": number,
    }


def classify_strict(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Every line with its strict outcome and, for ``ok`` lines, the record."""
    cols = strict_columns(value)
    keep = keep if keep is not None else list(lines.columns)
    return lines.select(*keep, *[c.alias(name) for name, c in cols.items()])


def parse_strict(lines: DataFrame, value: str = "value") -> DataFrame:
    """Records of the lines that pass the strict parse; other lines are dropped."""
    classified = classify_strict(lines, value, keep=_keys(lines))
    return classified.where(F.col("strict_status") == OK).select(*_keys(lines), *RECORD_COLUMNS)


def _read_again(classified: DataFrame, value: str) -> DataFrame:
    """A second, more patient reading for lines that the strict parse rejects, as the
    record ``_second``: fields may stand in quotes and be padded with spaces or tabs, the
    number may have its thousands separated by commas, and fields after the third are
    ignored. Its population is null if the line can't be read so either."""
    fields = F.when(F.col("strict_status").isin(FORMAT, NUMBER), quoted_fields(java_trim(_text(value)), 3))
    # A column of its own, so that no line is matched again for each of its fields.
    split = classified.withColumn("_fields", fields)
    number = parse_grouped_long(F.get("_fields", F.lit(2)))
    record = F.struct(F.get("_fields", F.lit(0)).alias("state"), F.get("_fields", F.lit(1)).alias("locality"), number.alias("population"))
    return split.withColumn("_second", record).drop("_fields")


def repair_rejected(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line that the strict parse rejects, with the reason, whether it is
    ``repaired`` and, if so, the record."""
    read = _read_again(lines.withColumn("strict_status", strict_columns(value)["strict_status"]), value)
    repaired = F.col("_second.population").isNotNull()
    return read.where(F.col("strict_status").isin(FORMAT, NUMBER)).select(
        *lines.columns,
        F.col("strict_status").alias("reason"),
        repaired.alias("repaired"),
        *[F.when(repaired, F.col(f"_second.{c}")).alias(c) for c in RECORD_COLUMNS],
    )


def all_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """The records of all lines that pass the strict parse or can be repaired."""
    read = _read_again(classify_strict(lines, value), value)
    fields = [F.when(F.col("strict_status") == OK, F.col(c)).otherwise(F.col(f"_second.{c}")).alias(c) for c in RECORD_COLUMNS]
    keep = [c for c in lines.columns if c != value]
    return read.select(*keep, *fields).where(F.col("population").isNotNull())


def lenient_columns(value: str | Column = "value") -> dict[str, Column]:
    """The lenient parse: split at a comma plus the spaces after it, drop empty
    trailing fields, and fill what is missing. No column is ever null."""
    fields = split_dropping_trailing(_text(value), COMMA_AND_SPACES, 4)
    return {
        "state": field(fields, 0, MISSING_TEXT),
        "locality": field(fields, 1, MISSING_TEXT),
        "population": F.coalesce(parse_long(F.get(fields, 2)), F.lit(0).cast("long")),
    }


def parse_lenient(lines: DataFrame, value: str = "value") -> DataFrame:
    """One record per line, whatever the line holds."""
    cols = lenient_columns(value)
    return lines.select(*_keys(lines), *[c.alias(n) for n, c in cols.items()])


def gated_columns(value: str | Column = "value") -> dict[str, Column]:
    """The gated parse: split at every comma, drop empty trailing fields;
    ``gated_kept`` says whether three or more fields remain."""
    fields = split_dropping_trailing(_text(value), COMMA, 4)
    return {
        "gated_kept": F.size(fields) >= 3,
        "state": F.get(fields, 0),
        "locality": F.get(fields, 1),
        "population": F.coalesce(parse_long(F.get(fields, 2)), F.lit(0).cast("long")),
    }


def parse_gated(lines: DataFrame, value: str = "value") -> DataFrame:
    """Records of the lines with at least three fields; a bad number is 0."""
    cols = gated_columns(value)
    kept = lines.select(*_keys(lines), *[c.alias(n) for n, c in cols.items()])
    return kept.where("gated_kept").drop("gated_kept")


def parse_policy_diff(lines: DataFrame, value: str = "value") -> DataFrame:
    """Each line's outcome under the three policies side by side."""
    strict = strict_columns(value)
    lenient = lenient_columns(value)
    gated = gated_columns(value)
    return lines.select(
        *_keys(lines),
        F.col(value),
        strict["strict_status"].alias("strict_status"),
        F.when(strict["strict_status"] == OK, strict["population"]).alias("strict_population"),
        lenient["state"].alias("lenient_state"),
        lenient["locality"].alias("lenient_locality"),
        lenient["population"].alias("lenient_population"),
        gated["gated_kept"].alias("gated_kept"),
        F.when(gated["gated_kept"], gated["population"]).alias("gated_population"),
    )


def metric_columns(status: str = "strict_status") -> list[Column]:
    """Aggregates over classified lines. A line with three fields counts as
    "successful" even when its number is bad (so it is also counted as a
    number error), which keeps the counters comparable with earlier ingest
    runs; ``emitted_records`` counts the records actually kept."""
    s = F.col(status)
    return [
        F.count_if(s == NUMBER).alias("number_format_errors"),
        F.count_if(s == FORMAT).alias("format_errors"),
        F.count_if(s.isin(NUMBER, OK)).alias("successful_records"),
        F.count_if(s == OK).alias("emitted_records"),
        F.count_if(s == BLANK).alias("blank_lines"),
    ]


def parse_metrics(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row of strict-parse counters. The aggregate is computed partially in
    every task, so only one small row per task is shuffled."""
    classified = lines.select(strict_columns(value)["strict_status"].alias("strict_status"))
    return classified.agg(*metric_columns())


def rejects_by_file(lines: DataFrame, value: str = "value") -> DataFrame:
    """Strict-parse outcomes counted per landed file."""
    classified = lines.select("source_file", strict_columns(value)["strict_status"].alias("s"))
    s = F.col("s")
    return classified.groupBy("source_file").agg(
        F.count("*").alias("lines"),
        F.count_if(s == BLANK).alias("blank_lines"),
        F.count_if(s == FORMAT).alias("format_errors"),
        F.count_if(s == NUMBER).alias("number_format_errors"),
        F.count_if(s == OK).alias("emitted_records"),
    )


def format_plain(state: str = "state", locality: str = "locality", population: str = "population") -> Column:
    """A record as ``state,locality,population`` (the strict ingest's format)."""
    return join_fields(",", state, locality, population)


def format_spaced(state: str = "state", locality: str = "locality", population: str = "population") -> Column:
    """A record as ``state, locality, population`` (the top-N report's format)."""
    return join_fields(", ", state, locality, population)


def format_records(records: DataFrame, key: str = "record_id") -> DataFrame:
    """Both text renderings of each record, unquoted, with nulls written as ``null``."""
    return records.select(
        key, format_plain().alias("line_plain"), format_spaced().alias("line_spaced")
    )


def bind_schema(rows: DataFrame, fields: str, schema: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Name and type the elements of a list-of-strings column by a declared
    ``[(name, type), ...]`` schema. Element i becomes column i; a missing
    element is null; an integer field that is not a valid number is null."""
    keep = keep or []
    cols = []
    for i, (name, dtype) in enumerate(schema):
        raw = F.get(F.col(fields), i)
        if dtype in ("bigint", "long"):
            typed = parse_long(raw)
        elif dtype in ("int", "integer"):
            typed = parse_long(raw).try_cast("int")
        else:
            typed = raw.cast(dtype)
        cols.append(typed.alias(name))
    return rows.select(*keep, *cols)
