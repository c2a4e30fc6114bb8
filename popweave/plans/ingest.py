"""Ingest jobs over landed lines: parse, audit, quarantine and store.

Functions taking ``(spark, tables_dir)`` read the landed tables from that
folder; the others take DataFrames and output paths, so they can run over any
source, such as text files read with ``read_text_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popweave.operators import deliveries as D
from popweave.operators import parsing as P
from popweave.session import fresh_work_dir
from popweave.sources import sinks
from popweave.sources.tables import census_lines
from popweave.sources.text import read_text_lines

AUDIT_SCHEMA = "source_file string, byte_offset bigint, line string"
RECORDS_TABLE_SCHEMA = "source_file string, byte_offset bigint, state string, locality string, population bigint"
RECORDS_TABLE_STRUCT = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("byte_offset", T.LongType(), True),
        T.StructField("state", T.StringType(), False),
        T.StructField("locality", T.StringType(), False),
        T.StructField("population", T.LongType(), False),
    ]
)
QUARANTINE_SCHEMA = (
    "source_file string, byte_offset bigint, value string, reason string, "
    "state string, locality string, population bigint, kind string"
)

REPAIRS_SCHEMA = (
    "source_file string, byte_offset bigint, ingested_at timestamp, value string, reason string, "
    "repaired boolean, state string, locality string, population bigint"
)


# --- DataFrame-level jobs ---------------------------------------------------


def run_ingest_audit(lines: DataFrame, output_path: str) -> dict[str, int]:
    """Strictly parse ``lines``, write every valid record as a formatted line
    (``state,locality,population``) to ``output_path`` and return the strict
    counters observed during that same write, so records and counters come
    from one pass over the input."""
    classified = P.classify_strict(lines, keep=["source_file", "byte_offset"])
    observation = Observation("ingest_counters")
    counted = classified.observe(observation, *P.metric_columns())
    kept = counted.where(F.col("strict_status") == P.OK).select(
        "source_file", "byte_offset", P.format_plain().alias("line")
    )
    kept.write.parquet(output_path)
    return {k: int(v) for k, v in observation.get.items()}


def ingest_text_files(spark: SparkSession, input_path: str, output_path: str) -> dict[str, int]:
    """The ingest audit over a folder of landed text files."""
    lines = read_text_lines(spark, input_path).withColumnRenamed("file", "source_file")
    return run_ingest_audit(lines, output_path)


def run_reject_quarantine(lines: DataFrame, output_path: str) -> None:
    """Split lines in one pass: accepted records go to ``kind=records`` and
    rejected non-blank lines, untrimmed and with their reason, to
    ``kind=quarantine``, both under ``output_path``."""
    classified = P.classify_strict(lines, keep=["source_file", "byte_offset", "value"])
    status = F.col("strict_status")
    routed = classified.where(status != P.BLANK).select(
        "source_file",
        "byte_offset",
        F.when(status != P.OK, F.col("value")).alias("value"),
        F.when(status != P.OK, status).alias("reason"),
        F.when(status == P.OK, F.col("state")).alias("state"),
        F.when(status == P.OK, F.col("locality")).alias("locality"),
        F.when(status == P.OK, F.col("population")).alias("population"),
        F.when(status == P.OK, F.lit("records")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    routed.write.partitionBy("kind").parquet(output_path)


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    stored = spark.read.schema(QUARANTINE_SCHEMA).parquet(output_path)
    return stored.where(F.col("kind") == "quarantine").select("source_file", "byte_offset", "value", "reason")


def read_accepted(spark: SparkSession, output_path: str) -> DataFrame:
    stored = spark.read.schema(QUARANTINE_SCHEMA).parquet(output_path)
    return stored.where(F.col("kind") == "records").select(
        "source_file", "byte_offset", "state", "locality", "population"
    )


def run_repair(lines: DataFrame, output_path: str) -> None:
    """Write the lines that the strict parse rejects to ``output_path``: those repaired
    to ``repaired=true``, with their records, and the others to ``repaired=false``."""
    columns = ["source_file", "byte_offset", "ingested_at", "value"]
    P.repair_rejected(lines.select(*columns)).write.partitionBy("repaired").parquet(output_path)


def read_repairs(spark: SparkSession, output_path: str) -> DataFrame:
    """What ``run_repair`` wrote. A filter on ``repaired`` reads one folder only."""
    stored = spark.read.schema(REPAIRS_SCHEMA).parquet(output_path)
    return stored.select("source_file", "byte_offset", "ingested_at", "value", "reason", "repaired", *P.RECORD_COLUMNS)


def lenient_records_table(lines: DataFrame) -> DataFrame:
    """Lenient records under the table's declared schema. The record columns
    are declared non-null (the lenient parse fills every gap), and ``to``
    rejects any plan in which they could be null."""
    return P.parse_lenient(lines).to(RECORDS_TABLE_STRUCT)


def store_records_table(lines: DataFrame, table_dir: str) -> str:
    """Parse all lines leniently once and publish them as a new version of
    the typed records table at ``table_dir``; returns the version name."""
    return sinks.write_version(lenient_records_table(lines), table_dir)


# --- jobs over the landed tables --------------------------------------------


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines trimmed of white space and control characters at both
    ends, without the lines left empty."""
    return P.clean_lines(census_lines(spark, tables_dir))


def parse_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the landed lines that pass the strict parse."""
    return P.parse_strict(census_lines(spark, tables_dir))


def parse_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line as a record, with ``N/A`` and 0 for what is missing."""
    return P.parse_lenient(census_lines(spark, tables_dir))


def parse_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the landed lines with at least three fields."""
    return P.parse_gated(census_lines(spark, tables_dir))


def records_to_table(spark: SparkSession, tables_dir: str, view: str = "population") -> DataFrame:
    """Lenient records as a three-column table, also registered as a view."""
    table = P.parse_lenient(census_lines(spark, tables_dir)).select(*P.RECORD_COLUMNS)
    table.createOrReplaceTempView(view)
    return table


def parse_policy_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line's outcome under the strict, lenient and gated rules."""
    return P.parse_policy_diff(census_lines(spark, tables_dir))


def parse_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict-parse counters over all landed lines."""
    return P.parse_metrics(census_lines(spark, tables_dir))


def rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict-parse outcomes per landed file."""
    return P.rejects_by_file(census_lines(spark, tables_dir))


def ingest_audit(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the strict ingest over the landed lines and return the records it
    wrote. The counters of the same run are stored beside the records, in
    ``_counters`` under the output folder (a name readers of the records skip)."""
    output_path = output_path or fresh_work_dir(spark, "ingest-audit")
    counters = run_ingest_audit(census_lines(spark, tables_dir), output_path)
    spark.createDataFrame([counters]).coalesce(1).write.json(f"{output_path}/_counters")
    return spark.read.schema(AUDIT_SCHEMA).parquet(output_path)


COUNTERS_SCHEMA = (
    "number_format_errors bigint, format_errors bigint, successful_records bigint, "
    "emitted_records bigint, blank_lines bigint"
)


def read_ingest_counters(spark: SparkSession, output_path: str) -> DataFrame:
    """The counters an ingest run stored beside its records."""
    return spark.read.schema(COUNTERS_SCHEMA).json(f"{output_path}/_counters")


def ingest_audit_counters(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the strict ingest over the landed lines and return the counters
    observed while its records were written, as stored with the run."""
    output_path = output_path or fresh_work_dir(spark, "ingest-audit")
    ingest_audit(spark, tables_dir, output_path)
    return read_ingest_counters(spark, output_path)


def reject_quarantine(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Quarantine the rejected landed lines (and store the accepted records
    beside them in the same pass); returns the quarantined lines."""
    output_path = output_path or fresh_work_dir(spark, "quarantine")
    run_reject_quarantine(census_lines(spark, tables_dir), output_path)
    return read_quarantine(spark, output_path)


def repair_rejected_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Read the rejected landed lines once more, allowing for quotes, thousands
    separators, padding and extra fields; returns every one of them with its reason
    and, if repaired, its record. Both kinds are written apart."""
    output_path = output_path or fresh_work_dir(spark, "repairs")
    run_repair(census_lines(spark, tables_dir), output_path)
    return read_repairs(spark, output_path)


def ingest_latest_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict records of each file's latest delivery, copies counted once."""
    return D.ingest_latest_deliveries(census_lines(spark, tables_dir))


def load_records_table(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Store the lenient records as a typed table and return what it holds."""
    table_dir = table_dir or fresh_work_dir(spark, "records-table")
    store_records_table(census_lines(spark, tables_dir), table_dir)
    return sinks.read_latest_version(spark, table_dir, RECORDS_TABLE_SCHEMA)


def quarantine_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected landed line with what its file's latest delivery now
    holds at the same offset, so fixed lines can leave the quarantine."""
    return D.quarantine_resolution(census_lines(spark, tables_dir))
