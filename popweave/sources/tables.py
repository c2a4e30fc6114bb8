"""Readers for the landed tables, each a Parquet table in a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CENSUS_LINES = "census_lines"
LOCALITY_RECORDS = "locality_records"
JURISDICTIONS = "jurisdictions"
EXPECTED_FILES = "expected_files"

# Declared schemas: reads never infer types from data.
CENSUS_LINES_SCHEMA = "source_file string, byte_offset bigint, value string, ingested_at timestamp"
LOCALITY_RECORDS_SCHEMA = (
    "record_id bigint, state string, locality string, population bigint, "
    "census_year int, kind string, loaded_at timestamp"
)
JURISDICTIONS_SCHEMA = "jurisdiction string, code string, area string, admitted_year int"
EXPECTED_FILES_SCHEMA = "announcement_id bigint, source_file string, announced_at timestamp"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def census_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed text lines: ``source_file, byte_offset, value, ingested_at``."""
    return read_table(spark, tables_dir, CENSUS_LINES, CENSUS_LINES_SCHEMA)


def locality_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed locality records loaded by upstream systems."""
    return read_table(spark, tables_dir, LOCALITY_RECORDS, LOCALITY_RECORDS_SCHEMA)


def jurisdictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed list of jurisdictions."""
    return read_table(spark, tables_dir, JURISDICTIONS, JURISDICTIONS_SCHEMA)


def expected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announcements of the files that feeds are to deliver."""
    return read_table(spark, tables_dir, EXPECTED_FILES, EXPECTED_FILES_SCHEMA)
