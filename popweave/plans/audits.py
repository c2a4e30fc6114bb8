"""Audits of the landed lines: counts, copies, deliveries, states and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from popweave.operators import deliveries as D
from popweave.operators import jurisdictions as J
from popweave.operators import parsing as P
from popweave.operators import relational as Q
from popweave.operators import sketches as S
from popweave.session import fresh_work_dir
from popweave.sources import sinks
from popweave.sources.tables import census_lines, expected_files, jurisdictions

RECORDS_SCHEMA = "source_file string, byte_offset bigint, population bigint, locality string, state string"


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of landed lines."""
    return Q.row_count(census_lines(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows stored more than once, with their number of copies."""
    return D.duplicate_lines(census_lines(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, with their changed line count."""
    return D.redelivered_files(census_lines(spark, tables_dir))


def late_deliveries(spark: SparkSession, tables_dir: str, allowed_days: int = 1) -> DataFrame:
    """Deliveries loaded more than a day after their batch date."""
    return D.late_deliveries(census_lines(spark, tables_dir), allowed_days)


def delivery_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed against files announced, per batch date and feed."""
    return D.delivery_completeness(census_lines(spark, tables_dir), expected_files(spark, tables_dir))


def rows_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient parsed lines per exact state string."""
    return S.rows_per_group(P.parse_lenient(census_lines(spark, tables_dir)))


def unknown_state_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict records whose state is not a listed jurisdiction name."""
    records = P.parse_strict(census_lines(spark, tables_dir))
    return J.unknown_state_lines(records, jurisdictions(spark, tables_dir))


def jurisdiction_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict record counts and largest population per listed jurisdiction."""
    records = P.parse_strict(census_lines(spark, tables_dir))
    return J.jurisdiction_coverage(records, jurisdictions(spark, tables_dir))


def approx_distinct_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct locality names per state."""
    return S.approx_distinct_per_group(P.parse_lenient(census_lines(spark, tables_dir)))


def approx_frequent_states(spark: SparkSession, tables_dir: str, support: float = 0.05) -> DataFrame:
    """States holding at least ``support`` of the lines, with estimated counts."""
    return S.frequent_values(P.parse_lenient(census_lines(spark, tables_dir)), "state", support)


def sample_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of the landed lines."""
    return S.sample_rows(census_lines(spark, tables_dir), fraction, seed)


def write_records_by_state(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Store strict records with one sub-folder per state and read them back."""
    output_path = output_path or fresh_work_dir(spark, "by-state")
    sinks.write_partitioned(P.parse_strict(census_lines(spark, tables_dir)), output_path, "state")
    stored = sinks.read_partitioned(spark, output_path, RECORDS_SCHEMA)
    return stored.select("source_file", "byte_offset", "state", "locality", "population")


def state_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lenient state string resolved to a listed jurisdiction, with how
    it matched and how many lines carry it."""
    records = P.parse_lenient(census_lines(spark, tables_dir))
    return J.resolve_states(records, jurisdictions(spark, tables_dir))
