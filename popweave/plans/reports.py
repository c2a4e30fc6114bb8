"""The reports over landed lines: threshold list, top ranks and top N.

Report rows that are both returned and written are materialized once in the
checkpoint folder and then written from there, so the ranking work is done
once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.operators import parsing as P
from popweave.operators import ranking as R
from popweave.operators import relational as Q
from popweave.session import fresh_work_dir, materialize
from popweave.sources import sinks
from popweave.sources.tables import census_lines, locality_records


def threshold_order() -> list:
    """Order of the threshold report: population descending, then state and
    locality ascending by code point."""
    return [F.col("population").desc(), F.col("state").asc(), F.col("locality").asc()]


def top_ranks_order() -> list:
    """Order of the top-ranks file: state, population descending, locality."""
    return [F.col("state").asc(), F.col("population").desc(), F.col("locality").asc()]


# The threshold query, in SQL over the registered view.
THRESHOLD_SQL = (
    "SELECT record_id, state, locality, population FROM population "
    "WHERE population > {bound} ORDER BY population DESC"
)


def register_population_view(lines: DataFrame, view: str = "population") -> DataFrame:
    """Parse lines leniently and register the records under ``view``."""
    records = P.parse_lenient(lines).select(*P.RECORD_COLUMNS)
    records.createOrReplaceTempView(view)
    return records


def build_threshold_report(lines: DataFrame, bound: int = Q.DEFAULT_BOUND) -> DataFrame:
    """Lenient records above ``bound``, largest first, numbered by ``pos``.
    The parsed records are also registered as the view ``population``. The
    rows above the bound are stored first, so the lines are parsed once and
    the sort (which samples its input before shuffling it) reads only them."""
    records = register_population_view(lines)
    above = materialize(Q.filter_threshold(records, bound))
    return Q.number_rows(above, threshold_order())


def build_threshold_preview(lines: DataFrame, bound: int = Q.DEFAULT_BOUND, k: int = 20) -> DataFrame:
    """The first k rows of the threshold report."""
    records = P.parse_lenient(lines).select(*P.RECORD_COLUMNS)
    return Q.top_k(Q.filter_threshold(records, bound), threshold_order(), k)


def build_top_ranks(lines: DataFrame, k: int = 2) -> DataFrame:
    """Lenient records holding one of their state's K largest distinct
    populations, repeats kept."""
    records = P.parse_lenient(lines).select(*P.RECORD_COLUMNS)
    return R.top_ranks_per_group(records, k)


def write_top_ranks_report(lines: DataFrame, output_path: str, k: int = 2, files: int = 1) -> DataFrame:
    """Write the top-ranks report as headerless CSV, rows ordered by state,
    population descending and locality: one file by default, or ``files``
    range-partitioned files for large reports; returns the rows written."""
    rows = materialize(build_top_ranks(lines, k))
    sinks.write_sorted_csv(rows, output_path, top_ranks_order(), files)
    return rows


def build_top_n(lines: DataFrame, n: int = 5) -> DataFrame:
    """Each state's N most populous gated records, numbered 1..N (equal
    populations by locality; identical rows count separately)."""
    records = P.parse_gated(lines).select(*P.RECORD_COLUMNS)
    top = R.top_n_rows(records, n, "state", R.line_order())
    return top.select("state", F.col("pos").cast("int").alias("pos"), "locality", "population")


def write_top_n_report(lines: DataFrame, output_path: str, n: int = 5, partitions: int = 1) -> DataFrame:
    """Write each state's top N as ``state, locality, population`` text lines,
    in position order within each state, all lines of a state in one of
    ``partitions`` files (fewer only if there are fewer states). Ranking happens
    before the states are dealt to files, so every task ships at most N rows per state."""
    if not isinstance(partitions, int) or partitions < 1:
        raise ValueError(f"partition count must be a positive integer, got {partitions!r}")
    rows = materialize(build_top_n(lines, n))
    clustered = rows.repartition(1) if partitions == 1 else Q.deal_by_key(rows, partitions, "state")
    clustered.sortWithinPartitions("state", "pos").select(P.format_spaced().alias("value")).write.text(output_path)
    return rows


def read_top_n_report(spark: SparkSession, output_path: str) -> DataFrame:
    """Read a written top-N report back as a downstream job would: each line
    parsed with the lenient rule (which splits at a comma plus spaces)."""
    lines = spark.read.text(output_path)
    return P.parse_lenient(lines).select(*P.RECORD_COLUMNS)


def build_top_n_distinct(lines: DataFrame, n: int = 5) -> DataFrame:
    """Each state's N most populous distinct gated records, so repeated and
    re-delivered lines cannot fill the list.

    Copies are removed first, with a partial aggregate in every task and a
    shuffle keyed by the whole record, so even a record stored millions of
    times reaches the shuffle once per task and no task receives a hot
    group. The top N per state is then limited in every task before the
    shuffle by state. (Ranking first would ship every copy of a top record
    to one task.)"""
    records = P.parse_gated(lines).select(*P.RECORD_COLUMNS).distinct()
    top = R.top_n_rows(records, n, "state", R.line_order())
    return top.select("state", F.col("pos").cast("int").alias("pos"), "locality", "population")


# --- jobs over the landed tables --------------------------------------------


def threshold_report(spark: SparkSession, tables_dir: str, bound: int = Q.DEFAULT_BOUND) -> DataFrame:
    """Leniently parsed localities above the bound, largest first."""
    return build_threshold_report(census_lines(spark, tables_dir), bound)


def threshold_report_preview(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The first twenty rows of the threshold report."""
    return build_threshold_preview(census_lines(spark, tables_dir), k=k)


def top_ranks_report(spark: SparkSession, tables_dir: str, output_path: str | None = None, k: int = 2) -> DataFrame:
    """Write each state's two largest distinct populations to one CSV file."""
    output_path = output_path or fresh_work_dir(spark, "top-ranks")
    return write_top_ranks_report(census_lines(spark, tables_dir), output_path, k)


def top_n_report(spark: SparkSession, tables_dir: str, output_path: str | None = None, n: int = 5, partitions: int = 1) -> DataFrame:
    """Write each state's N most populous localities as text lines."""
    output_path = output_path or fresh_work_dir(spark, "top-n")
    return write_top_n_report(census_lines(spark, tables_dir), output_path, n, partitions)


def top_n_report_roundtrip(spark: SparkSession, tables_dir: str, output_path: str | None = None, n: int = 5) -> DataFrame:
    """Write the top-N report, then read its text back with the lenient rule."""
    output_path = output_path or fresh_work_dir(spark, "top-n-roundtrip")
    write_top_n_report(census_lines(spark, tables_dir), output_path, n)
    return read_top_n_report(spark, output_path)


def top_n_distinct_records(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each state's N most populous distinct records."""
    return build_top_n_distinct(census_lines(spark, tables_dir), n)


def sql_over_view(spark: SparkSession, tables_dir: str, bound: int = Q.DEFAULT_BOUND, view: str = "population") -> DataFrame:
    """Register the typed records as the view ``population`` and answer the
    threshold query over it in SQL; the view stays registered afterwards."""
    locality_records(spark, tables_dir).createOrReplaceTempView(view)
    selected = spark.sql(THRESHOLD_SQL.format(bound=int(bound)).replace("FROM population", f"FROM {view}"))
    order = [F.col("population").desc(), F.col("record_id").asc()]
    return Q.number_rows(selected, order)
