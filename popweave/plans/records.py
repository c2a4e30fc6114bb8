"""Jobs over the typed locality records loaded by upstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.operators import deliveries as D
from popweave.operators import jurisdictions as J
from popweave.operators import parsing as P
from popweave.operators import ranking as R
from popweave.operators import relational as Q
from popweave.operators import sketches as S
from popweave.session import fresh_work_dir
from popweave.sources import sinks
from popweave.sources.tables import jurisdictions, locality_records


def measure_order() -> list:
    """Population descending (nulls last), then record id: a total order."""
    return [F.col("population").desc_nulls_last(), F.col("record_id").asc()]


def group_measure_order() -> list:
    """State ascending (null first), population descending (nulls last),
    then record id: a total order."""
    return [
        F.col("state").asc_nulls_first(),
        F.col("population").desc_nulls_last(),
        F.col("record_id").asc(),
    ]


NUMBERED_COLUMNS = ["record_id", "state", "locality", "population"]


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record columns state, locality, population, in that order."""
    return Q.project_columns(locality_records(spark, tables_dir))


def filter_threshold(spark: SparkSession, tables_dir: str, bound: int = Q.DEFAULT_BOUND) -> DataFrame:
    """Records whose population is strictly above the bound."""
    records = locality_records(spark, tables_dir).select(*NUMBERED_COLUMNS)
    return Q.filter_threshold(records, bound)


def format_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record in the two unquoted text formats."""
    return P.format_records(locality_records(spark, tables_dir))


def dense_rank_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its dense rank by population within its state."""
    records = locality_records(spark, tables_dir).select(*NUMBERED_COLUMNS)
    return R.dense_rank_per_group(records)


def top_ranks_per_group(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Records holding one of their state's K largest distinct populations."""
    records = locality_records(spark, tables_dir).select(*NUMBERED_COLUMNS)
    return R.top_ranks_per_group(records, k)


def top_n_lists(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Per state, the ordered list of its N largest records."""
    return R.top_n_lists(locality_records(spark, tables_dir), n)


def flatten_sorted_groups(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each state's top-N list expanded into adjacent rows, in list order."""
    flat = R.flatten_sorted_groups(R.top_n_lists(locality_records(spark, tables_dir), n))
    return flat.select("state", "pos", "record_id", "locality", "population")


def merge_top_n(partials: list[DataFrame], n: int = 5) -> DataFrame:
    """The top N per state of several partial top-N results."""
    return R.merge_top_n(*partials, n=n)


def sort_by_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records by population, largest first, numbered from 1."""
    records = locality_records(spark, tables_dir).select(*NUMBERED_COLUMNS)
    return Q.number_rows(records, measure_order())


def sort_by_group_and_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records by state, then population descending, numbered from 1."""
    records = locality_records(spark, tables_dir).select(*NUMBERED_COLUMNS)
    return Q.number_rows(records, group_measure_order())


def global_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The first k records by population, largest first."""
    records = locality_records(spark, tables_dir).select(*NUMBERED_COLUMNS)
    return Q.top_k(records, measure_order(), k)


def cluster_by_key(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Cluster records by state into n partitions and report, per state, its
    rows and how many partitions hold them."""
    clustered = Q.cluster_by_key(locality_records(spark, tables_dir), n, "state")
    return Q.partition_spread(clustered, "state")


def repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records loaded more than once, and whether their populations agree."""
    return D.repeated_records(locality_records(spark, tables_dir))


def latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest loaded version of every record."""
    return D.latest_records(locality_records(spark, tables_dir))


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's populations with the time for which each was valid, so that any
    report can be repeated as of a past date."""
    return D.record_history(locality_records(spark, tables_dir))


def approx_population_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile population per state."""
    return S.approx_quantiles_per_group(locality_records(spark, tables_dir))


def write_single_csv(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the record columns as one headerless CSV file and read it back."""
    output_path = output_path or fresh_work_dir(spark, "single-csv")
    sinks.write_single_csv(Q.project_columns(locality_records(spark, tables_dir)), output_path)
    return sinks.read_csv(spark, output_path)


def write_text(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the records as ``state, locality, population`` text lines, one
    file per partition, and read the lines back."""
    output_path = output_path or fresh_work_dir(spark, "text")
    lines = locality_records(spark, tables_dir).select(P.format_spaced().alias("line"))
    sinks.write_text(lines, output_path)
    return sinks.read_lines(spark, output_path, "line")


def population_by_jurisdiction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Localities and total population per listed jurisdiction and census
    year, from the latest version of each loaded record, however its state is
    spelled."""
    listed = jurisdictions(spark, tables_dir)
    latest = D.latest_records(J.with_listed_states(locality_records(spark, tables_dir), listed))
    return J.population_by_jurisdiction(latest, listed)


def population_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each locality's latest population per census year and its change
    since the previous census year it was reported for."""
    return D.population_change(D.latest_records(locality_records(spark, tables_dir)))
