"""Projection, filters, counts, global sorts and clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popweave.session import broadcast_if_small, materialize

# Default bound of the threshold report: one million less one.
DEFAULT_BOUND = 999_999

RECORD_COLUMNS = ["state", "locality", "population"]


def project_columns(df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Select and order columns."""
    return df.select(*columns)


def filter_threshold(df: DataFrame, bound: int = DEFAULT_BOUND, measure: str = "population") -> DataFrame:
    """Rows whose measure is strictly above ``bound`` (nulls never pass)."""
    return df.where(F.col(measure) > F.lit(bound))


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def number_rows(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Sort globally and number the rows 1..n in that order.

    A window without a partition would pull every row into one task. Instead
    the range-partitioned sort is materialized once; each partition's row count
    gives its starting position (a table with one row per partition), and every
    row adds its index inside its partition. The result keeps the sorted
    partition layout, so collecting it yields rows in ``pos`` order.

    The materialization is what makes the counts and the numbering agree:
    two evaluations of a range sort may sample different range boundaries
    (and column pruning stops Spark from sharing the exchange), so both must
    read the same stored parts.
    """
    ordered = materialize(df.orderBy(*order))
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_index", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    numbered = tagged.join(F.broadcast(starts), "_part")
    return numbered.select(
        (F.col("_start") + F.col("_index") + 1).alias(pos), *[F.col(c) for c in df.columns]
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int = 20, pos: str = "pos") -> DataFrame:
    """The first k rows under ``order``, numbered 1..k. Planned as a top-k
    (each task keeps its k best rows), so only k rows per task move."""
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    first = df.orderBy(*order).limit(k)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias(pos), *df.columns)


def _check_count(n: int) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"partition count must be a positive integer, got {n!r}")


def cluster_by_key(df: DataFrame, n: int = 1, key: str = "state") -> DataFrame:
    """Hash-partition into exactly ``n`` partitions so that all rows of a key
    sit in one partition. The count is the one requested, not capped by the
    input's partition count."""
    _check_count(n)
    return df.repartition(n, key)


def deal_by_key(df: DataFrame, n: int, key: str = "state") -> DataFrame:
    """Deal the keys in turn to ``n`` partitions, all rows of a key to the same one. Unlike
    hashing, this leaves no partition empty as long as there are ``n`` keys."""
    _check_count(n)
    numbered = broadcast_if_small(number_rows(df.select(F.col(key).alias("_key")).distinct(), [F.col("_key").asc_nulls_first()], "_number"))
    dealt = df.join(numbered, F.col(key).eqNullSafe(F.col("_key")))
    return dealt.repartitionById(n, (F.col("_number") % n).cast("int")).select(*df.columns)


def partition_spread(clustered: DataFrame, key: str = "state") -> DataFrame:
    """Per key: its rows and the number of partitions that hold any of them."""
    tagged = clustered.withColumn("_part", F.spark_partition_id())
    return tagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("_part").cast("long").alias("partition_count"),
    )
