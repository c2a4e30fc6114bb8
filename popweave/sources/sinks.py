"""Writers, and readers for what they wrote.

Every writer fails when its output folder already exists (Spark's default
save mode), so a job never mixes its files with an earlier run's.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Longest folder name, less the column name before the value.
FOLDER_NAME_BYTES = 200
# What the folders of longer values are called, before their digest, and the prefix of
# the column with the whole value.
SHORT_NAME = "sha256~"
WHOLE = "whole_"
RECORD_CSV_SCHEMA = "state string, locality string, population bigint"
VERSION_COLUMN = "version"
# Folder beside the versions that names the complete ones.
COMMITS = "commits"


def in_one_partition(df: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """``df`` in one partition. With ``order``, the rows are gathered by an exchange and
    then sorted. Without it, one task reads the parts of ``df`` one after the other,
    which for a stored table is a fraction of the bytes of its shuffled rows."""
    return df.repartition(1).sortWithinPartitions(*order) if order else df.coalesce(1)


def write_single_csv(df: DataFrame, path: str, order: Sequence[Column] | None = None) -> None:
    """Write ``df`` as exactly one headerless CSV file (default quoting) in a
    new folder. With ``order``, the file holds the rows in that order. One file
    means one writing task, so this is meant for results, not for raw tables; a
    costly ``df`` is best stored first."""
    in_one_partition(df, order).write.csv(path)


def write_sorted_csv(df: DataFrame, path: str, order: Sequence[Column], files: int = 1) -> None:
    """Write ``df`` as headerless CSV in ``order``. With one file the rows are
    gathered into one partition and sorted there. With more files the rows
    are range-partitioned by ``order`` and each part file holds one
    consecutive slice of the order (part files in name order give the rows in
    order), so no single task writes or sorts everything."""
    if not isinstance(files, int) or files < 1:
        raise ValueError(f"file count must be a positive integer, got {files!r}")
    if files == 1:
        write_single_csv(df, path, order)
        return
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str = RECORD_CSV_SCHEMA) -> DataFrame:
    """Read headerless CSV files with the writer's default options."""
    return spark.read.schema(schema).csv(path)


def write_text(lines: DataFrame, path: str, column: str | None = None) -> None:
    """Write one text file per partition, one line per row."""
    col = column or lines.columns[0]
    lines.select(F.col(col).cast("string").alias("value")).write.text(path)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read text files back as one row per line."""
    return spark.read.text(path).withColumnRenamed("value", column)


def _has_long_name(key: str) -> Column:
    """Whether a value can't name a folder: with every character but letters, digits
    and spaces escaped, it may be longer than file systems allow. Values that look like
    the short names count as well, so no two values share a folder."""
    escaped = F.octet_length(key) + 2 * F.char_length(F.regexp_replace(key, "[A-Za-z0-9 ]", ""))
    return F.coalesce((escaped > FOLDER_NAME_BYTES) | F.startswith(F.col(key), F.lit(SHORT_NAME)), F.lit(False))


def write_partitioned(df: DataFrame, path: str, key: str, fmt: str = "parquet") -> None:
    """Write one sub-folder per value of ``key`` (values unsafe in a path are
    escaped by the writer; one too long for a folder name goes by its digest, with the
    value in a column of its own). A rebalance by the key lets adaptive execution
    keep each key in few files while splitting a hot key over several tasks."""
    long = _has_long_name(key)
    short_name = F.concat(F.lit(SHORT_NAME), F.sha2(key, 256))
    named = df.withColumns({f"{WHOLE}{key}": F.when(long, F.col(key)), key: F.when(long, short_name).otherwise(F.col(key))})
    named.hint("rebalance", key).write.partitionBy(key).format(fmt).save(path)


def read_partitioned(spark: SparkSession, path: str, schema: str, key: str = "state", fmt: str = "parquet") -> DataFrame:
    """Read a folder written by ``write_partitioned`` with a declared schema,
    so partition values come back as strings, unchanged. A filter on the key
    reads only the matching sub-folder, and those of values too long for a name."""
    stored = spark.read.schema(f"{schema}, {WHOLE}{key} string").format(fmt).load(path)
    by_digest = F.coalesce(F.startswith(F.col(key), F.lit(SHORT_NAME)), F.lit(False))
    whole = stored.where(by_digest).withColumn(key, F.col(f"{WHOLE}{key}"))
    return stored.where(~by_digest).unionByName(whole).drop(f"{WHOLE}{key}")


def read_key(spark: SparkSession, path: str, schema: str, value: str, key: str = "state", fmt: str = "parquet") -> DataFrame:
    """The rows of one value, of any length, from its own sub-folder."""
    named = spark.range(1).select(F.lit(value).alias(key)).select(F.when(_has_long_name(key), F.sha2(key, 256))).first()[0]
    rows = spark.read.schema(f"{schema}, {WHOLE}{key} string").format(fmt).load(path)
    rows = rows.where(F.col(key) == (SHORT_NAME + named if named else value))
    return rows.withColumn(key, F.lit(value)).drop(f"{WHOLE}{key}")


def new_version_name() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where there is no such folder. Any
    other failure to read is raised, so it is never taken for an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def commit_versions(spark: SparkSession, table_dir: str, versions: Sequence[str]) -> None:
    """Mark versions as complete, all at once, with one small file."""
    names = F.explode(F.array(*[F.lit(v) for v in versions])).alias(VERSION_COLUMN)
    spark.range(0, 1, numPartitions=1).select(names).write.mode("append").parquet(f"{table_dir.rstrip('/')}/{COMMITS}")


def write_version(df: DataFrame, table_dir: str, version: str | None = None) -> str:
    """Publish ``df`` as a new version of the table at ``table_dir``. It counts
    once it is committed, after all of its files are written; readers pick the
    newest committed version, so a rerun replaces the table's contents without
    deleting anything."""
    version = version or new_version_name()
    df.write.parquet(f"{table_dir.rstrip('/')}/{VERSION_COLUMN}={version}")
    commit_versions(df.sparkSession, table_dir, [version])
    return version


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Name of the newest committed version, or None before the first one."""
    commits = read_if_exists(spark, f"{table_dir.rstrip('/')}/{COMMITS}", f"{VERSION_COLUMN} string")
    return None if commits is None else commits.agg(F.max(VERSION_COLUMN)).first()[0]


def read_latest_version(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of the newest version of a versioned table."""
    return read_version(spark, table_dir, latest_version(spark, table_dir), schema)


def read_version(spark: SparkSession, table_dir: str, version: str | None, schema: str) -> DataFrame:
    """The rows of one version; none where ``version`` is None."""
    rows = None if version is None else read_if_exists(spark, f"{table_dir.rstrip('/')}/{VERSION_COLUMN}={version}", schema)
    return spark.createDataFrame([], schema) if rows is None else rows
