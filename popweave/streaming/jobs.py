"""Structured Streaming versions of the ingest jobs.

Every job reads landed lines as a stream (``landed_lines``), keeps its progress
in a checkpoint folder and can be stopped and restarted at any point without
losing or repeating output:

* stateless jobs (ingest, threshold rows) append to Spark's file sink, whose
  commit log makes each micro-batch's files visible exactly once;
* running counters and lines per batch date keep their state in the checkpoint's
  state store;
* distinct lines are compared with the lines already written for the same
  deliveries, however late a delivery arrives;
* counts and states per file live in the state store too; every batch appends the rows
  that it changed, and readers take each file's newest row;
* the top lists of all states are merged with each batch's own, written whole as a new
  version of their table;
* the table of each file's newest delivery is appended to by Spark's file sink, and
  readers leave out what a newer delivery replaces.

Each job takes a ``trigger``, the arguments of Spark's own, such as
``{"processingTime": "1 minute"}``, and returns the running query. Without one it
processes everything that has landed and stops, as a scheduled job or a backfill
does.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from popweave.operators import parsing as P
from popweave.operators import ranking as R
from popweave.operators import relational as Q
from popweave.operators.deliveries import LINE_IDENTITY, batch_date, match_rows
from popweave.session import broadcast_if_small, store_rows
from popweave.sources.sinks import latest_version, read_if_exists, read_latest_version, read_version, write_version
from popweave.sources.tables import CENSUS_LINES_SCHEMA, EXPECTED_FILES_SCHEMA

INGEST_SCHEMA = "source_file string, byte_offset bigint, line string"
THRESHOLD_SCHEMA = "source_file string, byte_offset bigint, state string, locality string, population bigint"
DISTINCT_SCHEMA = "source_file string, byte_offset bigint, ingested_at timestamp, value string"
METRICS_SCHEMA = (
    "number_format_errors bigint, format_errors bigint, successful_records bigint, "
    "emitted_records bigint, blank_lines bigint"
)
FILE_COUNTS_SCHEMA = (
    "source_file string, lines bigint, blank_lines bigint, format_errors bigint, "
    "number_format_errors bigint, emitted_records bigint"
)
TOP_N_SCHEMA = "state string, pos int, locality string, population bigint"
TOP_RANKS_SCHEMA = "state string, locality string, population bigint"
UPSERT_SCHEMA = (
    "source_file string, byte_offset bigint, state string, locality string, "
    "population bigint, ingested_at timestamp"
)
DAY_COUNTS_SCHEMA = "batch_date date, lines bigint"
FILE_STATUS_SCHEMA = (
    "source_file string, announced boolean, deliveries bigint, first_ingested_at timestamp, "
    "last_ingested_at timestamp, lines bigint, emitted_records bigint, rejected_lines bigint"
)
# What is kept of a file: its load times in microseconds, and of its latest delivery the
# places of all lines and how many were emitted and rejected.
FILE_STATE_SCHEMA = "announced boolean, loads array<bigint>, places binary, emitted bigint, rejected bigint"

TOP_RANKS_STORE_SCHEMA = f"{TOP_RANKS_SCHEMA}, copies bigint"
BATCH = "batch"
# The longest age that the file source takes: no file is too old.
ANY_AGE = f"{2**63 - 1}ms"
# Copies that one step writes out when counted rows are repeated.
COPIES_AT_ONCE = 1_000_000


def _landed_files(spark: SparkSession, landing_dir: str, schema: str, max_files_per_trigger: int | None, max_file_age: str) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def landed_lines(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE
) -> DataFrame:
    """Landed line files (Parquet, the census-lines schema) anywhere below
    ``landing_dir``, as a stream, oldest files first. ``max_files_per_trigger``
    bounds each micro-batch. The source remembers the names of all files, or with
    ``max_file_age``, such as ``90d``, only of those that are not that much older than
    the newest, and skips older ones."""
    return _landed_files(spark, landing_dir, CENSUS_LINES_SCHEMA, max_files_per_trigger, max_file_age)


def landed_announcements(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE
) -> DataFrame:
    """Announcements of files as they land (Parquet, the expected-files schema), as a
    stream like ``landed_lines``."""
    return _landed_files(spark, landing_dir, EXPECTED_FILES_SCHEMA, max_files_per_trigger, max_file_age)


def run_stream(
    writer: DataStreamWriter, checkpoint_dir: str, path: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Start the query. Without a trigger, process everything available and wait
    for it to end."""
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True}))
    query = writer.start(path) if path else writer.start()
    if trigger is None:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


# --- stateless jobs ----------------------------------------------------------


def stream_ingest_audit(lines: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Strict ingest as lines land: each valid record is appended once to
    ``output_dir`` as ``source_file, byte_offset, line``."""
    classified = P.classify_strict(lines, keep=["source_file", "byte_offset"])
    records = classified.where(F.col("strict_status") == P.OK).select(
        "source_file", "byte_offset", P.format_plain().alias("line")
    )
    return run_stream(records.writeStream.format("parquet").outputMode("append"), checkpoint_dir, output_dir, trigger)


def stream_threshold_rows(lines: DataFrame, output_dir: str, checkpoint_dir: str, bound: int = Q.DEFAULT_BOUND, trigger: dict | None = None) -> StreamingQuery:
    """Lenient records above ``bound``, appended once in the batch that brings them."""
    records = Q.filter_threshold(P.parse_lenient(lines), bound)
    return run_stream(records.writeStream.format("parquet").outputMode("append"), checkpoint_dir, output_dir, trigger)


# --- streaming aggregates ----------------------------------------------------


def _write_unseen_lines(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = store_rows(batch.select(*LINE_IDENTITY, "value").distinct(), "batch")
        written = read_if_exists(batch.sparkSession, output_dir, f"{DISTINCT_SCHEMA}, {BATCH} bigint")
        if written is not None:
            first, last = lines.agg(F.min(F.unix_micros("ingested_at")), F.max(F.unix_micros("ingested_at"))).first()
            span = [F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, last)]
            seen = written.where((F.col(BATCH) < batch_id) & (F.col("ingested_at").between(*span) | F.col("ingested_at").isNull()))
            lines = match_rows(lines, seen, [*LINE_IDENTITY, "value"], "left_anti")
        _write_batch(output_dir)(lines, batch_id)

    return write


def stream_distinct_lines(lines: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass each landed line once, dropping copies written twice within one
    delivery. Copies share their load time, so a batch is compared only with
    written lines of the load times that it holds."""
    return run_stream(lines.writeStream.foreachBatch(_write_unseen_lines(output_dir)), checkpoint_dir, trigger=trigger)


def read_distinct_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines passed so far."""
    return spark.read.schema(f"{DISTINCT_SCHEMA}, {BATCH} bigint").parquet(output_dir).drop(BATCH)


def _write_batch(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/{BATCH}={batch_id:012d}")

    return write


def stream_parse_metrics(lines: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Running strict-parse counters; each batch writes the current counters
    under its batch id (the counters live in the checkpoint's state store)."""
    counters = lines.select(P.strict_columns()["strict_status"].alias("strict_status")).agg(*P.metric_columns())
    writer = counters.writeStream.outputMode("complete").foreachBatch(_write_batch(output_dir))
    return run_stream(writer, checkpoint_dir, trigger=trigger)


def read_parse_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counters written by the newest batch."""
    stored = spark.read.schema(f"{METRICS_SCHEMA}, {BATCH} string").parquet(output_dir)
    newest = stored.select(F.max(BATCH)).scalar()
    return stored.where(F.col(BATCH) == newest).drop(BATCH)


def stream_lines_per_batch_day(lines: DataFrame, output_dir: str, checkpoint_dir: str, allowance: str = "3 days", trigger: dict | None = None) -> StreamingQuery:
    """Lines per batch date named in the file path. A date is closed, and its
    count appended once, when the newest batch date seen is more than
    ``allowance`` past it; lines of a closed date that arrive later are
    dropped."""
    # Midnight UTC, as windows of a day start there in every session time zone.
    midnight = F.timestamp_seconds(F.unix_date(batch_date()) * F.lit(86400).cast("bigint"))
    dated = lines.select(midnight.alias("_date_ts")).where(F.col("_date_ts").isNotNull())
    counts = (
        dated.withWatermark("_date_ts", allowance)
        .groupBy(F.window("_date_ts", "1 day"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.date_from_unix_date(F.floor(F.unix_seconds("window.start") / 86400).cast("int")).alias("batch_date"), "lines")
    )
    return run_stream(counts.writeStream.format("parquet").outputMode("append"), checkpoint_dir, output_dir, trigger)


# --- state per file -------------------------------------------------------------


def _newest_rows(spark: SparkSession, output_dir: str, schema: str, key: str) -> DataFrame:
    """Of the rows that batches appended, the newest of each key."""
    stored = spark.read.schema(f"{schema}, {BATCH} string").parquet(output_dir)
    values = [c for c in stored.columns if c not in (key, BATCH)]
    newest = stored.groupBy(key).agg(F.max_by(F.struct(*values), BATCH).alias("_newest"))
    return newest.select(key, "_newest.*")


def stream_rejects_by_file(lines: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep strict-parse outcome counts per file current: a running aggregate of which
    every batch writes the files that it changed."""
    writer = P.rejects_by_file(lines).writeStream.outputMode("update").foreachBatch(_write_batch(output_dir))
    return run_stream(writer, checkpoint_dir, trigger=trigger)


def read_rejects_by_file(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current counts per file."""
    return _newest_rows(spark, output_dir, FILE_COUNTS_SCHEMA, "source_file")


def _pack(places: np.ndarray) -> bytes:
    """Sorted numbers by their differences, two to three bytes each for usual lines."""
    return zlib.compress(np.diff(places, prepend=0).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(packed), np.int64))


def _update_file_status():
    """The step from a file's state and its new rows to its next state and status.
    (Built by a function so that it travels to the Python workers with the task.)"""

    def update(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        known = state.getOption
        announced, loads, packed, emitted, rejected = known if known else (False, [], None, 0, 0)
        places = _unpack(packed) if packed else np.zeros(0, np.int64)
        loads = list(loads)
        for rows in parts:
            announced = bool(announced or rows["announced"].any())
            landed = rows[~rows["announced"]]
            if landed.empty:
                continue
            newest = int(landed["loaded"].max())
            if not loads or newest > max(loads):
                places, emitted, rejected = np.zeros(0, np.int64), 0, 0
            loads = sorted({*loads, *landed["loaded"].astype("int64").tolist()})
            current = landed[landed["loaded"] == loads[-1]].drop_duplicates("byte_offset")
            current = current[~current["byte_offset"].isin(places)]
            emitted += int(current["emitted"].sum())
            rejected += int(current["rejected"].sum())
            places = np.union1d(places, current["byte_offset"].to_numpy(np.int64))
        state.update((announced, loads, _pack(places), emitted, rejected))
        time = lambda micros: pd.Timestamp(micros, unit="us", tz="UTC")
        yield pd.DataFrame(
            {
                "source_file": [key[0]],
                "announced": [announced],
                "deliveries": [len(loads)],
                "first_ingested_at": pd.Series([time(loads[0]) if loads else pd.NaT], dtype="datetime64[us, UTC]"),
                "last_ingested_at": pd.Series([time(loads[-1]) if loads else pd.NaT], dtype="datetime64[us, UTC]"),
                "lines": [len(places)],
                "emitted_records": [emitted],
                "rejected_lines": [rejected],
            }
        )

    return update


def stream_file_status(
    lines: DataFrame, announcements: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep one status per file that was announced or landed: its deliveries, and how
    many lines of the latest one the strict parse emits and rejects. Both inputs are
    streams and may bring rows in any order; of an older delivery that arrives late only
    the load time counts. Of the latest delivery the places of its lines are kept, as
    rows stored twice may arrive in different batches."""
    status = P.strict_columns()["strict_status"]
    landed = lines.select(
        "source_file",
        F.lit(False).alias("announced"),
        F.unix_micros("ingested_at").alias("loaded"),
        "byte_offset",
        (status == P.OK).alias("emitted"),
        status.isin(P.FORMAT, P.NUMBER).alias("rejected"),
    )
    nothing = F.lit(0).cast("bigint")
    announced = announcements.select(
        "source_file", F.lit(True).alias("announced"), nothing.alias("loaded"), nothing.alias("byte_offset"), F.lit(False).alias("emitted"), F.lit(False).alias("rejected")
    )
    statuses = landed.unionByName(announced).groupBy("source_file").applyInPandasWithState(
        _update_file_status(), FILE_STATUS_SCHEMA, FILE_STATE_SCHEMA, "update", "NoTimeout"
    )
    return run_stream(statuses.writeStream.outputMode("update").foreachBatch(_write_batch(output_dir)), checkpoint_dir, trigger=trigger)


def read_file_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current status of every file."""
    return _newest_rows(spark, output_dir, FILE_STATUS_SCHEMA, "source_file")


# --- top lists, merged with each batch's own ---------------------------------------


def _merge_into_table(table_dir: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]):
    """A ``foreachBatch`` function that replaces the table by ``merge(stored, batch)``,
    as a version named after the batch. A batch that is replayed after its version was
    published changes nothing. A table belongs to one checkpoint."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:012d}"
        last = latest_version(spark, table_dir)
        if last is None or last < name:
            merged = merge(read_version(spark, table_dir, last, schema), batch)
            write_version(merged, table_dir, f"{name}-{uuid.uuid4().hex[:8]}")

    return apply


def top_n_merge(table_dir: str, n: int):
    """The ``foreachBatch`` function of ``stream_top_n_per_state``."""

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        rows = P.parse_gated(batch).select(*P.RECORD_COLUMNS)
        merged = R.top_n_rows(stored.select(*P.RECORD_COLUMNS).unionByName(rows), n, "state", R.line_order())
        return merged.select("state", F.col("pos").cast("int").alias("pos"), "locality", "population")

    return _merge_into_table(table_dir, TOP_N_SCHEMA, merge)


def stream_top_n_per_state(lines: DataFrame, table_dir: str, checkpoint_dir: str, n: int = 5, trigger: dict | None = None) -> StreamingQuery:
    """Keep each state's N most populous gated records current: the stored top N and a
    batch's rows are cut to N rows per state in every task, and again once they are
    together. The table never holds more than N rows per state."""
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"N must be a positive integer, got {n!r}")
    return run_stream(lines.writeStream.foreachBatch(top_n_merge(table_dir, n)), checkpoint_dir, trigger=trigger)


def read_top_n(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each state's current top N."""
    return read_latest_version(spark, table_dir, TOP_N_SCHEMA)


def stream_top_ranks_per_group(lines: DataFrame, table_dir: str, checkpoint_dir: str, k: int = 2, trigger: dict | None = None) -> StreamingQuery:
    """Keep, per state, every row holding one of the K largest distinct
    populations seen so far. Equal rows are stored once with their number. A row
    that falls out can never come back, so the table only needs the rows kept so
    far."""

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        rows = P.parse_lenient(batch).select(*P.RECORD_COLUMNS, F.lit(1).cast("bigint").alias("copies"))
        counted = stored.unionByName(rows).groupBy(*P.RECORD_COLUMNS).agg(F.sum("copies").alias("copies"))
        return R.top_ranks_per_group(store_rows(counted, "counted-rows"), k)

    merge_batch = _merge_into_table(table_dir, TOP_RANKS_STORE_SCHEMA, merge)
    return run_stream(lines.writeStream.foreachBatch(merge_batch), checkpoint_dir, trigger=trigger)


def read_top_ranks(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows kept, each as often as it was landed."""
    stored = read_latest_version(spark, table_dir, TOP_RANKS_STORE_SCHEMA)
    steps = F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1, F.lit(COPIES_AT_ONCE).cast("bigint"))
    some = stored.withColumn("_first", F.explode(steps))
    here = F.least(F.col("copies") - F.col("_first"), F.lit(COPIES_AT_ONCE)).cast("int")
    return some.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), here))).select(*P.RECORD_COLUMNS)


# --- each file's newest delivery ----------------------------------------------------


def stream_latest_delivery_upsert(lines: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert strict records keyed by (source_file, byte_offset). Every delivery is
    appended once; lines without a record leave a row without an offset, so a delivery
    is known even if it has no record. ``read_upsert_table`` resolves the rest: a newer
    delivery replaces all of the file's earlier records (offsets it lacks or rejects
    disappear), whichever of them landed first."""
    parsed = lines.select("source_file", "byte_offset", "ingested_at", *[c.alias(n) for n, c in P.strict_columns().items()])
    of_record = lambda c: F.when(F.col("strict_status") == P.OK, F.col(c)).alias(c)
    rows = parsed.select("source_file", *[of_record(c) for c in ("byte_offset", "state", "locality", "population")], "ingested_at")
    return run_stream(rows.writeStream.format("parquet").outputMode("append"), checkpoint_dir, table_dir, trigger)


def read_upsert_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted table: the records of each file's newest delivery, copies once."""
    stored = spark.read.schema(UPSERT_SCHEMA).parquet(table_dir)
    newest = broadcast_if_small(stored.groupBy("source_file").agg(F.max("ingested_at").alias("ingested_at")))
    return stored.where(F.col("byte_offset").isNotNull()).join(newest, ["source_file", "ingested_at"], "left_semi").distinct().select(*stored.columns)
