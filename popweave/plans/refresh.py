"""Keeping a stored per-state top-N table current by merging new deliveries.

The store remembers every delivery it has merged, a (``source_file``,
``ingested_at``) pair. A refresh takes all others, however late they landed, in
batches of one calendar day (UTC) of ``ingested_at``. Each batch is reduced to its
own top N per state in one job (a window limited to N rows per (day, state), so
only N rows per key leave each task). Then, per state, the stored top N and the day
lists are merged in day order, giving the table as it stands after each day. The
group of a state holds at most N rows per day, however many lines the state has.

The versions after each day and the merged deliveries count once they are
committed, together and last, so a refresh that fails changes nothing and no
delivery is merged twice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.operators import parsing as P
from popweave.operators import ranking as R
from popweave.operators.deliveries import DELIVERY, match_rows
from popweave.session import broadcast_if_small, fresh_work_dir
from popweave.sources.sinks import (
    COMMITS,
    VERSION_COLUMN,
    commit_versions,
    new_version_name,
    read_if_exists,
    read_latest_version,
)
from popweave.sources.tables import census_lines

STORE_SCHEMA = "state string, pos int, locality string, population bigint"
# Folder of the store that lists the merged deliveries, with the version that
# commits them.
MERGED = "merged"
MERGED_SCHEMA = f"source_file string, ingested_at timestamp, {VERSION_COLUMN} string"
# Stands for the day of lines without a load time; sorts after every date.
UNDATED = "undated"


def ingest_day(ts: str = "ingested_at"):
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def day_name():
    """The load day as text."""
    return F.coalesce(ingest_day().cast("string"), F.lit(UNDATED))


def daily_top_n(lines: DataFrame, n: int) -> DataFrame:
    """Per day and state, the day's own top N gated records."""
    cols = P.gated_columns()
    dated = lines.select(day_name().alias("_day"), *[c.alias(k) for k, c in cols.items()]).where("gated_kept")
    return R.top_n_rows(dated.drop("gated_kept"), n, ["_day", "state"], R.line_order())


def _running_top_n(days: list[str], n: int):
    """Per state: the stored rows (day null) and each pending day's rows,
    merged day by day into the top N, one table per day from the state's
    first day on. The lists merged hold at most 2N rows, so plain sorting
    of tuples does the work."""

    def per_state(rows: pd.DataFrame) -> pd.DataFrame:
        state = rows["state"].iloc[0]
        current: list[tuple] = []
        by_day: dict[str, list[tuple]] = {}
        for day, locality, population in zip(rows["_day"], rows["locality"], rows["population"]):
            entry = (-int(population), locality)
            if day is None or (isinstance(day, float) and pd.isna(day)):
                current.append(entry)
            else:
                by_day.setdefault(day, []).append(entry)
        current = sorted(current)[:n]
        out = {"version": [], "pos": [], "locality": [], "population": []}
        for day in days:
            if day in by_day:
                current = sorted(current + by_day[day])[:n]
            for pos, (negated, locality) in enumerate(current, start=1):
                out["version"].append(day)
                out["pos"].append(pos)
                out["locality"].append(locality)
                out["population"].append(-negated)
        frame = pd.DataFrame(out)
        frame.insert(1, "state", state)
        return frame[["version", "state", "pos", "locality", "population"]]

    return per_state


def new_deliveries(lines: DataFrame, store_dir: str) -> DataFrame:
    """The deliveries that no committed refresh has merged. Reads two columns."""
    landed = lines.select(*DELIVERY).distinct()
    merged = read_if_exists(lines.sparkSession, f"{store_dir}/{MERGED}", MERGED_SCHEMA)
    commits = read_if_exists(lines.sparkSession, f"{store_dir}/{COMMITS}", f"{VERSION_COLUMN} string")
    if merged is None or commits is None:
        return landed
    return match_rows(landed, merged.join(commits, VERSION_COLUMN, "left_semi"), DELIVERY, "left_anti")


def lines_of(lines: DataFrame, fresh: DataFrame) -> DataFrame:
    """The lines of some deliveries. The span of their load times reaches the
    scan, so files of other times are skipped."""
    first, last = fresh.agg(F.min(F.unix_micros("ingested_at")), F.max(F.unix_micros("ingested_at"))).first()
    span = [F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, last)]
    loaded = F.col("ingested_at").between(*span) | F.col("ingested_at").isNull()
    return match_rows(lines.where(loaded), fresh, DELIVERY, "left_semi")


def refresh_top_n(lines: DataFrame, store_dir: str, n: int = 5) -> list[str]:
    """Merge every delivery that the store has not merged yet; returns the days
    of these deliveries, in order."""
    spark = lines.sparkSession
    store_dir = store_dir.rstrip("/")
    fresh = broadcast_if_small(new_deliveries(lines, store_dir))
    days = [r[0] for r in fresh.select(day_name().alias("_day")).distinct().orderBy("_day").collect()]
    if not days:
        return []
    pending = daily_top_n(lines_of(lines, fresh), n).select("_day", *P.RECORD_COLUMNS)
    stored = read_latest_version(spark, store_dir, STORE_SCHEMA).select(
        F.lit(None).cast("string").alias("_day"), *P.RECORD_COLUMNS
    )
    running = stored.unionByName(pending).groupBy("state").applyInPandas(
        _running_top_n(days, n), f"{VERSION_COLUMN} string, {STORE_SCHEMA}"
    )
    run = new_version_name()
    versions = [f"{run}-{day}" for day in days]
    running.withColumn(VERSION_COLUMN, F.concat(F.lit(f"{run}-"), VERSION_COLUMN)).write.mode("append").partitionBy(
        VERSION_COLUMN
    ).parquet(store_dir)
    fresh.withColumn(VERSION_COLUMN, F.lit(versions[-1])).write.mode("append").parquet(f"{store_dir}/{MERGED}")
    commit_versions(spark, store_dir, versions)
    return days


def incremental_top_n_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None, n: int = 5) -> DataFrame:
    """Refresh a per-state top-N store from the landed lines and return it."""
    store_dir = store_dir or fresh_work_dir(spark, "top-n-store")
    refresh_top_n(census_lines(spark, tables_dir), store_dir, n)
    return read_latest_version(spark, store_dir, STORE_SCHEMA)
