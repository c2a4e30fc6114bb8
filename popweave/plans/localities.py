"""Jobs that publish one population per locality, and check it against other figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.operators import localities as L
from popweave.operators import parsing as P
from popweave.session import fresh_work_dir
from popweave.sources import sinks
from popweave.sources.tables import census_lines, jurisdictions, locality_records

PUBLISHED_SCHEMA = (
    "jurisdiction string, code string, locality string, population bigint, batch_date date, "
    "source_file string, byte_offset bigint, records bigint"
)
CHANGES_SCHEMA = (
    "jurisdiction string, name_key string, change string, old_locality string, old_population bigint, "
    "new_locality string, new_population bigint"
)
# Folder beside a job's table with the records that it could not place.
SET_ASIDE = "set-aside"


def publish(placed: DataFrame, table_dir: str) -> None:
    """Publish the current localities as a new version of the table at ``table_dir``,
    which replaces the last one at once for readers. The records set aside are
    written first, to a table of their own below it."""
    table_dir = table_dir.rstrip("/")
    sinks.write_version(L.set_aside(placed), f"{table_dir}/{SET_ASIDE}")
    columns = [field.split()[0] for field in PUBLISHED_SCHEMA.split(", ")]
    sinks.write_version(L.current_localities(placed).select(*columns), table_dir)


def publish_localities(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish one current population per jurisdiction and locality from all landed
    lines, repaired ones included, and return the table."""
    table_dir = table_dir or fresh_work_dir(spark, "localities")
    publish(L.landed_records(census_lines(spark, tables_dir), jurisdictions(spark, tables_dir)), table_dir)
    return sinks.read_latest_version(spark, table_dir, PUBLISHED_SCHEMA)


def reconcile_records(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Compare the published localities with the typed records of other systems: which
    are missing on either side, and whose populations differ. Typed records without a
    place are written to ``output_path`` with the reason."""
    output_path = output_path or fresh_work_dir(spark, "unplaced-records")
    listed = jurisdictions(spark, tables_dir)
    published = L.current_localities(L.landed_records(census_lines(spark, tables_dir), listed))
    typed = L.with_place(locality_records(spark, tables_dir).where(F.col("population").isNotNull()), listed)
    L.set_aside(typed).write.parquet(output_path)
    return L.reconcile(published, typed)


def locality_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Localities of one state that feeds and typed records spell differently, in
    Unicode form, case or outer spaces only, with the rows of each spelling."""
    lines = census_lines(spark, tables_dir)
    parsed = lines.select(L.feed().alias("feed"), *[c.alias(n) for n, c in P.lenient_columns().items()])
    typed = locality_records(spark, tables_dir).where(F.col("state").isNotNull() & F.col("locality").isNotNull())
    names = parsed.select("state", "locality", "feed").unionByName(typed.select("state", "locality", F.lit("typed records").alias("feed")))
    return L.name_variants(names, jurisdictions(spark, tables_dir))


def suspect_populations(spark: SparkSession, tables_dir: str, factor: int = 2, smallest_group: int = 3) -> DataFrame:
    """Landed records whose population is far from the median of their locality."""
    placed = L.landed_records(census_lines(spark, tables_dir), jurisdictions(spark, tables_dir))
    return L.suspect_populations(placed, factor, smallest_group)


def feed_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each two feeds give the same population for localities both cover."""
    return L.feed_agreement(L.landed_records(census_lines(spark, tables_dir), jurisdictions(spark, tables_dir)))


def fill_census_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each locality's population per census year, estimated for years without a count
    between two that have one."""
    records = locality_records(spark, tables_dir)
    years = [r[0] for r in records.select("census_year").distinct().collect()]
    return L.fill_census_gaps(L.with_place(records, jurisdictions(spark, tables_dir)), years)


def publish_locality_changes(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, since: dt.datetime | None = None
) -> DataFrame:
    """Publish what the deliveries loaded from ``since`` on (by default, on the last day,
    UTC) changed in the published localities, and return these changes."""
    table_dir = table_dir or fresh_work_dir(spark, "locality-changes")
    lines, listed = census_lines(spark, tables_dir), jurisdictions(spark, tables_dir)
    if since is None:
        day = F.floor(F.max(F.unix_seconds("ingested_at")) / 86400) * 86400
        start = F.timestamp_seconds(F.lit(lines.agg(day).first()[0]))
    else:
        start = F.lit(since)
    sinks.write_version(L.locality_changes(lines, listed, start), table_dir)
    return sinks.read_latest_version(spark, table_dir, CHANGES_SCHEMA)
