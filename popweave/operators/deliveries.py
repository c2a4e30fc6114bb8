"""Auditing landed lines and loaded records: copies, deliveries and versions.

A *delivery* is one landing of a file: a distinct (``source_file``,
``ingested_at``) pair. Files can be delivered again with corrections, rows can
be stored twice by one load, and typed records can be loaded more than once.
Everything here is a grouped aggregate with map-side partial aggregation, so a
hot key is pre-reduced in every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popweave.operators.parsing import OK, strict_columns
from popweave.session import broadcast_if_small, store_rows

DELIVERY = ["source_file", "ingested_at"]
LINE_IDENTITY = ["source_file", "byte_offset", "ingested_at"]
RECORD_IDENTITY = ["state", "locality", "census_year"]

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def match_rows(rows: DataFrame, others: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows that equal some row of
    ``others`` in ``columns``, where a null equals a null."""
    others = others.select(*[F.col(c).alias(f"_other_{c}") for c in columns])
    return rows.join(others, [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in columns], how)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Sets of two or more rows equal in all four columns, with their size.
    Lines are counted by their place first; only the text of places that occur
    again is compared."""
    again = broadcast_if_small(
        lines.groupBy(*LINE_IDENTITY).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).drop("_rows")
    )
    return (
        match_rows(lines, again, LINE_IDENTITY, "left_semi")
        .groupBy(*LINE_IDENTITY, "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery with its line count."""
    return lines.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("lines"))


def batch_date(source_file: str = "source_file"):
    """The batch date a landed path names in its ``dt=YYYY-MM-DD`` folder."""
    text = F.regexp_extract(F.col(source_file), r"dt=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def late_deliveries(lines: DataFrame, allowed_days: int = 1) -> DataFrame:
    """Deliveries loaded more than ``allowed_days`` after midnight UTC of the
    batch date their path names. Lateness is computed on epoch microseconds,
    so the session time zone plays no part."""
    d = deliveries(lines).withColumn("batch_date", batch_date())
    late_micros = F.unix_micros(F.col("ingested_at")) - F.unix_date(F.col("batch_date")).cast("long") * MICROS_PER_DAY
    return (
        d.withColumn("_late", late_micros)
        .where(F.col("_late") > allowed_days * MICROS_PER_DAY)
        .select(
            "source_file",
            "ingested_at",
            "batch_date",
            F.floor(F.col("_late") / MICROS_PER_HOUR).cast("long").alias("lateness_hours"),
            "lines",
        )
    )


def delivery_completeness(lines: DataFrame, announcements: DataFrame) -> DataFrame:
    """Per batch date and feed (the ``src=`` folder): files announced, landed,
    missing and unexpected, with the first and last load time. Landed lines are
    reduced to one row per file in every task before the shuffle."""
    landed = lines.select("source_file", "ingested_at", F.lit(True).alias("_landed"), F.lit(False).alias("_announced"))
    announced = announcements.select(
        "source_file", F.lit(None).cast("timestamp").alias("ingested_at"), F.lit(False).alias("_landed"), F.lit(True).alias("_announced")
    )
    files = landed.unionByName(announced).groupBy("source_file").agg(
        F.max("_landed").alias("_landed"),
        F.max("_announced").alias("_announced"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"),
    )
    feed = F.regexp_extract("source_file", r"/src=([^/]+)/", 1)
    return files.groupBy(batch_date().alias("batch_date"), F.when(feed != "", feed).alias("feed")).agg(
        F.count_if("_announced").alias("expected_files"),
        F.count_if("_landed").alias("landed_files"),
        F.count_if(F.col("_announced") & ~F.col("_landed")).alias("missing_files"),
        F.count_if(F.col("_landed") & ~F.col("_announced")).alias("unexpected_files"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, with how many of their line offsets
    differ between deliveries. An offset counts as changed when the deliveries
    hold different texts there or when some delivery lacks it.

    Only the lines of re-delivered files are shuffled per offset: the list of
    such files is computed first and, when its size is proven small, broadcast
    as a filter over the scan.
    """
    per_file = (
        lines.select(*DELIVERY)
        .distinct()
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("deliveries") > 1)
    )
    multi = broadcast_if_small(per_file)
    per_offset = (
        lines.join(multi.select("source_file"), "source_file", "left_semi")
        .groupBy("source_file", "byte_offset")
        .agg(
            F.count_distinct("ingested_at").alias("_held_by"),
            (F.min("value") != F.max("value")).alias("_differs"),
        )
    )
    changed = per_offset.join(multi.select("source_file", "deliveries"), "source_file").groupBy("source_file").agg(
        F.count_if(F.col("_differs") | (F.col("_held_by") < F.col("deliveries"))).alias("changed_lines")
    )
    return multi.join(changed, "source_file", "left").select(
        "source_file",
        "deliveries",
        "first_ingested_at",
        "last_ingested_at",
        F.coalesce(F.col("changed_lines"), F.lit(0)).cast("long").alias("changed_lines"),
    )


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Only the rows of each file's latest delivery, each stored copy once.
    Copies are equal in every column, so a plain ``distinct`` removes them
    with a hash aggregate keyed by the whole row."""
    latest = broadcast_if_small(lines.groupBy("source_file").agg(F.max("ingested_at").alias("ingested_at")))
    kept = lines.join(latest, ["source_file", "ingested_at"], "left_semi")
    return kept.select("source_file", "byte_offset", "ingested_at", "value").distinct()


def deliveries_around(lines: DataFrame, start: Column) -> DataFrame:
    """The rows of each file's latest delivery loaded before ``start`` and of its latest
    of all, with ``before`` and ``after`` telling which of the two a row belongs to."""
    at = F.col("ingested_at")
    latest = broadcast_if_small(
        lines.groupBy("source_file").agg(F.max(F.when(at < start, at)).alias("_before"), F.max(at).alias("_after"))
    )
    held = {"before": F.coalesce(at == F.col("_before"), F.lit(False)), "after": F.coalesce(at == F.col("_after"), F.lit(False))}
    return lines.join(latest, "source_file").withColumns(held).where("before OR after").drop("_before", "_after")


def ingest_latest_deliveries(lines: DataFrame) -> DataFrame:
    """Strict records of each file's latest delivery, keyed by file and offset,
    so that a re-delivered file replaces its earlier copy."""
    cols = strict_columns("value")
    parsed = latest_deliveries(lines).select(
        "source_file", "byte_offset", "ingested_at", *[c.alias(n) for n, c in cols.items()]
    )
    return parsed.where(F.col("strict_status") == OK).select(
        "source_file", "byte_offset", "state", "locality", "population", "ingested_at"
    )


def repeated_records(records: DataFrame) -> DataFrame:
    """Typed records loaded more than once for one (state, locality, census
    year), and whether their populations agree."""
    keyed = records.where(F.col("state").isNotNull() & F.col("locality").isNotNull())
    return (
        keyed.groupBy(*RECORD_IDENTITY)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("population").cast("long").alias("distinct_populations"),
            F.min("population").alias("min_population"),
            F.max("population").alias("max_population"),
        )
        .where(F.col("records") > 1)
    )


def latest_records(records: DataFrame) -> DataFrame:
    """The latest loaded version of each (state, locality, census year): the
    row with the largest ``loaded_at``, then the largest ``record_id``.

    Written as a ``max_by`` aggregate rather than a window, so every task keeps
    only one candidate per key before the shuffle.
    """
    keyed = records.where(F.col("state").isNotNull() & F.col("locality").isNotNull())
    others = [c for c in records.columns if c not in RECORD_IDENTITY]
    best = F.max_by(F.struct(*others), F.struct("loaded_at", "record_id")).alias("_row")
    return keyed.groupBy(*RECORD_IDENTITY).agg(best).select(
        *[F.col(f"_row.{c}").alias(c) if c in others else F.col(c) for c in records.columns]
    )


def record_history(records: DataFrame) -> DataFrame:
    """The versions of every record: from when to when which population was valid, and
    how many loads said so. Of loads at the same time the one with the largest
    ``record_id`` counts. Loads in a row with the same population, or none, are one
    version; the last version has no end.

    All steps are partitioned by the record, so the loads are shuffled and sorted once."""
    keyed = records.where(F.col("state").isNotNull() & F.col("locality").isNotNull())
    loads = keyed.select(*RECORD_IDENTITY, "loaded_at", "record_id", "population")
    record = Window.partitionBy(*RECORD_IDENTITY)
    in_order = record.orderBy("loaded_at", F.col("record_id").desc())
    counting = loads.withColumn("_before", F.lag("loaded_at").over(in_order)).where(~F.col("loaded_at").eqNullSafe(F.col("_before")))
    # A load that starts a version differs from the one before it, or is the first.
    earlier = F.lag(F.struct("population")).over(in_order)
    starts = counting.withColumns({"_starts": ~F.struct("population").eqNullSafe(earlier), "_load": F.row_number().over(in_order), "_loads": F.count(F.lit(1)).over(record)})
    versions = starts.where("_starts")
    return versions.select(
        *RECORD_IDENTITY,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
        "population",
        (F.coalesce(F.lead("_load").over(in_order), F.col("_loads") + 1) - F.col("_load")).alias("loads"),
    )


def population_change(latest: DataFrame) -> DataFrame:
    """Per locality and census year, the latest known population and its
    change since the locality's previous census year with a known population.

    The window is partitioned by (state, locality), so each group holds one
    row per census year and a hot state is spread over its localities."""
    known = latest.where(F.col("population").isNotNull())
    w = Window.partitionBy("state", "locality").orderBy("census_year")
    return known.select(
        "state",
        "locality",
        "census_year",
        "population",
        F.lag("census_year").over(w).alias("previous_year"),
        (F.col("population") - F.lag("population").over(w)).alias("change"),
    )


MISSING = "missing"


def quarantine_resolution(lines: DataFrame) -> DataFrame:
    """For every line the strict parse rejects (in any delivery), what the
    file's latest delivery holds at the same offset: its strict outcome
    (``ok`` when a re-delivery fixed the line), or ``missing`` when the
    latest delivery has no line there. One row per rejected (file, offset,
    delivery); copies count once.

    Only places with a rejected line are looked up in the latest deliveries, and
    they are joined on (file, offset), so a hot file is spread over its offsets."""
    status = strict_columns("value")["strict_status"]
    outcomes = lines.select("source_file", "byte_offset", "ingested_at", status.alias("status"))
    rejected = store_rows(
        outcomes.where(F.col("status").isin("format", "number")).distinct().withColumnRenamed("status", "reason"), "rejected"
    )
    places = broadcast_if_small(rejected.select("source_file", "byte_offset").distinct())
    latest = broadcast_if_small(lines.groupBy("source_file").agg(F.max("ingested_at").alias("ingested_at")))
    current = outcomes.join(latest, ["source_file", "ingested_at"], "left_semi")
    now = current.join(places, ["source_file", "byte_offset"], "left_semi").distinct().select(
        "source_file",
        "byte_offset",
        F.col("ingested_at").alias("latest_ingested_at"),
        F.col("status").alias("latest_status"),
    )
    resolved = rejected.join(now, ["source_file", "byte_offset"], "left")
    latest_at = latest.select("source_file", F.col("ingested_at").alias("_file_latest"))
    return resolved.join(latest_at, "source_file").select(
        "source_file",
        "byte_offset",
        "ingested_at",
        "reason",
        F.coalesce(F.col("latest_ingested_at"), F.col("_file_latest")).alias("latest_ingested_at"),
        F.coalesce(F.col("latest_status"), F.lit(MISSING)).alias("latest_status"),
    )
