"""One name for each locality, however feeds and other systems spell it.

Names are compared by their folded text: without outer spaces, control characters,
no-break spaces and byte-order marks, in lower case and in Unicode NFC. A state is
the listed jurisdiction whose folded name, else whose folded code, equals its own.
Names that differ in anything else, such as accents or inner spaces, stay apart.

Everything is grouped by (jurisdiction, folded locality), so a jurisdiction with many
rows is spread over its localities, and each task keeps one candidate per key before
the shuffle.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popweave.functions.text import TRIM_CHARACTERS
from popweave.operators.deliveries import batch_date, deliveries_around, latest_deliveries
from popweave.operators.parsing import all_records
from popweave.session import broadcast_if_small, store_rows

OUTER_CHARACTERS = TRIM_CHARACTERS + "\u00a0\ufeff"
PLACE = ["jurisdiction", "name_key"]
# The record of a place that sorts last by these is the one that is published.
NEWEST = ["batch_date", "ingested_at", "source_file", "byte_offset"]

# Why a record belongs to no locality.
UNKNOWN_STATE = "unknown state"
NO_LOCALITY = "no locality"


def nfc(text: Column) -> Column:
    """Unicode normal form C. Spark has no function for it, so texts pass through
    Arrow, and Python sees each text once per batch. (Built here so that it travels to
    the workers.)"""

    def normalise(texts: pa.Array) -> pa.Array:
        coded = texts.dictionary_encode()
        names = [t if t is None or t.isascii() else unicodedata.normalize("NFC", t) for t in coded.dictionary.to_pylist()]
        return pa.array(names, pa.string()).take(coded.indices)

    return F.arrow_udf(normalise, "string")(text)


def trim_name(name: str) -> Column:
    return F.btrim(F.col(name), F.lit(OUTER_CHARACTERS))


def folded(name: str) -> Column:
    """What two spellings of one name have in common."""
    return nfc(F.lower(trim_name(name)))


def known_states(jurisdictions: DataFrame) -> DataFrame:
    """``state_key, jurisdiction, code``: every folded name and code. A name goes before
    an equal code."""
    listed = jurisdictions.select("jurisdiction", "code")
    spelled = [
        listed.select(folded(column).alias("state_key"), F.struct(F.lit(rank).alias("rank"), "jurisdiction", "code").alias("listed"))
        for rank, column in enumerate(["jurisdiction", "code"])
    ]
    best = spelled[0].unionByName(spelled[1]).groupBy("state_key").agg(F.min("listed").alias("listed"))
    return best.select("state_key", "listed.jurisdiction", "listed.code")


def with_place(records: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """``records`` with ``jurisdiction``, ``code``, ``state_key`` and ``name_key`` (the folded
    state and locality), and the ``reason`` why a record has no place, or null."""
    keyed = records.withColumns({"state_key": folded("state"), "name_key": folded("locality")})
    placed = keyed.join(broadcast_if_small(known_states(jurisdictions)), "state_key", "left")
    reason = F.when(F.col("jurisdiction").isNull(), F.lit(UNKNOWN_STATE)).when(
        F.coalesce("name_key", F.lit("")) == "", F.lit(NO_LOCALITY)
    )
    return placed.withColumn("reason", reason)


def landed_records(lines: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """The records of each file's latest delivery, repaired ones included and copies
    counted once, with their place. Stored, as jobs use them more than once."""
    return store_rows(with_place(all_records(latest_deliveries(lines)), jurisdictions), "landed-records")


def set_aside(placed: DataFrame) -> DataFrame:
    """The records without a place, with the reason."""
    return placed.where(F.col("reason").isNotNull()).drop("jurisdiction", "code", "state_key", "name_key")


def current_localities(placed: DataFrame, *also_by: str) -> DataFrame:
    """One row per place, from its record with the latest batch date, then the latest
    load, path and offset, with the number of ``records`` it stands for. With
    ``also_by``, one row per place and value of these columns."""
    dated = placed.where(F.col("reason").isNull()).withColumn("batch_date", batch_date())
    values = F.struct("code", "locality", "population", "batch_date", "source_file", "byte_offset")
    best = dated.groupBy(*PLACE, *also_by).agg(F.max_by(values, F.struct(*NEWEST)).alias("_best"), F.count(F.lit(1)).alias("records"))
    return best.select(*PLACE, *also_by, "_best.*", "records").withColumn("locality", nfc(trim_name("locality")))


def reconcile(published: DataFrame, typed: DataFrame) -> DataFrame:
    """The published populations against the latest typed figure of each place
    (``typed`` has places): every place of either side, once."""
    figure = F.max_by(F.struct("population", "census_year"), F.struct("census_year", "loaded_at", "record_id"))
    figures = typed.where(F.col("reason").isNull()).groupBy(*PLACE).agg(figure.alias("_figure"))
    lines = published.select(*PLACE, F.col("population").alias("line_population"))
    records = figures.select(*PLACE, F.col("_figure.population").alias("record_population"), "_figure.census_year")
    status = (
        F.when(F.col("record_population").isNull(), F.lit("lines_only"))
        .when(F.col("line_population").isNull(), F.lit("records_only"))
        .when(F.col("line_population") == F.col("record_population"), F.lit("equal"))
        .otherwise(F.lit("different"))
    )
    return lines.join(records, PLACE, "full").select(*PLACE, "line_population", "record_population", "census_year", status.alias("status"))


def feed(source_file: str = "source_file") -> Column:
    """The feed that a landed path names in its ``src=`` folder, or null."""
    path = F.col(source_file)
    return F.when(path.contains("src="), F.regexp_extract(path, "src=([^/]*)", 1))


def name_variants(names: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Localities that ``names`` (``state, locality, feed``) spells in several ways: per
    spelling and feed the number of rows. Rows are counted per exact name first, so
    each name is folded once per task, not once per row."""
    counted = names.groupBy("state", "locality", "feed").agg(F.count(F.lit(1)).alias("rows"))
    placed = with_place(counted, jurisdictions)
    spelled = store_rows(
        placed.groupBy(F.coalesce("jurisdiction", "state_key").alias("state"), "name_key", "locality", "feed").agg(F.sum("rows").alias("rows")),
        "spellings",
    )
    several = spelled.groupBy("state", "name_key").agg(F.min("locality").alias("_first"), F.max("locality").alias("_last"))
    several = broadcast_if_small(several.where("_first != _last").select("state", "name_key"))
    return spelled.join(several, ["state", "name_key"], "left_semi").select("state", "name_key", "locality", "feed", "rows")


def suspect_populations(placed: DataFrame, factor: int = 2, smallest_group: int = 3) -> DataFrame:
    """Records whose population is more than ``factor`` times the median of their place,
    or less than that part of it, in places with enough records. The median is an
    actual population, the lower of two in the middle.

    Equal populations are counted before they are put in order, so a place with many
    copies of one figure brings few rows."""
    known = placed.where(F.col("reason").isNull())
    counts = known.groupBy(*PLACE, "population").agg(F.count(F.lit(1)).alias("_rows"))
    place = Window.partitionBy(*PLACE)
    upwards = place.orderBy("population").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = counts.withColumns({"_up_to": F.sum("_rows").over(upwards), "records": F.sum("_rows").over(place)})
    upper_half = ordered.where((F.col("records") >= smallest_group) & (F.col("_up_to") * 2 >= F.col("records")))
    medians = broadcast_if_small(
        upper_half.groupBy(*PLACE).agg(F.min("population").alias("median_population"), F.max("records").alias("records"))
    )
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    far = (wide("population") > wide("median_population") * factor) | (wide("population") * factor < wide("median_population"))
    return known.join(medians, PLACE).where(far).select(
        "source_file", "byte_offset", "ingested_at", *PLACE, "population", "median_population", "records"
    )


def locality_changes(lines: DataFrame, jurisdictions: DataFrame, start: Column) -> DataFrame:
    """What the deliveries loaded from ``start`` on changed in the published localities:
    per place that was added, removed or changed in spelling or population, its old and
    new values.

    Only places with a record that came or went can change, so these are found first,
    and the records of all others are dropped before anything is grouped."""
    landed = deliveries_around(lines, start)
    placed = lambda rows: with_place(all_records(rows), jurisdictions).where(F.col("reason").isNull())
    touched = broadcast_if_small(placed(landed.where("before != after")).select(*PLACE).distinct())
    records = placed(landed).join(touched, PLACE, "left_semi").withColumn("batch_date", batch_date())
    published = lambda held: F.max_by(F.when(F.col(held), F.struct("locality", "population")), F.when(F.col(held), F.struct(*NEWEST)))
    both = records.groupBy(*PLACE).agg(published("before").alias("old"), published("after").alias("new"))
    values = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *PLACE, *[F.col(f"{which}.{c}").alias(f"{which}_{c}") for which in ("old", "new") for c in ("locality", "population")]
    )
    spelled = values.withColumns({c: nfc(trim_name(c)) for c in ("old_locality", "new_locality")})
    same = F.col("old_locality").eqNullSafe(F.col("new_locality")) & F.col("old_population").eqNullSafe(F.col("new_population"))
    change = (
        F.when(F.col("old_population").isNull(), F.lit("added"))
        .when(F.col("new_population").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return spelled.where(~same).select(*PLACE, change.alias("change"), "old_locality", "old_population", "new_locality", "new_population")


def feed_agreement(placed: DataFrame) -> DataFrame:
    """For each pair of feeds, at how many places both have a figure, and how often the
    figures are equal or one is higher. A feed has one figure per place, the one that
    would be published from its files alone, so a place brings at most one row per pair."""
    named = placed.withColumn("feed", feed()).where(F.col("feed").isNotNull())
    figures = store_rows(current_localities(named, "feed").select(*PLACE, "feed", "population"), "feed-figures")
    a = figures.select(*PLACE, F.col("feed").alias("feed_a"), F.col("population").alias("_a"))
    b = figures.select(*PLACE, F.col("feed").alias("feed_b"), F.col("population").alias("_b"))
    return a.join(b, PLACE).where("feed_a < feed_b").groupBy("feed_a", "feed_b").agg(
        F.count(F.lit(1)).alias("shared_localities"),
        F.count_if(F.col("_a") == F.col("_b")).alias("equal_populations"),
        F.count_if(F.col("_a") > F.col("_b")).alias("a_higher"),
        F.count_if(F.col("_a") < F.col("_b")).alias("b_higher"),
    )


def fill_census_gaps(typed: DataFrame, years: list[int]) -> DataFrame:
    """The population of each place in every one of ``years`` from its first figure to
    its last; between two figures it is taken from the straight line."""
    known = typed.where(F.col("reason").isNull() & (F.col("population") >= 0))
    latest = F.max_by("population", F.struct("loaded_at", "record_id")).alias("_figure")
    figures = known.groupBy(*PLACE, F.col("census_year").alias("_year")).agg(latest)
    place = Window.partitionBy(*PLACE).orderBy("_year")
    spans = figures.withColumns({"_next_year": F.lead("_year").over(place), "_next_figure": F.lead("_figure").over(place)})
    every_year = F.array(*[F.lit(y) for y in sorted(years)]).cast("array<int>")
    covered = F.filter(every_year, lambda y: (y == F.col("_year")) | ((y > F.col("_year")) & (y < F.col("_next_year"))))
    rise = (F.col("_next_figure").cast("double") - F.col("_figure")) / (F.col("_next_year") - F.col("_year"))
    line = F.col("_figure") + rise * (F.col("census_year") - F.col("_year"))
    estimated = F.col("census_year") > F.col("_year")
    return spans.withColumn("census_year", F.explode(covered)).select(
        *PLACE, "census_year", F.when(estimated, line).otherwise(F.col("_figure").cast("double")).alias("population"), estimated.alias("estimated")
    )
