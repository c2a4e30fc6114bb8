"""Checking parsed states against the fixed list of jurisdictions.

The jurisdiction list is a small dimension table that does not grow with the
data; its size is still checked before it is broadcast.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popweave.session import broadcast_if_small


def unknown_state_lines(records: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Records whose state is not exactly the name of a listed jurisdiction
    (case, spaces and Unicode form matter; codes are not names)."""
    names = broadcast_if_small(jurisdictions.select(F.col("jurisdiction").alias("state")).distinct())
    return records.join(names, "state", "left_anti").select("source_file", "byte_offset", "state")


def jurisdiction_coverage(records: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Per listed jurisdiction: its record count and largest population,
    including jurisdictions without records. Records of listed states are
    kept by a broadcast semi-join and aggregated per state before they meet
    the list, so only one row per jurisdiction is joined."""
    listed = broadcast_if_small(jurisdictions.select("jurisdiction", "code"))
    names = listed.select(F.col("jurisdiction").alias("state"))
    per_state = (
        records.join(names, "state", "left_semi")
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("records"), F.max("population").alias("max_population"))
    )
    joined = listed.join(per_state, listed["jurisdiction"] == per_state["state"], "left")
    return joined.select(
        "jurisdiction",
        "code",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        "max_population",
    )


def name_key(names: Column) -> Column:
    """Comparison key of a name column: Unicode NFC form, outer spaces
    removed, lower case. Computed in Arrow batches; the function is defined
    here so that it travels to the Python workers with the task."""

    def key_values(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip(" ").lower())

    return F.pandas_udf(key_values, "string")(names)

# How a state string was matched to a jurisdiction, strongest first.
EXACT = "exact"
CASE_OR_SPACE = "case_or_space"
UNICODE_FORM = "unicode_form"
CODE = "code"
UNMATCHED = "unmatched"


def resolve_states(records: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Map each distinct state string of ``records`` to a listed jurisdiction:
    by exact name, by name ignoring case and outer spaces, by name in any
    Unicode form, or by two-letter code; one row per state string with its
    row count, the jurisdiction (null when unmatched) and how it matched.

    Rows are first reduced to one row per state string with a partial
    aggregate, so only the distinct strings meet the name normalisation (the
    one step done in Python, in Arrow batches) and the joins."""
    states = records.groupBy("state").agg(F.count(F.lit(1)).alias("row_count"))
    keyed = states.select(
        "state",
        "row_count",
        name_key(F.col("state")).alias("_key"),
        F.upper(F.btrim(F.col("state"), F.lit(" "))).alias("_code"),
    )
    listed = broadcast_if_small(
        jurisdictions.select(
            F.col("jurisdiction").alias("_name"),
            F.col("code").alias("_listed_code"),
            name_key(F.col("jurisdiction")).alias("_jkey"),
        )
    )
    by_name = keyed.join(listed, keyed["_key"] == listed["_jkey"], "left").select(
        "state", "row_count", "_code", F.col("_name").alias("_by_name")
    )
    by_code = by_name.join(
        listed.select("_name", "_listed_code"), by_name["_code"] == F.col("_listed_code"), "left"
    ).select("state", "row_count", "_by_name", F.col("_name").alias("_by_code"))
    trimmed_lower = F.lower(F.btrim(F.col("state"), F.lit(" ")))
    match = (
        F.when(F.col("state") == F.col("_by_name"), F.lit(EXACT))
        .when(trimmed_lower == F.lower(F.col("_by_name")), F.lit(CASE_OR_SPACE))
        .when(F.col("_by_name").isNotNull(), F.lit(UNICODE_FORM))
        .when(F.col("_by_code").isNotNull(), F.lit(CODE))
        .otherwise(F.lit(UNMATCHED))
    )
    return by_code.select(
        "state",
        "row_count",
        F.coalesce(F.col("_by_name"), F.col("_by_code")).alias("jurisdiction"),
        match.alias("match"),
    )


def with_listed_states(records: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """The records whose state names a jurisdiction in any way that
    ``resolve_states`` knows, with the listed name as their state."""
    resolved = resolve_states(records, jurisdictions).where(F.col("jurisdiction").isNotNull())
    names = broadcast_if_small(resolved.select("state", "jurisdiction"))
    return records.join(names, "state").select(
        *[F.col("jurisdiction").alias(c) if c == "state" else F.col(c) for c in records.columns]
    )


def population_by_jurisdiction(latest: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Per listed jurisdiction and census year: the number of localities with
    a known population and their total population, from the latest version
    of each record. Records are summed per (state, year) before they meet the
    jurisdiction list."""
    per_state = (
        latest.where(F.col("population").isNotNull())
        .groupBy("state", "census_year")
        .agg(F.count(F.lit(1)).alias("localities"), F.sum("population").alias("population"))
    )
    listed = broadcast_if_small(jurisdictions.select("jurisdiction", "code"))
    joined = per_state.join(listed, per_state["state"] == listed["jurisdiction"], "inner")
    return joined.select("jurisdiction", "code", "census_year", "localities", "population")
