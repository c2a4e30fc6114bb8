"""Bounded-memory summaries: distinct counts, quantiles, heavy hitters, samples.

Each summary is built per task and merged, so no task ever holds all values of
a group, however skewed the keys are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketch size (log2 of nominal entries). Below 2^14 distinct values per
# group the sketch is exact; above it the relative standard error is ~0.8%.
THETA_LG_ENTRIES = 14

# Accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Items tracked by the frequent-items sketch behind approx_top_k; the error of
# an estimated count is a small multiple of n / tracked.
FREQUENT_ITEMS_TRACKED = 10_000

# Margin below the support at which a value is still reported: values at or
# above the support are always kept, values below (support - margin) never.
FREQUENT_MARGIN = 0.005


def rows_per_group(df: DataFrame, group: str = "state") -> DataFrame:
    """Rows per exact group value, to expose skew before grouping work."""
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("row_count"))


def approx_distinct_per_group(
    df: DataFrame,
    group: str = "state",
    value: str = "locality",
    alias: str = "distinct_localities",
    lg_entries: int = THETA_LG_ENTRIES,
) -> DataFrame:
    """Estimated number of distinct ``value`` strings per group, from a merged
    theta sketch per group (exact while the group is below the sketch size).
    The sketch skips empty strings, so every value gets a character in front."""
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), F.col(value)), lg_entries)
    return df.groupBy(group).agg(F.theta_sketch_estimate(sketch).cast("double").alias(alias))


def approx_quantiles_per_group(df: DataFrame, group: str = "state", measure: str = "population", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of ``measure`` per group, each a value
    present in the group, with rank error at most n / accuracy."""
    present = df.where(F.col(measure).isNotNull())
    q = F.percentile_approx(F.col(measure), [0.5, 0.9], accuracy)
    return present.groupBy(group).agg(q.alias("_q"), F.count(F.lit(1)).alias("rows")).select(
        group,
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        "rows",
    )


def frequent_values(
    df: DataFrame,
    column: str = "state",
    support: float = 0.05,
    margin: float = FREQUENT_MARGIN,
    tracked: int = FREQUENT_ITEMS_TRACKED,
) -> DataFrame:
    """Values holding at least ``support`` of all rows, with estimated counts.

    One aggregate builds a mergeable frequent-items sketch per task
    (``approx_top_k``, at most ``tracked`` items each) and counts the rows;
    the merged sketch's estimates are within a small multiple of
    n / ``tracked`` of the truth. A value is reported when its estimate
    reaches ``(support - margin) * n``, so every value at or above the support
    is kept and none below ``support - margin`` is. At most
    ``1 / (support - margin)`` values can pass, so asking the sketch for that
    many (plus one) loses none."""
    if not 0 < margin < support <= 1:
        raise ValueError("need 0 < margin < support <= 1")
    k = math.ceil(1 / (support - margin)) + 1
    summary = df.agg(
        F.expr(f"approx_top_k(`{column}`, {k}, {int(tracked)})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    items = summary.select(F.inline("_top"), "_n")
    return items.where(F.col("count") >= F.lit(support - margin) * F.col("_n")).select(
        F.col("item").cast("string").alias(column), F.col("count").cast("double").alias("est_rows")
    )


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``; the same
    seed over the same input and partitioning gives the same sample."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
