"""Bounded-memory summaries against exact answers on made-up skewed data."""

from pyspark.sql import functions as F

from popweave.operators import sketches as S


def _skewed(spark):
    # Made-up keys: one holds a third of the rows, three sit near the 5%
    # support, and 20,000 rare keys outnumber the items the sketch tracks.
    n = 100_000
    sizes = {"hot": 33_333, "above": 5_200, "between": 4_100, "below": 3_900}
    rest = n - sum(sizes.values())
    df = spark.range(n).select(
        F.when(F.col("id") < 33_333, "hot")
        .when(F.col("id") < 38_533, "above")
        .when(F.col("id") < 42_633, "between")
        .when(F.col("id") < 46_533, "below")
        .otherwise(F.concat(F.lit("rare-"), (F.col("id") % 20_000).cast("string")))
        .alias("state")
    )
    return df.repartition(8), sizes, n, rest


def test_frequent_values_keep_hot_keys_and_drop_small_ones(spark):
    df, sizes, n, _ = _skewed(spark)
    found = dict(S.frequent_values(df, "state", 0.05).collect())
    assert "hot" in found and "above" in found
    assert "below" not in found
    assert not any(k.startswith("rare-") for k in found)
    for key, est in found.items():
        assert abs(est - sizes[key]) <= 0.01 * n


def test_distinct_counts_are_exact_when_small_and_close_when_large(spark):
    df, _, _, _ = _skewed(spark)
    rows = df.select(F.lit("all").alias("state"), F.col("state").alias("locality"))
    small = spark.createDataFrame([("s", f"l{i % 7}") for i in range(50)], "state string, locality string")
    got = dict(S.approx_distinct_per_group(rows.unionByName(small)).collect())
    assert got["s"] == 7
    assert abs(got["all"] - 20_004) <= 0.1 * 20_004


def test_quantiles_are_values_of_the_group(spark):
    df = spark.range(1, 1001).select(F.lit("s").alias("state"), (F.col("id") * 10).alias("population"))
    row = S.approx_quantiles_per_group(df).collect()[0]
    assert row["rows"] == 1000
    assert abs(row["p50"] - 5000) <= 0.01 * 1000 * 10 + 10
    assert abs(row["p90"] - 9000) <= 0.01 * 1000 * 10 + 10
    assert row["p50"] % 10 == 0 and row["p90"] % 10 == 0


def test_an_empty_value_counts_as_one(spark):
    from popweave.operators.sketches import approx_distinct_per_group

    df = spark.createDataFrame([("s", ""), ("s", "a"), ("s", "")], "state string, locality string")
    assert approx_distinct_per_group(df).first()["distinct_localities"] == 2
