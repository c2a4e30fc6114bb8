"""Dense ranks with ties, capped top-N lists and their merge law."""

import random

import pytest
from pyspark.sql import functions as F

from popweave.operators import ranking as R
from popweave.operators import relational as Q

SCHEMA = "record_id long, state string, locality string, population long"

# The tie table: (state, locality, population, dense rank, kept with K=2, kept with N=2).
TIES = [
    ("A", "a", 30, 1, True, True),
    ("A", "b", 30, 1, True, True),
    ("A", "c", 20, 2, True, False),
    ("A", "d", 10, 3, False, False),
    ("B", "e", 9, 1, True, True),
    ("B", "f", 5, 2, True, True),
    ("B", "g", 5, 2, True, False),
    ("C", "h", 0, 1, True, True),
]


@pytest.fixture()
def ties(spark):
    return spark.createDataFrame([(i, s, l, p) for i, (s, l, p, *_) in enumerate(TIES)], SCHEMA)


def test_dense_rank(ties):
    got = {r["locality"]: r["rank"] for r in R.dense_rank_per_group(ties).collect()}
    assert got == {l: rank for _, l, _, rank, _, _ in TIES}


def test_top_ranks_keep_ties(ties):
    got = {r["locality"] for r in R.top_ranks_per_group(ties, 2).collect()}
    assert got == {l for _, l, _, _, k, _ in TIES if k}


def test_top_n_cuts_ties_by_locality(ties):
    lists = {r["state"]: [e["locality"] for e in r["top"]] for r in R.top_n_lists(ties, 2).collect()}
    assert lists == {"A": ["a", "b"], "B": ["e", "f"], "C": ["h"]}


def test_nulls_in_ranks(spark):
    rows = [(1, None, "x", 5), (2, None, "y", None), (3, "S", "z", None), (4, "S", "w", 7), (5, "T", "v", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    ranks = {r["record_id"]: r["rank"] for r in R.dense_rank_per_group(df).collect()}
    assert ranks == {1: 1, 2: 2, 3: 2, 4: 1, 5: 1}
    kept = {r["record_id"] for r in R.top_ranks_per_group(df, 1).collect()}
    assert kept == {1, 4, 5}


def test_n_below_one_is_an_error(ties):
    with pytest.raises(ValueError):
        R.top_n_lists(ties, 0)
    with pytest.raises(ValueError):
        R.top_ranks_per_group(ties, 0)


def _random_records(seed, n=400):
    rnd = random.Random(seed)
    states = ["hot"] * 6 + ["a", "b", "c", None]
    return [
        (i, rnd.choice(states), rnd.choice(["l1", "l2", "l3", None]), rnd.choice([None, 0, 5, 5, 7, 10, 1000]))
        for i in range(n)
    ]


def _brute_top_n(rows, n):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    out = {}
    for state, members in groups.items():
        members.sort(key=lambda r: (r[3] is None, -(r[3] or 0), r[2] is None, r[2] or "", r[0]))
        out[state] = [(pos + 1, r[0]) for pos, r in enumerate(members[:n])]
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_top_n_lists_match_brute_force(spark, seed):
    rows = _random_records(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r["state"]: [(e["pos"], e["record_id"]) for e in r["top"]] for r in R.top_n_lists(df, 3).collect()}
    assert got == _brute_top_n(rows, 3)


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_merge_of_any_split_equals_the_whole(spark, seed):
    rows = _random_records(seed)
    rnd = random.Random(seed)
    parts = [[], [], []]
    for r in rows:
        parts[rnd.randrange(3)].append(r)
    partials = [R.top_n_lists(spark.createDataFrame(p, SCHEMA), 4) for p in parts]
    merged = {r["state"]: [tuple(e) for e in r["top"]] for r in R.merge_top_n(*partials, n=4).collect()}
    whole = {r["state"]: [tuple(e) for e in r["top"]] for r in R.top_n_lists(spark.createDataFrame(rows, SCHEMA), 4).collect()}
    assert merged == whole


@pytest.mark.parametrize("seed", [7, 8])
def test_top_ranks_match_brute_force(spark, seed):
    rows = _random_records(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(r["record_id"] for r in R.top_ranks_per_group(df, 2).collect())
    by_state = {}
    for r in rows:
        by_state.setdefault(r[1], set()).add(r[3])
    want = []
    for r in rows:
        values = sorted(by_state[r[1]], key=lambda v: (v is None, -(v or 0)))
        if values.index(r[3]) < 2:
            want.append(r[0])
    assert got == sorted(want)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_limits_rows_before_the_shuffle(ties):
    plan = _plan(R.top_n_rows(ties, 2))
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


@pytest.mark.parametrize("k", [2, 10])
def test_ranks_limit_distinct_values_in_every_task_before_the_shuffle(spark, k):
    rows = _random_records(12)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plan = _plan(R.top_values_per_group(df, k))
    assert plan.count("WindowGroupLimit") == 2 and plan.count("Exchange hashpartitioning") == 2
    assert plan.count("HashAggregate") == 2 and "Python" not in plan
    by_state = {}
    for r in rows:
        by_state.setdefault(r[1], set()).add(r[3])
    want = set()
    for state, values in by_state.items():
        for v in sorted(values, key=lambda v: (v is None, -(v or 0)))[:k]:
            want.add((state, v))
    got = {(r["state"], r["population"]) for r in R.top_values_per_group(df, k).collect()}
    assert got == want


def test_numbering_matches_a_sort(spark):
    rows = _random_records(9, 300)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    order = [F.col("population").desc_nulls_last(), F.col("record_id").asc()]
    numbered = Q.number_rows(df, order).collect()
    want = sorted(rows, key=lambda r: (r[3] is None, -(r[3] or 0), r[0]))
    assert [r["pos"] for r in numbered] == list(range(1, len(rows) + 1))
    assert [r["record_id"] for r in numbered] == [r[0] for r in want]


def test_top_k(spark):
    rows = _random_records(10, 100)
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.col("population").desc_nulls_last(), F.col("record_id").asc()]
    got = [(r["pos"], r["record_id"]) for r in Q.top_k(df, order, 5).orderBy("pos").collect()]
    want = sorted(rows, key=lambda r: (r[3] is None, -(r[3] or 0), r[0]))[:5]
    assert got == [(i + 1, r[0]) for i, r in enumerate(want)]
    assert "TakeOrderedAndProject" in _plan(df.orderBy(*order).limit(5))


def test_cluster_by_key_keeps_each_key_in_one_partition(spark):
    rows = _random_records(11, 200)
    df = spark.createDataFrame(rows, SCHEMA)
    clustered = Q.cluster_by_key(df, 5)
    assert clustered.rdd.getNumPartitions() == 5
    spread = Q.partition_spread(clustered).collect()
    assert all(r["partition_count"] == 1 for r in spread)
    assert sum(r["row_count"] for r in spread) == len(rows)
    with pytest.raises(ValueError):
        Q.cluster_by_key(df, 0)


def test_row_count(spark):
    two = spark.createDataFrame([("p", "q"), ("r", "s")], "left string not null, right string not null")
    assert Q.row_count(two).collect()[0][0] == 2
    assert Q.row_count(two.limit(0)).collect()[0][0] == 0
    assert Q.row_count(two.repartition(3)).collect()[0][0] == 2
