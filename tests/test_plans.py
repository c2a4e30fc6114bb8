"""The physical plans: filters and projections reach the Parquet scan, joins
with derived tables are broadcast only after a size check, and aggregates
reduce before they shuffle."""

from pyspark.sql import functions as F

from popweave.operators import deliveries as D
from popweave.operators import localities as L
from popweave.operators import parsing as P
from popweave.operators import relational as Q
from popweave.plans import records
from popweave.sources import sinks
from popweave.sources.tables import census_lines, locality_records
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_threshold_filter_reaches_the_scan(spark):
    df = records.filter_threshold(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(population), GreaterThan(population,999999)]" in plan
    assert "ReadSchema: struct<record_id:bigint,state:string,locality:string,population:bigint>" in plan


def test_parsing_reads_only_the_columns_it_needs(spark):
    lines = census_lines(spark, data_dir("sf0.001"))
    plan = _plan(P.parse_metrics(lines))
    assert "ReadSchema: struct<value:string>" in plan
    assert "Python" not in plan


def test_counts_aggregate_partially_before_the_shuffle(spark):
    lines = census_lines(spark, data_dir("sf0.001"))
    plan = _plan(P.rejects_by_file(lines))
    assert plan.count("HashAggregate") >= 2
    plan = _plan(D.duplicate_lines(lines))
    assert plan.count("HashAggregate") >= 2


def test_latest_records_use_a_partial_aggregate_not_a_window(spark):
    plan = _plan(D.latest_records(locality_records(spark, data_dir("sf0.001"))))
    assert "Window" not in plan
    assert "Aggregate" in plan


def test_small_derived_tables_are_broadcast(spark):
    lines = census_lines(spark, data_dir("sf0.001"))
    plan = _plan(D.latest_deliveries(lines))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_numbering_does_not_gather_rows_in_one_partition(spark):
    records_df = locality_records(spark, data_dir("sf0.001")).repartition(4)
    plan = _plan(Q.number_rows(records_df, [records_df["population"].desc_nulls_last(), records_df["record_id"]]))
    # Only the table of per-partition row counts (one row per partition) is
    # gathered, to turn counts into starting positions; the rows are not.
    gathered = plan.split("Exchange SinglePartition")[1:]
    assert len(gathered) == 1
    assert "HashAggregate(keys=[_part" in gathered[0].split("Exchange")[0] + gathered[0].split("\n")[1]
    assert "BroadcastHashJoin" in plan


def test_broadcast_needs_a_proven_size(spark):
    from popweave.session import broadcast_if_small, table_size

    # Made-up wide rows: few rows, but long text.
    wide = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "k long, text string")
    rows, size = table_size(wide)
    assert rows == 50 and size >= 50 * 1000
    big = spark.range(1000).withColumnRenamed("id", "k")
    # Only the explicit hint may broadcast here, not Spark's own size guess.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = big.join(broadcast_if_small(wide, max_bytes=10_000), "k")
        assert "BroadcastHashJoin" not in _plan(joined)
        joined = big.join(broadcast_if_small(wide), "k")
        assert "BroadcastHashJoin" in _plan(joined)
        assert joined.count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _land(folder, name, rows):
    """Write made-up lines as one Parquet file with pyarrow, as another
    program would, so the session cannot know about it."""
    import datetime as dt
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    stamp = lambda day: dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
    table = pa.table(
        {
            "source_file": [r[0] for r in rows],
            "byte_offset": pa.array([r[1] for r in rows], pa.int64()),
            "value": [r[2] for r in rows],
            "ingested_at": pa.array([stamp(r[3]) for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


def test_second_run_sees_files_added_since_the_first(spark, scratch):
    from popweave.plans import audits, ingest, reports
    from popweave.sources.tables import census_lines

    folder = f"{scratch.removeprefix('file:')}/census_lines.parquet"
    _land(folder, "a.parquet", [("f1", 0, "Ohio,Akron,5", 1), ("f1", 13, "Ohio,Kent,3", 1)])
    tables = folder.rsplit("/", 1)[0]
    latest = lambda: sorted(r["population"] for r in ingest.ingest_latest_deliveries(spark, tables).collect())
    top = lambda: {r["population"] for r in reports.build_top_ranks(census_lines(spark, tables), 2).collect()}
    again = lambda: audits.redelivered_files(spark, tables).count()
    assert (latest(), top(), again()) == ([3, 5], {3, 5}, 0)
    _land(folder, "b.parquet", [("f1", 0, "Ohio,Akron,7", 2), ("f1", 13, "Ohio,Kent,9", 2)])
    assert (latest(), top(), again()) == ([7, 9], {7, 9}, 1)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_a_stored_table_goes_into_one_file_without_a_shuffle(spark):
    table = Q.project_columns(locality_records(spark, data_dir("sf0.001")))
    plan = _plan(sinks.in_one_partition(table))
    assert "Coalesce 1" in plan and "Exchange" not in plan


def test_changes_group_only_the_places_that_new_deliveries_touch(spark):
    # Made-up deliveries: the first file lands again on the second day.
    landed = {("x", 1): ["Ohio,Ada,5", "Ohio,Bly,6", "Ohio,Cor,7"], ("x", 2): ["Ohio,Ada,8", "Ohio,Bly,6", "Ohio,Dun,9"], ("y", 1): ["Ohio,Eve,1"]}
    rows = [(f"dt=2025-01-01/src=a/{name}.csv", i, value, day) for (name, day), values in landed.items() for i, value in enumerate(values)]
    lines = spark.createDataFrame(rows, "source_file string, byte_offset bigint, value string, day bigint")
    lines = lines.withColumn("ingested_at", F.timestamp_seconds(F.col("day") * 86400)).drop("day")
    listed = spark.createDataFrame([("Ohio", "OH")], "jurisdiction string, code string")
    changes = L.locality_changes(lines, listed, F.timestamp_seconds(F.lit(2 * 86400)))
    plan = _plan(changes)
    assert "LeftSemi" in plan and plan.count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r)[1:] for r in changes.collect()) == [
        ("ada", "changed", "Ada", 5, "Ada", 8),
        ("cor", "removed", "Cor", 7, None, None),
        ("dun", "added", None, None, "Dun", 9),
    ]
