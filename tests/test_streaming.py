"""Streaming and incremental jobs: results equal the batch jobs, whatever the
batch sizes, and survive stops and restarts without losing or repeating."""

import datetime as dt
import os
import random

import duckdb
import pytest

from popweave.operators import deliveries as D
from popweave.operators import parsing as P
from popweave.plans import expected_sql, refresh, reports
from popweave.session import fresh_work_dir
from popweave.sources.tables import CENSUS_LINES_SCHEMA, EXPECTED_FILES_SCHEMA
from popweave.streaming import jobs as S
from tests.compare import canonical, spark_rows

DAY = dt.datetime(2025, 3, 1, 6, 0, 0)


def _made_up_lines(n_files=4, per_file=30):
    """Invented landed lines: a hot state, bad numbers, blanks, copies and a
    re-delivery of one file that changes and drops lines."""
    rows = []
    for f in range(n_files):
        ts = DAY + dt.timedelta(days=f)
        path = f"landing/census/dt=2025-03-0{f + 1}/src=feed/part-{f}.csv"
        for i in range(per_file):
            state = "Hot" if i % 3 else f"S{i % 5}"
            value = "" if i % 11 == 0 else f"{state},L{i % 9},{(i * 37 + f) % 400}"
            if i % 13 == 0:
                value = f"{state},L{i},(X)"
            rows.append((path, i * 20, value, ts))
        rows.append((path, 0, rows[-per_file][2], ts))
    path0 = rows[0][0]
    later = DAY + dt.timedelta(days=10)
    for i in range(0, 20):
        rows.append((path0, i * 20, f"Hot,R{i},{900 + i}", later))
    return rows


def _land(spark, rows, root, name):
    """Write one landed file of rows into the landing folder."""
    spark.createDataFrame(rows, CENSUS_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(root, name))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _stream_in_two_runs(spark, rows, job, landing, *outputs):
    half = len(rows) // 2
    _land(spark, rows[:half], landing, "part-a")
    job(S.landed_lines(spark, landing, 1), *outputs)
    _land(spark, rows[half:], landing, "part-b")
    job(S.landed_lines(spark, landing, 1), *outputs)


@pytest.fixture()
def dirs(spark):
    return [fresh_work_dir(spark, p) for p in ("landing", "out", "checkpoint")]


def test_stream_ingest_matches_batch_across_restarts(spark, dirs):
    landing, out, ckpt = dirs
    rows = _made_up_lines()
    _stream_in_two_runs(spark, rows, S.stream_ingest_audit, landing, out, ckpt)
    lines = spark.createDataFrame(rows, CENSUS_LINES_SCHEMA)
    batch = P.classify_strict(lines).where("strict_status = 'ok'").select(
        "source_file", "byte_offset", P.format_plain().alias("line")
    )
    assert _sorted(spark.read.schema(S.INGEST_SCHEMA).parquet(out)) == _sorted(batch)


def test_stream_metrics_and_file_counts_survive_restarts(spark):
    rows = _made_up_lines()
    lines = spark.createDataFrame(rows, CENSUS_LINES_SCHEMA)
    landing, out, ckpt = (fresh_work_dir(spark, p) for p in ("landing", "out", "checkpoint"))
    _stream_in_two_runs(spark, rows, S.stream_parse_metrics, landing, out, ckpt)
    assert _sorted(S.read_parse_metrics(spark, out)) == _sorted(P.parse_metrics(lines))
    out2, ckpt2 = fresh_work_dir(spark, "out"), fresh_work_dir(spark, "checkpoint")
    S.stream_rejects_by_file(S.landed_lines(spark, landing, 1), out2, ckpt2)
    assert _sorted(S.read_rejects_by_file(spark, out2)) == _sorted(P.rejects_by_file(lines))


def test_stream_top_n_matches_batch(spark, dirs):
    landing, out, ckpt = dirs
    rows = _made_up_lines()
    _stream_in_two_runs(spark, rows, S.stream_top_n_per_state, landing, out, ckpt)
    batch = reports.build_top_n(spark.createDataFrame(rows, CENSUS_LINES_SCHEMA), 5)
    store = S.read_top_n(spark, out)
    assert _sorted(store) == _sorted(batch)
    assert store.groupBy("state").count().where("count > 5").count() == 0


def test_stream_top_ranks_matches_batch(spark, dirs):
    landing, out, ckpt = dirs
    rows = _made_up_lines()
    _stream_in_two_runs(spark, rows, S.stream_top_ranks_per_group, landing, out, ckpt)
    batch = reports.build_top_ranks(spark.createDataFrame(rows, CENSUS_LINES_SCHEMA), 2)
    assert _sorted(S.read_top_ranks(spark, out)) == _sorted(batch)


def test_stream_upsert_keeps_each_files_newest_delivery(spark, dirs):
    landing, out, ckpt = dirs
    rows = _made_up_lines()
    # The re-delivery lands first and the older deliveries after it: the
    # older copy must not overwrite the newer one.
    redelivery = [r for r in rows if r[3] > DAY + dt.timedelta(days=5)]
    others = [r for r in rows if r[3] <= DAY + dt.timedelta(days=5)]
    _land(spark, redelivery, landing, "part-a")
    S.stream_latest_delivery_upsert(S.landed_lines(spark, landing, 1), out, ckpt)
    _land(spark, others, landing, "part-b")
    S.stream_latest_delivery_upsert(S.landed_lines(spark, landing, 1), out, ckpt)
    batch = D.ingest_latest_deliveries(spark.createDataFrame(rows, CENSUS_LINES_SCHEMA))
    table = S.read_upsert_table(spark, out)
    assert _sorted(table) == _sorted(batch)
    path0 = rows[0][0]
    assert table.where(f"source_file = '{path0}' AND byte_offset >= 400").count() == 0


def test_stream_distinct_lines_and_threshold_rows(spark, dirs):
    landing, out, ckpt = dirs
    rows = _made_up_lines()
    _stream_in_two_runs(spark, rows, S.stream_distinct_lines, landing, out, ckpt)
    lines = spark.createDataFrame(rows, CENSUS_LINES_SCHEMA)
    got = S.read_distinct_lines(spark, out)
    assert _sorted(got) == _sorted(lines.select("source_file", "byte_offset", "ingested_at", "value").distinct())
    out2, ckpt2 = fresh_work_dir(spark, "out"), fresh_work_dir(spark, "checkpoint")
    S.stream_threshold_rows(S.landed_lines(spark, landing, 1), out2, ckpt2, bound=300)
    want = P.parse_lenient(lines).where("population > 300")
    assert _sorted(spark.read.schema(S.THRESHOLD_SCHEMA).parquet(out2)) == _sorted(want)


def test_distinct_lines_differ_by_text_and_have_places_without_values(spark, dirs):
    landing, out, ckpt = dirs
    rows = [("f", 0, "a,b,1", DAY), ("f", 0, "a,b,2", DAY), (None, None, "c,d,3", None), (None, None, "c,d,3", None)]
    for i, row in enumerate(rows):
        _land(spark, [row], landing, f"part-{i}")
        S.stream_distinct_lines(S.landed_lines(spark, landing, 1), out, ckpt)
    assert sorted(r["value"] for r in S.read_distinct_lines(spark, out).collect()) == ["a,b,1", "a,b,2", "c,d,3"]


def test_refresh_resumes_and_never_merges_a_day_twice(spark):
    rows = _made_up_lines()
    lines = spark.createDataFrame(rows, CENSUS_LINES_SCHEMA)
    store = fresh_work_dir(spark, "store")
    early = lines.where(f"ingested_at < timestamp'{DAY + dt.timedelta(days=2)}'")
    first = refresh.refresh_top_n(early, store, 5)
    assert first == ["2025-03-01", "2025-03-02"]
    second = refresh.refresh_top_n(lines, store, 5)
    assert second == ["2025-03-03", "2025-03-04", "2025-03-11"]
    assert refresh.refresh_top_n(lines, store, 5) == []
    # A second load on a day that is already merged.
    again = spark.createDataFrame([("landing/late.csv", 0, "Hot,Late,9999", DAY + dt.timedelta(hours=3))], CENSUS_LINES_SCHEMA)
    lines = lines.unionByName(again)
    assert refresh.refresh_top_n(lines, store, 5) == ["2025-03-01"]
    from popweave.sources.sinks import read_latest_version

    stored = read_latest_version(spark, store, refresh.STORE_SCHEMA)
    assert _sorted(stored) == _sorted(reports.build_top_n(lines, 5))


def test_distinct_lines_keep_deliveries_that_arrive_late(spark, dirs):
    landing, out, ckpt = dirs
    for i, days in enumerate((40, 0, 40)):
        _land(spark, [(f"f{days}", 0, "a,b,1", DAY + dt.timedelta(days=days))], landing, f"part-{i}")
        S.stream_distinct_lines(S.landed_lines(spark, landing, 1), out, ckpt)
    assert [r[0] for r in S.read_distinct_lines(spark, out).orderBy("source_file").collect()] == ["f0", "f40"]


def test_an_upserted_delivery_without_records_removes_the_earlier_ones(spark, dirs):
    landing, out, ckpt = dirs
    _land(spark, [(f"f{i}", 0, f"S,L{i},1", DAY) for i in range(4)], landing, "part-0")
    S.stream_latest_delivery_upsert(S.landed_lines(spark, landing, 1), out, ckpt)
    later = DAY + dt.timedelta(days=1)
    _land(spark, [("f1", 0, "S,New,2", later), ("f2", 0, "no record", later)], landing, "part-1")
    S.stream_latest_delivery_upsert(S.landed_lines(spark, landing, 1), out, ckpt)
    table = {r["source_file"]: r["locality"] for r in S.read_upsert_table(spark, out).collect()}
    assert table == {"f0": "L0", "f1": "New", "f3": "L3"}


@pytest.mark.parametrize("seed", [1, 2])
def test_file_status_does_not_depend_on_arrival(spark, tmp_path, seed):
    """Any order of rows, deliveries cut apart, restarts after every few files."""
    rng = random.Random(seed)
    lines = _made_up_lines()
    announced = [(i, f, DAY) for i, f in enumerate([lines[0][0], lines[40][0], "landing/never.csv", lines[0][0]])]
    tables = tmp_path / "tables"
    spark.createDataFrame(lines, CENSUS_LINES_SCHEMA).write.parquet(f"{tables}/census_lines.parquet/all")
    spark.createDataFrame(announced, EXPECTED_FILES_SCHEMA).write.parquet(f"{tables}/expected_files.parquet/all")
    rng.shuffle(lines)
    rng.shuffle(announced)
    landing, notices, out, ckpt = (fresh_work_dir(spark, p) for p in ("landing", "notices", "out", "checkpoint"))
    for step in range(3):
        for half in range(2):
            _land(spark, lines[step * 2 + half :: 6], landing, f"part-{step}-{half}")
        spark.createDataFrame(announced[step::3], EXPECTED_FILES_SCHEMA).coalesce(1).write.parquet(f"{notices}/part-{step}")
        S.stream_file_status(S.landed_lines(spark, landing, 1), S.landed_announcements(spark, notices), out, ckpt)
    sql = expected_sql("file_status").replace("census_lines", f"read_parquet('{tables}/census_lines.parquet/all/*.parquet')")
    sql = sql.replace("expected_files", f"read_parquet('{tables}/expected_files.parquet/all/*.parquet')")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    expected = sorted((tuple(canonical(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)
    assert spark_rows(S.read_file_status(spark, out)) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_lines_per_batch_day_closes_dates_and_drops_late_files(spark, dirs, zone):
    landing, out, ckpt = dirs
    # Made-up landed files: two files per batch date over five dates, then a
    # late file for the first date after the allowance has passed.
    def day_rows(day, count, tag):
        path = f"landing/census/dt=2025-05-0{day}/src=feed/{tag}.csv"
        return [(path, i * 10, f"S,L{i},{i}", DAY) for i in range(count)]

    for day in range(1, 6):
        _land(spark, day_rows(day, 3 + day, "a") + day_rows(day, 2, "b"), landing, f"day-{day}")
    _land(spark, day_rows(1, 4, "late"), landing, "late-1")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        S.stream_lines_per_batch_day(S.landed_lines(spark, landing, 1), out, ckpt, allowance="2 days")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = dict(spark.read.schema(S.DAY_COUNTS_SCHEMA).parquet(out).collect())
    closed = {dt.date(2025, 5, d): 5 + d for d in (1, 2)}
    assert got == closed


def test_a_batch_replayed_after_a_crash_is_merged_once(spark, dirs):
    landing, out, ckpt = dirs
    rows = _made_up_lines()
    third = len(rows) // 3
    for i, part in enumerate((rows[:third], rows[third : 2 * third], rows[2 * third :])):
        _land(spark, part, landing, f"part-{i}")
    merge = S.top_n_merge(out, 5)

    def crash_after_writing_batch_one(batch, batch_id):
        merge(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("simulated crash before the batch is committed")

    writer = S.landed_lines(spark, landing, 1).writeStream.foreachBatch(crash_after_writing_batch_one)
    with pytest.raises(Exception):
        S.run_stream(writer, ckpt)
    S.stream_top_n_per_state(S.landed_lines(spark, landing, 1), out, ckpt)
    batch = reports.build_top_n(spark.createDataFrame(rows, CENSUS_LINES_SCHEMA), 5)
    assert _sorted(S.read_top_n(spark, out)) == _sorted(batch)
