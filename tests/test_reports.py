"""Report jobs: delivery order, registered views and parameters."""

import datetime

import pytest

from popweave.operators import deliveries
from popweave.plans import records, refresh, reports
from popweave.session import fresh_work_dir
from popweave.sources.sinks import read_latest_version
from popweave.sources.tables import census_lines
from tests.conftest import data_dir


def test_threshold_report_rows_arrive_in_position_order_and_view_stays(spark):
    rows = reports.threshold_report(spark, data_dir("sf0.01")).collect()
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
    populations = [r["population"] for r in rows]
    assert populations == sorted(populations, reverse=True)
    assert all(p > 999_999 for p in populations)
    view = spark.table("population")
    assert view.columns == ["state", "locality", "population"]
    assert view.where("population > 999999").count() == len(rows)


def test_sql_over_view_keeps_the_view_queryable(spark):
    rows = reports.sql_over_view(spark, data_dir("sf0.01")).collect()
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
    assert spark.sql("SELECT count(*) FROM population WHERE population > 999999").first()[0] == len(rows)


def test_preview_is_the_head_of_the_report(spark):
    tables = data_dir("sf0.01")
    full = [tuple(r) for r in reports.threshold_report(spark, tables).collect()]
    head = sorted(tuple(r) for r in reports.threshold_report_preview(spark, tables).collect())
    assert len(head) == min(20, len(full))
    assert [r[3] for r in head] == [r[3] for r in full[: len(head)]]


def test_report_parameters(spark):
    lines = census_lines(spark, data_dir("sf0.001"))
    for n in (1, 3):
        top = reports.build_top_n(lines, n)
        assert top.groupBy("state").count().where(f"count > {n}").count() == 0
    with pytest.raises(ValueError):
        reports.build_top_n(lines, 0)
    with pytest.raises(ValueError):
        reports.build_top_n_distinct(lines, -1)
    with pytest.raises(ValueError):
        records.global_top_k(spark, data_dir("sf0.001"), 0)


def test_quarantine_resolution_follows_the_latest_delivery(spark):
    import datetime as dt

    from popweave.operators.deliveries import quarantine_resolution

    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 9)
    # Made-up landed lines: a re-delivery fixes one bad line, drops another
    # and keeps a third bad; a file delivered once keeps its bad line.
    rows = [
        ("f", 0, "A,a,(X)", first), ("f", 8, "A,b", first), ("f", 12, "A,c,x", first), ("f", 18, "A,d,1", first),
        ("f", 0, "A,a,12", second), ("f", 12, "A,c,y", second), ("f", 18, "A,d,1", second),
        ("g", 0, "B,e", first), ("g", 0, "B,e", first),
    ]
    lines = spark.createDataFrame(rows, "source_file string, byte_offset long, value string, ingested_at timestamp")
    got = {(r["source_file"], r["byte_offset"], r["ingested_at"]): (r["reason"], r["latest_status"], r["latest_ingested_at"])
           for r in quarantine_resolution(lines).collect()}
    assert got == {
        ("f", 0, first): ("number", "ok", second),
        ("f", 8, first): ("format", "missing", second),
        ("f", 12, first): ("number", "number", second),
        ("f", 12, second): ("number", "number", second),
        ("g", 0, first): ("format", "format", first),
    }


def test_copies_without_a_place_are_reported(spark):
    rows = [("a", None, None, None)] * 2 + [("b", "f", 0, None)] * 3 + [("c", None, 5, None), ("d", None, 5, None)]
    lines = spark.createDataFrame(rows, "value string, source_file string, byte_offset bigint, ingested_at timestamp")
    found = {(r["value"], r["copies"]) for r in deliveries.duplicate_lines(lines).collect()}
    assert found == {("a", 2), ("b", 3)}


def test_refresh_merges_lines_without_file_or_load_time(spark):
    store = fresh_work_dir(spark, "store")
    schema = "source_file string, byte_offset bigint, value string, ingested_at timestamp"
    day = datetime.datetime(2025, 3, 1)
    lines = spark.createDataFrame([("f", 0, "Aa,Bb,100", day), (None, 0, "Aa,Cc,200", day), ("f", 9, "Aa,Dd,300", None)], schema)
    assert refresh.refresh_top_n(lines, store) == ["2025-03-01", "undated"]
    assert refresh.refresh_top_n(lines, store) == []
    want = [tuple(r) for r in reports.build_top_n(lines, 5).collect()]
    assert len(want) == 3 and sorted(tuple(r) for r in read_latest_version(spark, store, refresh.STORE_SCHEMA).collect()) == sorted(want)
