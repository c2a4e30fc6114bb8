"""Reading text files with byte offsets, and the file writers."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from popweave.plans import ingest, reports
from popweave.sources import sinks
from popweave.sources.text import read_text_lines

LINES_SCHEMA = "source_file string, byte_offset long, value string, ingested_at timestamp"


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _expected_lines(data: bytes):
    """Lines of a file and where they start, splitting at LF, CR LF and CR."""
    out, start, i = [], 0, 0
    while i < len(data):
        if data[i : i + 1] in (b"\n", b"\r"):
            out.append((start, data[start:i].decode("utf-8")))
            i += 2 if data[i : i + 2] == b"\r\n" else 1
            start = i
        else:
            i += 1
    if start < len(data):
        out.append((start, data[start:].decode("utf-8")))
    return out


FILES = {
    "a/lf.csv": b"x,y,1\nabc,def,22\n\n   \nlast,no,3",
    "a/crlf.csv": b"s,t,1\r\n\r\nu,v,2\r\n",
    "b/cr.csv": b"p,q,1\rr,s,2\r\r",
    "b/mixed.csv": "é,ü,3\r\nline\rnext\n".encode() + b"z" * 90 + b"\n\nend\r",
    "bom.csv": "﻿S,L,5\nT,M,6\n".encode(),
    "long.csv": b"".join(b"%d,%s,%d\n" % (i, b"w" * (i % 37), i) for i in range(200)),
}


@pytest.mark.parametrize(
    "split_bytes, batch_rows, broadcast",
    [(64, 3, True), (4096, 2, True), (4096, 10000, True), (134217728, 7, True), (64, 5, False)],
)
def test_text_lines_have_exact_offsets(spark, scratch, split_bytes, batch_rows, broadcast):
    root = _local(scratch)
    for name, data in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    if not broadcast:
        spark.conf.set("popweave.broadcast.maxRows", "0")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sorted(tuple(r) for r in read_text_lines(spark, root, relative_to=root).collect())
    finally:
        for key in (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.execution.arrow.maxRecordsPerBatch",
            "popweave.broadcast.maxRows",
            "spark.sql.autoBroadcastJoinThreshold",
        ):
            spark.conf.unset(key)
    want = []
    for name, data in FILES.items():
        for offset, text in _expected_lines(data):
            want.append((name, offset, text[1:] if offset == 0 and text.startswith("﻿") else text))
    assert got == sorted(want)


def test_ingest_of_text_files_counts_in_the_same_run(spark, scratch):
    root = _local(scratch)
    os.makedirs(root + "/in")
    with open(root + "/in/f.csv", "wb") as f:
        f.write(b"A,a,1\n\nA,b\nA,c,x\n  B,d,2  \r\n")
    counters = ingest.ingest_text_files(spark, root + "/in", root + "/out")
    assert counters == {
        "number_format_errors": 1,
        "format_errors": 1,
        "successful_records": 3,
        "emitted_records": 2,
        "blank_lines": 1,
    }
    lines = sorted(tuple(r) for r in spark.read.parquet(root + "/out").select("byte_offset", "line").collect())
    assert lines == [(0, "A,a,1"), (17, "B,d,2")]


def test_single_csv_is_one_ordered_file_and_never_overwrites(spark, scratch):
    df = spark.createDataFrame([("b", "x, y", 1), ("a", 'q"r', 2), ("a", "z", 3)], "state string, locality string, population long")
    sinks.write_single_csv(df.repartition(3), scratch, [F.col("state"), F.col("population").desc()])
    parts = glob.glob(os.path.join(_local(scratch), "part-*"))
    assert len(parts) == 1
    assert [tuple(r) for r in sinks.read_csv(spark, scratch).collect()] == [("a", "z", 3), ("a", 'q"r', 2), ("b", "x, y", 1)]
    with pytest.raises(Exception):
        sinks.write_single_csv(df, scratch)


def test_top_n_report_keeps_each_state_in_one_file(spark, scratch):
    rows = [("f", i, f"S{i % 7},L{i},{i * 13 % 50}", None) for i in range(300)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    returned = reports.write_top_n_report(lines, scratch, n=3, partitions=4)
    files = glob.glob(os.path.join(_local(scratch), "part-*"))
    assert len(files) == 4
    seen = {}
    for path in files:
        with open(path, encoding="utf-8") as f:
            for line in f.read().splitlines():
                state = line.split(", ")[0]
                seen.setdefault(state, []).append((path, line))
    assert len(seen) == 7
    expected = {}
    for r in returned.orderBy("state", "pos").collect():
        expected.setdefault(r["state"], []).append(f"{r['state']}, {r['locality']}, {r['population']}")
    for state, entries in seen.items():
        assert len({p for p, _ in entries}) == 1
        assert [line for _, line in entries] == expected[state]
    with pytest.raises(Exception):
        reports.write_top_n_report(lines, scratch)
    with pytest.raises(ValueError):
        reports.write_top_n_report(lines, scratch + "-2", n=0)


def test_partitioned_write_round_trips_unsafe_state_names(spark, scratch):
    # Made-up state names with path-unsafe characters.
    names = ["a/b", "x y ", "Ünï", "50%", "A=B", "", "ab", "AB"]
    rows = [("f", i, s, f"L{i}", i) for i, s in enumerate(names)]
    schema = "source_file string, byte_offset long, state string, locality string, population long"
    df = spark.createDataFrame(rows, schema)
    sinks.write_partitioned(df, scratch, "state")
    back = sinks.read_partitioned(spark, scratch, schema)
    got = sorted((r["byte_offset"], r["state"]) for r in back.collect())
    assert got == sorted((i, s if s != "" else None) for i, s in enumerate(names))
    one = back.where(F.col("state") == "a/b")
    assert one.count() == 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(state" in plan and "(state#" in plan
    with pytest.raises(Exception):
        sinks.write_partitioned(df, scratch, "state")


def test_long_states_have_folders_of_their_own(spark, scratch):
    names = ["é" * 300, "é" * 299 + "e", "/" * 90, "sha256~x", "short"]  # made-up states
    schema = "byte_offset long, state string"
    sinks.write_partitioned(spark.createDataFrame(list(enumerate(names)), schema), scratch, "state")
    assert len(glob.glob(os.path.join(_local(scratch), "state=*"))) == len(names)
    back = sinks.read_partitioned(spark, scratch, schema)
    assert sorted(map(tuple, back.collect())) == list(enumerate(names))
    for i, name in enumerate(names):
        one = sinks.read_key(spark, scratch, schema, name)
        assert [tuple(r) for r in one.collect()] == [(i, name)]
        assert len(one.inputFiles()) == len(names) and one.select(F.input_file_name()).distinct().count() == 1


@pytest.mark.parametrize("states", [8, 20])
def test_top_n_report_writes_as_many_files_as_asked(spark, scratch, states):
    rows = [("f", i, f"State {i % states},L{i},{i}", None) for i in range(100)]
    reports.write_top_n_report(spark.createDataFrame(rows, LINES_SCHEMA), scratch, n=3, partitions=8)
    assert len(glob.glob(os.path.join(_local(scratch), "part-*"))) == 8


def test_records_table_rerun_replaces_contents(spark, scratch):
    rows = [("f", 0, "A,b,3", None), ("f", 6, "", None)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    ingest.store_records_table(lines, scratch)
    ingest.store_records_table(lines, scratch)
    table = sinks.read_latest_version(spark, scratch, ingest.RECORDS_TABLE_SCHEMA)
    assert sorted(tuple(r) for r in table.collect()) == [("f", 0, "A", "b", 3), ("f", 6, "", "N/A", 0)]
    assert not any(f.nullable for f in ingest.lenient_records_table(lines).schema.fields[2:])


def test_quarantine_and_records_split_every_line(spark, scratch):
    rows = [("f", i, v, None) for i, v in enumerate(["A,a,1", "", "A,b", "A,c,x", " ", "B,d,2"])]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    ingest.run_reject_quarantine(lines, scratch)
    quarantined = sorted(tuple(r) for r in ingest.read_quarantine(spark, scratch).collect())
    assert quarantined == [("f", 2, "A,b", "format"), ("f", 3, "A,c,x", "number")]
    assert ingest.read_accepted(spark, scratch).count() == 2
    assert glob.glob(os.path.join(_local(scratch), "kind=quarantine"))
    assert glob.glob(os.path.join(_local(scratch), "kind=records"))


def test_sorted_csv_over_several_files_keeps_the_order(spark, scratch):
    rows = [(f"S{i % 9}", f"L{i:03d}", (i * 7919) % 1000) for i in range(400)]
    df = spark.createDataFrame(rows, "state string, locality string, population long").repartition(5)
    order = [F.col("state"), F.col("population").desc(), F.col("locality")]
    sinks.write_sorted_csv(df, scratch, order, files=4)
    parts = sorted(glob.glob(os.path.join(_local(scratch), "part-*")))
    assert len(parts) == 4
    got = []
    for part in parts:
        with open(part, encoding="utf-8") as f:
            got += [tuple(line.split(",")) for line in f.read().splitlines()]
    want = sorted(rows, key=lambda r: (r[0], -r[2], r[1]))
    assert got == [(s, l, str(p)) for s, l, p in want]
    with pytest.raises(ValueError):
        sinks.write_sorted_csv(df, scratch + "-2", order, files=0)


def test_file_names_come_back_unchanged(spark, scratch):
    import os

    from popweave.sources.text import read_text_lines

    folder = scratch.removeprefix("file:")
    os.makedirs(folder)
    names = {"b c.csv", "a+b.csv", "50%.csv", "é.csv"}
    for name in names:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write("x\n")
    assert {r["file"] for r in read_text_lines(spark, folder, relative_to=folder).collect()} == names


def test_only_committed_versions_are_read(spark, scratch):
    assert sinks.latest_version(spark, scratch) is None
    sinks.write_version(spark.range(3), scratch, "a")
    # A version whose writer stopped before the commit.
    spark.range(1).write.parquet(f"{scratch}/version=b")
    assert sinks.read_latest_version(spark, scratch, "id bigint").count() == 3
