"""The three parse policies, the counters and the text renderings, on
hand-made lines covering every kind of dirt the feeds carry."""

import pytest

from popweave.functions import java_trim, parse_long, split_dropping_trailing
from popweave.operators import parsing as P

# (line, strict result, lenient result, gated result); "number", "format" and
# "blank" say why the strict parse drops the line, None that gated drops it.
EDGE_CASES = [
    ("A,a,10", ("A", "a", 10), ("A", "a", 10), ("A", "a", 10)),
    ("A, b, 20", "number", ("A", "b", 20), ("A", " b", 0)),
    ("  A,c,30  ", ("A", "c", 30), ("  A", "c", 0), ("  A", "c", 0)),
    ("\tA,d,40\t", ("A", "d", 40), ("\tA", "d", 0), ("\tA", "d", 0)),
    ("A,e,(X)", "number", ("A", "e", 0), ("A", "e", 0)),
    ("A,f", "format", ("A", "f", 0), None),
    ("A", "format", ("A", "N/A", 0), None),
    ("", "blank", ("", "N/A", 0), None),
    ("   ", "blank", ("   ", "N/A", 0), None),
    ("A,g,", "number", ("A", "g", 0), None),
    ("A,h,50,x", "number", ("A", "h", 50), ("A", "h", 50)),
    (",,,", "number", ("N/A", "N/A", 0), None),
    ("A,,60", ("A", "", 60), ("A", "", 60), ("A", "", 60)),
    (",i,70", ("", "i", 70), ("", "i", 70), ("", "i", 70)),
    ("A,j,-5", ("A", "j", -5), ("A", "j", -5), ("A", "j", -5)),
    ("A,k,+7", ("A", "k", 7), ("A", "k", 7), ("A", "k", 7)),
    ("A,l,1.5", "number", ("A", "l", 0), ("A", "l", 0)),
    ("A,m,9223372036854775808", "number", ("A", "m", 0), ("A", "m", 0)),
    ('A,"n, o",80', "number", ("A", '"n', 0), ("A", '"n', 0)),
]


@pytest.fixture()
def edge_lines(spark):
    rows = [("f", i, line) for i, (line, *_) in enumerate(EDGE_CASES)]
    return spark.createDataFrame(rows, "source_file string, byte_offset bigint, value string")


def _by_offset(df):
    return {r["byte_offset"]: (r["state"], r["locality"], r["population"]) for r in df.collect()}


def test_strict_parse(edge_lines):
    got = _by_offset(P.parse_strict(edge_lines))
    want = {i: s for i, (_, s, _, _) in enumerate(EDGE_CASES) if isinstance(s, tuple)}
    assert got == want


def test_strict_outcomes(edge_lines):
    got = {r["byte_offset"]: r["strict_status"] for r in P.classify_strict(edge_lines).collect()}
    want = {i: (s if isinstance(s, str) else "ok") for i, (_, s, _, _) in enumerate(EDGE_CASES)}
    assert got == want


def test_lenient_parse(edge_lines):
    got = _by_offset(P.parse_lenient(edge_lines))
    assert got == {i: l for i, (_, _, l, _) in enumerate(EDGE_CASES)}


def test_gated_parse(edge_lines):
    got = _by_offset(P.parse_gated(edge_lines))
    assert got == {i: g for i, (_, _, _, g) in enumerate(EDGE_CASES) if g is not None}


def test_counts_per_policy(edge_lines):
    assert P.parse_strict(edge_lines).count() == 7
    assert P.parse_lenient(edge_lines).count() == 19
    assert P.parse_gated(edge_lines).count() == 13


def test_metrics_count_bad_numbers_as_successful(edge_lines):
    row = P.parse_metrics(edge_lines).collect()[0].asDict()
    assert row == {
        "number_format_errors": 8,
        "format_errors": 2,
        "successful_records": 15,
        "emitted_records": 7,
        "blank_lines": 2,
    }
    assert row["blank_lines"] + row["format_errors"] + row["successful_records"] == 19


def test_metrics_of_empty_input(spark):
    empty = spark.createDataFrame([], "source_file string, byte_offset bigint, value string")
    assert P.parse_metrics(empty).collect()[0].asDict() == dict.fromkeys(
        ["number_format_errors", "format_errors", "successful_records", "emitted_records", "blank_lines"], 0
    )


def test_policy_diff_agrees_with_each_policy(edge_lines):
    diff = {r["byte_offset"]: r for r in P.parse_policy_diff(edge_lines).collect()}
    for i, (_, strict, lenient, gated) in enumerate(EDGE_CASES):
        row = diff[i]
        assert row["strict_status"] == (strict if isinstance(strict, str) else "ok")
        assert row["strict_population"] == (strict[2] if isinstance(strict, tuple) else None)
        assert (row["lenient_state"], row["lenient_locality"], row["lenient_population"]) == lenient
        assert row["gated_kept"] == (gated is not None)
        assert row["gated_population"] == (gated[2] if gated else None)


def test_java_trim_strips_controls_but_not_unicode_spaces(spark):
    rows = [("\x0bA\x00",), (" A ",), ("﻿A ",), (" \r\n\tA\x1f",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(java_trim("v")).collect()]
    assert got == ["A", " A ", "﻿A", "A"]


@pytest.mark.parametrize(
    "text, value",
    [
        ("+7", 7), ("-0", 0), ("007", 7), ("-9223372036854775808", -9223372036854775808),
        ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), ("1_000", None),
        ("0x10", None), (" 12", None), ("12 ", None), ("1e3", None), ("1,000", None), ("١٢", None),
        ("", None), ("+", None), ("12\n", None),
    ],
)
def test_parse_long_follows_the_jdk(spark, text, value):
    got = spark.createDataFrame([(text,)], "v string").select(parse_long("v")).collect()[0][0]
    assert got == value


@pytest.mark.parametrize(
    "text, fields",
    [("", [""]), (",,,", []), ("a,b,,", ["a", "b"]), (",a", ["", "a"]), ("a, ,", ["a"]), ("a ,", ["a "]), (", ", [])],
)
def test_split_drops_trailing_empty_fields(spark, text, fields):
    got = spark.createDataFrame([(text,)], "v string").select(split_dropping_trailing("v", ", *")).collect()[0][0]
    assert got == fields


def test_format_records_writes_nulls_in_place(spark):
    rows = [(1, "S", "L, x", 5), (2, None, "L", None), (3, "S", None, -4)]
    df = spark.createDataFrame(rows, "record_id long, state string, locality string, population long")
    got = {r[0]: (r[1], r[2]) for r in P.format_records(df).collect()}
    assert got == {
        1: ("S,L, x,5", "S, L, x, 5"),
        2: ("null,L,null", "null, L, null"),
        3: ("S,null,-4", "S, null, -4"),
    }


def test_bind_schema_names_and_types_fields(spark):
    rows = [(["A", "b", "12", "x"],), (["A"],), (["A", "b", "1.5"],), ([],)]
    df = spark.createDataFrame(rows, "fields array<string>")
    bound = P.bind_schema(df, "fields", [("state", "string"), ("locality", "string"), ("population", "bigint")])
    assert bound.dtypes == [("state", "string"), ("locality", "string"), ("population", "bigint")]
    assert [tuple(r) for r in bound.collect()] == [("A", "b", 12), ("A", None, None), ("A", "b", None), (None, None, None)]


def test_clean_lines_drops_blank_and_keeps_repeats(spark):
    rows = [("f", 0, " a "), ("f", 0, " a "), ("f", 5, "\t\x0b"), ("f", 9, "")]
    df = spark.createDataFrame(rows, "source_file string, byte_offset long, value string")
    assert [r["value"] for r in P.clean_lines(df).collect()] == ["a", "a"]


def test_parsing_stays_in_the_jvm(edge_lines):
    plan = P.parse_policy_diff(edge_lines)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
