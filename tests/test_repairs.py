"""Reading lines with quoted fields, against a parser that goes character by character."""

import random

from pyspark.sql import functions as F

from popweave.functions.text import parse_grouped_long, quoted_fields


def plain_fields(line, count):
    fields, at = [], 0
    while True:
        start = at
        while at < len(line) and line[at] in " \t":
            at += 1
        if at < len(line) and line[at] == '"':
            at, text = at + 1, ""
            while True:
                if at >= len(line):
                    return None
                if line[at] == '"' and line[at + 1 : at + 2] == '"':
                    text, at = text + '"', at + 2
                elif line[at] == '"':
                    at += 1
                    break
                else:
                    text, at = text + line[at], at + 1
            while at < len(line) and line[at] in " \t":
                at += 1
            if at < len(line) and line[at] != ",":
                return None
        else:
            while at < len(line) and line[at] != ",":
                at += 1
            text = line[start:at].strip(" \t")
        fields.append(text)
        if at >= len(line):
            return fields[:count] if len(fields) >= count else None
        at += 1


def test_quoted_fields_of_random_lines(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choice('"",, \ta1é') for _ in range(rng.randrange(14))) for _ in range(4000)]
    lines += ['"' + '""' * 50_000 + '",b,"1,234"', "a," * 50_000 + "b", '"' * 99_999 + ",b,1"]  # long ones
    frame = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    found = {r[0]: r[1] for r in frame.select("i", quoted_fields("line", 3)).collect()}
    assert found == {i: plain_fields(line, 3) for i, line in enumerate(lines)}
    assert sum(f is not None for f in found.values()) > 300


def test_numbers_with_thousands_separators(spark):
    expected = {"1,234": 1234, "-12,345,678": -12345678, "+7": 7, "1234": 1234, "1,23": None, "1234,567": None, ",123": None, "1,234.5": None}
    expected |= {"9,223,372,036,854,775,807": 2**63 - 1, "9,223,372,036,854,775,808": None, " 1": None, "": None, "٣": None}
    frame = spark.createDataFrame([(k,) for k in expected], "n string")
    assert dict(frame.select("n", parse_grouped_long("n")).collect()) == expected


def test_null_stays_null(spark):
    frame = spark.createDataFrame([(None,)], "n string")
    assert frame.select(quoted_fields("n", 3), F.lit(1)).first()[0] is None
