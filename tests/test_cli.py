"""The command dispatcher runs the jobs over landed text files."""

import glob
import json
import os

from popweave.cli import run


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_sort_and_report_and_ingest(spark, scratch, capsys):
    root = _local(scratch)
    os.makedirs(root + "/in")
    with open(root + "/in/a.csv", "w", encoding="utf-8") as f:
        f.write("A,x,5\nA,y,9\nA,z,9\nB,w,1200000\n\nA,q,(X)\nC,v\n")
    assert run(["sort", "-i", root + "/in", "-o", root + "/sorted", "-t", "2", "-p", "2"], spark) == 0
    lines = []
    for part in sorted(glob.glob(root + "/sorted/part-*")):
        lines += open(part, encoding="utf-8").read().splitlines()
    assert sorted(lines) == ["A, y, 9", "A, z, 9", "B, w, 1200000"]

    assert run(["report", "-i", root + "/in", "-o", root + "/report"], spark) == 0
    out = capsys.readouterr().out
    assert "1200000" in out
    csv = glob.glob(root + "/report/part-*")
    assert len(csv) == 1
    # The blank line parses leniently into the empty state, which the CSV
    # writer quotes; it sorts first.
    assert open(csv[0], encoding="utf-8").read().splitlines() == [
        '"",N/A,0', "A,y,9", "A,z,9", "A,x,5", "B,w,1200000", "C,v,0"
    ]

    assert run(["ingest", "-i", root + "/in", "-o", root + "/ingested"], spark) == 0
    counters = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counters["emitted_records"] == 4
    assert counters["number_format_errors"] == 1
    assert counters["format_errors"] == 1
    assert counters["blank_lines"] == 1


def test_report_over_several_ordered_files(spark, scratch):
    root = _local(scratch)
    os.makedirs(root + "/in")
    # Made-up landed lines for twelve states.
    with open(root + "/in/a.csv", "w", encoding="utf-8") as f:
        for i in range(120):
            f.write(f"S{i % 12:02d},L{i},{(i * 37) % 100}\n")
    assert run(["report", "-i", root + "/in", "-o", root + "/report", "-f", "3"], spark) == 0
    parts = sorted(glob.glob(root + "/report/part-*"))
    assert 1 < len(parts) <= 3
    lines = []
    for part in parts:
        lines += open(part, encoding="utf-8").read().splitlines()
    keys = [(line.split(",")[0], -int(line.split(",")[2]), line.split(",")[1]) for line in lines]
    assert keys == sorted(keys)
    assert len({k[0] for k in keys}) == 12
