"""Command dispatcher: run the jobs over landed text files.

    python -m popweave ingest -i INPUT [-o OUTPUT]
    python -m popweave report -i INPUT -o OUTPUT [--bound 999999] [-k 2]
    python -m popweave sort   -i INPUT -o OUTPUT [-p PARTITIONS] [-t TOP]

``ingest`` strictly parses the lines, stores the valid records and prints the
counters of the same run. ``report`` prints the first twenty rows of the
threshold report and writes each state's top-ranked localities to one CSV
file. ``sort`` writes each state's N most populous localities as text lines,
all lines of a state in one of ``-p`` files. The session comes from
``spark-submit`` (master, resources, ``spark.checkpoint.dir``); this module
never chooses them.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from popweave.plans import ingest, reports
from popweave.session import fresh_work_dir
from popweave.sources.text import read_text_lines


def _lines(spark: SparkSession, path: str):
    return read_text_lines(spark, path).withColumnRenamed("file", "source_file")


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="popweave", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p_ingest = sub.add_parser("ingest", help="strict ingest with counters")
    p_ingest.add_argument("-i", "--input", required=True)
    p_ingest.add_argument("-o", "--output")

    p_report = sub.add_parser("report", help="threshold report and top-ranks CSV")
    p_report.add_argument("-i", "--input", required=True)
    p_report.add_argument("-o", "--output", required=True)
    p_report.add_argument("--bound", type=int, default=999_999)
    p_report.add_argument("-k", type=int, default=2)
    p_report.add_argument("-f", "--files", type=int, default=1, help="CSV files, ordered across files")

    p_sort = sub.add_parser("sort", help="top N per state as text, secondary-sort layout")
    p_sort.add_argument("-i", "--input", required=True)
    p_sort.add_argument("-o", "--output", required=True)
    p_sort.add_argument("-p", "--partitions", type=int, default=1)
    p_sort.add_argument("-t", "--top", type=int, default=5)

    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"popweave-{args.command}").getOrCreate()

    if args.command == "ingest":
        output = args.output or fresh_work_dir(spark, "ingest")
        counters = ingest.ingest_text_files(spark, args.input, output)
        print(json.dumps({"output": output, **counters}))
    elif args.command == "report":
        lines = _lines(spark, args.input)
        reports.build_threshold_preview(lines, args.bound).show(truncate=False)
        reports.write_top_ranks_report(lines, args.output, args.k, args.files)
    elif args.command == "sort":
        reports.write_top_n_report(_lines(spark, args.input), args.output, args.top, args.partitions)
    return 0


def main() -> None:
    sys.exit(run())
