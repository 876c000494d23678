"""Log lines end at line feeds alone, and reports come as one file. The lines are made up for the tests."""

from __future__ import annotations

import os

import pytest

from cadenza.plans.ingest import classify_lines, ingest_increment, ingest_tsv, numbered_lines
from cadenza.sources.tsv import read_tsv_report, write_tsv_report, write_tsv_reports

LINES = [
    "u1\t2008-05-04T10:00:00Z\ta\tA\tt\tone\rtitle",
    "u2\t2008-05-04T10:00:00Z\ta\tA\tt\tends\r\r",
    "u3\t2008-05-04T10:00:00Z\ta\r",
    "\r",
    "",
    "  ",
    'u4\t"quoted\tname\r',
    "u5\t2008-05-04T10:00:00Z\ta\tA\tt\tlast",
]
FIELDS = [
    ("u1", "2008-05-04T10:00:00Z", "a", "A", "t", "one\rtitle"),
    ("u2", "2008-05-04T10:00:00Z", "a", "A", "t", "ends\r"),
    ("u3", "2008-05-04T10:00:00Z", "a", None, None, None),
    ("  ", None, None, None, None, None),
    ("u4", "quoted\tname", None, None, None, None),
    ("u5", "2008-05-04T10:00:00Z", "a", "A", "t", "last"),
]


@pytest.fixture()
def landed(scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/log.tsv", "w", newline="") as out:
        out.write("\n".join(LINES) + "\n")
    return f"{scratch_dir}/in"


def test_carriage_returns_stay_inside_lines(spark, landed, scratch_dir):
    key = lambda row: str(row[0])
    assert sorted(map(tuple, ingest_tsv(spark, landed, f"{scratch_dir}/staged").collect()), key=key) == sorted(FIELDS, key=key)
    ingest_increment(spark, landed, f"{scratch_dir}/increment", f"{scratch_dir}/checkpoint")
    assert sorted((tuple(r)[1:] for r in spark.read.parquet(f"{scratch_dir}/increment").collect()), key=key) == sorted(FIELDS, key=key)


def test_line_numbers_count_line_feeds(spark, landed):
    lines = numbered_lines(spark, landed)
    assert sorted((r.line_no, r.line) for r in lines.collect()) == list(enumerate(LINES, 1))
    assert sorted((r.line_no, r.status) for r in classify_lines(lines).collect()) == [(1, "ok"), (2, "ok"), (3, "ragged"), (6, "ragged"), (7, "ragged"), (8, "ok")]


def test_a_report_is_one_file_with_one_header(spark, scratch_dir):
    report = spark.range(100).selectExpr("concat('title ', id) AS track_name", "id AS count").repartition(7)
    write_tsv_report(report, f"{scratch_dir}/report")
    parts = [x for x in os.listdir(f"{scratch_dir}/report") if x.startswith("part-")]
    assert len(parts) == 1 and parts[0].endswith(".tsv")
    with open(f"{scratch_dir}/report/{parts[0]}") as read:
        lines = read.read().split("\n")
    assert lines[0] == "track_name\tcount" and lines.count(lines[0]) == 1 and len(lines) == 102
    assert read_tsv_report(spark, f"{scratch_dir}/report", report.schema).count() == 100


def test_each_key_gets_one_report_in_order_and_old_ones_go(spark, scratch_dir):
    ranked = spark.range(600).selectExpr("date_add(DATE'2009-01-01', int(id % 30) * 31) AS month", "600 - id AS rank", "concat('t', id) AS track_name")
    for months in (ranked, ranked.where("month < '2009-07-01'")):
        write_tsv_reports(months.repartition(9), f"{scratch_dir}/reports", "month", "rank")
    folders = sorted(x for x in os.listdir(f"{scratch_dir}/reports") if x.startswith("month="))
    assert folders == sorted(f"month={r.month}" for r in months.select("month").distinct().collect())
    for folder in folders:
        (name,) = [x for x in os.listdir(f"{scratch_dir}/reports/{folder}") if x.endswith(".tsv")]
        with open(f"{scratch_dir}/reports/{folder}/{name}") as read:
            lines = read.read().splitlines()
        numbers = [int(x[1:]) for x in lines[1:]]
        assert lines[0] == "track_name" and len(numbers) == 20 and numbers == sorted(numbers, reverse=True)
