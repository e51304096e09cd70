"""Parsing landed CSV lines, checked against Python's csv module line by line."""

from __future__ import annotations

import csv
import io
import re

import pytest

from lakestar.model import BRONZE_NAMES
from lakestar.sources.increments import INTEGER_PATTERN, classify_lines, parse_increment_lines

HEADER = ",".join(BRONZE_NAMES)
INT_LIMITS = {3: 2 ** 63, 4: 2 ** 63, 6: 2 ** 31, 7: 2 ** 31, 8: 2 ** 31}

# Invented lines covering the shapes landed files take, the malformed ones too.
LINES = [
    "\ufeff" + HEADER + "\r",
    'BR1,DLR1,Est-M3,100,2,DT1,1,2,2021,North,"Acme, Inc",Estrava\r',
    'BR2,DLR2,Est-M3,100,2,DT1,1,2,2021,North,"The ""Big"" Garage",Estrava',
    'BR3,DLR3,Est-M3,,,DT1,,,,,,',
    'BR4,DLR4,Est-M3,-5,0,DT1,1,2,2021," Edge ","Łódź Motors",Estrava',
    'BR5,DLR5,Est-M3,100,2,DT1,1,2,2021,North,Bolt',
    'BR6,DLR6,Est-M3,100,2,DT1,1,2,2021,North,Bolt,Estrava,EXTRA',
    'BR7,DLR7,Est-M3,100,n/a,DT1,1,2,2021,North,Bolt,Estrava',
    'BR8,DLR8,Est-M3,100,1.5,DT1,1,2,2021,North,Bolt,Estrava',
    'BR9,DLR9,Est-M3,"1,234,567",1,DT1,1,2,2021,North,Bolt,Estrava',
    'BR10,DLR10,Est-M3,99999999999999999999,1,DT1,1,2,2021,North,Bolt,Estrava',
    'BR11,DLR11,Est-M3,100,1,DT1,1,2,3000000000,North,Bolt,Estrava',
    "\r",
    "",
    'BR12,DLR12,Est-M3,100,1,DT1,1,2,2021,North,"Cut sho',
]


def by_csv_module(line_no: int, line: str):
    """Status and values of one line, by Python's csv module."""
    if line_no == 1:
        return "header", None
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return "empty", None
    try:
        records = list(csv.reader(io.StringIO(line), strict=True))
    except csv.Error:
        return "fields", None
    if len(records) != 1 or len(records[0]) != 12:
        return "fields", None
    values = [None if v == "" else v for v in records[0]]
    for idx, limit in INT_LIMITS.items():
        v = values[idx]
        if v is not None:
            if not re.fullmatch(r"-?[0-9]+", v) or not -limit <= int(v) < limit:
                return "number", None
            values[idx] = int(v)
    return "ok", tuple(values)


def check(rows, lines):
    got = {(r["file_id"], r["line_no"]): r for r in rows}
    for (file_id, line_no), line in lines.items():
        status, values = by_csv_module(line_no, line)
        row = got[(file_id, line_no)]
        assert row["status"] == status, (line, row["status"])
        if status == "ok":
            assert tuple(row[n] for n in BRONZE_NAMES) == values, line


def test_invented_lines(spark):
    lines = {(1, i): text for i, text in enumerate(LINES, start=1)}
    df = spark.createDataFrame([(f, n, t) for (f, n), t in lines.items()],
                               "file_id bigint, line_no int, line string")
    check(classify_lines(df).collect(), lines)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_lines_match_csv_module(spark, data_root, folder):
    df = spark.read.parquet(f"{data_root}/{folder}/increment_lines.parquet")
    lines = {(r["file_id"], r["line_no"]): r["line"] for r in df.collect()}
    check(classify_lines(df).collect(), lines)


def test_quoted_empty_fields_are_null(spark):
    line = '"",D1,A-M1,5,"",T1,1,2,2021,North,Acme,Alpha'
    lines = spark.createDataFrame([(1, 2, line)], "file_id long, line_no int, line string")
    row = parse_increment_lines(lines).first()
    assert row["Branch_ID"] is None and row["Units_Sold"] is None and row["Revenue"] == 5


def test_numbers_of_a_line_are_checked_once(spark):
    lines = spark.createDataFrame([(1, 2, LINES[1])], "file_id long, line_no int, line string")
    plan = classify_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(INTEGER_PATTERN) == len(INT_LIMITS)
