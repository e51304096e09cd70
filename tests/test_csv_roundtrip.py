"""Exact round trip: records written by Python's csv module parse back unchanged."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakestar.model import BRONZE_COLUMNS, BRONZE_NAMES
from lakestar.sources.increments import classify_lines

# Invented text values: commas, quotes, edge spaces and non-ASCII letters.
TEXT = st.one_of(st.none(), st.text(
    alphabet=st.sampled_from(list('abcXYZ ,"-éŁ&0123456789')), min_size=1, max_size=12))
BIGINT = st.one_of(st.none(), st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1))
INT = st.one_of(st.none(), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1))
FIELD = {"string": TEXT, "bigint": BIGINT, "int": INT}
RECORD = st.tuples(*[FIELD[kind] for _, kind in BRONZE_COLUMNS])


def write_line(record) -> str:
    out = io.StringIO()
    text = ["" if v is None else str(v) for v in record]
    # Quote what needs it, and edge spaces too, as the landed files do.
    quoted = [f'"{t.replace(chr(34), chr(34) * 2)}"' if (t != t.strip() or any(c in t for c in ',"'))
              else t for t in text]
    out.write(",".join(quoted))
    line = out.getvalue()
    assert next(csv.reader([line])) == text
    return line


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(RECORD, min_size=1, max_size=40))
def test_written_records_parse_back(spark, records):
    lines = [(1, 1, ",".join(BRONZE_NAMES))]
    lines += [(1, i + 2, write_line(r) + ("\r" if i % 2 else "")) for i, r in enumerate(records)]
    df = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    got = {r["line_no"]: r for r in classify_lines(df).collect()}
    for i, record in enumerate(records):
        row = got[i + 2]
        assert row["status"] == "ok"
        assert tuple(row[n] for n in BRONZE_NAMES) == record
