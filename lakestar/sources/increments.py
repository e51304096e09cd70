"""Parsing landed CSV increment files, held one row per line, into bronze rows.

Files arrive as text lines ``(file_id, line_no, line)``.  Line 1 is the header
and is skipped.  One trailing carriage return is cut (CRLF files); a line that
is then empty is ignored.  A record must split into exactly twelve CSV fields in
bronze order, quoted with ``"`` and with quotes doubled inside.  An empty field
is NULL; any other text keeps its exact characters.  ``Revenue`` and
``Units_Sold`` must be an optional minus and digits that fit a bigint, ``Day``,
``Month`` and ``Year`` likewise an int.  Any other line is malformed and goes to
quarantine with the reason ``fields`` or ``number``.

Everything is a column expression (Java regular expressions and casts), so the
parse runs inside whole-stage code generation with no Python per row, and each
line is handled independently: the work spreads over however many partitions
the lines arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.model import BRONZE_COLUMNS, BRONZE_NAMES

# One CSV field: a quoted run (doubled quotes inside) or unquoted text without
# commas or quotes.  Possessive quantifiers keep long names from backtracking.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
PLAIN_FIELD = r'[^,"]*+'
FIELD = f"({QUOTED_FIELD}|{PLAIN_FIELD})"
RECORD_PATTERN = "^" + ",".join([FIELD] * len(BRONZE_COLUMNS)) + r"\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
GROUPED_PATTERN = r"^-?[0-9]{1,3}(?:,[0-9]{3})+\z"

HEADER_LINE_NO = 1
REASON_FIELDS = "fields"
REASON_NUMBER = "number"


# Fields are split in one regular-expression pass by rewriting the record with
# this separator between fields; a line that holds the separator itself takes
# the slower path of one extraction per field.
FIELD_SEPARATOR = "\u0001"
_JOINED_FIELDS = FIELD_SEPARATOR.join(f"${i}" for i in range(1, len(BRONZE_COLUMNS) + 1))


def _cut_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)) \
        .otherwise(line)


def _unquote(raw: Column) -> Column:
    """Field text as a value: quotes removed and undoubled, empty text NULL."""
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    value = F.when(raw.startswith('"'), inner).otherwise(raw)
    return F.when(value != "", value)


def _without_grouping(text: Column) -> Column:
    """Integers written with a comma before every three digits, without the commas."""
    return F.when(text.rlike(GROUPED_PATTERN), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


def classify_lines(lines: DataFrame, grouped_digits: bool = False) -> DataFrame:
    """Tag each line with ``status`` and its twelve typed fields.

    ``status`` is ``ok``, ``fields``, ``number``, ``header`` or ``empty``.
    Typed fields are set for ``ok`` lines only.  The columns of ``lines`` are
    carried through.  ``grouped_digits`` also accepts integers such as 1,234,567.
    Each step is its own projection that later steps read
    several times, so the optimizer keeps it computed once per line.
    """
    body = F.col("_body")
    staged = (lines.withColumn("_body", _cut_carriage_return(F.col("line")))
              .withColumn("_matched", body.rlike(RECORD_PATTERN)))
    one_pass = F.split(F.regexp_replace(body, RECORD_PATTERN, _JOINED_FIELDS), FIELD_SEPARATOR, -1)
    per_field = F.array(*[F.regexp_extract(body, RECORD_PATTERN, i)
                          for i in range(1, len(BRONZE_COLUMNS) + 1)])
    staged = staged.withColumn(
        "_raw", F.when(F.col("_matched") & ~body.contains(FIELD_SEPARATOR), one_pass)
        .when(F.col("_matched"), per_field))
    staged = staged.withColumn("_text", F.transform("_raw", _unquote))
    if grouped_digits:
        staged = staged.withColumn("_text", F.array(*[
            F.col("_text")[i] if kind == "string" else _without_grouping(F.col("_text")[i])
            for i, (_, kind) in enumerate(BRONZE_COLUMNS)]))

    number_ok = F.lit(True)
    typed = {}
    for idx, (name, kind) in enumerate(BRONZE_COLUMNS):
        text = F.col("_text")[idx]
        if kind == "string":
            typed[name] = text
            continue
        typed[name] = text.try_cast(kind)
    staged = staged.withColumns({f"_v_{n}": e for n, e in typed.items()})
    for idx, (name, kind) in enumerate(BRONZE_COLUMNS):
        if kind != "string":
            text = F.col("_text")[idx]
            number_ok = number_ok & (text.isNull() | (text.rlike(INTEGER_PATTERN)
                                                      & F.col(f"_v_{name}").isNotNull()))
    status = (F.when(F.col("line_no") == HEADER_LINE_NO, F.lit("header"))
              .when(body == "", F.lit("empty"))
              .when(~F.col("_matched"), F.lit(REASON_FIELDS))
              .when(~number_ok, F.lit(REASON_NUMBER))
              .otherwise(F.lit("ok")))
    # A column of its own, since every typed field of the result asks for it.
    staged = staged.withColumn("_status", status)
    is_ok = F.col("_status") == "ok"
    # The result leaves through a generator: a filter on its columns (say,
    # status = 'ok') then stays above it instead of being pushed, with the whole
    # classification inlined, below an exchange or into the scan.
    result = F.struct(F.col("_status").alias("status"),
                      *[F.when(is_ok, F.col(f"_v_{n}")).alias(n) for n in BRONZE_NAMES])
    return staged.select(*lines.columns, F.inline(F.array(result)))


def parse_increment_lines(lines: DataFrame) -> DataFrame:
    """Well-formed records: ``file_id``, ``line_no`` and the twelve bronze columns."""
    classified = classify_lines(lines.select("file_id", "line_no", "line"))
    return classified.where(F.col("status") == "ok").select("file_id", "line_no", *BRONZE_NAMES)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines, kept whole: ``file_id``, ``line_no``, ``line``, ``reason``."""
    classified = classify_lines(lines.select("file_id", "line_no", "line"))
    return (classified.where(F.col("status").isin(REASON_FIELDS, REASON_NUMBER))
            .select("file_id", "line_no", "line", F.col("status").alias("reason")))


def line_counts(lines: DataFrame) -> DataFrame:
    """Per ``file_id``: data lines, accepted and quarantined counts."""
    classified = classify_lines(lines.select("file_id", "line_no", "line"))
    data = F.col("status").isin("ok", REASON_FIELDS, REASON_NUMBER)
    return classified.groupBy("file_id").agg(
        F.count(F.when(data, 1)).alias("data_lines"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("accepted_rows"),
        F.count(F.when(F.col("status").isin(REASON_FIELDS, REASON_NUMBER), 1))
        .alias("quarantined_rows"))
