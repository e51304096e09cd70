"""Row filters and projections over sales rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches.

    Written as a column predicate so the Parquet scan receives it as a pushed
    filter and skips row groups by their statistics.
    """
    return df.where(F.col(column) == F.lit(value))


def copy_column(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target`` as a copy of ``source`` (e.g. ``Model_Category``)."""
    return df.withColumn(target, F.col(source))


def project_alias(df: DataFrame, columns: list[str | Column] | dict[str, str | Column]) -> DataFrame:
    """Pick, order and rename columns.

    A list keeps names; a mapping ``{output: source}`` renames, where ``source``
    is a column name or a column of either side of a join.
    """
    if isinstance(columns, dict):
        return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out)
                           for out, src in columns.items()])
    return df.select(*columns)
