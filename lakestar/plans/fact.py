"""Fact rows of a batch: natural keys swapped for surrogates, grains combined.

Each sale looks up its surrogate keys first (:func:`lakestar.operators.lookup.lookup`).
A key that was swapped leaves the row, so every later shuffle moves numbers in
place of text.  Rows of one grain are then combined, with a partial aggregate
before the shuffle, and the revenue per unit is worked out from the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.scalar import ratio
from lakestar.model import Dimension, Fact
from lakestar.operators.lookup import lookup


class UnresolvedKeyError(ValueError):
    """A sale's natural key has no member in its stored dimension."""


def with_ratio(rows: DataFrame, fact: Fact) -> DataFrame:
    """Add the fact's ratio, worked out from the summed measures."""
    if not fact.ratio:
        return rows
    name, num, den = fact.ratio
    return rows.withColumn(name, ratio(num, den))


def combine_grains(rows: DataFrame, fact: Fact, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per grain of surrogate keys (and ``by``) with summed measures."""
    return rows.groupBy(*fact.keys, *by).agg(*[F.sum(m).alias(m) for m in fact.measures])


def _in_order(fact: Fact, dims: dict[str, DataFrame]) -> list[Dimension]:
    """The fact's dimensions in the order of their tables ``dims``."""
    return sorted(fact.dimensions, key=lambda d: list(dims).index(d.name))


def resolve_keys(rows: DataFrame, dims: dict[str, DataFrame], fact: Fact) -> DataFrame:
    """Add each dimension's surrogate key by NULL-safe natural-key lookup.

    A natural key with no member keeps its row with a NULL surrogate key.
    The lookups follow the order of ``dims``.
    """
    for dim in _in_order(fact, dims):
        rows = lookup(rows, dims[dim.name], dim.natural_key, dim.natural_key,
                      [dim.surrogate_key])
    return rows


def batch_fact_rows(silver: DataFrame, dims: dict[str, DataFrame], fact: Fact,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Surrogate keys and combined measures of a batch's grains."""
    return combine_grains(resolve_keys(silver, dims, fact), fact, by)


def check_resolved(rows: DataFrame, fact: Fact) -> int:
    """Refuse a batch in which some surrogate key did not resolve; returns the
    batch's row count, taken in the same pass."""
    unresolved = F.lit(False)
    for key in fact.keys:
        unresolved = unresolved | F.col(key).isNull()
    counts = rows.agg(F.count(F.lit(1)).alias("rows"),
                      F.count(F.when(unresolved, 1)).alias("unresolved")).first()
    if counts["unresolved"]:
        raise UnresolvedKeyError(f"{fact.name}: a sale refers to a member missing "
                                 "from its dimension")
    return int(counts["rows"])


def with_members(fact_rows: DataFrame, dims: dict[str, DataFrame], fact: Fact, names: bool = True) -> DataFrame:
    """Stored fact rows with the natural keys their surrogate keys stand for and, with
    ``names``, the members' attributes.

    The lookups follow ``dims`` backwards.
    """
    rows = fact_rows
    for dim in reversed(_in_order(fact, dims)):
        rows = lookup(rows, dims[dim.name], dim.surrogate_key, dim.surrogate_key,
                      [dim.natural_key, *(dim.attribute_names if names else [])], null_safe=False)
    return rows


def fact_with_natural_keys(fact_rows: DataFrame, dims: dict[str, DataFrame], fact: Fact) -> DataFrame:
    """Stored fact rows with the natural keys their surrogate keys stand for."""
    measures = fact.columns[:-len(fact.keys)]
    return with_members(fact_rows, dims, fact, names=False).select(*fact.natural_keys, *fact.keys, *measures)
