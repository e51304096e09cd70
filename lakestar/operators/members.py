"""Dimension members of a batch and how they relate to the stored dimension.

All natural-key comparisons are exact and NULL-safe: a NULL key is one ordinary
member rather than a key that never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.model import Dimension

# How to settle a natural key that carries several attribute values in one
# batch: keep the greatest value (deterministic, so reruns agree) or refuse.
ON_CONFLICT_GREATEST = "greatest"
ON_CONFLICT_RAISE = "raise"


class MemberConflictError(ValueError):
    """A natural key carries more than one attribute value in a batch."""


def distinct_members(df: DataFrame, natural_key: str, attributes: list[str]) -> DataFrame:
    """Distinct (natural key, attributes) rows of a batch."""
    return df.select(natural_key, *attributes).distinct()


def member_lookup(df: DataFrame, natural_key: str, attributes: list[str], value) -> DataFrame:
    """The distinct (key, attributes) pairs of one exact natural-key value."""
    return df.where(F.col(natural_key) == F.lit(value)).select(natural_key, *attributes).distinct()


def batch_members(silver: DataFrame, dim: Dimension, on_conflict: str = ON_CONFLICT_GREATEST,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """One row per natural key of the batch with one value per attribute.

    With ``by`` (such as a batch number), one row per natural key and value of ``by``.

    The attribute kept is the greatest non-NULL value (NULL only when every row
    has NULL).  The aggregate is computed partially on each partition before the
    shuffle, so a key that holds a large share of the rows costs one row per
    partition, not a hot task.
    """
    derived = silver.select(*dim.members_source(), *by)
    if not dim.attributes:
        return derived.distinct()
    if on_conflict == ON_CONFLICT_RAISE:
        conflicts = derived.groupBy(dim.natural_key, *by).agg(
            *[F.count_distinct(F.coalesce(F.col(a), F.lit("\u0000null"))).alias(a)
              for a in dim.attribute_names])
        bad = conflicts.where(" OR ".join(f"`{a}` > 1" for a in dim.attribute_names)).limit(1)
        if bad.count():
            raise MemberConflictError(
                f"{dim.name}: a {dim.natural_key} carries several values in one batch")
    return derived.groupBy(dim.natural_key, *by).agg(
        *[F.max(a).alias(a) for a in dim.attribute_names])


def latest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per ``keys`` (NULLs equal) the ``values`` of the last batch that holds them,
    and ``first_batch``, the earliest one.  ``rows`` has one row per key and ``batch_no``."""
    found = rows.groupBy(*keys).agg(
        F.max_by(F.struct(F.lit(1).alias("_"), *values), "batch_no").alias("_last"),
        F.min("batch_no").alias("first_batch"))
    return found.select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values], "first_batch")


def match_members(members: DataFrame, dim_table: DataFrame, natural_key: str,
                  surrogate_key: str, take: tuple[str, ...] = ()) -> DataFrame:
    """Left join of batch members to the stored dimension, taking its key (and
    the stored columns ``take``, e.g. attributes to compare).

    Both sides are unique on the natural key, so the join has no hot keys.
    """
    stored = dim_table.select(F.col(natural_key).alias("_nk"), F.col(surrogate_key), *take)
    joined = members.join(stored, members[natural_key].eqNullSafe(stored["_nk"]), "left")
    return joined.drop("_nk")


def existing_members(matched: DataFrame, surrogate_key: str) -> DataFrame:
    """Members that already have a key, carrying the batch's attributes."""
    return matched.where(F.col(surrogate_key).isNotNull())


def new_members(matched: DataFrame, surrogate_key: str) -> DataFrame:
    """Members without a key, the key column dropped."""
    return matched.where(F.col(surrogate_key).isNull()).drop(surrogate_key)


def union_members(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Existing and newly keyed members together: the change set of an upsert."""
    return existing.unionByName(new)
