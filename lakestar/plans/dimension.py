"""Type-1 dimension loads, one algorithm for every declared dimension.

For the members of one or more batches and the stored dimension:

1. one row per natural key, with the attributes of the last batch that holds it;
2. a NULL-safe left join to the stored dimension, taking its key and attributes;
3. existing members keep their stored key and take the batch's attributes;
4. new members get dense keys after the stored maximum, ordered by the first
   batch that holds them and then by natural key, as if the batches had been
   loaded one by one;
5. new members and existing members whose attributes changed form the change
   set, merged into the stored table on the surrogate key.

Stored keys never change and nothing is deleted, so a replayed batch finds no
change and leaves the table as it was (it is not even rewritten).  A first load
is the same path with an empty stored table.  The matched members of a batch
are computed once and reused by every step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.model import Dimension
from lakestar.operators.keys import next_key, partitions_for, surrogate_keys
from lakestar.operators.members import (existing_members, latest, match_members, new_members,
                                        union_members)
from lakestar.operators.merge import DuplicateKeyError, assert_unique, scd1_upsert


@dataclass
class DimensionUpdate:
    """The outcome of one batch for one dimension.

    ``table`` is the dimension after the batch, or None when the batch changes
    nothing.  It reads cached batch members: call :meth:`release` once it is
    written.
    """

    table: DataFrame | None
    added: int
    changed: int
    rows: int
    max_key: int
    cached: DataFrame | None = None

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()
            self.cached = None


def _attributes_differ(dim: Dimension) -> F.Column:
    differ = F.lit(False)
    for attr in dim.attribute_names:
        differ = differ | ~F.col(attr).eqNullSafe(F.col(f"_stored_{attr}"))
    return differ


def check_change_set(changes: DataFrame, dim: Dimension, first_new_key: int, added: int) -> None:
    """Refuse a change set with a NULL key, or whose new members are not keyed
    exactly ``first_new_key .. first_new_key + added - 1``.

    Natural keys are unique by construction (members are grouped by them) and
    so are the stored keys of known members; new keys are checked to fill the
    range after the stored maximum once each (count, bounds, and the sums of
    keys and squared keys), in one pass with no shuffle of the members.
    """
    sk = F.col(dim.surrogate_key)
    is_new = sk >= first_new_key
    offset = (sk - F.lit(first_new_key)).cast("decimal(38,0)")
    row = changes.agg(
        F.count(F.when(sk.isNull(), 1)).alias("null_sks"),
        F.count(F.when(is_new, 1)).alias("new_keys"),
        F.min(F.when(is_new, sk)).alias("low"),
        F.max(F.when(is_new, sk)).alias("high"),
        F.sum(F.when(is_new, offset)).alias("s1"),
        F.sum(F.when(is_new, offset * offset)).alias("s2")).first()
    if row["null_sks"]:
        raise DuplicateKeyError(f"{dim.name}: a member has no surrogate key")
    n = added
    expected = (n * (n - 1) // 2, (n - 1) * n * (2 * n - 1) // 6)
    dense = row["new_keys"] == n and (n == 0 or (
        row["low"] == first_new_key and row["high"] == first_new_key + n - 1
        and row["s1"] == expected[0] and row["s2"] == expected[1]))
    if not dense:
        raise DuplicateKeyError(f"{dim.name}: new keys repeat or leave gaps after the stored maximum")


def update_dimension(stored: DataFrame, stats: dict, by_batch: DataFrame,
                     dim: Dimension, size: int | None = None) -> DimensionUpdate:
    """Plan the dimension after some batches, with the counts a load records.

    ``by_batch`` has one row per natural key and ``batch_no`` with the attributes.
    ``stats`` holds the stored table's recorded ``rows`` and ``max_key``; without
    ``max_key`` the maximum is read from the table.  ``size`` is the row count of
    ``by_batch``, if known: few members are then handled in few tasks.
    """
    stored = stored.select(*dim.columns)
    rows = int(stats.get("rows", 0))
    if rows:  # a repeated stored key would make the merge drop or double members
        assert_unique(stored, [dim.natural_key], dim.name)
        assert_unique(stored, [dim.surrogate_key], dim.name)
    max_key = stats.get("max_key")
    start = int(max_key) + 1 if max_key is not None else next_key(stored, dim.surrogate_key)
    members = latest(by_batch, [dim.natural_key], dim.attribute_names)
    stored_side = stored.select(dim.natural_key, dim.surrogate_key,
                                *[F.col(a).alias(f"_stored_{a}") for a in dim.attribute_names])
    take = tuple(f"_stored_{a}" for a in dim.attribute_names)
    matched = match_members(members, stored_side, dim.natural_key, dim.surrogate_key, take)
    if size is not None:
        matched = matched.coalesce(partitions_for(matched.sparkSession, size))
    matched = matched.persist(StorageLevel.MEMORY_AND_DISK)
    fresh = new_members(matched, dim.surrogate_key).select(dim.natural_key, *dim.attribute_names,
                                                           "first_batch")
    existing = existing_members(matched, dim.surrogate_key)
    changed = existing.where(_attributes_differ(dim)).select(*dim.columns)
    counts = matched.agg(
        F.count(F.when(F.col(dim.surrogate_key).isNull(), 1)).alias("added"),
        F.count(F.when(F.col(dim.surrogate_key).isNotNull() & _attributes_differ(dim), 1))
        .alias("changed")).first()
    added, n_changed = counts["added"], counts["changed"]
    if added == 0 and n_changed == 0:
        matched.unpersist()
        return DimensionUpdate(None, 0, 0, rows, start - 1)
    parts = [changed]
    if added:
        parts.append(surrogate_keys(fresh, dim.natural_key, dim.surrogate_key, start,
                                    partitions_for(fresh.sparkSession, added), after=("first_batch",)).select(*dim.columns))
    changes = parts[0] if len(parts) == 1 else union_members(*parts)
    check_change_set(changes, dim, start, added)
    table = scd1_upsert(stored, changes, dim.surrogate_key) if rows else changes
    return DimensionUpdate(table, added, n_changed, rows + added, start - 1 + added, matched)
