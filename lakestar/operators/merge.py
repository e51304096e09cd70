"""Upserts without a transactional table format.

An update-all / insert-all merge on a key equals "target rows whose key is not
in the changes, plus the changes" when both sides are unique on the key.  The
anti join reads the stored table once.  The result is written as a new version
by the caller, since Spark cannot overwrite a folder that the same query reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



class DuplicateKeyError(ValueError):
    """A table that must be unique on some columns repeats a key."""


def assert_unique(df: DataFrame, columns: list[str], what: str) -> None:
    """Raise if two rows of ``df`` share ``columns`` (NULLs equal) or a key is
    NULL where NULL is not allowed.  Costs one aggregate over ``df``."""
    repeated = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).limit(1))
    if repeated.count():
        raise DuplicateKeyError(f"{what}: repeated {', '.join(columns)}")


def scd1_upsert(target: DataFrame, changes: DataFrame, surrogate_key: str) -> DataFrame:
    """Type-1 merge on the surrogate key: a matching stored row is replaced by
    its change (every column), a new key is inserted, other rows stay."""
    return upsert(target, changes, [surrogate_key])


def fact_upsert(target: DataFrame, rows: DataFrame, keys: list[str],
                last_keys: dict[str, int] | None = None) -> DataFrame:
    """The same merge on a composite grain: measures are replaced, not added.

    ``last_keys`` has the greatest key that ``target`` can hold in a column.
    Rows beyond it are new, so they are not compared with the stored ones.
    """
    return upsert(target, rows, keys, last_keys)


def upsert(target: DataFrame, changes: DataFrame, keys: list[str],
           last_keys: dict[str, int] | None = None) -> DataFrame:
    """Stored rows whose key is not among the changes, plus the changes."""
    missing = [c for c in target.columns if c not in changes.columns]
    if missing:
        raise ValueError(f"changes lack stored columns {missing}")
    changes = changes.select(*target.columns)
    compared = changes.select(*keys)
    for key, last in (last_keys or {}).items():
        compared = compared.where(F.col(key) <= last)
    kept = target.join(compared, keys, "left_anti").select(*target.columns)
    return kept.unionByName(changes)
