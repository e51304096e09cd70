"""Key lookups against tables that are unique on the key, such as dimensions.

A lookup is one plain left join at every size.  ``by_size`` marks the tables that
are small enough to be sent to every executor, so that the looking-up rows stay
where they are.  For the others, adaptive execution splits the partitions of
keys that hold a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: How many rows the tables that are sent to every executor may have together, by estimate 500 MB.
BROADCAST_ROWS = 4_000_000


def by_size(tables: dict[str, DataFrame], rows: dict[str, int]) -> dict[str, DataFrame]:
    """``tables`` from the smallest to the largest, the small ones marked for broadcast.

    ``rows`` has their row counts.  Lookups that swap text for numbers take the
    tables in this order, so that only numbers are left when rows must be
    shuffled; lookups that add text take them in reverse.
    """
    found, total = {}, 0
    for name in sorted(tables, key=rows.__getitem__):
        total += rows[name]
        found[name] = F.broadcast(tables[name]) if total <= BROADCAST_ROWS else tables[name]
    return found


def lookup(left: DataFrame, table: DataFrame, left_key: str, table_key: str,
           take: list, null_safe: bool = True) -> DataFrame:
    """Add the columns ``take`` of ``table`` to ``left`` by key equality.

    ``table`` must be unique on ``table_key``; a miss keeps the row with NULLs,
    so the row count of ``left`` is preserved.  Keys match NULL-safely (a NULL
    key is a member) unless ``null_safe`` is off, as for surrogate keys, which
    are never NULL.
    """
    right = table.select(F.col(table_key).alias("_lk"), *take)
    a, b = left[left_key], right["_lk"]
    return left.join(right, a.eqNullSafe(b) if null_safe else a == b, "left").drop("_lk")
