"""Dense surrogate keys that do not depend on partitioning.

New members get the keys ``start, start + 1, ...`` in ascending code-point order
of the natural key, NULL first.  A window without a partition would rank every
member in one task, so the ranking is done in three distributed steps:

1. range-partition the members by natural key and sort within partitions;
2. number the rows of each partition (``monotonically_increasing_id`` holds the
   partition in its upper bits and the row position in the lower 33 bits);
3. add to each row the number of members in all earlier partitions, from a
   table with one row per partition.

Range bounds come from sampling, so step 1 is checkpointed to the shared
checkpoint folder: every later use sees the same partitions even if an executor
is lost and work is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.session import checkpoint_dir

_ROW_BITS = 33
_MEMBERS_PER_TASK = 100_000


def partitions_for(spark: SparkSession, members: int) -> int:
    """How many partitions suit ``members`` rows: as many as a shuffle has, or fewer if they are few."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + members // _MEMBERS_PER_TASK)


def next_key(dim: DataFrame, surrogate_key: str) -> int:
    """First free key: the stored maximum plus one, or 1 for an empty table."""
    row = dim.agg(F.coalesce(F.max(surrogate_key), F.lit(0)).alias("m")).first()
    return int(row["m"]) + 1


def surrogate_keys(members: DataFrame, natural_key: str, surrogate_key: str,
                   start: int, partitions: int | None = None,
                   after: tuple[str, ...] = ()) -> DataFrame:
    """Give each row of ``members`` (unique on ``natural_key``) a dense key from ``start``.

    Keys ascend by the columns ``after``, if any, and then by natural key.

    The result does not depend on how ``members`` is partitioned, so reruns and
    other engines agree on every key.
    """
    order = [*map(F.col, after), F.col(natural_key).asc_nulls_first()]
    spark = members.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (members.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_rid", F.monotonically_increasing_id()))
    numbered = numbered.checkpoint(eager=True)
    numbered = numbered.select(
        "*",
        F.shiftright(F.col("_rid"), _ROW_BITS).alias("_part"),
        (F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("_pos"))
    # One row per partition: a bounded table, ranked in one task and broadcast.
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    keyed = numbered.join(F.broadcast(offsets), "_part")
    key = F.lit(start) + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos")
    return keyed.select(*members.columns, key.cast("bigint").alias(surrogate_key))
