"""What each batch brought to the star: its fact grains and its members.

Every load writes the grains and members of its batches, tagged with their
``batch_no``.  Read together, they tell what any batch added, restated or
renamed, and what the star would be without it, in one scan however many files
were loaded.  Rows of one grain and batch that were written at different times
(such as repaired lines) add up.  What the first batch brought is the first
version of the fact itself, so those grains are not written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.model import Dimension
from lakestar.plans.fact import with_ratio
from lakestar.plans.warehouse import StarState, Warehouse

BATCHES_TABLE = "_batches"


def members_table(dim: Dimension) -> str:
    return f"_members_{dim.name}"


def _written(wh: Warehouse, table: str, state: StarState, ddl: str) -> DataFrame:
    paths = state.written(table)
    rows = wh.spark.read.parquet(*paths) if paths else wh.spark.createDataFrame([], ddl)
    return rows.where(~F.col("batch_no").isin(list(state.withdrawn())))


def grain_history(wh: Warehouse, state: StarState | None = None, *added: DataFrame) -> DataFrame:
    """One row per fact grain and batch: surrogate keys, ``batch_no`` and the measures."""
    fact, state = wh.star.fact, state or wh.state()
    keys = [*fact.keys, "batch_no"]
    rows = _written(wh, BATCHES_TABLE, state, f"{fact.ddl()}, batch_no int").select(*keys, *fact.measures)
    first = next((c for c in state.commits if fact.name in c.tables), None)
    if first is not None and BATCHES_TABLE not in first.tables:
        added = (wh.read(fact.name, first).withColumn("batch_no", F.lit(first.batch["batch_no"])), *added)
    for more in added:
        rows = rows.unionByName(more.select(*rows.columns))
    # Dealt by grain, the rows need no further shuffle to be compared from batch to batch.
    rows = rows.repartition(*fact.keys)
    return with_ratio(rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in fact.measures]), fact)


def member_names(wh: Warehouse, dim: Dimension, state: StarState | None = None,
                 *added: DataFrame) -> DataFrame:
    """One row per natural key and batch, with the attributes that the batch gave it."""
    keys = [dim.natural_key, "batch_no"]
    ddl = ", ".join([f"{c} string" for c in (dim.natural_key, *dim.attributes)] + ["batch_no int"])
    rows = _written(wh, members_table(dim), state or wh.state(), ddl).select(*keys, *dim.attributes)
    for more in added:
        rows = rows.unionByName(more.select(*rows.columns))
    if not dim.attributes:
        return rows.distinct()
    return rows.groupBy(*keys).agg(*[F.max(a).alias(a) for a in dim.attributes])
