"""The star with full name history (type 2) for branches and dealers.

A member has one dimension row for each name it carried, with the batches in
which that name held.  A fact row points to the names that held after the batch
that last wrote it, so a later rename leaves older sales as they were.  Keys are
dense and ordered by first batch, so further batches only add keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.model import DIM_BRANCH, DIM_DEALER, Dimension
from lakestar.operators.keys import surrogate_keys
from lakestar.operators.lookup import by_size, lookup
from lakestar.operators.members import latest
from lakestar.plans.fact import UnresolvedKeyError
from lakestar.plans.history import grain_history
from lakestar.plans.warehouse import Commit, Warehouse

NAMED_FACT = "fact_sales_named"
#: Dimensions with name history: their kind in ``member_history`` and the version's key.
NAMED = ((DIM_BRANCH, "branch", "branch_name_key"), (DIM_DEALER, "dealer", "dealer_name_key"))


def versions_table(dim: Dimension) -> str:
    return f"{dim.name}_names"


def name_versions(names: DataFrame, dim: Dimension, key: str) -> DataFrame:
    """One row per member and name, valid from ``from_batch`` until before ``until_batch`` (NULL: still).

    ``names`` has ``natural_key``, ``batch_no`` and ``name`` for each change.
    """
    following = F.lead("batch_no").over(Window.partitionBy("natural_key").orderBy("batch_no"))
    versions = names.select(F.col("natural_key").alias(dim.natural_key), F.col("name").alias(dim.attribute_names[0]),
                            F.col("batch_no").alias("from_batch"), following.alias("until_batch"))
    return surrogate_keys(versions, dim.natural_key, key, 1, after=("from_batch",))


def with_version(rows: DataFrame, versions: DataFrame, dim: Dimension, key: str) -> DataFrame:
    """Add the key of the version that held after each row's ``batch_no``; NULL if there is none.

    ``versions`` has the member's key in the dimension, by which the rows refer to it.
    """
    held = versions.select(F.col(dim.surrogate_key).alias("_member"), "from_batch", "until_batch", key)
    at = F.col("batch_no")
    within = (at >= F.col("from_batch")) & (F.col("until_batch").isNull() | (at < F.col("until_batch")))
    return rows.join(held, (rows[dim.surrogate_key] == held["_member"]) & within, "left").drop(
        "_member", "from_batch", "until_batch")


def load_named_star(wh: Warehouse, names: DataFrame) -> Commit:
    """Write the name versions, then the fact that points to them, and publish both.

    ``names`` are the changes of :func:`lakestar.plans.insights.member_history`
    over all applied batches.  Without a new batch since the last such load,
    nothing is written.
    """
    state = wh.state()
    if state.current.batch.get("stage") == "names":
        return state.current
    version, fact = state.version + 1, wh.star.fact
    others = [d.surrogate_key for d in wh.star.dimensions if d not in (DIM_BRANCH, DIM_DEALER)]
    measures = fact.columns[:-len(fact.keys)]
    rows = latest(grain_history(wh, state), fact.keys, [*measures, "batch_no"])
    folders, names_of, stats = {}, {}, {}
    for dim, kind, key in NAMED:
        versions = name_versions(names.where(F.col("dimension") == kind), dim, key)
        folders[versions_table(dim)] = path = wh.write_version(versions, versions_table(dim), version)
        versions = wh.spark.read.parquet(path)
        stats[versions_table(dim)] = {"rows": versions.count()}
        names_of[versions_table(dim)] = lookup(versions, wh.read(dim.name, state), dim.natural_key, dim.natural_key,
                                               [dim.surrogate_key])
    names_of = by_size(names_of, {name: found["rows"] for name, found in stats.items()})
    for dim, _, key in NAMED:
        rows = with_version(rows, names_of[versions_table(dim)], dim, key)
    keys = [key for _, _, key in NAMED]
    folders[NAMED_FACT] = path = wh.write_version(rows.select(*keys, *others, "batch_no", *measures), NAMED_FACT, version)
    if not wh.spark.read.parquet(path).where(" or ".join(f"{key} is null" for key in keys)).isEmpty():
        raise UnresolvedKeyError(f"{NAMED_FACT}: a sale refers to a member without a name version")
    return wh.commit(version, folders, {"stage": "names"}, stats)


def named_fact_rows(wh: Warehouse) -> DataFrame:
    """Each fact row with its natural keys, the names it points to and the batch that last wrote it."""
    fact, state = wh.star.fact, wh.state()
    rows = wh.read(NAMED_FACT, state)
    taken = {versions_table(dim): (key, [dim.natural_key, *dim.attribute_names]) for dim, _, key in NAMED}
    taken |= {dim.name: (dim.surrogate_key, [dim.natural_key]) for dim in wh.star.dimensions
              if dim.surrogate_key in rows.columns}
    tables = by_size({name: wh.read(name, state) for name in taken},
                     {name: wh.table_stats(name, state)["rows"] for name in taken})
    for name in reversed(tables):
        key, columns = taken[name]
        rows = lookup(rows, tables[name], key, key, columns, null_safe=False)
    return rows.select(*fact.natural_keys, "BranchName", "DealerName", "batch_no", *fact.columns[:-len(fact.keys)])
