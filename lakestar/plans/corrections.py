"""Correcting batches that the star already holds.

A file can be withdrawn, or quarantined lines of it repaired, long after later
files were applied.  Both change what one batch brought.  Since the history
(:mod:`lakestar.plans.history`) knows what every batch brought, only the grains
and members that the change touches are worked out anew, from the last remaining
batch that holds them; all other stored rows stay as they are.  A correction is
published by one commit, which also records it, so that doing it again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.model import BRONZE_NAMES, Dimension
from lakestar.operators.members import ON_CONFLICT_GREATEST, latest
from lakestar.operators.merge import fact_upsert
from lakestar.plans.history import BATCHES_TABLE, grain_history, member_names, members_table
from lakestar.plans.landing import REPAIRED_TABLE, ledger, numbered_files, quarantined
from lakestar.plans.silver import silver_sales
from lakestar.plans.star import write_dimensions, write_grains, write_members
from lakestar.plans.warehouse import Commit, StarState, Warehouse
from lakestar.sources.increments import REASON_NUMBER, classify_lines


def _touched(history: DataFrame, by: DataFrame, key: str) -> DataFrame:
    """The members of ``history`` whose natural key (NULL-safe) is in ``by``."""
    keys = by.select(F.col(key).alias("_touched")).distinct()
    return history.join(keys, history[key].eqNullSafe(keys["_touched"]), "left_semi")


def _without_batch(stored: DataFrame, history: DataFrame, dim: Dimension, batch_no: int) -> DataFrame:
    """The dimension as if the batch had never been loaded; remaining members keep their keys."""
    gone = history.where(F.col("batch_no") == batch_no)
    rest = latest(_touched(history.where(F.col("batch_no") != batch_no), gone, dim.natural_key),
                  [dim.natural_key], dim.attribute_names).withColumnRenamed(dim.natural_key, "_rest")
    touched = _touched(stored, gone, dim.natural_key)
    others = gone.select(F.col(dim.natural_key).alias("_gone"))
    kept = stored.join(others, stored[dim.natural_key].eqNullSafe(others["_gone"]), "left_anti")
    renamed = touched.select(dim.natural_key, dim.surrogate_key).join(
        rest, F.col(dim.natural_key).eqNullSafe(F.col("_rest")))
    return kept.select(*dim.columns).unionByName(renamed.select(*dim.columns))


def withdraw_file(wh: Warehouse, file_name: str) -> Commit:
    """Take every trace of a landed file out of the star, bronze and quarantine.

    The star then reads as if the file had never landed, but no key is issued
    anew.  Its name stays in the ledger, so a redelivery is not loaded again.
    Unknown or already withdrawn names change nothing.
    """
    state = wh.state()
    batch_no = next((e["batch_no"] for e in ledger(wh) if e["file_name"] == file_name), None)
    if batch_no is None:
        return state.current
    fact, version = wh.star.fact, state.version + 1
    measures = fact.columns[:-len(fact.keys)]
    history = grain_history(wh, state)
    gone = history.where(F.col("batch_no") == batch_no).select(*fact.keys)
    rest = latest(history.where(F.col("batch_no") != batch_no).join(gone, fact.keys, "left_semi"),
                  fact.keys, measures)
    kept = wh.read(fact.name, state).join(gone, fact.keys, "left_anti")
    tables = {fact.name: kept.select(*fact.columns).unionByName(rest.select(*fact.columns))}
    for dim in wh.star.dimensions:
        tables[dim.name] = _without_batch(wh.read(dim.name, state), member_names(wh, dim, state), dim, batch_no)
    folders = {name: wh.write_version(df, name, version) for name, df in tables.items()}
    stats = {name: {"rows": wh.spark.read.parquet(path).count()} for name, path in folders.items()}
    for dim in wh.star.dimensions:  # keys of members that left are not given to others
        stats[dim.name]["max_key"] = wh.table_stats(dim.name, state)["max_key"]
    return wh.commit(version, folders, {"stage": "correction", "withdrawn": batch_no, "file_name": file_name}, stats)


def repair_lines(wh: Warehouse) -> Commit:
    """Load quarantined lines whose integers were written like 1,234,567.

    A repaired record belongs to its file's batch: it adds to the batch's other
    rows of its grain and doesn't override what later batches hold.  New members
    get keys after the stored ones.  The repaired lines leave the quarantine.
    """
    state = wh.state()
    version = state.version + 1
    refused = quarantined(wh).where(F.col("reason") == REASON_NUMBER).select("file_id", "line_no", "line")
    repaired = classify_lines(refused, grouped_digits=True).where(F.col("status") == "ok")
    path = wh.write_version(repaired.select("file_id", "line_no", *BRONZE_NAMES), REPAIRED_TABLE, version)
    records = wh.spark.read.parquet(path)
    if records.isEmpty():
        return state.current
    silver = silver_sales(records.join(numbered_files(wh), "file_id"), "batch_no")

    folders = write_members(wh, silver, version, ON_CONFLICT_GREATEST)
    members = {}
    for dim in wh.star.dimensions:
        added = wh.spark.read.parquet(folders[members_table(dim)])
        members[dim.name] = _touched(member_names(wh, dim, state, added), added, dim.natural_key)
    dims, stats, counts = write_dimensions(wh, state, members, version)
    return _publish_repair(wh, state, silver, {**folders, **dims, REPAIRED_TABLE: path}, stats, counts, version)


def _publish_repair(wh: Warehouse, state: StarState, silver: DataFrame, folders: dict[str, str],
                    stats: dict, counts: dict, version: int) -> Commit:
    fact = wh.star.fact
    tables = {**state.tables, **folders}
    grains, _ = write_grains(wh, silver, {d.name: tables[d.name] for d in wh.star.dimensions},
                             {**state.stats, **stats}, version)
    added = wh.spark.read.parquet(grains)
    touched = grain_history(wh, state, added).join(added.select(*fact.keys), fact.keys, "left_semi")
    rows = latest(touched, fact.keys, fact.columns[:-len(fact.keys)]).select(*fact.columns)
    path = wh.write_version(fact_upsert(wh.read(fact.name, state).select(*fact.columns), rows, fact.keys),
                            fact.name, version)
    stats = {**stats, fact.name: {"rows": wh.spark.read.parquet(path).count()}}
    return wh.commit(version, {**folders, BATCHES_TABLE: grains, fact.name: path},
                     {"stage": "correction", "repaired": True, "members": counts}, stats)
