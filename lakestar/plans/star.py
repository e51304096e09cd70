"""Loading batches into the star: dimensions first, then the fact, then publish.

``load_batches`` takes silver rows tagged with their ``batch_no`` and applies all
their batches in one pass, with the result of loading them one by one:

1. each dimension is upserted (type 1).  A member takes the attributes of its
   last batch; new keys are ordered by first batch, then by natural key.  The
   change set is checked for repeated keys before a new version folder is
   written, and a dimension the batches do not change keeps its folder;
2. the batches' grains resolve their keys against those new dimension versions,
   read by name; a key that does not resolve stops the load before the fact or
   anything else is published;
   A first load of one batch writes these rows as the fact itself;
3. for each grain the measures of its last batch replace the stored ones
   (replaced, not added) in a new fact version.  So the fact is written once,
   however many batches wait;
4. one commit publishes all five tables together, with their row counts and
   maximum keys, which later loads use instead of scanning the tables.

With ``atomic=False`` the dimensions are published in a commit of their own
before the fact is built, as the per-table notebooks of a classic warehouse do;
a stop between the two commits is repaired by loading the batches again, which
finds their members already keyed and changes nothing in the dimensions.

Every written folder is new, so a failed load never damages the published star.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.model import SILVER_NAMES
from lakestar.operators.lookup import by_size
from lakestar.operators.members import ON_CONFLICT_GREATEST, batch_members, latest
from lakestar.operators.merge import fact_upsert
from lakestar.plans.dimension import update_dimension
from lakestar.plans.fact import batch_fact_rows, check_resolved, fact_with_natural_keys, with_ratio
from lakestar.plans.history import BATCHES_TABLE, members_table
from lakestar.plans.silver import build_silver
from lakestar.plans.warehouse import Commit, ConcurrentCommitError, StarState, Warehouse
from lakestar.sources.catalog import table_scan


class LoadStopped(RuntimeError):
    """Raised by ``stop_after_dims`` to interrupt a load between its dimension
    and fact writes."""


def write_dimensions(wh: Warehouse, state: StarState, members: dict[str, DataFrame],
                     version: int) -> tuple[dict, dict, dict]:
    """Upsert every dimension; returns written folders, their stats and counts.

    ``members`` has the attributes by natural key and ``batch_no`` for each
    dimension.  The dimensions do not depend on each other, so their jobs are
    submitted concurrently and share the cluster.  A dimension that does not
    change keeps its published folder.
    """
    def one(dim):
        update = update_dimension(wh.read(dim.name, state), wh.table_stats(dim.name, state),
                                  members[dim.name], dim, members[dim.name].count())
        if update.table is None:
            return dim.name, None, update
        try:
            return dim.name, wh.write_version(update.table, dim.name, version), update
        finally:
            update.release()

    written, stats, counts = {}, {}, {}
    with ThreadPoolExecutor(max_workers=len(wh.star.dimensions)) as pool:
        for name, path, update in pool.map(one, wh.star.dimensions):
            counts[name] = {"added": update.added, "changed": update.changed}
            if path is not None:
                written[name] = path
                stats[name] = {"rows": update.rows, "max_key": update.max_key}
    return written, stats, counts


def write_members(wh: Warehouse, silver: DataFrame, version: int, on_conflict: str) -> dict[str, str]:
    """Write the members that each batch of ``silver`` holds; returns the folders."""
    def one(dim):
        members = batch_members(silver, dim, on_conflict, by=("batch_no",))
        return members_table(dim), wh.write_version(members, members_table(dim), version)

    with ThreadPoolExecutor(max_workers=len(wh.star.dimensions)) as pool:
        return dict(pool.map(one, wh.star.dimensions))


def write_grains(wh: Warehouse, silver: DataFrame, dims: dict[str, str], stats: dict[str, dict], version: int,
                 first: bool = False) -> tuple[str, int]:
    """Write the fact rows that each batch of ``silver`` holds, with keys from the
    dimensions' folders ``dims``, read by name; returns the folder and its row count.
    ``stats`` has the recorded row counts of the dimensions.

    With ``first``, ``silver`` is the one batch of an empty star, and the folder is
    the fact's first version.
    """
    fact = wh.star.fact
    with wh.named_versions(dims) as names:
        tables = {d.name: table_scan(wh.spark, names[d.name]) for d in wh.star.dimensions}
        tables = by_size(tables, {name: stats[name]["rows"] for name in tables})
        if first:
            rows = with_ratio(batch_fact_rows(silver, tables, fact), fact).select(*fact.columns)
            path = wh.write_version(rows, fact.name, version)
        else:
            path = wh.write_version(batch_fact_rows(silver, tables, fact, by=("batch_no",)), BATCHES_TABLE, version)
    return path, check_resolved(wh.spark.read.parquet(path), fact)


def load_batch(wh: Warehouse, silver: DataFrame, batch: dict, **options) -> Commit:
    """Apply one batch of silver rows; see :func:`load_batches`."""
    return load_batches(wh, silver.withColumn("batch_no", F.lit(batch["batch_no"])), [batch], **options)


def load_batches(wh: Warehouse, silver: DataFrame, batches: list[dict], *, atomic: bool = True,
                 stop_after_dims: bool = False, on_conflict: str = ON_CONFLICT_GREATEST,
                 retries: int = 3) -> Commit:
    """Apply the batches of silver rows to the star and publish the result.

    ``silver`` has the silver columns and ``batch_no``.  ``batches`` describes
    each batch in the commit (``batch_no``, ``file_name``, ``file_id``), in the
    order in which they apply.  If another load publishes first, they are
    rebuilt on top of that load's result, up to ``retries`` times.
    """
    for attempt in range(retries + 1):
        try:
            return _load_once(wh, silver, batches, atomic, stop_after_dims, on_conflict)
        except ConcurrentCommitError:
            if attempt == retries:
                raise
    raise AssertionError("unreachable")


def _load_once(wh: Warehouse, silver: DataFrame, batches: list[dict], atomic: bool,
               stop_after_dims: bool, on_conflict: str) -> Commit:
    spark = wh.spark
    fact = wh.star.fact
    state = wh.state()
    version = state.version + 1
    last_keys = {d.surrogate_key: wh.table_stats(d.name, state).get("max_key") for d in wh.star.dimensions}
    known = {b["batch_no"] for b in state.applied()}
    batch = {**batches[-1], "batches": batches}
    if known.issuperset(b["batch_no"] for b in batches):
        batch["replay"] = True
    silver = silver.select(*SILVER_NAMES, F.col("batch_no").cast("int").alias("batch_no"))
    history = write_members(wh, silver, version, on_conflict)
    dims, dim_stats, counts = write_dimensions(
        wh, state, {d.name: spark.read.parquet(history[members_table(d)]) for d in wh.star.dimensions}, version)
    if not atomic:
        state = wh.commit(version, {**dims, **history}, {**batch, "stage": "dimensions", "members": counts},
                          dim_stats)
        version += 1
    if stop_after_dims:
        raise LoadStopped(f"stopped after the dimensions of batch {batch['batch_no']}")

    current = {**state.tables, **dims}
    for dim in wh.star.dimensions:  # a first load without any rows
        if dim.name not in current:
            current[dim.name] = dims[dim.name] = wh.write_version(wh.read(dim.name, state), dim.name, version)
            dim_stats[dim.name] = {"rows": 0, "max_key": 0}
    first = fact.name not in state.tables and len(batches) == 1
    grains, n_grains = write_grains(wh, silver, {d.name: current[d.name] for d in wh.star.dimensions},
                                    {**state.stats, **dim_stats}, version, first)
    written = fact.name if first else BATCHES_TABLE
    new_tables = {**(dims | history if atomic else {}), written: grains}
    new_stats = {**(dim_stats if atomic else {}), written: {"rows": n_grains}}
    if not first:
        rows = spark.read.parquet(grains)
        if len(batches) > 1:
            rows = latest(rows, fact.keys, list(fact.measures))
        stored = wh.read(fact.name, state).select(*fact.measures, *fact.keys)
        if dims or not _already_stored(stored, rows, fact):
            merged = fact_upsert(stored, rows, fact.keys, {k: last for k, last in last_keys.items() if last is not None})
            fact_path = wh.write_version(with_ratio(merged, fact).select(*fact.columns), fact.name, version)
            new_tables[fact.name] = fact_path
            new_stats[fact.name] = {"rows": spark.read.parquet(fact_path).count()}
    return wh.commit(version, new_tables, {**batch, "stage": "complete", "members": counts},
                     new_stats)


def _already_stored(stored: DataFrame, batch_rows: DataFrame, fact) -> bool:
    """True if every batch row equals a stored row (keys and measures, NULL-safe).

    Asked only when no dimension changed, as for a replayed batch; then the
    fact is not rewritten.
    """
    side = batch_rows.select(*fact.measures, *fact.keys)
    same = F.lit(True)
    for m in fact.measures:
        same = same & stored[m].eqNullSafe(side[m])
    cond = [stored[k] == side[k] for k in fact.keys]
    return side.join(stored, [*cond, same], "left_anti").isEmpty()


def first_load(wh: Warehouse, bronze: DataFrame, **options) -> Commit:
    """Bronze through silver, the four dimensions and the fact, into an empty or
    existing warehouse.  Writes the silver folder and reads it back by path."""
    silver = build_silver(wh.spark, bronze, wh.silver_path)
    return load_batch(wh, silver, {"batch_no": 0, "file_name": None, "file_id": None},
                      **options)


def star_fact_rows(wh: Warehouse, state: StarState | Commit | None = None) -> DataFrame:
    """The stored fact with natural keys beside the surrogate keys."""
    fact = wh.star.fact
    state = state if state is not None else wh.state()
    return fact_with_natural_keys(wh.read(fact.name, state), wh.dimensions(state), fact)


def load_dimension(wh: Warehouse, silver: DataFrame, dim, *,
                   on_conflict: str = ON_CONFLICT_GREATEST, retries: int = 3,
                   batch: dict | None = None) -> Commit:
    """Load one dimension on its own (first load or type-1 upsert) and publish it.

    If another load publishes first, this one is rebuilt on the new version,
    up to ``retries`` times; ``batch`` is recorded in the commit.
    """
    for attempt in range(retries + 1):
        state = wh.state()
        version = state.version + 1
        stored = wh.read(dim.name, state, ddl=dim.ddl())
        members = batch_members(silver, dim, on_conflict).withColumn("batch_no", F.lit(0))
        update = update_dimension(stored, wh.table_stats(dim.name, state), members, dim)
        if update.table is None:
            return state.current
        try:
            path = wh.write_version(update.table, dim.name, version)
        finally:
            update.release()
        try:
            return wh.commit(version, {dim.name: path},
                             {**(batch or {}), "stage": "dimension", "table": dim.name},
                             {dim.name: {"rows": update.rows, "max_key": update.max_key}})
        except ConcurrentCommitError:
            if attempt == retries:
                raise
    raise AssertionError("unreachable")
