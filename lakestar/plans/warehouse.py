"""Where the layers live, and how a new state of the star is published.

Layout below the warehouse root::

    silver/                         silver of the whole bronze, replaced per build
    batches/<tag>/silver/           silver of one applied batch
    gold/<table>/v<N>-<id>/         one written version of a gold table
    gold/_batches/v<N>-<id>/        the fact rows each batch of a load brought
    gold/_members_<table>/v<N>-<id>/  the members each batch of a load brought
    gold/_repaired/v<N>-<id>/       quarantined lines that were repaired
    gold/_commits/<N>.json          the star as of version N: table -> folder

A load writes every table it changes into fresh folders that no reader knows
yet, checks them, and then creates the next commit file.  Creation is exclusive,
so the star moves from one version to the next in a single step: readers never
see a fact without its members or half of a batch, a failed or stopped load
leaves the last good version readable, and of two concurrent loads only one can
take a version number (the other rebuilds on top of it).  Written folders are
never deleted by the loads; old versions remain available for audits.

Table names in the session catalog (``<namespace>_gold.<table>``) are pointed at
the current folders after each commit; the commit files, not the catalog, are
the durable record, so a new session can register them again with
:meth:`Warehouse.register`.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakestar.model import CAR_SALES, Star
from lakestar.operators.lookup import by_size
from lakestar.sources import fs
from lakestar.sources.catalog import layer_schemas, register_table


class ConcurrentCommitError(RuntimeError):
    """Another load published the version this load was about to publish."""


@dataclass
class Commit:
    version: int
    tables: dict[str, str]
    batch: dict = field(default_factory=dict)
    stats: dict[str, dict] = field(default_factory=dict)


@dataclass
class StarState:
    """The commits of a warehouse, oldest first; the last one is current."""

    commits: list[Commit]

    @property
    def current(self) -> Commit:
        return self.commits[-1] if self.commits else Commit(0, {}, {})

    @property
    def version(self) -> int:
        return self.current.version

    @property
    def tables(self) -> dict[str, str]:
        return self.current.tables

    @property
    def stats(self) -> dict[str, dict]:
        return self.current.stats

    def applied(self) -> list[dict]:
        """Batches whose fact was published, in application order."""
        return [b for c in self.commits
                if c.batch.get("stage") == "complete" and not c.batch.get("replay")
                for b in c.batch.get("batches", [c.batch])]

    def withdrawn(self) -> dict[int, str]:
        """Batches taken back out of the star: their numbers and file names."""
        return {c.batch["withdrawn"]: c.batch["file_name"] for c in self.commits
                if "withdrawn" in c.batch}

    def written(self, table: str) -> list[str]:
        """The folders of ``table`` from all commits but replays, oldest first."""
        found, before = [], None
        for commit in self.commits:
            path = commit.tables.get(table)
            if path not in (None, before) and not commit.batch.get("replay"):
                found.append(path)
            before = path
        return found

    def applied_files(self) -> set[str]:
        return {b["file_name"] for b in self.applied() if b.get("file_name")}


class Warehouse:
    """A bronze/silver/gold warehouse for one star under one root folder."""

    def __init__(self, spark: SparkSession, root: str, star: Star = CAR_SALES,
                 namespace: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.star = star
        digest = hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:10]
        self.namespace = namespace or f"lakestar_{digest}"
        self._seen: dict[str, Commit] = {}
        self._markers: dict[str, dict] = {}

    # folders -------------------------------------------------------------
    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver"

    def batch_silver_path(self, tag: str) -> str:
        return f"{self.root}/batches/{tag}/silver"

    @property
    def bronze_landed_path(self) -> str:
        return f"{self.root}/bronze/landed"

    @property
    def bronze_ledger_path(self) -> str:
        return f"{self.root}/bronze/_ledger"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/gold/_commits"

    def new_version_path(self, table: str, version: int) -> str:
        return f"{self.root}/gold/{table}/v{version:06d}-{uuid.uuid4().hex[:8]}"

    # state ---------------------------------------------------------------
    def state(self) -> StarState:
        """All commits, read from the commit folder.

        Names are listed on every call, so commits of other writers are seen;
        a commit file never changes once created, so each is parsed only once.
        """
        commits = []
        for name in fs.list_names(self.spark, self.commits_path):
            if not name.endswith(".json"):
                continue
            if name not in self._seen:
                data = json.loads(fs.read_text(self.spark, f"{self.commits_path}/{name}"))
                self._seen[name] = Commit(data["version"], data["tables"],
                                          data.get("batch", {}), data.get("stats", {}))
            commits.append(self._seen[name])
        commits.sort(key=lambda c: c.version)
        return StarState(commits)

    def markers(self, folder: str) -> list[dict]:
        """The JSON marker files of ``folder`` (created once, never changed)."""
        found = []
        for name in fs.list_names(self.spark, folder):
            if not name.endswith(".json"):
                continue
            key = f"{folder}/{name}"
            if key not in self._markers:
                self._markers[key] = json.loads(fs.read_text(self.spark, key))
            found.append(self._markers[key])
        return found

    def commit(self, version: int, tables: dict[str, str], batch: dict,
               stats: dict[str, dict] | None = None) -> Commit:
        """Publish ``tables`` (merged over the current ones) as ``version``.

        ``stats`` records facts about the written tables (``rows``, ``max_key``)
        that later loads use instead of scanning: the row count proves a
        dimension small enough to broadcast, the maximum key is where new keys
        start.
        """
        previous = self.state()
        if previous.version != version - 1:
            raise ConcurrentCommitError(
                f"version {version} follows {previous.version}, not {version - 1}")
        merged = {**previous.tables, **tables}
        merged_stats = {k: v for k, v in previous.stats.items() if k not in tables}
        merged_stats.update(stats or {})
        text = json.dumps({"version": version, "tables": merged, "batch": batch,
                           "stats": merged_stats}, sort_keys=True)
        if not fs.create_exclusive(self.spark, f"{self.commits_path}/{version:010d}.json", text):
            raise ConcurrentCommitError(f"version {version} was published by another load")
        self.register(merged)
        return Commit(version, merged, batch, merged_stats)

    # tables --------------------------------------------------------------
    def write_version(self, df: DataFrame, table: str, version: int) -> str:
        path = self.new_version_path(table, version)
        df.write.mode("errorifexists").parquet(path)
        return path

    def read(self, table: str, state: StarState | Commit | None = None,
             ddl: str | None = None) -> DataFrame:
        """A gold table as of ``state`` (default: current); empty if never written."""
        tables = (state.tables if state is not None else self.state().tables)
        if table in tables:
            return self.spark.read.parquet(tables[table])
        if ddl is None:
            ddl = self._ddl(table)
        return self.spark.createDataFrame([], ddl)

    def table_stats(self, table: str, state: StarState | Commit | None = None) -> dict:
        """Recorded ``rows`` and ``max_key`` of a table; counted if not recorded."""
        state = state if state is not None else self.state()
        if table not in state.tables:
            return {"rows": 0, "max_key": 0}
        recorded = state.stats.get(table)
        if recorded is not None:
            return recorded
        return {"rows": self.read(table, state).count()}

    def dimensions(self, state: StarState | Commit | None = None) -> dict[str, DataFrame]:
        """The dimensions as of ``state``, ready for lookups (see ``operators.lookup.by_size``)."""
        state = state if state is not None else self.state()
        names = [d.name for d in self.star.dimensions]
        return by_size({name: self.read(name, state) for name in names},
                       {name: self.table_stats(name, state)["rows"] for name in names})

    def _ddl(self, table: str) -> str:
        if table == self.star.fact.name:
            return self.star.fact.ddl()
        return self.star.dimension(table).ddl()

    def table_name(self, table: str) -> str:
        return f"{self.namespace}_gold.{table}"

    @contextmanager
    def named_versions(self, tables: dict[str, str]) -> Iterator[dict[str, str]]:
        """Catalog names for written folders that are not published yet."""
        layer_schemas(self.spark, self.namespace)
        names = {table: f"{self.table_name(table)}_{path.rsplit('/', 1)[-1].replace('-', '_')}"
                 for table, path in tables.items()}
        try:
            for table, path in tables.items():
                register_table(self.spark, names[table], path)
            yield names
        finally:
            for name in names.values():
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def register(self, tables: dict[str, str] | None = None) -> None:
        """Create the namespaces and point each gold name at its current folder."""
        tables = self.state().tables if tables is None else tables
        layer_schemas(self.spark, self.namespace)
        for table, path in tables.items():
            if table.startswith("_"):
                continue
            register_table(self.spark, self.table_name(table), path)
