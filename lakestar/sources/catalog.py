"""Named tables in the session catalog, stored as external Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def layer_schemas(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Create the silver and gold namespaces ``<prefix>_silver`` and
    ``<prefix>_gold`` if they are missing; safe to rerun."""
    silver, gold = f"{prefix}_silver", f"{prefix}_gold"
    for name in (silver, gold):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")
    return silver, gold


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_scan(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a named table, whole or projected to ``columns``."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Point the name ``name`` at the Parquet folder ``path``.

    A new name becomes an external table; an existing one is repointed, so the
    previous folder stays intact until the caller removes it.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.catalog.createTable(name, path=path, source="parquet")


def table_create(spark: SparkSession, df: DataFrame, name: str, path: str) -> None:
    """First load: write ``df`` at ``path`` and register ``name`` for it."""
    df.write.mode("errorifexists").parquet(path)
    register_table(spark, name, path)


def empty_like(df: DataFrame, columns: list[str], surrogate_key: str) -> DataFrame:
    """A zero-row relation with ``columns`` of ``df`` and a bigint key column.

    The optimizer folds it into an empty local relation, so one code path can
    treat a first load as an upsert into an empty table.
    """
    return df.select(*columns, F.lit(None).cast("bigint").alias(surrogate_key)).limit(0)


def table_or_empty(spark: SparkSession, name: str, like: DataFrame,
                   columns: list[str], surrogate_key: str) -> DataFrame:
    """The stored table ``name`` if it exists, else an empty one shaped like it."""
    if spark.catalog.tableExists(name):
        return spark.table(name).select(*columns, surrogate_key)
    return empty_like(like, columns, surrogate_key)
