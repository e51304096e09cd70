"""Reading and writing Parquet folders and CSV batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestar.model import BRONZE_DDL


def parquet_scan(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet with the schema in its footers; filters and projections
    applied later are pushed into the scan by the optimizer."""
    return spark.read.parquet(*paths)


def sql_path_scan(spark: SparkSession, sql: str, **paths: str) -> DataFrame:
    """Run SQL over Parquet files without registering a table.

    Each ``{name}`` in ``sql`` becomes ``parquet.`path```, e.g.
    ``sql_path_scan(spark, "SELECT * FROM {silver}", silver=path)``.
    """
    quoted = {name: f"parquet.`{path}`" for name, path in paths.items()}
    return spark.sql(sql.format(**quoted))


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with ``df``.

    ``df`` must not read ``path`` itself: Spark deletes the folder before the
    query runs.  Callers that rewrite their own input write a new folder instead.
    """
    df.write.mode("overwrite").parquet(path)


def csv_ingest(spark: SparkSession, path: str, schema: str = BRONZE_DDL) -> DataFrame:
    """Read CSV sales files with a header and the declared bronze schema.

    The schema is declared, never inferred; quoted fields may hold commas and
    doubled quotes.  For line-level validation of landed files see
    ``lakestar.sources.increments``.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the session's default parallelism.

    A small input file arrives as one partition; row-independent work on it
    (such as parsing lines) would then run in one task.  Inputs that already
    have enough partitions are returned as they are, with no shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
