"""Bronze to silver: add the model category and revenue per unit.

Silver keeps every bronze row as it is (repeats included, nothing cleaned or
trimmed) and adds two columns in one projection: ``Model_Category``, a copy of
the whole ``Model_ID``, and ``RevPerUnit``, revenue divided by units as a double
(NULL on NULL or zero units, never an error).  It is map-only: no shuffle, and
the write parallelism equals the scan's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.scalar import cast_column, revenue_per_unit, split_prefix
from lakestar.model import BRONZE_NAMES, SILVER_NAMES
from lakestar.sources.files import parquet_overwrite


def silver_sales(bronze: DataFrame, *tags: str) -> DataFrame:
    """The silver projection of bronze rows; the columns ``tags`` are carried along."""
    return bronze.select(*tags, *BRONZE_NAMES,
                         F.col("Model_ID").alias("Model_Category"),
                         revenue_per_unit("Revenue", "Units_Sold").alias("RevPerUnit"))


def build_silver(spark: SparkSession, bronze: DataFrame, path: str, *tags: str) -> DataFrame:
    """Replace the silver folder at ``path`` and read it back by path."""
    parquet_overwrite(silver_sales(bronze, *tags), path)
    return spark.read.parquet(path).select(*SILVER_NAMES, *tags)


def with_model_prefix(df: DataFrame) -> DataFrame:
    """Add ``Model``, the make prefix of ``Model_ID`` (text before the first dash)."""
    return df.withColumn("Model", split_prefix("Model_ID"))


def year_as_text(silver: DataFrame) -> DataFrame:
    """Silver rows with ``Year`` as its decimal text; a view, silver keeps the int."""
    return silver.withColumn("Year", cast_column("Year", "string"))


# SQL (DuckDB, over the view ``bronze_sales``) stating what the
# silver projection and its two views return; the tests compare with it.
SILVER_ROWS_SQL = """
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year,
       BranchName, DealerName, Product_Name, Model_ID AS Model_Category,
       CAST(Revenue AS DOUBLE) / NULLIF(Units_Sold, 0) AS RevPerUnit
FROM bronze_sales
"""

MODEL_PREFIX_SQL = """
SELECT Model_ID, split_part(Model_ID, '-', 1) AS Model FROM bronze_sales
"""

YEAR_AS_TEXT_SQL = """
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month,
       CAST(Year AS VARCHAR) AS Year, BranchName, DealerName, Product_Name,
       Model_ID AS Model_Category, CAST(Revenue AS DOUBLE) / NULLIF(Units_Sold, 0) AS RevPerUnit
FROM bronze_sales
"""
