"""Data-quality profiles of raw sales, the checks a load depends on.

Each profile is a single pass of aggregates (partial before the shuffle) or a
two-step aggregate whose first step removes repeats, so hot keys and repeated
rows never pile up in one task.  Approximate distinct counts use theta sketches,
which are compact and mergeable: per-partition sketches combine without moving
the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.scalar import iso_day
from lakestar.model import BRONZE_NAMES

# Size of the distinct-count sketches as a power of two.  A theta sketch keeps the
# values' hashes themselves until it is full, so counts below about half its size
# are exact; larger ones have a standard error under 1%.
SKETCH_LG_K = 14


def approx_distinct(column: str) -> F.Column:
    """Estimated number of distinct non-NULL values of ``column``; exact for small numbers."""
    value = F.concat(F.lit("="), F.col(column).cast("string"))  # sketches skip empty strings
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_LG_K)), F.lit(0)).cast("bigint")


NATURAL_KEYS = ("Branch_ID", "Dealer_ID", "Date_ID", "Model_ID")

# Usual form of a Model_ID: letters, a dash, 'M', ASCII digits, nothing else.
MODEL_ID_PATTERN = r"^\p{L}+-M[0-9]+\z"


def null_key_profile(bronze: DataFrame) -> DataFrame:
    """NULL counts of the natural keys and measures, rows missing any natural
    key, and zero-unit rows on the ``Units_Sold`` line."""
    columns = [*NATURAL_KEYS, "Revenue", "Units_Sold"]
    any_key_null = F.lit(False)
    for key in NATURAL_KEYS:
        any_key_null = any_key_null | F.col(key).isNull()
    counts = bronze.agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns],
        F.count(F.when(any_key_null, 1)).alias("any_key"),
        F.count(F.when(F.col("Units_Sold") == 0, 1)).alias("_zero"))
    rows = ", ".join(f"'{c}', `{c}`" for c in [*columns, "any_key"])
    long = counts.selectExpr(f"stack({len(columns) + 1}, {rows}) AS (column_name, null_rows)",
                             "_zero")
    return long.select("column_name", F.col("null_rows").cast("bigint"),
                       F.when(F.col("column_name") == "Units_Sold", F.col("_zero"))
                       .cast("bigint").alias("zero_units"))


def exact_duplicate_rows(bronze: DataFrame) -> DataFrame:
    """Full rows (NULL equal to NULL) that occur more than once, with ``copies``.

    Nearly every row occurs once, so counting before the shuffle would only fill
    each task's memory with its whole input.
    """
    dealt = bronze.select(*BRONZE_NAMES).repartition(*BRONZE_NAMES)
    counted = dealt.groupBy(*BRONZE_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def fact_grain_duplicates(bronze: DataFrame) -> DataFrame:
    """Grains of the four natural keys held by more than one row, with their
    row count, summed measures and number of exact repeats."""
    distinct_rows = bronze.groupBy(*BRONZE_NAMES).agg(F.count(F.lit(1)).alias("_c"))
    grains = distinct_rows.groupBy(*NATURAL_KEYS).agg(
        F.sum("_c").alias("rows"),
        F.sum(F.col("Revenue") * F.col("_c")).alias("revenue"),
        F.sum(F.col("Units_Sold") * F.col("_c")).alias("units"),
        F.count(F.lit(1)).alias("_distinct"))
    return grains.where(F.col("rows") > 1).select(
        *NATURAL_KEYS, "rows", "revenue", "units",
        (F.col("rows") - F.col("_distinct")).alias("exact_repeats"))


def member_name_conflicts(bronze: DataFrame) -> DataFrame:
    """Natural keys with several distinct names (NULL counts as a name), per
    dimension, the names sorted in code-point order with NULL first."""
    parts = []
    for dimension, key, name in (("branch", "Branch_ID", "BranchName"),
                                 ("dealer", "Dealer_ID", "DealerName")):
        pairs = bronze.select(F.col(key).alias("natural_key"), F.col(name).alias("name")).distinct()
        grouped = pairs.groupBy("natural_key").agg(
            F.count(F.lit(1)).alias("n_names"),
            F.array_sort(F.collect_list("name")).alias("_names"),
            F.max(F.col("name").isNull()).alias("_has_null"))
        names = F.when(F.col("_has_null"),
                       F.concat(F.array(F.lit(None).cast("string")), F.col("_names"))) \
            .otherwise(F.col("_names"))
        parts.append(grouped.where(F.col("n_names") > 1).select(
            F.lit(dimension).alias("dimension"), "natural_key", "n_names", names.alias("names")))
    return parts[0].unionByName(parts[1])


def date_id_day_conflicts(bronze: DataFrame) -> DataFrame:
    """Date IDs whose rows carry more than one calendar day."""
    days = (bronze.where(F.col("Date_ID").isNotNull())
            .select("Date_ID", iso_day("Year", "Month", "Day").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    grouped = days.groupBy("Date_ID").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))
    return grouped.where(F.col("n_days") > 1)


def model_id_pattern_violations(bronze: DataFrame) -> DataFrame:
    """Distinct non-NULL Model_IDs not of the usual form, with their row counts."""
    odd = bronze.where(F.col("Model_ID").isNotNull() & ~F.col("Model_ID").rlike(MODEL_ID_PATTERN))
    return odd.groupBy("Model_ID").agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct_dealers_per_branch(bronze: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL dealers per exact branch ID (NULL a group)."""
    return bronze.groupBy("Branch_ID").agg(approx_distinct("Dealer_ID").alias("dealers"))


def approx_column_profile(bronze: DataFrame) -> DataFrame:
    """Per bronze column: row count, exact NULL count, estimated distinct values, in one pass."""
    names = list(bronze.columns)
    stats = bronze.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(names)],
        *[approx_distinct(c).alias(f"_d{i}") for i, c in enumerate(names)])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"),
                 F.col(f"_d{i}").alias("distinct_est")) for i, c in enumerate(names)])))


# SQL (DuckDB, over the view ``bronze_sales``) stating what the exact profiles return.
NULL_KEY_PROFILE_SQL = """
SELECT 'Branch_ID' AS column_name, COUNT(*) FILTER (WHERE Branch_ID IS NULL) AS null_rows,
       CAST(NULL AS BIGINT) AS zero_units FROM bronze_sales
UNION ALL SELECT 'Dealer_ID', COUNT(*) FILTER (WHERE Dealer_ID IS NULL), NULL FROM bronze_sales
UNION ALL SELECT 'Date_ID', COUNT(*) FILTER (WHERE Date_ID IS NULL), NULL FROM bronze_sales
UNION ALL SELECT 'Model_ID', COUNT(*) FILTER (WHERE Model_ID IS NULL), NULL FROM bronze_sales
UNION ALL SELECT 'Revenue', COUNT(*) FILTER (WHERE Revenue IS NULL), NULL FROM bronze_sales
UNION ALL SELECT 'Units_Sold', COUNT(*) FILTER (WHERE Units_Sold IS NULL),
                 COUNT(*) FILTER (WHERE Units_Sold = 0) FROM bronze_sales
UNION ALL SELECT 'any_key', COUNT(*) FILTER (WHERE Branch_ID IS NULL OR Dealer_ID IS NULL
                                               OR Date_ID IS NULL OR Model_ID IS NULL), NULL
          FROM bronze_sales
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year,
       BranchName, DealerName, Product_Name, COUNT(*) AS copies
FROM bronze_sales GROUP BY ALL HAVING COUNT(*) > 1
"""

FACT_GRAIN_DUPLICATES_SQL = """
WITH g AS (SELECT Branch_ID, Dealer_ID, Date_ID, Model_ID, COUNT(*) AS rows,
                  CAST(SUM(Revenue) AS BIGINT) AS revenue, CAST(SUM(Units_Sold) AS BIGINT) AS units
           FROM bronze_sales GROUP BY ALL HAVING COUNT(*) > 1),
     d AS (SELECT Branch_ID, Dealer_ID, Date_ID, Model_ID, COUNT(*) AS n
           FROM (SELECT DISTINCT * FROM bronze_sales) GROUP BY ALL)
SELECT g.Branch_ID, g.Dealer_ID, g.Date_ID, g.Model_ID, g.rows, g.revenue, g.units,
       g.rows - d.n AS exact_repeats
FROM g JOIN d ON g.Branch_ID IS NOT DISTINCT FROM d.Branch_ID
             AND g.Dealer_ID IS NOT DISTINCT FROM d.Dealer_ID
             AND g.Date_ID IS NOT DISTINCT FROM d.Date_ID
             AND g.Model_ID IS NOT DISTINCT FROM d.Model_ID
"""

MEMBER_NAME_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT 'branch' AS dimension, Branch_ID AS natural_key, BranchName AS name
           FROM bronze_sales
           UNION ALL
           SELECT DISTINCT 'dealer', Dealer_ID, DealerName FROM bronze_sales)
SELECT dimension, natural_key, COUNT(*) AS n_names,
       list(name ORDER BY name NULLS FIRST) AS names
FROM p GROUP BY dimension, natural_key HAVING COUNT(*) > 1
"""

DATE_ID_DAY_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT Date_ID, printf('%04d-%02d-%02d', Year, Month, Day) AS day
           FROM bronze_sales
           WHERE Date_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL
             AND Day IS NOT NULL)
SELECT Date_ID, COUNT(*) AS n_days, MIN(day) AS first_day, MAX(day) AS last_day
FROM d GROUP BY Date_ID HAVING COUNT(*) > 1
"""

MODEL_ID_PATTERN_VIOLATIONS_SQL = r"""
SELECT Model_ID, COUNT(*) AS rows FROM bronze_sales
WHERE Model_ID IS NOT NULL AND NOT regexp_full_match(Model_ID, '\p{L}+-M[0-9]+')
GROUP BY Model_ID
"""
