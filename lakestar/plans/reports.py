"""Sales reports over silver and over the published star.

Every report is a grouped aggregate with a partial (map-side) phase, so a name
or key holding a large share of the rows is pre-summed on each partition before
the shuffle.  Rankings are computed in two phases: a ranking within hash-salted
slices of each group, keeping only rows that can still make the cut, then the
final ranking over those few survivors, so no single task ranks a whole year or
the whole dealer list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions.scalar import ratio, split_prefix

RANK_SLICES = 64


def units_by_branch_year(silver: DataFrame) -> DataFrame:
    """Units sold per exact branch name and year; NULL names are one group.

    Sorted by year, then total descending (NULL last), then name (NULL first).
    """
    totals = silver.groupBy("BranchName", "Year").agg(
        F.sum("Units_Sold").alias("Total_Units_Sold"))
    return totals.orderBy(F.col("Year").asc_nulls_first(),
                          F.col("Total_Units_Sold").desc_nulls_last(),
                          F.col("BranchName").asc_nulls_first())


def units_by_branch_year_rollup(silver: DataFrame) -> DataFrame:
    """Branch-year totals with per-year subtotals and a grand total, told apart
    by ``level`` (``branch_year``, ``year``, ``all``)."""
    rolled = silver.rollup("Year", "BranchName").agg(
        F.sum("Units_Sold").alias("Total_Units_Sold"),
        F.grouping_id("Year", "BranchName").alias("_g"))
    level = (F.when(F.col("_g") == 0, "branch_year")
             .when(F.col("_g") == 1, "year").otherwise("all"))
    return rolled.select(level.alias("level"), "BranchName", "Year", "Total_Units_Sold")


def branch_units_year_over_year(silver: DataFrame) -> DataFrame:
    """Branch-year totals with the same name's total of the year before and the
    change; a gap year gives NULL rather than an older year."""
    totals = silver.groupBy("BranchName", "Year").agg(
        F.sum("Units_Sold").alias("Total_Units_Sold"))
    by_name = Window.partitionBy("BranchName").orderBy("Year")
    prev_year = F.lag("Year").over(by_name)
    prev_total = F.lag("Total_Units_Sold").over(by_name)
    prev = F.when(F.col("Year").isNotNull() & (prev_year == F.col("Year") - 1), prev_total)
    with_prev = totals.withColumn("prev_units", prev)
    return with_prev.withColumn("change", F.col("Total_Units_Sold") - F.col("prev_units"))


def _salt(columns: list[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(RANK_SLICES))


def top_by_rank(totals: DataFrame, group: list[str], key: list[str], value: str,
                limit: int) -> DataFrame:
    """Rows of ``totals`` whose ``rank()`` by ``value`` descending within ``group``
    is at most ``limit`` (ties share a rank, the next rank skips).

    A row's rank within one hash slice of its group is never above its rank in
    the whole group, so keeping slice ranks up to ``limit`` keeps every winner.
    """
    sliced = totals.withColumn("_slice", _salt(key))
    in_slice = Window.partitionBy(*group, "_slice").orderBy(F.col(value).desc())
    survivors = sliced.withColumn("_r", F.rank().over(in_slice)).where(F.col("_r") <= limit)
    whole = Window.partitionBy(*group).orderBy(F.col(value).desc()) if group \
        else Window.orderBy(F.col(value).desc())
    ranked = survivors.withColumn("rank", F.rank().over(whole))
    return ranked.where(F.col("rank") <= limit).drop("_slice", "_r")


def top_branches_per_year(silver: DataFrame, limit: int = 5) -> DataFrame:
    """The branch names with the most units in each year (rank at most ``limit``)."""
    totals = (silver.groupBy("BranchName", "Year")
              .agg(F.sum("Units_Sold").alias("Total_Units_Sold"))
              .where(F.col("Total_Units_Sold").isNotNull()))
    top = top_by_rank(totals, ["Year"], ["BranchName"], "Total_Units_Sold", limit)
    return top.select("Year", "BranchName", "Total_Units_Sold", F.col("rank").cast("int"))


def top_dealers_by_revenue(silver: DataFrame, limit: int = 20) -> DataFrame:
    """The dealers with the highest revenue and their share of all revenue."""
    totals = (silver.groupBy("Dealer_ID").agg(F.sum("Revenue").alias("revenue"))
              .where(F.col("revenue").isNotNull()))
    grand = silver.select(F.sum("Revenue")).scalar()
    top = top_by_rank(totals, [], ["Dealer_ID"], "revenue", limit)
    return top.select("Dealer_ID", "revenue", ratio(F.col("revenue"), grand).alias("share"),
                      F.col("rank").cast("int"))


def revenue_per_unit_by_model_prefix(silver: DataFrame) -> DataFrame:
    """Sales, units, revenue and overall revenue per unit for each make prefix.

    The overall ratio uses only rows where both measures are known and units
    are non-zero.
    """
    usable = F.col("Revenue").isNotNull() & F.col("Units_Sold").isNotNull() & \
        (F.col("Units_Sold") != 0)
    grouped = silver.groupBy(split_prefix("Model_ID").alias("Model")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("Units_Sold").alias("units"),
        F.sum("Revenue").alias("revenue"),
        F.sum(F.when(usable, F.col("Revenue"))).alias("_rev"),
        F.sum(F.when(usable, F.col("Units_Sold"))).alias("_units"))
    return grouped.select("Model", "sales", "units", "revenue",
                          ratio("_rev", "_units").alias("rev_per_unit"))


def approx_median_rev_per_unit_by_prefix(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """An approximate median of ``RevPerUnit`` per make prefix.

    ``percentile_approx`` keeps a bounded summary per group and returns a value
    of the data whose rank is within ``n / accuracy`` of the middle.
    """
    return (silver.where(F.col("RevPerUnit").isNotNull())
            .groupBy(split_prefix("Model_ID").alias("Model"))
            .agg(F.percentile_approx("RevPerUnit", 0.5, accuracy).alias("median")))


def member_totals(fact: DataFrame, dimension: DataFrame, surrogate_key: str) -> DataFrame:
    """Revenue and units of each member with fact rows, beside its stored columns.

    The fact is summed by its surrogate key first, so the join sees one row per
    member, however many sales a single dealer has.
    """
    totals = fact.groupBy(surrogate_key).agg(
        F.sum("Revenue").alias("revenue"), F.sum("Units_Sold").alias("units"))
    return totals.join(dimension, surrogate_key, "left")


def units_by_model_category(fact: DataFrame, models: DataFrame) -> DataFrame:
    """Units and revenue per stored model category."""
    return member_totals(fact, models, "dim_model_key").groupBy("Model_Category").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))


def revenue_by_member(fact: DataFrame, dimension: DataFrame, surrogate_key: str, key: str, name: str) -> DataFrame:
    """Revenue, units and their ratio per member, labelled by its current name."""
    return member_totals(fact, dimension, surrogate_key).select(
        key, name, "revenue", "units", ratio("revenue", "units").alias("rev_per_unit"))


# SQL (DuckDB, over the view ``bronze_sales``) stating what the reports above return.
UNITS_BY_BRANCH_YEAR_SQL = """
SELECT BranchName, Year, CAST(SUM(Units_Sold) AS BIGINT) AS Total_Units_Sold
FROM bronze_sales GROUP BY BranchName, Year
ORDER BY Year NULLS FIRST, Total_Units_Sold DESC NULLS LAST, BranchName NULLS FIRST
"""

UNITS_BY_BRANCH_YEAR_ROLLUP_SQL = """
SELECT CASE GROUPING(Year, BranchName) WHEN 0 THEN 'branch_year' WHEN 1 THEN 'year'
            ELSE 'all' END AS level,
       BranchName, Year, CAST(SUM(Units_Sold) AS BIGINT) AS Total_Units_Sold
FROM bronze_sales GROUP BY ROLLUP (Year, BranchName)
"""

BRANCH_UNITS_YEAR_OVER_YEAR_SQL = """
WITH t AS (SELECT BranchName, Year, CAST(SUM(Units_Sold) AS BIGINT) AS Total_Units_Sold
           FROM bronze_sales GROUP BY BranchName, Year)
SELECT a.BranchName, a.Year, a.Total_Units_Sold, b.Total_Units_Sold AS prev_units,
       a.Total_Units_Sold - b.Total_Units_Sold AS change
FROM t a LEFT JOIN t b
  ON a.BranchName IS NOT DISTINCT FROM b.BranchName AND b.Year = a.Year - 1
"""

TOP_BRANCHES_PER_YEAR_SQL = """
WITH t AS (SELECT BranchName, Year, CAST(SUM(Units_Sold) AS BIGINT) AS Total_Units_Sold
           FROM bronze_sales GROUP BY BranchName, Year),
     r AS (SELECT Year, BranchName, Total_Units_Sold,
                  CAST(RANK() OVER (PARTITION BY Year ORDER BY Total_Units_Sold DESC) AS INTEGER)
                    AS rank
           FROM t WHERE Total_Units_Sold IS NOT NULL)
SELECT * FROM r WHERE rank <= 5
"""

TOP_DEALERS_BY_REVENUE_SQL = """
WITH t AS (SELECT Dealer_ID, CAST(SUM(Revenue) AS BIGINT) AS revenue
           FROM bronze_sales GROUP BY Dealer_ID),
     r AS (SELECT Dealer_ID, revenue,
                  CAST(revenue AS DOUBLE)
                    / (SELECT CAST(SUM(Revenue) AS DOUBLE) FROM bronze_sales) AS share,
                  CAST(RANK() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
           FROM t WHERE revenue IS NOT NULL)
SELECT * FROM r WHERE rank <= 20
"""

REVENUE_PER_UNIT_BY_MODEL_PREFIX_SQL = """
SELECT split_part(Model_ID, '-', 1) AS Model, COUNT(*) AS sales,
       CAST(SUM(Units_Sold) AS BIGINT) AS units, CAST(SUM(Revenue) AS BIGINT) AS revenue,
       CAST(SUM(Revenue) FILTER (WHERE Revenue IS NOT NULL AND Units_Sold <> 0) AS DOUBLE)
         / NULLIF(SUM(Units_Sold) FILTER (WHERE Revenue IS NOT NULL AND Units_Sold <> 0), 0)
         AS rev_per_unit
FROM bronze_sales GROUP BY 1
"""
