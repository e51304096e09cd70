"""Reports over silver, the star and the landed lines for sales controllers.

Keys and names are compared exactly: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.sources.files import spread, sql_path_scan
from lakestar.sources.increments import quarantine_lines


def dealer_activity_streaks(silver: DataFrame) -> DataFrame:
    """Each dealer's longest runs of consecutive months with at least one sale.

    Rows without a dealer or without a real year (1 to 9999) and month don't count.
    """
    month = F.col("Year") * 12 + F.col("Month") - 1
    active = (silver.where("Dealer_ID is not null and Year between 1 and 9999 and Month between 1 and 12")
              .select("Dealer_ID", month.alias("month")).distinct())
    # Within a run, month number and rank grow together, so their difference names the run.
    rank = F.row_number().over(Window.partitionBy("Dealer_ID").orderBy("month"))
    runs = active.withColumn("run", F.col("month") - rank).groupBy("Dealer_ID", "run").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.count("*").alias("months"))
    return runs.selectExpr("Dealer_ID",
                           "make_date(cast(first div 12 as int), first % 12 + 1, 1) as first_month",
                           "make_date(cast(last div 12 as int), last % 12 + 1, 1) as last_month", "months")


def price_limits(silver: DataFrame) -> DataFrame:
    """``low`` and ``high`` per model: quartiles of ``RevPerUnit``, widened by 1.5 times their distance.

    The quartiles are exact values of the data.  An approximate one first tells
    the narrow band each lies in, so only that band is ordered, however many
    sales a model has.
    """
    priced = silver.where("Model_ID is not null and RevPerUnit is not null").select("Model_ID", "RevPerUnit")
    bands = priced.groupBy("Model_ID").agg(
        F.percentile_approx("RevPerUnit", [0.249, 0.251, 0.749, 0.751], 10_000).alias("near"),
        F.count("*").alias("total"))
    bands = bands.selectExpr("Model_ID", "total", "stack(2, 1, near[0], near[1], 3, near[2], near[3]) as (quarter, least, most)")
    # Values below the band count as one NULL, which sorts first.
    counted = (priced.join(bands, "Model_ID").where("RevPerUnit <= most")
               .groupBy("Model_ID", "quarter", "total", F.expr("if(RevPerUnit < least, null, RevPerUnit)").alias("value"))
               .agg(F.count("*").alias("n")))
    so_far = F.sum("n").over(Window.partitionBy("Model_ID", "quarter").orderBy(F.asc_nulls_first("value")))
    reached = counted.withColumn("so_far", so_far).where("so_far >= (quarter * total + 3) div 4")
    quartiles = reached.groupBy("Model_ID").agg(F.min(F.expr("if(quarter = 1, value, null)")).alias("q1"),
                                                F.min(F.expr("if(quarter = 3, value, null)")).alias("q3"))
    return quartiles.selectExpr("Model_ID", "q1 - 1.5 * (q3 - q1) as low", "q3 + 1.5 * (q3 - q1) as high")


def unit_price_outliers(silver: DataFrame) -> DataFrame:
    """Sales whose revenue per unit lies outside their model's ``price_limits``."""
    return (silver.join(price_limits(silver), "Model_ID").where("RevPerUnit < low or RevPerUnit > high")
            .select("Branch_ID", "Dealer_ID", "Date_ID", "Model_ID", "Revenue", "Units_Sold", "RevPerUnit", "low", "high"))


def quarantine_by_reason(landed_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Malformed lines of each delivery and reason, with their numbers and texts in file order."""
    found = quarantine_lines(spread(lines)).groupBy("file_id", "reason").agg(
        F.count("*").alias("malformed"), F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("found"))
    return found.join(landed_files.select("file_id", "file_name"), "file_id", "left").select(
        "file_id", "file_name", "reason", "malformed",
        F.col("found.line_no").alias("line_nos"), F.col("found.line").alias("lines"))


def member_history(sales: DataFrame) -> DataFrame:
    """The names of each branch and dealer over the batches, one row per change.

    ``sales`` are bronze rows with their ``batch_no``.  A batch gives a member
    the name on most of its rows, on a tie the smallest; NULL only if it has no
    other.
    """
    named = sales.selectExpr("batch_no", "stack(2, 'branch', Branch_ID, BranchName, 'dealer', Dealer_ID, DealerName) "
                                         "as (dimension, natural_key, name)")
    member = ["dimension", "natural_key"]
    chosen = named.groupBy(*member, "batch_no", "name").count().groupBy(*member, "batch_no").agg(
        F.min(F.struct(F.col("name").isNull(), -F.col("count"), "name")).getField("name").alias("name"))
    before = Window.partitionBy(*member).orderBy("batch_no")
    changed = chosen.withColumns({"earlier": F.lag("batch_no").over(before), "old_name": F.lag("name").over(before)})
    return changed.where("earlier is null or not (name <=> old_name)").select(*member, "batch_no", "name")


def branch_quarter_results(fact: DataFrame, branches: DataFrame, dates: DataFrame, silver: DataFrame) -> DataFrame:
    """Revenue and units per branch and quarter, with the revenue of the year so far.

    A date ID belongs to the month on most of its silver rows, on a tie to the
    earliest.  Facts of IDs without a month, and of the NULL ID, have no year
    and quarter.
    """
    months = (silver.where("Date_ID is not null and Year is not null and Month between 1 and 12")
              .groupBy("Date_ID", "Year", "Month").count().groupBy("Date_ID")
              .agg(F.min(F.struct(-F.col("count"), "Year", "Month")).alias("found"))
              .selectExpr("Date_ID", "found.Year as year", "cast(ceil(found.Month / 3) as int) as quarter"))
    quarters = dates.join(months, "Date_ID", "left").select("dim_date_key", "year", "quarter")
    sums = lambda: (F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    daily = fact.selectExpr("dim_branch_key", "dim_date_key", "Revenue as revenue", "Units_Sold as units").groupBy(
        "dim_branch_key", "dim_date_key").agg(*sums())
    results = daily.join(quarters, "dim_date_key", "left").groupBy("dim_branch_key", "year", "quarter").agg(*sums())
    to_date = F.sum("revenue").over(Window.partitionBy("dim_branch_key", "year").orderBy("quarter"))
    return (results.withColumn("revenue_ytd", F.when(F.col("year").isNotNull(), to_date))
            .join(branches, "dim_branch_key", "left")
            .select("Branch_ID", "BranchName", "year", "quarter", "revenue", "units", "revenue_ytd"))


# Sales by make and model are summed first; a year meets the one before it on these sums.
REVENUE_BRIDGE_SQL = """
WITH models AS (
    SELECT split_part(Model_ID, '-', 1) AS Model, Model_ID, Year,
           SUM(Revenue) AS revenue, SUM(Units_Sold) AS units
    FROM {silver} WHERE Revenue IS NOT NULL AND Year IS NOT NULL AND Units_Sold > 0
    GROUP BY 1, 2, 3),
makes AS (
    SELECT now.Model, now.Year, SUM(now.revenue) AS revenue, SUM(now.units) AS units,
           SUM(CASE WHEN past.units IS NULL THEN CAST(now.revenue AS DOUBLE)
                    ELSE now.units * (CAST(past.revenue AS DOUBLE) / past.units) END) AS at_new_mix
    FROM models now LEFT JOIN models past
      ON now.Model_ID IS NOT DISTINCT FROM past.Model_ID AND past.Year = now.Year - 1
    GROUP BY now.Model, now.Year)
SELECT now.Model, now.Year, past.revenue AS prev_revenue,
       now.units * (CAST(past.revenue AS DOUBLE) / past.units) AS at_new_volume,
       now.at_new_mix, now.revenue
FROM makes now JOIN makes past
  ON now.Model IS NOT DISTINCT FROM past.Model AND past.Year = now.Year - 1
"""


def revenue_bridge_by_make(spark: SparkSession, silver_path: str) -> DataFrame:
    """Each make's revenue of a year and the year before, with two steps between.

    ``at_new_volume`` is this year's units at last year's revenue per unit;
    ``at_new_mix`` does the same for each model, so that what remains up to
    ``revenue`` is the effect of prices.  Reads the silver folder by its path.
    """
    return sql_path_scan(spark, REVENUE_BRIDGE_SQL, silver=silver_path)
