"""Planning sales: what branches will sell next year, and how dealers differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.session import checkpoint_dir

#: What a month's sales weigh in a branch's share, relative to the month after it.
MONTH_WEIGHT = 0.97
#: How much farther than the nearest centre a dealer's own centre may be.
TOLERANCE = 0.005


def branch_units_forecast(silver: DataFrame, test_year: int) -> DataFrame:
    """Units of each branch and month of ``test_year`` and the year after it.

    A forecast is what all branches should sell, times the branch's share.  The
    first follows a straight line through the earlier months and half of the
    season seen around it, since few years show a season only roughly; in the
    share, later months weigh more.  Only rows of earlier years are used, so
    ``test_year`` shows how good the method is.  A branch without earlier sales
    takes the median share.  Rows without a branch, year or real month, or of later
    years, don't count.  A negative forecast, from returns, becomes 0.
    """
    monthly = (silver.where(f"Branch_ID is not null and Year <= {test_year} and Month between 1 and 12")
               .groupBy("Branch_ID", "Year", "Month").agg(F.coalesce(F.sum("Units_Sold"), F.lit(0)).alias("units")))
    targets = F.explode(F.array(F.lit(test_year), F.lit(test_year + 1))).alias("target")
    # Months are numbered from the target year's first, 1; earlier ones are 0 and less.
    past = (monthly.select("*", targets).where("Year < target").withColumn("at", F.expr("12 * (Year - target) + Month"))
            .withColumn("weighted", F.col("units") * F.pow(F.lit(MONTH_WEIGHT), -F.col("at"))))

    # One row a month, whatever the number of branches.
    network = past.groupBy("target", "Month", "at").agg(F.sum("units").alias("units"), F.sum("weighted").alias("weighted"))
    trend = network.groupBy("target").agg(
        F.coalesce(F.regr_slope("units", "at"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("units", "at"), F.avg("units")).alias("base"), F.sum("weighted").alias("all_weighted"))
    seasons = network.join(F.broadcast(trend), "target").groupBy("target", "Month").agg(
        F.sum("units").alias("units"), F.sum(F.expr("base + slope * at")).alias("line")).selectExpr(
        "target", "Month", "if(line > 0 and units > 0, (1 + units / line) / 2, 1) as season")
    shares = past.groupBy("Branch_ID", "target").agg(F.sum("weighted").alias("weighted"))
    newcomers = shares.groupBy("target").agg(F.percentile_approx("weighted", 0.5).alias("typical"))

    plan = monthly.select("Branch_ID").distinct().select("Branch_ID", targets).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("Month"))
    actual = monthly.select("Branch_ID", F.col("Year").alias("target"), "Month", "units")
    planned = plan.join(shares, ["Branch_ID", "target"], "left").join(actual, ["Branch_ID", "target", "Month"], "left")
    for few, keys in ((seasons, ["target", "Month"]), (trend, ["target"]), (newcomers, ["target"])):
        planned = planned.join(F.broadcast(few), keys, "left")
    share = "coalesce(weighted, typical) / nullif(all_weighted, 0)"
    return planned.selectExpr(
        "Branch_ID", "make_date(target, Month, 1) as month", f"if(target = {test_year}, coalesce(units, 0), null) as actual",
        f"greatest(coalesce({share} * greatest(base + slope * Month, 0) * coalesce(season, 1), 0), 0D) as forecast")


def dealer_measures(streaks: DataFrame, revenue: DataFrame) -> DataFrame:
    """Recency, regularity and revenue of each dealer that has active months and revenue above 0.

    ``streaks`` are runs of active months, ``revenue`` is the dealers' total.
    """
    active = streaks.groupBy("Dealer_ID").agg(
        F.max(F.expr("12 * year(last_month) + month(last_month)")).alias("last"), F.sum("months").alias("active_months"))
    dealers = active.join(revenue.where("revenue > 0").select("Dealer_ID", "revenue"), "Dealer_ID")
    latest = dealers.agg(F.max("last").alias("latest"))  # one row
    return dealers.join(F.broadcast(latest)).selectExpr(
        "Dealer_ID", "cast(latest - last as int) as months_since", "active_months", "revenue")


def _distance(at: list[Column], centre: tuple[float, ...]) -> Column:
    return F.sqrt(sum((F.pow(x - F.lit(c), F.lit(2)) for x, c in zip(at, centre)), F.lit(0.0)))


def segments(rows: DataFrame, measures: dict[str, Column], count: int) -> DataFrame:
    """``rows`` with a ``segment`` from 1 to ``count``: those alike in ``measures`` share one.

    Each measure is divided by its standard deviation, and one that is equal for
    all rows is left out.  Every pass assigns rows to the nearest of ``count``
    centres and moves the centres to the means, until hardly any row would
    change.  Only the centres reach the driver.  With fewer different rows than
    segments, each kind of row gets its own.  The first centres are the means of
    equal parts by the last measure.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    spread = rows.agg(*[F.stddev_pop(column).alias(name) for name, column in measures.items()]).first()
    at = [column / F.lit(spread[name]) for name, column in measures.items() if spread[name]]
    if not at:
        return rows.withColumn("segment", F.lit(1))
    place = F.array(*at)

    def nearest(centres: list[tuple]) -> tuple[Column, Column]:
        distances = F.array(*[_distance(at, c) for c in centres])
        return F.array_position(distances, F.array_min(distances)).cast("int"), F.array_min(distances)

    cuts = rows.agg(F.percentile_approx(at[-1], [i / count for i in range(1, count)])).first()[0]
    part = sum((F.when(at[-1] > cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    centres = [tuple(r)[1:] for r in rows.groupBy(part.alias("part")).agg(*[F.avg(x) for x in at]).orderBy("part").collect()]

    while True:
        segment, away = nearest(centres)
        found = {r["segment"]: r for r in rows.groupBy(segment.alias("segment")).agg(
            *[F.avg(x).alias(f"mean{i}") for i, x in enumerate(at)], F.max(F.struct(away, place)).alias("far")).collect()}
        kept = [c for i, c in enumerate(centres, 1) if i in found]
        distance, far = max(r["far"] for r in found.values())
        if len(kept) < count and distance > 1e-9:  # a missing segment starts at the row farthest from the others
            kept.append(tuple(far))
        if kept != centres:
            centres = kept
            continue
        means = [tuple(found[i + 1][f"mean{a}"] for a in range(len(at))) for i in range(len(centres))]
        own = F.element_at(F.array(*[_distance(at, m) for m in means]), segment)
        if rows.where(own > (1 + TOLERANCE) * nearest(means)[1] + 1e-9).isEmpty():
            return rows.withColumn("segment", segment)
        centres = means


def dealer_segments(streaks: DataFrame, revenue: DataFrame) -> DataFrame:
    """Four segments of dealers by how recently, how regularly and how much they sell."""
    return segments(dealer_measures(streaks, revenue), {
        "months_since": F.col("months_since"), "active_months": F.col("active_months"), "revenue": F.log("revenue")}, 4)
