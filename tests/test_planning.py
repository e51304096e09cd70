"""Forecasts and dealer segments on made-up sales."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from lakestar.plans import planning

SALES = "Branch_ID string, Year int, Month int, Units_Sold long"


def forecasts(spark, sales):
    got = planning.branch_units_forecast(spark.createDataFrame(sales, SALES), 2024).collect()
    return {(r.Branch_ID, r.month.year, r.month.month): r for r in got}


def test_forecast_follows_the_trend_and_ignores_the_test_year(spark):
    sales = [(b, y, m, n * (12 * (y - 2021) + m)) for b, n in (("A", 10), ("B", 30)) for y in (2021, 2022, 2023)
             for m in range(1, 13)]
    got = forecasts(spark, sales)
    for month in range(1, 13):
        assert got["A", 2024, month].forecast == pytest.approx(10 * (36 + month), rel=0.03)
        assert got["B", 2024, month].forecast == pytest.approx(3 * got["A", 2024, month].forecast)
    later = forecasts(spark, sales + [("A", 2024, 1, 5000), ("A", 2024, 1, 4000)])
    assert later["A", 2024, 1].actual == 9000 and later["A", 2024, 1].forecast == pytest.approx(got["A", 2024, 1].forecast)
    assert later["A", 2025, 1].forecast > 2 * got["A", 2025, 1].forecast


def test_forecast_has_every_branch_and_month(spark):
    sales = [*(("A", 2023, m, 9) for m in range(1, 13)), ("A", 2025, 1, 9), (None, 2023, 1, 9), ("A", 2023, 13, 9), ("A", None, 1, 9),
             ("New", 2024, 5, None), ("New", 2024, 6, 7), ("Back", 2023, 12, -2), ("Late", 2025, 1, 1)]
    got = forecasts(spark, sales)
    assert set(got) == {(b, y, m) for b in ("A", "New", "Back") for y in (2024, 2025) for m in range(1, 13)}
    assert all(r.forecast >= 0 and (r.actual is None) == (y == 2025) for (_, y, _), r in got.items())
    assert got["New", 2024, 5].actual == 0 and got["New", 2024, 6].actual == 7
    assert got["Back", 2024, 3].forecast == 0 < got["New", 2025, 3].forecast


def test_forecast_of_no_sales_is_empty(spark):
    assert planning.branch_units_forecast(spark.createDataFrame([], SALES), 2024).isEmpty()


def off_centre(rows, measures):
    """The largest ratio of a row's distance to its own centre and to the nearest."""
    columns = []
    for measure in measures:
        values = [measure(r) for r in rows]
        mean = sum(values) / len(values)
        deviation = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        if deviation:
            columns.append([v / deviation for v in values])
    points, groups = list(zip(*columns)), {}
    for row, point in zip(rows, points):
        groups.setdefault(row.segment, []).append(point)
    centres = {s: [sum(x) / len(x) for x in zip(*found)] for s, found in groups.items()}
    return max(math.dist(p, centres[r.segment]) / max(min(math.dist(p, c) for c in centres.values()), 1e-9)
               for r, p in zip(rows, points) if math.dist(p, centres[r.segment]) > 1e-6)


def test_each_dealer_is_nearest_to_its_own_segment(spark):
    rng = random.Random(3)
    day = datetime.date
    streaks = [(f"D{n}", day(2024, rng.randrange(1, 13), 1), rng.randrange(1, 40)) for n in range(500)]
    streaks += [("D1", day(2020, 1, 1), 3), ("Idle", day(2026, 1, 1), 3), ("Loss", day(2026, 1, 1), 3)]
    revenue = [(f"D{n}", int(math.exp(rng.gauss(12, 2))) + 1) for n in range(500)] + [("Loss", -5), (None, 7), ("Gone", 7)]
    got = planning.dealer_segments(spark.createDataFrame(streaks, "Dealer_ID string, last_month date, months long"),
                                   spark.createDataFrame(revenue, "Dealer_ID string, revenue long")).collect()
    assert {r.Dealer_ID for r in got} == {f"D{n}" for n in range(500)}
    assert min(r.months_since for r in got) == 0 and {r.segment for r in got} == {1, 2, 3, 4}
    assert off_centre(got, [lambda r: r.months_since, lambda r: r.active_months, lambda r: math.log(r.revenue)]) <= 1.01


def test_few_different_rows_and_equal_measures(spark):
    measures = {"x": F.col("x"), "same": F.col("same")}

    def divided(values):
        table = spark.createDataFrame([(float(v), 0.1) for v in values], "x double, same double")
        return {(r.x, r.segment) for r in planning.segments(table, measures, 4).collect()}

    assert divided([]) == set() and divided([5, 5]) == {(5.0, 1)}
    assert len({s for _, s in divided([1, 1, 1, 2, 9])}) == len(divided([1, 1, 1, 2, 9])) == 3
    assert {s for _, s in divided([1, 2, 3, 1000])} == {1, 2, 3, 4}
