"""Controllers' reports on small hand-built rows, and against plain Python on random ones."""

from __future__ import annotations

import datetime
import random

from lakestar.plans import insights, reports


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_streaks_cross_the_year_and_break_at_gaps(spark):
    sales = [("A", 2020, 12), ("A", 2021, 1), ("A", 2021, 1), ("A", 2021, 3), ("a", 2021, 2),
             (None, 2021, 1), ("A", None, 4), ("A", 2021, 13), ("A", 0, 4), ("Z", 9999, 12)]
    got = insights.dealer_activity_streaks(spark.createDataFrame(sales, "Dealer_ID string, Year int, Month int"))
    day = datetime.date
    assert rows(got) == sorted([
        ("A", day(2020, 12, 1), day(2021, 1, 1), 2), ("A", day(2021, 3, 1), day(2021, 3, 1), 1),
        ("a", day(2021, 2, 1), day(2021, 2, 1), 1), ("Z", day(9999, 12, 1), day(9999, 12, 1), 1)], key=repr)


def test_price_limits_use_exact_quartiles(spark):
    rng = random.Random(5)
    prices = {f"M{n}": [rng.choice([rng.gauss(100, 9), float(rng.randrange(90, 110))]) for _ in range(n)]
              for n in (1, 2, 3, 4, 5, 7, 100, 20_000)}
    table = spark.createDataFrame([(m, v) for m, vs in prices.items() for v in [*vs, None]] + [(None, 1.0)],
                                  "Model_ID string, RevPerUnit double")
    want = []
    for model, values in prices.items():
        values.sort()
        q1, q3 = values[-(-len(values) // 4) - 1], values[-(-3 * len(values) // 4) - 1]
        want.append((model, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)))
    assert rows(insights.price_limits(table)) == sorted(want, key=repr)


def test_outliers_keep_repeats_and_leave_out_the_limits(spark):
    prices = [10.0, 10.0, 20.0, 20.0, 35.0, 35.5, 35.5, -5.0, None]  # quartiles 10 and 35
    sales = [("B", "D", "T", "M", 1, 1, p) for p in prices + [72.5, 73.0, 73.0]]
    table = spark.createDataFrame(sales, "Branch_ID string, Dealer_ID string, Date_ID string, Model_ID string, "
                                         "Revenue long, Units_Sold long, RevPerUnit double")
    low, high = rows(insights.price_limits(table))[0][1:]
    got = [r[6] for r in rows(insights.unit_price_outliers(table))]
    assert got == sorted(p for *_, p in sales if p is not None and not low <= p <= high)


def test_malformed_lines_are_gathered_by_delivery_and_reason(spark):
    good = "B,D,M,1,1,T,1,1,2021,N,N,P"
    # Invented lines, some of them malformed on purpose.
    lines = spark.createDataFrame([(1, 1, "header"), (1, 4, "x\r"), (1, 2, "x"), (1, 3, good), (2, 2, "x"),
                                   (1, 5, good.replace(",1,1,T", ",n/a,1,T"))], "file_id long, line_no int, line string")
    files = spark.createDataFrame([(1, "one.csv")], "file_id long, file_name string")
    assert rows(insights.quarantine_by_reason(files, lines)) == sorted([
        (1, "one.csv", "fields", 2, [2, 4], ["x", "x\r"]),
        (1, "one.csv", "number", 1, [5], [good.replace(",1,1,T", ",n/a,1,T")]),
        (2, None, "fields", 1, [2], ["x"])], key=repr)


def test_a_name_that_returns_gets_a_new_row(spark):
    sales = [(0, "B", "Old", None, None), (0, "B", "Old", None, None), (0, "B", "Zed", None, None),
             (0, "B", None, None, None), (0, "B", None, None, None), (0, "B", None, None, None),
             (1, "B", "New", None, "x"), (1, "B", "Few", None, "x"), (2, "B", "Few", None, "x"), (4, "B", "Old", None, None)]
    table = spark.createDataFrame(sales, "batch_no int, Branch_ID string, BranchName string, Dealer_ID string, DealerName string")
    assert rows(insights.member_history(table)) == sorted([
        ("branch", "B", 0, "Old"), ("branch", "B", 1, "Few"), ("branch", "B", 4, "Old"),
        ("dealer", None, 0, None), ("dealer", None, 1, "x"), ("dealer", None, 4, None)], key=repr)


def small_star(spark):
    fact = spark.createDataFrame([(1, 1, 10, 1), (1, 2, 20, 2), (1, 3, None, 3), (1, 4, 5, None), (2, 1, None, 1)],
                                 "dim_branch_key long, dim_date_key long, Revenue long, Units_Sold long")
    branches = spark.createDataFrame([(1, None, "None"), (2, "B", "North"), (3, "C", "Idle")],
                                     "dim_branch_key long, Branch_ID string, BranchName string")
    return fact, branches


def test_quarters_come_from_the_most_frequent_month(spark):
    fact, branches = small_star(spark)
    dates = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "dim_date_key long, Date_ID string")
    silver = spark.createDataFrame([("a", 2021, 3), ("a", 2021, 3), ("a", 2020, 1), ("b", 2021, 7), ("b", 2021, 4),
                                    ("c", None, 1), ("c", 2021, 13), (None, 2021, 1)], "Date_ID string, Year int, Month int")
    assert rows(insights.branch_quarter_results(fact, branches, dates, silver)) == sorted([
        (None, "None", 2021, 1, 10, 1, 10), (None, "None", 2021, 2, 20, 2, 30),
        (None, "None", None, None, 5, 3, None), ("B", "North", 2021, 1, None, 1, None)], key=repr)


def test_member_revenue_joins_one_row_per_member(spark):
    fact, branches = small_star(spark)
    got = reports.revenue_by_member(fact, branches, "dim_branch_key", "Branch_ID", "BranchName")
    assert rows(got) == sorted([(None, "None", 35, 6, 35 / 6), ("B", "North", None, 1, None)], key=repr)


def test_units_by_category_add_up_over_models(spark):
    fact = spark.createDataFrame([(1, 10, 1), (2, 20, 2), (2, None, 4), (3, 7, None)],
                                 "dim_model_key long, Revenue long, Units_Sold long")
    models = spark.createDataFrame([(1, "m", "x"), (2, "n", "x"), (3, None, None)],
                                   "dim_model_key long, Model_ID string, Model_Category string")
    assert rows(reports.units_by_model_category(fact, models)) == sorted([("x", 7, 30), (None, None, 7)], key=repr)


def test_revenue_bridge_by_hand(spark, scratch):
    sales = [("Alp-M1", 2020, 100, 2), ("Alp-M1", 2020, 100, 2), ("Alp-M2", 2020, 300, 1), ("Alp-M1", 2021, 180, 3),
             ("Alp-M2", 2021, 600, 2), ("Alp-M3", 2021, 70, 1), ("Alp-M1", 2023, 10, 1), (None, 2020, 10, 1),
             (None, 2021, 40, 2), ("Zed", 2021, 5, 1), ("Alp-M1", 2021, 999, 0), ("Alp-M1", 2021, None, 5),
             ("Alp-M1", None, 7, 1), ("Alp-M1", 2020, 7, None)]
    spark.createDataFrame(sales, "Model_ID string, Year int, Revenue long, Units_Sold long").write.parquet(f"{scratch}/silver")
    # 2020: 5 cars for 500.  2021: 6 cars, of which 3 at 50, 2 at 300 and one of a new model at 70.
    assert rows(insights.revenue_bridge_by_make(spark, f"{scratch}/silver")) == sorted(
        [("Alp", 2021, 500, 600.0, 820.0, 850), (None, 2021, 10, 20.0, 20.0, 40)], key=repr)
