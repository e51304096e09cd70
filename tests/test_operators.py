"""Operators on invented rows, checked against brute-force answers."""

from __future__ import annotations

import random

import pytest

from lakestar.model import BRONZE_DDL, DIM_BRANCH
from lakestar.operators.lookup import lookup
from lakestar.operators.members import (ON_CONFLICT_RAISE, MemberConflictError,
                                        batch_members)
from lakestar.plans.profiling import exact_duplicate_rows
from lakestar.plans.reports import top_by_rank
from lakestar.plans.silver import silver_sales


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffle"])
def either_join(spark, request):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_lookup_keeps_every_row(spark, either_join):
    rng = random.Random(7)
    # One hot key holds a third of the rows; NULL is a key; "k9" has no member.
    keys = ["hot"] * 300 + [None] * 50 + [f"k{rng.randint(0, 9)}" for _ in range(550)]
    left = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id int, nk string")
    members = [("hot", 1), (None, 2)] + [(f"k{i}", 10 + i) for i in range(9)]
    table = spark.createDataFrame(members, "nk string, sk int")
    got = sorted(tuple(r) for r in lookup(left, table, "nk", "nk", ["sk"]).collect())
    by_key = dict(members)
    expected = sorted((i, k, by_key.get(k)) for i, k in enumerate(keys))
    assert got == expected


def test_top_by_rank_with_ties(spark):
    rng = random.Random(3)
    data = [(g, f"n{i}", rng.choice([1, 2, 3, 5, 5, 8])) for g in range(3) for i in range(200)]
    totals = spark.createDataFrame(data, "g int, name string, v int")
    got = sorted(tuple(r) for r in top_by_rank(totals, ["g"], ["name"], "v", 5)
                 .select("g", "name", "v", "rank").collect())
    expected = []
    for g in range(3):
        values = [v for gg, _, v in data if gg == g]
        for gg, name, v in data:
            if gg == g:
                rank = 1 + sum(1 for other in values if other > v)
                if rank <= 5:
                    expected.append((g, name, v, rank))
    assert got == sorted(expected)


def test_member_conflicts_pick_greatest_or_raise(spark):
    rows = [("B1", "D1", "M-M1", 1, 1, "T1", 1, 1, 2021, name, "A", "P")
            for name in ("North", "north", None)]
    silver = silver_sales(spark.createDataFrame(rows, BRONZE_DDL))
    assert [tuple(r) for r in batch_members(silver, DIM_BRANCH).collect()] == [("B1", "north")]
    with pytest.raises(MemberConflictError):
        batch_members(silver, DIM_BRANCH, ON_CONFLICT_RAISE)


def test_lookup_without_null_matching(spark, either_join):
    keys = ["hot"] * 120 + [None] * 60 + ["k1"] * 5
    left = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id int, nk string")
    table = spark.createDataFrame([("hot", 1), (None, 2), ("k1", 3)], "nk string, sk int")
    got = sorted(tuple(r) for r in lookup(left, table, "nk", "nk", ["sk"],
                                          null_safe=False).collect())
    by_key = {"hot": 1, "k1": 3}
    assert got == sorted((i, k, by_key.get(k)) for i, k in enumerate(keys))


def test_repeated_rows_are_counted_after_the_shuffle(spark):
    rest = ("M", 5, 1, "T", 1, 2, 2021, "North", "Acme", "Alpha")
    rows = [("B", "D", *rest), ("X", None, *rest), (None, "X", *rest), ("B", "D", *rest), (None, None, *rest)]
    found = exact_duplicate_rows(spark.createDataFrame(rows, BRONZE_DDL))
    assert [tuple(r) for r in found.collect()] == [("B", "D", *rest, 2)]
    before_shuffle = found._jdf.queryExecution().sparkPlan().toString().split("Exchange", 1)[-1]
    assert "Aggregate" not in before_shuffle
