"""Star loads on small hand-built batches with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakestar.model import BRONZE_DDL, CAR_SALES
from lakestar.operators.keys import surrogate_keys
from lakestar.operators.members import batch_members
from lakestar.operators.merge import DuplicateKeyError, fact_upsert
from lakestar.plans import star
from lakestar.plans.dimension import update_dimension
from lakestar.plans.fact import UnresolvedKeyError, batch_fact_rows, check_resolved
from lakestar.plans.history import grain_history
from lakestar.plans.silver import build_silver, silver_sales
from lakestar.plans.star import LoadStopped, first_load, load_batch, star_fact_rows
from lakestar.plans.warehouse import ConcurrentCommitError, Warehouse

FIRST = [
    ("B1", "D1", "Alp-M1", 100, 2, "T1", 1, 3, 2021, "North", "Acme, Inc", "Alpha"),
    ("B2", "D2", "Alp-M2", 90, 3, "T1", 2, 3, 2021, "South", "Bolt", "Alpha"),
    ("B1", "D2", "ZED9", 70, 1, "T2", 5, 1, 2022, "North", "Bolt", "Zed"),
]
# A restated sale with a renamed branch, then new members with zero units.
INCREMENT = [
    ("B1", "D1", "Alp-M1", 120, 2, "T1", 1, 3, 2021, "North Hub", "Acme, Inc", "Alpha"),
    ("B0", "D3", "Bet-M1", 50, 0, "T3", 9, 1, 2022, "East", "Core", "Beta"),
]


def rows(spark, data):
    return spark.createDataFrame(data, BRONZE_DDL)


def load_increment(wh, spark, data, batch_no, **options):
    silver = build_silver(spark, rows(spark, data), wh.batch_silver_path(f"t{batch_no}"))
    return load_batch(wh, silver, {"batch_no": batch_no, "file_name": f"f{batch_no}",
                                   "file_id": batch_no}, **options)


def table(wh, name, cols):
    return sorted(tuple(r) for r in wh.read(name).select(*cols).collect())


def fact_table(wh):
    return sorted(tuple(r) for r in wh.read("fact_sales").select(
        "Revenue", "Units_Sold", "RevPerUnit", "dim_branch_key", "dim_dealer_key",
        "dim_date_key", "dim_model_key").collect())


@pytest.fixture
def wh(spark, scratch):
    return Warehouse(spark, f"{scratch}/wh")


def test_first_load_and_increment(spark, wh):
    first_load(wh, rows(spark, FIRST))
    assert table(wh, "dim_branch", ["Branch_ID", "BranchName", "dim_branch_key"]) == [
        ("B1", "North", 1), ("B2", "South", 2)]
    assert table(wh, "dim_model", ["Model_ID", "dim_model_key"]) == [
        ("Alp-M1", 1), ("Alp-M2", 2), ("ZED9", 3)]
    assert fact_table(wh) == sorted([(100, 2, 50.0, 1, 1, 1, 1), (90, 3, 30.0, 2, 2, 1, 2),
                                     (70, 1, 70.0, 1, 2, 2, 3)])
    load_increment(wh, spark, INCREMENT, 1)
    assert table(wh, "dim_branch", ["Branch_ID", "BranchName", "dim_branch_key"]) == [
        ("B0", "East", 3), ("B1", "North Hub", 1), ("B2", "South", 2)]
    assert table(wh, "dim_dealer", ["Dealer_ID", "dim_dealer_key"]) == [
        ("D1", 1), ("D2", 2), ("D3", 3)]
    assert table(wh, "dim_date", ["Date_ID", "dim_date_key"]) == [("T1", 1), ("T2", 2), ("T3", 3)]
    assert table(wh, "dim_model", ["Model_ID", "dim_model_key"])[-1] == ("ZED9", 3)
    assert ("Bet-M1", 4) in table(wh, "dim_model", ["Model_ID", "dim_model_key"])
    assert fact_table(wh) == sorted([(120, 2, 60.0, 1, 1, 1, 1), (90, 3, 30.0, 2, 2, 1, 2),
                                     (70, 1, 70.0, 1, 2, 2, 3), (50, 0, None, 3, 3, 3, 4)])


def test_few_members_are_written_in_few_files(spark, wh):
    first_load(wh, rows(spark, [(f"B{i}", *FIRST[0][1:]) for i in range(60)]))
    load_increment(wh, spark, [(f"B{i}", *INCREMENT[0][1:]) for i in range(40, 100)], 1)
    branches = wh.read("dim_branch")
    assert branches.count() == 100
    assert len(branches.inputFiles()) <= 3  # stored, changed and new members


def test_first_load_has_nothing_to_merge_with(spark, wh, monkeypatch):
    def merge(*_):
        raise AssertionError("there is no stored fact yet")

    monkeypatch.setattr(star, "fact_upsert", merge)
    first_load(wh, rows(spark, FIRST))
    assert wh.read("fact_sales").count() == 3


def test_replay_and_empty_batch_change_nothing(spark, wh):
    first_load(wh, rows(spark, FIRST))
    load_increment(wh, spark, INCREMENT, 1)
    before = {n: table(wh, n, wh.read(n).columns) for n in wh.star.table_names}
    folders = {n: wh.state().tables[n] for n in wh.star.table_names}
    load_increment(wh, spark, INCREMENT, 1)
    load_increment(wh, spark, [], 2)
    after = {n: table(wh, n, wh.read(n).columns) for n in wh.star.table_names}
    assert before == after
    assert folders == {n: wh.state().tables[n] for n in wh.star.table_names}


def test_null_key_is_one_member(spark, wh):
    sale = [(None, "D1", "Alp-M1", 10, 1, "T1", 1, 1, 2021, None, "Acme", "Alpha")]
    first_load(wh, rows(spark, sale))
    load_increment(wh, spark, sale, 1)
    assert table(wh, "dim_branch", ["Branch_ID", "dim_branch_key"]) == [(None, 1)]
    assert len(fact_table(wh)) == 1
    assert star_fact_rows(wh).collect()[0]["Branch_ID"] is None


def test_grain_rows_are_summed(spark, wh):
    two = [("B1", "D1", "M-M1", 100, 2, "T1", 1, 1, 2021, "N", "A", "P"),
           ("B1", "D1", "M-M1", 50, 1, "T1", 1, 1, 2021, "N", "A", "P")]
    first_load(wh, rows(spark, two))
    assert fact_table(wh) == [(150, 3, 50.0, 1, 1, 1, 1)]


def test_unresolved_key_is_refused(spark, wh):
    first_load(wh, rows(spark, FIRST))
    dims = {d.name: wh.read(d.name) for d in wh.star.dimensions}
    stranger = silver_sales(rows(spark, INCREMENT[1:]))
    resolved = batch_fact_rows(stranger, dims, wh.star.fact)
    assert resolved.where("dim_branch_key IS NULL").count() == 1
    with pytest.raises(UnresolvedKeyError):
        check_resolved(resolved, wh.star.fact)


def test_restart_after_stop_gives_uninterrupted_star(spark, scratch):
    clean = Warehouse(spark, f"{scratch}/clean")
    first_load(clean, rows(spark, FIRST))
    load_increment(clean, spark, INCREMENT, 1)

    stopped = Warehouse(spark, f"{scratch}/stopped")
    first_load(stopped, rows(spark, FIRST), atomic=False)
    with pytest.raises(LoadStopped):
        load_increment(stopped, spark, INCREMENT, 1, atomic=False, stop_after_dims=True)
    # The published dimensions already hold the batch's members; the fact does not.
    assert ("B0", 3) in table(stopped, "dim_branch", ["Branch_ID", "dim_branch_key"])
    assert len(fact_table(stopped)) == 3
    load_increment(stopped, spark, INCREMENT, 1, atomic=False)
    for name in clean.star.table_names:
        cols = clean.read(name).columns
        assert table(clean, name, cols) == table(stopped, name, cols)


def test_concurrent_commit_is_refused_and_retried(spark, wh):
    first_load(wh, rows(spark, FIRST))
    version = wh.state().version
    wh.commit(version + 1, {}, {"stage": "other"})
    with pytest.raises(ConcurrentCommitError):
        wh.commit(version + 1, {}, {"stage": "other"})
    load_increment(wh, spark, INCREMENT, 1)
    keys = [r[0] for r in wh.read("dim_branch").select("dim_branch_key").collect()]
    assert sorted(keys) == [1, 2, 3]


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_keys_do_not_depend_on_partitioning(spark, partitions):
    ids = [f"K{i}" for i in range(300)] + [None, "", "k1", "K1 ", "Ä"]
    members = spark.createDataFrame([(k,) for k in ids], "nk string").repartition(partitions)
    keyed = surrogate_keys(members, "nk", "sk", 5, partitions=partitions)
    got = {r["nk"]: r["sk"] for r in keyed.collect()}
    ordered = [None] + sorted(k for k in ids if k is not None)  # code-point order
    assert got == {k: 5 + i for i, k in enumerate(ordered)}


@pytest.mark.parametrize("stored", [
    [("B1", "North", 1), ("B2", "South", 1)],
    [("B1", "North", 1), ("B1", "North", 2)],
])
def test_repeated_stored_keys_are_refused(spark, stored):
    dim = next(
        d for d in CAR_SALES.dimensions if d.name == "dim_branch")
    table = spark.createDataFrame(stored, "Branch_ID string, BranchName string, dim_branch_key long")
    with pytest.raises(DuplicateKeyError):
        members = batch_members(silver_sales(rows(spark, INCREMENT)), dim).selectExpr("*", "1 AS batch_no")
        update_dimension(table, {"rows": 2}, members, dim)


def test_two_concurrent_dimension_loads(spark, wh):
    import threading

    from lakestar.model import DIM_DEALER
    from lakestar.plans.star import load_dimension

    first_load(wh, rows(spark, FIRST))
    batches = [
        [("B1", "D5", "Alp-M1", 1, 1, "T1", 1, 1, 2021, "North", "Echo", "Alpha"),
         ("B1", "D1", "Alp-M1", 1, 1, "T1", 1, 1, 2021, "North", "Acme Ltd", "Alpha")],
        [("B1", "D4", "Alp-M1", 1, 1, "T1", 1, 1, 2021, "North", "Delta", "Alpha"),
         ("B1", "D2", "Alp-M1", 1, 1, "T1", 1, 1, 2021, "North", "Bolt Two", "Alpha")],
    ]
    errors = []

    def run(data):
        try:
            load_dimension(wh, silver_sales(rows(spark, data)), DIM_DEALER, retries=3)
        except Exception as exc:
            errors.append(exc)

    threads = [threading.Thread(target=run, args=(b,)) for b in batches]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert not errors
    dealers = {r[0]: (r[1], r[2]) for r in
               wh.read("dim_dealer").select("Dealer_ID", "DealerName", "dim_dealer_key").collect()}
    assert sorted(k for k, _ in dealers.values()) == ["Acme Ltd", "Bolt Two", "Delta", "Echo"]
    assert sorted(v for _, v in dealers.values()) == [1, 2, 3, 4]
    assert (dealers["D1"][1], dealers["D2"][1]) == (1, 2)


def test_grains_are_stored_once_and_by_number(spark, wh):
    first = first_load(wh, rows(spark, FIRST))
    assert "_batches" not in first.tables  # the fact itself has the rows of the first batch
    load_increment(wh, spark, INCREMENT, 1)
    assert set(wh.read("_batches").columns) == {*wh.star.fact.keys, *wh.star.fact.measures, "batch_no"}
    history = sorted(tuple(r) for r in grain_history(wh).select("batch_no", "Revenue", "Units_Sold", "RevPerUnit").collect())
    assert history == [(0, 70, 1, 70.0), (0, 90, 3, 30.0), (0, 100, 2, 50.0), (1, 50, 0, None), (1, 120, 2, 60.0)]


def test_grains_are_compared_between_batches_after_one_shuffle(spark, wh):
    first_load(wh, rows(spark, FIRST))
    load_increment(wh, spark, INCREMENT, 1)
    before = F.lag("Revenue").over(Window.partitionBy(*wh.star.fact.keys).orderBy("batch_no"))
    changes = grain_history(wh).select("batch_no", before.alias("before"))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_only_rows_within_the_stored_keys_are_compared(spark):
    stored = spark.createDataFrame([(1, 1, 10), (2, 1, 20)], "a long, b long, v long")
    batch = spark.createDataFrame([(2, 1, 25), (3, 1, 30), (1, 2, 40)], "a long, b long, v long")
    merged = fact_upsert(stored, batch, ["a", "b"], {"a": 2, "b": 1})
    assert sorted(map(tuple, merged.collect())) == [(1, 1, 10), (1, 2, 40), (2, 1, 25), (3, 1, 30)]
