"""Name history in the star.  All sales and names are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakestar.model import BRONZE_DDL, DIM_BRANCH
from lakestar.plans.insights import member_history
from lakestar.plans.named_star import load_named_star, name_versions, named_fact_rows
from lakestar.plans.silver import silver_sales
from lakestar.plans.star import load_batch
from lakestar.plans.warehouse import Warehouse


def sale(branch, name, dealer, dealer_name, date, revenue, units=1):
    return (branch, dealer, "Alp-M1", revenue, units, date, 1, 3, 2021, name, dealer_name, "Alpha")


BATCHES = [
    [sale("B1", "North", "D1", "Acme", "T1", 10), sale("B1", "North", "D1", "Acme", "T2", 20),
     sale(None, None, "D2", "Bolt", "T1", 5), sale("B2", "South", "D2", "Bolt", "T1", 7)],
    [sale("B1", "North Hub", "D1", "Acme", "T2", 21), sale("B1", "North Hub", "D1", "Acme", "T3", 30, 0)],
    [sale("B1", "North", "D2", "Bolt Ltd", "T3", 40), sale(None, "Lost", "D2", "Bolt Ltd", "T2", 6)],
]


def load(spark, wh, count):
    """The named star after the first ``count`` batches, loaded one by one."""
    tables = [spark.createDataFrame(rows, BRONZE_DDL) for rows in BATCHES[:count]]
    known = {b["batch_no"] for b in wh.state().applied()}
    for number, table in enumerate(tables):
        if number not in known:
            load_batch(wh, silver_sales(table), {"batch_no": number, "file_name": f"{number}.csv", "file_id": number})
    sales = None
    for number, table in enumerate(tables):
        tagged = table.withColumn("batch_no", F.lit(number))
        sales = tagged if sales is None else sales.unionByName(tagged)
    load_named_star(wh, member_history(sales))
    return {tuple(r) for r in named_fact_rows(wh).drop("Model_ID", "Units_Sold", "RevPerUnit").collect()}


def test_sales_keep_the_names_of_their_time(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = {("B1", "D1", "T1", "North", "Acme", 0, 10), ("B1", "D1", "T2", "North", "Acme", 0, 20),
             (None, "D2", "T1", None, "Bolt", 0, 5), ("B2", "D2", "T1", "South", "Bolt", 0, 7)}
    assert load(spark, wh, 1) == first
    keys = {tuple(r) for r in wh.read("dim_branch_names").select("Branch_ID", "BranchName", "from_batch", "branch_name_key").collect()}
    after = load(spark, wh, 3)
    assert after == first - {("B1", "D1", "T2", "North", "Acme", 0, 20)} | {
        ("B1", "D1", "T2", "North Hub", "Acme", 1, 21), ("B1", "D1", "T3", "North Hub", "Acme", 1, 30),
        ("B1", "D2", "T3", "North", "Bolt Ltd", 2, 40), (None, "D2", "T2", "Lost", "Bolt Ltd", 2, 6)}
    versions = wh.read("dim_branch_names")
    assert keys < {tuple(r) for r in versions.select("Branch_ID", "BranchName", "from_batch", "branch_name_key").collect()}
    assert sorted(r[0] for r in versions.select("branch_name_key").collect()) == [1, 2, 3, 4, 5, 6]

    version = wh.state().version
    assert load(spark, wh, 3) == after and wh.state().version == version
    load_batch(wh, silver_sales(spark.createDataFrame(BATCHES[2], BRONZE_DDL)),
               {"batch_no": 2, "file_name": "2.csv", "file_id": 2})
    assert load(spark, wh, 3) == after


def test_versions_of_no_members(spark):
    names = spark.createDataFrame([], "dimension string, natural_key string, batch_no int, name string")
    assert name_versions(names, DIM_BRANCH, "key").isEmpty()
