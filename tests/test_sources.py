"""Sources, sinks and catalog tables: write to a fresh folder and read back."""

from __future__ import annotations

from lakestar.model import BRONZE_DDL, BRONZE_NAMES
from lakestar.operators.members import distinct_members
from lakestar.operators.relational import copy_column, project_alias
from lakestar.sources.catalog import (empty_like, layer_schemas, register_table, table_create,
                                      table_exists, table_or_empty, table_scan)
from lakestar.sources.files import csv_ingest, parquet_overwrite, parquet_scan, sql_path_scan

ROWS = [
    ("B1", "D1", "Alp-M1", 3_000_000_000, 2, "T1", 1, 3, 2021, "North", "Acme, Inc", "Alpha"),
    ("B2", "D2", "ZED9", 90, 0, "T1", 2, 3, 2021, "South", "Bolt", None),
]


def test_parquet_round_trip_and_rerun(spark, scratch):
    df = spark.createDataFrame(ROWS, BRONZE_DDL)
    path = f"{scratch}/silver"
    parquet_overwrite(df, path)
    parquet_overwrite(df, path)
    back = parquet_scan(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(ROWS)
    via_sql = sql_path_scan(spark, "SELECT Branch_ID, Revenue FROM {silver} WHERE Units_Sold = 0",
                            silver=path)
    assert [tuple(r) for r in via_sql.collect()] == [("B2", 90)]


def test_csv_ingest_with_declared_schema(spark, scratch):
    header = ",".join(BRONZE_NAMES)
    text = (header + "\r\n"
            + 'B1,D1,Alp-M1,3000000000,2,T1,1,3,2021,North,"Acme, Inc",Alpha\r\n'
            + "B2,D2,ZED9,90,0,T1,2,3,2021,South,Bolt,\r\n")
    path = f"{scratch}/batch.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    df = csv_ingest(spark, path)
    assert df.schema.simpleString() == spark.createDataFrame([], BRONZE_DDL).schema.simpleString()
    assert sorted(tuple(r) for r in df.collect()) == sorted(ROWS)


def test_catalog_tables(spark, scratch):
    assert layer_schemas(spark, "cars_test") == ("cars_test_silver", "cars_test_gold")
    assert layer_schemas(spark, "cars_test") == ("cars_test_silver", "cars_test_gold")
    name = "cars_test_gold.dim_test"
    df = spark.createDataFrame([("B1", 1)], "Branch_ID string, dim_branch_key bigint")
    table_create(spark, df, name, f"{scratch}/v1")
    assert table_exists(spark, name)
    assert [tuple(r) for r in table_scan(spark, name, ["Branch_ID"]).collect()] == [("B1",)]
    df2 = spark.createDataFrame([("B1", 1), ("B2", 2)], "Branch_ID string, dim_branch_key bigint")
    df2.write.parquet(f"{scratch}/v2")
    register_table(spark, name, f"{scratch}/v2")
    assert table_scan(spark, name).count() == 2
    assert spark.read.parquet(f"{scratch}/v1").count() == 1


def test_empty_and_projections(spark):
    df = spark.createDataFrame(ROWS, BRONZE_DDL)
    empty = table_or_empty(spark, "cars_test_gold.missing", df, ["Branch_ID"], "dim_branch_key")
    assert empty.count() == 0 and empty.columns == ["Branch_ID", "dim_branch_key"]
    assert empty_like(df, ["Dealer_ID"], "k").schema.simpleString() == \
        "struct<Dealer_ID:string,k:bigint>"
    copied = copy_column(df, "Model_ID", "Model_Category")
    assert [r["Model_Category"] for r in copied.orderBy("Branch_ID").collect()] == ["Alp-M1", "ZED9"]
    renamed = project_alias(df, {"branch": "Branch_ID", "units": df["Units_Sold"]})
    assert renamed.columns == ["branch", "units"]
    twice = df.unionByName(df)
    assert distinct_members(twice, "Branch_ID", ["BranchName"]).count() == 2
