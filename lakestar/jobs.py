"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds ``<table>.parquet`` for ``bronze_sales`` (the initial raw
extract), ``landed_files`` (one row per delivered increment file) and
``increment_lines`` (the text of those files, one row per line).  Jobs that
build or update the warehouse keep it below the session's shared checkpoint
folder, in a folder named after the input folder, so later jobs of the same
session find the star earlier jobs published and only do what is missing.
Jobs that drill failure or replay get a warehouse of their own.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.model import CAR_SALES, DIM_DEALER, MODEL_BY_PREFIX, SILVER_NAMES
from lakestar.operators.keys import next_key, surrogate_keys
from lakestar.operators.lookup import lookup
from lakestar.operators.members import (batch_members, match_members, member_lookup,
                                        new_members)
from lakestar.operators.relational import filter_equals
from lakestar.plans import audit, insights, planning, profiling, reports
from lakestar.plans.corrections import repair_lines, withdraw_file
from lakestar.plans.incremental import ensure_first_load, update_star
from lakestar.plans.landing import (bronze_with_increments, files_to_apply, land_increments,
                                    landed_records, manifest_check)
from lakestar.plans.named_star import load_named_star, named_fact_rows
from lakestar.plans.silver import build_silver, silver_sales, with_model_prefix, year_as_text
from lakestar.plans.star import LoadStopped, load_batch, load_dimension, star_fact_rows
from lakestar.plans.warehouse import Commit, Warehouse
from lakestar.session import work_root
from lakestar.sources import fs
from lakestar.sources.catalog import table_scan
from lakestar.sources.files import spread
from lakestar.sources.increments import parse_increment_lines, quarantine_lines


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_sales")


def silver_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the bronze extract, computed on the fly (map-only)."""
    return silver_sales(bronze(spark, data_dir))


def warehouse(spark: SparkSession, data_dir: str, purpose: str = "star") -> Warehouse:
    """The warehouse of ``data_dir`` for ``purpose``, below the checkpoint folder.

    A changed bronze extract gets a new warehouse, so no job returns an old star.
    """
    state = fs.fingerprint(spark, f"{data_dir.rstrip('/')}/bronze_sales.parquet")
    return Warehouse(spark, work_root(spark, data_dir, state, purpose), CAR_SALES)


def _first_load_commit(wh: Warehouse) -> Commit:
    for commit in wh.state().commits:
        if commit.batch.get("batch_no") == 0 and commit.batch.get("stage") == "complete":
            return commit
    raise LookupError("no first load in this warehouse")


def first_loaded(spark: SparkSession, data_dir: str) -> tuple[Warehouse, Commit]:
    wh = warehouse(spark, data_dir)
    ensure_first_load(wh, bronze(spark, data_dir))
    return wh, _first_load_commit(wh)


def up_to_date(spark: SparkSession, data_dir: str, purpose: str = "star",
               **options) -> Warehouse:
    """The warehouse after the first load and every landed increment."""
    wh = warehouse(spark, data_dir, purpose)
    update_star(wh, bronze(spark, data_dir), read_table(spark, data_dir, "landed_files"),
                read_table(spark, data_dir, "increment_lines"), **options)
    return wh


# Silver and simple views -------------------------------------------------

def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the silver folder with bronze plus category and revenue per unit,
    and read it back by path."""
    wh = warehouse(spark, data_dir)
    return build_silver(spark, bronze(spark, data_dir), wh.silver_path)


def units_by_branch_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.units_by_branch_year(silver_view(spark, data_dir))


def sales_for_date_id(spark: SparkSession, data_dir: str, date_id: str = "DT21000") -> DataFrame:
    return filter_equals(silver_view(spark, data_dir), "Date_ID", date_id)


def branch_member_lookup(spark: SparkSession, data_dir: str,
                         branch_id: str = "BR000001") -> DataFrame:
    return member_lookup(silver_view(spark, data_dir), "Branch_ID", ["BranchName"], branch_id)


def model_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_model_prefix(bronze(spark, data_dir)).select("Model_ID", "Model")


def year_as_text_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_as_text(silver_view(spark, data_dir)).select(*SILVER_NAMES)


# Profiles of raw sales -----------------------------------------------------

def null_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_key_profile(bronze(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.exact_duplicate_rows(bronze(spark, data_dir))


def fact_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.fact_grain_duplicates(bronze(spark, data_dir))


def member_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.member_name_conflicts(bronze(spark, data_dir))


def date_id_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.date_id_day_conflicts(bronze(spark, data_dir))


def model_id_pattern_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.model_id_pattern_violations(bronze(spark, data_dir))


def approx_distinct_dealers_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_dealers_per_branch(bronze(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_column_profile(bronze(spark, data_dir))


# Reports over silver --------------------------------------------------------

def units_by_branch_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.units_by_branch_year_rollup(silver_view(spark, data_dir))


def branch_units_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.branch_units_year_over_year(silver_view(spark, data_dir))


def top_branches_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_branches_per_year(silver_view(spark, data_dir))


def top_dealers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_dealers_by_revenue(silver_view(spark, data_dir))


def revenue_per_unit_by_model_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_per_unit_by_model_prefix(silver_view(spark, data_dir))


def approx_median_rev_per_unit_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_median_rev_per_unit_by_prefix(silver_view(spark, data_dir))


# First load of the star -------------------------------------------------------

def _dimension_after_first_load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh, first = first_loaded(spark, data_dir)
    return wh.read(name, first).select(*CAR_SALES.dimension(name).columns)


def dim_branch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_after_first_load(spark, data_dir, "dim_branch")


def dim_dealer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_after_first_load(spark, data_dir, "dim_dealer")


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_after_first_load(spark, data_dir, "dim_date")


def dim_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_after_first_load(spark, data_dir, "dim_model")


def dim_model_prefix_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model dimension declared with the make prefix as its category."""
    wh = warehouse(spark, data_dir, "model_by_prefix")
    state = wh.state()
    if MODEL_BY_PREFIX.name not in state.tables:
        load_dimension(wh, silver_view(spark, data_dir), MODEL_BY_PREFIX)
    return wh.read(MODEL_BY_PREFIX.name).select(*MODEL_BY_PREFIX.columns)


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, first = first_loaded(spark, data_dir)
    return wh.read(CAR_SALES.fact.name, first).select(*CAR_SALES.fact.columns)


def star_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, first = first_loaded(spark, data_dir)
    return star_fact_rows(wh, first)


def star_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, first = first_loaded(spark, data_dir)
    return audit.totals_reconciliation(bronze(spark, data_dir),
                                       wh.read(CAR_SALES.fact.name, first))


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose keys miss the first-loaded dimensions once every member whose
    key starts with ``BR0000`` (any case) is taken out."""
    wh, first = first_loaded(spark, data_dir)
    rows = silver_view(spark, data_dir)
    missing = []
    for dim, label in zip(CAR_SALES.dimensions, ("branch", "dealer", "date", "model")):
        members = wh.read(dim.name, first)
        kept = members.where(~F.coalesce(F.lower(F.col(dim.natural_key)).startswith("br0000"),
                                         F.lit(False)))
        flag = f"_in_{label}"
        rows = lookup(rows, kept, dim.natural_key, dim.natural_key, [F.lit(True).alias(flag)])
        missing.append(F.when(F.col(flag).isNull(), F.lit(label)))
    return (rows.withColumn("missing", F.concat_ws(",", *missing))
            .where(F.col("missing") != "")
            .select("Branch_ID", "Dealer_ID", "Date_ID", "Model_ID", "missing"))


# Increment files ----------------------------------------------------------------

def increment_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_increment_lines(spread(read_table(spark, data_dir, "increment_lines")))


def increment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_lines(spread(read_table(spark, data_dir, "increment_lines")))


def landing_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_check(read_table(spark, data_dir, "landed_files"),
                          read_table(spark, data_dir, "increment_lines"))


def bronze_append_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each increment file once and return bronze: extract plus landed files."""
    wh = warehouse(spark, data_dir)
    land_increments(wh, read_table(spark, data_dir, "landed_files"),
                    read_table(spark, data_dir, "increment_lines"))
    return bronze_with_increments(wh, bronze(spark, data_dir))


def silver_after_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver folder over bronze after the increments landed."""
    wh = warehouse(spark, data_dir)
    land_increments(wh, read_table(spark, data_dir, "landed_files"),
                    read_table(spark, data_dir, "increment_lines"))
    return build_silver(spark, bronze_with_increments(wh, bronze(spark, data_dir)),
                        wh.silver_path)


# The star kept up to date -----------------------------------------------------------

def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_fact_rows(up_to_date(spark, data_dir))


def _dimension_up_to_date(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh = up_to_date(spark, data_dir)
    return wh.read(name).select(*CAR_SALES.dimension(name).columns)


def dim_branch_after_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_up_to_date(spark, data_dir, "dim_branch")


def dim_dealer_after_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_up_to_date(spark, data_dir, "dim_dealer")


def dim_model_after_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_up_to_date(spark, data_dir, "dim_model")


def dim_date_after_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_up_to_date(spark, data_dir, "dim_date")


def _first_increment(spark: SparkSession, data_dir: str) -> tuple[Warehouse, Commit, DataFrame]:
    wh, first = first_loaded(spark, data_dir)
    entries = land_increments(wh, read_table(spark, data_dir, "landed_files"),
                              read_table(spark, data_dir, "increment_lines"))
    if entries:
        records = landed_records(wh, [entries[0]["file_id"]])
    else:
        records = landed_records(wh, [])
    return wh, first, silver_sales(records)


def member_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first increment's dealers: known ones with their stored key, new ones
    without, each with the name the batch carries."""
    wh, first, silver = _first_increment(spark, data_dir)
    members = batch_members(silver, DIM_DEALER)
    matched = match_members(members, wh.read(DIM_DEALER.name, first), "Dealer_ID",
                            "dim_dealer_key")
    return matched.select("Dealer_ID", "DealerName", "dim_dealer_key",
                          F.col("dim_dealer_key").isNull().alias("is_new"))


def new_member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys for the first increment's new dealers, after the stored maximum."""
    wh, first, silver = _first_increment(spark, data_dir)
    stored = wh.read(DIM_DEALER.name, first)
    matched = match_members(batch_members(silver, DIM_DEALER), stored, "Dealer_ID",
                            "dim_dealer_key")
    fresh = new_members(matched, "dim_dealer_key").select("Dealer_ID")
    return surrogate_keys(fresh, "Dealer_ID", "dim_dealer_key",
                          next_key(stored, "dim_dealer_key"))


def gold_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.sales_wide(up_to_date(spark, data_dir))


def revenue_by_branch_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = up_to_date(spark, data_dir)
    return reports.revenue_by_member(wh.read(CAR_SALES.fact.name), wh.read("dim_branch"), "dim_branch_key",
                                     "Branch_ID", "BranchName")


def revenue_by_dealer_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = up_to_date(spark, data_dir)
    return reports.revenue_by_member(wh.read(CAR_SALES.fact.name), wh.read("dim_dealer"), "dim_dealer_key",
                                     "Dealer_ID", "DealerName")


def units_by_model_category_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = up_to_date(spark, data_dir)
    return reports.units_by_model_category(wh.read(CAR_SALES.fact.name), wh.read("dim_model"))


def branch_quarter_results_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly results of each branch.  The star is read by its table names."""
    wh = up_to_date(spark, data_dir)
    wh.register()
    silver = silver_after_increments(spark, data_dir)  # last, since a first load replaces the same folder
    fact, branches, dates = (table_scan(spark, wh.table_name(name))
                             for name in (CAR_SALES.fact.name, "dim_branch", "dim_date"))
    return insights.branch_quarter_results(fact, branches, dates, silver)


def member_history(spark: SparkSession, data_dir: str, purpose: str = "star") -> DataFrame:
    """The names of each branch and dealer; batch 0 is the bronze extract."""
    wh = warehouse(spark, data_dir, purpose)
    entries = land_increments(wh, read_table(spark, data_dir, "landed_files"),
                              read_table(spark, data_dir, "increment_lines"))
    batches = spark.createDataFrame([(e["file_id"], e["batch_no"]) for e in entries], "file_id long, batch_no int")
    columns = ["batch_no", "Branch_ID", "BranchName", "Dealer_ID", "DealerName"]
    first = bronze(spark, data_dir).withColumn("batch_no", F.lit(0)).select(*columns)
    return insights.member_history(first.unionByName(landed_records(wh).join(batches, "file_id").select(*columns)))


def star_type2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The up-to-date fact with the branch and dealer names that held when each sale was loaded."""
    wh = up_to_date(spark, data_dir, "names")
    load_named_star(wh, member_history(spark, data_dir, "names"))
    return named_fact_rows(wh)


def dealer_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.dealer_activity_streaks(silver_after_increments(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.unit_price_outliers(silver_after_increments(spark, data_dir))


def revenue_bridge_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """How volume, mix and prices changed each make's yearly revenue, from a silver folder of its own."""
    path = warehouse(spark, data_dir).batch_silver_path(f"bridge-{uuid.uuid4().hex}")
    build_silver(spark, bronze(spark, data_dir), path)
    return insights.revenue_bridge_by_make(spark, path)


def branch_units_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's monthly units forecast for 2025, and for 2024 to compare with what was sold."""
    return planning.branch_units_forecast(silver_view(spark, data_dir), test_year=2024)


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dealers of the up-to-date star in four segments."""
    revenue = revenue_by_dealer_gold(spark, data_dir)
    return planning.dealer_segments(dealer_activity_streaks(spark, data_dir), revenue)


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.quarantine_by_reason(read_table(spark, data_dir, "landed_files"),
                                         read_table(spark, data_dir, "increment_lines"))


def units_by_branch_year_current(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = up_to_date(spark, data_dir)
    return audit.units_by_branch_year_current(wh, bronze(spark, data_dir))


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.integrity_checks(up_to_date(spark, data_dir))


def increment_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.increment_change_counts(up_to_date(spark, data_dir))


def dimension_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.dimension_change_audit(up_to_date(spark, data_dir))


def fact_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.fact_restatement_diff(up_to_date(spark, data_dir))


def star_replay_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last applied file of the up-to-date star once more; the star it
    returns equals the one before the replay, and no table is rewritten."""
    wh = up_to_date(spark, data_dir)
    applied = [b for b in wh.state().applied() if b.get("file_name")]
    if applied:
        last = applied[-1]
        records = landed_records(wh, [last["file_id"]])
        load_batch(wh, build_silver(spark, records, wh.batch_silver_path("replay")), last)
    return star_fact_rows(wh)


def withdraw_increment_file(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """The star without one landed file, by default the first, after it was loaded with all others."""
    wh = up_to_date(spark, data_dir, "withdrawal")
    files = files_to_apply(read_table(spark, data_dir, "landed_files"))
    if files:
        withdraw_file(wh, file_name or files[0]["file_name"])
        build_silver(spark, bronze_with_increments(wh, bronze(spark, data_dir)), wh.silver_path)
    return star_fact_rows(wh)


def reload_repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star after quarantined lines with grouped digits were repaired and loaded."""
    wh = up_to_date(spark, data_dir, "repair")
    repair_lines(wh)
    build_silver(spark, bronze_with_increments(wh, bronze(spark, data_dir)), wh.silver_path)
    fact = CAR_SALES.fact
    return star_fact_rows(wh).select(*fact.natural_keys, *fact.columns[:-len(fact.keys)])


def landing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed increment files in application order with the lines each
    brought into bronze and into quarantine."""
    return audit.landing_ledger(up_to_date(spark, data_dir))


def fact_history_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact grains, revenue and units after the first load and each increment."""
    return audit.fact_history(up_to_date(spark, data_dir))


def star_atomic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version the up-to-date star was published in, with the fact rows
    whose members are missing in that same version (0 throughout: the four
    dimensions and the fact of a batch are published by one commit)."""
    return audit.published_versions(up_to_date(spark, data_dir))


def concurrent_dimension_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dealers of all landed files into the first-loaded dealer
    dimension, half of the files from each of two threads at the same time.

    Both loads read the same version; the exclusive commit lets one publish and
    the other rebuild on top of it, so no key is issued twice and neither
    batch's names are lost.  Returns the dealer dimension after both.
    """
    wh = warehouse(spark, data_dir, "concurrent")
    ensure_first_load(wh, bronze(spark, data_dir))
    entries = land_increments(wh, read_table(spark, data_dir, "landed_files"),
                              read_table(spark, data_dir, "increment_lines"))
    loaded = {c.batch.get("file_ids") for c in wh.state().commits
              if c.batch.get("stage") == "dimension"}
    halves = [[e["file_id"] for e in entries[turn::2]] for turn in range(2)]
    pending = [ids for ids in halves if ids and ",".join(map(str, ids)) not in loaded]
    errors = []

    def run(file_ids):
        try:
            silver = silver_sales(landed_records(wh, file_ids))
            load_dimension(wh, silver, DIM_DEALER, retries=len(pending) + 1,
                           batch={"file_ids": ",".join(map(str, file_ids))})
        except Exception as exc:
            errors.append(exc)

    threads = [threading.Thread(target=run, args=(ids,)) for ids in pending]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return wh.read(DIM_DEALER.name).select(*DIM_DEALER.columns)


def star_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the load of the increments after their dimensions are published and
    before the fact, then start it again."""
    wh = warehouse(spark, data_dir, "restart")
    try:
        up_to_date(spark, data_dir, "restart", atomic=False, stop_after_dims=True)
    except LoadStopped:
        pass
    up_to_date(spark, data_dir, "restart", atomic=False)
    return star_fact_rows(wh)


# SQL (DuckDB, over the input tables as views) stating what the jobs
# above return where the result is fixed.  A dimension's attribute is the
# greatest value its rows carry, the deterministic choice the loads make.
SALES_FOR_DATE_ID_SQL = """
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year,
       BranchName, DealerName, Product_Name, Model_ID AS Model_Category,
       CAST(Revenue AS DOUBLE) / NULLIF(Units_Sold, 0) AS RevPerUnit
FROM bronze_sales WHERE Date_ID = 'DT21000'
"""

BRANCH_MEMBER_LOOKUP_SQL = """
SELECT DISTINCT Branch_ID, BranchName FROM bronze_sales WHERE Branch_ID = 'BR000001'
"""

DIM_BRANCH_LOAD_SQL = """
SELECT Branch_ID, MAX(BranchName) AS BranchName,
       CAST(ROW_NUMBER() OVER (ORDER BY Branch_ID NULLS FIRST) AS BIGINT) AS dim_branch_key
FROM bronze_sales GROUP BY Branch_ID
"""

DIM_DEALER_LOAD_SQL = """
SELECT Dealer_ID, MAX(DealerName) AS DealerName,
       CAST(ROW_NUMBER() OVER (ORDER BY Dealer_ID NULLS FIRST) AS BIGINT) AS dim_dealer_key
FROM bronze_sales GROUP BY Dealer_ID
"""

DIM_DATE_LOAD_SQL = """
SELECT Date_ID, CAST(ROW_NUMBER() OVER (ORDER BY Date_ID NULLS FIRST) AS BIGINT) AS dim_date_key
FROM (SELECT DISTINCT Date_ID FROM bronze_sales)
"""

DIM_MODEL_LOAD_SQL = """
SELECT Model_ID, Model_ID AS Model_Category,
       CAST(ROW_NUMBER() OVER (ORDER BY Model_ID NULLS FIRST) AS BIGINT) AS dim_model_key
FROM (SELECT DISTINCT Model_ID FROM bronze_sales)
"""

DIM_MODEL_PREFIX_CATEGORY_SQL = """
SELECT Model_ID, split_part(Model_ID, '-', 1) AS Model_Category,
       CAST(ROW_NUMBER() OVER (ORDER BY Model_ID NULLS FIRST) AS BIGINT) AS dim_model_key
FROM (SELECT DISTINCT Model_ID FROM bronze_sales)
"""

_FIRST_LOAD_GRAINS = """
WITH g AS (SELECT Branch_ID, Dealer_ID, Date_ID, Model_ID,
                  CAST(SUM(Revenue) AS BIGINT) AS Revenue,
                  CAST(SUM(Units_Sold) AS BIGINT) AS Units_Sold
           FROM bronze_sales GROUP BY Branch_ID, Dealer_ID, Date_ID, Model_ID),
     b AS (SELECT Branch_ID, ROW_NUMBER() OVER (ORDER BY Branch_ID NULLS FIRST) AS k
           FROM (SELECT DISTINCT Branch_ID FROM bronze_sales)),
     d AS (SELECT Dealer_ID, ROW_NUMBER() OVER (ORDER BY Dealer_ID NULLS FIRST) AS k
           FROM (SELECT DISTINCT Dealer_ID FROM bronze_sales)),
     t AS (SELECT Date_ID, ROW_NUMBER() OVER (ORDER BY Date_ID NULLS FIRST) AS k
           FROM (SELECT DISTINCT Date_ID FROM bronze_sales)),
     m AS (SELECT Model_ID, ROW_NUMBER() OVER (ORDER BY Model_ID NULLS FIRST) AS k
           FROM (SELECT DISTINCT Model_ID FROM bronze_sales)),
     f AS (SELECT g.*, CAST(b.k AS BIGINT) AS dim_branch_key, CAST(d.k AS BIGINT) AS dim_dealer_key,
                  CAST(t.k AS BIGINT) AS dim_date_key, CAST(m.k AS BIGINT) AS dim_model_key,
                  CAST(g.Revenue AS DOUBLE) / NULLIF(g.Units_Sold, 0) AS RevPerUnit
           FROM g JOIN b ON g.Branch_ID IS NOT DISTINCT FROM b.Branch_ID
                  JOIN d ON g.Dealer_ID IS NOT DISTINCT FROM d.Dealer_ID
                  JOIN t ON g.Date_ID IS NOT DISTINCT FROM t.Date_ID
                  JOIN m ON g.Model_ID IS NOT DISTINCT FROM m.Model_ID)
"""

FACT_SALES_LOAD_SQL = _FIRST_LOAD_GRAINS + """
SELECT Revenue, Units_Sold, RevPerUnit, dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key
FROM f
"""

STAR_FIRST_LOAD_SQL = _FIRST_LOAD_GRAINS + """
SELECT Branch_ID, Dealer_ID, Date_ID, Model_ID, dim_branch_key, dim_dealer_key, dim_date_key,
       dim_model_key, Revenue, Units_Sold, RevPerUnit
FROM f
"""

STAR_TOTALS_RECONCILIATION_SQL = """
WITH s AS (SELECT COUNT(*) AS n, CAST(SUM(Revenue) AS BIGINT) AS r,
                  CAST(SUM(Units_Sold) AS BIGINT) AS u FROM bronze_sales),
     g AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT Branch_ID, Dealer_ID, Date_ID, Model_ID
                                      FROM bronze_sales))
SELECT s.n AS source_rows, g.n AS fact_rows, s.r AS source_revenue, s.r AS fact_revenue,
       s.u AS source_units, s.u AS fact_units, TRUE AS balanced
FROM s, g
"""

FACT_ORPHAN_KEYS_SQL = """
SELECT Branch_ID, Dealer_ID, Date_ID, Model_ID,
       concat_ws(',', CASE WHEN lower(Branch_ID) LIKE 'br0000%' THEN 'branch' END,
                      CASE WHEN lower(Dealer_ID) LIKE 'br0000%' THEN 'dealer' END,
                      CASE WHEN lower(Date_ID) LIKE 'br0000%' THEN 'date' END,
                      CASE WHEN lower(Model_ID) LIKE 'br0000%' THEN 'model' END) AS missing
FROM bronze_sales
WHERE lower(Branch_ID) LIKE 'br0000%' OR lower(Dealer_ID) LIKE 'br0000%'
   OR lower(Date_ID) LIKE 'br0000%' OR lower(Model_ID) LIKE 'br0000%'
"""
