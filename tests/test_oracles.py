"""Jobs compared with SQL that states their results, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from lakestar import jobs
from lakestar.plans import profiling, reports, silver
from tests.compare import assert_same_rows, duck

CASES = {
    "bronze_to_silver": (jobs.bronze_to_silver, silver.SILVER_ROWS_SQL),
    "units_by_branch_year": (jobs.units_by_branch_year, reports.UNITS_BY_BRANCH_YEAR_SQL),
    "sales_for_date_id": (jobs.sales_for_date_id, jobs.SALES_FOR_DATE_ID_SQL),
    "branch_member_lookup": (jobs.branch_member_lookup, jobs.BRANCH_MEMBER_LOOKUP_SQL),
    "model_prefix": (jobs.model_prefix, silver.MODEL_PREFIX_SQL),
    "year_as_text": (jobs.year_as_text_view, silver.YEAR_AS_TEXT_SQL),
    "null_key_profile": (jobs.null_key_profile, profiling.NULL_KEY_PROFILE_SQL),
    "exact_duplicate_rows": (jobs.exact_duplicate_rows, profiling.EXACT_DUPLICATE_ROWS_SQL),
    "fact_grain_duplicates": (jobs.fact_grain_duplicates, profiling.FACT_GRAIN_DUPLICATES_SQL),
    "member_name_conflicts": (jobs.member_name_conflicts, profiling.MEMBER_NAME_CONFLICTS_SQL),
    "date_id_day_conflicts": (jobs.date_id_day_conflicts, profiling.DATE_ID_DAY_CONFLICTS_SQL),
    "model_id_pattern_violations": (jobs.model_id_pattern_violations,
                                    profiling.MODEL_ID_PATTERN_VIOLATIONS_SQL),
    "units_by_branch_year_rollup": (jobs.units_by_branch_year_rollup,
                                    reports.UNITS_BY_BRANCH_YEAR_ROLLUP_SQL),
    "branch_units_year_over_year": (jobs.branch_units_year_over_year,
                                    reports.BRANCH_UNITS_YEAR_OVER_YEAR_SQL),
    "top_branches_per_year": (jobs.top_branches_per_year, reports.TOP_BRANCHES_PER_YEAR_SQL),
    "top_dealers_by_revenue": (jobs.top_dealers_by_revenue, reports.TOP_DEALERS_BY_REVENUE_SQL),
    "revenue_per_unit_by_model_prefix": (jobs.revenue_per_unit_by_model_prefix,
                                         reports.REVENUE_PER_UNIT_BY_MODEL_PREFIX_SQL),
    "dim_branch_load": (jobs.dim_branch_load, jobs.DIM_BRANCH_LOAD_SQL),
    "dim_dealer_load": (jobs.dim_dealer_load, jobs.DIM_DEALER_LOAD_SQL),
    "dim_date_load": (jobs.dim_date_load, jobs.DIM_DATE_LOAD_SQL),
    "dim_model_load": (jobs.dim_model_load, jobs.DIM_MODEL_LOAD_SQL),
    "dim_model_prefix_category": (jobs.dim_model_prefix_category,
                                  jobs.DIM_MODEL_PREFIX_CATEGORY_SQL),
    "fact_sales_load": (jobs.fact_sales_load, jobs.FACT_SALES_LOAD_SQL),
    "star_first_load": (jobs.star_first_load, jobs.STAR_FIRST_LOAD_SQL),
    "star_totals_reconciliation": (jobs.star_totals_reconciliation,
                                   jobs.STAR_TOTALS_RECONCILIATION_SQL),
    "fact_orphan_keys": (jobs.fact_orphan_keys, jobs.FACT_ORPHAN_KEYS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).collect(), duck(folder, sql))


def test_report_order(spark, small_dir):
    rows = jobs.units_by_branch_year(spark, small_dir).collect()
    expected = duck(small_dir, reports.UNITS_BY_BRANCH_YEAR_SQL)
    assert [tuple(r) for r in rows] == expected
