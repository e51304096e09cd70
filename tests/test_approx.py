"""Approximate profiles checked against exact answers computed by DuckDB."""

from __future__ import annotations

import os

import pytest

from lakestar import jobs
from tests.compare import duck


def close_enough(estimate: int, exact: int) -> bool:
    if exact <= 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_column_profile(spark, folder):
    got = {r["column_name"]: r for r in jobs.approx_column_profile(spark, folder).collect()}
    columns = [r[0] for r in duck(folder, "DESCRIBE bronze_sales")]
    assert sorted(got) == sorted(columns)
    for c in columns:
        rows, nulls, exact = duck(folder, f'SELECT COUNT(*), COUNT(*) - COUNT("{c}"), '
                                          f'COUNT(DISTINCT "{c}") FROM bronze_sales')[0]
        assert (got[c]["rows"], got[c]["nulls"]) == (rows, nulls)
        assert close_enough(got[c]["distinct_est"], exact), (c, got[c]["distinct_est"], exact)


def test_distinct_dealers_per_branch(spark, folder):
    got = {r["Branch_ID"]: r["dealers"]
           for r in jobs.approx_distinct_dealers_per_branch(spark, folder).collect()}
    exact = dict(duck(folder, "SELECT Branch_ID, COUNT(DISTINCT Dealer_ID) FROM bronze_sales "
                              "GROUP BY Branch_ID"))
    assert set(got) == set(exact)
    for branch, count in exact.items():
        assert close_enough(got[branch], count), (branch, got[branch], count)


def test_median_rank_window(spark, folder):
    got = {r["Model"]: r["median"]
           for r in jobs.approx_median_rev_per_unit_by_prefix(spark, folder).collect()}
    values = duck(folder, "SELECT split_part(Model_ID, '-', 1), "
                          "list(CAST(Revenue AS DOUBLE) / Units_Sold ORDER BY "
                          "CAST(Revenue AS DOUBLE) / Units_Sold) FROM bronze_sales "
                          "WHERE Revenue IS NOT NULL AND Units_Sold IS NOT NULL "
                          "AND Units_Sold <> 0 GROUP BY 1")
    assert set(got) == {v[0] for v in values}
    for model, ordered in values:
        n = len(ordered)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got[model]]
        assert ranks, (model, got[model])
        window = max(0.01 * n, 1)
        assert any(abs(r - n / 2) <= window for r in ranks), (model, n, ranks[:3])
