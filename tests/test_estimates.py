"""Tests that approximate queries stay within their stated error bounds of the exact results."""

from collections import Counter

import numpy as np
import pytest

from ledgerloom.dashboard.queries import (
    approx_retention_rollup,
    approx_variance_percentiles,
)
from ledgerloom.ledger.queries import approx_fill_medians
from ledgerloom.warehouse.queries import approx_frequent_products
from tests.support import run_duckdb_query, records, expected_rows_from_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile):
    values = np.array(values, dtype=float)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values > estimate).sum() <= (1.001 - quantile) * len(values) + 1


def test_approx_medians_within_error_bounds(spark, data_dir):
    amounts = expected_rows_from_sql(data_dir, "keyed_amounts")
    estimates = approx_fill_medians(spark, data_dir).collect()
    assert len(estimates) == 5
    for name, count, median in estimates:
        values = [row[name] for row in amounts if row[name] is not None]
        assert count == len(values)
        assert_near_quantile(median, values, 0.5)


def test_approx_variance_percentiles_within_error_bounds(spark, data_dir):
    query = """
        SELECT region, product_category, list(actual_amount - budget_amount) AS variances
        FROM posted_transactions WHERE actual_amount - budget_amount IS NOT NULL GROUP BY ALL"""
    groups = {
        (row["region"], row["product_category"]): row["variances"]
        for row in run_duckdb_query(data_dir, query)
    }
    for row in approx_variance_percentiles(spark, data_dir).collect():
        values = groups.pop((row.region, row.product_category))
        assert (row.value_count, row.max_variance) == (len(values), float(max(values)))
        for percentile in (50, 95, 99):
            assert_near_quantile(row[f"p{percentile}"], values, percentile / 100)
    assert not groups


def test_approx_retention_within_error_bounds(spark, data_dir):
    query = """
        SELECT region, period, count(DISTINCT customer_id) AS customers,
            count(DISTINCT customer_id) FILTER (churn_flag = 1) AS churned_customers
        FROM (
            SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM posted_transactions
        )
        GROUP BY ALL"""
    exact_counts = {
        (row["region"], row["period"]): row for row in run_duckdb_query(data_dir, query)
    }
    for row in approx_retention_rollup(spark, data_dir).collect():
        expected = exact_counts.pop((row.region, row.period))
        for name in ("customers", "churned_customers"):
            assert row[name] == pytest.approx(expected[name], rel=0.03)
        assert row.retention_rate == 1 - row.churned_customers / row.customers
    assert not exact_counts


def test_approx_frequent_products_within_error_bounds(spark, data_dir):
    counts = Counter(
        row["product_key"]
        for row in run_duckdb_query(
            data_dir, "FROM fact_sales WHERE product_key NOT NULL"
        )
    )
    product_names = {
        row["product_key"]: row["product_name"]
        for row in run_duckdb_query(data_dir, "FROM dim_product")
    }
    result_rows = records(approx_frequent_products(spark, data_dir))
    total = counts.total()
    assert {key for key, count in counts.items() if count >= 0.002 * total} <= {
        row["product_key"] for row in result_rows
    }
    for key, name, estimate, total_rows in map(dict.values, result_rows):
        assert abs(estimate - counts[key]) <= 0.001 * total <= counts[key]
        assert (name, total_rows) == (product_names.get(key), total)
