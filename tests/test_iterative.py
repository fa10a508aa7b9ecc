"""Tests for iterative algorithms against Python reference implementations."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom.errors import JobError
from ledgerloom.ledger.queries import cluster_region_spellings
from ledgerloom.ledger.spellings import cluster_spellings
from ledgerloom.models import balancing, customer_value, queries
from ledgerloom.models.outliers import trimmed_variance
from ledgerloom.operators import fixed_point
from ledgerloom.sources.scratch import literal_table
from tests import by_hand
from tests.made_up import create_input_df
from tests.support import assert_same_rows, run_duckdb_query, records, submit_test_jobs


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_region_spelling_clusters_match_reference(spark, data_dir):
    regions = [
        row["region"]
        for row in run_duckdb_query(data_dir, "SELECT region FROM raw_transactions")
    ]
    assert_same_rows(
        cluster_region_spellings(spark, data_dir), by_hand.spelling_clusters(regions)
    )


def test_spellings_link_only_within_edit_distance_one(spark):
    # Synthetic typos: a transitive chain, a transposition (edit distance 2), blanks, an emoji and a very long name.
    names = [
        "moor",
        "Mood",
        " WOOD",
        "woods",
        "abcd",
        "abdc",
        " ",
        "\t",
        "x",
        "😀",
        "north😀",
        "north",
        "NA",
        None,
    ]
    names += ["long name " * 300, "long name " * 299 + "long game"]
    regions_df = literal_table(spark, [(name,) for name in names], "region string")
    assert_same_rows(
        cluster_spellings(regions_df, "region"), by_hand.spelling_clusters(names)
    )


def test_trimmed_variance_matches_reference(spark, data_dir):
    expected = list(
        by_hand.trimmed_variance(run_duckdb_query(data_dir, "FROM posted_transactions"))
    )
    assert_same_rows(queries.trim_variance_outliers(spark, data_dir), expected)


def test_outlier_trimming_keeps_constant_and_boundary_values(spark):
    actuals_by_region = {
        "equal": [110] * 30,
        "on the bound": [0, 200] + [100] * 17,
        "cascade": [100, 101] * 20 + [10**n for n in range(3, 15)],
    }
    rows = [
        {
            "region": region,
            "budget_amount": Decimal(100),
            "actual_amount": Decimal(actual),
        }
        for region, actuals in actuals_by_region.items()
        for actual in actuals
    ]
    result_df = trimmed_variance(create_input_df(spark, "posted_transactions", rows))
    assert dict(result_df.select("region", "rounds").collect()) == {
        "equal": 0,
        "on the bound": 0,
        "cascade": 12,
    }


def test_customer_value_matches_reference(spark, data_dir):
    expected = by_hand.customer_values(
        run_duckdb_query(data_dir, "FROM posted_transactions")
    )
    assert_same_rows(queries.expected_customer_value(spark, data_dir), expected)


def test_customer_value_on_long_transition_chain_with_large_table_plans(spark_at_scale):
    base_row = {
        "customer_id": "K",
        "date": date(2024, 1, 1),
        "revenue": Decimal(11),
        "cost": Decimal(1),
        "churn_flag": 0,
    }
    rows = [
        base_row | {"line_no": line_no, "region": str(-line_no)}
        for line_no in range(-12, 0)
    ]
    values_df = customer_value.expected_value(
        create_input_df(spark_at_scale, "posted_transactions", rows), discount=0.9
    )
    expected = {
        str(remaining_steps): 100 * (1 - 0.9**remaining_steps)
        for remaining_steps in range(1, 13)
    }
    assert dict(
        values_df.select("region", "expected_profit").collect()
    ) == pytest.approx(expected, rel=1e-10)


def test_fixed_point_solver_raises_when_convergence_stalls(spark, monkeypatch):
    monkeypatch.setattr(fixed_point, "_PATIENCE", 3)
    initial_df = literal_table(spark, [("x", 0.0)], "unknown string, value double")
    with pytest.raises(JobError, match="stopped improving"):
        fixed_point.solve_fixed_point(
            initial_df,
            lambda df: df.select("unknown", F.lit(1.0).alias("step")),
            F.max("step"),
            F.max("step"),
            0.1,
        )


def assert_balanced(result_df, ledger_rows):
    """Assert that budgets are scaled by one factor per customer, category and month to match all marginal totals."""
    keys = ["customer_id", "product_category", "month_year"]
    eligible_pdf = pd.DataFrame(
        row
        for row in ledger_rows
        if (row["budget_amount"] or 0) > 0 < (row["actual_amount"] or 0)
    )
    eligible_pdf = eligible_pdf.assign(
        month_year=eligible_pdf["date"].astype(str).str[:7]
    ).fillna({"product_category": "(none)"})
    result_pdf = pd.DataFrame(records(result_df)).fillna({"product_category": "(none)"})
    assert (
        result_pdf.set_index(keys)["budget"].to_dict()
        == eligible_pdf.groupby(keys)["budget_amount"].sum().to_dict()
    )
    for key in keys:
        expected_totals = eligible_pdf.groupby(key)["actual_amount"].sum().astype(float)
        np.testing.assert_allclose(
            result_pdf.groupby(key)["balanced_budget"].sum(), expected_totals, rtol=1e-7
        )
    design_matrix = pd.get_dummies(result_pdf[keys]).to_numpy(float)
    log_ratios = np.log(
        result_pdf["balanced_budget"] / result_pdf["budget"].astype(float)
    )
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_ratios)[0],
        log_ratios,
        atol=1e-8,
    )


def make_spend_row(customer, category, month_offset, budget, actual):
    return {
        "customer_id": customer,
        "product_category": category,
        "date": date(2000 + month_offset // 12, 1 + month_offset % 12, 1),
        "budget_amount": Decimal(budget),
        "actual_amount": Decimal(actual),
    }


@pytest.fixture(scope="module")
def balancings(request, spark, spark_at_scale, sample_dir, awkward_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    chain_rows = [
        make_spend_row(f"C{index}", "A", index + offset, 1 + 999 * offset, 500)
        for index in range(12)
        for offset in (0, 1)
    ]
    dense_rows = [
        make_spend_row(f"C{n % 3}", [None, "A"][n % 2], n % 5, 100 + n, 90 + n * 7 % 40)
        for n in range(30)
    ]
    synthetic_cases = {
        "weakly linked chain": (spark, chain_rows),
        "large-table plans": (spark_at_scale, dense_rows),
    }

    def run_balancing(case):
        if case in data_dirs:
            return queries.rebalance_budgets(spark, data_dirs[case]), run_duckdb_query(
                data_dirs[case], "FROM posted_transactions"
            )
        session, rows = synthetic_cases[case]
        return (
            balancing.balance_budgets(
                create_input_df(session, "posted_transactions", rows)
            ),
            rows,
        )

    yield from submit_test_jobs(request, run_balancing)


@pytest.mark.parametrize(
    "case", ["sample", "awkward", "weakly linked chain", "large-table plans"]
)
def test_balanced_budgets_match_marginal_totals(case, balancings, request):
    assert_balanced(*balancings[request.node.name].result())
