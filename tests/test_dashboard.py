"""Tests for dashboard measures with groupings and parameters that the named queries do not cover."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.dashboard import measures, star, trends
from ledgerloom.dashboard.kpis import compute_financial_kpis
from ledgerloom.dashboard.rollups import build_rollups
from ledgerloom.ledger.schema import AMOUNT_COLUMNS
from ledgerloom.ledger.step_queries import format_amounts
from ledgerloom.sources.tables import read_table
from tests.made_up import create_input_df
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    expected_rows_from_sql,
)


@pytest.fixture
def ledger(spark):
    """Return a ledger with one churned customer (three insurance rows, negative revenue) and one retained customer."""
    rows = [("A", day, "Insurance", 1) for day in (1, 2, 9)] + [("B", 2, "Loans", 0)]
    return create_input_df(
        spark,
        "posted_transactions",
        [
            {
                "customer_id": customer,
                "date": date(2024, 1, day),
                "product_category": category,
                "region": "North",
                "churn_flag": churn_flag,
                "revenue": Decimal(-10),
                "claim_amount": Decimal(5),
            }
            for customer, day, category, churn_flag in rows
        ],
    )


def test_kpis_and_measures_differ_by_definition(ledger):
    kpis = compute_financial_kpis(ledger).first()
    assert (kpis.retention_rate, kpis.loss_ratio) == (-0.5, 0)
    assert (
        measures.retention_rate(ledger).first()[-1],
        measures.loss_ratio(ledger).first()[-1],
    ) == (0.5, -0.5)


def test_loss_ratio_is_zero_when_insurance_revenue_nets_to_zero(ledger):
    revenue = F.expr("CASE day(date) WHEN 1 THEN 0.1D WHEN 2 THEN 0.2D ELSE -0.3D END")
    assert compute_financial_kpis(
        ledger.withColumn("revenue", revenue), names=["loss_ratio"]
    ).collect() == [(0,)]


def test_measure_filter_overrides_grouping_on_same_column(ledger):
    by_category_df = measures.loss_ratio(ledger, ["product_category"])
    assert {row[0]: row[-1] for row in by_category_df.collect()} == {
        "Insurance": -0.5,
        "Loans": -0.5,
    }
    assert {
        row[0]: row[-1]
        for row in measures.retention_rate(ledger, ["churn_flag"]).collect()
    } == {0: 0, 1: 0}


@pytest.mark.parametrize(
    ("slicer", "customers"),
    [("region", {"North": 2}), ("customer_id", {"A": 1, "B": 1})],
)
def test_kpis_can_be_grouped_by_their_input_columns(ledger, slicer, customers):
    assert (
        dict(
            compute_financial_kpis(ledger, [slicer])
            .select(slicer, "total_customers")
            .collect()
        )
        == customers
    )


@pytest.mark.parametrize(
    "kept", ["true", "line_no IS NULL", "false"], ids=["repeats", "nulls", "empty"]
)
def test_star_schema_and_kpis_from_rollups_match_direct_computation(
    spark, awkward_dir, kept
):
    posted_df = read_table(spark, awkward_dir, "posted_transactions")
    all_null_df = spark.range(2).select(
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in posted_df.dtypes)
    )
    null_keys_df = posted_df.withColumns(
        {name: F.lit(None) for name in ("customer_id", "date")}
    )
    ledger_df = (
        posted_df.union(posted_df).union(null_keys_df).union(all_null_df).filter(kept)
    )
    rollups = build_rollups(ledger_df)
    assert_same_rows(
        compute_financial_kpis(ledger_df, rollups=rollups),
        records(compute_financial_kpis(ledger_df)),
    )
    for actual_df, expected_df in zip(
        star.build_star(ledger_df, rollups)[1:],
        star.build_star(ledger_df)[1:],
        strict=True,
    ):
        assert_same_rows(actual_df, records(expected_df))


def test_regional_risk_plan_has_no_join(ledger):
    assert "Join" not in get_physical_plan(compute_financial_kpis(ledger))


def test_rolling_window_length_is_configurable(ledger):
    rolling_df = trends.compute_rolling_measures(ledger, days=7)
    assert {row.date.day: row.customers for row in rolling_df.collect()} == {
        1: 1,
        2: 2,
        9: 1,
    }


def test_risk_categories_are_configurable(ledger):
    assert dict(star.dim_products(ledger, ["Loans"]).collect()) == {
        "Loans": "Risk Products",
        "Insurance": "Transactional Products",
    }


def test_format_amounts_matches_python_formatting(spark, sample_dir):
    def format_expected(amount):
        return (
            None
            if amount is None
            else f"{amount:,.2f}".replace(",", " ").replace(".", ",")
        )

    expected = [
        row | {name: format_expected(row[name]) for name in AMOUNT_COLUMNS}
        for row in expected_rows_from_sql(sample_dir, "keyed_amounts")
    ]
    assert_same_rows(format_amounts(spark, sample_dir), expected)
