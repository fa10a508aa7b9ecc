"""Test reports against hand-calculated results on small synthetic datasets."""

import math
from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.dashboard import budgets, customers, kpis, trends
from ledgerloom.ledger.cleaning import split_valid_and_rejected
from ledgerloom.ledger.drift import compute_population_drift
from ledgerloom.warehouse.kpis import kpi_view, canonicalize_names
from ledgerloom.warehouse.returns import match_returns
from tests.made_up import create_input_df


def table(spark, table_name, columns, rows):
    return create_input_df(
        spark,
        table_name,
        [dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


def test_returns_match_fifo_and_exclude_later_sales(spark_at_scale):
    date_keys = [
        20180105,
        20200601,
        20200610,
        20200611,
        20200701,
        20200702,
        20200703,
        20200704,
        20200801,
        20200801,
    ]
    signs = [-1, 1, -1, -1, 1, 1, -1, -1, -1, 1]
    rows = [
        (key, day, Decimal(2 * sign), Decimal(50 * sign))
        for key, (day, sign) in enumerate(zip(date_keys, signs), 1)
    ]
    rows += [rows[2], (11, 20170101, Decimal(2), Decimal(51))]
    result_df = match_returns(
        table(
            spark_at_scale,
            "fact_sales",
            "sales_key date_key units_sold net_sales",
            rows,
        )
    )
    assert sorted(result_df.select("return_key", "sale_key", "matched").collect()) == [
        (1, None, False),
        (3, 2, True),
        (4, None, False),
        (7, 5, True),
        (8, 6, True),
        (9, 10, True),
    ]


@pytest.mark.parametrize(
    "first_day", [date(2024, 1, 5), date(2024, 3, 5), date(2032, 1, 5)]
)
def test_single_misdated_row_does_not_trigger_month_close(spark, first_day):
    # January closes at February's second row. One January row arrives just before the close and two arrive late.
    months = [1] * 9 + [2, 1, 2, 2, 1, 2, 1]
    dates = [first_day, *(date(2024, month, 5) for month in months)]
    rows = [
        (line_no, day, Decimal(10), Decimal(4)) for line_no, day in enumerate(dates)
    ]
    result_df = trends.compute_restatements(
        table(spark, "posted_transactions", "line_no date revenue cost", rows)
    )
    restated_df = result_df.filter("late_rows > 0").select(
        "month_year", "rows_at_close", "late_rows", "late_revenue", "late_profit"
    )
    assert restated_df.collect() == [
        ("2024-01", 10 + (first_day < date(2024, 2, 1)), 2, 20, 12)
    ]


def test_assigns_customer_version_as_of_transaction_date(spark):
    rows = [
        (1, 1, "K", "North"),
        (2, 2, "K", "North"),
        (3, 2, "K", "South"),
        (4, 3, "K", "North"),
        (5, 2, "ANONYMOUS", "East"),
    ]
    transactions_df = table(
        spark,
        "posted_transactions",
        "line_no date customer_id region",
        [(line_no, date(2024, 1, day), *rest) for line_no, day, *rest in rows],
    )
    assert sorted(
        customers.with_customer_version(transactions_df)
        .select("line_no", "region", "version")
        .collect()
    ) == [
        (1, "North", 1),
        (2, "South", 2),
        (3, "South", 2),
        (4, "North", 3),
        (5, "East", None),
    ]


def test_revenue_bridge_tracks_new_expansion_churn_and_reactivation(spark):
    sales = [
        ("K", 1, 10),
        ("K", 4, 9),
        ("K", 5, 6),
        ("K", 12, 7),
        ("L", 2, 8),
        ("L", 6, None),
        ("ANONYMOUS", 1, 99),
    ]
    rows = [
        (customer, date(2024, month, 1), revenue and Decimal(revenue))
        for customer, month, revenue in sales
    ]
    rows.append(("ANONYMOUS", date(2025, 1, 1), Decimal(1)))
    bridge_df = customers.compute_revenue_bridge(
        table(spark, "posted_transactions", "customer_id date revenue", rows)
    )
    assert bridge_df.drop("product_category").orderBy("quarter").collect() == [
        (2024, 1, 0, 18, 0, 0, 0, 0, 18, None),
        (2024, 2, 18, 0, 0, 5, 8, 0, 15, 15 / 18),
        (2024, 3, 15, 0, 0, 0, 0, 15, 0, 0),
        (2024, 4, 0, 0, 7, 0, 0, 0, 7, None),
    ]


def test_drift_detects_categorical_shift_and_ignores_change_within_bin(spark):
    baseline_df = table(
        spark,
        "posted_transactions",
        "region cost",
        [(region, Decimal(9)) for region in "AAAB"],
    )
    current_df = table(
        spark,
        "posted_transactions",
        "region cost",
        [(region, Decimal(15)) for region in "BBBB"],
    )
    drift = {
        row.column_name: row[1:]
        for row in compute_population_drift(baseline_df, current_df).collect()
    }
    # With additive smoothing of 0.5 per bin, the proportions shift from 0.7 and 0.3 to 0.1 and 0.9.
    assert drift["region"] == (
        2,
        pytest.approx(0.6 * math.log(7) + 0.6 * math.log(3)),
        "A",
    )
    assert drift["cost"] == (1, 0, "8")


def test_imputation_impact_of_single_missing_revenue(spark):
    rows = [
        (i, f"T{i}", revenue, "1", "0", "0")
        for i, revenue in enumerate(["10", "-30", "80", "N/A"])
    ]
    valid_df, _ = split_valid_and_rejected(
        table(
            spark,
            "raw_transactions",
            "line_no transaction_id revenue cost claim_flag churn_flag",
            rows,
        )
    )
    impact = {
        row.kpi: row[1:] for row in kpis.compute_imputation_impact(valid_df).collect()
    }
    totals = [impact[f"total_{metric}"] for metric in ("revenue", "profit", "cost")]
    assert totals == [(130, 120, 10), (126, 117, 9), (4, 4, 0)]


def test_benford_first_digit_deviation(spark):
    transactions_df = table(
        spark,
        "posted_transactions",
        "actual_amount",
        [(Decimal(text),) for text in ("0.09", "-95", "900", "12", "0")],
    )
    deviation_1 = 0.25 - math.log10(2)
    deviation_9 = 0.75 - math.log10(10 / 9)
    # Leading digits 2 to 8 are absent; their combined expected proportion is log10(9 / 2).
    expected = (
        4,
        (abs(deviation_1) + deviation_9 + math.log10(9 / 2)) / 9,
        9,
        deviation_9,
    )
    assert budgets.run_benford_test(transactions_df).first()[1:] == pytest.approx(
        expected
    )


def test_name_variants_merge_only_after_canonicalization(spark):
    sales = [(1, 1, key, key, Decimal(amount)) for key, amount in ((1, 10), (2, 5))]
    warehouse = {
        "fact_sales": table(
            spark,
            "fact_sales",
            "date_key segment_key country_key product_key net_sales",
            sales,
        ),
        "dim_date": table(
            spark, "dim_date", "date_key year month_name", [(1, 2020, "May")]
        ),
        "dim_segment": table(
            spark, "dim_segment", "segment_key segment_name", [(1, None)]
        ),
        "dim_country": table(
            spark, "dim_country", "country_key country_name", [(1, "Perú"), (2, "PERU")]
        ),
        "dim_product": table(
            spark, "dim_product", "product_key product_name", [(1, "velo"), (2, "Vélo")]
        ),
    }
    assert kpi_view(warehouse).count() == 2
    (merged_row,) = kpi_view(canonicalize_names(warehouse)).collect()
    assert merged_row[:6] == (2020, "May", None, "Perú", "velo", 15)
