"""Tests for the ML models: holdout accuracy, label leakage and degenerate training data."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom.models.anomalies import rank_anomalies
from ledgerloom.models.categories import impute_categories
from ledgerloom.models.churn import predict_churn
from ledgerloom.models.claims import predict_claims
from ledgerloom.models.forecast import forecast_revenue, publish_forecast
from ledgerloom.models.queries import CUTOFF
from ledgerloom.models.segments import FEATURES, segment_customers
from ledgerloom.session import run_concurrently
from ledgerloom.sources.tables import read_table
from tests.by_hand import area_under_roc
from tests.made_up import create_input_df
from tests.support import assert_same_rows, run_duckdb_query, records


@pytest.fixture(scope="module")
def ledger(spark, large_dir):
    return read_table(spark, large_dir, "posted_transactions")


@pytest.fixture(scope="module")
def truth(ledger):
    return ledger.toArrow().to_pandas().set_index("line_no")


@pytest.fixture(scope="module")
def awkward_ledger(spark, awkward_dir):
    return read_table(spark, awkward_dir, "posted_transactions")


def to_pandas_by_line_no(df):
    return df.toArrow().to_pandas().set_index("line_no").sort_index()


def read_quality_metrics(spark, output_dir):
    return spark.read.parquet(str(output_dir / "quality")).first()


def test_churn_scores_are_accurate_and_calibrated(spark, ledger, truth, tmp_path):
    scores = to_pandas_by_line_no(predict_churn(ledger, CUTOFF, str(tmp_path)))[
        "churn_probability"
    ]
    churned = truth[truth["date"] >= CUTOFF].sort_index()["churn_flag"] == 1
    assert scores.index.equals(churned.index) and scores.between(0, 1).all()
    assert area_under_roc(scores, churned) >= 0.7
    assert scores.mean() == pytest.approx(churned.mean(), abs=0.01)
    assert read_quality_metrics(spark, tmp_path).area_under_roc == pytest.approx(
        area_under_roc(scores, churned), abs=0.001
    )


def test_claim_predictions_are_accurate_and_calibrated(spark, ledger, truth, tmp_path):
    scores = to_pandas_by_line_no(predict_claims(ledger, CUTOFF, str(tmp_path)))
    policies = truth[
        (truth["date"] >= CUTOFF) & (truth["product_category"] == "Insurance")
    ].sort_index()
    assert scores.index.equals(policies.index) and (scores["expected_claim"] >= 0).all()
    assert (
        area_under_roc(scores["claim_probability"], policies["claim_flag"] == 1) >= 0.68
    )
    claim_amounts = policies["claim_amount"].dropna().astype(float)
    assert scores["expected_claim"][claim_amounts.index].sum() == pytest.approx(
        claim_amounts.sum(), rel=0.15
    )
    assert read_quality_metrics(spark, tmp_path).actual_loss_ratio == pytest.approx(
        claim_amounts.sum() / float(policies["revenue"].sum())
    )


def test_category_imputation_beats_majority_class_baseline(
    spark, ledger, truth, tmp_path
):
    predictions = to_pandas_by_line_no(impute_categories(ledger, CUTOFF, str(tmp_path)))
    labels = truth["product_category"]
    is_training = labels.notna() & (truth["date"] < CUTOFF)
    assert predictions["was_missing"].equals(labels[~is_training].isna().sort_index())
    assert set(predictions["predicted_category"]) <= set(labels[is_training])
    holdout_labels = labels[~is_training].dropna()
    accuracy = (
        predictions["predicted_category"][holdout_labels.index] == holdout_labels
    ).mean()
    baseline_accuracy = (holdout_labels == labels[is_training].mode()[0]).mean()
    assert accuracy >= baseline_accuracy + 0.4
    assert read_quality_metrics(spark, tmp_path)[1:] == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_category_imputation_handles_high_cardinality(spark, tmp_path):
    def make_row(line_no):
        category_id = line_no % 300
        txn_date = date(2023 if line_no < 3600 else 2025, 1, 1)
        features = {
            "budget_amount": Decimal(2 ** (category_id % 20)),
            "orders_count": category_id // 20,
        }
        return {
            "line_no": line_no,
            "date": txn_date,
            "product_category": f"kind {category_id}",
        } | features

    predictions_df = impute_categories(
        create_input_df(spark, "posted_transactions", list(map(make_row, range(3900)))),
        CUTOFF,
        str(tmp_path),
    )
    assert [row.predicted_category for row in sorted(predictions_df.collect())] == [
        f"kind {n}" for n in range(300)
    ]


def test_forecast_beats_trailing_average_baseline(spark, ledger, truth, tmp_path):
    forecasts = publish_forecast(ledger, CUTOFF, str(tmp_path)).collect()
    actual = Counter()
    for row in truth.itertuples():
        actual[row.product_category, f"{row.date:%Y-%m}"] += float(row.revenue or 0)
    assert len(forecasts) == 6 * truth[truth["date"] < CUTOFF][
        "product_category"
    ].nunique(dropna=False)
    for row in forecasts:
        trailing_revenues = [
            revenue
            for (category, month), revenue in actual.items()
            if category == row[0] and "2023-07" <= month < "2024-07"
        ]
        assert row.baseline == pytest.approx(sum(trailing_revenues) / 12)
    errors = [
        sum(abs(row[name] - actual[row[:2]]) for row in forecasts)
        for name in ("forecast", "baseline")
    ]
    assert errors[0] <= 0.5 * errors[1]
    assert read_quality_metrics(spark, tmp_path)[1:] == pytest.approx(errors)


def test_forecast_extrapolates_trend_and_seasonality_despite_misdated_row(spark):
    def compute_revenue(month):
        return round(Decimal(1e6 * 1.01**month * (1 + month % 12 / 10)), 2)

    rows = [
        {
            "date": date(2022 + month // 12, 1 + month % 12, 5),
            "revenue": compute_revenue(month),
        }
        for month in range(30)
    ]
    rows.append({"date": date(2020, 1, 5), "revenue": Decimal(9)})
    forecasts = sorted(
        forecast_revenue(
            create_input_df(spark, "posted_transactions", rows), CUTOFF
        ).collect()
    )
    assert [row.forecast for row in forecasts] == pytest.approx(
        [float(compute_revenue(month)) for month in range(30, 36)]
    )


def run_forecast(spark, revenue_by_lag):
    """Return forecast values for a revenue history keyed by the number of months before the cutoff."""
    revenue_by_month = {
        12 * CUTOFF.year + CUTOFF.month - 1 - lag: Decimal(revenue)
        for lag, revenue in revenue_by_lag.items()
    }
    rows = [
        {"date": date(month // 12, 1 + month % 12, 5), "revenue": revenue}
        for month, revenue in revenue_by_month.items()
    ]
    return [
        row.forecast
        for row in sorted(
            forecast_revenue(
                create_input_df(spark, "posted_transactions", rows), CUTOFF
            ).collect()
        )
    ]


def test_forecast_learns_seasonality_from_data_over_five_years_old(spark):
    revenue_by_lag = {
        lag: 1000 if lag % 12 else 2000 for lag in range(1, 100) if lag % 12 or lag > 60
    }
    assert run_forecast(spark, revenue_by_lag) == pytest.approx(
        [2000, *[1000] * 5], rel=1e-4
    )


def test_forecast_handles_short_history_and_outlier_dates(spark):
    assert run_forecast(spark, {1: 500}) == pytest.approx([500] * 6)
    assert all(
        110 < value < 250
        for value in run_forecast(spark, {24_000: 90, 4: 100, 3: 110, 2: 120, 1: 130})
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_segmentation_clusters_customers_by_rfm_features(
    spark, tables, tmp_path, request
):
    data_dir = request.getfixturevalue(tables)
    result_df = segment_customers(
        read_table(spark, data_dir, "posted_transactions"), str(tmp_path)
    )
    query = """
        SELECT customer_id, (SELECT max(date) FROM posted_transactions) - max(date) AS recency_days,
            count(*) AS transactions, coalesce(sum(revenue), 0) AS revenue
        FROM posted_transactions WHERE customer_id <> 'ANONYMOUS' GROUP BY 1"""
    assert_same_rows(result_df.drop("cluster"), run_duckdb_query(data_dir, query))
    customers = pd.DataFrame(records(result_df))
    features = np.log1p(customers[list(FEATURES)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers["cluster"]).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers["cluster"]).mean() >= 0.98
    assert (
        distances[customers.index, customers["cluster"]].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("revenues", "clusters"), [([5], 1), ([5, 5, 5], 1), ([5, 5, 90, -1, None], 3)]
)
def test_segmentation_handles_few_distinct_feature_vectors(
    spark, tmp_path, revenues, clusters
):
    rows = [
        {
            "customer_id": f"C{n}",
            "date": CUTOFF,
            "revenue": revenue and Decimal(revenue),
        }
        for n, revenue in enumerate(revenues)
    ]
    result_df = segment_customers(
        create_input_df(spark, "posted_transactions", rows), str(tmp_path)
    )
    assert len({row.cluster for row in result_df.collect()}) == clusters


@pytest.mark.parametrize(
    ("model", "outcomes"),
    [
        (predict_churn, {"churn_flag": 1}),
        (predict_claims, {"claim_flag": 1, "claim_amount": 999, "churn_flag": 1}),
        (impute_categories, {"product_category": "Other"}),
        (publish_forecast, {"revenue": 999, "product_category": "Other"}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    awkward_ledger, tmp_path, model, outcomes
):
    is_holdout = F.col("date") >= CUTOFF
    relabeled_df = awkward_ledger.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in outcomes.items()
        }
    )
    original_result_df, relabeled_result_df = run_concurrently(
        relabeled_df.sparkSession,
        lambda: model(awkward_ledger, CUTOFF, str(tmp_path / "one")).drop(
            "was_missing"
        ),
        lambda: model(relabeled_df, CUTOFF, str(tmp_path / "other")).drop(
            "was_missing"
        ),
    )
    expected = records(original_result_df)
    assert expected and None not in [list(row.values())[-1] for row in expected]
    assert_same_rows(relabeled_result_df, expected)


@pytest.mark.parametrize("flag", [0, 1])
def test_churn_model_trained_on_single_class_predicts_that_class(
    awkward_ledger, tmp_path, flag
):
    scores_df = predict_churn(
        awkward_ledger.withColumn("churn_flag", F.lit(flag)), CUTOFF, str(tmp_path)
    )
    assert {row.churn_probability for row in scores_df.collect()} == {flag}


def test_category_model_trained_on_single_class_predicts_that_class(
    awkward_ledger, tmp_path
):
    predictions_df = impute_categories(
        awkward_ledger.withColumn("product_category", F.lit("")), CUTOFF, str(tmp_path)
    )
    assert {row.predicted_category for row in predictions_df.collect()} == {""}


@pytest.mark.parametrize(
    ("model", "answer"),
    [(predict_churn, 0), (predict_claims, 0), (impute_categories, None)],
)
def test_empty_training_set_yields_default_prediction(
    awkward_ledger, tmp_path, model, answer
):
    assert {
        row[-1]
        for row in model(awkward_ledger, date(2000, 1, 1), str(tmp_path)).collect()
    } == {answer}


def test_injected_anomalies_rank_near_top_of_review_queue(spark):
    rng = random.Random(4)

    def make_normal_row(line_no):
        customer = line_no % 20
        base_amount = 100 * 1.5**customer * rng.uniform(0.9, 1.1)
        ratios = {
            "budget_amount": 1,
            "actual_amount": 1,
            "revenue": 2,
            "cost": 1,
            "claim_amount": 0,
        }
        amounts = {
            name: round(Decimal(base_amount * ratio * rng.uniform(0.9, 1.1)), 2)
            for name, ratio in ratios.items()
        }
        region = [None, "North"][line_no % 7 % 2]
        return {
            "line_no": line_no,
            "customer_id": f"C{customer}",
            "region": region,
            "claim_flag": 0,
        } | amounts

    rows = [make_normal_row(line_no) for line_no in range(1000)] + [
        {"line_no": 1000, "customer_id": "ANONYMOUS", "claim_flag": 0}
    ]
    # Inject synthetic anomalies. The last reassigns a normal transaction from the largest customer to the smallest.
    rows[1]["actual_amount"] *= 10
    rows[2]["revenue"] *= -1
    rows[3]["claim_amount"] = Decimal(500)
    rows[19]["customer_id"] = "C0"
    queue = sorted(
        rank_anomalies(create_input_df(spark, "posted_transactions", rows)).collect(),
        key=lambda row: row.position,
    )
    assert [row.position for row in queue] == list(range(1, 1002))
    expected_reasons = {
        1: "spend_to_budget",
        2: "negative_revenue",
        3: "unflagged_claim",
        19: "size",
    }
    assert (
        expected_reasons.items()
        <= {row.line_no: row.main_reason for row in queue[:30]}.items()
    )
