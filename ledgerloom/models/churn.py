"""Predict which transactions will be flagged as churn, to help target retention efforts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.models.events import EventModel, area_under_roc
from ledgerloom.models.features import split_by_cutoff, transaction_features
from ledgerloom.sources.files import write_parquet


def churn_model(path: str) -> EventModel:
    """Build the churn model from numeric transaction features, the claim flag and categorical attributes."""
    numeric_features = {**transaction_features(), "claimed": terms.is_claim()}
    return EventModel(
        path,
        terms.is_churn(),
        numeric_features,
        ("product_category", *terms.CUSTOMER_ATTRIBUTES),
    )


def predict_churn(ledger: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Train on rows before the cutoff, score the rest, and write `model`, `scores` and `quality` to a new directory."""
    train_df, test_df = split_by_cutoff(ledger, cutoff)
    model = churn_model(f"{output_dir}/model")
    model.fit(train_df)
    scores = model.score(test_df, "churn_probability").select(
        "line_no", "customer_id", "churn_probability", "churn_flag"
    )
    scored = write_parquet(scores, f"{output_dir}/scores")
    metrics = scored.agg(
        F.count("*").alias("scored_rows"),
        F.lit(area_under_roc(scored, "churn_probability", model.event))
        .cast("double")
        .alias("area_under_roc"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg(model.event.cast("double")).alias("churn_share"),
    )
    write_parquet(metrics, f"{output_dir}/quality")
    return scored.drop("churn_flag")
