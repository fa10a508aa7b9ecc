"""Predict the probability and expected amount of insurance claims to forecast the loss ratio.

Uses a standard frequency-severity model: logistic regression estimates the claim probability, and
severity is a fitted multiple of the premium.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.functions.money import ratio, total
from ledgerloom.models.events import EventModel, area_under_roc
from ledgerloom.models.features import split_by_cutoff, transaction_features
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import write_parquet


def _frequency_model(model_dir: str) -> EventModel:
    return EventModel(
        f"{model_dir}/frequency",
        terms.is_claim(),
        transaction_features(),
        terms.CUSTOMER_ATTRIBUTES,
    )


def fit_claim_model(policies: DataFrame, model_dir: str) -> None:
    """Train on insurance transactions and save the model to a new directory.

    Severity is net of recoveries and includes amounts on unflagged rows, consistent with the loss ratio.
    """
    premium = F.abs("revenue").cast("double")
    mean_premium = F.coalesce(F.nullif(F.avg(premium), F.lit(0.0)), F.lit(1.0))
    claimed_premiums = total(
        F.when(terms.is_claim(), premium)
    ) + mean_premium * F.count_if(terms.is_claim() & (F.zeroifnull(premium) == 0))
    severity = policies.agg(
        mean_premium.alias("usual_premium"),
        F.greatest(ratio(total("claim_amount"), claimed_premiums), F.lit(0.0)).alias(
            "claim_per_premium"
        ),
    )
    run_concurrently(
        policies.sparkSession,
        lambda: _frequency_model(model_dir).fit(policies),
        lambda: severity.write.parquet(f"{model_dir}/severity"),
    )


def score_claims(policies: DataFrame, model_dir: str) -> DataFrame:
    """Add `claim_probability` and `expected_claim`. Null or zero premiums are imputed with the training mean."""
    severity = policies.sparkSession.read.parquet(f"{model_dir}/severity").first()
    premium = F.coalesce(
        F.nullifzero(F.abs("revenue")).cast("double"), F.lit(severity.usual_premium)
    )
    scored = _frequency_model(model_dir).score(policies, "claim_probability")
    return scored.withColumn(
        "expected_claim",
        F.col("claim_probability") * premium * severity.claim_per_premium,
    )


def predict_claims(ledger: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Train on rows before the cutoff, score the rest, and write `model`, `scores` and `quality` to a new directory."""
    train_df, test_df = split_by_cutoff(ledger.filter(terms.is_insurance()), cutoff)
    fit_claim_model(train_df, f"{output_dir}/model")
    outcome_columns = ("claim_flag", "claim_amount", "revenue")
    scores = score_claims(test_df, f"{output_dir}/model").select(
        "line_no", "claim_probability", "expected_claim", *outcome_columns
    )
    scored = write_parquet(scores, f"{output_dir}/scores")
    metrics = scored.agg(
        F.count("*").alias("scored_rows"),
        F.lit(area_under_roc(scored, "claim_probability", terms.is_claim()))
        .cast("double")
        .alias("area_under_roc"),
        ratio(total("expected_claim"), total("revenue")).alias("predicted_loss_ratio"),
        ratio(total("claim_amount"), total("revenue")).alias("actual_loss_ratio"),
    )
    write_parquet(metrics, f"{output_dir}/quality")
    return scored.drop(*outcome_columns)
