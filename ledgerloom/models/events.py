"""Logistic regression for binary transaction events."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.features import feature_column_names, with_feature_columns

# Categorical features are hashed, so the model size is independent of their cardinality.
LABEL_BUCKETS = 4096
ROC_STEPS = 10_000


@dataclass
class EventModel:
    """Predicts the probability of `event` from numeric features (`numbers`) and categorical columns (`labels`).

    The fitted model is saved to `path`, which must not already exist.
    """

    path: str
    event: Column
    numbers: Mapping[str, Column]
    labels: Sequence[str]

    def fit(self, df: DataFrame) -> None:
        """Train and save the model. Single-class input gives a constant prediction, and empty input predicts 0."""
        feature_cols = feature_column_names(self.numbers)
        train_df = with_feature_columns(df, self.numbers).select(
            self.event.cast("double").alias("label"), *feature_cols, *self.labels
        )
        rate = train_df.agg(F.avg("label")).first()[0] or 0.0
        if rate in (0, 1):
            PipelineModel(
                [
                    SQLTransformer(
                        statement=f"SELECT *, {rate}D AS constant FROM __THIS__"
                    )
                ]
            ).save(self.path)
            return
        hasher = FeatureHasher(
            numFeatures=LABEL_BUCKETS, inputCols=list(self.labels), outputCol="hashed"
        )
        assembler = VectorAssembler(
            inputCols=[*feature_cols, "hashed"], outputCol="features"
        )
        # Cache the vectors: training reads them twice, and assembling them costs more than all its iterations.
        vectors = (
            assembler.transform(hasher.transform(train_df))
            .select("label", "features")
            .persist()
        )
        try:
            model = LogisticRegression(regParam=0.001, maxIter=20).fit(vectors)
        finally:
            vectors.unpersist()
        PipelineModel([hasher, assembler, model]).save(self.path)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the event probability predicted by the saved model as `output_col`."""
        scored = PipelineModel.load(self.path).transform(
            with_feature_columns(df, self.numbers)
        )
        probability = (
            F.col("constant")
            if "constant" in scored.columns
            else vector_to_array("probability")[1]
        )
        return scored.select(*df.columns, probability.alias(output_col))


def area_under_roc(
    scored: DataFrame, probability_col: str, event: Column
) -> float | None:
    """Estimate ROC AUC from a fixed-size histogram. Return None unless both classes are present."""
    histogram = scored.groupBy(F.floor(F.col(probability_col) * ROC_STEPS)).agg(
        F.count_if(event), F.count_if(~event)
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
