"""Impute missing product categories from a transaction's other columns.

A decision tree assigns each transaction to a leaf, and a lookup table maps each leaf to its most frequent
training category. Training uses every row, and any category can be predicted regardless of cardinality.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.models.features import (
    feature_column_names,
    transaction_features,
    with_feature_columns,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import number_rows
from ledgerloom.sources.files import write_parquet
from ledgerloom.sources.scratch import scratch_scope, stage

# The tree stores a count per label at every split, so categories are assigned round-robin to this many labels
# in frequency order. Labels only guide the splits; leaf predictions use the original categories.
_MAX_TREE_LABELS = 256
# Maximum tree depth supported by MLlib (about a billion leaves).
_MAX_TREE_DEPTH = 30


def _numeric_features() -> dict[str, Column]:
    return {**transaction_features(), "claimed": terms.is_claim()}


def _most_frequent_category() -> Column:
    return F.min_by("product_category", F.struct(-F.col("count"), "product_category"))


@scratch_scope()
def fit_category_model(known: DataFrame, path: str) -> str | None:
    """Train on rows with a known category, save the model to a new path, and return the most frequent category."""
    category_counts = stage(known.groupBy("product_category").count(), "categories")
    num_categories, top_category = category_counts.agg(
        F.count("*"), _most_frequent_category()
    ).first()
    # Stage the features so that every pass reuses them and even a constant category remains a join key.
    train_df = stage(
        with_feature_columns(known, _numeric_features()).select(
            "product_category", *feature_column_names(_numeric_features())
        ),
        "known",
    )
    if num_categories:
        ranked = number_rows(
            category_counts, [F.desc("count"), "product_category"], "rank", start=0
        )
        labels = ranked.select(
            "product_category", (F.col("rank") % _MAX_TREE_LABELS).alias("label")
        )
        label_metadata = {
            "ml_attr": {
                "type": "nominal",
                "num_vals": max(min(num_categories, _MAX_TREE_LABELS), 2),
            }
        }
        labelled = lookup_join(train_df, labels, ["product_category"]).withMetadata(
            "label", label_metadata
        )
        assembler = VectorAssembler(
            inputCols=feature_column_names(_numeric_features()), outputCol="features"
        )
        depth = min(num_categories.bit_length() + 4, _MAX_TREE_DEPTH)
        tree = DecisionTreeClassifier(
            maxDepth=depth,
            minInstancesPerNode=10,
            impurity="entropy",
            leafCol="leaf",
            seed=0,
        )
        leaf_model = PipelineModel([assembler, tree.fit(assembler.transform(labelled))])
    else:
        # With no training rows the leaf lookup table is empty, so any column works as a placeholder leaf id.
        leaf_model = PipelineModel(
            [SQLTransformer(statement="SELECT *, x_size AS leaf FROM __THIS__")]
        )
    leaf_model.save(f"{path}/tree")
    leaf_counts = (
        leaf_model.transform(train_df).groupBy("leaf", "product_category").count()
    )
    write_parquet(
        leaf_counts.groupBy("leaf").agg(
            _most_frequent_category().alias("predicted_category")
        ),
        f"{path}/leaves",
    )
    return top_category


def score_categories(df: DataFrame, path: str) -> DataFrame:
    """Add `predicted_category` using the saved model."""
    with_leaf_ids = PipelineModel.load(f"{path}/tree").transform(
        with_feature_columns(df, _numeric_features())
    )
    scored = lookup_join(
        with_leaf_ids, df.sparkSession.read.parquet(f"{path}/leaves"), ["leaf"]
    )
    return scored.select(*df.columns, "predicted_category")


def impute_categories(ledger: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Predict categories for rows missing one and for all rows on or after the cutoff, which form the test set.

    Writes `model`, `scores` and `quality` (accuracy against a most-frequent-category baseline) to a new directory.
    """
    category = F.col("product_category")
    is_train = category.isNotNull() & (F.col("date") < cutoff)
    top_category = fit_category_model(ledger.filter(is_train), f"{output_dir}/model")
    scores = score_categories(ledger.filter(~is_train), f"{output_dir}/model")
    scored = write_parquet(
        scores.select("line_no", category, "predicted_category"), f"{output_dir}/scores"
    )
    metrics = scored.agg(
        F.count(category).alias("tested_rows"),
        F.avg((category == F.col("predicted_category")).cast("double")).alias(
            "accuracy"
        ),
        F.avg((category == F.lit(top_category)).cast("double")).alias(
            "commonest_accuracy"
        ),
    )
    write_parquet(metrics, f"{output_dir}/quality")
    return scored.select(
        "line_no", category.isNull().alias("was_missing"), "predicted_category"
    )
