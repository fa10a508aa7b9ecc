"""K-means customer segmentation on recency, frequency and revenue."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.dashboard import terms
from ledgerloom.functions.money import money_sum_or_zero
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import write_parquet
from ledgerloom.sources.scratch import literal_table, stage

FEATURES = ("recency_days", "transactions", "revenue")
_MODEL_SCHEMA = "feature string, mean double, deviation double, centres array<double>"


def customer_activity(ledger: DataFrame) -> DataFrame:
    """Compute days since the last transaction, transaction count and revenue for each named customer."""
    customers = (
        ledger.filter(terms.is_named_customer())
        .groupBy("customer_id")
        .agg(
            F.max("date").alias("last"),
            F.count("*").alias("transactions"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
    )
    recency = F.datediff(ledger.agg(F.max("date")).scalar(), "last")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *FEATURES
    )


def _log_transform(feature: str) -> Column:
    return F.log1p(F.greatest(F.col(feature).cast("double"), F.lit(0.0)))


def _standardize(feature: str, mean: float | None, stddev: float | None) -> Column:
    return (_log_transform(feature) - mean) / stddev if stddev else F.lit(0.0)


def fit_segments(
    customers: DataFrame, num_clusters: int = 5, num_inits: int = 3
) -> DataFrame:
    """Fit k-means and return one row per feature with its scaling parameters and centroid coordinates.

    K-means can converge to a poor local optimum, so the best of several initializations is kept.
    """
    moments = customers.agg(
        *(
            F.array(F.avg(_log_transform(name)), F.stddev_pop(_log_transform(name)))
            for name in FEATURES
        )
    ).first()
    scaling = [(name, *stats) for name, stats in zip(FEATURES, moments, strict=True)]
    centroids = [[0.0] * len(FEATURES)]
    if any(stddev for _, _, stddev in scaling):
        vectors = customers.select(
            array_to_vector(F.array(*(_standardize(*row) for row in scaling))).alias(
                "features"
            )
        )
        fit_tasks = (
            partial(
                KMeans(k=num_clusters, maxIter=50, tol=0.005, seed=seed).fit, vectors
            )
            for seed in range(num_inits)
        )
        best_model = min(
            run_concurrently(customers.sparkSession, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    rows = [
        (*row, [centroid[index] for centroid in centroids])
        for index, row in enumerate(scaling)
    ]
    return literal_table(customers.sparkSession, rows, _MODEL_SCHEMA).coalesce(1)


def assign_segments(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Add `cluster`, the index of the nearest centroid in a model returned by `fit_segments`."""
    squared_diffs = [
        [
            (_standardize(feature, mean, stddev) - coordinate) ** 2
            for coordinate in coordinates
        ]
        for feature, mean, stddev, coordinates in model.collect()
    ]
    distances = F.array(
        *(sum(centroid_diffs) for centroid_diffs in zip(*squared_diffs, strict=True))
    )
    return customers.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def segment_customers(
    ledger: DataFrame, output_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Assign each named customer to a cluster, and write the scaling parameters and centroids to `output_dir/model`."""
    customers = stage(customer_activity(ledger), "customers")
    return assign_segments(
        customers,
        write_parquet(fit_segments(customers, num_clusters), f"{output_dir}/model"),
    )
