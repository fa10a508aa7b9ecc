"""Clustering of label spellings that are transitively connected by single-character edits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import is_missing
from ledgerloom.functions.text import strip
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import stage


def find_single_edit_edges(forms: DataFrame) -> DataFrame:
    """Return `form_id` edges that connect distinct `form` values at edit distance 1, without pairwise comparison.

    A pattern is a form with a wildcard replacing one character or inserted at one position. Forms are one edit
    apart if and only if they share a pattern, so each needs only an edge to the smallest id with that pattern.
    """
    # Even steps insert the wildcard; odd steps replace a character with it.
    prefix = F.substr("form", F.lit(1), F.shiftright("step", 1))
    suffix = F.substr("form", F.shiftright(F.col("step") + 1, 1) + 1)
    patterns = forms.withColumn(
        "step", F.explode(F.sequence(F.lit(0), 2 * F.length("form")))
    ).select(
        "form_id",
        F.shiftright("step", 1).alias("hole"),
        F.concat(prefix, suffix).alias("rest"),
    )
    # Hash long strings, or the shuffle size would grow quadratically with their length.
    patterns = patterns.withColumn(
        "rest",
        F.when(F.length("rest") < 64, F.col("rest")).otherwise(F.sha2("rest", 256)),
    )
    # Forms sharing a pattern differ in one character, so the alphabet size bounds each window partition.
    min_form_id = F.min("form_id").over(Window.partitionBy("hole", "rest"))
    return patterns.select("form_id", min_form_id.alias("other")).filter(
        F.col("form_id") != F.col("other")
    )


def cluster_spellings(df: DataFrame, column: str) -> DataFrame:
    """Return each spelling in the column with its row count, and its cluster's most frequent spelling and size."""
    spellings = stage(
        df.filter(~is_missing(F.col(column)))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
        .withColumn("form", F.lower(strip(column)))
        .withColumn("form_id", F.sha2("form", 256)),
        "spellings",
    )
    components = connected_components(
        find_single_edit_edges(spellings.select("form", "form_id").distinct())
    )
    clustered = lookup_join(
        spellings, components.withColumnRenamed("node", "form_id"), ["form_id"]
    ).withColumn("component", F.coalesce("component", "form_id"))
    clusters = clustered.groupBy("component").agg(
        F.min_by(column, F.struct(-F.col("row_count"), column)).alias(
            f"standard_{column}"
        ),
        F.count("*").alias("cluster_size"),
    )
    return lookup_join(clustered, stage(clusters, "clusters"), ["component"]).drop(
        "component", "form", "form_id"
    )
