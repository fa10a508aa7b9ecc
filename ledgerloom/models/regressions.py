"""Per-group least-squares regressions using built-in aggregates, so no group is collected into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import ratio

MIN_DISCOUNT_VARIATION = 1e-9


def fit_spend_regressions(
    ledger: DataFrame,
    group_cols: Sequence[str] = ("product_category", "region"),
    min_rows: int = 10,
) -> DataFrame:
    """Regress log actual spend on log budget per group. Slope 1 and intercept 0 indicate unbiased budgets.

    The estimates are null for a group with fewer than `min_rows` rows, or in which either amount is constant.
    """
    budget = F.col("budget_amount")
    actual = F.col("actual_amount")
    can_fit = (
        (F.count("*") >= min_rows)
        & (F.min(budget) < F.max(budget))
        & (F.min(actual) < F.max(actual))
    )
    agg_fns = {
        "slope": F.regr_slope,
        "intercept": F.regr_intercept,
        "r_squared": F.regr_r2,
    }
    return (
        ledger.filter((budget > 0) & (actual > 0))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.when(can_fit, agg_fn(F.ln(actual), F.ln(budget))).alias(name)
                for name, agg_fn in agg_fns.items()
            ),
        )
    )


def discount_response(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Estimate the slope of log units sold on the discount rate per category, with product fixed effects.

    Using only within-product variation prevents cheap, heavily discounted products from creating a spurious effect.
    """
    rate = ratio(F.col("discounts"), F.col("gross_sales"))
    log_units = F.ln("units_sold")
    product_stats = (
        fact_sales.filter(
            (F.col("units_sold") > 0)
            & (F.col("gross_sales") > 0)
            & F.isnotnull("discounts")
        )
        .groupBy("product_key")
        .agg(
            F.count("*").alias("rows"),
            F.regr_sxy(log_units, rate).alias("xy"),
            F.regr_sxx(log_units, rate).alias("xx"),
        )
    )
    return (
        product_stats.join(dim_product, "product_key")
        .groupBy("product_category")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("products"),
            F.when(
                F.sum("xx") >= MIN_DISCOUNT_VARIATION, F.sum("xy") / F.sum("xx")
            ).alias("response"),
        )
    )
