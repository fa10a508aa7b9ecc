"""Sales reports beyond the KPI view."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE, money_sum_or_zero, ratio, total
from ledgerloom.operators.dedup import top_n_per_group
from ledgerloom.operators.estimates import frequent_values
from ledgerloom.operators.joins import join_null_safe, lookup_join
from ledgerloom.sources.scratch import stage
from ledgerloom.warehouse.kpis import kpi_ratio, sales_totals
from ledgerloom.warehouse.schema import FACT, Tables


def band_profitability(warehouse: Tables) -> DataFrame:
    """Report volume, margin and loss-making sales per stored discount band and product category."""
    group_cols = ("band_name", "product_category")
    counts = {
        "row_count": F.lit(1),
        "loss_rows": F.when(
            (F.col("units_sold") > 0) & (F.col("profit") < 0), 1
        ).otherwise(0),
    }
    totals = sales_totals(
        warehouse,
        group_cols,
        counts | {"units_sold": F.col("units_sold")},
        ["dim_discount_band"],
    )
    return totals.select(
        *group_cols,
        *counts,
        F.col("units_sold").cast(MONEY_TYPE),
        F.col("total_sales").cast(MONEY_TYPE).alias("net_sales"),
        F.col("total_profit").cast(MONEY_TYPE).alias("profit"),
        kpi_ratio("profit_margin"),
        kpi_ratio("discount_percentage"),
    )


def top_products(warehouse: Tables, n: int = 5) -> DataFrame:
    """Return the `n` most profitable products per year, country and segment, with their prior-year rank.

    The prior-year rank is computed by counting higher-ranked products, which avoids ranking an entire market.
    """
    market_cols = ["year", "country_name", "segment_name"]
    grain = [*market_cols, "product_name"]
    totals = stage(
        sales_totals(warehouse, grain)
        .dropna(subset="product_name")
        .select(
            *grain,
            *(
                F.zeroifnull(name).cast(MONEY_TYPE).alias(name)
                for name in ("total_profit", "total_sales")
            ),
        ),
        "product-totals",
    )
    sort_key = F.struct((-F.col("total_profit")).alias("loss"), "product_name")
    top_ranked = stage(
        top_n_per_group(
            totals, market_cols, [F.desc("total_profit"), "product_name"], n
        ),
        "leaders",
    )

    prior_year_keys = top_ranked.select(*grain).withColumn("year", F.col("year") - 1)
    prior_sort_keys = (
        join_null_safe(totals, prior_year_keys, grain, "left_semi")
        .groupBy(*market_cols)
        .agg(F.collect_list(sort_key).alias("contenders"))
    )
    prior_ranks = (
        lookup_join(
            totals,
            stage(prior_sort_keys, "contenders"),
            market_cols,
            "inner",
            null_safe=True,
        )
        .select(
            *market_cols,
            sort_key.alias("rival"),
            F.explode("contenders").alias("contender"),
        )
        .groupBy(
            (F.col("year") + 1).alias("year"),
            *market_cols[1:],
            "contender.product_name",
        )
        .agg(
            F.count_if(F.col("rival") <= F.col("contender"))
            .cast("int")
            .alias("prior_position")
        )
    )
    return join_null_safe(top_ranked, prior_ranks, grain, "left").select(
        *market_cols,
        "position",
        "product_name",
        "total_profit",
        "total_sales",
        "prior_position",
    )


def price_volume_bridge(warehouse: Tables) -> DataFrame:
    """Split each category's year-over-year change in net sales into volume, price, new and lost products.

    A product is included in a year only if its units sold, net of returns, are positive.
    """
    filtered_tables = {
        **warehouse,
        FACT: warehouse[FACT].dropna(subset=["units_sold", "net_sales"]),
    }
    grain = ["year", "product_key", "product_category"]
    totals = sales_totals(
        filtered_tables, grain, {"units": F.col("units_sold")}, ["dim_date"]
    )
    yearly = stage(totals.select(*grain, "units", "total_sales"), "product-years")

    def value_for_year(years_ago: int, measure: str) -> Column:
        return F.max(F.when(F.col("years_ago") == years_ago, F.col(measure)))

    year_over_year = (
        yearly.filter(F.col("units") > 0)
        .withColumn("years_ago", F.explode(F.lit([0, 1])))
        .withColumn("year", F.col("year") + F.col("years_ago"))
        .groupBy(*grain)
        .agg(
            value_for_year(1, "total_sales").alias("prior"),
            value_for_year(0, "total_sales").alias("current"),
            (
                value_for_year(1, "total_sales")
                * ratio(value_for_year(0, "units"), value_for_year(1, "units"))
            ).alias("at_prior_price"),
        )
    )
    report_years = (
        yearly.select("year")
        .distinct()
        .filter(F.col("year") > yearly.agg(F.min("year")).scalar())
    )
    return (
        year_over_year.groupBy("year", "product_category")
        .agg(
            money_sum_or_zero("prior").alias("prior_sales"),
            total(F.col("at_prior_price") - F.col("prior")).alias("volume_effect"),
            total(F.col("current") - F.col("at_prior_price")).alias("price_effect"),
            money_sum_or_zero(F.when(F.isnull("prior"), F.col("current"))).alias(
                "new_sales"
            ),
            money_sum_or_zero(F.when(F.isnull("current"), F.col("prior"))).alias(
                "lost_sales"
            ),
            money_sum_or_zero("current").alias("current_sales"),
        )
        .join(report_years, "year", "left_semi")
    )


def frequent_products(warehouse: Tables, min_support: float = 0.002) -> DataFrame:
    """Find frequently sold products using a fixed-size sketch.

    Includes every product whose share of sales rows is at least `min_support`, and none below half that.
    """
    # A cutoff at 75% of `min_support` leaves a 25% error margin; the sketch needs less than 20%.
    sales = warehouse[FACT].dropna(subset="product_key")
    candidates = frequent_values(
        sales,
        F.col("product_key"),
        math.ceil(2 / min_support),
        tracked=math.ceil(20 / min_support),
    )
    frequent = stage(
        candidates.filter(
            F.col("approx_rows") >= 0.75 * min_support * F.col("total_rows")
        ),
        "frequent",
    )
    frequent = frequent.withColumnRenamed("value", "product_key")
    product_names = lookup_join(
        warehouse["dim_product"],
        frequent.select("product_key"),
        ["product_key"],
        "left_semi",
    )
    return frequent.join(product_names, "product_key", "left").select(
        "product_key", "product_name", "approx_rows", "total_rows"
    )
