"""Sales aggregations over the star schema and the KPI view built on them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE, ratio_or_zero
from ledgerloom.functions.text import fold_name
from ledgerloom.operators.joins import lookup_join, prefilter_by_keys
from ledgerloom.operators.sizing import fits_broadcast
from ledgerloom.sources.scratch import stage
from ledgerloom.warehouse.schema import (
    DIMENSION_KEYS,
    FACT,
    Tables,
    dimension_join_order,
)

VIEW_NAME = "sales_kpis"
MERGED_VIEW_NAME = "sales_kpis_merged_names"
VIEW_GRAIN = ("year", "month_name", "segment_name", "country_name", "product_name")
# A fact row must match each of these dimensions to appear in the view. The discount band is not joined.
VIEW_DIMENSIONS = ("dim_date", "dim_segment", "dim_country", "dim_product")
VIEW_TABLES = (FACT, *VIEW_DIMENSIONS)

# Maps each total in the view to its source measure. Gross sales are only used as a denominator.
VIEW_TOTALS = {
    "total_sales": "net_sales",
    "total_profit": "profit",
    "total_cogs": "cogs",
    "total_discounts": "discounts",
}
TOTALS = {**VIEW_TOTALS, "total_gross": "gross_sales"}
RATIOS = {
    "profit_margin": ("total_profit", "total_sales"),
    "discount_percentage": ("total_discounts", "total_gross"),
    "loss_ratio": ("total_cogs", "total_sales"),
}


def _select_attributes(
    warehouse: Tables, dimension: str, attributes: Sequence[str]
) -> DataFrame:
    table = warehouse[dimension]
    return table.select(
        *(
            name
            for name in table.columns
            if name in (DIMENSION_KEYS[dimension], *attributes)
        )
    )


def join_star(
    warehouse: Tables,
    attributes: Sequence[str],
    dimensions: Sequence[str] = VIEW_DIMENSIONS,
) -> DataFrame:
    """Inner join the fact table to each dimension, adding the requested attributes."""
    sales = warehouse[FACT]
    for name in dimension_join_order(dimensions):
        sales = lookup_join(
            sales,
            _select_attributes(warehouse, name, attributes),
            [DIMENSION_KEYS[name]],
            "inner",
        )
    return sales


def sales_totals(
    warehouse: Tables,
    group_cols: Sequence[str],
    extra_measures: Mapping[str, Column] | None = None,
    dimensions: Sequence[str] = VIEW_DIMENSIONS,
) -> DataFrame:
    """Sum `TOTALS` and `extra_measures` by `group_cols` for sales that match a product and all `dimensions`.

    Only the product dimension grows with the business. When it is too large to broadcast,
    sales are pre-aggregated by product before the join, which also reduces skew from best-sellers.
    """
    measures = {name: F.col(measure) for name, measure in TOTALS.items()} | dict(
        extra_measures or {}
    )
    agg_exprs = [F.sum(name).alias(name) for name in measures]
    products = _select_attributes(warehouse, "dim_product", group_cols)
    sales = join_star(
        warehouse, group_cols, [name for name in dimensions if name != "dim_product"]
    ).withColumns(measures)
    if fits_broadcast(products):
        products = F.broadcast(products)
    else:
        products = prefilter_by_keys(products, warehouse[FACT], ["product_key"])
        sales = sales.groupBy(
            "product_key",
            *(name for name in group_cols if name not in products.columns),
        ).agg(*agg_exprs)
    return sales.join(products, "product_key").groupBy(*group_cols).agg(*agg_exprs)


def kpi_ratio(name: str) -> Column:
    """Compute the named ratio in `RATIOS` from the `TOTALS` columns, as a fraction."""
    numerator, denominator = RATIOS[name]
    return ratio_or_zero(F.col(numerator), F.col(denominator)).alias(name)


def kpi_columns() -> list[Column]:
    """Return the view's four totals and three ratios as expressions over the `TOTALS` columns."""
    return [
        *(F.col(name).cast(MONEY_TYPE) for name in VIEW_TOTALS),
        *map(kpi_ratio, RATIOS),
    ]


def kpi_view(warehouse: Tables, group_cols: Sequence[str] = VIEW_GRAIN) -> DataFrame:
    """Compute KPIs grouped by dimension attributes. Members that share a name are aggregated together."""
    return sales_totals(warehouse, group_cols).select(*group_cols, *kpi_columns())


def canonicalize_names(warehouse: Tables) -> Tables:
    """Standardize segment, country and product names that differ only in case or accents.

    The canonical spelling comes from the member with the lowest key. Only dimension tables are affected.
    """
    canonicalized = dict(warehouse)
    for column in ("segment_name", "country_name", "product_name"):
        name = f"dim_{column.removesuffix('_name')}"
        members = warehouse[name].withColumn("_folded", fold_name(column))
        canonical_names = members.groupBy("_folded").agg(
            F.min_by(column, DIMENSION_KEYS[name]).alias(column)
        )
        renamed = lookup_join(members.drop(column), canonical_names, ["_folded"])
        canonicalized[name] = stage(renamed.select(*warehouse[name].columns), name)
    return canonicalized


def kpi_view_sql(database: str) -> str:
    """Build the SQL definition of the KPI view over the tables in `database`, for registration in the catalog."""
    non_product_cols = ", ".join(name for name in VIEW_GRAIN if name != "product_name")
    joins = " ".join(
        f"JOIN {database}.{name} USING ({DIMENSION_KEYS[name]})"
        for name in VIEW_DIMENSIONS
        if name != "dim_product"
    )
    sums = ", ".join(f"sum({measure}) AS {name}" for name, measure in TOTALS.items())
    totals = ", ".join(
        f"CAST(sum({name}) AS {MONEY_TYPE}) AS {name}" for name in VIEW_TOTALS
    )
    ratios = ", ".join(
        f"if(sum({denominator}) = 0, 0D, double(sum({numerator})) / double(sum({denominator}))) AS {name}"
        for name, (numerator, denominator) in RATIOS.items()
    )
    return f"""
        SELECT {non_product_cols}, product_name, {totals}, {ratios}
        FROM (SELECT {non_product_cols}, product_key, {sums} FROM {database}.{FACT} {joins} GROUP BY ALL)
        JOIN {database}.dim_product USING (product_key)
        GROUP BY ALL"""


def kpi_rollup(
    warehouse: Tables,
    group_cols: Sequence[str] = ("year", "quarter", "region", "country_name"),
) -> DataFrame:
    """Roll up pre-aggregated totals into KPIs with subtotals. `depth` is the number of `group_cols` in use."""
    depth = (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth")
    subtotals = (
        sales_totals(warehouse, group_cols)
        .rollup(*group_cols)
        .agg(depth, *(F.sum(name).alias(name) for name in TOTALS))
    )
    return subtotals.select("depth", *group_cols, *kpi_columns())
