"""Schema constraints for the sales warehouse. Plain files cannot enforce them, so jobs and audits do."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]

FACT = "fact_sales"
# Each foreign key in the fact table has the same name as the dimension's primary key.
DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_segment": "segment_key",
    "dim_country": "country_key",
    "dim_discount_band": "discount_band_key",
}
PRIMARY_KEYS = {**DIMENSION_KEYS, FACT: "sales_key"}
TABLES = tuple(PRIMARY_KEYS)

# Columns that identify a member in source data. The first is required; the rest use null-safe equality.
NATURAL_KEYS = {
    "dim_product": ("product_name", "product_category"),
    "dim_segment": ("segment_name",),
    "dim_country": ("country_name",),
    "dim_date": ("date",),
}

MEASURES = (
    "units_sold",
    "manufacturing_price",
    "sale_price",
    "gross_sales",
    "discounts",
    "net_sales",
    "cogs",
    "profit",
)

REQUIRED_COLUMNS = {
    "dim_date": (
        "date_key",
        "date",
        "day",
        "month_number",
        "month_name",
        "quarter",
        "year",
        "day_of_week",
        "day_of_week_name",
        "is_weekend",
    ),
    "dim_product": ("product_key", "product_name"),
    "dim_segment": ("segment_key", "segment_name"),
    "dim_country": ("country_key", "country_name"),
    "dim_discount_band": ("discount_band_key", "band_name"),
    FACT: ("sales_key", *DIMENSION_KEYS.values(), *MEASURES),
}

MAX_LENGTHS = {
    "month_name": 20,
    "day_of_week_name": 10,
    "product_name": 50,
    "product_category": 50,
    "segment_name": 50,
    "segment_description": 100,
    "country_name": 50,
    "country_code": 3,
    "region": 50,
    "band_name": 20,
}
DECIMAL_TYPES = {
    "min_discount": "decimal(5,2)",
    "max_discount": "decimal(5,2)",
    **dict.fromkeys(MEASURES, "decimal(18,2)"),
}

DEFAULT_TO_ZERO = ("min_discount", "max_discount", "discounts")
DEFAULT_TO_LOAD_TIME = ("created_date", "modified_date", "record_created")


def dimension_join_order(dimensions: Iterable[str]) -> list[str]:
    """Order dimensions so that `dim_product` is joined first.

    It is the only one that can grow too large to broadcast, and hot keys are cheapest to detect before any joins.
    """
    return sorted(dimensions, key=lambda name: name != "dim_product")


def month_key(date_key: Column | str = "date_key") -> Column:
    """Return the yyyymm partition value, clamped to [190000, 210000]. Null keys map to the lower bound."""
    return F.least(
        F.greatest(F.call_function("div", date_key, F.lit(100)), F.lit(190000)),
        F.lit(210000),
    )


def is_too_long(column: str) -> Column:
    """Check whether a string exceeds its declared length."""
    return F.length(column) > MAX_LENGTHS[column]


def is_too_large(column: str) -> Column:
    """Check whether a number, rounded to two decimal places, overflows its declared type."""
    return F.isnotnull(column) & F.col(column).try_cast(DECIMAL_TYPES[column]).isNull()


def value_violations(
    required_cols: Sequence[str], bounded_cols: Sequence[str]
) -> dict[str, Column]:
    """Build conditions, keyed by reject reason, for nulls in `required_cols` and oversized values in `bounded_cols`."""
    return (
        {f"null:{name}": F.isnull(name) for name in required_cols}
        | {
            f"too_long:{name}": is_too_long(name)
            for name in bounded_cols
            if name in MAX_LENGTHS
        }
        | {
            f"too_large:{name}": is_too_large(name)
            for name in bounded_cols
            if name in DECIMAL_TYPES
        }
    )
