"""Input table schemas and readers for a directory of `<name>.parquet` tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import InputError
from ledgerloom.sources.files import require_input

SCHEMAS = {
    "raw_transactions": """
        line_no bigint, transaction_id string, date string, customer_id string, segment string,
        product_category string, region string, country string, budget_amount string,
        actual_amount string, cost string, revenue string, claim_flag string, claim_amount string,
        churn_flag string, orders_count string, notes string""",
    "posted_transactions": """
        line_no bigint, transaction_id string, date date, customer_id string, segment string,
        product_category string, region string, country string, budget_amount decimal(18,2),
        actual_amount decimal(18,2), cost decimal(18,2), revenue decimal(18,2), claim_flag int,
        claim_amount decimal(18,2), churn_flag int, orders_count int""",
    "ledger_files": "file_id bigint, file_name string, stage string, content string",
    "dim_date": """
        date_key bigint, date date, day int, month_number int, month_name string, quarter int,
        year int, day_of_week int, day_of_week_name string, is_weekend boolean""",
    "dim_product": """
        product_key bigint, product_name string, product_category string,
        created_date timestamp_ntz, modified_date timestamp_ntz""",
    "dim_segment": """
        segment_key bigint, segment_name string, segment_description string, created_date timestamp_ntz""",
    "dim_country": "country_key bigint, country_name string, country_code string, region string",
    "dim_discount_band": """
        discount_band_key bigint, band_name string, min_discount decimal(7,2), max_discount decimal(7,2)""",
    "fact_sales": """
        sales_key bigint, date_key bigint, product_key bigint, segment_key bigint, country_key bigint,
        discount_band_key bigint, units_sold decimal(18,2), manufacturing_price decimal(18,2),
        sale_price decimal(18,2), gross_sales decimal(18,2), discounts decimal(18,2),
        net_sales decimal(18,2), cogs decimal(18,2), profit decimal(18,2), record_created timestamp_ntz""",
    "sales_feed": """
        feed_id bigint, sent_at timestamp_ntz, sale_date date, product_name string,
        product_category string, segment_name string, segment_description string, country_name string,
        country_code string, region string, discount_pct decimal(7,2), units_sold decimal(24,4),
        manufacturing_price decimal(24,4), sale_price decimal(24,4), gross_sales decimal(24,4),
        discounts decimal(24,4), net_sales decimal(24,4), cogs decimal(24,4), profit decimal(24,4),
        record_created timestamp_ntz, omitted array<string>""",
    "product_changes": """
        change_id bigint, product_key bigint, product_name string, product_category string,
        changed_at timestamp_ntz""",
}


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise `InputError` if the DataFrame is missing any of the required columns."""
    if missing := [column for column in columns if column not in df.columns]:
        raise InputError(f"{source} lacks the columns {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read input tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_parquet_batch(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a batch of Parquet files, failing on missing columns that Spark would silently read as null."""
    require_input(spark, path)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    require_columns(spark.read.parquet(path), df.columns, path)
    return df


def stream_files(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = 2**35,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the table's schema.

    A backlog is processed in micro-batches of `files_per_batch` files if set, otherwise of about `bytes_per_batch`.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    # With the default maxFileAge, Spark silently skips files modified more than a week before the newest file.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    # The streaming file source rejects a single file path, but accepts a glob that matches one file.
    return stream_files(spark, table_path(data_dir, f"{{{name}}}"), name)
