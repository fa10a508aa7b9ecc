"""Publishing job: enforce the warehouse's constraints and register the valid data as a catalog database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.errors import JobError, RejectedRowsError
from ledgerloom.functions.money import MONEY_TYPE, money_sum_or_zero, total
from ledgerloom.operators.joins import union_all
from ledgerloom.operators.screening import accepted, is_rejected, rejected
from ledgerloom.plans.layout import write_layout
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import qualify_path, write_parquet
from ledgerloom.sources.scratch import literal_table, scratch_scope, stage
from ledgerloom.warehouse import schema
from ledgerloom.warehouse.constraints import validate_dimension, validate_fact
from ledgerloom.warehouse.kpis import VIEW_NAME, kpi_view_sql
from ledgerloom.warehouse.schema import DIMENSION_KEYS, FACT, Tables


@scratch_scope()
def publish(
    spark: SparkSession,
    warehouse: Tables,
    database: str,
    location: str,
    strict: bool = False,
) -> DataFrame:
    """Publish the six tables' valid rows and the KPI view to `database`, and return control totals.

    Table files go to `location` and rejected rows to its `quarantine` directory. Sales that reference a
    rejected dimension member are also rejected. In strict mode, if any row is rejected, write only the
    quarantine and raise `RejectedRowsError`.
    """
    location = qualify_path(spark, location)
    _validate_target_database(spark, database, location)
    validated_tables = _validate_tables(spark, warehouse)
    summary_df = union_all(
        _validation_summary(name, df) for name, df in validated_tables.items()
    )
    summary_rows, *_ = run_concurrently(
        spark,
        summary_df.collect,
        *(
            partial(write_parquet, rejected(df), f"{location}/quarantine/{name}")
            for name, df in validated_tables.items()
        ),
    )
    if strict and (rejected_count := sum(row.rejected_rows for row in summary_rows)):
        raise RejectedRowsError(
            f"{rejected_count} rows rejected; see {location}/quarantine"
        )

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{folder}}", folder=location
    )
    run_concurrently(
        spark,
        *(
            partial(
                _write_and_register_table,
                database,
                location,
                name,
                validated_tables[name],
            )
            for name in DIMENSION_KEYS
        ),
    )
    _write_and_register_table(database, location, FACT, validated_tables[FACT])
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{VIEW_NAME} AS {kpi_view_sql(database)}"
    )
    published_totals_df = union_all(
        _published_summary(name, spark.table(f"{database}.{name}"))
        for name in validated_tables
    )
    return literal_table(spark, summary_rows, summary_df.schema).join(
        published_totals_df, "table_name"
    )


def _validate_target_database(
    spark: SparkSession, database: str, location: str
) -> None:
    """Raise if the database name is invalid or a table registered at another location would shadow a published one."""
    if not (database.isascii() and database.isidentifier()):
        raise JobError(f"not a database name: {database}")
    for name in schema.TABLES:
        if spark.catalog.tableExists(qualified_name := f"{database}.{name}"):
            metadata = {
                row.col_name: row.data_type
                for row in spark.sql(f"DESCRIBE EXTENDED {qualified_name}").collect()
            }
            if metadata.get("Location") != f"{location}/{name}":
                raise JobError(f"{qualified_name} already exists outside {location}")


def _validate_tables(spark: SparkSession, warehouse: Tables) -> Tables:
    def validate_and_stage(name: str) -> DataFrame:
        return stage(validate_dimension(name, warehouse[name]), name)

    dimension_dfs = run_concurrently(
        spark, *(partial(validate_and_stage, name) for name in DIMENSION_KEYS)
    )
    validated_dims = dict(zip(DIMENSION_KEYS, dimension_dfs, strict=True))
    return validated_dims | {
        FACT: validate_fact(
            warehouse[FACT], {name: accepted(df) for name, df in validated_dims.items()}
        )
    }


def _write_and_register_table(
    database: str, location: str, name: str, screened: DataFrame
) -> None:
    """Cast valid rows to their declared types, write them as Parquet, and register an external table.

    The fact table is partitioned by month and clustered by date and product. SQL queries skip files
    using Parquet statistics; `period_report` also prunes the month partitions.
    """
    spark = screened.sparkSession
    path = f"{location}/{name}"
    valid_df = accepted(screened).drop("copies")
    valid_df = valid_df.withColumns(
        {
            c: F.col(c).cast(dtype)
            for c, dtype in schema.DECIMAL_TYPES.items()
            if c in valid_df.columns
        }
    )
    if name == FACT:
        write_layout(valid_df, "date_product", path)
    else:
        write_parquet(valid_df, path)
    columns_ddl = ", ".join(
        _column_ddl(name, column, dtype) for column, dtype in valid_df.dtypes
    )
    qualified_name = f"{database}.{name}"
    storage_ddl = "USING parquet OPTIONS (recursiveFileLookup true) LOCATION {folder}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) {storage_ddl}",
        folder=path,
    )
    spark.catalog.refreshTable(qualified_name)


def _column_ddl(table_name: str, column: str, dtype: str) -> str:
    max_length = schema.MAX_LENGTHS.get(column)
    ddl_parts = [column, f"varchar({max_length})" if max_length else dtype]
    if column in schema.REQUIRED_COLUMNS[table_name]:
        ddl_parts.append("NOT NULL")
    if column in schema.DEFAULT_TO_ZERO:
        ddl_parts.append("DEFAULT 0")
    if column in schema.DEFAULT_TO_LOAD_TIME:
        ddl_parts.append("DEFAULT localtimestamp()")
    return " ".join(ddl_parts)


def _validation_summary(name: str, screened: DataFrame) -> DataFrame:
    return screened.agg(
        F.lit(name).alias("table_name"),
        total("copies").alias("input_rows"),
        total(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(is_rejected()).alias("rejected_rows"),
    )


def _published_summary(name: str, df: DataFrame) -> DataFrame:
    net_sales = (
        money_sum_or_zero("net_sales") if name == FACT else F.lit(None).cast(MONEY_TYPE)
    )
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("published_rows"),
        net_sales.alias("net_sales"),
    )
