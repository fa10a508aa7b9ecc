"""Merge job: deduplicate products, segments and countries, and remap their sales to the surviving keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.errors import JobError
from ledgerloom.operators.joins import union_all
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import qualify_path, write_parquet
from ledgerloom.sources.scratch import scratch_scope, stage
from ledgerloom.sources.tables import read_tables, table_path
from ledgerloom.warehouse import duplicates
from ledgerloom.warehouse.audits import NAMED_DIMENSIONS
from ledgerloom.warehouse.schema import FACT

REPLACED_KEYS = "replaced_keys"


@scratch_scope()
def run_member_merge(
    spark: SparkSession, tables_dir: str, output_dir: str
) -> DataFrame:
    """Write the deduplicated dimensions, fact table and `replaced_keys`; return per-member totals from the output.

    The job is idempotent and safe to retry: outputs depend only on the input, which is never modified.
    """
    if qualify_path(spark, tables_dir) == qualify_path(spark, output_dir):
        raise JobError(
            f"the merged tables need a folder other than their input, {tables_dir}"
        )
    warehouse = read_tables(spark, tables_dir, [FACT, *NAMED_DIMENSIONS])

    def stage_key_map(name: str) -> tuple[str, DataFrame]:
        return name, stage(
            duplicates.build_survivor_key_map(name, warehouse[name]), "replaced-keys"
        )

    def write_table(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        return name, write_parquet(df, table_path(output_dir, name))

    key_maps = dict(
        run_concurrently(
            spark, *(partial(stage_key_map, name) for name in NAMED_DIMENSIONS)
        )
    )
    outputs = {
        name: duplicates.surviving_members(name, warehouse[name], key_map_df)
        for name, key_map_df in key_maps.items()
    }
    outputs[FACT] = duplicates.remap_fact_keys(warehouse[FACT], key_maps)
    outputs[REPLACED_KEYS] = union_all(
        key_map_df.select(F.lit(name).alias("table_name"), "*")
        for name, key_map_df in key_maps.items()
    )
    written_tables = dict(
        run_concurrently(
            spark, *(partial(write_table, name, df) for name, df in outputs.items())
        )
    )
    replaced_keys_df = written_tables[REPLACED_KEYS]
    return union_all(
        duplicates.member_totals(
            name,
            written_tables[name],
            replaced_keys_df.filter(F.col("table_name") == name),
            written_tables[FACT],
        )
        for name in NAMED_DIMENSIONS
    )
