"""Lossless reading and writing of CSV files with a header row and quotes escaped by doubling."""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.csv_text import has_stray_quote, split_fields, unquote
from ledgerloom.operators.sizing import ensure_parallelism
from ledgerloom.sources.csv_records import read_records
from ledgerloom.sources.files import replacing
from ledgerloom.sources.scratch import scratch_folder
from ledgerloom.sources.tables import read_table

# Columns holding a malformed record's error type and raw text. Both are null for well-formed records.
RECORD_FAULT = "_record_fault"
FAULTY_RECORD = "faulty_record"
RECORD_FAULTS = UNCLOSED_QUOTE, SURPLUS_FIELDS = "unclosed_quote", "surplus_fields"

_DIALECT_OPTIONS = {"header": True, "escape": '"'}
# Spark reads `""` as null by default. With a Unicode noncharacter as `nullValue`, only unquoted empty fields are null.
_READ_OPTIONS = {**_DIALECT_OPTIONS, "nullValue": "\uffff", "enforceSchema": False}
_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write CSV part files to a directory, replacing any previous output, and read them back."""
    with replacing(rows.sparkSession, folder) as path:
        rows.write.options(**_WRITE_OPTIONS).csv(path, mode="append")
    return read_typed_csv(rows.sparkSession, folder, rows.schema)


def export_ledger_csv(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export a full ledger table unchanged for jobs that take CSV input, and return the output directory."""
    output_dir = scratch_folder(spark, table_name)
    write_csv(
        ensure_parallelism(read_table(spark, data_dir, table_name), "line_no"),
        output_dir,
    )
    return output_dir


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read `write_csv` output with the given schema, distinguishing empty strings from nulls."""
    return spark.read.schema(schema).options(**_READ_OPTIONS, multiLine=True).csv(path)


def read_text_csv(
    spark: SparkSession, path: str, number_as: str | None = None
) -> DataFrame:
    """Losslessly read a CSV file, or part files with the same header, as string columns named by the header.

    Short records are padded with nulls. Records with extra fields or an unclosed quote are flagged in `RECORD_FAULT`,
    with their raw text in `FAULTY_RECORD`. `number_as` adds a 1-based record number column unless it is in the header.
    """
    header, records_df = read_records(spark, path)
    column_names = _unique_column_names(header or "")

    def parse_field(index: int) -> Column:
        field = F.get("fields", index)
        return F.when(field != "", unquote(field))

    has_unclosed_quote = F.col("cut_off") | has_stray_quote(F.col("text"))
    has_extra_fields = F.size("fields") > len(column_names)
    error_type = F.when(has_unclosed_quote, UNCLOSED_QUOTE).when(
        has_extra_fields, SURPLUS_FIELDS
    )
    return (
        records_df.withColumn("fields", split_fields(F.col("text")))
        .withColumn(RECORD_FAULT, error_type)
        .select(
            *(
                parse_field(index).alias(name)
                for index, name in enumerate(column_names)
            ),
            *(
                [F.col("number").alias(number_as)]
                if number_as and number_as not in column_names
                else []
            ),
            RECORD_FAULT,
            F.when(F.isnotnull(RECORD_FAULT), F.col("text")).alias(FAULTY_RECORD),
        )
    )


def _unique_column_names(header: str) -> list[str]:
    """Parse column names from the header, suffixing empty, duplicate or reserved names with their index."""
    column_names = []
    used_names = {"", RECORD_FAULT, FAULTY_RECORD}
    for index, name in enumerate(next(csv.reader([header.replace("\r", " ")]))):
        column_names.append(f"{name}_c{index}" if name.lower() in used_names else name)
        used_names.add(name.lower())
    return column_names
