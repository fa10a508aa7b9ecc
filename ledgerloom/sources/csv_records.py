"""Detect CSV record boundaries in parallel, with support for multiline quoted fields.

A task that starts mid-file cannot know whether it is inside quotes, so it tracks both initial states.
Per-split summaries then resolve the actual state. Only lines that belong to multiline records are shuffled.
The lines needed for these steps are staged in separate partitions, so all other lines are read back only once.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerloom.errors import InputError
from ledgerloom.functions.csv_text import ends_inside_quotes
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.files import require_input
from ledgerloom.sources.scratch import SECTION_COLUMN, literal_table, stage

# A record spanning splits that total more than this many bytes is assumed to have an unclosed quote and fails the read.
LONGEST_RECORD_BYTES = 2**26
_SPLIT_KEYS = ["file", "start"]
# Partitions of the staged lines. _MARKED: boundary lines, plus lines of multiline records if the split starts outside
# quotes. _DOUBTFUL: in a multiline record only if the split starts inside quotes. _PLAIN: never in a multiline record.
_MARKED, _DOUBTFUL, _PLAIN = range(3)


class CsvRecords(NamedTuple):
    """The `header` line (None if no file has one) and the data `records`.

    Each record has a 1-based `number`, ordered by file name and position, its `text`, and a `cut_off` flag.
    The flag marks lines from an unclosed quote to the end of the file, each returned as a separate record.
    """

    header: str | None
    records: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read a CSV file, or part files with the same header. Accepts mixed LF and CRLF endings and skips empty lines."""
    require_input(spark, path)
    lines_df = stage(_read_lines_with_quote_state(spark, path), "lines")
    marked_df = lines_df.filter(F.col(SECTION_COLUMN) == _MARKED)
    summaries_df = marked_df.groupBy(*_SPLIT_KEYS).agg(
        F.max("bytes").alias("bytes"),
        F.min(F.when(_is_non_empty_line(), F.col("position"))).alias("first_filled"),
        F.max("position").alias("last"),
        # Positions are increasing, so the lowest bit of this maximum is the quote state after the last line.
        *(
            F.max(2 * F.col("position") + F.col(f"state{case}") % 2).alias(
                f"ending{case}"
            )
            for case in (0, 1)
        ),
        *(F.max(f"record{case}").alias(f"records{case}") for case in (0, 1)),
    )
    # Safe to collect: one row per split, comparable to the task list Spark already keeps on the driver.
    splits = sorted(summaries_df.collect())
    boundaries = list(_resolve_split_boundaries(splits))
    boundaries_df = literal_table(
        spark,
        boundaries,
        "file string, start long, inside boolean, before long, header_at long, cut_off long",
    )

    def resolve_column(prefix: str) -> Column:
        return F.when(F.col("inside"), F.col(f"{prefix}1")).otherwise(
            F.col(f"{prefix}0")
        )

    resolved_df = lookup_join(lines_df, boundaries_df, _SPLIT_KEYS)
    record_no = F.col("before") + resolve_column("record")
    is_header = F.col("position").eqNullSafe(F.col("header_at"))
    # Pushing down this predicate lets the scan skip all but the first Parquet page of each split.
    in_header_range = F.col("position") <= max(
        (split.first_filled or 0 for split in splits), default=0
    )
    headers_df = resolved_df.filter(
        (F.col(SECTION_COLUMN) == _MARKED) & in_header_range & is_header
    )
    min_header, max_header, has_unclosed_quote = headers_df.agg(
        F.min(_strip_carriage_return("line")),
        F.max(_strip_carriage_return("line")),
        F.max("state0"),
    ).first()
    if min_header != max_header or has_unclosed_quote:
        raise InputError(
            f"{path}: a header does not conform to the others, or leaves a quote open"
        )

    resolved_df = resolved_df.filter(~is_header).withColumns(
        {"number": record_no, "cut_off": record_no.eqNullSafe(F.col("cut_off"))}
    )
    is_single_line = (resolve_column("state") == 0) | F.col("cut_off")
    sorted_lines = F.array_sort(F.collect_list(F.struct("start", "position", "line")))[
        "line"
    ]
    any_starts_in_quotes = any(in_quotes for _, _, in_quotes, *_ in boundaries)
    fragments_df = resolved_df.filter(
        F.col(SECTION_COLUMN).isin(
            [_MARKED, _DOUBTFUL] if any_starts_in_quotes else [_MARKED]
        )
        & ~is_single_line
    )
    multiline_df = fragments_df.groupBy("number", "cut_off").agg(
        F.array_join(sorted_lines, "\n").alias("line")
    )
    records_df = (
        resolved_df.filter(is_single_line & _is_non_empty_line())
        .select(*multiline_df.columns)
        .union(multiline_df)
    )
    return CsvRecords(
        min_header,
        records_df.select(
            "number", _strip_carriage_return("line").alias("text"), "cut_off"
        ),
    )


def _is_non_empty_line() -> Column:
    return ~F.col("line").isin("", "\r")


def _strip_carriage_return(column: str) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(
        F.col(column).endswith("\r"), F.left(column, F.length(column) - 1)
    ).otherwise(F.col(column))


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its split, `position` and quote state, assuming a start outside (0) or inside (1) quotes.

    `state` is a bitmask: 2 if the line starts inside quotes, 1 if it ends inside them. `record` is the running count
    of records started in the split. The boundary lines (`landmark`), which are the first non-empty line and the last
    line of each batch of a split, are enough to summarize that split.
    """

    @F.arrow_udf(
        "position long, state0 byte, record0 long, state1 byte, record1 long, landmark boolean"
    )
    def track_quote_state(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        current_split_id = None
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False) for column in batch]
            split_offsets = np.flatnonzero(columns[0][1:] != columns[0][:-1]) + 1
            for split_ids, is_non_empty, end_state0, end_state1 in zip(
                *(np.split(column, split_offsets) for column in columns)
            ):
                if split_ids[0] != current_split_id:
                    current_split_id = split_ids[0]
                    position = 0
                    parser_states = [(False, 0), (True, 0)]
                # Each line resets, preserves or toggles the quote state, so only toggles since the last reset matter.
                is_reset = end_state0 == end_state1
                indices = np.arange(len(split_ids))
                toggle_parity = np.logical_xor.accumulate(end_state0 & ~is_reset)
                last_reset = np.maximum.accumulate(np.where(is_reset, indices, -1))
                output_columns = {"position": position + indices}
                for case, (was_in_quotes, prior_count) in enumerate(parser_states):
                    ends_in_quotes = toggle_parity ^ np.where(
                        last_reset < 0,
                        was_in_quotes,
                        (end_state0 ^ toggle_parity)[last_reset],
                    )
                    starts_in_quotes = np.append(was_in_quotes, ends_in_quotes[:-1])
                    record_counts = prior_count + np.cumsum(
                        is_non_empty & ~starts_in_quotes
                    )
                    output_columns |= {
                        f"state{case}": (2 * starts_in_quotes + ends_in_quotes).astype(
                            np.int8
                        ),
                        f"record{case}": record_counts,
                    }
                    parser_states[case] = ends_in_quotes[-1], record_counts[-1]
                output_columns["landmark"] = (indices == is_non_empty.argmax()) | (
                    indices == indices[-1]
                )
                position += len(split_ids)
                yield pa.record_batch(output_columns).to_struct_array()

    line = F.col("line")
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_block_length").alias("bytes"),
    )
    quote_state = track_quote_state(
        F.xxhash64(*_SPLIT_KEYS),
        _is_non_empty_line(),
        ends_inside_quotes(line, False),
        ends_inside_quotes(line, True),
    )
    lines_df = lines_df.withColumn("traced", quote_state).select(
        *lines_df.columns, "traced.*"
    )
    partition_value = F.when(F.col("landmark") | (F.col("state0") != 0), _MARKED).when(
        F.col("state1") != 0, _DOUBTFUL
    )
    return lines_df.withColumn(SECTION_COLUMN, partition_value.otherwise(_PLAIN)).drop(
        "landmark"
    )


def _resolve_split_boundaries(summaries: list[Row]) -> Iterator[tuple]:
    """Yield each split's initial quote state, record offset, and any header position or unterminated record number."""
    total_records = 0
    for file, splits in groupby(summaries, lambda split: split.file):
        boundaries, in_quotes, has_header, open_record_bytes = [], 0, False, 0
        for split in splits:
            header_position = None if has_header else split.first_filled
            if header_position is not None:
                has_header, total_records = True, total_records - 1
            boundaries.append(
                (file, split.start, bool(in_quotes), total_records, header_position)
            )
            records_started, in_quotes = (
                split[f"records{in_quotes}"],
                split[f"ending{in_quotes}"] % 2,
            )
            total_records, open_record_bytes = total_records + records_started, (
                open_record_bytes + split.bytes
                if in_quotes and not records_started
                else 0
            )
            if open_record_bytes > LONGEST_RECORD_BYTES:
                raise InputError(
                    f"{file}: record {total_records} has a quote that is still open after {open_record_bytes} bytes"
                )
        yield from (
            (*split, total_records if in_quotes else None) for split in boundaries
        )
