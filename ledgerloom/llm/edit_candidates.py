"""Candidate pair generation for an edit-distance similarity join, using only built-in Spark expressions.

The longer line of a pair is split into non-overlapping q-grams, indexed from 0. If the lines are within k edits, some
q-gram i <= k is unedited, with at most i edits before it, at most k - i after it, and at most n in the next n q-grams
for any n. Filtering on this condition gives no false negatives.
See Li et al., "Pass-Join" (2011), and Karkkainen and Na, "Faster Filters for Approximate String Matching" (2007).

A seed is a q-gram combined with either half of the next one, so a seed of the unedited q-gram occurs in the other line
near its original position. Longer lines (members) are joined to shorter ones (probes) on their seeds, and matches are
filtered by position and trailing context. The join can therefore be partitioned into tiles by length, position and
q-gram hash. Each tile needs only a segment of each line and a subset of that segment's seeds. Lines are first packed
with `text_blocks`, so generating and filtering seeds needs only integer arithmetic.

Unrelated lines share seeds by chance, so part of the cost is quadratic in the number of lines of similar length.
Each line is replicated to many tiles, so tiles run in sequential batches (waves) to keep peak disk usage linear in the
corpus size.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stage_and_release
from ledgerloom.llm.text_blocks import (
    BLOCK_CHARS,
    shift_blocks,
    block_index,
    block_prefix,
    edit_distance_lower_bound,
    low_bytes,
    blocks_to_base32,
    to_blocks,
)
from ledgerloom.operators.joins import union_all
from ledgerloom.session import release_planning_memory, run_concurrently, setting
from ledgerloom.sources.scratch import literal_table, scratch_scope, stage

_CONFS_DISABLED_IN_WAVES = (
    # The join inputs are partitioned on a subset of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition",
    # Each wave sets its own partitioning and join strategies, so adaptive replanning would only waste memory.
    "spark.sql.adaptive.enabled",
    # The high bits of each block are unused, so the inner loops need no overflow checks.
    "spark.sql.ansi.enabled",
)
# Length buckets grow geometrically by this factor, giving at most about 2,000 buckets.
_LENGTH_BUCKET_RATIO = 1.01
# Number of q-grams after a match used to filter it, limited to what fits in each side's context blocks.
_CONTEXT_QGRAMS = 4
_CONTEXT = ("near", "far")
_OTHER_CONTEXT = ("other_near", "other_far", "other_beyond")
# A q-gram of this width and all the context read after it fit in three blocks.
_MAX_QGRAM_WIDTH = 8
# Approximate number of member q-gram characters per tile, for q-gram widths of six or more.
TILE_CHARACTERS = 3_500_000
# Minimum wave budget as a multiple of TILE_CHARACTERS, to keep the cores busy on small corpora.
_SMALLEST_WAVE = 64
# Verifying candidates scans all texts, so candidates from up to this many waves are verified together.
_MAX_BUFFERED_WAVES = 32
# Narrower zones would mostly overlap, and more hash partitions would be skewed by frequent q-grams.
_MOST_ZONES, _MOST_HASH_PARTS = 8, 8
# Shuffle overhead per segment, excluding its characters.
_ROW_BYTES = 40
_WAVE_SCHEMA = (
    "first_step long, last_probe_step long, last_member_step long, shortest int, longest int, longest_member int, "
    "width int, span int, hash_parts int, line_parts long, from_tile long, to_tile long, shift long"
)

AllowedEdits = Callable[[Column], Column]


class _LengthBucket(NamedTuple):
    """Statistics for lines of similar length: shortest possible match, q-gram `width`, and line and character counts."""

    number: int
    shortest: int
    longest: int
    shortest_partner: int
    width: int | None
    lines: int
    characters: int


class _LengthBand(NamedTuple):
    """The probes in a range of adjacent length buckets, and the members that could match them.

    There is one tile per combination of zone (`span` positions), q-gram hash partition (`hash_parts`), member partition
    and probe partition (`line_parts` each).
    """

    first_step: int
    last_probe_step: int
    last_member_step: int
    shortest: int
    longest: int
    longest_member: int
    width: int
    span: int
    hash_parts: int
    line_parts: int


_Wave = list[tuple[_LengthBand, range]]


def find_candidate_pairs(
    lines: DataFrame, allowed_edits: AllowedEdits, take: Callable[[DataFrame], None]
) -> None:
    """Call `take` with staged batches of candidate (`id`, `other`) pairs.

    `lines` must have the columns `id`, `family`, `normal` (the text) and `length`. The candidates include every pair
    from different families that is within `allowed_edits` of the longer length. That limit must be a fixed fraction
    (below 1) of the length, rounded down. On a large corpus, a batch references at most about a third of the text.
    Each batch is deleted once `take` returns.
    """
    buckets = _collect_length_buckets(lines, allowed_edits)
    # Size waves so that a wave and its packed input together use no more disk than the raw text.
    budget = max(
        2 * sum(bucket.characters for bucket in buckets) // 3,
        _SMALLEST_WAVE * TILE_CHARACTERS,
    )
    for waves in _group_adjacent_waves(buckets, budget):
        with scratch_scope():
            packed = _stage_packed_lines(
                lines.filter(
                    F.col("length").between(*_get_length_range(waves[0], waves[-1]))
                )
            )
            _run_waves(
                lines.sparkSession,
                (_find_wave_candidates(packed, allowed_edits, wave) for wave in waves),
                budget,
                take,
            )


def _stage_packed_lines(lines: DataFrame) -> DataFrame:
    """Stage the lines with their text replaced by packed `blocks`."""
    encoded = lines.withColumn("codes", low_bytes(F.col("normal")))
    return stage(
        encoded.select(
            "id", "family", "length", to_blocks("codes", "length").alias("blocks")
        ),
        "packed-lines",
    )


@contextmanager
def _wave_scope(spark: SparkSession) -> Iterator[None]:
    """Release planning memory from earlier queries, then temporarily configure Spark to plan and run waves."""
    release_planning_memory(spark)
    with ExitStack() as stack:
        for conf_key in _CONFS_DISABLED_IN_WAVES:
            stack.enter_context(setting(spark, conf_key, "false"))
        yield


def _run_waves(
    spark: SparkSession,
    waves: Iterator[DataFrame],
    budget: int,
    take: Callable[[DataFrame], None],
) -> None:
    """Run the waves sequentially, buffering their candidate pairs and flushing them to `take` in batches."""
    with _wave_scope(spark):
        wave = next(waves)
    while wave is not None:
        with scratch_scope():
            buffered, buffered_chars = [], 0
            while (
                wave is not None
                and 3 * buffered_chars < budget
                and len(buffered) < _MAX_BUFFERED_WAVES
            ):
                with _wave_scope(spark):
                    # Prepare the next wave while the current one runs.
                    actions = partial(stage_and_release, wave, "matches"), partial(
                        next, waves, None
                    )
                    matches, wave = run_concurrently(spark, *actions)
                buffered.append(matches)
                buffered_chars += matches.agg(F.sum("length")).first()[0] or 0
            # Verifying a pair shuffles the text of both lines.
            num_batches = math.ceil(2 * buffered_chars / budget)
            for batch_id in range(num_batches):
                pairs = union_all(buffered).filter(
                    F.pmod(F.xxhash64("id", "other"), num_batches) == batch_id
                )
                with scratch_scope():
                    take(
                        stage_and_release(
                            pairs.select("id", "other").distinct(), "candidates"
                        )
                    )


def _step(length: Column) -> Column:
    return F.floor(F.log(_LENGTH_BUCKET_RATIO, length))


def _collect_length_buckets(
    lines: DataFrame, allowed_edits: AllowedEdits
) -> list[_LengthBucket]:
    length = F.col("length")
    max_edits = allowed_edits(length)
    # The last q-gram that may have to match needs another q-gram after it to form a seed.
    width = F.when(
        max_edits > 0,
        F.greatest(
            F.least(F.floor(length / (max_edits + 2)), F.lit(_MAX_QGRAM_WIDTH)),
            F.lit(1),
        ),
    )
    aggs = (
        F.min(length),
        F.max(length),
        F.min(length - max_edits),
        F.min(width),
        F.count("*"),
        F.sum(length),
    )
    return sorted(
        _LengthBucket(*row) for row in lines.groupBy(_step(length)).agg(*aggs).collect()
    )


def _bands(steps: list[_LengthBucket]) -> Iterator[tuple[_LengthBand, int, float]]:
    """Yield (band, tile count, shuffle bytes per tile), grouping buckets that are close enough in length to match."""
    while steps:
        first = steps[0]
        num_buckets = next(
            (
                i
                for i, bucket in enumerate(steps)
                if bucket.shortest_partner > first.shortest
            ),
            len(steps),
        )
        probes, last = steps[:num_buckets], steps[num_buckets - 1]
        members = [
            bucket
            for bucket in steps
            if bucket.width and bucket.shortest_partner <= last.longest
        ]
        steps = steps[num_buckets:]
        if not members:
            continue
        width = min(bucket.width for bucket in members)
        capacity = TILE_CHARACTERS * min(width, 6) / 6
        num_zones = min(
            math.ceil(2 * sum(bucket.characters for bucket in members) / capacity),
            _MOST_ZONES,
        )
        span = math.ceil(last.longest / num_zones)
        # On average, the range a q-gram can shift over is just above half its line's edit limit.
        padded_span = span + 0.6 * (last.longest - last.shortest_partner)
        member_chars = sum(
            min(bucket.characters, bucket.lines * padded_span) for bucket in members
        )
        hash_parts = min(math.ceil(member_chars / capacity), _MOST_HASH_PARTS)
        line_parts = math.ceil(member_chars / capacity / hash_parts)
        overhead = sum(bucket.lines for bucket in members + probes) * (
            (_CONTEXT_QGRAMS + 1) * width + _ROW_BYTES
        )
        tile_bytes = (
            member_chars + span * sum(bucket.lines for bucket in probes) + overhead
        ) / line_parts
        bounds = (
            first.number,
            last.number,
            members[-1].number,
            first.shortest,
            last.longest,
            members[-1].longest,
        )
        yield _LengthBand(
            *bounds, width, span, hash_parts, line_parts
        ), num_zones * hash_parts * line_parts**2, tile_bytes


def _plan_waves(steps: list[_LengthBucket], budget: int) -> Iterator[_Wave]:
    """Assign each band's tile ids to waves that shuffle about `budget` bytes each."""
    wave, free_bytes = [], budget
    for band, num_tiles, tile_bytes in _bands(steps):
        pending = range(num_tiles)
        while pending:
            assigned = pending[: math.ceil(free_bytes / tile_bytes)]
            wave.append((band, assigned))
            pending = pending[len(assigned) :]
            free_bytes = free_bytes - len(assigned) * tile_bytes
            if free_bytes <= 0:
                yield wave
                wave, free_bytes = [], budget
    if wave:
        yield wave


def _get_length_range(first: _Wave, last: _Wave) -> tuple[int, int]:
    """Return the minimum and maximum line length across the waves from `first` to `last`."""
    return first[0][0].shortest, last[-1][0].longest_member


def _group_adjacent_waves(
    steps: list[_LengthBucket], budget: int
) -> Iterator[list[_Wave]]:
    """Group consecutive waves so each group reads at most `budget` / 2 characters, unless one wave needs more."""

    def count_chars(first: _Wave, last: _Wave) -> int:
        min_length, max_length = _get_length_range(first, last)
        return sum(
            bucket.characters
            for bucket in steps
            if min_length <= bucket.shortest <= max_length
        )

    group: list[_Wave] = []
    for wave in _plan_waves(steps, budget):
        if group and count_chars(group[0], wave) > max(
            budget / 2, count_chars(group[0], group[0])
        ):
            yield group
            group = []
        group.append(wave)
    if group:
        yield group


def _find_wave_candidates(
    lines: DataFrame, allowed_edits: AllowedEdits, wave: _Wave
) -> DataFrame:
    """Return one wave's candidate pairs: the member's `id` and `length`, and the probe's id as `other`."""
    rows, num_tiles = [], 0
    for band, tile_ids in wave:
        rows.append((*band, tile_ids[0], tile_ids[-1], num_tiles - tile_ids[0]))
        num_tiles += len(tile_ids)
    bands = literal_table(lines.sparkSession, rows, _WAVE_SCHEMA)
    length, zone, span = map(F.col, ("length", "zone", "span"))
    tiles_per_zone = F.col("hash_parts") * F.col("line_parts") * F.col("line_parts")
    zones = F.sequence(
        *(F.floor(F.col(bound) / tiles_per_zone) for bound in ("from_tile", "to_tile"))
    )

    def explode_zones(side: str, max_length: int) -> DataFrame:
        buckets = bands.withColumn(
            "step", F.explode(F.sequence("first_step", f"last_{side}_step"))
        )
        return (
            lines.filter(length.between(wave[0][0].shortest, max_length))
            .withColumn("step", _step(length))
            .join(F.broadcast(buckets), "step")
            .withColumn("allowed", allowed_edits(length))
            .withColumn("zone", F.explode(zones))
            .withColumns({"from_place": zone * span, "to_place": (zone + 1) * span - 1})
        )

    members = _build_member_segments(
        explode_zones("member", max(band.longest_member for band, _ in wave))
    )
    probes = _build_probe_segments(
        explode_zones("probe", max(band.longest for band, _ in wave))
    )
    return _join_on_seeds(
        _partition_by_tile(members, "member", num_tiles),
        _partition_by_tile(probes, "probe", num_tiles),
        allowed_edits,
    )


def _build_member_segments(members: DataFrame) -> DataFrame:
    """Slice each member to the q-grams that could shift into the zone within its edit limit."""
    length, max_edits, width, zone_start, zone_end = map(
        F.col, ("length", "allowed", "width", "from_place", "to_place")
    )
    min_length_diff = F.greatest(length - F.col("longest"), F.lit(0))
    max_length_diff = length - F.col("shortest")
    # Each end of the range has two bounds: one from the edits before the q-gram and one from the edits after it.
    first = F.ceil(
        F.greatest(
            zone_start / (width + 1),
            F.try_divide(zone_start - max_edits + min_length_diff, width - 1),
        )
    )
    last = F.floor(
        F.least(
            max_edits,
            F.try_divide(zone_end, width - 1),
            (zone_end + max_edits + max_length_diff) / (width + 1),
        )
    )
    return _segments(
        members.filter((max_edits > 0) & (min_length_diff <= max_edits)),
        first,
        last,
        width,
    )


def _build_probe_segments(probes: DataFrame) -> DataFrame:
    """Slice each probe to the positions in the zone where a q-gram may have to match."""
    last = F.least(
        "to_place",
        F.col("length") - F.col("width"),
        (F.col("allowed") + 1) * F.col("width"),
    )
    return _segments(probes, F.col("from_place"), last, F.lit(1))


def _segments(
    rows: DataFrame, first: Column, last: Column, stride: Column
) -> DataFrame:
    """Slice `blocks` to cover the `count` q-grams indexed `first` to `last`, spaced `stride` apart, and their context.

    For a periodic segment, one period of q-grams represents all of them, up to index `stands_for`.
    """
    blocks, count, width, period = map(F.col, ("blocks", "count", "width", "period"))
    start = F.col("first") * stride
    end = start + (count - 1) * stride + width + _CONTEXT_QGRAMS * (width + 1)
    block_offset = block_index(start)
    last_index = F.size(blocks) - 1
    last_block_diff = F.get(blocks, last_index).bitwiseXOR(
        F.get(blocks, last_index - period)
    )
    is_periodic = (
        (period > 0)
        & (period * BLOCK_CHARS < count)
        & (
            F.slice(blocks, 1, last_index - period)
            == F.slice(blocks, period + 1, last_index - period)
        )
        & (
            block_prefix(
                last_block_diff,
                F.col("length") - (block_offset + last_index) * BLOCK_CHARS,
            )
            == 0
        )
    )
    return (
        rows.withColumns(
            {"first": first.cast("int"), "count": (last - first + 1).cast("int")}
        )
        .filter(count > 0)
        .withColumn(
            "blocks",
            F.slice(blocks, block_offset + 1, block_index(end - 1) - block_offset + 1),
        )
        .withColumn(
            "period",
            F.array_position(F.slice(blocks, 2, last_index), F.get(blocks, 0)).cast(
                "int"
            ),
        )
        .withColumn("stands_for", F.when(is_periodic, F.col("first") + count - 1))
        .withColumn(
            "count",
            F.when(F.col("stands_for").isNull(), count).otherwise(period * BLOCK_CHARS),
        )
    )


def _partition_by_tile(rows: DataFrame, join_side: str, num_tiles: int) -> DataFrame:
    """Replicate segments across the q-gram hash partitions and the other side's partitions, with one task per `tile`."""
    rows = rows.withColumn(
        "hash_part", F.explode(F.sequence(F.lit(0), F.col("hash_parts") - 1))
    )
    tile_id = F.col("zone") * F.col("hash_parts") + F.col("hash_part")
    line_parts = F.col("line_parts")
    for side in ("member", "probe"):
        assigned_part = F.pmod(F.xxhash64("id"), line_parts)
        all_parts = F.explode(F.sequence(F.lit(0), line_parts - 1))
        rows = rows.withColumn(
            f"{side}_part", assigned_part if side == join_side else all_parts
        )
        tile_id = tile_id * line_parts + F.col(f"{side}_part")
    return (
        rows.filter(tile_id.between(F.col("from_tile"), F.col("to_tile")))
        .withColumn("tile", (tile_id + F.col("shift")).cast("int"))
        .repartitionById(num_tiles, "tile")
    )


def _extract_qgrams(
    segments: DataFrame, stride: Column, context_cols: tuple[str, ...]
) -> DataFrame:
    """Return one row per q-gram (`piece`) in the tile, with its index in the line (`number`) and trailing context.

    A q-gram from a periodic segment has no fixed position. Its `number` is the negated index of the last q-gram
    it represents.
    """
    block, first, start = map(F.col, ("block", "first", "start"))
    stored_cols = [f"stored_{index}" for index in range(4)]
    aligned_cols = [f"from_piece_{index}" for index in range(3)]
    last_start = start + (F.col("count") - 1) * stride
    block_start = block * BLOCK_CHARS
    first_offset = F.greatest(start - block_start, F.pmod(start - block_start, stride))
    offsets = F.sequence(
        first_offset, F.least(last_start - block_start, F.lit(BLOCK_CHARS - 1)), stride
    )
    num_preceding = F.coalesce(
        F.call_function("div", block_start + first_offset - start, stride).cast("int"),
        F.lit(0),
    )
    return (
        # Make these columns non-nullable to avoid null checks in the inner loops.
        segments.fillna(
            1, ["id", "family", "length", "width", "hash_parts", "hash_part", "first"]
        )
        .select("*", (first * stride % BLOCK_CHARS).alias("start"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), block_index(last_start))))
        .withColumns(
            {
                name: F.expr(f"coalesce(get(blocks, block + {index}), 0)")
                for index, name in enumerate(stored_cols)
            }
        )
        .withColumn("earlier", first + num_preceding)
        .select("*", F.posexplode(offsets).alias("index", "skip"))
        .withColumns(
            dict(zip(aligned_cols, shift_blocks(stored_cols, "skip"), strict=False))
        )
        .withColumn("piece", block_prefix(F.col(aligned_cols[0]), F.col("width")))
        .filter(F.pmod(F.hash("piece"), "hash_parts") == F.col("hash_part"))
        .withColumns(
            dict(zip(context_cols, shift_blocks(aligned_cols, "width"), strict=False))
        )
        .withColumn(
            "number",
            F.coalesce(-F.col("stands_for"), F.col("earlier") + F.col("index")),
        )
    )


def _seed_keys(next_block: str, offsets: tuple[int, ...]) -> Column:
    """Generate a join `key` per seed from a q-gram and its `next_block`, shifting the second half by each of `offsets`."""
    width = F.col("width")
    half_width = F.shiftright("width", 1)
    second_halves = (
        shift_blocks([next_block], f"greatest(shiftright(width, 1) + {offset}, 0)")[0]
        for offset in offsets
    )
    halves = [
        block_prefix(F.col(next_block), half_width),
        *(
            F.bitwise_not(block_prefix(block, width - half_width))
            for block in second_halves
        ),
    ]
    # Two 32-bit join keys (this one and the tile) give a faster hash table than wider keys.
    keys = (F.shiftright(F.xxhash64("piece", half), 32).cast("int") for half in halves)
    return F.explode(F.array(*keys)).alias("key")


def _join_on_seeds(
    members: DataFrame, probes: DataFrame, allowed_edits: AllowedEdits
) -> DataFrame:
    """Join members to probes on seed keys and filter by position and context, returning `id`, `other` and `length`."""
    length, width, qgram_index, position = map(
        F.col, ("length", "width", "number", "place")
    )
    common_cols = "tile", "id", "family", "length", "number"
    # Sort so that rows with the same seed are adjacent in memory.
    member_seeds = _extract_qgrams(members, width, _CONTEXT).sortWithinPartitions(
        "piece"
    )
    member_seeds = member_seeds.select(
        _seed_keys(_CONTEXT[0], (0,)), *common_cols, *_CONTEXT
    )
    probe_seeds = _extract_qgrams(probes, F.lit(1), _OTHER_CONTEXT)
    probe_seeds = probe_seeds.select(
        _seed_keys(_OTHER_CONTEXT[0], (-1, 0, 1)), *common_cols, width, *_OTHER_CONTEXT
    )
    length_diff = length - F.col("other_length")
    shift = qgram_index * width - position
    max_edits = allowed_edits(length)
    member_is_longer = length_diff >= (F.col("id") < F.col("other")).cast("int")
    is_valid_shift = (F.abs(shift) <= qgram_index) & (
        F.abs(length_diff - shift) <= max_edits - qgram_index
    )
    is_valid_position = is_valid_shift | (
        (qgram_index.bitwiseOR(position) < 0) & (length_diff <= max_edits)
    )
    context_length = F.least(
        length - (F.abs(qgram_index) + 1) * width,
        _CONTEXT_QGRAMS * width,
        F.lit(len(_CONTEXT) * BLOCK_CHARS),
    )
    edit_budget = F.least(max_edits - qgram_index, F.lit(_CONTEXT_QGRAMS))
    return _verify_matches(
        probe_seeds.toDF(
            "key",
            "tile",
            "other",
            "other_family",
            "other_length",
            "place",
            "width",
            *_OTHER_CONTEXT,
        )
        .join(member_seeds.hint("shuffle_hash"), ["tile", "key"])
        .filter(
            member_is_longer
            & (F.col("family") != F.col("other_family"))
            & is_valid_position
            & _passes_context_filter(context_length, edit_budget)
        )
        .withColumns({"sight": context_length, "spare": edit_budget})
    )


def _passes_context_filter(sight: Column, spare: Column) -> Column:
    """Check cheap lower bounds: at most two edits in the next two q-grams, and `spare` in the next `sight` characters."""
    (near, far), other_blocks = _CONTEXT, ["0L", *_OTHER_CONTEXT]
    near_edits = edit_distance_lower_bound(
        near, other_blocks[:3], 2, F.least(sight, 2 * F.col("width"))
    )
    far_edits = edit_distance_lower_bound(
        far,
        other_blocks[1:],
        _CONTEXT_QGRAMS,
        F.greatest(sight - BLOCK_CHARS, F.lit(0)),
    )
    return (near_edits <= 2) & (near_edits + far_edits <= spare)


def _verify_matches(matches: DataFrame) -> DataFrame:
    """Keep pairs that match in multiple distinct contexts, or in one whose Levenshtein distance is at most `spare`."""
    context_cols = "sight", "spare", *_CONTEXT, *_OTHER_CONTEXT
    context_length = F.col("sight")
    edit_budget = F.col("spare")
    digest = F.xxhash64(*context_cols)

    def is_within_budget(end: Column) -> Column:
        return F.levenshtein(
            "context", F.left("other_context", end), _CONTEXT_QGRAMS
        ).between(0, edit_budget)

    contexts = F.left(blocks_to_base32(_CONTEXT), context_length).alias(
        "context"
    ), blocks_to_base32(_OTHER_CONTEXT).alias("other_context")
    return (
        matches.groupBy("id", "other", "length")
        .agg(
            (F.min(digest) < F.max(digest)).alias("several"),
            *(F.min(name).alias(name) for name in context_cols),
        )
        # Use a generator so the context strings are built once rather than for every end position.
        .select("*", F.inline(F.array(F.when(~F.col("several"), F.struct(*contexts)))))
        .filter(
            F.col("several")
            | F.exists(
                F.sequence(context_length - edit_budget, context_length + edit_budget),
                is_within_budget,
            )
        )
        .select("id", "other", "length")
    )
