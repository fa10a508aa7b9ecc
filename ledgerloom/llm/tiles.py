"""Blockwise comparison of each group's probes and members, using bounded-size tiles regardless of group size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import rebatch_by_key
from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.sources.scratch import stage

Tiles = Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]
_TILE_KEYS = ["group", "probe_part", "member_part"]


def compare_in_blocks(
    probes: DataFrame,
    members: DataFrame,
    compare: Callable[[Tiles], Iterator[pa.RecordBatch]],
    schema: str,
    row_weight: Column,
) -> DataFrame:
    """Apply `compare` to (probes, members) tiles that cover each probe-member pair within a group exactly once.

    Both inputs need an integer `group` and an `id`. `row_weight` is the fraction of one side of a tile that a
    row occupies. A side that exceeds one tile is hash-partitioned by `id`, and each pair of partitions becomes
    a separate tile, which distributes skewed groups across the cluster.
    """
    rows = union_all(
        [
            probes.withColumn("is_probe", F.lit(True)),
            members.withColumn("is_probe", F.lit(False)),
        ]
    )
    sides = {"probe": F.col("is_probe"), "member": ~F.col("is_probe")}
    part_counts = [
        F.ceil(F.sum(F.when(on_side, row_weight))).alias(f"{side}_parts")
        for side, on_side in sides.items()
    ]
    large_groups = stage(
        rows.groupBy("group")
        .agg(*part_counts)
        .filter(F.greatest("probe_parts", "member_parts") > 1),
        "tiling",
    )
    rows = lookup_join(rows, large_groups, ["group"])
    for side, on_side in sides.items():
        num_parts = F.greatest(f"{side}_parts", F.lit(1))
        hashed_part = F.array(F.pmod(F.xxhash64("id"), num_parts))
        all_parts = F.sequence(F.lit(0), num_parts - 1)
        rows = rows.withColumn(
            f"{side}_part", F.explode(F.when(on_side, hashed_part).otherwise(all_parts))
        ).drop(f"{side}_parts")

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = rebatch_by_key(batches, _TILE_KEYS)
        split_tiles = (
            (tile.filter(tile["is_probe"]), tile.filter(pc.invert(tile["is_probe"])))
            for tile in tiles
        )
        return compare(tile for tile in split_tiles if all(map(len, tile)))

    return (
        rows.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(compare_partition, schema)
    )
