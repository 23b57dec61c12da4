"""Compare rows pairwise within each group in bounded-size tiles, so that skewed groups are spread over many tasks.

Primary rows must be compared with every other row in their group; secondary rows need not be compared with each
other. Both kinds are hash-partitioned into shards, and each tile holds two shards. Pairs are never materialized as
rows: a task compares a tile with vectorized operations and returns only the results.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.frames import materialize_and_count

# ID of the first secondary shard. Its tile also compares the primary shard with itself, so a small group is one tile.
_FIRST_SECONDARY = -1


class Tile(NamedTuple):
    """A batch of `rows` in which each of the first `n_left` is compared with later rows from index `first_right` on."""

    rows: pa.Table
    n_left: int
    first_right: int


def compare_in_tiles(
    df: DataFrame,
    weight: Column,
    shard_weight: int,
    compare: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to each tile of `df`, which must have `group`, `id` and `is_primary` columns.

    Each pair of rows in a group is compared in exactly one tile, unless both are secondary. `shard_weight` is an
    approximate upper bound on the total `weight` of a shard's rows.
    """
    is_primary = F.col("is_primary")
    shard = F.col("shard")
    other_shard = F.col("other")

    def count_shards(condition: Column) -> Column:
        return F.greatest(
            F.ceil(F.sum(F.when(condition, weight)) / shard_weight), F.lit(1)
        )

    counts = df.groupBy("group").agg(
        count_shards(is_primary).alias("primaries"),
        count_shards(~is_primary).alias("secondaries"),
    )
    with_counts = materialize_and_count(counts, "groups").onto(
        df, "group", spread_by="id"
    )
    n_primary = F.col("primaries")
    n_secondary = F.col("secondaries")
    row_hash = F.xxhash64("id", "group")
    shard_id = F.when(is_primary, F.pmod(row_hash, n_primary)).otherwise(
        _FIRST_SECONDARY - F.pmod(row_hash, n_secondary)
    )
    paired_shards = F.sequence(
        F.when(is_primary, -n_secondary).otherwise(0), n_primary - 1
    )
    exploded = with_counts.select(
        *df.columns, shard_id.alias("shard"), F.explode(paired_shards).alias("other")
    ).select(
        *df.columns,
        (shard >= other_shard).alias("is_left"),
        F.greatest(shard, other_shard).alias("left_shard"),
        F.least(shard, other_shard).alias("right_shard"),
    )

    def process_tile(table: pa.Table) -> pa.Table:
        is_left = table["is_left"].to_numpy()
        n_left = int(is_left.sum())
        first_right = (
            0 if table["right_shard"][0].as_py() == _FIRST_SECONDARY else n_left
        )
        return compare(
            Tile(table.take(np.argsort(~is_left)).combine_chunks(), n_left, first_right)
        )

    tiles = exploded.where("left_shard != right_shard").groupBy(
        "group", "left_shard", "right_shard"
    )
    return tiles.applyInArrow(process_tile, schema)
