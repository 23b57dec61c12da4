"""Joins and aggregations that keep partitions balanced when keys are skewed.

A plain join or window on `entity` sends all rows of the largest company to one task. Here each row
is salted by hashing the `spread_by` columns, and the other side is replicated only to the salts that a key
actually uses: small companies add little overhead, and large ones are spread over many tasks. Rows that
also share their `spread_by` values are left to Spark's adaptive skew handling, which applies to these joins.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.bits import BIT_SET_SIZE, bit_set, has_bit

# A lookup table is broadcast only if its estimated size is below this threshold.
BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32
_JOIN_SALT_BUCKETS = 1024
# Groups with more rows than this are pre-aggregated across many tasks before repartitioning.
HEAVY_ROWS = 1_000_000
_SKEW_CHECK_BUCKETS = 1024


def _with_salt(
    rows: DataFrame, spread_by: Sequence[Column | str], num_buckets: int
) -> DataFrame:
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_buckets)).cast("int")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Shuffle join `rows` to `lookup`, salting the join key by `spread_by`. `how` must be inner or a left join type."""
    salted = _with_salt(rows, spread_by, _JOIN_SALT_BUCKETS)
    replicated = lookup.join(salted.select(*on, "_salt").distinct(), list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def fits_broadcast(lookup: DataFrame) -> bool:
    """Estimate whether `lookup` is under `BROADCAST_BYTES`. Runs a job, so materialize expensive plans first."""
    row_bytes = (
        F.octet_length(F.to_json(F.struct(*lookup.columns))) + _ROW_OVERHEAD_BYTES
    )
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) < BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a materialized `lookup` with few rows per key. Broadcast it if it fits, else use a salted join."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, spread_by, how)


def _has_skewed_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Detect skew by counting rows per hash bucket of `keys`. Using few buckets keeps the shuffle small."""
    bucket_counts = _with_salt(rows, keys, _SKEW_CHECK_BUCKETS).groupBy("_salt").count()
    return (
        bucket_counts.agg(
            F.max("count") - F.sum("count") / _SKEW_CHECK_BUCKETS
        ).first()[0]
        or 0
    ) > HEAVY_ROWS


def aggregate_partitioned(
    rows: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by `keys`, leaving the result partitioned by the subset `partition_keys` for downstream steps.

    For small groups, pre-aggregating removes few rows and costs a second shuffle, so it is done
    only if the data is skewed. The skew check runs a job that reads the `partition_keys` columns.
    """
    if _has_skewed_key(rows, partition_keys):
        return rows.groupBy(*keys).agg(*aggregates).repartition(*partition_keys)
    return rows.repartition(*partition_keys).groupBy(*keys).agg(*aggregates)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Add each group's `aggregates` to its rows without shuffling the whole group to one task.

    This replaces `aggregate.over(Window.partitionBy(keys))` where groups can be very large. An aggregate
    may also be a window function across the groups. `keys` must not be null, and `rows` is read twice.
    The number of salts per group follows the session's shuffle partition count, capped at `_JOIN_SALT_BUCKETS`.
    """
    num_buckets = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _JOIN_SALT_BUCKETS,
    )
    num_words = math.ceil(num_buckets / BIT_SET_SIZE)
    salted = _with_salt(rows, spread_by, num_words * BIT_SET_SIZE)
    word_idx = F.floor(F.col("_salt") / BIT_SET_SIZE)
    bit_idx = F.col("_salt") % BIT_SET_SIZE
    aggregated = salted.groupBy(*keys).agg(
        F.array(
            *(bit_set(F.when(word_idx == i, bit_idx)) for i in range(num_words))
        ).alias("_used"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    bitmap_words = aggregated.select(
        *keys, *aggregates, F.posexplode("_used").alias("_word", "_bits")
    )
    offset = F.col("_word") * BIT_SET_SIZE
    used_salts = F.filter(
        F.sequence(offset, offset + BIT_SET_SIZE - 1),
        lambda salt: has_bit("_bits", salt - offset),
    )
    replicated = bitmap_words.where("_bits is not null").select(
        *keys, *aggregates, F.explode(used_salts).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"]).select(*rows.columns, *aggregates)
