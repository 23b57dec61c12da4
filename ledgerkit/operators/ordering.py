"""Order-dependent operations for groups too large to sort in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.scratch import materialize

BLOCK_ROWS = 8192
# Groups known to have fewer rows than this are numbered with a regular window function.
WINDOW_ROWS = 1_000_000


def row_block_id(block_size: int = BLOCK_ROWS) -> Column:
    """Return the ID of the block of consecutive sheet rows that contains `row_idx`."""
    return F.call_function("div", F.col("row_idx"), F.lit(block_size))


def fill_down(
    rows: DataFrame, column: str, keys: Sequence[str], block_size: int = BLOCK_ROWS
) -> DataFrame:
    """Forward-fill nulls in `column` in `row_idx` order, within each sheet identified by `keys`.

    Each sheet is split into blocks that are filled in parallel. Only each block's last non-null value goes
    through a sheet-wide window, which supplies the initial fill value for later blocks.
    """
    blocks = rows.withColumn("_block", row_block_id(block_size))
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_values = (
        blocks.groupBy(*keys, "_block")
        .agg(
            F.max_by(column, F.when(F.col(column).isNotNull(), F.col("row_idx"))).alias(
                "_last"
            )
        )
        .select(
            *keys,
            "_block",
            F.last("_last", ignorenulls=True)
            .over(prior_blocks_window)
            .alias("_inherited"),
        )
        .where(F.col("_inherited").isNotNull())
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("row_idx")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.withColumn(column, F.last(column, ignorenulls=True).over(block_window))
        .join(initial_values, [*keys, "_block"], "left")
        .withColumn(column, F.coalesce(column, "_inherited"))
        .drop("_block", "_inherited")
    )


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, sorted by `order`.

    Spark also applies the rank limit before the shuffle, so groups can be any size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def sort_into_ranges(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort `rows` globally, adding the partition ID as `sort_range` and a `sort_index` consecutive within it.

    Range partition bounds are sampled, so materialize the result before passing it to `with_range_positions`.
    """
    return rows.orderBy(*order).withColumns(
        {
            "sort_range": F.spark_partition_id(),
            "sort_index": F.monotonically_increasing_id(),
        }
    )


def with_range_positions(sorted_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based `position` within `keys` to materialized `sort_into_ranges` output sorted by `keys` first.

    The window runs over one row count per range partition rather than over the individual rows.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy("sort_range")
    offsets = (
        sorted_rows.groupBy(*keys, "sort_range")
        .agg(F.count("*").alias("rows"), F.max("sort_index").alias("last"))
        .select(
            *keys,
            "sort_range",
            (F.sum("rows").over(cumulative_window) - F.col("last")).alias("_shift"),
        )
    )
    columns = [
        name for name in sorted_rows.columns if name not in ("sort_range", "sort_index")
    ]
    position = (F.col("sort_index") + F.col("_shift")).alias("position")
    return sorted_rows.join(offsets, [*keys, "sort_range"]).select(*columns, position)


def fits_window(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether every group is smaller than `WINDOW_ROWS`. Triggers a job, so pass a materialized table."""
    return (
        rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    ) < WINDOW_ROWS


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    max_group_size: float = math.inf,
) -> DataFrame:
    """Add `position`, a `row_number` within non-null `keys`, using a distributed sort to handle large groups.

    Pass a measured upper bound as `max_group_size` to skip the distributed sort when all groups are small.
    """
    if max_group_size < WINDOW_ROWS:
        return rows.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"),
        )
    return with_range_positions(
        materialize(sort_into_ranges(rows, [*keys, *order]), "sorted"), keys
    )
