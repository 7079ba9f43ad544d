"""Exact running totals and row numbers for groups of any size.

A window partitioned by group sends the whole group to one task. This module instead range-partitions
the sort order into blocks of roughly equal size. Windows run within each block, and a small table of
block totals provides each block's starting offset.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exitcast.functions.columns import column, nested_literal
from exitcast.runtime import checkpointed

ROWS_PER_BLOCK = 250_000
MIN_BLOCKS = 16
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 8
# monotonically_increasing_id stores the row number within the partition in the lower 33 bits.
ROW_NUMBER_BITS = 33


def _block_boundaries(df: DataFrame, keys: Sequence[str]) -> tuple[Column, int]:
    """Return a sorted literal array of roughly evenly spaced boundary keys, and its length.

    Keys are sampled by hash, so the boundaries do not depend on the input partitioning. They only
    affect where rows are processed, never the result.
    """
    n_rows = df.count()
    n_blocks = min(max(math.ceil(n_rows / ROWS_PER_BLOCK), MIN_BLOCKS), MAX_BLOCKS)
    rate = n_blocks * SAMPLES_PER_BLOCK / max(n_rows, 1)
    sample = df.where(F.xxhash64(*keys) / 2.0**64 + 0.5 <= rate).agg(
        F.collect_set(F.struct(*keys)).alias("picked")
    )
    boundaries = F.expr(
        f"filter(sort_array(picked), (key, i) -> (i + 1) % {SAMPLES_PER_BLOCK} = 0)"
    )
    n_boundaries, boundaries_json = sample.select(
        F.size(boundaries), F.to_json(boundaries)
    ).first()
    return (
        F.sort_array(
            F.from_json(F.lit(boundaries_json), sample.schema["picked"].dataType)
        ),
        n_boundaries,
    )


def with_block(
    df: DataFrame, key: Column, boundaries: Column, n_boundaries: int
) -> DataFrame:
    """Add ``block``, the number of sorted ``boundaries`` at or below ``key``, using binary search."""
    df = df.withColumns({"_key": key, "block": F.lit(0)})
    for bit in reversed(range(n_boundaries.bit_length())):
        candidate = F.expr(f"block + {1 << bit}")
        is_at_or_above = F.col("_key") >= F.get(boundaries, candidate - 1)
        df = df.withColumn(
            "block", F.when(is_at_or_above, candidate).otherwise(F.col("block"))
        )
    return df.drop("_key")


def blocked_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Aggregate to one row per group and ``order`` value, and add a ``block`` index that follows their sort order.

    Ties are combined on the map side, so neither a frequent value nor a large group overloads a task.
    ``df`` is scanned once; all later steps read the checkpointed aggregate. The block comes from a
    binary search over literals, so it is deterministic across plan branches and retries.
    """
    keys = [*group_cols, *order]
    counts_df = checkpointed(
        df.groupBy(*keys).agg(*(agg.alias(name) for name, agg in counts.items())),
        eager=True,
    )
    return with_block(counts_df, F.struct(*keys), *_block_boundaries(counts_df, keys))


def running_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Return :func:`blocked_counts` with running totals in ascending ``order`` within each group.

    For each count ``c``, add ``c_before``, the sum over all lower values, and ``c_total``, the
    sum over the group. ``previous`` is the preceding value of the first ``order`` column.
    """
    counts_df = blocked_counts(df, group_cols, order, counts)
    first_order_col = order[0]

    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("block")
    block_offsets = (
        counts_df.groupBy(*group_cols, "block")
        .agg(
            F.max(first_order_col).alias(first_order_col),
            *(F.sum(name).alias(name) for name in counts),
        )
        .select(
            *group_cols,
            "block",
            F.lit(False).alias("is_cell"),
            F.lag(first_order_col).over(offset_window).alias(first_order_col),
            *(
                (F.sum(name).over(offset_window) - F.col(name)).alias(name)
                for name in counts
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in counts),
        )
    )

    # Each block's offset row sorts before its data rows, so one window pass applies it without a join.
    block_window = Window.partitionBy(*group_cols, "block").orderBy("is_cell", *order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        counts_df.withColumn("is_cell", F.lit(True))
        .unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "previous": F.lag(first_order_col).over(block_window),
                **{
                    f"{name}_before": F.sum(name).over(running_window) - F.col(name)
                    for name in counts
                },
                **{
                    f"{name}_total": F.max(f"{name}_total").over(running_window)
                    for name in counts
                },
            }
        )
        .where("is_cell")
        .drop("is_cell")
    )


def sort_with_position(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort globally, nulls first, and add a consecutive 1-based ``position``.

    This takes one range shuffle. The input partition ID is the last sort key, which spreads heavily
    tied rows over many tasks. A checkpoint fixes the range partitions so their sizes can serve as offsets.
    """
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*map(column, order), "_origin")
        .withColumn("_serial", F.monotonically_increasing_id())
        .drop("_origin")
    )
    checkpointed_df = checkpointed(sorted_df)
    partition_id = F.shiftright("_serial", ROW_NUMBER_BITS).cast("int")
    partition_sizes = dict(checkpointed_df.groupBy(partition_id).count().collect())

    offsets = [1]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    row_in_partition = F.col("_serial").bitwiseAND((1 << ROW_NUMBER_BITS) - 1)
    position = (
        F.get(nested_literal(offsets, "array<bigint>"), partition_id) + row_in_partition
    )
    return checkpointed_df.select(position.alias("position"), *map(column, df.columns))


def sort_predictions(scored: DataFrame, key: str) -> DataFrame:
    """Sort scored rows by predicted class and then by ``key``, and add a 1-based ``position``."""
    return sort_with_position(scored, ["prediction", key])
