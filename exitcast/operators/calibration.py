"""Calibrate predicted probabilities per group with exact, distributed isotonic regression.

The non-decreasing least-squares fit is constant on pools of adjacent probabilities, where it equals
the pool's positive rate. Adjacent violators can be merged in any order, so sorted blocks are pooled
in parallel and their results are pooled again.
A group's pools have distinct fractions as rates, so n rows yield at most about n^(2/3) pools.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exitcast.functions.columns import integer_divide
from exitcast.operators.keyed import find_hot_keys, lookup_join
from exitcast.operators.ranking import blocked_counts
from exitcast.runtime import MAX_BROADCAST_ROWS, checkpointed

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS_PER_MERGE = 128
# Bins for the range join: a probability is only joined to segments that overlap its bin.
N_BINS = 64


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent pools until their positive rates strictly increase. Rates are compared as exact fractions."""
    pools, stack = pools.sort_by("low"), []
    for start, (n, n_positive) in enumerate(
        zip(pools["n_rows"].to_pylist(), pools["n_positive"].to_pylist())
    ):
        while stack and stack[-1][2] * n >= n_positive * stack[-1][1]:
            start, prev_n, prev_n_positive = stack.pop()
            n = n + prev_n
            n_positive = n_positive + prev_n_positive
        stack.append((start, n, n_positive))
    starts, sizes, positives = np.array(stack).T
    upper_bounds = pools["high"].take(np.append(starts[1:], len(pools)) - 1)
    merged = {"high": upper_bounds, "n_rows": sizes, "n_positive": positives}
    return pa.table(
        {name: pools[name].take(starts) for name in pools.column_names} | merged
    )


def fit_calibration(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit an isotonic calibration per ``by`` group from rows with a ``probability`` and a ``label`` of 0 or 1.

    Each output row is a pool that maps probabilities from ``low`` to ``high`` to ``calibrated``, which is
    ``n_positive / n_rows``. Probabilities are not binned, and equal ones always share a pool.
    """
    aggregations = {
        "n_rows": F.count("*"),
        "n_positive": F.count_if(F.col("label") == 1),
    }
    score_counts = blocked_counts(scored, by, ["probability"], aggregations)
    pools = score_counts.select(
        *by,
        "block",
        F.col("probability").alias("low"),
        F.col("probability").alias("high"),
        *aggregations,
    )
    for block in (
        F.col("block"),
        integer_divide(F.col("block"), BLOCKS_PER_MERGE),
        F.lit(0),
    ):
        pools = pools.withColumn("block", block.cast("int"))
        pools = pools.groupBy(*by, "block").applyInArrow(
            _pool_adjacent_violators, pools.schema
        )
    return pools.drop("block").withColumn(
        "calibrated", F.col("n_positive") / F.col("n_rows")
    )


def _band(probability: Column) -> Column:
    return F.floor(F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0)) * N_BINS)


def _build_interpolation_segments(pools: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a segment from each pool to the next, with one row per overlapping bin. Segments cover all real numbers."""
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy("low")
    segment = F.struct(
        F.when(F.row_number().over(ordered_window) > 1, F.col("low"))
        .otherwise(-np.inf)
        .alias("start"),
        F.lead("low", 1, np.inf).over(ordered_window).alias("stop"),
        "high",
        "calibrated",
        F.coalesce(F.lead("calibrated").over(ordered_window), "calibrated").alias(
            "following"
        ),
        F.sum("n_rows").over(group_window).alias("n_calibration"),
    )
    bins = F.sequence(_band(F.col("_segment.start")), _band(F.col("_segment.stop")))
    segments = pools.select(F.struct(*by).alias("_group"), segment.alias("_segment"))
    return segments.withColumn("_band", F.explode(bins))


def apply_calibration(
    df: DataFrame, pools: DataFrame, by: Sequence[str], salt_col: str
) -> DataFrame:
    """Add the ``calibrated`` probability and the group's ``n_calibration`` to rows with a finite ``probability``.

    Values are interpolated linearly between pools and clamped to the nearest pool outside their range.
    Groups without a calibration get null. Up to ``MAX_BROADCAST_ROWS`` segments are broadcast; beyond
    that, hot join keys are salted by ``salt_col``.
    """
    segments = checkpointed(_build_interpolation_segments(pools, by), eager=True)
    binned = df.withColumns(
        {"_group": F.struct(*by), "_band": _band(F.col("probability"))}
    )
    join_keys = ["_group", "_band"]
    if segments.count() <= MAX_BROADCAST_ROWS:
        joined = binned.join(F.broadcast(segments), join_keys, "left")
    else:
        binned, segments = (
            side.withColumn("_key", F.xxhash64(*join_keys))
            for side in (binned, segments)
        )
        joined = lookup_join(
            binned, segments, "_key", find_hot_keys(binned, "_key"), salt_col, join_keys
        )

    probability = F.col("probability")
    segment = F.col("_segment")
    fraction = F.greatest(probability - segment["high"], F.lit(0.0)) / (
        segment["stop"] - segment["high"]
    )
    calibrated = F.least(
        segment["calibrated"]
        + (segment["following"] - segment["calibrated"]) * fraction,
        segment["following"],
    )
    return (
        joined.where(
            segment.isNull()
            | ((segment["start"] <= probability) & (probability < segment["stop"]))
        )
        .withColumns(
            {
                "n_calibration": F.coalesce(segment["n_calibration"], F.lit(0)),
                "calibrated": calibrated,
            }
        )
        .drop(*join_keys, "_key", "_segment")
    )
