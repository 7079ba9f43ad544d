"""Best split thresholds and drift metrics, computed from each feature's exact distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exitcast.functions.columns import nested_literal, is_finite, name_at
from exitcast.functions.scores import (
    bin_shares,
    weighted_gini_impurity,
    population_stability_index,
)
from exitcast.operators.profile import unpivot_columns
from exitcast.operators.ranking import running_counts
from exitcast.operators.reshape import replace_position_with_name

GAIN_TOLERANCE = 1e-12
DRIFT_BINS = 10


def best_splits(examples: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Find each feature's threshold with the highest Gini gain among the midpoints of adjacent values.

    Gains within ``GAIN_TOLERANCE`` of the maximum are ties, which resolve to the lowest threshold.
    A constant feature has gain 0 and no threshold.
    """
    values = examples.select(
        "label", F.posexplode("features").alias("position", "value")
    )
    value_counts = running_counts(
        values,
        ["position"],
        ["value"],
        {"n": F.count("*"), "pos": F.count_if(F.col("label") == 1)},
    )
    split_counts = value_counts.where(F.col("previous").isNotNull()).selectExpr(
        "position",
        "block",
        "(previous + value) / 2 AS threshold",
        "n_before AS n_left",
        "n_total - n_before AS n_right",
        "pos_before AS positive_left",
        "pos_total - pos_before AS positive_right",
    )

    def impurity(n: Column, n_positive: Column) -> Column:
        return weighted_gini_impurity(n - n_positive, n_positive)

    n_left, n_right, pos_left, pos_right = map(
        F.col, ("n_left", "n_right", "positive_left", "positive_right")
    )
    reduction = (
        impurity(n_left + n_right, pos_left + pos_right)
        - impurity(n_left, pos_left)
        - impurity(n_right, pos_right)
    )
    candidates = split_counts.withColumn(
        "gain", F.greatest(reduction / (n_left + n_right), F.lit(0.0))
    )

    # Prune each block to thresholds whose gain is near the block maximum and exceeds that of all lower thresholds.
    gain = F.col("gain")
    block_window = Window.partitionBy("position", "block")
    preceding_window = block_window.orderBy("threshold").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_near_best = gain >= F.max(gain).over(block_window) - GAIN_TOLERANCE
    is_new_max = F.coalesce(gain > F.max(gain).over(preceding_window), F.lit(True))
    pruned_candidates = candidates.withColumn(
        "can_win", is_near_best & is_new_max
    ).where("can_win")

    best = (
        pruned_candidates.withColumn(
            "highest", F.max(gain).over(Window.partitionBy("position"))
        )
        .where(gain >= F.col("highest") - GAIN_TOLERANCE)
        .groupBy("position")
        .agg(
            F.min(
                F.struct("threshold", "gain", n_left, n_right, pos_left, pos_right)
            ).alias("best")
        )
        .select("position", "best.*")
    )
    return replace_position_with_name(best, feature_names, "feature").fillna(
        0.0, ["gain"]
    )


def decile_baseline(df: DataFrame, feature_names: Sequence[str]) -> list[dict | None]:
    """Return the nine exact decile boundaries of each feature's finite values and the fraction in each bin.

    The entry is None for a feature with no finite values.
    """
    values = unpivot_columns(df, feature_names).where(is_finite(F.col("value")))
    value_counts = running_counts(values, ["position"], ["value"], {"n": F.count("*")})
    # Decile k is the value at rank ceil(k * n / 10).
    first, last = (
        F.expr(f"{rank} * {DRIFT_BINS} DIV n_total")
        for rank in ("n_before", "(n_before + n)")
    )
    deciles = value_counts.where(first < last).select(
        "position",
        F.explode(F.sequence(first + 1, last)).alias("k"),
        "value",
        F.expr("(n_before + n) / n_total").alias("share_so_far"),
    )

    baseline: list[dict | None] = [None] * len(feature_names)
    rows = sorted(deciles.collect())
    for start in range(0, len(rows), DRIFT_BINS):
        feature_rows = rows[start : start + DRIFT_BINS]
        cdf = [0.0, *(row.share_so_far for row in feature_rows)]
        baseline[feature_rows[0].position] = {
            "cuts": [row.value for row in feature_rows[:-1]],
            "shares": [
                upper - lower for lower, upper in zip(cdf, cdf[1:], strict=False)
            ],
        }
    return baseline


def population_stability(
    baseline: DataFrame,
    incoming: DataFrame,
    feature_names: Sequence[str],
    period_col: str,
) -> DataFrame:
    """Compute the population stability index per feature and period, binned by the baseline's deciles."""
    baseline_stats = nested_literal(
        decile_baseline(baseline, feature_names),
        "array<struct<cuts array<double>, shares array<double>>>",
    )
    feature_baseline = F.get(baseline_stats, "position")
    bin_sql = " + ".join(f"int(cuts[{k}] < value)" for k in range(DRIFT_BINS - 1))
    histograms = (
        unpivot_columns(incoming, feature_names, [period_col])
        .withColumn("cuts", feature_baseline["cuts"])
        .where(is_finite(F.col("value")) & F.col("cuts").isNotNull())
        .withColumn("bin", F.expr(bin_sql))
        .groupBy("position", period_col)
        .agg(
            F.count("*").alias("n_values"),
            bin_shares(F.col("bin"), DRIFT_BINS).alias("shares"),
        )
    )
    psi = population_stability_index(F.col("shares"), feature_baseline["shares"])
    return histograms.select(
        name_at(feature_names, "position").alias("feature"),
        period_col,
        "n_values",
        psi.alias("psi"),
    )
