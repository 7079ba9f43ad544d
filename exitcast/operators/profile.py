"""Column profiling and summary statistics.

Most functions unpivot the columns into ``(position, value)`` rows and aggregate by position. This takes
one scan with a map-side combine, and the generated code stays small however wide the table is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exitcast.functions.columns import (
    to_double_array,
    column,
    nested_literal,
    to_double_sql,
    is_binary_label,
    is_finite,
    name_at,
    quoted,
)
from exitcast.operators.prepare import is_numeric, require_numeric
from exitcast.operators.reshape import aggregate_rows, replace_position_with_name
from exitcast.runtime import create_local_df

# Sketches are first merged in this many groups, so that no task receives one from every partition.
SKETCH_MERGE_GROUPS = 256


def unpivot_columns(
    df: DataFrame, names: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot the named columns into ``(*keep, position, value)`` rows."""
    require_numeric(df, names)
    return df.select(
        *keep, F.posexplode(to_double_array(names)).alias("position", "value")
    )


def _variance(values: Column) -> Column:
    """Return the sample variance, forced to 0 for constant input as merging partial sums can add rounding error."""
    is_constant = (F.count(values) > 1) & (F.min(values) == F.max(values))
    return F.when(is_constant, 0.0).otherwise(F.var_samp(values))


def value_summary() -> list[Column]:
    """Return aggregates over ``value``: finite, null and non-finite counts, and statistics of the finite values."""
    value = F.col("value")
    finite = F.when(is_finite(value), value)
    return [
        F.count(finite).alias("n_values"),
        (F.count("*") - F.count(value)).alias("n_null"),
        (F.count(value) - F.count(finite)).alias("n_non_finite"),
        F.avg(finite).alias("mean"),
        F.sqrt(_variance(finite)).alias("stddev"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
    ]


def profile(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Compute counts, mean, sample standard deviation, minimum and maximum for each numeric column.

    Nulls, NaN and infinities are counted separately and excluded from the other statistics.
    """
    names = (
        [field.name for field in df.schema if is_numeric(field)]
        if names is None
        else names
    )
    summary = unpivot_columns(df, names).groupBy("position").agg(*value_summary())
    return replace_position_with_name(summary, names, "column_name").fillna(
        0, ["n_values", "n_null", "n_non_finite"]
    )


def text_profile(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute counts, minimum and maximum for non-numeric columns, such as strings or dates."""
    template = (
        "count({0}) AS n_values, count(*) - count({0}) AS n_null,"
        " string(min({0})) AS min_value, string(max({0})) AS max_value"
    )
    return aggregate_rows(
        df, "column_name", {name: template.format(quoted(name)) for name in names}
    )


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return the row count and share of each label value, treating null as a separate value."""
    total = df.select(F.count("*")).scalar()
    return (
        df.groupBy(column(label_col))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("share", F.col("n_rows") / total)
    )


def class_contrast(df: DataFrame, names: Sequence[str], label_col: str) -> DataFrame:
    """Compute each feature's count and mean per class, and the mean difference in pooled standard deviations."""
    values = unpivot_columns(
        df.where(is_binary_label(label_col)), names, [column(label_col).alias("label")]
    )
    aggs = []
    for suffix, label in (("negative", 0), ("positive", 1)):
        class_values = F.when(F.col("label") == label, F.col("value"))
        aggs += [
            F.count(class_values).alias(f"n_{suffix}"),
            F.avg(class_values).alias(f"mean_{suffix}"),
            _variance(class_values).alias(f"variance_{suffix}"),
        ]
    effect_size = F.expr(
        "try_divide(mean_positive - mean_negative, sqrt((variance_negative + variance_positive) / 2))"
    )
    contrast = (
        values.where(is_finite(F.col("value")))
        .groupBy("position")
        .agg(*aggs)
        .select(
            "position",
            "n_negative",
            "n_positive",
            "mean_negative",
            "mean_positive",
            effect_size.alias("standardised_gap"),
        )
    )
    return replace_position_with_name(contrast, names, "feature").fillna(
        0, ["n_negative", "n_positive"]
    )


def correlations(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of finite columns; null where either column is constant.

    Columns are standardised first because MLlib treats a very small variance as zero.
    """
    summary = {row.column_name: row for row in profile(df, names).collect()}
    non_constant = [name for name in names if summary[name].stddev]
    coefficients = {}
    if len(non_constant) > 1:
        scaled = ", ".join(
            f"(double({quoted(name)}) - {to_double_sql(summary[name].mean)}) / {to_double_sql(summary[name].stddev)}"
            for name in non_constant
        )
        vectors = df.select(array_to_vector(F.expr(f"array({scaled})")).alias("scaled"))
        matrix = Correlation.corr(vectors, "scaled").first()[0].toArray().clip(-1, 1)
        coefficients = {
            (a, b): float(matrix[i, j])
            for (i, a), (j, b) in combinations(enumerate(non_constant), 2)
        }
    n_rows = summary[names[0]].n_values
    rows = [(a, b, n_rows, coefficients.get((a, b))) for a, b in combinations(names, 2)]
    return create_local_df(
        df.sparkSession,
        rows,
        "column_a string, column_b string, n_rows bigint, correlation double",
    )


def quantile_cuts(
    df: DataFrame, names: Sequence[str], n_bins: int, rank_error: float = 0.0005
) -> DataFrame:
    """Compute ``n_bins - 1`` cut points that split each column's finite values into roughly equal-frequency bins.

    Sketches are merged in two stages, each allowed half of ``rank_error``. The first emits a fixed
    number of evenly spaced quantiles per merge group, and the second combines them with exact weights.
    """
    n_points = math.ceil(2 / rank_error)
    percentiles = nested_literal(
        [point / n_points for point in range(1, n_points + 1)], "array<double>"
    )
    point_weight = F.expr(
        f"ceil(n * (point + 1) / {n_points}) - ceil(n * point / {n_points})"
    )
    points = (
        unpivot_columns(
            df, names, [(F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merger")]
        )
        .where(is_finite(F.col("value")))
        .groupBy("position", "merger")
        .agg(
            F.percentile_approx("value", percentiles, n_points).alias("values"),
            F.count("*").alias("n"),
        )
        .select("position", "n", F.posexplode("values").alias("point", "value"))
        .groupBy("position", "value")
        .agg(F.sum(point_weight).alias("n"))
    )
    window = Window.partitionBy("position")
    start_bin, end_bin = (
        f"({rank} * {n_bins} DIV n_values)" for rank in ("(reached - n)", "reached")
    )
    return (
        points.withColumns(
            {
                "reached": F.sum("n").over(window.orderBy("value")),
                "n_values": F.sum("n").over(window),
            }
        )
        .where(f"{start_bin} < {end_bin}")
        .withColumn(
            "k", F.expr(f"explode(sequence(int({start_bin}) + 1, int({end_bin})))")
        )
        .where(F.col("k") < n_bins)
        .select(
            name_at(names, "position").alias("feature"),
            "k",
            F.col("value").alias("cut_value"),
            "n_values",
        )
    )


def distinct_profile(df: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count.

    A theta sketch is exact up to its nominal number of entries, has about 0.8% error beyond that at
    the default size, and is unaffected by row order or duplicates. Values are hashed first to support
    any data type, as well as empty strings.
    """
    partial_aggs, final_aggs = [], {}
    for i, name in enumerate(df.columns):
        value = quoted(name)
        sketch = f"theta_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {log2_entries})"
        partial_aggs += [
            F.expr(f"count({value}) AS filled_{i}"),
            F.expr(f"{sketch} AS sketch_{i}"),
        ]
        estimate = f"theta_sketch_estimate(theta_union_agg(sketch_{i}, {log2_entries}))"
        final_aggs[name] = (
            f"coalesce(sum(filled_{i}), 0) AS n_filled, {estimate} AS approx_distinct"
        )
    merge_groups = df.withColumn(
        "_merger", F.spark_partition_id() % SKETCH_MERGE_GROUPS
    ).groupBy("_merger")
    return aggregate_rows(merge_groups.agg(*partial_aggs), "column_name", final_aggs)
