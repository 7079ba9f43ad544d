"""Metrics reports in long format, as ``(metric, item, value)`` rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exitcast.functions.scores import (
    accuracy_from_confusion_matrix,
    confusion_matrix_aggs,
    precision,
    recall,
)
from exitcast.operators.split import is_train

# Item name for metrics that have a single value for the whole model.
OVERALL = "all"


def _report_rows(metrics: Mapping[tuple[str, str], Column]) -> Column:
    rows = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(item).alias("item"),
            value.cast("double").alias("value"),
        )
        for (metric, item), value in metrics.items()
    ]
    return F.array(*rows)


def aggregate_report(
    df: DataFrame, metrics: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Evaluate the aggregates in ``metrics`` over ``df`` and return one report row per ``(metric, item)``."""
    return df.agg(_report_rows(metrics).alias("rows")).select(F.inline("rows"))


def holdout_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute train and test row counts and test set metrics in a single aggregation.

    ``scored`` has a ``split`` of 'train' or 'test'. Test rows have a ``label`` and a ``prediction``
    of 0 or 1.
    """
    counts = scored.groupBy(*by).agg(
        F.count_if(is_train()).alias("n_train"), *confusion_matrix_aggs(~is_train())
    )
    n_train, tn, fp, fn, tp = map(F.col, ("n_train", "tn", "fp", "fn", "tp"))
    n_test = tn + fp + fn + tp
    precision_0 = precision(tn, tn + fn)
    precision_1 = precision(tp, tp + fp)
    metrics = {
        ("rows", "train"): n_train,
        ("rows", "test"): n_test,
        ("rows", OVERALL): n_train + n_test,
        ("confusion", "0:0"): tn,
        ("confusion", "0:1"): fp,
        ("confusion", "1:0"): fn,
        ("confusion", "1:1"): tp,
        ("precision", "0"): precision_0,
        ("precision", "1"): precision_1,
        ("recall", "0"): recall(tn, tn + fp),
        ("recall", "1"): recall(tp, tp + fn),
        ("accuracy", OVERALL): accuracy_from_confusion_matrix(),
        ("weighted_precision", OVERALL): F.try_divide(
            precision_0 * (tn + fp) + precision_1 * (tp + fn), n_test
        ),
    }
    return counts.select(*by, F.inline(_report_rows(metrics)))


def build_metrics_report(model_name: str, *reports: DataFrame) -> DataFrame:
    """Union ``(metric, item, value)`` DataFrames into a single report for one model."""
    return reduce(DataFrame.unionByName, reports).select(
        F.lit(model_name).alias("model"), "metric", "item", "value"
    )
