"""Classification metrics computed from confusion matrices.

Scored rows have ``label`` and ``prediction`` columns. They are scanned once to build a confusion
matrix per ``by`` group, and every metric is derived from that matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exitcast.functions.scores import precision, recall
from exitcast.operators.reshape import fill_missing_cells


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = (), classes: Sequence[int] = (0, 1)
) -> DataFrame:
    """Count rows per ``(actual, predicted)`` pair of ``classes`` as ``n_rows``, including zero counts.

    Rows whose label or prediction is not in ``classes`` are excluded.
    """
    classes = list(classes)
    cells = (
        scored.where(F.col("label").isin(classes) & F.col("prediction").isin(classes))
        .groupBy(
            *by,
            F.col("label").cast("int").alias("actual"),
            F.col("prediction").cast("int").alias("predicted"),
        )
        .agg(F.count("*").alias("n_rows"))
    )
    grid = [
        {"actual": actual, "predicted": predicted}
        for actual in classes
        for predicted in classes
    ]
    return fill_missing_cells(cells, by, grid, ["n_rows"])


def class_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``support``, ``n_predicted``, ``n_correct``, ``precision`` and ``recall`` per class ``label``."""
    stacked = confusion.selectExpr(
        *by,
        "stack(2, actual, n_rows, 0L, if(actual = predicted, n_rows, 0L), predicted, 0L, n_rows, 0L)"
        " AS (label, support, n_predicted, n_correct)",
    )
    return (
        stacked.groupBy(*by, "label")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("support", "n_predicted", "n_correct")
            )
        )
        .withColumn("precision", precision(F.col("n_correct"), F.col("n_predicted")))
        .withColumn("recall", recall(F.col("n_correct"), F.col("support")))
    )


def precision_by_class(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-class precision, which is 0 for a class that is never predicted."""
    return class_metrics(confusion, by).select(*by, "label", "precision")


def recall_by_class(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-class recall, which is null for a class that never occurs."""
    return class_metrics(confusion, by).select(*by, "label", "recall")


def _divide_by_support(numerator: Column) -> Column:
    return F.try_divide(numerator, F.sum("support"))


def accuracy(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and compare it with the majority-class baseline."""
    return (
        class_metrics(confusion, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n_rows"),
            F.sum("n_correct").alias("n_correct"),
            _divide_by_support(F.sum("n_correct")).alias("accuracy"),
            _divide_by_support(F.max("support")).alias("majority_rate"),
            (F.sum("n_correct") > F.max("support")).alias("beats_majority"),
        )
    )


def weighted_precision(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the support-weighted average of per-class precision."""
    return (
        class_metrics(confusion, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n_rows"),
            _divide_by_support(F.sum(F.col("precision") * F.col("support"))).alias(
                "weighted_precision"
            ),
        )
    )
