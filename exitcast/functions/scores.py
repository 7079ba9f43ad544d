"""Shared column expressions for classification scores and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound on bin proportions, which keeps the population stability index finite for empty bins.
MIN_BIN_SHARE = 0.0001


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + F.exp(-margin))


def log_loss_from_margin(margin: Column, label: Column) -> Column:
    """Compute log loss (natural log) from a margin, in a form that is numerically stable for extreme margins."""
    neg_signed_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(neg_signed_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(neg_signed_margin))
    )


def precision(n_correct: Column, n_predicted: Column) -> Column:
    """Compute precision for a class, or 0 if the class is never predicted."""
    return F.coalesce(F.try_divide(n_correct, n_predicted), F.lit(0.0))


def recall(n_correct: Column, support: Column) -> Column:
    """Compute recall for a class, or null if its support is 0."""
    return F.try_divide(n_correct, support)


def weighted_gini_impurity(n_negative: Column, n_positive: Column) -> Column:
    """Compute Gini impurity weighted by row count, or 0 if there are no rows."""
    return F.coalesce(
        F.try_divide(2.0 * n_negative * n_positive, n_negative + n_positive), F.lit(0.0)
    )


def bin_shares(bin_index: Column, n_bins: int) -> Column:
    """Aggregate non-null, zero-based bin indices into per-bin proportions, which are null if no row has a bin."""
    return F.array(
        *(
            F.try_divide(F.count_if(bin_index == b), F.count(bin_index))
            for b in range(n_bins)
        )
    )


def population_stability_index(actual: Column, expected: Column) -> Column:
    """Compute the population stability index (PSI) between two arrays of bin proportions; 0 if they are equal."""

    def psi_term(a: Column, b: Column) -> Column:
        a, b = (
            F.when(share < MIN_BIN_SHARE, MIN_BIN_SHARE).otherwise(share)
            for share in (a, b)
        )
        return (a - b) * F.log(a / b)

    return F.aggregate(
        F.zip_with(actual, expected, psi_term), F.lit(0.0), lambda acc, x: acc + x
    )


def confusion_matrix_aggs(condition: Column | None = None) -> list[Column]:
    """Build the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates over the ``label`` and ``prediction`` columns."""
    aggs = []
    for name, actual, predicted in (
        ("tn", 0, 0),
        ("fp", 0, 1),
        ("fn", 1, 0),
        ("tp", 1, 1),
    ):
        in_cell = F.expr(f"label = {actual} AND prediction = {predicted}")
        aggs.append(
            F.count_if(in_cell if condition is None else condition & in_cell).alias(
                name
            )
        )
    return aggs


def accuracy_from_confusion_matrix() -> Column:
    """Compute accuracy from the :func:`confusion_matrix_aggs` columns, or null if there are no rows."""
    return F.expr("try_divide(tn + tp, tn + fp + fn + tp)")
