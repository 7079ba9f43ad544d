"""Final company outcomes and point-in-time joins to the state that preceded them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exitcast.functions.columns import all_finite, to_double_array, outcome_to_label
from exitcast.operators.keyed import find_hot_keys, latest_per_key, lookup_join
from exitcast.operators.prepare import require_numeric
from exitcast.spec import FEATURES, LABEL


def final_outcomes(outcome_reports: DataFrame) -> DataFrame:
    """Return each company's last reported dated acquisition or closure: ``outcome_id``, ``decided_at``, ``label``."""
    valid_reports = (
        outcome_reports.withColumn("label", outcome_to_label("outcome").cast("double"))
        .where(F.col("label").isNotNull() & F.col("decided_at").isNotNull())
        .select("startup_id", "reported_at", "outcome_id", "decided_at", "label")
    )
    return latest_per_key(
        valid_reports, ["startup_id"], ["reported_at", "outcome_id"]
    ).drop("reported_at")


def _operating_features(states: DataFrame, features: Sequence[str]) -> Column:
    """Return the feature array, or null if a feature is invalid or the state is labelled (target leakage)."""
    require_numeric(states, [*features, LABEL])
    return F.when(
        F.col(LABEL).isNull() & all_finite(states, features), to_double_array(features)
    )


def join_prior_states(
    outcomes: DataFrame,
    companies: DataFrame,
    updates: DataFrame,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add the ``features`` and ``update_id`` of the company's prior state to each :func:`final_outcomes` row.

    The prior state is the latest change received before ``decided_at``, falling back to the latest
    ``companies`` row, which has no ``update_id``. A company is dropped if that state is a deletion,
    has a null or non-finite feature or is already labelled; an older state is never used instead.
    Duplicate rows do not affect the result.

    Features of unusable states are set to null before the shuffle, and hot keys are salted.
    """
    update_features = F.when(
        ~F.col("is_deleted"), _operating_features(updates, features)
    ).alias("features")
    base_features = _operating_features(companies, features).alias("features")
    changes = updates.select(
        "startup_id", "update_id", "changed_at", "received_at", update_features
    )
    states = changes.unionByName(
        companies.select("startup_id", "row_id", base_features),
        allowMissingColumns=True,
    )
    states = states.withColumn("serial", F.coalesce("update_id", "row_id")).drop(
        "row_id"
    )

    candidate_states = (
        lookup_join(
            states,
            outcomes,
            "startup_id",
            find_hot_keys(states, "startup_id"),
            "serial",
            how="inner",
        )
        .where(
            F.col("update_id").isNull() | (F.col("received_at") < F.col("decided_at"))
        )
        .drop("received_at")
    )
    # Rows from companies have a null changed_at, so they sort before every update.
    prior_states = latest_per_key(
        candidate_states, ["startup_id"], ["changed_at", "serial"]
    )
    return prior_states.where(F.col("features").isNotNull()).select(
        *outcomes.columns, "update_id", "features"
    )
