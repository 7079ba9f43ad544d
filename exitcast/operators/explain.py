"""Model explainability: tree feature importance, per-company reason codes and permutation importance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exitcast.functions.columns import to_double_sql, name_at
from exitcast.functions.scores import weighted_gini_impurity
from exitcast.operators.reshape import fill_missing_cells
from exitcast.operators.scoring import Scorer
from exitcast.spec import FEATURES, SEED

ROWS_PER_SHUFFLE_BLOCK = 10_000


def node_importances(
    nodes: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's split count and fraction of the total impurity reduction per tree.

    A node counts as a split only if it has a valid feature index, a threshold and both children.
    """
    impurities = nodes.withColumn(
        "cost", weighted_gini_impurity(F.col("n_closed"), F.col("n_acquired"))
    )
    children = (
        impurities.groupBy("model_id", F.shiftright("node_no", 1).alias("node_no"))
        .agg(F.sum("cost").alias("children_cost"), F.count("*").alias("n_children"))
        .where(F.col("n_children") == 2)
    )
    feature_totals = (
        impurities.where(
            F.col("feature_index").between(0, len(feature_names) - 1)
            & F.col("threshold").isNotNull()
        )
        .join(children, ["model_id", "node_no"])
        .selectExpr(
            "model_id",
            "feature_index",
            "1L AS n_splits",
            "greatest(cost - children_cost, 0) AS reduction",
        )
        .unionByName(
            nodes.selectExpr(
                "model_id", "0 AS feature_index", "0L AS n_splits", "0D AS reduction"
            )
        )
        .groupBy("model_id", "feature_index")
        .agg(F.sum("n_splits").alias("n_splits"), F.sum("reduction").alias("reduction"))
    )
    grid = [{"feature_index": index} for index in range(len(feature_names))]
    importance = F.try_divide(
        "reduction", F.sum("reduction").over(Window.partitionBy("model_id"))
    )
    return fill_missing_cells(
        feature_totals, ["model_id"], grid, ["n_splits", "reduction"]
    ).select(
        "model_id",
        "feature_index",
        name_at(feature_names, "feature_index").alias("feature"),
        "n_splits",
        F.coalesce(importance, F.lit(0.0)).alias("importance"),
    )


def feature_means(examples: DataFrame, n_features: int) -> list[float]:
    """Return the element-wise mean of ``features``, or zeros if there are no rows."""
    return list(
        examples.selectExpr(
            *(f"coalesce(avg(features[{i}]), 0)" for i in range(n_features))
        ).first()
    )


def reason_codes(
    examples: DataFrame, scorer: Scorer, means: Sequence[float], n_reasons: int = 3
) -> DataFrame:
    """Return the features with the largest absolute contribution to the margin, per example and logistic model.

    A ``contribution`` is ``weight * (value - mean)``. Features are ranked within each row,
    and ties resolve to the lower feature index.
    """
    terms = [
        f"get(weights, {i}) * (get(features, {i}) - {to_double_sql(mean)})"
        for i, mean in enumerate(means)
    ]
    sort_keys = ", ".join(
        f"named_struct('order', -abs(get(terms, {i})), 'index', {i})"
        for i in range(len(means))
    )
    index = F.col("reason.index")
    return (
        scorer.paired(examples)
        .withColumn("terms", F.expr(f"array({', '.join(terms)})"))
        .selectExpr(
            "*",
            f"posexplode(slice(sort_array(array({sort_keys})), 1, {n_reasons})) AS (place, reason)",
        )
        .select(
            "model_id",
            *(name for name in examples.columns if name != "features"),
            (F.col("place") + 1).alias("reason_rank"),
            name_at(scorer.features, index).alias("feature"),
            F.get("features", index).alias("feature_value"),
            F.get("terms", index).alias("contribution"),
        )
    )


def permutation_importance(
    examples: DataFrame, scorer: Scorer, key_col: str, seed: int = SEED
) -> DataFrame:
    """Compute each model's drop in accuracy when one feature's values are permuted across rows.

    A seeded hash of the unique ``key_col`` assigns rows to random blocks of about 10,000. Each row takes
    its value from the next row in its block, wrapping around. The same permutation is reused for every feature.
    """
    n_blocks = max(examples.count() // ROWS_PER_SHUFFLE_BLOCK, 1)
    key_hash = F.xxhash64(F.lit(seed), key_col)
    block_window = Window.partitionBy(F.pmod(key_hash, F.lit(n_blocks))).orderBy(
        key_hash, key_col
    )
    next_features = F.coalesce(
        F.lead("features").over(block_window), F.first("features").over(block_window)
    )

    n_features = len(scorer.features)
    permuted_sql = ", ".join(
        f"get(if(shuffled = {i}, donor, features), {i})" for i in range(n_features)
    )
    variants = (
        examples.select("label", "features", next_features.alias("donor"))
        .withColumn("shuffled", F.explode(F.sequence(F.lit(-1), F.lit(n_features - 1))))
        .selectExpr("label", "shuffled", f"array({permuted_sql}) AS features")
    )
    accuracies = scorer.hits(variants, ["shuffled"]).withColumn(
        "accuracy", F.col("n_correct") / F.col("n_rows")
    )
    base_accuracy = F.max(F.when(F.col("shuffled") < 0, F.col("accuracy"))).over(
        Window.partitionBy("model_id")
    )
    return (
        accuracies.withColumn("base_accuracy", base_accuracy)
        .where(F.col("shuffled") >= 0)
        .select(
            "model_id",
            name_at(scorer.features, "shuffled").alias("feature"),
            "base_accuracy",
            (F.col("base_accuracy") - F.col("accuracy")).alias("accuracy_drop"),
        )
    )
