"""Multiclass classification on precomputed feature vectors: split, fit and evaluate."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exitcast.functions.columns import column, nested_literal, is_finite
from exitcast.operators.prepare import require_columns
from exitcast.operators.reshape import fill_missing_cells
from exitcast.operators.split import is_train, split_seeded
from exitcast.operators.training import fit_all_models, predict
from exitcast.runtime import cached, create_local_df
from exitcast.spec import COMPANY_SPEC, ModelSpec

MAX_CLASSES = 100
CELLS_SCHEMA = "model string, split string, actual int, predicted int, n_rows bigint"


def _select_vector_examples(
    df: DataFrame, key: str, features_col: str, label_col: str, n_features: int
) -> DataFrame:
    require_columns(df, [key, features_col, label_col])
    vector = column(features_col).cast("array<double>")
    label = column(label_col)
    is_valid = (
        (F.size(vector) == n_features)
        & F.forall(vector, is_finite)
        & label.isin(*range(MAX_CLASSES))
    )
    columns = (
        column(key).alias("key"),
        vector.alias("features"),
        label.cast("int").alias("label"),
    )
    return df.where(is_valid).select(*columns)


def classify_vectors(
    df: DataFrame,
    key: str,
    features_col: str,
    label_col: str,
    n_features: int,
    spec: ModelSpec = COMPANY_SPEC,
) -> DataFrame:
    """Fit both models and return their train and test confusion matrices, with ``support`` per actual class.

    Only rows where ``label_col`` is from 0 to 99 and ``features_col`` is an array of ``n_features``
    finite numbers are used. ``spec`` provides the split weights, split seed and model hyperparameters.
    """
    split_df = split_seeded(
        _select_vector_examples(df, key, features_col, label_col, n_features),
        spec.weights,
        spec.seed,
        "key",
    )
    with cached(split_df.select("features", "label", "split")) as examples:
        observed_labels = examples.select("label", "split").distinct().collect()
        # MLlib expects contiguous class indices starting at 0.
        train_classes = nested_literal(
            sorted(row.label for row in observed_labels if row.split == "train"),
            "array<int>",
        )
        train_df = examples.where(is_train()).withColumn(
            "label", F.array_position(train_classes, F.col("label")) - 1
        )
        predicted_label = F.get(train_classes, F.col("prediction").cast("int"))
        cells = [
            (model_name, *cell)
            for model_name, model in fit_all_models(train_df, spec).items()
            for cell in predict(model, examples)
            .groupBy("split", "label", predicted_label)
            .count()
            .collect()
        ]

    classes = sorted({row.label for row in observed_labels})
    grid = [
        {"split": s, "actual": a, "predicted": p}
        for s, a, p in product(("train", "test"), classes, classes)
    ]
    matrices = fill_missing_cells(
        create_local_df(df.sparkSession, cells, CELLS_SCHEMA),
        ["model"],
        grid,
        ["n_rows"],
    )
    return matrices.withColumn(
        "support", F.sum("n_rows").over(Window.partitionBy("model", "split", "actual"))
    )
