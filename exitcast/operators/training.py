"""Train, apply and inspect MLlib decision tree and logistic regression models.

Examples have ``features`` and a numeric label, as produced by
:func:`exitcast.operators.prepare.labelled_examples`. The features may be an array or an MLlib vector.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.errors import ConvergenceWarning, MissingClassError
from exitcast.functions.columns import column
from exitcast.functions.scores import sigmoid
from exitcast.runtime import fit_concurrently, create_local_df
from exitcast.spec import COMPANY_SPEC, MAX_BINS, MAX_DEPTH, MAX_ITER, SEED, ModelSpec

TREE = "tree"
LOGISTIC = "logistic"
MODEL_KINDS = (TREE, LOGISTIC)

CONVERGED_MAX_ITER = 500
# Weights converge to within 1e-6 of the optimum. With a tighter tolerance, rounding errors break the line search.
CONVERGED_TOLERANCE = 1e-7

Model = DecisionTreeClassificationModel | LogisticRegressionModel


class TreeNode(NamedTuple):
    """A tree node. Node ``n`` routes values <= ``threshold`` to ``2n`` and others to ``2n + 1``; the root is 1."""

    node_no: int
    feature_index: int | None
    threshold: float | None
    n_closed: int
    n_acquired: int


TREE_NODE_SCHEMA = "node_no int, feature_index int, threshold double, n_closed bigint, n_acquired bigint"


def _vector(examples: DataFrame) -> Column:
    is_vector = isinstance(examples.schema["features"].dataType, VectorUDT)
    return F.col("features") if is_vector else array_to_vector("features")


def to_mllib_vectors(examples: DataFrame) -> DataFrame:
    """Convert ``features`` to MLlib vectors. Cache the result to reuse the conversion across fits."""
    return examples.withColumn("features", _vector(examples))


def _training_set(train: DataFrame, label: str, extra: Sequence[str] = ()) -> DataFrame:
    """Require at least two classes and format the rows for MLlib. Class count metadata saves MLlib a pass."""
    min_label, max_label = train.agg(F.min(column(label)), F.max(column(label))).first()
    if min_label == max_label:
        found = "no labelled rows" if min_label is None else f"only class {min_label:g}"
        raise MissingClassError(
            f"Training needs at least two classes, but found {found}"
        )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": int(max_label) + 1}}
    return train.select(
        _vector(train).alias("features"),
        column(label).cast("double").alias("label", metadata=label_metadata),
        *extra,
    )


def fit_tree(
    train: DataFrame,
    label: str = "label",
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
    **params,
) -> DecisionTreeClassificationModel:
    """Fit a decision tree using Gini impurity. Extra ``params`` are passed to MLlib's ``DecisionTreeClassifier``."""
    estimator = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=max_bins, seed=seed, **params
    )
    return estimator.fit(_training_set(train, label))


def fit_logistic(
    train: DataFrame,
    label: str = "label",
    max_iter: int = MAX_ITER,
    weight: str | None = None,
    **params,
) -> LogisticRegressionModel:
    """Fit a logistic regression with an intercept and no regularisation, unless overridden by ``params``.

    ``weight`` names the sample weight column. Extra ``params`` are passed to MLlib's ``LogisticRegression``.
    """
    estimator = LogisticRegression(maxIter=max_iter, **params)
    if weight is None:
        return estimator.fit(_training_set(train, label))
    return estimator.setWeightCol(weight).fit(_training_set(train, label, [weight]))


def loss_history(model: LogisticRegressionModel) -> list[float]:
    """Return the training objective before the first iteration and after each one.

    Consecutive duplicates are dropped: MLlib emits one when it restarts a failed line search, which is not an iteration.
    """
    return [loss for loss, _ in groupby(model.summary.objectiveHistory)]


def iterations(model: LogisticRegressionModel) -> int:
    """Return the number of completed training iterations."""
    return len(loss_history(model)) - 1


def fit_ridge(
    train: DataFrame, penalty: float, max_iter: int = CONVERGED_MAX_ITER
) -> LogisticRegressionModel:
    """Minimise the mean log loss plus an L2 term: ``penalty / 2`` times the sum of squared standardised weights.

    Emits :class:`ConvergenceWarning` if the fit does not converge within ``max_iter`` iterations.
    """
    model = fit_logistic(
        train, max_iter=max_iter, regParam=penalty, tol=CONVERGED_TOLERANCE
    )
    if model.summary.totalIterations >= max_iter:
        message = (
            f"The fit with penalty {penalty} did not converge in {max_iter} iterations"
        )
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return model


def fit(kind: str, train: DataFrame, spec: ModelSpec = COMPANY_SPEC) -> Model:
    """Fit a model of the given kind with the hyperparameters in ``spec``."""
    if kind == TREE:
        return fit_tree(
            train, max_depth=spec.max_depth, max_bins=spec.max_bins, seed=spec.seed
        )
    if kind == LOGISTIC:
        return fit_logistic(train, max_iter=spec.max_iter)
    raise ValueError(f"Unknown kind of model {kind!r}; choose from {MODEL_KINDS}")


def fit_all_models(
    train: DataFrame, spec: ModelSpec = COMPANY_SPEC
) -> dict[str, Model]:
    """Fit one model of each kind on the same training data, which should be cached."""
    models = fit_concurrently(train, lambda kind: fit(kind, train, spec), MODEL_KINDS)
    return dict(zip(MODEL_KINDS, models, strict=True))


def _predict_raw(model: Model, examples: DataFrame) -> DataFrame:
    """Add ``prediction`` and the model's raw output as the array ``raw``."""
    vector_df = examples.withColumn("_vector", _vector(examples))
    scored_df = model.transform(
        vector_df, {model.featuresCol: "_vector", model.probabilityCol: ""}
    )
    return scored_df.withColumn("raw", vector_to_array("rawPrediction")).drop(
        "_vector", "rawPrediction"
    )


def score_tree(
    model: DecisionTreeClassificationModel, examples: DataFrame
) -> DataFrame:
    """Add the leaf's training row counts per class, its ``probability`` of class 1 and its ``prediction``."""
    total_sql = " + ".join(f"raw[{k}]" for k in range(model.numClasses))
    return (
        _predict_raw(model, examples)
        .withColumns(
            {
                "leaf_counts": F.col("raw").cast("array<bigint>"),
                "probability": F.expr(f"raw[1] / ({total_sql})"),
            }
        )
        .drop("raw")
    )


def score_logistic(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add a binary model's ``margin``, its ``probability`` of class 1 and its ``prediction``."""
    margin = F.col("raw")[1]
    return (
        _predict_raw(model, examples)
        .withColumns({"margin": margin, "probability": sigmoid(margin)})
        .drop("raw")
    )


def score(model: Model, examples: DataFrame) -> DataFrame:
    """Dispatch to :func:`score_tree` or :func:`score_logistic` based on the model type."""
    is_tree = isinstance(model, DecisionTreeClassificationModel)
    return score_tree(model, examples) if is_tree else score_logistic(model, examples)


def predict(model: Model, examples: DataFrame) -> DataFrame:
    """Add only ``prediction``, the most likely class. Supports both model kinds and any number of classes."""
    return _predict_raw(model, examples).drop("raw")


def feature_importances(
    spark: SparkSession, model: DecisionTreeClassificationModel, names: Sequence[str]
) -> DataFrame:
    """Return each feature's name and share of the tree's impurity reduction, including zero importances."""
    importances = model.featureImportances.toArray().tolist()
    rows = zip(range(len(names)), names, importances, strict=True)
    return create_local_df(
        spark, rows, "feature_index int, feature string, importance double"
    )


def tree_nodes(model: DecisionTreeClassificationModel) -> list[TreeNode]:
    """Extract the nodes of a two-class tree from the JVM model, since PySpark has no accessor for them."""
    nodes = []
    stack = [(1, model._call_java("rootNode"))]
    while stack:
        node_no, node = stack.pop()
        n_closed, n_acquired = (round(count) for count in node.impurityStats().stats())
        if node.numDescendants() == 0:
            nodes.append(TreeNode(node_no, None, None, n_closed, n_acquired))
            continue
        split = node.split()
        nodes.append(
            TreeNode(
                node_no, split.featureIndex(), split.threshold(), n_closed, n_acquired
            )
        )
        stack += [(2 * node_no, node.leftChild()), (2 * node_no + 1, node.rightChild())]
    return sorted(nodes)
