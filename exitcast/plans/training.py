"""Train models on the company table and inspect the fitted models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.functions.columns import column, normalize_segment
from exitcast.functions.scores import confusion_matrix_aggs
from exitcast.operators import training
from exitcast.operators.grouped_trees import holdout_by_group
from exitcast.operators.multiclass import classify_vectors
from exitcast.operators.prepare import (
    assemble_features,
    labelled_examples,
    filter_trainable_rows,
)
from exitcast.operators.profile import profile
from exitcast.operators.scoring import registry_scorer
from exitcast.operators.split import is_train
from exitcast.operators.training import LOGISTIC, TREE, Model
from exitcast.plans.workflows import company_examples
from exitcast.runtime import cached, fit_concurrently, new_scratch_path, create_local_df
from exitcast.sources.registry import (
    RegistryEntry,
    ModelRegistry,
    read_registry,
    build_registry,
    write_registry,
)
from exitcast.sources.storage import write_table
from exitcast.sources.tables import read_table
from exitcast.spec import COMPANY_SPEC, FEATURES, KEY_COLUMNS, LABEL, ModelSpec

ODDS_RATIO_PENALTY = 0.01
TRACE_MAX_ITER = 100
EMBEDDING_SIZE = 64


def _fit_on_train_split(
    kind: str, examples: DataFrame, spec: ModelSpec = COMPANY_SPEC
) -> Model:
    with cached(
        training.to_mllib_vectors(
            examples.where(is_train()).select("features", "label")
        )
    ) as train_df:
        return training.fit(kind, train_df, spec)


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default decision tree and return its nodes with their training row counts."""
    nodes = training.tree_nodes(
        _fit_on_train_split(TREE, company_examples(spark, data_dir))
    )
    majority_class = (F.col("n_acquired") > F.col("n_closed")).cast("double")
    return create_local_df(spark, nodes, training.TREE_NODE_SCHEMA).withColumn(
        "prediction", majority_class
    )


def fitted_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default decision tree's impurity-based feature importances."""
    return training.feature_importances(
        spark, _fit_on_train_split(TREE, company_examples(spark, data_dir)), FEATURES
    )


def tree_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default decision tree's prediction and leaf class counts for each test row."""
    examples = company_examples(spark, data_dir, KEY_COLUMNS)
    scored_df = training.score_tree(
        _fit_on_train_split(TREE, examples), examples.where(~is_train())
    )
    leaf_closed = F.col("leaf_counts")[0].alias("leaf_closed")
    leaf_acquired = F.col("leaf_counts")[1].alias("leaf_acquired")
    return scored_df.select(
        *KEY_COLUMNS, "label", leaf_closed, leaf_acquired, "probability", "prediction"
    )


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default logistic regression and return its unstandardized coefficients and training loss."""
    model = _fit_on_train_split(LOGISTIC, company_examples(spark, data_dir))
    iterations = training.iterations(model)
    loss = training.loss_history(model)[-1]
    terms = [
        *zip(FEATURES, model.coefficients.toArray().tolist(), strict=True),
        ("intercept", model.intercept),
    ]
    rows = [(term, coefficient, iterations, loss) for term, coefficient in terms]
    return create_local_df(
        spark, rows, "term string, coefficient double, iterations int, log_loss double"
    )


def logistic_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default logistic regression's margin, probability and prediction for each test row."""
    examples = company_examples(spark, data_dir, KEY_COLUMNS)
    scored_df = training.score_logistic(
        _fit_on_train_split(LOGISTIC, examples), examples.where(~is_train())
    )
    return scored_df.select(
        *KEY_COLUMNS, "label", "margin", "probability", "prediction"
    )


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acquisition odds ratio for a one standard deviation increase in each feature.

    The state and category flags are nearly collinear; a small L2 penalty makes their coefficients unique.
    """
    with cached(
        filter_trainable_rows(read_table(spark, data_dir, "startups")).select(
            *FEATURES, LABEL
        )
    ) as df:
        stddevs = dict(profile(df, FEATURES).select("column_name", "stddev").collect())
        coefficients = training.fit_ridge(
            labelled_examples(df), ODDS_RATIO_PENALTY
        ).coefficients
    rows = [
        (name, stddevs[name], math.exp(coefficients[i] * stddevs[name]))
        for i, name in enumerate(FEATURES)
    ]
    return create_local_df(
        spark, rows, "feature string, stddev double, odds_ratio double"
    )


def logistic_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss per iteration until convergence, to show the cost of early stopping."""
    model = _fit_on_train_split(
        LOGISTIC, company_examples(spark, data_dir), ModelSpec(max_iter=TRACE_MAX_ITER)
    )
    losses = training.loss_history(model)
    rows = [
        (iteration, loss, loss - losses[-1]) for iteration, loss in enumerate(losses)
    ]
    return create_local_df(
        spark, rows, "iteration int, log_loss double, excess_loss double"
    )


def class_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class recall of logistic regression with and without balanced class weights."""
    with cached(
        training.to_mllib_vectors(company_examples(spark, data_dir))
    ) as examples:
        train_df = examples.where(is_train())
        test_df = examples.where(~is_train())
        class_counts = train_df.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        class_weights = {
            "none": [1.0, 1.0],
            "balanced": [sum(class_counts) / (2 * max(n, 1)) for n in class_counts],
        }

        def evaluate_weighting(weighting: str) -> list[tuple]:
            closed_weight, acquired_weight = class_weights[weighting]
            weighted_df = train_df.withColumn(
                "weight",
                F.when(F.col("label") == 1, acquired_weight).otherwise(closed_weight),
            )
            model = training.fit_logistic(weighted_df, weight="weight")
            tn, fp, fn, tp = (
                training.predict(model, test_df).agg(*confusion_matrix_aggs()).first()
            )
            return [
                (weighting, 0, closed_weight, tn + fp, tn),
                (weighting, 1, acquired_weight, fn + tp, tp),
            ]

        rows = [
            row
            for result in fit_concurrently(examples, evaluate_weighting, class_weights)
            for row in result
        ]
    counts_df = create_local_df(
        spark,
        rows,
        "weighting string, label int, weight double, support bigint, n_correct bigint",
    )
    return counts_df.withColumn("recall", F.try_divide("n_correct", "support"))


def models_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate decision tree per business category and return its holdout accuracy."""
    examples = company_examples(spark, data_dir, ["category_code"]).withColumn(
        "category", normalize_segment("category_code")
    )
    return holdout_by_group(examples, "category").withColumn(
        "accuracy", F.try_divide("n_correct", "n_test")
    )


def multiclass_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split, training and evaluation steps on the ten-class embeddings table."""
    return classify_vectors(
        read_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        "label",
        EMBEDDING_SIZE,
    )


def run_training(
    companies: DataFrame, model_dir: str, spec: ModelSpec = COMPANY_SPEC
) -> ModelRegistry:
    """Fit both models on all labelled companies and save them to a registry as live models."""
    with cached(
        training.to_mllib_vectors(labelled_examples(companies, spec)), fill=True
    ) as examples:
        models = training.fit_all_models(examples, spec)
    entries = [
        RegistryEntry(model_id, "live", model)
        for model_id, model in enumerate(models.values(), start=1)
    ]
    registry = build_registry(companies.sparkSession, entries, spec.features)
    write_registry(registry, model_dir)
    return registry


def run_scoring(
    companies: DataFrame, model_dir: str, scores_path: str, label: str = LABEL
) -> DataFrame:
    """Score the operating companies with a registry's live models and write the scores.

    The features are assembled in the order that was saved with the models.
    """
    scorer = registry_scorer(read_registry(companies.sparkSession, model_dir).live())
    operating_df = assemble_features(
        companies.where(column(label).isNull()), scorer.features, "skip"
    )
    scored_df = scorer.score(operating_df.select(*KEY_COLUMNS, "features"))
    return write_table(
        scored_df.select(
            "model_id", "model", *KEY_COLUMNS, "probability", "prediction"
        ),
        scores_path,
    )


def train_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload both models, then predict each operating company's acquisition probability."""
    companies = read_table(spark, data_dir, "startups")
    scratch_dir = new_scratch_path(spark, "models")
    run_training(companies, f"{scratch_dir}/registry")
    return run_scoring(
        companies, f"{scratch_dir}/registry", f"{scratch_dir}/scores"
    ).drop("model_id")
