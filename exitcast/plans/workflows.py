"""End-to-end reporting workflows: prepare examples, split, fit, score and evaluate.

These functions take any DataFrame that has the columns of a :class:`~exitcast.spec.ModelSpec`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.operators.curves import roc_auc
from exitcast.operators.prepare import labelled_examples
from exitcast.operators.report import (
    OVERALL,
    aggregate_report,
    holdout_report,
    build_metrics_report,
)
from exitcast.operators.split import is_train, split_seeded
from exitcast.operators.training import (
    LOGISTIC,
    TREE,
    Model,
    feature_importances,
    fit,
    fit_all_models,
    iterations,
    predict,
    score_logistic,
    to_mllib_vectors,
)
from exitcast.runtime import cached, map_concurrently, run_concurrently, create_local_df
from exitcast.sources.reports import REPORT_SCHEMA
from exitcast.sources.tables import read_table
from exitcast.spec import COMPANY_SPEC, ModelSpec

# Metrics from each model's report that are included in a comparison.
COMPARED_METRICS = (
    "confusion",
    "accuracy",
    "weighted_precision",
    "importance",
    "train_auc",
)


def split_examples(
    df: DataFrame, spec: ModelSpec = COMPANY_SPEC, keep: Sequence[str] = ()
) -> DataFrame:
    """Return labelled examples with a ``split`` column, plus ``bucket`` if the spec has a key."""
    keep = [*keep, *([] if spec.key in (None, *keep) else [spec.key])]
    return split_seeded(
        labelled_examples(df, spec, keep), spec.weights, spec.seed, spec.key
    )


def company_examples(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the company table and apply :func:`split_examples` with the default split."""
    return split_examples(read_table(spark, data_dir, "startups"), keep=keep)


def _materialize_report(report: DataFrame) -> DataFrame:
    """Materialize a report so it is not recomputed after its cached input is unpersisted."""
    return create_local_df(report.sparkSession, report.collect(), REPORT_SCHEMA)


def _tree_report(model: Model, examples: DataFrame, spec: ModelSpec) -> DataFrame:
    """Build the decision tree report. Training rows are only counted, so they are not scored."""
    combined_df = predict(model, examples.where(~is_train())).unionByName(
        examples.where(is_train()), allowMissingColumns=True
    )
    importances = feature_importances(examples.sparkSession, model, spec.features)
    importance_metrics = importances.selectExpr(
        "'importance' AS metric", "feature AS item", "importance AS value"
    )
    return _materialize_report(
        build_metrics_report(TREE, holdout_report(combined_df), importance_metrics)
    )


def _logistic_report(
    model: Model, examples: DataFrame, auc_splits: Sequence[str] = ("train", "test")
) -> DataFrame:
    """Build the logistic regression report.

    ROC AUC is the most expensive metric, so it is computed only for ``auc_splits``, concurrently with the others.
    """
    metric_exprs = {
        (f"{split}_auc", OVERALL): F.max(F.when(F.col("split") == split, F.col("auc")))
        for split in auc_splits
    }
    metric_exprs["iterations", OVERALL] = F.lit(iterations(model))
    scored_df = score_logistic(model, examples).select(
        "split", "label", "probability", "prediction"
    )

    def build_auc_report() -> DataFrame:
        return aggregate_report(
            roc_auc(scored_df.where(F.col("split").isin(*auc_splits)), by=["split"]),
            metric_exprs,
        )

    results = map_concurrently(
        examples.sparkSession,
        lambda build_report: build_metrics_report(LOGISTIC, build_report()).collect(),
        [lambda: holdout_report(scored_df), build_auc_report],
    )
    return create_local_df(
        examples.sparkSession,
        [row for result in results for row in result],
        REPORT_SCHEMA,
    )


def _data_report(examples: DataFrame) -> DataFrame:
    metric_exprs = {
        ("rows", "train"): F.count_if(is_train()),
        ("rows", "test"): F.count_if(~is_train()),
        ("rows", OVERALL): F.count("*"),
        ("class_rows", "0"): F.count_if(F.col("label") == 0),
        ("class_rows", "1"): F.count_if(F.col("label") == 1),
    }
    return _materialize_report(
        build_metrics_report("data", aggregate_report(examples, metric_exprs))
    )


def comparison(
    models: Mapping[str, Model], examples: DataFrame, spec: ModelSpec = COMPANY_SPEC
) -> DataFrame:
    """Build a combined report for a decision tree and a logistic regression fitted on the same split."""
    data_metrics, tree_metrics, logistic_metrics = run_concurrently(
        examples.sparkSession,
        lambda: _data_report(examples),
        lambda: _tree_report(models[TREE], examples, spec),
        lambda: _logistic_report(models[LOGISTIC], examples, ["train"]),
    )
    return data_metrics.unionByName(
        tree_metrics.unionByName(logistic_metrics).where(
            F.col("metric").isin(*COMPARED_METRICS)
        )
    )


def tree_report(df: DataFrame, spec: ModelSpec = COMPANY_SPEC) -> DataFrame:
    """Fit a decision tree and report row counts, confusion matrix, accuracy, precision, recall and importances."""
    with cached(to_mllib_vectors(split_examples(df, spec))) as examples:
        report = _tree_report(
            fit(TREE, examples.where(is_train()), spec), examples, spec
        )
    return report.where(F.col("metric") != "weighted_precision")


def logistic_report(df: DataFrame, spec: ModelSpec = COMPANY_SPEC) -> DataFrame:
    """Fit a logistic regression and report row counts, test metrics, iterations, and train and test ROC AUC."""
    with cached(to_mllib_vectors(split_examples(df, spec))) as examples:
        return _logistic_report(
            fit(LOGISTIC, examples.where(is_train()), spec), examples
        )


def compare_models(df: DataFrame, spec: ModelSpec = COMPANY_SPEC) -> DataFrame:
    """Fit both models on the same split and report their metrics, with row counts per split and class."""
    with cached(to_mllib_vectors(split_examples(df, spec)), fill=True) as examples:
        return comparison(
            fit_all_models(examples.where(is_train()), spec), examples, spec
        )
