"""Evaluate past runs from the prediction log. Duplicate rows are counted unless a job states otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.functions.columns import is_binary_label, normalize_segment
from exitcast.functions.scores import (
    accuracy_from_confusion_matrix,
    confusion_matrix_aggs,
    recall,
)
from exitcast.operators import curves, metrics, ranking
from exitcast.operators.history import final_outcomes
from exitcast.operators.keyed import find_hot_keys, latest_per_key, lookup_join
from exitcast.operators.report import holdout_report
from exitcast.operators.training import LOGISTIC, TREE
from exitcast.runtime import new_scratch_path
from exitcast.sources.reports import read_report, write_report
from exitcast.sources.tables import read_table

RUN = ("run_id", "model")


def _read_predictions(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions").where(
        F.col("split").isin(*splits)
    )


def _read_classified_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read test rows that have both a binary label and a binary prediction."""
    return _read_predictions(spark, data_dir, "test").where(
        is_binary_label("label") & is_binary_label("prediction")
    )


def _read_scored_rows(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read rows in the given splits that have a binary label and a probability in [0, 1]."""
    return _read_predictions(spark, data_dir, *splits).where(
        is_binary_label("label") & F.col("probability").between(0, 1)
    )


def _test_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_read_predictions(spark, data_dir, "test"), RUN)


def run_evaluation(predictions: DataFrame, report_path: str) -> DataFrame:
    """Write the full report for each run and model as key/value CSV, then read it back and return it."""
    valid_df = predictions.where(
        F.col("split").isin("train", "test")
        & is_binary_label("label")
        & is_binary_label("prediction")
    )
    report_df = holdout_report(valid_df, RUN)
    write_report(report_df, report_path)
    return read_report(predictions.sparkSession, report_path, report_df.schema)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, confusion matrix, precision, recall and accuracy for each run and model."""
    return run_evaluation(
        read_table(spark, data_dir, "predictions"),
        new_scratch_path(spark, "evaluation"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's test rows by actual and predicted class, including zero counts."""
    return _test_confusion_matrix(spark, data_dir)


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test accuracy and compare it with the majority-class baseline."""
    return metrics.accuracy(_test_confusion_matrix(spark, data_dir), RUN)


def precision_recall_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision and recall for the closed and acquired classes."""
    return metrics.class_metrics(_test_confusion_matrix(spark, data_dir), RUN)


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, weighted by class support."""
    return metrics.weighted_precision(_test_confusion_matrix(spark, data_dir), RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC separately for the train and test splits."""
    return curves.roc_auc(
        _read_scored_rows(spark, data_dir, "train", "test"), by=[*RUN, "split"]
    )


def roc_curve_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's training ROC curve, downsampled to about 1,000 points for plotting."""
    return curves.roc_curve(_read_scored_rows(spark, data_dir, "train"), RUN)


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each run's test ROC AUC to quantify sampling noise."""
    return curves.bootstrap_auc(_read_scored_rows(spark, data_dir, "test"), RUN)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under each run's test precision-recall curve, which weights top scores most."""
    return curves.average_precision(_read_scored_rows(spark, data_dir, "test"), RUN)


def live_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift (PSI) between each run's test and live scores, without needing outcomes."""
    scored_df = _read_predictions(spark, data_dir, "test", "live").where(
        F.col("probability").between(0, 1)
    )
    drift_df = curves.score_stability(scored_df, RUN, F.col("split") == "test")
    return drift_df.withColumnsRenamed({"n_baseline": "n_test", "n_other": "n_live"})


def sort_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all test rows deterministically by predicted class, then by prediction ID."""
    test_df = _read_predictions(spark, data_dir, "test").select(
        "prediction_id", *RUN, "prediction", "label"
    )
    return ranking.sort_predictions(test_df, "prediction_id")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test metrics at every threshold from 0% to 100%."""
    return curves.threshold_sweep(_read_scored_rows(spark, data_dir, "test"), RUN)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each run's balanced accuracy."""
    best_cutoff_df = curves.best_cutoff(_read_scored_rows(spark, data_dir, "test"), RUN)
    return best_cutoff_df.withColumnsRenamed(
        {"recall_positive": "recall_acquired", "recall_negative": "recall_closed"}
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with the observed acquisition rate per probability bin."""
    return curves.calibration(_read_scored_rows(spark, data_dir, "test"), RUN)


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of acquisitions captured by each run's top score deciles."""
    gains_df = curves.gains_by_decile(
        _read_scored_rows(spark, data_dir, "test"), RUN, "prediction_id"
    )
    return gains_df.withColumnRenamed("n_positive", "n_acquired")


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's tree and logistic regression on the same companies using McNemar's statistic.

    Uses each model's latest prediction per company. Both come from one aggregation to avoid a join.
    """

    def latest_prediction(model_type: str) -> Column:
        prediction_struct = F.struct(
            "scored_at", "prediction_id", "label", "prediction"
        )
        return F.max(F.when(F.col("model") == model_type, prediction_struct)).alias(
            model_type
        )

    tree_correct, logistic_correct = (
        F.col(f"{model_type}.prediction") == F.col(f"{model_type}.label")
        for model_type in (TREE, LOGISTIC)
    )
    n_tree_only = F.col("only_tree_right")
    n_logistic_only = F.col("only_logistic_right")
    return (
        _read_classified_test_rows(spark, data_dir)
        .groupBy("run_id", "startup_id")
        .agg(latest_prediction(TREE), latest_prediction(LOGISTIC))
        .where(F.col(f"{TREE}.label") == F.col(f"{LOGISTIC}.label"))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(tree_correct & logistic_correct).alias("both_right"),
            F.count_if(tree_correct & ~logistic_correct).alias("only_tree_right"),
            F.count_if(~tree_correct & logistic_correct).alias("only_logistic_right"),
            F.count_if(~tree_correct & ~logistic_correct).alias("both_wrong"),
        )
        .withColumn(
            "mcnemar",
            F.try_divide(
                F.pow(n_tree_only - n_logistic_only, 2), n_tree_only + n_logistic_only
            ),
        )
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model type's accuracy and recall by state and by category, pooled over all runs.

    Predictions are pre-aggregated per company and model so frequently scored companies do not skew the join.
    """
    company_counts_df = (
        _read_classified_test_rows(spark, data_dir)
        .groupBy("startup_id", "model")
        .agg(*confusion_matrix_aggs())
    )
    segments_df = read_table(spark, data_dir, "startups").select(
        "startup_id", "row_id", "state_code", "category_code"
    )
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    return (
        company_counts_df.join(
            latest_per_key(segments_df, ["startup_id"], ["row_id"]),
            "startup_id",
            "left",
        )
        .withColumns(
            {
                "state": normalize_segment("state_code"),
                "category": normalize_segment("category_code"),
            }
        )
        .unpivot(
            ["model", tn, fp, fn, tp], ["state", "category"], "dimension", "segment"
        )
        .groupBy("model", "dimension", "segment")
        .agg(*(F.sum(cell).alias(cell) for cell in ("tn", "fp", "fn", "tp")))
        .select(
            "model",
            "dimension",
            "segment",
            (tn + fp + fn + tp).alias("n_rows"),
            accuracy_from_confusion_matrix().alias("accuracy"),
            recall(tp, tp + fn).alias("recall_acquired"),
            recall(tn, tn + fp).alias("recall_closed"),
        )
    )


def late_outcome_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run's live predictions against late-arriving outcomes.

    Uses each company's latest valid outcome, and only for predictions scored before its ``decided_at``.
    Predictions delivered more than once are deduplicated.
    """
    outcomes_df = final_outcomes(read_table(spark, data_dir, "outcomes"))
    live_df = _read_predictions(spark, data_dir, "live").where(
        is_binary_label("prediction")
    )
    deduplicated_df = live_df.select(
        "prediction_id", *RUN, "startup_id", "scored_at", "prediction"
    ).distinct()
    is_resolved = F.col("decided_at") > F.col("scored_at")
    return (
        lookup_join(
            deduplicated_df,
            outcomes_df,
            "startup_id",
            find_hot_keys(live_df, "startup_id"),
            "prediction_id",
        )
        .groupBy(*RUN)
        .agg(
            F.count("*").alias("n_predictions"),
            F.count_if(is_resolved).alias("n_resolved"),
            F.count_if(is_resolved & (F.col("prediction") == F.col("label"))).alias(
                "n_correct"
            ),
        )
        .withColumn("accuracy", F.try_divide("n_correct", "n_resolved"))
    )
