"""Import and audit archived report files, and aggregate their feature importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.functions.columns import nested_literal, name_at
from exitcast.functions.scores import precision
from exitcast.operators.training import TREE
from exitcast.runtime import cached, run_concurrently, new_scratch_path
from exitcast.sources.archive import (
    MATRIX_CELLS,
    NUMBER_KEYS,
    parse_reports,
    read_reports,
)
from exitcast.sources.storage import write_table
from exitcast.sources.tables import table_path
from exitcast.spec import FEATURES

AUDIT_TOLERANCE = 1e-9


def extract_report_metrics(parsed_df: DataFrame) -> DataFrame:
    """Return one ``(report_id, model, metric, item, value)`` row per successfully parsed value in each report."""
    metric_keys = [
        *NUMBER_KEYS.values(),
        *(("confusion", cell) for cell in MATRIX_CELLS),
    ]
    metric_keys += [("importance", feature) for feature in FEATURES]
    n_fixed = len(NUMBER_KEYS) + len(MATRIX_CELLS)
    null_matrix = F.array_repeat(F.lit(None).cast("double"), len(MATRIX_CELLS))
    values = F.concat(
        "numbers",
        F.coalesce("matrix", null_matrix),
        F.coalesce("importances", F.array()),
    )

    pos = F.col("pos")
    key_index = F.when(pos < n_fixed, pos).otherwise(
        n_fixed + F.get("indexes", pos - n_fixed)
    )
    key = F.get(nested_literal(metric_keys, "array<array<string>>"), key_index)
    return (
        parsed_df.select("report_id", "model", "indexes", F.posexplode(values))
        .where(F.col("col").isNotNull())
        .select(
            "report_id",
            "model",
            key[0].alias("metric"),
            key[1].alias("item"),
            F.col("col").alias("value"),
        )
    )


def run_archive_import(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Import a directory or table of report files into the ``figures`` table and return it.

    Truncated or malformed reports still contribute the values that can be parsed, and are
    also quarantined in full in the ``set_aside`` table.
    """
    with cached(parse_reports(read_reports(spark, source)), fill=True) as parsed_df:
        malformed_df = parsed_df.where(F.col("is_cut_off") | (F.size("unreadable") > 0))
        quarantine_df = malformed_df.select(
            "report_id", "model", "is_cut_off", "unreadable", "body"
        )
        metrics_df, _ = run_concurrently(
            spark,
            lambda: write_table(
                extract_report_metrics(parsed_df), f"{output_dir}/figures"
            ),
            lambda: write_table(quarantine_df, f"{output_dir}/set_aside"),
        )
    return metrics_df


def audit_reports(parsed_df: DataFrame) -> DataFrame:
    """Check each report's rates and counts against its own confusion matrix."""
    reported = {
        key: F.col("numbers")[index] for index, key in enumerate(NUMBER_KEYS.values())
    }
    tn, fp, fn, tp = (F.col("matrix")[index] for index in range(len(MATRIX_CELLS)))
    total = tn + fp + fn + tp
    # Reports record 0 for any rate with a zero denominator, the same convention as precision().
    expected_rates = {
        ("accuracy", "all"): precision(tn + tp, total),
        ("precision", "0"): precision(tn, tn + fn),
        ("precision", "1"): precision(tp, tp + fp),
        ("recall", "0"): precision(tn, tn + fp),
        ("recall", "1"): precision(tp, tp + fn),
    }
    diffs = [reported[key] - rate for key, rate in expected_rates.items()]
    n_train, n_test, n_all = (
        reported["rows", split] for split in ("train", "test", "all")
    )
    failures = [
        *(F.abs(diff) > AUDIT_TOLERANCE for diff in diffs),
        n_test != total,
        n_train + n_test != n_all,
    ]

    # A missing metric makes its check null, which propagates to the sum.
    checked_df = parsed_df.select(
        "report_id",
        sum(failure.cast("int") for failure in failures).alias("n_failed"),
        diffs[0].alias("gap"),
    )
    n_failed, diff = F.col("n_failed"), F.col("gap")
    return checked_df.select(
        "report_id",
        F.when(n_failed.isNull(), "incomplete")
        .when(n_failed == 0, "ok")
        .otherwise("inconsistent")
        .alias("status"),
        n_failed,
        F.when(
            n_failed.isNotNull(),
            F.when(F.abs(diff) > AUDIT_TOLERANCE, diff).otherwise(0.0),
        ).alias("accuracy_gap"),
    )


def aggregate_importances(parsed_df: DataFrame) -> DataFrame:
    """Compute usage counts and importance statistics per feature across reports with a valid importance vector."""
    importance_by_index = F.map_from_arrays("indexes", "importances")
    indexes = F.sequence(F.lit(0), F.lit(len(FEATURES) - 1))
    dense_vector = F.transform(
        indexes, lambda index: F.coalesce(importance_by_index[index], F.lit(0.0))
    )
    vector_df = parsed_df.select(
        F.when(F.col("indexes").isNotNull(), dense_vector).alias("vector")
    )
    top_index = F.array_position("vector", F.array_max("vector")) - 1
    importances = vector_df.select(
        top_index.alias("top"),
        F.posexplode("vector").alias("feature_index", "importance"),
    )

    all_features = parsed_df.sparkSession.range(
        len(FEATURES), numPartitions=1
    ).selectExpr("int(id) AS feature_index")
    is_used = F.col("importance") > 0
    return (
        importances.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature_index")
        .agg(
            name_at(FEATURES, "feature_index").alias("feature"),
            F.count("importance").alias("n_reports"),
            F.count_if(is_used).alias("n_used"),
            F.count_if(is_used & (F.col("top") == F.col("feature_index"))).alias(
                "n_top"
            ),
            F.avg("importance").alias("mean_importance"),
            F.stddev_samp("importance").alias("stddev_importance"),
        )
    )


def read_report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived metrics in long format, including confusion matrices and feature importances."""
    return run_archive_import(
        spark, table_path(data_dir, "report_files"), new_scratch_path(spark, "archive")
    )


def audit_report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag archived reports that are incomplete or inconsistent."""
    return audit_reports(
        parse_reports(read_reports(spark, table_path(data_dir, "report_files")))
    )


def importance_across_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feature importances across the archived decision tree reports."""
    reports = read_reports(spark, table_path(data_dir, "report_files"))
    return aggregate_importances(parse_reports(reports.where(F.col("model") == TREE)))
