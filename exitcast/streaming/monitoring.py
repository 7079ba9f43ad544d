"""Monitor model performance and feature statistics from streaming feeds.

Rows can arrive weeks late or more than once. No watermark is set, because it would drop late data.
Instead, each batch is deduplicated and its aggregates are merged into those for the same day or month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exitcast.functions.columns import (
    is_binary_label,
    name_at,
    utc_date,
    utc_month,
    utc_month_number,
)
from exitcast.functions.scores import (
    accuracy_from_confusion_matrix,
    confusion_matrix_aggs,
)
from exitcast.operators.profile import unpivot_columns, value_summary
from exitcast.runtime import new_scratch_path
from exitcast.sources.tables import PREDICTIONS_SCHEMA, UPDATES_SCHEMA, table_path
from exitcast.spec import FEATURES
from exitcast.streaming.feeds import AVAILABLE_NOW, TriggerConfig, read_feed, run_stream
from exitcast.streaming.tables import DeduplicatedFeed, MergeOnReadTable

Transform = Callable[[DataFrame], DataFrame]
DAILY_KEY = ("model", "score_date")
MONTHLY_KEY = ("month_start", "feature")


def _run_incremental_aggregation(
    feed: DataFrame,
    key: str,
    aggregate: Transform,
    merge: Transform,
    path: str,
    pace: TriggerConfig,
) -> DataFrame:
    """Deduplicate and aggregate each batch, merge it into the table at ``path``, and return the table."""
    spark = feed.sparkSession
    output_dir = path.rpartition("/")[0]
    deduped_feed = DeduplicatedFeed(spark, f"{output_dir}/received", feed.schema, key)
    table = MergeOnReadTable(spark, path, aggregate(feed).schema, merge)
    writer = feed.writeStream.foreachBatch(
        lambda batch, batch_id: table.upsert(
            aggregate(deduped_feed.take(batch, batch_id)[0]), batch_id
        )
    )
    run_stream(spark, writer, output_dir, pace)
    return table.read()


def _compute_daily_confusion(tested: DataFrame) -> DataFrame:
    return (
        tested.groupBy(*DAILY_KEY)
        .agg(*confusion_matrix_aggs())
        .withColumn("accuracy", accuracy_from_confusion_matrix())
    )


def _merge_confusion(figures: DataFrame) -> DataFrame:
    cell_sums = (F.sum(name).alias(name) for name in ("tn", "fp", "fn", "tp"))
    return (
        figures.groupBy(*DAILY_KEY)
        .agg(*cell_sums)
        .withColumn("accuracy", accuracy_from_confusion_matrix())
    )


def run_daily_confusion(
    spark: SparkSession,
    predictions_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each model's confusion matrix and accuracy per UTC scoring date in ``daily_confusion``."""
    time_columns = utc_date("scored_at").alias("score_date"), utc_month_number(
        "scored_at"
    ).alias("period")
    test_predictions = (
        read_feed(spark, predictions_path, PREDICTIONS_SCHEMA, pace)
        .where(
            (F.col("split") == "test")
            & is_binary_label("label")
            & is_binary_label("prediction")
        )
        .select("prediction_id", "model", "label", "prediction", *time_columns)
    )
    path = f"{output_dir}/daily_confusion"
    return _run_incremental_aggregation(
        test_predictions,
        "prediction_id",
        _compute_daily_confusion,
        _merge_confusion,
        path,
        pace,
    )


def _compute_monthly_profile(updates: DataFrame) -> DataFrame:
    return (
        unpivot_columns(updates, FEATURES, ["month_start"])
        .groupBy("month_start", "position")
        .agg(*value_summary())
        .select(
            "month_start",
            name_at(FEATURES, "position").alias("feature"),
            "n_values",
            (F.col("n_null") + F.col("n_non_finite")).alias("n_invalid"),
            "mean",
            "stddev",
            "min_value",
            "max_value",
        )
    )


def _merge_profiles(figures: DataFrame) -> DataFrame:
    """Merge profiles of disjoint row sets, deriving the variance from within- and between-group sums of squares."""
    n = F.col("n_values")
    window = Window.partitionBy(*MONTHLY_KEY)
    with_pooled_mean = figures.withColumn(
        "pooled",
        F.try_divide(F.sum(n * F.col("mean")).over(window), F.sum(n).over(window)),
    )
    sum_of_squares = (n - 1) * F.coalesce(F.col("stddev") ** 2, F.lit(0.0)) + n * (
        F.col("mean") - F.col("pooled")
    ) ** 2
    min_value = F.min("min_value")
    max_value = F.max("max_value")
    stddev = F.when(min_value == max_value, 0.0).otherwise(
        F.sqrt(F.try_divide(F.sum(sum_of_squares), F.sum(n) - 1))
    )
    return with_pooled_mean.groupBy(*MONTHLY_KEY).agg(
        F.sum(n).alias("n_values"),
        F.sum("n_invalid").alias("n_invalid"),
        F.max("pooled").alias("mean"),
        F.when(F.sum(n) > 1, stddev).alias("stddev"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )


def run_monthly_profile(
    spark: SparkSession,
    updates_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each feature's profile per UTC month of ``changed_at`` in ``monthly_profile``.

    Profiles are merged from their moments, so only the ids of earlier updates are re-read.
    """
    time_columns = utc_month("changed_at").alias("month_start"), utc_month_number(
        "changed_at"
    ).alias("period")
    updates = (
        read_feed(spark, updates_path, UPDATES_SCHEMA, pace)
        .where(~F.col("is_deleted"))
        .select("update_id", *time_columns, *FEATURES)
    )
    return _run_incremental_aggregation(
        updates,
        "update_id",
        _compute_monthly_profile,
        _merge_profiles,
        f"{output_dir}/monthly_profile",
        pace,
    )


def stream_daily_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and return daily test metrics for each model kind."""
    return run_daily_confusion(
        spark,
        table_path(data_dir, "predictions"),
        new_scratch_path(spark, "daily-confusion"),
    )


def stream_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and return the monthly profile of each feature."""
    return run_monthly_profile(
        spark,
        table_path(data_dir, "startup_updates"),
        new_scratch_path(spark, "monthly-profile"),
    )
