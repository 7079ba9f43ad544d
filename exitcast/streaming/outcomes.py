"""Evaluate live predictions against company outcomes as they arrive.

Either feed can be arbitrarily late, so Spark's stream-stream join could never evict state, and a
frequently scored company would skew one task. Instead, both feeds are stored partitioned by period,
each one horizon long. A batch reads only the partitions of the other side that it can match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.functions.columns import (
    MICROS_PER_DAY,
    is_binary_label,
    outcome_to_label,
    integer_divide,
)
from exitcast.operators.keyed import find_hot_keys, lookup_join
from exitcast.runtime import map_concurrently, new_scratch_path
from exitcast.sources.tables import OUTCOMES_SCHEMA, PREDICTIONS_SCHEMA, table_path
from exitcast.streaming.feeds import AVAILABLE_NOW, TriggerConfig, read_feed, run_stream
from exitcast.streaming.tables import AppendOnlyTable, DeduplicatedFeed

HORIZON_DAYS = 90
MATCHES_SCHEMA = (
    "prediction_id bigint, outcome_id bigint, startup_id bigint, model string, prediction double,"
    " actual int, is_correct boolean"
)


def _time_bucket(horizon: int) -> Column:
    return integer_divide(F.col("at") - F.pmod("at", F.lit(horizon)), horizon)


def _select_live_predictions(predictions: DataFrame) -> DataFrame:
    live_predictions = predictions.where(
        (F.col("split") == "live") & is_binary_label("prediction")
    )
    return live_predictions.select(
        "prediction_id",
        "startup_id",
        "model",
        "prediction",
        F.unix_micros("scored_at").alias("at"),
    )


def _select_known_outcomes(outcomes: DataFrame) -> DataFrame:
    actual = outcome_to_label("outcome").alias("actual")
    event_time = F.unix_micros("decided_at").alias("at")
    return outcomes.select("outcome_id", "startup_id", actual, event_time).dropna(
        subset=["actual", "at"]
    )


def join_within_horizon(
    predicted: DataFrame, outcomes: DataFrame, horizon: int, hot: Sequence[int] = ()
) -> DataFrame:
    """Join each prediction to the same company's outcomes that follow it within the horizon.

    Both sides hold their event time in ``at``, in microseconds. An outcome is only compared with
    predictions from the same or the previous period. The join keys in ``hot`` are salted.
    """
    period = _time_bucket(horizon)
    bucketed_predictions = predicted.withColumn("period", period).withColumnRenamed(
        "at", "scored"
    )
    bucketed_outcomes = outcomes.withColumn(
        "period", F.explode(F.array(period, period - 1))
    )
    return (
        lookup_join(
            bucketed_predictions,
            bucketed_outcomes,
            "startup_id",
            hot,
            "prediction_id",
            ["period"],
            "inner",
        )
        .where((F.col("at") - F.col("scored")).between(1, horizon))
        .select(
            "prediction_id", "outcome_id", "startup_id", "model", "prediction", "actual"
        )
        .withColumn("is_correct", F.col("prediction") == F.col("actual"))
    )


def run_outcome_matching(
    spark: SparkSession,
    predictions_path: str,
    outcomes_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Join live predictions to outcomes within the horizon, appending each pair to ``matches`` exactly once.

    A pair is written by the batch in which the second of its two rows arrives. Returns all matches.
    """
    horizon = horizon_days * MICROS_PER_DAY
    prediction_stream = _select_live_predictions(
        read_feed(spark, predictions_path, PREDICTIONS_SCHEMA, pace)
    )
    outcome_stream = _select_known_outcomes(
        read_feed(spark, outcomes_path, OUTCOMES_SCHEMA, pace)
    )
    prediction_stream, outcome_stream = (
        df.withColumn("period", _time_bucket(horizon))
        for df in (prediction_stream, outcome_stream)
    )
    prediction_feed = DeduplicatedFeed(
        spark, f"{output_dir}/predictions", prediction_stream.schema, "prediction_id"
    )
    outcome_feed = DeduplicatedFeed(
        spark, f"{output_dir}/outcomes", outcome_stream.schema, "outcome_id"
    )
    matches = AppendOnlyTable(spark, f"{output_dir}/matches", MATCHES_SCHEMA)

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        def store_new_rows(feed: DeduplicatedFeed) -> tuple[DataFrame, set[int]]:
            return feed.take(
                batch.where(F.col(feed.key).isNotNull()).select(feed.schema.names),
                batch_id,
            )

        (new_predictions, prediction_periods), (new_outcomes, outcome_periods) = (
            map_concurrently(spark, store_new_rows, [prediction_feed, outcome_feed])
        )
        prior_outcomes = outcome_feed.before(
            batch_id,
            {period + offset for period in prediction_periods for offset in (0, 1)},
        )
        prior_predictions = prediction_feed.before(
            batch_id,
            {period - offset for period in outcome_periods for offset in (0, 1)},
        )
        prior_predictions = prior_predictions.join(
            new_outcomes.select("startup_id").distinct(), "startup_id", "left_semi"
        )
        hot_keys = find_hot_keys(
            new_predictions.unionByName(prior_predictions), "startup_id"
        )
        new_prediction_matches = join_within_horizon(
            new_predictions, new_outcomes.unionByName(prior_outcomes), horizon, hot_keys
        )
        matches.append(
            new_prediction_matches.unionByName(
                join_within_horizon(prior_predictions, new_outcomes, horizon, hot_keys)
            ),
            batch_id,
        )

    events = prediction_stream.unionByName(outcome_stream, allowMissingColumns=True)
    run_stream(spark, events.writeStream.foreachBatch(match_batch), output_dir, pace)
    return matches.read()


def stream_match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every live prediction followed by an outcome within 90 days, and whether it was correct."""
    feed_paths = table_path(data_dir, "predictions"), table_path(data_dir, "outcomes")
    return run_outcome_matching(spark, *feed_paths, new_scratch_path(spark, "matches"))
