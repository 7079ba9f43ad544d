"""Score updates as they arrive and track each company's latest score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exitcast.functions.columns import all_finite, utc_month_number
from exitcast.operators.keyed import top_per_key
from exitcast.operators.prepare import assemble_features
from exitcast.operators.scoring import registry_scorer
from exitcast.runtime import new_scratch_path
from exitcast.sources.registry import read_registry
from exitcast.sources.tables import PREDICTIONS_SCHEMA, UPDATES_SCHEMA, table_path
from exitcast.streaming.feeds import AVAILABLE_NOW, TriggerConfig, read_feed, run_stream
from exitcast.streaming.tables import (
    AppendOnlyTable,
    DeduplicatedFeed,
    MergeOnReadTable,
)

SCORES_SCHEMA = "update_id bigint, model_id bigint, model string, startup_id bigint, probability double, prediction double"

SCORE_KEY = ("model", "startup_id")
SCORE_TYPE = "struct<scored_at: timestamp, prediction_id: bigint, run_id: bigint, probability: double>"
LATEST_SCORES_SCHEMA = (
    f"model string, startup_id bigint, latest {SCORE_TYPE}, previous {SCORE_TYPE}"
)


def run_update_scoring(
    spark: SparkSession,
    updates_path: str,
    model_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score each update once with the models that are live when the job starts; return all scores.

    Scores are appended to ``scores``, and updates with an invalid feature are quarantined in
    ``set_aside``. Duplicates are ignored, however late they arrive.
    """
    scorer = registry_scorer(read_registry(spark, model_dir).live())
    changes = read_feed(spark, updates_path, UPDATES_SCHEMA, pace).where(
        ~F.col("is_deleted")
    )
    updates = changes.withColumn("period", utc_month_number("changed_at"))
    deduped_feed = DeduplicatedFeed(
        spark, f"{output_dir}/received", updates.schema, "update_id"
    )
    scores_table = AppendOnlyTable(spark, f"{output_dir}/scores", SCORES_SCHEMA)
    quarantine_table = AppendOnlyTable(spark, f"{output_dir}/set_aside", UPDATES_SCHEMA)
    is_invalid = ~all_finite(updates, scorer.features)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        new_updates = deduped_feed.take(batch, batch_id)[0].drop("period")
        valid_updates = assemble_features(new_updates, scorer.features, "skip").select(
            "update_id", "startup_id", "features"
        )
        scores_table.append(
            scorer.score(valid_updates).select(StructType.fromDDL(SCORES_SCHEMA).names),
            batch_id,
        )
        quarantine_table.append(new_updates.where(is_invalid), batch_id)

    run_stream(spark, updates.writeStream.foreachBatch(score_batch), output_dir, pace)
    return scores_table.read()


def _get_latest_two_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate ``score`` rows and return the ``latest`` and ``previous`` score per model and company."""
    ranked = top_per_key(scores.distinct(), SCORE_KEY, [F.desc("score")], 2)
    return ranked.groupBy(*SCORE_KEY).agg(
        F.max("score").alias("latest"),
        F.max(F.when(F.col("position") == 2, F.col("score"))).alias("previous"),
    )


def _merge_latest(rows: DataFrame) -> DataFrame:
    return _get_latest_two_scores(
        rows.select(
            *SCORE_KEY,
            F.explode(F.array_compact(F.array("latest", "previous"))).alias("score"),
        )
    )


def run_latest_scores(
    spark: SparkSession,
    predictions_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each company's latest and previous live score into ``latest_scores``, and return the table.

    The latest two scores are unaffected by arrival order or duplicates, so the query can be stateless.
    """
    table = MergeOnReadTable(
        spark, f"{output_dir}/latest_scores", LATEST_SCORES_SCHEMA, _merge_latest
    )
    scores = (
        read_feed(spark, predictions_path, PREDICTIONS_SCHEMA, pace)
        .where((F.col("split") == "live") & F.col("probability").between(0, 1))
        .select(
            *SCORE_KEY,
            F.struct("scored_at", "prediction_id", "run_id", "probability").alias(
                "score"
            ),
        )
    )
    writer = scores.writeStream.foreachBatch(
        lambda batch, batch_id: table.upsert(_get_latest_two_scores(batch), batch_id)
    )
    run_stream(spark, writer, output_dir, pace)
    return table.read().select(
        *SCORE_KEY,
        "latest.prediction_id",
        "latest.run_id",
        "latest.probability",
        F.col("previous.probability").alias("previous_probability"),
    )


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every company update with the live models."""
    return run_update_scoring(
        spark,
        table_path(data_dir, "startup_updates"),
        data_dir,
        new_scratch_path(spark, "scores"),
    )


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous live score per company and model kind."""
    return run_latest_scores(
        spark,
        table_path(data_dir, "predictions"),
        new_scratch_path(spark, "latest-scores"),
    )
