"""Read file sources as streams and run checkpointed streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from exitcast.sources.storage import any_match, is_file, literal, qualify_path

# By default Spark ignores files whose modification time is more than a week older than the newest file's.
MAX_FILE_AGE = "36500d"
BATCH_OUTPUT_GLOB = "{*,*/*}/batch=[0-9]*"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming job.

    Without an ``interval`` the job processes the available files and stops; with one, such as
    ``"5 minutes"``, it keeps running. Each micro-batch is limited by ``max_files`` if set, else by ``max_bytes``.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 * 1024**3


AVAILABLE_NOW = TriggerConfig()


def create_rate_limited_reader(
    spark: SparkSession, pace: TriggerConfig
) -> DataStreamReader:
    """Create a stream reader with a micro-batch size limit, so a large backlog is committed incrementally."""
    rate_limit = (
        {"maxFilesPerTrigger": pace.max_files}
        if pace.max_files
        else {"maxBytesPerTrigger": pace.max_bytes}
    )
    return spark.readStream.options(**rate_limit, maxFileAge=MAX_FILE_AGE)


def read_feed(
    spark: SparkSession, path: str, schema: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with the given schema."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so express the file name as a glob.
        parent_dir, _, file_name = literal(qualify_path(spark, path)).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return create_rate_limited_reader(spark, pace).schema(schema).parquet(path)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Run a streaming query from its checkpoint in ``output_dir`` until it finishes or fails.

    Raises ``FileExistsError`` if batch output exists without a checkpoint: batch ids would restart
    from 0, and the existing directories would be mistaken for batches this query had committed.
    """
    if not any_match(spark, output_dir, "checkpoint/offsets/*") and any_match(
        spark, output_dir, BATCH_OUTPUT_GLOB
    ):
        raise FileExistsError(
            f"{output_dir} holds batches but not their checkpoint; choose another folder"
        )
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
