"""Ingest CSV exports as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.runtime import cached, map_concurrently, new_scratch_path
from exitcast.sources.exports import (
    DECLARED_LAYOUT,
    UNUSABLE_STATUSES,
    get_header_lines,
    build_line_numberer,
    quarantine,
    read_text,
    unexpected_headers,
    with_sequence_number,
)
from exitcast.sources.tables import CSV_LINES_SCHEMA, is_table, table_path
from exitcast.spec import LABEL
from exitcast.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    create_rate_limited_reader,
    read_feed,
    run_stream,
)
from exitcast.streaming.tables import AppendOnlyTable

COUNT_COLUMNS = ("n_acquired", "n_closed", "n_rejected")


def _count_lines_by_file(validated: DataFrame) -> DataFrame:
    """Count a batch's lines per file. Headers are not counted, but a header-only file still gets a row."""
    is_data_line = F.col("line_no") > 1
    is_valid = F.col("status") == "ok"
    label = F.when(
        is_data_line & is_valid, DECLARED_LAYOUT.digits(F.col("line_text"), LABEL)
    )
    conditions = (
        F.col("label") == "1",
        F.col("label") == "0",
        is_data_line & ~is_valid,
    )
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in zip(COUNT_COLUMNS, conditions, strict=True)
    )
    return validated.withColumn("label", label).groupBy("file_id").agg(*counts)


def _build_batch_outputs(validated: DataFrame) -> dict[str, DataFrame]:
    data_lines = validated.where(F.col("line_no") > 1)
    return {
        "examples": DECLARED_LAYOUT.typed(
            data_lines.where(F.col("status") == "ok"), ["file_id", "line_no"]
        ),
        "quarantine": quarantine(data_lines, UNUSABLE_STATUSES),
        "unexpected_headers": unexpected_headers(get_header_lines(validated)),
        "file_counts": _count_lines_by_file(validated),
    }


def run_ingest(
    spark: SparkSession,
    source: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid lines to ``examples`` and invalid lines to ``quarantine``; return the counts per file.

    ``source`` is a CSV landing directory or a Parquet feed of CSV lines. Files whose header differs
    from the declared layout are still ingested, and are recorded in ``unexpected_headers``.
    """
    if is_table(source):
        stream = read_feed(spark, source, CSV_LINES_SCHEMA, pace).drop("landed_at")
    else:
        stream = read_text(create_rate_limited_reader(spark, pace), source)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch if is_table(source) else with_sequence_number(batch)
        lines = build_line_numberer(lines)(lines)
        with cached(
            lines.withColumn("status", DECLARED_LAYOUT.status(F.col("line_text"))),
            fill=True,
        ) as validated:
            outputs = _build_batch_outputs(validated)
            tables = {
                name: AppendOnlyTable(spark, f"{output_dir}/{name}", df.schema)
                for name, df in outputs.items()
            }
            map_concurrently(
                spark,
                lambda name: tables[name].append(outputs[name], batch_id),
                outputs,
            )

    run_stream(spark, stream.writeStream.foreachBatch(ingest_batch), output_dir, pace)
    schema = ", ".join(
        [
            f"file_id {dict(stream.dtypes)['file_id']}",
            *(f"{name} bigint" for name in COUNT_COLUMNS),
        ]
    )
    counts = AppendOnlyTable(spark, f"{output_dir}/file_counts", schema).read()
    totals = counts.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    return totals.select(
        "file_id", F.expr(" + ".join(COUNT_COLUMNS)).alias("n_lines"), *COUNT_COLUMNS
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all exports as a stream and return the acquired, closed and rejected line counts per file."""
    return run_ingest(
        spark, table_path(data_dir, "csv_lines"), new_scratch_path(spark, "ingest")
    )
