"""Upsert the change feed into the modelling table, keeping one current row per company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.operators.keyed import latest_per_key
from exitcast.runtime import new_scratch_path
from exitcast.sources.tables import (
    COMPANY_STATE_SCHEMA,
    UPDATES_SCHEMA,
    read_table,
    table_path,
)
from exitcast.spec import FEATURES, LABEL
from exitcast.streaming.feeds import AVAILABLE_NOW, TriggerConfig, read_feed, run_stream
from exitcast.streaming.tables import MergeOnReadTable

# Versions are ordered by change time. Snapshot rows have a null changed_at, so any update supersedes them.
VERSION_COLUMNS = ("changed_at", "update_id", "row_id")
VERSIONS_SCHEMA = (
    "startup_id bigint, changed_at timestamp, update_id bigint, row_id bigint, is_deleted boolean, "
    + COMPANY_STATE_SCHEMA
)


def snapshot_to_versions(companies: DataFrame) -> DataFrame:
    """Convert company snapshot rows to ``VERSIONS_SCHEMA``."""
    version_exprs = (
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS update_id",
        "row_id",
    )
    return companies.selectExpr(
        "startup_id", *version_exprs, "false AS is_deleted", *FEATURES, LABEL
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert change feed rows to ``VERSIONS_SCHEMA``."""
    version_exprs = ("changed_at", "update_id", "bigint(NULL) AS row_id")
    return updates.selectExpr(
        "startup_id", *version_exprs, "is_deleted", *FEATURES, LABEL
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per company. Tombstones are kept so a late update cannot undo a delete."""
    return latest_per_key(versions, ["startup_id"], VERSION_COLUMNS)


def drop_deleted(latest: DataFrame) -> DataFrame:
    """Drop companies whose latest version is a tombstone."""
    return latest.where(~F.col("is_deleted")).select(
        "startup_id", "update_id", *FEATURES, LABEL
    )


def run_upsert(
    companies: DataFrame,
    updates_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Seed ``modelling_table`` from ``companies``, upsert the change feed and return the current rows.

    The table is compacted once the stream finishes, so retraining reads plain Parquet with no merge.
    """
    spark = companies.sparkSession
    table = MergeOnReadTable(
        spark, f"{output_dir}/modelling_table", VERSIONS_SCHEMA, latest_versions
    )
    table.start_with(latest_versions(snapshot_to_versions(companies)))
    changes = updates_to_versions(read_feed(spark, updates_path, UPDATES_SCHEMA, pace))
    writer = changes.writeStream.foreachBatch(
        lambda batch, batch_id: table.upsert(latest_versions(batch), batch_id)
    )
    run_stream(spark, writer, output_dir, pace)
    table.compact()
    return drop_deleted(table.read())


def upsert_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's current features and label after applying all inserts, updates and deletes."""
    companies = read_table(spark, data_dir, "startups")
    return run_upsert(
        companies,
        table_path(data_dir, "startup_updates"),
        new_scratch_path(spark, "modelling-table"),
    )
