"""Helpers for the Parquet tables in a data directory, and the declared schemas of the input feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exitcast.spec import FEATURES, LABEL


def _stored_type(feature: str) -> str:
    if feature.startswith(("age_", "avg_")):
        return "double"
    return "bigint" if feature == "funding_total_usd" else "int"


# Schema of the feature and label columns in the company table and its change feed.
COMPANY_STATE_SCHEMA = ", ".join(
    [*(f"{name} {_stored_type(name)}" for name in FEATURES), f"{LABEL} int"]
)

CSV_LINES_SCHEMA = (
    "file_id bigint, line_no bigint, landed_at timestamp, line_text string"
)
UPDATES_SCHEMA = (
    "update_id bigint, startup_id bigint, changed_at timestamp, received_at timestamp, is_deleted boolean, "
    + COMPANY_STATE_SCHEMA
)
PREDICTIONS_SCHEMA = (
    "prediction_id bigint, run_id bigint, model string, startup_id bigint, split string, scored_at timestamp, "
    "logged_at timestamp, probability double, prediction double, label double"
)
OUTCOMES_SCHEMA = "outcome_id bigint, startup_id bigint, outcome string, decided_at timestamp, reported_at timestamp"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def is_table(path: str) -> bool:
    """Check whether a path refers to a Parquet table rather than a directory of text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))
