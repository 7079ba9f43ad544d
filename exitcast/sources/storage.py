"""Path and output directory helpers for any file system that Spark supports. This module never deletes files."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import UTC, datetime
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the entries that Spark creates in an output directory.
SPARK_OUTPUT_GLOB = "{part-*,part=*,_SUCCESS,_temporary,.*}"
# Directories for backing up replaced outputs and staging new ones until they are complete. Parquet
# and CSV readers ignore names that start with an underscore.
BACKUP_DIR = "_replaced"
STAGING_DIR = "_staged"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _glob_status(spark: SparkSession, pattern: str):
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return filesystem.globStatus(hadoop_path) or []


def literal(path: str) -> str:
    """Escape glob metacharacters so the path matches only itself."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path exists and is a file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def any_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Check whether any entry in ``directory`` matches a glob pattern."""
    return len(_glob_status(spark, f"{literal(directory)}/{pattern}")) > 0


def matching_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths in ``directory`` that match a glob pattern."""
    return [
        status.getPath().toString()
        for status in _glob_status(spark, f"{literal(directory)}/{pattern}")
    ]


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the subdirectories of ``parent`` that contain a ``_SUCCESS`` marker."""
    return [
        status.getPath().getParent().getName()
        for status in _glob_status(spark, f"{literal(parent)}/*/_SUCCESS")
    ]


def _reads_from(df: DataFrame, directory: str) -> bool:
    _, host, path, *_ = urlsplit(directory)
    files = map(urlsplit, df.inputFiles())
    return any(
        file.netloc == host and unquote(file.path).startswith(f"{path}/")
        for file in files
    )


def has_existing_output(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` holds complete or partial Spark output. Raises ``FileExistsError`` for any other file."""
    n_entries = len(_glob_status(spark, f"{literal(path)}/*"))
    if is_file(spark, path) or n_entries > len(
        _glob_status(spark, f"{literal(path)}/{SPARK_OUTPUT_GLOB}")
    ):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output; choose another path"
        )
    return n_entries > 0


def _must_replace(df: DataFrame, path: str) -> bool:
    """Check whether ``path`` holds existing output. Raises ``FileExistsError`` if ``df`` reads from it."""
    output_exists = has_existing_output(df.sparkSession, path)
    if output_exists and _reads_from(df, qualify_path(df.sparkSession, path)):
        raise FileExistsError(
            f"{path} is an input of what is to be written there; choose another path"
        )
    return output_exists


def _timestamped_sibling_path(spark: SparkSession, path: str, sibling_dir: str) -> str:
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/{sibling_dir}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


def _move(spark: SparkSession, path: str, target: str) -> None:
    filesystem, target_path = _resolve_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(_resolve_path(spark, path)[1], target_path):
        raise OSError(f"Could not move {path} to {target}")


def back_up_existing_output(df: DataFrame, path: str) -> None:
    """Move any existing output to the sibling ``_replaced`` directory so ``df`` can be written to ``path``."""
    if _must_replace(df, path):
        _move(
            df.sparkSession,
            path,
            _timestamped_sibling_path(df.sparkSession, path, BACKUP_DIR),
        )


def write_output(
    df: DataFrame,
    path: str,
    save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
) -> None:
    """Write ``df`` to ``path`` using ``save``, adding a ``_SUCCESS`` marker on completion.

    Existing output stays in place until the new output is fully staged, so a failed rerun loses no data.
    """
    spark = df.sparkSession
    writer = df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    if not _must_replace(df, path):
        return save(writer, path)
    staging_path = _timestamped_sibling_path(spark, path, STAGING_DIR)
    save(writer, staging_path)
    _move(spark, path, _timestamped_sibling_path(spark, path, BACKUP_DIR))
    _move(spark, staging_path, path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing any existing table, and return a DataFrame that reads it back."""
    write_output(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))
