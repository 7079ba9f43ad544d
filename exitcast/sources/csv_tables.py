"""Read a directory of CSV files as one table, matching columns by name and validating each record.

Column order and case may differ between files. Values are only extracted from records that are
well-quoted and match their header's field count, so they cannot shift into the wrong column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from exitcast.errors import MissingColumnsError
from exitcast.functions.columns import evaluate_once, nested_literal
from exitcast.functions.csv_text import is_well_quoted, split_raw_fields, unquote_field
from exitcast.runtime import checkpointed, collect_at_most
from exitcast.sources.exports import (
    PARSER_OPTIONS,
    get_header_lines,
    join_file_metadata,
)
from exitcast.sources.records import open_records

# Matches the column limit of Spark's built-in CSV reader and writer.
MAX_COLUMNS = 20_480


@dataclass(frozen=True)
class CsvTable:
    """The merged column ``names`` and the data ``records`` of a set of CSV files.

    Each record has ``file_id``, ``line_no``, ``line_text``, and either its ``values`` in the order of
    ``names`` or a ``fault``: 'no_header', 'bad_quoting' or 'wrong_width'. A value is null if its
    field is empty or the column is missing from its file.
    """

    names: Sequence[str]
    records: DataFrame

    def value_sql(self, name: str) -> str:
        """Return a SQL expression for the value of column ``name`` (case-insensitive)."""
        return f"get(values, {[column_name.lower() for column_name in self.names].index(name.lower())})"

    def inferred_schema(self) -> StructType:
        """Infer the schema from all valid records using Spark's CSV reader."""
        spark = self.records.sparkSession
        quoted_fields = F.expr(
            """transform(values, value -> '"' || replace(value, '"', '""') || '"')"""
        )
        csv_lines = self.records.where(F.col("fault").isNull()).select(
            F.array_join(quoted_fields, ",", "")
        )
        # Call the JVM reader directly; PySpark's reader would serialize the lines through Python.
        dataset = getattr(csv_lines._jdf, "as")(
            spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        reader = spark.read.options(inferSchema=True, **PARSER_OPTIONS)._jreader
        types = [
            field.dataType for field in DataFrame(reader.csv(dataset), spark).schema
        ]
        return StructType(
            list(
                map(StructField, self.names, types or [StringType()] * len(self.names))
            )
        )


def _parse_header_names(header: Column) -> Column:
    """Split a header line into unquoted, trimmed column names."""
    return F.transform(
        split_raw_fields(header), lambda field: F.trim(unquote_field(field))
    )


def _deduplicate_names(names: Column) -> Column:
    """Make empty or duplicate column names unique with a position suffix, as Spark's CSV reader does."""

    def make_unique(name: Column, position: Column) -> Column:
        is_duplicate = (
            F.size(F.filter(names, lambda other: F.lower(other) == F.lower(name))) > 1
        )
        prefix = F.when(name == "", "_c").when(is_duplicate, name)
        return F.coalesce(F.concat(prefix, position.cast("string")), name)

    return F.transform(names, make_unique)


def _extract_headers(records: DataFrame) -> DataFrame:
    """Return each file's column ``names`` and lowercase ``keys``. Both are empty if the header has invalid quoting."""
    line = F.col("line_text")
    header_names = F.when(is_well_quoted(line), _parse_header_names(line)).otherwise(
        F.array()
    )
    return (
        get_header_lines(records)
        .select("file_id", evaluate_once(header_names).alias("names"))
        .withColumn("names", _deduplicate_names(F.col("names")))
        .withColumn("keys", F.transform("names", lambda name: F.lower(name)))
    )


def _require_header_columns(headers: DataFrame, required: Sequence[str]) -> None:
    missing = F.array_except(
        nested_literal([name.lower() for name in required], "array<string>"), "keys"
    )
    invalid_df = headers.select("file_id", missing.alias("missing")).where(
        F.size("missing") > 0
    )
    if first_invalid := invalid_df.orderBy("file_id").first():
        missing_names = ", ".join(first_invalid.missing)
        raise MissingColumnsError(
            f"The header of {first_invalid.file_id} lacks or repeats the columns {missing_names}"
        )


def _merge_header_columns(headers: DataFrame) -> dict[str, str]:
    """Map each column's lowercase key to its name, using the order and case of the first file that contains it."""
    names_df = headers.select(
        "file_id", F.posexplode("names").alias("position", "name")
    )
    first_seen = F.min(F.struct("file_id", "position", "name")).alias("first")
    columns = collect_at_most(
        names_df.groupBy(F.lower("name").alias("key")).agg(first_seen),
        MAX_COLUMNS,
        "columns",
    )
    return {
        row.key: row.first.name for row in sorted(columns, key=lambda row: row.first)
    }


def _validate_records(
    records: DataFrame, headers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    positions = F.transform(
        nested_literal(list(keys), "array<string>"),
        lambda key: F.array_position("keys", key) - 1,
    )
    layouts = headers.select(
        "file_id",
        F.size("keys").alias("width"),
        positions.cast("array<int>").alias("places"),
    )
    line, fields = F.col("line_text"), F.col("fields")
    error_reason = (
        F.when(F.coalesce("width", F.lit(0)) == 0, "no_header")
        .when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) != F.col("width"), "wrong_width")
    )

    def get_field_value(position: Column) -> Column:
        field = F.get(fields, position)
        return F.when(~field.isin("", '""'), unquote_field(field))

    return (
        join_file_metadata(records.where(F.col("line_no") > 1), layouts)
        .withColumn(
            "fields",
            evaluate_once(F.when(is_well_quoted(line), split_raw_fields(line))),
        )
        .withColumn("fault", error_reason)
        .withColumn(
            "values",
            evaluate_once(
                F.when(F.col("fault").isNull(), F.transform("places", get_field_value))
            ),
        )
        .select(*records.columns, "values", "fault")
    )


@contextmanager
def open_csv(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> Iterator[CsvTable]:
    """Open CSV files with headers as a :class:`CsvTable`, for use inside the ``with`` block.

    Every header must contain each ``required`` column exactly once.
    """
    with open_records(spark, path) as records:
        headers = checkpointed(_extract_headers(records), eager=True)
        if required:
            _require_header_columns(headers, required)
        columns = _merge_header_columns(headers) or {
            name.lower(): name for name in required
        }
        yield CsvTable(
            list(columns.values()), _validate_records(records, headers, list(columns))
        )


def set_aside(records: DataFrame) -> DataFrame:
    """Return the malformed records with their file ID, starting line number, raw text and failure ``reason``."""
    malformed_df = records.where(F.col("fault").isNotNull())
    return malformed_df.select(
        "file_id", "line_no", "line_text", F.col("fault").alias("reason")
    )
