"""Generic CSV I/O: read with an inferred or explicit schema, write, and infer column types per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exitcast.errors import MalformedRecordsError
from exitcast.functions.columns import name_at
from exitcast.functions.csv_text import (
    CSV_DIALECT,
    DATE,
    INTEGER,
    is_well_quoted,
    split_raw_fields,
    unquote_field,
    whole,
)
from exitcast.operators.prepare import column_list
from exitcast.runtime import new_scratch_path
from exitcast.sources.csv_tables import CsvTable, open_csv, set_aside
from exitcast.sources.exports import PARSER_OPTIONS
from exitcast.sources.storage import literal, write_output, write_table

# Spark's CSV writer trims whitespace from strings by default, so disable that.
WRITER_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Numeric types are ordered from narrowest to widest.
VALUE_TYPES = ("int", "bigint", "double", "date", "string")
INT, BIGINT, DOUBLE, DAY, STRING = range(len(VALUE_TYPES))


def _cast_records(table: CsvTable, schema: StructType) -> DataFrame:
    """Cast values to ``schema`` as columns ``c0``, ``c1``, etc. Only records with a ``fault`` keep ``line_text``."""
    value_exprs = [table.value_sql(name) for name in schema.names]
    typed_columns = {
        f"c{i}": F.expr(expr).try_cast(schema[i].dataType)
        for i, expr in enumerate(value_exprs)
    }
    cast_failure_exprs = (
        f"c{i} IS NULL AND {expr} IS NOT NULL" for i, expr in enumerate(value_exprs)
    )
    has_cast_failure = F.expr(
        f"array_contains(array({', '.join(['false', *cast_failure_exprs])}), true)"
    )
    return (
        table.records.withColumns(typed_columns)
        .withColumn("fault", F.coalesce("fault", F.when(has_cast_failure, "bad_value")))
        .withColumn("line_text", F.when(F.col("fault").isNotNull(), F.col("line_text")))
        .drop("values")
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read and strictly validate CSV files with headers. Quoted fields may span lines, and empty fields are null.

    Columns are matched by name, ignoring order and case. If ``schema`` is given, every header must contain
    its columns. Otherwise the result has the union of all files' columns, with inferred types.

    A record is malformed if it has invalid quoting, a different field count from its header, or a value
    that cannot be cast to its column's type. Malformed records fail the scan unless ``quarantine_path``
    names a table to write them to. Files are parsed once, eagerly, and staged as Parquet in the shared directory.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with open_csv(spark, path, schema.names if schema else ()) as table:
        schema = schema or table.inferred_schema()
        staged_df = write_table(
            _cast_records(table, schema), new_scratch_path(spark, "csv")
        )
    if quarantine_path:
        write_table(set_aside(staged_df), quarantine_path)
    elif (
        bad_row := set_aside(staged_df)
        .drop("line_text")
        .orderBy("file_id", "line_no")
        .first()
    ):
        raise MalformedRecordsError(
            f"The record at line {bad_row.line_no} of {bad_row.file_id} is broken: {bad_row.reason}"
        )
    return (
        staged_df.where(F.col("fault").isNull())
        .select(*(f"c{i}" for i in range(len(schema))))
        .toDF(*schema.names)
    )


def infer_schema(spark: SparkSession, path: str) -> DataFrame:
    """Return the columns and types that :func:`scan_csv` infers across all files, ignoring malformed records."""
    with open_csv(spark, path) as table:
        return column_list(spark.createDataFrame([], table.inferred_schema()))


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with headers, overwriting any previous output, and return the data read back.

    Spark's built-in multiline reader is sufficient here: each file is well-formed and was written by a single task.
    """
    write_output(
        df, path, lambda writer, target: writer.options(**WRITER_OPTIONS).csv(target)
    )
    reader = df.sparkSession.read.options(
        header=True, multiLine=True, lineSep="\n", mode="FAILFAST", **PARSER_OPTIONS
    )
    return reader.csv(literal(path), df.schema)


def _type_rank(value: Column) -> Column:
    """Return the ``VALUE_TYPES`` index of the narrowest type that fits ``value``, or null if it is empty.

    Most values are 0/1 flags, so those are checked first to skip regex matching.
    """
    fits_int, fits_bigint = (
        value.try_cast(type_name).isNotNull() for type_name in ("int", "bigint")
    )
    return (
        F.when(value.isin("0", "1"), INT)
        .when(
            value.rlike(whole(INTEGER)),
            F.when(fits_int, INT).when(fits_bigint, BIGINT).otherwise(DOUBLE),
        )
        .when(value.rlike(whole(rf"{INTEGER}\.\d++|NaN")), DOUBLE)
        .when(value.rlike(whole(DATE)) & value.try_cast("date").isNotNull(), DAY)
        .when(value != "", STRING)
    )


def infer_types_by_file(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from ``(file_id, line_no, line_text)`` rows.

    Each column gets the narrowest type that fits its values, using only well-quoted lines that match the
    header's field count. Grouping lines and headers by field count excludes mismatched lines without a join.
    """
    line = F.col("line_text")
    is_header = F.col("line_no") == 1
    values_df = (
        lines.where(
            is_well_quoted(line) & ((F.col("line_no") > 1) | (is_header & (line != "")))
        )
        .select(
            "file_id",
            is_header.alias("is_header"),
            split_raw_fields(line).alias("fields"),
        )
        .selectExpr(
            "file_id",
            "is_header",
            "size(fields) AS width",
            "posexplode_outer(fields) AS (position, raw)",
        )
        .withColumn("value", unquote_field(F.col("raw")))
        .withColumn("rank", F.when(~F.col("is_header"), _type_rank(F.col("value"))))
        .withColumn("name", F.when(F.col("is_header"), F.col("value")))
    )
    # The first aggregation has only numeric buffers, so it stays a hash aggregation.
    counts_df = values_df.groupBy(
        "file_id", "width", "position", "name", "rank"
    ).count()
    rank, count = F.col("rank"), F.col("count")
    widest_rank = F.when(
        (F.max(rank) <= DOUBLE) | (F.min(rank) == DAY), F.max(rank)
    ).otherwise(STRING)
    return (
        counts_df.groupBy("file_id", "width", "position")
        .agg(
            F.max("name").alias("header_name"),
            name_at(VALUE_TYPES, widest_rank).alias("data_type"),
            F.sum(F.when(rank.isNotNull(), count).otherwise(0)).alias("n_values"),
            F.sum(
                F.when(rank.isNull() & F.col("name").isNull(), count).otherwise(0)
            ).alias("n_empty"),
        )
        .where(F.col("header_name").isNotNull())
        .select(
            "file_id",
            "position",
            F.col("header_name").alias("name"),
            "data_type",
            "n_values",
            "n_empty",
        )
    )
