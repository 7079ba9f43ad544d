"""Read and write metric reports as headerless key/value CSV, one number per record.

A report is a table of key columns and a ``value``. The key columns are concatenated with slashes, as in
``tree/confusion/0:1,1383``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exitcast.functions.csv_text import CSV_DIALECT
from exitcast.sources.storage import literal, write_output

REPORT_SCHEMA = "model string, metric string, item string, value double"
SEPARATOR = "/"
# URL encodings for characters that would break key parsing. The percent sign must be escaped first.
ESCAPES = {"%": "%25", "+": "%2B", SEPARATOR: "%2F", "\n": "%0A", "\r": "%0D"}
DIALECT = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _escape_name(name: str) -> Column:
    key_part = F.coalesce(F.col(name).cast("string"), F.lit(""))
    for character, encoded in ESCAPES.items():
        key_part = F.replace(key_part, F.lit(character), F.lit(encoded))
    return key_part


def _format_number(value: Column) -> Column:
    """Format a number so it round-trips exactly. Integers such as counts and seeds have no decimal point or exponent."""
    int_value = value.try_cast("bigint")
    return F.when(int_value == value, int_value.cast("string")).otherwise(
        value.cast("string")
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write a report to the directory ``path``, replacing any existing one."""
    key = F.concat_ws(
        SEPARATOR, *(_escape_name(name) for name in report.columns if name != "value")
    )
    records = report.select(
        key.alias("key"), _format_number(F.col("value")).alias("value")
    )
    write_output(
        records,
        path,
        lambda writer, output_dir: writer.options(**DIALECT).csv(output_dir),
    )


def read_report(
    spark: SparkSession, path: str, schema: StructType | str = REPORT_SCHEMA
) -> DataFrame:
    """Read a report back into a DataFrame. ``schema`` must match the table that was written."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    key_parts = F.split("key", SEPARATOR)
    key_fields = [field for field in struct_type if field.name != "value"]
    records = spark.read.options(**DIALECT).csv(
        literal(path), "key string, value double", mode="FAILFAST"
    )
    return records.select(
        *(
            F.url_decode(key_parts[i]).cast(field.dataType).alias(field.name)
            for i, field in enumerate(key_fields)
        ),
        "value",
    )
