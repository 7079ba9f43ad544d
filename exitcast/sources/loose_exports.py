"""Parse CSV exports that have no key or declared types, and whose column order may vary by file.

Each file's header gives the positions of its features and label. Types are inferred per value, so a
non-numeric value rejects one line instead of making the whole column a string. Other fields may hold any value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exitcast.functions.columns import evaluate_once, nested_literal, is_finite
from exitcast.functions.csv_text import (
    ANY_DECIMAL,
    build_field_pattern,
    is_well_quoted,
    split_raw_fields,
    whole,
)
from exitcast.sources.exports import (
    parse_header_names,
    get_position_columns,
    join_file_metadata,
)

# A line gets the first status that applies, or 'ok' if none does.
REJECTED_STATUSES = ("bad_header", "malformed", "bad_value", "bad_label")


def infer_file_layouts(headers: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each file's ``header``, ``width`` and the indexes (``places``) of ``names``, matched case-insensitively.

    ``places`` is null if the header has invalid quoting or does not contain each name exactly once.
    ``missing`` and ``repeated`` list the offending names.
    """
    required = nested_literal([name.lower() for name in names], "array<string>")
    actual = F.col("names")
    duplicates = F.filter(
        required, lambda name: F.size(F.array_remove(actual, name)) < F.size(actual) - 1
    )
    validated_headers = headers.withColumn(
        "names", evaluate_once(parse_header_names())
    ).withColumns({"missing": F.array_except(required, actual), "repeated": duplicates})
    is_valid = is_well_quoted(F.col("line_text")) & (
        F.size("missing") + F.size("repeated") == 0
    )
    indexes = F.transform(
        required, lambda name: F.array_position(actual, name).cast("int") - 1
    )
    return validated_headers.select(
        "file_id",
        F.col("line_text").alias("header"),
        F.size(actual).alias("width"),
        F.when(is_valid, indexes).alias("places"),
        "missing",
        "repeated",
    )


def parse_labelled_lines(
    lines: DataFrame, layouts: DataFrame, n_features: int
) -> DataFrame:
    """Return each line's position and ``status``, plus ``features`` and ``label`` if 'ok' or the raw text otherwise.

    ``layouts`` is the materialized result of :func:`infer_file_layouts` for the features followed by the label.
    """
    text = F.col("line_text")
    selected_text = F.col("picked")
    values = F.col("values")
    fields_sql = ", ".join(
        f"get(fields, get(places, {i}))" for i in range(n_features + 1)
    )
    number_pattern = build_field_pattern(f" *+{ANY_DECIMAL} *+")
    is_numeric = selected_text.rlike(
        whole(f"{number_pattern}(?:,{number_pattern}){{{n_features}}}")
    )
    numbers = F.split(F.replace(selected_text, F.lit('"'), F.lit("")), ",").cast(
        "array<double>"
    )
    valid_layouts = layouts.where(F.col("places").isNotNull()).select(
        "file_id", "width", "places"
    )
    parsed_lines = (
        join_file_metadata(lines, valid_layouts)
        .withColumn(
            "fields",
            evaluate_once(F.when(is_well_quoted(text), split_raw_fields(text))),
        )
        .withColumn(
            "picked",
            evaluate_once(
                F.expr(f"if(size(fields) = width, concat_ws(',', {fields_sql}), NULL)")
            ),
        )
        .withColumn("values", evaluate_once(F.when(is_numeric, numbers)))
    )
    label = F.get(values, n_features)
    status = (
        F.when(F.col("places").isNull(), "bad_header")
        .when(selected_text.isNull(), "malformed")
        .when(
            values.isNull()
            | ~is_finite(F.array_min(values))
            | ~is_finite(F.array_max(values)),
            "bad_value",
        )
        .when((label != 0) & (label != 1), "bad_label")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    return parsed_lines.withColumn("status", status).select(
        *get_position_columns(lines),
        F.when(~is_ok, text).alias("line_text"),
        "status",
        F.when(is_ok, F.slice(values, 1, n_features)).alias("features"),
        F.when(is_ok, F.abs(label)).alias("label"),
    )


def find_invalid_files(parsed_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the files in :func:`parse_labelled_lines` output with an invalid or missing header, and their ``n_lines``."""
    files = (
        parsed_lines.where(F.col("status") == "bad_header")
        .groupBy("file_id")
        .agg(F.count("*").alias("n_lines"))
    )
    return files.join(layouts.drop("width", "places"), "file_id", "left")
