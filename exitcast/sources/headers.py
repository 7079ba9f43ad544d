"""Resolve model columns by name in each export's header, and align all files to one column order.

All files are parsed with the most common header layout. Lines are reordered only for files that have the key,
a feature or the label in a different position, so matching files add no overhead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exitcast.errors import MissingColumnsError
from exitcast.functions.columns import evaluate_once, nested_literal
from exitcast.functions.csv_text import is_well_quoted, split_raw_fields
from exitcast.sources.exports import (
    DECLARED_LAYOUT,
    ExportLayout,
    parse_header_names,
    join_file_metadata,
)
from exitcast.spec import COMPANY_SPEC, EXPORT_LABEL, LABEL, LEADING_COLUMNS, ModelSpec

DECLARED_COLUMNS = DECLARED_LAYOUT.columns
N_LEADING = len(LEADING_COLUMNS)


def _normalize_column_name(name: str) -> str:
    """Lowercase a column name and map ``EXPORT_LABEL`` to ``LABEL``."""
    name = name.lower()
    return LABEL if name == EXPORT_LABEL else name


def _normalize_spec(spec: ModelSpec) -> ModelSpec:
    key = spec.key and _normalize_column_name(spec.key)
    label = _normalize_column_name(spec.label)
    return replace(
        spec,
        key=key,
        label=label,
        features=tuple(map(_normalize_column_name, spec.features)),
    )


def _required_columns(spec: ModelSpec) -> list[str]:
    return [*([spec.key] if spec.key else []), *spec.features, spec.label]


def _locate_required_columns(headers: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return each well-quoted header's ``names``, required column indexes (``places``) and ``missing`` columns.

    Each feature and the label must appear exactly once after the leading columns. If the key is the
    company ID and the header omits it, its index falls back to the one in the declared layout.
    """
    names = F.col("names")
    required = nested_literal(_required_columns(spec), "array<string>")
    trailing_names = F.slice(names, N_LEADING + 1, F.size(names))
    default_key_index = F.lit(
        DECLARED_COLUMNS.index(spec.key) if spec.key == COMPANY_SPEC.key else None
    )

    def normalize_name(name: Column) -> Column:
        return F.when(F.trim(name) == EXPORT_LABEL, LABEL).otherwise(F.trim(name))

    def find_index(name: Column) -> Column:
        key_index = F.when(
            F.array_contains(names, name), F.array_position(names, name) - 1
        ).otherwise(default_key_index)
        occurs_once = (
            F.size(F.array_remove(trailing_names, name)) == F.size(trailing_names) - 1
        )
        index = F.when(name == F.lit(spec.key), key_index)
        return index.when(
            occurs_once, F.array_position(trailing_names, name) + N_LEADING - 1
        ).cast("int")

    return (
        headers.where((F.col("line_text") != "") & is_well_quoted(F.col("line_text")))
        .select(
            "file_id",
            evaluate_once(F.transform(parse_header_names(), normalize_name)).alias(
                "names"
            ),
        )
        .withColumn("places", evaluate_once(F.transform(required, find_index)))
        .withColumn(
            "missing", F.filter(required, lambda _, i: F.get("places", i).isNull())
        )
    )


def _resolve_column_names(
    names: Sequence[str], required_by_index: dict[int, str]
) -> tuple[str, ...]:
    """Return header names with required columns at their indexes. Empty or duplicate names get positional names."""
    width = max(i for i, name in enumerate(names) if name) + 1
    reserved = {"", *required_by_index.values()}
    fallback_names = (
        f"_c{i}" if name in reserved or name in names[i + 1 :] else name
        for i, name in enumerate(names[:width])
    )
    return tuple(
        required_by_index.get(i, name) for i, name in enumerate(fallback_names)
    )


def infer_layout(headers: DataFrame, spec: ModelSpec = COMPANY_SPEC) -> ExportLayout:
    """Return the most common layout among headers that contain the key, features and label.

    Headers with the declared column count take priority. If no header qualifies, falls back to the
    declared layout, provided it has the required columns. Only one header is collected to the driver.
    """
    spec = _normalize_spec(spec)
    candidates = (
        _locate_required_columns(headers, spec)
        .groupBy("names", "places", "missing")
        .count()
    )
    width = F.size("names")
    best = candidates.orderBy(
        F.size("missing"),
        width != len(DECLARED_COLUMNS),
        F.desc("count"),
        width,
        "names",
    ).first()
    if best and not best.missing:
        return ExportLayout(
            _resolve_column_names(
                best.names, dict(zip(best.places, _required_columns(spec), strict=True))
            ),
            spec,
        )
    if undeclared := [
        name for name in _required_columns(spec) if name not in DECLARED_COLUMNS
    ]:
        raise MissingColumnsError(
            f"A header lacks the columns {', '.join(best.missing if best else undeclared)}"
        )
    return ExportLayout(spec=spec)


def align_to_layout(
    lines: DataFrame, headers: DataFrame, layout: ExportLayout
) -> DataFrame:
    """Add ``arranged_text``, with fields in ``layout`` order, if any file needs reordering.

    A header with the layout's column count defines its file's column order, and fails the job if a
    required column is missing. Files with any other header, or none, are assumed to use the declared order.
    """
    required = _required_columns(layout.spec)
    columns = layout.columns
    names, text = F.col("names"), F.col("line_text")
    extra_names = F.array_remove(F.slice(names, len(columns) + 1, F.size(names)), "")
    has_trailing_commas = (F.size(names) > len(columns)) & (
        F.size(extra_names) + F.size("missing") == 0
    )
    full_headers = _locate_required_columns(headers, layout.spec).where(
        (F.size(names) == len(columns)) | has_trailing_commas
    )
    needs_reorder = F.col("places") != nested_literal(
        list(map(columns.index, required)), "array<int>"
    )
    mismatch = (
        full_headers.where(needs_reorder)
        .orderBy(F.size("missing") == 0, "file_id")
        .first()
    )
    if mismatch and mismatch.missing:
        raise MissingColumnsError(
            f"The header of file {mismatch.file_id} lacks the columns {', '.join(mismatch.missing)}"
        )

    declared_indexes = [
        DECLARED_COLUMNS.index(name) if name in DECLARED_COLUMNS else -1
        for name in columns
    ]
    is_declared_usable = len(columns) == len(DECLARED_COLUMNS) and set(required) <= set(
        DECLARED_COLUMNS
    )
    declared_needs_reorder = is_declared_usable and any(
        columns.index(name) != DECLARED_COLUMNS.index(name) for name in required
    )
    if not mismatch and not declared_needs_reorder:
        return lines

    index_by_name = F.map_from_arrays(
        nested_literal(required, "array<string>"), "places"
    )
    source_indexes = F.transform(
        nested_literal(list(columns), "array<string>"),
        lambda name: F.coalesce(
            index_by_name[name], F.array_position(names, name).cast("int") - 1
        ),
    )
    metadata = full_headers.select(
        "file_id",
        F.lit(True).alias("is_stated"),
        F.when(needs_reorder, source_indexes).alias("sources"),
    )
    default_indexes = (
        nested_literal(declared_indexes, "array<int>")
        if declared_needs_reorder
        else None
    )
    field_indexes = F.when(F.col("is_stated"), F.col("sources")).otherwise(
        default_indexes
    )
    fields = F.col("fields")
    reordered_text = F.array_join(
        F.transform(field_indexes, lambda index: F.get(fields, index)), ",", ""
    )
    return (
        join_file_metadata(lines, metadata)
        .withColumn(
            "fields",
            evaluate_once(
                F.when(
                    field_indexes.isNotNull() & is_well_quoted(text),
                    split_raw_fields(text),
                )
            ),
        )
        .select(
            *lines.columns,
            F.when(F.size(fields) == len(columns), reordered_text)
            .otherwise(text)
            .alias("arranged_text"),
        )
    )
