"""Prepare training examples: schema validation, projections, labels and feature vectors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField

from exitcast.errors import MissingColumnsError
from exitcast.functions.columns import (
    all_finite,
    to_double_array,
    column,
    nested_literal,
    is_binary_label,
    is_finite,
    quoted,
)
from exitcast.runtime import create_local_df
from exitcast.spec import COMPANY_SPEC, LEADING_COLUMNS, ModelSpec


def require_columns(df: DataFrame, names: Iterable[str]) -> list[StructField]:
    """Return the named schema fields, ignoring case. Raise ``MissingColumnsError`` listing any that are missing."""
    fields = {field.name.lower(): field for field in df.schema}
    names = list(names)
    missing = [name for name in names if name.lower() not in fields]
    if missing:
        raise MissingColumnsError(f"The input lacks the columns {', '.join(missing)}")
    return [fields[name.lower()] for name in names]


def is_numeric(field: StructField) -> bool:
    """Return whether a field can be used as a feature without encoding. Booleans count as 0 and 1."""
    return isinstance(field.dataType, NumericType | BooleanType)


def require_numeric(df: DataFrame, names: Iterable[str]) -> None:
    """Raise unless all the named columns exist and are numeric or boolean."""
    non_numeric = [
        field for field in require_columns(df, names) if not is_numeric(field)
    ]
    if non_numeric:
        raise TypeError(
            "Not numeric: " + ", ".join(field.simpleString() for field in non_numeric)
        )


def project(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by their literal names."""
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def drop_leading(
    df: DataFrame, n: int = len(LEADING_COLUMNS), keep: Sequence[str] = ()
) -> DataFrame:
    """Drop the first ``n`` columns, except those in ``keep``."""
    keep_lower = {name.lower() for name in keep}
    return project(
        df,
        [*keep, *(name for name in df.columns[n:] if name.lower() not in keep_lower)],
    )


def cast_label(df: DataFrame, label_col: str, data_type: str = "double") -> DataFrame:
    """Add ``label``, a floating-point copy of the outcome column."""
    require_columns(df, [label_col])
    return df.withColumn("label", column(label_col).cast(data_type))


def column_list(df: DataFrame) -> DataFrame:
    """List the columns in order as ``(position, name, data_type)``, without scanning the data."""
    rows = [
        (position, name, data_type)
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    return create_local_df(
        df.sparkSession, rows, "position int, name string, data_type string"
    )


def schema_table(df: DataFrame) -> DataFrame:
    """Return :func:`column_list` plus ``has_nulls``, computed in one pass.

    File formats declare every column nullable, so the data has to be scanned for nulls.
    """
    null_checks = ", ".join(f"count({quoted(name)}) < count(*)" for name in df.columns)
    flags = df.selectExpr(f"array({null_checks}) AS flags").select(
        F.posexplode("flags").alias("position", "has_nulls")
    )
    name_and_type = F.get(nested_literal(df.dtypes, "array<array<string>>"), "position")
    return flags.select(
        "position",
        name_and_type[0].alias("name"),
        name_and_type[1].alias("data_type"),
        "has_nulls",
    )


def assemble_features(
    df: DataFrame, names: Sequence[str], on_invalid: str = "error"
) -> DataFrame:
    """Add ``features``, the named columns as one unscaled ``array<double>`` in the given order.

    A row with a null, NaN or infinite value fails the job (``"error"``), is dropped (``"skip"``)
    or has those values replaced by NaN (``"keep"``). Arrays support code generation and can be
    written to any table; they are converted to MLlib vectors only for fitting.
    """
    require_numeric(df, names)
    if on_invalid == "skip":
        return df.where(all_finite(df, names)).withColumn(
            "features", to_double_array(names)
        )
    if on_invalid == "error":
        error = F.raise_error(
            "A feature is null, NaN or infinite; pass on_invalid='skip' or 'keep'"
        )
        return df.withColumn(
            "features",
            F.when(all_finite(df, names), to_double_array(names)).otherwise(error),
        )
    if on_invalid == "keep":
        values = F.transform(
            to_double_array(names),
            lambda x: F.when(is_finite(x), x).otherwise(float("nan")),
        )
        return df.withColumn("features", values)
    raise ValueError(
        f"on_invalid must be 'error', 'skip' or 'keep', not {on_invalid!r}"
    )


def filter_trainable_rows(df: DataFrame, spec: ModelSpec = COMPANY_SPEC) -> DataFrame:
    """Keep rows whose features are all finite and whose label is 0 or 1."""
    require_numeric(df, [*spec.features, spec.label])
    return df.where(all_finite(df, spec.features) & is_binary_label(spec.label))


def labelled_examples(
    df: DataFrame, spec: ModelSpec = COMPANY_SPEC, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`filter_trainable_rows` and select ``(*keep, features, label)``."""
    features = to_double_array(spec.features)
    label = column(spec.label).cast("double")
    return filter_trainable_rows(df, spec).select(
        *map(column, keep), features.alias("features"), label.alias("label")
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``position``.

    Each task keeps only its local top ``n`` rows, which are merged into one sorted partition.
    """
    top_rows = df.orderBy(*map(column, order_by)).limit(n)
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )
