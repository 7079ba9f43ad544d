"""General-purpose column expressions.

Expressions that span all features are built as SQL strings, which take a single JVM call instead
of one call per operator.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that names such as ``acq/closed`` are safe to use."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains a dot or a slash."""
    return F.col(quoted(name))


def nested_literal(value, ddl: str) -> Column:
    """Build a nested literal of any size from JSON, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def to_double_sql(value: float) -> str:
    """Format a number as a SQL expression that round-trips to the same double."""
    return f"double('{float(value)!r}')"


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of how it is used downstream.

    Catalyst inlines a column's expression into every pushed-down filter, which would re-parse
    a line for each field the filter references. Wrapping it in a generator blocks the pushdown.
    """
    return F.explode(F.array(value))


def name_at(names: Sequence[str], index: Column | str) -> Column:
    """Look up a name by zero-based index."""
    return F.get(nested_literal(list(names), "array<string>"), index)


def finite_sql(name: str) -> str:
    """Build a SQL predicate that is true for finite values, false for NaN or infinity, and null for null."""
    return f"abs(double({quoted(name)})) < double('inf')"


def is_finite(value: Column) -> Column:
    """Check whether an expression is finite, like :func:`finite_sql`. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def get_float_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the float and double columns among ``names``, which can contain NaN or infinity."""
    float_cols = {
        name.lower()
        for name, data_type in df.dtypes
        if data_type in ("float", "double")
    }
    return [name for name in names if name.lower() in float_cols]


def all_finite(df: DataFrame, names: Sequence[str]) -> Column:
    """Check that a row of ``df`` has no null, NaN or infinite values in the named columns."""
    predicates = [
        *(f"{quoted(name)} IS NOT NULL" for name in names),
        *map(finite_sql, get_float_columns(df, names)),
    ]
    return F.expr(" AND ".join(predicates))


def to_double_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an ``array<double>``, in the given order."""
    return F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in names) + ")"
    )


def is_binary_label(name: str) -> Column:
    """Check whether a label or prediction is 0 or 1."""
    return column(name).isin(0, 1)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for counts of any size."""
    return F.call_function("div", dividend, F.lit(divisor))


def normalize_segment(name: str) -> Column:
    """Trim and lowercase a state or category code, defaulting to 'unknown' if it is null or blank."""
    code = F.lower(F.trim(name))
    return F.when(code != "", code).otherwise("unknown")


def outcome_to_label(name: str) -> Column:
    """Map an outcome to its label: 1 for 'acquired', 0 for 'closed', and null otherwise."""
    outcome = F.lower(F.trim(name))
    return F.when(outcome == "acquired", 1).when(outcome == "closed", 0)


def utc_date(name: str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    micros = F.unix_micros(name)
    days = integer_divide(
        micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), MICROS_PER_DAY
    )
    return F.date_from_unix_date(days.cast("int"))


def utc_month_number(name: str) -> Column:
    """Return a timestamp's UTC month as the number of months since January of year 0."""
    date = utc_date(name)
    return F.year(date) * 12 + F.month(date) - 1


def utc_month(name: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(name), "month")
