"""Preprocess company rows for modelling: one-hot encoding and median imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exitcast.functions.columns import (
    to_double_array,
    to_double_sql,
    finite_sql,
    is_finite,
    quoted,
    normalize_segment,
    integer_divide,
)
from exitcast.operators.prepare import require_columns, require_numeric
from exitcast.operators.ranking import running_counts
from exitcast.spec import CODE_FLAGS, FEATURES


def encode_flags(companies: DataFrame) -> DataFrame:
    """One-hot encode the state and category codes, overwriting any existing flag columns.

    Matching ignores case and surrounding spaces. An unknown, empty or null code sets its group's
    last flag, so exactly one flag in each group is 1.
    """
    require_columns(companies, CODE_FLAGS)
    flags = {}
    for name, (codes, (*known_flags, other_flag)) in CODE_FLAGS.items():
        code = normalize_segment(name)
        flags |= {
            flag: code == value for value, flag in zip(codes, known_flags, strict=True)
        }
        flags[other_flag] = ~code.isin(*codes)
    return companies.withColumns(
        {flag: is_set.cast("int") for flag, is_set in flags.items()}
    )


def lower_medians(df: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Return the exact lower median of each column's finite values, or 0 if it has none.

    The input is scanned once. Equal values are counted before the shuffle and running totals are
    computed in blocks, so no task sorts a whole column.
    """
    require_numeric(df, names)
    values = df.select(
        F.posexplode(to_double_array(names)).alias("position", "value")
    ).where(is_finite(F.col("value")))
    value_counts = running_counts(values, ["position"], ["value"], {"n": F.count("*")})
    offset = integer_divide(F.col("n_total") - 1, 2) - F.col("n_before")
    medians = dict(
        value_counts.where((offset >= 0) & (offset < F.col("n")))
        .select("position", "value")
        .collect()
    )
    return {name: medians.get(position, 0.0) for position, name in enumerate(names)}


def impute_features(
    df: DataFrame, fill_values: Mapping[str, float], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``features`` with null, NaN and infinite values imputed, and ``n_filled``, the number imputed.

    Features without a fill value are left unchanged.
    """
    require_numeric(df, features)

    def build_impute_sql(name: str) -> str:
        value = f"double({quoted(name)})"
        return (
            f"if({finite_sql(name)}, {value}, {to_double_sql(fill_values[name])})"
            if name in fill_values
            else value
        )

    missing_flags = [
        f"if({finite_sql(name)}, 0, 1)" for name in features if name in fill_values
    ]
    imputed = F.expr(f"array({', '.join(map(build_impute_sql, features))})")
    return df.withColumns(
        {"features": imputed, "n_filled": F.expr(" + ".join(["0", *missing_flags]))}
    )
