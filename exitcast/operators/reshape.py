"""Reshape and densify small aggregated tables, adding rows for keys that have no data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exitcast.functions.columns import nested_literal, name_at
from exitcast.runtime import create_local_df


def aggregate_rows(
    df: DataFrame, name_col: str, aggs_by_name: Mapping[str, str]
) -> DataFrame:
    """Return one row per name in ``aggs_by_name``, computed in a single aggregation of ``df``.

    Each value is a comma-separated list of SQL aggregates, such as ``"count(a) AS n, max(a) AS top"``.
    All values must produce the same columns.
    """
    structs = ", ".join(f"struct({aggs})" for aggs in aggs_by_name.values())
    return (
        df.selectExpr(f"array({structs}) AS rows")
        .select(F.posexplode("rows"))
        .select(name_at(list(aggs_by_name), "pos").alias(name_col), "col.*")
    )


def replace_position_with_name(
    df: DataFrame, names: Sequence[str], name_col: str
) -> DataFrame:
    """Replace ``position`` with the corresponding name. ``df`` must have at most one row per position.

    Names with no matching row get a row of nulls.
    """
    names_df = create_local_df(
        df.sparkSession, enumerate(names), f"position int, {name_col} string"
    )
    return names_df.join(F.broadcast(df), "position", "left").drop("position")


def fill_missing_cells(
    df: DataFrame,
    by: Sequence[str],
    grid: Sequence[Mapping[str, object]],
    count_cols: Sequence[str],
) -> DataFrame:
    """Ensure each group has a row for every cell of ``grid``, filling missing cells with zero counts.

    ``df`` must have at most one row per group and grid cell, which bounds each group's ``collect_list``.
    """
    keys = list(grid[0])
    fields = ", ".join(df.schema[name].simpleString() for name in (*keys, *count_cols))
    zeros = nested_literal(
        [{**cell, **dict.fromkeys(count_cols, 0)} for cell in grid],
        f"array<struct<{fields}>>",
    )
    return (
        df.groupBy(*by)
        .agg(
            F.concat(F.collect_list(F.struct(*keys, *count_cols)), zeros).alias("cells")
        )
        .select(*by, F.inline("cells"))
        .groupBy(*by, *keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
