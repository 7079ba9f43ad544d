"""Skew-tolerant joins against narrow lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from exitcast.functions.columns import column
from exitcast.runtime import MAX_BROADCAST_ROWS, TASKS_PER_CORE, checkpointed

NUM_SALTS = 1024
MAX_BROADCAST_BYTES = 64 << 20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow table to shared storage, with at most ``TASKS_PER_CORE`` partitions per core."""
    return checkpointed(
        df.coalesce(TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism),
        eager=True,
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as eight bytes per column plus the byte length of non-numeric values cast to strings."""
    non_numeric_cols = (
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    )
    return F.octet_length(
        F.concat_ws("", *(column(name).cast("string") for name in non_numeric_cols))
    ) + 8 * len(df.columns)


class LookupTable:
    """A narrow table with few rows per key, materialized once and reused across joins."""

    def __init__(self, table: DataFrame) -> None:
        self.table = materialize(table)
        n_rows, n_bytes = self.table.agg(
            F.count("*"), F.sum(_estimate_row_bytes(self.table))
        ).first()
        self.is_small = (
            n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES
        )

    def join(
        self, df: DataFrame, keys: Sequence[str], salt_by: Column, how: str = "left"
    ) -> DataFrame:
        """Join ``df`` to the lookup table.

        The table is broadcast if it fits within ``MAX_BROADCAST_ROWS`` and ``MAX_BROADCAST_BYTES``.
        Otherwise, the join keys are salted with a hash of ``salt_by``, and each lookup row is replicated
        only for the salts that occur with its key.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), list(keys), how)
        salt_col = unique_column_name(df, "_salt")
        salted_df = df.withColumn(
            salt_col, F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS))
        )
        replicated_lookup = (
            salted_df.select(*keys, salt_col).distinct().join(self.table, list(keys))
        )
        return salted_df.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a single-use lookup table. See :meth:`LookupTable.join`."""
    return LookupTable(table).join(df, keys, salt_by, how)
