"""Per-key operations that tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exitcast.functions.columns import nested_literal, quoted

# Keys above this fraction of the rows are salted. At most 1 / HOT_KEY_THRESHOLD keys can qualify.
HOT_KEY_THRESHOLD = 0.005
N_SALTS = 256


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, using partial aggregation before the shuffle."""
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(map(quoted, order))}))"
    )
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence, k: int
) -> DataFrame:
    """Return the first ``k`` rows by ``order`` for each key, with a 1-based ``position``.

    Spark plans this as a window group limit, so each task shuffles at most ``k`` rows per key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= k)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Find all keys above ``HOT_KEY_THRESHOLD`` of the rows in one pass. May include false positives."""
    return list(df.stat.freqItems([key], HOT_KEY_THRESHOLD).first()[0])


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: Sequence,
    salt_by: str,
    extra_keys: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting hot keys. Either side can be large.

    Fact rows for ``hot_keys`` are spread over ``N_SALTS`` salts by hashing their ``salt_by`` column.
    Only the lookup rows for those keys are replicated.
    """
    is_hot = F.array_contains(
        nested_literal(
            list(hot_keys), f"array<{facts.schema[key].dataType.simpleString()}>"
        ),
        F.col(key),
    )
    salt = F.when(is_hot, F.pmod(F.hash(salt_by), F.lit(N_SALTS))).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot, N_SALTS - 1).otherwise(0))
    salted = facts.withColumn("salt", salt)
    return salted.join(
        lookup.withColumn("salt", F.explode(salts)), [key, *extra_keys, "salt"], how
    ).drop("salt")
