"""Train/test splits. Key-based splits are independent of row order and partitioning."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exitcast.functions.columns import column, integer_divide
from exitcast.operators.reshape import aggregate_rows
from exitcast.runtime import collect_at_most, create_local_df
from exitcast.spec import SEED, SPLIT_WEIGHTS

BUCKETS = 10_000
MAX_STRATA = 1_000
# A stratified split ranks one of 2**16 hash ranges per class, and only counts the others.
RANGE_BITS = 16


def train_share(weights: Sequence[float]) -> Fraction:
    """Return the exact training fraction, so weights 7 and 3 are equivalent to 0.7 and 0.3."""
    if len(weights) != 2 or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"Expected a training and a test weight, neither negative, not {weights!r}"
        )
    train_weight, test_weight = (
        Fraction(weight).limit_denominator(1_000_000) for weight in weights
    )
    return train_weight / (train_weight + test_weight)


def train_buckets(weights: Sequence[float]) -> int:
    """Return the number of buckets assigned to the training set, starting at bucket 0."""
    return round(train_share(weights) * BUCKETS)


def draw_seed() -> int:
    """Generate a random seed small enough to be stored in a report without losing precision."""
    return secrets.randbelow(2**31)


def hash_bucket(key: str, seed: int = SEED) -> Column:
    """Hash each key to a deterministic bucket from 0 to 9,999. MD5 lets other systems reproduce the split.

    A null key fails the job, since all such rows would end up in the same split.
    """
    key_str = F.coalesce(
        column(key).cast("string"),
        F.raise_error(f"The split key {key} is null in some row"),
    )
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key_str))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast(
        "int"
    )


def is_train() -> Column:
    """Return a predicate that matches rows in the training split."""
    return F.col("split") == "train"


def split_seeded(
    df: DataFrame,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') in approximately the proportions given by ``weights``.

    With a ``key``, the split is a projection that also adds the key's ``bucket``. Rows with the same
    key get the same split, regardless of other rows. Without a key, this uses Spark's ``randomSplit``,
    which is only reproducible with the same partitioning.
    """
    if key is None:
        train_fraction = train_share(weights)
        train, test = df.randomSplit(
            [float(train_fraction), float(1 - train_fraction)], seed
        )
        return train.withColumn("split", F.lit("train")).unionByName(
            test.withColumn("split", F.lit("test"))
        )
    split_col = F.when(F.col("bucket") < train_buckets(weights), "train").otherwise(
        "test"
    )
    return df.withColumn("bucket", hash_bucket(key, seed)).withColumn(
        "split", split_col
    )


def with_buckets(
    examples: DataFrame, weights: Sequence[float] = SPLIT_WEIGHTS, seed: int = SEED
) -> DataFrame:
    """Add ``bucket`` to examples split without a key, hashing their features into their split's bucket range."""
    if "bucket" in examples.columns:
        return examples
    row_hash = F.xxhash64("features", F.lit(seed))
    n_train = train_buckets(weights)
    train = F.pmod(row_hash, F.lit(max(n_train, 1)))
    test = n_train + F.pmod(row_hash, F.lit(max(BUCKETS - n_train, 1)))
    return examples.withColumn(
        "bucket", F.when(is_train(), train).otherwise(test).cast("int")
    )


def split_unseeded(
    df: DataFrame,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    key: str | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Split with a random seed and record it in the ``seed`` column. Pass that seed to reproduce the split."""
    seed = draw_seed() if seed is None else seed
    return split_seeded(df, weights, seed, key).withColumn(
        "seed", F.lit(seed).cast("bigint")
    )


def split_stratified(
    df: DataFrame,
    label: str,
    key: str,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``split`` column with the exact training fraction of each class, rounded down.

    Within each class, the rows with the lowest seeded hash of their unique ``key`` form the training set.
    Counts per hash range locate the cutoff, and only that range is ranked. The full table is never shuffled.
    Rows with a null label go to the test set.
    """
    fraction = train_share(weights)
    key_hash = F.xxhash64(F.lit(seed), column(key))
    sort_key = F.struct(key_hash.alias("draw"), column(key).alias("key"))
    hashed_df = df.select(
        column(label).alias("stratum"),
        F.shiftright(key_hash, 64 - RANGE_BITS).alias("range"),
        sort_key.alias("ticket"),
    ).where(F.col("stratum").isNotNull())

    stratum_window = Window.partitionBy("stratum")
    n_train = integer_divide(
        F.sum("count").over(stratum_window) * fraction.numerator, fraction.denominator
    )
    n_preceding = F.sum("count").over(stratum_window.orderBy("range")) - F.col("count")
    cutoff_ranges = (
        hashed_df.groupBy("stratum", "range")
        .count()
        .withColumn("wanted", n_train - n_preceding)
        .where(F.col("wanted").between(1, F.col("count")))
    )
    range_rows = collect_at_most(cutoff_ranges, MAX_STRATA, f"classes in {label}")

    cutoff_keys = (
        hashed_df.join(
            F.broadcast(
                create_local_df(df.sparkSession, range_rows, cutoff_ranges.schema)
            ),
            ["stratum", "range"],
        )
        .withColumn("place", F.row_number().over(stratum_window.orderBy("ticket")))
        .where(F.col("place") == F.col("wanted"))
        .select(F.col("stratum").alias("_stratum"), F.col("ticket").alias("_last"))
    )
    return (
        df.join(F.broadcast(cutoff_keys), column(label) == F.col("_stratum"), "left")
        .withColumn(
            "split", F.when(sort_key <= F.col("_last"), "train").otherwise("test")
        )
        .drop("_stratum", "_last")
    )


def split_counts(df: DataFrame, key: str) -> DataFrame:
    """Count rows, distinct keys and positive rows for 'train', 'test' and 'all', given a split by ``key``."""
    key_counts = df.groupBy(column(key), "split").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
    )
    template = (
        "coalesce(sum(n_rows) FILTER (WHERE {0}), 0) AS n_rows, count_if({0}) AS n_keys,"
        " coalesce(sum(n_positive) FILTER (WHERE {0}), 0) AS n_positive"
    )
    filters = {"train": "split = 'train'", "test": "split = 'test'", "all": "true"}
    return aggregate_rows(
        key_counts,
        "split",
        {split: template.format(condition) for split, condition in filters.items()},
    )


def measure_leakage(
    examples: DataFrame,
    keys: Sequence[str],
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """For each split key in ``keys``, count test rows whose feature vector also appears in the training set.

    A model can memorise such rows. A single aggregation by feature vector covers all the splits.
    """
    cutoff = train_buckets(weights)
    train_flags = examples.select(
        "features",
        *(
            (hash_bucket(key, seed) < cutoff).alias(f"t{i}")
            for i, key in enumerate(keys)
        ),
    )
    vector_counts = train_flags.groupBy("features").agg(
        F.count("*").alias("n"),
        *(F.count_if(f"t{i}").alias(f"t{i}") for i in range(len(keys))),
    )
    template = "coalesce(sum(n - t{0}), 0) AS n_test, coalesce(sum(n - t{0}) FILTER (WHERE t{0} > 0), 0) AS n_seen"
    counts = aggregate_rows(
        vector_counts,
        "split_by",
        {key: template.format(i) for i, key in enumerate(keys)},
    )
    return counts.withColumn("seen_share", F.try_divide("n_seen", "n_test"))
