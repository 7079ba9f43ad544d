"""Deterministic, size-limited sampling of labelled rows for training classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exitcast.functions.columns import nested_literal
from exitcast.llm.batches import release_memory
from exitcast.runtime import collect_at_most

MAX_NUM_CLASSES = 1_000


def balanced_sample(
    df: DataFrame, key_col: str, max_rows: int
) -> tuple[DataFrame, dict[str, float]]:
    """Return up to ``max_rows`` distinct rows, roughly balanced by ``label``, and each label's sampling rate.

    Rows are selected by the hash of ``key_col``, so the sample is independent of partitioning. Rows
    with a null label are dropped.
    """
    df = df.where(F.col("label").isNotNull())
    label = F.col("label").cast("string")
    counts = dict(
        collect_at_most(df.groupBy(label).count(), MAX_NUM_CLASSES, "classes")
    )
    rates = {name: min(max_rows / len(counts) / n, 1.0) for name, n in counts.items()}
    is_sampled = (
        F.xxhash64(key_col) / 2.0**64 + 0.5
        <= nested_literal(rates, "map<string,double>")[label]
    )
    return (
        df.where(is_sampled)
        .distinct()
        .orderBy(F.xxhash64(key_col, F.lit(1)), "label")
        .limit(max_rows),
        rates,
    )


def collect_examples(sample: DataFrame) -> tuple[pa.Array, list]:
    """Collect the texts and labels of a size-limited sample to the driver in deterministic order."""
    table = (
        sample.select("text", "label")
        .toArrow()
        .sort_by([("text", "ascending"), ("label", "ascending")])
    )
    release_memory()
    return table["text"].combine_chunks(), table["label"].to_pylist()
