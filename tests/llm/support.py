"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from exitcast.runtime import create_local_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri"],
    "bb": ["sch", "ung", "ein", "ber", "ächt", "keit"],
    "cc": ["при", "вет", "ми", "ра", "до", "ск"],
    "dd": ["eau", "oi", "que", "ré", "ment", "eux"],
}


def prose(seed, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def table(spark, rows, schema: str = "doc_id bigint, text string"):
    return create_local_df(spark, rows, schema).repartition(3)


def with_clashing_columns(docs):
    """Add columns whose names collide with the operators' internal and output columns."""
    names = "key label found result member leader fingerprint score size row shard file _salt _member _leaks".split()
    return docs.selectExpr("*", *(f"'mine' AS {name}" for name in names), "7 AS `a.b`")


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        n_rows for _, n_rows in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)
