import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from exitcast.llm import components, joins, queries, simhash
from exitcast.llm.components import connected_components
from tests.llm.support import (
    max_partition_fraction,
    prose,
    collect_sorted_rows,
    table,
    with_clashing_columns,
)
from tests.test_lost_executors import simulate_executor_loss


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text)
    )
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in range(max(len(words) - 2, 1))
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)
        & np.uint64(1)
    ).sum(axis=0)
    return sum(
        1 << bit for bit in range(64) if words and 2 * bit_counts[bit] > len(hashes)
    )


def min_reachable_ids(
    fingerprints: np.ndarray, ids: np.ndarray, max_distance: int
) -> np.ndarray:
    adjacency = (
        np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ fingerprints.view(np.uint64)
        )
        <= max_distance
    )
    while not np.array_equal(
        ids, next_ids := np.where(adjacency, ids, ids.max()).min(axis=1)
    ):
        ids = next_ids
    return ids


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "Two WORDS",
        "a b c d",
        "É é\x1cx\xa0y\vz\f1 2",
        "a a a a a b",
        prose(0, 150_000),
    ]
    result = table(spark, enumerate(texts)).select("doc_id", simhash.simhash("text"))
    assert [value % 2**64 for _, value in collect_sorted_rows(result)] == [
        reference_fingerprint(text or "") for text in texts
    ]


@pytest.mark.parametrize(("max_distance", "segments"), [(3, 2), (3, 4), (4, 3), (1, 1)])
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, monkeypatch, max_distance, segments
):
    monkeypatch.setattr(simhash, "BUCKET_PIECE", 8)
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64)).view(np.int64)

    edges = simhash.build_fingerprint_edges(
        table(spark, zip(fingerprints.tolist()), "fingerprint bigint"),
        max_distance,
        segments,
    )
    roots = dict(connected_components(edges).collect())
    expected = min_reachable_ids(fingerprints, fingerprints, max_distance)
    assert [
        roots.get(value, value) for value in fingerprints.tolist()
    ] == expected.tolist()


def test_long_chain_forms_one_component_and_survives_executor_loss(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    roots = connected_components(table(spark, edges, "node bigint, root bigint"))
    simulate_executor_loss(spark)
    assert sorted(roots.collect()) == [(node, -100) for node in range(-99, 100)]


@pytest.mark.parametrize("max_broadcast_rows", [-1, 1_000])
def test_handles_edge_case_rows(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    long_text = prose(0, 30_000)
    duplicate_text = prose(1, 50)
    unique_text = prose(2, 50)
    rows = [
        (3, None),
        (1, ""),
        (2, " "),
        (9, long_text),
        (8, f"{long_text} end"),
        (None, long_text),
        (5, duplicate_text),
        (5, duplicate_text),
    ]
    rows += [
        (5, unique_text),
        (None, prose(3, 50)),
        *((100 + i, duplicate_text.upper()) for i in range(300)),
    ]
    docs = with_clashing_columns(table(spark, rows))

    group_sizes = simhash.near_duplicate_groups(docs).groupBy("component_id").count()
    assert dict(group_sizes.collect()) == {1: 3, 8: 3, 5: 303, None: 1}
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == sorted(
        [rows[i] for i in (1, 4, 6, 8, 9)], key=repr
    )


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(table(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(table(spark, [])).collect() == []


def test_join_lookup_salts_hot_key_when_too_large_to_broadcast(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 5 > 0, 7, id) AS key")
    lookup_df = spark.range(0, 20_000, 7).selectExpr("id AS key", "id * 2 AS twice")
    joined = joins.join_lookup(skewed_df, lookup_df, ["key"], F.col("id"))
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 20_000 / 3
    )


@pytest.fixture
def no_broadcasts(monkeypatch, setting):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_star_contraction_spreads_high_degree_node_across_partitions(
    spark, no_broadcasts
):
    leaves = spark.range(1, 20_000)
    assert (
        max_partition_fraction(
            components._large_star(
                leaves.selectExpr("id AS node", "id div 20000 AS root")
            )
        )
        < 1 / 3
    )
    assert (
        max_partition_fraction(
            components._small_star(
                leaves.selectExpr("id div 20000 AS node", "-id AS root")
            )
        )
        < 1 / 3
    )


def test_skewed_bucket_comparisons_are_spread_across_partitions(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(simhash, "BUCKET_PIECE", 100)
    fingerprints = spark.range(3_000).selectExpr(
        "xxhash64(id) & 4294967295 AS fingerprint"
    )
    comparisons = simhash._join_probes_to_buckets(
        fingerprints, simhash._build_hamming_balls(3, 2)
    ).select(F.explode("stored"))
    assert max_partition_fraction(comparisons) < 1 / 3


def test_near_duplicate_groups_match_reference_on_sample_documents(spark, data_dir):
    result = (
        queries.near_duplicates(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/documents.parquet"))
    )
    fingerprints = np.array(
        [reference_fingerprint(text) for text in result.text], np.uint64
    )
    assert result.fingerprint.tolist() == [f"{value:016x}" for value in fingerprints]
    assert (
        result.component_id.tolist()
        == min_reachable_ids(fingerprints, result.doc_id.to_numpy(), 3).tolist()
    )
