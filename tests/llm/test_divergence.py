import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from exitcast.llm import divergence, joins, queries, queries_sql
from tests.llm.support import prose, collect_sorted_rows, table, with_clashing_columns
from tests.support.compare import assert_matches_sql
from tests.test_lost_executors import simulate_executor_loss

DOCUMENTS_SCHEMA = "lang string, source string, text string"


@pytest.fixture
def small_blocks(monkeypatch):
    for name, value in {
        "TERMS_PER_BLOCK": 20,
        "SOURCES_PER_TILE": 3,
        "MAX_COLUMNS": 25,
        "SLAB_BYTES": 9_000,
    }.items():
        monkeypatch.setattr(divergence, name, value)


def test_joint_tables_match_reference_for_all_source_pairs(spark, small_blocks):
    texts = {f"s{i}": prose(i, 40 * i).replace(".", "") for i in range(8)}
    counts = {source: Counter(text.split()) for source, text in texts.items()}
    terms = set().union(*counts.values())
    cells = Counter(
        ("aa", a, counts[a][term], b, counts[b][term])
        for a, b in combinations(texts, 2)
        for term in terms
    )
    profiles = divergence.profile_sources(
        table(spark, [("aa", *row) for row in texts.items()], DOCUMENTS_SCHEMA),
        min_docs=1,
    )
    assert collect_sorted_rows(profiles.joint_tables()) == sorted(
        ((*cell, n) for cell, n in cells.items()), key=repr
    )


def test_edge_case_rows(spark, tmp_path, small_blocks, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    rng = random.Random(0)
    sources = ["hot"] * 5 + [None, "", "Z", "é", "😀", "\uffee"]
    rows = [
        (lang, rng.choice(sources), prose(i, 40, lang or "cc"))
        for lang in ("aa", None)
        for i in range(120)
    ]
    rows += [
        ("aa", "silent", None),
        ("aa", "digits", "12 _ [`]"),
        ("aa", "long", prose(0, 200_000)),
        ("", "", ""),
    ]
    rows += [
        ("few", "a", "too rare"),
        ("few", "b", None),
        *[("lonely", "a", "ka lo")] * 10,
    ]
    rows += [
        *[("bb", "one", "ÄB äb aB x\u00a0y z9z\0😀 \uffee")] * 10,
        *[("bb", "two", "nine " * 30)] * 9,
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    audit_df = divergence.audit_sources(
        with_clashing_columns(docs).selectExpr("*", "1 AS term", "2 AS count")
    )
    simulate_executor_loss(spark)
    assert_matches_sql(audit_df, str(tmp_path), queries_sql.SOURCE_DIVERGENCES)
    assert divergence.audit_sources(table(spark, [], DOCUMENTS_SCHEMA)).collect() == []


def test_smoothed_share_is_exact_for_large_counts(spark):
    count = 10**15 + 1
    total = 3 * 10**15 + 7
    vocab_size = 10**9 + 1
    counts_df = table(
        spark, [(count, total, vocab_size)], "count bigint, total bigint, n_kept bigint"
    )
    [share] = counts_df.select(
        divergence._smoothed_share(F.col("count"), "total")
    ).first()
    assert share == 1 + 10**9 * (count + 2) // (total + 2 * vocab_size)


def test_source_divergences_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.source_divergences(spark, data_dir),
        data_dir,
        queries_sql.SOURCE_DIVERGENCES,
    )
