import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from exitcast.llm import backoff, count_tables, queries
from tests.llm.support import prose, table, with_clashing_columns
from tests.test_lost_executors import simulate_executor_loss
from tests.test_plans import explain_plan


def words_of(text: str | None) -> tuple:
    return tuple((text or "").lower().encode().split())


def reference_scores(texts, corpus=None, order: int = 3) -> list[tuple]:
    """Return the word count, backoff count and log10 score of each text, using in-memory n-gram counts."""
    counts = Counter()
    self_count = int(corpus is None)
    for words in map(words_of, texts if corpus is None else corpus):
        counts.update(
            words[start : start + n]
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
        counts[()] += len(words)

    def score_ngram(ngram: tuple) -> tuple[int, float]:
        if len(ngram) == 1:
            return 0, (counts[ngram] - self_count + 1) / (counts[()] - self_count + 1)
        if counts[ngram] > self_count:
            return 0, (counts[ngram] - self_count) / (counts[ngram[:-1]] - self_count)
        n_backoffs, lower_order_score = score_ngram(ngram[1:])
        return n_backoffs + 1, 0.4 * lower_order_score

    results = []
    for words in map(words_of, texts):
        scores = [
            score_ngram(words[max(end - order, 0) : end])
            for end in range(1, len(words) + 1)
        ]
        results.append(
            (
                len(words),
                sum(n_backoffs for n_backoffs, _ in scores),
                sum(math.log10(value) for _, value in scores),
            )
        )
    return results


def assert_scores(scores_df, keys, expected):
    rows = sorted((repr(row[0]), *row[1:]) for row in scores_df.collect())
    expected_rows = sorted(
        (repr(key), *metrics) for key, metrics in zip(keys, expected, strict=True)
    )
    assert [row[:3] for row in rows] == [row[:3] for row in expected_rows]
    assert [row[3] for row in rows] == pytest.approx([row[3] for row in expected_rows])
    assert [row[4] for row in rows] == pytest.approx(
        [10 ** (-row[3] / row[1]) if row[1] else None for row in expected_rows]
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_edge_case_rows_match_reference_scores(spark, monkeypatch, order):
    monkeypatch.setattr(backoff, "CHUNK_BYTES", 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Ka"),
        (None, " ka\tLO  mi "),
        (5, prose(0, 40_000)),
        (6, "ka " * 500),
    ]
    rows += [
        *[(7, "twice and only here")] * 2,
        *((10 + i, prose(i, 30, "cc")) for i in range(40)),
    ]
    scores_df = backoff.score_documents(
        with_clashing_columns(table(spark, rows)), order=order
    )
    keys, texts = zip(*rows, strict=True)
    assert_scores(scores_df, keys, reference_scores(texts, order=order))
    simulate_executor_loss(spark)
    assert scores_df.count() == len(rows)


@pytest.mark.parametrize("corpus", [[None, *(prose(i, 200) for i in range(20))], []])
def test_scores_with_counts_from_another_corpus(spark, corpus):
    texts = [prose(0, 50), prose("new", 50), prose(0, 50, "bb"), None]
    counts = backoff.count_ngrams(table(spark, enumerate(corpus)), order=3)
    scores_df = backoff.score_documents(table(spark, enumerate(texts)), counts)
    assert_scores(scores_df, range(4), reference_scores(texts, corpus, order=3))


def test_unseen_trigram_of_common_bigrams_scores_below_seen_trigram(spark):
    counts = backoff.count_ngrams(table(spark, enumerate(["ka lo mi", "nu lo ta"] * 5)))
    scores_df = backoff.score_documents(
        table(spark, enumerate(["ka lo mi", "ka lo ta"])), counts
    )
    seen, unseen = sorted(scores_df.collect())
    assert (seen.n_backoffs, unseen.n_backoffs) == (
        0,
        1,
    ) and unseen.log10_score < seen.log10_score


@pytest.mark.parametrize(
    "values", [[], [0], [2**64 - 1, 0, 255, 256], list(range(70_000))]
)
def test_integer_packing_round_trips(values):
    assert (
        count_tables.unpack_integers(
            count_tables.pack_integers(np.array(values, np.uint64))
        ).tolist()
        == values
    )


def test_rejects_responses_for_mismatched_keys():
    keys = np.array([0, 5, 2**63], np.uint64)
    responses = count_tables._lookup_totals(
        count_tables.partition_counts(1, keys, np.ones(3, int), 2),
        keys[1:],
        np.array([7, 9]),
    )
    assert count_tables.unpack_responses(keys, responses).tolist() == [0, 7, 9]
    with pytest.raises(RuntimeError, match="other keys"):
        count_tables.unpack_responses(keys + np.uint64(1), responses)


@pytest.fixture
def many_partitions(monkeypatch):
    """Force a multi-stage shuffle by using far more partitions than the per-chunk fan-out limit."""
    monkeypatch.setattr(backoff, "CHUNK_BYTES", 1)
    monkeypatch.setattr(count_tables, "KEYS_PER_PARTITION", 400)
    monkeypatch.setattr(count_tables, "FAN_OUT_BITS", 2)


def test_saved_count_table_is_complete_and_scores_new_texts(
    spark, tmp_path, many_partitions, monkeypatch
):
    monkeypatch.setattr(count_tables, "KEYS_PER_BLOCK", 50)
    texts = [prose(i, 200) for i in range(20)]
    assert_scores(
        backoff.score_documents(table(spark, enumerate(texts))),
        range(20),
        reference_scores(texts),
    )

    backoff.count_ngrams(table(spark, enumerate(texts[:4]))).save(str(tmp_path))
    counts = backoff.load_counts(spark, str(tmp_path))
    ngram_counts = Counter(
        words[start : start + n]
        for words in map(words_of, texts[:4])
        for n in (1, 2, 3)
        for start in range(201 - n)
    )
    assert sorted(counts.table.rows().toPandas()["count"]) == sorted(
        [800, *ngram_counts.values()]
    )
    scores_df = backoff.score_documents(table(spark, enumerate(texts)), counts)
    assert_scores(scores_df, range(20), reference_scores(texts, texts[:4]))


def test_shuffle_row_count_scales_linearly_with_chunks(spark, many_partitions):
    def count_rows_per_shuffle(n_chunks: int) -> np.ndarray:
        docs = table(spark, ((i, prose(i, 200)) for i in range(n_chunks)))
        chunks, partition_bits = backoff._chunk_documents(
            docs, F.col("doc_id"), "text", 3
        )
        blocks = backoff._build_ngram_blocks(chunks, 3, partition_bits)
        assert chunks.count() == n_chunks < 2**partition_bits
        return np.array(
            [
                blocks.count(),
                count_tables._repartition_blocks(blocks, 2, partition_bits)[1].count(),
            ]
        )

    assert (count_rows_per_shuffle(128) <= 4.5 * count_rows_per_shuffle(32)).all()


def test_texts_are_chunked_once_and_never_shuffled(spark):
    scores_df = backoff.score_documents(
        spark.range(50).selectExpr("id AS doc_id", "repeat('ka lo ', int(id)) AS text")
    )
    scores_df.collect()
    plan = explain_plan(scores_df).partition("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 1 and plan.count("- Exchange ") == 3


def test_empty_input(spark):
    assert backoff.score_documents(table(spark, [])).collect() == []


def test_language_model_scores_query_matches_reference(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    assert_scores(
        queries.language_model_scores(spark, data_dir),
        docs.doc_id.tolist(),
        reference_scores(docs.text),
    )
