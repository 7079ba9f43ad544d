"""Decontamination tests. Benchmark items are synthetic and deliberately corrupted before insertion into documents."""

import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from exitcast.llm import decontamination, joins, passages, queries
from exitcast.llm.letters import build_normalization_table
from exitcast.llm.passages import ItemSearch, MatchRule
from tests.llm.support import prose, collect_sorted_rows, table, with_clashing_columns

ITEMS_SCHEMA = "item_id bigint, text string"
FOLDING_TABLE = build_normalization_table()


def search(
    items: list[str], texts: list[str], rule: MatchRule = MatchRule()
) -> list[list[dict]]:
    """Return the matching spans in each text."""
    matches = [[] for _ in texts]
    for row, *span in (
        ItemSearch(items, rule, FOLDING_TABLE).search(pa.array(texts)).tolist()
    ):
        matches[row].append(
            dict(zip(("item", "start", "end", "edits"), span, strict=True))
        )
    return matches


def folded(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def min_edit_distance(item: str, text: str, rule: MatchRule) -> int | None:
    """Return the minimum edit distance of a matching passage, or None, using full DP tables for every start and length."""
    if len(item) < rule.min_chars:
        return 0 if f" {item} " in f" {text} " else None
    text_codes = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    item_codes = np.array(list(map(ord, item)))
    min_length = min(len(item), rule.passage_chars)
    starts = np.arange(len(item) - min_length + 1)
    distances = []
    dp_rows = np.zeros((len(starts), len(text) + 1), int)
    for length in range(1, len(item) + 1):
        is_candidate = (starts + length <= len(item)) & (
            dp_rows.min(axis=1) <= rule.budget(len(item) - starts)
        )
        if not is_candidate.any():
            break
        dp_rows = dp_rows[is_candidate]
        starts = starts[is_candidate]
        mismatches = text_codes != item_codes[starts + length - 1, None]
        dp_rows = np.column_stack(
            [
                dp_rows[:, 0] + 1,
                np.minimum(dp_rows[:, 1:] + 1, dp_rows[:, :-1] + mismatches),
            ]
        )
        dp_rows = np.minimum.accumulate(dp_rows - positions, axis=1) + positions
        if length >= min_length and dp_rows.min() <= rule.budget(length):
            distances.append(dp_rows.min())
    return min(distances, default=None)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", f"x{text[position]}", f"{text[position]}z"])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(0.2, 4, 40, 20), MatchRule(0, 12, 60)]
)
def test_qgram_filter_matches_full_alignment(monkeypatch, rule):
    monkeypatch.setattr(passages, "POSITIONS_AT_ONCE", 700)
    monkeypatch.setattr(passages, "HITS_AT_ONCE", 100)
    rng = random.Random(0)
    items = [
        prose(f"item{i}", n_words, "dd") for i, n_words in enumerate([2, 5, 12, 20, 45])
    ] + ["oi " * 30]
    texts = ["", "?!"]
    for i in range(90):
        item = items[i % len(items)]
        edited_item = apply_random_edits(
            item, rng.randrange(len(item) // 5) * (i % 5 > 0), rng
        )
        texts.append(
            " ".join(
                [
                    prose(i, 20 * (i % 2), "dd"),
                    edited_item,
                    prose(-i, 20 * (i % 3), "dd"),
                ]
            ).strip()
        )

    expected = {}
    for index, item in enumerate(map(folded, items)):
        for row, text in enumerate(texts[2:], start=2):
            if (edits := min_edit_distance(item, f"{folded(text)} ", rule)) is not None:
                expected[row, index] = edits

    actual = {}
    for row, spans in enumerate(search(items, texts, rule)):
        for span in sorted(spans, key=lambda span: -span["edits"]):
            assert 0 <= span["start"] < span["end"] <= len(texts[row])
            actual[row, span["item"]] = span["edits"]
    assert actual == expected and 10 < len(expected)


@pytest.mark.parametrize("length", [60, 100, 160])
def test_finds_excerpt_at_every_offset(length):
    item = folded(prose("item", 70))
    padding = prose(0, 20, "cc")
    texts = [
        f"{padding} {item[start : start + length]} {padding}"
        for start in range(len(item) - length + 1)
    ]
    for spans in search([item], texts):
        assert [span["edits"] for span in spans] == [0]
        assert (
            spans[0]["start"] <= len(padding) + 2
            and spans[0]["end"] >= len(padding) + length
        )


def test_corrupted_excerpts_match_full_alignment():
    rng = random.Random(1)
    item = folded(prose("item", 30, "bb"))
    rule = MatchRule()
    excerpts = [
        item[start : start + rng.randrange(45, 130)] for start in range(len(item) - 45)
    ]
    texts = [
        f"{prose(0, 2, 'cc')} {apply_random_edits(excerpt, rng.randrange(18), rng)} {prose(1, 2)}"
        for excerpt in excerpts
    ]
    matches = search([item], texts, rule)
    edits = [min((span["edits"] for span in spans), default=None) for spans in matches]
    assert edits == [
        min_edit_distance(item, f"{folded(text)} ", rule) for text in texts
    ]
    assert 20 < edits.count(None) < len(texts) - 20


def test_long_passage_matches_when_no_minimum_length_window_does():
    item = folded(prose("item", 40))[:110]
    text = f"{item[:50]}{'x' * 10}{item[60:]}"
    assert search([item], [text]) == [
        [{"item": 0, "start": 0, "end": 110, "edits": 10}]
    ]


@pytest.mark.parametrize(
    ("rule", "end"), [(MatchRule(), 90), (MatchRule(passage_chars=160), None)]
)
def test_passage_split_across_documents_does_not_match(rule, end):
    item = prose("item", 15)
    assert search([item], [item[:45], item[45:end]], rule) == [[], []]
    assert search([item], [item[:end]], rule) != [[]]


def test_short_items_require_exact_whole_word_match():
    items = ["Who wrote Moby Dick?", "art", "谁写了白鲸", "ART!"]
    texts = [
        "So, who  wrote MOBY-DICK",
        "Who wrote Moby Dickens",
        "start the party",
        "art",
        "请问谁写了白鲸这本书",
        "是art吗",
    ]
    matches = [
        [(span["item"], span["start"], span["end"]) for span in spans]
        for spans in search(items, texts)
    ]
    assert matches == [
        [(0, 4, 24)],
        [],
        [],
        [(1, 0, 3), (3, 0, 3)],
        [(2, 2, 7)],
        [(1, 1, 4), (3, 1, 4)],
    ]


@pytest.mark.parametrize("length", [24, 29, 30, 31, 32, 40])
def test_allows_full_edit_budget_at_each_length(length):
    item = "".join(chr(0x430 + i % 32) for i in range(length))

    def with_edits(n_edits: int) -> str:
        positions = {length * (i + 1) // (n_edits + 1) for i in range(n_edits)}
        return "".join(
            "x" if position in positions else char for position, char in enumerate(item)
        )

    assert list(
        map(
            bool,
            search([item], [with_edits(length // 10), with_edits(length // 10 + 1)]),
        )
    ) == [True, False]


@pytest.mark.parametrize("block_bytes", [300, 10_000])
def test_edge_case_rows(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    first = prose("first", 20, "bb").rstrip(".")
    second = prose("second", 70, "cc").rstrip(".")
    unmatched_items = [(3, None), (4, ""), (5, "kal"), (6, "!" * 99)]
    benchmark = table(
        spark, [(1, first), (1, first), (None, second), *unmatched_items], ITEMS_SCHEMA
    )
    long_text = prose(0, 400_000)
    noisy_text = first.upper().replace(" ", "!!\n ")
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"😀 {long_text} {first}"),
        (None, noisy_text),
        (None, "kalo"),
        (5, "kalo"),
    ]
    docs = with_clashing_columns(table(spark, [*rows, *[(5, f"é {second[:300]}")] * 2]))

    leaks = decontamination.find_leaks(docs, with_clashing_columns(benchmark))
    assert collect_sorted_rows(leaks.where("item_id = 1")) == [
        (4, 1, len(long_text) + 3, len(long_text) + 3 + len(first), 0),
        (None, 1, 0, len(noisy_text), 0),
    ]
    flag_counts = (
        decontamination.flag_leaks(docs, benchmark).groupBy("contaminated").count()
    )
    assert dict(flag_counts.collect()) == {True: 4, False: 5}
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs.where("doc_id < 4 OR text = 'kalo'")
    )


def test_documents_are_scanned_once_with_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    items = [(f"item{i}", prose(f"item{i}", 15, "bb")) for i in range(3)]
    n_reads = spark.sparkContext.accumulator(0)
    docs = table(
        spark, [(i, f"{prose(i, 9)} {text}") for i, (_, text) in enumerate(items)]
    )
    instrumented_df = docs.withColumn(
        "text", F.udf(lambda text: n_reads.add(1) or text)("text")
    )
    leaks = decontamination.find_leaks(
        instrumented_df, table(spark, items, "item_id string, text string")
    )
    assert collect_sorted_rows(leaks.select("doc_id", "item_id")) == [
        (i, item_id) for i, (item_id, _) in enumerate(items)
    ]
    assert n_reads.value == len(items)


def test_broadcast_and_join_strategies_match_full_alignment(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    items = [
        folded(prose(f"item{size}", 40, "dd"))[:size].strip()
        for size in (5, 16, 24, 30, 45, 60, 61, 150)
    ]
    edited_items = [
        apply_random_edits(item, rng.randrange(len(item) // 5 + 1), rng)
        for item in items * 10
    ]
    texts = [
        f"{prose(i, 8, 'dd')} {text} {prose(-i, 8)}"
        for i, text in enumerate(edited_items)
    ]
    table(spark, [*enumerate(texts), (0, texts[0]), (None, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark = table(
        spark, [*enumerate(items), (0, items[0]), (9, None)], ITEMS_SCHEMA
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    broadcast_rows = collect_sorted_rows(queries.benchmark_leaks(spark, str(tmp_path)))
    leaks = sorted(
        (-leak.edits, row[0], leak.item_id)
        for row in broadcast_rows
        for leak in row[2] or ()
    )
    expected = {
        (doc_id, item_id): edits
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min_edit_distance(item, f"{folded(text)} ", MatchRule()))
        is not None
    }
    assert {(doc_id, item_id): -edits for edits, doc_id, item_id in leaks} == expected
    assert {item_id for _, item_id in expected} == set(range(len(items)))
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert (
        collect_sorted_rows(queries.benchmark_leaks(spark, str(tmp_path)))
        == broadcast_rows
    )


def test_empty_documents_or_benchmark(spark):
    docs = table(spark, [(1, prose(0, 30))])
    benchmark = table(spark, [(1, prose(0, 30))], ITEMS_SCHEMA)
    assert decontamination.flag_leaks(table(spark, []), benchmark).collect() == []
    assert collect_sorted_rows(
        decontamination.drop_contaminated(docs, table(spark, [], ITEMS_SCHEMA))
    ) == collect_sorted_rows(docs)


def test_rejects_rule_incompatible_with_qgram_lemma():
    with pytest.raises(ValueError, match="error rate"):
        MatchRule(error_rate=0.2, q=8)


def test_benchmark_leaks_query_flags_contaminated_documents(spark, data_dir):
    results = (
        queries.benchmark_leaks(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/documents.parquet"))
    )
    items = [
        folded(text) for text in pd.read_parquet(f"{data_dir}/benchmark.parquet").text
    ]
    contains_item = results.text.map(folded).map(
        lambda text: any(item in text for item in items)
    )
    assert (
        contains_item.any()
        and results.contaminated[contains_item].all()
        and results.contaminated[~contains_item].mean() < 0.005
    )
