"""Tests for the corpus pipeline. The documents, insults and benchmark item are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from exitcast.llm import bpe
from tests.llm.support import prose, collect_sorted_rows, table, with_clashing_columns

BENCHMARK_ITEM = prose("item", 25)
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
CLEAN_DOCS = [
    (i, prose(i, 60, lang), lang, None) for i, lang in enumerate(["aa", "bb"] * 40)
]
VALID_EDGE_CASE_DOCS = [
    (None, prose("no key", 60), None, None),
    (90, prose("long", 150_000), "aa", "web"),
]
# Documents that each stage except the last must remove, in stage order.
BAD_DOC_GROUPS = [
    [(100, None, "aa", None), (101, "", None, None), (102, "12 34", "bb", None)],
    [
        (200 + i, f"{prose(-i, 30)} you idiot. {prose(f'{i}!', 30)}", "aa", None)
        for i in range(30)
    ],
    [
        CLEAN_DOCS[0],
        (300, CLEAN_DOCS[1][1], None, "copy"),
        (301, f"{VALID_EDGE_CASE_DOCS[1][1]} kalo", "aa", None),
    ],
    [
        (
            400,
            f"{prose('leak', 40)} {BENCHMARK_ITEM.upper().replace('K', 'KK', 3)}",
            "aa",
            None,
        )
    ],
]


def write_folder(folder, rows) -> str:
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    ids = pa.array([row[0] for row in rows], pa.int64())
    toxic = pa.array([int(row in BAD_DOC_GROUPS[1]) for row in rows], pa.int32())
    pq.write_table(pa.table({"doc_id": ids, "toxic": toxic}), folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [BENCHMARK_ITEM, None]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS, *VALID_EDGE_CASE_DOCS, *sum(BAD_DOC_GROUPS, [])],
    )


def test_each_stage_removes_expected_documents_and_preserves_schema(
    spark, folder, tmp_path
):
    docs = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    for n_completed, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        filtered_docs = spark.read.parquet(str(tmp_path / name))
        assert filtered_docs.dtypes == docs.dtypes
        expected = [
            *CLEAN_DOCS,
            *VALID_EDGE_CASE_DOCS,
            *sum(BAD_DOC_GROUPS[n_completed:], []),
        ]
        assert collect_sorted_rows(
            filtered_docs.select(DOCUMENTS_SCHEMA.names)
        ) == sorted(expected, key=repr)
        docs = filtered_docs


def test_downstream_stages_handle_null_empty_and_duplicate_texts_and_column_collisions(
    spark, folder
):
    rows = [(1, None), (2, ""), (3, CLEAN_DOCS[0][1]), (3, CLEAN_DOCS[0][1])]
    docs = with_clashing_columns(table(spark, rows))
    stages = dict(corpus_pipeline.STAGES)
    for name, expected in {
        "toxicity": rows,
        "near_duplicates": rows[::2],
        "decontamination": rows,
    }.items():
        assert (
            collect_sorted_rows(
                stages[name](spark, docs, folder).select("doc_id", "text")
            )
            == expected
        )
    tokens = stages["tokens"](
        spark, docs.selectExpr("*", "1 AS n_tokens", "2 AS decoded"), folder
    )
    assert collect_sorted_rows(tokens.select("doc_id", "decoded_chars")) == [
        (doc_id, len(text or "")) for doc_id, text in rows
    ]


def test_end_to_end_token_ids_decode_to_clean_documents(spark, folder):
    decoded = bpe.decode(corpus_pipeline.run(spark, folder), bpe.load_tokenizer())
    assert collect_sorted_rows(decoded) == sorted(
        (row[:2] for row in [*CLEAN_DOCS, *VALID_EDGE_CASE_DOCS]), key=repr
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [])).collect() == []
