import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from exitcast.llm import language, queries
from tests.llm.support import (
    SYLLABLES,
    prose,
    collect_sorted_rows,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(i, 40, lang), lang) for lang in SYLLABLES for i in range(25)]
    invalid_rows = [(None, None, "aa"), (1, "123", "xx"), (2, prose(0, 40, "bb"), None)]
    return language.fit_language_model(
        with_clashing_columns(
            table(spark, rows + rows[:5] + invalid_rows, LABELLED_SCHEMA)
        )
    )


@pytest.mark.parametrize(
    ("n_languages", "least"), [(2, 1), (4, 4), (6, 16), (7, 12), (100, 6)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(n_languages, least):
    codewords = language.generate_codewords(n_languages)
    distances = (codewords[:, None] != codewords[None]).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert (
        distances.min() >= least and (np.abs(codewords.sum(axis=0)) < n_languages).all()
    )


def test_decoding_corrects_single_bit_errors_and_flags_ties(model):
    for bit in range(model.code.shape[1]):
        margins = 3.0 * model.code
        margins[:, bit] *= -1
        assert model.decode(margins)[0].tolist() == [0, 1, 2, 3]
    nearest, scores = model.decode(
        np.stack([1.5 * (model.code[1] + model.code[2]), 0 * model.code[0]])
    )
    assert nearest[0] in (1, 2) and scores.max() <= 0.5 + 1e-9


def test_identifies_short_unseen_texts_independently_of_batch(model):
    texts = [prose(f"new{i}", 4, lang).upper() for lang in SYLLABLES for i in range(20)]
    predictions = model.predict(pa.array(texts)).to_pylist()
    assert [prediction["lang_pred"] for prediction in predictions] == [
        lang for lang in SYLLABLES for _ in range(20)
    ]
    assert model.predict(pa.array(texts[30:31])).to_pylist() == [
        pytest.approx(predictions[30])
    ]


def test_score_matches_reference_formula(model):
    for text in ["Ka", "ré, ein 12 ми", "kalo eau", "x"]:
        normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text} ".lower().encode())
        ngrams = [
            normalized[start : start + n]
            for n in range(1, language.MAX_NGRAM_ORDER + 1)
            for start in range(len(normalized) - n + 1)
        ]
        buckets = [
            int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 32 - language.BUCKET_BITS
            for ngram in ngrams
        ]
        margins = model.weights[buckets].sum(axis=0)
        losses = (model.trust * np.log1p(np.exp(-model.code * margins))).sum(axis=1)
        likelihoods = np.exp(-losses * len(margins))
        prediction = model.predict(pa.array([text]))[0].as_py()
        assert prediction["lang_pred"] == model.languages[likelihoods.argmax()]
        assert prediction["score"] == pytest.approx(
            likelihoods.max() / likelihoods.sum(), abs=1e-5
        )


def test_learns_language_with_only_long_texts(spark):
    docs = table(
        spark,
        [(1, "1 " * 400 + prose(0, 500, "bb"), "bb"), (2, prose(0, 500), "aa")],
        LABELLED_SCHEMA,
    )
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs, max_chars=300)
    )
    assert collect_sorted_rows(predictions.select("doc_id", "lang_pred")) == [
        (1, "bb"),
        (2, "aa"),
    ]


def test_edge_case_rows(spark, model):
    mixed_language_text = f"{prose(1, 20_000, 'aa')} {prose(1, 60_000, 'dd')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — €?"),
        (4, mixed_language_text),
        (None, "привет мира"),
        *[(5, "ungein berkeit")] * 2,
    ]
    docs = with_clashing_columns(table(spark, rows))
    predictions = language.identify_languages(docs, model).collect()
    assert sorted((row.doc_id or 0, row.lang_pred) for row in predictions) == list(
        zip(
            [0, 1, 2, 3, 4, 5, 5],
            ["cc", "und", "und", "und", "dd", "bb", "bb"],
            strict=True,
        )
    )
    assert all(
        (row.score == 0) == row.ambiguous == (row.lang_pred == "und")
        for row in predictions
    )
    identified_df = language.filter_identified_languages(docs, model)
    assert collect_sorted_rows(identified_df) == collect_sorted_rows(
        docs.where("doc_id IS NULL OR doc_id > 3")
    )


def test_empty_and_single_language_inputs(spark, model):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    single_lang_df = table(spark, [(1, "kalo", "aa")], LABELLED_SCHEMA)
    assert language.identify_languages(empty_df, model).collect() == []
    assert collect_sorted_rows(
        language.identify_languages(
            single_lang_df, language.fit_language_model(empty_df)
        )
    ) == [(1, "und", 0.0, True)]
    assert collect_sorted_rows(
        language.identify_languages(
            single_lang_df, language.fit_language_model(single_lang_df)
        )
    ) == [(1, "aa", 1.0, False)]


def test_held_out_accuracy(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).toPandas()
    held_out_df = predictions.merge(
        pd.read_parquet(f"{data_dir}/documents.parquet")
    ).query("held_out")
    assert (
        len(held_out_df) > len(predictions) / 4
        and (held_out_df.lang == held_out_df.lang_pred).mean() > 0.98
    )
    assert predictions.score.between(0, 1).all()
