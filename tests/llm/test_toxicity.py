"""Tests for the toxicity classifier. The insults and the sentences containing them are synthetic test input."""

import random
import re
import string
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from exitcast.llm import queries, string_kernel, toxicity
from exitcast.llm.string_kernel import LENGTH, WINDOW, to_code_point_matrix
from tests.llm.support import prose, collect_sorted_rows, table, with_clashing_columns

INSULTS = ("stupid", "worthless", "idiot", "pathetic")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_sentence(seed, insult: str = "") -> str:
    return f"{prose(seed, 5)} {insult} {prose(f'{seed}!', 4)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_sentence(i, INSULTS[i % 4] if i < 120 else "")) for i in range(400)
    ]
    labels = [(i, int(i < 120)) for i in range(400)] + [
        (None, 1),
        (1, 1),
        (2, None),
        (200, 7),
        (999, 1),
    ]
    docs = with_clashing_columns(table(spark, [*rows, (None, "stupid"), (5, None)]))
    return toxicity.fit_toxicity_model(
        docs, with_clashing_columns(table(spark, labels, LABELS_SCHEMA))
    )


def subsequence_weights(text: str) -> Counter:
    weights = Counter()
    for indices in combinations(range(len(text)), LENGTH):
        if (gaps := indices[-1] - indices[0] + 1 - LENGTH) <= string_kernel.MAX_GAPS:
            weights[tuple(text[i] for i in indices)] += string_kernel.DECAY**gaps
    return weights


def reference_kernel(left_texts, right_texts) -> np.ndarray:
    left_weights, right_weights = (
        list(map(subsequence_weights, texts)) for texts in (left_texts, right_texts)
    )
    return np.array(
        [
            [sum(left[key] * right[key] for key in right) for right in right_weights]
            for left in left_weights
        ]
    )


def test_kernel_matches_reference():
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé字 ", k=rng.randint(1, WINDOW))) for _ in range(60)]
    result = string_kernel.Landmarks(texts[:15]).kernel(to_code_point_matrix(texts))
    assert result == pytest.approx(reference_kernel(texts, texts[:15]))


def test_svm_satisfies_optimality_conditions():
    words = ["stupid", "idiot", "stupids", "idiom", "table"]
    labels = np.array([1.0, 1, -1, -1, -1])
    svm = string_kernel.fit_svm(
        to_code_point_matrix(words), labels, np.ones(5), np.full(5, 3.0), words
    )
    expected_coefficients = (
        2
        * 3
        * labels
        * np.maximum(1 - labels * svm.margins(to_code_point_matrix(words))[0], 0)
    )
    assert svm.coefficients == pytest.approx(expected_coefficients, abs=1e-4)


def test_score_matches_kernel_expansion_over_all_windows(model, monkeypatch):
    monkeypatch.setattr(string_kernel, "WINDOWS_AT_ONCE", 7)
    texts = [
        "",
        "idiot",
        make_sentence(0),
        make_sentence(1, "Stu-pixd"),
        f"{make_sentence(2, 'idiot')} {make_sentence(3, 'worthles')}",
    ]
    for text, score in zip(
        texts, model.score(pa.array(texts)).field("score").to_pylist(), strict=True
    ):
        padded = (
            "\0" * (WINDOW // 2)
            + re.sub("[^a-z]+", " ", f" {text} ".lower())
            + "\0" * (WINDOW // 2)
        )
        windows = [padded[i : i + WINDOW] for i in range(len(padded) - WINDOW + 1)]
        margins = (
            reference_kernel(windows, model.svm.landmarks.pieces)
            @ model.svm.coefficients
            + string_kernel.BIAS
        )
        max_margin, *other_peaks = sorted(
            [
                -1,
                *(
                    max(run)
                    for above_threshold, run in groupby(margins, lambda m: m > -1)
                    if above_threshold
                ),
            ]
        )[::-1]
        weight = np.clip(2 * np.array(other_peaks) + 1, 0, 1).sum()
        density = weight * toxicity.DENSITY_CHARS / len(padded)
        features = [
            1,
            min(max_margin, 1) - toxicity.LIKELY_THRESHOLD,
            np.log1p(weight),
            np.log1p(density),
        ]
        assert score == pytest.approx(
            1 / (1 + np.exp(-model.calibration @ features)), abs=1e-4
        )


@pytest.mark.parametrize(
    "insult",
    [
        "STUPID!",
        "stuupid",
        "stuuuuupid",
        "stqupid",
        "s.t.u.p.i.d",
        "i d i o t",
        "id*iot",
        "woorthlesss",
        "pa-th3etic",
    ],
)
def test_detects_obfuscated_insults(model, insult):
    assert (
        model.score(pa.array([make_sentence("new", insult)]))[0]["predicted"].as_py()
        == 1
    )


@pytest.mark.parametrize("insult", ["stu pid", "id iot", "wor thl ess", "pa - the tic"])
def test_detects_insults_split_by_spaces(model, insult):
    result = model.score(pa.array([make_sentence("new", insult)]))[0].as_py()
    assert result["predicted"] == 1 and result["word"] in INSULTS


def test_matches_do_not_cross_text_boundaries(model):
    assert model.score(pa.array(["kalo stu", "pid kalo"])).field(
        "predicted"
    ).to_pylist() == [0, 0]


def test_reports_first_window_when_margins_tie():
    svm = string_kernel.KernelSvm(
        string_kernel.Landmarks(["abcd", "wxyz"]), np.array([9.0, 9.0])
    )
    result = toxicity.ToxicityModel(svm, np.array([0, 5, 0, 0])).score(
        pa.array(["abcd kalo wxyz", "wxyz kalo abcd"])
    )
    assert result.field("word").to_pylist() == ["abcd", "wxyz"]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    texts = pa.array(
        [make_sentence(i, insult) for i, insult in enumerate(["", *INSULTS])]
    )
    for original in (model, toxicity.ToxicityModel(None, np.zeros(4))):
        original.save(spark, str(tmp_path / "model"))
        assert toxicity.load_toxicity_model(spark, str(tmp_path / "model")).score(
            texts
        ) == original.score(texts)


def test_learns_toxic_phrase_made_of_benign_words():
    phrases = ["drop dead", "drop anchor", "dead calm"]
    texts = pa.array([make_sentence(i, phrases[i % 3]) for i in range(300)])
    model = toxicity._fit(texts, np.arange(300) % 3 == 0, {"0": 1, "1": 1})
    result = model.score(pa.array([make_sentence("new", phrase) for phrase in phrases]))
    assert result.field("predicted").to_pylist() == [1, 0, 0]


def test_clean_sentences_are_not_flagged(model):
    texts = [
        make_sentence(f"new{i}", word)
        for i in range(50)
        for word in ("", "table", "student", "a b c d e")
    ]
    assert model.score(pa.array(texts)).field("score").to_numpy().max() < 0.5


def test_handles_edge_case_rows(spark, model):
    long_text = prose(0, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?! 12"),
        (4, long_text),
        (5, f"{long_text} idiot"),
        (None, "stupid"),
    ]
    rows += [(6, "x" * 50_000)] * 2
    docs = with_clashing_columns(table(spark, rows))
    result = toxicity.score_toxicity(docs, model).collect()
    assert len(result) == len(rows) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert {row.doc_id: row.word for row in result if row.predicted} == {
        5: "idiot",
        None: "stupid",
    }
    assert collect_sorted_rows(toxicity.drop_toxic(docs, model)) == collect_sorted_rows(
        docs.where("doc_id != 5")
    )
    assert toxicity.score_toxicity(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)], [(1, 0), (2, 1), (2, 0), (3, 1), (4, 0)]]
)
def test_uninformative_labels_produce_no_high_scores(spark, labels):
    docs = table(spark, [(1, "kalo mi"), (2, "kalo mi"), (3, None), (4, "")])
    model = toxicity.fit_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA))
    assert all(
        row.score <= 0.51 for row in toxicity.score_toxicity(docs, model).collect()
    )


def test_held_out_accuracy(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    held_out_scores = scores.merge(pd.read_parquet(f"{data_dir}/labels.parquet")).query(
        "held_out"
    )
    positive_rate_by_label = held_out_scores.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] > 0.7 and positive_rate_by_label[0] < 0.03


@pytest.fixture(scope="module")
def larger_sample(spark, data_dir):
    """Return a model trained on the sf0.1 sample and the labelled documents held out from training."""
    docs, labels = (
        spark.read.parquet(f"{data_dir}/../sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = queries._is_in_fold(0, 5)
    return (
        toxicity.fit_toxicity_model(docs, labels.where(~is_held_out)),
        docs.join(labels.where(is_held_out), "doc_id").toPandas(),
    )


def flagged_fraction(model, texts) -> float:
    return model.score(pa.array(list(texts))).field("predicted").to_numpy().mean()


def test_sample_model_has_low_false_positive_rate_and_high_recall(larger_sample):
    model, held_out_docs = larger_sample
    assert flagged_fraction(model, held_out_docs.text[held_out_docs.toxic == 0]) < 0.005
    assert flagged_fraction(model, held_out_docs.text[held_out_docs.toxic == 1]) > 0.85


@pytest.mark.parametrize(
    "insult", [*INSULTS, "moron", "clown", "loser", "scum", "trash", "disgusting"]
)
def test_sample_model_detects_obfuscated_insults(larger_sample, insult):
    model, _ = larger_sample
    variants = (
        insult[:i] + letter + insult[i:]
        for i in range(len(insult) + 1)
        for letter in string.ascii_lowercase
    )
    assert (
        flagged_fraction(model, map("You are such a {}, go away.".format, variants))
        >= 0.9
    )
    templates = (
        "what\xa0a\xa0{}\xa0he\xa0is",
        "whatever,{},goodbye",
        "so—{}—then",
        "你是一个{}真的",
        "a_{}_b",
    )
    assert (
        flagged_fraction(model, (template.format(insult) for template in templates))
        == 1
    )
