"""Tests for model selection on exports with arbitrary column layouts. All exports written here are synthetic."""

import csv
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from exitcast import FEATURES, MissingClassError, ModelSpec
from exitcast.plans import selection
from exitcast.runtime import create_local_df
from exitcast.sources import exports, loose_exports
from exitcast.sources.exports import get_header_lines
from exitcast.sources.registry import read_registry
from exitcast.sources.reports import read_report
from tests.support.brute_force import fit_logistic
from tests.test_exports import collect_metrics, write_exports

SPEC = ModelSpec(key=None, label="won", features=("a", "b"))
NAMES = [*SPEC.features, SPEC.label]


def validate_files(spark, files: list[list[str]]) -> list[tuple]:
    rows = [
        (file_id, line_no, text)
        for file_id, texts in enumerate(files)
        for line_no, text in enumerate(texts, start=1)
    ]
    lines = create_local_df(
        spark, rows, "file_id bigint, line_no bigint, line_text string"
    )
    parsed = loose_exports.parse_labelled_lines(
        lines, loose_exports.infer_file_layouts(get_header_lines(lines), NAMES), 2
    )
    return [row[-3:] for row in sorted(parsed.where("line_no > 1").collect())]


def test_parses_any_decimal_notation_and_flags_invalid_lines(spark):
    valid = {
        "x,1.5E7,+2,1.0": ([1.5e7, 2.0], 1.0),
        '"a, ""b""", .5 ,"-3.",-0': ([0.5, -3.0], 0.0),
        ",1e-400,1e+300,0.1e1": ([0.0, 1e300], 1.0),
    }
    invalid = {
        **dict.fromkeys(
            ["", "x,1,2", "x,1,2,1,", '"x,1,2,1', 'x"y,1,2,1'], "malformed"
        ),
        **{
            f"x,{value},2,1": "bad_value"
            for value in ("", "NaN", "Infinity", "-1e999", "1d", "0x1", '"1,2"', "1 2")
        },
        "x,1,2,": "bad_value",
        "x,1,2,2": "bad_label",
    }
    expected = [
        *(("ok", *values) for values in valid.values()),
        *((status, None, None) for status in invalid.values()),
    ]
    assert validate_files(spark, [["id,a,b,won", *valid, *invalid]]) == expected


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_parses_each_file_using_its_own_header(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(exports, "MAX_BROADCAST_ROWS", broadcast_rows)
    valid = [["a,b,won", "3,4,1"], ['WON,id,"B",id,A', "1,x,4,y,3"]]
    invalid = [
        [header, "1,1,1,1"] for header in ("a,b,won,A", "a,c,won,d", "", 'a,b,won,"d')
    ]
    assert (
        validate_files(spark, valid + invalid)
        == [("ok", [3.0, 4.0], 1.0)] * 2 + [("bad_header", None, None)] * 4
    )


def test_file_with_missing_header_line_is_quarantined(spark):
    rows = [(1, 1, "a,b,won"), (2, 1, "a,a,won"), (3, 2, "1,2,1"), (3, 3, "1,2,0")]
    lines = create_local_df(
        spark, rows, "file_id bigint, line_no bigint, line_text string"
    )
    layouts = loose_exports.infer_file_layouts(get_header_lines(lines), NAMES)
    invalid_files = loose_exports.find_invalid_files(
        loose_exports.parse_labelled_lines(lines, layouts, 2), layouts
    )
    assert sorted(invalid_files.collect()) == [
        (2, 1, "a,a,won", ["b"], ["a"]),
        (3, 2, None, None, None),
    ]


def test_selection_saves_best_model_and_is_reproducible(spark, tmp_path, setting):
    rng = random.Random(0)
    points = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(900)]
    files = {
        "first.csv": [
            "a,b,won",
            *(f"{a},{b},{int(a > b)}" for a, b in points[:500]),
            "1,n/a,0",
        ],
        "second.csv": [
            "Won,note,B,A",
            *(f"{float(a > b)},x,{b:e},{a:e}" for a, b in points[500:]),
        ],
        "other.csv": ["a,won", "1,1"],
    }
    output_dir = tmp_path / "out"
    first = selection.run_model_selection(
        spark, write_exports(tmp_path / "in", files), str(output_dir), spec=SPEC
    ).collect()
    # Rerun on the same files from another directory, with different input splits.
    setting("spark.sql.files.maxPartitionBytes", "12000")
    rerun = selection.run_model_selection(
        spark, write_exports(tmp_path / "copy", files), str(output_dir), spec=SPEC
    ).collect()

    tree, logistic = rerun
    assert [row[:3] for row in first] == [row[:3] for row in rerun] and first[
        1
    ] == logistic
    assert (tree.n_rows, tree.is_chosen, tree.test_accuracy, logistic.is_chosen) == (
        900,
        False,
        None,
        True,
    )
    assert logistic.test_accuracy > 0.97
    report = collect_metrics(read_report(spark, str(output_dir / "report")))
    assert report["logistic", "test_accuracy", "all"] == logistic.test_accuracy
    assert [
        report["run", metric, "all"]
        for metric in ("seed", "files_set_aside", "lines_set_aside")
    ] == [99, 1, 2]
    quarantine = pd.read_parquet(output_dir / "set_aside_lines")[["line_no", "reason"]]
    assert sorted(quarantine.itertuples(index=False)) == [
        (2, "bad_header"),
        (502, "bad_value"),
    ]
    saved_models = read_registry(spark, str(output_dir / "model")).saved_models
    assert saved_models.select("model", "features").collect() == [
        ("logistic", ["a", "b"])
    ]


def test_cv_tie_selects_tree_regardless_of_test_accuracy(spark):
    parity = F.col("id") % 2
    examples = spark.range(200, numPartitions=1).select(
        F.when(F.col("id") < 140, "train").otherwise("test").alias("split"),
        F.col("id").cast("int").alias("bucket"),
        F.array(parity.cast("double")).alias("features"),
        F.when(F.col("id") < 140, parity)
        .otherwise(1 - parity)
        .cast("double")
        .alias("label"),
    )
    expected = [
        ("tree", 200, 60, 1.0, True, 0.0),
        ("logistic", 200, 60, 1.0, False, None),
    ]
    assert selection.choose_model(examples)[1].collect() == expected


@pytest.mark.parametrize("n_lines", [0, 40])
def test_rejects_training_set_with_missing_class(spark, tmp_path, n_lines):
    folder = write_exports(
        tmp_path / "in", {"a.csv": ["a,b,won", *["1,2,1"] * n_lines]}
    )
    with pytest.raises(MissingClassError):
        selection.run_model_selection(spark, folder, str(tmp_path / "out"), spec=SPEC)
    assert not (tmp_path / "out" / "report").exists()


def read_valid_values(data_dir: str) -> np.ndarray:
    """Return the features and label of each valid sample line, parsed with Python's csv module."""
    valid_rows = []
    for _, file_lines in (
        pd.read_parquet(f"{data_dir}/csv_lines.parquet")
        .sort_values("line_no")
        .groupby("file_id")
    ):
        header, *lines = file_lines.line_text
        column_names = header.lower().split(",")
        for line in lines:
            try:
                fields = dict(
                    zip(
                        column_names, next(csv.reader([line], strict=True)), strict=True
                    )
                )
                values = [float(fields[name]) for name in (*FEATURES, "acq/closed")]
            except (csv.Error, ValueError):
                continue
            if all(map(math.isfinite, values)) and values[-1] in (0, 1):
                valid_rows.append(values)
    return np.array(valid_rows)


def test_selection_on_sample_data_matches_reference_parser_and_model(spark, data_dir):
    values = read_valid_values(data_dir)
    x, y = values[:, :-1], values[:, -1]
    tree, logistic = selection.select_model_from_csv(spark, data_dir).collect()
    assert tree.n_rows == len(y) and abs(tree.n_test - 0.3 * len(y)) < 5 * math.sqrt(
        0.21 * len(y)
    )
    assert logistic.cv_accuracy == pytest.approx(
        (fit_logistic(x, y)(x) == y).mean(), abs=0.03
    )
    assert (
        tree.is_chosen
        == (tree.cv_accuracy >= logistic.cv_accuracy)
        != logistic.is_chosen
    )
