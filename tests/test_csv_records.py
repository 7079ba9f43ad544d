"""Test multiline CSV records. The files are synthetic, and some are intentionally malformed."""

import csv
import random
import re
from pathlib import Path

import pandas as pd
import pytest

from exitcast import FEATURES, MissingColumnsError, cli, runtime
from exitcast.errors import MalformedRecordsError
from exitcast.functions.csv_text import FIELD
from exitcast.plans.file_scoring import run_file_scoring
from exitcast.runtime import create_local_df
from exitcast.sources import exports
from exitcast.sources.csv_files import infer_schema, scan_csv, write_csv
from exitcast.sources.records import open_records
from tests.support import awkward
from tests.test_exports import write_exports
from tests.test_lost_executors import simulate_executor_loss

RECORD_PATTERN = re.compile(
    rf"({FIELD}(?:,{FIELD})*+\r?)(?:\n|\Z)".replace('[^",]', '[^",\n]')
)
TEXTS = [
    "two\nlines",
    "\n",
    "a\r\nb\r",
    ' "quoted", ',
    '"\n"',
    "1,2\n3,4\n",
    "\\",
    "#é😀\u2028\0",
    "\n\n,\n",
    " ",
]


def reference_records(text: str) -> list[tuple[int, str]]:
    """Parse records sequentially, falling back to a single line when the quoting is invalid."""
    records, offset, line_no = [], 0, 1
    while offset < len(text):
        match = RECORD_PATTERN.match(text, offset) or re.compile(r"([^\n]*)\n?").match(
            text, offset
        )
        records.append((line_no, match[1].removesuffix("\r")))
        offset = match.end()
        line_no = line_no + match[0].count("\n")
    return [record for record in records if record[1]]


@pytest.fixture
def small_splits(setting):
    setting("spark.sql.files.maxPartitionBytes", "600")
    setting("spark.sql.files.openCostInBytes", "1")


@pytest.mark.parametrize("max_broadcast_rows", [-1, 1_000])
def test_partitioned_read_matches_sequential_parser(
    spark, tmp_path, small_splits, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(max_broadcast_rows)
    files = {
        "noise": "".join(
            rng.choices(['"', '""', ",", "\n", "\r\n", "a", ',"', '",'], k=4_000)
        ),
        "flips": '1,"\n",2\n' * 300 + '"\n' * 701 + 'x,"y"\n',
        "long": 'a,"b\n' + "1,2\n" * 900 + 'c"\nd,e',
        "unclosed": 'a,"b\n' + "1,2\n" * 500 + 'c,"d\ne"\nf,"g\n' + "3,4\n" * 400,
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    with open_records(spark, str(tmp_path)) as records:
        simulate_executor_loss(spark)
        actual = sorted(
            (Path(file_id).name, line_no, text)
            for file_id, line_no, text in records.collect()
        )
    assert actual == [
        (name, *record)
        for name in sorted(files)
        for record in reference_records(files[name])
    ]


def test_round_trip_preserves_special_characters(
    spark, tmp_path, small_splits, is_anything_cached
):
    rows = [
        (first, i, last)
        for i in range(3)
        for first in [*TEXTS, None]
        for last in [*TEXTS, None]
    ]
    input_df = create_local_df(
        spark, rows, "first string, `a.b` int, `last one` string"
    )
    write_csv(input_df, str(tmp_path / "csv"))
    for schema in (input_df.schema, None):
        actual = scan_csv(spark, str(tmp_path / "csv"), schema)
        assert actual.dtypes == input_df.dtypes and sorted(
            map(tuple, actual.collect()), key=repr
        ) == sorted(rows, key=repr)
    assert not is_anything_cached()


def test_schema_inference_handles_quoted_newlines(spark, tmp_path):
    lines = [
        "id,note,amount,day",
        '1,"first\nsecond,x,y",1e100,2020-01-31',
        "cut,off",
        '2,"",3,',
    ]
    schema_df = infer_schema(
        spark, write_exports(tmp_path / "in", {"a.csv": lines}, "\r\n")
    )
    assert [row.data_type for row in schema_df.collect()] == [
        "int",
        "string",
        "double",
        "date",
    ]


def test_malformed_records_raise_or_are_quarantined(spark, tmp_path):
    lines = [
        "id,note",
        "1,fine",
        '2,"cut off',
        "3,fine",
        '4,"two\nlines"',
        "5,too,wide",
        "6",
        "",
        "x,word",
        '8,a"b',
    ]
    input_dir = write_exports(
        tmp_path / "in", {"a.csv": lines, "b.csv": ["", "9,headless"]}
    )
    with pytest.raises(
        MalformedRecordsError, match=r"line 3 of .*a\.csv is broken: bad_quoting"
    ):
        scan_csv(spark, input_dir)
    valid_df = scan_csv(
        spark, input_dir, "id int, note string", str(tmp_path / "aside")
    )
    assert sorted(valid_df.collect()) == [(1, "fine"), (3, "fine"), (4, "two\nlines")]
    assert sorted(
        pd.read_parquet(tmp_path / "aside").drop(columns="file_id").values.tolist()
    ) == [
        [2, "9,headless", "no_header"],
        [3, '2,"cut off', "bad_quoting"],
        [7, "5,too,wide", "wrong_width"],
        [8, "6", "wrong_width"],
        [10, "x,word", "bad_value"],
        [11, '8,a"b', "bad_quoting"],
    ]


def test_columns_are_matched_by_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "MAX_BROADCAST_ROWS", 1)
    files = {
        "a.csv": ["\ufeffId,name,,x,x", "1,one,a,b,c"],
        "b.csv": ['more, NAME ,"id"', "true,two,2"],
        "c.csv": [],
    }
    input_dir = write_exports(tmp_path / "in", files)
    actual = scan_csv(spark, input_dir)
    assert actual.columns == ["Id", "name", "_c2", "x3", "x4", "more"]
    assert sorted(actual.collect()) == [
        (1, "one", "a", "b", "c", None),
        (2, "two", None, None, None, True),
    ]
    with pytest.raises(
        MissingColumnsError, match=r"a\.csv lacks or repeats the columns more, x"
    ):
        scan_csv(spark, input_dir, "id int, more boolean, x string")


def make_company_csv_lines(columns, rows) -> list[str]:
    def quote_field(value) -> str:
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    return [
        ",".join(columns),
        *(",".join(quote_field(row[name.lower()]) for name in columns) for row in rows),
    ]


def test_file_scoring_preserves_input_columns_and_adds_live_scores(
    spark, data_dir, tmp_path
):
    rng = random.Random(0)
    rows = [
        awkward.make_clean_state(rng)
        | {"note": text, "prediction": "mine", "zip": "007"}
        for text in TEXTS
    ]
    invalid_rows = [
        rows[0] | {"milestones": value} for value in (None, "NaN", "1e999", "1,5", "7d")
    ]
    files = {
        "a.csv": [
            *make_company_csv_lines(
                ["note", "Prediction", *FEATURES], rows + invalid_rows
            ),
            '"cut off',
        ],
        "b.csv": make_company_csv_lines(
            [*map(str.upper, FEATURES[::-1]), "zip", "NOTE"], rows
        ),
    }
    input_dir = write_exports(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    cli.main(["score-files", f"{input_dir}/b.csv", data_dir, str(output_dir)])
    scores = run_file_scoring(spark, input_dir, data_dir, str(output_dir)).toPandas()

    n_live = (pd.read_parquet(f"{data_dir}/saved_models.parquet").stage == "live").sum()
    input_columns = ["note", "input_Prediction", *FEATURES, "zip"]
    assert list(scores) == [
        *input_columns,
        "model_id",
        "model",
        "probability",
        "prediction",
    ]
    by_company = scores.groupby(["model_id", "note"]).probability
    assert (
        by_company.size().tolist() == [2] * n_live * len(TEXTS)
        and (by_company.nunique() == 1).all()
    )
    output_rows = [
        row
        for file in (output_dir / "scores").glob("*.csv")
        for row in csv.DictReader(file.open(newline=""))
    ]
    assert sorted(
        (row["note"], row["zip"], float(row["probability"])) for row in output_rows
    ) == sorted(
        zip(scores.note, scores["zip"].fillna(""), scores.probability, strict=True)
    )
    assert set(scores.note) == set(TEXTS) and set(scores["zip"].dropna()) == {"007"}
    reason_counts = (
        pd.read_parquet(output_dir / "set_aside").reason.value_counts().to_dict()
    )
    assert reason_counts == {"bad_feature": 4, "missing_feature": 1, "bad_quoting": 1}
    with pytest.raises(FileExistsError):
        run_file_scoring(spark, str(output_dir / "scores"), data_dir, str(output_dir))


def test_file_scoring_raises_on_missing_feature_column(spark, data_dir, tmp_path):
    input_dir = write_exports(
        tmp_path / "in",
        {"a.csv": [",".join(FEATURES)], "b.csv": [",".join(FEATURES[:-1])]},
    )
    with pytest.raises(
        MissingColumnsError, match=r"b\.csv lacks or repeats the columns is_top500"
    ):
        run_file_scoring(spark, input_dir, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
