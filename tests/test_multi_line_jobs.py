"""End-to-end tests on synthetic exports with multi-line descriptions. One export is deliberately malformed."""

import csv
import io

import pandas as pd
import pytest

from exitcast import cli
from exitcast.plans import exports
from exitcast.sources.reports import read_report
from exitcast.spec import LEADING_COLUMNS
from tests.support import awkward
from tests.test_exports import collect_metrics, make_valid_lines, write_exports

N_COMPANIES = 200
DESCRIPTION_INDEX = LEADING_COLUMNS.index("description")
# The last description contains a line that would parse as a valid company record on its own.
DESCRIPTIONS = [
    "two\nlines",
    'a "b"\r\n\r\nc,',
    "plain",
    "\n" + ",".join(["1"] * 40) + "\n",
]


def record(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


@pytest.fixture
def companies() -> list[list[str]]:
    rows = enumerate(csv.reader(make_valid_lines(N_COMPANIES)))
    return [
        [
            *row[:DESCRIPTION_INDEX],
            DESCRIPTIONS[i % len(DESCRIPTIONS)],
            *row[DESCRIPTION_INDEX + 1 :],
        ]
        for i, row in rows
    ]


@pytest.fixture
def folder(tmp_path, setting, companies) -> str:
    """Write one file spanning several input splits, with its first record truncated inside a quoted field."""
    setting("spark.sql.files.maxPartitionBytes", "8000")
    return write_exports(
        tmp_path / "in",
        {"a.csv": [awkward.HEADER, '1,2,"cut off', *map(record, companies)]},
        "\r\n",
    )


def test_load_preserves_line_breaks_and_numbers_records_by_first_line(
    tmp_path, folder, is_anything_cached
):
    cli.main(["load", folder, str(tmp_path / "out"), "--multi-line"])
    loaded = pd.read_parquet(tmp_path / "out" / "companies").sort_values("line_no")
    assert loaded.description.tolist() == DESCRIPTIONS * (
        N_COMPANIES // len(DESCRIPTIONS)
    )
    assert loaded.startup_id.tolist() == list(range(N_COMPANIES)) and loaded.line_no[
        :5
    ].tolist() == [3, 5, 8, 9, 12]
    quarantine = pd.read_parquet(tmp_path / "out" / "quarantine").drop(
        columns="file_id"
    )
    assert quarantine.values.tolist() == [[2, '1,2,"cut off', "malformed"]]
    assert not is_anything_cached()


def test_report_is_unaffected_by_line_breaks_and_column_order(
    spark, tmp_path, companies
):
    header = awkward.HEADER.split(",")
    reordered = (
        [*row[: DESCRIPTION_INDEX + 1], *row[:DESCRIPTION_INDEX:-1]]
        for row in [header, *companies[150:]]
    )
    files = {
        "a.csv": map(record, [header, *companies[:150]]),
        "b.csv": map(record, reordered),
    }
    cli.main(
        [
            "tree-report",
            write_exports(tmp_path / "in", files),
            str(tmp_path / "report"),
            "--multi-line",
        ]
    )
    actual = collect_metrics(read_report(spark, str(tmp_path / "report")))

    baseline_dir = write_exports(
        tmp_path / "plain", {"a.csv": [awkward.HEADER, *make_valid_lines(N_COMPANIES)]}
    )
    expected = collect_metrics(
        exports.run_tree_report(spark, baseline_dir, str(tmp_path / "expected"))
    )
    assert {key: actual[key] for key in expected} == pytest.approx(expected)
    assert (actual["tree", "rows", "all"], actual["run", "lines_set_aside", "all"]) == (
        N_COMPANIES,
        0,
    )


@pytest.mark.parametrize(
    ("job", "table"), [("explore", "set_aside"), ("select-model", "set_aside_lines")]
)
def test_only_malformed_record_is_quarantined(
    tmp_path, folder, is_anything_cached, job, table
):
    cli.main([job, folder, str(tmp_path / "out"), "--multi-line", "--seed", "1"])
    assert pd.read_parquet(tmp_path / "out" / table).line_no.tolist() == [2]
    assert not is_anything_cached()
