"""Check that the CLI dispatches commands to their jobs. The CSV export written here is synthetic."""

from pathlib import Path

import pandas as pd
import pytest

from exitcast import cli
from tests.support import awkward
from tests.test_exports import make_valid_lines, write_exports


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.get_query_registry()) and all(
        len(line.split()) > 4 for line in lines
    )


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in cli.get_query_registry() if f"`{name}`" not in readme
    ] == []


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "tree-report" in capsys.readouterr().out


def test_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "class_balance", awkward_dir, "--output", str(tmp_path / "balance")]
    )
    assert pd.read_parquet(tmp_path / "balance").share.sum() == pytest.approx(1)


def test_report_uses_seed_option(spark, data_dir, tmp_path):
    cli.main(
        [
            "tree-report",
            f"{data_dir}/csv_lines.parquet",
            str(tmp_path / "report"),
            "--seed",
            "332709451",
        ]
    )
    assert (
        "run/seed/all,332709451"
        in next((tmp_path / "report").glob("part-*")).read_text().splitlines()
    )


@pytest.mark.parametrize(("options", "n_rows"), [([], 100), (["--infer-types"], 147)])
def test_infer_types_option_accepts_more_numeric_formats(
    spark, tmp_path, options, n_rows
):
    edge_case_lines = make_valid_lines(40, funding_total_usd="1.5E7", acq_closed="1.0")
    edge_case_lines += [
        *make_valid_lines(4, funding_total_usd="1e100"),
        *make_valid_lines(3, funding_total_usd='"0.001e+310"'),
    ]
    edge_case_lines += [
        *make_valid_lines(2, funding_total_usd="1e309"),
        *make_valid_lines(1, funding_total_usd="-" + "9" * 400),
    ]
    input_dir = write_exports(
        tmp_path / "in",
        {"a.csv": [awkward.HEADER, *make_valid_lines(100), *edge_case_lines]},
    )
    cli.main(["tree-report", input_dir, str(tmp_path / "report"), *options])
    assert (
        f"tree/rows/all,{n_rows}"
        in next((tmp_path / "report").glob("part-*")).read_text().splitlines()
    )


def test_invalid_input_exits_with_error_message(spark, data_dir, tmp_path):
    with pytest.raises(SystemExit, match="lacks the columns firm_id"):
        cli.main(
            [
                "tree-report",
                f"{data_dir}/csv_lines.parquet",
                str(tmp_path / "report"),
                "--key",
                "firm_id",
            ]
        )


def test_max_files_option_limits_micro_batch_size(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "latest-scores",
            f"{awkward_dir}/predictions.parquet",
            str(tmp_path),
            "--max-files",
            "2",
        ]
    )
    assert len(list((tmp_path / "latest_scores" / "changes").iterdir())) == 2
