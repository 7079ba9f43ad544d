"""Tests for the jobs that read CSV exports. All exports written here are synthetic."""

import math
import random
from pathlib import Path

import pandas as pd
import pytest

from exitcast import FEATURES, MissingClassError, MissingColumnsError, ModelSpec
from exitcast.operators.prepare import drop_leading
from exitcast.plans import exports, workflows
from exitcast.plans.exports_sql import VALIDATED_LINES
from exitcast.runtime import cached, create_local_df
from exitcast.sources.csv_files import infer_schema, scan_csv
from exitcast.sources.exports import DECLARED_LAYOUT, build_line_numberer, read_lines
from exitcast.sources.headers import align_to_layout, infer_layout
from exitcast.sources.reports import read_report
from tests.support import awkward, brute_force
from tests.support.compare import run_sql
from tests.test_lost_executors import simulate_executor_loss


def collect_metrics(report_df) -> dict:
    rows = report_df.collect()
    assert len({row[:3] for row in rows}) == len(rows)
    return {(model, metric, item): value for model, metric, item, value in rows}


def write_exports(
    folder: Path, files: dict[str, list[str]], line_ending: str = "\n"
) -> str:
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(folder)


def make_valid_lines(n: int, **overrides) -> list[str]:
    rng = random.Random(n)
    return [
        awkward.make_csv_line(key, awkward.make_clean_state(rng) | overrides)
        for key in range(n)
    ]


@pytest.fixture(scope="module")
def known(data_dir):
    query = f"SELECT fields[2] AS startup_id, fields[10:] AS x FROM {VALIDATED_LINES} WHERE status = 'ok'"
    lines = run_sql(data_dir, query)
    pdf = pd.DataFrame(
        lines["x"].to_pylist(), columns=[*FEATURES, "acq_closed"]
    ).astype(float)
    return brute_force.build_examples(
        pdf.assign(startup_id=lines["startup_id"].to_pylist())
    )


def assert_valid_report(
    report: dict, model_type: str, examples, tolerance: float
) -> tuple:
    """Check the confusion counts against the test set and the accuracy against the reference model."""
    tn, fp, fn, tp = (
        report[model_type, "confusion", cell] for cell in ("0:0", "0:1", "1:0", "1:1")
    )
    assert (tn + fp + fn + tp, fn + tp) == (examples.test.n, examples.test.y.sum())
    assert report[model_type, "accuracy", "all"] == (tn + tp) / examples.test.n
    reference_accuracy = brute_force.accuracy(
        brute_force.fit_reference_model(model_type, examples.train), examples.test
    )
    assert (tn + tp) / examples.test.n >= reference_accuracy - tolerance
    return tn, fp, fn, tp


def test_tree_report(spark, data_dir, known):
    report = collect_metrics(exports.decision_tree_report(spark, data_dir))
    tn, fp, fn, tp = assert_valid_report(
        report, "tree", known, 0.01 + 2 / math.sqrt(known.test.n)
    )
    assert len(report) == 3 + 4 + 5 + 30
    assert [report["tree", "rows", split] for split in ("train", "test", "all")] == [
        known.train.n,
        known.test.n,
        known.n,
    ]
    assert [report["tree", "precision", label] for label in "01"] == [
        tn / (tn + fn),
        tp / (tp + fp),
    ]
    assert [report["tree", "recall", label] for label in "01"] == [
        tn / (tn + fp),
        tp / (tp + fn),
    ]
    assert sum(
        report["tree", "importance", name] for name in FEATURES
    ) == pytest.approx(1)


def test_logistic_report(spark, data_dir, known):
    report = collect_metrics(exports.logistic_regression_report(spark, data_dir))
    tolerance = 0.01 + 1 / math.sqrt(known.test.n)
    assert_valid_report(report, "logistic", known, tolerance)
    assert (
        len(report) == 3 + 4 + 4 + 5 and report["logistic", "iterations", "all"] <= 10
    )
    reference_model = brute_force.fit_logistic(known.train.x, known.train.y)
    for metric, split in (("train_auc", known.train), ("test_auc", known.test)):
        expected_auc = brute_force.auc(reference_model.margins(split.x), split.y)
        assert report["logistic", metric, "all"] == pytest.approx(
            expected_auc, abs=0.01
        )


def test_exploration_compares_models_on_same_split_and_writes_tables(
    spark, data_dir, known, tmp_path
):
    report = collect_metrics(
        exports.run_exploration(
            spark, f"{data_dir}/csv_lines.parquet", str(tmp_path), seed=99
        )
    )
    assert len(report) == 5 + 2 * 6 + 30 + 1
    assert (report["data", "rows", "train"], report["data", "class_rows", "1"]) == (
        known.train.n,
        known.y.sum(),
    )
    for model_type in ("tree", "logistic"):
        assert_valid_report(
            report, model_type, known, 0.01 + 2 / math.sqrt(known.test.n)
        )

    assert pd.read_parquet(tmp_path / "columns").name.tolist() == [
        *FEATURES,
        "acq_closed",
    ]
    assert sorted(pd.read_parquet(tmp_path / "profile").column_name) == sorted(
        [*FEATURES, "acq_closed"]
    )
    previews = [
        pd.read_parquet(tmp_path / f"preview_{name}")
        for name in ("examples", "tree", "logistic")
    ]
    assert [len(preview) for preview in previews] == [20, 20, 20]
    assert previews[1].line_no.tolist() == previews[2].line_no.tolist()
    assert (
        report.items()
        <= collect_metrics(read_report(spark, str(tmp_path / "report"))).items()
    )


def test_report_job_counts_quarantined_lines_and_overwrites_report(spark, tmp_path):
    invalid = ["", "cut,off", awkward.HEADER, *make_valid_lines(2, acq_closed=None)]
    files = {
        "a.csv": [awkward.HEADER, *make_valid_lines(200)],
        "b.csv": [awkward.HEADER, *invalid],
        "c.csv": ["", "x"],
    }
    folder = write_exports(tmp_path / "in", files, "\r\n")
    path = str(tmp_path / "report")
    exports.run_logistic_report(spark, folder, path, seed=1)
    returned = collect_metrics(exports.run_tree_report(spark, folder, path))

    written = collect_metrics(read_report(spark, path))
    assert {key: value for key, value in written.items() if key[0] != "run"} == returned
    assert (written["tree", "rows", "all"], written["run", "seed", "all"]) == (200, 99)
    assert (
        written["run", "lines_set_aside", "all"]
        == len(pd.read_parquet(f"{path}-set-aside"))
        == 6
    )
    assert written["run", "elapsed_seconds", "all"] > 0
    assert (
        "tree/rows/all,200"
        in next(Path(path).glob("part-*.csv")).read_text().splitlines()
    )


def test_generated_seed_is_recorded_and_reproduces_run(spark, tmp_path):
    folder = write_exports(
        tmp_path / "in", {"a.csv": [awkward.HEADER, *make_valid_lines(200)]}
    )
    first = collect_metrics(
        exports.run_logistic_report(spark, folder, str(tmp_path / "report"))
    )
    seed = int(
        collect_metrics(read_report(spark, str(tmp_path / "report")))[
            "run", "seed", "all"
        ]
    )
    assert collect_metrics(
        exports.run_logistic_report(spark, folder, str(tmp_path / "again"), seed)
    ) == pytest.approx(first)


def test_resolves_columns_by_name_without_key_column(spark, tmp_path):
    def reorder_fields(line: str) -> str:
        return ",".join(
            ["", "milestones", *"cdefghi", "c", *reversed(line.split(",")[9:])]
        )

    folder = write_exports(
        tmp_path / "in",
        {"a.csv": list(map(reorder_fields, [awkward.HEADER, *make_valid_lines(400)]))},
    )
    spec = ModelSpec(
        key=None,
        label="acq/closed",
        features=("is_CA", "funding_total_usd", "milestones"),
    )
    report = collect_metrics(
        exports.run_exploration(spark, folder, str(tmp_path / "out"), 1, spec)
    )
    assert (
        report["data", "rows", "all"] == 400
        and report["tree", "importance", "milestones"] > 0.5
    )
    text_profile = pd.read_parquet(tmp_path / "out" / "text_profile").values.tolist()
    assert len(text_profile) == 1 + 27 and text_profile[0] == ["c", 400, 0, "c", "c"]


def test_report_with_inferred_schema_matches_strict_parsing(spark, tmp_path):
    folder = write_exports(
        tmp_path / "in", {"a.csv": [awkward.HEADER, *make_valid_lines(400)]}
    )
    df = drop_leading(scan_csv(spark, folder), keep=["startup_id"])
    inferred = collect_metrics(workflows.tree_report(df, ModelSpec(label="acq/closed")))
    assert inferred == pytest.approx(
        collect_metrics(
            exports.run_tree_report(spark, folder, str(tmp_path / "report"))
        )
    )


def test_fails_fast_when_report_path_contains_other_files(spark, tmp_path):
    folder = write_exports(
        tmp_path / "in", {"a.csv": [awkward.HEADER, *make_valid_lines(5)]}
    )
    with pytest.raises(FileExistsError):
        exports.run_tree_report(spark, folder, folder)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


@pytest.mark.parametrize(
    "other_files", [{}, {"b.csv": [awkward.HEADER, *make_valid_lines(50)]}]
)
def test_rejects_header_with_missing_feature(spark, tmp_path, other_files):
    files = {
        "a.csv": [
            awkward.HEADER.replace(",milestones,", ",steps,"),
            *make_valid_lines(50),
        ],
        **other_files,
    }
    with pytest.raises(MissingColumnsError, match="milestones"):
        exports.run_tree_report(
            spark, write_exports(tmp_path / "in", files), str(tmp_path / "report")
        )


def test_allows_header_differences_that_do_not_affect_model_inputs(spark, tmp_path):
    header = awkward.HEADER
    headers = [
        header.replace("city", "town"),
        f"{header},",
        header[:-30],
        header.upper(),
    ]
    folder = write_exports(
        tmp_path / "in",
        {f"{i}.csv": [line, *make_valid_lines(50)] for i, line in enumerate(headers)},
    )
    assert (
        collect_metrics(
            exports.run_tree_report(spark, folder, str(tmp_path / "report"))
        )["tree", "rows", "all"]
        == 200
    )
    assert (
        collect_metrics(read_report(spark, str(tmp_path / "report")))[
            "run", "lines_set_aside", "all"
        ]
        == 0
    )


def test_infer_layout_ignores_many_renamed_or_truncated_headers(spark):
    quoted = ",".join(f'"{name}"' for name in awkward.HEADER.split(","))
    truncated = [
        header[:length]
        for header in (awkward.HEADER, quoted)
        for length in range(len(header) + 1)
    ]
    renamed = [awkward.HEADER.replace("city", f"place {i}") for i in range(1_500)]
    lines = [*truncated, *renamed, f"{awkward.HEADER},more"]
    headers = create_local_df(spark, enumerate(lines), "file_id int, line_text string")
    assert infer_layout(headers) == DECLARED_LAYOUT


def test_align_to_layout_is_noop_for_compatible_headers(spark):
    lines = [
        awkward.HEADER,
        awkward.HEADER.replace("startup_id", "id").replace(",", " , "),
        "cut,off",
    ]
    headers = create_local_df(spark, enumerate(lines), "file_id int, line_text string")
    assert align_to_layout(headers, headers, infer_layout(headers)) is headers


@pytest.mark.parametrize(
    "header", [awkward.HEADER[:-3], awkward.HEADER.replace("acq/closed", "milestones")]
)
def test_rejects_full_width_header_with_missing_label(spark, header):
    headers = create_local_df(
        spark,
        enumerate([awkward.HEADER, awkward.HEADER, header]),
        "file_id int, line_text string",
    )
    with pytest.raises(
        MissingColumnsError, match="file 2 lacks the columns .*acq_closed"
    ):
        align_to_layout(headers, headers, infer_layout(headers))


@pytest.mark.parametrize("n_reversed", [1, 3])
def test_supports_different_column_order_per_file(spark, tmp_path, n_reversed):
    def reverse_fields(line: str) -> str:
        fields = line.split(",")
        return ",".join([*fields[8::-1], *fields[:8:-1]])

    lines = make_valid_lines(600)
    invalid_line = reverse_fields(make_valid_lines(1, milestones="n/a")[0])
    parts = [[awkward.HEADER, *lines[i::6]] for i in range(6)]
    parts[:n_reversed] = [
        [*map(reverse_fields, part), invalid_line] for part in parts[:n_reversed]
    ]
    parts[4][0], parts[5][0] = (
        awkward.HEADER.replace("startup_id", "").upper().replace(",", ", "),
        "cut,off",
    )
    mixed_dir = write_exports(
        tmp_path / "mixed", {f"{i}.csv": part for i, part in enumerate(parts)}
    )
    baseline_dir = write_exports(
        tmp_path / "plain", {"a.csv": [awkward.HEADER, *lines]}
    )

    expected = collect_metrics(
        exports.run_tree_report(spark, baseline_dir, str(tmp_path / "expected"))
    )
    assert collect_metrics(
        exports.run_tree_report(spark, mixed_dir, str(tmp_path / "report"))
    ) == pytest.approx(expected)
    assert (
        pd.read_parquet(tmp_path / "report-set-aside").line_text.tolist()
        == [invalid_line] * n_reversed
    )


def test_rejects_single_class_exports(spark, tmp_path):
    folder = write_exports(
        tmp_path / "in",
        {"a.csv": [awkward.HEADER, *make_valid_lines(50, acq_closed=1)]},
    )
    with pytest.raises(MissingClassError):
        exports.run_tree_report(spark, folder, str(tmp_path / "report"))


def test_line_numbers_are_stable_across_input_splits(spark, tmp_path, setting):
    files = {
        "a b.csv": [f"line {i}" if i % 7 else "" for i in range(3_000)],
        "c.csv": ["only"],
    }
    folder = write_exports(tmp_path / "in", files)
    setting("spark.sql.files.maxPartitionBytes", "4096")
    setting("spark.sql.files.openCostInBytes", "1")
    with cached(read_lines(spark, folder), fill=True) as lines:
        assert lines.select("split_start").distinct().count() > 5
        numbered_df = build_line_numberer(lines)(lines).select(
            "file_id", "line_no", "line_text"
        )
        # Simulate executor churn: drop the cache and make a fresh scan use different input splits.
        simulate_executor_loss(spark)
        setting("spark.sql.files.maxPartitionBytes", "10000")
        actual = sorted(
            (file_id[-5:], line_no, text)
            for file_id, line_no, text in numbered_df.collect()
        )
    assert actual == [
        (name[-5:], i, text)
        for name, texts in files.items()
        for i, text in enumerate(texts, start=1)
    ]


def test_load_is_idempotent_and_reports_unexpected_headers(spark, tmp_path):
    renamed_header = awkward.HEADER.replace("city", "town")
    files = {
        "a.csv": [awkward.HEADER, *make_valid_lines(20), "", "short"],
        "b.csv": [renamed_header, *make_valid_lines(5, milestones=None)],
    }
    folder = write_exports(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    exports.load_exports(spark, folder, str(output_dir))
    (output_dir / "companies" / "_temporary").mkdir()
    exports.load_exports(spark, folder, str(output_dir))

    companies = pd.read_parquet(output_dir / "companies")
    assert companies.columns.tolist()[3:] == awkward.tables()["startups"].column_names
    assert companies.status.value_counts().to_dict() == {"ok": 20, "incomplete": 5}
    assert (companies.zip_code[0], str(companies.founded_on[0])) == (
        "01234",
        "2012-03-04",
    )
    quarantine = pd.read_parquet(
        output_dir / "quarantine", columns=["line_no", "line_text", "reason"]
    )
    assert sorted(quarantine.values.tolist()) == [
        [22, "", "blank"],
        [23, "short", "malformed"],
    ]
    [unexpected] = pd.read_parquet(output_dir / "unexpected_headers").itertuples()
    assert (
        unexpected.file_id[-5:],
        list(unexpected.missing),
        list(unexpected.unknown),
    ) == ("b.csv", ["city"], ["town"])


def test_scan_csv_supports_inferred_and_explicit_schemas(spark, tmp_path):
    lines = ["id,name,acq/closed,big", f'1,"a ""b"", c",0.5,{2**40}', "2,,1,3"]
    folder = write_exports(tmp_path / "in", {"a.csv": lines})
    assert [row.data_type for row in infer_schema(spark, folder).collect()] == [
        "int",
        "string",
        "double",
        "bigint",
    ]
    assert scan_csv(spark, folder).collect() == [
        (1, 'a "b", c', 0.5, 2**40),
        (2, None, 1.0, 3),
    ]
    assert (
        scan_csv(
            spark, folder, "id string, name string, `acq/closed` double, big double"
        )
        .first()
        .id
        == "1"
    )


def test_workflows_accept_any_dataframe_and_release_cache(spark, is_anything_cached):
    df = spark.range(600).selectExpr(
        "id AS k", "id % 10 AS x", "id % 7 = 0 AS noise", "int(id % 10 > 3) AS y"
    )
    spec = ModelSpec(key="k", label="y", features=("x", "noise"))
    comparison = collect_metrics(workflows.compare_models(df, spec))
    assert (
        comparison["tree", "accuracy", "all"]
        == comparison["logistic", "train_auc", "all"]
        == 1
    )
    assert (
        collect_metrics(workflows.logistic_report(df, spec))[
            "logistic", "test_auc", "all"
        ]
        == 1
    )
    assert not is_anything_cached()
