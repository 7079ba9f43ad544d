"""Command-line interface: ``exitcast <job> ...``, or ``spark-submit exitcast/__main__.py <job> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from exitcast.errors import (
    MalformedRecordsError,
    MissingClassError,
    MissingColumnsError,
)
from exitcast.plans import (
    archive,
    evaluation,
    exports,
    file_scoring,
    preparation,
    profiling,
    recalibration,
    selection,
    serving,
    training,
)
from exitcast.sources.storage import write_table
from exitcast.spec import COMPANY_SPEC, SEED, ModelSpec
from exitcast.streaming import (
    companies,
    ingest,
    monitoring,
    outcomes,
    retraining,
    scoring,
)
from exitcast.streaming.feeds import TriggerConfig

BATCH_MODULES = (
    exports,
    preparation,
    profiling,
    training,
    selection,
    serving,
    evaluation,
    recalibration,
    archive,
)
STREAM_MODULES = (ingest, scoring, monitoring, outcomes, companies, retraining)
MAX_DISPLAY_ROWS = 50


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (*BATCH_MODULES, *STREAM_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _build_model_spec(args: argparse.Namespace) -> ModelSpec:
    return replace(COMPANY_SPEC, key=None if args.no_key else args.key)


def _build_trigger_config(args: argparse.Namespace) -> TriggerConfig:
    return TriggerConfig(interval=args.every, max_files=args.max_files)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = get_query_registry()[args.name](spark, args.data_dir)
    return write_table(result, args.output) if args.output else result


def _run_retraining(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = retraining.RetrainingJob(
        spark.read.parquet(args.companies), args.model_dir, args.output_dir
    )
    return retraining.run_retraining(job, args.updates, _build_trigger_config(args))


def _run_backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = map(spark.read.parquet, (args.companies, args.updates, args.outcomes))
    return serving.run_backtest(*tables, args.model_dir, args.output_dir)


def _add_export_jobs(add_command: Callable) -> None:
    def add_csv_command(
        name: str, job: Callable, path_args: str, handler: Callable
    ) -> argparse.ArgumentParser:
        parser = add_command(name, job, path_args, handler)
        parser.add_argument(
            "--multi-line", action="store_true", help="let quoted fields span lines"
        )
        return parser

    report_jobs = (
        ("tree-report", exports.run_tree_report, "report_path", SEED),
        ("logistic-report", exports.run_logistic_report, "report_path", None),
        ("explore", exports.run_exploration, "output_dir", None),
    )
    for name, job, output_arg, seed in report_jobs:
        parser = add_csv_command(
            name,
            job,
            f"source {output_arg}",
            lambda spark, a, job=job, output_arg=output_arg: job(
                spark,
                a.source,
                getattr(a, output_arg),
                a.seed,
                _build_model_spec(a),
                a.infer_types,
                a.multi_line,
            ),
        )
        parser.add_argument(
            "--seed",
            type=int,
            default=seed,
            help=f"default: {seed or 'a fresh one, recorded'}",
        )
        parser.add_argument(
            "--key",
            default=COMPANY_SPEC.key,
            help="the integer column that keeps rows on one side",
        )
        parser.add_argument(
            "--no-key",
            action="store_true",
            help="split row by row, for files without such a column",
        )
        parser.add_argument(
            "--infer-types",
            action="store_true",
            help="also read 1.5E7 as a number, 1.0 as a label",
        )
    add_csv_command(
        "select-model",
        selection.run_model_selection,
        "source output_dir",
        lambda spark, a: selection.run_model_selection(
            spark, a.source, a.output_dir, a.seed, multi_line=a.multi_line
        ),
    ).add_argument("--seed", type=int, default=SEED, help=f"default: {SEED}")
    add_command(
        "score-files",
        file_scoring.run_file_scoring,
        "source model_dir output_dir",
        lambda spark, a: file_scoring.run_file_scoring(
            spark, a.source, a.model_dir, a.output_dir
        ),
    )
    add_csv_command(
        "load",
        exports.load_exports,
        "source output_dir",
        lambda spark, a: exports.load_exports(
            spark, a.source, a.output_dir, a.multi_line
        )
        .groupBy("status")
        .count(),
    )


def _add_table_jobs(add_command: Callable) -> None:
    add_command(
        "validate",
        preparation.run_validation,
        "companies quarantine_path",
        lambda spark, a: preparation.run_validation(
            spark.read.parquet(a.companies), a.quarantine_path
        ),
    )
    add_command(
        "prepare",
        preparation.run_preparation,
        "companies output_dir",
        lambda spark, a: preparation.run_preparation(
            spark.read.parquet(a.companies), a.output_dir
        ),
    )
    add_command(
        "prepare-new",
        preparation.prepare_new_rows,
        "companies preparation_dir output_path",
        lambda spark, a: preparation.prepare_new_rows(
            spark.read.parquet(a.companies), a.preparation_dir, a.output_path
        ),
    )
    add_command(
        "train",
        training.run_training,
        "companies model_dir",
        lambda spark, a: training.run_training(
            spark.read.parquet(a.companies), a.model_dir
        ).saved_models,
    )
    add_command(
        "score",
        training.run_scoring,
        "companies model_dir scores_path",
        lambda spark, a: training.run_scoring(
            spark.read.parquet(a.companies), a.model_dir, a.scores_path
        ),
    )
    add_command(
        "backtest",
        serving.run_backtest,
        "companies updates outcomes model_dir output_dir",
        _run_backtest,
    )
    add_command(
        "evaluate",
        evaluation.run_evaluation,
        "predictions report_path",
        lambda spark, a: evaluation.run_evaluation(
            spark.read.parquet(a.predictions), a.report_path
        ),
    )
    add_command(
        "recalibrate",
        recalibration.run_recalibration,
        "predictions output_dir",
        lambda spark, a: recalibration.run_recalibration(
            spark.read.parquet(a.predictions), a.output_dir
        ),
    )
    add_command(
        "correct-scores",
        recalibration.correct_live_scores,
        "predictions calibration_dir output_path",
        lambda spark, a: recalibration.correct_live_scores(
            spark.read.parquet(a.predictions), a.calibration_dir, a.output_path
        ),
    )
    add_command(
        "import-reports",
        archive.run_archive_import,
        "source output_dir",
        lambda spark, a: archive.run_archive_import(spark, a.source, a.output_dir),
    )


def _add_stream_jobs(add_command: Callable) -> None:
    def add_stream_command(
        name: str, job: Callable, path_args: str
    ) -> argparse.ArgumentParser:
        return add_command(
            name,
            job,
            path_args,
            lambda spark, a: job(
                spark,
                *(getattr(a, p) for p in path_args.split()),
                _build_trigger_config(a),
            ),
        )

    parsers = [
        add_stream_command("ingest", ingest.run_ingest, "source output_dir"),
        add_stream_command(
            "score-updates", scoring.run_update_scoring, "updates model_dir output_dir"
        ),
        add_stream_command(
            "latest-scores", scoring.run_latest_scores, "predictions output_dir"
        ),
        add_stream_command(
            "daily-confusion", monitoring.run_daily_confusion, "predictions output_dir"
        ),
        add_stream_command(
            "monthly-profile", monitoring.run_monthly_profile, "updates output_dir"
        ),
        add_stream_command(
            "match-outcomes",
            outcomes.run_outcome_matching,
            "predictions outcomes output_dir",
        ),
        add_command(
            "upsert",
            companies.run_upsert,
            "companies updates output_dir",
            lambda spark, a: companies.run_upsert(
                spark.read.parquet(a.companies),
                a.updates,
                a.output_dir,
                _build_trigger_config(a),
            ),
        ),
        add_command(
            "retrain",
            retraining.run_retraining,
            "companies updates model_dir output_dir",
            _run_retraining,
        ),
    ]
    for parser in parsers:
        parser.add_argument(
            "--every",
            help="keep running at this interval, such as '5 minutes'; default: catch up",
        )
        parser.add_argument("--max-files", type=int, help="files per batch")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "'")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="exitcast", description="Predict whether start-ups get acquired or close."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")

    def add_command(
        name: str, job: Callable, path_args: str, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        for arg_name in path_args.split():
            subparser.add_argument(arg_name)
        subparser.set_defaults(run=handler)
        return subparser

    _add_export_jobs(add_command)
    _add_table_jobs(add_command)
    _add_stream_jobs(add_command)

    query_parser = subparsers.add_parser(
        "query", help="Answer one question from the tables in a data folder."
    )
    query_parser.add_argument(
        "name", choices=get_query_registry(), metavar="name", help="see the job 'list'"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help="store the whole result here as Parquet")
    query_parser.set_defaults(run=_run_query)
    subparsers.add_parser("list", help="List the questions that 'query' answers.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session configured by ``spark-submit`` and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in get_query_registry().items():
            print(f"{name:30} {_get_docstring_summary(function)}")
        return
    logging.basicConfig(level=logging.WARNING)
    spark = SparkSession.builder.appName(f"exitcast {args.command}").getOrCreate()
    try:
        args.run(spark, args).show(MAX_DISPLAY_ROWS, truncate=60)
    except (
        MissingColumnsError,
        MalformedRecordsError,
        MissingClassError,
        FileExistsError,
    ) as exc:
        raise SystemExit(f"exitcast {args.command}: {exc}") from exc
