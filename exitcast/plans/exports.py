"""Ingestion, model reporting and exploration jobs for CSV exports.

``source`` is a directory of CSV files with headers, or a Parquet table of their raw lines. A job's
``seed`` overrides the one in its ``spec``. Reruns overwrite previous output.
Numbers must be plain decimals, unless ``infer_types`` allows formats such as ``1.5E7`` and the label ``1.0``.
Each line is a record, unless ``multi_line`` lets quoted fields span lines; blank lines are then skipped.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.operators import profile
from exitcast.operators.prepare import drop_leading, is_numeric, preview, schema_table
from exitcast.operators.report import OVERALL
from exitcast.operators.split import draw_seed, is_train
from exitcast.operators.training import fit_all_models, score, to_mllib_vectors
from exitcast.plans import workflows
from exitcast.runtime import (
    cached,
    checkpointed,
    map_concurrently,
    run_concurrently,
    new_scratch_path,
    create_local_df,
    repartition_small_scan,
)
from exitcast.sources.csv_files import infer_types_by_file
from exitcast.sources.exports import (
    REJECTED_STATUSES,
    UNUSABLE_STATUSES,
    get_header_lines,
    build_line_numberer,
    parse_lines,
    get_position_columns,
    quarantine,
    read_lines,
    unexpected_headers,
)
from exitcast.sources.headers import align_to_layout, infer_layout
from exitcast.sources.records import open_lines
from exitcast.sources.reports import REPORT_SCHEMA, write_report
from exitcast.sources.storage import has_existing_output, write_table
from exitcast.sources.tables import table_path
from exitcast.spec import COMPANY_SPEC, LEADING_COLUMNS, SEED, ModelSpec

log = logging.getLogger(__name__)

LINE_KEY = ("file_id", "line_no")


def load_exports(
    spark: SparkSession, source: str, output_dir: str, multi_line: bool = False
) -> DataFrame:
    """Load exports with the declared 40-column schema and return each line's status and typed values.

    Writes three tables: ``companies`` (accepted lines), ``quarantine`` (rejected lines with the
    reason) and ``unexpected_headers`` (files whose header does not match the schema).
    """
    with open_lines(spark, source, multi_line) as lines, cached(
        parse_lines(lines), fill=True
    ) as parsed:
        numbered = build_line_numberer(parsed)(parsed)
        accepted = numbered.where(
            (F.col("line_no") > 1) & ~F.col("status").isin(*REJECTED_STATUSES)
        ).drop("line_text")
        companies, rejected, n_unexpected_headers = run_concurrently(
            spark,
            lambda: write_table(accepted, f"{output_dir}/companies"),
            lambda: write_table(quarantine(numbered), f"{output_dir}/quarantine"),
            lambda: write_table(
                unexpected_headers(get_header_lines(lines)),
                f"{output_dir}/unexpected_headers",
            ).count(),
        )
    if n_unexpected_headers:
        log.warning(
            "%d files have an unexpected header; see %s/unexpected_headers",
            n_unexpected_headers,
            output_dir,
        )
    return companies.unionByName(
        rejected.select(*LINE_KEY, F.col("reason").alias("status")),
        allowMissingColumns=True,
    )


@dataclass(frozen=True)
class _RunContext:
    """Shared state for modelling jobs: parsed exports with validated headers, and the report settings."""

    parsed: DataFrame
    numbered: Callable[[DataFrame], DataFrame]
    spec: ModelSpec
    report_path: str
    started: float

    def modelling_table(
        self, excluded_statuses: Sequence[str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return typed rows whose status is not excluded. Of the leading columns, only the key is included."""
        metadata_cols = [
            name
            for name in (*get_position_columns(self.parsed), "line_text", "status")
            if name not in keep
        ]
        return self.parsed.where(~F.col("status").isin(*excluded_statuses)).drop(
            *metadata_cols
        )

    def set_aside(self, path: str) -> int:
        """Quarantine the lines that are unusable for training and return their count."""
        return write_table(
            quarantine(self.numbered(self.parsed), UNUSABLE_STATUSES), path
        ).count()

    def finish(self, report: DataFrame, n_quarantined: int) -> DataFrame:
        """Write the report with run metadata appended, and return the original report."""
        elapsed = time.monotonic() - self.started
        run_metadata = {
            "seed": self.spec.seed,
            "lines_set_aside": n_quarantined,
            "elapsed_seconds": elapsed,
        }
        rows = [
            *report.collect(),
            *(
                ("run", name, OVERALL, float(value))
                for name, value in run_metadata.items()
            ),
        ]
        write_report(
            create_local_df(report.sparkSession, rows, REPORT_SCHEMA).coalesce(1),
            self.report_path,
        )
        return report

    def report_on(
        self, workflow: Callable[[DataFrame, ModelSpec], DataFrame]
    ) -> DataFrame:
        """Run a workflow on the usable lines while concurrently quarantining the rest next to the report."""
        report, n_quarantined = run_concurrently(
            self.parsed.sparkSession,
            partial(workflow, self.modelling_table(UNUSABLE_STATUSES), self.spec),
            partial(self.set_aside, f"{self.report_path.rstrip('/')}-set-aside"),
        )
        return self.finish(report, n_quarantined)


@contextmanager
def _start_run(
    spark: SparkSession,
    source: str,
    report_path: str,
    seed: int | None,
    spec: ModelSpec,
    infer_types: bool,
    multi_line: bool,
) -> Iterator[_RunContext]:
    """Validate the headers and cache the parsed modelling columns for the duration of the run."""
    started = time.monotonic()
    # Fail fast on an unwritable output path, before any expensive work.
    if has_existing_output(spark, report_path):
        log.info("The report in %s will be replaced", report_path)
    spec = replace(spec, seed=draw_seed() if seed is None else seed)
    with open_lines(spark, source, multi_line) as lines:
        headers = checkpointed(get_header_lines(lines), eager=True)
        layout = replace(infer_layout(headers, spec), infer_types=infer_types)
        lines = align_to_layout(lines, headers, layout)

        metadata_cols = [*get_position_columns(lines), "line_text", "status"]
        key_cols = [] if layout.spec.key is None else [layout.spec.key]
        modelling_df = drop_leading(
            parse_lines(lines, layout),
            len(metadata_cols) + len(LEADING_COLUMNS),
            [*metadata_cols, *key_cols],
        )
        with cached(modelling_df, fill=True) as parsed:
            yield _RunContext(
                parsed, build_line_numberer(parsed), layout.spec, report_path, started
            )


def run_tree_report(
    spark: SparkSession,
    source: str,
    report_path: str,
    seed: int | None = SEED,
    spec: ModelSpec = COMPANY_SPEC,
    infer_types: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Split the exports, fit a decision tree, and write its report as key/value CSV.

    The written report also includes the seed, the elapsed seconds and the number of unusable lines,
    which are quarantined in ``<report_path>-set-aside``.
    """
    with _start_run(
        spark, source, report_path, seed, spec, infer_types, multi_line
    ) as run:
        return run.report_on(workflows.tree_report)


def run_logistic_report(
    spark: SparkSession,
    source: str,
    report_path: str,
    seed: int | None = None,
    spec: ModelSpec = COMPANY_SPEC,
    infer_types: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Split the exports, fit a logistic regression, and write its report as key/value CSV.

    Output paths match :func:`run_tree_report`. If no seed is given, a random one is generated and recorded.
    """
    with _start_run(
        spark, source, report_path, seed, spec, infer_types, multi_line
    ) as run:
        return run.report_on(workflows.logistic_report)


def _profile_table(table: DataFrame, spec: ModelSpec) -> dict[str, DataFrame]:
    """Return the schema, column profiles and class balance of the modelling table, keyed by output name."""
    table = table.drop(*(name for name in table.columns if name == spec.key))
    non_numeric_cols = [field.name for field in table.schema if not is_numeric(field)]
    return {
        "columns": schema_table(table),
        "profile": profile.profile(table),
        "class_balance": profile.class_balance(table, spec.label),
        **(
            {"text_profile": profile.text_profile(table, non_numeric_cols)}
            if non_numeric_cols
            else {}
        ),
    }


def run_exploration(
    spark: SparkSession,
    source: str,
    output_dir: str,
    seed: int | None = None,
    spec: ModelSpec = COMPANY_SPEC,
    infer_types: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Profile the exports, fit both models on the same split, and write a comparison report.

    In addition to ``report`` and ``set_aside``, writes the ``columns``, ``profile`` and
    ``class_balance`` tables, plus 20-row previews of the examples and of each model's test predictions.
    """

    def write_tables(tables: dict[str, DataFrame]) -> None:
        map_concurrently(
            spark,
            lambda name: write_table(tables[name], f"{output_dir}/{name}"),
            tables,
        )

    def build_preview(examples: DataFrame) -> DataFrame:
        return run.numbered(preview(examples, get_position_columns(examples)))

    def fit_and_compare(examples: DataFrame) -> DataFrame:
        test_preview = build_preview(examples.where(~is_train()))
        with cached(
            to_mllib_vectors(examples.select("split", "features", "label")), fill=True
        ) as vectors:
            models = fit_all_models(vectors.where(is_train()), run.spec)
            previews = {
                f"preview_{model_type}": score(model, test_preview)
                for model_type, model in models.items()
            }
            compare = partial(workflows.comparison, models, vectors, run.spec)
            return run_concurrently(spark, compare, partial(write_tables, previews))[0]

    with _start_run(
        spark, source, f"{output_dir}/report", seed, spec, infer_types, multi_line
    ) as run:
        position_cols = get_position_columns(run.parsed)
        examples = workflows.split_examples(
            run.modelling_table(UNUSABLE_STATUSES, position_cols),
            run.spec,
            position_cols,
        )
        profiles = _profile_table(run.modelling_table(REJECTED_STATUSES), run.spec)
        report, n_quarantined, _ = run_concurrently(
            spark,
            partial(fit_and_compare, examples),
            partial(run.set_aside, f"{output_dir}/set_aside"),
            lambda: write_tables(
                {**profiles, "preview_examples": build_preview(examples)}
            ),
        )
        return run.finish(report, n_quarantined)


def decision_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well a decision tree classifies companies as acquired or closed, and which features it uses."""
    return run_tree_report(
        spark,
        table_path(data_dir, "csv_lines"),
        f"{new_scratch_path(spark, 'tree')}/report",
    )


def logistic_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a ten-iteration logistic regression on the same split as the decision tree."""
    report_path = f"{new_scratch_path(spark, 'logistic')}/report"
    return run_logistic_report(
        spark, table_path(data_dir, "csv_lines"), report_path, SEED
    )


def explore_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the exports and compare the performance of the two models."""
    return run_exploration(
        spark,
        table_path(data_dir, "csv_lines"),
        new_scratch_path(spark, "exploration"),
        SEED,
    )


def load_startup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of each exported line, with the main column values for accepted lines."""
    loaded = load_exports(
        spark, table_path(data_dir, "csv_lines"), new_scratch_path(spark, "load")
    )
    return loaded.select(
        *LINE_KEY,
        "status",
        "startup_id",
        "company",
        "funding_total_usd",
        "avg_participants",
        "acq_closed",
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to reveal non-numeric values in numeric columns."""
    return infer_types_by_file(
        repartition_small_scan(read_lines(spark, table_path(data_dir, "csv_lines")))
    )
