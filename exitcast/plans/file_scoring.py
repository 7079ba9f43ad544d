"""Batch score company CSV files with the live models and write the records and predictions as CSV."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.functions.columns import evaluate_once, is_finite, quoted
from exitcast.functions.csv_text import ANY_DECIMAL, whole
from exitcast.operators.scoring import registry_scorer
from exitcast.sources.csv_files import write_csv
from exitcast.sources.csv_tables import CsvTable, open_csv, set_aside
from exitcast.sources.registry import read_registry
from exitcast.sources.storage import has_existing_output, qualify_path, write_table

log = logging.getLogger(__name__)

SCORE_COLUMNS = ("model_id", "model", "probability", "prediction")


def _with_features(table: CsvTable, feature_names: Sequence[str]) -> DataFrame:
    """Add a ``features`` array, setting ``fault`` to 'missing_feature' or 'bad_feature' if it is invalid."""
    raw_values = F.col("texts")
    parsed_values = F.col("features")
    number_pattern = f" *+{ANY_DECIMAL} *+"
    all_numeric = F.array_join(raw_values, ",", "").rlike(
        whole(f"{number_pattern}(?:,{number_pattern}){{{len(feature_names) - 1}}}")
    )
    feature_error = (
        F.when(
            is_finite(F.array_min(parsed_values))
            & is_finite(F.array_max(parsed_values)),
            F.lit(None),
        )
        .when(
            F.size(F.array_compact(raw_values)) < len(feature_names), "missing_feature"
        )
        .otherwise("bad_feature")
    )
    return (
        table.records.withColumn(
            "texts",
            evaluate_once(
                F.expr(f"array({', '.join(map(table.value_sql, feature_names))})")
            ),
        )
        .withColumn(
            "features",
            evaluate_once(F.when(all_numeric, raw_values.cast("array<double>"))),
        )
        .withColumn("fault", F.coalesce("fault", feature_error))
        .drop("texts")
    )


def _output_names(input_names: Sequence[str]) -> list[str]:
    """Return the input column names, prefixing ``input_`` to any that collide with a score column."""
    reserved_names = {*SCORE_COLUMNS, *map(str.lower, input_names)}
    output_names = []
    for name in input_names:
        has_collision = name.lower() in SCORE_COLUMNS
        while has_collision and name.lower() in reserved_names:
            name = f"input_{name}"
        output_names.append(name)
    return output_names


def run_file_scoring(
    spark: SparkSession, source: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score a directory of CSV files with the live models and write the records with their predictions.

    Key and label columns are optional, and records may span lines. Each header must include the
    models' features, in any order or case. ``scores`` contains CSV files with one row per input record
    and model: all input values unchanged, followed by ``model_id``, ``model``, ``probability`` and
    ``prediction``. Records that are malformed or have a missing or non-finite feature are quarantined
    in the ``set_aside`` table with their file, line and reason. Both outputs are overwritten, and the
    scores are read back and returned.
    """
    scores_path = f"{output_dir}/scores"
    quarantine_path = f"{output_dir}/set_aside"
    # Fail fast on an invalid output path, before any expensive work.
    if has_existing_output(spark, scores_path) and qualify_path(
        spark, source
    ) == qualify_path(spark, scores_path):
        raise FileExistsError(
            f"{scores_path} is the input; choose another output folder"
        )
    scorer = registry_scorer(read_registry(spark, model_dir).live())

    with open_csv(spark, source, scorer.features) as table:
        records_df = _with_features(table, scorer.features)
        scored_df = scorer.score(
            records_df.where(F.col("fault").isNull()).select("values", "features")
        )
        input_exprs = (
            f"get(values, {i}) AS {quoted(name)}"
            for i, name in enumerate(_output_names(table.names))
        )
        output_df = write_csv(
            scored_df.selectExpr(*input_exprs, *SCORE_COLUMNS), scores_path
        )
        n_quarantined = write_table(set_aside(records_df), quarantine_path).count()
    if n_quarantined:
        log.warning(
            "%d records could not be scored; see %s", n_quarantined, quarantine_path
        )
    return output_df
