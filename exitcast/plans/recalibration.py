"""Fit a probability calibration on each run's held-out outcomes and apply it to its live predictions.

Both jobs keep only rows with a probability in [0, 1] and deduplicate redelivered predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.functions.columns import is_binary_label
from exitcast.operators.calibration import apply_calibration, fit_calibration
from exitcast.plans.evaluation import RUN
from exitcast.runtime import new_scratch_path
from exitcast.sources.storage import has_existing_output, literal, write_table
from exitcast.sources.tables import read_table


def _select_distinct_predictions(
    predictions: DataFrame, split: str, *columns: str
) -> DataFrame:
    valid_df = predictions.where(
        (F.col("split") == split) & F.col("probability").between(0, 1)
    )
    return valid_df.select("prediction_id", *RUN, *columns, "probability").distinct()


def correct_live_scores(
    predictions: DataFrame, calibration_dir: str, output_path: str
) -> DataFrame:
    """Apply saved calibrations to live predictions without refitting, and write the result as a table.

    ``calibrated`` is null for any run and model without a saved calibration.
    """
    calibration_df = predictions.sparkSession.read.parquet(
        literal(f"{calibration_dir}/corrections")
    )
    live_df = _select_distinct_predictions(predictions, "live", "startup_id")
    return write_table(
        apply_calibration(live_df, calibration_df, RUN, "prediction_id"), output_path
    )


def run_recalibration(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Fit a calibration per run and model on the test rows, save it, and apply it to the live rows.

    Overwrites the ``corrections`` and ``live_scores`` tables and returns ``live_scores``.
    """
    scores_path = f"{output_dir}/live_scores"
    # Fail fast on an unwritable output path, before any expensive work.
    has_existing_output(predictions.sparkSession, scores_path)
    test_df = _select_distinct_predictions(
        predictions.where(is_binary_label("label")), "test", "label"
    )
    write_table(fit_calibration(test_df, RUN), f"{output_dir}/corrections")
    return correct_live_scores(predictions, output_dir, scores_path)


def recalibrate_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live prediction's raw probability and the probability calibrated on its run's test rows."""
    return run_recalibration(
        read_table(spark, data_dir, "predictions"),
        new_scratch_path(spark, "recalibration"),
    )
