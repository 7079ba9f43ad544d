"""Test isotonic calibration against MLlib fitted on one group at a time. The scores are synthetic."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import IsotonicRegression

from exitcast import cli
from exitcast.operators import calibration, ranking
from exitcast.runtime import create_local_df
from tests.test_lost_executors import simulate_executor_loss

SCORED_SCHEMA = "run string, probability double, label double"
LIVE_SCHEMA = "id int, run string, probability double"


@pytest.mark.parametrize("max_broadcast_rows", [-1, 100_000])
def test_group_spanning_multiple_blocks_matches_mllib(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(ranking, "ROWS_PER_BLOCK", 40)
    monkeypatch.setattr(calibration, "BLOCKS_PER_MERGE", 5)
    monkeypatch.setattr(calibration, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(0)
    scores = [round(rng.uniform(0.1, 0.9), 4) for _ in range(3_000)]
    # The highest scores all have label 0, so adjacent violators must be pooled across many blocks.
    scored_df = create_local_df(
        spark,
        [(None, p, float(rng.random() < p * (p < 0.8))) for p in scores],
        SCORED_SCHEMA,
    )
    live_scores = sorted(
        [0.0, 1.0, *scores[:300], *(rng.random() for _ in range(2_000))]
    )
    live_df = create_local_df(
        spark, [(i, None, p) for i, p in enumerate(live_scores)], LIVE_SCHEMA
    )

    calibrated_df = calibration.apply_calibration(
        live_df, calibration.fit_calibration(scored_df, ["run"]), ["run"], "id"
    )
    simulate_executor_loss(spark)
    actual = calibrated_df.toPandas().sort_values("id")
    model = IsotonicRegression(featuresCol="probability").fit(scored_df.coalesce(1))
    assert actual.calibrated.tolist() == pytest.approx(
        np.interp(live_scores, model.boundaries, model.predictions)
    )
    assert actual.calibrated.is_monotonic_increasing and set(actual.n_calibration) == {
        len(scores)
    }


def test_handles_ties_single_scores_and_uncalibrated_groups(spark):
    rows = [
        ("a", 0.0, 0.0),
        ("a", 0.5, 1.0),
        ("a", 0.5, 0.0),
        ("a", 1.0, 1.0),
        ("b", 0.3, 1.0),
    ]
    fitted_calibration = calibration.fit_calibration(
        create_local_df(spark, rows, SCORED_SCHEMA), ["run"]
    )
    live_rows = [
        ("a", 0.0),
        ("a", 0.25),
        ("a", 0.5),
        ("a", 1.0),
        ("b", 0.0),
        ("b", 1.0),
        ("c", 0.5),
    ]
    live_df = create_local_df(
        spark, [(i, *row) for i, row in enumerate(live_rows)], LIVE_SCHEMA
    )
    actual = sorted(
        calibration.apply_calibration(
            live_df, fitted_calibration, ["run"], "id"
        ).collect()
    )
    assert [row[3:] for row in actual] == [
        (4, 0),
        (4, 0.25),
        (4, 0.5),
        (4, 1),
        (1, 1),
        (1, 1),
        (0, None),
    ]


def test_saved_calibration_applies_to_later_predictions_and_is_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    predictions_path = f"{awkward_dir}/predictions.parquet"
    output_dir = tmp_path / "out"
    spark.read.parquet(predictions_path).where("split = 'live'").write.parquet(
        str(tmp_path / "later")
    )
    cli.main(["recalibrate", str(tmp_path / "later"), str(output_dir)])
    cli.main(["recalibrate", predictions_path, str(output_dir)])
    cli.main(
        [
            "correct-scores",
            str(tmp_path / "later"),
            str(output_dir),
            str(tmp_path / "corrected"),
        ]
    )
    paths = output_dir / "live_scores", tmp_path / "corrected"
    expected, actual = (
        pd.read_parquet(path).set_index("prediction_id") for path in paths
    )
    assert (
        expected.index.is_unique
        and expected.calibrated.notna().any()
        and expected.sort_index().equals(actual.sort_index())
    )
