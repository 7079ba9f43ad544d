"""Tests that compare metrics with known values, brute-force implementations and MLlib evaluators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from exitcast.operators import curves, metrics, ranking
from exitcast.operators.report import holdout_report
from exitcast.plans import evaluation
from exitcast.runtime import create_local_df
from tests.support import brute_force

PAIRS_SCHEMA = "label double, prediction double"

# Maps confusion counts (tn, fp, fn, tp) to accuracy, per-class precision, per-class recall and weighted precision.
KNOWN_MATRICES = {
    (634, 545, 104, 2089): (
        0.8075326215895611,
        (0.8590785907859079, 0.7930903568716781),
        (0.53774385072095, 0.9525763793889649),
        0.8161627553843936,
    ),
    (620, 581, 281, 1786): (
        0.7362301101591188,
        (0.6881243063263041, 0.7545416138572032),
        (0.5162364696086594, 0.8640541848089018),
        0.7301330501042627,
    ),
    (0, 1, 0, 1): (0.5, (0.0, 0.5), (0.0, 1.0), 0.25),
    (0, 0, 1, 1): (0.5, (0.0, 1.0), (None, 0.5), 1.0),
}


@pytest.mark.parametrize("cells", KNOWN_MATRICES)
def test_metrics_for_known_confusion_matrices(spark, cells):
    accuracy, precisions, recalls, weighted_precision = KNOWN_MATRICES[cells]
    pairs = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)]
    scored = create_local_df(
        spark,
        [pair for pair, n in zip(pairs, cells, strict=True) for _ in range(n)],
        PAIRS_SCHEMA,
    )
    confusion = metrics.confusion_matrix(scored)

    assert tuple(row.n_rows for row in sorted(confusion.collect())) == cells
    assert metrics.accuracy(confusion).first().accuracy == accuracy
    assert sorted(metrics.precision_by_class(confusion).collect()) == list(
        enumerate(precisions)
    )
    assert sorted(metrics.recall_by_class(confusion).collect()) == list(
        enumerate(recalls)
    )
    assert metrics.weighted_precision(
        confusion
    ).first().weighted_precision == pytest.approx(weighted_precision, abs=1e-15)

    rows = holdout_report(scored.withColumn("split", F.lit("test"))).collect()
    report = {(metric, item): value for metric, item, value in rows}
    assert report["accuracy", "all"] == accuracy
    assert (report["precision", "0"], report["precision", "1"]) == precisions
    assert (report["recall", "0"], report["recall", "1"]) == recalls


def test_multiclass_metrics_match_mllib(spark):
    scored = spark.range(500).selectExpr(
        "double(id % 4) AS label", "double(pmod(hash(id), 3)) AS prediction"
    )
    confusion = metrics.confusion_matrix(scored, classes=range(4))
    assert confusion.count() == 16
    for name, metric_fn in (
        ("accuracy", metrics.accuracy),
        ("weightedPrecision", metrics.weighted_precision),
    ):
        expected = MulticlassClassificationEvaluator(metricName=name).evaluate(scored)
        assert expected in [
            pytest.approx(value) for value in metric_fn(confusion).first()
        ]


def test_auc_gives_half_credit_for_ties(spark):
    scored = create_local_df(
        spark, [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "probability double, label int"
    )
    assert curves.roc_auc(scored).collect() == [(2, 2, 0.875)]


def test_auc_on_raw_scores_matches_mllib(spark):
    scored = spark.range(20_000).selectExpr(
        "double(id % 2) AS y", "round(randn(1) * 50 + id % 2 * 30) AS margin"
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="margin", labelCol="y", numBins=0
    ).evaluate(scored)
    assert curves.roc_auc(scored, "margin", "y").first().auc == pytest.approx(
        expected, abs=1e-12
    )


@pytest.fixture(scope="module")
def runs() -> pd.DataFrame:
    """Generate runs covering low and high score cardinality, a heavily tied score, a rare class and a single class."""
    rng = np.random.default_rng(3)
    uniform = rng.random(4_000)
    scenarios = {
        "few": (np.round(uniform[:600], 1), uniform[:600]),
        "just_over": (uniform[:1_001], uniform[:1_001]),
        "smooth": (uniform, uniform),
        "heavy_tie": (
            np.where(uniform > 0.4, 0.2, uniform),
            np.where(uniform > 0.4, 0.95, 0.1),
        ),
        "rare": (uniform, np.where(uniform > 0.995, 0.9, 0.001)),
        "one_class": (uniform[:50], np.ones(50)),
    }
    return pd.concat(
        pd.DataFrame(
            {
                "run": run,
                "probability": scores,
                "label": (rng.random(len(scores)) < positive_probs).astype(int),
            }
        )
        for run, (scores, positive_probs) in scenarios.items()
    )


def test_downsampled_roc_curve_uses_exact_points_and_preserves_auc(spark, runs):
    actual = (
        curves.roc_curve(spark.createDataFrame(runs), ["run"])
        .toPandas()
        .sort_values("point_no")
    )
    assert set(actual.run) == set(runs.run) - {"one_class"}
    for run, points in actual.groupby("run"):
        scores, y = (
            runs.probability[runs.run == run].to_numpy(),
            runs.label[runs.run == run].to_numpy(),
        )
        thresholds = np.unique(scores)[::-1]
        exact = [
            (0.0, 0.0),
            *(
                ((scores[y == 0] >= t).mean(), (scores[y == 1] >= t).mean())
                for t in thresholds
            ),
        ]
        sampled = list(zip(points.fpr, points.tpr, strict=True))

        assert points.point_no.tolist() == list(range(len(sampled)))
        assert sampled == sorted(set(sampled) & set(exact)) and (
            sampled[0],
            sampled[-1],
        ) == ((0, 0), (1, 1))
        assert (
            sampled == exact
            if len(thresholds) <= 1_000
            else 500 <= len(sampled) <= 1_101
        )
        assert points.auc.to_numpy() == pytest.approx(
            np.trapezoid(points.tpr, points.fpr)
        )
        assert points.auc.iloc[0] == pytest.approx(
            brute_force.auc(scores, y), abs=0.002
        )


def test_bootstrap_interval_matches_row_resampling(spark, runs):
    df = spark.createDataFrame(runs)
    actual = {row.run: row for row in curves.bootstrap_auc(df, ["run"]).collect()}
    assert actual == {
        row.run: row
        for row in curves.bootstrap_auc(df.repartition(3), ["run"]).collect()
    }
    assert actual["one_class"][1:] == (50, None, None, None)
    assert actual["rare"].auc is not None and actual["rare"].auc_low is None

    rng = np.random.default_rng(0)
    for run in ("few", "just_over", "smooth", "heavy_tie"):
        rows = runs[runs.run == run]
        assert actual[run].auc == pytest.approx(
            brute_force.auc(rows.probability.to_numpy(), rows.label.to_numpy())
        )
        aucs = []
        for _ in range(600):
            sample = rows.sample(frac=1, replace=True, random_state=rng)
            n_pos = sample.label.sum()
            rank_sum = sample.probability.rank().to_numpy() @ sample.label.to_numpy()
            aucs.append(
                (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * (len(sample) - n_pos))
            )
        expected = np.percentile(aucs, [2.5, 97.5])
        assert (actual[run].auc_low, actual[run].auc_high) == pytest.approx(
            expected, abs=0.75 * np.std(aucs)
        )


def test_bootstrap_interval_matches_row_resampling_with_many_distinct_scores(spark):
    rng = np.random.default_rng(5)
    scores = np.sort(rng.random(60_000))
    labels = rng.random(len(scores)) < scores
    scored = spark.createDataFrame(
        pd.DataFrame({"probability": scores, "label": labels * 1})
    )
    [actual] = curves.bootstrap_auc(scored, []).collect()

    aucs = []
    for _ in range(600):
        weights = np.bincount(
            rng.integers(len(scores), size=len(scores)), minlength=len(scores)
        )
        pos, neg = weights * labels, weights * ~labels
        aucs.append(pos @ neg.cumsum() / pos.sum() / neg.sum())
    assert (actual.auc_low, actual.auc_high) == pytest.approx(
        np.percentile(aucs, [2.5, 97.5]), abs=0.75 * np.std(aucs)
    )


def test_auc_ignores_null_and_nan_scores(spark):
    scored = spark.createDataFrame(
        [(0.9, 1), (0.1, 0), (float("nan"), 0), (None, 1)],
        "probability double, label int",
    )
    assert tuple(curves.roc_auc(scored).first()) == (1, 1, 1.0)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_roc_curve_and_bootstrap_match_exact_auc_on_prediction_log(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    exact = {
        (row.run_id, row.model, row.split): row.auc
        for row in evaluation.roc_auc(spark, folder).collect()
    }
    bootstrap_aucs = {
        (*row[:2], "test"): row.auc
        for row in evaluation.bootstrap_auc_interval(spark, folder).collect()
    }
    curve_aucs = {
        (*row[:2], "train"): row.auc
        for row in evaluation.roc_curve_thinned(spark, folder).collect()
    }
    assert bootstrap_aucs | curve_aucs == pytest.approx(
        {key: auc for key, auc in exact.items() if auc or key[2] == "test"}
    )


def test_running_counts_span_blocks_and_preserve_null_keys(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 2) AS g", "if(id % 50 = 0, NULL, id DIV 4) AS v"
    )
    counts = (
        ranking.running_counts(df, ["g"], ["v"], {"n": F.count("*")})
        .toPandas()
        .fillna({"g": -1})
    )
    assert counts.groupby("block").n.sum().max() < 3_000 / 4
    for _, group in counts.sort_values("v", na_position="first").groupby("g"):
        assert group.n_before.tolist() == (group.n.cumsum() - group.n).tolist()
        assert set(group.n_total) == {group.n.sum()}
        np.testing.assert_equal(
            group.previous.to_numpy(float), group.v.shift().to_numpy(float)
        )


def test_sort_spreads_skewed_key_across_partitions_and_preserves_order(spark):
    df = spark.range(6_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 3001) AS key"
    )
    sorted_df = ranking.sort_with_position(df, ["key"])
    assert sorted_df.collect() == list(
        enumerate(sorted(row.key for row in df.collect()), start=1)
    )
    assert (
        sorted_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3_000
    )
