"""Test cross-validation, tuning and holdout evaluation against reference models fitted on the same rows."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from exitcast import FEATURES, MissingClassError, ModelSpec
from exitcast.operators.training import fit_tree, predict
from exitcast.plans import selection, serving
from exitcast.plans.training import fitted_tree_importances
from exitcast.plans.workflows import company_examples, split_examples
from tests.support import brute_force
from tests.support.brute_force import (
    accuracy,
    fit_reference_model,
    fit_logistic,
    fit_greedy_tree,
)


@pytest.fixture(scope="module")
def known(data_dir):
    return brute_force.load_company_examples(data_dir)


def test_cross_validation_tests_every_row_once(spark, data_dir, known):
    rows = selection.cross_validate_models(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (kind, fold) for kind in ("logistic", "tree") for fold in range(5)
    ]
    for row in rows:
        train = known.where(f"bucket % 5 != {row.fold}")
        test = known.where(f"bucket % 5 == {row.fold}")
        assert (row.n_train, row.n_test, row.fn + row.tp) == (
            train.n,
            test.n,
            test.y.sum(),
        )
        assert row.accuracy == (row.tn + row.tp) / test.n
        assert row.accuracy >= accuracy(
            fit_reference_model(row.model, train), test
        ) - 0.01 - 2 / math.sqrt(test.n)


def test_depth_tuning_selects_on_validation_set_and_tests_only_best_depth(
    spark, data_dir, known
):
    rows = selection.tune_tree_depth(spark, data_dir).collect()
    train = known.where("bucket < 5600")
    validation = known.where("5600 <= bucket < 7000")
    assert [row.max_depth for row in rows] == [2, 3, 5, 7, 10]
    chosen = max(rows, key=lambda row: (row.validation_accuracy, -row.max_depth))
    for row in rows:
        tree = fit_greedy_tree(train.x, train.y, row.max_depth)
        assert row[1:4] == (train.n, validation.n, known.test.n)
        assert row.fit_accuracy >= accuracy(tree, train) - 0.02 - 2 / math.sqrt(train.n)
        assert row.validation_accuracy >= accuracy(
            tree, validation
        ) - 0.02 - 2 / math.sqrt(validation.n)
        assert row.is_chosen == (row is chosen) == (row.test_accuracy is not None)
    ref_accuracy = accuracy(
        fit_greedy_tree(known.train.x, known.train.y, chosen.max_depth), known.test
    )
    assert chosen.test_accuracy >= ref_accuracy - 0.02 - 2 / math.sqrt(known.test.n)


def test_truncated_deep_tree_matches_shallow_fit(spark, awkward_dir):
    examples = company_examples(spark, awkward_dir)
    for row in selection.search_depth(examples, [1, 3, 6]).collect():
        scored_df = predict(
            fit_tree(examples.where("bucket < 5600"), max_depth=row.max_depth), examples
        )
        n_correct = scored_df.where(
            "bucket BETWEEN 5600 AND 6999 AND prediction = label"
        ).count()
        assert row.validation_accuracy == pytest.approx(n_correct / row.n_validation)
    with pytest.raises(ValueError, match="no validation rows"):
        selection.search_depth(examples.where("bucket < 5600"))


def test_penalty_tuning_losses_match_converged_reference(spark, awkward_dir):
    ref_examples = brute_force.load_company_examples(awkward_dir)
    rows = selection.tune_logistic_penalty(spark, awkward_dir).collect()
    for row in rows:
        total = 0.0
        for fold in range(3):
            train = ref_examples.where(f"bucket % 3 != {fold}")
            test = ref_examples.where(f"bucket % 3 == {fold}")
            total += brute_force.log_losses(
                fit_logistic(train.x, train.y, row.penalty).margins(test.x), test.y
            ).sum()
        assert (row.n_rows, row.cv_log_loss) == (
            ref_examples.n,
            pytest.approx(total / ref_examples.n, rel=1e-6),
        )
    assert [row for row in rows if row.is_chosen] == [
        min(rows, key=lambda row: row.cv_log_loss)
    ]


def test_learning_curve_trains_on_nested_subsets(spark, data_dir, known):
    rows = selection.learning_curve(spark, data_dir).collect()
    assert len(rows) == 8
    for row in rows:
        train = known.where(f"bucket < 70 * {row.train_pct}")
        ref_model = fit_reference_model(row.model, train)
        tolerance = 0.01 + 2 / math.sqrt(min(train.n, known.test.n))
        assert (row.n_train, row.n_test) == (train.n, known.test.n)
        assert row.train_accuracy >= accuracy(ref_model, train) - tolerance
        assert row.test_accuracy >= accuracy(ref_model, known.test) - tolerance


def test_learning_curve_returns_null_accuracy_for_single_class_subset(
    spark, awkward_dir
):
    examples = company_examples(spark, awkward_dir).where("bucket >= 700 OR label = 1")
    for row in selection.accuracy_by_training_size(examples, [10, 100]).collect():
        assert (
            (row.train_accuracy is None)
            == (row.test_accuracy is None)
            == (row.train_pct == 10)
        )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_out_of_time_validation_evaluates_each_year_after_cutoff(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    rows = brute_force.load_company_examples(input_dir).rows
    ref_examples = brute_force.Examples(
        rows.assign(year=pd.to_datetime(rows.founded_on).dt.year)
    )
    train = ref_examples.where("year < 2015")
    models = {kind: fit_reference_model(kind, train) for kind in ("tree", "logistic")}

    results = selection.out_of_time_validation(spark, input_dir).collect()
    test_years = ref_examples.where("year >= 2015").rows.year
    assert {row[:2] for row in results} == {
        (kind, year) for kind in models for year in test_years
    }
    for row in results:
        test = ref_examples.where(f"year == {row.founded_year}")
        assert (row.n_train, row.n_test, row.n_acquired) == (
            train.n,
            test.n,
            test.y.sum(),
        )
        assert row.accuracy >= accuracy(models[row.model], test) - 0.01 - 2 / math.sqrt(
            test.n
        )


def test_rejects_cutoff_before_earliest_founding_date(spark, awkward_dir):
    with pytest.raises(MissingClassError):
        selection.accuracy_by_founding_year(
            spark.read.parquet(f"{awkward_dir}/startups.parquet"), date(1990, 1, 1)
        )


def test_refits_use_top_features_by_tree_importance(spark, data_dir, known):
    ranked = sorted(
        fitted_tree_importances(spark, data_dir).collect(),
        key=lambda row: (-row.importance, row[0]),
    )
    rows = selection.refit_on_important_features(spark, data_dir).collect()
    assert [row.n_features for row in rows] == [3, 5, 10, 30] and rows[
        -1
    ].importance_share == pytest.approx(1)
    for row in rows:
        top_features = ranked[: row.n_features]
        indexes = [feature.feature_index for feature in top_features]
        margins = fit_logistic(known.train.x[:, indexes], known.train.y).margins(
            known.test.x[:, indexes]
        )
        assert (
            row.features.split(",") == [feature.feature for feature in top_features]
            and row.n_test == known.test.n
        )
        assert row.importance_share == pytest.approx(
            sum(feature.importance for feature in top_features)
        )
        ref_auc = brute_force.auc(margins, known.test.y)
        assert row.test_auc == pytest.approx(
            ref_auc, abs=0.01 + 1 / math.sqrt(row.n_test)
        )


def test_permutation_importance_approximates_mean_accuracy_drop(spark, awkward_dir):
    ref_examples = brute_force.load_company_examples(awkward_dir)
    models = {
        1: lambda x: (x[:, 6] > 1) & (x[:, 0] <= 4),
        4: lambda x: -1 + 0.61 * x[:, 6] - 0.013 * x[:, 0] + 0.2 * x[:, 22] > 0,
        5: lambda x: np.zeros(len(x)),
    }
    rows = serving.permutation_importance(spark, awkward_dir).collect()
    assert sorted(rows) == sorted(
        serving.permutation_importance(spark, awkward_dir).collect()
    )
    assert {row[:2] for row in rows} == {
        (model_id, feature) for model_id in models for feature in FEATURES
    }

    rng = np.random.default_rng(0)
    for model_id, feature, baseline_accuracy, accuracy_drop in rows:
        drops = []
        for _ in range(20):
            x = ref_examples.x.copy()
            rng.shuffle(x[:, FEATURES.index(feature)])
            drops.append(
                baseline_accuracy - (models[model_id](x) == ref_examples.y).mean()
            )
        assert baseline_accuracy == accuracy(models[model_id], ref_examples)
        assert accuracy_drop == pytest.approx(
            np.mean(drops), abs=2 / math.sqrt(ref_examples.n) if any(drops) else 0
        )


def test_model_selection_supports_table_without_key(spark):
    spec = ModelSpec(key=None, label="y", features=("x", "noise"))
    examples = split_examples(
        spark.range(900).selectExpr(
            "id % 10 AS x", "id AS noise", "int(id % 10 > 3) AS y"
        ),
        spec,
    )
    folds = selection.cross_validate(examples, 2, spec).toPandas()
    assert folds.n_test.sum() == 2 * 900 and folds.accuracy.min() > 0.9
    [result] = selection.search_depth(examples, [2], spec).collect()
    assert (
        result.n_fit + result.n_validation == examples.where("split = 'train'").count()
        and result.test_accuracy == 1
    )
    assert selection.search_penalty(examples, [0.1], 2).count() == 1
    assert selection.accuracy_by_training_size(examples, [50], spec).count() == 2
