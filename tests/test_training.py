"""Test fitted models against small cases with exact solutions, an unbinned greedy tree and Newton's method."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from exitcast import FEATURES, MissingClassError, ModelSpec
from exitcast.errors import ConvergenceWarning
from exitcast.operators import training
from exitcast.operators.explain import node_importances
from exitcast.operators.grouped_trees import holdout_by_group
from exitcast.operators.multiclass import classify_vectors
from exitcast.operators.scoring import registry_scorer
from exitcast.plans import training as jobs
from exitcast.plans.workflows import company_examples
from exitcast.runtime import create_local_df
from exitcast.sources.registry import (
    RegistryEntry,
    read_registry,
    build_registry,
    write_registry,
)
from tests.support import brute_force
from tests.support.brute_force import accuracy, fit_logistic, fit_greedy_tree


def make_examples(spark, pairs):
    return create_local_df(
        spark,
        [([float(x)], float(y)) for x, y in pairs],
        "features array<double>, label double",
    )


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def known(folder):
    return brute_force.load_company_examples(folder)


def align_to_examples(df, examples) -> pd.DataFrame:
    """Return ``df`` as a pandas DataFrame in the order of ``examples``, asserting a one-to-one match on ``row_id``."""
    rows = df.toPandas().set_index("row_id")
    assert sorted(rows.index) == sorted(examples.rows.row_id)
    return rows.loc[examples.rows.row_id]


def test_tree_splits_at_the_midpoint(spark):
    model = training.fit_tree(make_examples(spark, [(1, 0), (2, 0), (3, 1), (4, 1)]))
    assert training.tree_nodes(model) == [
        (1, 0, 2.5, 2, 2),
        (2, None, None, 2, 0),
        (3, None, None, 0, 2),
    ]
    assert training.feature_importances(spark, model, ["x"]).collect() == [
        (0, "x", 1.0)
    ]


def test_single_leaf_tree_predicts_closed_on_tie(spark):
    tied_df = make_examples(spark, [(1, 0), (1, 1)])
    model = training.fit_tree(tied_df)
    scored = training.score_tree(model, tied_df).first()
    assert (scored.leaf_counts, scored.probability, scored.prediction) == (
        [1, 1],
        0.5,
        0,
    )
    assert training.feature_importances(spark, model, ["x"]).first().importance == 0


def test_logistic_on_single_binary_feature_matches_closed_form(spark):
    model = training.fit_logistic(
        make_examples(spark, [(0, 0)] * 3 + [(0, 1), (1, 0)] + [(1, 1)] * 3)
    )
    assert (model.intercept, model.coefficients[0]) == pytest.approx(
        (-math.log(3), 2 * math.log(3)), abs=1e-6
    )


@pytest.mark.parametrize("kind", training.MODEL_KINDS)
@pytest.mark.parametrize("pairs", [[], [(1, 1), (2, 1)], [(1, 0), (2, 0)]])
def test_fit_requires_both_classes(spark, kind, pairs):
    with pytest.raises(MissingClassError):
        training.fit(kind, make_examples(spark, pairs))


def test_fit_warns_when_not_converged(spark, awkward_dir):
    with pytest.warns(ConvergenceWarning):
        training.fit_ridge(company_examples(spark, awkward_dir), 0.01, max_iter=2)


def test_node_table_matches_training_data(spark, folder, known):
    nodes = {
        row.node_no: row for row in jobs.fit_decision_tree(spark, folder).collect()
    }
    x, y = known.train.x, known.train.y
    node_masks = {1: np.ones(len(y), bool)}
    n_correct = 0
    for node_no, node in sorted(nodes.items()):
        mask = node_masks.pop(node_no)
        assert mask.any() and (node.n_closed, node.n_acquired) == (
            (y[mask] == 0).sum(),
            y[mask].sum(),
        )
        assert node.prediction == (node.n_acquired > node.n_closed)
        if node.feature_index is None:
            n_correct += max(node.n_closed, node.n_acquired)
        else:
            goes_left = x[:, node.feature_index] <= node.threshold
            node_masks |= {
                2 * node_no: mask & goes_left,
                2 * node_no + 1: mask & ~goes_left,
            }
    assert not node_masks and max(nodes) < 64
    assert n_correct / len(y) >= accuracy(
        fit_greedy_tree(x, y), known.train
    ) - 0.01 - 1 / math.sqrt(len(y))


def test_tree_holdout_accuracy_is_comparable_to_greedy_tree(spark, folder, known):
    rows = align_to_examples(jobs.tree_holdout_predictions(spark, folder), known.test)
    assert rows.label.tolist() == known.test.y.tolist()
    assert (
        rows.probability.tolist()
        == (rows.leaf_acquired / (rows.leaf_closed + rows.leaf_acquired)).tolist()
    )
    assert rows.prediction.tolist() == (rows.probability > 0.5).tolist()
    ref_accuracy = accuracy(fit_greedy_tree(known.train.x, known.train.y), known.test)
    assert (
        rows.prediction == rows.label
    ).mean() >= ref_accuracy - 0.01 - 2 / math.sqrt(len(rows))


def test_reported_loss_matches_coefficients_and_is_near_minimum(spark, folder, known):
    terms = jobs.fit_logistic_regression(spark, folder).toPandas().set_index("term")
    x, y = known.train.x, known.train.y
    weights = terms.coefficient[list(FEATURES)].to_numpy()
    loss = brute_force.log_losses(
        x @ weights + terms.coefficient["intercept"], y
    ).mean()
    assert (
        terms.log_loss.to_numpy() == pytest.approx(loss)
        and terms.iterations.max() <= 10
    )
    assert loss <= brute_force.log_losses(
        fit_logistic(x, y).margins(x), y
    ).mean() + 0.005 + 10 / len(y)
    assert not weights[np.ptp(x, axis=0) == 0].any()


def test_logistic_holdout_is_linear_and_comparable_to_converged_fit(
    spark, folder, known
):
    test = known.test
    rows = align_to_examples(jobs.logistic_holdout_predictions(spark, folder), test)
    design_matrix = np.column_stack(
        [test.x / np.maximum(np.abs(test.x).max(axis=0), 1), np.ones(test.n)]
    )
    fitted_margins = (
        design_matrix @ np.linalg.lstsq(design_matrix, rows.margin, rcond=None)[0]
    )
    assert fitted_margins == pytest.approx(rows.margin.to_numpy(), abs=1e-8)
    assert rows.probability.to_numpy() == pytest.approx(
        brute_force.sigmoid(rows.margin.to_numpy())
    )

    ref_model = fit_logistic(known.train.x, known.train.y)
    tolerance = 0.01 + 1 / math.sqrt(test.n)
    assert (rows.prediction == rows.label).mean() >= accuracy(
        ref_model, test
    ) - tolerance
    assert (
        brute_force.auc(rows.margin.to_numpy(), test.y)
        >= brute_force.auc(ref_model.margins(test.x), test.y) - tolerance
    )


def test_odds_ratios_match_converged_reference(spark, folder, known):
    rows = (
        jobs.logistic_odds_ratios(spark, folder)
        .toPandas()
        .set_index("feature")
        .loc[list(FEATURES)]
    )
    assert rows.stddev.to_numpy() == pytest.approx(known.x.std(axis=0, ddof=1))
    expected = np.exp(fit_logistic(known.x, known.y, penalty=0.01).weights[:-1])
    assert rows.odds_ratio.to_numpy() == pytest.approx(expected, rel=1e-6)


def test_convergence_trace_decreases_from_label_entropy_to_minimum_loss(
    spark, folder, known
):
    trace = jobs.logistic_convergence_trace(spark, folder).toPandas()
    x, y = known.train.x, known.train.y
    pos_rate = y.mean()
    min_loss = brute_force.log_losses(fit_logistic(x, y).margins(x), y).mean()
    assert (
        trace.iteration.tolist() == list(range(len(trace)))
        and trace.log_loss.is_monotonic_decreasing
    )
    assert trace.log_loss[0] == pytest.approx(
        -pos_rate * math.log(pos_rate) - (1 - pos_rate) * math.log(1 - pos_rate)
    )
    assert -1e-9 <= trace.log_loss.iloc[-1] - min_loss <= 0.0001 + 5 / len(y)
    assert trace.excess_loss.iloc[-1] == 0


def test_class_weights_match_a_converged_weighted_fit(spark, folder, known):
    rows = jobs.class_weighted_logistic(spark, folder).toPandas().sort_values("label")
    train, test = known.train, known.test
    for weighting, weights in (
        ("none", np.ones(2)),
        ("balanced", train.n / (2 * np.bincount(train.y))),
    ):
        metrics = rows[rows.weighting == weighting]
        predicted = fit_logistic(train.x, train.y, row_weights=weights[train.y])(test.x)
        expected = np.mean(
            [(predicted[test.y == label] == label).mean() for label in (0, 1)]
        )
        assert (
            metrics.weight.tolist() == weights.tolist()
            and metrics.support.tolist() == np.bincount(test.y).tolist()
        )
        assert metrics.recall.mean() == pytest.approx(
            expected, abs=0.01 + 1 / math.sqrt(test.n)
        )


def assert_groups_match(rows, ref_examples, groups):
    assert {row[0] for row in rows} == set(groups)
    for group, n_train, n_test, n_correct, *_ in rows:
        subset = brute_force.Examples(ref_examples.rows[groups == group])
        assert (n_train, n_test) == (subset.train.n, subset.test.n)
        if n_test == 0 or len(set(subset.train.y)) < 2:
            assert n_correct is None
        else:
            ref_accuracy = accuracy(
                fit_greedy_tree(subset.train.x, subset.train.y), subset.test
            )
            assert n_correct / n_test >= ref_accuracy - 0.02 - 1 / math.sqrt(n_test)


def test_per_category_accuracy_is_comparable_to_greedy_tree(spark, folder, known):
    categories = (
        known.rows.category_code.fillna("")
        .str.strip(" ")
        .str.lower()
        .replace("", "unknown")
    )
    assert_groups_match(
        jobs.models_per_category(spark, folder).collect(), known, categories
    )


def test_grouped_trees_match_direct_fit_for_any_group_size(spark, awkward_dir):
    ref_examples = brute_force.load_company_examples(awkward_dir)
    group_expr = (
        "CASE WHEN row_id < 30 THEN 0 WHEN row_id < 600 AND label = 1 THEN 1 ELSE 2 END"
    )
    examples = company_examples(spark, awkward_dir, ["row_id"]).withColumn(
        "group", F.expr(group_expr)
    )
    groups = np.select(
        [
            ref_examples.rows.row_id < 30,
            (ref_examples.rows.row_id < 600) & (ref_examples.y == 1),
        ],
        [0, 1],
        2,
    )
    results = holdout_by_group(examples, "group").collect()
    assert_groups_match(results, ref_examples, groups)
    for group, _, _, n_correct in (row for row in results if row.n_correct is not None):
        train, test = (
            examples.where(f"group = {group} AND split = '{split_name}'")
            for split_name in ("train", "test")
        )
        assert (
            n_correct
            == training.predict(training.fit_tree(train), test)
            .where("prediction = label")
            .count()
        )


def test_multiclass_confusion_on_ten_class_embeddings(spark, data_dir):
    rows = jobs.multiclass_confusion(spark, data_dir).toPandas()
    vectors = (
        pd.read_parquet(f"{data_dir}/embeddings.parquet")
        .dropna()
        .astype({"label": int})
    )
    train = vectors[vectors.vec_id.map(brute_force.bucket) < 7000]
    x = np.stack(train.embedding).astype(float)
    y = train.label.to_numpy()

    assert len(rows) == 2 * 2 * 10 * 10 and rows.n_rows.sum() == 2 * len(vectors)
    assert (
        rows.support.tolist()
        == rows.groupby(["model", "split", "actual"]).n_rows.transform("sum").tolist()
    )
    train_accuracy = rows.query("split == 'train' and actual == predicted").groupby(
        "model"
    ).n_rows.sum() / len(y)
    one_vs_rest_margins = np.column_stack(
        [fit_logistic(x, (y == k).astype(int)).margins(x) for k in range(10)]
    )
    tolerance = 0.05 + 2 / math.sqrt(len(y))
    assert train_accuracy["tree"] >= (fit_greedy_tree(x, y)(x) == y).mean() - tolerance
    assert (
        train_accuracy["logistic"]
        >= (one_vs_rest_margins.argmax(axis=1) == y).mean() - tolerance
    )


def test_classify_vectors_allows_noncontiguous_labels_and_drops_invalid_rows(spark):
    valid_rows = [
        (key, [float(key % 3), 1.0], (4, 17, 99)[key % 3]) for key in range(90)
    ]
    invalid_rows = [
        (100, None, 4),
        (101, [1.0], 4),
        (102, [1.0, None], 4),
        (103, [math.nan, 1.0], 4),
        (104, [0.0, 1.0], 100),
    ]
    df = create_local_df(
        spark, valid_rows + invalid_rows, "id bigint, vector array<float>, kind int"
    )
    confusion = classify_vectors(df, "id", "vector", "kind", 2).toPandas()
    assert len(confusion) == 2 * 2 * 3 * 3
    assert (
        confusion.query("actual == predicted").n_rows.sum()
        == confusion.n_rows.sum()
        == 2 * 90
    )
    with pytest.raises(MissingClassError):
        classify_vectors(df.where("kind = 17"), "id", "vector", "kind", 2)


def test_registry_round_trip_preserves_probabilities(spark, awkward_dir, tmp_path):
    examples = company_examples(spark, awkward_dir, ["row_id"]).select(
        "row_id", "features", "label"
    )
    models = [training.fit(kind, examples) for kind in training.MODEL_KINDS]
    write_registry(
        build_registry(
            spark, [RegistryEntry(i, "live", model) for i, model in enumerate(models)]
        ),
        str(tmp_path),
    )
    registry = read_registry(spark, str(tmp_path))

    reloaded_scores = (
        registry_scorer(registry).score(examples).toPandas().sort_values("row_id")
    )
    for i, model in enumerate(models):
        expected = training.score(model, examples).toPandas().sort_values("row_id")
        actual = reloaded_scores[reloaded_scores.model_id == i]
        assert actual.probability.to_numpy() == pytest.approx(
            expected.probability.to_numpy(), abs=1e-12
        )
        assert actual.prediction.tolist() == expected.prediction.tolist()

    reloaded_importances = [
        row.importance
        for row in sorted(node_importances(registry.tree_nodes).collect())
    ]
    assert reloaded_importances == pytest.approx(
        models[0].featureImportances.toArray().tolist()
    )


def test_operating_companies_are_scored_by_both_reloaded_models(spark, folder, known):
    companies = pd.read_parquet(f"{folder}/startups.parquet")
    operating = brute_force.Examples(
        brute_force.filter_scorable(companies[companies.acq_closed.isna()])
    )
    scores = jobs.train_save_and_score(spark, folder)
    tree, logistic = (
        align_to_examples(scores.where(F.col("model") == kind), operating)
        for kind in training.MODEL_KINDS
    )
    ref_probabilities = brute_force.sigmoid(
        fit_logistic(known.x, known.y).margins(operating.x)
    )
    assert tree.probability.nunique() <= 32
    assert np.abs(
        logistic.probability - ref_probabilities
    ).mean() <= 0.02 + 1 / math.sqrt(known.n)


def test_scoring_uses_saved_feature_order_and_overwrites_previous_scores(
    spark, awkward_dir, tmp_path
):
    companies = spark.read.parquet(f"{awkward_dir}/startups.parquet")
    model_dir = str(tmp_path / "models")
    scores_path = str(tmp_path / "scores")
    jobs.run_training(companies, model_dir, ModelSpec(features=("milestones", "is_ca")))
    jobs.run_scoring(companies, model_dir, scores_path)
    scores = jobs.run_scoring(companies.where("milestones = 5"), model_dir, scores_path)
    assert len(pd.read_parquet(scores_path)) == scores.count() > 0
    assert {row.prediction for row in scores.collect()} == {1.0}
