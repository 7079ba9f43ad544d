"""Batch scoring, explanation, auditing, comparison and backtesting of saved models on the company table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.functions.columns import all_finite, to_double_array, normalize_segment
from exitcast.operators import explain
from exitcast.operators.history import final_outcomes, join_prior_states
from exitcast.operators.keyed import latest_per_key, top_per_key
from exitcast.operators.prepare import assemble_features, labelled_examples
from exitcast.operators.report import holdout_report
from exitcast.operators.scoring import Scorer, registry_scorer, tree_scorer
from exitcast.runtime import new_scratch_path, create_local_df
from exitcast.sources.registry import read_registry, read_registry_table
from exitcast.sources.reports import write_report
from exitcast.sources.storage import has_existing_output, write_table
from exitcast.sources.tables import read_table
from exitcast.spec import KEY_COLUMNS, LABEL, ModelSpec

PROSPECTS_PER_STATE = 20
# Retired models are evaluated with the others but are not eligible for promotion to live.
ELIGIBLE_STAGES = ("live", "candidate")
COMPARISON_SCHEMA = "model_id bigint, model string, stage string, n_rows bigint, n_correct bigint, accuracy double, is_best boolean"


def _read_scorable_rows(
    spark: SparkSession, data_dir: str, scorer: Scorer
) -> DataFrame:
    return assemble_features(
        read_table(spark, data_dir, "startups"), scorer.features, "skip"
    )


def _read_labelled_examples(
    spark: SparkSession, data_dir: str, scorer: Scorer, keep: Sequence[str] = ()
) -> DataFrame:
    return labelled_examples(
        read_table(spark, data_dir, "startups"),
        ModelSpec(features=scorer.features),
        keep,
    )


def score_with_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf, class counts, probability and prediction for each saved tree and scorable company."""
    scorer = tree_scorer(read_registry_table(spark, data_dir, "tree_nodes"))
    scored_df = scorer.score(
        _read_scorable_rows(spark, data_dir, scorer).select(*KEY_COLUMNS, "features")
    )
    return scored_df.select(
        "model_id",
        *KEY_COLUMNS,
        "leaf_no",
        "n_closed",
        "n_acquired",
        "probability",
        "prediction",
    )


def score_with_saved_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin, probability and prediction for each saved logistic model and scorable company."""
    scorer = registry_scorer(read_registry(spark, data_dir).logistic())
    scored_df = scorer.score(
        _read_scorable_rows(spark, data_dir, scorer).select(*KEY_COLUMNS, "features")
    )
    return scored_df.select(
        "model_id", *KEY_COLUMNS, "margin", "probability", "prediction"
    )


def saved_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalised impurity-based feature importances for each saved tree."""
    return explain.node_importances(read_registry_table(spark, data_dir, "tree_nodes"))


def saved_tree_leaf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each leaf's current and training-time acquisition rates to detect stale rules."""
    scorer = tree_scorer(read_registry_table(spark, data_dir, "tree_nodes"))
    return (
        scorer.score(_read_labelled_examples(spark, data_dir, scorer))
        .groupBy("model_id", "leaf_no")
        .agg(
            (F.length(F.bin("leaf_no")) - 1).alias("depth"),
            F.count("*").alias("n_rows"),
            F.avg("label").alias("actual_rate"),
            F.max("probability").alias("trained_rate"),
            F.count_if(F.col("prediction") != F.col("label")).alias("n_wrong"),
        )
    )


def logistic_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that contribute most to each operating company's live logistic score."""
    scorer = registry_scorer(read_registry(spark, data_dir).live().logistic())
    companies = _read_scorable_rows(spark, data_dir, scorer)
    means = explain.feature_means(companies, len(scorer.features))
    reasons_df = explain.reason_codes(
        companies.where(F.col(LABEL).isNull()).select(*KEY_COLUMNS, "features"),
        scorer,
        means,
    )
    return reasons_df.select(
        "model_id",
        "row_id",
        "reason_rank",
        "startup_id",
        "feature",
        "feature_value",
        "contribution",
    )


def top_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 operating companies per state, ranked by the live logistic model's score.

    Only each company's latest row is used. Non-prospect rows carry just their keys through the
    deduplication shuffle.
    """
    scorer = registry_scorer(read_registry(spark, data_dir).live().logistic())
    details = F.struct(
        normalize_segment("state_code").alias("state"),
        "company",
        to_double_array(scorer.features).alias("features"),
    )
    companies = read_table(spark, data_dir, "startups")
    is_prospect = F.col(LABEL).isNull() & all_finite(companies, scorer.features)
    projected_df = companies.select(
        *KEY_COLUMNS, F.when(is_prospect, details).alias("prospect")
    )
    prospects_df = latest_per_key(projected_df, ["startup_id"], ["row_id"]).where(
        F.col("prospect").isNotNull()
    )
    scored_df = scorer.score(prospects_df.select("startup_id", "prospect.*")).drop(
        "features"
    )
    top_df = top_per_key(
        scored_df,
        ["model_id", "state"],
        [F.desc("margin"), "startup_id"],
        PROSPECTS_PER_STATE,
    )
    return top_df.select(
        "model_id", "state", "position", "startup_id", "company", "probability"
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of all saved models on the same companies and flag the best eligible model.

    Ties go to a model that is already live, then to the lowest model ID.
    """
    scorer = registry_scorer(read_registry(spark, data_dir))
    count_rows = scorer.hits(_read_labelled_examples(spark, data_dir, scorer)).collect()
    observed_counts = {row.model_id: (row.n_rows, row.n_correct) for row in count_rows}
    counts_by_model = {
        model.model_id: observed_counts.get(model.model_id, (0, 0))
        for model in scorer.models
    }
    best_model = max(
        (model for model in scorer.models if model.stage in ELIGIBLE_STAGES),
        key=lambda model: (
            counts_by_model[model.model_id][1],
            model.stage == "live",
            -model.model_id,
        ),
        default=None,
    )
    rows = []
    for model in scorer.models:
        n_rows, n_correct = counts_by_model[model.model_id]
        accuracy = n_correct / n_rows if n_rows else None
        rows.append(
            (
                model.model_id,
                model.model,
                model.stage,
                n_rows,
                n_correct,
                accuracy,
                model is best_model,
            )
        )
    return create_local_df(spark, rows, COMPARISON_SCHEMA)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live model's accuracy drop per permuted feature, which is comparable across model kinds."""
    scorer = registry_scorer(read_registry(spark, data_dir).live())
    return explain.permutation_importance(
        _read_labelled_examples(spark, data_dir, scorer, ["row_id"]), scorer, "row_id"
    )


def run_backtest(
    companies: DataFrame,
    updates: DataFrame,
    outcomes: DataFrame,
    model_dir: str,
    output_dir: str,
) -> DataFrame:
    """Score acquired and closed companies with every saved model, using pre-outcome point-in-time features.

    Overwrites the ``scores`` table and a key/value ``report`` with each model's confusion matrix,
    accuracy, precision and recall. Models in all stages are included.
    """
    spark = companies.sparkSession
    report_path = f"{output_dir}/report"
    # Fail fast on an unwritable output path, before any expensive work.
    has_existing_output(spark, report_path)
    scorer = registry_scorer(read_registry(spark, model_dir))
    scored_df = scorer.score(
        join_prior_states(final_outcomes(outcomes), companies, updates, scorer.features)
    )
    predictions_df = scored_df.select(
        "model_id",
        "startup_id",
        "outcome_id",
        "update_id",
        "label",
        "probability",
        "prediction",
    )
    saved_scores_df = write_table(predictions_df, f"{output_dir}/scores")
    report_df = holdout_report(
        saved_scores_df.withColumn("split", F.lit("test")), ["model_id"]
    )
    write_report(
        report_df.where(~F.col("item").isin("train", "test")).repartition(1),
        report_path,
    )
    return saved_scores_df


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every saved model on each company's features as of just before it was acquired or closed."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("startups", "startup_updates", "outcomes")
    )
    return run_backtest(*tables, data_dir, new_scratch_path(spark, "backtest"))
