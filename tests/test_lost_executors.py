"""Tests that results are unchanged when all executor state is lost during a job."""

import pytest

from exitcast.operators import ranking, training
from exitcast.plans import (
    evaluation,
    evaluation_sql,
    exports,
    preparation,
    profiling,
    profiling_sql,
)
from tests.support.compare import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as the scheduler does when executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (evaluation.sort_predictions, evaluation_sql.SORTED_PREDICTIONS),
        (evaluation.gains_by_decile, evaluation_sql.GAINS),
        (evaluation.late_outcome_evaluation, evaluation_sql.LIVE_RESULTS),
        (profiling.best_split_per_feature, profiling_sql.BEST_SPLITS),
    ],
    ids=["sort", "gains", "outcomes", "splits"],
)
def test_result_is_recomputed_after_executor_loss(spark, awkward_dir, job, statement):
    result = job(spark, awkward_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result, awkward_dir, statement)


def test_sort_positions_survive_executor_loss_during_checkpointing(
    spark, awkward_dir, monkeypatch
):
    original_checkpointed = ranking.checkpointed

    def checkpoint_then_lose_executors(df):
        checkpointed_df = original_checkpointed(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(ranking, "checkpointed", checkpoint_then_lose_executors)
    assert_matches_sql(
        evaluation.sort_predictions(spark, awkward_dir),
        awkward_dir,
        evaluation_sql.SORTED_PREDICTIONS,
    )


def test_random_split_is_stable_after_executor_loss(spark, awkward_dir):
    split_df = preparation.unseeded_split(spark, awkward_dir).repartition(3)
    expected = sorted(split_df.collect())
    simulate_executor_loss(spark)
    assert sorted(split_df.collect()) == expected


def test_report_is_unchanged_when_cache_is_lost_before_fit(
    spark, data_dir, monkeypatch
):
    expected = sorted(exports.decision_tree_report(spark, data_dir).collect())
    original_training_set = training._training_set

    def prepare_then_lose_executors(*args):
        training_set = original_training_set(*args)
        simulate_executor_loss(spark)
        return training_set

    monkeypatch.setattr(training, "_training_set", prepare_then_lose_executors)
    assert sorted(exports.decision_tree_report(spark, data_dir).collect()) == expected
