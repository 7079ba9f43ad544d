"""Tests for query plan properties that matter at scale: scans, shuffles and broadcasts."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from exitcast.operators import curves, keyed, scoring
from exitcast.operators.prepare import labelled_examples
from exitcast.plans import evaluation, preparation, profiling, serving, serving_sql
from exitcast.sources.exports import DECLARED_LAYOUT, parse_lines, read_lines
from exitcast.streaming.outcomes import join_within_horizon
from tests.support import awkward
from tests.support.compare import assert_matches_sql


def explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def find_shuffles(df) -> list[str]:
    return re.findall(r"\bExchange (\w+(?:\(.*?\))?)", explain_plan(df))


@pytest.mark.parametrize(
    "job",
    [
        preparation.modelling_table,
        preparation.assemble_features,
        preparation.seeded_split,
        preparation.unseeded_split,
        preparation.preview_examples,
        serving.score_with_saved_trees,
        serving.score_with_saved_logistic,
        serving.logistic_reason_codes,
    ],
    ids=lambda job: job.__name__,
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, data_dir, job):
    result = job(spark, data_dir)
    assert find_shuffles(result) == []
    assert not re.search(
        "Python|InArrow|InPandas|NestedLoop|Cartesian", explain_plan(result)
    )


def test_metrics_use_column_pruning_and_predicate_pushdown(spark, data_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = explain_plan(evaluation.accuracy_by_run(spark, data_dir))
    assert "EqualTo(split,test)" in plan and plan.count("FileScan") == 1
    assert (
        "ReadSchema: struct<run_id:bigint,model:string,split:string,prediction:double,label:double>"
        in plan
    )


def test_profiles_prune_description_column(spark, data_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "5000")
    for job in (
        profiling.column_profile,
        profiling.best_split_per_feature,
        serving.top_prospects,
    ):
        assert "description" not in explain_plan(job(spark, data_dir))


@pytest.mark.parametrize(
    "job",
    [serving.top_prospects, preparation.validate_startups],
    ids=lambda job: job.__name__,
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, job):
    assert re.search("WindowGroupLimit .* Partial", explain_plan(job(spark, data_dir)))


@pytest.mark.parametrize(
    "job",
    [evaluation.roc_auc, evaluation.best_threshold, evaluation.gains_by_decile],
    ids=lambda job: job.__name__,
)
def test_score_windows_are_partitioned_by_block(spark, data_dir, job):
    windows = re.findall(
        r"Window \[.*\], \[(.*?)\], \[(.*?)\]$",
        explain_plan(job(spark, data_dir)),
        re.M,
    )
    partition_specs = [
        partition
        for partition, order in windows
        if re.search("probability|descending", order)
    ]
    assert partition_specs and all(
        "block" in partition for partition in partition_specs
    )


def test_ranking_reads_input_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    scored = spark.range(1_000).selectExpr(
        "id / 1000 AS probability", "int(id >= 500) AS label"
    )
    assert (
        curves.roc_auc(scored.mapInArrow(count_rows, scored.schema)).first().auc == 1
        and n_read.value == 1_000
    )


def test_quantile_sketches_are_merged_in_two_levels(spark, data_dir):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)",
        explain_plan(profiling.approx_feature_bins(spark, data_dir)),
    )
    assert (
        len(shuffle_keys) == 3
        and "merger" in shuffle_keys[-1]
        and "value" in shuffle_keys[-2]
    )


def test_exports_are_validated_and_parsed_once_without_shuffle(
    spark, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    (tmp_path / "a.csv").write_text(awkward.HEADER)
    plan = explain_plan(
        labelled_examples(
            parse_lines(read_lines(spark, str(tmp_path))).where("status = 'ok'")
        )
    )
    assert "Exchange" not in plan and "FileScan text" in plan
    assert (
        plan.count("from_csv")
        == plan.count("malformed) ") + plan.count("malformed END")
        == 1
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = spark.range(40_000).selectExpr("id", "if(id % 5 > 0, 7, id) AS key")
    lookup = spark.range(0, 40_000, 7).selectExpr("id AS key", "id * 2 AS twice")
    joined = keyed.lookup_join(
        facts, lookup, "key", keyed.find_hot_keys(facts, "key"), "id"
    )
    assert (
        joined.exceptAll(facts.join(lookup, "key", "left")).isEmpty()
        and joined.count() == 40_000
    )
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 40_000 / 3
    )


def test_outcome_join_splits_skewed_partition_with_aqe(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    predictions = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS prediction_id",
        "if(id % 10 > 0, 7, id) AS startup_id",
        "'tree' AS model",
        "1D AS prediction",
        "0L AS at",
    )
    outcomes = spark.range(8).selectExpr(
        "id AS outcome_id", "id AS startup_id", "1 AS actual", "5L AS at"
    )
    matches = join_within_horizon(predictions, outcomes, horizon=10)
    assert len(matches.collect()) == 36_001 and "skew=true" in explain_plan(matches)


def test_outcome_join_salts_known_hot_key(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    predictions = spark.range(8_000).selectExpr(
        "id AS prediction_id",
        "7L AS startup_id",
        "'tree' AS model",
        "1D AS prediction",
        "0L AS at",
    )
    outcomes = spark.range(8).selectExpr(
        "id AS outcome_id", "id AS startup_id", "1 AS actual", "5L AS at"
    )
    sizes = (
        join_within_horizon(predictions, outcomes, 10, hot=[7])
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert sizes.sum() == 8_000 and sizes.max() < 8_000 / 2


def test_scores_are_unchanged_when_node_table_is_too_large_to_inline(
    spark, awkward_dir, monkeypatch, setting
):
    monkeypatch.setattr(scoring, "MAX_CONSTANT_NODES", 3)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    scores = serving.score_with_saved_trees(spark, awkward_dir)
    assert "BroadcastHashJoin" in explain_plan(scores) and find_shuffles(scores) == []
    assert_matches_sql(scores, awkward_dir, serving_sql.TREE_SCORES)
    assert_matches_sql(
        serving.compare_saved_models(spark, awkward_dir),
        awkward_dir,
        serving_sql.MODEL_COMPARISON,
    )

    monkeypatch.setattr(scoring, "MAX_BROADCAST_ROWS", 12)
    scores = serving.score_with_saved_trees(spark, awkward_dir)
    exchanges = re.findall(r"\bExchange (.*)", explain_plan(scores))
    assert exchanges and all("salt" in exchange for exchange in exchanges)
    assert_matches_sql(scores, awkward_dir, serving_sql.TREE_SCORES)


def test_scoring_codegen_stays_below_jit_method_size_limit(spark, data_dir, setting):
    setting("spark.sql.adaptive.enabled", "false")
    for job in (
        serving.score_with_saved_trees,
        serving.logistic_reason_codes,
        serving.permutation_importance,
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(job(spark, data_dir), "codegen")
        )
        assert max(map(int, method_sizes)) < 8_000


def test_filter_on_parsed_fields_does_not_reparse_lines(spark, data_dir):
    lines = read_lines(spark, f"{data_dir}/csv_lines.parquet")
    assert (
        explain_plan(labelled_examples(DECLARED_LAYOUT.typed(lines))).count("from_csv")
        == 1
    )
