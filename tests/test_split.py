"""Test that train/test splits are complete, disjoint, random and reproducible."""

import math

import pandas as pd
import pytest

from exitcast.operators import split
from exitcast.plans import preparation
from exitcast.runtime import create_local_df
from tests.support.brute_force import bucket


def assert_about_seventy_percent(rows: pd.DataFrame) -> None:
    assert abs((rows.split == "train").sum() - 0.7 * len(rows)) <= 1 + 5 * math.sqrt(
        0.21 * len(rows)
    )


def test_seeded_split_normalizes_weights_and_uses_given_seed(spark):
    keys_df = spark.range(-50, 300)
    for weights in ((7, 3), (0.7, 0.3)):
        for key, actual_bucket, split_name in split.split_seeded(
            keys_df, weights, seed=5, key="id"
        ).collect():
            assert (actual_bucket, split_name) == (
                bucket(key, 5),
                "train" if bucket(key, 5) < 7000 else "test",
            )


@pytest.mark.parametrize("weights", [(1,), (1, 2, 3), (-1, 2), (0, 0)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weight"):
        split.train_share(weights)


def test_split_without_key_assigns_each_row_once(spark):
    rows = split.split_seeded(spark.range(2_000, numPartitions=3)).toPandas()
    assert sorted(rows.id) == list(range(2_000))
    assert_about_seventy_percent(rows)


def test_unseeded_split_generates_new_seed_and_is_reproducible_from_it(
    spark, awkward_dir
):
    split_df = preparation.unseeded_split(spark, awkward_dir)
    rows = split_df.toPandas().sort_values("row_id", ignore_index=True)
    assert rows.row_id.tolist() == list(range(1_500)) and rows.seed.nunique() == 1
    assert sorted(split_df.collect()) == sorted(split_df.collect())
    assert preparation.unseeded_split(spark, awkward_dir).first().seed != rows.seed[0]

    reproduced_df = split.split_unseeded(
        spark.range(1_500, numPartitions=7), key="id", seed=int(rows.seed[0])
    )
    assert [
        row.split for row in reproduced_df.orderBy("id").collect()
    ] == rows.split.tolist()
    for subset in (
        rows,
        rows[:750],
        rows[rows.startup_id == rows.startup_id.mode()[0]],
    ):
        assert_about_seventy_percent(subset)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_stratified_split_is_exact_in_each_class(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    companies = pd.read_parquet(f"{input_dir}/startups.parquet")
    rows = preparation.stratified_split(spark, input_dir).toPandas()
    assert sorted(rows.row_id) == sorted(
        companies.row_id[companies.acq_closed.isin([0, 1])]
    )
    for _, class_rows in rows.groupby("label"):
        assert (class_rows.split == "train").sum() == 7 * len(class_rows) // 10
        for key in ("row_id", "startup_id"):
            assert_about_seventy_percent(
                class_rows.sort_values(key)[: len(class_rows) // 2]
            )


def test_stratified_split_is_exact_with_many_rows_per_hash_range(spark):
    df = spark.range(300_000).selectExpr("id", "int(id % 3 = 0) AS label")
    counts = (
        split.split_stratified(df, "label", "id")
        .where("split = 'train'")
        .groupBy("label")
        .count()
    )
    assert dict(counts.collect()) == {0: 140_000, 1: 70_000}


def test_stratified_split_handles_small_classes_regardless_of_partitioning(spark):
    labels = [0] * 10 + [1] * 2 + [2] + [None]
    df = create_local_df(spark, enumerate(labels), "id bigint, label int")
    results = [
        sorted(split.split_stratified(df.repartition(n), "label", "id").collect())
        for n in (1, 5)
    ]
    assert results[0] == results[1]
    assert [row.label for row in results[0] if row.split == "train"] == [0] * 7 + [1]


def test_stratified_split_handles_empty_input(spark, empty_dir):
    assert preparation.stratified_split(spark, empty_dir).collect() == []


def test_rejects_null_key(spark):
    with pytest.raises(Exception, match="key firm is null"):
        split.split_seeded(
            spark.range(5).selectExpr("nullif(id, 3) AS firm"), key="firm"
        ).collect()
