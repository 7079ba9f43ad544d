"""Tests for one-hot encoding and imputation with training set medians. All company data is synthetic."""

import math
import random
import statistics

import pandas as pd
import pytest

from exitcast import FEATURES, MissingColumnsError
from exitcast.operators.impute import encode_flags, lower_medians
from exitcast.plans.preparation import prepare_new_rows, run_preparation
from exitcast.runtime import create_local_df
from exitcast.spec import CATEGORY_FLAGS, RAW_FEATURES, STATE_FLAGS
from tests.support.brute_force import bucket

RAW_SCHEMA = (
    "row_id bigint, startup_id bigint, state_code string, category_code string, acq_closed int, "
    + ", ".join(f"{name} double" for name in RAW_FEATURES)
)
TRAIN_KEYS = [key for key in range(50) if bucket(key) < 7000]
TEST_KEYS = [key for key in range(50) if bucket(key) >= 7000]


def make_raw_companies(spark, values_by_id: dict[int, float | None]):
    """Build one row per company, without flag columns, with every raw feature set to the given value."""
    rows = [
        (key, key, "ca", "web", None, *[value] * len(RAW_FEATURES))
        for key, value in values_by_id.items()
    ]
    return create_local_df(spark, rows, RAW_SCHEMA)


def test_encode_flags_sets_one_flag_per_group_and_overwrites_existing_flags(spark):
    expected = {
        (" NY ", "Games_Video"): ["is_ny", "is_gamesvideo"],
        ("tx", "gamesvideo"): ["is_tx", "is_othercategory"],
        ("", "consulting "): ["is_otherstate", "is_consulting"],
        (None, None): ["is_otherstate", "is_othercategory"],
    }
    df = create_local_df(
        spark,
        [(*codes, 2) for codes in expected],
        "state_code string, category_code string, is_CA int",
    )
    actual = encode_flags(df).collect()
    assert {
        row[:2]: [flag for flag in STATE_FLAGS + CATEGORY_FLAGS if row[flag]]
        for row in actual
    } == expected


def test_medians_are_exact_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.gauss(0, 1),
            float(rng.random() < 0.5),
            rng.choice([None, math.nan, math.inf]),
        )
        for _ in range(4_000)
    ]
    df = create_local_df(
        spark, rows, "smooth double, tied double, absent double"
    ).repartition(3)
    continuous, tied, _ = zip(*rows, strict=True)
    expected = {
        "smooth": statistics.median_low(continuous),
        "tied": statistics.median_low(tied),
        "absent": 0.0,
    }
    assert lower_medians(df, df.columns) == expected


def test_imputes_train_test_and_new_rows_with_training_medians(spark, tmp_path):
    train = dict(zip(TRAIN_KEYS, [1.0, 2.0, 3.0, 4.0, -math.inf], strict=False))
    test = dict(zip(TEST_KEYS, [900.0, 900.0, 900.0, None], strict=False))
    run_preparation(make_raw_companies(spark, {TRAIN_KEYS[0]: 7.0}), str(tmp_path))
    prepared = run_preparation(
        make_raw_companies(spark, train | test), str(tmp_path)
    ).collect()

    assert (
        len(prepared)
        == len(pd.read_parquet(tmp_path / "prepared"))
        == len(train | test)
    )
    imputed = {
        row.startup_id: (row.features[0], row.n_filled)
        for row in prepared
        if row.n_filled
    }
    assert imputed == dict.fromkeys(
        [TRAIN_KEYS[4], TEST_KEYS[3]], (2.0, len(RAW_FEATURES))
    )

    new_df = make_raw_companies(spark, {1: math.nan}).drop("acq_closed")
    features = (
        prepare_new_rows(new_df, str(tmp_path), str(tmp_path / "new")).first().features
    )
    assert features == [
        2.0 if name in RAW_FEATURES else float(name in ("is_ca", "is_web"))
        for name in FEATURES
    ]


def test_rejects_input_with_missing_code_column(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="state_code"):
        run_preparation(
            make_raw_companies(spark, {1: 1.0}).drop("state_code"), str(tmp_path)
        )
