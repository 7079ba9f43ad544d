"""Check that backtests do not leak data from after an outcome. The histories are synthetic."""

from datetime import UTC, datetime

from exitcast import cli
from exitcast.operators.history import final_outcomes, join_prior_states
from exitcast.runtime import create_local_df
from exitcast.sources.reports import read_report
from exitcast.sources.tables import OUTCOMES_SCHEMA, table_path

LISTINGS_SCHEMA = "row_id bigint, startup_id bigint, x double, acq_closed int"
UPDATES_SCHEMA = (
    "update_id bigint, startup_id bigint, changed_at timestamp, received_at timestamp, is_deleted boolean,"
    " x double, acq_closed int"
)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 3, day_of_month, tzinfo=UTC)


def test_final_outcome_is_latest_dated_acquisition_or_closure(spark):
    outcome_rows = [
        (1, 1, "acquired", day(1), day(2)),
        (2, 1, " Closed ", day(1), day(2)),
        (3, 1, "ipo", day(1), day(5)),
        (4, 1, "acquired", None, day(6)),
        (5, 2, None, day(1), day(2)),
    ]
    actual = final_outcomes(
        create_local_df(spark, outcome_rows, OUTCOMES_SCHEMA)
    ).select("startup_id", "outcome_id", "label")
    assert actual.collect() == [(1, 2, 0.0)]


def test_prior_state_is_latest_change_received_before_decision(spark):
    outcome_rows = [(key, key, "closed", day(10), day(20)) for key in range(1, 9)]
    listings = [(key, key, 0.0, None) for key in range(1, 8)] + [
        (20, 1, 1.0, None),
        (21, 6, 1.0, 0),
    ]
    updates = [
        (
            1,
            1,
            day(1),
            day(10),
            False,
            9.0,
            None,
        ),  # Excluded: received exactly at the decision time.
        *[(2, 2, day(5), day(6), False, 2.0, None)] * 2,
        (
            3,
            2,
            day(4),
            day(9),
            False,
            9.0,
            None,
        ),  # Out of order: an older change received later.
        (4, 3, day(5), day(6), True, None, None),
        (5, 4, day(5), day(6), False, float("nan"), None),
        (6, 5, day(5), day(6), False, 5.0, 0),
        *((100 + i, 7, day(5), day(6), False, float(i), None) for i in range(500)),
    ]
    outcomes = final_outcomes(create_local_df(spark, outcome_rows, OUTCOMES_SCHEMA))
    actual = join_prior_states(
        outcomes,
        create_local_df(spark, listings, LISTINGS_SCHEMA),
        create_local_df(spark, updates, UPDATES_SCHEMA),
        ["x"],
    )
    expected = [(1, None, [1.0]), (2, 2, [2.0]), (7, 599, [499.0])]
    assert (
        sorted(actual.select("startup_id", "update_id", "features").collect())
        == expected
    )


def test_report_matches_scores_and_overwrites_previous_run(
    spark, data_dir, awkward_dir, tmp_path
):
    for input_dir in (awkward_dir, data_dir):
        table_paths = [
            table_path(input_dir, name)
            for name in ("startups", "startup_updates", "outcomes")
        ]
        cli.main(["backtest", *table_paths, input_dir, str(tmp_path)])
    schema = "model_id bigint, metric string, item string, value double"
    rows = read_report(spark, str(tmp_path / "report"), schema).collect()
    report = {row[:3]: row.value for row in rows}
    scores = spark.read.parquet(str(tmp_path / "scores")).toPandas()

    assert (
        len(report) == len(rows)
        and {key[0] for key in report} == set(scores.model_id) != set()
    )
    for model_id, group in scores.groupby("model_id"):
        assert (
            report[model_id, "accuracy", "all"]
            == (group.label == group.prediction).mean()
        )
        assert (
            report[model_id, "confusion", "0:1"]
            == ((group.label == 0) & (group.prediction == 1)).sum()
        )
