"""Test that streaming results match batch results regardless of batching, arrival order and restarts.

Crashes are simulated by deleting the commit markers that Spark writes last, which leaves the
directories as if the job had failed just before committing. All exports are synthetic test data.
"""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from exitcast.operators.keyed import latest_per_key
from exitcast.operators.scoring import SavedModel
from exitcast.sources.registry import read_registry
from exitcast.streaming import (
    companies,
    ingest,
    monitoring,
    outcomes,
    retraining,
    scoring,
    tables,
)
from exitcast.streaming import final_tables_sql as expected
from exitcast.streaming.feeds import TriggerConfig
from tests.support import awkward
from tests.support.compare import assert_matches_sql

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


def append_to_feed(table: pa.Table, feed_dir: Path) -> None:
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(table, feed_dir / f"arrival-{len(list(feed_dir.iterdir()))}.parquet")


def simulate_last_batch_crash(output_dir: Path, incomplete_table: str | None) -> None:
    """Delete the last batch's commit files and, if ``incomplete_table`` is given, its ``_SUCCESS`` marker there."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for commit_file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        commit_file.unlink()
    if incomplete_table:
        (output_dir / incomplete_table / f"batch={last_batch_id}" / "_SUCCESS").unlink()


def run_with_restarts(job, feeds: list[str], tmp_path: Path, incomplete_table: str):
    """Run ``job`` on four out-of-order chunks per feed, simulating one crash mid-write and one before commit."""
    paths = [tmp_path / f"{name}.parquet" for name in feeds]
    output_dir = tmp_path / "out"
    for step, chunk_index in enumerate([3, 1, 0, 2]):
        for name, path in zip(feeds, paths, strict=True):
            append_to_feed(awkward.pieces(awkward.tables()[name], 4)[chunk_index], path)
        if step > 0:
            result = job(*map(str, paths), str(output_dir))
        if step in (1, 2):
            simulate_last_batch_crash(
                output_dir, incomplete_table if step == 1 else None
            )
    return result


def test_ingest(spark, awkward_dir, tmp_path):
    counts = run_with_restarts(
        partial(ingest.run_ingest, spark, pace=ONE_FILE_PER_TRIGGER),
        ["csv_lines"],
        tmp_path,
        "examples",
    )
    assert_matches_sql(counts, awkward_dir, expected.FILE_COUNTS)

    outputs = [
        pd.read_parquet(tmp_path / "out" / name) for name in ("examples", "quarantine")
    ]
    lines = awkward.tables()["csv_lines"].to_pandas().query("line_no > 1")
    key_cols = ["file_id", "line_no"]
    assert sorted(pd.concat(outputs)[key_cols].values.tolist()) == sorted(
        lines[key_cols].values.tolist()
    )
    assert len(outputs[1].merge(lines, on=["file_id", "line_no", "line_text"])) == len(
        outputs[1]
    )


def test_directory_ingest_processes_new_file_with_old_mtime(spark, tmp_path):
    state = awkward.make_clean_state(random.Random(0))
    acquired, closed = (
        awkward.make_csv_line(1, state | {"acq_closed": label}) for label in (1, 0)
    )
    (tmp_path / "in").mkdir()
    for name, lines in (
        ("a", [acquired, "", closed, acquired, awkward.HEADER]),
        ("b", []),
        ("c", [closed]),
    ):
        (tmp_path / "in" / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in (awkward.HEADER, *lines))
        )
        if name == "c":
            os.utime(tmp_path / "in" / "c.csv", (0, 1_000_000_000))
        if name != "a":
            counts = ingest.run_ingest(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            )
    counts_by_file = {row.file_id[-5:]: row[1:] for row in counts.collect()}
    assert counts_by_file == {
        "a.csv": (5, 2, 1, 2),
        "b.csv": (0, 0, 0, 0),
        "c.csv": (1, 0, 1, 0),
    }


def test_update_scoring(spark, awkward_dir, tmp_path):
    def run_job(updates_dir, output_dir):
        return scoring.run_update_scoring(
            spark, updates_dir, awkward_dir, output_dir, ONE_FILE_PER_TRIGGER
        )

    scores = run_with_restarts(run_job, ["startup_updates"], tmp_path, "scores")
    assert_matches_sql(scores, awkward_dir, expected.UPDATE_SCORES)
    updates = awkward.tables()["startup_updates"].to_pandas().query("not is_deleted")
    quarantined_ids = pd.read_parquet(tmp_path / "out" / "set_aside").update_id.tolist()
    assert sorted(quarantined_ids) == sorted(
        set(updates.update_id) - {row.update_id for row in scores.collect()}
    )


@pytest.mark.parametrize(
    ("job", "feeds", "table", "statement"),
    [
        (
            scoring.run_latest_scores,
            ["predictions"],
            "latest_scores/changes",
            expected.LATEST_SCORES,
        ),
        (
            monitoring.run_daily_confusion,
            ["predictions"],
            "daily_confusion/changes",
            expected.DAILY_CONFUSION,
        ),
        (
            monitoring.run_monthly_profile,
            ["startup_updates"],
            "monthly_profile/changes",
            expected.MONTHLY_PROFILE,
        ),
        (
            outcomes.run_outcome_matching,
            ["predictions", "outcomes"],
            "matches",
            expected.MATCHED_OUTCOMES,
        ),
    ],
    ids=["latest_scores", "daily_confusion", "monthly_profile", "matches"],
)
def test_streaming_tables_match_batch_sql(
    spark, awkward_dir, tmp_path, job, feeds, table, statement
):
    result = run_with_restarts(
        lambda *paths: job(spark, *paths, ONE_FILE_PER_TRIGGER), feeds, tmp_path, table
    )
    assert_matches_sql(result, awkward_dir, statement)


def test_duplicate_batch_adds_no_matches(spark, awkward_dir, tmp_path):
    feed_dirs = [tmp_path / "predictions.parquet", tmp_path / "outcomes.parquet"]
    for _ in range(2):
        for feed_dir in feed_dirs:
            append_to_feed(awkward.tables()[feed_dir.stem], feed_dir)
        matches = outcomes.run_outcome_matching(
            spark, *map(str, feed_dirs), str(tmp_path / "out")
        )
    assert_matches_sql(matches, awkward_dir, expected.MATCHED_OUTCOMES)


def test_processing_time_trigger_keeps_ingesting_new_files(
    spark, awkward_dir, tmp_path
):
    feed_dir = tmp_path / "feed.parquet"
    output_dir = tmp_path / "out"
    feed_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            scoring.run_latest_scores,
            spark,
            str(feed_dir),
            str(output_dir),
            TriggerConfig(interval="1 second"),
        )
        try:
            for batch_id, chunk in enumerate(
                awkward.pieces(awkward.tables()["predictions"], 2)
            ):
                pq.write_table(chunk, tmp_path / "landing")
                (tmp_path / "landing").rename(feed_dir / f"{batch_id}.parquet")
                deadline = time.monotonic() + 120
                while not (
                    output_dir / "checkpoint" / "commits" / str(batch_id)
                ).exists():
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), awkward_dir, expected.LATEST_SCORES)


@pytest.mark.parametrize("stored", ["scores/batch=0", "latest_scores/changes/batch=7"])
def test_rejects_existing_batches_without_checkpoint(
    spark, awkward_dir, tmp_path, stored
):
    (tmp_path / stored).mkdir(parents=True)
    with pytest.raises(FileExistsError, match="not their checkpoint"):
        scoring.run_latest_scores(
            spark, f"{awkward_dir}/predictions.parquet", str(tmp_path)
        )


def test_upsert_is_idempotent_across_restarts_and_redelivery(
    spark, awkward_dir, tmp_path
):
    job = partial(
        companies.run_upsert,
        spark.read.parquet(f"{awkward_dir}/startups.parquet"),
        pace=ONE_FILE_PER_TRIGGER,
    )
    run_with_restarts(job, ["startup_updates"], tmp_path, "modelling_table/snapshots")
    append_to_feed(
        awkward.tables()["startup_updates"], tmp_path / "startup_updates.parquet"
    )
    result = job(str(tmp_path / "startup_updates.parquet"), str(tmp_path / "out"))
    assert_matches_sql(result, awkward_dir, expected.CURRENT_MODELLING_TABLE)


def test_merge_on_read_table_writes_periodic_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    merge = partial(latest_per_key, keys=["id"], order=["v"])
    table = tables.MergeOnReadTable(spark, str(tmp_path), "id bigint, v int", merge)
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr("id", f"{batch_id} AS v"),
            batch_id,
        )
    assert table.snapshots.batch_ids() == [1, 3]
    assert sorted(table.read().collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]


def test_feed_deduplicates_records_and_prunes_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    df = spark.range(60).selectExpr("id", "id DIV 10 - 1 AS period")
    feed = tables.DeduplicatedFeed(spark, str(tmp_path), df.schema, "id")
    for batch_id in (0, 1, 1, 2, 3, 4):
        new_df, periods = feed.take(
            df.union(df).where(f"id < {10 * batch_id + 10}"), batch_id
        )
        assert periods == {batch_id - 1}
        assert sorted(row.id for row in new_df.collect()) == list(
            range(10 * batch_id, 10 * batch_id + 10)
        )

    pruned_df = feed.before(5, [-1, 3, 9])
    assert pruned_df.count() == 20 and feed.periods_before(5) == {-1, 0, 1, 2, 3}
    scanned_partitions = {
        "/".join(file.split("/")[-4:-1]) for file in pruned_df.inputFiles()
    }
    assert scanned_partitions == {"compacted/batch=1/part=-1", "recent/batch=4/part=3"}


def test_outcome_matching_scans_only_candidate_periods(spark, tmp_path, monkeypatch):
    scanned = []
    original_before = tables.DeduplicatedFeed.before
    monkeypatch.setattr(
        tables.DeduplicatedFeed,
        "before",
        lambda *args: scanned.extend(args[2]) or original_before(*args),
    )
    feed_dirs = [tmp_path / "predictions.parquet", tmp_path / "outcomes.parquet"]
    for feed_dir in feed_dirs:
        append_to_feed(awkward.tables()[feed_dir.stem], feed_dir)
    n_matches = outcomes.run_outcome_matching(
        spark, *map(str, feed_dirs), str(tmp_path / "out")
    ).count()

    scanned.clear()
    future_timestamp = awkward.NEW_YEAR + timedelta(days=3_000)
    future_outcome = {
        "outcome_id": -1,
        "startup_id": 1,
        "outcome": "closed",
        "decided_at": future_timestamp,
    }
    append_to_feed(
        pa.Table.from_pylist([future_outcome], awkward.tables()["outcomes"].schema),
        feed_dirs[1],
    )
    assert (
        outcomes.run_outcome_matching(
            spark, *map(str, feed_dirs), str(tmp_path / "out")
        ).count()
        == n_matches
    )
    assert (
        len(set(scanned)) == 2
        and min(scanned) * 90
        > (awkward.NEW_YEAR.date() - date(1970, 1, 1)).days + 2_000
    )


def test_challenger_is_promoted_only_if_it_outperforms_current_live_model():
    q1, q2, q3 = (date(2024, month, 1) for month in (1, 4, 7))
    refit_ids = {q1: 2, q2: 3, q3: None}
    challengers = [
        retraining.Challenger(period, "tree", 9, model_id, None)
        for period, model_id in refit_ids.items()
    ]
    eval_counts = {
        (1, q1): (10, 5),
        (2, q1): (10, 6),
        (1, q2): (10, 1),
        (2, q2): (10, 7),
        (3, q2): (10, 7),
    }
    decisions = retraining.decide_promotions(
        [SavedModel(1, "tree"), SavedModel(8, "logistic")], challengers, eval_counts
    )
    assert [
        (decision.live_model_id, decision.is_promoted) for decision in decisions
    ] == [(1, True), (2, False), (2, False)]


@pytest.fixture(scope="module")
def quarters() -> list[pa.Table]:
    """Return quarterly updates with concept drift: the labelling rule is inverted for every company from Q2 on."""
    rng = random.Random(1)
    quarters = []
    for quarter in range(4):
        timestamp = awkward.NEW_YEAR + timedelta(days=92 * quarter)
        rows = []
        for startup_id in range(-20, awkward.N_COMPANIES):
            state = awkward.make_clean_state(rng)
            state["acq_closed"] = int((state["milestones"] > 1) == (quarter == 0))
            metadata = {
                "update_id": quarter * 10_000 + startup_id,
                "startup_id": startup_id,
                "is_deleted": False,
            }
            rows.append(
                metadata | {"changed_at": timestamp, "received_at": timestamp} | state
            )
        quarters.append(
            pa.Table.from_pylist(
                rows + rows[:50], awkward.tables()["startup_updates"].schema
            )
        )
    return quarters


def test_retraining_adapts_to_concept_drift(spark, awkward_dir, tmp_path, quarters):
    feed_dir = tmp_path / "feed.parquet"
    startups = spark.read.parquet(f"{awkward_dir}/startups.parquet")
    job = retraining.RetrainingJob(startups, awkward_dir, str(tmp_path / "out"))
    for table in quarters[:3]:
        append_to_feed(table, feed_dir)
    retraining.run_retraining(job, str(feed_dir))
    simulate_last_batch_crash(tmp_path / "out", "decisions")
    append_to_feed(quarters[3], feed_dir)
    decisions = (
        retraining.run_retraining(job, str(feed_dir))
        .toPandas()
        .sort_values(["period_start", "model"])
    )

    assert (
        decisions[~decisions.is_decided].period_start.tolist()
        == [date(2024, 10, 1)] * 2
    )
    decisions = decisions[decisions.is_decided]
    assert decisions.period_start.tolist() == [
        date(2024, month, 1) for month in (1, 1, 4, 4, 7, 7)
    ]
    assert (
        set(decisions.n_test) == {20 + awkward.N_COMPANIES}
        and decisions.refit_model_id.is_unique
    )
    assert (
        decisions.is_promoted.tolist()
        == (decisions.refit_correct > decisions.live_correct).tolist()
    )
    drifted, recovered = decisions[2:4], decisions[4:]
    assert drifted.refit_accuracy.max() < 0.05 and recovered.refit_accuracy.min() > 0.95
    live_models = (
        read_registry(spark, job.current_model_dir())
        .live()
        .saved_models.where("model != 'forest'")
        .collect()
    )
    assert {row.model_id for row in live_models} == set(recovered.refit_model_id)


def test_retraining_decisions_are_unaffected_by_overlapping_files(
    spark, awkward_dir, tmp_path, quarters, monkeypatch
):
    q1, q2, q3, _ = quarters
    early_batch = pa.concat_tables([q1.slice(0, 40), q2.slice(0, 1)])
    scenarios = {
        "ordered": [pa.concat_tables([q1, q2, q3])],
        "overlapping": [early_batch, q1, q3, q2],
    }
    startups = spark.read.parquet(f"{awkward_dir}/startups.parquet")
    results = []
    for name, batches in scenarios.items():
        job = retraining.RetrainingJob(startups, awkward_dir, str(tmp_path / name))
        for table in batches:
            append_to_feed(table, tmp_path / f"{name}.parquet")
            decisions = retraining.run_retraining(
                job, str(tmp_path / f"{name}.parquet")
            )
        stages = read_registry(spark, job.current_model_dir()).saved_models.select(
            "model_id", "stage"
        )
        results.append((sorted(decisions.collect()), sorted(stages.collect())))
    assert results[0] == results[1] and len(results[0][0]) == 6

    # A batch that only appends to the open period must not fit a model or read the registry.
    monkeypatch.setattr(retraining, "read_registry", None)
    extra_updates = q3.set_column(
        0, "update_id", pa.array(range(10**6, 10**6 + len(q3)))
    )
    append_to_feed(extra_updates, tmp_path / "overlapping.parquet")
    assert (
        sorted(
            retraining.run_retraining(
                job, str(tmp_path / "overlapping.parquet")
            ).collect()
        )
        == results[0][0]
    )
