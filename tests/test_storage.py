"""Test output tables, report files and shared scratch directories. All reports are synthetic test data."""

from unittest.mock import Mock

import pandas as pd
import pytest

from exitcast.operators.ranking import sort_with_position
from exitcast.plans import archive
from exitcast.runtime import (
    CHECKPOINT_SETTING,
    cached,
    collect_at_most,
    new_scratch_path,
    create_local_df,
)
from exitcast.sources.registry import read_registry, write_registry
from exitcast.sources.reports import REPORT_SCHEMA, read_report, write_report
from exitcast.sources.storage import BACKUP_DIR, write_table
from tests.support.awkward import VALID_REPORT


def test_report_round_trip_preserves_special_characters_and_extreme_values(
    spark, tmp_path
):
    rows = [
        ('a/b,"c"', "50%+\r\n", " 工房 ", 0.1 + 0.2),
        ("tree", "recall", "", None),
        ("tree", "x", "0:1", 1e-300),
    ]
    rows += [
        ("tree", "large", str(i), value)
        for i, value in enumerate([2.0**53, 2.0**63, 1e300, float("inf"), -4.0])
    ]
    path = str(tmp_path / "report [1]")
    write_report(
        create_local_df(spark, [("old", "old", "old", 1.0)], REPORT_SCHEMA), path
    )
    write_report(create_local_df(spark, rows, REPORT_SCHEMA), path)
    assert sorted(read_report(spark, path).collect()) == sorted(rows)


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_overwritten_output_is_backed_up_and_hidden_from_readers(spark, tmp_path):
    for n_rows in (3, 5, 2):
        written_df = write_table(spark.range(n_rows), str(tmp_path / "table"))
    assert (
        written_df.count()
        == len(pd.read_parquet(tmp_path / "table"))
        == len(pd.read_parquet(tmp_path))
        == 2
    )
    assert [
        len(pd.read_parquet(backup_dir))
        for backup_dir in sorted((tmp_path / BACKUP_DIR).iterdir())
    ] == [3, 5]


def test_failed_overwrite_preserves_existing_report(spark, tmp_path):
    path = str(tmp_path / "report")
    rows = [("tree", "accuracy", "all", 0.5)]
    write_report(create_local_df(spark, rows, REPORT_SCHEMA), path)
    with pytest.raises(Exception, match="made to fail"):
        write_report(
            spark.range(9).selectExpr(
                "'a' AS model", "double(raise_error('made to fail')) AS value"
            ),
            path,
        )
    assert read_report(spark, path).collect() == rows


def session_stub(master: str, settings: dict) -> Mock:
    session = Mock()
    session.conf.get, session.sparkContext.master = settings.get, master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = session_stub("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/exitcast/job-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_scratch_path(session_stub("k8s://cluster", {}), "job")


def test_sort_with_position_uses_reliable_checkpoint(spark):
    assert (
        "ReliableCheckpointRDD"
        in sort_with_position(spark.range(100), ["id"]).rdd.toDebugString().decode()
    )


def test_write_registry_does_not_overwrite_its_source(spark, awkward_dir, tmp_path):
    registry_dir = str(tmp_path / "my models")
    write_registry(read_registry(spark, awkward_dir), registry_dir)
    with pytest.raises(FileExistsError, match="is an input"):
        write_registry(read_registry(spark, registry_dir).live(), registry_dir)
    assert read_registry(spark, registry_dir).saved_models.count() == 8


def test_cached_preserves_existing_cache(spark):
    df = spark.range(3).cache()
    with cached(df):
        pass
    assert df.storageLevel.useMemory
    df.unpersist()


def test_collect_at_most_enforces_row_limit(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")


def test_archive_import_parses_reports_and_quarantines_malformed_files(spark, tmp_path):
    bodies = {
        "sound": VALID_REPORT,
        "cut": VALID_REPORT[:-3],
        "edited": "ROC,0.7\nAccuracy,nan\n",
    }
    (tmp_path / "in").mkdir()
    for name, body in bodies.items():
        (tmp_path / "in" / name).write_text(body)

    rows = archive.run_archive_import(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).toPandas()
    file_names = rows.report_id.str.rpartition("/")[2]
    assert file_names.value_counts().to_dict() == {"sound": 15, "cut": 14, "edited": 1}
    assert dict(zip(file_names, rows.model, strict=True)) == {
        "sound": "tree",
        "cut": "tree",
        "edited": "logistic",
    }
    assert rows.query("item == 'funding_total_usd'").value.tolist() == [0.75, 0.75]

    quarantine = pd.read_parquet(tmp_path / "out" / "set_aside").sort_values(
        "report_id"
    )
    assert quarantine.body.tolist() == [bodies["cut"], bodies["edited"]]
    assert quarantine.is_cut_off.tolist() == [True, False] and list(
        map(list, quarantine.unreadable)
    ) == [[], ["Accuracy"]]
