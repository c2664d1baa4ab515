from __future__ import annotations

import re

import pytest

from earshot import workspace
from earshot.folders import Folder
from earshot.sinks.exports import write_csv, write_run
from earshot.sinks.versioned import VersionedTable, sum_by, upsert_by
from tests.building import read_csv_rows, make_df, collect_sorted
from tests.stopping import stopped_before_publishing

COUNTS_SCHEMA = "key int, n bigint"


def test_write_csv_preserves_values_and_overwrites_previous_output(spark, folder):
    values = ['say "hi", \\', " padded ", "a\nb", "a\rb", "a\r\nb", "#é電🙂", "", None]
    write_csv(make_df(spark, "old int", [[1]]), folder)
    df = make_df(
        spark,
        "n int, text string, last int",
        [(-n, value, 1) for n, value in enumerate(values)],
    )
    write_csv(df, folder, ["text", "last"], order_by=["n"])
    assert read_csv_rows(folder) == [
        ["text", "last"],
        *([value or "", "1"] for value in reversed(values)),
    ]


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_run_overwrites_only_its_own_partition(spark, folder):
    def make_tables(n):
        return {
            "first": make_df(spark, "n int", [[n]]),
            "second": make_df(spark, "n int", [[-n]]),
        }

    run_tag = write_run(make_tables(1), folder)
    assert re.fullmatch(r"\d{8}-\d{6}", run_tag)
    write_run(make_tables(2), folder, "20240101-000000")
    write_run(make_tables(3), folder, "20240101-000000")
    assert collect_sorted(spark.read.csv(f"{folder}/second", header=True)) == [
        ("-1", run_tag),
        ("-3", "20240101-000000"),
    ]
    with pytest.raises(ValueError, match="yyyyMMdd-HHmmss"):
        write_run(make_tables(4), folder, "../..")


@pytest.fixture
def counts(spark, folder):
    table = VersionedTable(spark, folder, COUNTS_SCHEMA, "key div 10")
    assert collect_sorted(table.read()) == []
    table.merge(
        make_df(spark, COUNTS_SCHEMA, [(1, 1), (2, 1), (11, 1)]),
        sum_by("key"),
        label="first",
    )
    return table


def test_merge_rewrites_only_affected_partitions(spark, counts):
    affected_files, unaffected_files = (
        counts.read([partition]).inputFiles() for partition in "01"
    )
    assert counts.merge(
        make_df(spark, COUNTS_SCHEMA, [(2, 5), (3, 5)]), upsert_by("key")
    ) == {"0"}
    assert collect_sorted(counts.read()) == [(1, 1), (2, 5), (3, 5), (11, 1)]
    assert (
        counts.read(["1"]).inputFiles() == unaffected_files
        and counts.note("label") == "first"
    )
    assert [f"file://{path}" for path in counts.superseded_folders()] == [
        affected_files[0].rpartition("/")[0]
    ]


def test_appends_are_compacted_and_interrupted_compaction_loses_no_data(spark, counts):
    def append(key):
        counts.append(
            make_df(spark, COUNTS_SCHEMA, [(key, 1)]),
            lambda df: df.groupBy("key").sum("n").toDF("key", "n"),
        )

    for _ in range(6):
        append(1)
    with stopped_before_publishing(after_versions=1):
        append(1)
    assert counts.read(["0"]).count() == 9
    append(3)
    assert collect_sorted(counts.read()) == [(1, 1), (1, 7), (2, 1), (3, 1), (11, 1)]


def test_release_deletes_only_scratch_tables(spark, folder):
    spark.range(3).write.parquet(folder)
    scratch_df = workspace.materialize(spark.range(3))
    scratch_folder = Folder(spark, scratch_df.inputFiles()[0].rpartition("/")[0])
    workspace.release(scratch_df, spark.read.parquet(folder))
    assert not scratch_folder.exists() and spark.read.parquet(folder).count() == 3


def test_replace_with_empty_df_clears_partition(spark, counts):
    counts.replace(["0"], make_df(spark, COUNTS_SCHEMA, []))
    assert collect_sorted(counts.read()) == [(11, 1)]


def test_interrupted_merge_preserves_previous_version(spark, counts):
    updates_df = make_df(spark, COUNTS_SCHEMA, [(1, 5), (21, 5)])
    with stopped_before_publishing():
        counts.merge(updates_df, sum_by("key"), label="second")
    assert (
        collect_sorted(counts.read()) == [(1, 1), (2, 1), (11, 1)]
        and counts.note("label") == "first"
    )
    assert counts.superseded_folders() == []

    counts.merge(updates_df, sum_by("key"))
    assert collect_sorted(counts.read()) == [(1, 6), (2, 1), (11, 1), (21, 5)]


def test_table_keeps_original_partitioning(spark, folder, counts):
    VersionedTable(spark, folder, COUNTS_SCHEMA, "key div 5").merge(
        make_df(spark, COUNTS_SCHEMA, [(11, 5)]), sum_by("key")
    )
    assert counts.parts() == {"0", "1"} and collect_sorted(counts.read()) == [
        (1, 1),
        (2, 1),
        (11, 6),
    ]


def test_published_file_is_never_overwritten(spark, folder):
    Folder(spark, folder).publish_text("one", "é")
    with pytest.raises(FileExistsError):
        Folder(spark, folder).publish_text("one", "other")
    assert (
        Folder(spark, folder).names() == ["one"]
        and Folder(spark, folder).read_text("one") == "é"
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    session = spark.newSession()
    shared_folder = workspace.get_shared_folder(session).removeprefix("file:")
    assert all(
        shared_folder in path
        for path in workspace.materialize(session.range(3)).inputFiles()
    )


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_folder(spark)
