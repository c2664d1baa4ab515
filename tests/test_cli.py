from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

import earshot
from earshot.cli import main
from tests.building import read_csv_rows
from tests.comparing import data_folder


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: str) -> str:
        main(["--data", data_folder("sf0.001"), *args])
        return capsys.readouterr().out

    return run_cli


def test_default_command_prints_one_column_per_source(run):
    assert "|Q.A SITES|" in run()
    assert "|TWITTER|ALL SOURCES|" in run("daily", "--source", "TWITTER_GRID")


def test_queries_can_be_listed_and_saved(spark, run, folder):
    assert "review_stats: " in run("--list")
    run("query", "review_stats", "--out", folder)
    assert spark.read.parquet(f"{folder}/review_stats").count() > 0


@pytest.mark.parametrize(
    ("command", "export"),
    [
        (
            "report Zelvano --country USA --language en --tag 20240101-000000",
            "top_terms/run_tag=20240101-000000",
        ),
        ("export-dashboard", "sentiment"),
        ("archive-runs", "stopped_runs"),
        ("deliver-runs", "stopped_runs"),
    ],
)
def test_jobs_write_to_output_directory(run, folder, command, export):
    run(*command.split(), "--out", folder)
    assert len(read_csv_rows(f"{folder}/{export}")) > 1


def test_export_run_writes_all_three_tables_for_latest_run(run, folder):
    stdout = run("export-run", "--out", folder)
    exports = sorted(Path(folder).glob("*/run_tag=*"))
    assert [export.parent.name for export in exports] == [
        "daily_mentions",
        "latest_mentions",
        "sentiment",
    ]
    assert all(export.name.removeprefix("run_tag=") in stdout for export in exports)


def test_indexed_reviews_are_searchable_by_keyword(run, folder):
    run("index-reviews", "--buckets", "4", "--out", folder)
    assert "|   1|prd" in run("find-reviews", "Battery life", "--index", folder)


def test_stream_resumes_from_backfill(run, folder):
    command = [
        "stream",
        "daily-mentions",
        "--inbox",
        f"{folder}/inbox",
        "--out",
        folder,
    ]
    backfill_output = run(*command, "--backfill", "2")
    assert (
        "|2024-" in backfill_output
        and run(*command, "--files-per-batch", "1") == backfill_output
    )


def test_tasks_run_without_package_installed_on_workers(tmp_path):
    """The package is on the driver's import path only, not on that of its Python workers."""
    import_root = str(Path(earshot.__file__).parent.parent)
    script = f"import sys; sys.path.insert(0, {import_root!r}); from earshot.cli import main; main()"
    args = [
        "--local",
        "2",
        "--data",
        data_folder("sf0.001"),
        "query",
        "extract_page_records",
    ]
    result = subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        capture_output=True,
        timeout=300,
    )
    assert b"|page_id|pos|" in result.stdout, result.stderr.decode()
