from __future__ import annotations

import threading
from pathlib import Path

import pytest

from earshot.jobs import capture_table
from earshot.locations import READ_AHEAD_BYTES, MAX_CONCURRENT_REQUESTS, Location
from earshot.sources.captures import read_captures
from earshot.sources.listing import list_files, walk
from tests.building import make_df, collect_sorted

# Skewed directory tree: nearly all files are under a single year and month.
FILES = sorted(
    [f"reviews/2024/05/{day}/{n}.json" for day in range(30) for n in range(5)]
    + ["reviews/7", "page/a/8"]
)


def create_files(root: Path, files: dict[str, bytes]) -> Location:
    location = Location.parse(str(root))
    location.write_all(files.items())
    return location


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> Location:
    root = tmp_path_factory.mktemp("archive")
    (root / "empty/inside").mkdir(parents=True)
    return create_files(
        root,
        dict.fromkeys(
            [*FILES, "reviews/2024/_temporary/1", "reviews/2024/05/.1.crc"], b""
        ),
    )


@pytest.mark.parametrize("effort", [1, 1000, 20_000])
def test_each_file_is_listed_once_regardless_of_listing_budget(spark, archive, effort):
    assert collect_sorted(
        list_files(spark, archive, ["reviews", "page", "empty"], effort)
    ) == list(zip(FILES))


def test_directory_tree_without_files_returns_empty_listing(spark, archive):
    assert list_files(spark, archive, ["empty"]).isEmpty()


def test_walk_defers_directories_that_exceed_listing_budget(archive):
    deferred_dirs = [
        path for path, is_file in walk(archive, "reviews", 1000) if not is_file
    ]
    assert sorted(deferred_dirs) == sorted(
        f"reviews/2024/05/{day}" for day in range(30)
    )


def test_listing_is_unaffected_by_files_added_later(spark, tmp_path):
    root = create_files(tmp_path, {"reviews/1": b""})
    listing = list_files(spark, root, ["reviews"])
    root.write("reviews/2", b"")
    assert collect_sorted(listing) == [("reviews/1",)]


def test_reads_run_concurrently_and_preserve_order(tmp_path, monkeypatch):
    files = {str(n): bytes(n) for n in range(3 * MAX_CONCURRENT_REQUESTS)}
    root = create_files(tmp_path, files)
    barrier = threading.Barrier(MAX_CONCURRENT_REQUESTS)
    original_open = Location.open

    def open_after_barrier(location: Location, name: str):
        barrier.wait(timeout=10)
        return original_open(location, name)

    monkeypatch.setattr(Location, "open", open_after_barrier)
    assert list(root.read_all(files)) == list(files.values())


def test_large_files_are_not_read_ahead(tmp_path):
    root = create_files(tmp_path, dict.fromkeys("ab", bytes(READ_AHEAD_BYTES + 1)))
    contents = root.read_all("ab")
    replacement = b"x" * (READ_AHEAD_BYTES + 1)
    assert len(next(contents)) == READ_AHEAD_BYTES + 1
    root.write("b", replacement)
    assert next(contents) == replacement


def test_read_and_write_errors_propagate(tmp_path):
    root = create_files(tmp_path, {"file": b""})
    with pytest.raises(FileNotFoundError):
        list(root.read_all(["file", "missing"]))
    with pytest.raises(OSError):
        root.write_all([("fine", b""), ("file/below", b"")])


def test_batching_by_byte_size_preserves_path_to_body_mapping(spark, tmp_path):
    files = {
        f"page/{size}": b"x" * size
        for size in (0, 1, 2, 40, 41, 42, 43, 99, 100, 500, *range(50, 90))
    }
    create_files(tmp_path, files)
    captures = read_captures(
        make_df(spark, "path string", zip(files)), str(tmp_path), batch_bytes=100
    )
    assert collect_sorted(captures) == sorted(
        (path, content.decode(), len(content)) for path, content in files.items()
    )


def test_interrupted_load_keeps_committed_batches(spark, tmp_path, folder, monkeypatch):
    root = tmp_path / "captures"
    paths = [f"reviews/{n}.json" for n in range(25)]
    batch_sizes = []

    def interrupt_on_third_batch(batch, capture_root):
        if len(batch_sizes) == 2:
            raise KeyboardInterrupt
        batch_sizes.append(batch.count())
        return read_captures(batch, capture_root)

    create_files(root, dict.fromkeys(paths, b"first"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(capture_table, "read_captures", interrupt_on_third_batch)
        capture_table.load_captures(spark, str(root), folder, commit_every=10)
    create_files(root, dict.fromkeys(paths, b"second"))
    loaded = capture_table.load_captures(spark, str(root), folder, commit_every=10)
    assert collect_sorted(loaded, "capture_id") == list(zip(range(25)))
    assert collect_sorted(loaded.groupBy("body").count()) == [
        ("first", sum(batch_sizes)),
        ("second", 25 - sum(batch_sizes)),
    ]
