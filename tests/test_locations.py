from __future__ import annotations

import os

import pytest
from earshot.locations import Location, UnreachableFolderError
from earshot.sources.captures import scan_captures
from tests.building import session_with_viewfs


@pytest.mark.parametrize(
    ("address", "parts"),
    [
        ("hdfs:/user/x/", ("hdfs", "", "/user/x")),
        (
            "hdfs://names.example.com:8020/a b/50%",
            ("hdfs", "names.example.com:8020", "/a b/50%"),
        ),
        ("s3a://example-bucket", ("s3a", "example-bucket", "")),
        ("file:///data/x", ("file", "", "/data/x")),
        ("run:1/x", ("file", "", os.path.abspath("run:1/x"))),
    ],
)
def test_parse_preserves_uri_scheme_and_round_trips(address, parts):
    assert (
        Location.parse(address)
        == Location(*parts)
        == Location.parse(str(Location(*parts)))
    )


def test_path_without_scheme_resolves_to_session_default_filesystem(spark, tmp_path):
    session = session_with_viewfs(spark, "/mounted-store", tmp_path)
    expected = Location("file", "", f"{tmp_path}/not yet/made")
    assert Location.of(session, "/mounted-store/not yet/made/") == expected
    assert Location.of(session, f"file:{tmp_path}/not yet/made") == expected
    assert Location.of(spark, "/mounted-store/x") == Location(
        "file", "", "/mounted-store/x"
    )


def test_directory_unreachable_from_tasks_fails_fast_on_driver(spark, tmp_path):
    with pytest.raises(UnreachableFolderError, match="tasks cannot open viewfs:"):
        scan_captures(
            session_with_viewfs(spark, "/archive/reviews", tmp_path), "/archive"
        )
    with pytest.raises(UnreachableFolderError):
        Location.parse("ftp://files.example.com/x")


def test_write_overwrites_entire_file_and_leaves_no_temp_file(tmp_path):
    location = Location.parse(str(tmp_path))
    for content in (b"a long first version", b"short"):
        location.write("deep/er/x.gz", content)
    assert location.read("deep/er/x.gz") == b"short"
    assert list(location.entries("deep/er")) == [("x.gz", False)]
