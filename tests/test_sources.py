from __future__ import annotations

import io
import urllib.error
import urllib.request
from itertools import count
from pathlib import Path

import pytest

from earshot.jobs.capture_table import load_captures
from earshot.sources.captures import scan_captures
from earshot.sources.transports import http_transport
from tests.building import collect_sorted

# Dummy key for these tests, not a real credential.
SECRET = "made-up-key"


def save(root: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_scan_captures_reads_whole_files_unmodified(spark, tmp_path, scheme):
    root = tmp_path / "my captures"
    text = "\N{BYTE ORDER MARK} é\r\n\r\x00\n"
    save(
        root,
        {
            "reviews/1.json": text.encode(),
            "reviews/day/one/2": b"",
            "page/1.gz": b"\xff",
            "page/notes": b"?",
        },
    )
    save(
        root,
        {
            "page/_SUCCESS": b"",
            "page/.1.crc": b"",
            "page/_temporary/3": b"",
            "other/4": b"",
        },
    )
    assert collect_sorted(
        scan_captures(spark, f"{scheme}{root}/"),
        "kind",
        "capture_id",
        "body",
        "n_bytes",
    ) == [
        ("page", None, "?", 1),
        ("page", 1, "\N{REPLACEMENT CHARACTER}", 1),
        ("reviews", 1, text, 11),
        ("reviews", 2, "", 0),
    ]


def test_scan_captures_raises_on_missing_folder(spark, folder):
    with pytest.raises(FileNotFoundError, match="none of the folders"):
        scan_captures(spark, folder)


def test_rerun_loads_only_new_files(spark, tmp_path, folder):
    root = tmp_path / "captures"
    save(root, {f"reviews/{capture_id}.json": b"same" for capture_id in range(40)})
    load_captures(spark, str(root), folder)
    assert len(list(Path(folder).glob("kind=reviews/*.parquet"))) == 1

    save(root, {"reviews/0.json": b"changed since", "page/0.html": b"new"})
    captures_df = load_captures(spark, str(root), folder)
    assert collect_sorted(captures_df.groupBy("kind", "body").count()) == [
        ("page", "new", 1),
        ("reviews", "same", 40),
    ]


def test_http_transport_adds_credentials_to_url_at_send_time(monkeypatch):
    def fake_urlopen(url, timeout):
        if "gone" in url:
            raise urllib.error.HTTPError(url, 410, "Gone", {}, None)
        response = io.BytesIO(url.encode())
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    send = http_transport({"key": SECRET}).send
    assert send({"url": "https://example.com/r?a=1"}, 1) == (
        200,
        f"https://example.com/r?a=1&key={SECRET}",
    )
    assert send({"url": "https://example.com/gone"}, 1) == (410, None)
