"""Fault injection for simulating a job failure between writing and publishing a table version."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from earshot.folders import Folder


@contextmanager
def stopped_before_publishing(after_versions: int = 0) -> Iterator[None]:
    """Inject a failure after new table data is written but before it is published, and assert the block raises."""
    original_publish = Folder.publish_text
    call_counter = count()

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(call_counter) == after_versions:
            raise OSError("stopped by the test")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
