"""Read saved captures: one response, widget payload or page per file.

The layout is ``<root>/<kind>/[any subfolders/]<capture_id>[.<extension>]``.

Files are listed and read on executors. Spark's built-in file sources would hold the whole listing in
one process and silently skip empty files, but an empty response is still a valid capture.
The root is resolved like any Spark path; one that tasks cannot open raises ``UnreachableFolderError``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.folders import Folder
from earshot.locations import Location
from earshot.session import get_parallelism
from earshot.sources.listing import list_files

CAPTURE_KINDS = ("reviews", "activity", "sentiment", "page")

_BATCH_BYTES = 8 << 20


def list_captures(
    spark: SparkSession, root: str, kinds: Sequence[str] = CAPTURE_KINDS
) -> DataFrame:
    """Return one row per capture file: ``path`` relative to the root, ``kind`` and ``capture_id``.

    Subfolders at any depth are listed in parallel, but each is listed by a single task, so a large
    archive should be split into subfolders, such as one per day. Names that start with ``.`` or ``_``
    are skipped. A file with a non-numeric name has a null id.
    """
    location = Location.of(spark, root)
    root_folder = Folder(spark, root)
    existing_kinds = [kind for kind in kinds if root_folder.holds(kind)]
    if not existing_kinds:
        raise FileNotFoundError(f"{root} has none of the folders {', '.join(kinds)}")
    return list_files(spark, location, existing_kinds).select(
        "path",
        F.substring_index("path", "/", 1).alias("kind"),
        F.substring_index(F.substring_index("path", "/", -1), ".", 1)
        .try_cast("bigint")
        .alias("capture_id"),
    )


def _batch_by_size(
    contents: Iterable[bytes], batch_bytes: int
) -> Iterator[list[bytes]]:
    """Group file contents into batches, yielding each once it reaches or exceeds ``batch_bytes``."""
    batch, buffered_bytes = [], 0
    for content in contents:
        batch.append(content)
        buffered_bytes += len(content)
        if buffered_bytes >= batch_bytes:
            yield batch
            batch, buffered_bytes = [], 0
    if batch:
        yield batch


def read_captures(
    listing: DataFrame, root: str, batch_bytes: int = _BATCH_BYTES
) -> DataFrame:
    """Add each listed file's full text as ``body`` and its size as ``n_bytes``.

    Invalid UTF-8 bytes become U+FFFD; everything else is preserved, including line breaks. Each task
    reads several files concurrently and emits a batch as soon as it has buffered ``batch_bytes``.
    """
    location = Location.of(listing.sparkSession, root)

    def read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for contents in _batch_by_size(
                location.read_all(batch["path"].to_pylist()), batch_bytes
            ):
                chunk = batch.slice(offset, len(contents))
                offset = offset + len(contents)
                bodies = pa.array(
                    [data.decode(errors="replace") for data in contents], pa.string()
                )
                sizes = pa.array([len(data) for data in contents], pa.int64())
                yield chunk.append_column("body", bodies).append_column(
                    "n_bytes", sizes
                )

    # The listing is tiny compared with its files, so AQE would coalesce it into too few partitions.
    repartitioned = listing.repartition(get_parallelism(listing.sparkSession), "path")
    return repartitioned.mapInArrow(
        read_bodies, f"{listing.schema.toDDL()}, body string, n_bytes bigint"
    )


def scan_captures(
    spark: SparkSession, root: str, kinds: Sequence[str] = CAPTURE_KINDS
) -> DataFrame:
    """Return one row per capture file: ``path``, ``kind``, ``capture_id``, ``body`` and ``n_bytes``."""
    return read_captures(list_captures(spark, root, kinds), root)
