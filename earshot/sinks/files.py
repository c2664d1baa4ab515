"""Write many small, individually named files from executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.locations import Location


def with_files_written(rows: DataFrame, root: str) -> DataFrame:
    """Write each row's ``texts`` as UTF-8 files to the corresponding ``paths`` under ``root``, and drop ``texts``.

    Files are written lazily when the result is computed, and a row is emitted only after its files
    are written. Each file is overwritten atomically, so task retries are idempotent.
    """
    location = Location.of(rows.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = (text.as_buffer() for text in batch["texts"].flatten())
            location.write_all(
                zip(batch["paths"].flatten().to_pylist(), contents, strict=True)
            )
            yield batch.drop_columns("texts")

    return rows.mapInArrow(write_batches, rows.drop("texts").schema)
