"""Storage for a tokenized corpus, with constant-time random access by document id.

A store is a directory containing:

- ``shards/``: raw little-endian token ids, with documents concatenated in ascending ``doc_id`` order;
- ``index/``: minimal perfect hash tables mapping each key to its shard, offset and length;
- ``keys/``: the keys in Parquet format, since the hash tables do not store them;
- ``manifest.json``: the token id dtype and the committed files. It is written last.

Each task attempt writes uniquely named files, and the manifest references only the output of
attempts that Spark accepted, so failed and speculative tasks cannot corrupt the store.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from earshot.folders import Folder
from earshot.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    get_lengths,
    runs,
    slice_by_size,
)
from earshot.llm.corpus import text_or_empty
from earshot.llm.perfect_hash import PerfectHashTable
from earshot.llm.word_encoder import shared_encoder
from earshot.locations import Location
from earshot.operators.ordering import SORT_ID, with_window_columns
from earshot.session import get_parallelism
from earshot.workspace import materialize, release

_MANIFEST = "manifest.json"
_LOCATION = np.dtype([("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")])


def _with_digests(keys: DataFrame, n_tables: int) -> DataFrame:
    """Add each key's ``digest`` and hash ``table`` number. Must match the hashing in ``TokenStore.get``."""
    digest = F.unhex(F.md5(F.concat_ws(":", "copy", "doc_id")))
    return keys.withColumn("digest", digest).withColumn(
        "table", F.crc32("digest") % n_tables
    )


def _digests_to_keys(digests: pa.Array) -> np.ndarray:
    return flatten_to_bytes(digests)[0].view("<u8").reshape(-1, 2)


@dataclass(frozen=True)
class TokenStore:
    """Tokenized documents keyed by ``doc_id`` and ``copy``, the 1-based row number within that id."""

    folder: str
    id_type: str
    shard_files: list[str] = field(default_factory=list)
    shard_starts: list[int] = field(default_factory=list)
    table_files: list[str | None] = field(default_factory=list)
    table_sizes: list[int] = field(default_factory=list)
    keys_folder: str = field(default_factory=lambda: f"keys/{uuid.uuid4().hex}")

    @classmethod
    def open(cls, folder: str, spark: SparkSession | None = None) -> TokenStore:
        """Open a committed store, resolving ``folder`` through the Spark session if one is given.

        This and ``get`` also work without a session, e.g. in a data loader. A path without a scheme is then local.
        """
        location = Location.of(spark, folder) if spark else Location.parse(folder)
        return cls(**json.loads(location.read(_MANIFEST)) | {"folder": str(location)})

    def _file(self, name: str) -> pa.NativeFile:
        return Location.parse(self.folder).open(name)

    def _layout(self, table_id: int) -> PerfectHashTable:
        return PerfectHashTable(self.table_sizes[table_id], _LOCATION)

    def get(self, doc_id: int | str | None, copy: int = 1) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if not found. Takes three reads regardless of store size."""
        digest = hashlib.md5(
            (f"{copy}" if doc_id is None else f"{copy}:{doc_id}").encode()
        ).digest()
        table_id = zlib.crc32(digest) % len(self.table_files)
        if not self.table_sizes[table_id]:
            return None
        with self._file(self.table_files[table_id]) as index_file:
            location = self._layout(table_id).find(
                index_file.read_at, np.frombuffer(digest, "<u8")
            )
        return None if location is None else self._read_ids(*location.tolist())

    def _read_ids(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with self._file(self.shard_files[shard]) as shard_file:
            return np.frombuffer(
                shard_file.read_at(n_tokens * itemsize, offset * itemsize),
                self.id_type,
                n_tokens,
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every document."""
        return spark.read.parquet(f"{self.folder}/{self.keys_folder}")

    def read(self, keys: DataFrame) -> DataFrame:
        """Fetch the documents for the given ``doc_id`` and ``copy`` keys, dropping keys that are not in the index.

        Returns the key, ``start`` (the document's global token offset), ``n_tokens``, and
        ``ids`` as little-endian unsigned 32-bit integers.
        """
        keys = keys.select("doc_id", "copy")
        n_tasks = get_parallelism(keys.sparkSession)

        def build_schema(result_ddl: str) -> StructType:
            return StructType([*keys.schema, *StructType.fromDDL(result_ddl)])

        hashed = (
            _with_digests(keys, len(self.table_files))
            .repartition(n_tasks, "table")
            .sortWithinPartitions("table")
        )
        located = hashed.mapInArrow(
            self._locate, build_schema("shard bigint, offset bigint, n_tokens bigint")
        )
        by_region = located.repartition(n_tasks, "shard", F.shiftright("offset", 20))
        sorted_locations = by_region.sortWithinPartitions("shard", "offset")
        return sorted_locations.mapInArrow(
            self._fetch, build_schema("start bigint, n_tokens bigint, ids binary")
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (
            batch[run] for batch in batches for run in runs(batch["table"].to_numpy())
        )
        for table_id, chunks in groupby(
            requests, lambda chunk: chunk["table"][0].as_py()
        ):
            if not self.table_sizes[table_id]:
                continue
            with self._file(self.table_files[table_id]) as index_file:
                content = index_file.read()
            for chunk in chunks:
                found, locations = self._layout(table_id).find_all(
                    content, _digests_to_keys(chunk["digest"])
                )
                keys = {name: chunk[name].filter(found) for name in ("doc_id", "copy")}
                yield pa.record_batch(
                    keys
                    | {
                        name: locations[name].astype(np.int64)
                        for name in _LOCATION.names
                    }
                )

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read token ids, coalescing documents that are contiguous in a shard into a single read."""
        shard_starts = np.array(self.shard_starts, np.int64)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_size(batch["n_tokens"].to_numpy())
        ):
            shards, offsets, lengths = (
                rows[name].to_numpy() for name in _LOCATION.names
            )
            output_offsets = lengths_to_offsets(lengths)
            gaps = np.diff(shards, prepend=-1) | np.diff(
                offsets - output_offsets[:-1], prepend=0
            )
            buffers = [
                self._read_ids(
                    shards[run.start], offsets[run.start], lengths[run].sum()
                )
                for run in runs(np.cumsum(gaps != 0))
            ]
            ids = to_binary_array(np.concatenate(buffers, dtype="<u4"), output_offsets)
            results = {
                "start": shard_starts[shards] + offsets,
                "n_tokens": lengths,
                "ids": ids,
            }
            yield pa.record_batch(
                {name: rows[name] for name in ("doc_id", "copy")} | results
            )


def _write_file(folder: str, subfolder: str, content: bytes) -> str:
    """Write a uniquely named file, so task attempts cannot collide, and return its relative path."""
    name = f"{subfolder}/{uuid.uuid4().hex}.bin"
    Location.parse(folder).write(name, content)
    return name


def _write_shards(
    docs: DataFrame,
    store: TokenStore,
    tokenizer: Tokenizer,
    end_id: int,
    shard_bytes: int,
) -> DataFrame:
    """Write the token shards and return each document's ``file``, ``offset``, ``n_tokens`` and ``SORT_ID``."""
    encode = shared_encoder(docs.sparkSession, tokenizer)

    def flush_shard(
        doc_ids: list[pa.Array], lengths: list[np.ndarray], payload: bytearray
    ) -> pa.RecordBatch:
        n_tokens = np.concatenate(lengths).astype(np.int64)
        files = pa.repeat(_write_file(store.folder, "shards", payload), len(n_tokens))
        columns = [
            pa.concat_arrays(doc_ids),
            files,
            lengths_to_offsets(n_tokens)[:-1],
            n_tokens,
        ]
        return pa.record_batch(columns, names=["doc_id", "file", "offset", "n_tokens"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, lengths, payload = [], [], bytearray()
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_size(get_lengths(batch["text"]))
        ):
            ids = encode(rows["text"])
            offsets = ids.offsets.to_numpy()
            doc_ids.append(
                pa.concat_arrays([rows["doc_id"]])
            )  # Copy so the batch's text buffers can be freed.
            lengths.append(np.diff(offsets) + 1)
            payload += np.insert(
                ids.values.to_numpy().astype(store.id_type), offsets[1:], end_id
            ).tobytes()
            if len(payload) >= shard_bytes:
                yield flush_shard(doc_ids, lengths, payload)
                doc_ids, lengths, payload = [], [], bytearray()
        if payload:
            yield flush_shard(doc_ids, lengths, payload)

    # Also partition by text hash and input partition to avoid skew from heavily duplicated ids.
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), F.spark_partition_id().alias("origin")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    schema = StructType(
        [
            texts.schema["doc_id"],
            *StructType.fromDDL("file string, offset bigint, n_tokens bigint"),
        ]
    )
    return materialize(
        sorted_texts.mapInArrow(write, schema).withColumn(
            SORT_ID, F.monotonically_increasing_id()
        )
    )


def _write_index(entries: DataFrame, store: TokenStore, n_tables: int) -> TokenStore:
    """Build and write the hash tables, one at a time per task, and return the updated store."""
    shard_files = pa.array(store.shard_files, pa.string())

    def build_table(rows: pa.Table) -> pa.Table:
        values = np.zeros(len(rows), _LOCATION)
        values["shard"] = pc.index_in(rows["file"], value_set=shard_files)
        values["offset"], values["n_tokens"] = rows["offset"], rows["n_tokens"]
        content = PerfectHashTable(len(rows), _LOCATION).build(
            _digests_to_keys(rows["digest"].combine_chunks()), values
        )
        name = _write_file(store.folder, "index", content)
        return pa.table(
            {"table": rows["table"][:1], "file": [name], "size": [len(rows)]}
        )

    by_table = _with_digests(entries, n_tables).groupBy("table")
    table_metadata = by_table.applyInArrow(
        build_table, "table bigint, file string, size bigint"
    )
    files, sizes = [None] * n_tables, [0] * n_tables
    for table_id, name, size in table_metadata.collect():
        files[table_id], sizes[table_id] = name, size
    return replace(store, table_files=files, table_sizes=sizes)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    shard_bytes: int = 128 << 20,
    keys_per_table: int = 1 << 19,
) -> TokenStore:
    """Tokenize documents into a new store, without truncation or special tokens, appending ``end_id`` to each.

    ``tokenizer`` must not produce tokens that span the split boundaries of ``word_encoder``. Token
    ids are stored as uint16 if they all fit, otherwise as uint32. A null or empty text is stored as
    just ``end_id``. No rows are dropped: null ids sort first, and rows with the same id get ``copy``
    numbers 1, 2 and so on, ordered by text hash. Raises if ``folder`` already contains a committed
    store; a failed run can be retried from scratch with the same call. ``folder`` is resolved as
    Spark would resolve it, and is rejected if tasks cannot open it. Empty input produces an empty
    store, extra columns are ignored, and only one row per file is collected to the driver.
    """
    spark = docs.sparkSession
    folder = str(Location.of(spark, folder))
    if Folder(spark, folder).holds(_MANIFEST):
        raise FileExistsError(f"{folder} already holds a token store")
    store = TokenStore(
        folder,
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4",
    )
    doc_locations = _write_shards(docs, store, tokenizer, end_id, shard_bytes)
    aggregates = (
        F.min(SORT_ID).alias("place"),
        F.sum("n_tokens").alias("n_tokens"),
        F.count("*").alias("n_docs"),
    )
    shards = sorted(
        doc_locations.groupBy("file").agg(*aggregates).collect(),
        key=lambda shard: shard.place,
    )
    starts = list(accumulate((shard.n_tokens for shard in shards), initial=0))[:-1]
    store = replace(
        store, shard_files=[shard.file for shard in shards], shard_starts=starts
    )

    entries = materialize(
        with_window_columns(doc_locations, ["doc_id"], sums={"copy": F.lit(1)})
    )
    n_tables = max(
        math.ceil(sum(shard.n_docs for shard in shards) / keys_per_table),
        get_parallelism(spark),
    )
    store = _write_index(entries, store, n_tables)
    entries.select("doc_id", "copy").write.parquet(f"{folder}/{store.keys_folder}")
    Folder(spark, folder).publish_text(_MANIFEST, json.dumps(asdict(store)))
    release(doc_locations, entries)
    return store
