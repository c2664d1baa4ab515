"""Merkle manifest for a dataset: a root hash that commits to every row, and a short inclusion proof for each.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. Trees are built
in tiers. A builder takes an aligned range of ``arity ** levels`` nodes and appends their subtree to
the log as one segment; the segment roots become the input nodes of the next tier. This bounds the work
per task, whether all rows share one source or each row has its own.

A manifest is a folder containing:

- ``leaves/``: every row's ``source``, ``doc_id``, ``index`` within the source, and ``leaf``;
- ``log/``: the segments, each with its nodes in postorder;
- ``anchors/``: the proof for each tier-0 segment's root, shared by all of that segment's leaves;
- ``manifest.json``: the root hash and the parameters. It is written last.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.folders import Folder
from earshot.llm.postorder import DIGEST_BYTES, TreeShape, tree_height
from earshot.operators.batches import concat_pages
from earshot.operators.joins import attach
from earshot.operators.ordering import number_rows
from earshot.session import get_parallelism
from earshot.workspace import materialize, materialize_with_metrics, release

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_HEADER_FILE = "manifest.json"
_SEGMENT_KEYS = ["tier", "source", "builder"]
_NODE_SCHEMA = (
    "source string, joins_sources boolean, position bigint, level bigint, digest string"
)
_COPIES_PER_BATCH = 1 << 16
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"
_PROOF_ARROW_TYPE = pa.list_(
    pa.struct([("before", pa.string()), ("after", pa.string())])
)


def leaf_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's values as strings, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in columns)
    encoded = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its proof. Verifying a row requires only this and the published root."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest stored in ``folder``.

    ``root`` is None for an empty dataset. ``levels`` limits the work per builder and does not affect any digest.
    """

    folder: str
    columns: Sequence[str] = DOCUMENT_COLUMNS
    arity: int = 3
    levels: int = 6
    root: str | None = None

    def __post_init__(self) -> None:
        if self.arity < 2 or self.levels < 1:
            raise ValueError(
                "a manifest needs an arity of at least 2 and builders of at least one level"
            )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        return cls(
            **json.loads(Folder(spark, folder).read_text(_HEADER_FILE))
            | {"folder": folder}
        )

    @property
    def _span(self) -> int:
        return self.arity**self.levels

    def _leaves_of(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            F.col("source").cast("string"),
            "doc_id",
            leaf_digest(self.columns).alias("leaf"),
        )

    def _recorded(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/leaves").select(
            "source", "doc_id", "leaf"
        )

    def _grow(self, nodes_df: DataFrame, first_tier: int) -> list[DataFrame]:
        """Write one tree per ``source``, tier by tier. Each node has an ``index``, a ``digest`` and a ``child`` segment."""
        arity, levels = self.arity, self.levels

        @F.arrow_udf("struct<height: int, nodes: binary>")
        def build_segments(
            inputs: pa.Array, n_leaves: pa.Array, base_level: pa.Array
        ) -> pa.Array:
            segments = []
            for digests, n, base in zip(
                inputs, n_leaves.to_pylist(), base_level.to_pylist(), strict=True
            ):
                shape = TreeShape(
                    len(digests), arity, min(tree_height(n, arity) - base, levels)
                )
                segments.append(
                    (
                        shape.height,
                        bytes.fromhex("".join(shape.append(digests.as_py()))),
                    )
                )
            return pa.array(
                segments, pa.struct([("height", pa.int32()), ("nodes", pa.binary())])
            )

        counts_df = nodes_df.groupBy("source").agg(F.count("*").alias("n_leaves"))
        tree_sizes_df, metrics = materialize_with_metrics(
            counts_df, n=F.max("n_leaves")
        )
        tiers = []
        for base_level in range(
            0, max(tree_height(metrics["n"] or 0, arity), 1), levels
        ):
            by_builder = nodes_df.groupBy(
                "source", F.expr(f"index div {self._span}").alias("builder")
            )
            inputs_df = by_builder.agg(
                F.sort_array(
                    F.collect_list(F.struct("index", "digest", "child"))
                ).alias("run")
            )
            subtrees_df = attach(inputs_df, tree_sizes_df, ["source"]).select(
                F.lit(first_tier + len(tiers)).alias("tier"),
                "source",
                "builder",
                F.lit(first_tier > 0).alias("joins_sources"),
                "n_leaves",
                F.lit(base_level).alias("base_level"),
                F.size("run").alias("n_inputs"),
                F.array_compact("run.child").alias("children"),
                (F.col("n_leaves") <= arity**base_level * self._span).alias("is_root"),
                build_segments("run.digest", "n_leaves", F.lit(base_level)).alias(
                    "log"
                ),
            )
            segment_root = F.lower(
                F.hex(F.substring("log.nodes", -DIGEST_BYTES, DIGEST_BYTES))
            ).alias("top")
            segments_df = subtrees_df.select("*", "log.*", segment_root).drop("log")
            tiers.append(
                _materialize(
                    segments_df, f"{self.folder}/log/{first_tier + len(tiers)}"
                )
            )
            nodes_df = _get_segment_roots(tiers[-1].filter("NOT is_root"))
        return tiers

    def _extract(self, segments_df: DataFrame) -> DataFrame:
        """Return ``cargo``, ``leaf``, ``subroot`` and ``proof`` for each ``wanted`` input of segments with known proofs."""
        arity = self.arity

        def extract_proofs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in (
                row for batch in batches for row in batch.to_struct_array()
            ):
                shape = TreeShape(
                    segment["n_inputs"].as_py(), arity, segment["height"].as_py()
                )
                node_bytes, segment_proof = segment["nodes"].as_py(), [
                    tuple(step.values()) for step in segment["proof"].as_py()
                ]
                slots, payload = segment["wanted"].values.flatten()
                slots = slots.to_numpy().astype(np.int64)
                yield pa.record_batch(
                    {
                        "cargo": payload,
                        "leaf": shape.read(node_bytes, 0, slots),
                        "subroot": pa.repeat(segment["subroot"], len(slots)),
                        "proof": pa.array(
                            [
                                proof + segment_proof
                                for proof in shape.proofs(node_bytes, slots)
                            ],
                            _PROOF_ARROW_TYPE,
                        ),
                    }
                )

        payload_field = segments_df.schema["wanted"].dataType.elementType["cargo"]
        schema = StructType(
            [
                payload_field,
                *StructType.fromDDL(
                    f"leaf string, subroot string, proof {_PROOF_SCHEMA}"
                ),
            ]
        )
        return segments_df.select(
            "n_inputs", "height", "nodes", "subroot", "proof", "wanted"
        ).mapInArrow(extract_proofs, schema)

    def _write_anchors(self, tiers: list[DataFrame]) -> None:
        """Propagate proofs down from the root, extending each segment's proof to its children, and write those of tier 0."""
        empty_proof_cols = F.lit(None).cast("string").alias("subroot"), F.array().cast(
            _PROOF_SCHEMA
        ).alias("proof")
        proof_dfs = [tiers[-1].select(*_SEGMENT_KEYS, *empty_proof_cols)]
        requests = F.transform(
            "children",
            lambda child, slot: F.struct(slot.alias("slot"), child.alias("cargo")),
        )
        for segments_df in reversed(tiers[1:]):
            children_df = self._extract(
                attach(segments_df, concat_pages(*proof_dfs), _SEGMENT_KEYS).withColumn(
                    "wanted", requests
                )
            )
            subroot = F.when(F.col("cargo.is_subroot"), F.col("leaf")).otherwise(
                F.col("subroot")
            )
            child_keys = (f"cargo.{name}" for name in _SEGMENT_KEYS)
            proof_dfs.append(
                materialize(
                    children_df.select(*child_keys, subroot.alias("subroot"), "proof")
                )
            )
        concat_pages(*proof_dfs).filter("tier = 0").write.parquet(
            f"{self.folder}/anchors"
        )
        release(*proof_dfs)

    def write(self, docs: DataFrame) -> Manifest:
        """Write a manifest of all rows of ``docs`` to ``folder``, which must be new, and return it with ``root`` set.

        Leaves within a source are sorted by ``doc_id`` (nulls last) and then by digest; duplicate rows
        each get their own leaf. Sources are sorted in byte order (nulls first). Null and empty values hash
        differently, texts of any length are hashed in full, and only ``columns`` are hashed.
        """
        return self._commit(self._leaves_of(docs))

    def revised(
        self, folder: str, added_df: DataFrame, removed_df: DataFrame | None = None
    ) -> Manifest:
        """Write the manifest for the dataset's next version to a new folder, without reading unchanged rows.

        Recorded rows that match ``removed_df`` on ``source`` and ``doc_id`` (null-safe) are deleted, then all
        rows of ``added_df`` are inserted; to update a row, include it in both. Deleting an unknown row or passing
        empty DataFrames changes nothing. The result is the same as calling ``write`` on the full new version.
        """
        retained_df = self._recorded(added_df.sparkSession)
        join_keys = ["source", "doc_id"]
        if removed_df is not None:
            retained_df = attach(
                retained_df,
                removed_df.select(F.col("source").cast("string"), "doc_id").distinct(),
                join_keys,
                "left_anti",
            )
        return replace(self, folder=folder)._commit(
            concat_pages(retained_df, self._leaves_of(added_df))
        )

    def _commit(self, digests_df: DataFrame) -> Manifest:
        materialized_df = materialize(digests_df)
        numbered_df = number_rows(
            materialized_df, ["source"], [F.asc_nulls_last("doc_id"), "leaf"], "index"
        )
        leaves_df = _materialize(
            numbered_df.withColumn("index", F.col("index") - 1), f"{self.folder}/leaves"
        )
        release(materialized_df)
        null_child = F.lit(None).cast(
            "struct<tier: int, source: string, builder: bigint, is_subroot: boolean>"
        )
        tiers = self._grow(
            leaves_df.select(
                "source",
                "index",
                F.col("leaf").alias("digest"),
                null_child.alias("child"),
            ),
            0,
        )

        subroots_df = _get_segment_roots(
            concat_pages(*tiers).filter("is_root")
        ).withColumn("source", F.lit(""))
        numbered_subroots_df = number_rows(
            subroots_df.drop("index"), ["source"], ["child.source"], "index"
        )
        tiers += self._grow(
            numbered_subroots_df.withColumn("index", F.col("index") - 1), len(tiers)
        )
        self._write_anchors(tiers)
        manifest = replace(self, root=tiers[-1].agg(F.max("top")).first()[0])
        Folder(digests_df.sparkSession, self.folder).publish_text(
            _HEADER_FILE, json.dumps(asdict(manifest))
        )
        return manifest

    def log(self, spark: SparkSession) -> DataFrame:
        """Return every node's tree (``source`` or ``joins_sources``), ``position``, ``level`` and ``digest``."""
        arity, levels = self.arity, self.levels

        def explode_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in (
                row.as_py() for batch in batches for row in batch.to_struct_array()
            ):
                subtree = TreeShape(segment["n_inputs"], arity, segment["height"])
                base_level = segment["base_level"]
                tree = TreeShape(
                    segment["n_leaves"], arity, tree_height(segment["n_leaves"], arity)
                )
                # Skip the inputs of higher segments, which are already emitted as the roots of the segments below.
                for level in range(base_level > 0, subtree.height + 1):
                    index = np.arange(subtree.width(level))
                    offset = segment["builder"] * arity ** (levels - level)
                    yield pa.record_batch(
                        {
                            "source": pa.array(
                                [segment["source"]] * len(index), pa.string()
                            ),
                            "joins_sources": np.full(
                                len(index), segment["joins_sources"]
                            ),
                            "position": tree.position(
                                base_level + level, offset + index
                            ),
                            "level": np.full(len(index), base_level + level),
                            "digest": subtree.read(segment["nodes"], level, index),
                        }
                    )

        segments_df = spark.read.parquet(
            f"{self.folder}/log", recursiveFileLookup=True
        ).drop("children")
        return segments_df.mapInArrow(explode_segments, _NODE_SCHEMA)

    def _placed(self, digests_df: DataFrame) -> DataFrame:
        """Look up the ``builder`` and ``slot`` of each row's leaf. Both are null for unmatched rows."""
        leaves_df = digests_df.sparkSession.read.parquet(f"{self.folder}/leaves")
        leaf_keys = ["source", "doc_id", "leaf"]
        doc_keys = ["source", "doc_id"]
        index_range = F.struct(
            F.min("index").alias("first"), F.count("*").alias("length")
        )
        counts_df = digests_df.groupBy(*leaf_keys).count()
        for name, join_keys in {"own": leaf_keys, "namesakes": doc_keys}.items():
            counts_df = attach(
                counts_df,
                leaves_df.groupBy(*join_keys).agg(index_range.alias(name)),
                join_keys,
                "left",
            )
        # Number duplicates in two stages so that a heavily duplicated row is spread across many tasks.
        batch_starts_df = counts_df.withColumn(
            "start", F.expr(f"explode(sequence(0, count - 1, {_COPIES_PER_BATCH}))")
        )
        exploded_df = batch_starts_df.repartition(
            get_parallelism(digests_df.sparkSession), "leaf", "start"
        ).selectExpr(
            *leaf_keys,
            "coalesce(own, namesakes) AS stretch",
            f"explode(sequence(start, least(start + {_COPIES_PER_BATCH}, count) - 1)) AS copy",
        )
        location_exprs = (
            f"index div {self._span} AS builder",
            f"index % {self._span} AS slot",
        )
        indexed_df = exploded_df.withColumn(
            "index", F.expr("stretch.first + copy % stretch.length")
        )
        return indexed_df.selectExpr(
            "source",
            *location_exprs,
            "struct(source, doc_id, leaf AS claimed) AS cargo",
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify any subset of rows against the manifest, returning one row per input row, including duplicates.

        Rows are looked up by ``source`` and ``doc_id``. If several leaves share that key, a row is matched to
        the one with its digest, or else the first, and its duplicates to the following ones round-robin.
        Returns the two key columns, the recorded ``leaf``, ``subroot`` and ``root``, the leaf's ``proof``, the
        ``folded_root`` computed from the row's own digest, and ``verified``, which is true if that equals the
        root. Unmatched rows are not verified and have no leaf or proof. Other columns are ignored, and empty
        input produces empty output.
        """
        spark = docs.sparkSession
        join_keys = ["source", "builder"]
        locations_df = materialize(self._placed(self._leaves_of(docs)))
        matched_df = locations_df.filter("builder IS NOT NULL")
        # Any number of rows can map to one segment, so salt skewed keys into groups of about the segment's size.
        skewed_df = (
            matched_df.groupBy(*join_keys)
            .agg(F.ceil(F.count("*") / self._span).alias("lots"))
            .filter("lots > 1")
        )
        salt = F.pmod("row", F.col("lots")).alias("lot")
        hashed_df = matched_df.withColumn(
            "row", F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        joined_df = attach(hashed_df, skewed_df, join_keys, "left")
        requests_df = joined_df.groupBy(*join_keys, salt).agg(
            F.collect_list(F.struct("slot", "cargo")).alias("wanted")
        )
        for table in ("log/0", "anchors"):
            requests_df = attach(
                requests_df,
                spark.read.parquet(f"{self.folder}/{table}").drop("tier"),
                join_keys,
            )
        # Repartition explicitly: proofs are much larger than their requests, which adaptive execution cannot predict.
        proofs_df = self._extract(
            requests_df.repartition(get_parallelism(spark), *join_keys, "lot")
        )
        all_rows_df = proofs_df.unionByName(
            locations_df.filter("builder IS NULL").select("cargo"),
            allowMissingColumns=True,
        )
        root = F.lit(self.root).cast("string").alias("root")
        computed_root = compute_root_from_proof(
            F.col("cargo.claimed"), F.col("proof")
        ).alias("folded_root")
        results_df = all_rows_df.select(
            "cargo.source",
            "cargo.doc_id",
            "leaf",
            "subroot",
            root,
            "proof",
            computed_root,
        )
        return results_df.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Diff a full copy of the dataset against the recorded leaves. Inclusion proofs cannot detect missing rows.

        Returns one row per ``source`` and ``doc_id`` that differs, including null keys. ``n_missing`` counts
        recorded rows absent from the copy, and ``n_extra`` counts unexpected rows. A modified row counts as
        one of each, and duplicates are counted individually. Other columns are ignored, and empty input reports
        every row as missing. This trusts ``leaves/``; to trust only the root, write a manifest for the copy.
        """
        actual_df = self._leaves_of(docs)
        expected_df = self._recorded(docs.sparkSession)
        signed_df = concat_pages(
            actual_df.withColumn("sign", F.lit(1)),
            expected_df.withColumn("sign", F.lit(-1)),
        )
        mismatched_df = (
            signed_df.groupBy(actual_df.columns)
            .agg(F.sum("sign").alias("surplus"))
            .filter("surplus <> 0")
        )
        return mismatched_df.groupBy("source", "doc_id").agg(
            F.expr("sum(greatest(-surplus, 0)) AS n_missing"),
            F.expr("sum(greatest(surplus, 0)) AS n_extra"),
        )


def _get_segment_roots(segments_df: DataFrame) -> DataFrame:
    """Return the segments' root nodes as inputs for the next tier."""
    is_subroot = (F.col("is_root") & ~F.col("joins_sources")).alias("is_subroot")
    child = F.struct(*_SEGMENT_KEYS, is_subroot).alias("child")
    return segments_df.select(
        "source", F.col("builder").alias("index"), F.col("top").alias("digest"), child
    )
