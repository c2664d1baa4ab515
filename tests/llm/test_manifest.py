from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from earshot.llm.manifest import Manifest
from earshot.llm.postorder import TreeShape, tree_height
from tests.building import make_df, collect_sorted
from tests.llm import merkle
from tests.llm.corpora import EDGE_CASE_ROWS, with_clashing_columns

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# The last two sources sort in opposite order by UTF-8 bytes and by UTF-16 code units.
ROWS_PER_SOURCE = {
    None: 2,
    "": 1,
    "a": 3,
    "b": 4,
    "c": 9,
    "d": 10,
    "e": 1,
    "f": 27,
    "hot": 82,
    "Z": 5,
    "￮": 1,
    "🙂": 1,
}
ROWS = [
    *(
        (7 * n % 101, source, "en", n, f"text {n}")
        for source, size in ROWS_PER_SOURCE.items()
        for n in range(size)
    ),
    *((doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_ROWS),
    *[(5, "copies", "", 0, "the same")] * 30,
    (1, "long", "en", 1, "é" * 1_000_000),
]


def postorder(tree: list[list[str]], level: int, index: int, arity: int) -> list[str]:
    children = (
        range(index * arity, min((index + 1) * arity, len(tree[level - 1])))
        if level
        else ()
    )
    return [
        *(
            node
            for child in children
            for node in postorder(tree, level - 1, child, arity)
        ),
        tree[level][index],
    ]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_log_is_in_postorder_and_nodes_are_addressable_by_position(arity):
    for n_leaves in range(1, 90):
        tree = merkle.levels([merkle.digest(str(n)) for n in range(n_leaves)], arity)
        shape = TreeShape(n_leaves, arity, tree_height(n_leaves, arity))
        nodes = list(shape.append(tree[0]))
        assert nodes == postorder(tree, len(tree) - 1, 0, arity)
        log, leaf_indices = bytes.fromhex("".join(nodes)), np.arange(n_leaves)[::-2]
        assert [
            shape.read(log, level, np.arange(shape.width(level)))
            for level in range(len(tree))
        ] == tree
        assert shape.proofs(log, leaf_indices) == [
            merkle.proof(tree, index, arity) for index in leaf_indices
        ]


@pytest.mark.parametrize(("arity", "levels"), [(3, 6), (3, 2), (2, 3)])
def test_roots_and_proofs_match_brute_force_regardless_of_partitioning(
    spark, folder, arity, levels
):
    docs = with_clashing_columns(
        make_df(spark, SCHEMA, ROWS)
        .selectExpr("*", "1 AS leaf", "2 AS index")
        .repartition(3)
    )
    Manifest(folder, arity=arity, levels=levels).write(docs)
    manifest = Manifest.open(spark, folder)
    actual = Counter(
        (*row[:5], *map(tuple, row.proof), *row[6:])
        for row in manifest.verify(docs).collect()
    )
    expected = merkle.build_row_proofs(ROWS, arity)
    assert actual == Counter(
        (row[1], row[0], merkle.leaf(row), subroot, root, *proof, root, True)
        for row, subroot, root, proof in expected
    )
    tree = merkle.levels(
        [merkle.leaf(row) for row, *_ in expected if row[1] == "hot"], arity
    )
    log = collect_sorted(
        manifest.log(spark).filter("source = 'hot'"), "position", "digest"
    )
    assert log == list(enumerate(postorder(tree, len(tree) - 1, 0, arity)))


def test_modified_and_unknown_rows_fail_verification(spark, folder):
    rows = [(1, "a", "en", 2, ""), (2, "a", "en", 2, "xy"), (3, "b", "en", 2, "xy")]
    manifest = Manifest(folder).write(make_df(spark, SCHEMA, rows))
    # Simulate tampering: set an empty text to null, shift a character between columns, and add an unknown source.
    tampered_rows = [
        (1, "a", "en", 2, None),
        (2, "a", "e", 2, "nxy"),
        rows[2],
        (3, "c", "en", 2, "xy"),
    ]
    proofs = [proof for *_, proof in merkle.build_row_proofs(rows)]
    assert collect_sorted(
        manifest.verify(make_df(spark, SCHEMA, tampered_rows)),
        "source",
        "doc_id",
        "folded_root",
        "verified",
    ) == [
        (
            "a",
            1,
            merkle.compute_root_from_proof(merkle.leaf(tampered_rows[0]), proofs[0]),
            False,
        ),
        (
            "a",
            2,
            merkle.compute_root_from_proof(merkle.leaf(tampered_rows[1]), proofs[1]),
            False,
        ),
        ("b", 3, manifest.root, True),
        ("c", 3, None, False),
    ]
    assert manifest.verify(make_df(spark, SCHEMA, [])).isEmpty()


def test_differences_reports_missing_added_modified_and_duplicated_rows(spark, folder):
    unchanged, missing, duplicated, modified = (
        (doc_id, "a", "en", 1, "x") for doc_id in range(4)
    )
    null_row = (None,) * 5
    rows = [unchanged, missing, duplicated, modified, null_row, null_row, null_row]
    manifest = Manifest(folder).write(make_df(spark, SCHEMA, rows))
    # Simulate a corrupted copy of the dataset.
    corrupted_rows = [
        unchanged,
        duplicated,
        duplicated,
        (*modified[:4], ""),
        null_row,
        (9, "b", "en", 1, "x"),
    ]
    actual = manifest.differences(
        make_df(spark, SCHEMA, corrupted_rows).selectExpr("*", "7 AS sign", "8 AS leaf")
    ).collect()
    expected = [
        ("a", 1, 1, 0),
        ("a", 2, 0, 1),
        ("a", 3, 1, 1),
        ("b", 9, 0, 1),
        (None, None, 2, 0),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert manifest.differences(make_df(spark, SCHEMA, rows)).isEmpty()
    assert sum(
        row.n_missing
        for row in manifest.differences(make_df(spark, SCHEMA, [])).collect()
    ) == len(rows)


def test_revision_root_matches_full_rebuild(spark, folder):
    manifest = Manifest(f"{folder}/1").write(make_df(spark, SCHEMA, ROWS))
    removed = [(0, None), (5, "copies"), (7, "hot"), (7, "hot"), (1, "unknown")]
    added = [(7, "hot", "en", 3, "new"), (None, "fresh", None, None, None), ROWS[3]]
    removed_df = make_df(spark, "doc_id bigint, source string", removed).selectExpr(
        "*", "1 AS leaf"
    )
    revision = manifest.revised(
        f"{folder}/2", make_df(spark, SCHEMA, added), removed_df
    )
    _, _, root, _ = merkle.build_row_proofs(
        [row for row in ROWS if row[:2] not in removed] + added
    )[0]
    assert revision.root == Manifest.open(spark, f"{folder}/2").root == root
    assert Manifest.open(spark, f"{folder}/1").root == manifest.root != root
    assert revision.revised(f"{folder}/3", make_df(spark, SCHEMA, [])).root == root


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_root_is_none_for_empty_input_and_leaf_hash_for_single_row(spark, folder, rows):
    manifest = Manifest(folder).write(make_df(spark, SCHEMA, rows))
    assert manifest.root == (merkle.leaf(rows[0]) if rows else None)
    result_df = manifest.verify(make_df(spark, SCHEMA, [(1, None, None, None, None)]))
    assert collect_sorted(result_df, "proof", "verified") == [
        ([], True) if rows else (None, False)
    ]
