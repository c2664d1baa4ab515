"""Test graph queries against brute-force reference implementations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from earshot.feed.buzz import cluster_terms
from earshot.feed.network import detect_account_communities
from earshot.graphs.components import connected_components
from earshot.graphs.cooccurrence import find_strong_links
from earshot.graphs.forests import find_roots
from earshot.graphs.messages import ShardedGraph
from earshot.graphs.pagerank import page_rank
from earshot.plans import networks
from earshot.reviews.rings import find_reviewer_rings
from earshot.workspace import materialize
from tests.building import make_df, collect_sorted, table
from tests.comparing import data_folder


def components(edges) -> dict:
    """Map each vertex in the edge list to the set of vertices in its connected component."""
    component_by_vertex = {}
    for a, b in edges:
        merged = component_by_vertex.get(a, {a}) | component_by_vertex.get(b, {b})
        component_by_vertex.update(dict.fromkeys(merged, merged))
    return component_by_vertex


def exact_page_rank(vertices: list, weights: dict) -> dict:
    index = {vertex: position for position, vertex in enumerate(vertices)}
    transitions = np.zeros((len(vertices), len(vertices)))
    for (source, target), weight in weights.items():
        transitions[index[source], index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(vertices)) - 0.85 * transitions.T,
        np.full(len(vertices), 0.15 / len(vertices)),
    )
    return dict(zip(vertices, scores, strict=True))


def load_mention_graph(data_dir: str) -> tuple[list[str], Counter]:
    """Return the feed's accounts and the number of posts for each (author, @-mentioned account) pair."""
    rows = pq.read_table(f"{data_dir}/mentions.parquet").to_pylist()
    rows_with_author = [row for row in rows if row["username"] is not None]
    posts = {
        (row["mention_id"], row["username"].lower(), row["content"] or "")
        for row in rows_with_author
    }
    accounts = {author for _, author, _ in posts}
    edge_weights = Counter(
        (author, name)
        for _, author, content in posts
        for name in set(re.findall("@([a-z0-9_]+)", content.lower()))
        & accounts - {author}
    )
    return sorted(accounts), edge_weights


def test_connected_components_handles_long_chains_hub_and_degenerate_edges(spark):
    shuffled = Random(1).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled),
        *((999, leaf) for leaf in range(200, 260)),
        (-1, -2),
        (-2, -1),
    ]
    result = connected_components(
        make_df(spark, "a int, b int", [*edges, (500, 500), (501, None)])
    )
    assert collect_sorted(result) == sorted(
        (vertex, min(group), len(group)) for vertex, group in components(edges).items()
    )


def test_find_roots_handles_deep_chain_and_cycles(spark):
    chain = [(child, child - 1) for child in range(1, 70)]
    cycles = [(100, 101), (101, 100), (102, 101), (110, 111), (111, 112), (112, 110)]
    result = find_roots(make_df(spark, "id bigint, parent bigint", [*chain, *cycles]))
    assert collect_sorted(result) == [(child, 0, child) for child, _ in chain] + [
        (child, None, None) for child, _ in cycles
    ]


def test_page_rank_handles_sharded_hub_rank_sink_and_dangling_nodes(spark):
    weights = {(0, leaf): leaf for leaf in range(1, 30)} | {
        (leaf, 0): 1 for leaf in range(1, 20)
    }
    weights |= {(29, 30): 1, (30, 31): 2, (31, 30): 5} | dict.fromkeys(
        pairwise(range(35, 60)), 1
    )
    edges = make_df(
        spark,
        "src int, dst int, weight int",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    graph = ShardedGraph.build(
        make_df(spark, "id int", zip(range(60))), edges, edges_per_shard=4
    )
    assert graph.edges.filter("src = 0").select("shard").distinct().count() > 4
    assert dict(collect_sorted(page_rank(graph))) == pytest.approx(
        exact_page_rank(list(range(60)), weights), rel=1e-3
    )


def test_influencer_rank(spark, data_dir):
    accounts, edge_weights = load_mention_graph(data_dir)
    result = collect_sorted(networks.influencer_rank(spark, data_dir))
    in_degrees = Counter(target for _, target in edge_weights)
    assert [row[:2] for row in result] == [
        (account, in_degrees[account]) for account in accounts
    ]
    assert {name: score for name, _, score in result} == pytest.approx(
        exact_page_rank(accounts, edge_weights), rel=1e-3
    )
    assert sum(score for *_, score in result) == pytest.approx(1, abs=1e-9)


def test_sample_feed_communities_have_high_modularity(spark):
    edges = {frozenset(edge) for edge in load_mention_graph(data_folder("sf0.01"))[1]}
    degrees = Counter(vertex for edge in edges for vertex in edge)
    component_by_vertex = components(edges)
    result = collect_sorted(networks.account_communities(spark, data_folder("sf0.01")))
    members = defaultdict(set)
    for username, _, community, _ in result:
        members[community].add(username)

    assert [row[:2] for row in result] == sorted(degrees.items())
    assert all(size == len(members[community]) for _, _, community, size in result)
    assert all(
        name == min(group) and group <= component_by_vertex[name]
        for name, group in members.items()
    )
    internal_fraction = sum(
        edge <= group for group in members.values() for edge in edges
    ) / len(edges)
    expected_fraction = sum(
        (sum(map(degrees.get, group)) / (2 * len(edges))) ** 2
        for group in members.values()
    )
    assert internal_fraction - expected_fraction >= 0.4


def test_two_cliques_with_one_bridge_are_two_communities(spark):
    edges = [
        *combinations("abcde", 2),
        *combinations("vwxyz", 2),
        ("e", "v"),
        ("a", "a"),
        ("q", "nobody"),
        ("z", "v"),
    ]
    posts = [
        {"mention_id": n, "username": a.upper(), "content": f"@{b}!"}
        for n, (a, b) in enumerate(edges)
    ]
    result = detect_account_communities(
        table(
            spark, "mentions", [*posts, *posts[:3], {"mention_id": 99, "content": "@a"}]
        )
    )
    assert collect_sorted(result, "username", "community") == [
        (name, "a" if name < "v" else "v") for name in "abcdevwxyz"
    ]


def test_cluster_terms_with_pruning_matches_brute_force(spark):
    rng = Random(2)
    texts = [
        {
            f"w{topic * 10 + rng.randrange(width)}"
            for topic in rng.sample(range(40), n_topics)
            for _ in range(3)
        }
        for n_topics, width in [(1, 12), (1, 4), (2, 8), (4, 10)] * 45 + [(15, 10)] * 4
    ]
    texts += [{f"only{n}" for n in range(300)}] * 3 + [texts[0]] * 40
    counts = Counter(term for text in texts for term in text)
    cooccurrences = Counter(
        pair for text in texts for pair in combinations(sorted(text), 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in cooccurrences.items()
        if overlap >= 3 and 5 * overlap >= counts[a] + counts[b] - overlap
    ]
    expected = sorted(
        (term, counts[term], min(group), len(group))
        for term, group in components(edges).items()
    )

    posts = [
        {"mention_id": n, "content": " the ".join(sorted(text))}
        for n, text in enumerate(texts)
    ]
    for post in posts[::3]:
        post["content"] += " the" * 9000
    mentions = table(spark, "mentions", [*posts, *posts[:50], {"mention_id": -1}])
    assert len({cluster for _, _, cluster, _ in expected}) > 5
    assert (
        collect_sorted(
            cluster_terms(mentions, table(spark, "stop_words", [{"word": "the"}]))
        )
        == expected
    )


def test_linking_large_groups_first_preserves_connected_components(spark):
    rng = Random(4)
    texts = [
        (
            {
                f"w{topic * 12 + rng.randrange(14)}"
                for topic in rng.sample(range(25), n_topics)
                for _ in range(5)
            },
            copies,
        )
        for n_topics, copies in [(1, 1), (1, 2), (2, 1), (3, 1)] * 40
    ]
    expanded_texts = [sorted(terms) for terms, copies in texts for _ in range(copies)]
    counts = Counter(term for terms in expanded_texts for term in terms)
    cooccurrences = Counter(
        pair for terms in expanded_texts for pair in combinations(terms, 2)
    )
    expected_edges = [
        (a, b)
        for (a, b), overlap in cooccurrences.items()
        if overlap >= 3 and 4 * overlap >= counts[a] + counts[b] - overlap
    ]

    rows = [
        (n, copies, len(terms).bit_length(), term)
        for n, (terms, copies) in enumerate(texts)
        for term in terms
    ]
    postings = materialize(
        make_df(
            spark,
            "text_id bigint, copies bigint, length_class bigint, term string",
            rows,
        )
    )
    actual_edges, _ = find_strong_links(postings, min_together=3, one_in=4, crowd=4)
    assert len({min(group) for group in components(expected_edges).values()}) > 5
    assert components(collect_sorted(actual_edges)) == components(expected_edges)


def test_long_near_duplicate_texts_are_connected_without_enumerating_term_pairs(spark):
    n_terms, n_texts = 6000, 40
    occurrences = spark.range(n_terms * n_texts).filter("pmod(xxhash64(id), 10) > 0")
    postings = occurrences.selectExpr(
        f"id div {n_terms} AS text_id",
        "1L AS copies",
        "15L AS length_class",
        f"concat('w', id % {n_terms}) AS term",
    )
    edges, _ = find_strong_links(materialize(postings), min_together=3, one_in=5)
    edges = materialize(edges)
    assert edges.count() < 3 * n_terms
    assert collect_sorted(
        connected_components(edges).select("component", "size").distinct()
    ) == [("w0", n_terms)]


@pytest.mark.parametrize("small_clique", [1, 3, 100])
def test_reviewer_rings_are_independent_of_clique_expansion_threshold(
    spark, small_clique
):
    rng = Random(6)
    choices = [(f"p{product}", rating) for product in range(40) for rating in (1, 5)]
    reviews = {
        author: set(
            rng.choices(
                choices,
                [40, 1, 30, 1, 20] + [1] * 75,
                k=rng.choice([1, 2, 3, 3, 4, 40]),
            )
        )
        for author in range(70)
    }
    reviews |= dict.fromkeys([100, 101], {("q", 1), ("r", 1)}) | dict.fromkeys(
        [200, 201], {("s", 1), ("s", 5)}
    )
    edges = [
        (a, b)
        for a, b in combinations(reviews, 2)
        if len({product for product, _ in reviews[a] & reviews[b]}) > 1
    ]
    degrees = Counter(author for edge in edges for author in edge)
    expected = sorted(
        (author, degrees[author], min(ring), len(ring))
        for author, ring in components(edges).items()
    )

    rows = [
        {"author_id": author, "product_id": product, "rating": rating}
        for author in reviews
        for product, rating in reviews[author]
    ]
    assert (
        collect_sorted(
            find_reviewer_rings(table(spark, "reviews", rows * 2), small_clique)
        )
        == expected
    )


def test_large_reviewer_ring_is_counted_without_enumerating_pairs(spark):
    ring_members = range(30_000)
    reviews = [
        (author, product)
        for author in ring_members
        for product in ("a", "b", f"own{author}", f"shared{author // 2}")
    ]
    reviews += [
        (-1, "a"),
        (-1, "own7"),
        (-2, "a"),
        (-2, "elsewhere"),
        (None, "a"),
        (None, "b"),
    ]
    rows = [
        {"author_id": author, "product_id": product, "rating": 1}
        for author, product in reviews
    ]
    rings = find_reviewer_rings(table(spark, "reviews", rows))
    expected = [
        (author, len(ring_members) - 1 + (author == 7), -1, len(ring_members) + 1)
        for author in ring_members
    ]
    assert collect_sorted(rings) == [(-1, 1, -1, len(ring_members) + 1), *expected]
