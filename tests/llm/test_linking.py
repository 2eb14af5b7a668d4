"""Tests that bucket-based grouping finds every edge and avoids all-pairs comparisons in large buckets."""

import random
from itertools import combinations

from shelfwise.llm import linking
from shelfwise.plans.literals import literal_table
from tests.support.plain_tables import find_connected_components, group_by_key
from tests.support.results import collect_rows


def link(
    spark, keys_by_node: dict[int, list[int]], condition: str
) -> tuple[set[frozenset], int]:
    """Return the connected components for a match condition on ``a`` and ``b``, and the number of pairs compared."""
    rows = [(key, node, 1, 1) for node, keys in keys_by_node.items() for key in keys]
    postings = literal_table(
        spark, rows, "key bigint, node bigint, size int, reach int"
    ).coalesce(2)
    sketches = (
        postings.select("node")
        .distinct()
        .selectExpr("node", "array_repeat(0L, 8) AS bits", "0 AS slack")
    )
    comparison_counts = []

    def verify_pairs(pairs):
        comparison_counts.append(pairs.n_rows)
        return pairs.rows.filter(condition)

    assignments = collect_rows(
        linking.find_connected_groups(postings, sketches, verify_pairs)
    )
    return set(
        map(
            frozenset,
            group_by_key((group, node) for node, group in assignments).values(),
        )
    ), sum(comparison_counts)


def test_finds_edges_between_non_hub_nodes_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_ROWS", 16)
    rng = random.Random(0)
    keys_by_node = {
        node: rng.sample(range(6), 2) + [100 + node // 2] for node in range(150)
    }
    edges = [
        (a, b)
        for a, b in combinations(keys_by_node, 2)
        if set(keys_by_node[a]) & set(keys_by_node[b]) and a * b % 211 == 1
    ]
    groups, _ = link(spark, keys_by_node, "a * b % 211 = 1")
    assert (
        groups == set(map(frozenset, find_connected_components(edges).values()))
        and len(groups) > 20
    )


def test_large_bucket_needs_few_comparisons_per_node(spark):
    groups, n_comparisons = link(
        spark,
        {node: [0, 1] for node in range(3000)},
        "hash(least(a, b), greatest(a, b)) % 2 = 0",
    )
    assert groups == {frozenset(range(3000))}
    assert n_comparisons < 10 * 3000


def test_non_matching_hub_does_not_trigger_all_pairs_comparison(spark):
    groups, n_comparisons = link(
        spark,
        {node: [0] for node in range(2000)} | {-1: [0, 1], -2: [1]},
        "a >= 0 AND b >= 0",
    )
    assert groups == {frozenset(range(2000))}
    assert n_comparisons < 4 * 2000
