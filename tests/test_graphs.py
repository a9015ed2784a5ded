"""Test graph algorithms and the reports built on them against reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptrail.operators.graphs import (
    STEPS_PER_PASS,
    connected_components,
    page_rank,
    shortest_paths,
)
from shoptrail.reports import queries
from shoptrail.settings import HOME_PAGE
from shoptrail.sources.frames import create_small_dataframe
from tests.results import assert_rows_equal, run_reference_query, collect_sorted_rows

EDGE_SCHEMA = "source string, target string, weight long"


def get_nodes(edges) -> list:
    return sorted({node for edge in edges for node in edge[:2]})


def reference_pagerank(edges) -> dict[str, float]:
    index = {node: i for i, node in enumerate(get_nodes(edges))}
    weights = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        weights[index[source], index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(index), 0.15 / len(index))
    return dict(
        zip(
            index,
            np.linalg.solve(
                np.eye(len(index)) - 0.85 * transition_matrix.T, teleport
            ).tolist(),
        )
    )


def reference_shortest_paths(edges, start) -> list[tuple]:
    visited, depth = {start: (0, None)}, 0
    while frontier_edges := sorted(
        (-weight, source, target)
        for source, target, weight in edges
        if source in visited and target not in visited
    ):
        depth += 1
        for _, source, target in frontier_edges:
            visited.setdefault(target, (depth, source))
    return [(node, *visited.get(node, (None, None))) for node in get_nodes(edges)]


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in get_nodes(edges)}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.fixture(scope="module")
def moves(mixed_dir):
    return collect_sorted_rows(
        run_reference_query(mixed_dir, "page_transitions", "from_page, to_page, moves")
    )


def test_page_rank_handles_dangling_nodes_cycles_and_disconnected_components(spark):
    edges = [("a", "b", 3), ("a", "end", 1), ("b", "c", 1), ("c", "b", 5)]
    edges += [("x", "y", 1), ("y", "z", 2), ("z", "x", 9)]
    ranks = page_rank(create_small_dataframe(spark, edges, EDGE_SCHEMA))
    assert_rows_equal(ranks, reference_pagerank(edges).items(), tolerance=1e-7)


def test_page_importance(spark, mixed_dir, moves):
    incoming, outgoing = Counter(), Counter()
    for source, target, weight in moves:
        outgoing[source] += weight
        incoming[target] += weight
    assert_rows_equal(
        queries.page_importance(spark, mixed_dir),
        [
            (page, rank, incoming[page], outgoing[page])
            for page, rank in reference_pagerank(moves).items()
        ],
        tolerance=1e-7,
    )


@pytest.mark.parametrize("start", ["0", "absent"])
def test_shortest_paths_have_no_depth_limit(spark, start):
    edges = [(str(i), str(i + 1), 1) for i in range(2 * STEPS_PER_PASS + 3)]
    edges += [("0", "a", 1), ("0", "b", 1), ("a", "2", 4), ("b", "2", 4), ("9", "0", 7)]
    edges += [("island", "3", 9)]
    paths = shortest_paths(create_small_dataframe(spark, edges, EDGE_SCHEMA), start)
    assert_rows_equal(paths, reference_shortest_paths(edges, start))


def test_page_click_depth(spark, mixed_dir, moves):
    assert_rows_equal(
        queries.page_click_depth(spark, mixed_dir),
        reference_shortest_paths(moves, HOME_PAGE),
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(150)]
    edges += [(1000, leaf) for leaf in range(1001, 1100)]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)]
    components = connected_components(
        create_small_dataframe(spark, edges, "source int, target int")
    )
    members = defaultdict(list)
    for node, component in components.collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def test_identity_stitching(spark, mixed_dir):
    id_pairs = run_reference_query(
        mixed_dir, "flat_events", "DISTINCT user_pseudo_id, user_id"
    )
    edges = [
        (
            ("browser", browser),
            ("account", account) if account else ("browser", browser),
        )
        for browser, account in collect_sorted_rows(id_pairs)
        if browser is not None
    ]
    expected = []
    for component in reference_connected_components(edges):
        browsers = [
            node_id for node_type, node_id in component if node_type == "browser"
        ]
        person = (min(browsers), len(browsers), len(component) - len(browsers))
        expected += [(browser, *person) for browser in browsers]
    assert max(account_count for *_, account_count in expected) > 2
    assert_rows_equal(queries.identity_stitching(spark, mixed_dir), expected)
