"""Test the graph operators against reference algorithms on a graph of corner-case topologies."""

from collections import defaultdict
from functools import cache
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from pagelake import workspace
from pagelake.operators.graph import (
    _extend_paths,
    breadth_first_search,
    connected_components,
    longest_paths,
    shortest_paths,
)
from tests.support.tables import assert_same_rows

_RANDOM = Random(3)
EDGES = [
    *pairwise(range(70)),  # Long chain
    (0, 69),  # Shortcut from the start of the chain to its end
    *pairwise([*range(100, 137), 100]),  # Long cycle
    *pairwise([*range(160, 200), 100]),  # Long path into the cycle
    *[(100, 140), (140, 141), (141, 141)],  # Bridge from the cycle to a self-loop
    *[(141, 142), (142, 143)],  # Path out of the self-loop
    *((leaf, 399) for leaf in range(300, 399)),  # Hub with high in-degree
    *((_RANDOM.randrange(400, 470), _RANDOM.randrange(400, 470)) for _ in range(80)),
    *[(500, 501), (500, 501)],  # Duplicate edge
]
NODES = {node for edge in EDGES for node in edge}


def compute_distances(start_nodes, edges=EDGES):
    distances, frontier, depth = {}, set(start_nodes), 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        depth += 1
    return distances


def get_successors(node):
    return {target for source, target in EDGES if source == node}


@pytest.fixture
def edges(spark):
    return spark.createDataFrame(EDGES, ["source", "target"])


def test_shortest_paths(edges):
    expected = [
        (node, target, depth + 1)
        for node in NODES
        for target, depth in compute_distances(get_successors(node)).items()
    ]
    assert_same_rows(shortest_paths(edges), expected)


@pytest.mark.parametrize("edges_per_task", [None, 75, 1_000])
def test_longest_paths(edges, monkeypatch, edges_per_task):
    """Cover distributed iteration only, then task-local processing of small or all subgraphs."""
    monkeypatch.setattr("pagelake.operators.graph.EDGES_PER_TASK", edges_per_task)
    reachable = {node: set(compute_distances(get_successors(node))) for node in NODES}
    cycle_nodes = {node for node in NODES if node in reachable[node]}

    @cache
    def get_max_path_length(node):
        return max(
            (get_max_path_length(target) + 1 for target in get_successors(node)),
            default=0,
        )

    expected = [
        (
            node,
            None if targets & cycle_nodes else get_max_path_length(node),
            node in cycle_nodes,
        )
        for node, targets in reachable.items()
        if targets
    ]
    assert_same_rows(
        longest_paths(edges, edges_per_task and F.expr("source DIV 100")), expected
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_chain_ending_at_iteration_boundary_is_not_flagged_as_cycle(spark, length):
    chain_df = spark.createDataFrame(
        list(pairwise(range(length + 1))), ["source", "target"]
    )
    assert_same_rows(
        longest_paths(chain_df), [(n, length - n, False) for n in range(length)]
    )


def test_large_cycle_has_bounded_iterations_and_intermediate_rows(spark, monkeypatch):
    """Each cycle node also has an edge to a shared sink and an edge from its own source node."""
    size = 4_000
    row_counts = []
    materialize = workspace._stored

    def materialize_and_count(df, path):
        materialized_df = materialize(df, path)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(workspace, "_stored", materialize_and_count)
    ring = [
        edge
        for n in range(size)
        for edge in ((n, (n + 1) % size), (n, -1), (size + n, n))
    ]
    result_df = longest_paths(spark.createDataFrame(ring, ["source", "target"]))
    assert_same_rows(result_df, [(node, None, node < size) for node in range(2 * size)])
    assert max(row_counts) <= 2 * len(ring) and len(row_counts) < 40


@pytest.mark.usefixtures("as_on_a_cluster")
def test_extend_paths_avoids_partition_skew_on_hub_node(spark):
    inbound_df = spark.range(1, 5_000).selectExpr(
        "id AS source", "id * 0 AS target", "1 AS distance"
    )
    outbound_df = spark.range(1, 20).selectExpr(
        "id * 0 AS source", "-id AS target", "1 AS distance"
    )
    partition_counts = (
        _extend_paths(inbound_df, outbound_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row[1] for row in partition_counts) < 0.4 * sum(
        row[1] for row in partition_counts
    )


def test_connected_components(edges):
    undirected_edges = EDGES + [edge[::-1] for edge in EDGES]
    roots = {node: min(compute_distances([node], undirected_edges)) for node in NODES}
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(connected_components(edges), expected)


def test_breadth_first_search(spark, edges):
    start_nodes = [50, 50, 300, 301, 405, 999]
    depths = compute_distances(start_nodes)
    parents = defaultdict(list)
    for source, target in EDGES:
        if source in depths and depths[target] == depths[source] + 1:
            parents[target].append(source)
    expected = [
        (node, depth, min(parents[node], default=None))
        for node, depth in depths.items()
    ]
    result_df = breadth_first_search(
        edges, spark.createDataFrame([(node,) for node in start_nodes], ["node"])
    )
    assert_same_rows(result_df, expected)
