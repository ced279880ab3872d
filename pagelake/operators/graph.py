"""Graph algorithms on an edge DataFrame with the columns ``source`` and ``target``.

All algorithms run to convergence, with no limit on path length. Each iteration is checkpointed to
shared storage, so query plans stay short and a lost executor costs at most one iteration.
Superseded checkpoints are deleted. Joins are either salted or are lookups between materialized
tables, where adaptive query execution (AQE) splits the skewed partitions of high-degree nodes.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.operators.joins import PAIRED_ROWS_PER_SALT, salted_join
from pagelake.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_with_metric,
)

# Maximum number of edges in an independent subgraph that is processed in a single task.
EDGES_PER_TASK = 200_000

_THINNING_FACTOR = 16
_TRIM_RATIO_THRESHOLD = 0.75


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``depth`` and ``parent`` for every node reachable from ``start_nodes``.

    ``start_nodes`` must have a ``node`` column, and ``edges`` should be materialized. A node's
    parent is its smallest predecessor at the previous depth. Once the frontier gets small, edges
    into visited nodes are pruned, so the search's long tail does not scan the whole graph at
    every depth.
    """
    null_parent = F.lit(None).cast(edges.schema["source"].dataType)
    frontier, frontier_size = materialize_with_metric(
        start_nodes.select(
            "node", F.lit(0).alias("depth"), null_parent.alias("parent")
        ).distinct(),
        F.count("*"),
    )
    # ``recent`` holds the visited nodes that may still have incoming edges.
    visited = frontier
    recent = frontier
    recent_size = frontier_size
    depth = 0
    checkpointer = IterationCheckpointer()
    while frontier_size:
        if recent_size > _THINNING_FACTOR * frontier_size:
            edges = checkpointer.store(
                edges.join(_select_node_as("target", recent), "target", "left_anti")
            )
            recent, recent_size = frontier, frontier_size
        depth += 1
        next_frontier = (
            edges.join(_select_node_as("source", frontier), "source", "left_semi")
            .groupBy(F.col("target").alias("node"))
            .agg(F.lit(depth).alias("depth"), F.min("source").alias("parent"))
            .join(recent, "node", "left_anti")
        )
        frontier, frontier_size = materialize_with_metric(next_frontier, F.count("*"))
        visited = visited.unionByName(frontier)
        recent = recent.unionByName(frontier)
        recent_size += frontier_size
    return visited


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and ``distance`` for all pairs connected by a non-empty path.

    Each iteration doubles the maximum distance covered. A shortest path longer than that maximum
    starts with a shortest path of exactly that length, so only those pairs are extended.
    """
    max_distance = 1
    paths, extendable_count = materialize_with_metric(
        edges.select("source", "target", F.lit(1).alias("distance")).distinct(),
        F.count("*"),
    )
    while extendable_count:
        extended_paths = (
            _extend_paths(paths.filter(F.col("distance") == max_distance), paths)
            .groupBy("source", "target")
            .agg((F.min("distance") + max_distance).alias("distance"))
            .join(paths, ["source", "target"], "left_anti")
        )
        max_distance *= 2
        new_paths, extendable_count = materialize_with_metric(
            extended_paths, F.count_if(F.col("distance") == max_distance)
        )
        paths = paths.unionByName(new_paths)
    return paths


def longest_paths(edges: DataFrame, part: Column | None = None) -> DataFrame:
    """Return the longest path ``length`` and ``on_cycle`` for each ``node`` with an outgoing edge.

    The length is null if a cycle is reachable. No step holds more than a few rows per edge.

    ``part`` is an optional non-null partition key that must be constant along every path.
    Partitions of up to ``EDGES_PER_TASK`` edges are then processed in a single task regardless of
    depth, and only larger ones use the iterative algorithm.
    """
    edges = materialize(edges.select("source", "target").distinct())
    if part is None:
        return _longest_paths_iterative(edges)
    edges = edges.withColumn("part", part)
    large_parts, large_part_count = materialize_with_metric(
        edges.groupBy("part").count().filter(F.col("count") > EDGES_PER_TASK),
        F.count("*"),
    )
    schema = f"node {edges.schema['source'].dataType.simpleString()}, length int, on_cycle boolean"
    small_parts = edges.join(large_parts, "part", "left_anti").groupBy("part")
    small_part_lengths = small_parts.applyInArrow(_longest_paths_in_partition, schema)
    if not large_part_count:
        return small_part_lengths
    large_part_edges = materialize(
        edges.join(large_parts, "part", "left_semi").drop("part")
    )
    return small_part_lengths.unionByName(_longest_paths_iterative(large_part_edges))


def find_cyclic_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that lies on a cycle. ``edges`` should be materialized.

    Nodes are ranked pseudo-randomly, and each is labelled with the highest-ranked node it reaches
    and the highest-ranked node that reaches it. All nodes on a cycle share the same labels, so
    edges between differently labelled nodes are dropped. Where both labels are the same node, its
    whole strongly connected component has been found. The remaining graph is relabelled, and is
    fully decomposed in a logarithmic number of iterations on average.
    """
    node = F.col("node")
    cyclic_nodes = edges.select(F.col("source").alias("node")).limit(0)
    rank = F.struct(F.xxhash64(node["id"]), node["id"])
    while not (edges := _trim_edges(edges)).isEmpty():
        tagged_edges = _tag_direction(edges, True, "source", "target").unionByName(
            _tag_direction(edges, False, "target", "source")
        )
        max_ranks = _propagate_max(
            tagged_edges,
            _get_nodes(tagged_edges).withColumn("value", rank),
            lambda label, _: label,
        )
        labels = max_ranks.groupBy(node["id"]).agg(
            F.struct(
                F.max(F.when(node["forward"], F.col("value"))).alias("ahead"),
                F.max(F.when(~node["forward"], F.col("value"))).alias("behind"),
            )
        )
        same_label_edges = materialize(
            salted_join(edges, labels.toDF("source", "labels"), "source")
            .join(labels.toDF("target", "labels"), ["target", "labels"], "left_semi")
            .selectExpr("source", "target", "labels.ahead = labels.behind AS on_cycle")
        )
        cyclic_nodes = cyclic_nodes.union(
            same_label_edges.filter("on_cycle").select("source")
        )
        edges = same_label_edges.filter("NOT on_cycle").drop("on_cycle")
    return cyclic_nodes.distinct()


def connected_components(edges: DataFrame, max_files: int | None = None) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    Edges are treated as undirected and rewired until every component is a star, as in Kiveris et
    al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows,
    and a long chain takes a logarithmic number of iterations. Each checkpoint is written to at
    most ``max_files`` files.
    """
    checkpointer = IterationCheckpointer()
    endpoints = ("source", "target")

    def checkpoint_links(df: DataFrame, larger: Column, smaller: Column) -> DataFrame:
        links = df.select(larger.alias("node"), smaller.alias("root"))
        links = links.filter(F.col("node") != F.col("root")).distinct()
        return checkpointer.store(links.repartition(max_files) if max_files else links)

    links = checkpoint_links(edges, F.greatest(*endpoints), F.least(*endpoints))
    while True:
        bidirectional_links = links.unionByName(links.toDF("root", "node"))
        neighbour_stats = bidirectional_links.groupBy("node").agg(
            F.min("root").alias("smallest"), F.count("*").alias("degree")
        )
        if neighbour_stats.filter("degree > 1 AND smallest < node").isEmpty():
            return links

        # Large-star: link each node's larger neighbours to the minimum of its neighbourhood.
        min_by_root = neighbour_stats.select(F.col("node").alias("root"), "smallest")
        links = checkpoint_links(
            salted_join(links, min_by_root, "root"),
            F.col("node"),
            F.least("root", "smallest"),
        )
        # Small-star: link each node and its smaller neighbours to the smallest of them.
        min_by_node = links.groupBy("node").agg(F.min("root").alias("smallest"))
        relinked_node = F.when(
            F.col("root") == F.col("smallest"), F.col("node")
        ).otherwise(F.col("root"))
        links = checkpoint_links(
            salted_join(links, min_by_node, "node"), relinked_node, F.col("smallest")
        )


def _longest_paths_in_partition(edges: pa.Table) -> pa.Table:
    """Compute the longest path lengths of one partition in memory.

    Kosaraju's algorithm visits the strongly connected components in reverse topological order.
    """
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in zip(edges["source"].to_pylist(), edges["target"].to_pylist()):
        successors[source].append(target)
        predecessors[target].append(source)
    lengths, assigned, results = {}, set(), []
    for start in reversed(
        list(_dfs_postorder(list(predecessors), predecessors, set()))
    ):
        component = list(_dfs_postorder([start], successors, assigned))
        for node in component:
            successor_lengths = [lengths.get(target) for target in successors[node]]
            lengths[node] = (
                None
                if None in successor_lengths
                else max(successor_lengths, default=-1) + 1
            )
            if successor_lengths:
                results.append(
                    (
                        node,
                        lengths[node],
                        len(component) > 1 or node in successors[node],
                    )
                )
    fields = {
        "node": edges["source"].type,
        "length": pa.int32(),
        "on_cycle": pa.bool_(),
    }
    return pa.Table.from_struct_array(pa.array(results, pa.struct(fields)))


def _dfs_postorder(
    start_nodes: Iterable, adjacency: Mapping[Hashable, list], visited: set
) -> Iterator:
    """Yield unvisited nodes in depth-first postorder from ``start_nodes``, updating ``visited``."""
    path, stack = [], [iter(start_nodes)]
    while stack:
        for node in stack[-1]:
            if node not in visited:
                visited.add(node)
                path.append(node)
                stack.append(iter(adjacency[node]))
                break
        else:
            stack.pop()
            if path:
                yield path.pop()


def _longest_paths_iterative(edges: DataFrame) -> DataFrame:
    cyclic_nodes = find_cyclic_nodes(edges).withColumn("on_cycle", F.lit(True))
    nodes = (
        _get_nodes(edges).join(cyclic_nodes, "node", "left").fillna(False, "on_cycle")
    )
    # Dropping the outgoing edges of cyclic nodes leaves a DAG in which they are sinks of infinite length.
    acyclic_edges = edges.join(
        _select_node_as("source", cyclic_nodes), "source", "left_anti"
    )
    infinity = float("inf")
    initial_lengths = nodes.select(
        "node", F.when(F.col("on_cycle"), infinity).otherwise(0.0).alias("value")
    )
    lengths = _propagate_max(
        acyclic_edges, initial_lengths, lambda length, steps: length + steps
    )
    return (
        lengths.join(nodes, "node")
        .filter("value > 0")
        .select(
            "node",
            F.nullif("value", F.lit(infinity)).cast("int").alias("length"),
            "on_cycle",
        )
    )


def _propagate_max(
    edges: DataFrame,
    initial_values: DataFrame,
    message_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Propagate each node's ``value`` to its ancestors, keeping the maximum at every node.

    ``message_fn(value, steps)`` gives the value received by a node that is ``steps`` edges away.
    An updated value moves back along one edge per iteration. Each node also keeps one shortcut
    whose length doubles every iteration (pointer jumping), so long chains and cycles converge in
    a logarithmic number of iterations.
    """
    non_sinks = edges.groupBy(F.col("source").alias("target")).agg(
        F.lit(True).alias("goes_on")
    )
    shortcut_target = F.max(
        F.struct("goes_on", F.xxhash64("source", "target"), "target")
    )["target"]
    shortcuts = (
        salted_join(edges, non_sinks, "target", "left")
        .groupBy(F.col("source").alias("node"))
        .agg(
            F.struct(shortcut_target.alias("target"), F.lit(1.0).alias("steps")).alias(
                "shortcut"
            )
        )
    )
    checkpointer = IterationCheckpointer()
    state = updates = checkpointer.store(initial_values.join(shortcuts, "node", "left"))
    changed = True
    while changed:
        current_values = state.select("node", "value", F.col("value").alias("before"))
        edge_messages = edges.join(
            updates.select(F.col("node").alias("target"), "value"), "target"
        ).select(
            F.col("source").alias("node"),
            message_fn(F.col("value"), F.lit(1.0)).alias("value"),
        )
        doubled_shortcut = F.col("shortcut").withField(
            "steps", F.col("shortcut.steps") + F.col("steps")
        )
        shortcut_messages = (
            state.select(F.col("node").alias("source"), "shortcut.*")
            .join(state.withColumnRenamed("node", "target"), "target")
            .select(
                "source", message_fn(F.col("value"), F.col("steps")), doubled_shortcut
            )
            .toDF("node", "value", "shortcut")
        )
        messages = shortcut_messages.unionByName(
            edge_messages, allowMissingColumns=True
        )
        next_state = (
            messages.unionByName(current_values, allowMissingColumns=True)
            .groupBy("node")
            .agg(*(F.max(name).alias(name) for name in ("value", "before", "shortcut")))
        )
        state, changed = checkpointer.store_measuring(
            next_state, F.count_if(F.expr("value > before"))
        )
        updates = state.filter("value > before")
    return state.select("node", "value")


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Repeatedly drop the edges of source and sink nodes while the graph keeps shrinking quickly."""
    checkpointer = IterationCheckpointer()
    edge_count = edges.count()
    while edge_count:
        non_sources = edges.select(F.col("target").alias("source")).distinct()
        non_sinks = edges.select(F.col("source").alias("target")).distinct()
        inner_edges = salted_join(edges, non_sources, "source", "left_semi")
        inner_edges = salted_join(
            inner_edges, non_sinks, "target", "left_semi", count_in=edges
        )
        edges, remaining_count = checkpointer.store_measuring(inner_edges, F.count("*"))
        if remaining_count > _TRIM_RATIO_THRESHOLD * edge_count:
            break
        edge_count = remaining_count
    return edges


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def _tag_direction(edges: DataFrame, forward: bool, *endpoints: str) -> DataFrame:
    """Return a copy of the graph with each node tagged with the traversal direction."""
    tagged_nodes = (
        F.struct(F.lit(forward).alias("forward"), F.col(name).alias("id"))
        for name in endpoints
    )
    return edges.select(*tagged_nodes).toDF("source", "target")


def _select_node_as(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.col("node").alias(name))


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join paths end to start, returning the prefix's source and the suffix's target and distance."""
    return salted_join(
        prefixes.select("source", F.col("target").alias("via")),
        suffixes.withColumnRenamed("source", "via"),
        "via",
        rows_per_salt=PAIRED_ROWS_PER_SALT,
    ).drop("via")
