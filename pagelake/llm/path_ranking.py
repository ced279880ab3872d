"""Shortest paths through layered graphs, with ties broken lexicographically by arc label.

A dynamic programming pass computes each node's cost to the end, which identifies the optimal arcs.
Their nodes are then ranked by prefix doubling, using the first 1, 2, 4, ... labels on their paths,
as in Manber and Myers, "Suffix Arrays" (SODA 1990). The final ranks compare whole paths without
building their label sequences, and the jump pointers from each round reconstruct the chosen path.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from pagelake.llm.arrays import parent_indices, run_start_mask


@dataclass(frozen=True)
class Lattices:
    """Layered graphs with the same states per layer. Graph ``i`` starts at layer ``bounds[i]``.

    The arrays are indexed by layer, state and arc. ``heads`` holds each arc's target: a state in the
    same layer, or a state in the next layer offset by the number of states. Missing arcs have
    infinite cost, and arcs within a layer have positive cost. A node's outgoing arcs have distinct
    labels (``letters``).
    """

    costs: np.ndarray
    heads: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_crossings(
        cls, costs: np.ndarray, ranks: np.ndarray, bounds: np.ndarray
    ) -> Self:
        """Build graphs where each layer summarizes a whole graph by its :class:`ShortestPaths`."""
        num_states = costs.shape[1]
        return cls(
            costs,
            np.broadcast_to(num_states + np.arange(num_states), costs.shape),
            ranks,
            bounds,
        )


class ShortestPaths:
    """Each graph's shortest paths from every first-layer state to every state past its last layer.

    ``costs`` and ``ranks`` are indexed by graph, entry and exit. Among paths from the same entry, a
    smaller rank means a lexicographically smaller label sequence.
    """

    def __init__(self, lattices: Lattices):
        num_graphs = len(lattices.bounds) - 1
        num_states = lattices.costs.shape[1]
        # A node is a (row, state, exit state) triple. Each graph has one row per layer, plus a
        # terminal row.
        self._shape = (len(lattices.costs) + num_graphs, num_states, num_states)
        self._first_rows = lattices.bounds + np.arange(num_graphs + 1)
        remaining = self._remaining_costs(lattices)
        ranks = self._rank(*self._optimal_arcs(lattices, remaining)).reshape(
            self._shape
        )
        self.costs, self.ranks = (
            remaining[self._first_rows[:-1]],
            ranks[self._first_rows[:-1]],
        )

    def best_exits(self, entries: np.ndarray) -> np.ndarray:
        """Return the lowest-cost exit for each graph's entry, breaking ties by smallest rank."""
        graph = np.arange(len(entries))
        return np.lexsort((self.ranks[graph, entries], self.costs[graph, entries]))[
            :, 0
        ]

    def steps(self, entries: np.ndarray, exits: np.ndarray) -> dict[str, np.ndarray]:
        """Return ``graph``, ``layer``, ``state`` and ``arc`` for each step of each graph's path."""
        nodes = np.ravel_multi_index(
            (self._first_rows[:-1], entries, exits), self._shape
        )
        graph = np.arange(len(nodes))
        position = np.zeros(len(nodes), np.int64)
        for power, pointers in enumerate(self._pointers):
            has_next = self._arcs[pointers[nodes]] >= 0
            nodes = np.append(nodes, pointers[nodes[has_next]])
            graph = np.append(graph, graph[has_next])
            position = np.append(position, position[has_next] + 2**power)
        order = np.lexsort((position, graph))
        nodes, graph = nodes[order], graph[order]
        row, state, _ = np.unravel_index(nodes, self._shape)
        layer = row - self._first_rows[graph]
        return {
            "graph": graph,
            "layer": layer,
            "state": state,
            "arc": self._arcs[nodes],
        }

    def _remaining_costs(self, lattices: Lattices) -> np.ndarray:
        """Compute each node's minimum cost to its exit in one backward pass over all graphs."""
        num_states = self._shape[1]
        sizes = np.diff(lattices.bounds)
        remaining = np.full(self._shape, np.inf)
        remaining[self._first_rows[1:] - 1] = np.where(np.eye(num_states), 0, np.inf)
        by_state = remaining.reshape(-1, num_states)
        for depth in range(1, sizes.max(initial=0) + 1):
            graph = np.flatnonzero(sizes >= depth)
            layer = lattices.bounds[graph + 1] - depth
            row = layer + graph
            costs = lattices.costs[layer][..., None]
            heads = row[:, None, None] * num_states + lattices.heads[layer]
            # A shortest path takes fewer than num_states arcs within a layer before leaving it.
            for _ in range(num_states):
                remaining[row] = (costs + by_state[heads]).min(axis=2)
        return remaining

    def _optimal_arcs(
        self, lattices: Lattices, remaining: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the tail, head, label and index of each arc on a shortest path from its tail."""
        num_states = self._shape[1]
        row = np.arange(len(lattices.costs)) + parent_indices(lattices.bounds)
        heads = row[:, None, None] * num_states + lattices.heads
        path_costs = (
            lattices.costs[..., None] + remaining.reshape(-1, num_states)[heads]
        )
        is_optimal = (path_costs == remaining[row][:, :, None]) & np.isfinite(
            path_costs
        )
        layer, state, arc, exit_state = np.nonzero(is_optimal)
        tails = np.ravel_multi_index((row[layer], state, exit_state), self._shape)
        arc_index = layer, state, arc
        return (
            tails,
            heads[arc_index] * num_states + exit_state,
            lattices.letters[arc_index],
            arc,
        )

    def _rank(
        self, tails: np.ndarray, heads: np.ndarray, labels: np.ndarray, arcs: np.ndarray
    ) -> np.ndarray:
        """Rank paths by prefix doubling until every pointer reaches a terminal node (rank 0)."""
        num_nodes = np.prod(self._shape)
        order = np.lexsort((labels, tails))
        best_arcs = order[run_start_mask(tails[order])]
        nodes = tails[best_arcs]
        ranks, pointers, self._arcs = (
            np.zeros(num_nodes, np.int64),
            np.arange(num_nodes),
            np.full(num_nodes, -1),
        )
        ranks[nodes], pointers[nodes] = labels[best_arcs] + 1, heads[best_arcs]
        self._arcs[nodes], self._pointers = arcs[best_arcs], []
        while (next_ranks := ranks[pointers[nodes]]).any():
            rank_pairs = ranks[nodes] * (next_ranks.max() + 1) + next_ranks
            ranks[nodes] = np.unique(rank_pairs, return_inverse=True)[1] + 1
            self._pointers.append(pointers)
            pointers = pointers[pointers]
        return ranks
