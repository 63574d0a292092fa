"""Vectorised graph algorithms for the bounded maze partition that one task holds.

A *kernel* takes a graph and one value per node, and lowers the values until they converge.
Because values only decrease, partitions can be processed independently and in any order, and
still reach the same fixed point.
"""

import heapq
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

NO_LINK = -1

# Below this frontier size, a vectorised iteration is slower than visiting nodes one by one.
_THIN_FRONTIER = 24
# One small-frontier iteration takes about as long as a full pass over this many nodes.
_NODES_PER_THIN_ROUND = 100


@dataclass(frozen=True)
class Graph:
    """A graph with up to four edges per node. Every edge has a matching reverse edge.

    `links` and `costs` have one column per side; a missing or blocked edge has infinite cost.
    Nodes that are not `owned` belong to a neighbouring partition, which holds their other edges.
    """

    links: np.ndarray
    costs: np.ndarray
    owned: np.ndarray
    is_door: np.ndarray

    @property
    def is_rim(self) -> np.ndarray:
        """Mask of boundary nodes: owned nodes adjacent to a node in another partition."""
        return self.owned & ((self.links != NO_LINK) & ~self.owned[self.links]).any(
            axis=1
        )


Kernel = Callable[[Graph, np.ndarray], np.ndarray]


def cheapest_routes(graph: Graph, values: np.ndarray) -> np.ndarray:
    """Compute multi-source shortest path costs, using `values` as the initial distances."""
    values = values.copy()
    frontier = np.flatnonzero(np.isfinite(values))
    while len(frontier):
        relax = _relax_frontier if len(frontier) > _THIN_FRONTIER else _relax_dijkstra
        frontier = relax(graph, values, frontier)
    return values


def _relax_frontier(
    graph: Graph, values: np.ndarray, frontier: np.ndarray
) -> np.ndarray:
    """Relax all edges leaving the frontier at once, and return the updated nodes."""
    targets = graph.links[frontier]
    candidates = values[frontier, None] + graph.costs[frontier]
    improved = candidates < values[targets]
    np.minimum.at(values, targets[improved], candidates[improved])
    return _unique(targets[improved])


def _relax_dijkstra(
    graph: Graph, values: np.ndarray, frontier: np.ndarray
) -> np.ndarray:
    """Run Dijkstra's algorithm until the frontier is empty or large enough to vectorise."""
    queue = sorted(zip(values[frontier].tolist(), frontier.tolist(), strict=True))
    links = graph.links.ravel().data
    costs = graph.costs.ravel().data
    distances = values.data
    while 0 < len(queue) <= 2 * _THIN_FRONTIER:
        value, node = heapq.heappop(queue)
        for edge in range(4 * node, 4 * node + 4):
            candidate = value + costs[edge]
            target = links[edge]
            if candidate < distances[target]:
                distances[target] = candidate
                heapq.heappush(queue, (candidate, target))
    return _unique(np.array([node for _, node in queue], np.int64))


def region_minimum(graph: Graph, values: np.ndarray) -> np.ndarray:
    """Return the minimum value in each node's connected component, using finite-cost edges."""
    src, sides = np.nonzero(np.isfinite(graph.costs))
    dst = graph.links[src, sides]
    root = np.arange(len(values))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    component_min = np.full(len(values), np.inf)
    np.minimum.at(component_min, root, values)
    return component_min[root]


def fill_dead_ends(graph: Graph, values: np.ndarray) -> np.ndarray:
    """Repeatedly set to 0 each owned non-door node with fewer than two edges to nodes above 0.

    With many dead ends, an iteration prunes one square from each. With few, it prunes the whole
    corridor behind each, which needs a full pass over the graph but halves their number.
    """
    active = np.append(values > 0, False)
    prunable = np.append(graph.owned & ~graph.is_door, False)
    candidates = np.flatnonzero(active & prunable)
    n_small_iterations = 0
    while len(candidates):
        ends = candidates[active[graph.links[candidates]].sum(axis=1) < 2]
        n_small_iterations += len(ends) <= _THIN_FRONTIER
        if n_small_iterations * _NODES_PER_THIN_ROUND > len(values):
            ends = _find_dead_end_corridors(graph, active, prunable, ends)
            n_small_iterations = 0
        active[ends] = False
        neighbours = graph.links[ends].ravel()
        candidates = _unique(neighbours[active[neighbours] & prunable[neighbours]])
    return active[:-1].astype(float)


def _find_dead_end_corridors(
    graph: Graph, active: np.ndarray, prunable: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    in_corridor = (
        active & prunable & np.append(active[graph.links].sum(axis=1) <= 2, False)
    )
    corridor_costs = np.where(
        in_corridor[:-1, None] & in_corridor[graph.links], 0, np.inf
    )
    seed_values = np.ones(len(graph.links))
    seed_values[ends] = 0
    return np.flatnonzero(
        region_minimum(replace(graph, costs=corridor_costs), seed_values) == 0
    )


def follow_corridors(
    graph: Graph, is_endpoint: np.ndarray, nodes: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traverse from `nodes` via `sides` to the next endpoint. Other nodes must have degree 2.

    Returns the source node and side of the last edge, and the total cost. Uses pointer jumping,
    so the number of iterations is logarithmic in the corridor length.
    """
    targets = graph.links.ravel()
    costs = graph.costs.ravel()
    has_next = (targets != NO_LINK) & ~is_endpoint[targets]
    pending = np.flatnonzero(has_next)
    adjacent = graph.links[targets[pending]]
    # Prefer the edge that does not lead back; in a two-node cycle, both do.
    next_side = (
        (adjacent != NO_LINK) * (1 + (adjacent != pending[:, None] // 4))
    ).argmax(axis=1)
    successor = np.arange(len(targets))
    jump_cost = np.zeros(len(targets))
    successor[pending] = 4 * targets[pending] + next_side
    jump_cost[pending] = costs[successor[pending]]

    first_edges = 4 * nodes + sides
    while has_next[successor[first_edges]].any():
        pending = pending[has_next[successor[pending]]]
        jump_cost[pending] += jump_cost[successor[pending]]
        successor[pending] = successor[successor[pending]]
    return (
        *np.divmod(successor[first_edges], 4),
        costs[first_edges] + jump_cost[first_edges],
    )


def contract_graph(graph: Graph) -> tuple[np.ndarray, Graph]:
    """Contract a partition by pruning dead ends and collapsing corridors into single edges.

    Returns a mask of the remaining owned nodes, and a graph with their new edges and costs.
    Preserves the distances, connectivity and cycles among them, which other partitions rely on.
    """
    protected = graph.is_door | graph.is_rim | ~graph.owned
    active = (
        fill_dead_ends(replace(graph, is_door=protected), np.ones(len(protected))) > 0
    )
    links = np.where(active[graph.links] & active[:, None], graph.links, NO_LINK)
    is_endpoint = protected | ((links != NO_LINK).sum(axis=1) > 2)
    keep_mask = graph.owned & is_endpoint

    nodes, sides = np.nonzero((links != NO_LINK) & keep_mask[:, None])
    *last_edges, total = follow_corridors(
        replace(graph, links=links), is_endpoint, nodes, sides
    )
    costs = np.full(links.shape, np.inf)
    links[nodes, sides], costs[nodes, sides] = links[tuple(last_edges)], total
    return keep_mask, replace(graph, links=links, costs=costs)


def _unique(nodes: np.ndarray) -> np.ndarray:
    """Sort and deduplicate nodes; several times faster than `np.unique` on short arrays."""
    nodes = np.sort(nodes)
    return np.concatenate((nodes[:1], nodes[1:][nodes[1:] != nodes[:-1]]))
