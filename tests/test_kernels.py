"""Property-based tests of executor-side graph kernels on random mazes. No Spark session needed."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridframe.operators.graph import kernels
from gridframe.operators.graph.batch import TileBatch
from tests.support import brute_force
from tests.support.mazes import ENTRANCE, Maze, random_maze

mazes = st.builds(
    random_maze,
    st.randoms(use_true_random=True),
    width=st.integers(2, 12),
    height=st.integers(1, 12),
    openness=st.sampled_from([0, 0.05, 0.3, 1]),
    stray_walls=st.sampled_from([0, 0.1, 0.6]),
)
thorough_settings = settings(max_examples=150, deadline=None, derandomize=True)


def make_tile_batch(maze: Maze, n_copies: int = 1) -> TileBatch:
    tile = dict.fromkeys(("tile_row", "tile_col", "top", "left"), 0)
    tile |= dict.fromkeys(("width", "tile_width", "n_cols"), maze.width)
    tile |= {"tile_height": maze.height, "body": maze.file()[13:].decode()}
    return TileBatch(pa.RecordBatch.from_pylist([tile] * n_copies))


@thorough_settings
@given(mazes, st.sampled_from([1, 10, 40]))
def test_shortest_paths_match_brute_force_across_frontier_sizes(maze, n_copies):
    batch = make_tile_batch(maze, n_copies)
    distances = kernels.cheapest_routes(
        batch.graph(1), np.where(batch.role == ENTRANCE, 0, np.inf)
    )

    expected = brute_force.distances(maze, maze.entrance)
    assert (
        distances.tolist()
        == [expected.get(pos, np.inf) for pos in maze.positions] * n_copies
    )


@thorough_settings
@given(mazes)
def test_region_minimum_returns_minimum_per_connected_component(maze):
    batch = make_tile_batch(maze, 2)
    component_minima = kernels.region_minimum(batch.graph(1), batch.pos.astype(float))
    assert (
        component_minima.tolist()
        == [min(brute_force.distances(maze, pos)) for pos in maze.positions] * 2
    )


@thorough_settings
@given(mazes)
def test_fill_dead_ends_matches_brute_force(maze):
    remaining_mask = kernels.fill_dead_ends(
        make_tile_batch(maze).graph(1), np.ones(len(maze.positions))
    )
    assert set(np.flatnonzero(remaining_mask)) == {
        pos for pos, _ in brute_force.fill_dead_ends(maze)
    }


@thorough_settings
@given(mazes)
def test_graph_contraction_preserves_distances(maze):
    batch = make_tile_batch(maze)
    retained_mask, contracted_graph = kernels.contract_graph(batch.graph(1))
    distances = kernels.cheapest_routes(
        contracted_graph, np.where(batch.role == ENTRANCE, 0, np.inf)
    )

    expected = brute_force.distances(maze, maze.entrance)
    assert retained_mask[maze.entrance] and retained_mask[maze.exit]
    assert distances[retained_mask].tolist() == [
        expected.get(pos, np.inf) for pos in np.flatnonzero(retained_mask)
    ]


def test_long_corridor_converges_in_few_iterations(monkeypatch):
    length, iterations = 200_000, []
    monkeypatch.setattr(
        kernels, "_unique", lambda nodes: iterations.append(1) or np.unique(nodes)
    )
    graph = make_tile_batch(
        Maze.from_hex(length, 1, "3743" + "03" * (length - 2))
    ).graph(1)
    endpoint_mask = np.isin(np.arange(length), [0, length - 1])

    remaining_mask = kernels.fill_dead_ends(graph, np.ones(length))
    last_nodes, _, total_costs = kernels.follow_corridors(
        graph, endpoint_mask, np.array([0]), np.array([3])
    )

    assert remaining_mask.sum() == 2 and len(iterations) < length / 50
    assert (last_nodes.tolist(), total_costs.tolist()) == ([length - 2], [length - 1])
