"""Test graph jobs against brute-force results on single-tile and multi-tile mazes."""

from dataclasses import replace
from random import Random

import pytest

from gridframe.catalog import JOBS
from gridframe.operators.graph import network
from gridframe.operators.layouts import regular_layouts
from gridframe.operators.tiles import build_tiles
from gridframe.plans import graphs
from gridframe.sources.tables import read_table
from tests.support import brute_force
from tests.support.mazes import SMALL_MAZE, Maze, random_maze
from tests.support.plans import estimated_bytes
from tests.support.running import started_jobs
from tests.support.tables import assert_same_rows, collect_sorted_rows, write_tables


def make_test_mazes() -> dict[int, Maze]:
    rng = Random(1)
    shapes = [(1, 2), (40, 1), (2, 30), (4, 4), (5, 9), (8, 8), (11, 7), (14, 13)]
    wall_configs = [(0, 0), (0, 0.05), (0.03, 0), (0.1, 0.2), (0.6, 0.1), (1, 0)]
    blocked_maze = Maze.from_hex(2, 1, "3F4F")
    unreachable_cycle_maze = Maze.from_hex(
        9, 2, "3D 0503030303030309 4E 060303030303030A"
    )
    mazes = [
        random_maze(rng, *shape, *wall_config)
        for shape in shapes
        for wall_config in wall_configs
    ]
    return dict(enumerate([SMALL_MAZE, blocked_maze, unreachable_cycle_maze, *mazes]))


MAZES = make_test_mazes()


def write_input_tables(folder, mazes: dict[int, Maze]) -> str:
    """Write the maze cells, adding some duplicate rows and one irregular maze."""
    cells = [cell for maze_id, maze in mazes.items() for cell in maze.cells(maze_id)]
    return write_tables(
        folder, maze_cells=cells + cells[::7] + SMALL_MAZE.cells(-1)[1:]
    )


def expected_rows(job: str, mazes: dict[int, Maze]) -> list[tuple]:
    solve = getattr(brute_force, job)
    return [(maze_id, *row) for maze_id, maze in mazes.items() for row in solve(maze)]


@pytest.fixture(scope="module", params=[None, 16], ids=["whole", "split"])
def results(request, spark, limited, tmp_path_factory):
    tables = write_input_tables(tmp_path_factory.mktemp("graphs"), MAZES)
    session = limited(request.param) if request.param else spark
    with started_jobs(
        request, lambda job: collect_sorted_rows(JOBS[job](session, tables))
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", [job for job in JOBS if hasattr(brute_force, job)])
def test_job_matches_brute_force(results, job):
    assert_same_rows(results[job].result(), expected_rows(job, MAZES))


@pytest.mark.parametrize("job", ["approx_maze_diameters"])
def test_approx_diameter_meets_lower_bound_and_is_exact_for_trees(results, job):
    diameters = results[job].result()
    assert [maze_id for maze_id, *_ in diameters] == list(MAZES)

    for maze_id, from_pos, to_pos, n_moves in diameters:
        maze = MAZES[maze_id]
        entrance_distances = brute_force.distances(maze, maze.entrance)
        assert from_pos in entrance_distances and from_pos <= to_pos
        assert (
            n_moves
            == brute_force.distances(maze, from_pos)[to_pos]
            >= max(entrance_distances.values())
        )
        if sum(len(maze.passages(pos)) for pos in entrance_distances) == 2 * (
            len(entrance_distances) - 1
        ):
            assert n_moves == max(
                max(brute_force.distances(maze, source).values())
                for source in entrance_distances
            )


@pytest.mark.parametrize("max_group_rows", [10_000, 16], ids=["whole", "split"])
def test_unblock_mazes_removes_fewest_walls(limited, tmp_path, max_group_rows):
    mazes = MAZES | {
        100 + n: random_maze(Random(n), 9, 8, stray_walls=0.9) for n in range(6)
    }
    min_costs = {
        maze_id: brute_force.fewest_walls_and_moves(maze)
        for maze_id, maze in mazes.items()
    }
    tables = write_input_tables(tmp_path, mazes)

    report_df = graphs.unblock_mazes(limited(max_group_rows), tables, str(tmp_path))

    assert collect_sorted_rows(report_df.drop("opened")) == [
        (n, *min_costs[n]) for n in mazes if min_costs[n][0]
    ]
    expected_squares = []
    for maze_id, n_opened, n_moves, opened_walls in collect_sorted_rows(report_df):
        maze = replace(mazes[maze_id], borders=[*mazes[maze_id].borders])
        edges = [(wall["pos"], wall["neighbour_pos"]) for wall in opened_walls]
        for pos, neighbour_pos in edges:
            ((_, wall, opposite_wall),) = (
                side for side in maze.sides(pos) if side[0] == neighbour_pos
            )
            maze.borders[pos] &= ~wall
            maze.borders[neighbour_pos] &= ~opposite_wall
        assert edges == sorted(set(edges)) and len(edges) == n_opened
        assert brute_force.distances(maze, maze.entrance)[maze.exit] == n_moves
        expected_squares += [tuple(cell.values()) for cell in maze.cells(maze_id)]
    assert collect_sorted_rows(tmp_path / "squares") == expected_squares


def test_tile_size_does_not_exceed_limit(limited, tmp_path):
    session = limited(16)
    cells_df = read_table(session, write_input_tables(tmp_path, MAZES), "maze_cells")
    max_sizes_df = build_tiles(regular_layouts(cells_df)).rows.selectExpr(
        "max(tile_width * tile_height)", "max(length(body))"
    )
    assert tuple(max_sizes_df.first()) == (4 * 4, 6 * 6)


@pytest.mark.parametrize(
    ("maze", "exchanges"),
    [
        pytest.param(random_maze(Random(2), 48, 48), False, id="winding mazes shrink"),
        pytest.param(
            random_maze(Random(3), 30, 30, 0.5), True, id="open mazes exchange values"
        ),
    ],
)
def test_large_maze_distances_converge_across_tile_boundaries(
    limited, tmp_path, monkeypatch, maze, exchanges
):
    calls = []
    for name in ("_settle", "_exchange"):

        def record_call(*args, name=name, original=getattr(network, name)):
            calls.append(name)
            return original(*args)

        monkeypatch.setattr(network, name, record_call)

    distances_df = graphs.entrance_distances(
        limited(16), write_input_tables(tmp_path, {1: maze})
    )

    assert_same_rows(
        collect_sorted_rows(distances_df),
        expected_rows("entrance_distances", {1: maze}),
    )
    assert calls.count("_settle") > 1 and estimated_bytes(distances_df) < 10**60
    assert ("_exchange" in calls) == exchanges
