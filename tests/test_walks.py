"""Tests that walk results do not depend on the strategy used to join waypoints to squares."""

from random import Random

import pytest

from gridframe.catalog import JOBS
from gridframe.plans import walks, walks_sql
from tests.support.brute_force import find_shortest_route, find_turning_points
from tests.support.mazes import SMALL_MAZE, random_maze
from tests.support.running import started_jobs
from tests.support.tables import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def mixed(request, limited, tmp_path_factory):
    """Start the jobs on skewed input and yield the input tables path and job futures.

    The input has a small maze with many short paths and one long path, a small maze with a
    single path, and a large maze.
    """
    large_maze = random_maze(Random(0), 12, 9)
    solution = [8, 11, 7, 6, 2]
    routes = [solution, [8, 0, 2], [8, 9, 8, 10, 11, 3, 7, 6, 2]] * 20
    routes.append((solution + solution[::-1]) * 9 + solution)
    waypoints = [
        row
        for path_id, route in enumerate(routes)
        for row in SMALL_MAZE.waypoints(1, path_id, route)
    ]
    waypoints += SMALL_MAZE.waypoints(2, 0, solution)
    waypoints += large_maze.waypoints(
        3, 0, find_turning_points(find_shortest_route(large_maze))
    )
    tables = write_tables(
        tmp_path_factory.mktemp("walks"),
        maze_cells=SMALL_MAZE.cells(1) + SMALL_MAZE.cells(2) * 9 + large_maze.cells(3),
        waypoints=waypoints,
    )
    session = limited(40)
    with started_jobs(
        request, lambda job: collect_sorted_rows(JOBS[job](session, tables))
    ) as futures:
        yield tables, futures


@pytest.mark.parametrize(
    "job", ["expand_path_walks", "path_wall_crossings", "square_traffic"]
)
def test_matches_sql_with_skewed_keys_large_mazes_and_long_paths(mixed, job):
    tables, futures = mixed
    expected = run_sql(getattr(walks_sql, job.upper()), tables)
    assert_same_rows(futures[job].result(), collect_sorted_rows(expected))


def test_expands_very_long_path_segments(spark, tmp_path):
    corridor = random_maze(Random(5), 20_000, 1)
    waypoints = corridor.waypoints(1, 0, [corridor.entrance, 0, 19_999, corridor.exit])
    tables = write_tables(tmp_path, maze_cells=corridor.cells(1), waypoints=waypoints)

    walk = collect_sorted_rows(walks.expand_path_walks(spark, tables), "seq", "pos")

    first_two_segments = [*range(corridor.entrance, 0, -1), *range(19_999)]
    assert walk == list(
        enumerate([*first_two_segments, *range(19_999, corridor.exit - 1, -1)])
    )
