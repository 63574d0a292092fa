"""Tests that use task metrics to check read volume, shuffle volume and task skew."""

from random import Random

import pytest

from gridframe.catalog import JOBS
from tests.support.mazes import SMALL_MAZE, random_maze
from tests.support.tables import append_rows, at_hour, save, write_tables
from tests.support.work import recorded_tasks
from tests.test_streaming import STREAMS


def make_table_rows(maze_ids: range) -> dict[str, list[dict]]:
    timestamp_field = {"visited_at": at_hour(0)}
    return {
        "maze_cells": [SMALL_MAZE.cells(maze_id)[0] for maze_id in maze_ids],
        "maze_files": [save(maze_id, maze_id, b"") for maze_id in maze_ids],
        "waypoints": [
            SMALL_MAZE.waypoints(maze_id, 0, [0])[0] | timestamp_field
            for maze_id in maze_ids
        ],
    }


STORED_ROWS = make_table_rows(range(0, 120_000, 2))


@pytest.mark.parametrize("job", STREAMS)
def test_incremental_run_reads_small_fraction_of_store(spark, tmp_path, job):
    (_, table), output = STREAMS[job], str(tmp_path / "output")
    tables = write_tables(tmp_path, **STORED_ROWS)
    JOBS[job](spark, tables, output)
    append_rows(tables, table, make_table_rows(range(50_001, 50_002))[table])

    with recorded_tasks(spark, tmp_path / "log") as tasks:
        JOBS[job](spark, tables, output)

    assert 0 < sum(task.rows_read for task in tasks) < len(STORED_ROWS[table]) / 10


def test_validate_paths_shuffles_waypoints_once(spark, tmp_path):
    route = [8, *[9, 10] * 50, 2]
    waypoints = [
        row for path_id in range(50) for row in SMALL_MAZE.waypoints(1, path_id, route)
    ]
    tables = write_tables(tmp_path, waypoints=waypoints)

    with recorded_tasks(spark, tmp_path / "log") as tasks:
        JOBS["validate_paths"](spark, tables).collect()

    assert (
        len(waypoints)
        <= sum(task.rows_shuffled for task in tasks)
        < 1.1 * len(waypoints)
    )


def test_comparing_large_versions_of_one_maze_avoids_task_skew(spark, tmp_path):
    rng, session = Random(0), spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    file_rows = [
        save(file_id, 1, random_maze(rng, 40, 40).file(), file_id)
        for file_id in range(90)
    ]
    tables = write_tables(tmp_path, maze_files=file_rows)

    with recorded_tasks(spark, tmp_path / "log") as tasks:
        assert len(JOBS["file_version_changes"](session, tables).collect()) == 89

    assert (
        max(task.bytes_fetched for task in tasks)
        < sum(task.bytes_fetched for task in tasks) / 4
    )
