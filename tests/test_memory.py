"""Test that per-task memory usage does not grow with table size."""

import importlib
import tracemalloc
import uuid
from random import Random

import pytest

from gridframe.catalog import JOBS
from gridframe.operators.graph import labels
from gridframe.plans import walks_sql
from gridframe.runtime import ROWS_PER_TASK
from tests.support.mazes import SMALL_MAZE, random_maze
from tests.support.tables import (
    assert_same_rows,
    at_hour,
    collect_sorted_rows,
    run_sql,
    save,
    write_tables,
)
from tests.support.work import recorded_tasks


@pytest.fixture
def one_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


@pytest.fixture(scope="module")
def many_mazes(tmp_path_factory):
    template_cells = random_maze(Random(0), 20, 20).cells(0)
    cells = [
        cell | {"maze_id": maze_id} for maze_id in range(700) for cell in template_cells
    ]
    return write_tables(tmp_path_factory.mktemp("many_mazes"), maze_cells=cells)


LABELLING_JOBS = [
    "choke_points",
    "maze_topology",
    "fill_dead_ends",
    "entrance_distances",
    "maze_difficulty_model",
]


@pytest.mark.parametrize("job", LABELLING_JOBS)
def test_labelling_task_peak_memory_is_bounded(
    one_partition, many_mazes, tmp_path, monkeypatch, job
):
    original_square_rows = labels._square_rows

    def record_peak_memory(*args):
        # Arrow imports pandas lazily. Preload it so it doesn't inflate the peak on fresh workers.
        importlib.import_module("pandas")
        tracemalloc.start()
        try:
            yield from original_square_rows(*args)
            (tmp_path / uuid.uuid4().hex).write_text(
                str(tracemalloc.get_traced_memory()[1])
            )
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(labels, "_square_rows", record_peak_memory)

    assert JOBS[job](one_partition, many_mazes).toArrow().num_rows >= 700
    assert (
        max(int(peak_file.read_text()) for peak_file in tmp_path.iterdir()) < 28 * 2**20
    )


@pytest.mark.parametrize("job", ["square_traffic", "check_paths_against_saves"])
def test_large_input_uses_more_tasks_than_configured_shuffle_partitions(
    spark, one_partition, tmp_path, job
):
    maze_ids = range(100)
    forward_route = [8, 11, 7, 6, 2]
    timestamp_field = {"visited_at": at_hour(1)}
    route = (forward_route + forward_route[::-1]) * 12 + forward_route
    waypoints = [
        row | timestamp_field
        for maze_id in maze_ids
        for row in SMALL_MAZE.waypoints(maze_id, 0, route)
    ]
    tables = write_tables(
        tmp_path,
        maze_cells=[cell for maze_id in maze_ids for cell in SMALL_MAZE.cells(maze_id)],
        maze_files=[save(maze_id, maze_id, SMALL_MAZE.file()) for maze_id in maze_ids],
        waypoints=waypoints,
    )
    one_partition.conf.set(ROWS_PER_TASK, 1000)
    one_partition.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    with recorded_tasks(spark, tmp_path / "log") as tasks:
        result_rows = collect_sorted_rows(JOBS[job](one_partition, tables))

    assert_same_rows(
        result_rows,
        collect_sorted_rows(run_sql(getattr(walks_sql, job.upper()), tables)),
    )
    assert max(task.rows_fetched for task in tasks) < len(waypoints) / 4
