"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from gridframe.catalog import JOBS
from tests.support.plans import get_executed_plan


@pytest.fixture(scope="module")
def plan(spark, odd_tables):
    """Return a function that gets a job's plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return lambda job: get_executed_plan(JOBS[job](session, odd_tables))


def find_shuffles(plan_text: str) -> list[str]:
    return re.findall(r"Exchange (\w+partitioning.*|SinglePartition)", plan_text)


def test_border_and_role_filters_are_pushed_down(plan):
    assert "In(border, [10,5,6,9])" in plan("corner_cells")
    assert "In(role, [3,4])" in plan("role_markers")


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("check_entrance_exit", "maze_id pos role"),
        ("grid_dimensions", "maze_id pos row_no col_no"),
        ("check_indices", "maze_id pos idx"),
        ("path_lengths", "maze_id path_id step"),
        ("check_path_steps", "maze_id path_id step row_no col_no"),
        ("path_wall_crossings", "maze_id path_id step idx row_no col_no border role"),
    ],
)
def test_scans_prune_unused_columns(plan, job, columns):
    first_scan_schema = re.search(r"ReadSchema: struct<(.*)>", plan(job))[1]
    assert re.findall(r"(\w+):", first_scan_schema) == columns.split()


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        ("check_path_steps", 1),
        ("simplify_paths", 1),
        ("path_travel_stats", 1),
        ("conform_cells", 1),
        ("wall_segments", 1),
        ("grid_summary", 2),
        ("one_sided_walls", 2),
        ("entrance_distances", 2),
        ("choke_points", 2),
        ("junction_graph", 2),
    ],
)
def test_chained_transformations_share_scan_and_shuffles(plan, job, n_shuffles):
    plan_text = plan(job)
    assert (plan_text.count("FileScan"), len(find_shuffles(plan_text))) == (
        1,
        n_shuffles,
    )
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan_text
    )


@pytest.mark.parametrize("job", ["expand_path_walks", "path_wall_crossings"])
def test_walks_are_not_shuffled_after_maze_join(plan, job):
    plan_above_waypoint_scan = plan(job).split("FileScan")[0]
    assert len(find_shuffles(plan_above_waypoint_scan)) == 1
