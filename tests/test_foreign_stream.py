"""Test that the stream quarantines all mismatched waypoints without shuffling matching ones."""

import pytest

from gridframe.catalog import JOBS
from gridframe.operators import groups
from gridframe.operators.walks import find_mismatches
from gridframe.plans import streams_sql
from gridframe.sources.tables import read_table
from gridframe.stores.sorted_tables import build_repeated_key_filter
from tests.support.mazes import SMALL_MAZE
from tests.support.tables import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tests.support.work import recorded_tasks


def test_matching_waypoints_are_not_shuffled(spark, tmp_path):
    route = [8, *[9, 10] * 100, 2]
    waypoints = [
        row for path_id in range(50) for row in SMALL_MAZE.waypoints(1, path_id, route)
    ]
    waypoints[5] = waypoints[5] | {"row_no": None}
    tables = write_tables(tmp_path, maze_cells=SMALL_MAZE.cells(1), waypoints=waypoints)

    with recorded_tasks(spark, tmp_path / "log") as tasks:
        report_rows = collect_sorted_rows(
            JOBS["stream_foreign_waypoints"](spark, tables)
        )

    assert report_rows == [(1, len(waypoints), 1, 1)]
    assert sum(task.rows_shuffled for task in tasks) < len(waypoints) / 5


@pytest.mark.parametrize(
    "max_broadcast_rows", [10**6, 0], ids=["few_faults", "many_faults"]
)
def test_quarantine_matches_full_comparison_with_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    fields = ["idx", "row_no", "col_no", "border", "role"]
    overrides = [{}, *({name: value} for name in fields for value in (None, -1))]
    # Apply each override to one maze's cells and to one path per maze, including an unknown maze.
    cells = [
        row | override
        for maze_id, override in enumerate(overrides)
        for row in SMALL_MAZE.cells(maze_id)
    ]
    waypoints = [
        row | override
        for maze_id in range(len(overrides) + 1)
        for path_id, override in enumerate(overrides)
        for row in SMALL_MAZE.waypoints(maze_id, path_id, [8, 9, 10, 2])
    ]
    tables = write_tables(tmp_path, maze_cells=cells * 2, waypoints=waypoints * 2)

    report_df = JOBS["stream_foreign_waypoints"](
        spark, tables, str(tmp_path / "output")
    )

    expected_df = find_mismatches(
        *(read_table(spark, tables, t) for t in ("waypoints", "maze_cells"))
    )
    quarantined_rows = collect_sorted_rows(
        tmp_path / "output" / "quarantine", *expected_df.columns
    )
    assert_same_rows(quarantined_rows, collect_sorted_rows(expected_df))
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        run_sql(streams_sql.STREAM_FOREIGN_WAYPOINTS, tables)
    )


def test_repeated_key_filter_lists_only_low_cardinality_keys(spark, tmp_path):
    ids_df = spark.range(500_000)

    with recorded_tasks(spark, tmp_path / "log") as tasks:
        high_cardinality_filter = build_repeated_key_filter(
            ids_df.selectExpr("id div 1000 AS maze_id", "id % 1000 AS pos")
        )
    low_cardinality_filter = build_repeated_key_filter(
        ids_df.selectExpr("id % 3 AS id")
    )

    assert (
        high_cardinality_filter == "true"
        and sum(task.rows_shuffled for task in tasks) < 1000
    )
    assert collect_sorted_rows(ids_df.filter(low_cardinality_filter)) == [
        (0,),
        (1,),
        (2,),
    ]
