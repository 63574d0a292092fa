"""Test that lookup shuffle volume stays close to the result size, regardless of probe count."""

import pytest

from gridframe.catalog import JOBS
from gridframe.operators import groups
from gridframe.operators.sieves import sifted
from gridframe.plans import grids_sql, paths_sql
from tests.support.mazes import SMALL_MAZE
from tests.support.tables import collect_sorted_rows, run_sql, write_tables
from tests.support.work import recorded_tasks


@pytest.fixture(autouse=True)
def too_many_keys_to_broadcast(monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 5)


def test_large_lookup_does_not_shuffle_unmatched_waypoints(spark, tmp_path):
    waypoints = [
        row
        for path_id in range(50)
        for row in SMALL_MAZE.waypoints(1, path_id, [9] * 200)
    ]
    probes = [
        {"probe_id": n, "maze_id": 1, "path_id": n, "i": n - 25} for n in range(50)
    ]
    tables = write_tables(tmp_path, waypoints=waypoints, probes=probes)

    with recorded_tasks(spark, tmp_path / "log") as tasks:
        result_rows = collect_sorted_rows(
            JOBS["lookup_path_steps"](spark, tables), "probe_id", "step"
        )

    assert result_rows == [(n, (n - 25) % 200) for n in range(50)]
    assert sum(task.rows_shuffled for task in tasks) < len(waypoints) / 10


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        ("lookup_path_steps", paths_sql.LOOKUP_PATH_STEPS),
        ("lookup_cells", grids_sql.LOOKUP_CELLS),
    ],
    ids=["paths", "cells"],
)
def test_large_lookup_matches_sql_with_nulls_and_duplicates(
    spark, odd_tables, job, statement
):
    assert collect_sorted_rows(JOBS[job](spark, odd_tables)) == collect_sorted_rows(
        run_sql(statement, odd_tables)
    )


def test_key_filter_preserves_duplicate_rows_when_key_types_differ(spark):
    df = spark.range(2000).selectExpr("int(id % 1000 - 500) AS key")
    keys_df = (
        spark.range(-10, 10)
        .toDF("key")
        .union(spark.sql(f"VALUES (NULL), (0), ({2**40})"))
    )

    assert collect_sorted_rows(sifted(df, keys_df)) == sorted(
        [(key,) for key in range(-10, 10)] * 2
    )
