"""Tests that streaming results match batch results despite out-of-order data, restarts and failures."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridframe.catalog import JOBS
from gridframe.plans import streams_sql
from gridframe.sources.tables import read_table, stream_table
from gridframe.streaming.files import CurrentMazes, FileIngest
from gridframe.streaming.validation import GridStatuses, PathStatuses
from gridframe.streaming.waypoints import ForeignWaypoints, HourlyActivity
from tests.support.mazes import SMALL_MAZE
from tests.support.odd_corpus import make_edge_case_corpus
from tests.support.running import started_jobs
from tests.support.tables import append_rows, collect_sorted_rows, run_sql, write_tables

STREAMS = {
    "stream_load_grids": (FileIngest, "maze_files"),
    "stream_current_mazes": (CurrentMazes, "maze_files"),
    "stream_validate_grids": (GridStatuses, "maze_cells"),
    "stream_validate_paths": (PathStatuses, "waypoints"),
    "stream_foreign_waypoints": (ForeignWaypoints, "waypoints"),
    "stream_hourly_activity": (HourlyActivity, "waypoints"),
}


def run_stream_with_restarts(spark, folder: Path, job: str) -> tuple[list[tuple], str]:
    """Stream out-of-order rows in three batches and return the report rows and input tables path.

    The second batch fails after all its tables are written. The third file's mtime is set to 1970.
    """
    job_class, table = STREAMS[job]
    corpus = make_edge_case_corpus()
    rows = corpus[table]
    output = str(folder / "output")
    tables = write_tables(folder, **corpus | {table: rows[0::3]})
    JOBS[job](spark, tables, output)

    class FailingJob(job_class):
        def store(self, df, batch_id):
            super().store(df, batch_id)
            raise RuntimeError("power cut")

    append_rows(tables, table, rows[1::3])
    static_dfs = (
        [read_table(spark, tables, "maze_cells")]
        if job_class is ForeignWaypoints
        else []
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        FailingJob(spark, output, *static_dfs).catch_up(
            stream_table(spark, tables, table)
        )

    os.utime(append_rows(tables, table, rows[2::3] + rows[::5]), times=(0, 86_400))
    return collect_sorted_rows(JOBS[job](spark, tables, output)), tables


@pytest.fixture(scope="module", params=[100_000, 2], ids=["whole", "split"])
def runs(request, limited, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    sessions = {job: limited(request.param) for job in STREAMS}

    def run_job(job: str):
        return (
            *run_stream_with_restarts(sessions[job], folder / job, job),
            folder / job / "output",
        )

    with started_jobs(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", STREAMS)
def test_streaming_result_matches_batch_sql(runs, job):
    report, tables, _ = runs[job].result()
    assert report == collect_sorted_rows(
        run_sql(getattr(streams_sql, job.upper()), tables)
    )


@pytest.mark.parametrize("job", ["stream_load_grids"])
def test_each_file_is_stored_or_quarantined_exactly_once(runs, job):
    report, _, output = runs[job].result()
    squares = collect_sorted_rows(output / "squares", "file_id", "pos")
    quarantined = collect_sorted_rows(output / "quarantine", "file_id")

    assert (
        len(squares) == len(set(squares)) == sum(n_squares for *_, n_squares in report)
    )
    assert (
        len(quarantined)
        == len(set(quarantined))
        == sum(row[1] for row in report if row[0] != "OK")
    )


@pytest.mark.parametrize("job", ["stream_foreign_waypoints"])
def test_each_foreign_waypoint_is_quarantined_exactly_once(runs, job):
    report, _, output = runs[job].result()
    quarantined = collect_sorted_rows(
        output / "quarantine", "maze_id", "path_id", "step"
    )
    assert (
        len(quarantined)
        == len(set(quarantined))
        == sum(n_foreign for _, _, n_foreign, _ in report)
    )


def test_running_query_updates_status_between_valid_and_invalid(spark, tmp_path):
    entrance, turn, exit_, past_exit = SMALL_MAZE.waypoints(1, 0, [8, 10, 2, 3])
    tables = write_tables(tmp_path)
    job = PathStatuses(spark, str(tmp_path / "output"))
    conf_before = spark.conf.getAll

    query = job.start(stream_table(spark, tables, "waypoints"))
    statuses = []
    try:
        for batch_rows in ([exit_, entrance], [turn], [past_exit]):
            append_rows(tables, "waypoints", batch_rows)
            query.processAllAvailable()
            statuses += collect_sorted_rows(job.report(), "n_waypoints", "status")
    finally:
        query.stop()

    assert statuses == [(2, "NOT_ALIGNED"), (3, "OK"), (4, "BAD_END")]
    assert "rocksdb" in query.lastProgress.json
    assert spark.conf.getAll == conf_before


def test_many_micro_batches_match_batch_sql(spark, tmp_path):
    rows = make_edge_case_corpus()["waypoints"]
    tables = write_tables(tmp_path)
    job = HourlyActivity(spark, str(tmp_path / "output"))

    query = job.start(stream_table(spark, tables, "waypoints"))
    try:
        for offset in range(18):
            append_rows(tables, "waypoints", rows[offset::17])
            query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_rows(job.report()) == collect_sorted_rows(
        run_sql(streams_sql.STREAM_HOURLY_ACTIVITY, tables)
    )
