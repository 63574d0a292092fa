"""Streaming jobs that process all available input and then stop.

A later run with the same `output_dir` resumes from the checkpoint and reads only new files.
To run a job continuously, call `start` on its class instead.
"""

from pyspark.sql import DataFrame, SparkSession

from gridframe.runtime import resolve_output_folder
from gridframe.sources.tables import read_table, stream_table
from gridframe.streaming.files import CurrentMazes, FileIngest
from gridframe.streaming.validation import GridStatuses, PathStatuses
from gridframe.streaming.waypoints import ForeignWaypoints, HourlyActivity


def stream_load_grids(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and ingest maze files as they arrive, maintaining running totals by status."""
    job = FileIngest(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, tables_dir, "maze_files"))


def stream_current_mazes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each maze's latest valid save, handling out-of-order files."""
    job = CurrentMazes(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, tables_dir, "maze_files"))


def stream_validate_grids(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each maze's validation status as its squares arrive across micro-batches."""
    job = GridStatuses(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, tables_dir, "maze_cells"))


def stream_validate_paths(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each path's validation status, handling out-of-order waypoints."""
    job = PathStatuses(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, tables_dir, "waypoints"))


def stream_foreign_waypoints(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming waypoints against the stored mazes and count the mismatches per maze."""
    cells_df = read_table(spark, tables_dir, "maze_cells")
    job = ForeignWaypoints(spark, resolve_output_folder(spark, output_dir), cells_df)
    return job.catch_up(stream_table(spark, tables_dir, "waypoints"))


def stream_hourly_activity(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate solving activity by maze and event-time hour, including arbitrarily late data."""
    job = HourlyActivity(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, tables_dir, "waypoints"))
