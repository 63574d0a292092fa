"""Table schemas and I/O. Each input is a file or folder at `<tables_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.runtime import run_concurrently

_SQUARE_SCHEMA = "idx bigint, row_no bigint, col_no bigint, border int, role int"

SCHEMAS = {
    "mazes": "maze_id bigint, style string",
    "maze_cells": f"maze_id bigint, pos bigint, {_SQUARE_SCHEMA}",
    "maze_files": (
        "file_id bigint, maze_id bigint, file_name string, modified_at timestamp, content binary"
    ),
    "solutions": "maze_id bigint, path_id bigint",
    "waypoints": f"maze_id bigint, path_id bigint, step bigint, {_SQUARE_SCHEMA}, visited_at timestamp",
    "probes": "probe_id bigint, maze_id bigint, path_id bigint, i bigint",
    "draw_requests": (
        "request_id bigint, maze_id bigint, width int, height int, square_size int, "
        "grid_line_width double"
    ),
    "heart_exams": (
        "exam_id bigint, age int, sex int, cp_type int, blood_pressure int, cholesterol int, "
        "blood_sugar int, ecg int, max_heart_rate int, exercise_angina int, family_history int, "
        "target int"
    ),
    "heart_files": "upload_id bigint, content string",
}

_STREAM_BYTES_PER_CORE = 128 * 2**20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, sizing micro-batches by the cluster's parallelism."""
    batch_bytes = _STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The default maxFileAge would skip late-arriving files with timestamps more than a week old.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # The file source treats a literal path as a folder; a glob also matches a single file.
    return reader.parquet(f"{tables_dir}/{{{name}.parquet}}")


def write_tables(folder: str, **tables: DataFrame) -> None:
    """Write tables to `folder` concurrently, overwriting existing tables with the same names."""

    def write(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(f"{folder}/{name}")

    run_concurrently(next(iter(tables.values())).sparkSession, write, tables)


def write_and_read(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` as a table and read it back to avoid recomputation."""
    write_tables(folder, **{name: df})
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
