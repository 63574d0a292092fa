"""Recursive loading of a folder of maze files that are identified only by path."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.sql import aliased_columns
from gridframe.functions.squares import CHECKSUM
from gridframe.operators import files
from gridframe.runtime import materialize, resolve_output_folder
from gridframe.sources.filesystem import resolve_hadoop_path
from gridframe.sources.folders import list_files, read_files
from gridframe.sources.tables import write_and_read, write_tables


def load_folder(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Write the squares of the valid files under `source_dir` and quarantine the invalid files.

    All files are read recursively, including hidden and empty ones; the source is not modified.
    The `squares` and `quarantine` tables are overwritten. Returns each file's path as `file_name`,
    its size and status and, for accepted files, the maze dimensions and the checksum of the stored
    squares. Raises `FileNotFoundError` before writing anything if `source_dir` does not exist.

    Listing a flat folder runs in a single task. For very large folders, pass a `listing`, such as
    an object store inventory, with a `path` column relative to `source_dir`. Paths are deduplicated.
    """
    filesystem, source_path = resolve_hadoop_path(spark, source_dir)
    if not filesystem.exists(source_path):
        raise FileNotFoundError(source_dir)
    folder = resolve_output_folder(spark, output_dir)
    if listing is None:
        paths = list_files(spark, source_dir, hidden=True)
    else:
        paths = listing.select("path").distinct()
    raw_files = read_files(paths, source_dir).selectExpr("path AS file_name", "content")
    decoded = materialize(files.decode(raw_files))
    metadata_cols = ["file_name", "n_bytes", "status"]
    write_tables(
        folder, quarantine=decoded.filter(f"NOT {files.ACCEPTED}").select(metadata_cols)
    )
    squares = files.explode_squares(decoded.filter(files.ACCEPTED), ids=["file_name"])
    maze_aggs = aliased_columns(
        width="max(col_no) + 1", height="max(row_no) + 1", checksum=CHECKSUM
    )
    maze_stats = (
        write_and_read(squares, folder, "squares").groupBy("file_name").agg(*maze_aggs)
    )
    return materialize(
        decoded.select(metadata_cols).join(maze_stats, "file_name", "left")
    )
