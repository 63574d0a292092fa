"""Jobs that render mazes and paths as SVG files or geometry tables."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import (
    drawings,
    files,
    geometry,
    layouts,
    paths,
    validation,
    walls,
)
from gridframe.operators.graph import routes
from gridframe.operators.tiles import build_tiles
from gridframe.runtime import materialize, resolve_output_folder
from gridframe.sources.tables import read_table


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "maze_cells")


def _drawings_folder(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/drawings"


def grid_documents(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render each valid maze to `drawings/<maze_id>.svg` and return the written documents."""
    strips = drawings.drawable_strips(_cells(spark, tables_dir))
    return drawings.documents(strips, _drawings_folder(spark, output_dir))


def draw_solved_mazes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render each solvable maze to `drawings/<maze_id>.svg` with its shortest solution overlaid."""
    mazes = layouts.regular_layouts(_cells(spark, tables_dir)).stored()
    strips = drawings.with_solutions(
        mazes, routes.validated_solutions(build_tiles(mazes))
    )
    documents = drawings.documents(
        strips, _drawings_folder(spark, output_dir), "n_moves", "points"
    )
    return documents.drop("n_elements")


def draw_requested_grids(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render each valid draw request to `drawings/<request_id>.svg` using its own settings."""
    strips = drawings.drawable_strips(_cells(spark, tables_dir))
    requests = read_table(spark, tables_dir, "draw_requests")
    validated = materialize(drawings.validate_requests(requests, strips))
    requested_strips = materialize(drawings.requested_strips(validated, strips))
    drawings.draw(requested_strips, _drawings_folder(spark, output_dir), "request_id")
    return validated.select(
        "request_id",
        "maze_id",
        "status",
        "canvas_width",
        "canvas_height",
        "n_grid_lines",
        "n_elements",
    )


def draw_maze_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render each maze's latest accepted file to `drawings/<maze_id>.svg`."""
    latest_files = materialize(
        files.get_latest_accepted(read_table(spark, tables_dir, "maze_files"))
    )
    strips = files.split_into_strips(latest_files)
    drawings.draw(
        drawings.with_default_settings(strips),
        _drawings_folder(spark, output_dir),
        "maze_id",
    )
    return drawings.default_extents(strips, "file_id").select(
        "maze_id", "file_id", "canvas_width", "canvas_height", "n_walls", "n_elements"
    )


def grid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the background grid of every valid maze's drawing, one row per line."""
    mazes = validation.validate_cells(_cells(spark, tables_dir))
    return geometry.grid_lines(mazes.filter(validation.IS_VALID))


def wall_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one line segment per wall of every well-formed square."""
    return geometry.wall_segments(_cells(spark, tables_dir))


def role_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the marker box and label for every entrance and exit."""
    return geometry.role_markers(_cells(spark, tables_dir))


def merged_wall_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each regular maze's walls into the fewest lines, for compact drawings and plotters."""
    return walls.merge_wall_segments(layouts.regular_layouts(_cells(spark, tables_dir)))


def solution_polylines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each accepted path as a polyline to overlay on its maze's drawing."""
    return paths.build_polylines(read_table(spark, tables_dir, "waypoints"))
