"""Maze drawing geometry as DataFrames, for plotting or spatial analysis."""

from pyspark.sql import DataFrame

from gridframe.functions import drawing
from gridframe.functions.sql import aliased_columns
from gridframe.functions.squares import (
    IS_ENTRANCE_OR_EXIT,
    WELL_FORMED,
    side_name,
    wall_sides,
)
from gridframe.operators.ranges import explode_range


def grid_lines(sizes: DataFrame, square_size: int = drawing.SQUARE_SIZE) -> DataFrame:
    """Generate background grid lines from one row per maze with its `width` and `height`."""
    canvases = sizes.selectExpr(
        "maze_id",
        "width AS canvas_cols",
        "height AS canvas_rows",
        f"{square_size} AS square_size",
    )
    return explode_range(canvases, "0", f"{drawing.N_GRID_LINES} - 1", "seq").select(
        "maze_id",
        "seq",
        *aliased_columns(
            **drawing.grid_line_endpoints("seq"),
            stroke=f"'{drawing.GRID_STROKE}'",
            stroke_width=f"double({drawing.GRID_LINE_WIDTH})",
        ),
    )


def wall_segments(
    cells: DataFrame, square_size: int = drawing.SQUARE_SIZE
) -> DataFrame:
    """Return one segment per wall of each well-formed square. Shared walls appear twice."""
    squares = _with_corner_coordinates(
        cells.filter("border != 0"), "border", square_size
    )
    return squares.selectExpr("*", f"explode({wall_sides()}) AS wall").select(
        "maze_id",
        "pos",
        *aliased_columns(
            side=side_name("wall"),
            **drawing.wall_endpoints("wall"),
            stroke=f"'{drawing.WALL_STROKE}'",
            stroke_width=f"double({drawing.WALL_WIDTH})",
        ),
    )


def role_markers(cells: DataFrame, square_size: int = drawing.SQUARE_SIZE) -> DataFrame:
    """Return the marker box and label for each well-formed entrance and exit."""
    return _with_corner_coordinates(
        cells.filter(IS_ENTRANCE_OR_EXIT), "role", square_size
    ).select(
        "maze_id",
        "pos",
        "x",
        "y",
        *aliased_columns(
            box_size="square_size",
            opacity=f"double({drawing.MARKER_OPACITY})",
            fill=drawing.MARKER_FILL,
            label=drawing.MARKER_LABEL,
            **drawing.LABEL_POSITION,
        ),
    )


def _with_corner_coordinates(
    cells: DataFrame, extra_col: str, square_size: int
) -> DataFrame:
    """Return distinct well-formed squares with `extra_col` and their top-left coordinates."""
    squares = cells.filter(WELL_FORMED).select(
        "maze_id", "pos", "row_no", "col_no", extra_col
    )
    return squares.distinct().select(
        "*", *aliased_columns(square_size=f"{square_size}", **drawing.CORNER)
    )
