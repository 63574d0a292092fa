"""Geometry, styling and SVG markup for maze drawings.

Coordinates are expressions over `square_size` and either a square's top-left corner (`x`, `y`) or,
for the background grid, `canvas_cols` and `canvas_rows`. The geometry tables and SVG files share
these expressions, which keeps them consistent. A coordinate that overflows 64 bits is null in a
table, but is written exactly in an SVG document.
"""

from collections.abc import Iterable

from gridframe.functions.sql import sql_list
from gridframe.functions.squares import IS_ENTRANCE, Side

# Drawing style.
SQUARE_SIZE = 50
GRID_STROKE = "gray"
GRID_LINE_WIDTH = 0.5
WALL_STROKE = "black"
WALL_WIDTH = 2
MARKER_OPACITY = 0.3
MARKER_FILL = f"if({IS_ENTRANCE}, 'green', 'red')"
MARKER_LABEL = f"if({IS_ENTRANCE}, 'E', 'X')"
LABEL_STYLE = 'text-anchor="middle" font-size="20" fill="black"'
LABEL_POSITION = {
    "label_x": "x + square_size / 2D",
    "label_y": "y + square_size / 1.5D",
}
SOLUTION_STYLE = 'fill="none" stroke="blue" stroke-width="4"'

CORNER = {
    "x": "try_multiply(col_no, square_size)",
    "y": "try_multiply(row_no, square_size)",
}
CANVAS_WIDTH = "canvas_cols * square_size"
CANVAS_HEIGHT = "canvas_rows * square_size"
N_GRID_LINES = "(canvas_cols + canvas_rows + 2)"

DOCUMENT_END = "'</svg>'"


def grid_line_endpoints(seq: str) -> dict[str, str]:
    """Return the endpoints of grid line `seq`, numbering horizontal lines before vertical ones."""
    is_horizontal = f"{seq} <= canvas_rows"
    x = f"({seq} - canvas_rows - 1) * square_size"
    y = f"{seq} * square_size"
    return {
        "x1": f"if({is_horizontal}, 0, {x})",
        "y1": f"if({is_horizontal}, {y}, 0)",
        "x2": f"if({is_horizontal}, {CANVAS_WIDTH}, {x})",
        "y2": f"if({is_horizontal}, {y}, {CANVAS_HEIGHT})",
    }


def wall_endpoints(side: str) -> dict[str, str]:
    """Return the endpoints of a square's wall on `side`, left to right or top to bottom."""
    return {
        "x1": f"try_add(x, if({side} = {Side.RIGHT}, square_size, 0))",
        "y1": f"try_add(y, if({side} = {Side.BOTTOM}, square_size, 0))",
        "x2": f"try_add(x, if({side} = {Side.LEFT}, 0, square_size))",
        "y2": f"try_add(y, if({side} = {Side.TOP}, 0, square_size))",
    }


def format_wall_endpoints(side: str) -> dict[str, str]:
    """Format the `wall_endpoints` coordinates as strings, without 64-bit overflow."""
    return {
        "x1": _format_edge_coordinate("col_no", f"{side} = {Side.RIGHT}"),
        "y1": _format_edge_coordinate("row_no", f"{side} = {Side.BOTTOM}"),
        "x2": _format_edge_coordinate("col_no", f"{side} != {Side.LEFT}"),
        "y2": _format_edge_coordinate("row_no", f"{side} != {Side.TOP}"),
    }


def _format_edge_coordinate(row_or_col: str, is_far_edge: str = "false") -> str:
    """Format a row or column edge coordinate, using slow decimals only if 64 bits may overflow."""
    edge = f"({row_or_col} + int({is_far_edge})) * square_size"
    decimal_edge = f"({row_or_col} * 1BD + int({is_far_edge})) * square_size"
    return f"if(shiftright({row_or_col}, 31) IN (-1, 0), string({edge}), string({decimal_edge}))"


def centre_point() -> str:
    """Format the centre of a square as the string `x,y`."""
    return f"concat({_format_centre_coordinate('col_no')}, ',', {_format_centre_coordinate('row_no')})"


def _format_centre_coordinate(row_or_col: str) -> str:
    """Format the exact centre of a row or column, falling back to slow decimals on overflow."""
    half = SQUARE_SIZE // 2
    bigint_centre = f"try_add(try_multiply({row_or_col}, {SQUARE_SIZE}), {half})"
    return f"coalesce(string({bigint_centre}), string({row_or_col} * {SQUARE_SIZE}BD + {half}))"


def document_start() -> str:
    """Build the opening tag of an SVG Tiny document sized to the canvas."""
    profile = 'xmlns="http://www.w3.org/2000/svg" version="1.2" baseProfile="tiny"'
    return _format_template(
        f'<svg {profile} width="%s" height="%s">', [CANVAS_WIDTH, CANVAS_HEIGHT]
    )


def line_markup(endpoints: dict[str, str], stroke: str, width: str | float) -> str:
    """Build an SVG line. Avoids the slower `_format_template`, since most elements are lines."""
    x1, y1, x2, y2 = endpoints.values()
    return f"""concat(
        '<line x1="', {x1}, '" y1="', {y1}, '" x2="', {x2}, '" y2="', {y2},
        '" stroke="{stroke}" stroke-width="', {width}, '"/>')"""


def marker_markup() -> str:
    """Build the SVG box and label that mark an entrance or exit."""
    box = f'<rect x="%s" y="%s" width="%s" height="%s" fill="%s" opacity="{MARKER_OPACITY}"/>'
    label = f'<text x="%s" y="%s" {LABEL_STYLE}>%s</text>'
    corner = [_format_edge_coordinate("col_no"), _format_edge_coordinate("row_no")]
    label_xy = [
        "(col_no + 0.5BD) * square_size",
        """CAST(row_no * 1BD * square_size AS decimal(29, 0))
            + CAST(square_size / 1.5D AS decimal(18, 8))""",
    ]
    box_values = [*corner, "square_size", "square_size", MARKER_FILL]
    return _format_template(
        box + label, [*box_values, *map("string({})".format, label_xy), MARKER_LABEL]
    )


def polyline_markup(points: str) -> str:
    """Build the SVG polyline that overlays a solution on a drawing."""
    return _format_template(f'<polyline points="%s" {SOLUTION_STYLE}/>', [points])


def _format_template(template: str, values: Iterable[object]) -> str:
    return f"format_string('{template}', {sql_list(values)})"
