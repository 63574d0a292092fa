"""Render mazes as SVG documents.

A drawing is represented as strips, with its settings as columns, until it is written. The markup
is over a hundred times larger than the strips, so rendering at write time avoids shuffling it.
The only exception is a maze too large to render in a single task.
"""

from collections.abc import Sequence
from enum import IntEnum
from functools import partial

from pyspark.sql import DataFrame

from gridframe.functions import drawing
from gridframe.functions.sql import first_failed_check, floor_to, aliased_columns
from gridframe.functions.squares import (
    IS_ENTRANCE_OR_EXIT,
    border_of,
    role_of,
    wall_sides,
)
from gridframe.operators.groups import HotKeys
from gridframe.operators.layouts import (
    IS_LAST_STRIP,
    MAZE_SIZE,
    STRIP_SQUARES,
    Layouts,
    filter_layouts,
    unpack_strips,
)
from gridframe.operators.packing import pack_cells, unpack_squares
from gridframe.operators.positions import collect_sorted_squares
from gridframe.operators.ranges import explode_range
from gridframe.operators.validation import IS_VALID, MAZE_KEY
from gridframe.runtime import materialize
from gridframe.sources.folders import write_files

_STRIP_KEY = ["maze_id", "start"]

# A box and a label each for the entrance and the exit.
_N_MARKER_ELEMENTS = 4

_DEFAULT_SETTINGS = {
    "canvas_cols": "width",
    "canvas_rows": "height",
    "square_size": f"{drawing.SQUARE_SIZE}",
    "grid_line_width": f"double({drawing.GRID_LINE_WIDTH})",
}


class _Element(IntEnum):
    """Codes for the non-wall parts of an SVG document. Walls are identified by their `Side`."""

    OPENING = -1
    GRID_LINE = -2
    MARKER = -3
    CLOSING = -4


def drawable_strips(cells: DataFrame) -> DataFrame:
    """Return the materialized strips of valid mazes, with surplus square coordinates in `places`.

    A surplus square (`pos >= width * height`) is drawn at the row and column in its record, which
    cannot be derived from its position.
    """
    packed, hot_keys = pack_cells(cells)
    strips = materialize(filter_layouts(packed, hot_keys, IS_VALID).strips)
    maze_sizes = strips.filter("start = 0").select("maze_id", *MAZE_SIZE)
    surplus_coords = (
        unpack_squares(
            packed, maze_sizes.filter("n_squares > width * height"), hot_keys
        )
        .filter("pos >= width * height")
        .groupBy("maze_id", *aliased_columns(start=floor_to("pos", STRIP_SQUARES)))
        .agg(
            *aliased_columns(
                places="map_from_entries(collect_list(struct(pos, struct(row_no, col_no))))"
            )
        )
    )
    return strips.join(surplus_coords, _STRIP_KEY, "left")


def with_default_settings(mazes: DataFrame) -> DataFrame:
    """Add the default settings columns: a canvas the size of the maze and the default style."""
    return mazes.select("*", *aliased_columns(**_DEFAULT_SETTINGS))


def _count_walls(strips: DataFrame, *kept: str) -> DataFrame:
    """Return one row per maze with its size and `n_walls`. Shared walls are counted twice."""
    grouped = unpack_strips(strips).groupBy("maze_id", *kept, *MAZE_SIZE)
    return grouped.agg(*aliased_columns(n_walls="sum(bit_count(border))"))


def _with_extent(drawings: DataFrame) -> DataFrame:
    """Add canvas size and element counts to rows that have settings and `n_walls`."""
    return drawings.select(
        "*",
        *aliased_columns(
            canvas_width=drawing.CANVAS_WIDTH,
            canvas_height=drawing.CANVAS_HEIGHT,
            n_grid_lines=drawing.N_GRID_LINES,
            n_elements=f"n_grid_lines + n_walls + {_N_MARKER_ELEMENTS}",
        ),
    )


def default_extents(strips: DataFrame, *kept: str) -> DataFrame:
    """Return each maze's canvas size and element counts under the default settings."""
    return _with_extent(with_default_settings(_count_walls(strips, *kept)))


def validate_requests(requests: DataFrame, strips: DataFrame) -> DataFrame:
    """Deduplicate requests and add a `status`, plus settings and extent where it is 'OK'."""
    distinct_requests = requests.selectExpr(
        "request_id",
        "maze_id",
        "width AS asked_canvas_cols",
        "height AS asked_canvas_rows",
        "square_size AS asked_square_size",
        "grid_line_width AS asked_grid_line_width",
    ).distinct()
    # Spark orders NaN above infinity, so the upper bound rejects both.
    status = first_failed_check(
        NO_VALID_MAZE="n_squares IS NULL",
        BAD_SETTING=" OR ".join(
            f"asked_{name} <= 0 OR asked_{name} >= double('inf')"
            for name in _DEFAULT_SETTINGS
        ),
    )
    settings = {
        name: f"if(status = 'OK', coalesce(asked_{name}, {default}), NULL)"
        for name, default in _DEFAULT_SETTINGS.items()
    }
    joined = HotKeys.of(requests, MAZE_KEY).join(
        distinct_requests, _count_walls(strips), "request_id", "left"
    )
    return _with_extent(joined.select("*", *aliased_columns(status=status, **settings)))


def requested_strips(validated_requests: DataFrame, strips: DataFrame) -> DataFrame:
    """Replicate the maze's strips for each valid request, adding the request's settings."""
    valid_requests = validated_requests.filter("status = 'OK'")
    return replicate_strips(valid_requests, strips, "request_id", *_DEFAULT_SETTINGS)


def replicate_strips(
    requests: DataFrame, strips: DataFrame, key: str, *kept: str
) -> DataFrame:
    """Replicate the maze's strips for each row of `requests`, which must include `n_squares`."""
    last_strip = f"(n_squares - 1) div {STRIP_SQUARES}"
    strip_keys = explode_range(requests, "0", last_strip, "strip").selectExpr(
        key, "maze_id", f"strip * {STRIP_SQUARES} AS start", *kept
    )
    return HotKeys.of(strip_keys, _STRIP_KEY).join(strip_keys, strips, key, "left")


def draw(
    strips: DataFrame,
    folder: str,
    key: str,
    name: str | None = None,
    kept: Sequence[str] = (),
    with_content: bool = False,
) -> DataFrame:
    """Write strips with settings as one SVG file per `key`, by default `<key>.svg`.

    Returns the write results from `write_files`. A large maze is rendered across many tasks, and
    only the finished markup is shuffled to a single task.
    """
    name = f"concat({name or key}, '.svg')"
    write = partial(
        write_files,
        folder=folder,
        key=key,
        name=name,
        kept=kept,
        with_content=with_content,
    )
    hot_keys = HotKeys.of(strips.filter("start = 0"), [key], size="max(n_squares)")
    regular_strips, hot_strips = hot_keys.split(strips)
    write_results = write(regular_strips, order=["start"], render=render)
    if hot_keys:
        markup = render(hot_keys.spread(hot_strips, ["start"]))
        write_results = write_results.unionByName(
            write(markup, order=["item", "layer"])
        )
    return write_results


def documents(strips: DataFrame, folder: str, *kept: str) -> DataFrame:
    """Write mazes as SVG files with the default settings, returning each `svg` in the same pass."""
    strips_with_settings = with_default_settings(strips)
    write_results = draw(
        strips_with_settings,
        folder,
        "maze_id",
        kept=[*_DEFAULT_SETTINGS, *kept],
        with_content=True,
    )
    # Each rendered row counts as one element, except opening/closing tags (0) and markers (2).
    return write_results.selectExpr(
        "maze_id",
        f"{drawing.CANVAS_WIDTH} AS canvas_width",
        f"{drawing.CANVAS_HEIGHT} AS canvas_height",
        f"n_rows - 2 + {_N_MARKER_ELEMENTS // 2} AS n_elements",
        *kept,
        "string(content) AS svg",
    )


def with_solutions(layouts: Layouts, solutions: DataFrame) -> DataFrame:
    """Return each solved maze's strips, with `n_moves`, `points` and `overlay` on the last one."""
    point = f"{drawing.centre_point()} AS point"
    diagonal = "row_no + col_no AS diagonal"
    # Along a straight segment, each move changes the diagonal index by one.
    segment_lengths = "transform(squares, (at, i) -> abs(at.diagonal - squares[greatest(i - 1, 0)].diagonal))"
    routes = collect_sorted_squares(
        solutions, layouts.hot, "step", [point, diagonal]
    ).selectExpr(
        "maze_id",
        f"aggregate({segment_lengths}, 0L, (total, leg) -> total + leg) AS n_moves",
        "array_join(squares.point, ' ') AS points",
        f"{drawing.polyline_markup('points')} AS overlay",
    )
    solved_ids = solutions.filter("step = 0").select("maze_id")
    earlier_strips = layouts.hot.join(
        layouts.strips.filter(f"NOT {IS_LAST_STRIP}"), solved_ids, "start"
    )
    last_strips = layouts.strips.filter(IS_LAST_STRIP).join(
        routes.hint("merge"), "maze_id"
    )
    return materialize(
        last_strips.unionByName(earlier_strips, allowMissingColumns=True)
    )


def render(strips: DataFrame) -> DataFrame:
    """Render strips with settings into rows of `content` and `is_last`, preserving their order.

    A square's `item` index equals its position. The opening tag and grid lines have negative
    indices and are emitted with the first strip, and the closing tag is emitted with the last.
    If the last strip has an `overlay`, that markup is drawn on top.
    """
    opening_index = f"(-{drawing.N_GRID_LINES} - 1)"
    items = explode_range(
        strips,
        f"if(start = 0, {opening_index}, start)",
        f"if({IS_LAST_STRIP}, n_squares, start + {STRIP_SQUARES - 1})",
        "item",
    )
    coord_exprs = {"row_no": "item div width", "col_no": "item % width"}
    if "places" in strips.columns:
        coord_exprs = {
            name: f"coalesce(places[item].{name}, {default})"
            for name, default in coord_exprs.items()
        }
    code = "ascii(substring(body, int(greatest(item - start, 0)) + 1, 1))"
    square_exprs = {"code": code, "border": border_of("code"), "role": role_of("code")}
    squares = items.select("*", *aliased_columns(**square_exprs, **coord_exprs))
    elements = f"""CASE
        WHEN item = {opening_index} THEN array({_Element.OPENING})
        WHEN item < 0 THEN array({_Element.GRID_LINE})
        WHEN item = n_squares THEN array({_Element.CLOSING})
        WHEN {IS_ENTRANCE_OR_EXIT} THEN concat({wall_sides()}, array({_Element.MARKER}))
        ELSE {wall_sides()} END"""
    grid_line = drawing.grid_line_endpoints(f"(item + {drawing.N_GRID_LINES})")
    wall = drawing.format_wall_endpoints("element")
    overlay = "overlay" if "overlay" in strips.columns else "''"
    content = f"""CASE element
        WHEN {_Element.OPENING} THEN {drawing.document_start()}
        WHEN {_Element.GRID_LINE}
            THEN {drawing.line_markup(grid_line, drawing.GRID_STROKE, "grid_line_width")}
        WHEN {_Element.MARKER} THEN {drawing.marker_markup()}
        WHEN {_Element.CLOSING} THEN concat({overlay}, {drawing.DOCUMENT_END})
        ELSE {drawing.line_markup(wall, drawing.WALL_STROKE, drawing.WALL_WIDTH)} END"""
    return squares.selectExpr(
        "*", f"posexplode({elements}) AS (layer, element)"
    ).select("*", *aliased_columns(content=content, is_last="item = n_squares"))
