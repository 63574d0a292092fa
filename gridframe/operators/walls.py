"""Audits and summaries of the walls of regular mazes."""

from pyspark.sql import DataFrame

from gridframe.functions.drawing import SQUARE_SIZE
from gridframe.functions.sql import aliased_columns
from gridframe.functions.squares import (
    OPPOSITE_SIDE,
    IS_ENTRANCE_OR_EXIT,
    IS_ENTRANCE,
    STEPS,
    Role,
    Side,
    border_of,
    has_wall,
    role_of,
    wall_sides,
)
from gridframe.operators.layouts import Layouts, unpack_strips
from gridframe.operators.positions import rank_positions, build_position_bitmaps
from gridframe.operators.tiles import (
    Tiles,
    neighbour_code,
    explode_sides,
    explode_tile_squares,
)

_HAS_WALL = has_wall("wall", "code")
_NEIGHBOUR_HAS_WALL = has_wall("facing_wall", "neighbour")


def find_one_sided_walls(tiles: Tiles) -> DataFrame:
    """Return the walls that are set on a square but missing from its neighbour."""
    one_sided = explode_sides(tiles).filter(
        f"{_HAS_WALL} AND NOT {_NEIGHBOUR_HAS_WALL}"
    )
    return one_sided.select("maze_id", "pos", "side", "neighbour_pos")


def make_walls_two_sided(tiles: Tiles) -> DataFrame:
    """Add neighbours' facing walls to each square's `border`; keep the original as `old_border`."""
    neighbour_walls = (
        f"if({has_wall(OPPOSITE_SIDE[side], neighbour_code(*offset))}, {side}, 0)"
        for side, offset in STEPS.items()
    )
    return explode_tile_squares(tiles.rows).selectExpr(
        "maze_id",
        "pos",
        "pos AS idx",
        "row_no",
        "col_no",
        f"{border_of('code')} | {' | '.join(neighbour_walls)} AS border",
        f"{role_of('code')} AS role",
        f"{border_of('code')} AS old_border",
        "border != old_border AS changed",
    )


def find_walls_to_open(squares: DataFrame) -> DataFrame:
    """Return the walls to open in each blocked maze and the resulting number of moves.

    `squares` is the output of `routes.find_walls_to_break`.
    """
    right_and_bottom = f"array({Side.RIGHT}, {Side.BOTTOM})"
    neighbour_pos = f"pos + if(side = {Side.RIGHT}, 1, width) AS neighbour_pos"
    walls = (
        squares.filter("opened != 0")
        .selectExpr("*", f"explode({right_and_bottom}) AS side")
        .filter(has_wall("side", "opened"))
        .groupBy("maze_id")
        .agg(
            *aliased_columns(
                opened=f"sort_array(collect_list(struct(pos, {neighbour_pos})))"
            )
        )
    )
    entrances = squares.filter(IS_ENTRANCE).selectExpr(
        "maze_id", "n_walls AS n_opened", "n_moves"
    )
    return entrances.join(walls, "maze_id")


def perimeter_gaps(tiles: Tiles) -> DataFrame:
    """Return the open sides that lead off the grid or onto an exterior square."""
    opens_to_exterior = (
        f"{role_of('neighbour')} = {Role.EXTERIOR} AND NOT {_NEIGHBOUR_HAS_WALL}"
    )
    return (
        explode_sides(tiles)
        .selectExpr("*", f"{role_of('code')} AS role")
        .filter(f"role != {Role.EXTERIOR} AND NOT {_HAS_WALL}")
        .filter(f"neighbour IS NULL OR ({opens_to_exterior})")
        .selectExpr("maze_id", "pos", "side", f"{IS_ENTRANCE_OR_EXIT} AS is_door")
    )


def merge_wall_segments(layouts: Layouts, square_size: int = SQUARE_SIZE) -> DataFrame:
    """Merge each maze's walls into the fewest straight line segments."""
    segments = (
        unpack_strips(layouts.strips)
        .selectExpr("*", f"explode({wall_sides()}) AS wall")
        .selectExpr(
            "maze_id",
            f"wall IN ({Side.TOP}, {Side.BOTTOM}) AS across",
            f"if(across, row_no, col_no) + int(wall IN ({Side.BOTTOM}, {Side.RIGHT})) AS line",
            "if(across, col_no, row_no) AS place",
        )
    )
    bitmaps = build_position_bitmaps(segments, ["maze_id", "across", "line"], "place")
    # Gaps and islands: `position - rank` is constant within a contiguous run and grows at each gap.
    runs = (
        rank_positions(bitmaps, layouts.hot, ["across", "line", "word"])
        .groupBy("maze_id", "across", "line", *aliased_columns(run="position - rank"))
        .agg(*aliased_columns(first="min(position)", n_sides="count(*)"))
    )
    return runs.selectExpr(
        "maze_id",
        f"{square_size} * if(across, first, line) AS x1",
        f"{square_size} * if(across, line, first) AS y1",
        f"{square_size} * if(across, first + n_sides, line) AS x2",
        f"{square_size} * if(across, line, first + n_sides) AS y2",
        "n_sides",
    )
