"""Partitioning of regular mazes into rectangular tiles of bounded size, for neighbour lookups.

A maze of up to `spark.gridframe.maxGroupRows` squares is a single tile. A larger one is split into
tiles of up to that size. Each tile *owns* its squares and also stores a one-square halo from
adjacent tiles, so all four neighbours of an owned square are in the same DataFrame row.
"""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import DataFrame

from gridframe.functions.maze_format import body_to_codes
from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.functions.squares import OPPOSITE_SIDE, STEPS
from gridframe.operators.groups import HotKeys
from gridframe.operators.layouts import JOINED_BODY, Layouts
from gridframe.runtime import repartition_for_compute, materialize, max_group_rows

TILE_KEY = ["maze_id", "tile_row", "tile_col"]
IS_SPLIT = "(tile_width < width OR tile_height < height)"


@dataclass(frozen=True)
class Tiles:
    """A DataFrame with one row per tile, plus the hot keys of mazes too large for one task.

    `body` stores the tile and its halo in row-major order, starting at row `top` and column
    `left`, with `n_cols` squares per row.
    """

    rows: DataFrame
    hot: HotKeys

    def stored(self) -> "Tiles":
        """Materialize the tiles for reuse. If any maze was split, they are already materialized."""
        return self if self.hot else Tiles(materialize(self.rows), self.hot)

    def join(self, mazes: DataFrame) -> "Tiles":
        """Inner-join the tiles with the per-maze columns in `mazes`."""
        joined = self.hot.join(self.rows, mazes, spread_by="tile_row, tile_col")
        return Tiles(repartition_for_compute(joined, *TILE_KEY), self.hot)


def build_tiles(layouts: Layouts) -> Tiles:
    """Regroup the strips of regular mazes into tiles."""
    if not layouts.hot:
        return Tiles(_build_single_tiles(layouts.strips), layouts.hot)
    tiles_df = _split_into_tiles(
        layouts.strips, max_group_rows(layouts.strips.sparkSession)
    )
    return Tiles(materialize(repartition_for_compute(tiles_df, *TILE_KEY)), layouts.hot)


def _build_single_tiles(strips: DataFrame) -> DataFrame:
    """Fast path for `_split_into_tiles` that skips slicing when every maze fits in one tile."""
    mazes = strips.groupBy("maze_id", "width", "height").agg(
        *aliased_columns(body=JOINED_BODY)
    )
    origin_cols = (f"0L AS {name}" for name in ("tile_row", "tile_col", "top", "left"))
    return mazes.selectExpr(
        "*",
        "width AS tile_width",
        "height AS tile_height",
        "width AS n_cols",
        *origin_cols,
    )


def _split_into_tiles(strips: DataFrame, capacity: int) -> DataFrame:
    """Slice the strips by row and tile, including halos, and concatenate each tile's slices."""

    def explode_tile_indices(first: str, last: str, dimension: str) -> str:
        low = f"greatest({first} - 1, 0)"
        high = f"least({last} + 1, {dimension} - 1)"
        return f"explode(sequence({low} div tile_{dimension}, {high} div tile_{dimension}))"

    strip_rows = strips.selectExpr(
        "*",
        f"least(width, greatest({isqrt(capacity)}, {capacity} div height)) AS tile_width",
        f"least(height, {capacity} div tile_width) AS tile_height",
        "start + length(body) - 1 AS last_pos",
    ).selectExpr(
        "*", "explode(sequence(start div width, last_pos div width)) AS row_no"
    )
    slices = (
        strip_rows.selectExpr(
            "*",
            "greatest(start - row_no * width, 0) AS first_col",
            "least(last_pos - row_no * width, width - 1) AS last_col",
            f"{explode_tile_indices('row_no', 'row_no', 'height')} AS tile_row",
        )
        .selectExpr(
            "*", f"{explode_tile_indices('first_col', 'last_col', 'width')} AS tile_col"
        )
        .selectExpr(
            "*",
            "greatest(tile_row * tile_height - 1, 0) AS top",
            "greatest(tile_col * tile_width - 1, 0) AS left",
            "least((tile_col + 1) * tile_width + 1, width) - left AS n_cols",
            "row_no * width + greatest(first_col, left) AS from_pos",
            "row_no * width + least(last_col, left + n_cols - 1) AS to_pos",
        )
    )
    group_cols = [
        *TILE_KEY,
        "width",
        "height",
        "tile_width",
        "tile_height",
        "top",
        "left",
        "n_cols",
    ]
    slice_expr = (
        "substring(body, int(from_pos - start) + 1, int(to_pos - from_pos) + 1)"
    )
    return (
        slices.selectExpr(*group_cols, f"{slice_expr} AS body", "from_pos AS start")
        .groupBy(group_cols)
        .agg(*aliased_columns(body=JOINED_BODY))
    )


def explode_tile_squares(tiles_df: DataFrame) -> DataFrame:
    """Return one row per owned square, with its coordinates, `code` and index `slot` in `codes`."""
    return (
        tiles_df.selectExpr("*", f"{body_to_codes('body')} AS codes")
        .selectExpr("*", "posexplode_outer(codes) AS (slot, code)")
        .selectExpr(
            "*",
            "top + slot div n_cols AS row_no",
            "left + slot % n_cols AS col_no",
            "row_no * width + col_no AS pos",
        )
        .filter(
            "row_no div tile_height = tile_row AND col_no div tile_width = tile_col"
        )
    )


def neighbour_code(row_offset: int | str, col_offset: int | str) -> str:
    """Return SQL for a neighbour's code in `explode_tile_squares` output; null outside the maze."""
    in_bounds = f"col_no + {col_offset} >= 0 AND col_no + {col_offset} < width"
    return f"if({in_bounds}, get(codes, int(slot + {row_offset} * n_cols + {col_offset})), NULL)"


def explode_sides(tiles: Tiles) -> DataFrame:
    """Return one row per square and side, with its `code` and that of the adjacent `neighbour`.

    `wall` and `facing_wall` are the border bits for the shared side in the square and its
    neighbour, respectively. `neighbour` is null at the maze boundary.
    """
    sides = sql_list(
        f"struct('{side.name}', {side}, {OPPOSITE_SIDE[side]}, {sql_list(offset)})"
        for side, offset in STEPS.items()
    )
    return (
        explode_tile_squares(tiles.rows)
        .selectExpr(
            "*", f"inline(array({sides})) AS (side, wall, facing_wall, down, across)"
        )
        .selectExpr(
            "maze_id",
            "pos",
            "code",
            "side",
            "wall",
            "facing_wall",
            "pos + down * width + across AS neighbour_pos",
            f"{neighbour_code('down', 'across')} AS neighbour",
        )
    )
