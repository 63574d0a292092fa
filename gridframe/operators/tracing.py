"""Trace candidate paths through their mazes, one square at a time.

A path is *traced* if it is accepted, its maze is regular and every waypoint matches a square of
that maze. Its *walk* is the entrance followed by every square entered, one *move* per square.
Waypoints without `idx`, `border` and `role` take those values from the square at their coordinates.

`Tracer` holds the shared logic. Its two subclasses differ only in how rows are partitioned and
joined to the tile containing their square, and `build_tracers` splits the waypoints between them.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gridframe.functions.maze_format import body_to_codes
from gridframe.functions.sql import aliased_columns
from gridframe.functions.squares import ROLE_OR_NONE, border_of, has_wall, role_of
from gridframe.operators.groups import GroupWindows, GroupTransform, HotKeys
from gridframe.operators.paths import PATH_KEY, accepted_legs, opposite_heading
from gridframe.operators.ranges import explode_range
from gridframe.operators.tiles import TILE_KEY, Tiles
from gridframe.runtime import materialize

# Null or out-of-bounds coordinates are clamped to the nearest tile, where they match no square.
_TILE_ROW = "least(greatest(row_no, 0), height - 1) div tile_height"
_TILE_COL = "least(greatest(col_no, 0), width - 1) div tile_width"
_SLOT = "int((row_no - top) * n_cols + col_no - left)"

_IS_INSIDE = "row_no >= 0 AND row_no < height AND col_no >= 0 AND col_no < width"
_EXPECTED_SQUARE = {
    "idx": f"if({_IS_INSIDE}, row_no * width + col_no, NULL)",
    "border": border_of(f"if({_IS_INSIDE}, codes[{_SLOT}], NULL)"),
    "role": role_of(f"if({_IS_INSIDE}, codes[{_SLOT}], NULL)"),
}
_IS_MAZE_SQUARE = (
    f"idx = {{idx}} AND border = {{border}} AND {ROLE_OR_NONE} = {{role}}".format(
        **_EXPECTED_SQUARE
    )
)

_PATH_AGGS = {
    "n_waypoints": "count(*)",
    "started": "min_by(unix_micros(visited_at), step)",
    "finished": "max_by(unix_micros(visited_at), step)",
}


class Tracer(ABC):
    """Base class for expanding the waypoints of traced paths into moves."""

    # The columns that identify a path, including any its rows are already partitioned by.
    path_key = PATH_KEY

    def __init__(self, waypoints: DataFrame, tiles: DataFrame):
        self._waypoints = waypoints
        # Decoded tiles are far larger than Spark estimates; use a sort-merge join, which can spill.
        self._tiles = (
            tiles.select("*", *aliased_columns(codes=body_to_codes("body")))
            .drop("body")
            .hint("merge")
        )

    @abstractmethod
    def per_path(self, df: DataFrame, transform: GroupTransform) -> DataFrame:
        """Apply a window transform to each path's rows."""

    @abstractmethod
    def _with_tile(self, df: DataFrame) -> DataFrame:
        """Join each row of a regular maze to the tile containing its `row_no` and `col_no`."""

    def moves(self) -> DataFrame:
        """Return one row per visit in each walk, numbered by `seq`. The first has no `heading`."""

        def build_traced_legs(
            waypoints: DataFrame, path_windows: GroupWindows
        ) -> DataFrame:
            legs = accepted_legs(
                waypoints, path_windows, "is_maze_square", **_PATH_AGGS
            )
            legs = legs.filter(
                "previous_step IS NULL OR heading IS NOT NULL"
            ).selectExpr(
                "*",
                "greatest(abs(row_no - previous_row_no + col_no - previous_col_no), 1) AS length",
                "coalesce((row_no - previous_row_no) div length, 0) AS down",
                "coalesce((col_no - previous_col_no) div length, 0) AS across",
            )
            return path_windows.with_sum_before(legs, ["step"], "n_earlier", "length")

        joined = self._with_tile(self._waypoints)
        derived_cols = {} if "idx" in joined.columns else _EXPECTED_SQUARE
        checked = joined.select("*", *aliased_columns(**derived_cols)).selectExpr(
            *self._waypoints.columns,
            *derived_cols,
            "width",
            f"{_IS_MAZE_SQUARE} AS is_maze_square",
        )
        return explode_range(
            self.per_path(checked, build_traced_legs), "1", "length", "move"
        ).selectExpr(
            *self.path_key,
            *_PATH_AGGS,
            "step",
            "heading",
            "down",
            "across",
            "n_earlier + move - 1 AS seq",
            "idx - (length - move) * (down * width + across) AS pos",
            "row_no - (length - move) * down AS row_no",
            "col_no - (length - move) * across AS col_no",
        )

    def moves_with_squares(self) -> DataFrame:
        """Return the moves with the entered square's `code` and a wall `crossing` flag."""
        moves = self.moves().drop("seq")
        previous_code = f"codes[{_SLOT} - int(down * n_cols + across)]"
        crosses_wall = f"{has_wall('heading', previous_code)} OR {has_wall(opposite_heading('heading'), 'code')}"
        return self._with_tile(moves).selectExpr(
            *moves.columns,
            f"codes[{_SLOT}] AS code",
            f"coalesce({crosses_wall}, false) AS crossing",
        )


class _TracerByMaze(Tracer):
    """Tracer for paths and mazes that each fit in one task. Waypoints are shuffled once, by maze.

    A maze with many paths is replicated across tasks, and its paths are distributed by salt. Each
    task sorts its waypoints and moves several times, so the task count scales with the waypoints.
    """

    path_key = [*PATH_KEY, "salt"]

    def __init__(self, waypoints: DataFrame, tiles: DataFrame, hot_mazes: HotKeys):
        salted = hot_mazes.salted_in_bounded_tasks(waypoints, "path_id", "salt")
        super().__init__(salted, hot_mazes.replicated(tiles, "salt"))

    def per_path(self, df: DataFrame, transform: GroupTransform) -> DataFrame:
        return transform(df, GroupWindows(self.path_key))

    def _with_tile(self, df: DataFrame) -> DataFrame:
        joined = df.join(self._tiles, ["maze_id", "salt"])
        return joined.filter(f"tile_row = {_TILE_ROW} AND tile_col = {_TILE_COL}")


class _TracerByTile(Tracer):
    """Tracer for the few paths or mazes too large for one task. Rows are joined on the tile key."""

    def __init__(self, waypoints: DataFrame, tiles: DataFrame, long_paths: HotKeys):
        super().__init__(materialize(waypoints.distinct()), tiles)
        self._long_paths = long_paths
        # Safe to broadcast: each maze is in one of two hot key lists, which bounds the row count.
        self._tilings = broadcast(
            tiles.filter("tile_row = 0 AND tile_col = 0")
            .join(self._waypoints.select("maze_id").distinct(), "maze_id")
            .select("maze_id", "width", "height", "tile_width", "tile_height")
        )

    def per_path(self, df: DataFrame, transform: GroupTransform) -> DataFrame:
        return self._long_paths.per_group(self._long_paths.computed_once(df), transform)

    def _with_tile(self, df: DataFrame) -> DataFrame:
        keyed = materialize(
            df.join(self._tilings, "maze_id").selectExpr(
                *df.columns, f"{_TILE_ROW} AS tile_row", f"{_TILE_COL} AS tile_col"
            )
        )
        return HotKeys.of(keyed, TILE_KEY).join(keyed, self._tiles, "path_id, step")


def build_tracers(
    waypoints: DataFrame, tiles: Tiles, hot_mazes: HotKeys
) -> list[Tracer]:
    """Build tracers that together cover each path once, given the `hot_mazes` of `waypoints`."""
    long_paths = hot_mazes.refined(waypoints, "path_id")
    if not tiles.hot and not long_paths:
        return [_TracerByMaze(waypoints, tiles.rows, hot_mazes)]
    small_maze_waypoints, large_maze_waypoints = tiles.hot.split(waypoints)
    short_path_waypoints, long_path_waypoints = long_paths.split(small_maze_waypoints)
    small_maze_tiles, _ = tiles.hot.split(tiles.rows)
    return [
        _TracerByMaze(short_path_waypoints, small_maze_tiles, hot_mazes),
        _TracerByTile(
            large_maze_waypoints.unionByName(long_path_waypoints),
            tiles.rows,
            long_paths,
        ),
    ]
