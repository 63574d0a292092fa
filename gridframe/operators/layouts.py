"""Validated mazes in packed form, one byte per square.

A *strip* is a row with `start`, `body` and its maze's `width`, `height` and `n_squares`. The body
holds the codes of up to 64 consecutive positions beginning at `start`. Strips are built from square
records (here) or from maze files (`operators.files`). Most other operators read strips because they
are much smaller than the records and scale to any maze size by adding rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridframe.functions.bitsets import WORD_BITS
from gridframe.functions.maze_format import header_bytes
from gridframe.functions.sql import aliased_columns
from gridframe.functions.squares import (
    IS_ENTRANCE,
    IS_EXIT,
    border_of,
    is_class,
    role_of,
)
from gridframe.operators.groups import GroupWindows, HotKeys
from gridframe.operators.packing import PACKED_WORD_BYTES, pack_codes
from gridframe.operators.validation import (
    GRID_AGGS,
    GRID_STATUS,
    IS_REGULAR,
    IS_VALID,
    MAZE_KEY,
    with_size,
)
from gridframe.runtime import materialize

STRIP_SQUARES = WORD_BITS
MAZE_SIZE = ["width", "height", "n_squares"]
IS_LAST_STRIP = f"start + {STRIP_SQUARES} >= n_squares"

# Aggregate expression that concatenates a group's strip bodies in `start` order.
JOINED_BODY = "array_join(sort_array(collect_list(struct(start, body))).body, '')"


@dataclass(frozen=True)
class Layouts:
    """The strips of a set of mazes, and the keys of the mazes that are too large for one task."""

    strips: DataFrame
    hot: HotKeys

    def stored(self) -> "Layouts":
        """Return a copy with the strips materialized for reuse."""
        return Layouts(materialize(self.strips), self.hot)


def valid_layouts(cells: DataFrame) -> Layouts:
    """Return the mazes that pass validation and cover at least one grid square."""
    return _from_records(cells, IS_VALID)


def regular_layouts(cells: DataFrame) -> Layouts:
    """Return the valid mazes that fill their rectangle exactly, with no extra squares."""
    return _from_records(cells, IS_REGULAR)


def _from_records(cells: DataFrame, condition: str) -> Layouts:
    hot_keys = HotKeys.of(cells, MAZE_KEY)
    return filter_layouts(
        hot_keys.computed_once(pack_codes(cells)), hot_keys, condition
    )


def filter_layouts(packed: DataFrame, hot_keys: HotKeys, condition: str) -> Layouts:
    """Filter packed mazes on status and size. `condition` must be `IS_VALID` or stricter."""

    def build_valid_strips(df: DataFrame, windows: GroupWindows) -> DataFrame:
        sized = with_size(windows.spread(df, ["word"]), windows)
        return (
            windows.with_totals(sized, **GRID_AGGS)
            .selectExpr("*", f"{GRID_STATUS} AS status")
            .filter(condition)
            .groupBy("maze_id", *MAZE_SIZE, "word")
            .agg(
                *aliased_columns(
                    start=f"word * {STRIP_SQUARES}", body=PACKED_WORD_BYTES
                )
            )
            .drop("word")
        )

    strips = hot_keys.per_group(packed, build_valid_strips)
    if not hot_keys:
        return Layouts(strips, hot_keys)
    # Recompute the hot keys: a hot maze may have been rejected, or been hot only due to duplicates.
    strips = materialize(strips)
    remaining_hot_keys = HotKeys.of(strips, MAZE_KEY, size="max(n_squares)")
    return Layouts(remaining_hot_keys.spread(strips, ["start"]), remaining_hot_keys)


def unpack_strips(strips: DataFrame) -> DataFrame:
    """Explode strips to one row per square, with `pos`, `row_no`, `col_no`, `border` and `role`."""
    passthrough_columns = [
        name for name in strips.columns if name not in ("start", "body")
    ]
    return strips.selectExpr(
        "*", "posexplode(split(body, '')) AS (slot, square)"
    ).selectExpr(
        *passthrough_columns,
        "start + slot AS pos",
        "pos div width AS row_no",
        "pos % width AS col_no",
        f"{border_of('ascii(square)')} AS border",
        f"{role_of('ascii(square)')} AS role",
    )


def summarise(strips: DataFrame) -> DataFrame:
    """Return each maze's size, entrance and exit positions, and square counts by class."""
    return (
        unpack_strips(strips)
        .groupBy("maze_id", "width", "height")
        .agg(
            *aliased_columns(
                entrance_pos=f"min(if({IS_ENTRANCE}, pos, NULL))",
                exit_pos=f"min(if({IS_EXIT}, pos, NULL))",
                n_squares="count(*)",
                n_corners=f"count_if({is_class('corner')})",
                n_dead_ends=f"count_if({is_class('dead_end')})",
                n_intersections=f"count_if({is_class('intersection')})",
                n_other=f"count_if({is_class('other')})",
            )
        )
    )


def encode(strips: DataFrame) -> DataFrame:
    """Encode each maze's file as a single binary value, which Spark limits to 2 GiB."""
    content = f"concat({header_bytes('width', 'height')}, binary({JOINED_BODY}))"
    mazes = strips.groupBy("maze_id", "width", "height").agg(
        *aliased_columns(content=content)
    )
    return mazes.select("maze_id", "content")


def encode_in_chunks(strips: DataFrame) -> DataFrame:
    """Encode maze files of any size as `content` chunks, to be written in `start` order."""
    header = f"if(start = 0, {header_bytes('width', 'height')}, X'')"
    content = f"concat({header}, binary(body)) AS content"
    return strips.selectExpr("*", content, f"{IS_LAST_STRIP} AS is_last").drop("body")
