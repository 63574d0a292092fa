"""Duplicate maze detection up to rotation and reflection.

No pairwise comparison is needed. Each maze gets a 128-bit fingerprint under each of the eight
symmetries of a rectangle: the XOR of one hash per square, which partial aggregation can compute for
a maze of any size. The minimum of the eight is a canonical fingerprint shared by congruent mazes.
"""

from itertools import product

from pyspark.sql import DataFrame

from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.functions.squares import STEPS, Side
from gridframe.operators.groups import HotKeys
from gridframe.operators.layouts import unpack_strips
from gridframe.runtime import materialize


def _transform_borders(flip_rows: bool, flip_cols: bool, transpose: bool) -> list[int]:
    """Build a lookup table mapping each of the 16 border masks to its value under a symmetry."""
    side_by_offset = {offset: side for side, offset in STEPS.items()}
    side_mapping = {}
    for side, (row_offset, col_offset) in STEPS.items():
        offset = (
            -row_offset if flip_rows else row_offset,
            -col_offset if flip_cols else col_offset,
        )
        side_mapping[side] = side_by_offset[offset[::-1] if transpose else offset]
    return [
        sum(side_mapping[side] for side in Side if border & side)
        for border in range(16)
    ]


def fingerprints(strips: DataFrame) -> DataFrame:
    """Compute each maze's fingerprints: `layout` (as stored) and `shape` (orientation-invariant)."""
    symmetries = sql_list(
        f"struct({sql_list(symmetry)}, array({sql_list(_transform_borders(*symmetry))}))"
        for symmetry in product((False, True), repeat=3)
    )
    hash_args = "if(transpose, x, y), if(transpose, y, x), borders[border], role"
    return (
        unpack_strips(strips)
        .selectExpr(
            "*",
            f"inline(array({symmetries})) AS (flip_rows, flip_cols, transpose, borders)",
        )
        .selectExpr(
            "*",
            "if(flip_rows, height - 1 - row_no, row_no) AS y",
            "if(flip_cols, width - 1 - col_no, col_no) AS x",
        )
        .groupBy("maze_id", "flip_rows", "flip_cols", "transpose")
        .agg(
            *aliased_columns(
                high=f"bit_xor(xxhash64(0, {hash_args}))",
                low=f"bit_xor(xxhash64(1, {hash_args}))",
            )
        )
        .selectExpr("*", "concat(hex(high), '-', hex(low)) AS fingerprint")
        .groupBy("maze_id")
        .agg(
            *aliased_columns(
                layout="min(if(flip_rows OR flip_cols OR transpose, NULL, fingerprint))",
                shape="min(fingerprint)",
            )
        )
    )


def group_congruent_mazes(strips: DataFrame) -> DataFrame:
    """Map each regular maze to the lowest identical and the lowest congruent `maze_id`."""
    mazes = materialize(fingerprints(strips))
    identical = HotKeys.of(mazes, ["layout"]).with_totals(
        mazes, identical_to="min(maze_id)"
    )
    congruent = HotKeys.of(mazes, ["shape"]).with_totals(
        identical, congruent_to="min(maze_id)", n_congruent="count(*)"
    )
    return congruent.select("maze_id", "identical_to", "congruent_to", "n_congruent")
