"""Validate that square records form a maze, reporting failures as data.

The raw records are never shuffled. `digest` aggregates them to 64 positions per row using
duplicate-insensitive aggregates, and all checks run on that digest.

Validating a square's coordinates requires the maze's width, which is known only after all of its
records have been read. However, a record is consistent with at most one width, the one satisfying
`pos = row_no * width + col_no`, except in row 0, where any width works. The digest groups records
by this `implied_width` so that the check can be deferred until the actual width is known.
"""

from pyspark.sql import DataFrame

from gridframe.functions.bitsets import (
    WORD_BITS,
    lowest_set_bit,
    bitmask_agg,
    word_index,
)
from gridframe.functions.sql import MAX_BIGINT, first_failed_check, aliased_columns
from gridframe.functions.squares import IS_ENTRANCE, IS_EXIT, WELL_FORMED
from gridframe.operators.groups import GroupWindows, HotKeys
from gridframe.operators.positions import rank_positions, build_position_bitmaps

MAZE_KEY = ["maze_id"]

# Null if the record is consistent with any width, and 0 if it is consistent with none.
IMPLIED_WIDTH = """
    CASE
        WHEN row_no = 0 AND col_no = pos THEN NULL
        WHEN row_no > 0 AND col_no >= 0 AND pos > col_no
            THEN if((pos - col_no) % row_no = 0, (pos - col_no) div row_no, 0)
        ELSE 0
    END"""

DIGEST_KEY = ["maze_id", "word", "implied_width"]
DIGEST_SCHEMA = """
    maze_id bigint, word bigint, implied_width bigint,
    present bigint, entrances bigint, exits bigint, malformed boolean, misnumbered boolean,
    first_pos bigint, first_row bigint, last_pos bigint, high_row bigint, high_col bigint"""

_DIGEST_AGGS = {
    "present": bitmask_agg("pos"),
    "entrances": bitmask_agg("pos", IS_ENTRANCE),
    "exits": bitmask_agg("pos", IS_EXIT),
    "malformed": f"bool_or(NOT {WELL_FORMED})",
    "misnumbered": "bool_or(idx != pos OR pos < 0)",
    "first_pos": "min(pos)",
    "first_row": "min_by(row_no, pos)",
    "last_pos": "max(pos)",
    "high_row": "max(row_no)",
    "high_col": "max(col_no)",
}

_IS_MISPLACED = "implied_width != width AND first_pos >= 0 AND first_pos < area"

# Per-maze aggregates over the output of `with_size`, used to determine the maze's status.
GRID_AGGS = {
    "n_squares": "sum(bit_count(present))",
    "n_entrances": "sum(bit_count(entrances))",
    "n_exits": "sum(bit_count(exits))",
    "any_malformed": "bool_or(malformed)",
    "any_misnumbered": "bool_or(misnumbered)",
    "max_pos": "max(last_pos)",
    "misplaced_pos": "min(misplaced_at)",
    "misplaced_row": "min_by(first_row, misplaced_at)",
}

_WRONG_ROW = (
    "misplaced_pos IS NOT NULL AND NOT (misplaced_row <=> misplaced_pos div width)"
)
_WRONG_COLUMN = "misplaced_pos IS NOT NULL"

GRID_STATUS = first_failed_check(
    BAD_RECORD="any_malformed",
    WRONG_INDEX="any_misnumbered OR max_pos != n_squares - 1",
    WRONG_ROW=_WRONG_ROW,
    WRONG_COLUMN=_WRONG_COLUMN,
    MISSING_CELL="n_squares < area",
    ENTRANCE_COUNT="n_entrances != 1",
    EXIT_COUNT="n_exits != 1",
)
IS_VALID = "status = 'OK' AND area > 0"
IS_REGULAR = "status = 'OK' AND area = n_squares"


def digest(cells: DataFrame, *extra_keys: str, **extra_aggs: str) -> DataFrame:
    """Aggregate batch or streaming records by `DIGEST_KEY`, with any extra keys and aggregates."""
    keys = aliased_columns(word=word_index("pos"), implied_width=IMPLIED_WIDTH)
    return cells.groupBy("maze_id", *keys, *extra_keys).agg(
        *aliased_columns(**_DIGEST_AGGS, **extra_aggs)
    )


def with_size(digested: DataFrame, mazes: GroupWindows) -> DataFrame:
    """Add the maze's `width`, `height` and `area`, and each digest row's first misplaced position.

    The three sizes are capped at the maximum bigint, which no square count can reach.
    """
    with_bounds = mazes.with_totals(
        digested, max_col="max(high_col)", max_row="max(high_row)"
    )
    return with_bounds.selectExpr(
        "*",
        f"max_col + int(max_col < {MAX_BIGINT}) AS width",
        f"max_row + int(max_row < {MAX_BIGINT}) AS height",
        f"""if(width > 0 AND height > 0, coalesce(try_multiply(width, height), {MAX_BIGINT}), 0)
            AS area""",
        f"if({_IS_MISPLACED}, first_pos, NULL) AS misplaced_at",
    )


def validate_digest(digested: DataFrame, hot_mazes: HotKeys) -> DataFrame:
    """Return one row per maze with its size, the `GRID_AGGS` columns and its `status`."""
    return (
        hot_mazes.per_group(digested, with_size)
        .groupBy("maze_id", "width", "height", "area")
        .agg(*aliased_columns(**GRID_AGGS))
        .selectExpr("*", f"{GRID_STATUS} AS status")
    )


def validate_cells(cells: DataFrame) -> DataFrame:
    """Build the digest of the cell records and run `validate_digest` on it."""
    hot_mazes = HotKeys.of(cells, MAZE_KEY)
    return validate_digest(hot_mazes.computed_once(digest(cells)), hot_mazes)


def get_maze_statuses(validated: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each maze's square count and status. Mazes found only in `registry` are 'EMPTY'."""
    mazes = validated.join(registry.select(MAZE_KEY).distinct(), MAZE_KEY, "full")
    return mazes.selectExpr(
        "maze_id",
        "coalesce(n_squares, 0) AS n_squares",
        "coalesce(status, 'EMPTY') AS status",
    )


def check_indices(cells: DataFrame) -> DataFrame:
    """Count each maze's squares whose `pos` or `idx` is not their rank, and report the first."""
    bitmaps = build_position_bitmaps(cells, MAZE_KEY, "pos", agreeing="idx = pos")
    wrong_pos = "if(getbit(agreeing, bit) = 1 AND position = rank, NULL, position)"
    return (
        rank_positions(bitmaps, HotKeys.of(cells, MAZE_KEY), ["word"])
        .groupBy("maze_id")
        .agg(
            *aliased_columns(
                n_wrong=f"count({wrong_pos})", first_wrong_pos=f"min({wrong_pos})"
            )
        )
        .select(
            "*", *aliased_columns(status=first_failed_check(WRONG_INDEX="n_wrong > 0"))
        )
    )


def check_coordinates(cells: DataFrame) -> DataFrame:
    """Find each maze's first position that is missing or has the wrong row or column."""
    hot_mazes = HotKeys.of(cells, MAZE_KEY)
    sized_digest = hot_mazes.per_group(
        hot_mazes.computed_once(digest(cells)), with_size
    )
    # The first gap may be in an empty bitmap word: word 0, or the one after a non-empty word.
    bitmaps = (
        sized_digest.selectExpr(
            "*", "explode(array_distinct(array(0L, word, word + 1))) AS searched"
        )
        .filter("searched >= 0")
        .groupBy("maze_id", "width", "area", "searched")
        .agg(
            *aliased_columns(
                absent="~bit_or(if(searched = word, present, 0))",
                misplaced_at="min(misplaced_at)",
                first_row="min_by(first_row, misplaced_at)",
            )
        )
    )
    # Use decimal arithmetic: positions in the word after the last possible one overflow a bigint.
    first_errors = bitmaps.groupBy("maze_id", "width", "area").agg(
        *aliased_columns(
            first_gap=f"min(searched * {WORD_BITS}BD + {lowest_set_bit('absent')})",
            misplaced_pos=GRID_AGGS["misplaced_pos"],
            misplaced_row=GRID_AGGS["misplaced_row"],
        )
    )
    status = first_failed_check(
        MISSING_CELL="bad_pos = first_gap",
        WRONG_ROW=_WRONG_ROW,
        WRONG_COLUMN=_WRONG_COLUMN,
    )
    return first_errors.selectExpr(
        "maze_id",
        "least(misplaced_pos, bigint(if(first_gap < area, first_gap, NULL))) AS bad_pos",
        f"{status} AS status",
    )


def check_entrance_exit(cells: DataFrame) -> DataFrame:
    """Count each maze's entrances and exits, and report a separate status for each count."""
    bitmaps = build_position_bitmaps(
        cells, MAZE_KEY, "pos", entrances=IS_ENTRANCE, exits=IS_EXIT
    )
    count_aggs = {name: GRID_AGGS[name] for name in ("n_entrances", "n_exits")}
    status_cols = aliased_columns(
        entrance_status=first_failed_check(ENTRANCE_COUNT="n_entrances != 1"),
        exit_status=first_failed_check(EXIT_COUNT="n_exits != 1"),
    )
    return (
        bitmaps.groupBy("maze_id")
        .agg(*aliased_columns(**count_aggs))
        .select("*", *status_cols)
    )
