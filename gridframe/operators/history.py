"""Point-in-time validation of candidate paths against the saved versions of their maze."""

from pyspark.sql import DataFrame

from gridframe.functions.sql import aliased_columns
from gridframe.operators import files as file_ops
from gridframe.operators.groups import GroupWindows, HotKeys
from gridframe.operators.paths import PATH_KEY, compute_path_statuses
from gridframe.operators.tiles import build_tiles
from gridframe.operators.validation import MAZE_KEY
from gridframe.operators.walks import Walks
from gridframe.runtime import materialize
from gridframe.sources.scratch import ScratchSpace


def validate_as_of_and_latest(waypoints: DataFrame, files: DataFrame) -> DataFrame:
    """Check whether each accepted path solves the save as of its start time, and the latest save.

    Only waypoint coordinates are checked: they must lead from the saved maze's entrance to its exit
    without crossing a wall. A result is null if there is no matching save.
    """
    saves = materialize(file_ops.validate_files(files).filter(file_ops.ACCEPTED))
    attempts = materialize(_join_saves_as_of(waypoints, saves))
    file_ids_expr = (
        "array_compact(array_distinct(array(then_file_id, now_file_id))) AS file_ids"
    )
    coordinates = waypoints.select(*PATH_KEY, "step", "row_no", "col_no")
    hot_paths = HotKeys.of(coordinates, PATH_KEY)
    file_lookup = hot_paths.replicated(
        attempts.selectExpr(*PATH_KEY, file_ids_expr), "salt"
    )
    # Each file belongs to exactly one maze, so the file id can be used as the maze id.
    candidates = (
        hot_paths.salted_in_bounded_tasks(coordinates, "step", "salt")
        .join(file_lookup, [*PATH_KEY, "salt"])
        .selectExpr(
            "explode(file_ids) AS maze_id", "path_id", "step", "row_no", "col_no"
        )
    )
    # Most scans of the candidates only count keys, so stage them in a table for column pruning.
    with ScratchSpace(waypoints.sparkSession) as scratch:
        staged = scratch.table(candidates).selectExpr(
            "*", "timestamp(NULL) AS visited_at"
        )
        walks = Walks(staged, build_tiles(file_ops.to_layouts(saves)))
        solved = materialize(walks.walkable().select(PATH_KEY))

    result_exprs = {}
    for prefix, column in (("then", "solved_then"), ("now", "solves_now")):
        passed = solved.selectExpr(
            f"maze_id AS {prefix}_file_id", "path_id", f"true AS {column}"
        )
        attempts = attempts.join(passed, [f"{prefix}_file_id", "path_id"], "left")
        result_exprs[column] = f"if({prefix}_file_id IS NULL, NULL, {column} IS TRUE)"
    return attempts.select(
        *PATH_KEY, "then_file_id", "now_file_id", *aliased_columns(**result_exprs)
    )


def _join_saves_as_of(waypoints: DataFrame, saves: DataFrame) -> DataFrame:
    """As-of join attempts to saves, using a window over their combined timeline for each maze."""
    order = ["time", "is_attempt", "number"]

    def with_latest_saves(events: DataFrame, windows: GroupWindows) -> DataFrame:
        as_of_df = windows.with_max_before(events, order, "then", "save")
        return windows.with_totals(as_of_df, now="max(save)")

    accepted = compute_path_statuses(
        waypoints, began="min_by(visited_at, step)"
    ).filter("status = 'OK'")
    attempt_events = accepted.selectExpr("maze_id", "began", "true", "path_id", "NULL")
    save_events = saves.selectExpr(
        "maze_id", "modified_at", "false", "file_id", "struct(modified_at, file_id)"
    )
    events = materialize(
        save_events.union(attempt_events).toDF("maze_id", *order, "save")
    )
    enriched = (
        HotKeys.of(events, MAZE_KEY)
        .per_group(events, with_latest_saves)
        .filter("is_attempt")
    )
    return enriched.selectExpr(
        "maze_id",
        "number AS path_id",
        "then.file_id AS then_file_id",
        "now.file_id AS now_file_id",
    )
