"""Streaming jobs that update maze and path validation statuses as rows arrive in any order."""

from pyspark.sql import DataFrame

from gridframe.functions.sql import aliased_columns
from gridframe.functions.squares import ROLE_OR_NONE
from gridframe.operators import validation
from gridframe.operators.groups import GroupWindows, HotKeys
from gridframe.operators.paths import PATH_KEY, is_aligned, path_status
from gridframe.streaming.rollup import RollupJob

# Each path's state is split into chunks of 256 steps.
_STRETCH = "shiftright(step, 8)"
_WAYPOINT_TYPE = "struct<step: bigint, row_no: bigint, col_no: bigint, role: int>"


class GridStatuses(RollupJob):
    """Tracks each maze's square count and status: its first validation failure, or 'OK'."""

    group_key = validation.MAZE_KEY
    part_key = validation.DIGEST_KEY
    part_schema = validation.DIGEST_SCHEMA
    result_schema = "maze_id bigint, n_squares bigint, status string"

    def transform(self, stream: DataFrame) -> DataFrame:
        return validation.digest(stream)

    def roll_up(self, partials: DataFrame) -> DataFrame:
        validated = validation.validate_digest(
            partials, HotKeys.of(partials, self.group_key)
        )
        return validated.select("maze_id", "n_squares", "status")


class PathStatuses(RollupJob):
    """Tracks each path's waypoint count and status: its first validation failure, or 'OK'."""

    group_key = PATH_KEY
    part_key = [*PATH_KEY, "stretch"]
    part_schema = f"""
        maze_id bigint, path_id bigint, stretch bigint,
        length int, head {_WAYPOINT_TYPE}, tail {_WAYPOINT_TYPE}, aligned_inside boolean"""
    result_schema = "maze_id bigint, path_id bigint, n_waypoints bigint, status string"

    def transform(self, stream: DataFrame) -> DataFrame:
        points_expr = f"sort_array(collect_set(struct(step, row_no, col_no, {ROLE_OR_NONE} AS role)))"
        misaligned_expr = f"filter(points, (at, i) -> i > 0 AND NOT {is_aligned('at.', 'points[i - 1].')})"
        return (
            stream.groupBy(*PATH_KEY, *aliased_columns(stretch=_STRETCH))
            .agg(*aliased_columns(points=points_expr))
            .selectExpr(
                *self.part_key,
                "size(points) AS length",
                "points[0] AS head",
                "element_at(points, -1) AS tail",
                f"size({misaligned_expr}) = 0 AS aligned_inside",
            )
        )

    def roll_up(self, partials: DataFrame) -> DataFrame:
        def with_previous_tail(chunks: DataFrame, windows: GroupWindows) -> DataFrame:
            return windows.with_previous(chunks, ["stretch"], ["tail"])

        is_boundary_aligned = (
            f"previous_stretch IS NULL OR {is_aligned('head.', 'previous_tail.')}"
        )
        path_aggs = aliased_columns(
            n_waypoints="sum(length)",
            first_role="min_by(head.role, stretch)",
            last_role="max_by(tail.role, stretch)",
            all_aligned=f"bool_and(aligned_inside AND ({is_boundary_aligned}))",
        )
        return (
            HotKeys.of(partials, PATH_KEY)
            .per_group(partials, with_previous_tail)
            .groupBy(PATH_KEY)
            .agg(*path_aggs)
            .selectExpr(
                *PATH_KEY, "n_waypoints", f"{path_status('NOT all_aligned')} AS status"
            )
        )
