"""Validation and metrics for candidate paths, computed from waypoints without reading the maze.

A path is *accepted* if it starts at an entrance, ends at an exit, and each waypoint shares a row
or a column with the previous one. It may still cross walls; `operators.walks` checks for that.
"""

from pyspark.sql import DataFrame

from gridframe.functions.drawing import centre_point
from gridframe.functions.sql import first_failed_check, sql_list, aliased_columns
from gridframe.functions.squares import (
    OPPOSITE_SIDE,
    ROLE_OR_NONE,
    SQUARE_COLUMNS,
    Role,
    Side,
)
from gridframe.operators.groups import GroupWindows, HotKeys
from gridframe.operators.positions import (
    count_distinct_positions,
    collect_sorted_squares,
)

PATH_KEY = ["maze_id", "path_id"]
_STEP_ORDER = ["step"]

# A leg's direction of travel as a `Side`, or null if there is no movement.
HEADING = f"""
    CASE
        WHEN row_no < previous_row_no THEN {Side.TOP}
        WHEN row_no > previous_row_no THEN {Side.BOTTOM}
        WHEN col_no < previous_col_no THEN {Side.LEFT}
        WHEN col_no > previous_col_no THEN {Side.RIGHT}
    END"""


def opposite_heading(heading: str) -> str:
    """Return a SQL expression for the direction opposite to `heading`."""
    cases = " ".join(
        f"WHEN {side} THEN {opposite}" for side, opposite in OPPOSITE_SIDE.items()
    )
    return f"CASE {heading} {cases} END"


def is_aligned(prefix_a: str, prefix_b: str) -> str:
    """Return a non-null SQL predicate: whether two prefixed waypoints share a row or column."""
    return f"coalesce({prefix_a}row_no = {prefix_b}row_no OR {prefix_a}col_no = {prefix_b}col_no, false)"


def path_status(misaligned: str = "false") -> str:
    """Return SQL for a path's first failed check, or 'OK'. Needs `first_role` and `last_role`."""
    return first_failed_check(
        BAD_START=f"first_role != {Role.ENTRANCE}",
        BAD_END=f"last_role != {Role.EXIT}",
        NOT_ALIGNED=misaligned,
    )


_IS_ALIGNED = is_aligned("", "previous_")
_ENDPOINT_ROLE_AGGS = {
    "first_role": f"min_by({ROLE_OR_NONE}, step)",
    "last_role": f"max_by({ROLE_OR_NONE}, step)",
}
_PATH_AGGS = _ENDPOINT_ROLE_AGGS | {
    "misaligned_step": f"min(if(previous_step IS NULL OR {_IS_ALIGNED}, NULL, step))"
}
_PATH_STATUS = path_status("misaligned_step IS NOT NULL")
_HAS_COORDINATES = "row_no IS NOT NULL AND col_no IS NOT NULL"


def _with_previous_waypoint(waypoints: DataFrame, paths: GroupWindows) -> DataFrame:
    """Deduplicate waypoints and add the previous waypoint's step and coordinates."""
    return paths.with_previous(waypoints, _STEP_ORDER, ["row_no", "col_no"])


def accepted_legs(
    waypoints: DataFrame,
    paths: GroupWindows,
    condition: str = _HAS_COORDINATES,
    **totals: str,
) -> DataFrame:
    """Return legs with `heading` and `totals` for accepted paths whose rows all meet `condition`."""
    all_match = f"bool_and(coalesce({condition}, false))"
    legs = paths.with_totals(
        _with_previous_waypoint(waypoints, paths),
        **_PATH_AGGS,
        all_meet=all_match,
        **totals,
    )
    accepted = legs.filter(f"all_meet AND {_PATH_STATUS} = 'OK'").drop(
        *_PATH_AGGS, "all_meet"
    )
    return accepted.selectExpr("*", f"{HEADING} AS heading")


def path_lengths(waypoints: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the waypoints of each path, including registered paths that have none."""
    counts = count_distinct_positions(waypoints, PATH_KEY, "step", "n_waypoints")
    return _join_registered_paths(counts, registry).fillna(0, ["n_waypoints"])


def _join_registered_paths(paths: DataFrame, registry: DataFrame) -> DataFrame:
    return paths.join(registry.select(PATH_KEY).distinct(), PATH_KEY, "full")


def check_endpoints(waypoints: DataFrame) -> DataFrame:
    """Return each path's first and last roles, and check that they are an entrance and an exit."""
    roles = waypoints.groupBy(PATH_KEY).agg(*aliased_columns(**_ENDPOINT_ROLE_AGGS))
    return roles.selectExpr("*", f"{path_status()} AS status")


def check_steps(waypoints: DataFrame) -> DataFrame:
    """Check whether each waypoint after the first shares a row or column with the previous one."""
    legs = HotKeys.of(waypoints, PATH_KEY).per_group(waypoints, _with_previous_waypoint)
    return legs.filter("previous_step IS NOT NULL").selectExpr(
        *PATH_KEY, "step", "previous_step", f"{_IS_ALIGNED} AS aligned"
    )


def compute_path_statuses(
    waypoints: DataFrame, registry: DataFrame | None = None, **totals: str
) -> DataFrame:
    """Return each path's first failed check or 'OK', its waypoint count, and any extra `totals`.

    Paths that are in `registry` but have no waypoints are 'EMPTY'.
    """
    statuses = (
        HotKeys.of(waypoints, PATH_KEY)
        .per_group(
            waypoints,
            lambda df, paths: _with_previous_waypoint(paths.bounded(df), paths),
        )
        .groupBy(PATH_KEY)
        .agg(*aliased_columns(**_PATH_AGGS, n_waypoints="count(*)", **totals))
        .selectExpr(*PATH_KEY, f"{_PATH_STATUS} AS status", "n_waypoints", *totals)
    )
    if registry is None:
        return statuses
    return _join_registered_paths(statuses, registry).fillna(
        {"status": "EMPTY", "n_waypoints": 0}
    )


def validate_waypoints(waypoints: DataFrame) -> DataFrame:
    """Deduplicate and validate waypoints in a single shuffle.

    Return all waypoints of accepted paths and only the first of each rejected path. Each row has
    an `is_first` flag and its path's `status` and `bad_step` (the step that failed validation).
    """

    def with_path_aggregates(df: DataFrame, paths: GroupWindows) -> DataFrame:
        return paths.with_totals(
            _with_previous_waypoint(df, paths), **_PATH_AGGS, last_step="max(step)"
        )

    df = waypoints.selectExpr(*PATH_KEY, "step", *SQUARE_COLUMNS, "visited_at")
    status_cols = aliased_columns(
        is_first="previous_step IS NULL",
        status=_PATH_STATUS,
        bad_step="""CASE status
            WHEN 'BAD_START' THEN step WHEN 'BAD_END' THEN last_step ELSE misaligned_step END""",
    )
    validated = (
        HotKeys.of(df, PATH_KEY)
        .per_group(df, with_path_aggregates)
        .select(*df.columns, *status_cols)
    )
    return validated.filter("is_first OR status = 'OK'")


def summarize_validation(validated: DataFrame, registry: DataFrame) -> DataFrame:
    """Reduce `validate_waypoints` output to one row per path; registry-only paths are 'EMPTY'."""
    statuses = validated.filter("is_first").select(*PATH_KEY, "status", "bad_step")
    return _join_registered_paths(statuses, registry).fillna({"status": "EMPTY"})


def collect_path_squares(waypoints: DataFrame) -> DataFrame:
    """Collect each path into one row with its `squares` in order. Spark limits a row to 2 GiB."""
    return collect_sorted_squares(
        waypoints, HotKeys.of(waypoints, PATH_KEY), "step", SQUARE_COLUMNS
    )


def compute_travel_stats(waypoints: DataFrame) -> DataFrame:
    """Compute distance, pauses, turns, reversals and duration per path.

    Only accepted paths with no missing coordinates are included.
    """

    def with_last_move(df: DataFrame, paths: GroupWindows) -> DataFrame:
        move = "if(heading IS NULL, NULL, struct(step, heading))"
        return paths.with_max_before(
            accepted_legs(df, paths), _STEP_ORDER, "last_move", move
        )

    # A distance that overflows 64 bits becomes null instead of failing the job.
    length = """try_add(
        try_subtract(greatest(row_no, previous_row_no), least(row_no, previous_row_no)),
        try_subtract(greatest(col_no, previous_col_no), least(col_no, previous_col_no)))"""
    is_reversal = f"heading = {opposite_heading('last_move.heading')}"
    return (
        HotKeys.of(waypoints, PATH_KEY)
        .per_group(waypoints, with_last_move)
        .selectExpr("*", f"{length} AS length", "unix_micros(visited_at) AS time")
        .groupBy(PATH_KEY)
        .agg(
            *aliased_columns(
                distance="if(count(length) = count(*), try_sum(length), NULL)",
                n_pauses="count_if(heading IS NULL) - 1",
                n_turns=f"count_if(heading != last_move.heading AND NOT {is_reversal})",
                n_reversals=f"count_if({is_reversal})",
                duration_us="try_subtract(max_by(time, step), min_by(time, step))",
            )
        )
    )


def simplify(waypoints: DataFrame) -> DataFrame:
    """Reduce paths to their endpoints and turning points, and renumber the steps.

    Only accepted paths with no missing coordinates are included.
    """

    def find_turning_points(df: DataFrame, paths: GroupWindows) -> DataFrame:
        without_pauses = accepted_legs(df, paths).filter(
            "previous_step IS NULL OR heading IS NOT NULL"
        )
        turns = paths.with_next(without_pauses, _STEP_ORDER, ["heading"]).filter(
            "coalesce(heading != next_heading, true)"
        )
        return paths.with_rank(turns, _STEP_ORDER, "new_step")

    simplified = HotKeys.of(waypoints, PATH_KEY).per_group(
        waypoints, find_turning_points
    )
    return simplified.select(*PATH_KEY, "new_step", "step", "row_no", "col_no")


def build_polylines(waypoints: DataFrame) -> DataFrame:
    """Build SVG polyline `points` through the centres of each path's squares.

    Only accepted paths with no missing coordinates are included.
    """
    point = f"{centre_point()} AS point"
    hot_keys = HotKeys.of(waypoints, PATH_KEY)
    coords = hot_keys.per_group(waypoints, accepted_legs).select(
        *PATH_KEY, "step", "row_no", "col_no"
    )
    polylines = collect_sorted_squares(
        hot_keys.computed_once(coords), hot_keys, "step", [point]
    )
    return polylines.selectExpr(
        *PATH_KEY,
        "bigint(size(squares)) AS n_points",
        "array_join(squares.point, ' ') AS points",
    )


def estimate_length_quantiles(
    waypoints: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate waypoint count percentiles per status, with relative rank error <= 1/accuracy."""
    fractions = sql_list(f"{percentile} / 100" for percentile in percentiles)
    return (
        compute_path_statuses(waypoints)
        .groupBy("status")
        .agg(
            *aliased_columns(
                n_paths="count(*)",
                lengths=f"percentile_approx(n_waypoints, array({fractions}), {accuracy})",
            )
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({sql_list(percentiles)}), lengths)) AS (pct, n_waypoints)",
        )
        .select("status", "pct", "n_paths", "n_waypoints")
    )


def estimate_distinct_routes(waypoints: DataFrame) -> DataFrame:
    """Count each maze's paths and estimate its number of distinct routes (coordinate sequences).

    Routes are identified by a 64-bit fingerprint, so hash collisions are the only source of error.
    Most mazes have few paths, so their fingerprints use less space than a sketch would.
    """

    def rank_waypoints(df: DataFrame, paths: GroupWindows) -> DataFrame:
        return paths.with_rank(
            paths.without_copies(df, _STEP_ORDER), _STEP_ORDER, "rank"
        )

    # xxhash64 skips nulls, so include null flags to distinguish which coordinate is missing.
    fingerprint = (
        "bit_xor(xxhash64(rank, row_no IS NULL, row_no, col_no IS NULL, col_no))"
    )
    return (
        HotKeys.of(waypoints, PATH_KEY)
        .per_group(waypoints, rank_waypoints)
        .groupBy(PATH_KEY)
        .agg(*aliased_columns(route=fingerprint))
        .groupBy("maze_id")
        .agg(*aliased_columns(n_paths="count(*)", n_routes="count(DISTINCT route)"))
    )
