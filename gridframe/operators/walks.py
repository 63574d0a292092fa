"""Validate and score candidate paths against their mazes."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from gridframe.functions.sql import first_failed_check, aliased_columns
from gridframe.functions.squares import (
    ROLE_OR_NONE,
    SQUARE_COLUMNS,
    Role,
    border_of,
    is_class,
    role_of,
)
from gridframe.operators.groups import GroupWindows, HotKeys
from gridframe.operators.paths import PATH_KEY
from gridframe.operators.sieves import sifted
from gridframe.operators.tiles import Tiles, explode_tile_squares
from gridframe.operators.tracing import Tracer, build_tracers
from gridframe.operators.validation import MAZE_KEY
from gridframe.runtime import materialize


def find_mismatch_candidates(waypoints: DataFrame, cells: DataFrame) -> DataFrame:
    """Return all waypoints that match no square of their maze, plus a few false positives.

    `find_mismatches` removes the false positives. Many paths visit the same squares, so the
    waypoints' square values are deduplicated before being shuffled for the join with `cells`.
    """
    square_cols = ["maze_id", *SQUARE_COLUMNS]
    waypoint_squares = waypoints.selectExpr(*square_cols).distinct()
    maze_squares = (
        cells.withColumn("idx", cells["pos"]).selectExpr(*square_cols).distinct()
    )
    unmatched = waypoint_squares.join(
        maze_squares, waypoint_squares.columns, "left_anti"
    )
    # Match on a hash because, unlike equality on the columns themselves, it is null-safe.
    hash_cols = aliased_columns(
        _claim=f"xxhash64(maze_id, idx, row_no, col_no, border, {ROLE_OR_NONE})"
    )
    hashed = waypoints.select("*", *hash_cols)
    return sifted(hashed, materialize(unmatched.select(hash_cols))).drop("_claim")


def find_mismatches(waypoints: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the distinct waypoints that differ from the square at their `idx`, with a `reason`."""
    square_key = ["maze_id", "idx"]
    maze_squares = cells.selectExpr(
        "maze_id",
        "pos AS idx",
        "row_no AS true_row_no",
        "col_no AS true_col_no",
        "border AS true_border",
        f"{ROLE_OR_NONE} AS true_role",
    ).dropDuplicates(square_key)
    reason = first_failed_check(
        NO_SUCH_SQUARE="true_role IS NULL",
        WRONG_PLACE="(row_no = true_row_no AND col_no = true_col_no) IS NOT TRUE",
        WRONG_BORDER="(border = true_border) IS NOT TRUE",
        WRONG_ROLE=f"{ROLE_OR_NONE} != true_role",
    )
    hot_squares = HotKeys.of(waypoints, MAZE_KEY).refined(waypoints, "idx")
    if hot_squares:
        # Duplicates of a waypoint would all get the same salt, so deduplicate them first.
        normal_waypoints, hot_waypoints = hot_squares.split(waypoints)
        waypoints = normal_waypoints.unionByName(hot_waypoints.distinct())
    joined = hot_squares.join(waypoints, maze_squares, "path_id, step", "left")
    checked = joined.selectExpr(*waypoints.columns, f"{reason} AS reason")
    return checked.filter("reason != 'OK'").distinct()


def foreign_waypoints(waypoints: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the waypoints that match no square of their maze (valid or not), with a `reason`."""
    mismatches = materialize(find_mismatches(waypoints.drop("visited_at"), cells))
    known_mazes = cells.selectExpr("maze_id", "true AS known").distinct()
    return (
        HotKeys.of(mismatches, MAZE_KEY)
        .join(mismatches, known_mazes, "path_id, step", "left")
        .selectExpr(*PATH_KEY, "step", "if(known, reason, 'UNKNOWN_MAZE') AS reason")
    )


class Walks:
    """The walks of all traced paths (see `operators.tracing`) and metrics derived from them.

    A traced path is *walkable* if no move crosses a wall of the square it leaves or enters.
    """

    def __init__(self, waypoints: DataFrame, tiles: Tiles):
        self.tiles = tiles.stored()
        # Each waypoint expands into several moves, so scale up the count used to detect hot keys.
        self.busy_mazes = HotKeys.of(waypoints, MAZE_KEY, size="4 * count(*)")
        self._tracers = build_tracers(waypoints, self.tiles, self.busy_mazes)

    def squares(self) -> DataFrame:
        """Return one row per visit to a square in each walk, numbered by `seq`."""
        columns = [*PATH_KEY, "seq", "step", "pos", "row_no", "col_no"]
        return self._united(lambda tracer: tracer.moves().select(columns))

    def crossings(self) -> DataFrame:
        """Return each traced path's move, wall crossing and waypoint counts, and its duration."""

        def aggregate_paths(tracer: Tracer) -> DataFrame:
            aggs = {
                "n_moves": "count(heading)",
                "n_crossings": "count_if(crossing)",
                "first_crossing_step": "min(if(crossing, step, NULL))",
                "walkable": "count_if(crossing) = 0",
                "n_waypoints": "max(n_waypoints)",
                "seconds": "max(try_subtract(finished, started)) / 1e6",
            }
            paths = (
                tracer.moves_with_squares()
                .groupBy(tracer.path_key)
                .agg(*aliased_columns(**aggs))
            )
            return paths.select(*PATH_KEY, *aggs)

        return self._united(aggregate_paths)

    def walkable(self) -> DataFrame:
        """Return `crossings` filtered to walkable paths."""
        return self.crossings().filter("walkable")

    def best(self, n_places: int) -> DataFrame:
        """Return each maze's `n_places` shortest walkable paths.

        Spark applies the per-maze limit before the shuffle.
        """
        rank = "row_number() OVER (PARTITION BY maze_id ORDER BY n_moves, n_waypoints, path_id)"
        return (
            self.walkable()
            .selectExpr(
                "maze_id", f"{rank} AS place", "path_id", "n_moves", "n_waypoints"
            )
            .filter(f"place <= {n_places}")
        )

    def graded(self, best_moves: DataFrame) -> DataFrame:
        """Compare walkable paths with `best_moves`, the length of each maze's shortest route."""
        return self.busy_mazes.join(self.walkable(), best_moves, "path_id").selectExpr(
            *PATH_KEY,
            "n_moves",
            "best_moves",
            "n_moves - best_moves AS excess_moves",
            "n_moves = best_moves AS optimal",
        )

    def encounters(self) -> DataFrame:
        """Count the distinct hazards, rewards and dead ends that each traced path visits."""
        conditions = {
            "n_fires": f"{role_of('code')} = {Role.FIRE}",
            "n_bushes": f"{role_of('code')} = {Role.BUSH}",
            "n_rewards": f"{role_of('code')} = {Role.REWARD}",
            "n_dead_ends": is_class("dead_end", border_of("code")),
        }

        def count_encounters(tracer: Tracer) -> DataFrame:
            # Keep the entrance so that a path with no encounters still produces a row.
            return (
                tracer.moves_with_squares()
                .filter(" OR ".join(["heading IS NULL", *conditions.values()]))
                .select(*tracer.path_key, "pos", "code")
                .distinct()
                .groupBy(tracer.path_key)
                .agg(
                    *aliased_columns(
                        **{
                            name: f"count_if({cond})"
                            for name, cond in conditions.items()
                        }
                    )
                )
                .select(*PATH_KEY, *conditions)
            )

        reward_aggs = aliased_columns(n_offered=f"count_if({conditions['n_rewards']})")
        maze_rewards = (
            explode_tile_squares(self.tiles.rows).groupBy("maze_id").agg(*reward_aggs)
        )
        return self.busy_mazes.join(
            self._united(count_encounters), maze_rewards, "path_id"
        ).selectExpr(
            *PATH_KEY, *conditions, "n_offered - n_rewards AS n_rewards_missed"
        )

    def traffic(self) -> DataFrame:
        """Count walkable paths and their visits per square, for mazes that have such a path."""

        def drop_blocked_paths(
            moves: DataFrame, path_windows: GroupWindows
        ) -> DataFrame:
            return path_windows.with_totals(moves, blocked="bool_or(crossing)").filter(
                "NOT blocked"
            )

        def count_path_visits(tracer: Tracer) -> DataFrame:
            moves = tracer.moves_with_squares().select(
                *tracer.path_key, "pos", "crossing"
            )
            walkable_moves = tracer.per_path(moves, drop_blocked_paths)
            visit_counts = walkable_moves.groupBy(*tracer.path_key, "pos").count()
            return visit_counts.select("maze_id", "pos", "count")

        visits = materialize(
            self._united(count_path_visits)
            .groupBy("maze_id", "pos")
            .agg(*aliased_columns(n_visits="sum(count)", n_paths="count(*)"))
        )
        # Every walk includes the entrance, so the maximum `n_paths` is the maze's total.
        solved_mazes = visits.groupBy("maze_id").agg(
            *aliased_columns(n_walkable="max(n_paths)")
        )
        return (
            explode_tile_squares(self.tiles.join(solved_mazes).rows)
            .select("maze_id", "pos", "row_no", "col_no", "n_walkable")
            .join(visits.hint("merge"), ["maze_id", "pos"], "left")
            .fillna(0, ["n_visits", "n_paths"])
            .selectExpr("*", "n_paths / n_walkable AS path_share")
            .drop("n_walkable")
        )

    def _united(self, build_df: Callable[[Tracer], DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(build_df, self._tracers))
