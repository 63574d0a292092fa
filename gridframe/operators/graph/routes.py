"""Shortest routes, safest routes and choke points in regular mazes. Roles never block a passage."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from gridframe.functions.sql import aliased_columns
from gridframe.functions.squares import (
    OPPOSITE_SIDE,
    IS_ENTRANCE_OR_EXIT,
    IS_EXIT,
    Role,
    Side,
)
from gridframe.operators.graph.batch import THROUGH_WALLS, TileBatch
from gridframe.operators.graph.kernels import cheapest_routes, region_minimum
from gridframe.operators.graph.labels import Label, label_squares
from gridframe.operators.groups import GroupWindows
from gridframe.operators.paths import compute_path_statuses
from gridframe.operators.tiles import Tiles
from gridframe.runtime import materialize


def _init_sources(role: Role) -> Callable[[TileBatch], np.ndarray]:
    return lambda batch: np.where(batch.role == role, 0, np.inf)


def _enters_role(role: Role) -> Callable[[TileBatch], np.ndarray]:
    return lambda batch: batch.beyond(batch.role == role, False)


def _tie_break(
    primary: Label, name: str, costs: Callable[[TileBatch], np.ndarray | float]
) -> Label:
    """Build a label that minimises total `costs` among the routes optimal for `primary`."""

    def optimal_edge_costs(batch: TileBatch) -> np.ndarray:
        distances = batch.labels[primary.name]
        is_optimal = distances[:, None] + primary.costs(batch) == batch.beyond(
            distances, np.inf
        )
        return np.where(is_optimal, costs(batch), np.inf)

    return Label(name, primary.start, cheapest_routes, optimal_edge_costs)


_FROM_ENTRANCE = Label("distance", _init_sources(Role.ENTRANCE), cheapest_routes)
_TO_EXIT = Label("to_exit", _init_sources(Role.EXIT), cheapest_routes)


def _init_solvable_entrance(batch: TileBatch) -> np.ndarray:
    return np.where(
        np.isfinite(batch.labels["to_exit"]), _FROM_ENTRANCE.start(batch), np.inf
    )


def _lowest_step(batch: TileBatch, is_allowed: np.ndarray) -> np.ndarray:
    """Return edge costs that limit each square to its allowed move to the lowest position."""
    min_target = np.where(is_allowed, batch.links, len(batch.links)).min(
        axis=1, keepdims=True
    )
    return np.where(batch.links == min_target, 1, np.inf)


def _lowest_step_to_exit(batch: TileBatch) -> np.ndarray:
    to_exit = batch.labels["to_exit"]
    return _lowest_step(batch, batch.beyond(to_exit, np.inf) < to_exit[:, None])


# Distance from the entrance along the selected shortest route; null for squares off that route.
_ON_ROUTE = Label(
    "on_route", _init_solvable_entrance, cheapest_routes, _lowest_step_to_exit
)


def entrance_distances(tiles: Tiles) -> DataFrame:
    """Return every square with its `distance` from the entrance, or null if unreachable."""
    return label_squares(tiles, _FROM_ENTRANCE)


def solve(tiles: Tiles) -> DataFrame:
    """Return each maze's solvability, shortest route length and number of reachable squares."""
    n_moves = f"min(if({IS_EXIT}, distance, NULL))"
    aggregations = aliased_columns(
        solvable=f"{n_moves} IS NOT NULL",
        n_moves=n_moves,
        n_reachable="count(distance)",
    )
    return entrance_distances(tiles).groupBy("maze_id").agg(*aggregations)


def shortest_solutions(tiles: Tiles) -> DataFrame:
    """Return a shortest route per solvable maze as waypoints: entrance, turns and exit.

    Ties are broken by the lower position at the first square where the routes differ.
    """

    def is_straight(batch: TileBatch) -> np.ndarray:
        above, below, left, right = batch.beyond(
            np.isfinite(batch.labels["on_route"]), False
        ).T
        return (above & below) | (left & right)

    def add_step_numbers(waypoints: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.with_rank(waypoints, ["on_route"], "step")

    squares = label_squares(tiles, _TO_EXIT, _ON_ROUTE, Label("straight", is_straight))
    waypoints = tiles.hot.computed_once(
        squares.filter("on_route IS NOT NULL AND straight = 0")
    )
    return tiles.hot.per_group(waypoints, add_step_numbers).selectExpr(
        "maze_id", "step", "pos AS idx", "row_no", "col_no", "border", "role"
    )


def validated_solutions(tiles: Tiles) -> DataFrame:
    """Materialise `shortest_solutions` and validate them like candidate paths; raise on failure."""
    solutions = materialize(shortest_solutions(tiles))
    statuses = compute_path_statuses(solutions.selectExpr("*", "0L AS path_id"))
    if failure := statuses.filter("status != 'OK'").first():
        raise RuntimeError(
            f"The solution of maze {failure.maze_id} fails with {failure.status}"
        )
    return solutions


def find_walls_to_break(tiles: Tiles) -> DataFrame:
    """Return every square with a bitmask, `opened`, of the walls that the optimal route breaks.

    The optimal route from the entrance minimises walls broken, then moves.
    `n_walls` and `n_moves` hold those counts from each square to the exit.
    """

    def has_wall(batch: TileBatch) -> np.ndarray:
        neighbour_walls = batch.beyond(batch.border, 0) & list(OPPOSITE_SIDE.values())
        return (batch.border[:, None] & list(Side) | neighbour_walls) != 0

    def init_blocked_entrance(batch: TileBatch) -> np.ndarray:
        return np.where(
            batch.labels["n_walls"] > 0, _FROM_ENTRANCE.start(batch), np.inf
        )

    def optimal_step_costs(batch: TileBatch) -> np.ndarray:
        n_walls = batch.labels["n_walls"]
        n_moves = batch.labels["n_moves"]
        is_optimal = batch.beyond(n_walls, np.inf) + has_wall(batch) == n_walls[:, None]
        return _lowest_step(
            batch, is_optimal & (batch.beyond(n_moves, np.inf) < n_moves[:, None])
        )

    def encode_opened_sides(batch: TileBatch) -> np.ndarray:
        step = batch.labels["on_route"][:, None]
        adjacent = batch.beyond(batch.labels["on_route"], np.inf)
        is_route_edge = np.isfinite(step) & (
            (adjacent == step + 1) | (adjacent == step - 1)
        )
        return (is_route_edge & has_wall(batch)) @ np.array(list(Side))

    n_walls = Label("n_walls", _TO_EXIT.start, cheapest_routes, has_wall)
    return label_squares(
        Tiles(tiles.rows.selectExpr("*", f"true AS {THROUGH_WALLS}"), tiles.hot),
        n_walls,
        _tie_break(n_walls, "n_moves", _TO_EXIT.costs),
        Label("on_route", init_blocked_entrance, cheapest_routes, optimal_step_costs),
        Label("opened", encode_opened_sides),
        Label("width", lambda batch: batch.of_tile("width")),
    )


def safest_routes(tiles: Tiles) -> DataFrame:
    """Return route costs per solvable maze, minimising fires, then bushes, then moves."""
    fires = Label(
        "n_fires", _FROM_ENTRANCE.start, cheapest_routes, _enters_role(Role.FIRE)
    )
    bushes = _tie_break(fires, "n_bushes", _enters_role(Role.BUSH))
    moves = _tie_break(bushes, "n_moves", _FROM_ENTRANCE.costs)
    squares = label_squares(tiles, _FROM_ENTRANCE, fires, bushes, moves)
    return squares.filter(f"{IS_EXIT} AND distance IS NOT NULL").selectExpr(
        "maze_id", "n_fires", "n_bushes", "n_moves", "n_moves - distance AS extra_moves"
    )


def reward_detours(tiles: Tiles) -> DataFrame:
    """Return the entrance-to-exit distance via each reward, and the extra moves it requires."""
    rewards_and_exits = (
        label_squares(tiles, _FROM_ENTRANCE, _TO_EXIT)
        .filter(f"role = {Role.REWARD} OR {IS_EXIT}")
        .selectExpr("maze_id", "pos", "role", "distance + to_exit AS via_moves")
    )
    return (
        tiles.hot.with_totals(
            tiles.hot.computed_once(rewards_and_exits), best_moves="min(via_moves)"
        )
        .filter(f"role = {Role.REWARD}")
        .selectExpr(
            "maze_id", "pos", "via_moves", "via_moves - best_moves AS extra_moves"
        )
    )


def choke_points(tiles: Tiles) -> DataFrame:
    """Return the squares between entrance and exit that every route must pass through.

    They all lie on the shortest route. The off-route squares form connected components, and a route
    square is avoidable if and only if one component touches the route both before and after it.

    Route squares are identified by their distance to the exit. `rejoins_at` is the last route
    square that a component touches, and `detour_to` is the last one reachable through any
    component from this square or an earlier one.
    """

    def is_on_route(batch: TileBatch) -> np.ndarray:
        return np.isfinite(batch.labels["on_route"])

    def init_rejoins_at(batch: TileBatch) -> np.ndarray:
        to_exit = np.where(is_on_route(batch), batch.labels["to_exit"], np.inf)
        return np.where(
            is_on_route(batch), np.inf, batch.beyond(to_exit, np.inf).min(axis=1)
        )

    def off_route_costs(batch: TileBatch) -> np.ndarray:
        is_off_route = ~is_on_route(batch)
        return np.where(
            is_off_route[:, None] & batch.beyond(is_off_route, False), 0, np.inf
        )

    def init_detour_to(batch: TileBatch) -> np.ndarray:
        min_rejoins_at = batch.beyond(batch.labels["rejoins_at"], np.inf).min(axis=1)
        return np.where(is_on_route(batch), min_rejoins_at, np.inf)

    def route_costs(batch: TileBatch, direction: int) -> np.ndarray:
        step = batch.labels["on_route"]
        is_next = batch.beyond(step, np.inf) == step[:, None] + direction
        return np.where(is_next & is_on_route(batch)[:, None], 0, np.inf)

    def is_avoidable(batch: TileBatch) -> np.ndarray:
        prev_detour_to = batch.beyond(batch.labels["detour_to"], np.inf) + route_costs(
            batch, -1
        )
        return prev_detour_to.min(axis=1) < batch.labels["to_exit"]

    squares = label_squares(
        tiles,
        _TO_EXIT,
        _ON_ROUTE,
        Label("rejoins_at", init_rejoins_at, region_minimum, off_route_costs),
        Label(
            "detour_to",
            init_detour_to,
            cheapest_routes,
            lambda batch: route_costs(batch, 1),
        ),
        Label("avoidable", is_avoidable),
    )
    return squares.filter(
        f"on_route IS NOT NULL AND avoidable = 0 AND NOT {IS_ENTRANCE_OR_EXIT}"
    ).selectExpr("maze_id", "pos", "role", "on_route AS distance")


def find_pseudo_diameter(tiles: Tiles) -> DataFrame:
    """Find each maze's farthest square from the entrance, then the square farthest from that.

    Their distance is the diameter of the entrance's connected component if it is acyclic, and at
    least half the diameter otherwise.
    """

    def find_farthest(maze_tiles: Tiles, distance_label: Label) -> DataFrame:
        reachable = label_squares(maze_tiles, distance_label).filter(
            "distance IS NOT NULL"
        )
        return reachable.groupBy("maze_id").agg(
            *aliased_columns(
                near_pos="min_by(pos, distance)",
                far_pos="max_by(pos, struct(distance, pos))",
                n_moves="max(distance)",
            )
        )

    def init_from_far_pos(batch: TileBatch) -> np.ndarray:
        return np.where(batch.pos == batch.of_tile("far_pos"), 0, np.inf)

    tiles = tiles.stored()
    first_sweep = find_farthest(tiles, _FROM_ENTRANCE).select("maze_id", "far_pos")
    second_sweep = find_farthest(
        tiles.join(first_sweep), Label("distance", init_from_far_pos, cheapest_routes)
    )
    return second_sweep.selectExpr(
        "maze_id",
        "least(near_pos, far_pos) AS from_pos",
        "greatest(near_pos, far_pos) AS to_pos",
        "n_moves",
    )
