"""Brute-force reference implementations of the graph jobs for a single maze."""

from collections import deque
from collections.abc import Collection
from heapq import heappop, heappush

from tests.support.mazes import BUSH, EXTERIOR, FIRE, REWARD, WALL, Maze


def distances(maze: Maze, start: int, without: Collection[int] = ()) -> dict[int, int]:
    distance_by_pos = {start: 0}
    queue = deque([start])
    while queue:
        pos = queue.popleft()
        for neighbor in maze.passages(pos):
            if neighbor not in distance_by_pos and neighbor not in without:
                distance_by_pos[neighbor] = distance_by_pos[pos] + 1
                queue.append(neighbor)
    return distance_by_pos


def find_shortest_route(maze: Maze) -> list[int]:
    """Return the lexicographically smallest shortest route, or an empty list if none exists."""
    routes = {maze.entrance: [maze.entrance]}
    queue = deque([maze.entrance])
    while queue:
        pos = queue.popleft()
        for neighbor in sorted(maze.passages(pos)):
            if neighbor not in routes:
                routes[neighbor] = [*routes[pos], neighbor]
                queue.append(neighbor)
    return routes.get(maze.exit, [])


def find_turning_points(route: list[int]) -> list[int]:
    return [
        pos
        for i, pos in enumerate(route)
        if i in (0, len(route) - 1) or pos - route[i - 1] != route[i + 1] - pos
    ]


def _find_connected_components(
    maze: Maze, without: Collection[int] = ()
) -> list[set[int]]:
    unvisited = set(maze.positions) - set(without)
    components = []
    while unvisited:
        components.append(set(distances(maze, min(unvisited), without)))
        unvisited -= components[-1]
    return components


def shortest_solutions(maze: Maze) -> list[tuple]:
    turns = find_turning_points(find_shortest_route(maze))
    return [(step, *maze.square(pos).values()) for step, pos in enumerate(turns)]


def entrance_distances(maze: Maze) -> list[tuple]:
    distance_by_pos = distances(maze, maze.entrance)
    return [(pos, distance_by_pos.get(pos)) for pos in maze.positions]


def safest_routes(maze: Maze) -> list[tuple]:
    best_costs = {maze.entrance: (0, 0, 0)}
    queue = deque([maze.entrance])
    while queue:
        pos = queue.popleft()
        fires, bushes, moves = best_costs[pos]
        for neighbor in maze.passages(pos):
            role = maze.roles[neighbor]
            candidate_cost = (
                fires + (role == FIRE),
                bushes + (role == BUSH),
                moves + 1,
            )
            if neighbor not in best_costs or candidate_cost < best_costs[neighbor]:
                best_costs[neighbor] = candidate_cost
                queue.append(neighbor)
    if maze.exit not in best_costs:
        return []
    return [
        (
            *best_costs[maze.exit],
            best_costs[maze.exit][2] - distances(maze, maze.entrance)[maze.exit],
        )
    ]


def fewest_walls_and_moves(maze: Maze) -> tuple[int, int]:
    """Return the minimum (walls broken, moves) from entrance to exit if inner walls can be broken."""
    settled, queue = {}, [(0, 0, maze.entrance)]
    while queue:
        walls, moves, pos = heappop(queue)
        if pos not in settled:
            settled[pos] = walls, moves
            for neighbor, *_ in maze.sides(pos):
                heappush(
                    queue,
                    (walls + (neighbor not in maze.passages(pos)), moves + 1, neighbor),
                )
    return settled[maze.exit]


def choke_points(maze: Maze) -> list[tuple]:
    return [
        (pos, maze.roles[pos], distance)
        for distance, pos in enumerate(find_shortest_route(maze)[1:-1], start=1)
        if maze.exit not in distances(maze, maze.entrance, without={pos})
    ]


def maze_regions(maze: Maze) -> list[tuple]:
    return [
        (
            min(region),
            len(region),
            sum(maze.roles[pos] == REWARD for pos in region),
            maze.entrance in region,
            maze.exit in region,
        )
        for region in _find_connected_components(maze)
    ]


def maze_topology(maze: Maze) -> list[tuple]:
    blocked = {pos for pos in maze.positions if maze.roles[pos] in (EXTERIOR, WALL)}
    walkable = set(maze.positions) - blocked
    n_passages = sum(
        pos < neighbor
        for pos in walkable
        for neighbor in set(maze.passages(pos)) & walkable
    )
    n_regions = len(_find_connected_components(maze, blocked))
    n_cycles = n_passages - len(walkable) + n_regions
    return [
        (
            len(walkable),
            n_passages,
            n_regions,
            n_cycles,
            (n_regions, n_cycles) == (1, 0),
        )
    ]


def fill_dead_ends(maze: Maze) -> list[tuple]:
    remaining, endpoints = set(maze.positions), {maze.entrance, maze.exit}

    def degree(pos: int) -> int:
        return len(remaining.intersection(maze.passages(pos)))

    while dead_ends := {pos for pos in remaining - endpoints if degree(pos) < 2}:
        remaining -= dead_ends
    return [(pos, degree(pos)) for pos in remaining]
