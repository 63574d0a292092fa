"""In-memory maze model and helpers for converting it to input table rows."""

import struct
from dataclasses import dataclass, replace
from random import Random

TOP, BOTTOM, LEFT, RIGHT = 1, 2, 4, 8
FIRE, BUSH, ENTRANCE, EXIT, EXTERIOR, REWARD, WALL = range(1, 8)

# Maps each wall to (row offset, column offset, the neighbour's opposite wall).
_NEIGHBOUR_OFFSETS = {
    TOP: (-1, 0, BOTTOM),
    BOTTOM: (1, 0, TOP),
    LEFT: (0, -1, RIGHT),
    RIGHT: (0, 1, LEFT),
}


@dataclass(frozen=True)
class Maze:
    width: int
    height: int
    borders: list[int]
    roles: list[int]

    @classmethod
    def from_hex(cls, width: int, height: int, body: str) -> "Maze":
        codes = bytes.fromhex(body)
        return cls(
            width, height, [code % 16 for code in codes], [code // 16 for code in codes]
        )

    @property
    def positions(self) -> range:
        return range(self.width * self.height)

    @property
    def entrance(self) -> int:
        return self.roles.index(ENTRANCE)

    @property
    def exit(self) -> int:
        return self.roles.index(EXIT)

    def sides(self, pos: int) -> list[tuple[int, int, int]]:
        """Return (neighbour position, wall, neighbour's opposite wall) for each adjacent square."""
        row, col = divmod(pos, self.width)
        return [
            (pos + row_offset * self.width + col_offset, wall, opposite_wall)
            for wall, (
                row_offset,
                col_offset,
                opposite_wall,
            ) in _NEIGHBOUR_OFFSETS.items()
            if 0 <= row + row_offset < self.height
            and 0 <= col + col_offset < self.width
        ]

    def passages(self, pos: int) -> list[int]:
        return [
            neighbour
            for neighbour, wall, opposite_wall in self.sides(pos)
            if not self.borders[pos] & wall
            and not self.borders[neighbour] & opposite_wall
        ]

    def square(self, pos: int) -> dict:
        row, col = divmod(pos, self.width)
        coordinates = {"idx": pos, "row_no": row, "col_no": col}
        return coordinates | {"border": self.borders[pos], "role": self.roles[pos]}

    def cells(self, maze_id: int) -> list[dict]:
        return [
            {"maze_id": maze_id, "pos": pos} | self.square(pos)
            for pos in self.positions
        ]

    def waypoints(self, maze_id: int, path_id: int, route: list[int]) -> list[dict]:
        path_key = {"maze_id": maze_id, "path_id": path_id}
        return [
            path_key | {"step": step} | self.square(pos)
            for step, pos in enumerate(route)
        ]

    def file(self, width: int | None = None, height: int | None = None) -> bytes:
        """Serialize the maze to its file format, optionally overriding the header dimensions."""
        size = (
            self.width if width is None else width,
            self.height if height is None else height,
        )
        body = bytes(16 * self.roles[pos] + self.borders[pos] for pos in self.positions)
        return struct.pack("<4sBII", b"MAZE", 1, *size) + body

    def mirrored(self) -> "Maze":
        source_positions = [
            pos + self.width - 1 - 2 * (pos % self.width) for pos in self.positions
        ]
        return self._moved(
            source_positions, {TOP: TOP, BOTTOM: BOTTOM, LEFT: RIGHT, RIGHT: LEFT}
        )

    def turned(self) -> "Maze":
        """Return the maze rotated 90 degrees clockwise."""
        rows = range(self.height - 1, -1, -1)
        source_positions = [
            row * self.width + col for col in range(self.width) for row in rows
        ]
        rotated = self._moved(
            source_positions, {TOP: RIGHT, RIGHT: BOTTOM, BOTTOM: LEFT, LEFT: TOP}
        )
        return replace(rotated, width=self.height, height=self.width)

    def _moved(self, source_positions: list[int], wall_map: dict[int, int]) -> "Maze":
        borders = [
            sum(wall_map[wall] for wall in wall_map if self.borders[pos] & wall)
            for pos in source_positions
        ]
        return replace(
            self, borders=borders, roles=[self.roles[pos] for pos in source_positions]
        )


# A 4x3 maze with hand-computed expected results, encoded as one byte per square.
SMALL_MAZE = Maze.from_hex(4, 3, "05094C09 0E0C0608 3502030A")


def random_maze(
    random: Random, width: int, height: int, openness: float = 0, stray_walls: float = 0
) -> Maze:
    """Generate a maze using randomized depth-first search.

    `openness` is the probability of removing extra walls; `stray_walls` is the probability of
    toggling a wall on one square only, which creates one-sided walls.
    """
    size = width * height
    roles = random.choices(
        [0, FIRE, BUSH, EXTERIOR, REWARD, WALL], [12, 3, 3, 1, 1, 1], k=size
    )
    for pos, role in zip(random.sample(range(size), 2), (ENTRANCE, EXIT), strict=True):
        roles[pos] = role
    maze = Maze(width, height, [15] * size, roles)

    def remove_wall(pos: int, neighbour: int, wall: int, opposite_wall: int) -> None:
        maze.borders[pos] &= ~wall
        maze.borders[neighbour] &= ~opposite_wall

    stack, visited = [0], {0}
    while stack:
        if unvisited := [
            side for side in maze.sides(stack[-1]) if side[0] not in visited
        ]:
            side = random.choice(unvisited)
            remove_wall(stack[-1], *side)
            stack.append(side[0])
            visited.add(side[0])
        else:
            stack.pop()
    for pos in maze.positions:
        for side in maze.sides(pos):
            if random.random() < openness:
                remove_wall(pos, *side)
    for pos in maze.positions:
        if random.random() < stray_walls:
            maze.borders[pos] ^= random.choice(list(_NEIGHBOUR_OFFSETS))
    return maze
