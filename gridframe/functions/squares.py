"""Definitions of a square's `border` and `role`, and their encoding as a one-byte `code`."""

from enum import IntEnum

from gridframe.functions.sql import sql_list


class Side(IntEnum):
    """Bit flags for the walls in a square's `border` bitmask."""

    TOP = 1
    BOTTOM = 2
    LEFT = 4
    RIGHT = 8


class Role(IntEnum):
    """Role values used in tables and maze files."""

    NONE = 0
    FIRE = 1
    BUSH = 2
    ENTRANCE = 3
    EXIT = 4
    EXTERIOR = 5
    REWARD = 6
    WALL = 7


# The (row, column) offset to the adjacent square on each side, and the side it is entered from.
STEPS = {Side.TOP: (-1, 0), Side.BOTTOM: (1, 0), Side.LEFT: (0, -1), Side.RIGHT: (0, 1)}
OPPOSITE_SIDE = {
    Side.TOP: Side.BOTTOM,
    Side.BOTTOM: Side.TOP,
    Side.LEFT: Side.RIGHT,
    Side.RIGHT: Side.LEFT,
}

# Border values by class: two perpendicular walls, three walls, fewer than two, and all others.
SQUARE_CLASSES = {
    "corner": (5, 6, 9, 10),
    "dead_end": (7, 11, 13, 14),
    "intersection": (0, 1, 2, 4, 8),
    "other": (3, 12, 15),
}

ROLE_OR_NONE = f"coalesce(role, {Role.NONE})"
IS_ENTRANCE = f"role = {Role.ENTRANCE}"
IS_EXIT = f"role = {Role.EXIT}"
IS_ENTRANCE_OR_EXIT = f"role IN ({Role.ENTRANCE}, {Role.EXIT})"

# Never null, so it can be negated safely.
WELL_FORMED = f"""(
    idx IS NOT NULL AND row_no IS NOT NULL AND col_no IS NOT NULL AND border IS NOT NULL
    AND border >= 0 AND border <= {sum(Side)}
    AND {ROLE_OR_NONE} >= {min(Role)} AND {ROLE_OR_NONE} <= {max(Role)}
)"""

# Standard output columns for a square in all jobs, with a null role defaulting to NONE.
SQUARE_COLUMNS = ("idx", "row_no", "col_no", "border", f"{ROLE_OR_NONE} AS role")


def is_class(name: str, border: str = "border") -> str:
    """Check whether a border belongs to the named class. Supports Parquet predicate pushdown."""
    return f"{border} IN ({sql_list(SQUARE_CLASSES[name])})"


def has_wall(side: Side | str, border: str = "border") -> str:
    """Check whether a border or code has a wall on `side`."""
    return f"(({border} & {side}) != 0)"


def wall_sides(border: str = "border") -> str:
    """Decode a border (0 to 15) into an array of the sides that have a wall, in bit order."""
    lookup = (
        sql_list(side for side in Side if mask & side) for mask in range(sum(Side) + 1)
    )
    return f"array({sql_list(f'array({sides})' for sides in lookup)})[{border}]"


def side_name(side: str) -> str:
    """Map a `Side` value to its name."""
    cases = " ".join(f"WHEN {member} THEN '{member.name}'" for member in Side)
    return f"CASE {side} {cases} END"


def encode_square(border: str, role: str) -> str:
    """Pack a square into one byte: role in the high four bits and border in the low four."""
    return f"(shiftleft({role}, 4) | {border})"


def border_of(code: str) -> str:
    """Extract the border from a packed code."""
    return f"({code} & 15)"


def role_of(code: str) -> str:
    """Extract the role from a packed code."""
    return f"shiftright({code}, 4)"


# Position-weighted checksum of a maze's squares; changes if any square is modified or moved.
CHECKSUM = f"try_sum((pos + 1) * {encode_square('border', 'role')})"
