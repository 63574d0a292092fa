"""A digest of square records that also stores the records in a compact, bit-packed form.

Each row extends `validation.digest` with the codes of its 64 positions. A record's coordinates are
derived from its position and implied width; the few records that fit no width get their own row
with explicit coordinates. A valid maze can therefore be reconstructed from the digest alone,
without shuffling or rescanning its records.
"""

from pyspark.sql import DataFrame

from gridframe.functions.bitsets import WORD_BITS
from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.functions.squares import ROLE_OR_NONE, border_of, encode_square, role_of
from gridframe.operators.groups import HotKeys
from gridframe.operators.positions import explode_positions
from gridframe.operators.validation import IMPLIED_WIDTH, MAZE_KEY, digest
from gridframe.runtime import materialize

# Store the codes as eight 8-byte bigints so that a hash aggregate can update them.
_OCTETS = [f"octet_{i}" for i in range(WORD_BITS // 8)]
_HEX_DIGITS = sql_list(f"lpad(hex(bit_or({name})), 16, '0')" for name in _OCTETS)

# SQL aggregate that returns one word's codes as a string. Assumes the maze has no gaps.
PACKED_WORD_BYTES = (
    f"string(substring(unhex(concat({_HEX_DIGITS})), 1, bit_count(bit_or(present))))"
)

_OCTET_INDEX = "int(shiftright(pos, 3) & 7)"
_SHIFT = "56 - 8 * int(pos & 7)"


def pack_codes(cells: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the digest of `cells` with their packed codes, enough to build a maze's strips."""
    shifted = f"shiftleft(bigint({encode_square('border', ROLE_OR_NONE)}), {_SHIFT})"
    octet_aggs = {
        name: f"bit_or(if(octet = {i}, shifted, 0))" for i, name in enumerate(_OCTETS)
    }
    return digest(
        cells.select("*", *aliased_columns(octet=_OCTET_INDEX, shifted=shifted)),
        *extra_keys,
        **octet_aggs,
    )


def pack_cells(cells: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Materialize the packed digest of `cells`, with coordinates for cells that fit no width.

    Also return the hot maze keys, which are detected from the digest to avoid a second scan.
    """
    is_irregular = f"idx = pos AND {IMPLIED_WIDTH} = 0"
    explicit_coords = {
        f"stray_{name}": f"if({is_irregular}, {name}, NULL)"
        for name in ("row_no", "col_no")
    }
    packed = materialize(
        pack_codes(
            cells.select("*", *aliased_columns(**explicit_coords)), *explicit_coords
        )
    )
    return packed, HotKeys.of(packed, MAZE_KEY, size="sum(bit_count(present))")


def unpack_squares(packed: DataFrame, mazes: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Unpack the squares of the given mazes, all of which must have passed validation."""
    selected = hot_keys.spread(hot_keys.join(packed, mazes, spread_by="word"), ["word"])
    octet_cases = " ".join(f"WHEN {i} THEN {name}" for i, name in enumerate(_OCTETS))
    return (
        explode_positions(selected, "pos")
        .selectExpr(
            "*",
            f"int(shiftright(CASE {_OCTET_INDEX} {octet_cases} END, {_SHIFT}) & 127) AS code",
        )
        .selectExpr(
            *mazes.columns,
            "pos",
            "pos AS idx",
            "coalesce(stray_row_no, pos div implied_width, 0) AS row_no",
            "coalesce(stray_col_no, pos % implied_width, pos) AS col_no",
            f"{border_of('code')} AS border",
            f"{role_of('code')} AS role",
        )
    )
