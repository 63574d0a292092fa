"""Sets of integer positions stored as 64-bit masks.

Setting a bit is idempotent. Grouping by `word_index(position)` and aggregating with
`bitmask_agg(position)` therefore deduplicates rows, and packs up to 64 positions into one row
before the shuffle, whereas `distinct` would shuffle them all.
"""

WORD_BITS = 64


def word_index(position: str) -> str:
    """Return the index of the 64-bit word that contains `position`."""
    return f"shiftright({position}, 6)"


def bitmask_agg(position: str, where: str = "true") -> str:
    """Aggregate the positions of rows matching `where` into a bitmask."""
    return f"bit_or(if({where}, shiftleft(1L, int({position} & 63)), 0L))"


def bits_below(mask: str, bit: str) -> str:
    """Keep only the bits of `mask` below index `bit`."""
    return f"({mask} & ~shiftleft(-1L, {bit}))"


def lowest_set_bit(mask: str) -> str:
    """Return the index of the lowest set bit, or null if no bit is set."""
    return f"if({mask} = 0, NULL, instr(reverse(bin({mask})), '1') - 1)"
