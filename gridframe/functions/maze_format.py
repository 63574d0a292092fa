"""Binary maze file format: a 13-byte header, then one code per square in row-major order.

All valid codes are below 128, so a valid body is also ASCII text. The library therefore handles
bodies as strings, which Spark's string functions can search, split and concatenate on the JVM.
"""

from gridframe.functions.sql import first_failed_check, sql_list
from gridframe.functions.squares import Role

# Header layout: four magic bytes, a version byte, then width and height as little-endian uint32.
MAGIC = b"MAZE"
VERSION = 1
VERSION_OFFSET = 4
WIDTH_OFFSET = 5
HEIGHT_OFFSET = 9
HEADER_BYTES = 13


def read_unsigned(content: str, offset: int, n_bytes: int) -> str:
    """Read a little-endian unsigned integer from a binary value at a zero-based offset."""
    big_endian = sql_list(
        f"substring({content}, {offset + i}, 1)" for i in range(n_bytes, 0, -1)
    )
    return f"bigint(conv(hex(concat({big_endian})), 16, 10))"


def uint32_bytes(value: str) -> str:
    """Encode a value as a little-endian uint32. Overflow raises an error instead of truncating."""
    hex_bytes = sql_list(
        f"lpad(hex(shiftright({value}, {8 * i}) & 255), 2, '0')" for i in range(4)
    )
    overflow_error = (
        f"raise_error(concat('A maze file cannot hold a side of ', {value}))"
    )
    return f"if({value} < {2**32}, unhex(concat({hex_bytes})), {overflow_error})"


def header_bytes(width: str, height: str) -> str:
    """Build the file header for a maze of the given size."""
    signature = (MAGIC + bytes([VERSION])).hex()
    return f"concat(X'{signature}', {uint32_bytes(width)}, {uint32_bytes(height)})"


def header_status(content: str) -> str:
    """Validate a file's header and return the first error code, or 'OK'."""
    return first_failed_check(
        BAD_MAGIC=f"substring({content}, 1, {len(MAGIC)}) IS DISTINCT FROM X'{MAGIC.hex()}'",
        SHORT_HEADER=f"length({content}) < {HEADER_BYTES}",
        BAD_VERSION=f"substring({content}, {VERSION_OFFSET + 1}, 1) != X'{VERSION:02x}'",
    )


def has_unknown_role(body: str) -> str:
    """Check whether any byte in a body is above 127."""
    return rf"{body} RLIKE r'[^\x00-\x7f]'"


def count_role(body: str, role: Role) -> str:
    """Count the squares in a body that have `role`."""
    return rf"regexp_count({body}, r'[\x{role:x}0-\x{role:x}f]')"


def cut(body: str, chunk_size: int | str) -> str:
    """Split a body into an array of chunks of `chunk_size` squares; the last may be shorter."""
    return f"regexp_extract_all({body}, concat('(?s).{{1,', {chunk_size}, '}}'), 0)"


def body_to_codes(body: str) -> str:
    """Convert a body to an array of codes for constant-time indexing."""
    return f"transform(split({body}, ''), square -> tinyint(ascii(square)))"
