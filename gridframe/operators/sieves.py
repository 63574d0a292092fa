"""Prefiltering a large table by any number of keys before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.operators.groups import MAX_BROADCAST_ROWS, prefilter_by_keys

# Three 6-bit slices of the key hash select the bits to set; the remaining bits select the word.
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)
_BLOOM_WORD_INDEX = f"pmod(shiftright(_hash, 18), {MAX_BROADCAST_ROWS})"


def sifted(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `df` for a join, keeping every row that matches `keys` and dropping most others.

    If there are too many keys for `prefilter_by_keys`, use a Bloom filter of at most
    `MAX_BROADCAST_ROWS` words. Its size is bounded, so more keys mean more false positives.
    """
    filtered = prefilter_by_keys(df, keys)
    if filtered is not df:
        return filtered
    # Cast the keys because equal numbers of different types have different hashes.
    cast_keys = (
        f"try_cast({name} AS {dtype})" for name, dtype in df.select(keys.columns).dtypes
    )
    key_hash = aliased_columns(_hash=f"xxhash64({sql_list(cast_keys)})")
    bloom_filter = (
        keys.select(key_hash)
        .groupBy(aliased_columns(_slot=_BLOOM_WORD_INDEX))
        .agg(*aliased_columns(_mask=f"bit_or({_BLOOM_MASK})"))
    )
    might_contain = expr(
        f"{_BLOOM_WORD_INDEX} = _slot AND (({_BLOOM_MASK}) & ~_mask) = 0"
    )
    return (
        df.select("*", *key_hash)
        .join(broadcast(bloom_filter), might_contain)
        .select(df.columns)
    )
