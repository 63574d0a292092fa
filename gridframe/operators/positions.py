"""Counting, ranking and collecting the distinct positions of a sequence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from gridframe.functions.bitsets import WORD_BITS, bits_below, bitmask_agg, word_index
from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.operators.groups import GroupWindows, HotKeys


def collect_sorted_squares(
    df: DataFrame, hot_keys: HotKeys, position: str, fields: Sequence[str]
) -> DataFrame:
    """Collect each key's distinct positions and their `fields` into a sorted `squares` array.

    Hot keys are deduplicated and sorted in chunks, so the final task only concatenates them.
    """

    def collect_sorted(subset: DataFrame, *keys: str | Column) -> DataFrame:
        squares = f"sort_array(collect_set(struct({position}, {sql_list(fields)})))"
        return subset.groupBy(*keys).agg(*aliased_columns(squares=squares))

    if not hot_keys:
        return collect_sorted(df, *hot_keys.keys)
    normal_df, hot_df = hot_keys.split(df)
    chunks = collect_sorted(
        hot_df, *hot_keys.keys, *aliased_columns(piece=f"shiftright({position}, 12)")
    )
    concat_aggs = aliased_columns(
        squares="flatten(sort_array(collect_list(struct(piece, squares))).squares)"
    )
    return collect_sorted(normal_df, *hot_keys.keys).unionByName(
        chunks.groupBy(*hot_keys.keys).agg(*concat_aggs)
    )


def build_position_bitmaps(
    df: DataFrame, keys: Sequence[str], position: str, **masks: str
) -> DataFrame:
    """Build bitmasks per key and `word`: `present` for all positions, plus one per condition."""
    conditions = {"present": "true"} | masks
    return df.groupBy(*keys, *aliased_columns(word=word_index(position))).agg(
        *aliased_columns(
            **{
                name: bitmask_agg(position, condition)
                for name, condition in conditions.items()
            }
        )
    )


def count_distinct_positions(
    df: DataFrame, keys: Sequence[str], position: str, name: str
) -> DataFrame:
    """Count the distinct positions per key, returning the count in column `name`."""
    count = aliased_columns(**{name: "sum(bit_count(present))"})
    return build_position_bitmaps(df, keys, position).groupBy(*keys).agg(*count)


def explode_positions(bitmaps: DataFrame, name: str) -> DataFrame:
    """Explode the `present` mask into one row per set `bit`, with its position in column `name`."""
    return (
        bitmaps.selectExpr("*", f"explode(sequence(0, {WORD_BITS - 1})) AS bit")
        .filter("getbit(present, bit) = 1")
        .selectExpr("*", f"word * {WORD_BITS} + bit AS {name}")
    )


def rank_positions(
    bitmaps: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
) -> DataFrame:
    """Return one row per set `bit`, with its `position` and zero-based `rank` within the key."""

    def with_preceding_count(df: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.with_sum_before(
            windows.spread(df, order_by), order_by, "n_earlier", "bit_count(present)"
        )

    rank = f"n_earlier + bit_count({bits_below('present', 'bit')}) AS rank"
    with_counts = hot_keys.per_group(
        hot_keys.computed_once(bitmaps), with_preceding_count
    )
    return explode_positions(with_counts, "position").selectExpr("*", rank)
