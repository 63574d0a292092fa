"""Batch positional lookups into mazes and paths, driven by a table of probes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridframe.functions.squares import SQUARE_COLUMNS
from gridframe.operators.groups import HotKeys
from gridframe.operators.positions import count_distinct_positions
from gridframe.operators.sieves import sifted
from gridframe.runtime import materialize


def lookup_by_position(
    probes: DataFrame, squares: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """For each probe, look up the square at position `i` of the sequence identified by `keys`.

    A negative `i` counts from the end. Unmatched probes have `found` set to false.
    """
    hot_keys = HotKeys.of(probes, keys)
    with_length = hot_keys.join(
        probes.select("probe_id", *keys, "i").distinct(),
        count_distinct_positions(squares, keys, position, "length"),
        spread_by="probe_id",
        how="left",
    )
    position_expr = "CASE WHEN i >= 0 THEN i WHEN i >= -length THEN i + length END"
    lookups = materialize(
        with_length.selectExpr("probe_id", *keys, f"{position_expr} AS {position}")
    )

    join_keys = [*keys, position]
    candidates = (
        sifted(squares, lookups.select(join_keys))
        .selectExpr(*join_keys, *SQUARE_COLUMNS)
        .distinct()
    )
    joined = hot_keys.refined(lookups, position).join(
        lookups, candidates, "probe_id", "left"
    )
    return joined.selectExpr(
        "probe_id",
        "role IS NOT NULL AS found",
        f"if(found, {position}, NULL) AS {position}",
        *candidates.drop(*join_keys).columns,
    )
