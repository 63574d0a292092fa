"""Graph structure of regular mazes: connected components, cycles, dead ends and corridors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.functions.squares import IS_ENTRANCE, IS_EXIT, Role, Side
from gridframe.operators.graph import kernels
from gridframe.operators.graph.batch import TileBatch, tile_batches
from gridframe.operators.graph.labels import Label, label_squares
from gridframe.operators.tiles import IS_SPLIT, Tiles
from gridframe.runtime import as_table
from gridframe.sources.scratch import ScratchSpace

_SEGMENT_SCHEMA = """
    maze_id bigint, from_pos bigint, side bigint, from_node boolean,
    last_pos bigint, last_side bigint, to_pos bigint, to_node boolean, n_moves bigint"""


def find_regions(tiles: Tiles) -> DataFrame:
    """Summarise each maze's connected components (regions), keyed by their lowest position."""
    region = Label("region_id", lambda batch: batch.pos, kernels.region_minimum)
    return (
        label_squares(tiles, region)
        .groupBy("maze_id", "region_id")
        .agg(
            *aliased_columns(
                n_squares="count(*)",
                n_rewards=f"count_if(role = {Role.REWARD})",
                has_entrance=f"bool_or({IS_ENTRANCE})",
                has_exit=f"bool_or({IS_EXIT})",
            )
        )
    )


def compute_topology(tiles: Tiles) -> DataFrame:
    """Count squares, passages, regions and cycles per maze, excluding exterior and wall squares."""

    def is_floor(batch: TileBatch) -> np.ndarray:
        return (batch.role != Role.EXTERIOR) & (batch.role != Role.WALL)

    def is_floor_edge(batch: TileBatch) -> np.ndarray:
        return is_floor(batch)[:, None] & batch.beyond(is_floor(batch), False)

    region = Label(
        "region_id",
        lambda batch: np.where(is_floor(batch), batch.pos, np.inf),
        kernels.region_minimum,
        lambda batch: np.where(is_floor_edge(batch), 0, np.inf),
    )
    counts = aliased_columns(
        n_squares="count(region_id)",
        n_passages="sum(degree) div 2",
        n_regions="count_if(region_id = pos)",
    )
    return (
        label_squares(
            tiles,
            region,
            Label("degree", lambda batch: is_floor_edge(batch).sum(axis=1)),
        )
        .groupBy("maze_id")
        .agg(*counts)
        .selectExpr(
            "*",
            "n_passages - n_squares + n_regions AS n_loops",
            "n_regions = 1 AND n_loops = 0 AS perfect",
        )
    )


def prune_dead_ends(tiles: Tiles) -> DataFrame:
    """Prune all dead-end branches and return the remaining squares with their remaining degree."""

    def count_active_edges(batch: TileBatch) -> np.ndarray:
        return batch.beyond(batch.labels["standing"], 0).sum(axis=1)

    active = Label(
        "standing", lambda batch: np.ones(len(batch.pos)), kernels.fill_dead_ends
    )
    squares = label_squares(tiles, active, Label("degree", count_active_edges))
    return squares.filter("standing = 1").selectExpr(
        "maze_id", "pos", "int(degree) AS n_passages"
    )


def junction_graph(tiles: Tiles) -> DataFrame:
    """Return the corridors between doors, junctions and dead ends, with one row per direction."""
    if tiles.hot:
        unsplit_df, split_df = (
            tiles.rows.filter(predicate).mapInArrow(
                _find_corridor_segments, _SEGMENT_SCHEMA
            )
            for predicate in (f"NOT {IS_SPLIT}", IS_SPLIT)
        )
        corridors = unsplit_df.unionByName(_merge_segments_across_tiles(split_df))
    else:
        corridors = tiles.rows.mapInArrow(_find_corridor_segments, _SEGMENT_SCHEMA)
    side_name = f"array({sql_list(repr(side.name) for side in Side)})[int(side)]"
    return corridors.selectExpr(
        "maze_id", "from_pos", f"{side_name} AS side", "to_pos", "n_moves"
    )


def _find_corridor_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's corridor segments; endpoints are junction graph nodes or halo squares."""
    for batch in tile_batches(batches):
        is_node = batch.owned & (batch.is_door | (batch.is_open.sum(axis=1) != 2))
        is_endpoint = is_node | ~batch.owned
        starts, sides = np.nonzero(batch.is_open & is_endpoint[:, None])
        last, last_sides, n_moves = kernels.follow_corridors(
            batch.graph(1), is_endpoint, starts, sides
        )
        ends = batch.links[last, last_sides]
        yield pa.record_batch(
            {
                "maze_id": batch.of_tile("maze_id")[starts],
                "from_pos": batch.pos[starts],
                "side": sides,
                "from_node": is_node[starts],
                "last_pos": batch.pos[last],
                "last_side": last_sides,
                "to_pos": batch.pos[ends],
                "to_node": is_node[ends],
                "n_moves": n_moves.astype(np.int64),
            }
        )


def _merge_segments_across_tiles(segments: DataFrame) -> DataFrame:
    """Merge segments into corridors by pointer jumping, doubling their span on each pass.

    The edge on which a segment leaves its tile is also the first edge of the next segment.
    """
    segments = as_table(segments)
    pending = segments.filter("NOT (from_node AND to_node)")
    with ScratchSpace(segments.sparkSession) as scratch:
        while not pending.filter("from_node AND NOT to_node").isEmpty():
            pending = scratch.table(
                pending.filter("to_node").unionByName(_extend_segments(pending))
            )
            scratch.keep_only(pending)
        merged = as_table(pending.filter("from_node"))
    return segments.filter("from_node AND to_node").unionByName(merged)


def _extend_segments(pending: DataFrame) -> DataFrame:
    """Extend each segment that does not yet end at a node by joining it to its successor."""
    end_cols = ["last_pos", "last_side", "to_pos", "to_node"]
    successors = pending.filter("NOT from_node").selectExpr(
        "maze_id",
        "from_pos AS last_pos",
        "side AS last_side",
        f"struct({sql_list(end_cols)}, n_moves) AS sequel",
    )
    return (
        pending.filter("NOT to_node")
        .join(successors.hint("merge"), ["maze_id", "last_pos", "last_side"])
        .selectExpr(
            "maze_id",
            "from_pos",
            "side",
            "from_node",
            *(f"sequel.{name}" for name in end_cols),
            "n_moves + sequel.n_moves - 1 AS n_moves",
        )
    )
