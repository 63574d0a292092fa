"""Propagate values across tile boundaries in mazes that are split into several tiles.

A maze's contracted tiles form a graph with one row per node. Neighbouring tiles are merged into
*partitions* of 2^level by 2^level tiles, as large as a task can hold. Then, per maze:

* if a single partition remains, it is solved directly;
* if the partitions grew, each is contracted again and the smaller graph is solved first;
* if they could not grow, they exchange boundary values until convergence.

A maze with few cycles, whose routes cross tile boundaries many times, always contracts, and takes
a number of passes that is logarithmic in its size. One with too many cycles to contract has nearly
straight routes, and takes about one pass for each partition along its side.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by, struct

from gridframe.functions.sql import aliased_columns
from gridframe.operators.graph.kernels import NO_LINK, Graph, Kernel, contract_graph
from gridframe.operators.tiles import TILE_KEY
from gridframe.runtime import repartition_for_compute, max_group_rows
from gridframe.sources.scratch import ScratchSpace

TILING = ["maze_id", "width", "tile_width", "tile_height"]

# `at_seam` marks boundary nodes, which have an edge into another tile. Only they link partitions.
NODE_SCHEMA = """
    maze_id bigint, width bigint, tile_width bigint, tile_height bigint, at_seam boolean,
    pos bigint, is_door boolean, value double, links array<bigint>, costs array<double>"""

_NODE_KEY = ["maze_id", "pos"]
_PART_KEY = ["maze_id", "part_row", "part_col"]
_MAX_LEVEL = 62

# Each pass writes only the values it updated. Compact the update tables after this many passes.
_PASSES_PER_MERGE = 8

# Four contracted acyclic graphs have at most this many nodes per square along their combined side.
# A partition may always hold that many, which is about 16 million for a maze of 10^12 squares.
_NODES_PER_SIDE = 16


def node_rows(
    metadata: dict[str, np.ndarray],
    pos: np.ndarray,
    graph: Graph,
    values: np.ndarray,
    kept: np.ndarray,
) -> pa.RecordBatch:
    """Convert the `kept` nodes to `NODE_SCHEMA`; `metadata` holds the columns before `pos`."""
    links = graph.links[kept]
    offsets = np.arange(0, links.size + 1, 4, dtype=np.int32)
    targets = np.where(links == NO_LINK, NO_LINK, pos[links])
    return pa.record_batch(
        {
            **{name: column[kept] for name, column in metadata.items()},
            "pos": pos[kept],
            "is_door": graph.is_door[kept],
            "value": values[kept],
            "links": pa.ListArray.from_arrays(offsets, targets.ravel()),
            "costs": pa.ListArray.from_arrays(offsets, graph.costs[kept].ravel()),
        }
    )


def compute_boundary_values(
    nodes: DataFrame, kernel: Kernel, name: str, output_scratch: ScratchSpace
) -> DataFrame:
    """Return the final values on both sides of each tile's boundaries, as array column `name`."""
    converged = _settle(nodes.selectExpr("*", "0 AS level"), kernel, output_scratch)
    per_tile = (
        _replicate_to_partitions(converged)
        .groupBy(_PART_KEY)
        .agg(expr("collect_list(struct(pos, value))"))
    )
    return per_tile.toDF(*TILE_KEY, name)


def _settle(
    nodes: DataFrame, kernel: Kernel, output_scratch: ScratchSpace
) -> DataFrame:
    """Compute the boundary nodes' final values from the contracted partitions at one `level`."""
    with ScratchSpace(nodes.sparkSession) as scratch:
        merged = scratch.table(_merge_partitions(scratch.table(nodes)))
        strategies = {row.way for row in merged.select("way").distinct().collect()}

        df = _replicate_to_partitions(merged)
        if "reduce" in strategies:
            contracted = _apply_per_partition(
                _replicate_to_partitions(merged.filter("way = 'reduce'")),
                kernel,
                _GraphPartition.reduced,
            )
            df = _with_known_values(df, _settle(contracted, kernel, scratch))
        if "exchange" in strategies:
            df = _with_known_values(
                df, _exchange(merged.filter("way = 'exchange'"), kernel, scratch)
            )
        return output_scratch.table(
            _apply_per_partition(df, kernel, _GraphPartition.finished)
        )


def _merge_partitions(nodes: DataFrame) -> DataFrame:
    """Choose each maze's highest `level` whose partitions fit a task, and its strategy (`way`)."""
    max_rows = max_group_rows(nodes.sparkSession)
    nodes = nodes.withColumnRenamed("level", "finer_level").selectExpr(
        "*",
        "pos div width div tile_height AS tile_row",
        "pos % width div tile_width AS tile_col",
    )
    tile_counts = nodes.groupBy(*TILE_KEY, "finer_level").count()
    partition_cols = aliased_columns(
        part_row="shiftright(tile_row, level)", part_col="shiftright(tile_col, level)"
    )
    row_limit = f"greatest({max_rows}, {_NODES_PER_SIDE} * sqrt(count(*) * {max_rows}))"
    strategy = """CASE
        WHEN min(n_parts) = 1 THEN 'direct' WHEN max(level) > finer_level THEN 'reduce'
        ELSE 'exchange' END"""
    plans = (
        tile_counts.selectExpr(
            "*", f"explode(sequence(finer_level, {_MAX_LEVEL})) AS level"
        )
        .groupBy("maze_id", "finer_level", "level", *partition_cols)
        .agg(*aliased_columns(fits=f"level = finer_level OR sum(count) <= {row_limit}"))
        .groupBy("maze_id", "finer_level", "level")
        .agg(*aliased_columns(all_fit="bool_and(fits)", n_parts="count(*)"))
        .filter("all_fit")
        .groupBy("maze_id", "finer_level")
        .agg(*aliased_columns(way=strategy, level="max(level)"))
        .drop("finer_level")
    )
    return nodes.join(
        tile_counts.select(TILE_KEY).join(plans, "maze_id", "left"), TILE_KEY, "left"
    )


def _exchange(
    nodes: DataFrame, kernel: Kernel, output_scratch: ScratchSpace
) -> DataFrame:
    """Return the updated boundary nodes, recomputing a partition whenever its halo changes."""

    def merge_updates(tables: list[DataFrame]) -> DataFrame:
        combined = reduce(DataFrame.unionByName, tables)
        min_row = min_by(struct(*combined.columns), "value").alias("best")
        return combined.groupBy(_NODE_KEY).agg(min_row).select("best.*")

    with ScratchSpace(nodes.sparkSession) as scratch:
        replicated = scratch.table(_replicate_to_partitions(nodes))
        updates = [
            scratch.table(
                _apply_per_partition(replicated, kernel, _GraphPartition.improved)
            )
        ]
        while not updates[-1].isEmpty():
            if len(updates) > _PASSES_PER_MERGE:
                updates = [scratch.table(merge_updates(updates[:-1])), updates[-1]]
                scratch.keep_only(replicated, *updates)
            active_keys = (
                _replicate_to_partitions(updates[-1])
                .filter("NOT owned")
                .select(_PART_KEY)
                .distinct()
            )
            updated_df = _with_known_values(
                replicated, reduce(DataFrame.unionByName, updates)
            )
            active_df = updated_df.join(active_keys, _PART_KEY, "left_semi")
            updates.append(
                scratch.table(
                    _apply_per_partition(active_df, kernel, _GraphPartition.improved)
                )
            )
        return output_scratch.table(merge_updates(updates))


def _replicate_to_partitions(nodes: DataFrame) -> DataFrame:
    """Replicate each node to its own partition (`owned`) and every other one it has an edge to."""

    def partition_expr(pos: str) -> str:
        return f"""struct(
            shiftright({pos} div width div tile_height, level) AS part_row,
            shiftright({pos} % width div tile_width, level) AS part_col)"""

    endpoints = f"array_remove(array_append(links, pos), {NO_LINK}L)"
    linked_partitions = (
        f"array_distinct(transform({endpoints}, node -> {partition_expr('node')}))"
    )
    partitions = f"if(at_seam, {linked_partitions}, array({partition_expr('pos')}))"
    return nodes.selectExpr("*", f"inline({partitions})").selectExpr(
        "*", f"struct(part_row, part_col) = {partition_expr('pos')} AS owned"
    )


def _with_known_values(df: DataFrame, updates: DataFrame) -> DataFrame:
    """Append the computed values for each partition's nodes, as extra rows with null `links`."""
    values = _replicate_to_partitions(updates).select(*_PART_KEY, "pos", "value")
    return df.unionByName(values, allowMissingColumns=True)


class _GraphPartition:
    """One partition's rows as a graph, with the kernel run to local convergence."""

    def __init__(self, table: pa.Table, kernel: Kernel):
        updates = table.filter(pc.field("links").is_null())
        self._nodes = table.filter(pc.field("links").is_valid()).sort_by("pos")
        self._pos, owned, is_door, values = (
            self._nodes[name].to_numpy()
            for name in ("pos", "owned", "is_door", "value")
        )
        targets, costs = (
            pc.list_flatten(self._nodes[name]).to_numpy().reshape(-1, 4)
            for name in ("links", "costs")
        )
        target_idx = np.searchsorted(self._pos, targets).clip(max=len(self._pos) - 1)
        is_local = (self._pos[target_idx] == targets) & (
            owned[:, None] | owned[target_idx]
        )
        links = np.where(is_local, target_idx, NO_LINK)
        self._graph = Graph(links, np.where(is_local, costs, np.inf), owned, is_door)

        self._given = values.copy()
        update_idx = np.searchsorted(self._pos, updates["pos"].to_numpy())
        np.minimum.at(self._given, update_idx, updates["value"].to_numpy())
        self._values = kernel(self._graph, self._given)

    def reduced(self) -> pa.Table:
        """Return the partition's contracted graph."""
        keep_mask, graph = contract_graph(self._graph)
        return self._rows(graph, keep_mask, "level")

    def improved(self) -> pa.Table:
        """Return the nodes on the partition boundary whose values decreased in this pass."""
        return self._rows(
            self._graph, self._graph.is_rim & (self._values < self._given), "level"
        )

    def finished(self) -> pa.Table:
        """Return the owned tile boundary nodes, restored to their level before merging."""
        keep_mask = self._graph.owned & self._nodes["at_seam"].to_numpy()
        return self._rows(self._graph, keep_mask, "finer_level")

    def _rows(self, graph: Graph, kept: np.ndarray, level: str) -> pa.Table:
        metadata = {name: self._nodes[name].to_numpy() for name in (*TILING, "at_seam")}
        table = pa.Table.from_batches(
            [node_rows(metadata, self._pos, graph, self._values, kept)]
        )
        return table.append_column("level", self._nodes[level].filter(kept))


def _apply_per_partition(
    df: DataFrame, kernel: Kernel, get_result: Callable[[_GraphPartition], pa.Table]
) -> DataFrame:
    partitions = repartition_for_compute(df, *_PART_KEY).groupBy(_PART_KEY)
    return partitions.applyInArrow(
        lambda table: get_result(_GraphPartition(table, kernel)),
        f"{NODE_SCHEMA}, level int",
    )
