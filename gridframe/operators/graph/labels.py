"""Label propagation: compute a value for every maze square from its neighbours' values."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridframe.functions.sql import sql_list
from gridframe.operators.graph.batch import TileBatch, tile_batches
from gridframe.operators.graph.kernels import Graph, Kernel, contract_graph
from gridframe.operators.graph.network import (
    NODE_SCHEMA,
    TILING,
    node_rows,
    compute_boundary_values,
)
from gridframe.operators.tiles import IS_SPLIT, TILE_KEY, Tiles
from gridframe.runtime import as_table, repartition_for_compute
from gridframe.sources.scratch import ScratchSpace

_SQUARE_SCHEMA = (
    "maze_id bigint, pos bigint, row_no bigint, col_no bigint, border int, role int"
)


@dataclass(frozen=True)
class Label:
    """An integer value computed for each square; infinity represents null.

    `start` returns the initial values and `kernel` propagates them over edges weighted by `costs`.
    `start` and `costs` may read earlier labels from `batch.labels`, including those of a square's
    neighbours. A label without a kernel keeps its initial values, and later labels must not read
    it from a neighbour.
    """

    name: str
    start: Callable[[TileBatch], np.ndarray]
    kernel: Kernel | None = None
    costs: Callable[[TileBatch], np.ndarray | float] = lambda batch: 1.0

    @property
    def seam_column(self) -> str:
        """Name of the column that holds this label's values along the tile's boundaries."""
        return f"{self.name}_on_seams"


def label_squares(tiles: Tiles, *labels: Label) -> DataFrame:
    """Return one row per square, with its position, border, role and one column per label."""
    tiles_df = tiles.rows
    if tiles.hot:
        split_df = _with_boundary_values(tiles_df.filter(IS_SPLIT), labels)
        tiles_df = tiles_df.filter(f"NOT {IS_SPLIT}").unionByName(
            split_df, allowMissingColumns=True
        )
    schema = sql_list([_SQUARE_SCHEMA, *(f"{label.name} bigint" for label in labels)])
    return tiles_df.mapInArrow(partial(_square_rows, labels), schema)


def _with_boundary_values(tiles: DataFrame, labels: Sequence[Label]) -> DataFrame:
    """Join boundary values onto each tile so that it can compute its labels independently."""
    prefixes = [
        labels[:n]
        for n, label in enumerate(labels, start=1)
        if label.kernel is not None
    ]
    with ScratchSpace(tiles.sparkSession) as scratch:
        for prefix in prefixes:
            nodes, label = (
                tiles.mapInArrow(partial(_contract_tiles, prefix), NODE_SCHEMA),
                prefix[-1],
            )
            boundary = compute_boundary_values(
                nodes, label.kernel, label.seam_column, scratch
            ).hint("merge")
            store = as_table if prefix is prefixes[-1] else scratch.table
            tiles = store(
                repartition_for_compute(
                    tiles.join(boundary, TILE_KEY, "left"), *TILE_KEY
                )
            )
            scratch.keep_only(tiles)
    return tiles


def _graph(batch: TileBatch, label: Label) -> Graph:
    """Build the label's graph. Halo squares lack some neighbours, so their costs are ignored."""
    return batch.graph(np.where(batch.owned[:, None], label.costs(batch), np.inf))


def _settle(batch: TileBatch, labels: Sequence[Label]) -> None:
    for label in labels:
        values = np.where(batch.owned, label.start(batch), np.inf)
        if label.seam_column in batch.tiles.column_names:
            boundary = batch.tiles[label.seam_column]
            pos, known_values = (
                field.to_numpy() for field in boundary.flatten().flatten()
            )
            values[batch.index_of(pc.list_parent_indices(boundary).to_numpy(), pos)] = (
                known_values
            )
        if label.kernel is not None:
            values = label.kernel(_graph(batch, label), values)
        batch.labels[label.name] = values


def _contract_tiles(
    labels: Sequence[Label], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the contracted tile graphs, with the last label's costs and provisional values."""
    for batch in tile_batches(batches):
        _settle(batch, labels)
        keep_mask, graph = contract_graph(_graph(batch, labels[-1]))
        metadata = {name: batch.of_tile(name) for name in TILING} | {
            "at_seam": graph.is_rim
        }
        yield node_rows(
            metadata, batch.pos, graph, batch.labels[labels[-1].name], keep_mask
        )


def _square_rows(
    labels: Sequence[Label], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in tile_batches(batches):
        _settle(batch, labels)
        columns = {
            "maze_id": batch.of_tile("maze_id"),
            "pos": batch.pos,
            "row_no": batch.row_no,
            "col_no": batch.col_no,
            "border": batch.border,
            "role": batch.role,
        }
        for name, values in batch.labels.items():
            missing = np.isinf(values)
            columns[name] = pa.array(
                np.where(missing, 0, values).astype(np.int64), mask=missing
            )
        yield pa.record_batch(columns).filter(batch.owned)
