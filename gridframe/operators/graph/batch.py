"""Batches of tiles stored as flat NumPy arrays with one entry per square."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridframe.functions.squares import OPPOSITE_SIDE, STEPS, Role
from gridframe.operators.graph.kernels import NO_LINK, Graph

# A packed square is one byte, but needs up to this many for links, costs, labels and result rows.
_BYTES_PER_SQUARE = 512
# Batch memory budget per executor core. A batch can exceed it by at most one tile.
_BATCH_BYTES = 24 * 2**20

# If this column is present, all neighbours are connected and walls can only increase edge costs.
THROUGH_WALLS = "through_walls"


class TileBatch:
    """Tiles concatenated into flat arrays to vectorize over thousands of small mazes."""

    def __init__(self, tiles: pa.RecordBatch):
        bodies = tiles["body"].to_pylist()
        codes = np.frombuffer("".join(bodies).encode("ascii"), np.uint8).astype(
            np.int32
        )
        self.tiles = tiles
        self._sizes = np.array([len(body) for body in bodies])
        self._starts = np.cumsum(self._sizes) - self._sizes

        index = np.arange(len(codes))
        n_cols = self.of_tile("n_cols")
        n_rows = np.repeat(self._sizes, self._sizes) // n_cols
        row, col = np.divmod(index - np.repeat(self._starts, self._sizes), n_cols)
        self.row_no, self.col_no = row + self.of_tile("top"), col + self.of_tile("left")
        self.pos = self.row_no * self.of_tile("width") + self.col_no
        self.role, self.border = np.divmod(codes, 16)
        self.is_door = (self.role == Role.ENTRANCE) | (self.role == Role.EXIT)
        self.owned = (
            self.row_no // self.of_tile("tile_height") == self.of_tile("tile_row")
        ) & (self.col_no // self.of_tile("tile_width") == self.of_tile("tile_col"))
        self.labels: dict[str, np.ndarray] = {}

        self.links = np.empty((len(codes), len(STEPS)), np.int64)
        wall_bits = (
            np.zeros_like(codes) if THROUGH_WALLS in tiles.column_names else codes
        )
        for side_index, (side, (row_offset, col_offset)) in enumerate(STEPS.items()):
            to_row = row + row_offset
            to_col = col + col_offset
            in_bounds = (
                (to_row >= 0) & (to_row < n_rows) & (to_col >= 0) & (to_col < n_cols)
            )
            neighbour = np.where(
                in_bounds, index + row_offset * n_cols + col_offset, NO_LINK
            )
            is_open = (
                (wall_bits & side) | (wall_bits[neighbour] & OPPOSITE_SIDE[side])
            ) == 0
            has_owned_endpoint = self.owned | self.owned[neighbour]
            self.links[:, side_index] = np.where(
                is_open & has_owned_endpoint, neighbour, NO_LINK
            )
        self.is_open = self.links != NO_LINK

    def of_tile(self, column: str) -> np.ndarray:
        """Expand a tile-level column to one value per square."""
        return np.repeat(self.tiles[column].to_numpy(), self._sizes)

    def beyond(self, values: np.ndarray, fill_value: float | bool) -> np.ndarray:
        """Return the neighbour's value for each square and side, or `fill_value` if not linked."""
        return np.append(values, fill_value)[self.links]

    def graph(self, costs: np.ndarray | float) -> Graph:
        """Build a graph with squares as nodes and passages as edges weighted by `costs`."""
        return Graph(
            self.links, np.where(self.is_open, costs, np.inf), self.owned, self.is_door
        )

    def index_of(self, tile_index: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Convert tile indices and maze positions to flat array indices."""
        width, top, left, n_cols = (
            self.tiles[name].to_numpy()[tile_index]
            for name in ("width", "top", "left", "n_cols")
        )
        return (
            self._starts[tile_index]
            + (pos // width - top) * n_cols
            + pos % width
            - left
        )


def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TileBatch]:
    """Split a task's Arrow batches into tile batches by estimated unpacked memory usage."""
    for tiles in batches:
        cumulative_squares = np.cumsum(
            pc.binary_length(tiles["body"]).to_numpy(), dtype=np.int64
        )
        _, offsets, counts = np.unique(
            cumulative_squares * _BYTES_PER_SQUARE // _BATCH_BYTES,
            return_index=True,
            return_counts=True,
        )
        for offset, count in zip(offsets, counts, strict=True):
            yield TileBatch(tiles.slice(offset, count))
        # Workers are reused across tasks and would otherwise retain their largest tile's memory.
        pa.default_memory_pool().release_unused()
