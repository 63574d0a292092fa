"""A persistent table of squares with one current layout per maze."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.sql import aliased_columns
from gridframe.functions.squares import CHECKSUM
from gridframe.operators import files as file_ops
from gridframe.operators.groups import HotKeys
from gridframe.operators.packing import pack_cells, unpack_squares
from gridframe.operators.validation import IS_VALID, MAZE_KEY, validate_digest
from gridframe.runtime import materialize
from gridframe.stores.batch_tables import BatchTable, KeyedTable

_CURRENT_VERSIONS_SCHEMA = """
    maze_id bigint, modified_at timestamp, file_id bigint, seeded boolean, stored_in bigint"""
_UPSERT_OUTCOME = (
    "CASE WHEN file_id IS NULL THEN 'KEPT' WHEN seeded THEN 'REPLACED' ELSE 'ADDED' END"
)


class MazeStore:
    """Upserts mazes: a newer accepted file replaces all of a maze's squares; others are ignored.

    A merge writes only the changed mazes: first their squares, then the `heads` rows that point
    to each maze's current batch. The second write commits the first, so a failure between the
    two leaves the visible state unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._squares = BatchTable(spark, f"{folder}/squares", file_ops.SQUARES_SCHEMA)
        self._heads = KeyedTable(
            spark, f"{folder}/heads", _CURRENT_VERSIONS_SCHEMA, MAZE_KEY
        )

    def seed(self, cells: DataFrame) -> None:
        """Initialize the store with the valid mazes in `cells`. No-op if it already has a commit."""
        if self._heads.next_batch() > 0:
            return
        packed, hot_keys = pack_cells(cells)
        valid_mazes = materialize(
            validate_digest(packed, hot_keys).filter(IS_VALID).select(MAZE_KEY)
        )
        null_file_id = "bigint(NULL) AS file_id"
        null_modified_at = "timestamp_micros(NULL) AS modified_at"
        self._commit(
            unpack_squares(packed, valid_mazes, hot_keys).selectExpr(null_file_id, "*"),
            valid_mazes.selectExpr(
                "*", null_modified_at, null_file_id, "true AS seeded"
            ),
        )

    def merge(self, files: DataFrame) -> int:
        """Upsert a delivery of maze files and return the number of mazes added or replaced."""
        current_versions = self._heads.read().selectExpr(
            "maze_id", "seeded", "struct(modified_at, file_id) AS in_force"
        )
        updates = materialize(
            file_ops.get_latest_accepted(files)
            .join(current_versions, MAZE_KEY, "left")
            .filter(
                "in_force.file_id IS NULL OR struct(modified_at, file_id) > in_force"
            )
        )
        n_changed = updates.count()
        if n_changed:
            self._commit(
                file_ops.explode_squares(updates),
                updates.selectExpr(
                    "maze_id", "modified_at", "file_id", "seeded IS TRUE AS seeded"
                ),
            )
        return n_changed

    def compact(self) -> None:
        """Rewrite the current squares as one batch so later reads skip superseded versions."""
        self._commit(self.squares(), self._heads.read().drop("stored_in"))

    def squares(self) -> DataFrame:
        """Return the current squares with their source `file_id`, if any."""
        stored = self._stored_squares()
        current_versions = self._heads.read().select("maze_id", "stored_in")
        joined = HotKeys.of(stored, MAZE_KEY).join(
            stored, current_versions, spread_by="pos"
        )
        return joined.filter("batch = stored_in").drop("batch", "stored_in")

    def report(self) -> DataFrame:
        """Return each maze's current file, upsert outcome, square count and checksum."""
        version_stats = (
            self._stored_squares()
            .groupBy("maze_id", *aliased_columns(stored_in="batch"))
            .agg(*aliased_columns(n_squares="count(*)", checksum=CHECKSUM))
        )
        return version_stats.join(
            self._heads.read(), ["maze_id", "stored_in"]
        ).selectExpr(
            "maze_id",
            "file_id",
            f"{_UPSERT_OUTCOME} AS outcome",
            "n_squares",
            "checksum",
        )

    def _stored_squares(self) -> DataFrame:
        """Read all maze versions, starting at the oldest batch that contains a current version."""
        (min_batch_id,) = (
            self._heads.read().selectExpr("coalesce(min(stored_in), 0)").first()
        )
        return self._squares.read(
            [
                batch_id
                for batch_id in self._squares.batches()
                if batch_id >= min_batch_id
            ]
        )

    def _commit(self, squares: DataFrame, versions: DataFrame) -> None:
        batch_id = self._heads.next_batch()
        self._squares.write(squares, batch_id)
        self._heads.upsert(
            versions.selectExpr("*", f"{batch_id}L AS stored_in"), batch_id
        )
