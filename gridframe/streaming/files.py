"""Streaming jobs that process maze files."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.operators import files
from gridframe.operators.validation import MAZE_KEY
from gridframe.runtime import materialize, run_concurrently
from gridframe.stores.batch_tables import BatchTable, KeyedTable
from gridframe.stores.sorted_tables import build_pushdown_filter
from gridframe.streaming.job import StreamJob
from gridframe.streaming.rollup import RollupJob


class FileIngest(StreamJob):
    """Appends accepted files' squares, quarantines rejected files and reports totals by status.

    Files are deduplicated across batches against a ledger of processed files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.squares = BatchTable(spark, f"{folder}/squares", files.SQUARES_SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", files.REJECTED_SCHEMA
        )
        ledger_schema = (
            "file_id bigint, status string, n_bytes bigint, n_squares bigint"
        )
        self._ledger = KeyedTable(spark, f"{folder}/ledger", ledger_schema, ["file_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = materialize(files.validate_files(batch_df))
        processed = self._ledger.read(
            batch_id, build_pushdown_filter(validated.select("file_id"))
        )
        new_files = (
            materialize(validated.join(processed, "file_id", "left_anti"))
            if batch_id
            else validated
        )
        outputs = {
            self.squares: files.explode_squares(new_files.filter(files.ACCEPTED)),
            self.quarantine: files.get_rejected_files(new_files),
        }
        run_concurrently(
            self.spark, lambda table: table.write(outputs[table], batch_id), outputs
        )
        self._ledger.upsert(
            new_files.select("file_id", "status", "n_bytes", "n_squares"), batch_id
        )

    def report(self) -> DataFrame:
        status_aggs = aliased_columns(
            n_files="count(*)",
            n_bytes="sum(n_bytes)",
            n_squares=f"sum(if({files.ACCEPTED}, n_squares, 0))",
        )
        return self._ledger.read().groupBy("status").agg(*status_aggs)


class CurrentMazes(RollupJob):
    """Tracks the latest accepted file and the number of accepted files for each maze."""

    group_key = MAZE_KEY
    part_key = [*MAZE_KEY, "file_id"]
    part_schema = """
        maze_id bigint, file_id bigint, modified_at timestamp, width bigint, height bigint,
        accepted boolean"""
    result_schema = """
        maze_id bigint, file_id bigint, modified_at timestamp, width bigint, height bigint,
        n_saves bigint"""

    def transform(self, stream: DataFrame) -> DataFrame:
        metadata_aggs = {
            name: f"max({name})" for name in ("modified_at", "width", "height")
        }
        by_file = files.decode(stream).groupBy(self.part_key)
        return by_file.agg(
            *aliased_columns(**metadata_aggs, accepted=f"bool_or({files.ACCEPTED})")
        )

    def roll_up(self, partials: DataFrame) -> DataFrame:
        latest_file_expr = f"max(struct({sql_list(files.SAVE_ORDER)}, width, height))"
        return (
            partials.filter("accepted")
            .groupBy(self.group_key)
            .agg(*aliased_columns(newest=latest_file_expr, n_saves="count(*)"))
            .select("maze_id", "newest.*", "n_saves")
        )
