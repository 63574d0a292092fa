"""Idempotent appends and upserts on plain Parquet, safe to retry after a failure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.runtime import create_local_dataframe
from gridframe.sources.filesystem import list_committed_subfolders
from gridframe.stores.sorted_tables import create_sorted_writer, overwrite_folder


class BatchTable:
    """A table partitioned by batch ID.

    Rewriting a batch overwrites its partition, and readers see only committed batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in order, optionally only those less than `before`."""
        names = list_committed_subfolders(self.spark, self.path)
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in names)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int, order: Sequence[str] = ()) -> None:
        """Write `df` as the given batch, sorted by the `order` columns if specified."""
        writer = create_sorted_writer(df, order) if order else df.write
        overwrite_folder(writer, f"{self.path}/batch={batch_id}")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (by default, all committed ones), including the `batch` column."""
        selected_ids = self.batches() if batch_ids is None else batch_ids
        schema = f"{self.schema}, batch bigint"
        if not selected_ids:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/batch={batch_id}" for batch_id in selected_ids)
        )


class KeyedTable:
    """A merge-on-read table with one current row per key. Upsert batch IDs must be consecutive.

    An upsert writes only the changed rows, sorted by key, and a read returns each key's latest row.
    Compaction is tiered: every `fan_in`-th batch compacts the batches since the previous multiple
    of `fan_in`, and likewise for each higher power of `fan_in`. Both rewrites per row and batches
    per read therefore grow logarithmically. Batch 0, often a full backfill, is never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fan_in: int = 8,
    ):
        self._log = BatchTable(spark, path, schema)
        self._keys = list(keys)
        self._fan_in = fan_in

    def next_batch(self) -> int:
        """Return the batch ID following the last committed upsert, or 0 if there is none."""
        return self._log.next_batch()

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must have one row per key. The input is evaluated twice."""
        ids_to_compact = [
            i for i in self._live_batches(batch_id) if i > self._base(batch_id)
        ]
        if ids_to_compact:
            existing_df = self._log.read(ids_to_compact)
            df = self._latest(
                existing_df.unionByName(df.selectExpr("*", f"{batch_id} AS batch"))
            )
        self._log.write(df, batch_id, order=self._keys)

    def read(self, before: int | None = None, key_filter: str = "true") -> DataFrame:
        """Read the current snapshot, or the snapshot just prior to batch `before`.

        `key_filter` is a key predicate, e.g. from `build_pushdown_filter`, used for page pruning.
        """
        batch_ids = self._live_batches(self.next_batch() if before is None else before)
        df = self._log.read(batch_ids).filter(key_filter)
        return self._latest(df) if len(batch_ids) > 1 else df.drop("batch")

    def _base(self, batch_id: int) -> int:
        """Return the ID of the latest earlier batch that is not compacted into `batch_id`."""
        span = 1
        while batch_id > 0 and batch_id % (span * self._fan_in) == 0:
            span *= self._fan_in
        return batch_id - span

    def _live_batches(self, before: int) -> list[int]:
        return (
            [*self._live_batches(self._base(before - 1) + 1), before - 1]
            if before
            else []
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_cols = sql_list(
            name for name in df.columns if name not in (*self._keys, "batch")
        )
        latest_df = df.groupBy(self._keys).agg(
            *aliased_columns(latest=f"max_by(struct({value_cols}), batch)")
        )
        return latest_df.select(*self._keys, "latest.*")
