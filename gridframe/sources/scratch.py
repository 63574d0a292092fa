"""Temporary tables for intermediate results, scoped to a single processing step."""

from types import TracebackType
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gridframe.runtime import resolve_output_folder
from gridframe.sources.filesystem import resolve_hadoop_path


class ScratchSpace:
    """Context manager that writes temporary tables to shared storage and deletes them on exit.

    It deletes only the folders it created. Any result used after the `with` block must first be
    persisted with `as_table`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[str, DataFrame | None] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self.keep_only()

    def table(self, df: DataFrame) -> DataFrame:
        """Write `df` to a temporary Parquet table and read it back, truncating the lineage."""
        folder = resolve_output_folder(self._spark, None)
        self._tables[folder] = None
        df.write.parquet(folder)
        self._tables[folder] = stored_df = self._spark.read.schema(df.schema).parquet(
            folder
        )
        return stored_df

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all temporary tables created so far, except those in `retained_dfs`."""
        for folder, stored_df in list(self._tables.items()):
            if not any(stored_df is df for df in retained_dfs):
                filesystem, path = resolve_hadoop_path(self._spark, folder)
                filesystem.delete(path, True)
                del self._tables[folder]
