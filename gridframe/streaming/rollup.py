"""Streaming jobs whose result for a group depends on all of the group's rows."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.sql import sql_list
from gridframe.operators.groups import HotKeys
from gridframe.runtime import materialize
from gridframe.stores.batch_tables import KeyedTable
from gridframe.stores.sorted_tables import build_pushdown_filter
from gridframe.streaming.job import StreamJob


class RollupJob(StreamJob):
    """Maintains one result row per group without holding a whole group in one state entry.

    `transform` reduces the stream to partial aggregates (*parts*), each covering a short range of
    a group's positions. Each batch upserts the changed partials, then the results of the affected
    groups. Partials are sorted by key, so only the pages containing those groups are read back.
    """

    group_key: ClassVar[list[str]]
    part_key: ClassVar[list[str]]
    part_schema: ClassVar[str]
    result_schema: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._parts = KeyedTable(
            spark, f"{folder}/parts", self.part_schema, self.part_key
        )
        self._results = KeyedTable(
            spark, f"{folder}/results", self.result_schema, self.group_key
        )

    @abstractmethod
    def roll_up(self, partials: DataFrame) -> DataFrame:
        """Compute each group's result from its complete set of partial aggregates."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_partials = changed_partials = materialize(batch_df)
        self._parts.upsert(changed_partials, batch_id)
        # Skip the join for the first batch: it is often a full backlog and has no earlier partials.
        if batch_id > 0:
            affected_partials = self._parts_of(
                changed_partials.select(self.group_key).distinct(), batch_id
            )
        self._results.upsert(materialize(self.roll_up(affected_partials)), batch_id)

    def report(self) -> DataFrame:
        return self._results.read()

    def _parts_of(self, groups: DataFrame, batch_id: int) -> DataFrame:
        candidates = materialize(
            self._parts.read(batch_id + 1, build_pushdown_filter(groups))
        )
        return HotKeys.of(candidates, self.group_key).join(
            candidates, groups, sql_list(self.part_key)
        )
