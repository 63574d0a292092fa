"""Incremental ingestion of maze files that arrive in one drop per UTC day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from gridframe.functions.sql import floor_to, aliased_columns
from gridframe.operators import files as file_ops
from gridframe.runtime import materialize, create_local_dataframe
from gridframe.stores.batch_tables import BatchTable

_DAY_MICROS = 24 * 60 * 60 * 10**6
_DAY_NUMBER = (
    f"int({floor_to('unix_micros(modified_at)', _DAY_MICROS)} div {_DAY_MICROS})"
)
_DELIVERY_KEY = ["drop_day", "delivery"]


class DailyIngest:
    """Loads each file exactly once, even across job restarts.

    A *delivery* is the set of a day's files ingested in one run. Delivery 0 is the initial drop,
    and late-arriving files for a completed day form the next delivery. Files are recorded in the
    ledger only after the delivery's squares and quarantine records are both written. Until then,
    a retry reprocesses the delivery and overwrites its partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._ledger = BatchTable(
            spark,
            f"{folder}/finished_drops",
            "drop_day date, delivery int, file_id bigint",
        )

    def pending(self, files: DataFrame) -> dict[int, int]:
        """Map each epoch day with unprocessed files to its next delivery number."""
        ledger_by_day = self._ledger.read().groupBy(
            *aliased_columns(day="unix_date(drop_day)")
        )
        next_deliveries = ledger_by_day.agg(
            *aliased_columns(delivery="max(delivery) + 1")
        )
        days = self._unfinished(files).selectExpr(f"{_DAY_NUMBER} AS day").distinct()
        return dict(
            sorted(days.join(next_deliveries, "day", "left").fillna(0).collect())
        )

    def run(self, files: DataFrame, share: float = 1) -> int:
        """Ingest the oldest fraction `share` of pending days (at least one); return the day count."""
        pending = self.pending(files)
        days = list(pending)[: max(1, int(share * len(pending)))]
        if not days:
            return 0

        # A simple range predicate can be pushed down, so the scan skips other days' files.
        files_in_range = files.filter(
            f"""modified_at >= timestamp_micros({days[0] * _DAY_MICROS})
            AND modified_at < timestamp_micros({(days[-1] + 1) * _DAY_MICROS})"""
        )
        next_deliveries = create_local_dataframe(
            self._spark, list(pending.items()), "day int, delivery int"
        )
        candidates = files_in_range.selectExpr("*", f"{_DAY_NUMBER} AS day").join(
            broadcast(next_deliveries), "day"
        )
        new_files = self._unfinished(file_ops.validate_files(candidates))
        validated = materialize(
            new_files.selectExpr("*", "date_from_unix_date(day) AS drop_day")
        )
        squares = file_ops.explode_squares(
            validated.filter(file_ops.ACCEPTED), divided_by=_DELIVERY_KEY
        )
        self._replace_deliveries(squares, "squares")
        rejected = file_ops.get_rejected_files(validated, *_DELIVERY_KEY).hint(
            "rebalance", "drop_day"
        )
        self._replace_deliveries(rejected, "quarantine")
        self._ledger.write(
            validated.select(*_DELIVERY_KEY, "file_id"), self._ledger.next_batch()
        )
        return len(days)

    def report(self) -> DataFrame:
        """Return daily file and square counts from the stored tables, for committed deliveries."""
        squares = self._read("squares", file_ops.SQUARES_SCHEMA).groupBy(_DELIVERY_KEY)
        accepted_counts = squares.agg(
            *aliased_columns(n_accepted="count_if(pos = 0)", n_squares="count(*)")
        )
        quarantine = self._read("quarantine", file_ops.REJECTED_SCHEMA).groupBy(
            _DELIVERY_KEY
        )
        count_aggs = {
            name: f"sum({name})" for name in ("n_accepted", "n_rejected", "n_squares")
        }
        return (
            self._ledger.read()
            .select(_DELIVERY_KEY)
            .distinct()
            .join(accepted_counts, _DELIVERY_KEY, "left")
            .join(
                quarantine.agg(*aliased_columns(n_rejected="count(*)")),
                _DELIVERY_KEY,
                "left",
            )
            .fillna(0)
            .groupBy("drop_day")
            .agg(*aliased_columns(n_files="sum(n_accepted + n_rejected)", **count_aggs))
        )

    def _unfinished(self, files: DataFrame) -> DataFrame:
        return files.join(self._ledger.read(), "file_id", "left_anti")

    def _replace_deliveries(self, df: DataFrame, table: str) -> None:
        writer = df.write.partitionBy(_DELIVERY_KEY).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(f"{self._folder}/{table}")

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [f"{self._folder}/{table}"] if self._ledger.batches() else []
        return self._spark.read.schema(
            f"{schema}, drop_day date, delivery int"
        ).parquet(*paths)
