"""Helpers for Spark session configuration, partitioning, checkpointing and concurrent actions."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_GROUP_ROWS = "spark.gridframe.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 512 * 512
ROWS_PER_TASK = "spark.gridframe.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2**19

_TABLE_BYTES_PER_TASK = 8 * 2**20

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs also run unchanged on a user-provided session."""
    builder = SparkSession.builder.appName("gridframe")
    if master is not None:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The jobs share many stages; the default of 100 would cause repeated recompilation.
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task; larger groups are split."""
    return _get_positive_setting(spark, MAX_GROUP_ROWS, DEFAULT_MAX_GROUP_ROWS)


def _get_positive_setting(spark: SparkSession, name: str, default: int) -> int:
    limit = int(spark.conf.get(name, str(default)))
    if limit < 1:
        raise ValueError(f"{name} must be positive, not {limit}")
    return limit


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    return int(initial_count or spark.conf.get("spark.sql.shuffle.partitions"))


def get_table_bytes(rows: DataFrame) -> int:
    """Return the stored size of the source tables of `rows`. PySpark has no public API for this."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate a partition count for small but expensive rows, such as packed mazes or file names.

    By default, Spark would coalesce them into a few partitions based on size. Use one per core,
    and more as the source tables grow, capped at the session's shuffle partition count.
    """
    spark = rows.sparkSession
    target = max(
        spark.sparkContext.defaultParallelism,
        get_table_bytes(rows) // _TABLE_BYTES_PER_TASK,
    )
    return min(target, get_shuffle_partitions(spark))


def repartition_for_compute(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition small but expensive rows by `keys`, using `estimate_partition_count`."""
    return rows.repartition(estimate_partition_count(rows), *keys)


def repartition_by_row_count(rows: DataFrame, *keys: str) -> DataFrame:
    """Count `rows` and repartition by `keys`, targeting at most `ROWS_PER_TASK` rows per task.

    Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition
    count. For narrow rows that are sorted and expanded, this can put gigabytes in one task.
    Inputs that need no more than one task per core are returned unchanged.
    """
    spark = rows.sparkSession
    limit = _get_positive_setting(spark, ROWS_PER_TASK, DEFAULT_ROWS_PER_TASK)
    n_partitions = math.ceil(rows.count() / limit)
    if n_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return rows
    return rows.repartition(n_partitions, *keys)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors share and which survives executor loss.

    It must be configured on a cluster. Only a local session falls back to a temporary folder,
    which is deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gridframe-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a unique path inside the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/gridframe-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Use instead of `materialize` for iterative joins.

    A checkpoint retains Spark's size estimate, and every join multiplies estimates. After several
    iterations the estimate has millions of digits and planning stalls. Parquet reports actual size.
    """
    path = resolve_output_folder(rows.sparkSession, None)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to keep the cluster utilized."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
