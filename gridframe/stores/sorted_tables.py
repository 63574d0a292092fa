"""Tables sorted by key, so that selective lookups read only a few Parquet pages."""

from collections.abc import Sequence
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from gridframe.sources.filesystem import list_committed_subfolders

_PAGE_ROWS = 1000
_MAX_LISTED_KEYS = 100_000
# Parquet checks every range against every page, so merge nearby keys into at most this many ranges.
_MAX_RANGES = 64


def create_sorted_writer(df: DataFrame, keys: Sequence[str]) -> DataFrameWriter:
    """Return a writer for range-partitioned, key-sorted output in small pages. Scans `df` twice."""
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS)


def overwrite_folder(writer: DataFrameWriter, folder: str) -> None:
    """Write Parquet over any previous attempt's output and add a `_SUCCESS` marker when done."""
    writer_with_marker = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer_with_marker.mode("overwrite").parquet(folder)


def build_pushdown_filter(keys_df: DataFrame) -> str:
    """Build a predicate for Parquet page skipping that matches every key in `keys_df`.

    Key columns must be non-null integers or timestamps. The predicate may also match other rows,
    and matches all rows if there are more than `_MAX_LISTED_KEYS` keys.
    """
    collected_keys = keys_df.limit(_MAX_LISTED_KEYS + 1).toArrow()
    if not 0 < len(collected_keys) <= _MAX_LISTED_KEYS:
        return "true" if len(collected_keys) else "false"
    conditions = []
    for name, dtype in keys_df.dtypes:
        values = np.sort(collected_keys[name].unique().cast("int64"))
        gaps = np.diff(values.view(np.uint64))
        split_indices = np.sort(np.argsort(gaps)[-(_MAX_RANGES - 1) :])
        format_literal = (
            "timestamp_micros({}L)" if dtype == "timestamp" else "{}L"
        ).format
        ranges = (
            f"{name} >= {format_literal(chunk[0])} AND {name} <= {format_literal(chunk[-1])}"
            for chunk in np.split(values, split_indices[gaps[split_indices] > 1] + 1)
        )
        conditions.append(f"({' OR '.join(ranges)})")
    return " AND ".join(conditions)


def build_repeated_key_filter(keys_df: DataFrame) -> str:
    """Deduplicate the keys and pass them to `build_pushdown_filter`.

    If the approximate distinct count is far above the limit, skip the shuffle and match all rows.
    """
    (n_keys,) = keys_df.selectExpr("approx_count_distinct(xxhash64(*))").first()
    return (
        build_pushdown_filter(keys_df.distinct())
        if n_keys <= 2 * _MAX_LISTED_KEYS
        else "true"
    )


def get_or_create_sorted_copy(
    df: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Return a key-sorted copy of a file-backed DataFrame, cached in `folder`.

    The copy is rebuilt only when the source files' paths, sizes or modification times change.
    """
    spark = df.sparkSession
    input_paths = df.inputFiles()
    if not input_paths:
        return df
    files = spark.read.format("binaryFile").load(
        [unquote(path) for path in input_paths]
    )
    (version,) = files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    if version not in list_committed_subfolders(spark, folder):
        overwrite_folder(create_sorted_writer(df, keys), f"{folder}/{version}")
    return spark.read.schema(df.schema).parquet(f"{folder}/{version}")
