"""Text blocks backed by flat byte arrays, and helpers to process DataFrame columns as blocks."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    shiftleft,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from gridframe.operators.groups import MAX_BROADCAST_ROWS

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 2**18

_MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_MAX_BATCH_BYTES = 2**22

Columns = Mapping[str, np.ndarray | pa.Array | list]


@dataclass(frozen=True)
class Spans:
    """Non-empty byte ranges of `data`, such as words. `offsets[i]` indexes text i's first span."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, n_chunks) << 3
        excess_bytes = np.maximum(
            chunk_offsets + 8 - np.repeat(lengths, n_chunks), 0
        ).astype(np.uint64)
        chunks = sliding_uint64(self.data)[
            np.repeat(self.starts, n_chunks) + chunk_offsets
        ]
        terms = mix64(
            (chunks << (excess_bytes << 3))
            + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA
        )
        return mix64(
            np.add.reduceat(terms, sizes_to_offsets(n_chunks)[:-1])
            + lengths.astype(np.uint64)
        )

    def to_arrow(self) -> pa.Array:
        """Return the spans as an Arrow binary array. Spans must not overlap."""
        bounds = np.column_stack((self.starts, self.ends)).ravel()
        spans_and_gaps = Texts(self.data, np.append(bounds, len(self.data))).to_arrow()
        return spans_and_gaps.take(np.arange(0, len(bounds), 2))


@dataclass(frozen=True)
class Texts:
    """A block of texts stored as concatenated UTF-8 bytes. Text i starts at `offsets[i]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column. Nulls become empty texts."""
        values = column.cast(pa.large_binary())
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if values.null_count:
            values = values.fill_null(b"")
        _, offset_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The size of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def strings(self) -> list[str]:
        """Decode the texts, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in self.to_arrow().to_pylist()]

    def lowered(self) -> "Texts":
        """Return the texts with only ASCII letters lowercased."""
        is_upper = self.data - ord("A") < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def spans_where(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes within each text where `mask` is true."""
        starts, ends = find_runs(mask, self.offsets)
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def in_word(self) -> np.ndarray:
        """Return a mask of non-whitespace bytes (not space, or tab through carriage return)."""
        return (self.data != ord(" ")) & (self.data - ord("\t") >= 5)

    def words(self) -> Spans:
        """Split the texts into words on ASCII whitespace."""
        return self.spans_where(self.in_word())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=1)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, zero-padding past the end."""
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[step : step + len(hashes)]
    return mix64(combined)


def split_into_blocks(
    sizes: np.ndarray, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split rows of the given sizes into blocks that exceed `block_bytes` by at most one row."""
    block_starts = np.flatnonzero(
        changes(sizes_to_offsets(sizes + 1)[:-1] // block_bytes)
    )
    return (slice(*bounds) for bounds in pairwise([*block_starts.tolist(), len(sizes)]))


def text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield a partition's rows in small blocks, each with a view of its `text` column."""
    for batch in batches:
        for block in split_into_blocks(Texts.of(batch["text"]).sizes, block_bytes):
            yield batch[block], Texts.of(batch["text"][block])
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default allows 64 MiB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_MAX_BATCH_BYTES, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES, _DEFAULT_MAX_BATCH_BYTES)


def _release_memory() -> None:
    """Release unused memory to the OS from Arrow's pool and the C heap that NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_text_metrics(
    docs: DataFrame,
    compute_metrics: Callable[[Texts], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns returned by `compute_metrics` for each block of `text`.

    Only the `text` column is sent to Python, and no shuffle is needed.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    _limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf(spark_schema)
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = (pa.record_batch({"text": batch}) for batch in batches)
        for _, texts in text_blocks(record_batches, block_bytes):
            yield pa.record_batch(
                dict(compute_metrics(texts)), arrow_schema
            ).to_struct_array()
        _release_memory()

    # The `inline` generator ensures the UDF runs only once, even if a later filter uses its result.
    return docs.drop(*spark_schema.names).select(
        "*", inline(F.array(metrics_udf("text")))
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields named columns convertible to `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    _limit_arrow_batch_size(df.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(dict(columns), arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(map_partition, schema)


def text_key() -> Column:
    """Return a non-null bigint key for joining results back to their documents.

    Distinct ids below 2**40 never collide. The high bits hold a hash of the text, which
    distinguishes rows with duplicate or null ids.
    """
    text_hash = xxhash64("text")
    id_key = col("doc_id").cast("bigint").bitwiseXOR(shiftleft(text_hash, 40))
    return coalesce(id_key, text_hash)


def join_results_by_key(docs: DataFrame, results: DataFrame, array: str) -> DataFrame:
    """Left join `results` to `docs`, matching `key` to each document's `text_key`.

    If `results` has few rows and `array` elements, it is broadcast to avoid shuffling the texts.
    """
    result_columns = [name for name in results.columns if name != "key"]
    keyed_docs = docs.drop(*result_columns).withColumn("_text_key", text_key())
    keyed_results = results.withColumnRenamed("key", "_text_key")
    if (results.agg(F.sum(size(array) + 1)).first()[0] or 0) <= MAX_BROADCAST_ROWS:
        keyed_results = broadcast(keyed_results)
    return keyed_docs.join(keyed_results, "_text_key", "left").drop("_text_key")
