"""Write, list and read folders of individual files on the executors.

Spark has no writer for one named file per key, and its binary reader skips empty files and lists
each folder on a single node. These functions use Arrow's file systems instead, so a folder may be
on a shared mount, HDFS or an object store.
"""

import hashlib
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import lru_cache, partial, reduce
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from gridframe.functions.sql import sql_list
from gridframe.runtime import (
    as_table,
    repartition_for_compute,
    materialize,
    create_local_dataframe,
)
from gridframe.sources.filesystem import qualified_uri
from gridframe.sources.scratch import ScratchSpace

# Use a prime so that keys with a fixed stride still spread across all subfolders.
_ARCHIVE_SUBFOLDERS = 1021

# Concurrent file requests per task, to hide the latency of remote storage.
_MAX_CONCURRENT_REQUESTS = 8
_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 * 2**20
_LISTING_SCHEMA = "path string, file_name string, is_file boolean"


class _FileChunk(NamedTuple):
    """Concatenated consecutive rows of one file. The last chunk has file metadata in `receipt`."""

    key: int | str
    content: bytes
    n_rows: int
    receipt: dict | None


def write_files(
    rows: DataFrame,
    folder: str,
    key: str,
    name: str,
    order: Sequence[str] = (),
    render: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    kept: Sequence[str] = (),
    with_content: bool = False,
) -> DataFrame:
    """Write the `content` of each `key` to one file, overwriting any file with the same name.

    `name` is a SQL expression for the file's path relative to `folder`; a path that escapes the
    folder raises an error. If `order` is set, each file is streamed from multiple rows, so its size
    is not limited by memory, and the `is_last` column must mark its final row. `render` may derive
    `content` and `is_last` after the shuffle, provided that it preserves row order.

    Writes eagerly and returns each file's `key`, `file_name`, `n_bytes` and `sha256`, plus the
    `kept` columns of its last row. `with_content` adds its `n_rows` and full `content`.
    """
    sorted_df = render(
        repartition_for_compute(rows, key).sortWithinPartitions(key, *order)
    )
    metadata_cols = [key, f"{name} AS file_name", *kept]
    chunks_df = sorted_df.selectExpr(
        f"{key} AS key",
        "binary(content)",
        f"if({'is_last' if order else 'true'}, struct({sql_list(metadata_cols)}), NULL) AS receipt",
    )
    content_cols = ["0L AS n_rows", "X'' AS content"] if with_content else []
    stats_cols = ["0L AS n_bytes", "'' AS sha256"]
    schema = sorted_df.selectExpr(
        *metadata_cols[:2], *stats_cols, *kept, *content_cols
    ).schema
    uri = qualified_uri(rows.sparkSession, folder)
    write = partial(_write_partition, uri, to_arrow_schema(schema))
    return materialize(chunks_df.mapInArrow(write, schema))


def unpack_to_folder(archive_df: DataFrame, folder: str, key: str, suffix: str) -> None:
    """Write `content` to one file per integer `key`, bucketed by subfolder for parallel listing."""
    name_expr = f"concat(pmod({key}, {_ARCHIVE_SUBFOLDERS}), '/', {key}, '{suffix}')"
    write_files(archive_df.select(key, "content").distinct(), folder, key, name_expr)


def read_numbered_files(
    manifest_df: DataFrame, folder: str, key: str, suffix: str
) -> DataFrame:
    """Inner join `manifest_df` to the `<key><suffix>` files under `folder`, adding `content`."""
    key_expr = f"try_cast(left(file_name, length(file_name) - {len(suffix)}) AS bigint)"
    files_df = list_files(manifest_df.sparkSession, folder).where(
        col("file_name").endswith(suffix)
    )
    paths_df = files_df.selectExpr(f"{key_expr} AS {key}", "path").hint("merge")
    return read_files(manifest_df.join(paths_df, key), folder).drop("path")


def read_folder(spark: SparkSession, folder: str, hidden: bool = False) -> DataFrame:
    """Return the `path`, `file_name` and binary `content` of each file found by `list_files`."""
    return read_files(list_files(spark, folder, hidden), folder)


def list_files(spark: SparkSession, folder: str, hidden: bool = False) -> DataFrame:
    """Recursively list the `path` and `file_name` of the files under `folder` at call time.

    The traversal is breadth-first, and each level's folders are redistributed across tasks.
    Files whose names start with a dot or an underscore are excluded unless `hidden` is true.
    """
    list_level = partial(_list_level, qualified_uri(spark, folder))
    folders_df = create_local_dataframe(spark, [("",)], "path string")
    level_dfs = []
    with ScratchSpace(spark) as scratch:
        while not folders_df.isEmpty():
            partitioned_df = (
                repartition_for_compute(folders_df, "path") if level_dfs else folders_df
            )
            level_dfs.append(
                scratch.table(partitioned_df.mapInArrow(list_level, _LISTING_SCHEMA))
            )
            folders_df = (
                level_dfs[-1]
                .where("NOT is_file")
                .selectExpr("concat(path, '/') AS path")
            )
        files_df = as_table(
            reduce(DataFrame.union, level_dfs).where("is_file").drop("is_file")
        )
    return files_df if hidden else files_df.where("NOT file_name RLIKE '^[._]'")


def read_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Add the binary `content` of each `path`, which is relative to `folder`."""
    read = partial(_read_partition, qualified_uri(files_df.sparkSession, folder))
    schema = files_df.selectExpr("*", "binary(NULL) AS content").schema
    return repartition_for_compute(files_df, "path").mapInArrow(read, schema)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a `qualified_uri`, for use on executors."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def write_atomically(
    filesystem: FileSystem,
    parent: str,
    chunks: Iterable[bytes],
    get_name: Callable[[str], str],
) -> tuple[int, str]:
    """Write a hidden temporary file and rename it, so the target never holds a partial file.

    `get_name` maps the file's SHA-256 digest to its name. Returns the size in bytes and the digest.
    """
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    size, digest = 0, hashlib.sha256()
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                size += stream.write(chunk)
                digest.update(chunk)
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{parent}/{get_name(digest.hexdigest())}")
    return size, digest.hexdigest()


def _write_partition(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(uri)
    ensure_folder = lru_cache(_BATCH_ROWS)(filesystem.create_dir)

    def write(chunks: Iterable[_FileChunk]) -> dict:
        metadata, parts = {"n_rows": 0}, []

        def iter_bytes() -> Iterator[bytes]:
            for chunk in chunks:
                metadata.update(
                    chunk.receipt or {}, n_rows=metadata["n_rows"] + chunk.n_rows
                )
                if "content" in schema.names:
                    parts.append(chunk.content)
                yield chunk.content
            # A task that is being killed sees a normal end of input, so check for truncation.
            if "file_name" not in metadata:
                raise EOFError("The rows of a file ended before its last one")
            *parents, _ = segments = metadata["file_name"].split("/")
            if {"", ".", ".."} & {*segments}:
                raise ValueError(
                    f"{metadata['file_name']!r} is no plain path within the folder"
                )
            ensure_folder("/".join([root, *parents]))

        ensure_folder(root)
        size, digest = write_atomically(
            filesystem, root, iter_bytes(), lambda _: metadata["file_name"]
        )
        return metadata | {
            "n_bytes": size,
            "sha256": digest,
            "content": b"".join(parts),
        }

    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        futures, batch_bytes = [], 0
        for _, chunks in groupby(_iter_file_chunks(batches), attrgetter("key")):
            first = next(chunks)
            # Single-chunk files are written asynchronously while the next files are read.
            futures.append(
                pool.submit(write, [first] if first.receipt else chain([first], chunks))
            )
            batch_bytes += (
                len(first.content) if first.receipt else futures[-1].result()["n_bytes"]
            )
            if len(futures) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(
                    [future.result() for future in futures], schema
                )
                futures, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(
            [future.result() for future in futures], schema
        )


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_FileChunk]:
    for batch in batches:
        keys = pc.run_end_encode(batch["key"])
        contents = pa.ListArray.from_arrays(
            [0, *keys.run_ends.to_pylist()], batch["content"]
        )
        concatenated = pc.binary_join(contents, pa.scalar(b"", batch["content"].type))
        metadata = batch["receipt"].take(pc.subtract(keys.run_ends, 1))
        columns = (keys.values, concatenated, contents.value_lengths(), metadata)
        yield from map(_FileChunk, *(column.to_pylist() for column in columns))


def _list_entries(filesystem: FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield `(name, is_file)` for each file and subfolder directly in `folder`."""
    if isinstance(filesystem, LocalFileSystem):
        # Arrow loads the whole listing into memory, whereas a mount can be scanned lazily.
        with suppress(FileNotFoundError), os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir():
                    yield entry.name, entry.is_file()
    else:
        for info in filesystem.get_file_info(
            FileSelector(folder, allow_not_found=True)
        ):
            if info.type in (FileType.File, FileType.Directory):
                yield info.base_name, info.is_file


def _list_level(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(uri)
    entries = (
        {"path": path + name, "file_name": name, "is_file": is_file}
        for batch in batches
        for path in batch["path"].to_pylist()
        for name, is_file in _list_entries(filesystem, f"{root}/{path}")
    )
    for entry_batch in batched(entries, _BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(entry_batch)


def _read_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(uri)

    def read(path: str) -> bytes:
        with filesystem.open_input_file(f"{root}/{path}") as file:
            return file.read()

    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        for batch in batches:
            path_groups = batched(batch["path"].to_pylist(), _MAX_CONCURRENT_REQUESTS)
            fetched = (
                content for paths in path_groups for content in pool.map(read, paths)
            )
            contents, batch_bytes = [], 0
            for n_read, content in enumerate(fetched, start=1):
                contents.append(content)
                batch_bytes += len(content)
                if batch_bytes >= _BATCH_BYTES or n_read == batch.num_rows:
                    rows = batch.slice(n_read - len(contents), len(contents))
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, batch_bytes = [], 0
