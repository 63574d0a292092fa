"""Near-duplicate detection for saved mazes that differ in only a few squares.

If two mazes differ in at most k squares, and the squares are split round-robin into k + 1 bands,
at least one band is identical. Each band gives a blocking key (the `hand` column). Mazes sharing a
key are compared with the first of them, and those that match it are connected without pairwise
comparison. Only the unmatched mazes are compared with the rest, in tiles of bounded size that each
emit at most one edge per maze.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridframe.functions.sql import aliased_columns
from gridframe.operators import files as file_ops
from gridframe.operators.components import build_comparison_tiles, connected_components
from gridframe.operators.groups import with_salted_aggregates
from gridframe.runtime import as_table
from gridframe.sources.scratch import ScratchSpace

# Per-maze overhead on top of its squares. It limits the number of small mazes in a block.
_ROW_BYTES = 2048


def group_near_duplicates(
    files: DataFrame, max_different: int = 6, block_bytes: int = 2**22
) -> DataFrame:
    """Label each accepted file with the lowest `file_id` and the size of its near-duplicate group.

    Near duplicates have the same dimensions and differ in at most `max_different` squares and at
    most 10% of all squares. Groups are the connected components of this relation.
    """
    with ScratchSpace(files.sparkSession) as scratch:
        accepted = file_ops.validate_files(files).filter(file_ops.ACCEPTED)
        layout_hash = "sha2(concat(width, ':', body), 256) AS layout"
        hashed_files = scratch.table(
            accepted.selectExpr(
                "file_id", "maze_id", "width", "height", "body", layout_hash
            )
        )
        with_first_id = with_salted_aggregates(
            hashed_files.select("file_id", "layout"),
            ["layout"],
            "file_id",
            first="min(file_id)",
        )
        duplicates = scratch.table(
            with_first_id.filter("file_id != first").drop("layout")
        )
        keyed_files = _build_blocking_keys(
            hashed_files.join(duplicates, "file_id", "left_anti"), max_different
        )
        edges = _find_similarity_edges(scratch, keyed_files, block_bytes)
        roots = connected_components(edges.union(duplicates)).toDF("file_id", "root")
        grouped = hashed_files.join(roots, "file_id", "left").selectExpr(
            "file_id",
            "maze_id",
            "width",
            "height",
            "coalesce(root, file_id) AS group_id",
        )
        size_aggs = {"n_files": "count(*)", "n_mazes": "count(DISTINCT maze_id)"}
        return as_table(
            with_salted_aggregates(grouped, ["group_id"], "file_id", **size_aggs)
        )


def _build_blocking_keys(files: DataFrame, max_different: int) -> DataFrame:
    band_pattern = "concat('(?s).{', turn, '}(.).{', tolerance - turn, '}')"
    padded = "concat(body, repeat(' ', pmod(-length(body), tolerance + 1)))"
    band_hash = f"xxhash64(turn, regexp_replace({padded}, {band_pattern}, '$1'))"
    return (
        files.selectExpr(
            "*", f"int(least({max_different}, width * height div 10)) AS tolerance"
        )
        .selectExpr("*", "explode(sequence(0, tolerance)) AS turn")
        .selectExpr(
            "file_id",
            "tolerance",
            "body",
            f"struct(width, height, {band_hash}) AS hand",
        )
    )


def _find_similarity_edges(
    scratch: ScratchSpace, keyed_files: DataFrame, block_bytes: int
) -> DataFrame:
    key_matches = with_salted_aggregates(
        keyed_files,
        ["hand"],
        "file_id",
        having="n > 1",
        n="count(*)",
        first="min(struct(file_id, body))",
    )
    mismatch_flags = (
        "zip_with(split(body, ''), split(first.body, ''), (one, other) -> one != other)"
    )
    comparison_cols = aliased_columns(
        first_id="first.file_id",
        size=f"length(body) + {_ROW_BYTES}",
        is_loose=f"size(array_remove({mismatch_flags}, false)) > tolerance",
    )
    candidates = scratch.table(
        key_matches.select(*keyed_files.columns, *comparison_cols)
    )
    tiles = build_comparison_tiles(candidates, "hand", "file_id", block_bytes)
    collect_aggs = aliased_columns(
        saves="collect_list(struct(is_probe, file_id, binary(body) AS body))"
    )
    files_by_tile = tiles.groupBy("hand", "tile", "tolerance").agg(*collect_aggs)
    edges = files_by_tile.select("tolerance", "saves").mapInArrow(
        _compare_candidates, "one bigint, other bigint"
    )
    return edges.union(candidates.filter("NOT is_loose").select("file_id", "first_id"))


def _compare_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each maze to the representative of its connected component in the tile."""
    for batch in batches:
        src_ids, dst_ids = [], []
        for tile in batch.to_pylist():
            ids = np.array([record["file_id"] for record in tile["saves"]])
            bodies = np.array(
                [np.frombuffer(record["body"], np.uint8) for record in tile["saves"]]
            )
            labels = ids.copy()
            for probe in np.flatnonzero(
                [record["is_probe"] for record in tile["saves"]]
            ):
                is_match = (bodies != bodies[probe]).sum(axis=1) <= tile["tolerance"]
                labels[np.isin(labels, labels[is_match])] = labels[probe]
            src_ids.append(ids)
            dst_ids.append(labels)
        yield pa.record_batch(
            {"one": np.concatenate(src_ids), "other": np.concatenate(dst_ids)}
        )
