"""Exact substring deduplication across a whole corpus.

A *window* is a substring of `min_length` bytes. A suffix array of the full corpus would not fit on
one machine, so equal windows are co-located in small shards that are indexed independently:

1. Each window is keyed by its *anchor* (minimizer), its substring with the lowest hash. Equal
   windows have equal anchors, so text with a unique anchor cannot repeat and is not shuffled.
2. Each remaining anchor picks one of its occurrences as its *leader*. Adjacent anchors in a
   duplicated passage pick the same leader, so passages are shuffled to its shard intact.
3. The shard's Burrows-Wheeler transform identifies byte-identical windows.
4. A leader whose passages exceed the shard size is salted across several shards. Each emits one
   copy of every distinct window for another pass, in which the whole window is the anchor.

Hashes are only used for partitioning. Collisions add work but never change the result.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    sort_array,
    struct,
)

from gridframe.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
)
from gridframe.llm.burrows_wheeler import find_lcp_intervals
from gridframe.llm.texts import (
    Columns,
    Texts,
    sliding_uint64,
    map_blocks,
    text_blocks,
    text_key,
    join_results_by_key,
)
from gridframe.operators.groups import prefilter_by_keys, with_salted_aggregates
from gridframe.runtime import as_table
from gridframe.sources.scratch import ScratchSpace

# Long enough to be rare in prose, and short enough for many windows to share one anchor.
_ANCHOR_BYTES = 40
_CHUNKS_PER_SHARD = 16
_ANCHOR_BLOCK_BYTES = 2**15


def remove_repeats(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove all repeated substrings of at least `min_length` UTF-8 bytes from each `text`.

    A substring is repeated if it also occurs at another position, in the same text or another;
    all occurrences are removed. `shard_bytes` sets the index size and never changes the result.
    Adds these columns:

    - `removed`: the maximal removed spans, sorted, as `start` and `end` byte offsets;
    - `kept_bytes`: the remaining bytes;
    - `kept_text`: the remaining text, excluding characters split by a span boundary.

    Null text is treated as empty. Rows with the same `doc_id` (including null) and `text` count
    as one document rather than as repeats of each other; each row receives the result.
    """
    joined = join_results_by_key(
        docs, find_repeated_spans(docs, min_length, shard_bytes), "removed"
    )
    with_defaults = joined.withColumns(
        {
            "removed": coalesce("removed", array()),
            "kept_bytes": expr("coalesce(binary(text), X'')"),
        }
    )
    char_aligned_spans = f"""transform(removed, span -> named_struct(
        'start', {_snap_to_char_boundary("span.start", "-")},
        'end', {_snap_to_char_boundary("span.end", "+")}))"""
    return with_defaults.withColumns(
        {
            "kept_bytes": expr(f"binary({_remove_spans('removed')})"),
            "kept_text": expr(_remove_spans(char_aligned_spans)),
        }
    )


def find_repeated_spans(
    docs: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    """Return `key` (see `text_key`) and `removed` for documents with a repeated substring."""
    if min_length < 1 or shard_bytes < 4 * min_length:
        raise ValueError(
            "min_length must be positive, and shard_bytes four times that at least"
        )
    with ScratchSpace(docs.sparkSession) as scratch:
        chunks = _chunk_texts(
            docs, min_length, max(1, shard_bytes // _CHUNKS_PER_SHARD)
        )
        anchor_bytes, pass_results = min(_ANCHOR_BYTES, (min_length + 1) // 2), []
        while True:
            passages = _find_candidate_passages(
                scratch, chunks, min_length, anchor_bytes, shard_bytes
            )
            result = scratch.table(_index_passages(passages, min_length, shard_bytes))
            pass_results.append(result)
            scratch.keep_only(*pass_results)
            chunks = result.filter("text IS NOT NULL").selectExpr(
                "key", "start AS piece", "text"
            )
            anchor_bytes = min_length
            if chunks.isEmpty():
                break
        spans = (
            reduce(DataFrame.union, pass_results).filter("text IS NULL").drop("text")
        )
        removed = sort_array(collect_list(struct("start", "end"))).alias("removed")
        return as_table(_merge_spans(spans, ["key"]).groupBy("key").agg(removed))


def _chunk_texts(docs: DataFrame, min_length: int, n_windows: int) -> DataFrame:
    """Split texts into overlapping chunks that cover each window once. `piece` is the offset."""
    texts = docs.select(
        text_key().alias("key"), col("text").cast("binary").alias("whole")
    )
    offsets = (
        f"explode(sequence(0L, length(whole) - {min_length}, {n_windows})) AS piece"
    )
    text_expr = (
        f"substring(whole, int(piece) + 1, {n_windows + min_length - 1}) AS text"
    )
    eligible_texts = texts.filter(F.length("whole") >= min_length)
    return eligible_texts.selectExpr("*", offsets).selectExpr("key", "piece", text_expr)


def _find_candidate_passages(
    scratch: ScratchSpace,
    chunks: DataFrame,
    min_length: int,
    anchor_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Return passages that may repeat: `key`, `start`, `text` and their windows' `leader`."""
    find_anchors = partial(_find_anchors, min_length, anchor_bytes)
    schema = "key bigint, piece bigint, start int, end int, anchor bigint, n_places int"
    anchors = scratch.table(map_blocks(chunks, find_anchors, schema))

    # A leader is a segment short enough that its distinct windows, stored separately, fit in a
    # quarter of a shard. Once windows are their own anchors, each pass at least halves the input.
    segment_index = f"(piece + start) div {shard_bytes // (4 * min_length)}"
    repeated_anchors = with_salted_aggregates(
        anchors,
        ["anchor"],
        "key, start",
        having="n_all_places > 1",
        n_all_places="sum(n_places)",
        leader=f"min(shiftright(xxhash64(key), 1) + {segment_index})",
    )
    runs = scratch.table(_merge_spans(repeated_anchors, ["key", "piece", "leader"]))
    text_expr = f"substring(text, start + 1, end - start + {min_length - 1}) AS text"
    candidate_chunks = prefilter_by_keys(chunks, runs.select("key").distinct())
    joined = runs.join(candidate_chunks, ["key", "piece"])
    return scratch.table(
        joined.selectExpr("key", "piece + start AS start", "leader", text_expr)
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent or overlapping spans that have the same `keys`."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.select(
        *keys, "start", "end", (col("start") > prev_max_end).alias("opens")
    )
    numbered = flagged.withColumn("run", count_if("opens").over(window_spec))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return numbered.groupBy(*keys, "run").agg(*bounds).drop("run")


def _find_anchors(
    min_length: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit one row per run of windows with the same anchor, from `start` to `end` (exclusive)."""
    for batch, texts in text_blocks(batches, _ANCHOR_BLOCK_BYTES):
        hashes = _substring_hashes(texts.data, anchor_bytes)
        n_windows = texts.sizes - (min_length - 1)
        window_starts = concat_ranges(texts.offsets[:-1], n_windows)
        anchor_positions = _sliding_argmin(hashes, min_length - anchor_bytes + 1)[
            window_starts
        ]
        change_points = np.flatnonzero(changes(anchor_positions))
        anchors = hashes[anchor_positions[change_points]]
        row_ids = (
            np.searchsorted(texts.offsets, window_starts[change_points], side="right")
            - 1
        )
        run_starts = np.flatnonzero(changes(anchors) | changes(row_ids))
        row_ids = row_ids[run_starts]
        starts = window_starts[change_points[run_starts]] - texts.offsets[row_ids]
        yield {
            "key": batch["key"].take(row_ids),
            "piece": batch["piece"].take(row_ids),
            "start": starts,
            "end": starts
            + np.diff(change_points[run_starts], append=len(window_starts)),
            "anchor": anchors[run_starts].view(np.int64),
            "n_places": np.diff(run_starts, append=len(change_points)),
        }


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes starting at each position, using prefix doubling."""
    covered = min(length, 8)
    hashes = mix64(sliding_uint64(data) << (64 - 8 * covered))
    while covered < length:
        step = min(covered, length - covered)
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        hashes ^= hashes >> 29
        covered += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the high 32 bits."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered += step
    return packed.astype(np.uint32)


def _index_passages(
    passages: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    """Return spans per `key` that are repeated (null `text`) or need a cross-shard comparison."""
    n_salts = f"ceil(sum(size) / {shard_bytes})"
    with_salt_counts = with_salted_aggregates(
        passages.withColumn("size", F.length("text")),
        ["leader"],
        "key, start",
        n_salts=n_salts,
    )
    shard = "xxhash64(leader, pmod(xxhash64(key, start), n_salts)) AS shard"
    salted = with_salt_counts.selectExpr(
        shard, "n_salts > 1 AS is_partial", "key", "start", "text"
    )
    partitioned = salted.repartition("shard").sortWithinPartitions(
        "shard", "key", "start"
    )

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_shard(batches, shard_bytes // 4):
            yield from _classify_passages(batch, min_length)

    return map_blocks(
        partitioned, index_shards, "key bigint, start bigint, end bigint, text binary"
    )


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no shard is split and small shards share an index."""
    buffer, buffered_bytes, last_shard = [], 0, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        offsets = Texts.of(batch["text"]).offsets
        cursor = 0
        for start in np.flatnonzero(changes(shards)).tolist():
            if (
                shards[start] != last_shard
                and buffered_bytes + offsets[start] - offsets[cursor] >= min_bytes
            ):
                yield pa.concat_batches([*buffer, batch[cursor:start]])
                buffer, buffered_bytes, cursor = [], 0, start
            last_shard = shards[start]
        buffer.append(batch[cursor:])
        buffered_bytes += offsets[-1] - offsets[cursor]
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def _classify_passages(batch: pa.RecordBatch, min_length: int) -> Iterator[Columns]:
    """Yield repeated and unresolved spans. Equal passages are indexed once, weighted by count."""
    batch = batch.filter(
        changes(batch["key"].to_numpy()) | changes(batch["start"].to_numpy())
    )
    encoded = batch["text"].dictionary_encode()
    texts = Texts.of(encoded.dictionary)
    text_ids = encoded.indices.to_numpy()
    is_repeated, is_first = _classify_windows(texts, np.bincount(text_ids), min_length)

    def build_spans(
        mask: np.ndarray, selected_rows: np.ndarray, with_text: bool
    ) -> Columns:
        starts, ends = find_runs(mask, texts.offsets)
        run_offsets = np.searchsorted(starts, texts.offsets)
        n_runs = np.diff(run_offsets)[text_ids[selected_rows]]
        runs = concat_ranges(run_offsets[text_ids[selected_rows]], n_runs)
        row_ids = np.repeat(selected_rows, n_runs)
        starts, ends = starts[runs], ends[runs] + (min_length - 1)
        shift = batch["start"].to_numpy()[row_ids] - texts.offsets[text_ids[row_ids]]
        contents = (texts.data[span].tobytes() for span in map(slice, starts, ends))
        return {
            "key": batch["key"].take(row_ids),
            "start": starts + shift,
            "end": ends + shift,
            "text": (
                list(contents) if with_text else pa.nulls(len(row_ids), pa.binary())
            ),
        }

    yield build_spans(is_repeated, np.arange(batch.num_rows), with_text=False)
    _, first_rows = np.unique(text_ids, return_index=True)
    is_partial = batch["is_partial"].to_numpy(zero_copy_only=False)
    yield build_spans(is_first, first_rows[is_partial[first_rows]], with_text=True)


def _classify_windows(
    texts: Texts, n_copies: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-byte masks marking the starts of repeated windows and of first occurrences."""
    n = len(texts.data)
    suffixes, intervals = find_lcp_intervals(texts.data, min_length)
    # Substrings that cross a passage boundary are not valid windows and get zero weight.
    weights = np.zeros(n, np.uint8)
    n_windows = texts.sizes - (min_length - 1)
    weights[concat_ranges(texts.offsets[:-1], n_windows)] = np.repeat(
        np.minimum(n_copies, 2), n_windows
    )
    sorted_weights = weights[suffixes]

    occurrences = np.add.reduceat(sorted_weights, intervals[:-1], dtype=np.int32)
    is_repeated = np.empty(n, bool)
    is_repeated[suffixes] = (occurrences > 1)[parent_indices(intervals)] & (
        sorted_weights > 0
    )
    is_first = np.zeros(n + 1, bool)
    is_first[
        np.minimum.reduceat(np.where(sorted_weights, suffixes, n), intervals[:-1])
    ] = True
    return is_repeated, is_first[:n]


def _snap_to_char_boundary(offset: str, sign: str) -> str:
    """Build SQL for the nearest UTF-8 character boundary in `kept_bytes` in direction `sign`."""
    when_clauses = " ".join(
        f"WHEN substring(kept_bytes, int({offset} {sign} {step}) + 1, 1)"
        f" NOT BETWEEN X'80' AND X'BF' THEN {step}"
        for step in range(3)
    )
    return f"{offset} {sign} CASE {when_clauses} ELSE 3 END"


def _remove_spans(spans: str) -> str:
    """Build SQL that removes the sorted `spans` from `kept_bytes` and returns a string."""
    starts = f"array_prepend(({spans}).end, 0L)"
    ends = f"array_append(({spans}).start, bigint(length(kept_bytes)))"
    slice_expr = (
        "(low, high) -> string(substring(kept_bytes, int(low) + 1, int(high - low)))"
    )
    return f"array_join(zip_with({starts}, {ends}, {slice_expr}), '')"
