"""Near-duplicate document clustering using MinHash LSH, odd sketches and exact verification.

Candidate pairs are never materialised as rows. Identical shingle sets are deduplicated first.
Overlapping LSH buckets are then merged into *neighbourhoods*, so each text is shuffled about once
instead of once per band or candidate. Each task compares a bounded block of a neighbourhood and
emits at most one edge per document.

When a neighbourhood spans several blocks, its most central document, the *pivot*, is replicated to
all of them. Documents connected to the pivot already share a component and need not be compared.
Only the remaining documents are compared with the rest across blocks, so no connection is lost
and a tight cluster takes linear work.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, lit

from gridframe.llm.minhash import MinHash, ShingleSets
from gridframe.llm.texts import Columns, Texts, text_key, with_text_metrics
from gridframe.operators.components import build_comparison_tiles, connected_components
from gridframe.operators.groups import (
    broadcast_if_small,
    prefilter_by_keys,
    with_salted_aggregates,
)
from gridframe.runtime import as_table
from gridframe.sources.scratch import ScratchSpace

# Per-document overhead used when sizing blocks. It caps the number of short texts in a block.
_ROW_BYTES = 1024


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Assign each row of `docs` to a connected component of near duplicates.

    Returns one row per input row, with `doc_id`, `n_shingles` (distinct shingle count),
    `component_id` (the lowest `doc_id` in the component) and `kept` (whether the row has that id).
    Each task compares at most twice `block_bytes` of text; the setting never affects the result.

    Null or blank texts have no shingles and never match. Rows with the same `doc_id` count as one
    document. Rows with a null `doc_id` never match, are kept, and have a null `component_id`.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = docs.select(
            col("doc_id").cast("bigint"), text_key().alias("key"), "text"
        )
        hashed_docs = scratch.table(_compute_signatures(texts, minhash))
        eligible_docs = hashed_docs.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        exact_duplicates = scratch.table(_find_exact_duplicates(eligible_docs))
        deduped = eligible_docs.join(
            exact_duplicates, "key", "left_anti"
        ).dropDuplicates(["key"])

        neighbours = scratch.table(_assign_neighbourhoods(scratch, deduped))
        lookup = prefilter_by_keys(
            texts.select("key", "text"), neighbours.select("key").distinct()
        )
        signatures = deduped.select("key", "doc_id", "size", "bands", "sketch")
        members = neighbours.join(signatures, "key").join(
            lookup.dropDuplicates(["key"]), "key"
        )
        edges = _find_duplicate_links(
            scratch, scratch.table(members), minhash, block_bytes
        )

        roots = connected_components(
            edges.union(exact_duplicates.select("doc_id", "original"))
        )
        component_id = coalesce("root", "doc_id")
        return as_table(
            hashed_docs.join(roots, col("doc_id") == col("node"), "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one full row for the lowest `doc_id` in each group, plus rows with a null `doc_id`."""
    groups = near_duplicate_groups(docs, minhash).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicates = as_table(id_counts.filter("NOT kept OR count > 1"))
    unique_docs = docs.join(
        broadcast_if_small(duplicates), "doc_id", "left_anti"
    ).select(docs["*"])
    if duplicates.filter("kept").isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        broadcast_if_small(duplicates.filter("kept")), "doc_id", "left_semi"
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id"]))


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_block(block: Texts) -> Columns:
        sets = ShingleSets.of(block, minhash.shingle_words)
        samples = minhash.samples(sets)
        low, high = sets.fingerprints().view(np.int64).T
        return {
            "size": block.sizes + _ROW_BYTES,
            "n_shingles": sets.sizes,
            "set_low": low,
            "set_high": high,
            "bands": list(minhash.bands(samples).view(np.int64)),
            "sketch": list(minhash.odd_sketches(samples).view(np.int64)),
        }

    schema = (
        "size bigint, n_shingles bigint, set_low bigint, set_high bigint, "
        "bands array<bigint>, sketch array<bigint>"
    )
    return with_text_metrics(texts, hash_block, schema).drop("text")


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map duplicate documents to their `original`, the lowest `doc_id` with the same shingles."""
    sets = signatures.select("key", "doc_id", "set_low", "set_high")
    duplicates = with_salted_aggregates(
        sets,
        ["set_low", "set_high"],
        "key",
        having="n > 1",
        n="count(*)",
        original="min(doc_id)",
    )
    return duplicates.filter("doc_id != original").select("key", "doc_id", "original")


def _assign_neighbourhoods(scratch: ScratchSpace, signatures: DataFrame) -> DataFrame:
    """Merge overlapping LSH buckets and return `n_buckets` per `neighbourhood` and document `key`.

    Each bucket is assigned as a whole to the lowest key that shares any bucket with one of its
    members.
    """
    buckets = signatures.select("key", explode("bands").alias("bucket"))
    shared = with_salted_aggregates(
        buckets, ["bucket"], "key", having="n > 1", n="count(*)", lowest="min(key)"
    )
    min_keys = shared.selectExpr(
        "key", "bucket", "min(lowest) OVER (PARTITION BY key) AS lowest"
    )
    assignments = with_salted_aggregates(
        scratch.table(min_keys), ["bucket"], "key", neighbourhood="min(lowest)"
    )
    return assignments.groupBy("neighbourhood", "key").agg(
        count("*").alias("n_buckets")
    )


def _find_duplicate_links(
    scratch: ScratchSpace, members: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return edges with the same connectivity as all near-duplicate pairs in the neighbourhoods."""
    with_pivots = with_salted_aggregates(
        members,
        ["neighbourhood"],
        "key",
        n_blocks=f"ceil(sum(size) / {block_bytes})",
        pivot="max(struct(n_buckets, key)).key",
    )
    tiles_expr = "if(key = pivot, sequence(0, n_blocks - 1), array(pmod(xxhash64(key), n_blocks)))"
    blocks = with_pivots.selectExpr(
        "*",
        f"explode({tiles_expr}) AS tile",
        "true AS is_probe",
        "key = pivot AS is_pivot",
    )
    in_block = scratch.table(_compare_tiles(blocks, minhash))
    edges = in_block.select("doc_id", "linked_to")
    unmatched = in_block.filter("n_blocks > 1 AND NOT reaches_pivot").select(
        "neighbourhood", "key"
    )
    if unmatched.isEmpty():
        return edges
    affected = prefilter_by_keys(members, unmatched.select("neighbourhood").distinct())
    flagged = affected.join(
        unmatched.withColumn("is_loose", lit(True)), unmatched.columns, "left"
    )
    tiles = build_comparison_tiles(flagged, "neighbourhood", "key", block_bytes)
    cross_block = _compare_tiles(
        tiles.withColumn("is_pivot", lit(False)), minhash, across=True
    )
    return edges.union(cross_block.select("doc_id", "linked_to"))


def _compare_tiles(
    tiles: DataFrame, minhash: MinHash, across: bool = False
) -> DataFrame:
    """Match each tile's probes against each other, or against its non-probe rows if `across`."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_pivot", "descending"), ("is_probe", "descending")])
        n_probes = int(tile["is_probe"].to_numpy().sum())
        bands, sketches = (
            tile[name]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(tile), -1)
            for name in ("bands", "sketch")
        )
        skip = n_probes if across else 0
        labels = minhash.components(
            Texts.of(tile["text"]), bands, sketches, n_probes, skip
        )
        return (
            tile.select(["neighbourhood", "n_blocks", "key", "doc_id"])
            .append_column("linked_to", tile["doc_id"].take(labels))
            .append_column("reaches_pivot", pa.array(labels == 0))
        )

    schema = (
        "neighbourhood bigint, n_blocks bigint, key bigint, doc_id bigint, "
        "linked_to bigint, reaches_pivot boolean"
    )
    tile_columns = ("neighbourhood", "tile", "n_blocks", "is_probe", "is_pivot")
    projected = tiles.select(*tile_columns, "key", "doc_id", "bands", "sketch", "text")
    return projected.groupBy("neighbourhood", "tile").applyInArrow(compare_tile, schema)
