"""Clustering operators: blocking for pairwise comparison, and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from gridframe.operators.groups import with_salted_aggregates
from gridframe.runtime import as_table
from gridframe.sources.scratch import ScratchSpace


def build_comparison_tiles(
    df: DataFrame, group_col: str, key: str, block_bytes: int
) -> DataFrame:
    """Replicate rows into tiles so each `is_loose` row is paired with every row in its group.

    A `tile` pairs one block of `is_loose` rows, flagged `is_probe`, with one block drawn from all
    of the group's rows. The `size` values in a block sum to about `block_bytes`. Two rows are
    never paired unless at least one has `is_loose` set.
    """
    with_block_counts = with_salted_aggregates(
        df,
        [group_col],
        key,
        having="n_loose_blocks > 0",
        n_blocks=f"ceil(sum(size) / {block_bytes})",
        n_loose_blocks=f"ceil(sum(if(is_loose, size, 0)) / {block_bytes})",
    )
    first_probe_tile = f"pmod(xxhash64({key}), n_loose_blocks) * n_blocks"
    probe_tiles = f"if(is_loose, sequence({first_probe_tile}, {first_probe_tile} + n_blocks - 1), NULL)"
    candidate_tiles = f"sequence(pmod(xxhash64({key}), n_blocks), n_loose_blocks * n_blocks - 1, n_blocks)"
    assignments = with_block_counts.selectExpr(
        "*", f"stack(2, true, {probe_tiles}, false, {candidate_tiles}) (is_probe, tile)"
    )
    return assignments.withColumn("tile", explode("tile"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node ID in its connected component.

    `edges` has two integer columns, is undirected and may contain duplicates. Root nodes get no
    output row. The algorithm alternates large-star and small-star steps (Kiveris et al., 2014).
    The number of iterations is roughly logarithmic in the path length, and no step collects all
    of a node's neighbours in one task.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.table(_canonicalize_links(edges.toDF("one", "other")))
        while not _is_star_forest(edges):
            edges = scratch.table(_small_star(_large_star(edges)))
            scratch.keep_only(edges)
        return as_table(edges.toDF("node", "root"))


def _canonicalize_links(edges: DataFrame) -> DataFrame:
    endpoint_exprs = ("greatest(one, other) AS high", "least(one, other) AS low")
    return edges.filter("one != other").selectExpr(*endpoint_exprs).distinct()


def _symmetrize_links(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_salted_aggregates(
        _symmetrize_links(edges), ["node"], "neighbour", lowest="min(neighbour)"
    )
    larger_neighbours = neighbours.filter("neighbour > node")
    return larger_neighbours.selectExpr(
        "neighbour AS high", "least(lowest, node) AS low"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_salted_aggregates(
        edges, ["high"], "low", lowest="min(low)"
    )
    return _canonicalize_links(
        smaller_neighbours.selectExpr(
            "if(low = lowest, high, low) AS one", "lowest AS other"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    is_inner = expr("count(*) > 1 AND bool_or(neighbour < node)").alias("is_inner")
    return (
        _symmetrize_links(edges)
        .groupBy("node")
        .agg(is_inner)
        .filter("is_inner")
        .isEmpty()
    )
