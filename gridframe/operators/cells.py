"""Operators on raw square records, whether or not they form a valid maze."""

from itertools import product

from pyspark.sql import DataFrame

from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.functions.squares import (
    IS_ENTRANCE,
    IS_EXIT,
    ROLE_OR_NONE,
    SQUARE_CLASSES,
    SQUARE_COLUMNS,
    WELL_FORMED,
    Role,
    is_class,
)
from gridframe.operators.groups import GroupWindows, HotKeys, prefilter_by_keys
from gridframe.operators.positions import collect_sorted_squares, build_position_bitmaps
from gridframe.operators.validation import GRID_AGGS, MAZE_KEY, validate_digest, digest
from gridframe.runtime import materialize, create_local_dataframe


def conform(cells: DataFrame) -> DataFrame:
    """Return deduplicated, well-formed records with default roles and `pos` renumbered.

    Gaps in `pos` are closed before malformed records are dropped, so neighbouring records do not
    shift into a malformed record's position.
    """

    def deduplicate_and_rank(df: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.with_rank(
            windows.without_copies(df, ["source_pos"]), ["source_pos"], "pos"
        )

    return (
        HotKeys.of(cells, MAZE_KEY)
        .per_group(cells.withColumnRenamed("pos", "source_pos"), deduplicate_and_rank)
        .filter(WELL_FORMED)
        .selectExpr("maze_id", "pos", "source_pos", *SQUARE_COLUMNS)
    )


def malformed(cells: DataFrame) -> DataFrame:
    """Return the distinct malformed records that `conform` drops."""
    return cells.filter(f"NOT {WELL_FORMED}").distinct()


def filter_by_class(cells: DataFrame, square_class: str) -> DataFrame:
    """Return the distinct squares whose border matches `square_class`."""
    matching = cells.filter(is_class(square_class))
    return matching.selectExpr("maze_id", "pos", *SQUARE_COLUMNS).distinct()


def compute_dimensions(cells: DataFrame) -> DataFrame:
    """Compute each maze's width, height and square count from its records."""
    return (
        digest(cells)
        .groupBy("maze_id")
        .agg(
            *aliased_columns(
                width="try_add(max(high_col), 1)",
                height="try_add(max(high_row), 1)",
                n_squares=GRID_AGGS["n_squares"],
            )
        )
    )


def find_endpoints(cells: DataFrame) -> DataFrame:
    """Return the locations of each maze's first entrance and first exit, or nulls if missing."""
    agg_exprs = {}
    for endpoint, condition in (("entrance", IS_ENTRANCE), ("exit", IS_EXIT)):
        endpoint_pos = f"if({condition}, pos, NULL)"
        agg_exprs[f"{endpoint}_pos"] = f"min({endpoint_pos})"
        agg_exprs[f"{endpoint}_row"] = f"min_by(row_no, {endpoint_pos})"
        agg_exprs[f"{endpoint}_col"] = f"min_by(col_no, {endpoint_pos})"
    return cells.groupBy("maze_id").agg(*aliased_columns(**agg_exprs))


def nest_squares(cells: DataFrame) -> DataFrame:
    """Return one row per maze with a sorted `squares` array. Spark limits a row to 2 GiB."""
    return collect_sorted_squares(
        cells, HotKeys.of(cells, MAZE_KEY), "pos", SQUARE_COLUMNS
    )


def count_by_role_and_class(cells: DataFrame) -> DataFrame:
    """Count well-formed squares and their mazes by role and class, with 'ALL' for subtotals."""
    role_filters = {role.name: f"{ROLE_OR_NONE} = {role}" for role in Role}
    class_filters = {name: is_class(name) for name in SQUARE_CLASSES}
    bitmaps = build_position_bitmaps(
        cells.filter(WELL_FORMED), MAZE_KEY, "pos", **role_filters, **class_filters
    )
    count_exprs = sql_list(
        f"struct('{role}', '{square_class}', sum(bit_count(`{role}` & `{square_class}`)))"
        for role, square_class in product(
            [*role_filters, "ALL"], [*class_filters, "ALL"]
        )
    )
    maze_counts = (
        bitmaps.withColumnRenamed("present", "ALL")
        .groupBy("maze_id")
        .agg(*aliased_columns(counts=f"array({count_exprs})"))
        .selectExpr("inline_outer(counts) AS (role_name, square_class, n)")
        .filter("n > 0")
    )
    # Add a zero-count row so the grand total is reported even for empty input.
    zero_total = create_local_dataframe(
        cells.sparkSession,
        [("ALL", "ALL", 0)],
        "role_name string, square_class string, n bigint",
    )
    return (
        maze_counts.unionByName(zero_total)
        .groupBy("role_name", "square_class")
        .agg(*aliased_columns(n_squares="sum(n)", n_mazes="count_if(n > 0)"))
    )


def reindex(cells: DataFrame) -> DataFrame:
    """Reindex in row-major order the mazes that fail validation only on ordering or numbering."""
    hot_keys = HotKeys.of(cells, MAZE_KEY)
    candidates = materialize(
        validate_digest(hot_keys.computed_once(digest(cells)), hot_keys)
        .filter("status != 'OK' AND NOT any_malformed AND n_squares = area")
        .filter("n_entrances = 1 AND n_exits = 1")
        .select("maze_id", "width", "area")
    )
    records = hot_keys.without_copies(
        prefilter_by_keys(cells, candidates.select(MAZE_KEY)), ["pos"]
    )
    reindexed = (
        hot_keys.join(records, candidates, spread_by="pos")
        .filter("row_no >= 0 AND col_no >= 0")
        .withColumnsRenamed({"pos": "old_pos", "idx": "old_idx"})
        .selectExpr("*", "row_no * width + col_no AS pos")
    )

    def filter_complete_grids(df: DataFrame, windows: GroupWindows) -> DataFrame:
        deduplicated = windows.without_copies(df, ["pos"])
        return windows.with_totals(deduplicated, n_covered="count(*)").filter(
            "n_covered = area"
        )

    return hot_keys.per_group(
        hot_keys.computed_once(reindexed), filter_complete_grids
    ).selectExpr("maze_id", "pos", "old_pos", "old_idx", *SQUARE_COLUMNS[1:])
