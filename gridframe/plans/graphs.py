"""Jobs that solve and analyse the regular mazes in `maze_cells` as graphs of passages."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import walls
from gridframe.operators.graph import routes, structure
from gridframe.operators.layouts import regular_layouts
from gridframe.operators.tiles import Tiles, build_tiles
from gridframe.runtime import materialize, resolve_output_folder
from gridframe.sources.scratch import ScratchSpace
from gridframe.sources.tables import read_table, write_tables


def _tiles(spark: SparkSession, tables_dir: str) -> Tiles:
    return build_tiles(regular_layouts(read_table(spark, tables_dir, "maze_cells")))


def solve_mazes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return whether each maze is solvable and its shortest path length in moves."""
    return routes.solve(_tiles(spark, tables_dir))


def shortest_solutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a shortest solution for each solvable maze as validated waypoints."""
    return routes.validated_solutions(_tiles(spark, tables_dir))


def unblock_mazes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Make every unsolvable maze solvable by opening as few inner walls as possible.

    Writes all squares of the repaired mazes to the `squares` table and returns the opened walls.
    """
    tiles = _tiles(spark, tables_dir)
    with ScratchSpace(spark) as scratch:
        squares_df = scratch.table(routes.find_walls_to_break(tiles))
        opened_walls_df = materialize(walls.find_walls_to_open(squares_df))
        border_expr = "border & ~int(opened) AS border"
        repaired_df = tiles.hot.join(
            squares_df, opened_walls_df.select("maze_id"), "pos"
        ).selectExpr(
            "maze_id", "pos", "pos AS idx", "row_no", "col_no", border_expr, "role"
        )
        write_tables(resolve_output_folder(spark, output_dir), squares=repaired_df)
    return opened_walls_df


def entrance_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each square's distance in moves from its maze's entrance."""
    return routes.entrance_distances(_tiles(spark, tables_dir)).select(
        "maze_id", "pos", "distance"
    )


def safest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the minimum hazards (fires and bushes) to solve each maze, and the cost in moves."""
    return routes.safest_routes(_tiles(spark, tables_dir))


def choke_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the squares that every solution must pass through, including unavoidable hazards."""
    return routes.choke_points(_tiles(spark, tables_dir))


def reward_detours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the extra moves needed to collect each reward on the way to the exit."""
    return routes.reward_detours(_tiles(spark, tables_dir))


def approx_maze_diameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each maze's pseudo-diameter endpoints, where doors would give a long solution."""
    return routes.find_pseudo_diameter(_tiles(spark, tables_dir))


def maze_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each maze's connected components to detect isolated areas and unreachable rewards."""
    return structure.find_regions(_tiles(spark, tables_dir))


def maze_topology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count cycles per maze and flag perfect mazes (exactly one path between any two squares)."""
    return structure.compute_topology(_tiles(spark, tables_dir))


def fill_dead_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prune each maze's dead ends, leaving only through-routes and cycles."""
    return structure.prune_dead_ends(_tiles(spark, tables_dir))


def junction_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each maze's weighted graph of junctions, dead ends and doors, with corridor edges."""
    return structure.junction_graph(_tiles(spark, tables_dir))
