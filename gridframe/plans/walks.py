"""Jobs that validate and analyze candidate paths against their mazes."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import history, walks
from gridframe.operators.graph import routes
from gridframe.operators.layouts import regular_layouts
from gridframe.operators.tiles import build_tiles
from gridframe.sources.tables import read_table


def _load_walks(spark: SparkSession, tables_dir: str) -> walks.Walks:
    tiles = build_tiles(regular_layouts(read_table(spark, tables_dir, "maze_cells")))
    return walks.Walks(read_table(spark, tables_dir, "waypoints"), tiles)


def foreign_waypoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return waypoints that match no square of their maze, which path validation does not catch."""
    return walks.foreign_waypoints(
        read_table(spark, tables_dir, "waypoints"),
        read_table(spark, tables_dir, "maze_cells"),
    )


def expand_path_walks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand each traced path into the ordered sequence of squares it visits."""
    return _load_walks(spark, tables_dir).squares()


def path_wall_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each traced path is walkable and, if not, where it first crosses a wall."""
    return _load_walks(spark, tables_dir).crossings().drop("n_waypoints", "seconds")


def path_role_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count fires, bushes, rewards and dead ends per traced path, including between waypoints."""
    return _load_walks(spark, tables_dir).encounters()


def best_solutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three shortest walkable submissions for each maze."""
    return _load_walks(spark, tables_dir).best(n_places=3)


def square_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a heat map for each maze by counting visits and distinct solutions per square."""
    return _load_walks(spark, tables_dir).traffic()


def path_optimality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each walkable submission with the shortest path through its maze."""
    path_walks = _load_walks(spark, tables_dir)
    shortest_paths_df = routes.solve(path_walks.tiles)
    return path_walks.graded(
        shortest_paths_df.selectExpr("maze_id", "n_moves AS best_moves")
    )


def check_paths_against_saves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each accepted path against the save as of its start time and the latest save."""
    return history.validate_as_of_and_latest(
        read_table(spark, tables_dir, "waypoints"),
        read_table(spark, tables_dir, "maze_files"),
    )
