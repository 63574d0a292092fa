"""Jobs that validate and measure candidate paths using only their waypoints."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import lookups, paths
from gridframe.runtime import materialize, resolve_output_folder
from gridframe.sources.scratch import ScratchSpace
from gridframe.sources.tables import read_table, write_tables


def _waypoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "waypoints")


def validate_paths(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each path's endpoints and alignment, and quarantine invalid paths.

    Writes the tables `waypoints` (waypoints of valid paths) and `quarantine` (statuses of the rest).
    """
    with ScratchSpace(spark) as scratch:
        validated_df = scratch.table(
            paths.validate_waypoints(_waypoints(spark, tables_dir))
        )
        statuses_df = materialize(
            paths.summarize_validation(
                validated_df, read_table(spark, tables_dir, "solutions")
            )
        )
        write_tables(
            resolve_output_folder(spark, output_dir),
            waypoints=validated_df.filter("status = 'OK'").drop(
                "is_first", "status", "bad_step"
            ),
            quarantine=statuses_df.filter("status != 'OK'"),
        )
    return statuses_df


def check_path_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each path starts at an entrance and ends at an exit."""
    return paths.check_endpoints(_waypoints(spark, tables_dir))


def check_path_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each waypoint shares a row or column with the previous waypoint."""
    return paths.check_steps(_waypoints(spark, tables_dir))


def path_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each path's waypoint count (not the distance travelled)."""
    solutions_df = read_table(spark, tables_dir, "solutions")
    return paths.path_lengths(_waypoints(spark, tables_dir), solutions_df)


def ordered_waypoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per path with an array of its waypoints sorted by step."""
    return paths.collect_path_squares(_waypoints(spark, tables_dir))


def lookup_path_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up each path probe's waypoint by position; negative positions count from the end."""
    probes_df = read_table(spark, tables_dir, "probes").filter("path_id IS NOT NULL")
    return lookups.lookup_by_position(
        probes_df, _waypoints(spark, tables_dir), paths.PATH_KEY, "step"
    )


def path_travel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each valid path's distance, pauses, turns, reversals and duration."""
    return paths.compute_travel_stats(_waypoints(spark, tables_dir))


def simplify_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce valid paths to their endpoints and turning points without changing the route."""
    return paths.simplify(_waypoints(spark, tables_dir))


def approx_path_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of path length for each status."""
    return paths.estimate_length_quantiles(_waypoints(spark, tables_dir))


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct routes submitted for each maze."""
    return paths.estimate_distinct_routes(_waypoints(spark, tables_dir))
