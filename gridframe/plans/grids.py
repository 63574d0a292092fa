"""Jobs that validate, summarise and query the mazes in `maze_cells`."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import (
    cells,
    layouts,
    lookups,
    packing,
    symmetry,
    validation,
    walls,
)
from gridframe.operators.tiles import build_tiles
from gridframe.runtime import materialize, resolve_output_folder
from gridframe.sources.tables import read_table, write_tables


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "maze_cells")


def grid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid maze's size, entrance, exit and square counts by wall class."""
    return layouts.summarise(layouts.valid_layouts(_cells(spark, tables_dir)).strips)


def validate_grids(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each maze's first validation failure and quarantine invalid mazes.

    Writes the tables `squares` (squares of valid mazes) and `quarantine` (statuses of the rest).
    """
    cells_df = _cells(spark, tables_dir)
    mazes_df = read_table(spark, tables_dir, "mazes")
    packed_df, hot_keys = packing.pack_cells(cells_df)
    statuses_df = materialize(
        validation.get_maze_statuses(
            validation.validate_digest(packed_df, hot_keys), mazes_df
        )
    )
    write_tables(
        resolve_output_folder(spark, output_dir),
        squares=packing.unpack_squares(
            packed_df, statuses_df.filter("status = 'OK'").select("maze_id"), hot_keys
        ),
        quarantine=statuses_df.filter("status != 'OK'"),
    )
    return statuses_df


def conform_cells(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise raw records into squares with default roles and contiguous positions.

    Writes malformed records to the `quarantine` table.
    """
    cells_df = _cells(spark, tables_dir)
    write_tables(
        resolve_output_folder(spark, output_dir), quarantine=cells.malformed(cells_df)
    )
    return cells.conform(cells_df)


def reindex_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reindex mazes that were rejected only for the order or numbering of their records."""
    return cells.reindex(_cells(spark, tables_dir))


def check_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each maze's square indices are sequential from 0 and report the first mismatch."""
    return validation.check_indices(_cells(spark, tables_dir))


def check_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each maze's first position that is missing or has the wrong row or column."""
    return validation.check_coordinates(_cells(spark, tables_dir))


def check_entrance_exit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each maze for exactly one entrance and exactly one exit, with a status for each."""
    return validation.check_entrance_exit(_cells(spark, tables_dir))


def grid_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each maze's width and height from its squares, whether or not the maze is valid."""
    return cells.compute_dimensions(_cells(spark, tables_dir))


def grid_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the positions of each maze's first entrance and first exit."""
    return cells.find_endpoints(_cells(spark, tables_dir))


def ordered_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per maze with an array of its squares sorted by position."""
    return cells.nest_squares(_cells(spark, tables_dir))


def lookup_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up each maze probe's square by position; negative positions count from the end."""
    probes_df = read_table(spark, tables_dir, "probes").filter("path_id IS NULL")
    return lookups.lookup_by_position(
        probes_df, _cells(spark, tables_dir), validation.MAZE_KEY, "pos"
    )


def corner_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the squares with exactly two walls, at right angles."""
    return cells.filter_by_class(_cells(spark, tables_dir), "corner")


def dead_end_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the squares with exactly three walls."""
    return cells.filter_by_class(_cells(spark, tables_dir), "dead_end")


def intersection_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the squares with fewer than two walls."""
    return cells.filter_by_class(_cells(spark, tables_dir), "intersection")


def role_class_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count squares by role and wall class to show where hazards and rewards are placed."""
    return cells.count_by_role_and_class(_cells(spark, tables_dir))


def one_sided_walls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find walls set on only one of two adjacent squares, which validation does not detect."""
    return walls.find_one_sided_walls(
        build_tiles(layouts.regular_layouts(_cells(spark, tables_dir)))
    )


def repair_one_sided_walls(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add each one-sided wall to the adjacent square so that drawings and passages are consistent.

    Writes all squares of the regular mazes, after repair, to the `squares` table.
    """
    tiles = build_tiles(layouts.regular_layouts(_cells(spark, tables_dir))).stored()
    repaired_df = walls.make_walls_two_sided(tiles)
    write_tables(
        resolve_output_folder(spark, output_dir),
        squares=repaired_df.drop("old_border", "changed"),
    )
    return repaired_df


def perimeter_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the openings in each regular maze's outer wall and flag those at an entrance or exit."""
    return walls.perimeter_gaps(
        build_tiles(layouts.regular_layouts(_cells(spark, tables_dir)))
    )


def congruent_mazes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the regular mazes that are identical up to rotation and reflection."""
    return symmetry.group_congruent_mazes(
        layouts.regular_layouts(_cells(spark, tables_dir)).strips
    )
