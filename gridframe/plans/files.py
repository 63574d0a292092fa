"""Jobs that load, audit, export and store binary maze files."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import drawings, files, layouts, names, similarity
from gridframe.runtime import materialize, resolve_output_folder
from gridframe.sources.folders import read_numbered_files, unpack_to_folder, write_files
from gridframe.sources.tables import read_table, write_and_read, write_tables
from gridframe.stores.daily_ingest import DailyIngest
from gridframe.stores.maze_store import MazeStore


def _read_maze_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "maze_files")


def load_grids(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the squares of valid maze files from a folder and quarantine invalid files.

    The archive table is first unpacked into the `inbox` folder. Writes the `squares` and
    `quarantine` tables, and returns each file's status and loaded maze size.
    """
    folder = resolve_output_folder(spark, output_dir)
    archive_df = _read_maze_files(spark, tables_dir)
    unpack_to_folder(archive_df, f"{folder}/inbox", "file_id", ".maze")
    manifest_df = archive_df.select("file_id", "maze_id").distinct()
    inbox_df = read_numbered_files(manifest_df, f"{folder}/inbox", "file_id", ".maze")

    decoded_df = materialize(files.decode(inbox_df))
    valid_df = decoded_df.filter(files.ACCEPTED)
    write_tables(
        folder,
        squares=files.explode_squares(valid_df),
        quarantine=files.get_rejected_files(decoded_df),
    )
    size_exprs = (
        f"if({files.ACCEPTED}, {name}, NULL) AS {name}" for name in layouts.MAZE_SIZE
    )
    return decoded_df.selectExpr("file_id", "maze_id", "status", *size_exprs)


def scan_grid_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each maze file's header without decoding its body."""
    return files.parse_headers(_read_maze_files(spark, tables_dir))


def scan_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode every readable file into one row per square, whether or not its maze is valid."""
    return files.readable_squares(_read_maze_files(spark, tables_dir))


def header_size_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files whose size does not match their header; some silently load as a smaller maze."""
    return files.find_size_mismatches(_read_maze_files(spark, tables_dir))


def file_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the changes between consecutive valid file versions of each maze."""
    return files.version_changes(_read_maze_files(spark, tables_dir))


def near_duplicate_mazes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicates across the archive: same-size mazes differing in only a few squares."""
    return similarity.group_near_duplicates(
        _read_maze_files(spark, tables_dir), max_different=6
    )


def reconcile_files_with_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each maze's latest valid file with its records in `maze_cells`."""
    cell_layouts = layouts.regular_layouts(read_table(spark, tables_dir, "maze_cells"))
    return files.reconcile(_read_maze_files(spark, tables_dir), cell_layouts.strips)


def encode_grids(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each valid maze as one binary value and write the results to the `encoded` table."""
    valid_layouts = layouts.valid_layouts(read_table(spark, tables_dir, "maze_cells"))
    return write_and_read(
        layouts.encode(valid_layouts.strips),
        resolve_output_folder(spark, output_dir),
        "encoded",
    )


def write_grids(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each valid maze as `mazes/<maze_id>.maze` and return the file sizes and digests."""
    valid_layouts = layouts.valid_layouts(read_table(spark, tables_dir, "maze_cells"))
    folder = f"{resolve_output_folder(spark, output_dir)}/mazes"
    chunks_df = layouts.encode_in_chunks(valid_layouts.strips)
    return write_files(
        chunks_df, folder, "maze_id", "concat(maze_id, '.maze')", order=["start"]
    )


def export_named_mazes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and render valid mazes under requested names, flagging unsafe and duplicate names.

    Each row of `maze_files` is a request to export its maze from `maze_cells` to
    `mazes/<file_name>` and `drawings/<file_name>.svg`. Returns each request's status, with the
    size and digest of each binary file written.
    """
    folder = resolve_output_folder(spark, output_dir)
    strips_df = drawings.drawable_strips(read_table(spark, tables_dir, "maze_cells"))
    valid_mazes_df = strips_df.filter("start = 0").select("maze_id", "n_squares")
    requests_df = materialize(
        names.validate_export_requests(
            _read_maze_files(spark, tables_dir), valid_mazes_df, ["", ".svg"]
        )
    )
    valid_requests_df = requests_df.filter("status = 'WRITTEN'")
    export_strips_df = materialize(
        drawings.replicate_strips(valid_requests_df, strips_df, "file_id", "file_name")
    )

    styled_df = drawings.with_default_settings(export_strips_df)
    drawings.draw(styled_df, f"{folder}/drawings", "file_id", "file_name")
    chunks_df = layouts.encode_in_chunks(export_strips_df)
    written_df = write_files(
        chunks_df, f"{folder}/mazes", "file_id", "file_name", order=["start"]
    )
    report_df = requests_df.select("file_id", "maze_id", "file_name", "status")
    return report_df.join(written_df.drop("file_name"), "file_id", "left")


def repack_maze_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite each valid file as `mazes/<file_id>.maze` with a correct header and no padding.

    Writes the statuses of rejected files to the `quarantine` table.
    """
    folder = resolve_output_folder(spark, output_dir)
    validated_df = materialize(
        files.validate_files(_read_maze_files(spark, tables_dir))
    )
    write_tables(folder, quarantine=files.get_rejected_files(validated_df))
    repacked_df = files.repack(validated_df)
    written_df = write_files(
        repacked_df, f"{folder}/mazes", "file_id", "concat(file_id, '.maze')"
    )
    return repacked_df.join(written_df, "file_id").selectExpr(
        "file_id", "maze_id", "old_bytes", "n_bytes AS new_bytes", "sha256", "changed"
    )


def upsert_maze_store(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = 2,
) -> DataFrame:
    """Upsert maze files into the layout store, keeping the latest valid version of each maze.

    A new store is seeded with the valid mazes in `maze_cells`. All files are then merged in
    `n_deliveries` batches, each committed separately. Batches run newest first so that stale
    versions are never written.
    """
    store = MazeStore(spark, resolve_output_folder(spark, output_dir))
    store.seed(read_table(spark, tables_dir, "maze_cells"))
    for batch_df in files.split_into_batches(
        _read_maze_files(spark, tables_dir), n_deliveries
    ):
        store.merge(batch_df)
    return store.report()


def resume_file_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest pending daily batches and late-arriving files, and return a report for all days.

    The first run stops after the older half of the pending days. The second resumes from the
    persisted ledger, exactly as it would after a crash, and ingests the rest.
    """
    folder = resolve_output_folder(spark, output_dir)
    archive_df = _read_maze_files(spark, tables_dir)
    DailyIngest(spark, folder).run(archive_df, share=0.5)
    resumed_ingest = DailyIngest(spark, folder)
    resumed_ingest.run(archive_df)
    return resumed_ingest.report()
