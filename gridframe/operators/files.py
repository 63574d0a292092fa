"""Operators on binary maze files, represented as rows with `file_id` and `content` columns.

Validation runs on the raw bytes without unpacking them. The format determines each square's index
and coordinates, so only the length and the roles can be invalid.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridframe.functions import maze_format
from gridframe.functions.maze_format import HEADER_BYTES, count_role, cut, read_unsigned
from gridframe.functions.sql import first_failed_check, sql_list, aliased_columns
from gridframe.functions.squares import Role, border_of, role_of
from gridframe.operators.groups import GroupWindows, HotKeys
from gridframe.operators.layouts import MAZE_SIZE, STRIP_SQUARES, Layouts, unpack_strips
from gridframe.operators.validation import MAZE_KEY
from gridframe.runtime import (
    as_table,
    repartition_for_compute,
    max_group_rows,
    estimate_partition_count,
)

ACCEPTED = "status = 'OK'"
SAVE_ORDER = ["modified_at", "file_id"]
SQUARES_SCHEMA = """
    file_id bigint, maze_id bigint, pos bigint, idx bigint, row_no bigint, col_no bigint,
    border int, role int"""
REJECTED_SCHEMA = "file_id bigint, maze_id bigint, n_bytes bigint, status string"


def decode(files: DataFrame) -> DataFrame:
    """Replace `content` with its parsed header fields, `body`, loaded size and `status`."""
    has_header = "header_status IN ('OK', 'BAD_VERSION')"
    header_exprs = {
        name: f"if({has_header}, {read_unsigned('content', offset, n_bytes)}, NULL)"
        for name, offset, n_bytes in (
            ("header_version", maze_format.VERSION_OFFSET, 1),
            ("header_width", maze_format.WIDTH_OFFSET, 4),
            ("header_height", maze_format.HEIGHT_OFFSET, 4),
        )
    }
    # If the declared size overflows it becomes null, which `least` ignores.
    n_stored_squares = (
        f"least(try_multiply(header_width, header_height), n_bytes - {HEADER_BYTES})"
    )
    body_status = first_failed_check(
        BAD_ROLE=maze_format.has_unknown_role("body"),
        EMPTY="n_squares = 0",
        MISSING_CELL="n_squares % width != 0",
        ENTRANCE_COUNT=f"{count_role('body', Role.ENTRANCE)} != 1",
        EXIT_COUNT=f"{count_role('body', Role.EXIT)} != 1",
    )
    return files.select(
        "*",
        *aliased_columns(
            n_bytes="bigint(length(content))",
            header_status=maze_format.header_status("content"),
            **header_exprs,
            n_squares=f"if(header_status = 'OK', {n_stored_squares}, 0)",
            body=f"string(substring(content, {HEADER_BYTES + 1}, int(n_squares)))",
            width="least(header_width, n_squares)",
            height="if(n_squares = 0, 0, n_squares div width)",
            status=f"if(header_status = 'OK', {body_status}, header_status)",
        ),
    ).drop("content")


def validate_files(files: DataFrame) -> DataFrame:
    """Decode files and deduplicate on `file_id`. Bodies are shuffled only if read downstream."""
    return decode(files).dropDuplicates(["file_id"])


def get_rejected_files(validated: DataFrame, *kept: str) -> DataFrame:
    """Return quarantine records for the files that failed validation."""
    rejected = validated.filter(f"NOT {ACCEPTED}")
    return rejected.select("file_id", "maze_id", "n_bytes", "status", *kept)


def get_latest_accepted(files: DataFrame) -> DataFrame:
    """Return each maze's latest accepted file, decoded. Break ties by the highest `file_id`."""
    version_struct = f"struct({sql_list([*SAVE_ORDER, *MAZE_SIZE])}, body, status)"
    latest_expr = (
        f"max_by({version_struct}, struct({ACCEPTED}, {sql_list(SAVE_ORDER)}))"
    )
    latest_versions = (
        decode(files).groupBy("maze_id").agg(*aliased_columns(save=latest_expr))
    )
    return latest_versions.select("maze_id", "save.*").filter(ACCEPTED).drop("status")


def split_into_batches(files: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split files into roughly equal batches by `modified_at`, newest first."""
    fractions = sql_list(f"{i} / {n_batches}" for i in range(n_batches))
    quantiles = f"percentile_approx(unix_micros(modified_at), array({fractions}))"
    (cutoffs,) = files.selectExpr(quantiles).first()
    batches = []
    for cutoff in reversed(cutoffs[1:] if cutoffs else []):
        batches.append(files.filter(f"modified_at > timestamp_micros({cutoff})"))
        files = files.filter(f"modified_at <= timestamp_micros({cutoff})")
    return [*batches, files]


def split_into_strips(decoded: DataFrame) -> DataFrame:
    """Split each decoded file's `body` into strips, preserving the other columns."""
    other_cols = [name for name in decoded.columns if name != "body"]
    strips = decoded.selectExpr(
        *other_cols, f"posexplode({cut('body', STRIP_SQUARES)}) AS (strip, body)"
    )
    return strips.selectExpr(
        *other_cols, f"bigint(strip) * {STRIP_SQUARES} AS start", "body"
    )


def to_layouts(accepted: DataFrame) -> Layouts:
    """Convert accepted, decoded files to regular maze layouts, using `file_id` as `maze_id`."""
    mazes = accepted.selectExpr("file_id AS maze_id", *MAZE_SIZE, "body")
    hot_keys = HotKeys.of(mazes, MAZE_KEY, size="max(n_squares)")
    return Layouts(hot_keys.spread(split_into_strips(mazes), ["start"]), hot_keys)


def explode_squares(
    decoded: DataFrame,
    divided_by: Sequence[str] = (),
    ids: Sequence[str] = ("file_id", "maze_id"),
) -> DataFrame:
    """Explode decoded files into one row per square, keeping the `ids` and `divided_by` columns.

    Large files are unpacked across multiple tasks. Range partitioning on `divided_by` gives each
    task few distinct values, which limits the file count of a table partitioned by those columns.
    """
    strips = split_into_strips(decoded.select(*ids, *divided_by, "width", "body"))
    repartition = strips.repartitionByRange if divided_by else strips.repartition
    chunk_id = expr(f"start div {max_group_rows(decoded.sparkSession)}")
    return unpack_strips(
        repartition(estimate_partition_count(strips), *divided_by, ids[0], chunk_id)
    ).selectExpr(
        *ids, "pos", "pos AS idx", "row_no", "col_no", "border", "role", *divided_by
    )


def readable_squares(files: DataFrame) -> DataFrame:
    """Return the squares of files with a valid header and known roles, even for invalid mazes."""
    readable = validate_files(files).filter(
        "header_status = 'OK' AND status != 'BAD_ROLE'"
    )
    return explode_squares(readable).drop("idx")


def parse_headers(files: DataFrame) -> DataFrame:
    """Return the parsed header fields and header status of each file."""
    return validate_files(files).selectExpr(
        "file_id",
        "maze_id",
        "file_name",
        "n_bytes",
        "int(header_version) AS format_version",
        "header_width AS width",
        "header_height AS height",
        "header_status AS status",
    )


def find_size_mismatches(files: DataFrame) -> DataFrame:
    """Return files whose length does not match their header, flagging those still accepted."""
    return (
        validate_files(files)
        .filter("header_status = 'OK'")
        .selectExpr(
            "file_id",
            "maze_id",
            "CAST(header_width * 1BD * header_height AS decimal(20, 0)) AS declared_squares",
            f"n_bytes - {HEADER_BYTES} AS stored_bytes",
            "if(stored_bytes < declared_squares, 'SHORT_BODY', 'TRAILING_BYTES') AS finding",
            f"{ACCEPTED} AS accepted",
        )
        .filter("stored_bytes != declared_squares")
    )


def repack(validated: DataFrame) -> DataFrame:
    """Re-encode accepted files with a correct header and no padding, adding a `changed` flag."""
    header = maze_format.header_bytes("width", "height")
    return validated.filter(ACCEPTED).selectExpr(
        "file_id",
        "maze_id",
        "n_bytes AS old_bytes",
        f"concat({header}, binary(body)) AS content",
        "width != header_width OR height != header_height OR length(content) != n_bytes AS changed",
    )


def _zip_differing_bodies(left: str, right: str) -> str:
    """Build a SQL generator that emits square pairs if the bodies differ, else one null row."""
    pairs = f"arrays_zip(split({left}, ''), split({right}, ''))"
    return (
        f"inline_outer(if({left} != {right}, {pairs}, NULL)) AS (square, other_square)"
    )


def version_changes(files: DataFrame) -> DataFrame:
    """Count changes between consecutive accepted versions of a maze, aligned by row and column.

    Versions are sorted without their bodies, which are then joined back on `file_id`. This
    distributes a maze's comparisons across all tasks, regardless of file size.
    """

    def with_previous_version(df: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.with_previous(df, SAVE_ORDER, [])

    def count_changes(extract_field: Callable[[str], str]) -> str:
        return f"count_if({extract_field('ascii(square)')} != {extract_field('ascii(other_square)')})"

    accepted = validate_files(files).filter(ACCEPTED)
    versions = as_table(accepted.select("maze_id", *SAVE_ORDER, *MAZE_SIZE, "body"))
    history = versions.select("maze_id", *SAVE_ORDER)
    layouts = versions.drop("maze_id", "modified_at")
    previous_layouts = layouts.toDF(*(f"previous_{name}" for name in layouts.columns))
    n_shared = "least(width, previous_width) * least(height, previous_height)"
    row_pairs = (
        f"arrays_zip({cut('body', 'width')}, {cut('previous_body', 'previous_width')})"
    )
    key_cols = ["file_id", "maze_id", "previous_file_id"]
    return (
        HotKeys.of(history, MAZE_KEY)
        .per_group(history, with_previous_version)
        .join(previous_layouts.hint("merge"), "previous_file_id")
        .join(repartition_for_compute(layouts, "file_id").hint("merge"), "file_id")
        .selectExpr(
            *key_cols,
            f"n_squares - {n_shared} AS n_added",
            f"previous_n_squares - {n_shared} AS n_removed",
            f"inline({row_pairs}) AS (line, previous_line)",
        )
        .selectExpr(
            *key_cols,
            "n_added",
            "n_removed",
            _zip_differing_bodies("line", "previous_line"),
        )
        .groupBy(*key_cols, "n_added", "n_removed")
        .agg(
            *aliased_columns(
                n_border_changes=count_changes(border_of),
                n_role_changes=count_changes(role_of),
            )
        )
    )


def reconcile(files: DataFrame, strips: DataFrame) -> DataFrame:
    """Compare each maze's latest accepted file with its strips from another data store."""
    file_strips = split_into_strips(get_latest_accepted(files)).selectExpr(
        "maze_id",
        "start",
        "file_id",
        "struct(width, height) AS saved_size",
        "body AS saved_body",
    )
    cell_strips = strips.selectExpr(
        "maze_id", "start", "struct(width, height) AS size", "body"
    )
    compared = (
        cell_strips.join(file_strips, ["maze_id", "start"], "full")
        .selectExpr("*", _zip_differing_bodies("body", "saved_body"))
        .groupBy("maze_id")
        .agg(
            *aliased_columns(
                file_id="max(file_id)",
                recorded="count(size) > 0",
                same_size="bool_and(size <=> saved_size)",
                n_changed="count_if(square != other_square)",
            )
        )
    )
    return compared.selectExpr(
        "maze_id",
        "file_id",
        """CASE
            WHEN file_id IS NULL THEN 'CELLS_ONLY'
            WHEN NOT recorded THEN 'FILE_ONLY'
            WHEN NOT same_size THEN 'RESIZED'
            WHEN n_changed > 0 THEN 'CHANGED'
            ELSE 'SAME'
        END AS verdict""",
        "if(same_size, n_changed, NULL) AS n_different",
    )
