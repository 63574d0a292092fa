"""Validation of caller-supplied file names as relative paths, and resolution of name conflicts.

Names are used exactly as given. They are never trimmed, case-folded or escaped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridframe.functions.sql import first_failed_check, sql_list, aliased_columns
from gridframe.operators.files import SAVE_ORDER
from gridframe.operators.groups import HotKeys, with_salted_aggregates
from gridframe.operators.validation import MAZE_KEY
from gridframe.runtime import materialize

MAX_NAME_BYTES = 1000
MAX_PART_BYTES = 200

_IS_SAFE_PATH = rf"""
    octet_length(file_name) <= {MAX_NAME_BYTES} AND NOT file_name RLIKE r'[\x00-\x1f\x7f:\\]'
    AND forall(split(file_name, '/'),
        part -> part NOT IN ('', '.', '..') AND octet_length(part) <= {MAX_PART_BYTES})"""
_SAVE_SORT_KEY = f"struct({sql_list(SAVE_ORDER)})"


def get_valid_file_names(df: DataFrame, suffixes: Sequence[str] = ("",)) -> DataFrame:
    """Return each distinct `file_name` that is a safe path and does not conflict with a directory.

    A name conflicts if appending any of `suffixes` gives a parent directory of another name.
    """
    names = df.select("file_name").distinct()
    # No valid name is longer than this, so deeper directories cannot cause a conflict.
    max_prefix_length = MAX_NAME_BYTES + max(map(len, suffixes)) + 1
    conflicting_names = (
        names.selectExpr(f"split(left(file_name, {max_prefix_length}), '/') AS parts")
        .filter("size(parts) > 1")
        .selectExpr("parts", "explode(sequence(1, size(parts) - 1)) AS depth")
        .selectExpr("array_join(slice(parts, 1, depth), '/') AS folder")
        .selectExpr(
            "folder", f"explode(array({sql_list(map(repr, suffixes))})) AS suffix"
        )
        .filter("endswith(folder, suffix)")
        .selectExpr("left(folder, length(folder) - length(suffix)) AS file_name")
    )
    return names.filter(_IS_SAFE_PATH).join(
        conflicting_names.distinct(), "file_name", "left_anti"
    )


def get_latest_by_name(files: DataFrame) -> DataFrame:
    """Return the most recently saved `content` for each valid `file_name`."""
    latest = files.groupBy("file_name").agg(
        *aliased_columns(content=f"max_by(content, {_SAVE_SORT_KEY})")
    )
    return latest.join(get_valid_file_names(files), "file_name")


def validate_export_requests(
    requests: DataFrame, mazes: DataFrame, suffixes: Sequence[str]
) -> DataFrame:
    """Deduplicate maze export requests, join them to their mazes and assign each a `status`.

    The status is 'NO_VALID_MAZE' if the maze is not in `mazes`, 'BAD_NAME' if the name is invalid,
    'SUPERSEDED' if a newer request for the same name passes both checks, and 'WRITTEN' otherwise.
    """
    requests = materialize(
        requests.select("maze_id", "file_name", *SAVE_ORDER).distinct()
    )
    valid_names = get_valid_file_names(requests, suffixes).selectExpr(
        "*", "true AS is_usable"
    )
    with_maze = HotKeys.of(requests, MAZE_KEY).join(requests, mazes, "file_id", "left")
    checked = HotKeys.of(requests, ["file_name"]).join(
        with_maze, valid_names, "file_id", "left"
    )
    error_expr = first_failed_check(
        NO_VALID_MAZE="n_squares IS NULL", BAD_NAME="is_usable IS NULL"
    )
    with_latest = with_salted_aggregates(
        materialize(checked.selectExpr("*", f"{error_expr} AS fault")),
        ["file_name"],
        "file_id",
        winner=f"max(if(fault = 'OK', {_SAVE_SORT_KEY}, NULL)).file_id",
    )
    status_expr = (
        "if(fault != 'OK', fault, if(file_id = winner, 'WRITTEN', 'SUPERSEDED'))"
    )
    return with_latest.selectExpr("*", f"{status_expr} AS status").drop(
        "is_usable", "fault", "winner"
    )
