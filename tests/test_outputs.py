"""Tests for the output that batch jobs write, including on reruns."""

from random import Random

import pytest

from gridframe.operators import files as file_ops
from gridframe.operators.exams import CSV_HEADER
from gridframe.plans import exams, files, grids, paths
from gridframe.plans.grids_sql import ACCEPTED_SQUARES
from gridframe.sources.folders import read_folder
from tests.support.mazes import SMALL_MAZE, random_maze
from tests.support.tables import collect_sorted_rows, run_sql, save, write_tables

LARGE_MAZE = random_maze(Random(0), 19, 11, openness=0.3, stray_walls=0.5)
SAMPLE_CELL = list(SMALL_MAZE.cells(0)[0])


def to_sorted_rows(records: list[dict]) -> list[tuple]:
    return sorted(tuple(record.values()) for record in records)


def test_load_grids_writes_squares_and_quarantines_invalid_files(spark, tmp_path):
    output = tmp_path / "out put"
    old_tables = write_tables(
        tmp_path / "a", maze_files=[save(9, 9, LARGE_MAZE.file()), save(8, 8, b"?")]
    )
    files.load_grids(spark, old_tables, str(output))

    file_rows = [
        save(1, 5, SMALL_MAZE.file()),
        save(2, 5, b""),
        save(-3, 6, SMALL_MAZE.file()[:-1]),
    ]
    files.load_grids(
        spark, write_tables(tmp_path / "b", maze_files=file_rows * 2), str(output)
    )

    assert collect_sorted_rows(output / "squares", *SAMPLE_CELL) == to_sorted_rows(
        SMALL_MAZE.cells(5)
    )
    assert collect_sorted_rows(output / "quarantine", "file_id", "status") == [
        (-3, "MISSING_CELL"),
        (2, "BAD_MAGIC"),
    ]


def test_validate_grids_deduplicates_squares_and_quarantines_invalid_mazes(
    spark, tmp_path
):
    null_role_cells = [
        cell | {"role": cell["role"] or None} for cell in SMALL_MAZE.cells(1)
    ]
    tables = write_tables(
        tmp_path,
        mazes=[{"maze_id": 3}],
        maze_cells=null_role_cells * 2 + SMALL_MAZE.cells(2)[1:],
    )
    for _ in range(2):
        grids.validate_grids(spark, tables, str(tmp_path))

    assert collect_sorted_rows(tmp_path / "squares", *SAMPLE_CELL) == to_sorted_rows(
        SMALL_MAZE.cells(1)
    )
    assert collect_sorted_rows(tmp_path / "quarantine") == [
        (2, 11, "WRONG_INDEX"),
        (3, 0, "EMPTY"),
    ]


@pytest.mark.parametrize("max_group_rows", [100_000, 16])
def test_edge_case_squares_are_written_unchanged(
    limited, odd_tables, tmp_path, max_group_rows
):
    grids.validate_grids(limited(max_group_rows), odd_tables, str(tmp_path))
    assert collect_sorted_rows(tmp_path / "squares") == collect_sorted_rows(
        run_sql(ACCEPTED_SQUARES, odd_tables)
    )


def test_conform_cells_quarantines_malformed_records(spark, tmp_path):
    first, second, _, fourth = SMALL_MAZE.cells(1)[:4]
    malformed = second | {"border": 16}
    tables = write_tables(tmp_path, maze_cells=[first, malformed, malformed, fourth])

    conformed_df = grids.conform_cells(spark, tables, str(tmp_path))

    assert collect_sorted_rows(conformed_df, "pos", "source_pos") == [(0, 0), (2, 3)]
    assert collect_sorted_rows(tmp_path / "quarantine", *SAMPLE_CELL) == to_sorted_rows(
        [malformed]
    )


def test_validate_paths_deduplicates_waypoints_and_quarantines_invalid_paths(
    limited, tmp_path
):
    valid_rows = SMALL_MAZE.waypoints(1, 0, [8, 11, 7, 6, 2])
    tables = write_tables(
        tmp_path, waypoints=valid_rows * 2 + SMALL_MAZE.waypoints(1, 1, [8, 2])
    )
    for _ in range(2):
        paths.validate_paths(limited(4), tables, str(tmp_path))

    assert collect_sorted_rows(
        tmp_path / "waypoints", *valid_rows[0]
    ) == to_sorted_rows(valid_rows)
    assert collect_sorted_rows(tmp_path / "quarantine") == [(1, 1, "NOT_ALIGNED", 1)]


def test_exported_files_round_trip(limited, tmp_path):
    session = limited(100)
    cells = SMALL_MAZE.cells(1) + LARGE_MAZE.cells(2)
    folder = tmp_path / "mazes"
    folder.mkdir()
    (folder / "1.maze").write_bytes(bytes(1000))

    files.write_grids(
        session, write_tables(tmp_path, maze_cells=cells[::-1]), str(tmp_path)
    )

    assert {file.name: file.read_bytes() for file in folder.iterdir()} == {
        "1.maze": SMALL_MAZE.file(),
        "2.maze": LARGE_MAZE.file(),
    }
    files_df = read_folder(session, str(folder)).selectExpr(
        "path AS file_id", "bigint(left(file_name, 1)) AS maze_id", "content"
    )
    assert collect_sorted_rows(
        file_ops.explode_squares(file_ops.decode(files_df)), *SAMPLE_CELL
    ) == to_sorted_rows(cells)


def test_encoded_mazes_are_stored_as_a_table(spark, tmp_path):
    files.encode_grids(
        spark, write_tables(tmp_path, maze_cells=LARGE_MAZE.cells(2)), str(tmp_path)
    )
    assert collect_sorted_rows(tmp_path / "encoded") == [(2, LARGE_MAZE.file())]


def test_repack_corrects_headers_and_drops_padding(spark, tmp_path):
    contents = [
        SMALL_MAZE.file(),
        SMALL_MAZE.file() + b"\xff\x00",
        LARGE_MAZE.file(height=99),
        b"MAZE",
    ]
    file_rows = [save(file_id, 1, content) for file_id, content in enumerate(contents)]

    files.repack_maze_files(
        spark, write_tables(tmp_path, maze_files=file_rows), str(tmp_path)
    )

    assert {
        file.name: file.read_bytes() for file in (tmp_path / "mazes").iterdir()
    } == {
        "0.maze": SMALL_MAZE.file(),
        "1.maze": SMALL_MAZE.file(),
        "2.maze": LARGE_MAZE.file(),
    }
    assert collect_sorted_rows(tmp_path / "quarantine", "file_id", "status") == [
        (3, "SHORT_HEADER")
    ]


def test_uploads_are_split_into_typed_rows_and_quarantined_lines(spark, tmp_path):
    # The exam records are synthetic.
    content = f"\N{BYTE ORDER MARK}{CSV_HEADER}\r\n50,1,2,120,,0,1,160,0,3,1\r\n\r\nfünfzig;1\r\n"
    tables = write_tables(
        tmp_path, heart_files=[{"upload_id": 4, "content": content}] * 2
    )
    for _ in range(2):
        exams.load_heart_files(spark, tables, str(tmp_path))

    assert [file.read_bytes() for file in tmp_path.glob("inbox/*/*")] == [
        content.encode()
    ]
    assert collect_sorted_rows(tmp_path / "exams") == [
        (4, 2, 50, 1, 2, 120, None, 0, 1, 160, 0, 3, 1)
    ]
    assert collect_sorted_rows(tmp_path / "quarantine") == [
        (4, 4, "fünfzig;1", "FIELD_COUNT")
    ]
