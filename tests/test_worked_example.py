"""Tests against hand-computed results for a 4x3 maze, its corrupt variants and sample paths."""

from hashlib import sha256

import pytest

from gridframe.plans import drawings, files, graphs, grids, paths, walks
from tests.support.mazes import SMALL_MAZE
from tests.support.tables import (
    assert_same_rows,
    collect_sorted_rows,
    save,
    write_tables,
)

EXAMPLE_FILE_BYTES = bytes.fromhex(
    "4D415A45 01 04000000 03000000 05094C090E0C06083502030A"
)

# The corruption in these cases is synthetic.
CORRUPT_FILE_CASES = [
    (b"X" + EXAMPLE_FILE_BYTES[1:], "BAD_MAGIC", None),
    (EXAMPLE_FILE_BYTES[:3], "BAD_MAGIC", None),
    (b"", "BAD_MAGIC", None),
    (b"MAZE\x02" + EXAMPLE_FILE_BYTES[5:12], "SHORT_HEADER", None),
    (b"MAZE\x02" + EXAMPLE_FILE_BYTES[5:], "BAD_VERSION", None),
    (EXAMPLE_FILE_BYTES[:13] + b"\x85" + EXAMPLE_FILE_BYTES[14:], "BAD_ROLE", None),
    (EXAMPLE_FILE_BYTES[:13], "EMPTY", None),
    (SMALL_MAZE.file(width=0), "EMPTY", None),
    (EXAMPLE_FILE_BYTES[:-1], "MISSING_CELL", None),
    (EXAMPLE_FILE_BYTES[:-4], "ENTRANCE_COUNT", None),
    (EXAMPLE_FILE_BYTES[:-1] + b"\x4a", "EXIT_COUNT", None),
    (EXAMPLE_FILE_BYTES + b"\xff", "OK", 3),
    (SMALL_MAZE.file(height=4), "OK", 3),
]

ROUTE_CASES = [
    ([8, 11, 7, 6, 2], "OK", None),
    ([8, 0, 2], "OK", None),
    ([8, 8, 10, 2], "OK", None),
    ([8, 2], "NOT_ALIGNED", 1),
    ([2, 8], "BAD_START", 0),
    ([8], "BAD_END", 0),
    ([], "EMPTY", None),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        maze_cells=SMALL_MAZE.cells(1),
        maze_files=[
            save(file_id, 1, case[0]) for file_id, case in enumerate(CORRUPT_FILE_CASES)
        ],
        solutions=[
            {"maze_id": 1, "path_id": path_id} for path_id in range(len(ROUTE_CASES))
        ],
        waypoints=[
            row
            for path_id, (route, *_) in enumerate(ROUTE_CASES)
            for row in SMALL_MAZE.waypoints(1, path_id, route)
        ],
        probes=[{"probe_id": i, "maze_id": 1, "i": i} for i in (0, -1, -12, 12, -13)],
    )


def test_grid_summary(spark, tables):
    assert collect_sorted_rows(grids.grid_summary(spark, tables)) == [
        (1, 4, 3, 8, 2, 12, 6, 1, 2, 3)
    ]


def test_exported_file_matches_expected_bytes(spark, tables, tmp_path):
    report_df = files.write_grids(spark, tables, str(tmp_path))

    assert (tmp_path / "mazes" / "1.maze").read_bytes() == EXAMPLE_FILE_BYTES
    assert collect_sorted_rows(report_df) == [
        (1, "1.maze", 25, sha256(EXAMPLE_FILE_BYTES).hexdigest())
    ]


def test_corrupt_files_report_first_error(spark, tables):
    expected = [(file_id, *case[1:]) for file_id, case in enumerate(CORRUPT_FILE_CASES)]
    assert (
        collect_sorted_rows(
            files.load_grids(spark, tables), "file_id", "status", "height"
        )
        == expected
    )


def test_corrupt_records_report_first_error(spark, tmp_path):
    def override_cell(
        cells: list[dict], pos: int, **overrides: int | None
    ) -> list[dict]:
        return [cell | overrides if cell["pos"] == pos else cell for cell in cells]

    valid_cells = SMALL_MAZE.cells(0)
    no_entrance = override_cell(valid_cells, 8, role=0)
    cases = [
        (valid_cells + valid_cells, "OK"),
        ([*valid_cells, valid_cells[0] | {"pos": 12, "idx": 12}], "OK"),
        ([], "EMPTY"),
        (
            override_cell(override_cell(valid_cells, 1, idx=7), 9, border=16),
            "BAD_RECORD",
        ),
        (
            override_cell(override_cell(valid_cells, 1, col_no=0), 7, idx=107),
            "WRONG_INDEX",
        ),
        (override_cell(valid_cells, 4, row_no=0, col_no=1), "WRONG_ROW"),
        (
            override_cell(override_cell(no_entrance, 4, row_no=0), 1, col_no=0),
            "WRONG_COLUMN",
        ),
        (no_entrance[:-1], "MISSING_CELL"),
        (override_cell(no_entrance, 0, role=4), "ENTRANCE_COUNT"),
        (override_cell(valid_cells, 0, role=4), "EXIT_COUNT"),
    ]
    tables = write_tables(
        tmp_path,
        mazes=[{"maze_id": maze_id} for maze_id in range(len(cases))],
        maze_cells=[
            cell | {"maze_id": maze_id}
            for maze_id, case in enumerate(cases)
            for cell in case[0]
        ],
    )
    statuses = collect_sorted_rows(
        grids.validate_grids(spark, tables), "maze_id", "status"
    )
    assert statuses == [(maze_id, status) for maze_id, (_, status) in enumerate(cases)]


def test_negative_positions_wrap_once(spark, tables):
    pos_by_probe_id = dict(
        collect_sorted_rows(grids.lookup_cells(spark, tables), "probe_id", "pos")
    )
    assert pos_by_probe_id == {0: 0, -1: 11, -12: 0, 12: None, -13: None}


def test_invalid_paths_report_first_error(spark, tables):
    expected = [(1, path_id, *case[1:]) for path_id, case in enumerate(ROUTE_CASES)]
    assert collect_sorted_rows(paths.validate_paths(spark, tables)) == expected


def test_valid_path_can_still_cross_walls(spark, tables):
    assert collect_sorted_rows(walks.path_wall_crossings(spark, tables)) == [
        (1, 0, 6, 0, None, True),
        (1, 1, 4, 2, 1, False),
        (1, 2, 4, 1, 3, False),
    ]


def test_shortest_solution(spark, tables):
    waypoints = collect_sorted_rows(
        graphs.shortest_solutions(spark, tables), "step", "idx"
    )
    assert waypoints == list(enumerate([8, 11, 7, 6, 2]))


def test_drawing(spark, tables):
    assert drawings.grid_lines(spark, tables).count() == 9
    wall_counts_df = drawings.wall_segments(spark, tables).groupBy("side").count()
    assert dict(collect_sorted_rows(wall_counts_df)) == {
        "TOP": 5,
        "BOTTOM": 5,
        "LEFT": 6,
        "RIGHT": 7,
    }
    assert_same_rows(
        collect_sorted_rows(
            drawings.role_markers(spark, tables),
            "label",
            "x",
            "y",
            "label_x",
            "label_y",
        ),
        [("E", 0, 100, 25.0, 400 / 3), ("X", 100, 0, 125.0, 100 / 3)],
    )
    assert collect_sorted_rows(drawings.grid_documents(spark, tables).drop("svg")) == [
        (1, 200, 150, 36)
    ]
