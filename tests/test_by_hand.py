"""Check jobs against results computed by hand, independently of the jobs and their reference SQL.

The test maze is shown below with square positions. The wall between 2 and 3 is one-sided: it is
set only on square 2.

    +---+---+   +---+
    | 0   1 | X | 3 |
    +   +   +   +   +
    | 4 | 5 | 6   7 |
    +---+   +---+   +
    | E   9  10  11 |
    +   +---+---+---+
"""

import pytest

from gridframe.catalog import JOBS
from tests.support.mazes import SMALL_MAZE, Maze
from tests.support.running import started_jobs
from tests.support.tables import (
    assert_same_rows,
    at_hour,
    collect_sorted_rows,
    save,
    write_tables,
)

ROUTES = [[8, 11, 7, 6, 2], [8, 9, 9, 1, 9, 10, 11, 7, 6, 2], [8, 2], [2, 8]]
ALL_BORDERS_MAZE = Maze(16, 1, list(range(16)), [0] * 16)
# Variant of SMALL_MAZE: square 0 has the FIRE role and no walls, and square 1 has all four walls.
ALTERED_MAZE = Maze.from_hex(4, 3, "100F4C09 0E0C0608 3502030A")
NARROW_MAZE = Maze.from_hex(3, 4, "05094C 0E0C06 350203 000000")

SOLVED_TABLES = {
    "maze_cells": SMALL_MAZE.cells(1) * 2,
    "solutions": [{"maze_id": 1, "path_id": 4}],
    "waypoints": [
        row | {"visited_at": at_hour(row["step"])}
        for path_id, route in enumerate(ROUTES)
        for row in SMALL_MAZE.waypoints(1, path_id, route)
    ],
    "probes": [
        {"probe_id": i, "maze_id": 1, "path_id": 0, "i": i} for i in (-6, -5, -1, 1, 5)
    ],
}
BORDER_TABLES = {"maze_cells": ALL_BORDERS_MAZE.cells(1)}
BYTE_VALUE_TABLES = {
    "maze_files": [
        save(n, 1, SMALL_MAZE.file(1, 1)[:13] + bytes([n])) for n in range(256)
    ]
}
CORRUPT_TABLES = {
    "maze_cells": [
        *(
            cell | {"idx": {3: 4, 4: 3}.get(cell["pos"], cell["idx"])}
            for cell in SMALL_MAZE.cells(1)
        ),
        *(cell for cell in SMALL_MAZE.cells(2) if cell["pos"] != 8),
        *(
            cell | {"col_no": 0, "role": 4} if cell["pos"] == 1 else cell
            for cell in SMALL_MAZE.cells(3)
        ),
    ][::-1],
    "waypoints": [
        *SMALL_MAZE.waypoints(2, 0, [8, 9]),
        *SMALL_MAZE.waypoints(3, 0, [1]),
        *ALTERED_MAZE.waypoints(1, 0, [1]),
        *SMALL_MAZE.waypoints(9, 0, [8]),
    ],
}
MAZE_VARIANTS = [
    SMALL_MAZE,
    SMALL_MAZE.turned(),
    SMALL_MAZE.mirrored(),
    SMALL_MAZE,
    ALTERED_MAZE,
]
VERSION_TABLES = {
    "maze_cells": [
        cell
        for maze_id, maze in enumerate(MAZE_VARIANTS)
        for cell in maze.cells(maze_id)
    ],
    "maze_files": [
        save(9, 0, SMALL_MAZE.file(height=5), hour=1),
        save(1, 0, ALTERED_MAZE.file() + b"??", hour=2),
        save(2, 0, b"MAZE\x02" + b"\xff" * 8, hour=3),
        save(3, 3, SMALL_MAZE.file(), hour=4),
        save(4, 3, NARROW_MAZE.file(), hour=4),
        save(5, 4, ALTERED_MAZE.file()),
        save(6, 7, SMALL_MAZE.file()),
        save(7, 1, b"MAZE"),
    ],
}
# Synthetic exams: the two negative samples have the same total weight as the one positive sample.
EXAM_TABLES = {
    "heart_exams": [
        {
            "exam_id": n,
            "sex": 0,
            "cp_type": 1,
            "age": age,
            "max_heart_rate": rate,
            "target": target,
        }
        for n, (age, rate, target) in enumerate(
            [(40, 170, 0), (40, 190, 0), (60, 150, 1)]
        )
    ]
}

# Maps each job to (input tables, columns to compare, expected rows).
CASES = {
    "corner_cells": (BORDER_TABLES, "border", [(5,), (6,), (9,), (10,)]),
    "dead_end_cells": (BORDER_TABLES, "border", [(7,), (11,), (13,), (14,)]),
    "intersection_cells": (BORDER_TABLES, "border", [(0,), (1,), (2,), (4,), (8,)]),
    "role_class_census": (
        BORDER_TABLES,
        "square_class n_squares",
        [("corner", 4), ("dead_end", 4), ("intersection", 5), ("other", 3), ("ALL", 16)]
        * 2,
    ),
    "scan_grid_cells": (
        BYTE_VALUE_TABLES,
        "file_id role border",
        [(n, *divmod(n, 16)) for n in range(128)],
    ),
    "scan_grid_headers": (
        VERSION_TABLES,
        "file_id format_version width height status",
        [(n, 1, 4, 3, "OK") for n in (1, 3, 5, 6)]
        + [
            (4, 1, 3, 4, "OK"),
            (9, 1, 4, 5, "OK"),
            (7, None, None, None, "SHORT_HEADER"),
        ]
        + [(2, 2, 2**32 - 1, 2**32 - 1, "BAD_VERSION")],
    ),
    "header_size_audit": (
        VERSION_TABLES,
        "",
        [(1, 0, 12, 14, "TRAILING_BYTES", True), (9, 0, 20, 12, "SHORT_BODY", True)],
    ),
    "file_version_changes": (
        VERSION_TABLES,
        "",
        [(1, 0, 9, 0, 0, 2, 1), (4, 3, 3, 3, 3, 0, 0)],
    ),
    "reconcile_files_with_cells": (
        VERSION_TABLES,
        "maze_id verdict n_different",
        [(0, "CHANGED", 2), (1, "CELLS_ONLY", None), (2, "CELLS_ONLY", None)]
        + [(3, "RESIZED", None), (4, "SAME", 0), (7, "FILE_ONLY", None)],
    ),
    "congruent_mazes": (
        VERSION_TABLES,
        "",
        [(0, 0, 0, 4), (1, 1, 0, 4), (2, 2, 0, 4), (3, 0, 0, 4), (4, 4, 4, 1)],
    ),
    "grid_dimensions": (
        CORRUPT_TABLES,
        "",
        [(1, 4, 3, 12), (2, 4, 3, 11), (3, 4, 3, 12)],
    ),
    "grid_endpoints": (
        CORRUPT_TABLES,
        "",
        [(1, 8, 2, 0, 2, 0, 2), (2, None, None, None, 2, 0, 2), (3, 8, 2, 0, 1, 0, 0)],
    ),
    "check_indices": (
        CORRUPT_TABLES,
        "",
        [(1, 2, 3, "WRONG_INDEX"), (2, 3, 9, "WRONG_INDEX"), (3, 0, None, "OK")],
    ),
    "check_coordinates": (
        CORRUPT_TABLES,
        "",
        [(1, None, "OK"), (2, 8, "MISSING_CELL"), (3, 1, "WRONG_COLUMN")],
    ),
    "check_entrance_exit": (
        CORRUPT_TABLES,
        "",
        [
            (1, 1, 1, "OK", "OK"),
            (2, 0, 1, "ENTRANCE_COUNT", "OK"),
            (3, 1, 2, "OK", "EXIT_COUNT"),
        ],
    ),
    "foreign_waypoints": (
        CORRUPT_TABLES,
        "maze_id reason",
        [
            (1, "WRONG_BORDER"),
            (2, "NO_SUCH_SQUARE"),
            (3, "WRONG_PLACE"),
            (9, "UNKNOWN_MAZE"),
        ],
    ),
    "ordered_squares": (
        SOLVED_TABLES,
        "",
        [(1, [{"pos": n} | SMALL_MAZE.square(n) for n in range(12)])],
    ),
    "one_sided_walls": (SOLVED_TABLES, "", [(1, 2, "RIGHT", 3)]),
    "repair_one_sided_walls": (
        SOLVED_TABLES,
        "pos border",
        list(enumerate([5, 9, 12, 13, 14, 12, 6, 8, 5, 2, 3, 10])),
    ),
    "perimeter_gaps": (
        SOLVED_TABLES,
        "",
        [(1, 2, "TOP", True), (1, 8, "BOTTOM", True)],
    ),
    "merged_wall_runs": (
        SOLVED_TABLES,
        "x1 y1 x2 y2",
        [(0, 0, 100, 0), (150, 0, 200, 0), (0, 100, 50, 100), (100, 100, 150, 100)]
        + [(50, 150, 200, 150), (0, 0, 0, 150), (50, 50, 50, 100), (100, 0, 100, 100)]
        + [(150, 0, 150, 50), (200, 0, 200, 150)],
    ),
    "junction_graph": (
        SOLVED_TABLES,
        "from_pos to_pos n_moves",
        [(8, 9, 1), (9, 4, 4), (9, 7, 3), (7, 3, 1), (7, 2, 2)]
        + [(9, 8, 1), (4, 9, 4), (7, 9, 3), (3, 7, 1), (2, 7, 2)],
    ),
    "solve_mazes": (SOLVED_TABLES, "", [(1, True, 6, 12)]),
    "path_lengths": (
        SOLVED_TABLES,
        "path_id n_waypoints",
        list(enumerate([5, 10, 2, 2, 0])),
    ),
    "check_path_endpoints": (
        SOLVED_TABLES,
        "path_id first_role last_role status",
        [(0, 3, 4, "OK"), (1, 3, 4, "OK"), (2, 3, 4, "OK"), (3, 4, 3, "BAD_START")],
    ),
    "check_path_steps": (
        SOLVED_TABLES,
        "path_id aligned",
        [(0, True)] * 4 + [(1, True)] * 9 + [(2, False), (3, False)],
    ),
    "lookup_path_steps": (
        SOLVED_TABLES,
        "probe_id found idx",
        [
            (-6, False, None),
            (-5, True, 8),
            (-1, True, 2),
            (1, True, 11),
            (5, False, None),
        ],
    ),
    "ordered_waypoints": (
        SOLVED_TABLES,
        "path_id squares",
        [
            (
                path_id,
                [
                    {"step": step} | SMALL_MAZE.square(pos)
                    for step, pos in enumerate(route)
                ],
            )
            for path_id, route in enumerate(ROUTES)
        ],
    ),
    "simplify_paths": (
        SOLVED_TABLES,
        "path_id step",
        [(0, step) for step in range(5)]
        + [(1, step) for step in (0, 1, 3, 4, 6, 7, 8, 9)],
    ),
    "path_travel_stats": (
        SOLVED_TABLES,
        "",
        [(1, 0, 6, 0, 3, 0, 4 * 3600 * 10**6), (1, 1, 10, 1, 5, 1, 9 * 3600 * 10**6)],
    ),
    "solution_polylines": (
        SOLVED_TABLES,
        "points",
        [
            ("25,125 175,125 175,75 125,75 125,25",),
            ("25,125 75,125 75,125 75,25 75,125 125,125 175,125 175,75 125,75 125,25",),
        ],
    ),
    "expand_path_walks": (
        SOLVED_TABLES,
        "seq pos",
        [
            *enumerate([8, 9, 10, 11, 7, 6, 2]),
            *enumerate([8, 9, 5, 1, 5, 9, 10, 11, 7, 6, 2]),
        ],
    ),
    "square_traffic": (
        SOLVED_TABLES,
        "pos n_visits",
        list(enumerate([0, 1, 2, 0, 0, 2, 2, 2, 2, 3, 2, 2])),
    ),
    "best_solutions": (SOLVED_TABLES, "", [(1, 1, 0, 6, 5), (1, 2, 1, 10, 10)]),
    "path_optimality": (
        SOLVED_TABLES,
        "",
        [(1, 0, 6, 6, 0, True), (1, 1, 10, 6, 4, False)],
    ),
    "check_paths_against_saves": (
        SOLVED_TABLES
        | {
            "maze_files": [
                save(1, 1, SMALL_MAZE.file(), 0),
                save(2, 1, ALTERED_MAZE.file(), 1),
            ]
        },
        "",
        [(1, 0, 1, 2, True, True), (1, 1, 1, 2, True, False)],
    ),
    "weighted_line_fit": (EXAM_TABLES, "", [(0, 1, 3, -1.5, 240.0, 50.0)]),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by_hand")

    def run_job(job: str) -> list[tuple]:
        tables, columns, _ = CASES[job]
        return collect_sorted_rows(
            JOBS[job](spark, write_tables(base_dir / job, **tables)), *columns.split()
        )

    with started_jobs(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_result(results, job):
    assert_same_rows(results[job].result(), CASES[job][-1])
