"""A small corpus covering every kind of invalid data and boundary value the tables allow.

All data, including the examination records and corrupt files, is synthetic.
"""

from random import Random

from gridframe.operators.exams import COLUMNS, CSV_HEADER
from tests.support.brute_force import find_shortest_route, find_turning_points
from tests.support.mazes import ENTRANCE, EXIT, SMALL_MAZE, Maze, random_maze
from tests.support.tables import at_hour, save

HIGHEST = 2**63 - 1
LOWEST = -(2**63)
UINT32 = 2**32 - 1
_EDGE_CASE_NUMBERS = [None, -1, 0, 1, 2, 5, UINT32, HIGHEST, LOWEST]
_EDGE_CASE_VALUES = {
    "idx": _EDGE_CASE_NUMBERS,
    "row_no": _EDGE_CASE_NUMBERS,
    "col_no": _EDGE_CASE_NUMBERS,
    "border": [None, -1, 0, 15, 16, 255, 2**31 - 1],
    "role": [None, -1, 0, ENTRANCE, EXIT, 8, 2**31 - 1],
}


def make_edge_case_corpus(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table, shuffled and with duplicates added (except in `mazes`)."""
    random = Random(seed)
    mazes = _make_regular_mazes(random)
    cells = [cell for maze_id, maze in mazes.items() for cell in maze.cells(maze_id)]
    cells += _make_irregular_cells(random)
    maze_ids = sorted({cell["maze_id"] for cell in cells} | {999})
    waypoints = _waypoints(random, mazes)
    tables = {
        "maze_cells": cells,
        "maze_files": _make_files(random, mazes),
        "waypoints": waypoints,
        "solutions": waypoints[::9]
        + [{"maze_id": maze_id, "path_id": 99} for maze_id in (1, 999)],
        "probes": _make_probes(random, maze_ids),
        "draw_requests": _make_requests(random, maze_ids),
        "heart_exams": make_edge_case_exams(random, 300),
        "heart_files": _make_uploads(),
    }
    for rows in tables.values():
        for row in rows:
            if row.get("role") == 0 and random.random() < 0.3:
                row["role"] = None
        rows += random.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
        random.shuffle(rows)
    return tables | {"mazes": [{"maze_id": maze_id} for maze_id in maze_ids[3:]]}


def _make_regular_mazes(random: Random) -> dict[int, Maze]:
    shapes = [
        (1, 2),
        (2, 1),
        (70, 1),
        (1, 66),
        (8, 8),
        (64, 2),
        (65, 3),
        (5, 7),
        (9, 6),
        (13, 11),
    ]
    mazes = [
        SMALL_MAZE,
        SMALL_MAZE,
        SMALL_MAZE.turned(),
        SMALL_MAZE.mirrored(),
        SMALL_MAZE.turned().turned().mirrored(),
    ]
    mazes += [random_maze(random, *shape) for shape in shapes]
    mazes += [
        random_maze(random, *shape, openness=0.2, stray_walls=0.2) for shape in shapes
    ]
    mazes += [mazes[-1].turned(), *[mazes[5]] * 20]
    return dict(enumerate(mazes, start=1)) | {-7: mazes[12], HIGHEST: mazes[13]}


def _make_irregular_cells(random: Random) -> list[dict]:
    def override_cell(maze: Maze, pos: int, **overrides: int) -> list[dict]:
        return [
            cell | overrides if cell["pos"] == pos else cell for cell in maze.cells(0)
        ]

    def make_extra_cell(pos: int, row_no: int, col_no: int, role: int = 0) -> dict:
        coordinates = {"pos": pos, "idx": pos, "row_no": row_no, "col_no": col_no}
        return coordinates | {"border": 9, "role": role}

    small_cells = SMALL_MAZE.cells(0)
    large_maze = random_maze(random, 16, 12)
    shuffled_cells = random.sample(large_maze.cells(0), 192)
    mazes = [
        [
            *small_cells,
            make_extra_cell(12, 0, 0),
            make_extra_cell(13, 2, 1),
            make_extra_cell(14, -3, -1),
            make_extra_cell(15, 0, 0),
        ],
        [*override_cell(SMALL_MAZE, 2, role=0), make_extra_cell(12, 1, 1, EXIT)],
        large_maze.cells(0)
        + [make_extra_cell(pos, pos % 12, pos % 7) for pos in range(192, 300)],
        [cell | {"row_no": -1 - cell["row_no"]} for cell in small_cells],
        [cell | {"row_no": -2, "col_no": -5} for cell in small_cells],
        [cell | {"col_no": None} for cell in small_cells],
        [cell | {"pos": cell["pos"] + 1} for cell in small_cells],
        [cell | {"pos": cell["pos"] * 1000 - 3000} for cell in small_cells],
        [cell | {"pos": pos} for pos, cell in enumerate(shuffled_cells)],
        [cell | {"pos": pos, "idx": pos} for pos, cell in enumerate(shuffled_cells)],
        [small_cells[0] | {"pos": -1}, *small_cells[1:]],
        [
            small_cells[0] | {"pos": LOWEST},
            *small_cells[1:-1],
            small_cells[-1] | {"pos": HIGHEST},
        ],
        override_cell(SMALL_MAZE, 11, row_no=UINT32, col_no=UINT32),
        override_cell(SMALL_MAZE, 11, row_no=HIGHEST, col_no=HIGHEST),
        override_cell(SMALL_MAZE, 5, col_no=0),
        override_cell(large_maze, 150, row_no=10, col_no=0),
        small_cells[:-1],
        small_cells[:1],
        large_maze.cells(0)[:64] + large_maze.cells(0)[128:],
        large_maze.cells(0)[64:],
    ]
    for _ in range(60):
        cells = random_maze(random, random.randint(2, 9), random.randint(1, 9)).cells(0)
        for cell in random.sample(cells, random.randint(1, 2)):
            column = random.choice(list(_EDGE_CASE_VALUES))
            cell[column] = random.choice(_EDGE_CASE_VALUES[column])
        mazes.append([cell for cell in cells if random.random() > 0.005])
    return [
        cell | {"maze_id": maze_id}
        for maze_id, cells in enumerate(mazes, 100)
        for cell in cells
    ]


def _make_files(random: Random, mazes: dict[int, Maze]) -> list[dict]:
    valid_file = SMALL_MAZE.file()
    contents = [
        (1, content)
        for content in (
            valid_file,
            b"",
            b"MAZ",
            b"maze" + valid_file[4:],
            b"MAZE\x02",
            valid_file[:12],
            valid_file[:13],
            valid_file[:-1],
            valid_file[:-4],
            valid_file + b"\xff",
            valid_file[:4] + b"\xff" + valid_file[5:],
            valid_file[:13] + b"\x85" + valid_file[14:],
            valid_file[:13] + "é".encode() + valid_file[15:],
            valid_file[:-1] + b"\x4a",
            SMALL_MAZE.file(width=0),
            SMALL_MAZE.file(height=4),
            SMALL_MAZE.file(width=3, height=4),
            SMALL_MAZE.file(width=UINT32, height=UINT32),
        )
    ]
    for maze_id, maze in list(mazes.items())[2:24]:
        other_maze = random_maze(random, maze.width + random.randint(0, 1), maze.height)
        contents += [
            (maze_id, random.choice([maze, other_maze]).file()) for _ in range(3)
        ]
    contents += [(100, valid_file), (998, valid_file), (997, b"")] + [
        (2, valid_file)
    ] * 20
    file_ids = random.sample(range(-20, 500), len(contents))
    return [
        save(
            file_id,
            *content,
            hour=random.choice([0, 23.99, 24, 50, 51, 400, -500_000.5]),
        )
        for file_id, content in zip(file_ids, contents, strict=True)
    ]


def _waypoints(random: Random, mazes: dict[int, Maze]) -> list[dict]:
    paths = []
    for maze_id, maze in mazes.items():
        corner_pos = maze.entrance - maze.entrance % maze.width + maze.exit % maze.width
        route = find_shortest_route(maze) or [maze.entrance, corner_pos, maze.exit]
        turns = find_turning_points(route)
        random_walk = [maze.entrance]
        for _ in range(6):
            random_walk.append(
                random.choice([*maze.passages(random_walk[-1]), random_walk[-1]])
            )
        variants = [
            route,
            turns,
            turns,
            random_walk + random_walk[::-1] + turns,
            turns + turns[::-1] + route,
        ]
        variants += [
            [maze.entrance, corner_pos, maze.exit, maze.exit],
            [maze.entrance, maze.exit],
        ]
        variants += [turns[::-1], route[:-1], [maze.entrance], route, turns, turns]
        maze_paths = [
            maze.waypoints(maze_id, path_id, variant)
            for path_id, variant in enumerate(variants)
        ]
        for corrupt_path in maze_paths[-3:]:
            column = random.choice(list(_EDGE_CASE_VALUES))
            random.choice(corrupt_path)[column] = random.choice(
                _EDGE_CASE_VALUES[column]
            )
        paths += maze_paths
    paths += [
        SMALL_MAZE.waypoints(maze_id, 0, [8, 11, 7, 6, 2])
        for maze_id in (100, 114, 999)
    ]
    out_of_bounds_path = SMALL_MAZE.waypoints(1, 50, [8, 9, 9, 10, 2])
    out_of_bounds_path[1]["col_no"], out_of_bounds_path[2]["col_no"] = HIGHEST, LOWEST

    for path in [*paths, out_of_bounds_path]:
        stride, first_step = random.choice(
            [(1, 0), (1, 0), (3, 0), (300, -700), (1, HIGHEST - 1000)]
        )
        for waypoint in path:
            hour = waypoint["step"] * 0.2 + random.choice([0, 0, 0, -5, -500_000.5])
            waypoint["visited_at"] = at_hour(hour) if random.random() < 0.9 else None
            waypoint["step"] = first_step + stride * waypoint["step"]
    return [waypoint for path in [*paths, out_of_bounds_path] for waypoint in path]


def _make_probes(random: Random, maze_ids: list[int]) -> list[dict]:
    return [
        {
            "probe_id": probe_id,
            "maze_id": random.choice([None, 1, 1, 2, 3, *random.sample(maze_ids, 4)]),
            "path_id": random.choice([None, None, None, 0, 1, 3, 99]),
            "i": random.choice(
                [None, HIGHEST, LOWEST, 0, 0, -1, 3, 11, 12, -12, -13, -700]
            ),
        }
        for probe_id in range(900)
    ]


def _make_requests(random: Random, maze_ids: list[int]) -> list[dict]:
    line_widths = [0.25, 1e-9, 0, -1, float("nan"), float("inf")]
    return [
        {
            "request_id": request_id,
            "maze_id": random.choice(
                [1, 1, 100, 102, 999, *random.sample(maze_ids, 2)]
            ),
            "width": random.choice([None, None, None, 2, 30, 0]),
            "height": random.choice([None, None, None, 1, 9, -1]),
            "square_size": random.choice([None, None, 7, 2**31 - 1, 0]),
            "grid_line_width": random.choice([None] * 9 + line_widths),
        }
        for request_id in range(200)
    ]


def make_edge_case_exams(random: Random, n_exams: int) -> list[dict]:
    """Generate exams whose target depends on several features, with nulls, zeros and unknown codes."""
    exams = []
    for exam_id in range(-10, n_exams - 10):
        exam = {name: random.randint(0, 1) for name in COLUMNS}
        age = random.randint(29, 77)
        exam |= {
            "exam_id": exam_id,
            "age": age,
            "cp_type": random.randint(0, 3),
            "blood_pressure": int(random.gauss(100 + age / 2, 15)),
            "cholesterol": int(random.gauss(200 + age, 45)),
            "blood_sugar": 1,
            "max_heart_rate": int(random.gauss(205 - age, 18)),
        }
        risk = (
            (exam["max_heart_rate"] - 150) / 20
            + 1.5 * (exam["cp_type"] > 0)
            - 1.5 * exam["sex"]
        )
        exam["target"] = int(random.gauss(risk - exam["exercise_angina"], 1) > 0)
        if random.random() < 0.25:
            corrupt_column = random.choice(
                [name for name in COLUMNS if name != "blood_sugar"]
            )
            exam[corrupt_column] = random.choice([None, None, 0, -3, 9])
        exams.append(exam)
    return exams


def _make_uploads() -> list[dict]:
    valid_line = "63,1,3,140,230,1,0,151,0,2,1"
    bom = "\N{BYTE ORDER MARK}"
    lines = [
        CSV_HEADER,
        valid_line,
        "",
        "   ",
        "\t",
        CSV_HEADER,
        f" {CSV_HEADER}",
        valid_line.replace(",", ";"),
        f"{valid_line},",
        ",,,,,,,,,,",
        " 063 , 1 ,  ,999999999,0,0,2,0,1,5,0",
        *(
            valid_line.replace("63", age)
            for age in ("6 3", "-63", "+63", "6.3", "٦٣", "63\t", "0" * 10)
        ),
        valid_line.replace(",3,", ",4,"),
        valid_line.replace(",2,1", ",6,1"),
        valid_line.replace(",2,1", ",2,2"),
        valid_line.replace("63,1", "x,7"),
        valid_line,
    ]
    contents = [
        "\n".join(lines),
        bom + "\r\n".join(lines) + "\r\n",
        f"{bom}{bom}{valid_line}\n{bom}{valid_line}\n{valid_line}\r{valid_line}\n{valid_line}\r\r\n{valid_line}\r",
        "",
        bom,
    ]
    return [
        {"upload_id": upload_id, "content": text}
        for upload_id, text in enumerate(contents, -1)
    ]
