"""Check that rendered SVG files contain exactly the expected elements, in order."""

from fractions import Fraction
from pathlib import Path
from random import Random
from xml.etree import ElementTree

from gridframe.plans import drawings
from tests.support.brute_force import find_shortest_route, find_turning_points
from tests.support.mazes import (
    BOTTOM,
    ENTRANCE,
    EXIT,
    LEFT,
    RIGHT,
    SMALL_MAZE,
    TOP,
    Maze,
    random_maze,
)
from tests.support.tables import collect_sorted_rows, save, write_tables

SVG_NAMESPACE = "{http://www.w3.org/2000/svg}"
LARGE_MAZE = random_maze(Random(0), 16, 8, stray_walls=0.3)
CELLS_WITH_EXTRA_SQUARE = [
    *SMALL_MAZE.cells(3),
    {
        "maze_id": 3,
        "pos": 12,
        "idx": 12,
        "row_no": -2,
        "col_no": 1,
        "border": 15,
        "role": None,
    },
]


def parse_svg(file: Path) -> list[tuple]:
    """Parse an SVG into (tag, attributes, text) tuples, converting numeric attributes to floats."""

    def parse_value(text: str) -> float | str:
        try:
            return round(float(text), 6)
        except ValueError:
            return text

    return [
        (
            node.tag.removeprefix(SVG_NAMESPACE),
            {key: parse_value(text) for key, text in node.items()},
            node.text,
        )
        for node in ElementTree.parse(file).iter()
    ]


def expected(
    cells: list[dict], n_cols: int, n_rows: int, size: int = 50, thin: float = 0.5
) -> list:
    def make_line(
        x1: int, y1: int, x2: int, y2: int, stroke: str, width: float
    ) -> tuple:
        endpoints = {"x1": x1 * size, "y1": y1 * size, "x2": x2 * size, "y2": y2 * size}
        return "line", endpoints | {"stroke": stroke, "stroke-width": width}, None

    canvas = {"width": n_cols * size, "height": n_rows * size}
    elements = [("svg", {"version": 1.2, "baseProfile": "tiny"} | canvas, None)]
    elements += [
        make_line(0, row, n_cols, row, "gray", thin) for row in range(n_rows + 1)
    ]
    elements += [
        make_line(col, 0, col, n_rows, "gray", thin) for col in range(n_cols + 1)
    ]
    for cell in cells:
        x, y = cell["col_no"], cell["row_no"]
        sides = {
            TOP: (x, y, x + 1, y),
            BOTTOM: (x, y + 1, x + 1, y + 1),
            LEFT: (x, y, x, y + 1),
            RIGHT: (x + 1, y, x + 1, y + 1),
        }
        elements += [
            make_line(*endpoints, "black", 2)
            for bit, endpoints in sides.items()
            if cell["border"] & bit
        ]
        if marker := {ENTRANCE: ("green", "E"), EXIT: ("red", "X")}.get(cell["role"]):
            rect = {"x": x * size, "y": y * size, "width": size, "height": size}
            label = {"x": (x + 1 / 2) * size, "y": round((y + 2 / 3) * size, 6)}
            label |= {"text-anchor": "middle", "font-size": 20, "fill": "black"}
            elements.append(("rect", rect | {"fill": marker[0], "opacity": 0.3}, None))
            elements.append(("text", label, marker[1]))
    return elements


def test_draws_valid_mazes_and_overwrites_existing_files(limited, tmp_path):
    cells = (
        SMALL_MAZE.cells(1) * 2
        + LARGE_MAZE.cells(2)[::-1]
        + CELLS_WITH_EXTRA_SQUARE
        + SMALL_MAZE.cells(4)[:-1]
    )
    drawings_dir = tmp_path / "drawings"
    drawings_dir.mkdir()
    (drawings_dir / "1.svg").write_text("stale " * 10_000)

    tables_dir = write_tables(tmp_path, maze_cells=cells)
    documents_df = drawings.grid_documents(limited(100), tables_dir, str(tmp_path))

    assert {file.name: parse_svg(file) for file in drawings_dir.iterdir()} == {
        "1.svg": expected(SMALL_MAZE.cells(1), 4, 3),
        "2.svg": expected(LARGE_MAZE.cells(2), 16, 8),
        "3.svg": expected(CELLS_WITH_EXTRA_SQUARE, 4, 3),
    }
    for maze_id, width, height, n_elements, svg in collect_sorted_rows(documents_df):
        (_, canvas, _), *elements = parse_svg(drawings_dir / f"{maze_id}.svg")
        assert (width, height, n_elements) == (
            canvas["width"],
            canvas["height"],
            len(elements),
        )
        assert svg == (drawings_dir / f"{maze_id}.svg").read_text()


def test_applies_per_request_drawing_settings(limited, tmp_path):
    requests = [
        {"maze_id": 1},
        {"maze_id": 1, "width": 2, "height": 5000, "square_size": 7},
        {"maze_id": 1, "grid_line_width": 1.25},
        {"maze_id": 2, "square_size": 10},
        {"maze_id": 3, "height": 1},
        {"maze_id": 1, "square_size": 0},
        {"maze_id": 9},
    ]
    tables_dir = write_tables(
        tmp_path,
        maze_cells=SMALL_MAZE.cells(1) + LARGE_MAZE.cells(2) + CELLS_WITH_EXTRA_SQUARE,
        draw_requests=[
            row | {"request_id": request_id} for request_id, row in enumerate(requests)
        ]
        * 2,
    )
    drawings.draw_requested_grids(limited(2), tables_dir, str(tmp_path))

    assert {
        file.name: parse_svg(file) for file in (tmp_path / "drawings").iterdir()
    } == {
        "0.svg": expected(SMALL_MAZE.cells(1), 4, 3),
        "1.svg": expected(SMALL_MAZE.cells(1), 2, 5000, size=7),
        "2.svg": expected(SMALL_MAZE.cells(1), 4, 3, thin=1.25),
        "3.svg": expected(LARGE_MAZE.cells(2), 16, 8, size=10),
        "4.svg": expected(CELLS_WITH_EXTRA_SQUARE, 4, 1),
    }


def test_draws_latest_valid_file_with_loaded_dimensions(spark, tmp_path):
    file_rows = [
        save(1, 7, SMALL_MAZE.file(), hour=1),
        save(0, 7, LARGE_MAZE.file(height=99), hour=2),
        save(2, 7, SMALL_MAZE.file()[:-1], hour=3),
        save(3, 8, b""),
    ]
    drawings.draw_maze_files(
        spark, write_tables(tmp_path, maze_files=file_rows), str(tmp_path)
    )

    assert {
        file.name: parse_svg(file) for file in (tmp_path / "drawings").iterdir()
    } == {"7.svg": expected(LARGE_MAZE.cells(7), 16, 8)}


def test_extra_square_coordinates_beyond_int64_are_exact(spark, tmp_path):
    extra_cell = {
        "maze_id": 1,
        "pos": 12,
        "idx": 12,
        "row_no": -(2**62),
        "col_no": 1,
        "border": BOTTOM,
    }
    cells_without_exit = [
        cell | {"role": 0} if cell["role"] == EXIT else cell
        for cell in SMALL_MAZE.cells(1)
    ]
    request = {"request_id": 7, "maze_id": 1, "square_size": 2**31 - 2}
    cells = [*cells_without_exit, extra_cell | {"role": EXIT}]
    tables_dir = write_tables(tmp_path, maze_cells=cells, draw_requests=[request])

    drawings.grid_documents(spark, tables_dir, str(tmp_path))
    drawings.draw_requested_grids(spark, tables_dir, str(tmp_path))

    for name, size in (("1.svg", 50), ("7.svg", request["square_size"])):
        *_, wall, rect, label = ElementTree.parse(
            tmp_path / "drawings" / name
        ).getroot()
        top = extra_cell["row_no"] * size
        endpoints = [int(wall.get(attr)) for attr in ("x1", "y1", "x2", "y2")]
        assert endpoints == [size, top + size, 2 * size, top + size]
        assert (int(rect.get("x")), int(rect.get("y"))) == (size, top)
        assert abs(Fraction(label.get("y")) - top - Fraction(2 * size, 3)) < 1e-6


def test_draws_solvable_mazes_with_solution_overlay(limited, tmp_path):
    mazes = {
        1: SMALL_MAZE,
        2: random_maze(Random(1), 16, 8, 0.1),
        3: Maze.from_hex(2, 1, "3F4F"),
    }
    cells = [cell for maze_id, maze in mazes.items() for cell in maze.cells(maze_id)]

    documents_df = drawings.draw_solved_mazes(
        limited(100), write_tables(tmp_path, maze_cells=cells * 2), str(tmp_path)
    )

    assert collect_sorted_rows(documents_df, "maze_id") == [(1,), (2,)]
    for maze_id, width, height, n_moves, points, svg in collect_sorted_rows(
        documents_df
    ):
        maze, file = mazes[maze_id], tmp_path / "drawings" / f"{maze_id}.svg"
        route = find_shortest_route(maze)
        turns = [divmod(pos, maze.width) for pos in find_turning_points(route)]
        *maze_elements, (tag, line_attrs, _) = parse_svg(file)
        assert (width, height, n_moves) == (
            50 * maze.width,
            50 * maze.height,
            len(route) - 1,
        )
        assert points == " ".join(
            f"{50 * col + 25},{50 * row + 25}" for row, col in turns
        )
        assert (tag, line_attrs["points"], line_attrs["fill"]) == (
            "polyline",
            points,
            "none",
        )
        assert svg == file.read_text()
        assert maze_elements == expected(maze.cells(maze_id), maze.width, maze.height)


def test_empty_input_produces_no_documents(spark, empty_tables):
    assert drawings.grid_documents(spark, empty_tables).count() == 0
