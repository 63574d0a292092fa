"""Test loading a user-supplied folder tree and exporting with user-defined file names."""

from hashlib import sha256

import pytest

from gridframe import cli
from gridframe.plans.files import export_named_mazes
from gridframe.stores.folder_load import load_folder
from tests.support.mazes import SMALL_MAZE
from tests.support.tables import collect_sorted_rows, save, write_tables
from tests.test_drawings import CELLS_WITH_EXTRA_SQUARE, expected, parse_svg
from tests.test_stores import snapshot_files

# The unsafe file names are synthetic test inputs.
EXPORT_REQUESTS = [
    ("a b/ü.maze", 1, "SUPERSEDED"),
    ("a b/ü.maze", 3, "WRITTEN"),
    ("a b/ü.maze", 2, "NO_VALID_MAZE"),
    (" .A%20#?*", 1, "WRITTEN"),
    ("é" * 100, 1, "WRITTEN"),
    ("../x", 2, "NO_VALID_MAZE"),
    ("picture.svg/../x", 1, "BAD_NAME"),
    *(
        (name, 1, "BAD_NAME")
        for name in ("a b", "picture", "", "/x", "x/", "./x", "c:x", "a\\b")
    ),
    *(
        (name, 1, "BAD_NAME")
        for name in ("a\nb", "a\x7f", "é" * 101, "ab/" * 333 + "cd")
    ),
]


def test_load_folder_reads_all_files_without_modifying_source(spark, tmp_path):
    source_dir = tmp_path / "my mazes"
    output_dir = tmp_path / "output"
    valid_content = SMALL_MAZE.file()
    content_by_path = {
        "a b/deep/ü": valid_content + b"?",
        ".hidden/_x.gz": valid_content[:-1],
        "0.maze": b"",
    }
    for path, content in content_by_path.items():
        (source_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / path).write_bytes(content)
    source_snapshot = snapshot_files(source_dir)

    cli.main(["load", str(source_dir), "--output", str(output_dir)])
    report_df = load_folder(spark, str(source_dir), str(output_dir))
    with pytest.raises(FileNotFoundError):
        load_folder(spark, str(tmp_path / "misspelt"), str(output_dir))

    rejected_rows = [(".hidden/_x.gz", 24, "MISSING_CELL"), ("0.maze", 0, "BAD_MAGIC")]
    checksum = sum(
        pos * code for pos, code in enumerate(SMALL_MAZE.file()[13:], start=1)
    )
    loaded_row = ("a b/deep/ü", 26, "OK", 4, 3, checksum)
    assert collect_sorted_rows(report_df) == [
        *((*row, None, None, None) for row in rejected_rows),
        loaded_row,
    ]
    assert collect_sorted_rows(output_dir / "quarantine") == rejected_rows
    assert collect_sorted_rows(output_dir / "squares") == [
        tuple(cell.values()) for cell in SMALL_MAZE.cells(loaded_row[0])
    ]
    assert snapshot_files(source_dir) == source_snapshot


@pytest.mark.parametrize("max_group_rows", [1000, 2], ids=["whole", "split"])
def test_export_writes_only_latest_valid_request_per_safe_name(
    limited, tmp_path, max_group_rows
):
    requests = [
        save(n, maze_id, b"") | {"file_name": name}
        for n, (name, maze_id, _) in enumerate(EXPORT_REQUESTS)
    ]
    tables = write_tables(
        tmp_path,
        maze_files=requests * 2,
        maze_cells=SMALL_MAZE.cells(1) + CELLS_WITH_EXTRA_SQUARE,
    )
    mazes_dir = tmp_path / "mazes"
    drawings_dir = tmp_path / "drawings"
    (mazes_dir / "a b").mkdir(parents=True)
    (mazes_dir / "a b/ü.maze").write_text("stale")

    report_df = export_named_mazes(limited(max_group_rows), tables, str(tmp_path))

    content_by_maze = {1: SMALL_MAZE.file(), 3: SMALL_MAZE.file() + b"\x0f"}
    expected_files = {
        name: content_by_maze[maze_id]
        for name, maze_id, status in EXPORT_REQUESTS
        if status == "WRITTEN"
    }
    assert collect_sorted_rows(report_df, "file_id", "status", "sha256") == [
        (
            n,
            status,
            (
                sha256(content_by_maze[maze_id]).hexdigest()
                if status == "WRITTEN"
                else None
            ),
        )
        for n, (_, maze_id, status) in enumerate(EXPORT_REQUESTS)
    ]
    assert snapshot_files(mazes_dir) == {
        mazes_dir / name: content for name, content in expected_files.items()
    }
    assert set(snapshot_files(drawings_dir)) == {
        drawings_dir / f"{name}.svg" for name in expected_files
    }
    assert parse_svg(drawings_dir / "a b/ü.maze.svg") == expected(
        CELLS_WITH_EXTRA_SQUARE, 4, 3
    )
