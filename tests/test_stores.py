"""Tests that stores reach the same state when batches are reordered, replayed or interrupted."""

from pathlib import Path
from random import Random

import pytest

from gridframe.plans.files import resume_file_ingest
from gridframe.plans.files_sql import RESUME_FILE_INGEST
from gridframe.runtime import create_local_dataframe
from gridframe.sources.tables import read_table
from gridframe.stores.batch_tables import BatchTable, KeyedTable
from gridframe.stores.daily_ingest import DailyIngest
from gridframe.stores.maze_store import MazeStore
from gridframe.stores.sorted_tables import build_pushdown_filter
from tests.support.mazes import SMALL_MAZE, random_maze
from tests.support.tables import (
    append_rows,
    collect_sorted_rows,
    run_sql,
    save,
    write_tables,
)

LARGE_MAZE = random_maze(Random(0), 10, 9)
SAVES = [
    save(1, 1, LARGE_MAZE.file(), hour=1),
    save(2, 1, LARGE_MAZE.turned().file(), hour=30),
    save(3, 1, SMALL_MAZE.file(), hour=30),
    save(4, 1, b"MAZE", hour=60),
    save(5, 3, LARGE_MAZE.file(), hour=61),
]


class SimulatedCrash(Exception):
    pass


def crash(*_):
    raise SimulatedCrash


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    cells = LARGE_MAZE.cells(1) + SMALL_MAZE.cells(2) + SMALL_MAZE.cells(3)[1:]
    return write_tables(
        tmp_path_factory.mktemp("stores"), maze_cells=cells, maze_files=SAVES * 2
    )


def test_batch_table_ignores_uncommitted_batches_and_overwrites_on_retry(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert (collect_sorted_rows(table.read()), table.next_batch()) == ([], 0)

    for batch_id, row_id in [(0, 5), (0, 1), (1, 9)]:
        table.write(spark.range(row_id, row_id + 1), batch_id)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()

    assert (collect_sorted_rows(table.read()), table.next_batch()) == ([(1, 0)], 1)


def test_upsert_keeps_latest_row_and_reads_skip_compacted_batches(spark, tmp_path):
    schema = "id bigint, note string"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], fan_in=2)
    changes = [
        [(1, "a"), (2, "a"), (None, "a")],
        [(2, None)],
        [(None, "c")],
        [(3, "d")],
        [],
        [],
    ]
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        table.upsert(create_local_dataframe(spark, changes[batch_id], schema), batch_id)

    assert collect_sorted_rows(table.read()) == [
        (None, "c"),
        (1, "a"),
        (2, None),
        (3, "d"),
    ]
    assert collect_sorted_rows(table.read(before=2)) == [
        (None, "a"),
        (1, "a"),
        (2, None),
    ]
    scanned_partitions = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_partitions == {"batch=0", "batch=4", "batch=5"}


def test_pushdown_filter_matches_all_keys_and_is_selective(spark):
    keys = [-(2**63), 2**63 - 1, *range(0, 3000, 3), *range(10**6, 10**7, 10**6)]
    keys_df = create_local_dataframe(spark, [(key,) for key in keys], "id bigint")

    assert keys_df.filter(build_pushdown_filter(keys_df)).count() == len(keys)
    assert spark.range(2 * 10**6).filter(build_pushdown_filter(keys_df)).count() < 3000


@pytest.mark.parametrize(
    ("deliveries", "n_changed"),
    [(["1", "2, 4", "3, 5"], [1, 1, 2]), (["5, 4, 3", "2, 1", "5, 4, 3"], [2, 0, 0])],
    ids=["oldest first", "newest first and repeated"],
)
def test_merge_keeps_latest_valid_file_in_any_arrival_order(
    spark, tables, tmp_path, deliveries, n_changed
):
    store = MazeStore(spark, str(tmp_path))
    files_df = read_table(spark, tables, "maze_files")
    store.seed(read_table(spark, tables, "maze_cells"))

    assert [
        store.merge(files_df.filter(f"file_id IN ({ids})")) for ids in deliveries
    ] == n_changed

    expected = SMALL_MAZE.cells(1) + SMALL_MAZE.cells(2) + LARGE_MAZE.cells(3)
    assert collect_sorted_rows(store.squares(), *expected[0]) == [
        tuple(cell.values()) for cell in expected
    ]
    assert collect_sorted_rows(store.report().drop("checksum")) == [
        (1, 3, "REPLACED", 12),
        (2, None, "KEPT", 12),
        (3, 5, "ADDED", 90),
    ]


def test_interrupted_merge_leaves_store_unchanged(spark, tables, tmp_path, monkeypatch):
    store = MazeStore(spark, str(tmp_path))
    files_df = read_table(spark, tables, "maze_files")
    store.merge(files_df.filter("file_id = 1"))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "upsert", crash)
        store.merge(files_df)
    assert collect_sorted_rows(store.report(), "file_id", "n_squares") == [(1, 90)]

    store.merge(files_df)
    assert collect_sorted_rows(store.report(), "file_id", "n_squares") == [
        (3, 12),
        (5, 90),
    ]


def test_compaction_preserves_data_and_reads_scan_one_batch(spark, tables, tmp_path):
    store = MazeStore(spark, str(tmp_path))
    files_df = read_table(spark, tables, "maze_files")
    store.merge(files_df.filter("file_id IN (1, 5)"))
    store.merge(files_df)
    state_before = collect_sorted_rows(store.squares()), collect_sorted_rows(
        store.report()
    )

    store.compact()

    assert (
        collect_sorted_rows(store.squares()),
        collect_sorted_rows(store.report()),
    ) == state_before
    scanned_partitions = {
        Path(file).parent.name
        for file in store.squares().inputFiles()
        if "/squares/" in file
    }
    assert scanned_partitions == {"batch=2"}


def test_ingest_resumes_after_partial_write(spark, tables, tmp_path, monkeypatch):
    def create_ingest() -> DailyIngest:
        return DailyIngest(spark, str(tmp_path))

    files_df = read_table(spark, tables, "maze_files")
    assert create_ingest().run(files_df, share=0.5) == 1
    first_day_snapshot = snapshot_files(tmp_path / "squares" / "drop_day=2025-03-01")

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BatchTable, "write", crash)
        create_ingest().run(files_df)
    assert create_ingest().report().count() == 1

    assert create_ingest().run(files_df) == 2
    assert collect_sorted_rows(create_ingest().report()) == collect_sorted_rows(
        run_sql(RESUME_FILE_INGEST, tables)
    )
    assert (
        snapshot_files(tmp_path / "squares" / "drop_day=2025-03-01")
        == first_day_snapshot
        != {}
    )

    final_snapshot = snapshot_files(tmp_path)
    assert create_ingest().run(files_df) == 0
    assert snapshot_files(tmp_path) == final_snapshot


def test_ingest_resumes_midway_and_processes_late_files_exactly_once(spark, tmp_path):
    tables = write_tables(tmp_path, maze_files=SAVES[:3])
    output = tmp_path / "output"
    resume_file_ingest(spark, tables, str(output))
    commit_log_df = spark.read.parquet(str(output / "finished_drops"))
    assert collect_sorted_rows(commit_log_df, "file_id", "batch") == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]

    append_rows(
        tables,
        "maze_files",
        [save(8, 1, SMALL_MAZE.file(), 2), save(9, 1, b"", 3), SAVES[0]],
    )
    report = collect_sorted_rows(resume_file_ingest(spark, tables, str(output)))
    final_snapshot = snapshot_files(output)

    assert report == collect_sorted_rows(run_sql(RESUME_FILE_INGEST, tables))
    assert collect_sorted_rows(resume_file_ingest(spark, tables, str(output))) == report
    assert snapshot_files(output) == final_snapshot
