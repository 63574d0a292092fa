"""Tests for connected components and transitive grouping of near-duplicate mazes."""

from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from random import Random
from urllib.parse import urlparse

from gridframe.operators.components import connected_components
from gridframe.operators.similarity import group_near_duplicates
from gridframe.runtime import create_local_dataframe
from gridframe.sources.scratch import ScratchSpace
from gridframe.sources.tables import read_table
from tests.support.mazes import SMALL_MAZE, Maze, random_maze
from tests.support.tables import collect_sorted_rows, save, write_tables


def alter_borders(maze: Maze, positions: range) -> Maze:
    borders = [border ^ (pos in positions) for pos, border in enumerate(maze.borders)]
    return replace(maze, borders=borders)


def test_long_chain_and_star_each_form_one_component(spark):
    chain = Random(0).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (None, 1),
    ]

    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a bigint, b bigint")
    )

    expected_star = [(node, 300) for node in [*range(301, 400), 999]]
    assert (
        collect_sorted_rows(components_df)
        == [(node, 0) for node in range(1, 200)] + expected_star
    )


def test_unused_scratch_tables_are_deleted(spark):
    with ScratchSpace(spark) as scratch:
        tables = [scratch.table(spark.range(3)) for _ in range(2)]
        files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
        scratch.keep_only(tables[1])
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].parent.exists() and files[1].parent.parent.exists()


def test_near_duplicates_are_grouped_transitively_across_blocks(spark, tmp_path):
    large_maze = random_maze(Random(0), 11, 10)
    chain = [
        alter_borders(large_maze, range(n_altered)) for n_altered in range(0, 61, 6)
    ]
    branch = alter_borders(large_maze, range(104, 110))
    small_mazes = [
        SMALL_MAZE,
        SMALL_MAZE,
        alter_borders(SMALL_MAZE, range(1)),
        alter_borders(SMALL_MAZE, range(5, 7)),
    ]
    unmatched_mazes = [
        alter_borders(large_maze, range(67)),
        replace(large_maze, width=10, height=11),
    ]
    mazes = [*chain, branch, *unmatched_mazes, *small_mazes]
    file_rows = [
        save(file_id, file_id % 2, maze.file()) for file_id, maze in enumerate(mazes)
    ]
    files_df = read_table(
        spark, write_tables(tmp_path, maze_files=file_rows * 2), "maze_files"
    )

    groups_df = group_near_duplicates(files_df, block_bytes=2500)

    actual = [
        row[1:]
        for row in collect_sorted_rows(
            groups_df, "file_id", "group_id", "n_files", "n_mazes"
        )
    ]
    assert actual == [
        *[(0, 12, 2)] * 12,
        (12, 1, 1),
        (13, 1, 1),
        *[(14, 3, 2)] * 3,
        (17, 1, 1),
    ]
