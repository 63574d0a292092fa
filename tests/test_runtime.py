"""Tests for shared folder resolution, runtime helpers and the CLI."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from gridframe import cli, runtime
from gridframe.catalog import JOBS
from tests.support.mazes import SMALL_MAZE
from tests.support.plans import estimated_bytes
from tests.support.tables import collect_sorted_rows, write_tables


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(conf=conf, sparkContext=spark_context)


def test_output_folder_defaults_to_unique_path_in_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})

    assert runtime.resolve_output_folder(session, None).startswith(
        "hdfs:///shared/gridframe-"
    )
    assert runtime.resolve_output_folder(
        session, None
    ) != runtime.resolve_output_folder(session, None)
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_mock_session(master, {}))


def test_local_session_does_not_require_checkpoint_dir():
    assert Path(runtime.get_shared_folder(make_mock_session("local[2]", {}))).is_dir()


def test_materialize_writes_reliable_checkpoint(spark):
    runtime.get_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))

    materialized_df = runtime.materialize(spark.range(3))

    assert set(checkpoint_dir.glob("rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3


def test_size_estimates_do_not_compound_in_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(4):
        df = runtime.as_table(df.join(df, "id"))

    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
    assert estimated_bytes(df) < 100_000


def test_partition_count_scales_from_default_parallelism_to_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 50_000)
    small, large, huge = (
        runtime.estimate_partition_count(session.range(10**power))
        for power in (1, 10, 15)
    )
    assert spark.sparkContext.defaultParallelism == small < large < huge == 50_000


def test_cli_list_describes_every_job(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


@pytest.mark.usefixtures("spark")
def test_cli_run_writes_and_prints_result(tmp_path, capsys):
    tables = write_tables(tmp_path, maze_cells=SMALL_MAZE.cells(1))

    cli.main(["run", "write_grids", "--tables", tables, "--output", str(tmp_path)])

    assert "1.maze" in capsys.readouterr().out
    assert collect_sorted_rows(tmp_path / "write_grids", "file_name") == [("1.maze",)]
    assert (tmp_path / "mazes" / "1.maze").exists()
