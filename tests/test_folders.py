"""Test writing, listing and reading individual files in a folder."""

from hashlib import sha256

import pytest
from pyspark.errors import PySparkException

from gridframe.runtime import create_local_dataframe
from gridframe.sources.folders import list_files, read_folder, write_files
from gridframe.stores.folder_load import load_folder
from tests.support.tables import collect_sorted_rows
from tests.support.work import recorded_tasks


def test_write_files_streams_multiple_batches_in_order(spark, tmp_path):
    chunks_df = spark.range(30_000).selectExpr(
        "7 AS key", "-id AS place", "concat(id, ',') AS content", "id = 0 AS is_last"
    )

    manifest_df = write_files(
        chunks_df, str(tmp_path), "key", "concat(key, '.txt')", ["place"]
    )

    content = "".join(f"{number}," for number in reversed(range(30_000))).encode()
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "7.txt": content
    }
    assert collect_sorted_rows(manifest_df) == [
        (7, "7.txt", len(content), sha256(content).hexdigest())
    ]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        ("if(id < 25000, 'new', raise_error('lost'))", "lost"),
        ("'new'", "ended before its last"),
    ],
    ids=["input fails", "input breaks off"],
)
def test_failed_task_preserves_existing_file(spark, tmp_path, content, error):
    def build_unterminated_chunks(df):
        return df.selectExpr("key", f"{content} AS content", "false AS is_last")

    (tmp_path / "7.txt").write_text("old")
    df = spark.range(30_000).selectExpr("id", "7 AS key")
    with pytest.raises(PySparkException, match=error):
        write_files(
            df,
            str(tmp_path),
            "key",
            "concat(key, '.txt')",
            ["id"],
            build_unterminated_chunks,
        )

    assert (tmp_path / "7.txt").read_text() == "old"
    assert collect_sorted_rows(list_files(spark, str(tmp_path)), "path") == [("7.txt",)]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    df = spark.range(1).selectExpr("id", "'x' AS content")
    with pytest.raises(PySparkException, match="no plain path"):
        write_files(df, str(tmp_path / "inner"), "id", "'a/../../escaped'")
    assert [path.name for path in tmp_path.rglob("*")] == ["inner"]


def test_read_folder_includes_empty_and_nested_files_but_skips_hidden(spark, tmp_path):
    visible_files = {
        "empty.maze": b"",
        "a b/ü.maze": b"\x00\xff",
        "a b/deep/er/c.gz": b"plain",
    }
    for path, content in (
        visible_files | {".draft": b"x", "a b/_SUCCESS": b""}
    ).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)

    files_df = read_folder(spark, f"{tmp_path}/")

    assert dict(collect_sorted_rows(files_df, "path", "content")) == visible_files


def test_listing_under_single_subfolder_is_distributed_across_tasks(spark, tmp_path):
    paths = sorted(f"only/one/{n % 30}/{n}.maze" for n in range(300))
    for path in paths:
        (tmp_path / "tree" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / path).touch()

    with recorded_tasks(spark, tmp_path / "log") as tasks:
        path_rows = collect_sorted_rows(
            read_folder(spark, str(tmp_path / "tree")), "path"
        )

    assert sorted(path for (path,) in path_rows) == paths
    assert max(task.rows_shuffled for task in tasks) < len(paths) * 0.7


def test_list_files_returns_no_rows_for_missing_or_empty_folder(spark, tmp_path):
    assert list_files(spark, str(tmp_path)).isEmpty()
    assert list_files(spark, str(tmp_path / "missing")).isEmpty()


def test_load_folder_uses_provided_listing(spark, tmp_path):
    for name in "abc":
        (tmp_path / name).touch()
    listing_df = create_local_dataframe(spark, [("a",), ("c",), ("c",)], "path string")

    report_df = load_folder(spark, str(tmp_path), listing=listing_df)

    assert collect_sorted_rows(report_df, "file_name", "status") == [
        ("a", "BAD_MAGIC"),
        ("c", "BAD_MAGIC"),
    ]
