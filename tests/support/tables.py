"""Helpers for writing small input tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gridframe.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at_hour(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def save(file_id: int, maze_id: int, content: bytes, hour: float = 0) -> dict:
    """Build a `maze_files` row."""
    ids = {
        "file_id": file_id,
        "maze_id": maze_id,
        "file_name": f"saves/é {maze_id}.maze",
    }
    return ids | {"modified_at": at_hour(hour), "content": content}


def append_rows(tables_dir: str | Path, name: str, rows: Sequence[dict]) -> Path:
    """Append rows to an input table as a new Parquet file. Missing columns default to null."""
    fields = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    table_dir = Path(tables_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / ".draft")
    # Rename atomically so a running streaming query never reads a partially written file.
    return (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables and return their directory. Unspecified tables are written empty."""
    for name in SCHEMAS:
        append_rows(folder / "tables", name, tables.get(name, []))
    return str(folder / "tables")


def run_sql(query: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{tables_dir}/{name}.parquet"))
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Path, *columns: str
) -> list[tuple]:
    """Collect a result or Parquet table as sorted tuples, optionally selecting `columns`."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    elif isinstance(result, Path):
        result = pq.read_table(result)
    projected = result.select(columns) if columns else result
    sort_keys = [
        (field.name, "ascending")
        for field in projected.schema
        if not field.type.num_fields
    ]
    sorted_table = projected.sort_by(sort_keys, null_placement="at_start")
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = list(actual), list(expected)
    if actual == expected:
        return
    for row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=False
    ):
        rows_match = all(
            _values_match(*values) for values in zip(row, expected_row, strict=True)
        )
        assert rows_match, f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (
            value is not None,
            repr(value) if isinstance(value, list | None) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
