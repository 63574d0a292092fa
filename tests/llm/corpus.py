"""Small text tables for the tests. All texts, URLs and toxic words are synthetic."""

import re
from collections.abc import Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridframe.llm.tables import SCHEMAS
from gridframe.runtime import create_local_dataframe

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "ve"],
    "bb": ["sch", "ung", "ät", "ör", "ein", "zw", "ig", "pf"],
    "cc": ["eau", "qu", "oi", "ré", "ç", "ment", "aux", "è"],
    "dd": ["ст", "ро", "жи", "ва", "ны", "ще", "лю", "да"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two\tthree",
    "one two three",
    "1234 5678 !!! ???",
    "É é no break \x00 nul \x1c 😀😀 漢字かな",
    "a b c d e a b c d e a b c d e",
    "same line\n\nsame line\n \n \nsame line\r\n#*$%&|<>",
    "x" * 700,
]

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def generate_text(rng: Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    words = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of `texts` with sequential `doc_id`s starting at 0."""
    return create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(3)


def write_text_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all text tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, ddl in SCHEMAS.items():
        fields = (column.split() for column in ddl.split(","))
        schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_text_table(tables_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{tables_dir}/{name}.parquet")


def run_text_sql(query: str, tables_dir: str, **overrides: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(
                name, overrides.get(name, read_text_table(tables_dir, name))
            )
        return connection.sql(query).to_arrow_table()
