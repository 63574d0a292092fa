"""Tests that each pipeline stage drops its injected bad records and preserves clean documents."""

from random import Random

import pytest

import corpus_pipeline
from gridframe.llm.pieces import PieceModel
from gridframe.llm.tables import read_table
from gridframe.runtime import as_table
from tests.llm.corpus import (
    SYLLABLES,
    apply_random_edits,
    generate_text,
    write_text_tables,
)
from tests.support.tables import collect_sorted_rows

RNG = Random(0)
CLEAN_DOCS = [
    (generate_text(RNG, 150, language), language) for language in [*SYLLABLES] * 5
]
PASSAGE = generate_text(RNG, 60)
ITEM = generate_text(RNG, 20)
PREFIXES = [f"{generate_text(RNG, 80)}{punctuation}" for punctuation in ".!"]
INJECTED_DOCS = {
    100: None,
    101: "12345 !!!",
    102: CLEAN_DOCS[0][0],
    103: apply_random_edits(RNG, CLEAN_DOCS[0][0], 2),
    104: PREFIXES[0] + PASSAGE,
    105: PREFIXES[1] + PASSAGE,
    106: PASSAGE,
    107: f"{generate_text(RNG, 50)} {ITEM} {generate_text(RNG, 50)}",
}
DROPPED_IDS_BY_STAGE = {
    "language_id": {100, 101},
    "near_duplicates": {102, 103},
    "repeated_substrings": {106},
    "decontamination": {107},
    "tokenization": set(),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    rows = [
        {"doc_id": n, "text": text, "lang": lang}
        for n, (text, lang) in enumerate(CLEAN_DOCS)
    ]
    rows += [{"doc_id": doc_id, "text": text} for doc_id, text in INJECTED_DOCS.items()]
    tables_dir = tmp_path_factory.mktemp("pipeline")
    return write_text_tables(
        tables_dir, documents=rows + rows[:2], benchmark=[{"text": ITEM}]
    )


def test_each_stage_drops_expected_documents(spark, tables):
    docs_df, remaining_ids = read_table(spark, tables, "documents"), {
        *range(len(CLEAN_DOCS)),
        *INJECTED_DOCS,
    }
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        conflicting_columns = map(
            "0 AS {}".format, ("accepted", "kept", "removed", "contaminated", "ids")
        )
        docs_df = as_table(
            stage(spark, docs_df.selectExpr("*", *conflicting_columns), tables)
        )
        remaining_ids -= DROPPED_IDS_BY_STAGE[name]
        duplicate_ids = [0, 1] if name == "language_id" else []
        assert [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ] == sorted([*remaining_ids, *duplicate_ids])

    texts = [
        text
        for _, text in collect_sorted_rows(
            PieceModel.load().decode(docs_df), "doc_id", "decoded"
        )
    ]
    assert texts == [text for text, _ in CLEAN_DOCS] + PREFIXES


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    long_doc = {"doc_id": 3, "text": " ".join(f"word{n}" for n in range(50_000))}
    rows = [
        {"text": "no id"},
        {"doc_id": 1},
        {"doc_id": 2, "text": ""},
        long_doc,
        long_doc,
    ]
    tables = write_text_tables(tmp_path, documents=rows, benchmark=[{}])

    result_df = stage(spark, read_table(spark, tables, "documents"), tables)

    expected = {"language_id": [None, 3, 3], "near_duplicates": [None, 1, 2, 3]}
    assert [row[0] for row in collect_sorted_rows(result_df, "doc_id")] == expected.get(
        name, [None, 1, 2, 3, 3]
    )


def test_empty_input_returns_no_rows(spark, empty_text_tables):
    assert (
        corpus_pipeline.run(spark, empty_text_tables).select("doc_id", "ids").count()
        == 0
    )
