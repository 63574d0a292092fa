"""Tests for all text jobs on sample, edge-case and empty tables, against SQL and held-out labels."""

from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pytest

from gridframe.llm import jobs, jobs_sql
from tests.llm.corpus import read_text_table, run_text_sql
from tests.llm.test_repeats import brute_force_spans, remove_spans
from tests.support.running import started_jobs
from tests.support.tables import assert_same_rows, collect_sorted_rows

PAGE_JOBS = ["archive_pages", "url_verdicts"]
DOCUMENT_JOBS = [
    "language_id",
    "near_duplicates",
    "benchmark_contamination",
    "document_quality",
    "piece_ids",
    "toxicity_scores",
    "repeated_substrings",
    "text_probabilities",
]
SQL_BY_JOB = {
    "near_duplicates": jobs_sql.NEAR_DUPLICATES,
    "archive_pages": jobs_sql.ARCHIVE_PAGES,
    "document_quality": jobs_sql.QUALITY_COUNTS,
    "text_probabilities": jobs_sql.UNIGRAM_SCORES,
}
FOLDS = {"language_id": (2, 4), "toxicity_scores": (1, 3), "text_probabilities": (1, 5)}


@pytest.fixture(
    scope="module", params=["sample_tables", "odd_text_tables", "empty_text_tables"]
)
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    with started_jobs(
        request, lambda job: getattr(jobs, job)(spark, tables).toArrow()
    ) as futures:
        yield futures


def held_out(job: str, docs: pa.Table) -> list[bool]:
    fold, n_folds = FOLDS[job]
    return [
        crc32(b"%d" % doc_id) % n_folds == fold for doc_id in docs["doc_id"].to_pylist()
    ]


@pytest.mark.parametrize("job", DOCUMENT_JOBS + PAGE_JOBS)
def test_returns_one_result_per_input_row(results, tables, job):
    table, key = ("pages", "page_id") if job in PAGE_JOBS else ("documents", "doc_id")
    result = results[job].result()

    assert collect_sorted_rows(result, key) == collect_sorted_rows(
        read_text_table(tables, table), key
    )
    columns_with_nulls = {
        name for name in result.column_names if result[name].null_count
    }
    assert columns_with_nulls <= {"refers_to", "rule", "pattern"}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_results_match_reference_sql(results, tables, job):
    docs = read_text_table(tables, "documents")
    docs = docs.append_column(
        "held_out", pa.array(held_out("text_probabilities", docs), "bool")
    )
    expected = run_text_sql(SQL_BY_JOB[job], tables, documents=docs)
    assert_same_rows(
        collect_sorted_rows(results[job].result(), *expected.column_names),
        collect_sorted_rows(expected),
    )


@pytest.mark.parametrize("job", FOLDS)
def test_assigns_folds_by_doc_id_checksum(results, job):
    result = results[job].result()
    assert result["held_out"].to_pylist() == held_out(job, result)


@pytest.mark.parametrize("job", ["language_id", "toxicity_scores"])
def test_scores_are_probabilities(results, job):
    assert all(0 <= score <= 1 for score in results[job].result()["score"].to_pylist())


@pytest.mark.parametrize("job", ["url_verdicts"])
def test_longest_site_rule_takes_precedence(results, tables, job):
    site_verdicts = collect_sorted_rows(run_text_sql(jobs_sql.SITE_VERDICTS, tables))
    expected = [(*row, verdict or "allow", None) for *row, verdict in site_verdicts]
    assert collect_sorted_rows(results[job].result()) == expected


@pytest.mark.parametrize("job", ["repeated_substrings"])
def test_repeated_substrings_match_brute_force(results, tables, job):
    docs = dict(
        collect_sorted_rows(read_text_table(tables, "documents"), "doc_id", "text")
    )
    texts = [(text or "").encode() for text in docs.values()]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, text, spans in zip(
            docs, texts, brute_force_spans(texts, 200), strict=True
        )
        for deduped in [remove_spans(text, spans)]
    ]
    assert collect_sorted_rows(results[job].result()) == expected


@pytest.mark.parametrize("job", ["benchmark_contamination"])
def test_contamination_matches_substring_search(results, tables, job):
    def normalize(text: str | None) -> str:
        return " ".join(
            "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        )

    benchmark = collect_sorted_rows(read_text_table(tables, "benchmark"))
    items = {(item_id, normalize(text)) for item_id, text in benchmark}
    docs = collect_sorted_rows(read_text_table(tables, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            sorted(
                item_id for item_id, item in items if item and item in normalized_text
            ),
        )
        for doc_id, normalized_text in (
            (doc_id, normalize(text)) for doc_id, text in docs
        )
    ]
    assert collect_sorted_rows(results[job].result(), "doc_id", "item_ids") == expected
