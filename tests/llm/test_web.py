"""Tests for URL filtering rules and WARC archives, using synthetic pages."""

import gzip
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from gridframe.llm import warc
from gridframe.llm.url_rules import Rule, RuleIndex, apply_url_rules
from gridframe.runtime import create_local_dataframe
from gridframe.sources.folders import list_files
from tests.support.tables import at_hour, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, payload binary"


@pytest.mark.parametrize(
    ("pattern", "fitting", "other"),
    [
        ("||ads.", "x.ads.net/", "roads.net/x.ads.y"),
        ("^casino^", "x.net/casino", "x.net/casinos"),
        ("/a/*/b*.gif", "x.net/a/1/2/b3.gif?x", "x.net/a/b.gif"),
        (".exe|", "x.net/a.exe.exe", "x.net/a.exe?x"),
        ("||x.net/a|", "x.net/a", "x.net/ab"),
    ],
)
def test_pattern_syntax(pattern, fitting, other):
    index = RuleIndex([Rule.pattern(pattern, "block")], {})
    assert index.best_rank(fitting) and not index.best_rank(other)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab./*^|", max_size=6), max_size=8), st.text("ab./?", max_size=10)
)
def test_index_candidates_include_all_matching_rules(rule_texts, url):
    rules = [
        make_rule(text, "block")
        for text in rule_texts
        for make_rule in (Rule.site, Rule.pattern)
    ]
    matching_rules = {rule for rule in rules if rule.compiled.match(url)}
    assert matching_rules <= set(RuleIndex(rules, {"a": 5}).candidates(url))


def test_rules_are_indexed_only_by_rarest_token():
    rules = [Rule.site(f"site{n}.example.com/news/", "block") for n in range(1000)]
    index = RuleIndex(rules, {"example": 90, "com": 99, "news": 40, "site7": 3})
    assert index.candidates("site7.example.com/news/1") == [rules[7]]
    assert index.candidates("example.com/news/1") == []


@pytest.mark.parametrize("rules_per_index", [2, 100])
def test_rule_precedence_is_site_then_length_then_block(spark, rules_per_index):
    rules = [
        Rule.pattern("/downloads/*.exe|", "block"),
        Rule.site("ok.net", "allow"),
        Rule.site("ok.net/a", "block"),
        Rule.site("ok.net/a", "allow"),
        Rule.site("ok.net/a/b", "allow"),
    ]
    cases = [
        (None, None, "block"),
        ("http://OK.net/a/bc", "ok.net/a/b", "allow"),
        *[("http://ok.net/ab", "ok.net/a", "block")] * 2,
        ("http://ok.net/downloads/x.exe", "ok.net", "allow"),
        ("http://ok.network/downloads/x.exe", "/downloads/*.exe|", "block"),
    ]
    pages_df = create_local_dataframe(
        spark, [(url, 1) for url, *_ in cases], "url string, verdict int"
    )

    result_df = apply_url_rules(
        pages_df, rules, default="block", rules_per_index=rules_per_index
    )

    assert collect_sorted_rows(result_df, "url", "rule", "verdict") == cases


def test_revisit_record_references_response_and_omits_payload(spark, tmp_path):
    rows = [(2, "http://b.test/ é\r\nWARC-Type: forged", b"hello"), (1, None, b"hello")]
    pages_df = create_local_dataframe(spark, rows, PAGES_SCHEMA).coalesce(1)

    archives_df = warc.write_archives(pages_df, str(tmp_path), written_at=at_hour(0))

    ((path, n_bytes),) = collect_sorted_rows(archives_df)
    assert [(file.name, file.stat().st_size) for file in tmp_path.iterdir()] == [
        (path, n_bytes)
    ]
    _, *records = (
        gzip.decompress((tmp_path / path).read_bytes()).decode().split("WARC/1.1\r\n")
    )
    response, revisit = (
        dict(re.findall(r"(WARC-\S+): (.*)\r", record)) for record in records
    )
    assert records[0].endswith("\r\n\r\nhello\r\n\r\n") and "hello" not in records[1]
    assert response["WARC-Payload-Digest"] == "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "about:blank"
    )
    assert (
        revisit["WARC-Target-URI"] == "http://b.test/%20%C3%A9%0D%0AWARC-Type:%20forged"
    )
    assert revisit["WARC-Date"] == "2025-03-01T00:00:00Z"


def test_archives_round_trip_arbitrary_payloads(limited, tmp_path):
    spark, archive_dir = limited(5), str(tmp_path)
    warc_like_payload = b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    payloads = [
        None,
        b"",
        b"ab",
        b"ab",
        Random(0).randbytes(3_000_000),
        *[warc_like_payload] * 30,
    ]
    rows = [(n, f"http://x.test/{n}", payload) for n, payload in enumerate(payloads)]
    rows = [(None, "http://x.test/", warc_like_payload), *rows, rows[-1]]
    pages_df = (
        create_local_dataframe(spark, rows, PAGES_SCHEMA)
        .selectExpr("*", "0 AS sha1")
        .repartition(3)
    )

    archives_df = warc.write_archives(
        pages_df, archive_dir, min_revisit_bytes=3, archive_bytes=2000
    )
    records_df = warc.read_archives(list_files(spark, archive_dir), archive_dir)

    assert archives_df.count() > 3
    expected_pages = [(page_id, url, payload or b"") for page_id, url, payload in rows]
    assert collect_sorted_rows(warc.restore_payloads(records_df)) == expected_pages
    expected_headers = [
        (n, len(payload), 5 if (n or 0) > 5 else None)
        for n, _, payload in expected_pages
    ]
    headers_df = warc.resolve_revisits(records_df)
    assert (
        collect_sorted_rows(headers_df, "page_id", "payload_bytes", "refers_to")
        == expected_headers
    )
    orphan_df = warc.resolve_revisits(records_df.filter("page_id = 9"))
    assert collect_sorted_rows(
        orphan_df, "record_type", "payload_bytes", "refers_to"
    ) == [("revisit", None, None)]


def test_truncated_archive_raises_error(spark, tmp_path):
    # The payload is deliberately shorter than its Content-Length.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    with pytest.raises(PySparkException, match="cut off"):
        warc.read_archives(list_files(spark, str(tmp_path)), str(tmp_path)).collect()
