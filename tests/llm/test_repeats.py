"""Tests that repeated substring detection exactly matches a brute-force sliding-window count."""

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridframe.llm.burrows_wheeler import common_prefix_lengths, suffix_array
from gridframe.llm.repeats import remove_repeats
from gridframe.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support.tables import collect_sorted_rows


def brute_force_spans(texts: list[bytes], length: int) -> list[list[dict]]:
    windows_by_doc = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    spans_by_doc = [[] for _ in texts]
    for windows, spans in zip(windows_by_doc, spans_by_doc, strict=True):
        for start in (i for i, window in enumerate(windows) if counts[window] > 1):
            if not spans or spans[-1]["end"] < start:
                spans.append({"start": start})
            spans[-1]["end"] = start + length
    return spans_by_doc


def remove_spans(text: bytes, spans: list[dict]) -> bytes:
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_backward_search_computes_lcp_array_up_to_limit(symbols, n_periods, limit):
    text = np.array(symbols * n_periods, np.uint8)
    suffixes = suffix_array(text, limit)
    rotations = [
        np.resize(np.roll(text, -start), limit).tobytes() for start in suffixes
    ]

    assert rotations == sorted(rotations) and sorted(suffixes) == list(range(len(text)))
    expected = [len(commonprefix(pair)) for pair in zip(rotations, rotations[1:])]
    assert common_prefix_lengths(text[suffixes - 1], limit).tolist() == [
        0,
        *expected,
        0,
    ]


@pytest.mark.parametrize(("length", "shard_bytes"), [(200, 2**20), (30, 2000)])
def test_removal_matches_brute_force_for_frequent_passages_and_near_duplicates(
    spark, length, shard_bytes
):
    rng = Random(length)
    passage = generate_text(rng, 50, "cc")
    base = generate_text(rng, 150, "dd")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 9)} {passage}{generate_text(rng, 9)}"
            for _ in range(60)
        ),
        *(apply_random_edits(rng, base, n % 3) for n in range(30)),
        "ab" * 400 + generate_text(rng, 60) + "ba" * 90,
        "q" * length,
        "z" * (length + 1),
    ]
    encoded_texts = [(text or "").encode() for text in texts]

    deduped_df = remove_repeats(documents(spark, texts), length, shard_bytes)

    spans = brute_force_spans(encoded_texts, length)
    expected = [
        (n, spans[n], remove_spans(encoded_texts[n], spans[n]))
        for n in range(len(texts))
    ]
    assert (
        collect_sorted_rows(deduped_df, "doc_id", "removed", "kept_bytes") == expected
    )


def test_handles_split_utf8_characters_edge_case_ids_and_column_conflicts(spark):
    # In UTF-8, "é" and "è" share their first byte, and "é" and "©" share their last byte.
    rows = [
        (1, "é shared é!"),
        (None, "© shared è?"),
        (1, "only here"),
        (2, "twice"),
        (2, "twice"),
    ]
    docs_df = create_local_dataframe(spark, rows, "doc_id bigint, text string")

    deduped_df = remove_repeats(
        docs_df.selectExpr("*", "'x' AS removed", "7 AS key"), min_length=5
    )

    assert collect_sorted_rows(
        deduped_df, "doc_id", "kept_text", "kept_bytes", "key"
    ) == [
        (None, "?", b"\xc2\xa8?", 7),
        (1, "!", b"\xc3\xa9!", 7),
        (1, "only here", b"only here", 7),
        *[(2, "twice", b"twice", 7)] * 2,
    ]
