"""Tests that benchmark contamination is detected at any offset without Python UDFs."""

from collections import Counter
from math import log
from random import Random

import pytest

from gridframe.llm.decontamination import (
    SimHashSearch,
    with_fingerprint,
    with_contamination,
)
from gridframe.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.plans import get_executed_plan
from tests.support.tables import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def brute_force_matches(
    texts: list[list], items: list[list], search: SimHashSearch
) -> list:
    """Return the index, matching benchmark item IDs and best match similarity for each text."""

    def get_shingles(words: list, size: int) -> list[tuple]:
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    def sum_idf_weights(shingles: set) -> int:
        return sum(
            int(1e6 * log(1 + len(items) / doc_freq.get(shingle, 1)))
            for shingle in shingles
        )

    def iter_similarities(words: list, item_shingles: list[tuple]):
        text_shingles = get_shingles(words, len(item_shingles[0]))
        for start in (
            range(1 - len(item_shingles), len(text_shingles))
            if {*text_shingles} & {*item_shingles}
            else ()
        ):
            window = text_shingles[max(start, 0) : start + len(item_shingles)]
            has_aligned_match = any(
                a == b for a, b in zip(window, item_shingles[max(-start, 0) :])
            )
            if has_aligned_match or len(window) == min(
                len(item_shingles), len(text_shingles)
            ):
                yield sum_idf_weights({*window} & {*item_shingles}) / sum_idf_weights(
                    {*window, *item_shingles}
                )

    shingles_by_item = [
        get_shingles(item, min(search.shingle_words, len(item))) for item in items
    ]
    doc_freq = Counter(
        shingle for item_shingles in shingles_by_item for shingle in {*item_shingles}
    )
    results = []
    for doc_id, words in enumerate(texts):
        best_scores = (
            max(iter_similarities(words, item_shingles), default=0)
            for item_shingles in shingles_by_item
        )
        matches = {
            item_id: score
            for item_id, score in enumerate(best_scores)
            if score >= search.min_similarity
        }
        results.append(
            (doc_id, [*matches], pytest.approx(max(matches.values(), default=0)))
        )
    return results


def test_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = Random(0)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(70)]
    windows = [
        (i, width, hashes[i : i + width]) for i, width in enumerate([1, 3, 11, 33, 63])
    ]

    result_df = with_fingerprint(
        create_local_dataframe(
            spark, windows, "start int, width int, voters array<bigint>"
        )
    )

    for start, width, fingerprint in collect_sorted_rows(result_df):
        bit_counts = [
            sum(h >> bit & 1 for h in hashes[start : start + width])
            for bit in range(64)
        ]
        assert fingerprint == to_signed_int64(
            sum((2 * n > width) << bit for bit, n in enumerate(bit_counts))
        )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "search", [SimHashSearch(), SimHashSearch(radius=3, n_blocks=4)]
)
def test_index_finds_all_fingerprints_within_hamming_radius(spark, search):
    rng = Random(0)
    schema = "id int, width int, fingerprint bigint"
    fingerprints = [rng.getrandbits(64) for _ in range(400)]
    bit_masks = [1 << n for n in range(64)]
    flipped = [
        bits ^ sum(rng.sample(bit_masks, search.radius)) for bits in fingerprints
    ]
    index_df, probes_df = (
        create_local_dataframe(
            spark,
            [(n, 9, to_signed_int64(bits)) for n, bits in enumerate(side)],
            schema,
        )
        for side in (fingerprints, flipped)
    )

    matched_df = search.probes(probes_df).join(search.index(index_df), ["id", "slot"])

    assert matched_df.select("id").distinct().count() == len(fingerprints)


def test_detects_items_of_any_length_at_any_offset(spark):
    rng = Random(0)
    lengths = [1, 4, 9, 14, 23, 40, 59, 79, 150]
    items = [" ".join(f"i{length}w{n}" for n in range(length)) for length in lengths]
    exact_match_cases = [
        (
            f"{generate_text(rng, offset)} {item} {generate_text(rng, offset % 2 * 30)}",
            [item_id],
        )
        for item_id, item in enumerate(items)
        for offset in range(17)
    ]
    cases = [
        *exact_match_cases,
        *((text, []) for text in EDGE_CASE_TEXTS),
        (
            f"{items[3].upper().replace(' ', '!!\n')} and {items[4]} twice {items[4]}",
            [3, 4],
        ),
        (items[8].replace("i150w70", "changed"), [8]),
        (items[6][: len(items[6]) // 2] + generate_text(rng, 60), []),
        (" ".join(reversed(items[5].split())), []),
    ]
    docs_df = documents(spark, [text for text, _ in cases])
    benchmark_df = create_local_dataframe(spark, list(enumerate(items)), ITEMS_SCHEMA)

    result_df = with_contamination(
        docs_df, benchmark_df, SimHashSearch(max_index_rows=8000)
    )

    expected = [(n, bool(item_ids), item_ids) for n, (_, item_ids) in enumerate(cases)]
    assert (
        collect_sorted_rows(result_df, "doc_id", "contaminated", "item_ids") == expected
    )


def test_downweights_shared_shingles_and_handles_nulls_and_duplicates(spark):
    words = [f"w{n}" for n in range(40)]
    item = " ".join(words)
    near_duplicate = " ".join(["other", *words[1:]])
    same_prefix = " ".join([*words[:5], *"abcdefghij"])
    benchmark_df = create_local_dataframe(
        spark, [(1, item), (1, item), (None, same_prefix), (3, None)], ITEMS_SCHEMA
    )
    rows = [
        (7, near_duplicate),
        (7, near_duplicate),
        (None, same_prefix),
        (None, "clean"),
    ]
    docs_df = create_local_dataframe(spark, rows, "doc_id bigint, text string")

    result_df = with_contamination(
        docs_df.selectExpr("*", "'x' AS similarity", "0 AS words"), benchmark_df
    )

    rare_idf = log(1 + 2 / 1)
    common_idf = log(1 + 2 / 2)
    expected_similarity = pytest.approx(35 * rare_idf / (36 * rare_idf + common_idf))
    assert collect_sorted_rows(
        result_df, "doc_id", "contaminated", "item_ids", "similarity"
    ) == [
        (None, False, [], 0),
        (None, True, [], 1),
        *[(7, True, [1], expected_similarity)] * 2,
    ]


@pytest.mark.parametrize(
    "search", [SimHashSearch(), SimHashSearch(0.5, shingle_words=3)]
)
def test_fuzzy_matching_agrees_with_brute_force_at_any_offset(spark, search):
    # The benchmark items and the edits applied to them are synthetic.
    rng = Random(0)
    items = [
        generate_text(rng, length).split() for length in (15, 30, 49, 52, 55, 59, 100)
    ]
    items += [items[3][:30] + items[4][:25], items[0] * 3]
    texts = []
    for item in items:
        for offset in range(12):
            edit_pos, prefix = (
                rng.randrange(len(item)),
                generate_text(rng, offset * 7).split(),
            )
            head, tail, suffix = (
                item[:edit_pos],
                item[edit_pos:],
                generate_text(rng, offset % 3 * 20).split(),
            )
            variants = [
                [*head, "x", *tail[1:]],
                [*head, "x", *tail],
                head + tail[1:],
                tail + head,
            ]
            texts += [prefix + variant + suffix for variant in variants]
            texts += [item[offset:] + suffix, prefix + item[: len(item) - offset]]
    benchmark_df = create_local_dataframe(
        spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )

    result_df = with_contamination(
        documents(spark, [*map(" ".join, texts)]), benchmark_df, search
    )

    expected = brute_force_matches(texts, items, search)
    assert (
        collect_sorted_rows(result_df, "doc_id", "item_ids", "similarity") == expected
    )
