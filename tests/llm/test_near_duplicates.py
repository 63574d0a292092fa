"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gridframe.llm.minhash import MinHash, ShingleSets
from gridframe.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from gridframe.llm.texts import Texts
from gridframe.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    tokenize_lowercase,
    generate_text,
)
from tests.support.tables import collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = tokenize_lowercase(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def brute_force_groups(texts: list[str | None], threshold: Fraction) -> list[tuple]:
    shingle_sets, roots = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if jaccard(shingle_sets[i], shingle_sets[j]) >= threshold:
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


@pytest.mark.parametrize(("percent", "block_bytes"), [(80, 2**22), (85, 20_000)])
def test_groups_match_brute_force_for_clusters_chains_and_threshold_ties(
    spark, percent, block_bytes
):
    rng = Random(percent)
    base = generate_text(rng, 150)
    chain = [generate_text(rng, 100, "bb")]
    variants = [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    unique_words = [f"w{n}" for n in range(104)]
    at_threshold = [" ".join(unique_words), " ".join(unique_words[: percent + 4])]
    below_threshold = " ".join(unique_words[-percent - 3 :])
    edited_variants = [apply_random_edits(rng, text, 1) for text in variants[:40]]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *variants,
        *edited_variants,
        *chain,
        *at_threshold,
        below_threshold,
    ]
    rng.shuffle(texts)

    groups_df = near_duplicate_groups(
        documents(spark, texts), MinHash(percent / 100), block_bytes
    )

    assert collect_sorted_rows(groups_df) == brute_force_groups(
        texts, Fraction(percent, 100)
    )


def test_odd_sketches_accurately_estimate_high_similarities():
    rng, minhash = Random(0), MinHash(0.85)
    base = generate_text(rng, 1000)
    texts = [apply_random_edits(rng, base, n_edits) for n_edits in range(20)]
    signatures = minhash.samples(ShingleSets.of(Texts.of(pa.array(texts)), 5))
    sketches = minhash.odd_sketches(signatures)

    estimates = minhash.estimates(sketches[0], sketches)

    errors = estimates - [
        float(jaccard(shingles(base), shingles(text))) for text in texts
    ]
    assert estimates[0] == 1 and np.abs(errors).mean() < 0.025


def test_band_collision_rate_matches_independent_permutations():
    rng, minhash = Random(1), MinHash(0.85)
    word_lists = [[f"{rng.random()}" for _ in range(104)] for _ in range(600)]
    texts = [" ".join(words[:n_words]) for words in word_lists for n_words in (104, 89)]
    signatures = minhash.samples(ShingleSets.of(Texts.of(pa.array(texts)), 5))
    bands = minhash.bands(signatures)
    sketches = minhash.odd_sketches(signatures)

    collisions = bands[0::2] == bands[1::2]

    assert collisions.mean() == pytest.approx(0.85**minhash.band_width, abs=0.02)
    assert collisions.any(axis=1).all()
    assert (
        minhash.estimates(sketches[0::2], sketches[1::2]).min()
        >= minhash.least_estimate
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(5, "a b"), (5, "a b"), (7, "A  b"), (None, "a b"), (8, None), (9, None)]
    docs_df = create_local_dataframe(spark, rows, "doc_id bigint, text string")

    deduped_df = drop_near_duplicates(
        docs_df.selectExpr("*", "'mine' AS kept", "1 AS key")
    )

    expected = [(None, "a b"), (5, "a b"), (8, None), (9, None)]
    assert collect_sorted_rows(deduped_df) == [(*row, "mine", 1) for row in expected]
