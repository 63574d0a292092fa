"""Tests that the language, toxicity and quality classifiers generalize to unseen text."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

from gridframe.llm import jobs, ngrams
from gridframe.llm.language import LanguageCodes, build_codewords
from gridframe.llm.quality import LikelihoodRatio, with_quality_metrics
from gridframe.llm.tables import read_table
from gridframe.llm.toxicity import ToxicityModel
from gridframe.runtime import create_local_dataframe
from tests.llm.corpus import SYLLABLES, documents, generate_text, read_text_table
from tests.support.tables import collect_sorted_rows

# Synthetic placeholders for insults.
TOXIC_WORDS = ["grobnik", "zlurgface", "wuxwit"]


def with_labels(predictions, tables_dir: str) -> pd.DataFrame:
    docs, labels = (
        read_text_table(tables_dir, name).to_pandas()
        for name in ("documents", "labels")
    )
    return (
        predictions.toPandas()
        .merge(docs, on="doc_id")
        .merge(labels, on="doc_id", how="left")
    )


@pytest.fixture(scope="module")
def languages(spark):
    rng = Random(0)
    rows = [
        (generate_text(rng, 100, language), language) for language in [*SYLLABLES] * 10
    ]
    edge_cases = [(None, "zz"), ("123", "zz"), ("unlabelled", None)]
    return LanguageCodes.fit(
        create_local_dataframe(spark, rows + edge_cases, "text string, lang string")
    )


def test_chunking_preserves_ngram_counts(monkeypatch):
    featurizer = ngrams.CharacterNgrams(range(2, 5), 20)
    text = generate_text(Random(0), 12, "cc")
    unchunked = [array.tolist() for array in featurizer.counts(text)]
    monkeypatch.setattr(ngrams, "_STRETCH", 7)

    assert [
        array.tolist() for array in featurizer.counts(f"{text.upper()}?!")
    ] == unchunked
    expected = Counter(
        f" {text} "[i : i + n] for n in (2, 3, 4) for i in range(len(text) + 3 - n)
    )
    assert sorted(unchunked[1]) == sorted(expected.values())


@pytest.mark.parametrize(
    ("n_languages", "least_distance"), [(2, 1), (4, 4), (6, 16), (40, 14)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, least_distance):
    codewords = build_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)
    assert distances[np.triu_indices(n_languages, 1)].min() >= least_distance


def test_decoding_corrects_single_bit_errors(languages):
    for index, codeword in enumerate(languages.codewords):
        single_bit_flips = codeword * (1 - 2 * np.eye(len(codeword)))
        assert set(languages.distances(single_bit_flips).argmin(axis=1)) == {index}


def test_identifies_known_languages_and_rejects_other_text(spark, languages):
    rng = Random(1)
    texts = [
        *(generate_text(rng, 6, language) for language in SYLLABLES),
        None,
        "",
        "12 !?",
        "漢字かな",
    ]
    docs = documents(spark, texts).selectExpr("*", "'clash' AS score")

    predictions = collect_sorted_rows(
        languages.predict(docs), "doc_id", "lang_pred", "ambiguous", "accepted"
    )

    assert languages.languages == [*SYLLABLES]
    assert [row[1:] for row in predictions[:4]] == [
        (name, False, True) for name in SYLLABLES
    ]
    assert [row[1:] for row in predictions[4:7]] == [("und", False, False)] * 3
    assert predictions[7][2:] == (True, False)


def test_mixed_language_text_has_small_top_two_gap(languages):
    rng = Random(2)
    aa_text = generate_text(rng, 400, "aa")[:1500]
    dd_text = generate_text(rng, 400, "dd")[:1500]
    margins = np.array(
        [languages.margins(aa_text), languages.margins(aa_text + dd_text)]
    )
    distances = np.sort(languages.distances(margins))
    monolingual_gap, mixed_gap = distances[:, 1] - distances[:, 0]
    assert mixed_gap < 0.05 < 1 < monolingual_gap


def test_fit_raises_on_too_many_languages(spark):
    docs = spark.range(5).selectExpr("'text' AS text", "string(id) AS lang")
    with pytest.raises(ValueError, match="more than 4"):
        LanguageCodes.fit(docs, max_languages=4)


def test_language_accuracy_on_held_out_documents(spark, sample_tables):
    docs = with_labels(jobs.language_id(spark, sample_tables), sample_tables).query(
        "held_out"
    )
    assert (docs.lang_pred == docs.lang).mean() >= 0.99
    assert docs.ambiguous.mean() <= 0.01


def test_flags_toxic_words_regardless_of_text_length(spark):
    rng = Random(0)

    def make_text(n_words: int, toxic: int) -> str:
        return " ".join(
            [generate_text(rng, n_words), *rng.choices(TOXIC_WORDS, k=2 * toxic)]
        )

    rows = [
        (make_text(rng.randint(5, 200), toxic), toxic) for toxic in [0, 0, 0, 1] * 60
    ]
    edge_cases = [(None, 0), ("x", None), ("y", 7)]
    train_df = create_local_dataframe(
        spark, rows + edge_cases, "text string, toxic int"
    )
    model = ToxicityModel.fit(train_df, max_fit_rows=150)
    texts = [
        make_text(20, 1),
        make_text(50_000, 1),
        make_text(20, 0),
        make_text(50_000, 0),
        "",
        None,
    ]

    predictions = model.predict(
        documents(spark, texts).selectExpr("*", "'clash' AS predicted")
    )

    assert [
        flag for _, flag in collect_sorted_rows(predictions, "doc_id", "predicted")
    ] == [1, 1, 0, 0, 0, 0]
    assert (
        ToxicityModel.fit(train_df.repartition(5), 150).weights == model.weights
    ).all()


def test_word_seen_in_clean_text_is_toxic_only_when_repeated(spark):
    rng = Random(0)

    def make_text(n_occurrences: int) -> str:
        return " ".join(
            [
                generate_text(rng, 40),
                *[f"{TOXIC_WORDS[0]} {generate_text(rng, 3)}"] * n_occurrences,
            ]
        )

    rows = [
        (make_text(n_occurrences), int(n_occurrences > 1))
        for n_occurrences in [0, 0, 0, 1, 8] * 12
    ]
    model = ToxicityModel.fit(
        create_local_dataframe(spark, rows, "text string, toxic int")
    )
    prefix = generate_text(rng, 40)

    single_prob, repeated_prob = (
        model.probability(prefix + f" {TOXIC_WORDS[0]} x" * n_occurrences)
        for n_occurrences in (1, 8)
    )

    assert single_prob < 0.7 <= repeated_prob


def test_toxicity_metrics_on_held_out_documents(spark, sample_tables):
    docs = with_labels(jobs.toxicity_scores(spark, sample_tables), sample_tables).query(
        "held_out"
    )
    toxic = docs.query("toxic == 1")
    clean = docs.query("toxic == 0")
    assert np.greater.outer(toxic.score.values, clean.score.values).mean() >= 0.95
    assert toxic.predicted.mean() >= 0.7 and clean.predicted.mean() <= 0.02


def test_quality_score_is_normalized_by_ngram_count(spark):
    rng = Random(0)

    def make_noisy_text(n_words: int) -> str:
        return generate_text(rng, n_words).replace(" ", " | ")

    rows = [(generate_text(rng, 300), trusted) for trusted in [True, None] * 30]
    rows += [(make_noisy_text(300), False) for _ in range(10)] + [(None, True)]
    model = LikelihoodRatio.fit(
        create_local_dataframe(spark, rows, "text string, trusted boolean")
    )
    texts = [
        generate_text(rng, 30),
        generate_text(rng, 9000),
        make_noisy_text(30),
        make_noisy_text(9000),
        generate_text(rng, 9),
        None,
    ]

    scored = with_quality_metrics(
        documents(spark, texts).selectExpr("*", "'clash' AS kept"), model
    )

    _, kept, scores = zip(
        *collect_sorted_rows(scored, "doc_id", "kept", "score"), strict=True
    )
    assert kept == (True, True, False, False, False, False)
    assert scores[2] == pytest.approx(scores[3], rel=0.15) and scores[5] == 0


def test_quality_filter_on_held_out_documents(spark, sample_tables):
    docs, labels = (
        read_table(spark, sample_tables, name) for name in ("documents", "labels")
    )
    docs = docs.join(labels, "doc_id", "left")
    model = LikelihoodRatio.fit(
        docs.selectExpr("*", "quality = 1 AND doc_id % 2 = 0 AS trusted")
    )

    scored = (
        with_quality_metrics(docs.where("doc_id % 2 = 1"), model)
        .where("NOT base_failed")
        .toPandas()
    )

    retention_rate = scored.groupby("quality").kept.mean()
    assert retention_rate[1] >= 0.99 and retention_rate[0] <= 0.1
