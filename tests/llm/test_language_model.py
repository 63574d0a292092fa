"""Test that the language model is a valid distribution and outperforms a unigram baseline."""

from collections import Counter
from dataclasses import replace
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from gridframe.llm import jobs
from gridframe.llm.language_model import LanguageModel, TrainingConfig, _hash_suffixes
from gridframe.llm.log_bilinear import LogBilinear
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.tables import assert_same_rows, collect_sorted_rows
from tests.support.work import recorded_tasks

COUNTING_TEXT = "one two three four five six seven"


@pytest.fixture
def network():
    untrained = LogBilinear.untrained(np.arange(1, 7) / 21, context=2, width=3)
    random_params = np.random.default_rng(0).normal(0, 0.5, len(untrained.parameters))
    return replace(untrained, parameters=random_params)


def test_probabilities_after_any_context_add_up_to_one(network):
    *contexts, classes = np.indices((6, 6, 6)).reshape(3, -1)
    probs = np.exp(network.log_probabilities(np.column_stack(contexts), classes))
    assert probs.reshape(36, 6).sum(axis=1) == pytest.approx(np.ones(36))


def test_probabilities_add_up_to_one_where_exponentials_overflow(network):
    scaled_network = replace(network, parameters=network.parameters * 30)
    test_probabilities_after_any_context_add_up_to_one(scaled_network)


def make_random_model(context: int, width: int = 4, spread: float = 0.5) -> LogBilinear:
    """Build a random single-precision model with 6 classes and 300 word vectors."""
    rng = np.random.default_rng(0)
    network = LogBilinear.untrained(
        np.arange(1, 7) / 21, context, width, n_word_vectors=300
    )
    network.parameters[:] = rng.normal(0, spread, len(network.parameters))
    network.word_vectors[1:] = rng.normal(0, spread, (300, width))
    return network


@pytest.mark.parametrize("context", [1, 2, 3])
@pytest.mark.parametrize("spread", [0.5, 1.5, 3])
def test_probabilities_match_softmax_of_scores(context, spread):
    network = make_random_model(context, spread=spread)
    rng = np.random.default_rng(1)
    word_ids = rng.integers(-300, 301, (12_000, context)).clip(0)
    context_classes = rng.integers(6, size=word_ids.shape)
    targets = rng.integers(6, size=len(word_ids))
    vectors, position_weights, biases = np.split(
        network.parameters.astype(float), [24, 24 + 16 * context]
    )
    inputs = vectors.reshape(6, 4)[context_classes] + network.word_vectors[word_ids]
    predictions = inputs.reshape(len(word_ids), -1) @ position_weights.reshape(-1, 4)
    scores = (
        predictions @ vectors.reshape(6, 4).T + biases + np.log(network.frequencies)
    )
    expected = scores[np.arange(len(word_ids)), targets] - np.logaddexp.reduce(
        scores, axis=1
    )

    log_probs = network.log_probabilities(
        np.uint32(6 * word_ids + context_classes), targets
    )

    assert log_probs == pytest.approx(expected, abs=1e-6 * np.abs(scores).max())


def test_repeated_context_is_normalised_once(monkeypatch):
    network = make_random_model(context=2)
    original_exp = np.exp
    input_sizes = []
    targets, word_ids, context_classes = np.indices((6, 300, 6)).reshape(3, -1)
    contexts = np.column_stack((6 * (word_ids + 1), context_classes))

    def exp_spy(scores, **kwargs):
        input_sizes.append(scores.size)
        return original_exp(scores, **kwargs)

    monkeypatch.setattr(np, "exp", exp_spy)
    network.log_probabilities(contexts, targets)

    assert 0 < sum(input_sizes) < 6 * len(contexts) / 4


@pytest.mark.parametrize("width", [3, 4])
def test_word_vector_update_sums_gradients_over_context_positions(width, monkeypatch):
    network = make_random_model(2, width)
    original_gradients = LogBilinear._gradients
    calls = []

    def gradients_spy(self, contexts, *args):
        gradient, input_gradients = original_gradients(self, contexts, *args)
        calls.append((contexts.ravel() // 6, input_gradients.reshape(-1, width).copy()))
        return gradient, input_gradients

    monkeypatch.setattr(LogBilinear, "_gradients", gradients_spy)
    codes = np.array([6 * 7 + 1, 2, 6 * 7 + 1, 6 * 300 + 5, 3, 0])
    _, word_ids, updates = network.learned(codes, np.array([0, 6]), rate=0.1, seed=0)

    gradient_sums = np.zeros((3, width))
    np.add.at(gradient_sums, *calls.pop())
    gradient_sums[0] = 0
    expected = (
        0.1
        * gradient_sums
        / np.sqrt(1e-6 + (gradient_sums**2).mean(axis=1, keepdims=True))
    )
    assert not calls and word_ids.tolist() == [0, 7, 300]
    assert updates == pytest.approx(expected, abs=1e-6)


def test_contexts_do_not_cross_document_boundaries(network):
    contexts = network.contexts(np.array([3, 4, 0, 0, 5, 0]), np.array([0, 3, 4, 6]))
    assert contexts.tolist() == [[0, 0], [3, 0], [4, 3], [0, 0], [0, 0], [5, 0]]


def test_gradient_matches_finite_differences_of_contrastive_objective(network):
    contexts, targets, noise = map(
        np.array, ([[[1, 2], [3, 1]]], [[4, 1]], [[5, 1, 1]])
    )

    def objective(parameters: np.ndarray) -> float:
        vectors, position_weights, biases = np.split(parameters, [18, 36])
        vectors = vectors.reshape(6, 3)
        predictions = vectors[contexts[0]].reshape(2, 6) @ position_weights.reshape(
            6, 3
        )
        logits = predictions @ vectors.T + biases - np.log(3)
        target_loss = np.logaddexp(0, -logits[[0, 1], targets[0]])
        return -(target_loss + np.logaddexp(0, logits[:, noise[0]]).sum(axis=1)).mean()

    params = network.parameters
    numerical_gradient = [
        (objective(params + step) - objective(params - step)) / 2e-6
        for step in 1e-6 * np.eye(42)
    ]
    assert network.gradient(contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_scores_depend_on_word_order_but_not_execution_strategy(spark):
    rng = Random(0)
    corpus = documents(
        spark,
        [f"{generate_text(rng, 20)} {COUNTING_TEXT}" for _ in range(400)]
        + EDGE_CASE_TEXTS,
    )
    texts = [
        COUNTING_TEXT,
        " ".join(reversed(COUNTING_TEXT.split())),
        generate_text(rng, 50),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).selectExpr("*", "'clash' AS score")
    config = TrainingConfig(n_own_classes=20)

    scored_by_lookup = LanguageModel.fit(corpus, config).score(docs.union(docs))
    scored_by_join = LanguageModel.fit(
        corpus.coalesce(1), replace(config, n_listed=20)
    ).score(docs)

    assert_same_rows(
        collect_sorted_rows(scored_by_lookup), collect_sorted_rows(scored_by_join) * 2
    )
    scores = collect_sorted_rows(scored_by_join, "doc_id", "base_score", "score")
    (_, base_score, forward_score), (_, reversed_base_score, reversed_score), *_ = (
        scores
    )
    assert (
        base_score == pytest.approx(reversed_base_score)
        and forward_score > base_score + 1 > reversed_score
    )


def test_rare_words_with_same_suffix_predict_different_words(spark):
    phrases = ["walking home home", "reading books books"]
    corpus = documents(spark, [" ".join([phrases[n % 2]] * 20) for n in range(100)])
    texts = [
        "walking home home reading books books",
        "reading home home walking books books",
    ]

    model = LanguageModel.fit(corpus, TrainingConfig(n_own_classes=2))

    (_, original_score), (_, swapped_score) = collect_sorted_rows(
        model.score(documents(spark, texts)), "doc_id", "score"
    )
    assert original_score > swapped_score + 1


def test_vocabulary_counts_include_empty_edge_case_and_duplicate_texts(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    words = [
        word
        for text in EDGE_CASE_TEXTS
        for word in [*(text or "").encode().lower().split(), b""]
    ]
    counts = Counter(words * 2)
    suffix_hashes = _hash_suffixes(pa.array(counts.keys())).tolist()

    model = LanguageModel.fit(docs.union(docs), TrainingConfig(n_averagings=1))

    assert collect_sorted_rows(model.vocabulary) == sorted(
        zip(counts, suffix_hashes, counts.values(), strict=True)
    )


def test_word_count_shuffle_has_low_per_word_overhead(spark, tmp_path):
    rng = Random(0)
    # Generate synthetic words from random letters so that they do not compress.
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(6, 14))) for _ in range(9000)
    ]
    docs = documents(spark, [" ".join(words + rng.choices(words, k=9000))])

    with recorded_tasks(spark, tmp_path / "log") as tasks:
        LanguageModel.fit(docs, TrainingConfig(n_averagings=1))

    aggregation_stage = min(
        task.stage for task in tasks if task.rows_fetched > len(words) / 4
    )
    shuffle_read_bytes = sum(
        task.bytes_fetched for task in tasks if task.stage == aggregation_stage
    )
    assert len(words) < shuffle_read_bytes < sum(len(word) + 7 for word in words)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_tables):
    scored = jobs.text_probabilities(spark, sample_tables).where("held_out").toPandas()
    assert (scored.score - scored.base_score).sum() / scored.n_tokens.sum() > 0.2
    assert (scored.score < 0).all()
