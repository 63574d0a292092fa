"""Toxicity: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The ratios (Wang and Manning, 2012) are computed over all labelled texts. A few toxic words may be
the only signal in a long text, so two techniques keep its thousands of other n-grams from
dominating: ratios shrink towards zero unless their counts are significant, and training uses
leave-one-out ratios to match how unseen texts are scored. Features use sublinear (log) term
frequency, which distinguishes repeated use of an n-gram from a chance occurrence.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from gridframe.llm.ngrams import CharacterNgrams
from gridframe.llm.texts import Columns, Texts, with_text_metrics
from gridframe.runtime import create_local_dataframe

_NGRAMS = CharacterNgrams(orders=range(3, 7), bits=20)
# The z-score, relative to a neutral n-gram, at which a ratio is shrunk by half.
_SHRINKAGE_MIDPOINT = 4.5
# Added to the squared L2 norm so that normalization does not amplify weak evidence.
_LENGTH_FLOOR = 9
_INVERSE_PENALTY = 100
_EPOCHS = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with a log-count ratio and a feature weight for each n-gram bucket."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, examples: DataFrame, max_fit_rows: int = 3000, max_fit_bytes: int = 2**24
    ) -> "ToxicityModel":
        """Train on the full `text` of rows where `toxic` is 0 or 1, treating null text as empty.

        The ratios use all labelled rows. The weights are fitted on a sample taken in hash order,
        limited to `max_fit_rows` rows and `max_fit_bytes` of text. If there are no labelled rows,
        every text scores 0.5.
        """
        labelled = examples.filter("toxic IN (0, 1)").selectExpr(
            "string(toxic) AS label", "text"
        )
        totals = _NGRAMS.class_totals(labelled, once_per_text=True)
        n_clean, n_toxic = (
            totals.get(label, np.zeros(_NGRAMS.n_buckets)) for label in "01"
        )
        toxic_share = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
        leave_one_out_ratios = (
            _log_count_ratios(n_toxic, np.maximum(n_clean - 1, 0), toxic_share),
            _log_count_ratios(np.maximum(n_toxic - 1, 0), n_clean, toxic_share),
        )

        sample = _sample_labelled_texts(labelled, max_fit_rows, max_fit_bytes)
        features = [
            _extract_features(text, leave_one_out_ratios[label])
            for text, label in sample
        ]
        labels = [label for _, label in sample]
        return cls(
            _log_count_ratios(n_toxic, n_clean, toxic_share),
            *_fit_logistic_regression(features, labels)
        )

    def probability(self, text: str) -> float:
        """Return the predicted probability that `text` is toxic."""
        buckets, values = _extract_features(text, self.ratios)
        return _sigmoid(self.weights.take(buckets) @ values + self.bias)

    def predict(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add a `score` for each row's full `text`, and `predicted` (1 if `score >= threshold`).

        Null text is treated as empty and scores like any text with no informative features.
        Duplicate rows are each scored, and existing columns with the same names are replaced.
        """

        def score_texts(texts: Texts) -> Columns:
            return {"score": list(map(self.probability, texts.strings()))}

        scored = with_text_metrics(docs, score_texts, "score double")
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _log_count_ratios(
    n_toxic: np.ndarray, n_clean: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return each n-gram's toxic-to-clean log rate ratio, shrunk towards zero if insignificant."""
    n_total = n_toxic + n_clean
    clean_share = 1 - toxic_share
    log_ratios = np.log(n_toxic / toxic_share + 2) - np.log(n_clean / clean_share + 2)
    z_scores = (n_toxic - n_total * toxic_share) / np.sqrt(
        (n_total + 4) * toxic_share * clean_share
    )
    return (
        log_ratios * z_scores**4 / (z_scores**4 + _SHRINKAGE_MIDPOINT**4)
    ).astype(np.float32)


def _extract_features(text: str, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's n-gram buckets and feature values, scaled to an L2 norm below 1."""
    buckets, counts = _NGRAMS.counts(text)
    values = ratios.take(buckets) * (1 + np.log(counts.astype(np.float32)))
    return buckets, values / np.sqrt(values @ values + _LENGTH_FLOOR)


def _sigmoid(log_odds: float) -> float:
    return float(0.5 + 0.5 * np.tanh(0.5 * float(log_odds)))


def _sample_labelled_texts(
    labelled: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple[str, int]]:
    """Sample distinct (text, label) pairs, selecting by size and hash before collecting text."""
    hashed = labelled.selectExpr(
        "xxhash64(text, label) AS hash", "binary(text)", "int(label)"
    )
    sizes = hashed.selectExpr("hash", "coalesce(length(text), 0)").distinct()
    sampled_hashes = []
    for text_hash, size in sizes.orderBy("hash").limit(max_rows).collect():
        if size <= max_bytes:
            sampled_hashes.append((text_hash,))
            max_bytes -= size
    sample_keys = broadcast(
        create_local_dataframe(labelled.sparkSession, sampled_hashes, "hash bigint")
    )
    sample = (
        hashed.join(sample_keys, "hash", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("hash")
    )
    return list(
        zip(
            Texts.of(sample["text"]).strings(), sample["label"].to_pylist(), strict=True
        )
    )


def _fit_logistic_regression(
    features: list[tuple[np.ndarray, np.ndarray]], labels: list[int]
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized weights and bias using stochastic dual coordinate ascent."""
    weights = np.zeros(_NGRAMS.n_buckets, np.float32)
    bias = 0.0
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(labels)):
            buckets, values = features[i]
            error = labels[i] - _sigmoid(weights.take(buckets) @ values + bias)
            # A row's squared norm, bias included, is below 2, and loss curvature is at most 1/4.
            step = (error - duals[i]) / (1 + _INVERSE_PENALTY / 2)
            duals[i] += step
            weights[buckets] += _INVERSE_PENALTY * step * values
            bias += _INVERSE_PENALTY * step
    return weights, bias
