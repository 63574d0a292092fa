"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 bits. Each bit splits the languages into two groups and
is predicted by a linear classifier over character n-grams. A text is assigned the language whose
codeword is nearest to its predicted bits, which tolerates a few bit errors. Decoding is
loss-weighted (Escalera, Pujol and Radeva, 2010): the distance is an exponential loss on each bit's
margin, weighted by the accuracy of that bit's classifier on that language.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from gridframe.llm.ngrams import CharacterNgrams
from gridframe.llm.texts import Columns, Texts, with_text_metrics

UNDETERMINED = "und"

_NGRAMS = CharacterNgrams(orders=range(2, 5), bits=16)
_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"
# Interpolation weight that smooths each language's n-gram distribution towards the overall mean.
_SMOOTHING = 0.02
# Pseudo-count of uninformative n-grams added to every text, to lower confidence on short texts.
_PRIOR_NGRAMS = 8
# Inverse softmax temperature for distances. With four languages, a typical text scores about 0.99.
_SHARPNESS = 4.5


@dataclass(frozen=True)
class LanguageCodes:
    """A fitted ECOC language classifier.

    `codewords` and `trust` (the decoding weights) have one row per language. `weights` has one row
    per n-gram bucket.
    """

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = 256) -> "LanguageCodes":
        """Train on the full `text` of rows with a non-null `lang` and at least one letter.

        Raises ValueError above `max_languages` languages, because the model is sent to every task.
        """
        labelled = docs.filter("lang IS NOT NULL").selectExpr(
            "string(lang) AS label", "text"
        )
        if labelled.select("label").distinct().count() > max_languages:
            raise ValueError(f"lang has more than {max_languages} different values")
        totals = _NGRAMS.class_totals(labelled.filter(_HAS_LETTER))
        languages = sorted(totals) or [UNDETERMINED]
        counts = np.array(
            [totals.get(lang, np.ones(_NGRAMS.n_buckets)) for lang in languages]
        )
        return cls._from_shares(languages, counts / counts.sum(axis=1, keepdims=True))

    @classmethod
    def _from_shares(cls, languages: list[str], freqs: np.ndarray) -> "LanguageCodes":
        """Combine n-gram log-ratios so that each language's mean margins equal its codeword."""
        codewords = build_codewords(len(languages))
        mean_freqs = freqs.mean(axis=0)
        lifts = np.divide(
            freqs, mean_freqs, out=np.ones_like(freqs), where=mean_freqs > 0
        )
        log_ratios = np.log((1 - _SMOOTHING) * lifts + _SMOOTHING).T
        weights = (
            log_ratios @ np.linalg.lstsq(freqs @ log_ratios, codewords, rcond=1e-6)[0]
        )
        accuracy = np.array(
            [freq @ (weights * code >= 0) for freq, code in zip(freqs, codewords)]
        )
        decoding_weights = accuracy / accuracy.sum(axis=1, keepdims=True)
        return cls(languages, codewords, decoding_weights, weights.astype(np.float32))

    def predict(self, docs: DataFrame, min_gap: float = 0.05) -> DataFrame:
        """Add `lang_pred`, `score` (from 0 to 1), `ambiguous` and `accepted` columns.

        A text is ambiguous if the distances to its two nearest languages differ by less than
        `min_gap`, e.g. for evenly mixed languages or an unknown script. Null texts and texts with
        no letters get `und` with score 0. All other texts are accepted. Ties are broken
        alphabetically. A model trained without labelled text always predicts `und` and flags
        nothing as ambiguous. Duplicate rows are preserved, and existing columns with the same
        names are overwritten.
        """

        def predict_batch(texts: Texts) -> Columns:
            distances = self.distances(
                np.array([self.margins(text) for text in texts.strings()])
            )
            gaps = distances - distances.min(axis=1, keepdims=True)
            return {
                "lang_pred": np.array(self.languages)[distances.argmin(axis=1)],
                "score": 1 / np.exp(-_SHARPNESS * gaps).sum(axis=1),
                "ambiguous": (gaps < min_gap).sum(axis=1) > 1,
            }

        predictions = with_text_metrics(
            docs, predict_batch, "lang_pred string, score double, ambiguous boolean"
        )
        has_letter = expr(_HAS_LETTER)
        is_identified = has_letter & (col("lang_pred") != UNDETERMINED)
        return predictions.withColumns(
            {
                "lang_pred": when(is_identified, col("lang_pred")).otherwise(
                    UNDETERMINED
                ),
                "score": when(is_identified, col("score")).otherwise(0.0),
                "ambiguous": has_letter & col("ambiguous"),
                "accepted": has_letter & ~col("ambiguous"),
            }
        )

    def margins(self, text: str) -> np.ndarray:
        """Return each bit classifier's margin for a text, near +1 or -1 when confident."""
        buckets, counts = _NGRAMS.counts(text)
        weighted_sum = counts.astype(np.float32) @ self.weights.take(buckets, axis=0)
        return weighted_sum / (counts.sum() + _PRIOR_NGRAMS)

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the loss-weighted distance from each row of margins to each language."""
        margins = margins.clip(-30, 30)
        pos_weights = self.trust * (self.codewords > 0)
        neg_weights = self.trust * (self.codewords < 0)
        return np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T


def build_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, else the best-separated random sample."""
    if n_languages <= 6:
        splits = [(1, *signs) for signs in product((-1, 1), repeat=n_languages - 1)]
        return np.array(splits[:-1] or splits, float).T
    shape = (200, n_languages, math.ceil(10 * math.log2(n_languages)))
    candidates = np.random.default_rng(0).choice([-1.0, 1.0], shape)
    return min(candidates, key=lambda code: np.triu(code @ code.T + shape[2], 1).max())
