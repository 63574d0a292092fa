"""Document quality scoring based on similarity to trusted text and heuristic metrics.

The score is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, one
fitted on trusted documents and one on the raw corpus (Xie et al., 2023), divided by the text's
n-gram count. Documents are filtered by a fixed score threshold, without resampling.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.arrays import changes, list_sums, mix64, parent_indices
from gridframe.llm.texts import (
    Columns,
    Spans,
    Texts,
    map_blocks,
    text_blocks,
    window_hashes,
    with_text_metrics,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
# Additive smoothing for each trusted bucket count, scaled proportionally for the raw counts.
_PSEUDO_COUNT = 2


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log ratio of trusted to raw probability for each n-gram bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, n_buckets: int = 2**16) -> "LikelihoodRatio":
        """Fit the raw distribution on all rows, and the target on rows where `trusted` is true.

        With no trusted n-grams, the distributions are treated as equal and every text scores 0.
        """

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            raw, target = np.zeros((2, n_buckets), np.int64)
            for rows, texts in text_blocks(batches):
                buckets, offsets = _ngram_buckets(texts, n_buckets)
                is_trusted = np.repeat(
                    rows["trusted"].to_numpy(False), np.diff(offsets)
                )
                raw += np.bincount(buckets.ravel(), minlength=n_buckets)
                target += np.bincount(buckets[is_trusted].ravel(), minlength=n_buckets)
            nonzero = np.flatnonzero(raw)
            yield {"at": nonzero, "raw": raw[nonzero], "target": target[nonzero]}

        flagged = docs.selectExpr("text", "trusted IS TRUE AS trusted")
        partials = map_blocks(
            flagged, count_partition, "at int, raw bigint, target bigint"
        )
        indices, *sums = (
            partials.groupBy("at").agg(F.sum("raw"), F.sum("target")).toArrow().columns
        )
        raw, target = (np.bincount(indices, column, n_buckets) for column in sums)
        expected = raw * target.sum() / max(raw.sum(), 1)
        return cls(np.log((target + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT)))

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the mean log ratio of each text's n-grams, or 0 if it has none."""
        buckets, offsets = _ngram_buckets(texts, len(self.log_ratios))
        totals = list_sums(self.log_ratios[buckets.ravel()], 2 * offsets, np.float64)
        return totals / np.maximum(2 * np.diff(offsets), 1)


def with_quality_metrics(
    docs: DataFrame, model: LikelihoodRatio, min_score: float = -0.4
) -> DataFrame:
    """Add quality metrics, a `score` and filter flags computed from each row's full `text`.

    - `n_words`, `word_chars`: word count (split on ASCII whitespace) and code points in words;
    - `n_symbols`: number of characters that are in `SYMBOLS`;
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: number of words covered by a 5-gram that occurs more than once in the text;
    - `base_failed`: fewer than 10 words, or more than 20% of words in repeated 5-grams;
    - `kept`: not `base_failed`, and a score of at least `min_score`. The default rejects texts
      whose n-grams are on average a third less frequent in trusted text than in the corpus.

    Null text is treated as empty: all metrics are 0 and `kept` is false. Duplicate rows are each
    scored, and existing columns with the same names are overwritten.
    """
    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, score double"
    )

    def compute_metrics(texts: Texts) -> Columns:
        words, scores = texts.words(), model.scores(texts)
        n_repeated = _count_repeated_words(words)
        failed = (words.counts < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * words.counts
        )
        is_char_start = texts.data & 0xC0 != 0x80
        return {
            "n_words": words.counts,
            "word_chars": list_sums(texts.in_word() & is_char_start, texts.offsets),
            "n_symbols": list_sums(_IS_SYMBOL.take(texts.data), texts.offsets),
            "n_dup_lines": _count_duplicate_lines(texts, words),
            "n_repeat_words": n_repeated,
            "base_failed": failed,
            "kept": ~failed & (scores >= min_score),
            "score": scores,
        }

    return with_text_metrics(docs, compute_metrics, schema)


def _ngram_buckets(texts: Texts, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram buckets for each token, and the token offsets of each text.

    Tokens are runs of alphanumerics or of punctuation. Each text's last bigram is zero-padded.
    """
    texts = texts.lowered()
    data = texts.data
    is_alphanumeric = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
    char_classes = texts.in_word().view(np.uint8) + is_alphanumeric
    is_boundary = np.append(changes(char_classes), True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = char_classes[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    offsets = np.searchsorted(starts, texts.offsets)

    hashes = Spans(data, starts, ends, offsets).hashes()
    padded_hashes = np.append(hashes, np.uint64(0))
    padded_hashes[offsets] = 0
    ngram_hashes = np.column_stack((hashes, mix64(3 * hashes + padded_hashes[1:])))
    return (ngram_hashes % n_buckets).view(np.int64), offsets


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.spans_where(texts.data != ord("\n"))
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    _, first_idx = np.unique(
        lines.hashes() + mix64(parent_indices(lines.offsets)), return_index=True
    )
    has_word[first_idx] = False
    return list_sums(has_word, lines.offsets)


def _count_repeated_words(words: Spans) -> np.ndarray:
    text_ids = parent_indices(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + REPEAT_WORDS <= words.offsets[text_ids + 1]
    )
    ngrams = (window_hashes(words.hashes(), REPEAT_WORDS) + mix64(text_ids))[starts]
    sorted_ngrams = np.sort(ngrams)
    duplicates = sorted_ngrams[~changes(sorted_ngrams)]
    is_covered = np.zeros(len(text_ids), bool)
    if len(duplicates):
        starts = starts[
            duplicates.take(np.searchsorted(duplicates, ngrams), mode="clip") == ngrams
        ]
        is_covered[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return list_sums(is_covered, words.offsets)
