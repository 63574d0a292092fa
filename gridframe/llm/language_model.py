"""Document probability scoring with a class-based neural language model trained on the corpus.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token. A token's
probability is P(class | context), from a log-bilinear network, times P(token | class), from exact
counts over the full vocabulary. Frequent words get singleton classes. Other words are grouped into
classes by suffix, with some probability mass reserved for unseen words. Each of these words also
has a context embedding, looked up by a hash of the whole word.

The vocabulary stays in a DataFrame regardless of size. Only the network and the most frequent words
are sent to tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from gridframe.functions.sql import aliased_columns
from gridframe.llm.arrays import list_sums, mix64
from gridframe.llm.log_bilinear import LogBilinear
from gridframe.llm.texts import (
    Columns,
    Spans,
    Texts,
    map_blocks,
    text_blocks,
    text_key,
    with_text_metrics,
)
from gridframe.runtime import as_table
from gridframe.sources.scratch import ScratchSpace

# Additive smoothing constant, applied to both seen and unseen words.
_PSEUDO_COUNT = 0.5
_ENDING_CLASSES = 256
_MIN_SHARDS = 4
_BLOCK_BYTES = 2**22
_BLOCKS_PER_PARTIAL_COUNT = 8
# Networks are averaged in parts: contiguous word vector ranges, plus one for all other parameters.
_VECTORS_PER_PART = 2**10
_PARAMETERS_PART = -1


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    The `n_own_classes` most frequent words get singleton classes. Counts for the top `n_listed`
    words are sent to tasks and the rest are looked up with a join; this does not affect scores.
    Training is a single epoch split into `n_averagings` steps. In each step, shards of about
    `shard_tokens` tokens train in parallel from the same weights, and the results are averaged.
    Words in shared classes are hashed into `n_word_vectors` context embeddings; two words collide
    only if they share both a class and an embedding.
    """

    context: int = 2
    width: int = 24
    n_own_classes: int = 512
    n_listed: int = 2**18
    n_averagings: int = 3
    shard_tokens: int = 2**19
    rate: float = 0.1
    n_word_vectors: int = 2**18


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent `words` and their `counts`, preceded by the empty end-of-text token."""

    words: pa.Array
    counts: np.ndarray
    n_own_classes: int
    n_word_vectors: int

    @property
    def n_classes(self) -> int:
        return self.n_own_classes + _ENDING_CLASSES

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_classes * (self.n_word_vectors + 1))

    def tokens(
        self, texts: Texts
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return token bytes, lexicon indices (-1 if missing), token codes and per-text offsets."""
        tokens, offsets = _tokenize(texts)
        encoded = tokens.dictionary_encode()
        word_ids, codes = self._looked_up(encoded.dictionary)
        dict_indices = encoded.indices.to_numpy()
        return tokens, word_ids.take(dict_indices), codes.take(dict_indices), offsets

    def _looked_up(self, unique_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the lexicon index (-1 if missing) and code of each unique token."""
        # `index_in` rehashes its value set on every call, so probe with the larger lexicon.
        matches = pc.index_in(self.words, unique_tokens).fill_null(-1).to_numpy()
        matched_ids = np.flatnonzero(matches >= 0)
        word_ids = np.full(len(unique_tokens), -1, np.int32)
        word_ids[matches[matched_ids]] = matched_ids
        rare_indices = np.flatnonzero((word_ids < 0) | (word_ids >= self.n_own_classes))
        words = unique_tokens.take(rare_indices)
        codes = word_ids.astype(self.code_type)
        rows = 1 + (_hash_words(words) % self.n_word_vectors).astype(np.int64)
        codes[rare_indices] = (
            rows * self.n_classes + self.n_own_classes + _hash_suffixes(words)
        )
        return word_ids, codes


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `vocabulary` holds each `word`'s count `n`, out of `n_tokens`."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: _Lexicon
    class_masses: np.ndarray
    network: LogBilinear

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on the full `text` of every row, treating nulls as empty strings.

        The result is independent of partitioning. Duplicate rows count once per occurrence. If the
        input is empty, all words are treated as unseen.
        """
        if config.n_own_classes > min(config.n_listed, 2**16 - _ENDING_CLASSES - 1):
            raise ValueError(
                "n_own_classes must be at most n_listed, and all classes fit 16 bits"
            )
        if config.n_word_vectors < 1:
            raise ValueError("n_word_vectors must be positive")
        vocabulary = as_table(_build_vocabulary(docs))

        by_suffix = vocabulary.groupBy("ending").agg(F.sum("n"), count("*")).toArrow()
        totals, sizes = (
            np.bincount(by_suffix[0], by_suffix[i], _ENDING_CLASSES) for i in (1, 2)
        )
        lexicon = _build_lexicon(vocabulary, config)
        top_counts = lexicon.counts[: lexicon.n_own_classes]
        top_suffixes = _hash_suffixes(lexicon.words[: len(top_counts)])
        top_masses = np.bincount(
            top_suffixes, top_counts + _PSEUDO_COUNT * (top_counts > 0), _ENDING_CLASSES
        )
        masses = (
            np.concatenate((top_counts, totals + _PSEUDO_COUNT * sizes - top_masses))
            + _PSEUDO_COUNT
        )

        n_tokens = int(totals.sum())
        network = LogBilinear.untrained(
            masses / masses.sum(), config.context, config.width, config.n_word_vectors
        )
        network = _train_network(network, docs, lexicon, n_tokens, config)
        return cls(vocabulary, n_tokens, int(sizes.sum()), lexicon, masses, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's `text` and drop that column, treating nulls as empty strings.

        Adds `n_tokens`, `n_known` (tokens seen in training), `score` (the text's log10 probability)
        and `base_score` (the same under a unigram model with add-0.5 smoothing and one extra
        vocabulary entry for all unseen words). Duplicate rows are preserved, and existing columns
        with the same names are overwritten.
        """
        lexicon = self.lexicon
        masses = self.class_masses
        network = self.network

        def score_batch(texts: Texts) -> Columns:
            tokens, word_ids, codes, offsets = lexicon.tokens(texts)
            classes = codes % lexicon.n_classes
            in_lexicon = word_ids >= 0
            counts = lexicon.counts[word_ids]
            log_counts = np.log10(counts + _PSEUDO_COUNT) * in_lexicon
            class_log_probs = network.log_probabilities(
                network.contexts(codes, offsets), classes
            )
            log_prob_per_count = (
                class_log_probs / math.log(10) - np.log10(masses)[classes]
            )
            unlisted_indices = np.flatnonzero(~in_lexicon)
            return {
                "n_tokens": np.diff(offsets),
                "n_known": list_sums(in_lexicon & (counts > 0), offsets),
                "base_score": list_sums(log_counts, offsets, np.float64),
                "score": list_sums(
                    log_counts + log_prob_per_count, offsets, np.float64
                ),
                "_unlisted": pa.ListArray.from_arrays(
                    np.searchsorted(unlisted_indices, offsets),
                    tokens.take(unlisted_indices),
                ),
            }

        schema = (
            "n_tokens bigint, n_known bigint, base_score double, score double, "
            "_unlisted array<binary>"
        )
        with ScratchSpace(docs.sparkSession) as scratch:
            scored = with_text_metrics(docs, score_batch, schema, _BLOCK_BYTES).drop(
                "text"
            )
            with_row_ids = scratch.table(
                scored.withColumn("_row", monotonically_increasing_id())
            )
            return as_table(self._with_unlisted_words(with_row_ids))

    def _with_unlisted_words(self, partial_scores: DataFrame) -> DataFrame:
        """Complete the scores by joining in vocabulary counts for words outside the lexicon."""
        words = partial_scores.select("_row", explode("_unlisted").alias("word"))
        agg_expr = f"struct(count(n) AS known, sum(log10(coalesce(n, 0) + {_PSEUDO_COUNT}D)) AS logs)"
        # Hashing one vocabulary partition per task uses less memory than a sort-merge join.
        word_counts = words.join(self.vocabulary.hint("shuffle_hash"), "word", "left")
        unlisted_totals = word_counts.groupBy("_row").agg(
            *aliased_columns(_rest=agg_expr)
        )
        n_known, log_count_sum = (
            coalesce(f"_rest.{name}", lit(0)) for name in ("known", "logs")
        )
        log_total = math.log10(self.n_tokens + _PSEUDO_COUNT * (self.n_distinct + 1))
        final_columns = {
            "n_known": col("n_known") + n_known,
            "base_score": col("base_score")
            + log_count_sum
            - col("n_tokens") * log_total,
            "score": col("score") + log_count_sum,
        }
        joined = partial_scores.drop("_unlisted", "_rest").join(
            unlisted_totals, "_row", "left"
        )
        return joined.withColumns(final_columns).drop("_row", "_rest")


def _tokenize(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Return each text's lowercased words plus an empty end-of-text token, and per-text offsets."""
    words = texts.lowered().words()
    starts, ends = (
        np.insert(bounds, words.offsets[1:], texts.offsets[1:])
        for bounds in (words.starts, words.ends)
    )
    tokens = replace(words, starts=starts, ends=ends).to_arrow()
    return tokens, words.offsets + np.arange(len(words.offsets))


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word into a suffix class."""
    texts = Texts.of(words)
    padded = np.concatenate((np.zeros(2, np.uint8), texts.data))
    last, second_last = (
        padded[texts.offsets[1:] + 2 - n] * (texts.sizes >= n) for n in (1, 2)
    )
    return (mix64(second_last.astype(np.uint16) << 8 | last) % _ENDING_CLASSES).astype(
        np.int32
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash all bytes of each word. Words must be non-empty."""
    texts = Texts.of(words)
    return Spans(
        texts.data, texts.offsets[:-1], texts.offsets[1:], np.r_[0, len(texts)]
    ).hashes()


def _build_vocabulary(docs: DataFrame) -> DataFrame:
    """Return each `word` with its count `n` and suffix hash `ending` (added after the shuffle)."""
    partial_counts = map_blocks(
        docs.select("text"), _count_words, "word binary, n bigint"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    return map_blocks(counts, _with_suffix_hashes, "word binary, ending int, n bigint")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    blocks = text_blocks(batches, _BLOCK_BYTES)
    block_counts = (pc.value_counts(_tokenize(texts)[0]) for _, texts in blocks)
    for chunk in batched(block_counts, _BLOCKS_PER_PARTIAL_COUNT):
        words, counts = pa.concat_arrays(chunk).flatten()
        encoded = words.dictionary_encode()
        totals = np.bincount(encoded.indices, counts).astype(np.int64)
        yield _sort_for_compression(encoded.dictionary, totals)


def _with_suffix_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        word_counts = _sort_for_compression(batch["word"], batch["n"].to_numpy())
        yield {**word_counts, "ending": _hash_suffixes(word_counts["word"])}


def _sort_for_compression(words: pa.Array, counts: np.ndarray) -> Columns:
    """Sort words by count and length, which greatly improves shuffle compression."""
    order = np.lexsort((pc.binary_length(words).to_numpy(), counts))
    return {"word": words.take(order), "n": counts.take(order)}


def _build_lexicon(vocabulary: DataFrame, config: TrainingConfig) -> _Lexicon:
    """Collect the most frequent words, finding the count cutoff first to avoid ranking the rest."""
    histogram = (
        vocabulary.groupBy("n").count().orderBy(desc("n")).limit(config.n_listed + 1)
    )
    counts, n_words = (column.to_numpy() for column in histogram.toArrow().columns)
    min_count = counts[np.cumsum(n_words) > config.n_listed].max(initial=0)
    frequent_words = vocabulary.filter(f"n >= {min_count} OR length(word) = 0")
    ranked = frequent_words.orderBy(length("word") > 0, desc("n"), "word")
    top_words = ranked.limit(config.n_listed + 1).select("word", "n").toArrow()
    if not len(top_words):
        top_words = pa.table({"word": [b""], "n": [0]})
    words = top_words["word"].cast(pa.large_binary()).combine_chunks()
    n_own_classes = min(len(top_words), config.n_own_classes + 1)
    return _Lexicon(
        words, top_words["n"].to_numpy(), n_own_classes, config.n_word_vectors
    )


def _train_network(
    network: LogBilinear,
    docs: DataFrame,
    lexicon: _Lexicon,
    n_tokens: int,
    config: TrainingConfig,
) -> LogBilinear:
    def encode_batch(texts: Texts) -> Columns:
        *_, codes, offsets = lexicon.tokens(texts)
        return {
            "codes": Texts(codes.view(np.uint8), offsets * codes.itemsize).to_arrow()
        }

    n_steps = config.n_averagings
    n_shards = max(_MIN_SHARDS, math.ceil(n_tokens / n_steps / config.shard_tokens))
    hashed = docs.select(xxhash64(text_key()).alias("order"), "text")
    sharded = hashed.withColumn("shard", pmod("order", n_steps * n_shards))
    with ScratchSpace(docs.sparkSession) as scratch:
        encoded = with_text_metrics(
            sharded, encode_batch, "codes binary", _BLOCK_BYTES
        ).drop("text")
        encoded = scratch.table(encoded)
        for step in range(n_steps):
            shards = encoded.filter(col("shard") % n_steps == step).repartition(
                n_shards, "shard"
            )
            network = _train_and_average_shards(
                network, shards, lexicon.code_type, config.rate / (step + 1)
            )
    return network


def _train_and_average_shards(
    network: LogBilinear, shards: DataFrame, code_type: np.dtype, learning_rate: float
) -> LogBilinear:
    """Train a copy of `network` on each shard and average the results, weighted by token count.

    Shards emit only sparse deltas, so shuffle volume does not grow with the embedding table.
    """
    n_parameters = len(network.parameters)
    width = network.width

    def train_shard(shard: pa.Table) -> pa.Table:
        texts = Texts.of(shard.sort_by("order")["codes"])
        codes = texts.data.view(code_type)
        seed = shard["shard"][0].as_py()
        param_delta, rows, word_deltas = network.learned(
            codes, texts.offsets // codes.itemsize, learning_rate, seed
        )
        parts, starts = np.unique(rows // _VECTORS_PER_PART, return_index=True)
        updates = {_PARAMETERS_PART: (np.zeros(1), param_delta)} | {
            part: (rows[start:end] % _VECTORS_PER_PART, word_deltas[start:end])
            for part, (start, end) in zip(
                parts.tolist(), pairwise([*starts, len(rows)])
            )
        }
        return pa.table(
            {
                "part": list(updates),
                "n": [len(codes)] * len(updates),
                "at": [
                    indices.astype(np.uint16).tobytes()
                    for indices, _ in updates.values()
                ],
                "changes": [
                    deltas.astype(np.float16).tobytes()
                    for _, deltas in updates.values()
                ],
            }
        )

    def sum_updates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        part, n = key[0].as_py(), 0
        shape = (
            (1, n_parameters)
            if part == _PARAMETERS_PART
            else (_VECTORS_PER_PART, width)
        )
        sums = np.zeros(shape)
        for update in (update for batch in batches for update in batch.to_pylist()):
            deltas = np.frombuffer(update["changes"], np.float16).reshape(-1, shape[1])
            sums[np.frombuffer(update["at"], np.uint16)] += update["n"] * deltas.astype(
                float
            )
            n += update["n"]
        yield pa.record_batch(
            {"part": [part], "n": [n], "sums": [np.float32(sums).tobytes()]}
        )

    shard_updates = shards.groupBy("shard").applyInArrow(
        train_shard, "part bigint, n bigint, at binary, changes binary"
    )
    part_sums = shard_updates.groupBy("part").applyInArrow(
        sum_updates, "part bigint, n bigint, sums binary"
    )
    totals = {
        part: (n, np.frombuffer(sums, np.float32))
        for part, n, sums in part_sums.collect()
    }
    if not totals:
        return network
    n_tokens, param_delta_sum = totals.pop(_PARAMETERS_PART)
    word_vectors = network.word_vectors.copy()
    for part, (_, sums) in totals.items():
        vectors = word_vectors[part * _VECTORS_PER_PART :][:_VECTORS_PER_PART]
        vectors += sums.reshape(-1, width)[: len(vectors)] / n_tokens
    parameters = network.parameters + param_delta_sum / n_tokens
    return replace(network, parameters=parameters, word_vectors=word_vectors)
