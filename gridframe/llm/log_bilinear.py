"""A log-bilinear network over token classes, trained with noise-contrastive estimation (NCE).

The prediction vector is the sum of the preceding class embeddings, each multiplied by a
position-specific matrix. A class's logit is the dot product of its embedding with the prediction,
plus its bias and log frequency (Mnih and Teh, 2012). Training only discriminates target classes
from noise samples and never normalises; scoring computes the full softmax.

For a context word in a shared class, a word embedding is added to the class embedding. A token's
code is `class + n_classes * row`, where `row` indexes the word embedding and 0 means there is none.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

from gridframe.llm.arrays import (
    changes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    sort_with_indices,
)

# Class of the end-of-text token. Also used to pad contexts at the start of a text.
END = 0

_NOISE_SAMPLES = 16
# Number of tokens that share noise samples, so their noise logits take one matrix multiplication.
_TOKENS_PER_DRAW = 32
_UPDATES_PER_SHARD = 200
_TOKENS_PER_PRODUCT = 2048
_CONTEXTS_PER_PRODUCT = 128


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model: class `frequencies`, `word_vectors` and other learned `parameters`."""

    frequencies: np.ndarray
    context: int
    width: int
    parameters: np.ndarray
    word_vectors: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context: int, width: int, n_word_vectors: int = 0
    ) -> "LogBilinear":
        """Create a network with small random embeddings that roughly predicts `frequencies`."""
        size = len(frequencies) * (width + 1) + context * width * width
        word_vectors = np.zeros((n_word_vectors + 1, width), np.float16)
        network = cls(
            frequencies, context, width, np.zeros(size, np.float32), word_vectors
        )
        vectors, position_weights, _ = network._parts(network.parameters)
        vectors[:] = np.random.default_rng(0).normal(0, 0.05, vectors.shape)
        position_weights[:] = np.tile(np.eye(width), (context, 1)) / context
        return network

    def contexts(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the codes preceding each token within its text, nearest first."""
        positions = concat_ranges(0, np.diff(offsets))
        lags = range(1, self.context + 1)
        return np.column_stack(
            [np.where(positions < n, END, np.roll(codes, n)) for n in lags]
        )

    def learned(
        self, codes: np.ndarray, offsets: np.ndarray, rate: float, seed: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the weight updates from one AdaGrad epoch over the shuffled tokens.

        Returns the delta of `parameters`, the `word_vectors` row indices used, and their deltas.
        """
        n_classes = len(self.frequencies)
        rows, classes = np.divmod(codes.astype(np.int64), n_classes)
        is_used = np.zeros(len(self.word_vectors), bool)
        is_used[0] = is_used[rows] = True
        word_vectors = self.word_vectors[is_used].astype(np.float32)
        network = replace(
            self, parameters=self.parameters.copy(), word_vectors=word_vectors
        )
        contexts = self.contexts(
            (np.cumsum(is_used) - 1)[rows] * n_classes + classes, offsets
        )

        rng = np.random.default_rng(seed)
        n_draws = math.ceil(len(classes) / _UPDATES_PER_SHARD / _TOKENS_PER_DRAW)
        n_updates = math.ceil(len(classes) / n_draws / _TOKENS_PER_DRAW)
        batches = np.resize(
            rng.permutation(len(classes)), (n_updates, n_draws, _TOKENS_PER_DRAW)
        )
        noise_samples = rng.choice(
            n_classes, (n_updates, n_draws, _NOISE_SAMPLES), p=self.frequencies
        )
        grad_sq_sums = np.full_like(self.parameters, 1e-6)
        word_grad_sq_sums = np.full(len(word_vectors), 1e-6, np.float32)
        for batch, noise in zip(batches, noise_samples, strict=True):
            batch_contexts = contexts.take(batch, axis=0)
            gradient, input_grads = network._gradients(
                batch_contexts, classes.take(batch), noise
            )
            grad_sq_sums += gradient**2
            network.parameters[:] += rate * gradient / np.sqrt(grad_sq_sums)
            word_indices = np.flatnonzero(batch_contexts >= n_classes)
            input_grads = input_grads.reshape(-1, self.width).take(word_indices, axis=0)
            batch_rows, word_grads = _sum_rows_by_index(
                batch_contexts.take(word_indices) // n_classes, input_grads
            )
            word_grad_sq_sums[batch_rows] += (
                np.einsum("rw,rw->r", word_grads, word_grads) / self.width
            )
            word_grads *= (rate / np.sqrt(word_grad_sq_sums[batch_rows]))[:, None]
            word_vectors[batch_rows] = (
                word_vectors.take(batch_rows, axis=0) + word_grads
            )
        word_deltas = word_vectors - self.word_vectors[is_used]
        return (
            network.parameters - self.parameters,
            np.flatnonzero(is_used),
            word_deltas,
        )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the mean NCE log-likelihood gradient, pairing `targets` and `noise` by row."""
        return self._gradients(contexts, targets, noise)[0]

    def _gradients(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients with respect to the parameters and each context's input embeddings."""
        vectors, position_weights, biases = self._parts(self.parameters)
        inputs = self._inputs(contexts)
        predictions = (inputs @ position_weights).reshape(*targets.shape, -1)
        true_vectors = vectors.take(targets, axis=0)
        noise_vectors = vectors.take(noise, axis=0)
        # The log-frequency terms in the logits cancel with those of the noise distribution.
        nce_biases = biases - np.float32(math.log(noise.shape[1]))
        true_logits = np.einsum(
            "dtw,dtw->dt", predictions, true_vectors
        ) + nce_biases.take(targets)
        noise_logits = (
            predictions @ noise_vectors.transpose(0, 2, 1) + nce_biases[noise][:, None]
        )
        true_grads = _sigmoid(-true_logits)[..., None]
        noise_grads = -_sigmoid(noise_logits)

        pred_grads = (true_grads * true_vectors + noise_grads @ noise_vectors).reshape(
            -1, self.width
        )
        gradient = np.zeros_like(self.parameters)
        vector_grads, position_grads, bias_grads = self._parts(gradient)
        position_grads += inputs.T @ pred_grads
        input_grads = pred_grads @ position_weights.T
        _scatter_add_rows(vector_grads, contexts % len(vectors), input_grads)
        _scatter_add_rows(vector_grads, targets, true_grads * predictions)
        _scatter_add_rows(
            vector_grads, noise, noise_grads.transpose(0, 2, 1) @ predictions
        )
        bias_grads += np.bincount(targets.ravel(), true_grads.ravel(), len(biases))
        bias_grads += np.bincount(
            noise.ravel(), noise_grads.sum(axis=1).ravel(), len(biases)
        )
        return gradient / targets.size, input_grads / targets.size

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return each class's natural log probability given its context, using the full softmax."""
        _, position_weights, _ = self._parts(self.parameters)
        order, is_group_start = _group_equal_rows(contexts)
        group_starts = np.flatnonzero(is_group_start)
        slots = (np.cumsum(is_group_start) - 1) % _TOKENS_PER_PRODUCT
        unique_contexts = contexts.take(order[group_starts], axis=0)
        log_probs = np.empty(len(classes))
        bounds = pairwise([*group_starts[::_TOKENS_PER_PRODUCT].tolist(), len(order)])
        for batch_index, (batch_start, batch_end) in enumerate(bounds):
            # Pad the final batch with the last context: a fixed shape keeps rounding consistent.
            context_indices = batch_index * _TOKENS_PER_PRODUCT + np.arange(
                _TOKENS_PER_PRODUCT
            )
            inputs = self._inputs(
                unique_contexts.take(context_indices, axis=0, mode="clip")
            )
            predictions = np.insert(inputs @ position_weights, self.width, 1, axis=1)
            log_normalisers = self._log_normalisers(predictions)
            for start, stop in pairwise(
                [*range(batch_start, batch_end, _TOKENS_PER_PRODUCT), batch_end]
            ):
                token_indices = order[start:stop]
                pred_indices = slots[start:stop]
                outputs = self._outputs.take(classes.take(token_indices), axis=0)
                logits = np.einsum(
                    "tw,tw->t", predictions.take(pred_indices, axis=0), outputs
                )
                log_probs[token_indices] = logits - log_normalisers.take(pred_indices)
        return log_probs

    def _log_normalisers(self, predictions: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp of all class logits for each prediction."""
        outputs = self._outputs.T.copy()
        sums = np.empty(len(predictions))
        logits = np.empty((_CONTEXTS_PER_PRODUCT, outputs.shape[1]), outputs.dtype)
        with np.errstate(all="ignore"):
            for start in range(0, len(predictions), _CONTEXTS_PER_PRODUCT):
                batch = slice(start, start + _CONTEXTS_PER_PRODUCT)
                np.matmul(predictions[batch], outputs, out=logits)
                sums[batch] = np.einsum("tc->t", np.exp(logits, out=logits))
            result = np.log(sums)
        # Training keeps the sums near 1, so the slower, numerically stable fallback is rarely used.
        is_extreme = ~((sums > 1e-20) & (sums < 1e20))
        result[is_extreme] = np.logaddexp.reduce(
            predictions[is_extreme] @ outputs, axis=1, dtype=float
        )
        return result

    def _inputs(self, contexts: np.ndarray) -> np.ndarray:
        """Return the concatenated input embeddings of each context."""
        vectors, *_ = self._parts(self.parameters)
        rows = contexts // len(vectors)
        inputs = vectors.take(contexts - rows * len(vectors), axis=0)
        inputs += self.word_vectors.take(rows, axis=0)
        return inputs.reshape(-1, self.context * self.width)

    @cached_property
    def _outputs(self) -> np.ndarray:
        """Class embeddings with a final column holding the bias plus log frequency."""
        vectors, _, biases = self._parts(self.parameters)
        return np.column_stack(
            (vectors, biases + np.log(self.frequencies).astype(np.float32))
        )

    def _parts(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split flat `params` into views: class embeddings, stacked position weights and biases."""
        start = len(self.frequencies) * self.width
        end = len(params) - len(self.frequencies)
        vectors = params[:start]
        position_weights = params[start:end]
        biases = params[end:]
        return (
            vectors.reshape(-1, self.width),
            position_weights.reshape(-1, self.width),
            biases,
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _group_equal_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices that sort the rows by hash, and a mask of where runs of equal rows start."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = mix64(hashes ^ column.astype(np.uint64))
    _, order = sort_with_indices(hashes >> (len(rows).bit_length() + 1))
    return order, np.logical_or.reduce(
        [changes(column) for column in rows.take(order, axis=0).T]
    )


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Scatter-add `rows` into `totals`. Sorting makes it several times faster than `np.add.at`."""
    # NumPy sorts integers of up to 16 bits in linear time.
    indices = indices.ravel().astype(np.min_scalar_type(len(totals)))
    order = np.argsort(indices, kind="stable")
    indices, rows = indices.take(order), rows.reshape(len(indices), -1).take(
        order, axis=0
    )
    group_starts = np.flatnonzero(changes(indices))
    unique_indices = indices.take(group_starts)
    totals[unique_indices] = totals.take(unique_indices, axis=0) + np.add.reduceat(
        rows, group_starts
    )


def _sum_rows_by_index(
    indices: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique `indices` and the sum of the rows for each."""
    indices, order = sort_with_indices(indices)
    group_starts = np.flatnonzero(changes(indices))
    sizes = np.diff(group_starts, append=len(indices))
    # Most words occur once per batch, and `reduceat` is slow for small groups.
    sums = rows.take(order[group_starts], axis=0)
    is_repeated = sizes > 1
    repeated_rows = rows.take(order[np.repeat(is_repeated, sizes)], axis=0)
    sums[is_repeated] = np.add.reduceat(
        repeated_rows, sizes_to_offsets(sizes[is_repeated])[:-1]
    )
    return indices[group_starts], sums
