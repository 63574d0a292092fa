"""SentencePiece encoding and decoding using Viterbi search over an Aho-Corasick automaton.

The automaton scans a text once. At each position, its output links yield all pieces that end there,
and each one relaxes the best score for that position. For a unigram model, a path's score is the
sum of its piece scores. BPE has no additive score, but its segmentation is the only one in which
every pair of adjacent pieces re-encodes to the same pair in isolation. The same search finds it by
allowing only those transitions. In both cases, the token ids match SentencePiece's own output.
"""

import math
import os
import sys
import weakref
from array import array
from collections.abc import Callable, Iterator
from functools import cache, cached_property, partial
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from gridframe.llm.arrays import changes, list_sums, sizes_to_offsets, parent_indices
from gridframe.llm.texts import Columns, Texts, with_text_metrics

DEFAULT_MODEL = "piece_bpe_32k.model"

# The marker that represents a space in SentencePiece model files.
_SPACE = "▁"
_BLOCK_BYTES = 2**20
_MAX_CACHE_ENTRIES = 750_000


class PieceModel:
    """A unigram or BPE model. Each task builds its own lookup tables from the serialized model."""

    def __init__(self, serialized: bytes):
        model = model_format.ModelProto.FromString(serialized)
        types = model.SentencePiece
        spec = model.trainer_spec
        if spec.model_type not in (spec.UNIGRAM, spec.BPE):
            raise ValueError("Only unigram and BPE models are supported")
        if any(
            piece.type in (types.USER_DEFINED, types.UNUSED) for piece in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        self._serialized = serialized

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize `text` without truncation, adding `ids`, `n_tokens` and `round_trips` columns.

        `round_trips` is true if the ids decode to the original text. It is false when the model's
        normalisation is lossy or the text contains the space marker U+2581. Null text is treated as
        empty and has no ids. Control token strings such as `<s>` are encoded as ordinary text.
        """

        def encode_block(texts: Texts) -> Columns:
            strings = texts.strings()
            ids = self._codec.encode(strings)
            round_trips = list(map(str.__eq__, strings, self._codec.decode(ids)))
            return {
                "ids": ids,
                "n_tokens": ids.value_lengths(),
                "round_trips": round_trips,
            }

        schema = "ids array<int>, n_tokens bigint, round_trips boolean"
        return with_text_metrics(docs, encode_block, schema, _BLOCK_BYTES)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's `ids` into a `decoded` text column.

        Null decodes to an empty string. Control ids are skipped, out-of-vocabulary ids decode to
        the model's unknown token, and invalid UTF-8 bytes are replaced with U+FFFD.
        """

        @arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (pa.array(self._codec.decode(ids), pa.string()) for ids in batches)

        return df.withColumn("decoded", decode_udf(coalesce("ids", F.array())))

    @cached_property
    def _codec(self) -> "_Codec":
        return _Codec(self._serialized)


class _Memo(dict):
    """Memoizes a one-argument function. A dict lookup is cheaper than calling a cached function."""

    __slots__ = ("_function",)

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: object) -> object:
        result = self[key] = self._function(key)
        return result


class _Codec:
    """Encodes and decodes blocks of texts."""

    def __init__(self, serialized: bytes):
        model = model_format.ModelProto.FromString(serialized)
        types = model.SentencePiece
        spec = model.trainer_spec
        normalizer = model.normalizer_spec
        self._normalize = SentencePieceProcessor(model_proto=serialized).normalize
        self._prefix = b" " * (
            normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
        )
        self._ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            piece, surface = entry.piece.replace(_SPACE, " "), b""
            if entry.type == types.NORMAL:
                self._ids[piece], scores[piece], surface = (
                    piece_id,
                    entry.score,
                    piece.encode(),
                )
            elif entry.type == types.BYTE:
                surface = bytes.fromhex(piece[len("<0x") : -1])
                self._byte_ids[surface[0]] = piece_id
            elif entry.type == types.UNKNOWN:
                self._unknown = piece_id
                surface = spec.unk_surface.encode()
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._lattice = _Lattice(scores, is_bpe=spec.model_type == spec.BPE)
        # Avoid a reference cycle so the cache is freed as soon as the task ends.
        self._chunk_ids = _Memo(partial(_Codec._encode_chunk, weakref.proxy(self)))
        self._is_inside_piece = np.zeros(2**16, bool)
        byte_pairs = {pair for piece in scores for pair in pairwise(piece.encode())}
        self._is_inside_piece[
            [256 * first + second for first, second in byte_pairs]
        ] = True

    def encode(self, strings: list[str]) -> pa.ListArray:
        """Split texts at boundaries no piece can span, and encode each distinct chunk only once."""
        normalized = [self._normalize(text).replace(_SPACE, " ") for text in strings]
        texts = Texts.of(pa.array(normalized, pa.large_string()))
        left = texts.data[:-1].astype(np.uint16)
        right = texts.data[1:]
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self._is_inside_piece.take(left << 8 | right) & (
            right & 0xC0 != 0x80
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        if len(self._chunk_ids) + self._lattice.n_remembered() > _MAX_CACHE_ENTRIES:
            self._chunk_ids.clear()
            self._lattice.forget()
        encoded = map(
            self._chunk_ids.__getitem__,
            chunks.dictionary.to_numpy(zero_copy_only=False),
        )
        distinct_encodings = pa.array(list(encoded), pa.binary())
        packed = Texts.of(distinct_encodings.take(chunks.indices))
        ids = packed.data.view(np.int32)
        offsets = (
            packed.offsets[np.searchsorted(boundaries, texts.offsets)] // ids.itemsize
        )
        if not self._byte_ids:
            keep_mask = (
                (ids != self._unknown) | changes(ids) | changes(parent_indices(offsets))
            )
            ids = ids[keep_mask]
            offsets = sizes_to_offsets(list_sums(keep_mask, offsets))
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat = ids.flatten().fill_null(self._unknown).to_numpy()
        valid = np.where(
            (flat >= 0) & (flat < len(self._surfaces)), flat, self._unknown
        )
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(valid)), b""
        )
        texts = (raw.removeprefix(self._prefix) for raw in joined.to_pylist())
        return [text.decode(errors="replace") for text in texts]

    def _encode_chunk(self, chunk: bytes) -> bytes:
        """Return the token ids of a chunk as packed 32-bit integers."""
        text = chunk.decode()
        if self._alphabet.issuperset(text):
            return array(
                "i", map(self._ids.get, self._lattice.best_path(text))
            ).tobytes()
        if self._alphabet.isdisjoint(text):
            return array(
                "i", (self._byte_ids.get(byte, self._unknown) for byte in chunk)
            ).tobytes()
        runs = groupby(text, self._alphabet.__contains__)
        return b"".join(self._encode_chunk("".join(run).encode()) for _, run in runs)


class _Lattice:
    """Viterbi search for the best segmentation. Every character must be in the vocabulary."""

    def __init__(self, scores: dict[str, float], is_bpe: bool):
        is_valid_pair = (
            _make_bpe_pair_check(scores) if is_bpe else lambda right, left: True
        )
        self._memos = [_Memo(partial(is_valid_pair, piece)) for piece in scores]
        self._automaton = ahocorasick.Automaton()
        for (piece, score), allowed in zip(scores.items(), self._memos, strict=True):
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if is_bpe else score, allowed)
            )
        self._automaton.make_automaton()

    def n_remembered(self) -> int:
        return sum(map(len, self._memos))

    def forget(self) -> None:
        for memo in self._memos:
            memo.clear()

    def best_path(self, text: str) -> list[str]:
        # Index i holds the state for the prefix ending at character i; -1 is the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        last_pieces = [""] * (len(text) + 1)
        for end, (piece, length, score, allowed) in self._automaton.iter(text):
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and allowed[last_pieces[end - length]]:
                best_scores[end], last_pieces[end] = path_score, piece
        path, end = [], len(text) - 1
        while end >= 0:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]


def _make_bpe_pair_check(scores: dict[str, float]) -> Callable[[str, str], bool]:
    """Build a predicate for whether BPE re-encodes two concatenated pieces as the same pair."""

    @cache
    def trace_merges(piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) before each merge and at the end."""
        symbols, states = list(piece) or [""], []
        while True:
            pair_scores = [
                scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            states.append(
                (symbols[0], symbols[-1], max(pair_scores, default=-math.inf))
            )
            if states[-1][2] == -math.inf:
                return states
            index = pair_scores.index(states[-1][2])
            symbols[index : index + 2] = [
                sys.intern(symbols[index] + symbols[index + 1])
            ]

    def is_valid_pair(right: str, left: str) -> bool:
        left_steps = iter(trace_merges(left))
        right_steps = iter(trace_merges(right))
        (_, suffix, left_score), (prefix, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            # The highest-scoring merge is applied first; ties go to the leftmost.
            boundary_score = (
                scores.get(suffix + prefix, -math.inf) if left else -math.inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return prefix == right
            if left_score >= right_score:
                _, suffix, left_score = next(left_steps)
            else:
                prefix, _, right_score = next(right_steps)

    return is_valid_pair
