"""Hashed character n-gram features, counted per text or aggregated per class."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.arrays import changes
from gridframe.llm.texts import Columns, map_blocks, text_blocks

_SPACE = ord(" ")
# Basic Multilingual Plane lookup table: word characters map to lowercase, all others to a space.
_FOLDED = np.array(
    [
        ord(c.lower()[0]) if category(c)[0] in "LMN" else _SPACE
        for c in map(chr, range(2**16))
    ],
    np.uint16,
)
_MULTIPLIER = np.uint32(0x9E3779B1)
# Long texts are hashed in chunks of this many characters to bound memory usage.
_STRETCH = 2**18


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashes character n-grams of the lengths in `orders` into `2**bits` buckets.

    Texts are lowercased and space-padded, and each run of non-word characters becomes one space.
    """

    orders: range
    bits: int

    @property
    def n_buckets(self) -> int:
        """The number of hash buckets (the feature dimension)."""
        return 1 << self.bits

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty buckets for `text` in ascending order, and their counts."""
        codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        codes = np.where(codes < len(_FOLDED), _FOLDED.take(codes, mode="clip"), codes)
        codes = codes[(codes != _SPACE) | changes(codes)]
        if len(codes) <= _STRETCH:
            buckets = np.sort(self._buckets(codes))
            run_starts = np.flatnonzero(changes(buckets))
            return buckets[run_starts], np.diff(run_starts, append=len(buckets))
        chunks = (
            self._buckets(codes[start:]) for start in range(0, len(codes), _STRETCH)
        )
        totals = sum(
            np.bincount(buckets, minlength=self.n_buckets) for buckets in chunks
        )
        return np.flatnonzero(totals).astype(np.int32), totals[totals > 0]

    def class_totals(
        self, examples: DataFrame, once_per_text: bool = False
    ) -> dict[str, np.ndarray]:
        """Sum the bucket counts of `text`, grouped by the string column `label`."""

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            totals = defaultdict(lambda: np.zeros(self.n_buckets, np.int64))
            for rows, texts in text_blocks(batches):
                for label, text in zip(
                    rows["label"].to_pylist(), texts.strings(), strict=True
                ):
                    buckets, counts = self.counts(text)
                    totals[label][buckets] += 1 if once_per_text else counts
            for label, counts in totals.items():
                buckets = np.flatnonzero(counts)
                yield {
                    "label": pa.repeat(label, len(buckets)),
                    "at": buckets,
                    "n": counts[buckets],
                }

        schema = "label string, at int, n bigint"
        partials = map_blocks(examples.select("label", "text"), count_partition, schema)
        merged = (
            partials.groupBy("label", "at")
            .agg(F.sum("n").alias("n"))
            .toArrow()
            .to_pandas()
        )
        return {
            label: np.bincount(rows["at"], rows["n"], self.n_buckets)
            for label, rows in merged.groupby("label")
        }

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return the buckets of the n-grams that start within the first chunk of `codes`."""
        codes = codes[: _STRETCH + self.orders[-1]]
        hashes = np.zeros(len(codes) + 1, np.uint32)
        hashes_by_order = []
        for length in range(1, self.orders[-1] + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[length - 1 :]
            ) * _MULTIPLIER
            if length in self.orders:
                hashes_by_order.append(hashes[:_STRETCH])
        return (np.concatenate(hashes_by_order) >> (32 - self.bits)).view(np.int32)
