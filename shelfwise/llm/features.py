"""Hashed word features for the linear models."""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.ragged import (
    to_byte_buffers,
    lengths_to_offsets,
    slice_by_budget,
    concat_ranges,
    segment_sums,
)

# Number of features whose weights are gathered per batch.
_FEATURES_PER_BATCH = 1 << 16

# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio, an odd constant with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Characters stripped from both ends of a word.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‘’¿¡…"


class Bags(NamedTuple):
    """A sparse count matrix, stored as one bag of feature indices per item."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_columns(cls, *columns: np.ndarray) -> "Bags":
        """Build one bag per row, with one feature from each column."""
        return cls(
            np.column_stack(columns).ravel(),
            np.arange(len(columns[0]) + 1) * len(columns),
        )

    def total(self, weights: np.ndarray) -> np.ndarray:
        """For each bag, sum the rows of ``weights`` indexed by its features."""
        totals = np.empty((len(self.offsets) - 1, weights.shape[1]), weights.dtype)
        for batch in slice_by_budget(np.diff(self.offsets), _FEATURES_PER_BATCH):
            offsets = self.offsets[batch.start : batch.stop + 1]
            totals[batch] = segment_sums(
                weights.take(self.features[offsets[0] : offsets[-1]], 0),
                offsets - offsets[0],
            )
        return totals

    def scatter(self, values: np.ndarray, num_features: int) -> np.ndarray:
        """Scatter-add each bag's row of ``values`` to its features. This backpropagates gradients through ``total``."""
        columns = (
            np.repeat(column, np.diff(self.offsets))
            for column in values.T.astype(np.float64)
        )
        return np.column_stack(
            [np.bincount(self.features, column, num_features) for column in columns]
        )


def to_buckets(hashes: np.ndarray, bits: int, salt: int = 0) -> np.ndarray:
    """Hash integers to feature indices below 2 ** bits. Use a different salt for each feature type."""
    hashes = (
        hashes.astype(np.uint64, copy=False) ^ np.uint64(salt << 48)
    ) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)


def character_ngrams(
    words: pa.Array,
    bits: int,
    sizes: Collection[int],
    affix_sizes: Collection[int] = (),
) -> Bags:
    """Hash each word's character n-grams. Both ends are space-padded, so prefixes and suffixes are distinct features.

    For lengths in ``affix_sizes``, only the prefix and suffix n-grams are included.
    """
    data, _ = to_byte_buffers(pc.binary_join_element_wise(" ", words, " ", ""))
    lengths = np.asarray(pc.utf8_length(words)) + 2
    max_size = max(*sizes, *affix_sizes)
    code_points = np.frombuffer(
        (data.tobytes().decode() + " " * max_size).encode("utf-32-le"), np.uint32
    )
    starts = lengths_to_offsets(lengths)[:-1]

    counts = {size: np.maximum(lengths - size + 1, 0) for size in sizes}
    counts |= {size: 2 * (lengths >= size) for size in affix_sizes}
    offsets = lengths_to_offsets(sum(counts.values()))
    features = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1]
    hashes = np.uint64(1)
    for size in range(1, max_size + 1):
        hashes = hashes * _HASH_MULTIPLIER + code_points[size - 1 :][: lengths.sum()]
        if size in counts:
            affix_starts = np.column_stack([starts, starts + lengths - size])[
                lengths >= size
            ]
            ngram_starts = (
                concat_ranges(starts, counts[size])
                if size in sizes
                else affix_starts.ravel()
            )
            features[concat_ranges(write_offsets, counts[size])] = to_buckets(
                hashes[ngram_starts], bits
            )
            write_offsets = write_offsets + counts[size]
    return Bags(features, offsets)
