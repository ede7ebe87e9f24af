"""Sets of word shingles inside tasks, as sorted arrays of 64-bit hashes, and the join of one tile of them."""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfwise.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    slice_by_budget,
    concat_ranges,
    segment_sums,
)
from shelfwise.llm.words import hash_strings, mix_hashes, split_words

# Pairs, bitmap words or array elements that one vectorized step handles.
BATCH_SIZE = 1 << 19

# Bits of a bitmap for each shingle in which two linked sets may differ. Unrelated sets differ in half their bits.
BITS_PER_DIFFERENCE = 4


class ShingleSets(NamedTuple):
    """Sets as their ``hashes``, ascending within each set, and the ``offsets`` between the sets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """The distinct runs of ``width`` words, with A-Z in lower case. Fewer words are one shingle together."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = np.append(
            hash_strings(words.distinct)[words.codes], np.zeros(width, np.uint64)
        )
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        starts = concat_ranges(words.offsets[:-1], counts)
        spans = np.repeat(np.minimum(lengths, width), counts)
        hashes = np.zeros(len(starts), np.uint64)
        for place in range(width):
            hashes = mix_hashes(hashes + word_hashes[starts + place] * (place < spans))

        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_new = hashes != np.roll(hashes, 1)
        is_new[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_new], lengths_to_offsets(segment_sums(is_new, offsets)))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "ShingleSets":
        """Read the sets back from a column."""
        return cls(
            np.asarray(pc.list_flatten(lists)).view(np.uint64),
            lengths_to_offsets(pc.list_value_length(lists)),
        )

    def to_arrow(self) -> pa.ListArray:
        """The sets as a column of arrays of bigint."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.hashes.view(np.int64)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> pa.Array:
        """128 bits that are equal for equal sets; null for the empty set."""
        parts = (
            self.hashes[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )
        return pa.array(
            [xxhash.xxh3_128_digest(part) if len(part) else None for part in parts],
            pa.binary(),
        )

    def within(self, share: float) -> "ShingleSets":
        """Each set's shingles in the lowest ``share`` of all possible hashes."""
        is_low = self.hashes <= np.uint64(min(int(share * 2**64), 2**64 - 1))
        return ShingleSets(
            self.hashes[is_low], lengths_to_offsets(segment_sums(is_low, self.offsets))
        )

    def bitmaps(self, word_count: int) -> np.ndarray:
        """A row of 64-bit words per set, in which each shingle has flipped the bit that it hashes to."""
        bitmaps = np.zeros(len(self.sizes) * word_count, np.uint64)
        words = parent_indices(self.offsets) * word_count + (
            (self.hashes >> 6) % np.uint64(word_count)
        ).astype(np.int64)
        np.bitwise_xor.at(bitmaps, words, np.uint64(1) << (self.hashes & np.uint64(63)))
        return bitmaps.reshape(-1, word_count)


def find_similar_pairs(
    sets: ShingleSets, first_partners: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs that reach the Jaccard threshold, where set i is paired with all from ``first_partners[i]`` on.

    Every bit in which two bitmaps differ stands for a shingle that only one set has (Sandes, Teodoro and
    Melo, 2020). So a bit count bounds the overlap from above, and only pairs that could still link are intersected.
    """
    sizes = sets.sizes
    word_count = (
        1 + int(BITS_PER_DIFFERENCE * sizes.max() * (1 - threshold) / threshold) // 64
    )
    bitmaps = sets.bitmaps(word_count)
    differences = None

    def reaches(
        left: np.ndarray, right: np.ndarray, difference: np.ndarray
    ) -> np.ndarray:
        overlap = (sizes[left] + sizes[right] - difference) // 2
        return (
            overlap * threshold.denominator
            >= (overlap + difference) * threshold.numerator
        )

    partner_counts = len(sizes) - first_partners
    for rows in slice_by_budget(partner_counts * word_count, BATCH_SIZE):
        left = np.repeat(np.arange(rows.start, rows.stop), partner_counts[rows])
        right = concat_ranges(first_partners[rows], partner_counts[rows])
        flipped = np.bitwise_count(bitmaps.take(left, 0) ^ bitmaps.take(right, 0)).sum(
            axis=1, dtype=np.int64
        )
        may_link = reaches(
            left, right, np.maximum(flipped, np.abs(sizes[left] - sizes[right]))
        )
        if may_link.any():
            left, right = left[may_link], right[may_link]
            differences = differences or _make_difference_counter(sets)
            is_linked = reaches(left, right, differences(left, right))
            yield left[is_linked], right[is_linked]


def _make_difference_counter(
    sets: ShingleSets,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that counts, for pairs of sets, the shingles that only one of the two has.

    Each set is replaced by the sorted array of shingles in which it departs from the majority of the sets. That
    changes no difference between two sets, and leaves near copies with only a few elements to intersect.
    """
    set_count = len(sets.sizes)
    holders = parent_indices(sets.offsets)
    _, shingles, holder_counts = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    stride = len(holder_counts)
    is_usual = 2 * holder_counts > set_count
    usual_for_all = np.add.outer(
        np.arange(set_count) * stride, np.flatnonzero(is_usual)
    ).ravel()
    departures = np.setxor1d(
        holders * stride + shingles, usual_for_all, assume_unique=True
    )
    distances = np.bincount(departures // stride, minlength=set_count)

    # A departure that only one set makes is in no intersection.
    departures = departures[
        np.where(is_usual, set_count - holder_counts, holder_counts)[
            departures % stride
        ]
        > 1
    ]
    offsets = np.searchsorted(departures, np.arange(set_count + 1) * stride)
    lengths = np.diff(offsets)

    def overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = departures[concat_ranges(offsets[left], lengths[left])] + np.repeat(
            (right - left) * stride, lengths[left]
        )
        is_found = (
            departures.take(np.searchsorted(departures, wanted), mode="clip") == wanted
        )
        return segment_sums(is_found, lengths_to_offsets(lengths[left]))

    def differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shared = [
            overlaps(left[pairs], right[pairs])
            for pairs in slice_by_budget(lengths[left], BATCH_SIZE)
        ]
        return distances[left] + distances[right] - 2 * np.concatenate(shared)

    return differences
