"""Secret detection with a conditional random field (CRF) that assigns BIO (begin, inside, outside) tags to tokens."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.chain_crf import ChainCrf, FeatureGroup, fit_crf
from shelfwise.llm.features import Bags, to_buckets
from shelfwise.llm.ragged import (
    to_byte_buffers,
    from_byte_buffers,
    parent_indices,
    segment_sums,
)
from shelfwise.llm.secret_examples import Example
from shelfwise.llm.words import hash_strings

OUTSIDE, BEGIN, INSIDE = range(3)

# Context window: the relative positions that contribute word and shape features to a token.
CONTEXT_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
BUCKET_BITS = 19
PENALTY = 0.5
ITERATIONS = 40

# Byte classes as bit flags. A token is a run of alphanumerics, of separators used in keys, or of other punctuation.
_SPACE, _LINE_END, _JOINER, _MARK, _DIGIT, _SMALL, _CAPITAL, _FOREIGN, _NOT_HEX = (
    1 << bit for bit in range(9)
)
_CHARS_BY_CLASS = {
    _SPACE: " \t\v\f\r",
    _LINE_END: "\n",
    _JOINER: "+/_.=-",
    _DIGIT: string.digits,
    _SMALL: string.ascii_lowercase,
    _CAPITAL: string.ascii_uppercase,
}
_ASCII_CLASSES = [
    next(
        (flag for flag in _CHARS_BY_CLASS if chr(byte) in _CHARS_BY_CLASS[flag]), _MARK
    )
    for byte in range(128)
]
_BYTE_CLASSES = np.array(_ASCII_CLASSES + [_FOREIGN] * 128, np.uint16)
_BYTE_RUN_TYPES = np.where(
    _BYTE_CLASSES <= _LINE_END, 0, np.minimum(_BYTE_CLASSES, _DIGIT)
).astype(np.uint8)
_BYTE_FLAGS = _BYTE_CLASSES | np.where(
    (_BYTE_CLASSES > _DIGIT) & ~np.isin(np.arange(256), list(b"abcdefABCDEF")),
    _NOT_HEX,
    0,
)

_LENGTH_BINS = (2, 3, 4, 6, 8, 12, 16, 20, 24, 32, 48)
_TRAINING_RUN = 100

# Words are hashed into a separate bucket range, so they can't collide with a predictive shape feature. The two
# features after that range indicate whether whitespace separates a token from the previous one.
_WORD_FEATURES = 1 << BUCKET_BITS
_TOUCHING = 2 * _WORD_FEATURES
_APART = 2 * _WORD_FEATURES + 1


class Tokens:
    """The tokens of a batch of texts and their CRF features. Each line is one sequence.

    Tokens retain their trailing whitespace, so a token's string also shows whether the next one follows directly.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_starts = to_byte_buffers(texts)
        run_types = _BYTE_RUN_TYPES[self.data]
        is_start = run_types != np.roll(run_types, 1)
        is_start[self.text_starts[self.text_starts < len(run_types)]] = True
        self.starts = np.flatnonzero(is_start & (run_types > 0))
        self.text_offsets = np.searchsorted(self.starts, self.text_starts)

        # A text's leading whitespace is not part of any token.
        gap_starts = np.unique(
            self.text_starts[np.append(run_types, 0)[self.text_starts] == 0]
        )
        insert_at = np.searchsorted(self.starts, gap_starts)
        encoded = from_byte_buffers(
            self.data, np.insert(self.starts, insert_at, gap_starts)
        ).dictionary_encode()
        self._codes = np.delete(
            np.asarray(encoded.indices), (insert_at + np.arange(len(insert_at)))[:-1]
        )
        self._words = pc.ascii_rtrim_whitespace(encoded.dictionary)
        self._lengths = np.asarray(pc.binary_length(self._words))

        token_bytes, offsets = to_byte_buffers(encoded.dictionary)
        self._traits = np.bitwise_or.reduceat(_BYTE_FLAGS[token_bytes], offsets[:-1])
        line_ends = np.flatnonzero((self._traits & _LINE_END > 0)[self._codes]) + 1
        self.line_offsets = np.union1d(self.text_offsets, line_ends)

    def ends(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the exclusive end byte offsets of the given tokens."""
        return self.starts[token_indices] + self._lengths[self._codes[token_indices]]

    def views(self) -> list[FeatureGroup]:
        """Build word and shape features for each token's context window, plus spacing and document-level features."""
        word_bytes, offsets = to_byte_buffers(self._words)
        is_class_change = _BYTE_CLASSES[word_bytes] != np.roll(
            _BYTE_CLASSES[word_bytes], 1
        )
        is_class_change[offsets[:-1][self._lengths > 0]] = False
        change_bins = np.digitize(segment_sums(is_class_change, offsets), _LENGTH_BINS)
        length_bins = np.digitize(self._lengths, _LENGTH_BINS)
        word_hashes = hash_strings(pc.ascii_lower(self._words))
        raw_features = [
            word_hashes,
            self._traits,
            self._traits >> 2 << 4 | length_bins,
            change_bins << 4 | length_bins,
        ]

        has_gap_before = np.roll(
            (self._traits & (_SPACE | _LINE_END) > 0)[self._codes], 1
        )
        has_gap_before[self.line_offsets[:-1]] = True
        gap_features = FeatureGroup(
            Bags.of_columns(np.array([_TOUCHING, _APART])), has_gap_before.view(np.int8)
        )
        feature_groups = [self._file_view(change_bins), gap_features]
        for group_id, distance in enumerate(CONTEXT_OFFSETS, 1):
            # Append a padding entry after the distinct tokens, for context positions outside the line.
            columns = (
                np.append(column.astype(np.uint64), np.uint64(1 << 40))
                for column in raw_features
            )
            word, *shape = (
                to_buckets(column, BUCKET_BITS, 8 * group_id + i)
                for i, column in enumerate(columns)
            )
            context_codes = np.roll(self._codes, -distance)
            pad_indices = np.subtract.outer(
                self.line_offsets, np.arange(min(distance, 0), max(distance, 0)) + 1
            )
            context_codes[
                pad_indices[(pad_indices >= 0) & (pad_indices < len(context_codes))]
            ] = len(word_hashes)
            feature_groups.append(
                FeatureGroup(
                    Bags.of_columns(_WORD_FEATURES + word, *shape), context_codes
                )
            )
        return feature_groups

    def _file_view(self, change_bins: np.ndarray) -> FeatureGroup:
        """Bin each text's punctuation, newline and mixed-class token ratios to distinguish prose, config and data."""
        token_counts = np.maximum(np.diff(self.text_offsets), 1)
        masks = (
            self._traits & (_JOINER | _MARK) > 0,
            self._traits & _LINE_END > 0,
            change_bins > 2,
        )
        ratios = (
            segment_sums(mask[self._codes], self.text_offsets) / token_counts
            for mask in masks
        )
        features = (
            to_buckets(np.digitize(ratio, (0.1, 0.3)), BUCKET_BITS, i)
            for i, ratio in enumerate(ratios)
        )
        return FeatureGroup(
            Bags.of_columns(*features), parent_indices(self.text_offsets)
        )


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF that detects secrets in text."""

    crf: ChainCrf

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "SecretTagger":
        """Train on examples in which every secret is annotated."""
        tokens = Tokens(pa.array([example.text for example in examples], pa.string()))
        labels = np.full(len(tokens.starts), OUTSIDE)
        for (text, spans), text_start in zip(examples, tokens.text_starts):
            for span in spans:
                first, stop = np.searchsorted(
                    tokens.starts,
                    [text_start + len(text[:end].encode()) for end in span],
                )
                labels[first:stop] = np.where(
                    np.arange(first, stop) == first, BEGIN, INSIDE
                )
        # Split long lines at non-secret tokens, because a pass takes one step per token of the longest sequence.
        offsets = np.union1d(
            tokens.line_offsets, np.flatnonzero(labels == OUTSIDE)[::_TRAINING_RUN]
        )
        crf = fit_crf(
            tokens.views(), offsets, labels, (_APART + 1, 3), PENALTY, ITERATIONS
        )
        # Constrain decoding: a secret must start with BEGIN and can't contain whitespace.
        crf.transitions[[OUTSIDE, -1], INSIDE] = crf.weights[_APART, INSIDE] = -np.inf
        return cls(crf)

    def find(self, texts: pa.Array) -> dict[int, list[tuple[int, int]]]:
        """Return the (start, end) spans of detected secrets in code points, keyed by text index."""
        tokens = Tokens(texts)
        labels = self.crf.best_labels(tokens.views(), tokens.line_offsets)
        is_span_end = (labels != OUTSIDE) & (np.roll(labels, -1) != INSIDE)
        spans = np.column_stack(
            [tokens.starts[labels == BEGIN], tokens.ends(np.flatnonzero(is_span_end))]
        )

        spans_by_text = {}
        for text_idx, (first, stop) in enumerate(
            pairwise(np.searchsorted(spans[:, 0], tokens.text_starts).tolist())
        ):
            if stop > first:
                start, end = tokens.text_starts[text_idx : text_idx + 2]
                char_starts = start + np.flatnonzero(
                    tokens.data[start:end] & 0xC0 != 0x80
                )
                spans_by_text[text_idx] = list(
                    map(tuple, np.searchsorted(char_starts, spans[first:stop]).tolist())
                )
        return spans_by_text
