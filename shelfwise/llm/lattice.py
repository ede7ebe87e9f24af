"""Subword segmentation lattices for computing a word's marginal probability over all its segmentations."""

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from shelfwise.llm.ragged import (
    to_byte_buffers,
    lengths_to_offsets,
    parent_indices,
    slice_by_budget,
)

# Bytes of words per batch, which bounds the size of the in-memory lattice.
LATTICE_BYTES = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as byte strings, with their natural log probabilities and a trie for lookups.

    Words are prefixed with a space. Every single byte is a piece (byte fallback), so any word can be segmented.
    The last piece is empty and represents the end-of-text token.

    Attributes:
        branches: 256 * node + byte for each branch of the trie. Branch i leads to node i + 1; the root is node 0.
        branch_pieces: The id of the piece that ends at each branch, or -1 if there is none.
    """

    log_probs: np.ndarray
    branches: pd.Index
    branch_pieces: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary by normalizing ``weights``. Single bytes and the end token default to the minimum weight."""
        min_weight = min(weights.values())
        weights = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min_weight) | weights
        )
        weights[b""] = weights.pop(b"", min_weight)
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(weights)}
        prefixes = sorted(
            {piece[:length] for piece in weights for length in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        return cls(
            np.log(list(weights.values())) - np.log(sum(weights.values())),
            pd.Index(
                [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
            ),
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes[1:]]),
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load pieces and scores from a SentencePiece model file, by default $TOKENIZER_DIR/piece_bpe_32k.model.

        A unigram model's scores are log probabilities. A BPE model's are negated merge ranks, which are
        converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(
            path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
        )
        ids = [
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        scores = np.array(model.get_score(ids))
        scores_are_ranks = (scores == scores.round()).all()
        weights = (
            1 / (1 + np.minimum(-scores, len(ids)))
            if scores_are_ranks
            else np.exp(scores)
        )
        pieces = (
            piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for piece in model.id_to_piece(ids)
        )
        return cls.from_weights(dict(zip(pieces, weights)))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all its segmentations."""
        return np.concatenate(
            [
                [],
                *(
                    _Lattice(self, words[batch]).log_likelihoods
                    for batch in _batch_words(words)
                ),
            ]
        )

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count given the word ``counts``, weighting segmentations by their posterior."""
        batch_counts = (
            _Lattice(self, words[batch]).expected_counts(counts[batch])
            for batch in _batch_words(words)
        )
        return sum(batch_counts, np.zeros(len(self.log_probs)))


def _batch_words(words: pa.Array):
    return slice_by_budget(np.asarray(pc.binary_length(words)), LATTICE_BYTES)


class _Lattice:
    """A segmentation lattice with a node at every byte boundary of each word and an edge for every matching piece.

    Edges are sorted by start position within their word, so the forward and backward passes vectorize across words.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = to_byte_buffers(
            pc.binary_join_element_wise(" ", words, " ", "")
        )
        # The position after a word's last byte is its final node; a sentinel stops pieces from matching past it.
        self._word_of_node = parent_indices(offsets)
        self._finals = offsets[1:] - 1
        labels = data.astype(np.int64)
        labels[self._finals] = -(1 << 40)

        starts, nodes, edges = np.arange(len(data)), 0, []
        while len(starts):
            branches = vocabulary.branches.get_indexer(
                256 * nodes + labels[starts + len(edges)]
            )
            starts = starts[branches >= 0]
            branches = branches[branches >= 0]
            pieces = vocabulary.branch_pieces[branches]
            nodes = branches + 1
            sources = starts[pieces >= 0]
            edges.append(
                np.stack([sources, sources + len(edges) + 1, pieces[pieces >= 0]])
            )
        edges = np.hstack(edges)
        depths = edges[0] - offsets[self._word_of_node[edges[0]]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._sources, self._targets, self._pieces = edges.take(order, axis=1)
        self._steps = lengths_to_offsets(np.bincount(depths)).tolist()
        self._weights = vocabulary.log_probs[self._pieces]
        self._piece_count = len(vocabulary.log_probs)

        self._forward = self._sweep(
            offsets[:-1], self._sources, self._targets, pairwise(self._steps)
        )
        self.log_likelihoods = self._forward[self._finals]

    def expected_counts(self, counts: np.ndarray) -> np.ndarray:
        steps = ((start, stop) for stop, start in pairwise(reversed(self._steps)))
        backward = self._sweep(self._finals, self._targets, self._sources, steps)
        backward += (np.log(counts) - self.log_likelihoods)[self._word_of_node]
        edge_counts = np.exp(
            self._forward[self._sources] + self._weights + backward[self._targets]
        )
        return np.bincount(self._pieces, edge_counts, self._piece_count)

    def _sweep(
        self, start_nodes: np.ndarray, sources: np.ndarray, targets: np.ndarray, steps
    ) -> np.ndarray:
        """Return, for each node, the log of the total probability of all paths to it from its word's start node."""
        log_probs = np.full(len(self._word_of_node), -np.inf)
        log_probs[start_nodes] = 0.0
        for start, stop in steps:
            np.logaddexp.at(
                log_probs,
                targets[start:stop],
                log_probs[sources[start:stop]] + self._weights[start:stop],
            )
        return log_probs
