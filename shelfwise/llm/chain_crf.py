"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from shelfwise.llm.features import Bags
from shelfwise.llm.optimize import minimize
from shelfwise.llm.ragged import lengths_to_offsets, concat_ranges

# Per-token contribution to the second derivative of the loss once most labels are predicted well.
_TYPICAL_CURVATURE = 0.01


class FeatureGroup(NamedTuple):
    """A token attribute, such as the current or previous word: a feature bag per item and an item index per token."""

    bags: Bags
    items: np.ndarray


class PackedSequences:
    """Sequences packed in time-major order: all first tokens, then all second tokens, and so on.

    Sequences are sorted by descending length, so each time step aligns with a prefix of the previous step.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._starts = lengths_to_offsets(batch_sizes).tolist()
        self.first_step = slice(0, self._starts[1])
        self.places = lengths_to_offsets(batch_sizes)[
            concat_ranges(0, lengths)
        ] + np.repeat(ranks, lengths)
        self.tokens = np.empty_like(self.places)
        self.tokens[self.places] = np.arange(len(self.places))

    def steps(self, backwards: bool = False):
        """Yield aligned (previous, current) token slices for each time step after the first."""
        starts = self._starts
        for step in range(1, len(starts) - 1)[:: -1 if backwards else 1]:
            prev_start, start, stop = starts[step - 1 : step + 2]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with feature-label and label-transition weights. The last row of ``transitions`` holds the start scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, groups: Sequence[FeatureGroup], offsets: np.ndarray
    ) -> np.ndarray:
        """Compute each token's marginal label probabilities given its full sequence, using forward-backward."""
        packed = PackedSequences(offsets)
        forward, backward, _ = _forward_backward(
            self._emissions(groups, packed), self.transitions, packed
        )
        return _normalize_rows(forward * backward).take(packed.places, 0)

    def best_labels(
        self, groups: Sequence[FeatureGroup], offsets: np.ndarray
    ) -> np.ndarray:
        """Return each token's label on the Viterbi path of its sequence. Ties go to the lower label index."""
        packed = PackedSequences(offsets)
        scores = np.ascontiguousarray(self._emissions(groups, packed).T, np.float64)
        transitions = self.transitions[:-1].astype(np.float64)
        scores[:, packed.first_step] += self.transitions[-1, :, None]
        for prev, curr in packed.steps():
            scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(
                axis=0
            )
        labels = scores.argmax(axis=0)
        for prev, curr in packed.steps(backwards=True):
            labels[prev] = (scores[:, prev] + transitions.take(labels[curr], 1)).argmax(
                axis=0
            )
        return labels[packed.places]

    def loss_and_gradients(
        self,
        groups: Sequence[FeatureGroup],
        packed: PackedSequences,
        labels: np.ndarray,
    ) -> tuple[float, tuple[np.ndarray, np.ndarray]]:
        """Compute the negative log-likelihood and its gradients with respect to the weights and transitions."""
        emissions = self._emissions(groups, packed)
        labels = labels[packed.tokens]
        forward, backward, log_partition = _forward_backward(
            emissions, self.transitions, packed
        )
        one_hot = np.eye(emissions.shape[1], dtype=np.float32)[labels]
        marginals = _normalize_rows(forward * backward)

        exp_transitions = np.exp(self.transitions[:-1])
        expected, observed = np.zeros((2, *self.transitions.shape))
        expected[-1], observed[-1] = marginals[packed.first_step].sum(axis=0), one_hot[
            packed.first_step
        ].sum(axis=0)
        for prev, curr in packed.steps():
            expected[:-1] += exp_transitions * (
                forward[prev].T @ (marginals[curr] / (forward[prev] @ exp_transitions))
            )
            observed[:-1] += one_hot[prev].T @ one_hot[curr]

        loss = (
            log_partition
            - (emissions * one_hot).sum(dtype=np.float64)
            - (observed * self.transitions).sum()
        )
        errors = (marginals - one_hot).take(packed.places, 0)
        return loss, (
            _sum_by_feature(groups, errors, len(self.weights)),
            expected - observed,
        )

    def _emissions(
        self, groups: Sequence[FeatureGroup], packed: PackedSequences
    ) -> np.ndarray:
        """Compute the emission score for each token and label, in packed order."""
        token_scores = sum(
            group.bags.total(self.weights).take(group.items, 0) for group in groups
        )
        return token_scores.take(packed.tokens, 0)


def fit_crf(
    groups: Sequence[FeatureGroup],
    offsets: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    penalty: float,
    iterations: int,
) -> ChainCrf:
    """Fit a CRF by L2-regularized conditional likelihood. ``shape`` is the (features, labels) shape of the weights."""
    active_features = np.flatnonzero(
        sum(np.bincount(group.bags.features, minlength=shape[0]) for group in groups)
    )
    compact_ids = np.zeros(shape[0], np.intp)
    compact_ids[active_features] = np.arange(len(active_features))
    groups = [
        FeatureGroup(
            Bags(compact_ids[bags.features], bags.offsets), items.astype(np.intp)
        )
        for bags, items in groups
    ]
    packed = PackedSequences(offsets)

    # Diagonal preconditioning: optimize parameter / scale to equalize curvature between rare and common features.
    counts = [
        _sum_by_feature(groups, np.ones((len(labels), 1)), len(active_features)),
        len(labels) / shape[1],
    ]
    scales = [
        np.float32((penalty + _TYPICAL_CURVATURE * count) ** -0.5) for count in counts
    ]

    def objective(*scaled_params: np.ndarray):
        params = [param * scale for param, scale in zip(scaled_params, scales)]
        loss, gradients = ChainCrf(*params).loss_and_gradients(groups, packed, labels)
        loss += penalty / 2 * sum(float(np.vdot(param, param)) for param in params)
        return loss, [
            (grad + penalty * param) * scale
            for grad, param, scale in zip(gradients, params, scales)
        ]

    weights = np.zeros(shape, np.float32)
    fitted_params = minimize(
        objective,
        [weights[active_features], np.zeros((shape[1] + 1, shape[1]))],
        iterations,
    )
    weights[active_features], transitions = (
        param * scale for param, scale in zip(fitted_params, scales)
    )
    return ChainCrf(weights, transitions)


def _sum_by_feature(
    groups: Sequence[FeatureGroup], token_values: np.ndarray, num_features: int
) -> np.ndarray:
    """For each feature, sum the rows of ``token_values`` over the tokens that have it."""
    columns = token_values.T.astype(np.float64, order="C")
    total = 0
    for bags, items in groups:
        item_sums = np.column_stack(
            [np.bincount(items, column, len(bags.offsets) - 1) for column in columns]
        )
        total = total + bags.scatter(item_sums, num_features)
    return total


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, packed: PackedSequences
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return scaled forward and backward messages per token, and the log partition function summed over sequences."""
    max_emissions = reduce(np.maximum, emissions.T)
    potentials = np.exp(np.maximum(emissions - max_emissions[:, None], -50))
    exp_transitions = np.exp(transitions[:-1])
    ones = np.ones((emissions.shape[1], 1), np.float32)

    forward = potentials.copy()
    scales = np.empty((len(emissions), 1), np.float32)
    forward[packed.first_step] *= np.exp(transitions[-1])
    forward[packed.first_step] /= np.matmul(
        forward[packed.first_step], ones, out=scales[packed.first_step]
    )
    for prev, curr in packed.steps():
        message = forward[curr]
        message *= forward[prev] @ exp_transitions
        message /= np.matmul(message, ones, out=scales[curr])

    backward = np.ones_like(forward)
    exp_transitions_t = exp_transitions.T.copy()
    potentials /= scales
    for prev, curr in packed.steps(backwards=True):
        np.matmul(
            potentials[curr] * backward[curr], exp_transitions_t, out=backward[prev]
        )
    return (
        forward,
        backward,
        max_emissions.sum(dtype=np.float64) + np.log(scales).sum(dtype=np.float64),
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1), matrix.dtype))
