"""Test the linear-chain CRF against brute-force enumeration of all label sequences."""

from itertools import pairwise, product

import numpy as np
import pytest

from shelfwise.llm.chain_crf import ChainCrf, PackedSequences, FeatureGroup
from shelfwise.llm.features import Bags

OFFSETS = np.array([0, 2, 2, 7, 8, 11])
RNG = np.random.default_rng(1)
BAGS = [[0, 1, 1], [], [2, 3]]
ITEMS, LABELS = RNG.integers(3, size=(2, 11))
VIEWS = [FeatureGroup(Bags(np.array([0, 1, 1, 2, 3]), np.array([0, 3, 3, 5])), ITEMS)]
CRF = ChainCrf(*np.float32(RNG.normal(size=(2, 4, 3))))


def path_probabilities(crf, start, stop):
    def score_path(path):
        emission_score = sum(
            float(crf.weights[BAGS[item], label].sum())
            for item, label in zip(ITEMS[start:stop], path)
        )
        return np.exp(
            emission_score
            + sum(
                float(crf.transitions[transition])
                for transition in pairwise((-1, *path))
            )
        )

    scores = {path: score_path(path) for path in product(range(3), repeat=stop - start)}
    return {path: score / sum(scores.values()) for path, score in scores.items()}


def reference_loss(crf):
    return -sum(
        np.log(path_probabilities(crf, *bounds)[tuple(LABELS[slice(*bounds)])])
        for bounds in pairwise(OFFSETS)
    )


def test_marginals_and_best_paths_match_brute_force():
    marginals, best_labels = np.zeros((11, 3)), []
    for start, stop in pairwise(OFFSETS):
        probabilities = path_probabilities(CRF, start, stop)
        best_labels += max(probabilities, key=probabilities.get)
        for path, probability in probabilities.items():
            marginals[range(start, stop), path] += probability
    assert CRF.marginals(VIEWS, OFFSETS) == pytest.approx(marginals, abs=1e-5)
    assert CRF.best_labels(VIEWS, OFFSETS).tolist() == best_labels


def test_gradients_match_finite_differences():
    loss, gradients = CRF.loss_and_gradients(VIEWS, PackedSequences(OFFSETS), LABELS)
    assert loss == pytest.approx(reference_loss(CRF), abs=1e-4)
    parameters = np.array([CRF.weights, CRF.transitions], float)
    for direction in np.random.default_rng(2).normal(
        scale=1e-4, size=(4, *parameters.shape)
    ):
        loss_delta = reference_loss(ChainCrf(*parameters + direction)) - reference_loss(
            ChainCrf(*parameters - direction)
        )
        assert np.vdot(gradients, direction) == pytest.approx(loss_delta / 2, rel=1e-3)
