"""Brute-force reference implementations of the vector operators, using dictionaries of NumPy vectors."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.sources.tables import PRODUCT_FACTORS, USER_FACTORS


def vectors_by_id(
    factors: DataFrame | pa.Table, id_column: str
) -> dict[int, np.ndarray]:
    """Convert a factor table to a dictionary of vectors keyed by ID."""
    table = factors.toArrow() if isinstance(factors, DataFrame) else factors
    return dict(
        zip(table[id_column].to_pylist(), map(np.array, table["features"].to_pylist()))
    )


def solve_ridge(
    fixed_factors: list[np.ndarray], scores: list[float], reg: float = 0.01
) -> np.ndarray:
    """Compute one ID's vector by closed-form ridge regression, with one design matrix row per rating."""
    design = np.array(fixed_factors)
    return np.linalg.solve(
        design.T @ design + reg * len(scores) * np.eye(design.shape[1]),
        design.T @ np.array(scores),
    )


def reference_refit(
    ratings: Iterable[tuple], fixed_factors: dict[int, np.ndarray], reg: float = 0.01
) -> dict[int, np.ndarray]:
    """Fit each entity's vector from (entity_id, fixed_id, score) rows, skipping fixed IDs that have no vector."""
    samples_by_id = defaultdict(list)
    for entity_id, fixed_id, score in ratings:
        if fixed_id in fixed_factors:
            samples_by_id[entity_id].append((fixed_factors[fixed_id], score))
    return {
        entity_id: solve_ridge(*zip(*samples), reg)
        for entity_id, samples in samples_by_id.items()
    }


def assert_same_vectors(
    actual: dict[int, np.ndarray],
    expected: dict[int, np.ndarray],
    tolerance: float = 1e-8,
) -> None:
    """Assert that both dictionaries have the same IDs and that their vectors match within ``tolerance``."""
    assert actual.keys() == expected.keys()
    for entity_id, vector in expected.items():
        np.testing.assert_allclose(actual[entity_id], vector, atol=tolerance)


def reference_top_k(users, products, limit=20, excluded=(), above=0.0):
    """Return each user's top-k (user, pos, product, score) rows by sorting all of their scores."""
    ids = np.array(list(products))
    matrix = np.array(list(products.values()))
    rows = []
    for user, vector in sorted(users.items()):
        scores = matrix.reshape(len(ids), len(vector)) @ vector
        ranked = (
            (int(ids[index]), float(scores[index]))
            for index in np.lexsort((ids, -scores.round(9)))
        )
        candidates = (
            (item, score)
            for item, score in ranked
            if score > above and (user, item) not in excluded
        )
        rows += [
            (user, pos, *entry)
            for pos, entry in enumerate(islice(candidates, limit), 1)
        ]
    return rows


def reference_cosines(products, threshold=0.6):
    ids = [product_id for product_id, vector in products.items() if vector.any()]
    unit_vectors = np.array(
        [
            products[product_id] / np.linalg.norm(products[product_id])
            for product_id in ids
        ]
    )
    cosines = unit_vectors @ unit_vectors.T
    return {
        (ids[i], ids[j]): float(cosines[i, j])
        for i, j in zip(*np.nonzero(cosines > threshold))
        if i != j
    }


def load_stored_vectors(spark, data_dir):
    users = USER_FACTORS.read(spark, data_dir)
    products = PRODUCT_FACTORS.read(spark, data_dir)
    return vectors_by_id(users, "user_id"), vectors_by_id(products, "product_id")


def rmse(ratings, users, products):
    errors = [
        score - users[user] @ products[item]
        for user, item, score in ratings
        if user in users and item in products
    ]
    return np.sqrt(np.mean(np.square(errors)))
