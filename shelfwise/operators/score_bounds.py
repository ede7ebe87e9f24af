"""Upper bounds on dot products, used by exact search to prune items that cannot rank in the top k.

Most of the variance in a factor model's scores lies along a few principal axes. Queries with similar directions along
these axes are clustered, so one low-dimensional dot product bounds an item's scores for the whole cluster. The residual
is bounded by the Cauchy-Schwarz inequality, so the bounds hold for any vectors; only their tightness is data-dependent.
"""

from collections.abc import Iterator

import numpy as np

QUERIES_PER_CLUSTER = 32

# Any centre gives a valid bound. Shrinking the centroid towards the origin tightens it for items in a similar direction.
CENTRE_FRACTION = 0.65

# Clamp each axis's variance to at least this fraction of the largest, to keep the change of basis numerically stable.
MIN_VARIANCE_RATIO = 1e-4

# Tolerances for float32 and float64, relative to the vector norms and well above a dot product's rounding error.
SINGLE_SLACK, DOUBLE_SLACK = 1e-3, 1e-11

# Added to every norm to prevent underflow when it is squared or cast to float32.
NORM_TOLERANCE = 1e-15


class QueryClusters:
    """Clusters of query vectors with norm at most 1. ``members`` holds the row indices of each cluster.

    ``floors`` are the per-query score thresholds for candidate items. ``items`` is used only to fit the basis.
    """

    def __init__(self, queries: np.ndarray, floors: np.ndarray, items: np.ndarray):
        with np.errstate(all="ignore"):
            self._mean = items.mean(axis=0)
            self._mean_scores = (
                queries @ self._mean + DOUBLE_SLACK * np.abs(self._mean).sum()
            )
            self._scale = np.abs(items - self._mean).max()
            variances, item_axes = _compute_principal_axes(
                (items - self._mean) / self._scale
            )
            std_devs = np.sqrt(np.maximum(variances, MIN_VARIANCE_RATIO * variances[0]))
            projected_queries = queries @ (item_axes * std_devs)
            eigenvalues, query_axes = _compute_principal_axes(
                projected_queries / _lengths(projected_queries)[:, None]
            )
            self._main_axes = _choose_axis_count(eigenvalues)
            self._item_basis = (item_axes / std_devs) @ query_axes / self._scale
            self._queries = np.column_stack(self._split(projected_queries @ query_axes))

            points = self._scaled_to(floors)
            rows = np.arange(len(queries))
            points[:, -1] *= np.sqrt(len(eigenvalues) / self._main_axes)

        is_finite = np.isfinite(points).all(axis=1)
        points[~is_finite] = 0
        self.members = [
            *_bisect_recursively(points, rows[is_finite]),
            *_bisect_recursively(points, rows[~is_finite]),
        ]

    def within_reach(self, floors: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return a cluster-by-item mask that is false only if the item scores below every member's threshold."""
        sizes = np.array([len(rows) for rows in self.members])
        with np.errstate(all="ignore"):
            offsets = np.cumsum(sizes) - sizes
            points = self._scaled_to(floors)[np.concatenate(self.members)]
            coords, residuals, slack = (
                points[:, :-1],
                points[:, -1],
                SINGLE_SLACK * _lengths(points),
            )
            centres = (
                CENTRE_FRACTION * np.add.reduceat(coords, offsets) / sizes[:, None]
            )
            errors = np.column_stack(
                [
                    _lengths(coords - np.repeat(centres, sizes, axis=0)) + slack,
                    residuals + slack,
                ]
            )
            cluster_terms = np.hstack(
                [centres, np.maximum.reduceat(errors, offsets)], dtype=np.float32
            )

            coords, residuals = self._split((items - self._mean) @ self._item_basis)
            item_terms = np.vstack(
                [coords.T, _lengths(coords), residuals], dtype=np.float32
            )
            # Negate the comparison so that a NaN bound never prunes an item.
            return ~np.vstack(
                [
                    chunk @ item_terms < 1
                    for chunk in np.split(cluster_terms, range(32, len(sizes), 32))
                ]
            )

    def _split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split vectors into their coordinates along the leading axes and the norm of the residual."""
        return vectors[:, : self._main_axes], _lengths(vectors[:, self._main_axes :])

    def _scaled_to(self, floors: np.ndarray) -> np.ndarray:
        """Scale each query so its threshold is 1 above the mean item's score; non-finite where that is impossible."""
        return (
            self._queries
            * (self._scale / np.maximum(floors - self._mean_scores, 0))[:, None]
        )


def _compute_principal_axes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (descending) and eigenvectors (columns) of the finite vectors' second-moment matrix."""
    vectors = vectors[np.isfinite(vectors).all(axis=1)]
    eigenvalues, eigenvectors = np.linalg.eigh(
        vectors.T @ vectors / max(len(vectors), 1)
    )
    return eigenvalues[::-1], eigenvectors[:, ::-1].copy()


def _choose_axis_count(eigenvalues: np.ndarray) -> int:
    """Choose the axis count with the tightest bound, assuming bisection caps their variances at the mean eigenvalue."""
    counts = np.arange(1, len(eigenvalues) + 1)
    residuals = eigenvalues.sum() - np.cumsum(eigenvalues)
    squared_errors = [
        counts * np.cumsum(np.minimum(eigenvalues, eigenvalues.mean())),
        (len(eigenvalues) - counts) * residuals,
    ]
    return counts[np.sqrt(np.abs(squared_errors)).sum(axis=0).argmin()]


def _bisect_recursively(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively split rows on the highest-variance dimension into clusters of at most ``QUERIES_PER_CLUSTER``."""
    if len(rows) > QUERIES_PER_CLUSTER:
        subset = points[rows]
        rows = rows[np.argsort(subset[:, subset.var(axis=0).argmax()])]
        split_index = QUERIES_PER_CLUSTER * round(len(rows) / QUERIES_PER_CLUSTER / 2)
        yield from _bisect_recursively(points, rows[:split_index])
        yield from _bisect_recursively(points, rows[split_index:])
    elif len(rows):
        yield rows


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) + NORM_TOLERANCE
