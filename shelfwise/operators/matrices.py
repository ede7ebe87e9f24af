"""Vector columns as NumPy matrices inside tasks."""

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    values = np.asarray(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of vectors."""
    count, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(count + 1, dtype=np.int32) * width, matrix.ravel()
    )


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row times a power of two, which keeps its exact direction and lets it be squared safely."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, initial=0.0, keepdims=True))
    return np.ldexp(matrix, -exponents)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """The Euclidean length of each row, even where its square would overflow."""
    return np.hypot.reduce(matrix, axis=1, initial=0.0)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Non-zero rows scaled to length 1."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def argsort_by_key(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The order of ``np.lexsort((ids, keys))``, found faster by giving that stable sort only the tied keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    ties = ~(ordered[:-1] < ordered[1:])
    if ties.any():
        places = np.append(ties, False) | np.append(False, ties)
        tied = np.sort(order[places])
        order[places] = tied[np.lexsort((ids[tied], keys[tied]))]
    return order


def unit_vector(vector: Column | str) -> Column:
    """A non-zero vector scaled to length 1."""

    @F.arrow_udf("array<double>")
    def scale(vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(normalize_rows(to_matrix(vectors)))

    return scale(vector)


def gram_matrix(
    vectors: DataFrame, as_matrix: Callable[[pa.Array], np.ndarray] = to_matrix
) -> np.ndarray:
    """The sum of the outer products of all ``features`` with themselves: rank by rank numbers."""

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            as_matrix(batch["features"]).astype(np.float64)
            for batch in batches
            if batch.num_rows
        )
        total = sum(matrix.T @ matrix for matrix in matrices)
        if np.ndim(total):
            yield pa.record_batch(
                {"place": np.arange(total.size), "amount": total.ravel()}
            )

    sums = vectors.select("features").mapInArrow(
        partial_sums, "place bigint, amount double"
    )
    amounts = np.asarray(
        sums.groupBy("place").sum("amount").toArrow().sort_by("place")[1]
    )
    return np.reshape(amounts, (isqrt(len(amounts)),) * 2)
