"""Column expressions for factor vectors stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product in double precision, or null if either vector is null."""
    return _array_sum(F.zip_with(left, right, lambda x, y: x.cast("double") * y))


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return F.sqrt(_array_sum(F.zip_with(left, right, lambda x, y: (x - y) * (x - y))))


def is_nonzero(vector: Column | str) -> Column:
    """Return whether the vector has at least one nonzero element."""
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
