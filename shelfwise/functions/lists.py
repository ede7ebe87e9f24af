"""Sort order for recommendation lists: score descending, with ties broken by ascending id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RECS_TYPE = "array<struct<product_id: bigint, score: double>>"

# Compare scores at nine decimal places so that floating-point summation order,
# which depends on partitioning, cannot affect the ranking.
SCORE_PRECISION_FACTOR = 1e9


def score_key(score: Column | str = "score") -> Column:
    """Return an ascending sort key that puts the highest score first."""
    return F.rint(F.negative(score) * SCORE_PRECISION_FACTOR)


def round_score(score: Column | str = "score") -> Column:
    """Round a score to the ranking precision, so that scores in a sorted list are non-increasing."""
    return F.negative(score_key(score)) / SCORE_PRECISION_FACTOR


def score_sort_keys(score: str = "score", item: str = "product_id") -> list[Column]:
    """Return sort keys for descending score, then ascending item id."""
    return [score_key(score), F.col(item)]


def sort_recs(recs: Column | str, exact: bool = False) -> Column:
    """Sort an array of (product_id, score) structs into rank order; ``exact`` compares unrounded scores."""
    key_fn = F.negative if exact else score_key
    keyed_recs = F.transform(
        recs,
        lambda rec: F.struct(key_fn(rec["score"]).alias("key"), rec.alias("entry")),
    )
    return F.sort_array(keyed_recs)["entry"]
