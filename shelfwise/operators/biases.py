"""Baseline predictor that models a score as the global mean plus a product bias and a user bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.factorization import (
    OPPOSITE_SIDE,
    PRODUCT,
    USER,
    aggregate_rating_pairs,
)
from shelfwise.operators.skew import lookup_join
from shelfwise.runtime import materialize


def fit_biases(ratings: DataFrame, iterations: int = 5, damping: int = 10) -> DataFrame:
    """Return kind, owner_id, rating_count and ``adjusted_score`` (global mean plus bias) for each user and each product.

    Each iteration sets the product biases to their damped mean residuals, then does the same for users.
    """
    pairs = materialize(aggregate_rating_pairs(ratings).drop("weight"))
    global_mean = F.lit(
        pairs.selectExpr("sum(total) / sum(rating_count)").first()[0]
    ).cast("double")

    def refit(side: str, partner_biases: DataFrame | None) -> DataFrame:
        if partner_biases is None:
            with_bias = pairs.withColumn("bias", F.lit(0.0))
        else:
            with_bias = lookup_join(
                pairs, partner_biases.drop("rating_count"), OPPOSITE_SIDE[side]
            )
        count = F.sum("rating_count")
        residual_sum = F.sum(
            F.col("total") - F.col("rating_count") * (global_mean + F.col("bias"))
        )
        return with_bias.groupBy(side).agg(
            count.alias("rating_count"),
            (residual_sum / (count + damping)).alias("bias"),
        )

    # All iterations form one query plan, so the pairs are shuffled once per side and those exchanges are reused.
    products = refit(PRODUCT, None)
    for _ in range(iterations - 1):
        products = refit(PRODUCT, refit(USER, products))
    products = materialize(products)
    users, products = (
        biases.select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("owner_id"),
            "rating_count",
            (global_mean + F.col("bias")).alias("adjusted_score"),
        )
        for kind, biases in (("user", refit(USER, products)), ("product", products))
    )
    return users.union(products)
