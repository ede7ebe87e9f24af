"""Filtering, deduplication, upserts and data quality checks for ratings and catalog rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ratings import (
    finite_or_null,
    is_finite,
    is_score_in_range,
    is_valid_time,
    valid_time_or_null,
)
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.skew import lookup_join, estimate_partition_count

PAIR_KEYS = ["user_id", "product_id"]
RATING_COLUMNS = [*PAIR_KEYS, "score", "rated_at"]

# The audit salts each (user, product) pair across up to this many tasks to mitigate skew.
PAIR_BUCKETS = 256


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings usable for training: those with non-null ids and a finite score."""
    return ratings.filter("user_id IS NOT NULL AND product_id IS NOT NULL").filter(
        is_finite("score")
    )


def filter_timestamped_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings that also have a valid timestamp."""
    return filter_valid_ratings(ratings).filter(is_valid_time())


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per (user, product) pair, with its rating count and whether the score ever changed.

    Invalid timestamps become null and sort as the oldest. Ties go to the higher score.
    """
    pairs = (
        filter_valid_ratings(ratings)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max(F.struct(valid_time_or_null().alias("rated_at"), "score")).alias(
                "latest"
            ),
            F.count("*").alias("times_rated"),
            F.expr("min(score) <> max(score) AS score_changed"),
        )
    )
    return pairs.select(
        *PAIR_KEYS, "latest.score", "latest.rated_at", "times_rated", "score_changed"
    )


def rated_products(ratings: DataFrame) -> DataFrame:
    """Return the rating count and latest valid timestamp for each (user, product) pair."""
    pairs = ratings.dropna(subset=PAIR_KEYS).groupBy(*PAIR_KEYS)
    return pairs.agg(
        F.count("*").alias("times_rated"),
        F.max(valid_time_or_null()).alias("last_rated_at"),
    )


def find_new_ratings(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the deduplicated incoming ratings that are not in ``existing``, each with its first line number."""
    combined = incoming.unionByName(
        existing.withColumn("is_stored", F.lit(True)), allowMissingColumns=True
    )
    deduped = combined.groupBy(*RATING_COLUMNS).agg(
        F.min("line_no").alias("line_no"), F.count("is_stored").alias("stored_copies")
    )
    return deduped.filter("stored_copies = 0").select("line_no", *RATING_COLUMNS)


def upsert_catalog(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming rows into the catalog, setting each row's ``outcome`` to 'inserted', 'replaced' or 'kept'.

    A product's last incoming line replaces all its existing rows. Other products are unchanged.
    """
    latest_rows = top_n_per_group(
        incoming, ["product_id"], [F.desc("line_no")], 1
    ).select(*existing.columns)
    existing_ids = existing.select(
        "product_id", F.lit("replaced").alias("outcome")
    ).distinct()
    upserted = latest_rows.join(existing_ids, "product_id", "left").fillna(
        {"outcome": "inserted"}
    )
    unchanged = lookup_join(
        existing, incoming.select("product_id").distinct(), "product_id", "left_anti"
    )
    return upserted.unionByName(unchanged.withColumn("outcome", F.lit("kept")))


def audit_ratings(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Return the number of ratings that fail each data quality check. A rating may fail several checks."""
    row_checks = {
        "null_user": F.isnull("user_id"),
        "null_product": F.isnull("product_id"),
        "missing_score": F.isnull(finite_or_null("score")),
        "off_scale_score": is_finite("score") & ~is_score_in_range(),
        "null_time": F.isnull("rated_at"),
        "bad_time": ~is_valid_time(),
    }
    check_names = [*row_checks, "repeated_row", "repeated_pair"]

    # Scan once and aggregate in stages: distinct rows, salted pairs, pairs, products, then the grand total.
    num_partitions = estimate_partition_count(ratings)
    salt = F.pmod(F.xxhash64("rated_at"), F.lit(PAIR_BUCKETS)).alias("portion")
    salted = ratings.select(*RATING_COLUMNS, salt).repartition(
        num_partitions, *PAIR_KEYS, "portion"
    )
    distinct_rows = salted.groupBy(*RATING_COLUMNS, "portion").agg(
        F.count("*").alias("copies")
    )
    partial_counts = distinct_rows.groupBy(*PAIR_KEYS, "portion").agg(
        *(
            F.sum(F.when(condition, F.col("copies"))).alias(name)
            for name, condition in row_checks.items()
        ),
        F.expr("sum(copies - 1) AS repeated_row"),
        F.expr("sum(copies) AS copies"),
    )
    by_pair = partial_counts.repartition(num_partitions, *PAIR_KEYS).groupBy(*PAIR_KEYS)
    pair_counts = by_pair.agg(
        *(F.sum(name).alias(name) for name in (*row_checks, "repeated_row")),
        F.expr(
            "if(user_id IS NULL OR product_id IS NULL, 0, sum(copies) - 1) AS repeated_pair"
        ),
        F.expr("sum(copies) AS total_rows"),
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in (*check_names, "total_rows")
    ]
    catalog_ids = products.selectExpr("product_id", "true AS is_catalogued").distinct()
    totals = (
        pair_counts.groupBy("product_id")
        .agg(*sum_exprs)
        .join(catalog_ids, "product_id", "left")
        .withColumn(
            "unknown",
            F.expr(
                "if(product_id IS NOT NULL AND is_catalogued IS NULL, total_rows, 0)"
            ),
        )
        .agg(*sum_exprs, F.expr("coalesce(sum(unknown), 0) AS unknown_product"))
    )
    by_check = totals.unpivot(
        "total_rows", [*check_names, "unknown_product"], "check_name", "failed_rows"
    )
    return by_check.select("check_name", "failed_rows", "total_rows")
