"""Aggregations that join ratings with the product catalog. The catalog may have several rows per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.lists import score_sort_keys
from shelfwise.functions.ratings import (
    is_finite,
    is_positive_rating,
    valid_time_or_null,
)
from shelfwise.functions.text import labels
from shelfwise.operators.cleaning import filter_valid_ratings
from shelfwise.operators.ranking import top_n_overall, top_n_per_group
from shelfwise.operators.skew import distinct_rows, lookup_join
from shelfwise.operators.statistics import (
    mean_score,
    product_statistics,
    score_totals,
    summed_totals,
)
from shelfwise.runtime import materialize, settle

# Products with at least this many tags have their rater counts pre-aggregated to limit join fan-out.
HIGH_TAG_COUNT = 500


def product_categories(products: DataFrame) -> DataFrame:
    """Return the distinct (product_id, category) pairs in the catalog."""
    return products.select(
        "product_id", F.explode(labels("categories")).alias("category")
    ).distinct()


def product_tags(products: DataFrame) -> DataFrame:
    """Return the distinct (product_id, tag) pairs in the catalog."""
    return products.select(
        "product_id", F.explode(labels("tags")).alias("tag")
    ).distinct()


def product_display_info(products: DataFrame) -> DataFrame:
    """Return the name and image from each product's first row, ordered by name and then image with nulls last."""
    sort_keys = [F.asc_nulls_last("product_name"), F.asc_nulls_last("image_url")]
    return top_n_per_group(
        products.select("product_id", "product_name", "image_url"),
        ["product_id"],
        sort_keys,
        1,
    ).drop("pos")


def best_rated(
    ratings: DataFrame, products: DataFrame, limit: int = 100, damping: int = 10
) -> DataFrame:
    """Return the top catalog products by Bayesian average, using ``damping`` pseudo-ratings at the global mean."""
    scored = ratings.filter("product_id IS NOT NULL").filter(is_finite("score"))
    totals = scored.groupBy("product_id").agg(
        F.count("*").alias("rating_count"), F.sum("score").alias("score_sum")
    )
    global_mean = totals.selectExpr("sum(score_sum) / sum(rating_count)").scalar()
    names = products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name")
    )
    damped_scores = totals.join(names, "product_id").select(
        "product_id",
        "product_name",
        "rating_count",
        F.expr("score_sum / rating_count AS avg_score"),
        (
            (F.col("score_sum") + damping * global_mean)
            / (F.col("rating_count") + damping)
        ).alias("score"),
    )
    return top_n_overall(damped_scores, score_sort_keys(), limit)


def most_rated_by_category(
    ratings: DataFrame, products: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the most rated products in each category, with their mean scores."""
    product_stats = product_categories(products).join(
        product_statistics(ratings), "product_id"
    )
    top_products = top_n_per_group(
        product_stats, ["category"], [F.desc("rating_count"), "product_id"], limit
    )
    return top_products.select(
        "category", "pos", "product_id", "rating_count", "avg_score"
    )


def summarize_tags(
    ratings: DataFrame, products: DataFrame, tag_threshold: int = HIGH_TAG_COUNT
) -> DataFrame:
    """Return the product count, rating count, distinct rater count and mean score for each tag."""
    tags = materialize(product_tags(products))
    totals = (
        lookup_join(
            tags,
            ratings.groupBy("product_id").agg(*score_totals()),
            "product_id",
            "left",
        )
        .groupBy("tag")
        .agg(F.count("*").alias("product_count"), *summed_totals())
    )
    summary = totals.join(
        _count_raters_by_tag(ratings, tags, tag_threshold), "tag", "left"
    )
    count_columns = ["product_count", "rating_count", "rater_count"]
    return summary.fillna(0, count_columns).select("tag", *count_columns, mean_score())


def _count_raters_by_tag(
    ratings: DataFrame, tags: DataFrame, tag_threshold: int
) -> DataFrame:
    """Compute the exact ``rater_count`` for each tag from the distinct (tag, user) pairs.

    Heavily tagged products would cause a large join fan-out. To limit it, each user's most tagged product becomes
    their anchor if it has at least ``tag_threshold`` tags. Users are counted per anchor before the join to its tags.
    """
    pairs = settle(distinct_rows(ratings.select("user_id", "product_id").dropna()))
    heavily_tagged = (
        tags.groupBy("product_id").count().filter(f"count >= {tag_threshold}")
    )
    if heavily_tagged.isEmpty():
        raters = distinct_rows(
            lookup_join(pairs, tags, "product_id").select("tag", "user_id")
        )
        return raters.groupBy("tag").agg(F.count("*").alias("rater_count"))

    most_tagged = F.expr("max_by(product_id, count) AS anchor_id")
    anchors = materialize(
        lookup_join(pairs, heavily_tagged, "product_id")
        .groupBy("user_id")
        .agg(most_tagged)
    )
    anchor_tags = tags.withColumnRenamed("product_id", "anchor_id")
    anchor_counts = lookup_join(
        anchor_tags, anchors.groupBy("anchor_id").count(), "anchor_id"
    ).select("tag", "count")
    non_anchor_pairs = lookup_join(pairs, anchors, "user_id", "left").filter(
        "NOT product_id <=> anchor_id"
    )
    raters = distinct_rows(
        lookup_join(non_anchor_pairs, tags, "product_id").select(
            "tag", "user_id", "anchor_id"
        )
    )
    non_anchor_counts = lookup_join(
        raters, anchor_tags, ["anchor_id", "tag"], "left_anti"
    ).selectExpr("tag", "1L AS count")
    return (
        anchor_counts.union(non_anchor_counts)
        .groupBy("tag")
        .agg(F.sum("count").alias("rater_count"))
    )


def build_user_profiles(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Return each user's activity counts, mean score, first and last rating times, and most liked category."""
    pairs = (
        filter_valid_ratings(ratings)
        .groupBy("user_id", "product_id")
        .agg(
            *score_totals(),
            F.count_if(is_positive_rating()).alias("like_count"),
            F.min(valid_time_or_null()).alias("first_rated_at"),
            F.max(valid_time_or_null()).alias("last_rated_at"),
        )
    )
    profiles = pairs.groupBy("user_id").agg(
        F.expr("sum(rating_count) AS rating_count"),
        F.expr("count(*) AS product_count"),
        F.expr("sum(like_count) AS like_count"),
        F.expr("sum(score_sum) / sum(rating_count) AS avg_score"),
        F.expr("min(first_rated_at) AS first_rated_at"),
        F.expr("max(last_rated_at) AS last_rated_at"),
    )
    liked_pairs = lookup_join(
        pairs.filter("like_count > 0"), product_categories(products), "product_id"
    )
    category_likes = liked_pairs.groupBy("user_id", "category").agg(
        F.sum("like_count").alias("likes")
    )
    top_categories = top_n_per_group(
        category_likes, ["user_id"], [F.desc("likes"), "category"], 1
    )
    return profiles.join(
        top_categories.selectExpr("user_id", "category AS favourite_category"),
        "user_id",
        "left",
    )
