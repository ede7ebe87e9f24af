"""Queries that produce the recommendation lists served to users."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs import lists, offline
from shelfwise.operators import approximate, recommending, serving
from shelfwise.operators.ranking import explode_recs
from shelfwise.plans.inputs import create_store, load_model
from shelfwise.sources.tables import (
    PRODUCT_FACTORS,
    PRODUCTS,
    RATING_EVENTS,
    RATINGS,
    STREAM_RECS,
    USER_FACTORS,
)


def user_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each user's top 20 products, as scored by the stored model."""
    return explode_recs(
        offline.publish_user_lists(
            create_store(spark, data_dir, USER_FACTORS, PRODUCT_FACTORS)
        )
    )


def unrated_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each user's top 20 products, excluding those they have already rated."""
    store = create_store(spark, data_dir, USER_FACTORS, PRODUCT_FACTORS, RATINGS)
    return explode_recs(offline.publish_unrated_lists(store))


def product_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's promotion audience: the top 20 users by predicted score who haven't rated it."""
    return recommending.top_users(
        load_model(spark, data_dir), exclude=RATINGS.read(spark, data_dir)
    )


def approx_user_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 20 products without scoring the whole catalogue."""
    recs_df = approximate.approximate_top_product_lists(load_model(spark, data_dir))
    return explode_recs(recs_df).select("user_id", "product_id", "pos", "score")


def serve_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one recommendation list per known user, from the highest-priority source available."""
    store = create_store(
        spark,
        data_dir,
        STREAM_RECS,
        USER_FACTORS,
        PRODUCT_FACTORS,
        RATINGS,
        RATING_EVENTS,
    )
    return explode_recs(lists.publish_served_lists(store)).select(
        "user_id", "pos", "list_source", "product_id", "score"
    )


def enrich_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each user's current real-time recommendations with product names, images and rating statistics."""
    current_recs_df = serving.current_lists(STREAM_RECS.read(spark, data_dir)).select(
        "user_id", "recs"
    )
    return serving.describe_entries(
        current_recs_df, PRODUCTS.read(spark, data_dir), RATINGS.read(spark, data_dir)
    )


def compact_stream_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the saved lists to one per user, drop delisted or already rated products, and return the result."""
    compacted_df = lists.compact_lists(
        create_store(spark, data_dir, STREAM_RECS, PRODUCTS, RATINGS)
    )
    return explode_recs(compacted_df, keep_empty=True).select(
        "user_id", "pos", "save_id", "product_id", "score"
    )
