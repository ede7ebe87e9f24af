"""Queries for popularity and rating statistics by product, category, tag and user."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.ratings import ALL_TIME
from shelfwise.jobs.statistics import add_file_to_totals, rebuild_statistics
from shelfwise.operators import catalog, statistics
from shelfwise.plans.inputs import create_store
from shelfwise.sources import tables
from shelfwise.sources.tables import PRODUCTS, RATING_TOTALS, RATINGS


def build_rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three statistics tables and return their union; ``statistic`` identifies each row's source."""
    store = create_store(spark, data_dir, RATINGS)
    rebuild_statistics(store)
    stats_df = store.read(tables.MONTHLY_RATING_COUNTS).selectExpr(
        "'monthly_count' AS statistic", "*"
    )
    for statistic, table in (
        ("count", tables.RATING_COUNTS),
        ("average", tables.AVERAGE_SCORES),
    ):
        all_time_df = store.read(table).selectExpr(
            f"'{statistic}' AS statistic", f"{ALL_TIME} AS yearmonth", "*"
        )
        stats_df = stats_df.unionByName(all_time_df, allowMissingColumns=True)
    return stats_df


def refresh_statistics_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rating totals, merge in the delivered file, and return the updated counts and mean scores."""
    store = create_store(spark, data_dir, RATINGS)
    added_df = add_file_to_totals(store, tables.RATING_LINES.path_in(data_dir))
    keys = list(RATING_TOTALS.key)
    totals_df = store.read(RATING_TOTALS).join(
        added_df.selectExpr(*keys, "rating_count AS added_count"), keys, "left"
    )
    return totals_df.fillna({"added_count": 0}).select(
        *keys, "rating_count", "added_count", statistics.mean_score()
    )


def monthly_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all monthly product rating counts by month, then by count, both descending."""
    return statistics.monthly_ranking(
        statistics.monthly_counts(RATINGS.read(spark, data_dir))
    )


def monthly_counts_in_local_time(
    spark: SparkSession, data_dir: str, time_zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Count ratings per product and month, using the shop's local time zone for month boundaries."""
    return statistics.monthly_counts(RATINGS.read(spark, data_dir), time_zone)


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 products with the largest increase in rating count for each month."""
    return statistics.monthly_risers(
        statistics.monthly_counts(RATINGS.read(spark, data_dir))
    )


def product_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's star rating distribution, median score and share of likes."""
    return statistics.score_distribution(RATINGS.read(spark, data_dir))


def approx_monthly_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's monthly and all-time distinct rater counts."""
    return statistics.estimate_raters(RATINGS.read(spark, data_dir))


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's top 100 products by damped mean score."""
    return catalog.best_rated(
        RATINGS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by rating count in each category."""
    return catalog.most_rated_by_category(
        RATINGS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )


def tag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product, rating and rater counts and the mean score for each tag."""
    return catalog.summarize_tags(
        RATINGS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating activity, mean score, active period and favourite category."""
    return catalog.build_user_profiles(
        RATINGS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )
