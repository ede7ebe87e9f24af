"""Top-N rankings of the most rated products, updated incrementally from batches of ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ratings import is_valid_time, valid_time_or_null
from shelfwise.operators.ranking import collect_sorted, top_n_overall, top_n_per_group

SKETCH_CAPACITY = 10_000


def window_counts(
    ratings: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Count ratings per product and sliding event-time window. ``window_start`` is in epoch seconds."""
    window = F.window(
        F.timestamp_seconds(valid_time_or_null()), window_duration, slide_duration
    )
    counts = (
        ratings.filter(is_valid_time())
        .groupBy(window, "product_id")
        .agg(F.count("*").alias("rating_count"))
    )
    return counts.selectExpr(
        "unix_seconds(window.start) AS window_start", "product_id", "rating_count"
    )


def update_rankings(
    rankings: DataFrame, changed_counts: DataFrame, limit: int
) -> DataFrame:
    """Recompute each window's top products (``leaders``) from its previous ranking and the changed counts.

    Counts only increase, so an unranked product with an unchanged count cannot enter the top N.
    """
    candidates = changed_counts.unionByName(
        rankings.select("window_start", F.inline("leaders"))
    )
    counts = candidates.groupBy("window_start", "product_id").agg(
        F.max("rating_count").alias("rating_count")
    )
    ranked = top_n_per_group(
        counts, ["window_start"], [F.desc("rating_count"), "product_id"], limit
    ).groupBy("window_start")
    return ranked.agg(
        collect_sorted(F.struct("product_id", "rating_count"), [F.col("pos")]).alias(
            "leaders"
        )
    )


def update_sketch(
    sketch: DataFrame, ratings: DataFrame, capacity: int = SKETCH_CAPACITY
) -> DataFrame:
    """Merge a batch of ratings into a Space-Saving sketch (Metwally, Agrawal and El Abbadi, 2005).

    The sketch tracks up to ``capacity`` products, each with lower and upper bounds on its true count. After N ratings
    the bounds differ by at most N / capacity, and no product outside the sketch has more than N / capacity ratings.
    """
    max_evicted_count = sketch.selectExpr(
        f"if(count(*) < {capacity}, 0, min(at_most))"
    ).scalar()
    batch = ratings.filter("product_id IS NOT NULL").selectExpr(
        "product_id", "1L AS added"
    )
    merged = batch.unionByName(sketch, allowMissingColumns=True).groupBy("product_id")
    merged = merged.agg(
        F.expr("count(added) AS added"),
        F.expr("max(at_least) AS at_least"),
        F.expr("max(at_most) AS at_most"),
    )
    counters = merged.select(
        "product_id",
        F.expr("added + coalesce(at_least, 0) AS at_least"),
        (F.col("added") + F.coalesce("at_most", max_evicted_count)).alias("at_most"),
    )
    return counters.orderBy(F.desc("at_most"), "product_id").limit(capacity)


def sketch_top_products(sketch: DataFrame, limit: int = 100) -> DataFrame:
    """Return the sketch's most rated products as pos, product_id and ``count_estimate`` (a lower bound)."""
    estimates = sketch.selectExpr("product_id", "at_least AS count_estimate")
    return top_n_overall(
        estimates, [F.negative("count_estimate"), F.col("product_id")], limit
    )
