"""Health metrics for the input streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ratings import SECONDS_PER_HOUR, utc_date
from shelfwise.operators.cleaning import RATING_COLUMNS
from shelfwise.operators.model import FactorModel
from shelfwise.operators.parsing import (
    RATING_MESSAGE,
    filter_valid_records,
    filter_rating_lines,
    parse_records,
)
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.skew import lookup_join
from shelfwise.runtime import materialize
from shelfwise.settings import RATING_MARKER


def count_cold_starts(
    events: DataFrame, ratings: DataFrame, model: FactorModel, product_recs: DataFrame
) -> DataFrame:
    """Count events whose user or product is missing from each lookup table, per UTC arrival date."""
    known_ids = {
        "new_user_events": ratings.select("user_id").distinct(),
        "no_user_vector_events": model.users.select("user_id"),
        "no_product_vector_events": model.products.select("product_id"),
        "no_neighbour_events": product_recs.filter("size(recs) > 0").select(
            "product_id"
        ),
    }
    event_counts = events.groupBy(
        utc_date("received_at").alias("event_date"), "user_id", "product_id"
    ).count()
    for metric, ids in known_ids.items():
        event_counts = lookup_join(
            event_counts, ids.withColumn(metric, F.lit(0)), ids.columns, "left"
        )
    return event_counts.groupBy("event_date").agg(
        F.expr("sum(count) AS event_count"),
        *(
            F.expr(f"sum(coalesce({metric}, count)) AS {metric}")
            for metric in known_ids
        ),
    )


def summarize_log_health(
    logs: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count log lines, rating lines, and malformed, late and duplicate ratings per UTC arrival hour."""
    logs = logs.withColumn("arrival", F.unix_seconds("received_at"))
    logs = logs.withColumn(
        "hour_start", F.expr(f"arrival - pmod(arrival, {SECONDS_PER_HOUR})")
    )
    line_counts = logs.groupBy("hour_start").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("log_text").contains(RATING_MARKER)).alias("marked_count"),
    )
    ratings = filter_valid_records(
        parse_records(filter_rating_lines(logs), "payload", RATING_MESSAGE)
    )
    ratings = materialize(
        ratings.selectExpr(
            *RATING_COLUMNS,
            "log_offset",
            "hour_start",
            f"rated_at < arrival - {late_after_seconds} AS is_late",
        )
    )
    valid_counts = ratings.groupBy("hour_start").agg(
        F.count("*").alias("well_formed"), F.count_if("is_late").alias("late_count")
    )
    deduplicated = top_n_per_group(ratings, RATING_COLUMNS, ["log_offset"], 1)
    unique_counts = deduplicated.groupBy("hour_start").agg(
        F.count("*").alias("first_arrivals")
    )
    hourly = (
        line_counts.join(valid_counts, "hour_start", "left")
        .join(unique_counts, "hour_start", "left")
        .fillna(0)
    )
    return hourly.selectExpr(
        "hour_start",
        "line_count",
        "marked_count",
        "marked_count - well_formed AS malformed_count",
        "late_count",
        "well_formed - first_arrivals AS resent_count",
    )
