"""Recommendation quality metrics, evaluated against users' subsequent ratings."""

from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ratings import is_positive_rating, utc_date
from shelfwise.operators.cleaning import PAIR_KEYS, filter_valid_ratings
from shelfwise.operators.histories import histories_at_events
from shelfwise.operators.model import FactorModel
from shelfwise.operators.realtime import RealtimeScorer
from shelfwise.operators.recommending import top_products
from shelfwise.operators.skew import KeySet, forward_fill, lookup_join
from shelfwise.runtime import materialize
from shelfwise.settings import HISTORY_LENGTH, LIST_LENGTH


def ranking_metrics(
    model: FactorModel,
    train_ratings: DataFrame,
    test_ratings: DataFrame,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Compute per-user precision, recall and NDCG for the top ``limit`` previously unrated products.

    A product is relevant if the user rated it positively in ``test_ratings`` and did not rate it in
    ``train_ratings``. Only users with a factor vector and at least one relevant product are evaluated.
    """
    positive_pairs = (
        filter_valid_ratings(test_ratings)
        .filter(is_positive_rating())
        .select(*PAIR_KEYS)
        .distinct()
    )
    rated_pairs = materialize(
        KeySet(positive_pairs, "user_id")
        .restrict(train_ratings)
        .select(*PAIR_KEYS)
        .distinct()
    )
    relevant_pairs = materialize(
        positive_pairs.join(rated_pairs, PAIR_KEYS, "left_anti")
    )
    users = (
        relevant_pairs.groupBy("user_id")
        .agg(F.count("*").alias("relevant_count"))
        .join(model.users, "user_id")
    )
    hits = (
        top_products(FactorModel(users, model.products), limit, exclude=rated_pairs)
        .join(relevant_pairs, PAIR_KEYS, "left_semi")
        .groupBy("user_id")
        .agg(F.count("*").alias("hit_count"), F.expr("sum(1 / log2(pos + 1)) AS gain"))
    )
    ideal_dcg_values = F.lit(
        list(accumulate(1 / log2(pos + 1) for pos in range(1, limit + 1)))
    )
    ideal_dcg = F.element_at(
        ideal_dcg_values, F.least("relevant_count", F.lit(limit)).cast("int")
    )
    return (
        users.join(hits, "user_id", "left")
        .fillna(0, ["hit_count", "gain"])
        .select(
            "user_id",
            "relevant_count",
            "hit_count",
            F.expr(f"hit_count / {limit} AS precision_at_{limit}"),
            F.expr(f"hit_count / relevant_count AS recall_at_{limit}"),
            (F.col("gain") / ideal_dcg).alias(f"ndcg_at_{limit}"),
        )
    )


def next_rating_hits(
    events: DataFrame, scorer: RealtimeScorer, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Count how often a user's next rated product appears at each real-time list position (0 means a miss)."""
    # Fetch one extra entry so that each history contains the target event plus the previous event's history.
    histories = histories_at_events(events, history_length + 1).filter(
        "size(history) > 1"
    )
    histories = histories.selectExpr(
        "event_seq",
        "user_id",
        "history[0].product_id AS next_id",
        f"slice(history, 2, {history_length}) AS history",
    )
    rec_lists = scorer.lists(
        materialize(histories), ["event_seq", "user_id", "next_id"]
    )
    counts = rec_lists.groupBy(
        F.expr("int(array_position(recs.product_id, next_id)) AS pos")
    ).count()
    # There is at most one row per list position, so it is safe to collect them into a single array.
    totals = counts.selectExpr(
        "collect_list(struct(pos, count AS event_count)) AS places",
        "sum(count) AS events",
    )
    return totals.selectExpr("inline(places)", "events").selectExpr(
        "pos", "event_count", "event_count / events AS event_share"
    )


def served_conversion(events: DataFrame, saved_recs: DataFrame) -> DataFrame:
    """Compute the hit rate of rating events against each user's latest previously saved list, per UTC day."""
    valid_events = filter_valid_ratings(events).selectExpr(
        "user_id", "received_at AS moment", "product_id", "score"
    )
    timeline = valid_events.unionByName(
        saved_recs.selectExpr("user_id", "saved_at AS moment", "save_id"), True
    )
    # Events have a null save_id and sort first, which keeps them from matching a list saved at the same timestamp.
    event_counts = (
        forward_fill(timeline, ["user_id"], ["moment", "save_id"], "save_id")
        .filter("product_id IS NOT NULL")
        .groupBy(
            utc_date("moment").alias("event_date"),
            "save_id",
            F.expr("nvl2(save_id, product_id, NULL) AS product_id"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_positive_rating()).alias("likes"),
        )
    )
    rec_lists = saved_recs.filter("size(recs) > 0").selectExpr(
        "save_id", "recs.product_id AS listed"
    )
    by_date = lookup_join(event_counts, rec_lists, "save_id", "left").groupBy(
        "event_date"
    )
    return by_date.agg(
        F.expr("sum(events) AS event_count"),
        F.expr("sum(if(listed IS NULL, 0, events)) AS served_count"),
        F.expr("sum(if(array_contains(listed, product_id), events, 0)) AS hit_count"),
        F.expr(
            "sum(if(array_contains(listed, product_id), likes, 0)) AS liked_hit_count"
        ),
    ).withColumn("hit_rate", F.try_divide("hit_count", "served_count"))
