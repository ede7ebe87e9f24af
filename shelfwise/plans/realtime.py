"""Queries that run the real-time recommender, or one of its steps, in batch mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.jobs import lists
from shelfwise.operators import parsing
from shelfwise.operators.cleaning import PAIR_KEYS, filter_valid_ratings
from shelfwise.operators.histories import histories_at_events
from shelfwise.operators.ranking import explode_recs
from shelfwise.operators.skew import lookup_join
from shelfwise.plans.inputs import build_event_scorer, create_store
from shelfwise.sources.tables import (
    PRODUCT_RECS,
    RATING_EVENTS,
    RATINGS,
    RECENT_LISTS,
    RECENT_RATINGS,
)

EVENT_KEY = ["event_seq", "user_id"]


def import_recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the list store dump into a table of each user's recent ratings and return that table."""
    store = create_store(spark, data_dir, RECENT_LISTS)
    lists.import_list_store(store)
    return store.read(RECENT_RATINGS)


def export_recent_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's 21 latest ratings in the list store format and return the parsed entries."""
    exported_df = lists.export_list_store(create_store(spark, data_dir, RATINGS))
    entries_df = exported_df.select(
        "list_key", F.posexplode("entries").alias("pos", "entry_text")
    )
    parsed_df = parsing.parse_records(entries_df, "entry_text", parsing.LIST_ENTRY)
    return parsed_df.select("list_key", "pos", "product_id", "score", "entry_text")


def recent_ratings_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's recent rating history as of each event, one row per history entry."""
    entries_df = histories_at_events(RATING_EVENTS.read(spark, data_dir)).select(
        *EVENT_KEY, F.posexplode("history")
    )
    return entries_df.selectExpr(
        "event_seq",
        "pos",
        "user_id",
        "col.event_seq AS recent_seq",
        "col.product_id",
        "col.score",
    )


def event_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, return the 20 most similar products that the user hasn't rated."""
    events_df = filter_valid_ratings(RATING_EVENTS.read(spark, data_dir))
    candidates_df = lookup_join(
        events_df, build_event_scorer(spark, data_dir).candidates(events_df), PAIR_KEYS
    )
    return candidates_df.select(*EVENT_KEY, F.posexplode("candidates")).selectExpr(
        "event_seq",
        "pos + 1 AS pos",
        "user_id",
        "col.product_id AS candidate_id",
        "col.score AS sim",
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event and candidate, return the recent ratings that raise or lower the candidate's score."""
    histories_df = histories_at_events(RATING_EVENTS.read(spark, data_dir))
    evidence_df = build_event_scorer(spark, data_dir).evidence(histories_df, EVENT_KEY)
    return evidence_df.select(
        "event_seq",
        "candidate_id",
        "recent_seq",
        "user_id",
        "recent_product_id",
        "recent_score",
        "sim",
        "liked",
    )


def replay_event_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the real-time recommendations generated for each event."""
    histories_df = histories_at_events(RATING_EVENTS.read(spark, data_dir))
    recs_df = explode_recs(
        build_event_scorer(spark, data_dir).lists(histories_df, EVENT_KEY),
        keep_empty=True,
    )
    return recs_df.select("event_seq", "pos", "user_id", "product_id", "score")


def rescore_from_recent_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store every user's real-time recommendations from the list store, without replaying events."""
    store = create_store(spark, data_dir, RECENT_LISTS, PRODUCT_RECS, RATINGS)
    return explode_recs(
        lists.rescore_lists(store).select("user_id", "recs"), keep_empty=True
    )
