"""Streaming ingestion: parse raw log lines into typed ratings, then deduplicate and merge them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.ratings import is_valid_time
from shelfwise.operators import parsing
from shelfwise.operators.cleaning import (
    PAIR_KEYS,
    RATING_COLUMNS,
    filter_timestamped_ratings,
    filter_valid_ratings,
)
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.skew import KeySet, lookup_join, add_row_numbers
from shelfwise.sources import tables
from shelfwise.sources.store import Store
from shelfwise.sources.streams import Stream
from shelfwise.streaming.running import StreamRun, drop_and_count, with_rocksdb_state


def start_log_filter(
    spark: SparkSession, logs: Stream, messages: Stream, run: StreamRun
) -> StreamingQuery:
    """Publish the payload of every rating log line as a rating message. Empty payloads are counted and dropped."""
    rating_lines = drop_and_count(
        parsing.filter_rating_lines(logs.read(spark)),
        F.col("payload") == "",
        "empty_payloads",
    )
    messages.open_for_writing(spark)
    return run.each_batch(parsing.to_rating_messages(rating_lines), messages.publish)


def start_message_journal(
    source: Stream, store: Store, run: StreamRun
) -> StreamingQuery:
    """Record every message with its topic partition and offset, source log record and per-user sequence number.

    The journal shows the order in which the recommender sees each user's ratings. Malformed messages get a null user.
    """
    messages = source.read(store.spark)
    if "origin" not in messages.columns:
        raise ValueError(
            "A folder of Parquet rows is its own journal; this job reads topics and text files."
        )

    def append_to_journal(batch_df: DataFrame, label: str) -> dict[str, int]:
        parsed_df = parsing.parse_records(
            batch_df, "msg_value", parsing.RATING_MESSAGE
        ).selectExpr(
            "origin.partition AS log_partition",
            "origin.offset AS partition_offset",
            "msg_value",
            "if(reason IS NULL, user_id, NULL) AS user_id",
            "msg_offset AS order",
            "arrival.partition AS msg_partition",
            "arrival.offset AS msg_offset",
        )
        previous_counts = store.read_or_empty(
            tables.MESSAGE_COUNTS, KeySet(parsed_df, "user_id")
        )
        numbered_df = lookup_join(
            add_row_numbers(parsed_df, ["user_id"], ["order"]),
            previous_counts,
            "user_id",
            "left",
        )
        user_pos = F.expr("if(user_id IS NULL, NULL, coalesce(message_count, 0) + pos)")
        journal = store.append(
            tables.MESSAGE_JOURNAL, numbered_df.withColumn("user_pos", user_pos), label
        )
        counts = (
            journal.groupBy("user_id")
            .agg(F.max("user_pos").alias("message_count"))
            .dropna()
        )
        store.upsert(tables.MESSAGE_COUNTS, counts, label)
        return {"malformed_messages": journal.filter("user_id IS NULL").count()}

    return run.each_batch(messages, append_to_journal)


def read_events(spark: SparkSession, source: Stream) -> DataFrame:
    """Read a stream of rating events. Text messages are parsed, and malformed ones are counted and dropped."""
    source_df = source.read(spark)
    if source.table is not tables.RATING_MESSAGES:
        return source_df
    parsed_df = parsing.parse_records(source_df, "msg_value", parsing.RATING_MESSAGE)
    valid_df = drop_and_count(parsed_df, F.isnotnull("reason"), "malformed_messages")
    return valid_df.selectExpr(
        "msg_offset AS event_seq", "received_at", *RATING_COLUMNS
    )


def start_rating_archive(
    source: Stream, store: Store, run: StreamRun
) -> StreamingQuery:
    """Append every well-formed rating, including late and duplicate ones, to the rating events table."""
    events = read_events(store.spark, source)
    return run.each_batch(
        events,
        lambda batch_df, label: store.append(tables.RATING_EVENTS, batch_df, label),
    )


def start_deduplication(source: Stream, store: Store, run: StreamRun) -> StreamingQuery:
    """Deduplicate ratings, appending only the first occurrence of each to the unique ratings table.

    Duplicates can arrive arbitrarily late, so the state has no watermark. This uses an aggregation because
    ``dropDuplicates`` would keep an arbitrary duplicate within a batch rather than the first.
    """
    events = filter_valid_ratings(read_events(with_rocksdb_state(store.spark), source))
    timestamped_df = events.withColumn("batch_time", F.current_timestamp())
    deduplicated_df = timestamped_df.groupBy(*RATING_COLUMNS).agg(
        F.expr("min(event_seq) AS event_seq"),
        F.expr("min(batch_time) = max(batch_time) AS is_new"),
    )
    return run.each_batch(
        deduplicated_df,
        lambda batch_df, label: store.append(
            tables.UNIQUE_RATINGS, batch_df.filter("is_new"), label
        ),
        "update",
    )


def start_score_merge(source: Stream, store: Store, run: StreamRun) -> StreamingQuery:
    """Upsert the latest score by event time for each user-product pair, initializing from the stored ratings."""
    if not store.exists(tables.CURRENT_SCORES):
        stored_ratings = filter_timestamped_ratings(store.read_or_empty(tables.RATINGS))
        initial_scores = top_n_per_group(
            stored_ratings, PAIR_KEYS, [F.desc("rated_at"), F.desc("score")], 1
        )
        store.replace(
            tables.CURRENT_SCORES, initial_scores.withColumn("msg_offset", F.lit(None))
        )

    def upsert_scores(batch_df: DataFrame, label: str) -> None:
        latest_scores = top_n_per_group(
            batch_df, PAIR_KEYS, [F.desc("rated_at"), F.desc("event_seq")], 1
        )
        store.upsert(
            tables.CURRENT_SCORES,
            latest_scores.withColumnRenamed("event_seq", "msg_offset"),
            label,
        )

    events = filter_valid_ratings(read_events(store.spark, source))
    return run.each_batch(
        drop_and_count(events, ~is_valid_time(), "invalid_times"), upsert_scores
    )
