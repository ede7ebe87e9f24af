"""Real-time recommender that recomputes a user's recommendations whenever they rate a product.

Rating histories are stored in a table rather than in streaming state, so they can be seeded from
the recent lists table, read by batch jobs and retained when the recommender starts from scratch.
A hot user's events in a batch are also truncated to the history length before any shuffle.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.jobs.lists import next_save_id, read_histories, save_lists
from shelfwise.jobs.offline import rebuild_recommendations
from shelfwise.operators.cleaning import filter_valid_ratings
from shelfwise.operators.histories import extend_histories
from shelfwise.operators.realtime import RealtimeScorer, is_worth_copying, serving_copy
from shelfwise.operators.serving import current_lists
from shelfwise.operators.skew import KeySet
from shelfwise.runtime import (
    NO_DICTIONARY_FILTER,
    IN_FILTER_PUSHDOWN_SETTINGS,
    NO_ARTIFACT_ISOLATION,
    keeps_compiled_code,
    session_with,
)
from shelfwise.settings import PRODUCTION_MODEL, ModelSettings
from shelfwise.sources import tables
from shelfwise.sources.store import Store
from shelfwise.sources.streams import Stream, TextStream
from shelfwise.streaming.intake import read_events, start_log_filter
from shelfwise.streaming.running import StreamRun, await_queries

USERS_PER_TASK = 500

NO_CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


def start_history_tracking(
    source: Stream, store: Store, run: StreamRun
) -> StreamingQuery:
    """Maintain each user's most recent ratings by arrival order, without generating recommendations."""
    _seed_histories(store)
    events = filter_valid_ratings(read_events(store.spark, source))
    return run.each_batch(
        events,
        lambda batch_df, label: _prepend_to_histories(
            store, batch_df, KeySet(batch_df, "user_id"), label
        ),
    )


def start_list_upserts(source: Stream, store: Store, run: StreamRun) -> StreamingQuery:
    """Upsert a stream of recommendation lists, keeping each user's highest save_id regardless of arrival order."""
    updates = source.read(store.spark)
    return run.each_batch(
        updates,
        lambda batch_df, label: store.upsert(
            tables.STREAM_RECS, current_lists(batch_df), label
        ),
    )


def start_recommender(
    source: Stream, store: Store, run: StreamRun, store_ratings: bool = False
) -> StreamingQuery:
    """Replace the real-time recommendations of users with new ratings. Results don't depend on batch boundaries.

    Product similarity lists are fixed at startup. Large ones aren't copied, so their directory must exist for as
    long as the stream runs. Already rated products are excluded using the ratings table as of each batch; with
    ``store_ratings``, the batch's events are appended to that table first.
    """
    store = store.in_session(
        session_with(
            store.spark,
            IN_FILTER_PUSHDOWN_SETTINGS | NO_DICTIONARY_FILTER | NO_ARTIFACT_ISOLATION,
        )
    )
    _seed_histories(store)
    product_recs = store.read(tables.PRODUCT_RECS)
    if use_serving_copy := is_worth_copying(product_recs):
        product_recs = serving_copy(product_recs)
    save_ids = count(next_save_id(store))

    def update_recommendations(batch_df: DataFrame, label: str) -> dict[str, int]:
        users = KeySet(batch_df, "user_id")
        batch_store = store.in_session(
            _configure_batch_session(batch_df, users, store.spark)
        )
        if store_ratings:
            batch_store.append(tables.RATINGS, batch_df, label)
        # Only a user's last event in the batch needs scoring, and it is the latest entry in the updated history.
        histories = _prepend_to_histories(batch_store, batch_df, users, label)
        ratings = batch_store.read_or_empty(tables.RATINGS, users)
        scorer = RealtimeScorer(
            product_recs,
            ratings,
            few_histories=users.is_filter and use_serving_copy,
            in_order=use_serving_copy,
        )
        save_lists(
            batch_store, scorer.lists(histories, ["user_id"]), next(save_ids), label
        )
        return {"saved_lists": users.size}

    return run.each_batch(
        filter_valid_ratings(read_events(store.spark, source)), update_recommendations
    )


@contextmanager
def serving_from_logs(
    logs: Stream,
    messages: Stream,
    store: Store,
    run: StreamRun,
    store_ratings: bool = False,
) -> Iterator[list[StreamingQuery]]:
    """Run the log filter and the recommender, connected by ``messages``, and stop both when the context exits."""
    if isinstance(messages, TextStream):
        raise ValueError(
            "Text files hold no offsets to order messages by. Pass them on as Parquet or in a topic."
        )
    with ExitStack() as stack:
        log_filter = start_log_filter(
            store.spark, logs, messages, run.stage("log_filter")
        )
        stack.callback(log_filter.stop)
        if run.interval is None:
            log_filter.awaitTermination()
        recommender = start_recommender(
            messages, store, run.stage("recommender"), store_ratings
        )
        stack.callback(recommender.stop)
        yield [log_filter, recommender]


def serve_from_logs(
    logs: Stream,
    messages: Stream,
    store: Store,
    run: StreamRun,
    store_ratings: bool = False,
) -> None:
    """Generate real-time recommendations from logs until the run ends. If one query fails, the other is stopped."""
    with serving_from_logs(logs, messages, store, run, store_ratings) as queries:
        await_queries(*queries)


def serve_and_retrain(
    logs: Stream,
    messages: Stream,
    store: Store,
    run: StreamRun,
    num_cycles: int = 1,
    cycle_seconds: float = 86_400,
    settings: ModelSettings = PRODUCTION_MODEL,
) -> None:
    """Serve recommendations from the logs, store their ratings and retrain on all stored ratings after each cycle.

    The queries keep serving during training. The next cycle restarts them with the new similarities,
    preserving their offsets and the users' histories.
    """
    for _ in range(num_cycles):
        with serving_from_logs(
            logs, messages, store, run, store_ratings=True
        ) as queries:
            await_queries(*queries, seconds=cycle_seconds)
            rebuild_recommendations(store, settings)


def _configure_batch_session(
    batch_df: DataFrame, users: KeySet, base_session: SparkSession
) -> SparkSession:
    """Tune the streaming query's session for this batch's size and return it.

    Adaptive query execution runs each shuffle as a job and then replans, which only pays off for large batches. A
    batch known to be small runs as a few jobs, with shuffle partitions sized by user count. It also skips codegen if
    the code would be recompiled for every batch, since compilation takes longer than the batch itself.
    """
    small_batch_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.shuffle.partitions": 1 + users.size // USERS_PER_TASK,
        **({} if keeps_compiled_code(base_session) else NO_CODEGEN_SETTINGS),
    }
    for name, value in small_batch_conf.items():
        batch_df.sparkSession.conf.set(
            name, value if users.is_filter else base_session.conf.get(name)
        )
    return batch_df.sparkSession


def _seed_histories(store: Store) -> None:
    if store.exists(tables.RECENT_LISTS) and not store.exists(tables.HISTORIES):
        store.replace(tables.HISTORIES, read_histories(store))


def _prepend_to_histories(
    store: Store, events: DataFrame, users: KeySet, label: str
) -> DataFrame:
    """Prepend the events to their users' stored histories and return the updated histories."""
    stored_histories = store.read_or_empty(tables.HISTORIES, users)
    return store.upsert(
        tables.HISTORIES, extend_histories(stored_histories, events), label
    )
