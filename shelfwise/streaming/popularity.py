"""Streaming popularity statistics. There is no watermark, since ratings are counted however late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import leaders
from shelfwise.operators.skew import KeySet
from shelfwise.operators.statistics import rating_totals
from shelfwise.sources import tables
from shelfwise.sources.store import Store
from shelfwise.sources.streams import Stream
from shelfwise.streaming.intake import read_events
from shelfwise.streaming.running import StreamRun, with_rocksdb_state


def start_live_statistics(
    source: Stream, store: Store, run: StreamRun
) -> StreamingQuery:
    """Maintain the stream's all-time and monthly rating totals, upserting the rows that change in each batch."""
    totals = rating_totals(read_events(with_rocksdb_state(store.spark), source))
    return run.each_batch(
        totals,
        lambda updated_totals, label: store.upsert(
            tables.LIVE_RATING_TOTALS, updated_totals, label
        ),
        "update",
    )


def start_window_rankings(
    source: Stream,
    store: Store,
    run: StreamRun,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    limit: int = 20,
) -> StreamingQuery:
    """Maintain a ranking of the most rated products for each sliding event-time window."""

    def upsert_rankings(updated_counts: DataFrame, label: str) -> None:
        stored_rankings = store.read_or_empty(
            tables.WINDOW_RANKINGS, KeySet(updated_counts, "window_start")
        )
        store.upsert(
            tables.WINDOW_RANKINGS,
            leaders.update_rankings(stored_rankings, updated_counts, limit),
            label,
        )

    events = read_events(with_rocksdb_state(store.spark), source)
    return run.each_batch(
        leaders.window_counts(events, window_duration, slide_duration),
        upsert_rankings,
        "update",
    )


def start_popularity_sketch(
    source: Stream,
    store: Store,
    run: StreamRun,
    capacity: int = leaders.SKETCH_CAPACITY,
) -> StreamingQuery:
    """Track the most rated products with at most ``capacity`` counters, regardless of catalogue size."""

    def update_stored_sketch(batch_df: DataFrame, label: str) -> None:
        sketch = store.read_or_empty(tables.POPULARITY_SKETCH)
        store.replace(
            tables.POPULARITY_SKETCH,
            leaders.update_sketch(sketch, batch_df, capacity),
            label,
        )

    return run.each_batch(
        read_events(store.spark, source).select("product_id"), update_stored_sketch
    )
