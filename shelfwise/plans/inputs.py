"""Helpers that build job and stream inputs for the named queries from a directory of extracts."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from shelfwise.operators.model import FactorModel
from shelfwise.operators.realtime import RealtimeScorer
from shelfwise.operators.skew import KeySet
from shelfwise.runtime import new_scratch_path
from shelfwise.sources.store import Store
from shelfwise.sources.streams import FolderStream
from shelfwise.sources.tables import (
    PRODUCT_FACTORS,
    PRODUCT_RECS,
    RATING_EVENTS,
    RATINGS,
    USER_FACTORS,
    Table,
)
from shelfwise.streaming.running import StreamRun

# Number of deliveries a replayed stream is split into. The stream is stopped and restarted between them.
DELIVERY_COUNT = 2


def load_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the factor model from the user and product factor extracts."""
    return FactorModel(
        USER_FACTORS.read(spark, data_dir), PRODUCT_FACTORS.read(spark, data_dir)
    )


def build_event_scorer(spark: SparkSession, data_dir: str) -> RealtimeScorer:
    """Build a real-time scorer from the current product similarity lists and the ratings of users with events."""
    user_keys = KeySet(RATING_EVENTS.read(spark, data_dir), "user_id")
    return RealtimeScorer(
        PRODUCT_RECS.read(spark, data_dir),
        user_keys.restrict(RATINGS.read(spark, data_dir)),
    )


def create_store(spark: SparkSession, data_dir: str, *seeds: Table) -> Store:
    """Create a store in the shared checkpoint directory, seeded with only the given tables' extracts."""
    return Store(
        spark,
        new_scratch_path(spark, "store"),
        {table.name: table.path_in(data_dir) for table in seeds},
    )


def replay_as_stream(
    spark: SparkSession, data_dir: str, table: Table, deliveries: int
) -> Iterator[tuple[FolderStream, StreamRun]]:
    """Replay an extract as a stream. After each delivery, yield the stream and a run that processes the new data."""
    stream_dir = new_scratch_path(spark, "stream")
    stream = FolderStream(table, f"{stream_dir}/{table.name}")
    run = StreamRun(f"{stream_dir}/checkpoint", interval=None)
    for _ in stream.replay(table.read(spark, data_dir), deliveries):
        yield stream, run
