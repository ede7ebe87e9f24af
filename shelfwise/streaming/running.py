"""Utilities for starting, awaiting and monitoring streaming queries."""

import json
import logging
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwise.runtime import session_with
from shelfwise.settings import BATCH_INTERVAL, BATCH_SECONDS
from shelfwise.sources.locations import Location
from shelfwise.sources.streams import assign_offsets

POLL_SECONDS = 1

BATCH_LOG_SCHEMA = (
    "batch_id bigint, rows bigint, seconds double, counts map<string, bigint>"
)

# State is unbounded without a watermark, so store it in RocksDB on the executors' disks rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming job.

    Without an ``interval``, the job processes all available input and then stops.
    """

    checkpoint: str
    interval: str | None = BATCH_INTERVAL

    def stage(self, name: str) -> "StreamRun":
        """Return a copy with a checkpoint subdirectory, since each query in a job needs its own checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume a query."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each non-empty micro-batch and its label, and record every batch in the batch log.

        The label is an idempotency key: a batch replayed after a restart reuses it, so a store applies its writes once.
        The batch is cached during the call, so its source is read and its state is updated only once.
        ``batch_fn`` may return a dictionary of counts to include in the log.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.perf_counter()
            spark = batch_df.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch_df.persist()
            try:
                row_count = batch_df.count()
                counts = _get_dropped_counts(
                    stream_df.sparkSession.streams.get(query_id)
                )
                result = row_count and batch_fn(
                    assign_offsets(batch_df, batch_id), f"{query_id}.{batch_id}"
                )
            finally:
                batch_df.unpersist()
            counts |= result if isinstance(result, dict) else {}
            entry = {
                "batch_id": batch_id,
                "rows": row_count,
                "seconds": time.perf_counter() - start_time,
                "counts": counts,
            }
            (self._log_folder(spark) / f"{batch_id}.json").create(json.dumps(entry))

        return self.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def batch_log(self, spark: SparkSession) -> DataFrame:
        """Return one row per batch, across restarts, with its row count, duration and dropped or saved ``counts``."""
        log_dir = self._log_folder(spark)
        return spark.read.json(
            [log_dir.path] if log_dir.exists() else [], BATCH_LOG_SCHEMA
        )

    def batch_times(
        self, spark: SparkSession, target_seconds: float = BATCH_SECONDS
    ) -> DataFrame:
        """Return one row with the batch count, median and maximum duration, and number of batches over the target."""
        return self.batch_log(spark).agg(
            F.count("*").alias("batches"),
            F.median("seconds").alias("median_seconds"),
            F.max("seconds").alias("longest_seconds"),
            F.count_if(F.col("seconds") > target_seconds).alias("slow_batches"),
        )

    def _log_folder(self, spark: SparkSession) -> Location:
        return Location(spark, self.checkpoint) / "batch_log"


def with_rocksdb_state(spark: SparkSession) -> SparkSession:
    """Return a session that uses the RocksDB state store, for streaming aggregations."""
    return session_with(spark, ROCKSDB_STATE_SETTINGS)


def drop_and_count(
    stream_df: DataFrame, condition: Column, metric_name: str
) -> DataFrame:
    """Drop matching rows and report their count as ``metric_name`` in each batch's progress and log entry."""
    return stream_df.observe(
        metric_name, F.count_if(condition).alias("dropped")
    ).filter(~condition)


def await_queries(*queries: StreamingQuery, seconds: float = inf) -> Counter:
    """Wait until all queries terminate or the timeout expires, raising if any query fails.

    Log the number of rows removed by ``drop_and_count`` in each batch, and return the totals by metric name.
    """
    deadline = time.monotonic() + seconds
    dropped_totals = Counter()
    last_logged = {}
    while True:
        all_terminated = all(
            [query.awaitTermination(POLL_SECONDS) for query in queries]
        )
        for progress in (
            update for query in queries for update in query.recentProgress
        ):
            if progress.observedMetrics and progress.batchId > last_logged.get(
                progress.id, -1
            ):
                last_logged[progress.id] = progress.batchId
                if counts := {
                    name: row.dropped
                    for name, row in progress.observedMetrics.items()
                    if row.dropped
                }:
                    log.info(
                        "Batch %s of query %s dropped %s",
                        progress.batchId,
                        progress.id,
                        counts,
                    )
                    dropped_totals.update(counts)
        if all_terminated or time.monotonic() >= deadline:
            return dropped_totals


def _get_dropped_counts(query: StreamingQuery) -> dict[str, int]:
    """Return the current batch's drop counts. Progress reports them only after commit, too late if the job stops."""
    metrics_iter = (
        query._jsq.streamingQuery().lastExecution().observedMetrics().iterator()
    )
    counts = {}
    while metrics_iter.hasNext():
        metric = metrics_iter.next()
        counts[metric._1()] = metric._2().getLong(0)
    return counts
