"""Streaming sources and sinks: Parquet directories, text directories, Kafka topics and file-backed topics.

Rows in a Parquet directory already have offsets. Text files and partitioned topics have no global offset, so their
offset column initially holds an ``arrival`` struct that sorts by timestamp, file or partition, then position. Each
micro-batch is numbered in that order, after all earlier batches, so offsets are unique and increase in arrival order.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfwise.functions.text import integer
from shelfwise.operators.parsing import RATING_MESSAGE
from shelfwise.operators.skew import add_row_numbers, repartition_by_range
from shelfwise.sources.locations import Location
from shelfwise.sources.store import Store
from shelfwise.sources.tables import Table

# Default micro-batch size limits, which a stream's options can override. Excess input is deferred to the next batch.
BYTES_PER_BATCH = 2**30
RECORDS_PER_BATCH = 5_000_000

# The base offset of batch n is n * OFFSETS_PER_BATCH.
OFFSETS_PER_BATCH = 2**36

ARRIVAL_TYPE = "struct<timestamp:timestamp,file:string,partition:int,offset:bigint>"

# Topic record schema, matching the columns from Spark's Kafka source.
RECORDS = Table(
    "records",
    dict(
        partition="int",
        offset="bigint",
        timestamp="timestamp",
        key="binary",
        value="binary",
        headers="array<struct<key: string, value: binary>>",
    ),
)

# Maps each log and message stream column to the SQL expression that extracts it from a record.
RECORD_FIELDS = {
    "log_offset": "arrival",
    "log_text": "string(value)",
    "msg_offset": "arrival",
    "msg_key": "string(key)",
    "msg_value": "string(value)",
    "received_at": "timestamp",
}

_PARTITION_ENDS = Table(
    "partition_ends", dict(partition="int", next_offset="bigint"), key=("partition",)
)


@dataclass(frozen=True)
class _FileStream:
    """Base class for file-backed streams. ``options`` are passed to Spark's file source."""

    table: Table
    path: str
    options: dict[str, str] = field(default_factory=dict)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        rate_limit = (
            {}
            if "maxFilesPerTrigger" in self.options
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        return spark.readStream.options(**rate_limit | self.options)

    def open_for_writing(self, spark: SparkSession) -> None:
        """Create the directory so that a reader can start before anything is published."""
        (Location(spark, self.path) / "_drafts/_STARTED").create("")

    def _add_files(
        self, spark: SparkSession, label: str, write_fn: Callable[[str], None]
    ) -> None:
        """Write files to a staging directory once per label, then publish them one at a time in filename order.

        Readers consume files by modification time, so this order holds regardless of batch boundaries.
        """
        output_dir = Location(spark, self.path)
        staging_dir = output_dir / "_drafts" / label
        if not (staging_dir / "_READY").exists():
            attempt = f"attempt-{len(staging_dir.names())}"
            write_fn((staging_dir / attempt).path)
            (staging_dir / "_READY").create(attempt)
        attempt_dir = staging_dir / (staging_dir / "_READY").read_text()
        for name in (name for name in attempt_dir.names() if name.startswith("part-")):
            time.sleep(0.001)
            (attempt_dir / name).set_changed(time.time_ns() // 1_000_000)
            if not (attempt_dir / name).move_to(output_dir / name):
                raise OSError(f"{name} couldn't be moved to {self.path}.")


class FolderStream(_FileStream):
    """A stream of table rows backed by Parquet files that are appended to a directory, oldest rows first.

    The table's first column defines the arrival order.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema."""
        return self._reader(spark).schema(self.table.schema).parquet(self.path)

    def publish(self, df: DataFrame, label: str) -> None:
        """Append the rows in arrival order. Idempotent per label."""
        sorted_df = repartition_by_range(
            self.table.conform(df), list(self.table.columns)[:1]
        )
        self._add_files(df.sparkSession, label, sorted_df.write.parquet)

    def replay(self, df: DataFrame, num_batches: int) -> Iterator[int]:
        """Replay stored rows in roughly equal batches, yielding each batch's index after it is published."""
        offset_col = F.col(next(iter(self.table.columns)))
        quantiles = [index / num_batches for index in range(1, num_batches)]
        bounds = (
            df.select(F.percentile_approx(offset_col, quantiles, 100)).first()[0]
            if quantiles
            else None
        ) or []
        for index, (lower, upper) in enumerate(zip([None, *bounds], [*bounds, None])):
            batch_df = df if lower is None else df.where(offset_col > lower)
            self.publish(
                batch_df if upper is None else batch_df.where(offset_col <= upper),
                f"delivery.{index}",
            )
            yield index


class TextStream(_FileStream):
    """A stream of log lines or messages backed by complete text files in a directory, such as rotated server logs.

    Lines are ordered by file modification time, then filename, then position in the file.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the lines as a stream of table rows."""

        def add_line_offsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # A split of n bytes has at most n + 1 lines, so its offsets never overlap those of the next split.
            line_counts = Counter()
            for batch_pdf in batches:
                for split, split_pdf in batch_pdf.groupby(
                    ["file", "offset"], sort=False
                ):
                    yield split_pdf.assign(
                        offset=split_pdf["offset"]
                        + line_counts[split]
                        + np.arange(len(split_pdf))
                    )
                    line_counts[split] += len(split_pdf)

        lines = (
            self._reader(spark)
            .text(self.path, lineSep="\n")
            .selectExpr(
                "value",
                "_metadata.file_path AS file",
                "unix_micros(_metadata.file_modification_time) AS changed",
                "2 * _metadata.file_block_start AS offset",
            )
        )
        numbered_df = lines.mapInPandas(add_line_offsets, lines.schema)
        return decode_records(
            numbered_df.withColumn("timestamp", F.timestamp_micros("changed")),
            self.table,
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append rating messages in offset order, one per line. Idempotent per label."""
        lines = repartition_by_range(messages, ["msg_offset"]).select("msg_value")
        self._add_files(messages.sparkSession, label, lines.write.text)


@dataclass(frozen=True)
class FolderTopic(_FileStream):
    """A partitioned topic backed by Parquet files instead of a broker. Concurrent publishers are not supported."""

    partition_count: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records from all partitions as a stream of table rows."""
        return decode_records(
            self._reader(spark).schema(RECORDS.schema).parquet(self.path), self.table
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append rating messages, partitioned by user, with contiguous offsets from 0. Idempotent per label."""
        spark = messages.sparkSession
        offset_store = Store(spark, f"{self.path}/_state")

        def write_records(path: str) -> None:
            partition_expr = f"int(pmod(if(key IS NULL, xxhash64(order), xxhash64(key)), {self.partition_count}))"
            partitioned_df = encode_records(messages).withColumn(
                "partition", F.expr(partition_expr)
            )
            numbered_df = add_row_numbers(partitioned_df, ["partition"], ["order"])
            sizes = numbered_df.groupBy("partition").agg(
                F.max("group_size").alias("next_offset")
            )
            end_offsets = (
                sizes.union(offset_store.read_or_empty(_PARTITION_ENDS))
                .groupBy("partition")
                .sum("next_offset")
            )
            # Safe to broadcast: there is only one end offset per partition.
            end_offsets = F.broadcast(
                offset_store.upsert(
                    _PARTITION_ENDS, end_offsets.toDF(*_PARTITION_ENDS.columns), label
                )
            )
            records = numbered_df.join(end_offsets, "partition").selectExpr(
                "*", "next_offset - group_size + pos - 1 AS offset"
            )
            RECORDS.conform(repartition_by_range(records, ["order"])).write.parquet(
                path
            )

        self._add_files(spark, label, write_records)


@dataclass(frozen=True)
class KafkaTopic:
    """A log or message stream backed by a Kafka topic. Requires Spark's Kafka connector, which receives ``options``."""

    table: Table
    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic from its latest offsets, unless overridden by a checkpoint or ``options``."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "latest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(RECORDS_PER_BATCH),
        }
        return decode_records(
            spark.readStream.format("kafka").options(**options | self.options).load(),
            self.table,
        )

    def open_for_writing(self, spark: SparkSession) -> None:
        """Do nothing, since the broker manages its own topics."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Send each user's rating messages in order from a single task. A batch may be resent after a restart."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        self.in_sending_order(messages).write.format("kafka").options(
            **options | self.options
        ).save()

    @staticmethod
    def in_sending_order(messages: DataFrame) -> DataFrame:
        """Encode messages as Kafka records, partitioned by user and sorted by offset within each partition."""
        records = encode_records(messages).repartition(
            "key", F.expr("if(key IS NULL, order, 0)")
        )
        return records.sortWithinPartitions("order").select("key", "value", "headers")


Stream = FolderStream | TextStream | FolderTopic | KafkaTopic


def open_stream(
    table: Table, location: str, options: dict[str, str] | None = None
) -> Stream:
    """Return the stream for ``kafka://HOST:PORT/TOPIC``, ``topic:FOLDER``, ``text:FOLDER`` or a Parquet directory."""
    if kafka_match := re.fullmatch(r"kafka://([^/]+)/(.+)", location):
        return KafkaTopic(table, *kafka_match.groups(), options or {})
    for prefix, stream_cls in (("text:", TextStream), ("topic:", FolderTopic)):
        if location.startswith(prefix):
            return stream_cls(table, location.removeprefix(prefix), options or {})
    return FolderStream(table, location, options or {})


def decode_records(records: DataFrame, table: Table) -> DataFrame:
    """Decode records into log or message stream rows, with an arrival struct in the offset column.

    ``origin`` holds the partition and offset of a message's source log record, if present in its headers.
    """
    if not table.columns.keys() <= RECORD_FIELDS.keys():
        raise ValueError(
            f"{table.name} isn't a stream of text; it must come as Parquet files."
        )
    dtypes = RECORDS.columns | {"file": "string"}
    records = records.withColumns(
        {
            name: F.lit(None).cast(dtypes[name])
            for name in dtypes.keys() - records.columns
        }
    )
    origin_expr = (
        "string(get(filter(headers, header -> header.key = 'origin'), 0).value)"
    )
    return records.withColumn(
        "arrival", F.struct("timestamp", "file", "partition", "offset")
    ).selectExpr(
        *(f"{RECORD_FIELDS[name]} AS {name}" for name in table.columns),
        f"from_json({origin_expr}, 'partition int, offset bigint') AS origin",
    )


def encode_records(messages: DataFrame) -> DataFrame:
    """Encode rating messages as (order, timestamp, key, value, headers), keyed by user ID if it can be parsed."""
    user_id = integer(F.substring_index("msg_value", RATING_MESSAGE.separator, 1))
    origin_expr = "named_struct('key', 'origin', 'value', binary(to_json(struct(arrival.partition, arrival.offset))))"
    headers_expr = f"array({origin_expr})" if "arrival" in messages.columns else "NULL"
    return messages.select(
        F.col("msg_offset").alias("order"),
        F.col("received_at").alias("timestamp"),
        user_id.cast("string").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
        F.expr(f"CAST({headers_expr} AS {RECORDS.columns['headers']}) AS headers"),
    )


def assign_offsets(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Replace a micro-batch's arrival struct column, if any, with offsets, keeping the struct as ``arrival``."""
    offset_col = next(
        (name for name, dtype in batch_df.dtypes if dtype == ARRIVAL_TYPE), None
    )
    if offset_col is None:
        return batch_df
    numbered_df = add_row_numbers(
        batch_df.withColumnRenamed(offset_col, "arrival"), [], ["arrival"]
    )
    return numbered_df.withColumn(
        offset_col, F.col("pos") + batch_id * OFFSETS_PER_BATCH
    ).select(*batch_df.columns, "arrival")
