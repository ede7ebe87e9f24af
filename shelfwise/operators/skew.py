"""Skew-resistant joins and window operations that keep tasks small in the presence of hot keys.

Aggregations need no special handling, since Spark partially aggregates rows before the shuffle.
Windows and joins do: by default they send all rows for a key to one task.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.runtime import MAX_IN_FILTER_KEYS, core_count, materialize

# Maximum number of keys that a KeySet applies as an IN filter and as a broadcast join, respectively.
MAX_FILTER_KEYS = 2_000
MAX_BROADCAST_KEYS = 2_000_000

# Maximum size of a broadcast table, measured as serialized JSON.
MAX_BROADCAST_BYTES = 16 << 20

# Maximum tasks per stage, to avoid overloading the scheduler.
MAX_TASKS = 200_000

# Target rows per task for in-memory aggregations where most keys are unique.
ROWS_PER_TASK = 1_000_000

# Rows per chunk when splitting a group for a trailing window.
WINDOW_CHUNK_ROWS = 4_096


class KeySet:
    """The distinct values of an integer column, used to filter large tables by key.

    Small sets are pushed down to the scan as a predicate. Larger sets are broadcast, and only very large
    sets require a shuffle join.
    """

    def __init__(self, rows: DataFrame, column: str):
        self.column = column
        self._keys = rows.select(column).dropna().distinct()
        first_keys = sorted(int(key) for (key,) in self._keys.take(MAX_FILTER_KEYS + 1))
        self._values = first_keys if len(first_keys) <= MAX_FILTER_KEYS else None
        self.size = self._keys.count() if self._values is None else len(first_keys)

    @property
    def is_filter(self) -> bool:
        """Whether the set is small enough for predicate pushdown."""
        return self._values is not None

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set."""
        if self.is_filter:
            in_lists = (
                ", ".join(map(str, keys))
                for keys in batched(self._values, MAX_IN_FILTER_KEYS)
            )
            return rows.filter(
                " OR ".join(f"{self.column} IN ({keys})" for keys in in_lists)
                or "false"
            )
        if self.size <= MAX_BROADCAST_KEYS:
            return rows.join(F.broadcast(self._keys), self.column, "left_semi").select(
                *rows.columns
            )
        return lookup_join(rows, self._keys, self.column, "left_semi")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits the
    skewed partitions of ``rows``. It cannot split them if the join shares either shuffle with an
    upstream or downstream aggregation on the same key. Null-safe equality forces dedicated
    shuffles for the join. Null keys still never match.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    return rows.join(
        lookup_df.filter(keys_not_null).withColumnsRenamed(aliases), join_condition, how
    ).drop(*aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df``, measure its size, and add a broadcast hint if it is small enough.

    AQE would only switch to a broadcast after shuffling the other side, which is too late if that side is large.
    """
    df = materialize(df)
    (size_bytes,) = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all cores before an operation with high fan-out.

    Spark sizes tasks by their input, so a small input with a large output would otherwise run in one task.
    """
    num_partitions = max(
        core_count(rows.sparkSession),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Repeating a key stops Spark from optimizing away this shuffle after a coalesced one on the same keys.
    return rows.repartition(num_partitions, *keys, keys[0])


def estimate_partition_count(rows: DataFrame) -> int:
    """Count the rows and return the number of partitions needed to aggregate them in bounded memory.

    AQE only ever reduces the configured partition count, so partition size would otherwise grow with the table.
    """
    return min(
        MAX_TASKS,
        max(core_count(rows.sparkSession), ceil(rows.count() / ROWS_PER_TASK)),
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows in bounded memory. Intended for inputs with few duplicates."""
    return rows.repartition(estimate_partition_count(rows), *rows.columns).distinct()


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan that has fewer splits than cores. Larger scans are returned unchanged."""
    num_cores = core_count(scan_df.sparkSession)
    return (
        scan_df.repartition(num_cores)
        if scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )


def repartition_round_robin(
    rows: DataFrame, group_id_col: str, num_partitions: int
) -> DataFrame:
    """Assign groups with zero-based ids to partitions round-robin. Hashing would distribute them unevenly."""
    return rows.repartitionById(min(num_partitions, MAX_TASKS), group_id_col)


def repartition_by_range(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into evenly sized, sorted partitions.

    The source partition id breaks ties, so even identical rows can be split across partitions.
    """
    with_source_df = rows.withColumn("_source", F.spark_partition_id())
    return (
        with_source_df.repartitionByRange(*order_by, "_source")
        .drop("_source")
        .sortWithinPartitions(*order_by)
    )


def materialize_sorted_partitions(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and materialize rows, adding the partition id ``_slice`` and ``_row``, consecutive within a partition.

    Materializing fixes the range boundaries, which Spark would otherwise resample for each consumer or retry.
    """
    sorted_df = repartition_by_range(rows, order_by)
    return materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``pos``, the 1-based row number within each group sorted by ``order_by``, and ``group_size``.

    A large group spans several partitions. Only its per-partition row counts are shuffled to a single task.
    """
    sorted_df = materialize_sorted_partitions(rows, [*keys, *order_by])
    group_window = Window.partitionBy(*keys)
    partition_aggs = sorted_df.groupBy(*keys, "_slice").agg(
        F.max("_row").alias("_last"), F.count("*").alias("_count")
    )
    offsets = partition_aggs.select(
        *keys,
        "_slice",
        (F.sum("_count").over(group_window.orderBy("_slice")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_count").over(group_window).alias("group_size"),
    )
    return _join_partition_aggregates(sorted_df, offsets, keys).selectExpr(
        *rows.columns, "_row + _shift AS pos", "group_size"
    )


def add_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value_col`` within each group, and ``group_total``."""
    sorted_df = materialize_sorted_partitions(rows, [*keys, *order_by])
    partition_aggs = sorted_df.groupBy(*keys, "_slice").agg(
        F.sum(value_col).alias("_sum")
    )
    offsets = partition_aggs.select(
        *keys,
        "_slice",
        F.sum("_sum").over(_preceding_partitions_window(keys)).alias("_carried"),
        F.sum("_sum").over(Window.partitionBy(*keys)).alias("group_total"),
    )
    total = F.sum(value_col).over(_partition_cumulative_window(keys)) + F.coalesce(
        "_carried", F.lit(0)
    )
    return _join_partition_aggregates(sorted_df, offsets, keys).select(
        *rows.columns, total.alias("running_total"), "group_total"
    )


def forward_fill(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], column: str
) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value in its group, if any."""
    sorted_df = materialize_sorted_partitions(rows, [*keys, *order_by])
    last_non_null = F.max_by(column, F.when(F.isnotnull(column), F.col("_row")))
    partition_aggs = sorted_df.groupBy(*keys, "_slice").agg(
        last_non_null.alias("_last")
    )
    prior_values = partition_aggs.select(
        *keys,
        "_slice",
        F.last("_last", True)
        .over(_preceding_partitions_window(keys))
        .alias("_carried"),
    )
    filled = F.coalesce(
        F.last(column, True).over(_partition_cumulative_window(keys)), "_carried"
    )
    return (
        _join_partition_aggregates(sorted_df, prior_values, keys)
        .withColumn(column, filled)
        .select(*rows.columns)
    )


def add_trailing_entries(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    entry: Column,
    window_size: int,
    chunk_rows: int = WINDOW_CHUNK_ROWS,
) -> DataFrame:
    """Add ``trailing``: the entries of the group's last ``window_size`` rows including the current one, newest first.

    Also adds ``pos``, the row number within the group. Groups are split into chunks, each padded with
    a copy of the preceding rows it needs, so no window partition holds more than one padded chunk.
    """
    chunk_rows = max(chunk_rows, window_size)
    primary_chunk = f"pos div {chunk_rows}"
    target_chunks = F.expr(
        f"sequence({primary_chunk}, (pos + {window_size - 1}) div {chunk_rows})"
    )
    window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(F.desc("pos"))
        .rowsBetween(0, window_size - 1)
    )
    chunked_df = add_row_numbers(rows, keys, order_by).withColumn(
        "_chunk", F.explode(target_chunks)
    )
    return (
        repartition_by_keys(chunked_df, *keys, "_chunk")
        .withColumn("trailing", F.collect_list(entry).over(window))
        .filter(f"_chunk = {primary_chunk}")
        .drop("_chunk", "group_size")
    )


def _join_partition_aggregates(
    sorted_df: DataFrame, partition_aggs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to the aggregates for its group and partition."""
    aliases = {name: f"_run_{name}" for name in (*keys, "_slice")}
    join_condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items())
    )
    return sorted_df.join(partition_aggs.withColumnsRenamed(aliases), join_condition)


def _preceding_partitions_window(keys: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _partition_cumulative_window(keys: Sequence[str]):
    return (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
