"""Block nested-loop cross join of two tables, without replicating blocks on disk.

A shuffle would write each block once per pairing. Instead, each block is materialized once as a single row, and Spark's
cartesian product reads it on demand. Each task processes one query block against a stripe of item blocks in sequence.
"""

import pickle
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.lists import SCORE_PRECISION_FACTOR
from shelfwise.operators.matrices import argsort_by_key
from shelfwise.operators.skew import MAX_TASKS, repartition_round_robin
from shelfwise.runtime import core_count, settle

# Maximum number of item blocks per stripe.
STRIPE_BLOCKS = 256

# The lower 33 bits hold the row index within the partition.
_IS_FIRST_ROW = f"monotonically_increasing_id() % {2**33} = 0"

Block = tuple[np.ndarray, ...]
BlockProcessor = Callable[[Block, Iterator[Block]], Iterator[dict]]
Materializer = Callable[[DataFrame], DataFrame]


def materialize_blocks(
    rows: DataFrame,
    num_blocks: int,
    to_arrays: Callable[[pa.Table], Block],
    materializer: Materializer = settle,
) -> DataFrame:
    """Materialize each ``block`` (an int below ``num_blocks``) as one serialized row in its own partition."""

    def serialize_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        yield pa.record_batch(
            {
                "block": block["block"][:1].combine_chunks(),
                "data": [pickle.dumps(to_arrays(block))],
            }
        )

    return materializer(
        repartition_round_robin(rows, "block", num_blocks)
        .groupBy("block")
        .applyInArrow(serialize_block, "block int, data binary")
    )


def materialize_item_blocks(
    rows: DataFrame,
    to_arrays: Callable[[pa.RecordBatch], Block],
    materializer: Materializer = settle,
) -> DataFrame:
    """Materialize each non-empty Arrow batch as an item block, without a shuffle."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"data": [pickle.dumps(to_arrays(batch))]})
            for batch in batches
            if len(batch)
        )

    return materializer(rows.mapInArrow(serialize_batches, "data binary"))


def choose_stripe_count(
    spark: SparkSession, query_blocks: int, item_blocks: int
) -> int:
    """Return a stripe count that bounds the work per task and uses all cores."""
    return max(ceil(item_blocks / STRIPE_BLOCKS), core_count(spark) // query_blocks)


def map_block_pairs(
    queries: DataFrame,
    items: DataFrame,
    num_stripes: int,
    processor: BlockProcessor,
    schema: str,
) -> DataFrame:
    """Apply ``processor`` to each materialized query block and stripe of item blocks; return the columns it yields."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_pairs = (
            pair
            for batch in batches
            for pair in zip(batch["block"], batch["data"], batch["items"])
        )
        for _, stripe in groupby(block_pairs, lambda pair: pair[0].as_py()):
            query_block, first_item_block = map(_deserialize_block, next(stripe)[1:])
            yield from map(
                pa.record_batch,
                processor(
                    query_block,
                    chain(
                        [first_item_block],
                        (_deserialize_block(data) for _, _, data in stripe),
                    ),
                ),
            )

    stripes_df = items.selectExpr("data AS items").coalesce(num_stripes)
    pairs_df = stripes_df.hint("shuffle_replicate_nl").crossJoin(queries)
    if queries.rdd.getNumPartitions() < MAX_TASKS:
        # Each task has a single query block here, so only its first row needs to send it to the Python worker.
        pairs_df = pairs_df.selectExpr(
            "block", f"if({_IS_FIRST_ROW}, data, NULL) AS data", "items"
        )
    return pairs_df.mapInArrow(process_partition, schema)


class TopKAccumulator:
    """Track the top ``limit`` candidates for each row of a block, breaking ties by lowest id."""

    def __init__(self, num_rows: int, limit: int):
        self._limit, self._waiting = limit, 0
        self._last_keys = np.full(num_rows, np.inf)
        self._entries = [
            (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0))
        ]

    @property
    def floors(self) -> np.ndarray:
        """Per-row lower bound on the rounded scores of the top ``limit`` candidates, or -inf if not yet known."""
        return np.where(
            np.isfinite(self._last_keys),
            -self._last_keys / SCORE_PRECISION_FACTOR,
            -np.inf,
        )

    def offer(
        self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, values: np.ndarray
    ) -> None:
        """Add candidates to be ranked by ``scores``, with ``values`` as their payloads."""
        sort_keys = np.rint(-scores * SCORE_PRECISION_FACTOR)
        eligible = np.flatnonzero(sort_keys <= self._last_keys[rows])
        self._entries.append(
            (rows[eligible], sort_keys[eligible], ids[eligible], values[eligible])
        )
        self._waiting += len(eligible)
        if 2 * self._waiting >= len(self._last_keys) * self._limit:
            self.ranked()

    def ranked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune to the top ``limit`` candidates per row; return their rows, ids and values, sorted by row and rank."""
        rows, sort_keys, ids, values = map(np.concatenate, zip(*self._entries))
        order = argsort_by_key(sort_keys, ids)
        counts = np.bincount(rows)
        # Downcast because NumPy sorts small integer types in linear time.
        order = order[
            np.argsort(
                rows.astype(np.min_scalar_type(len(counts)))[order], kind="stable"
            )
        ]
        ranks = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        kth = order[ranks == self._limit - 1]
        top_k = order[ranks < self._limit]
        self._last_keys[rows[kth]] = sort_keys[kth]
        self._entries, self._waiting = [
            (rows[top_k], sort_keys[top_k], ids[top_k], values[top_k])
        ], 0
        return rows[top_k], ids[top_k], values[top_k]


def _deserialize_block(data: pa.BinaryScalar) -> Block:
    return pickle.loads(data.as_buffer())
