"""Pack tokenized documents into training sequences with little padding and few splits.

Documents are split into chunks of at most one sequence. The cutting-stock planner turns the histogram of chunk lengths
into a table of slots. Chunks of each length are ranked across many tasks and assigned to slots by rank.
The histogram and slot table are bounded by the sequence capacity, regardless of corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.cutting_stock import SlotRange, plan_slots
from shelfwise.llm.ragged import to_byte_buffers, from_byte_buffers, lengths_to_offsets
from shelfwise.llm.tokenizing import WordwiseTokenizer, tokenize
from shelfwise.llm.words import split_batches
from shelfwise.operators.skew import add_row_numbers
from shelfwise.runtime import stage

CAPACITY = 2_048
END_ID = 1


def pack_documents(
    docs: DataFrame,
    tokenizer: WordwiseTokenizer,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    max_padding: float = 0.005,
) -> DataFrame:
    """Pack documents and return one row per chunk: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``end_id`` is appended to each document, so null or empty text yields only that token. Each token belongs to exactly
    one chunk. Duplicate rows are packed separately, and extra input columns are ignored. ``ids`` holds little-endian
    uint32 token ids. ``start`` is the chunk's token offset in the document, and ``offset`` its offset in the sequence.
    Sequences are numbered from 0 and have no gaps.

    Chunks of equal length are ranked by doc_id (nulls first) and start. A document that fits in a sequence is split
    only if padding would otherwise exceed the fraction ``max_padding`` of all tokens; pass infinity to disable this.
    """
    if capacity < 1 or end_id < 0 or max_padding < 0:
        raise ValueError(
            "capacity must be positive, and end_id and max_padding not negative."
        )
    chunks = tokenize(docs, tokenizer, end_id, capacity).withColumn(
        "piece", F.monotonically_increasing_id()
    )
    chunks = stage(chunks, "tokens")

    slot_ranges = plan_slots(
        dict(chunks.groupBy("length").count().collect()), capacity, max_padding
    )
    columns = np.array(slot_ranges, np.int64).reshape(-1, len(SlotRange._fields)).T
    slots = docs.sparkSession.createDataFrame(
        pa.table(dict(zip(SlotRange._fields, columns)))
    )
    assignments = (
        add_row_numbers(
            chunks.select("piece", "length", "doc_id", "start"),
            ["length"],
            ["doc_id", "start", "piece"],
        )
        .join(F.broadcast(slots), "length")
        .filter("pos >= first AND pos < first + count")
        .selectExpr("piece", "place + (pos - first) * stride AS place")
    )

    # Use a shuffle hash join, building on the smaller assignments table, to avoid sorting the token data.
    packed_chunks = (
        chunks.join(assignments.hint("shuffle_hash"), "piece")
        .withColumn("bytes", F.expr("octet_length(ids) div length"))
        .withColumn("head", F.expr(f"least(length, {capacity} - place % {capacity})"))
        .selectExpr("*", "stack(2, 0L, head, head, length - head) AS (skipped, taken)")
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "substring(ids, int(1 + skipped * bytes), int(taken * bytes)) AS ids",
            "doc_tokens",
            f"(place + skipped) div {capacity} AS sequence_id",
            f"(place + skipped) % {capacity} AS offset",
        )
    )
    return packed_chunks.mapInArrow(_widen_ids, packed_chunks.schema)


def assemble_sequences(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Return one row per sequence: sequence_id, the ordered doc_ids and lengths of its chunks, and ``ids``.

    Token ids are zero-padded to ``capacity`` unless the token count is a power of two.
    """
    return (
        chunks.groupBy("sequence_id")
        .agg(
            F.expr("sort_array(collect_list((offset, doc_id, length, ids))) AS held"),
            F.sum("length").alias("used"),
        )
        .selectExpr(
            "sequence_id",
            "held.doc_id AS doc_ids",
            "held.length AS lengths",
            "rpad(aggregate(held.ids, X'', (before, ids) -> concat(before, ids)), "
            f"int(4 * if(bit_count(used) = 1, used, {capacity}))) AS ids",
        )
    )


def _widen_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        (data, _), offsets = to_byte_buffers(batch["ids"]), lengths_to_offsets(
            batch["length"]
        )
        ids = data.view(f"<u{len(data) // offsets[-1]}").astype("<u4")
        yield batch.set_column(
            batch.column_names.index("ids"),
            "ids",
            from_byte_buffers(ids, 4 * offsets, pa.binary()),
        )
