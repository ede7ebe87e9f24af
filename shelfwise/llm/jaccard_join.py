"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets are compared in tiles. A tile contains sets from one size band or two adjacent ones; a bitmap filter
bounds each pair's overlap, and the remaining candidates are verified by exact intersection. Four earlier steps keep
the number of tiles proportional to the corpus size, without introducing false negatives:

1. Documents with identical sets are deduplicated into a single point.
2. A set is pruned if too many of its shingles occur in no other set for it to reach the threshold.
3. The remaining sets are partitioned into neighbourhoods that no link can cross, and tiled per neighbourhood.
4. The core of a dense neighbourhood is a known clique, so its sets are compared only with sets outside the core.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.expressions import unique_column_name, sanitized_text
from shelfwise.llm.link_classes import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    with_components,
)
from shelfwise.llm.neighbourhoods import find_cliques, find_neighbourhoods
from shelfwise.llm.shingle_sets import ShingleSets, find_similar_pairs
from shelfwise.llm.words import split_batches
from shelfwise.operators.skew import (
    KeySet,
    broadcast_if_small,
    lookup_join,
    repartition_by_keys,
)
from shelfwise.runtime import materialize, stage

# Bytes of text that a task shingles at a time.
CHUNK_BYTES = 3 << 20

# A tile pairs two blocks of about this many shingles. Each set adds a fixed overhead of SET_COST,
# which also bounds the number of pairs per tile.
BLOCK_SHINGLES = 1 << 20
SET_COST = 256

# The fraction of shingles sampled to find unshared ones is the allowed fraction (1 - threshold) plus this margin.
SEARCH_MARGIN = 0.1


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for each row of ``docs``, ignoring other columns.

    A document's shingles are its distinct ``width``-word n-grams after ASCII lowercasing; shorter texts have one.
    Two rows are linked if their Jaccard similarity is at least ``threshold`` (inclusive), so duplicate rows are
    linked too. A text that is null or has no words has no links. n_links counts directly linked rows, and
    component_id is the lowest id in the connected component; it is null only if all ids in the component are null.
    """
    components = _assign_components(docs, width, threshold, block_shingles)
    return components.selectExpr(
        "row.doc_id", "n_shingles", "component_id.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs`` to one row per cluster from ``cluster_near_duplicates``, preserving all columns.

    The row with the lowest id is kept, and only once if its id and text are duplicated. All unlinked rows are kept,
    including those with no words. Their texts aren't shuffled unless the duplicate keys are too large to broadcast.
    """
    decisions = (
        _assign_components(docs, width, threshold, BLOCK_SHINGLES)
        .filter("n_links > 0")
        .groupBy("row")
        .agg(
            F.expr("count(*) AS repeats"),
            F.expr("bool_or(row = component_id) AS stays"),
        )
        .filter("repeats > 1 OR NOT stays")
    )
    col_name = unique_column_name(docs, "verdict")
    decisions = broadcast_if_small(
        decisions.select(F.struct("row", "stays").alias(col_name))
    )
    decision = F.col(col_name)
    flagged = docs.join(decisions, _row_key() == decision["row"], "left")
    return (
        flagged.filter(decision.isNull())
        .union(flagged.filter(decision["stays"]).dropDuplicates([col_name]))
        .drop(col_name)
    )


def _row_key() -> Column:
    """Build a composite key that distinguishes different texts with the same id. It sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(doc_id, "text").alias("key"),
    )


def _assign_components(
    docs: DataFrame, width: int, threshold: float, block_shingles: int
) -> DataFrame:
    """Return (row, n_shingles, n_links, component_id), where component_id is the component's lowest ``row`` key."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1.")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(_row_key().alias("row"), sanitized_text())
    rows = materialize(_shingle_texts(texts, width, share=0.0).drop("shingles"))
    points = materialize(
        rows.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.count("*").alias("copies"), F.min("row").alias("first_id"))
        .withColumn("point", F.monotonically_increasing_id())
    )

    candidates = materialize(_filter_candidate_sets(points, texts, width, ratio))
    candidate_texts = KeySet(candidates.select("first_id.key"), "key").restrict(
        texts.select("row.key", "text")
    )
    candidate_shingles = _shingle_texts(candidate_texts.select("text"), width).select(
        "fingerprint", "shingles"
    )
    sets = candidate_shingles.dropDuplicates(["fingerprint"]).join(
        candidates, "fingerprint"
    )
    sets = stage(sets.select("point", "copies", "n_shingles", "shingles"), "shingles")

    neighbourhoods = materialize(
        sets.select("point", "n_shingles").join(
            find_neighbourhoods(sets, ratio), "point"
        )
    )
    cliques = find_cliques(sets, neighbourhoods.drop("n_shingles"), ratio)
    members = neighbourhoods.join(cliques, "point", "left").withColumn(
        "in_core", F.isnotnull("root")
    )
    tiles = sets.join(_assign_tiles(members, ratio, block_shingles), "point")
    return with_components(
        rows, "row", points, _join_tiles(tiles, ratio).union(cliques)
    )


def _shingle_texts(texts: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Replace ``text`` with its set's fingerprint, n_shingles, and the ``shingles`` in a ``share`` of the hash space."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, max_bytes=CHUNK_BYTES):
            sets = ShingleSets.of_texts(chunk["text"], width)
            yield (
                chunk.drop_columns("text")
                .append_column("fingerprint", sets.fingerprints())
                .append_column("n_shingles", pa.array(sets.sizes))
                .append_column("shingles", sets.within(share).to_arrow())
            )

    new_columns = [
        "binary(NULL) AS fingerprint",
        "bigint(NULL) AS n_shingles",
        "CAST(NULL AS array<bigint>) AS shingles",
    ]
    return texts.mapInArrow(
        shingle_batches, texts.selectExpr("*", *new_columns).drop("text").schema
    )


def _filter_candidate_sets(
    points: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Prune sets that cannot reach the threshold because too many of their shingles occur in no other set.

    Sampling a fixed fraction of the hash space is safe: it can undercount unshared shingles, but never overcount them.
    """
    sampled = _shingle_texts(
        texts.select("text"), width, float(1 - threshold) + SEARCH_MARGIN
    )
    unshared_counts = (
        sampled.select(F.xxhash64("fingerprint").alias("holder"), "shingles")
        .select("holder", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last_holder"))
        .filter("holder = last_holder")
        .groupBy("holder")
        .agg(F.count("*").alias("unshared"))
    )
    overlap_bound = F.col("n_shingles") - F.coalesce("unshared", F.lit(0))
    is_candidate = (
        overlap_bound * threshold.denominator
        >= F.col("n_shingles") * threshold.numerator
    )
    return (
        points.withColumn("holder", F.xxhash64("fingerprint"))
        .join(unshared_counts, "holder", "left")
        .withColumn("is_ambiguous", F.count("*").over(Window.partitionBy("holder")) > 1)
        .filter(F.col("is_ambiguous") | is_candidate)
        .select(*points.columns)
    )


def _assign_tiles(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return (point, tile, side) for each set's tiles. ``side`` identifies the block, or is 0 in a single-block tile.

    Each size band of a neighbourhood is hash-partitioned into as many blocks as needed, with core sets kept separate.
    A block is paired with every block in the same or an adjacent band, unless both belong to the core.
    """
    members = members.withColumn(
        "band", F.floor(F.log(max(1.0001 / float(threshold), 1.25), "n_shingles"))
    )
    block_counts = (
        members.groupBy("neighbourhood", "band", "in_core")
        .agg(
            F.ceil(F.sum(F.col("n_shingles") + SET_COST) / block_shingles).alias(
                "blocks"
            )
        )
        .groupBy("neighbourhood")
        .agg(F.expr("collect_list((band, in_core, blocks)) AS shelves"))
    )
    block_count_expr = "filter(shelves, shelf -> shelf.band = band AND shelf.in_core = in_core)[0].blocks"
    candidate_bands_expr = "filter(shelves, shelf -> abs(shelf.band - band) <= 1 AND NOT (shelf.in_core AND in_core))"
    return (
        lookup_join(members, block_counts, "neighbourhood")
        .withColumn(
            "own",
            F.expr(
                f"array(band, int(in_core), pmod(xxhash64(point), {block_count_expr}))"
            ),
        )
        .withColumn("shelf", F.expr(f"explode({candidate_bands_expr})"))
        .withColumn("block", F.expr("explode(sequence(0, shelf.blocks - 1))"))
        .withColumn("near", F.expr("array(shelf.band, int(shelf.in_core), block)"))
        .selectExpr(
            "point",
            "concat(array(neighbourhood), least(own, near), greatest(own, near)) AS tile",
            "CASE WHEN own < near THEN -1 WHEN own > near THEN 1 ELSE 0 END AS side",
        )
    )


def _join_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("side")
        sides = np.asarray(tile["side"])
        accumulator = LinkAccumulator(tile)
        left_size = np.count_nonzero(sides < 0)
        candidate_starts = (
            np.full(left_size, left_size) if sides.any() else np.arange(1, len(tile))
        )
        for left, right in find_similar_pairs(
            ShingleSets.from_arrow(tile["shingles"]), candidate_starts, threshold
        ):
            accumulator.add(left, right)
        return accumulator.table()

    return (
        repartition_by_keys(tiles, "tile")
        .groupBy("tile")
        .applyInArrow(join_tile, LINK_COUNTS_SCHEMA)
    )
