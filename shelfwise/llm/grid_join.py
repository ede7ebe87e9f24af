"""Near-duplicate embeddings by an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors reach a cosine threshold exactly if they lie within a distance epsilon. The vectors are sorted by
their cells in a grid of that width on the leading principal dimensions. The sorted sequence is then joined with
itself recursively: a pair of intervals is skipped if their bounding boxes are more than epsilon apart, and split
otherwise. A projection never lengthens a distance, so no link is lost. Down to blocks, the recursion runs as joins
of boxes; within a pair of blocks it goes on inside a task.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.link_classes import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    with_components,
)
from shelfwise.operators.matrices import (
    gram_matrix,
    rescale_rows,
    to_matrix,
    matrix_to_vectors,
    normalize_rows,
    unit_vector,
)
from shelfwise.operators.skew import lookup_join, add_row_numbers, repartition_by_keys
from shelfwise.runtime import core_count, materialize, stage

GRID_DIMENSIONS = 16

# A block holds at most about this many numbers.
BLOCK_VALUES = 1 << 20

# A block is copied to each of its tiles. So it grows, between these lengths, as long as each core keeps some tiles.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 2_048, 16_384
TILES_PER_CORE = 8

# Intervals of blocks are split this many ways. Intervals of vectors are halved until they are this short.
FAN_OUT = 8
LEAF_ROWS = 128

# Widens epsilon beyond any rounding error in the projection.
_TOLERANCE = 1e-7

_GROUP_KEYS = ["label", "width"]


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Per row of (vec_id, embedding, label): vec_id, n_links, component_id and kept. Other columns are ignored.

    Two rows link if their labels and lengths are equal and their cosine, in double precision, is at least
    ``threshold``. So a tie links, and so do repeated rows. A row links with nothing if its label is null, or if its
    vector is null, empty, zero, or holds a null or non-finite number. n_links counts the rows linked directly,
    component_id is the lowest id that links lead to, and ``kept`` says whether that is the row's own.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1.")
    epsilon = math.sqrt(2 - 2 * threshold) + _TOLERANCE
    is_usable = "label IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    fingerprint = f"if({is_usable}, (xxhash64(1, label, embedding), xxhash64(2, label, embedding)), NULL)"
    rows = embeddings.selectExpr(
        "bigint(vec_id)", "label", "embedding", f"{fingerprint} AS fingerprint"
    )
    points = stage(
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns(
            {"width": F.size("embedding"), "point": F.monotonically_increasing_id()}
        ),
        "vectors",
    )

    projected = points.select(
        *_GROUP_KEYS, "point", _principal_coordinates(points).alias("coordinates")
    )
    cells = F.transform("coordinates", lambda coordinate: F.floor(coordinate / epsilon))
    ordered = add_row_numbers(
        projected.withColumn("cells", cells), _GROUP_KEYS, ["cells", "point"]
    )
    wanted_blocks = math.isqrt(2 * TILES_PER_CORE * core_count(embeddings.sparkSession))
    wanted_rows = f"greatest(1 + group_size div {wanted_blocks}, {MIN_BLOCK_ROWS})"
    block = f"(pos - 1) div least({wanted_rows}, {max_block_rows}, 1 + {BLOCK_VALUES} div width) AS block"
    ordered = materialize(
        ordered.selectExpr(*_GROUP_KEYS, "point", "coordinates", "pos", block)
    )

    tiles = _find_candidate_block_pairs(ordered, epsilon).selectExpr(
        "*", "explode(array_distinct(array(low, high))) AS block"
    )
    members = lookup_join(
        ordered.join(points.select("point", "copies", "embedding"), "point"),
        tiles,
        [*_GROUP_KEYS, "block"],
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_blocks(tile.sort_by("pos"), threshold, epsilon)

    tile_key = [*_GROUP_KEYS, "low", "high"]
    tallies = (
        repartition_by_keys(members, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(join_tile, LINK_COUNTS_SCHEMA)
    )
    classes = with_components(
        rows.select("vec_id", "fingerprint"), "vec_id", points, tallies
    )
    return classes.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def find_candidate_intervals(
    coordinates: np.ndarray,
    left: range,
    right: range,
    epsilon: float,
    leaf_rows: int = LEAF_ROWS,
) -> Iterator[tuple[range, range]]:
    """Pairs of short intervals that hold all pairs of rows within ``epsilon``, from two equal or disjoint intervals."""

    @cache
    def box(rows: range) -> tuple[np.ndarray, np.ndarray]:
        return coordinates[rows.start : rows.stop].min(axis=0), coordinates[
            rows.start : rows.stop
        ].max(axis=0)

    def halves(rows: range) -> list[range]:
        return (
            [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
            if len(rows) > leaf_rows
            else [rows]
        )

    def join(one: range, other: range) -> Iterator[tuple[range, range]]:
        (low, high), (other_low, other_high) = box(one), box(other)
        gaps = np.maximum(np.maximum(low - other_high, other_low - high), 0)
        if one.start > other.start or gaps @ gaps > epsilon**2:
            return
        if max(len(one), len(other)) <= leaf_rows:
            yield one, other
            return
        for half in halves(one):
            for other_half in halves(other):
                yield from join(half, other_half)

    return join(left, right)


def _principal_coordinates(points: DataFrame) -> Column:
    """Each unit vector along the principal axes of all vectors of the most common length.

    Vectors of other lengths are cut or padded to fit these axes, which lengthens no distance either.
    """
    (width,) = points.agg(
        F.coalesce(F.mode("width", deterministic=True), F.lit(1))
    ).first()
    embedding = F.col("embedding").cast("array<double>")
    with_one = F.array_append(unit_vector(embedding), 1.0).alias("features")
    moments = gram_matrix(points.filter(F.col("width") == width).select(with_one))
    moments = moments / moments[-1, -1] if moments.size else np.eye(width + 1)
    _, eigenvectors = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    )
    axes = np.pad(eigenvectors[:, ::-1], ((0, 0), (0, GRID_DIMENSIONS)))[
        :, :GRID_DIMENSIONS
    ].copy()

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        lengths = np.asarray(pc.list_value_length(vectors))
        coordinates = np.empty((len(vectors), GRID_DIMENSIONS))
        for length in np.unique(lengths):
            units = normalize_rows(to_matrix(vectors.filter(lengths == length)))
            coordinates[lengths == length] = units[:, :width] @ axes[:length]
        return matrix_to_vectors(coordinates)

    return project(embedding)


def _find_candidate_block_pairs(ordered: DataFrame, epsilon: float) -> DataFrame:
    """(label, width, low, high): the pairs of blocks, low <= high, whose boxes are within ``epsilon``."""

    def bounding_boxes(boxes: DataFrame, interval: str) -> DataFrame:
        lows = F.array(*(F.min(F.col("lows")[axis]) for axis in range(GRID_DIMENSIONS)))
        highs = F.array(
            *(F.max(F.col("highs")[axis]) for axis in range(GRID_DIMENSIONS))
        )
        intervals = boxes.groupBy(*_GROUP_KEYS, F.expr(interval).alias("part"))
        return intervals.agg(lows.alias("lows"), highs.alias("highs"))

    point_boxes = ordered.selectExpr("*", "coordinates AS lows", "coordinates AS highs")
    blocks = materialize(bounding_boxes(point_boxes, "block"))
    (last_block,) = blocks.agg(F.max("part")).first()
    span = 1
    while span * FAN_OUT <= (last_block or 0):
        span *= FAN_OUT

    squared_gap = "pow(greatest(low_lows[{0}] - high_highs[{0}], high_lows[{0}] - low_highs[{0}], 0), 2)"
    is_near = (
        F.expr(" + ".join(map(squared_gap.format, range(GRID_DIMENSIONS))))
        <= epsilon**2
    )
    pairs = blocks.filter("part = 0").selectExpr(
        *_GROUP_KEYS, "part AS low", "part AS high"
    )
    while span:
        boxes = bounding_boxes(blocks, f"part div {span}") if span > 1 else blocks
        for side in ("low", "high"):
            parts = F.expr(
                f"explode(sequence({side} * {FAN_OUT}, ({side} + 1) * {FAN_OUT} - 1))"
            )
            side_boxes = boxes.toDF(*_GROUP_KEYS, side, f"{side}_lows", f"{side}_highs")
            pairs = lookup_join(
                pairs.withColumn(side, parts), side_boxes, [*_GROUP_KEYS, side]
            )
        pairs = pairs.filter(F.expr("low <= high") & is_near).select(
            *_GROUP_KEYS, "low", "high"
        )
        span //= FAN_OUT
    return pairs


def _join_blocks(tile: pa.Table, threshold: float, epsilon: float) -> pa.Table:
    """The links within one block, or between two, whose rows are in grid order.

    Most pairs of intervals hold no link. Single precision shows that cheaply, with a margin beyond its rounding error.
    """
    vectors = rescale_rows(to_matrix(tile["embedding"]).astype(np.float64))
    squares = (vectors * vectors).sum(axis=1)
    blocks = np.asarray(tile["block"])
    tally = LinkAccumulator(tile)
    units = (vectors / np.sqrt(squares)[:, None]).astype(np.float32)
    too_low = threshold - (units.shape[1] + 4) * float(np.finfo(np.float32).eps)
    first = range(np.count_nonzero(blocks == blocks[0]))
    second = range(first.stop, len(tile)) or first
    for one, other in find_candidate_intervals(
        to_matrix(tile["coordinates"]), first, second, epsilon
    ):
        rows = slice(one.start, one.stop)
        columns = slice(other.start, other.stop)
        if (units[rows] @ units[columns].T).max() < too_low:
            continue
        cosines = (
            vectors[rows]
            @ vectors[columns].T
            / np.sqrt(np.outer(squares[rows], squares[columns]))
        )
        left, right = np.nonzero(
            np.triu(cosines >= threshold, 1) if one == other else cosines >= threshold
        )
        tally.add(left + one.start, right + other.start)
    return tally.table()
