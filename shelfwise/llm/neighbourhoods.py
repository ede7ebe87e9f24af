"""Exact bounds that prune most tiles of the Jaccard join by finding sets that cannot match and sets that must.

Both bounds take a DataFrame of distinct sets with columns (point, copies, n_shingles, shingles).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.ragged import lengths_to_offsets, slice_by_budget, concat_ranges
from shelfwise.llm.shingle_sets import BATCH_SIZE, ShingleSets
from shelfwise.llm.words import mix_hashes
from shelfwise.operators.components import connected_components
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.skew import broadcast_if_small, lookup_join
from shelfwise.runtime import materialize

# Number of parts a set is split into, per shingle of allowed symmetric difference between matching sets.
PARTS_PER_DIFFERENCE = 1.5

# Neighbourhoods above this size are searched for a clique, using a consensus set built from a sample of members.
LARGE_NEIGHBOURHOOD_SIZE = 1_000
CONSENSUS_SAMPLE_SIZE = 31


class SizeBands:
    """Set size ranges wide enough that two matching sets fall in the same band or in adjacent bands."""

    def __init__(self, threshold: Fraction, least_ratio: float):
        self._threshold = threshold
        upper_bounds = [0]
        while upper_bounds[-1] < 1 << 32:
            upper_bounds.append(
                int((upper_bounds[-1] + 1) * max(1 / threshold, Fraction(least_ratio)))
            )
        self._tops = np.array(upper_bounds)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band index for each size."""
        return np.searchsorted(self._tops, sizes)

    def reached_by(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band index of the largest possible match for each size."""
        return self.of(sizes * self._threshold.denominator // self._threshold.numerator)

    def max_difference(
        self, bands: np.ndarray, sizes: np.ndarray | None = None
    ) -> np.ndarray:
        """Bound the symmetric difference of two matching sets, given the larger set's band and optionally either size."""
        overlap, union = self._threshold.as_integer_ratio()
        band_bound = 2 * self._tops[bands] * (union - overlap) // (union + overlap)
        return (
            band_bound
            if sizes is None
            else np.minimum(band_bound, sizes * (union - overlap) // overlap)
        )


def find_neighbourhoods(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (point, neighbourhood) such that matching sets share a neighbourhood. Isolated sets are omitted.

    Uses prefix filtering on shingles hashed into parts. Sets that differ in d shingles differ in at most d parts,
    so their d + 1 rarest parts must overlap. Sets that share such a part are neighbours. A part contains several
    shingles, so common phrases don't make it frequent, and boilerplate is seldom among the rarest parts.
    """
    parts = _hash_set_parts(sets, threshold)
    shared_parts = (
        parts.groupBy("part").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("point", "band").orderBy(
            F.asc_nulls_first("holders"), "part"
        )
    )
    prefix_parts = materialize(
        lookup_join(parts, shared_parts, "part", "left")
        .withColumn("rarity", frequency_rank)
        .filter("rarity <= max_difference + 1 AND holders > 1")
        .select("part", "point")
    )
    representatives = prefix_parts.groupBy("part").agg(F.min("point").alias("first"))
    return connected_components(
        lookup_join(prefix_parts, representatives, "part").select("point", "first")
    ).toDF("point", "neighbourhood")


def find_cliques(
    sets: DataFrame, neighbourhoods: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return link counts (point, root, links) for sets in large neighbourhoods that are guaranteed to match each other.

    Jaccard distance satisfies the triangle inequality, so any two sets within half the allowed distance of a sample's
    consensus set must match. A large group of pages from one template therefore needs only one comparison per page.
    """
    large_neighbourhoods = (
        neighbourhoods.groupBy("neighbourhood")
        .count()
        .filter(F.col("count") > LARGE_NEIGHBOURHOOD_SIZE)
    )
    members = broadcast_if_small(
        lookup_join(neighbourhoods, large_neighbourhoods, "neighbourhood", "left_semi")
    )
    if members.isEmpty():
        return members.selectExpr("point", "point AS root", "0L AS links")

    sampled_members = broadcast_if_small(
        top_n_per_group(
            members, ["neighbourhood"], [F.xxhash64("point")], CONSENSUS_SAMPLE_SIZE
        )
    )
    consensus = broadcast_if_small(
        sets.join(sampled_members, "point")
        .select("neighbourhood", F.explode("shingles").alias("shingle"))
        .groupBy("neighbourhood", "shingle")
        .count()
        .filter(2 * F.col("count") > CONSENSUS_SAMPLE_SIZE)
        .groupBy("neighbourhood")
        .agg(F.collect_list("shingle").alias("consensus"))
    )
    numerator, denominator = ((1 + threshold) / 2).as_integer_ratio()
    clique_members = materialize(
        lookup_join(sets.join(members, "point"), consensus, "neighbourhood")
        .withColumn(
            "overlap", F.size(F.array_intersect("shingles", "consensus")).cast("bigint")
        )
        .filter(
            f"overlap * {denominator + numerator} >= (n_shingles + size(consensus)) * {numerator}"
        )
        .select("neighbourhood", "point", "copies")
    )
    totals = clique_members.groupBy("neighbourhood").agg(
        F.min("point").alias("root"), F.sum("copies").alias("rows")
    )
    return materialize(
        lookup_join(clique_members, totals, "neighbourhood").selectExpr(
            "point", "root", "rows - copies AS links"
        )
    )


def _hash_set_parts(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Split each set into hashed parts for every band where it may match. Return (point, band, max_difference, part)."""
    bands = SizeBands(threshold, least_ratio=1.6)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["n_shingles"])
            for rows in slice_by_budget(sizes, BATCH_SIZE):
                band = bands.of(sizes[rows])
                max_band = bands.reached_by(sizes[rows])
                yield hash_parts(batch[rows], band)
                yield hash_parts(
                    batch[rows].filter(max_band > band), max_band[max_band > band]
                )

    def hash_parts(batch: pa.RecordBatch, band: np.ndarray) -> pa.RecordBatch:
        shingle_sets = ShingleSets.from_arrow(batch["shingles"])
        part_counts = 1 + (PARTS_PER_DIFFERENCE * bands.max_difference(band)).astype(
            np.int64
        )
        offsets = lengths_to_offsets(part_counts)
        part_hashes = mix_hashes(concat_ranges(band << 40, part_counts).view(np.uint64))
        part_indices = (shingle_sets.hashes >> 1).view(np.int64) % np.repeat(
            part_counts, shingle_sets.sizes
        )
        np.add.at(
            part_hashes,
            np.repeat(offsets[:-1], shingle_sets.sizes) + part_indices,
            shingle_sets.hashes,
        )
        return pa.record_batch(
            {
                "point": batch["point"],
                "band": band,
                "max_difference": bands.max_difference(band, shingle_sets.sizes),
                "parts": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), part_hashes.view(np.int64)
                ),
            }
        )

    schema = "point bigint, band bigint, max_difference bigint, parts array<bigint>"
    return (
        sets.mapInArrow(hash_batches, schema)
        .withColumn("part", F.explode("parts"))
        .drop("parts")
    )
