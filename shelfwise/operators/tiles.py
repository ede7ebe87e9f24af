"""Tiled dot products between two vector tables, without materializing a row per pair.

Both tables are hashed into blocks of bounded size. A tile pairs one query block with one item
block; a task multiplies the two matrices and emits only what its kernel selects, such as the top-k
scores or those above a threshold. Neither table is broadcast or collected, and because blocks
are assigned by id, duplicate vectors do not cause skew.

Small tilings shuffle blocks to their tiles. Large ones read materialized blocks, as replication would fill the disk.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.lists import RECS_TYPE, SCORE_PRECISION_FACTOR, sort_recs
from shelfwise.operators.matrices import argsort_by_key, to_matrix, matrix_to_vectors
from shelfwise.operators.skew import (
    MAX_TASKS,
    repartition_round_robin,
    lookup_join,
    repartition_by_keys,
)
from shelfwise.operators.sweeps import (
    Block,
    TopKAccumulator,
    BlockProcessor,
    materialize_blocks,
    choose_stripe_count,
    map_block_pairs,
)
from shelfwise.runtime import core_count, materialize

# Number of scores and of vector pairs, respectively, that a task holds in memory at once.
CHUNK_SCORES = 2**21
GATHER_BATCH_PAIRS = 2**10

# Panel dimensions, chosen so that a panel's scores fit in the CPU cache.
PANEL_QUERIES, PANEL_ITEMS = 256, 512

# Minimum pairs per tile to justify the overhead of a separate task.
MIN_TILE_PAIRS = 2**21

# Above this item-to-query ratio, replicating items across tiles costs more than merging partial lists.
SIZE_IMBALANCE_RATIO = 8

# Use materialized blocks when the shuffle's average replication factor would exceed this.
MAX_SHUFFLED_COPIES = 2

# Use materialized blocks when a self-join would shuffle more vectors than this.
MAX_SHUFFLED_VECTORS = 2**18

# Cells are sharded so that this many full-size shards fill a block.
CELLS_PER_BLOCK = 8

LISTS_SCHEMA = f"id bigint, recs {RECS_TYPE}"

_QUERY, _ITEM, _EXCLUDED = range(3)


@dataclass(frozen=True)
class BlockSizes:
    """Maximum number of query and item vectors per tile."""

    queries: int = 16_384
    items: int = 65_536

    @property
    def stored_items(self) -> int:
        """Size of materialized item blocks, which are not replicated and so can be small enough for the CPU cache."""
        return min(self.queries, self.items)


@dataclass(frozen=True)
class Tile:
    """A query block and an item block, each sorted by id.

    ``excluded`` holds the pairs to skip, as sorted indices into the flattened score matrix. A ``mirrored``
    tile also represents its transpose, with queries and items swapped. ``floors`` holds each query's
    rounded top-k score threshold from other tiles, if known.
    """

    query_ids: np.ndarray
    queries: np.ndarray
    item_ids: np.ndarray
    items: np.ndarray
    excluded: np.ndarray
    mirrored: bool = False
    floors: np.ndarray | None = None

    def score_chunks(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield query slices with their scores against all items; excluded pairs score -inf.

        The buffer is reused, so each chunk overwrites the previous one.
        """
        width = len(self.items)
        chunk_rows = max(1, CHUNK_SCORES // width)
        buffer = np.empty((min(chunk_rows, len(self.queries)), width), self.items.dtype)
        for start in range(0, len(self.queries), chunk_rows):
            queries = self.queries[start : start + chunk_rows]
            scores = np.matmul(queries, self.items.T, out=buffer[: len(queries)])
            lo, hi = np.searchsorted(
                self.excluded, [start * width, (start + chunk_rows) * width]
            )
            scores.ravel()[self.excluded[lo:hi] - start * width] = -np.inf
            yield slice(start, start + chunk_rows), scores

    def pairs_above(self, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted row and column indices of pairs scoring above the threshold, in batches of complete queries."""
        width = len(self.items)
        chunk_rows = max(1, CHUNK_SCORES // width)
        panels = {
            col_offset: self.items[col_offset : col_offset + PANEL_ITEMS].T.copy()
            for col_offset in range(0, width, PANEL_ITEMS)
        }
        buffer = np.empty((min(PANEL_QUERIES, len(self.queries)), width), bool)
        for start in range(0, len(self.queries), PANEL_QUERIES):
            queries = self.queries[start : start + PANEL_QUERIES]
            mask = buffer[: len(queries)]
            for col_offset, panel in panels.items():
                mask[:, col_offset : col_offset + PANEL_ITEMS] = (
                    queries @ panel > threshold
                )
            lo, hi = np.searchsorted(
                self.excluded, [start * width, (start + PANEL_QUERIES) * width]
            )
            mask.ravel()[self.excluded[lo:hi] - start * width] = False
            for row_offset in range(0, len(queries), chunk_rows):
                flat_indices = np.flatnonzero(
                    mask[row_offset : row_offset + chunk_rows]
                )
                rows = flat_indices // width
                yield rows + (start + row_offset), flat_indices - rows * width

    def scores_at(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute the scores for the given (row, column) pairs."""
        scores = np.empty(len(rows))
        for start in range(0, len(rows), GATHER_BATCH_PAIRS):
            batch = slice(start, start + GATHER_BATCH_PAIRS)
            # If the whole batch shares one query, gather it once and let NumPy broadcast it.
            query_rows = (
                rows[start : start + 1]
                if (rows[batch] == rows[start]).all()
                else rows[batch]
            )
            scores[batch] = np.einsum(
                "ij,ij->i",
                self.queries.take(query_rows, axis=0),
                self.items.take(columns[batch], axis=0),
            )
        return scores

    def without_spare_copies(self, limit: int) -> "Tile":
        """Return this tile without items that are outranked for every query by ``limit`` duplicates with lower ids."""
        if np.unique(self.items[:, :1], return_counts=True)[1].max(initial=0) <= limit:
            return self
        item_bytes = (
            np.ascontiguousarray(self.items).view(f"V{self.items[0].nbytes}").ravel()
        )
        _, group_ids, counts = np.unique(
            item_bytes, return_inverse=True, return_counts=True
        )
        if counts.max() <= limit:
            return self
        rows, columns = np.divmod(self.excluded, len(self.items))
        max_excluded = np.bincount(rows[counts[group_ids[columns]] > limit]).max(
            initial=0
        )
        rank_in_group = (
            np.argsort(np.argsort(group_ids, kind="stable"))
            - (np.cumsum(counts) - counts)[group_ids]
        )
        keep_mask = rank_in_group < limit + max_excluded
        excluded = (rows * keep_mask.sum() + np.cumsum(keep_mask)[columns] - 1)[
            keep_mask[columns]
        ]
        return replace(
            self,
            item_ids=self.item_ids[keep_mask],
            items=self.items[keep_mask],
            excluded=excluded,
        )

    def in_single_precision(
        self, queries: np.ndarray, items: np.ndarray
    ) -> tuple["Tile", float]:
        """Return this tile with the given vectors (norm at most 1) as float32, and an error bound for its scores.

        Single precision is twice as fast. Kernels use it to prune pairs, then score the rest exactly.
        """
        approx_tile = replace(
            self, queries=queries.astype(np.float32), items=items.astype(np.float32)
        )
        return approx_tile, (items.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def both_ways(
        self, matches: "Matches"
    ) -> Iterator[tuple["Tile", np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the matches with this tile and, if it is mirrored, the transposed matches with the transposed tile."""
        transposed_tile = Tile(
            self.item_ids, self.items, self.query_ids, self.queries, self.excluded[:0]
        )
        pending = []

        def flush_transposed() -> tuple[Tile, np.ndarray, np.ndarray, np.ndarray]:
            rows, columns, scores = map(np.concatenate, zip(*pending))
            order = np.argsort(columns, kind="stable")
            pending.clear()
            return transposed_tile, columns[order], rows[order], scores[order]

        for batch in matches:
            yield self, *batch
            pending += [batch] * self.mirrored
            if sum(len(rows) for rows, _, _ in pending) >= CHUNK_SCORES:
                yield flush_transposed()
        if pending:
            yield flush_transposed()

    def as_lists(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        scores: np.ndarray,
        limit: int | None,
    ) -> dict:
        """Convert scored pairs, already sorted by row and column, to ``id`` and ranked ``recs`` columns."""
        order = np.lexsort((np.rint(-scores * SCORE_PRECISION_FACTOR), rows))
        if limit is not None:
            order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < limit]
        return _to_recs_columns(
            self.query_ids, rows[order], self.item_ids[columns[order]], scores[order]
        )


# A kernel yields output columns. A matcher yields query indices, item indices and scores in batches of complete queries.
Kernel = Callable[[Tile], Iterator[dict[str, np.ndarray | pa.Array]]]
Matches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
Matcher = Callable[[Tile], Matches]


@dataclass(frozen=True)
class Tiling:
    """Vectors assigned to tiles. If ``queries_are_whole``, each query is scored against all its items in one tile.

    If ``mirrored``, scores are symmetric, and a tile of two different blocks produces results for both.
    """

    rows: DataFrame
    queries_are_whole: bool
    mirrored: bool = False

    def scan(self, kernel: Kernel, schema: str) -> DataFrame:
        """Run ``kernel`` on every tile and return the columns that it yields."""
        mirrored = self.mirrored

        def scan_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = _build_tile(pa.Table.from_batches(batches))
            if len(tile.queries) and len(tile.items):
                tile = replace(
                    tile,
                    mirrored=mirrored and bool(tile.query_ids[0] != tile.item_ids[0]),
                )
                yield from map(pa.record_batch, kernel(tile))

        return self.rows.groupBy("tile").applyInArrow(scan_tile, schema)

    def lists(self, matcher: Matcher, limit: int | None = None) -> DataFrame:
        """Return (id, recs) with up to ``limit`` matches per query across all tiles, sorted by descending score."""

        def build_tile_lists(tile: Tile) -> Iterator[dict]:
            tile = tile if limit is None else tile.without_spare_copies(limit)
            return (
                oriented_tile.as_lists(*batch, limit)
                for oriented_tile, *batch in tile.both_ways(matcher(tile))
            )

        recs_df = self.scan(build_tile_lists, LISTS_SCHEMA)
        return (
            recs_df
            if self.queries_are_whole and not self.mirrored
            else merge_lists(recs_df, "id", limit)
        )


@dataclass(frozen=True)
class MaterializedTiling:
    """Like ``Tiling``, but backed by materialized blocks whose first array holds their sorted ids.

    ``tiles`` yields the tiles for a given query block and item block.
    """

    queries: DataFrame
    items: DataFrame
    stripes: int
    tiles: Callable[[Block, Block], Iterator[Tile]]
    queries_are_whole: bool = False

    def scan(self, kernel: Kernel, schema: str) -> DataFrame:
        """Run ``kernel`` on every tile and return the columns that it yields."""
        iter_tiles = self.tiles

        def scan_stripe(queries: Block, stripe: Iterator[Block]) -> Iterator[dict]:
            for tile in (
                tile for items in stripe for tile in iter_tiles(queries, items)
            ):
                yield from kernel(tile)

        return self._sweep(scan_stripe, schema)

    def lists(self, matcher: Matcher, limit: int | None = None) -> DataFrame:
        """Return (id, recs) with up to ``limit`` matches per query across all tiles, sorted by descending score."""
        iter_tiles = self.tiles

        def build_tile_lists(tile: Tile) -> Iterator[dict]:
            return (
                oriented_tile.as_lists(*batch, limit)
                for oriented_tile, *batch in tile.both_ways(matcher(tile))
            )

        def compute_stripe_top_k(
            queries: Block, stripe: Iterator[Block]
        ) -> Iterator[dict]:
            top_k = TopKAccumulator(len(queries[0]), limit)
            for tile_index, tile in enumerate(
                tile for items in stripe for tile in iter_tiles(queries, items)
            ):
                if tile_index == 1:
                    # Prune now to set the score threshold of every list that the first tile filled.
                    top_k.ranked()
                query_indices = np.searchsorted(queries[0], tile.query_ids)
                tile = replace(
                    tile.without_spare_copies(limit), floors=top_k.floors[query_indices]
                )
                for rows, columns, scores in matcher(tile):
                    top_k.offer(
                        query_indices[rows], tile.item_ids[columns], scores, scores
                    )
            yield _to_recs_columns(queries[0], *top_k.ranked())

        if limit is None:
            return merge_lists(self.scan(build_tile_lists, LISTS_SCHEMA), "id", limit)
        recs_df = self._sweep(compute_stripe_top_k, LISTS_SCHEMA)
        return recs_df if self.queries_are_whole else merge_lists(recs_df, "id", limit)

    def _sweep(self, processor: BlockProcessor, schema: str) -> DataFrame:
        return map_block_pairs(
            self.queries, self.items, self.stripes, processor, schema
        )


def merge_lists(
    recs_df: DataFrame, key_col: str, limit: int | None = None
) -> DataFrame:
    """Merge the ``recs`` lists for each key, sort by descending score, and truncate to ``limit``."""
    merged = sort_recs(F.flatten(F.collect_list("recs")))
    return recs_df.groupBy(key_col).agg(
        (merged if limit is None else F.slice(merged, 1, limit)).alias("recs")
    )


def tile_cross_join(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None = None,
    sizes: BlockSizes = BlockSizes(),
) -> Tiling | MaterializedTiling:
    """Build a tiling that covers every query-item pair exactly once.

    Both tables are (id, features). ``excluded`` lists (id, item_id) pairs and may contain duplicates.
    """
    role_flags = queries.selectExpr("true AS is_query").union(items.selectExpr("false"))
    height, width = role_flags.selectExpr(
        "count_if(is_query)", "count_if(NOT is_query)"
    ).first()
    num_shuffled_rows = height * ceil(width / sizes.items) + width * ceil(
        height / sizes.queries
    )
    build_tiling = (
        _build_materialized_tiling
        if num_shuffled_rows > MAX_SHUFFLED_COPIES * (height + width)
        else _build_shuffled_tiling
    )
    return build_tiling(queries, items, excluded, height, width, sizes)


def tile_self_join(
    vectors: DataFrame, sizes: BlockSizes = BlockSizes()
) -> Tiling | MaterializedTiling:
    """Build a self-join tiling for a symmetric score. Each block pair is scored once and its matches are mirrored.

    A table that fits in one item block is fully cross-joined with itself instead, which avoids merging lists.
    """
    num_vectors = vectors.count()
    if num_vectors <= sizes.items:
        return _build_shuffled_tiling(
            vectors, vectors, None, num_vectors, num_vectors, sizes
        )
    num_blocks = ceil(2 * num_vectors / (sizes.queries + sizes.items))
    if num_vectors * (num_blocks + 1) > MAX_SHUFFLED_VECTORS:
        return _build_symmetric_tiling(vectors, ceil(num_vectors / sizes.stored_items))
    block_id = _block("id", num_blocks)
    query_tiles = f"transform(sequence({block_id}, {num_blocks - 1}), later -> int(later * (later + 1) div 2 + {block_id}))"
    item_tiles = f"transform(sequence(0, {block_id}), earlier -> int({block_id} * ({block_id} + 1) div 2 + earlier))"
    rows = _assign_to_tiles(vectors, query_tiles, _QUERY).union(
        _assign_to_tiles(vectors, item_tiles, _ITEM)
    )
    return Tiling(
        repartition_round_robin(rows, "tile", num_blocks * (num_blocks + 1) // 2),
        queries_are_whole=False,
        mirrored=True,
    )


def compute_full_match_lists(
    query_vectors: DataFrame,
    candidates: DataFrame,
    matcher: Matcher,
    queries_per_block: int,
    sizes: BlockSizes,
) -> DataFrame:
    """Return (id, recs, features) with all matching candidates for each query, sorted by descending score.

    Each task builds up to ``queries_per_block`` complete lists. Pairs in which both vectors are queries are scored
    twice, but no list entries are shuffled.
    """

    def build_block_lists(queries: Block, stripe: Iterator[Block]) -> Iterator[dict]:
        tiles = (tile for items in stripe for tile in _iter_full_tile(queries, items))
        matches = (
            (rows, tile.item_ids[columns], scores)
            for tile in tiles
            for rows, columns, scores in matcher(tile)
        )
        rows, ids, scores = map(np.concatenate, zip(*matches))
        order = np.argsort(rows, kind="stable")
        lengths = np.bincount(rows)
        for start, stop in pairwise([0, *np.cumsum(lengths)]):
            indices = order[start:stop]
            indices[:] = indices[
                argsort_by_key(
                    np.rint(-scores[indices] * SCORE_PRECISION_FACTOR), ids[indices]
                )
            ]
        features = matrix_to_vectors(queries[1][np.flatnonzero(lengths)])
        yield _to_recs_columns(queries[0], rows[order], ids[order], scores[order]) | {
            "features": features
        }

    num_query_blocks = min(
        MAX_TASKS,
        max(
            core_count(query_vectors.sparkSession),
            ceil(query_vectors.count() / queries_per_block),
        ),
    )
    num_item_blocks = ceil(candidates.count() / sizes.stored_items)
    queries = materialize_blocks(
        _assign_blocks(query_vectors, num_query_blocks),
        num_query_blocks,
        _build_vector_block,
    )
    items = materialize_blocks(
        _assign_blocks(candidates, num_item_blocks),
        num_item_blocks,
        _build_vector_block,
    )
    return map_block_pairs(
        queries, items, 1, build_block_lists, f"{LISTS_SCHEMA}, features array<double>"
    )


def tile_cells(
    queries: DataFrame,
    cell_candidates: DataFrame,
    items: DataFrame,
    sizes: BlockSizes = BlockSizes(),
) -> Tiling:
    """Build a tiling that pairs each query only with the candidate items for its ``cell``.

    ``cell_candidates`` is (cell, id). The number of tiles per cell scales with its size.
    """
    query_block_counts = queries.groupBy("cell").agg(
        F.ceil(F.count("*") / sizes.queries).alias("down")
    )
    item_block_counts = cell_candidates.groupBy("cell").agg(
        F.ceil(F.count("*") / sizes.items).alias("across")
    )
    grid = materialize(query_block_counts.join(item_block_counts, "cell"))
    query_tiles = f"transform(sequence(0, across - 1), block -> array(cell, {_block('id', 'down')}, block))"
    item_tiles = f"transform(sequence(0, down - 1), block -> array(cell, block, {_block('id', 'across')}))"
    candidates = lookup_join(lookup_join(cell_candidates, grid, "cell"), items, "id")
    rows = _assign_to_tiles(
        lookup_join(queries, grid, "cell"), query_tiles, _QUERY
    ).union(_assign_to_tiles(candidates, item_tiles, _ITEM))
    return Tiling(
        repartition_by_keys(rows, "tile"),
        queries_are_whole=grid.filter("across > 1").isEmpty(),
    )


def tile_cells_by_threshold(
    queries: DataFrame,
    centroids: DataFrame,
    items: DataFrame,
    margin: float,
    sizes: BlockSizes = BlockSizes(),
) -> MaterializedTiling:
    """Like ``tile_cells``, but tasks select candidates from materialized blocks, so items are not replicated per cell.

    An item is a candidate for a cell if the dot product of its ``guide`` with the cell's vector in ``centroids``
    is at least ``-margin``.
    """
    spark = queries.sparkSession
    shard_size = ceil(sizes.queries / CELLS_PER_BLOCK)
    cells = materialize(
        queries.groupBy("cell").count().join(centroids.toDF("cell", "centre"), "cell")
    )
    num_query_blocks = core_count(spark) * max(
        1, ceil(queries.count() / sizes.queries / core_count(spark))
    )
    num_item_blocks = max(1, ceil(items.count() / sizes.stored_items))
    block_id = _block(
        f"cell, {_block('id', f'ceil(count / {shard_size})')}", num_query_blocks
    )
    query_rows = lookup_join(queries, cells, "cell").selectExpr(
        f"int({block_id}) AS block", "id", "features", "cell", "centre"
    )
    item_rows = items.selectExpr(
        f"int({_block('id', num_item_blocks)}) AS block", "id", "features", "guide"
    )

    def build_query_block(rows: pa.Table) -> Block:
        rows = rows.sort_by("id")
        _, first_indices, cell_indices = np.unique(
            np.asarray(rows["cell"]), return_index=True, return_inverse=True
        )
        return (
            np.asarray(rows["id"]),
            to_matrix(rows["features"]),
            cell_indices,
            to_matrix(rows["centre"])[first_indices],
        )

    def build_item_block(rows: pa.Table) -> Block:
        rows = rows.sort_by("id")
        return (
            np.asarray(rows["id"]),
            to_matrix(rows["features"]),
            to_matrix(rows["guide"]),
        )

    def iter_tiles(query_block: Block, item_block: Block) -> Iterator[Tile]:
        (query_ids, query_matrix, cell_indices, cell_matrix), (
            item_ids,
            item_matrix,
            guide_matrix,
        ) = (query_block, item_block)
        centroid_tile = Tile(
            np.arange(len(cell_matrix)),
            cell_matrix,
            item_ids,
            guide_matrix,
            np.empty(0, np.int64),
        )
        for chunk, scores in centroid_tile.score_chunks():
            for cell, is_candidate in zip(
                centroid_tile.query_ids[chunk], scores >= -margin
            ):
                if is_candidate.any():
                    in_cell = cell_indices == cell
                    yield Tile(
                        query_ids[in_cell],
                        query_matrix[in_cell],
                        item_ids[is_candidate],
                        item_matrix[is_candidate],
                        item_ids[:0],
                    )

    block_dfs = materialize_blocks(
        query_rows, num_query_blocks, build_query_block
    ), materialize_blocks(item_rows, num_item_blocks, build_item_block)
    return MaterializedTiling(
        *block_dfs,
        choose_stripe_count(spark, num_query_blocks, num_item_blocks),
        iter_tiles,
    )


def _build_shuffled_tiling(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None,
    height: int,
    width: int,
    sizes: BlockSizes,
) -> Tiling:
    """Replicate each of the ``height`` queries to its row of tiles, and each of the ``width`` items to its column."""
    num_cores = core_count(queries.sparkSession)
    pairs_per_task = max(MIN_TILE_PAIRS, height * width / num_cores)
    num_query_blocks = max(1, ceil(height / sizes.queries))
    num_item_blocks = max(1, ceil(width / sizes.items))
    # To use all cores, split the queries, which avoids merging lists, unless items far outnumber them.
    if width > SIZE_IMBALANCE_RATIO * height:
        num_item_blocks = max(
            num_item_blocks, ceil(height * width / num_query_blocks / pairs_per_task)
        )
    else:
        num_query_blocks = max(
            num_query_blocks, ceil(height * width / num_item_blocks / pairs_per_task)
        )

    row_start = f"int({_block('id', num_query_blocks)} * {num_item_blocks})"
    column_start = f"int({_block('id', num_item_blocks)})"
    tiled_dfs = [
        _assign_to_tiles(
            queries,
            f"sequence({row_start}, {row_start} + {num_item_blocks - 1})",
            _QUERY,
        ),
        _assign_to_tiles(
            items,
            f"sequence({column_start}, {column_start} + {(num_query_blocks - 1) * num_item_blocks}, {num_item_blocks})",
            _ITEM,
        ),
    ]
    if excluded is not None:
        exclusion_tiles = (
            f"array({row_start} + int({_block('item_id', num_item_blocks)}))"
        )
        tiled_dfs.append(
            _assign_to_tiles(excluded.dropna().distinct(), exclusion_tiles, _EXCLUDED)
        )
    num_waves = ceil(
        (height * num_item_blocks + width * num_query_blocks)
        / (sizes.queries + sizes.items)
        / num_cores
    )
    num_partitions = max(
        1, min(num_query_blocks * num_item_blocks, num_waves * num_cores)
    )
    return Tiling(
        repartition_round_robin(
            reduce(DataFrame.union, tiled_dfs), "tile", num_partitions
        ),
        queries_are_whole=num_item_blocks == 1,
    )


def _build_materialized_tiling(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None,
    height: int,
    width: int,
    sizes: BlockSizes,
) -> MaterializedTiling:
    """Materialize both tables as blocks. Excluded pairs are stored with the larger table, so each block holds fewer."""
    num_cores = core_count(queries.sparkSession)
    num_query_blocks = num_cores * ceil(height / sizes.queries / num_cores)
    num_item_blocks = ceil(width / sizes.stored_items)
    query_rows = _assign_blocks(
        queries,
        num_query_blocks,
        excluded if height >= width else None,
        "id",
        _block("item_id", num_item_blocks),
    )
    item_rows = _assign_blocks(
        items,
        num_item_blocks,
        excluded if height < width else None,
        "item_id",
        _block("id", num_query_blocks),
    )
    block_dfs = materialize_blocks(
        query_rows, num_query_blocks, _build_vector_block
    ), materialize_blocks(item_rows, num_item_blocks, _build_vector_block)
    num_stripes = choose_stripe_count(
        queries.sparkSession, num_query_blocks, num_item_blocks
    )
    return MaterializedTiling(
        *block_dfs,
        num_stripes,
        _iter_full_tile,
        queries_are_whole=num_stripes == 1 and num_query_blocks <= MAX_TASKS,
    )


def _build_symmetric_tiling(vectors: DataFrame, num_blocks: int) -> MaterializedTiling:
    """Materialize one table as blocks, pairing each with itself and half of the others to balance the load."""

    def iter_tiles(query_block: Block, item_block: Block) -> Iterator[Tile]:
        row = int(query_block[2])
        column = int(item_block[2])
        if row == column or (row < column) == ((row + column) % 2 == 0):
            yield from (
                replace(tile, mirrored=row != column)
                for tile in _iter_full_tile(query_block, item_block)
            )

    blocks_df = materialize_blocks(
        _assign_blocks(vectors, num_blocks), num_blocks, _build_vector_block
    )
    return MaterializedTiling(
        blocks_df,
        blocks_df,
        choose_stripe_count(vectors.sparkSession, num_blocks, num_blocks),
        iter_tiles,
    )


def _assign_blocks(
    vectors: DataFrame,
    num_blocks: int,
    excluded: DataFrame | None = None,
    key_col: str = "id",
    partner_block_expr: str = "0L",
) -> DataFrame:
    """Assign a ``block`` to vectors and excluded pairs. Pairs also get ``partner``, their block in the other table."""
    rows = vectors.selectExpr(
        f"int({_block('id', num_blocks)}) AS block",
        "-1L AS partner",
        "id",
        "features",
        "0L item_id",
    )
    if excluded is None:
        return rows
    pairs = excluded.dropna().distinct()
    return rows.union(
        pairs.selectExpr(
            f"int({_block(key_col, num_blocks)})",
            partner_block_expr,
            "id",
            "array()",
            "item_id",
        )
    )


def _build_vector_block(rows: pa.Table) -> Block:
    """Return a block's ids, vectors, block id and exclusions (stacked partner block ids, query ids and item ids)."""
    vectors = rows.filter(pc.less(rows["partner"], 0))
    pairs = rows.filter(pc.greater_equal(rows["partner"], 0))
    excluded = np.stack(
        [np.asarray(pairs[name]) for name in ("partner", "id", "item_id")]
    )
    return *_to_sorted_vectors(vectors), np.array(rows["block"][0].as_py()), excluded


def _iter_full_tile(query_block: Block, item_block: Block) -> Iterator[Tile]:
    (query_ids, queries, row, query_exclusions), (
        item_ids,
        items,
        column,
        item_exclusions,
    ) = (query_block, item_block)
    if len(queries) and len(items):
        pairs = np.hstack(
            [
                query_exclusions[1:, query_exclusions[0] == column],
                item_exclusions[1:, item_exclusions[0] == row],
            ]
        )
        yield Tile(
            query_ids,
            queries,
            item_ids,
            items,
            _find_excluded_indices(query_ids, item_ids, *pairs),
        )


def _to_recs_columns(
    query_ids: np.ndarray, rows: np.ndarray, item_ids: np.ndarray, scores: np.ndarray
) -> dict:
    """Convert entries, already sorted by row and rank, to ``id`` and ``recs`` columns."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    entries = pa.StructArray.from_arrays([item_ids, scores], ["product_id", "score"])
    offsets = np.append(starts, len(rows)).astype(np.int32)
    return {
        "id": query_ids[rows[starts]],
        "recs": pa.ListArray.from_arrays(offsets, entries),
    }


def _block(column: str, num_blocks: int | str) -> str:
    return f"pmod(xxhash64({column}), {num_blocks})"


def _assign_to_tiles(rows: DataFrame, tile_ids_expr: str, role: int) -> DataFrame:
    payload = (
        ("array() AS features", "item_id")
        if role == _EXCLUDED
        else ("features", "0L AS item_id")
    )
    return rows.selectExpr(
        f"explode({tile_ids_expr}) AS tile", f"{role} AS role", "id", *payload
    )


def _build_tile(rows: pa.Table) -> Tile:
    queries, items, pairs = (
        rows.filter(pc.equal(rows["role"], role)) for role in (_QUERY, _ITEM, _EXCLUDED)
    )
    (query_ids, query_matrix), (item_ids, item_matrix) = _to_sorted_vectors(
        queries
    ), _to_sorted_vectors(items)
    excluded = np.empty(0, np.int64)
    if len(pairs) and len(queries) and len(items):
        excluded = _find_excluded_indices(
            query_ids, item_ids, np.asarray(pairs["id"]), np.asarray(pairs["item_id"])
        )
    return Tile(query_ids, query_matrix, item_ids, item_matrix, excluded)


def _find_excluded_indices(
    query_ids: np.ndarray, item_ids: np.ndarray, queries: np.ndarray, items: np.ndarray
) -> np.ndarray:
    (row, has_row), (column, has_column) = _find_id_indices(
        query_ids, queries
    ), _find_id_indices(item_ids, items)
    return np.sort((row * len(item_ids) + column)[has_row & has_column])


def _to_sorted_vectors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = np.asarray(block["id"])
    order = np.argsort(ids)
    return ids[order], to_matrix(block["features"])[order].astype(
        np.float64, copy=False
    )


def _find_id_indices(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    return indices, sorted_ids[indices] == ids
