"""Exact top-k lists and prediction summaries from a factor model."""

from collections.abc import Iterator
from dataclasses import replace
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.lists import SCORE_PRECISION_FACTOR, sort_recs
from shelfwise.functions.ratings import MAX_SCORE
from shelfwise.operators.matrices import row_norms, to_matrix
from shelfwise.operators.model import FactorModel
from shelfwise.operators.ranking import explode_recs
from shelfwise.operators.score_bounds import QueryClusters
from shelfwise.operators.tiles import (
    BlockSizes,
    Matches,
    MaterializedTiling,
    Tile,
    Tiling,
    tile_cross_join,
)
from shelfwise.settings import LIST_LENGTH

# Items are dealt into this many groups per list place when bounding a query's last listed score.
GROUPS_PER_POSITION = 8

# Stands in for the length of a zero vector when scaling.
MIN_SCALE = 1e-100

# If bounds leave more than this share of a tile, multiplying all of it is faster than picking items out.
MAX_PICKED_SHARE = 0.5

# Pairs that pass in single precision are scored exactly once there are this many.
WAITING_PAIRS = 2**18

# A search for this many queries starts from the items that are most often in the lists of a few of them.
MANY_QUERIES = 2**18
TOP_CANDIDATE_COUNT = 2_048
FAVOURITE_PROBES = 1_024


def top_product_lists(
    model: FactorModel,
    limit: int = LIST_LENGTH,
    exclude: DataFrame | None = None,
    above: float = 0.0,
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """(user_id, recs): each user's products with the highest predictions strictly ``above`` a floor, if any.

    The user-product pairs in ``exclude`` are removed before the limit applies.
    """
    excluded = (
        None
        if exclude is None
        else exclude.selectExpr("user_id AS id", "product_id AS item_id")
    )
    users = as_vectors(model.users, "user_id")
    products = as_vectors(model.products, "product_id")
    tiling = tile_cross_join(users, products, excluded, sizes)
    takes_floors = exclude is None and isinstance(tiling, MaterializedTiling)
    favourites = _favourites(users, products, limit, sizes) if takes_floors else None
    return tiling.lists(_PrunedSearch(limit, above, favourites), limit).toDF(
        "user_id", "recs"
    )


def top_products(
    model: FactorModel, limit: int = LIST_LENGTH, exclude: DataFrame | None = None
) -> DataFrame:
    """The entries of ``top_product_lists``: (user_id, pos, product_id, score)."""
    return explode_recs(top_product_lists(model, limit, exclude))


def top_users(
    model: FactorModel, limit: int = LIST_LENGTH, exclude: DataFrame | None = None
) -> DataFrame:
    """Each product's users with the highest predictions above 0: (product_id, pos, user_id, score)."""
    excluded = (
        None
        if exclude is None
        else exclude.selectExpr("product_id AS id", "user_id AS item_id")
    )
    tiling = tile_cross_join(
        as_vectors(model.products, "product_id"),
        as_vectors(model.users, "user_id"),
        excluded,
    )
    return explode_recs(compute_top_k_lists(tiling, limit)).toDF(
        "product_id", "pos", "user_id", "score"
    )


def compute_list_updates(
    lists: DataFrame, additions: DataFrame, limit: int | None = None
) -> DataFrame:
    """The lists that change when further entries compete for them. Both tables are an owner's id and ``recs``."""
    owner = lists.columns[0]
    merged = sort_recs(F.concat(F.coalesce("stored", F.array()), "recs"))
    return (
        additions.groupBy(owner)
        .agg(F.flatten(F.collect_list("recs")).alias("recs"))
        .join(lists.toDF(owner, "stored"), owner, "left")
        # As a plain column, each list would be sorted again for the filter.
        .withColumn(
            "recs",
            F.explode(F.array(merged if limit is None else F.slice(merged, 1, limit))),
        )
        .filter("NOT recs <=> stored")
        .drop("stored")
    )


def compute_prediction_ranges(
    model: FactorModel, sizes: BlockSizes = BlockSizes()
) -> DataFrame:
    """Per user, how the predictions for all products lie against the rating scale."""
    tiling = tile_cross_join(
        as_vectors(model.users, "user_id"),
        as_vectors(model.products, "product_id"),
        sizes=sizes,
    )
    counts = ("pair_count", "positive_count", "above_scale_count")
    schema = f"user_id bigint, {', '.join(f'{name} bigint' for name in counts)}, lowest double, highest double"
    return (
        tiling.scan(_compute_tile_ranges, schema)
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.min("lowest").alias("min_prediction"),
            F.max("highest").alias("max_prediction"),
        )
    )


def compute_top_k_lists(
    tiling: Tiling | MaterializedTiling, limit: int, above: float = 0.0
) -> DataFrame:
    """(id, recs): each query's best items with a score ``above`` the floor, over all its tiles."""
    return tiling.lists(_PrunedSearch(limit, above), limit)


def as_vectors(factors: DataFrame, id_column: str) -> DataFrame:
    """A factor table as (id, features)."""
    return factors.selectExpr(
        f"{id_column} AS id", "CAST(features AS array<double>) AS features"
    )


def _favourites(
    queries: DataFrame, items: DataFrame, limit: int, sizes: BlockSizes
) -> np.ndarray | None:
    """The vectors of some often listed items. They speed up a large search and have no bearing on what it finds."""
    if (count := queries.count()) < MANY_QUERIES:
        return None
    probes = queries.filter(f"pmod(hash(id), {ceil(count / FAVOURITE_PROBES)}) = 0")
    listed = compute_top_k_lists(
        tile_cross_join(probes, items, sizes=sizes), limit
    ).selectExpr("explode(recs.product_id) AS id")
    chosen = items.join(F.broadcast(listed.groupBy("id").count()), "id").orderBy(
        F.desc("count"), "id"
    )
    vectors = to_matrix(chosen.limit(TOP_CANDIDATE_COUNT).toArrow()["features"])
    return vectors if len(vectors) > limit else None


class _PrunedSearch:
    """Finds ``_contenders``. When queries come again with floors, it scores only the items that may reach those.

    ``favourites``, the vectors of some items that no query excludes, give the queries floors from their first tile on.
    """

    def __init__(self, limit: int, above: float, favourites: np.ndarray | None = None):
        self._limit = limit
        self._above = above
        self._favourites = favourites
        self._queries = self._scales = self._bundles = self._units = None
        self._first_floors = -np.inf

    def __call__(self, tile: Tile) -> Matches:
        if tile.floors is None or tile.queries is not self._queries:
            self._queries, self._bundles = tile.queries, None
            if self._favourites is None:
                return _contenders(tile, self._limit, self._above)
            self._first_floors = _compute_score_thresholds(
                tile, self._favourites, self._limit
            )
        tile = replace(tile, floors=np.maximum(tile.floors, self._first_floors))
        if self._bundles is None:
            self._scales = np.maximum(row_norms(tile.queries), MIN_SCALE)
            units = tile.queries / self._scales[:, None]
            self._bundles = QueryClusters(units, self._floors(tile), tile.items)
            self._units = [
                units[rows].T.astype(np.float32, order="C")
                for rows in self._bundles.members
            ]
        reached = self._bundles.within_reach(self._floors(tile), tile.items)
        if np.count_nonzero(reached) > MAX_PICKED_SHARE * reached.size:
            return _contenders(tile, self._limit, self._above)
        return (self._scored(tile, places) for places in self._screened(tile, reached))

    def _floors(self, tile: Tile) -> np.ndarray:
        """What each query, scaled to length 1, must score to beat or tie with its list's last place."""
        return (
            np.maximum(tile.floors - 2 / SCORE_PRECISION_FACTOR, self._above)
            / self._scales
        )

    def _screened(self, tile: Tile, reached: np.ndarray) -> Iterator[np.ndarray]:
        """The pairs within reach that pass in single precision, as places in the flattened matrix of scores."""
        width, rank = tile.items.shape
        item_scale = max(np.abs(tile.items).max() * np.sqrt(rank), MIN_SCALE)
        rough, error = tile.in_single_precision(
            tile.queries[:0], tile.items / item_scale
        )
        cutoffs = np.clip(self._floors(tile) / item_scale - error, -2, 2).astype(
            np.float32
        )
        found, waiting = [], 0
        for rows, units, within_reach in zip(
            self._bundles.members, self._units, reached
        ):
            (columns,) = within_reach.nonzero()
            (passed,) = (
                (rough.items.take(columns, axis=0) @ units > cutoffs[rows])
                .ravel()
                .nonzero()
            )
            found.append(
                rows[passed % len(rows)] * width + columns[passed // len(rows)]
            )
            if (waiting := waiting + len(passed)) >= WAITING_PAIRS:
                yield np.concatenate(found)
                found, waiting = [], 0
        if found:
            yield np.concatenate(found)

    def _scored(
        self, tile: Tile, places: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, columns = np.divmod(
            places[~np.isin(places, tile.excluded)], len(tile.items)
        )
        return _filter_scores_above(tile, rows, columns, self._above)


def _filter_scores_above(
    tile: Tile, rows: np.ndarray, columns: np.ndarray, above: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    exact = tile.scores_at(rows, columns)
    return rows[exact > above], columns[exact > above], exact[exact > above]


def _contenders(tile: Tile, limit: int, above: float) -> Matches:
    """The pairs above the floor that may be among their query's best."""
    query_scales = np.maximum(row_norms(tile.queries), MIN_SCALE)
    item_scale = row_norms(tile.items).max(initial=MIN_SCALE)
    rough, error = tile.in_single_precision(
        tile.queries / query_scales[:, None], tile.items / item_scale
    )
    for queries, scores in rough.score_chunks():
        scale = query_scales[queries] * item_scale
        if tile.floors is None:
            last_place = _kth_score_lower_bound(scores, limit) - error
        else:
            last_place = tile.floors[queries] / scale
            unfilled = np.isinf(tile.floors[queries])
            if unfilled.any():
                last_place[unfilled] = (
                    _kth_score_lower_bound(scores[unfilled], limit) - error
                )
        # A score just under the last place may still tie with it once both are rounded.
        last_place = last_place - 2 / SCORE_PRECISION_FACTOR / scale
        cutoff = np.clip(np.maximum(last_place, above / scale) - error, -2, 2).astype(
            np.float32
        )
        rows, columns = np.divmod(
            np.flatnonzero(scores > cutoff[:, None]), scores.shape[1]
        )
        yield _filter_scores_above(tile, rows + queries.start, columns, above)


def _compute_score_thresholds(tile: Tile, items: np.ndarray, limit: int) -> np.ndarray:
    """For each of the tile's queries, a score that ``limit`` of these items reach, or minus infinity."""
    query_scales = np.maximum(row_norms(tile.queries), MIN_SCALE)
    item_scale = row_norms(items).max(initial=MIN_SCALE)
    rough, error = tile.in_single_precision(
        tile.queries / query_scales[:, None], items / item_scale
    )
    last_places = np.concatenate(
        [_kth_score_lower_bound(scores, limit) for _, scores in rough.score_chunks()]
    )
    floors = (last_places - error) * query_scales * item_scale
    return np.where(np.isfinite(floors), floors, -np.inf)


def _kth_score_lower_bound(scores: np.ndarray, limit: int) -> np.ndarray:
    """For each row, a score that at least ``limit`` entries reach, found in one pass without sorting."""
    count, width = scores.shape
    if width <= limit:
        return np.full(count, -np.inf)
    groups = min(width, GROUPS_PER_POSITION * limit)
    group_bests = (
        scores[:, : width - width % groups].reshape(count, -1, groups).max(axis=1)
    )
    return np.partition(group_bests, -limit, axis=1)[:, -limit]


def _compute_tile_ranges(tile: Tile) -> Iterator[dict[str, np.ndarray]]:
    half_step = 0.5 / SCORE_PRECISION_FACTOR
    for queries, scores in tile.score_chunks():
        yield {
            "user_id": tile.query_ids[queries],
            "pair_count": np.full(len(scores), scores.shape[1]),
            "positive_count": np.count_nonzero(scores >= half_step, axis=1),
            "above_scale_count": np.count_nonzero(
                scores >= MAX_SCORE + half_step, axis=1
            ),
            "lowest": scores.min(axis=1),
            "highest": scores.max(axis=1),
        }
