"""Tests that the large-table optimizations for publishing new products do not change recommendations."""

import numpy as np
import pytest
from shelfwise.operators import matrices, recommending, tiles
from shelfwise.operators.ranking import explode_recs
from shelfwise.sources.tables import PRODUCT_FACTORS, PRODUCT_RECS, RATINGS, USER_RECS
from tests.by_hand import reference_top_k
from tests.support import assert_same_rows, executed_plan, make_df, collect_sorted_rows
from tests.test_score_bounds import make_planar_and_isotropic_vectors
from tests.test_vector_search import make_model


def test_updated_list_is_sorted_once(spark):
    current_recs = make_df(
        spark, USER_RECS, [(1, [(10, 3.0), (11, 1.0)]), (2, [(10, 5.0), (11, 4.0)])]
    )
    new_recs = make_df(
        spark,
        USER_RECS,
        [(1, [(13, 2.0)]), (1, [(12, 2.0)]), (2, [(12, 1.0)]), (3, [(12, 1.0)])],
    )
    updates = recommending.compute_list_updates(current_recs, new_recs, 2)
    assert collect_sorted_rows(updates.select("user_id", "recs.product_id")) == [
        (1, [10, 12]),
        (3, [12]),
    ]
    assert executed_plan(updates).count("sort_array") == 1


def test_seeding_with_favourites_avoids_exhaustive_block_scoring(spark, monkeypatch):
    users, products = make_planar_and_isotropic_vectors(
        500 * spark.sparkContext.defaultParallelism, 2_000
    )
    scored_pair_count = spark.sparkContext.accumulator(0)
    original_contenders = recommending._contenders

    def count_scored_pairs(tile, *args):
        scored_pair_count.add(len(tile.queries) * len(tile.items))
        return original_contenders(tile, *args)

    monkeypatch.setattr(recommending, "_contenders", count_scored_pairs)
    monkeypatch.setattr(recommending, "MANY_QUERIES", 1)
    monkeypatch.setattr(recommending, "FAVOURITE_PROBES", len(users) // 20)
    model = make_model(spark, dict(enumerate(users)), dict(enumerate(products)))
    recs = recommending.top_product_lists(model, 3, sizes=tiles.BlockSizes(500, 500))
    expected = [
        (user, np.argsort(products @ -vector)[:3].tolist())
        for user, vector in enumerate(users)
    ]
    assert collect_sorted_rows(recs.select("user_id", "recs.product_id")) == expected
    assert scored_pair_count.value < 0.1 * len(users) * len(products)


@pytest.mark.parametrize("above", [0.0, -np.inf])
def test_seeding_with_favourites_handles_ties_and_zero_vectors(
    spark, monkeypatch, above
):
    monkeypatch.setattr(recommending, "MANY_QUERIES", 1)
    monkeypatch.setattr(recommending, "FAVOURITE_PROBES", 20)
    users, products = make_planar_and_isotropic_vectors(300, 50)
    users[0], products[0] = 0, 0
    users = dict(enumerate(users))
    products = dict(enumerate(np.repeat(products, 8, axis=0)))
    recs = recommending.top_product_lists(
        make_model(spark, users, products), 5, None, above, tiles.BlockSizes(100, 50)
    )
    assert_same_rows(
        collect_sorted_rows(explode_recs(recs)),
        reference_top_k(users, products, 5, set(), above),
    )


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_argsort_breaks_ties_by_id_then_input_order(count):
    keys, ids = np.random.default_rng(1).integers([[200], [3]], size=(2, count))
    keys = np.select([keys < 5, keys < 10], [np.nan, -np.inf], keys)
    assert (
        matrices.argsort_by_key(keys, ids).tolist() == np.lexsort((ids, keys)).tolist()
    )


def test_chunked_scoring_returns_all_pairs_above_threshold_in_order(monkeypatch):
    monkeypatch.setattr(tiles, "CHUNK_SCORES", 100_000)
    queries, items = np.split(
        np.random.default_rng(1).integers(-3, 4, size=(1_400, 4)).astype(float), [300]
    )
    expected = queries @ items.T > 2
    excluded = np.arange(0, 300 * 1_100, 7)
    expected.ravel()[excluded] = False
    tile = tiles.Tile(np.arange(300), queries, np.arange(1_100), items, excluded)
    assert np.array_equal(np.hstack(list(tile.pairs_above(2))), expected.nonzero())
