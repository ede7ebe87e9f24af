"""Tests that the exact search prunes only items that cannot be in the top k."""

import numpy as np
import pytest

from shelfwise.operators import recommending, tiles
from shelfwise.operators.ranking import explode_recs
from shelfwise.operators.score_bounds import QueryClusters
from tests.by_hand import reference_top_k
from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tests.test_vector_search import make_model


def make_planar_and_isotropic_vectors(planar_count, isotropic_count):
    """Generate two sets of random vectors: one near a 2D plane and one isotropic."""
    rng = np.random.default_rng(1)
    planar = (
        rng.normal(size=(planar_count, 2)) @ rng.normal(size=(2, 12))
        + rng.normal(size=(planar_count, 12)) / 100
    )
    return planar, rng.normal(size=(isotropic_count, 12))


def find_candidate_pairs(queries, thresholds, items, basis_sample):
    clusters = QueryClusters(queries, thresholds, basis_sample)
    candidate_mask = np.zeros((len(queries), len(items)), bool)
    assert sorted(np.concatenate(clusters.members)) == list(range(len(queries)))
    for rows, columns in zip(
        clusters.members, clusters.within_reach(thresholds, items)
    ):
        candidate_mask[rows] = columns
    return candidate_mask


@pytest.mark.parametrize("order", [1, -1])
@pytest.mark.parametrize(
    ("scale", "shift"), [(1, 0), (1, 1e6), (1e-200, 0), (1e200, 0)]
)
def test_items_meeting_score_threshold_are_never_pruned(order, scale, shift):
    queries, items = make_planar_and_isotropic_vectors(900, 900)[::order]
    queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    items = items * scale + shift
    queries[0] = 0
    scores = queries @ items.T
    thresholds = np.sort(scores)[:, -3]
    thresholds[1], thresholds[2] = -np.inf, scores[2].min()
    for basis_sample in (items[:1], items[:3], np.eye(12), items):
        candidate_mask = find_candidate_pairs(queries, thresholds, items, basis_sample)
        assert candidate_mask[scores >= thresholds[:, None]].all()
    assert candidate_mask.mean() < 0.2


def test_only_first_product_block_is_scored_exhaustively(spark, monkeypatch):
    users, products = make_planar_and_isotropic_vectors(
        500 * spark.sparkContext.defaultParallelism, 4_000
    )
    scored_pair_count = spark.sparkContext.accumulator(0)
    original_contenders = recommending._contenders

    def count_scored_pairs(tile, *args, **kwargs):
        scored_pair_count.add(len(tile.queries) * len(tile.items))
        return original_contenders(tile, *args, **kwargs)

    monkeypatch.setattr(recommending, "_contenders", count_scored_pairs)
    model = make_model(spark, dict(enumerate(users)), dict(enumerate(products)))
    recs = recommending.top_product_lists(model, 3, sizes=tiles.BlockSizes(500, 500))
    expected = [
        (user, np.argsort(products @ -vector)[:3].tolist())
        for user, vector in enumerate(users)
    ]
    assert collect_sorted_rows(recs.select("user_id", "recs.product_id")) == expected
    assert 0 < scored_pair_count.value < 0.2 * len(users) * len(products)


@pytest.mark.parametrize("above", [0.0, -np.inf])
def test_pruning_preserves_ties_and_exclusions(spark, monkeypatch, above):
    monkeypatch.setattr(recommending, "MAX_PICKED_SHARE", 1)
    monkeypatch.setattr(recommending, "WAITING_PAIRS", 10)
    users, products = make_planar_and_isotropic_vectors(300, 100)
    users[0], products[0] = 0, 0
    users, products = dict(enumerate(users)), dict(
        enumerate(np.repeat(products, 4, axis=0))
    )
    excluded_pairs = {
        (user, item) for user, _, item, _ in reference_top_k(users, products, 2)
    }
    excluded_df = make_df(spark, "user_id bigint, product_id bigint", excluded_pairs)
    model = make_model(spark, users, products)
    recs = recommending.top_product_lists(
        model, 5, excluded_df, above, tiles.BlockSizes(100, 50)
    )
    assert_same_rows(
        collect_sorted_rows(explode_recs(recs)),
        reference_top_k(users, products, 5, excluded_pairs, above),
    )
