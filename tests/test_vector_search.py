"""Test top-k recommendations, cosine similarity pairs and clustering against brute-force NumPy references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import recommending, sweeps, tiles
from shelfwise.operators.clustering import cluster_products
from shelfwise.operators.model import FactorModel
from shelfwise.operators.ranking import explode_recs
from shelfwise.operators.tiles import BlockSizes, Tiling
from shelfwise.sources.tables import PRODUCT_FACTORS, USER_FACTORS
from tests.by_hand import reference_top_k, reference_cosines
from tests.support import assert_same_rows, executed_plan, make_df, collect_sorted_rows

TINY_BLOCKS = BlockSizes(queries=25, items=40)


def factors(spark, table, vectors):
    return make_df(
        spark,
        table,
        [
            (entity_id, np.asarray(vec, float).tolist())
            for entity_id, vec in vectors.items()
        ],
    )


def make_model(spark, users, products):
    return FactorModel(
        factors(spark, USER_FACTORS, users), factors(spark, PRODUCT_FACTORS, products)
    )


def random_vectors(count, rank, seed):
    """Return random vectors keyed by ID, where a third are identical and one is the zero vector."""
    matrix = np.random.default_rng(seed).normal(size=(count, rank)).round(2)
    matrix[::3], matrix[1] = matrix[0], 0
    return {2**40 - 7 * i: vector for i, vector in enumerate(matrix)}


@pytest.mark.parametrize("above", [0.0, -np.inf])
@pytest.mark.parametrize("sizes", [BlockSizes(), TINY_BLOCKS])
def test_top_k_is_independent_of_block_sizes(spark, sizes, above):
    users = random_vectors(60, 4, seed=1)
    products = random_vectors(200, 4, seed=2)
    hot_user, *other_users = users
    excluded = (
        {(hot_user, item) for item in list(products)[3:]}
        | set(zip(other_users, products))
        | {(1, 2)}
    )
    exclusions_df = make_df(
        spark,
        "user_id bigint, product_id bigint",
        [*excluded, *excluded, (None, 5), (hot_user, None)],
    )
    recs_df = recommending.top_product_lists(
        make_model(spark, users, products), 5, exclusions_df, above, sizes
    )
    assert_same_rows(
        collect_sorted_rows(explode_recs(recs_df)),
        reference_top_k(users, products, 5, excluded, above),
    )


@pytest.mark.parametrize(
    ("shuffled_copies", "stripe_blocks"), [(2, 256), (2, 2), (100, 256)]
)
def test_stored_and_shuffled_blocks_produce_same_top_k(
    spark, monkeypatch, shuffled_copies, stripe_blocks
):
    monkeypatch.setattr(tiles, "MAX_SHUFFLED_COPIES", shuffled_copies)
    monkeypatch.setattr(sweeps, "STRIPE_BLOCKS", stripe_blocks)
    users = random_vectors(150, 4, seed=1)
    products = random_vectors(120, 4, seed=2)
    excluded = {
        (user, item) for user, _, item, _ in reference_top_k(users, products, 2)
    }
    exclusions_df = make_df(spark, "user_id bigint, product_id bigint", excluded)
    recs_df = recommending.top_product_lists(
        make_model(spark, users, products), 5, exclusions_df, sizes=TINY_BLOCKS
    )
    assert ("explode" in executed_plan(recs_df)) == (shuffled_copies == 100)
    assert_same_rows(
        collect_sorted_rows(explode_recs(recs_df)),
        reference_top_k(users, products, 5, excluded),
    )


def test_top_k_skips_excluded_products_among_duplicate_vectors(spark):
    users = {1: np.ones(2), 2: np.ones(2)}
    products = {
        item: np.array([2.0, 1.0] if item % 2 else [1.0, item / 100])
        for item in range(100)
    }
    excluded = {(1, item) for item in (0, 1, 3, 7, 99)}
    exclusions_df = make_df(spark, "user_id bigint, product_id bigint", excluded)
    top_k_df = recommending.top_products(
        make_model(spark, users, products), 4, exclusions_df
    )
    assert collect_sorted_rows(top_k_df) == reference_top_k(
        users, products, 4, excluded
    )


def test_scores_equal_to_nine_decimals_are_tied(spark):
    model = make_model(
        spark, {1: [1]}, {7: [1e-3 + 2e-10], 5: [1e-3 - 2e-10], 6: [1e-3]}
    )
    assert [
        row[2] for row in collect_sorted_rows(recommending.top_products(model, limit=2))
    ] == [5, 6]


def assert_high_pair_recall(rows, products):
    expected = reference_cosines(products)
    actual = {(src, dst): score for src, dst, score in rows}
    assert len(actual) == len(rows)
    assert all(
        score == actual[dst, src] == pytest.approx(expected[src, dst])
        for (src, dst), score in actual.items()
    )
    high_similarity_pairs = [pair for pair, score in expected.items() if score > 0.8]
    assert len(actual) >= 0.9 * len(expected)
    assert sum(pair in actual for pair in high_similarity_pairs) >= 0.98 * len(
        high_similarity_pairs
    )


def assert_approximate_top_k(rows, users, products):
    expected = reference_top_k(users, products)
    actual_pairs = {(user, item) for user, _, item, _ in rows}
    recommended = {user: {} for user in users}
    for user, item in actual_pairs:
        recommended[user][item] = products[item]
    assert_same_rows(
        rows,
        [
            row
            for user in sorted(users)
            for row in reference_top_k({user: users[user]}, recommended[user])
        ],
    )
    assert sum(
        (user, item) in actual_pairs for user, _, item, _ in expected
    ) >= 0.9 * len(expected)
    assert {row[0] for row in rows} == {row[0] for row in expected}


@pytest.fixture
def scored_pairs(monkeypatch):
    """Record the number of pairs in each tiling scan: centroids, probes and candidate shortlists."""
    pair_counts, original_scan = [], Tiling.scan

    def count_and_scan(tiling, kernel, schema):
        tile_counts_df = tiling.rows.groupBy("tile").agg(
            F.expr("count_if(role = 0) * count_if(role = 1) AS pairs")
        )
        pair_counts.append(tile_counts_df.agg(F.sum("pairs")).first()[0] or 0)
        return original_scan(tiling, kernel, schema)

    monkeypatch.setattr(Tiling, "scan", count_and_scan)
    return pair_counts


def assert_valid_segments(rows, products, num_clusters):
    unit_vectors = {
        item: vector / np.linalg.norm(vector)
        for item, vector in products.items()
        if vector.any()
    }
    assert [row[0] for row in rows] == sorted(unit_vectors)
    members = {
        cluster: [row[0] for row in rows if row[1] == cluster]
        for cluster in {row[1] for row in rows}
    }
    centroids = {
        cluster: np.mean([unit_vectors[item] for item in items], axis=0)
        for cluster, items in members.items()
    }
    assert len(members) == num_clusters
    assert len({(products[row[0]].tobytes(), row[1]) for row in rows}) == len(
        {products[row[0]].tobytes() for row in rows}
    )
    num_assigned_to_nearest = 0
    for item, cluster, size, distance in rows:
        distances = {
            label: np.linalg.norm(unit_vectors[item] - centroid)
            for label, centroid in centroids.items()
        }
        assert (cluster, size) == (min(members[cluster]), len(members[cluster]))
        assert distance == pytest.approx(distances[cluster], abs=1e-9)
        num_assigned_to_nearest += distances[cluster] <= min(distances.values()) + 1e-12
    assert num_assigned_to_nearest >= 0.9 * len(rows)


@pytest.mark.parametrize(
    ("directions", "spacing"), [(1, 1.0), (3, 1.0), (20, 1e-9), (21, 0.3)]
)
def test_no_empty_clusters_with_few_distinct_directions(spark, directions, spacing):
    products = {
        item: np.array([1.0, spacing * (item % directions)]) * 2 ** (item // directions)
        for item in range(63)
    }
    rows = collect_sorted_rows(
        cluster_products(factors(spark, PRODUCT_FACTORS, products))
    )
    assert_valid_segments(rows, products, min(20, directions))
