"""Tests for ALS factorization against closed-form reference solutions and MLlib."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS

from shelfwise.operators import factorization
from shelfwise.operators.factorization import USER, RatingBlocks, aggregate_rating_pairs
from shelfwise.settings import ModelSettings
from shelfwise.sources.tables import PRODUCT_FACTORS, RATINGS, USER_FACTORS
from tests.by_hand import assert_same_vectors, reference_refit, rmse, vectors_by_id
from tests.support import make_df

SMALL_MODEL = ModelSettings(rank=6, iterations=2, reg=0.05)


@pytest.fixture(scope="module")
def triples():
    """Return skewed ratings with duplicate pairs. User 0 and product 0 each account for about a third of the rows."""
    rng = np.random.default_rng(1)
    users, products = (
        np.where(rng.random(900) < 1 / 3, 0, rng.integers(1, 120, 900)).tolist()
        for _ in range(2)
    )
    return list(zip(users, products, (rng.integers(2, 11, 900) / 2).tolist()))


def make_ratings(spark, triples):
    invalid_rows = [
        (None, 1, 4.0, 0),
        (1, None, 4.0, 0),
        (1, 1, None, 0),
        (1, 1, float("nan"), 0),
    ]
    return make_df(
        spark,
        RATINGS,
        [(*triple, rated_at) for rated_at, triple in enumerate(triples)] + invalid_rows,
    )


def collect_model_vectors(model):
    return vectors_by_id(model.users, "user_id"), vectors_by_id(
        model.products, "product_id"
    )


@pytest.mark.parametrize("block_pairs", [None, 80])
def test_iterations_match_reference_with_and_without_split_ids(
    spark, triples, block_pairs
):
    products = dict(enumerate(np.random.default_rng(2).normal(size=(120, 6))))
    initial_factors = make_df(
        spark,
        PRODUCT_FACTORS,
        [(item, vector.tolist()) for item, vector in products.items()],
    )
    model = RatingBlocks(
        aggregate_rating_pairs(make_ratings(spark, triples)), 6, "double", block_pairs
    ).fit(SMALL_MODEL, initial_factors)
    for _ in range(SMALL_MODEL.iterations):
        users = reference_refit(triples, products, SMALL_MODEL.reg)
        products = reference_refit(
            [(item, user, score) for user, item, score in triples],
            users,
            SMALL_MODEL.reg,
        )
    for actual, expected in zip(collect_model_vectors(model), (users, products)):
        assert_same_vectors(actual, expected)
    assert model.users.count() == len(users)
    assert model.users.filter("user_id = 0").first().rating_count == sum(
        user == 0 for user, _, _ in triples
    )


def test_seeded_training_is_independent_of_partitioning(spark, triples):
    baseline_model = factorization.train(make_ratings(spark, triples), SMALL_MODEL)
    repartitioned_pairs = aggregate_rating_pairs(
        make_ratings(spark, triples[::-1]).repartition(5)
    )
    small_block_model = RatingBlocks(repartitioned_pairs, 6, block_pairs=80).fit(
        SMALL_MODEL
    )
    for actual, expected in zip(
        collect_model_vectors(small_block_model), collect_model_vectors(baseline_model)
    ):
        assert_same_vectors(actual, expected, tolerance=1e-4)


def test_fit_each_matches_separately_fitted_models(spark, triples, monkeypatch):
    monkeypatch.setattr(factorization, "SHARDS_PER_TASK", 2)
    pairs = aggregate_rating_pairs(make_ratings(spark, triples))
    regs = [0.5, SMALL_MODEL.reg]
    models = RatingBlocks(pairs, 6, "double", block_pairs=40).fit_each(
        SMALL_MODEL, regs
    )
    for reg, model in zip(regs, models, strict=True):
        expected_model = RatingBlocks(pairs, 6, "double").fit(
            replace(SMALL_MODEL, reg=reg)
        )
        assert_same_vectors(
            collect_model_vectors(model)[1], collect_model_vectors(expected_model)[1]
        )


def test_blocks_are_sized_by_distinct_vectors_not_pair_count(spark, monkeypatch):
    monkeypatch.setattr(factorization, "MAX_BLOCK_VECTOR_BYTES", 1_000 * 6 * 4)
    ratings = spark.range(200_000).selectExpr(
        "id div 50 AS user_id", "id % 150 AS product_id", "4D AS score"
    )
    blocks = RatingBlocks(aggregate_rating_pairs(ratings), 6, block_pairs=200_000)
    assert 4 <= blocks.block_counts[USER] <= 8 and blocks.models_per_step == 1


def test_als_step_minimizes_same_objective_as_mllib(spark, triples):
    ratings = make_df(spark, "user_id bigint, product_id bigint, score double", triples)
    column_params = dict(userCol="user_id", itemCol="product_id", ratingCol="score")
    mllib_model = ALS(
        rank=6,
        maxIter=2,
        regParam=0.05,
        numUserBlocks=2,
        numItemBlocks=2,
        seed=1,
        **column_params,
    ).fit(ratings)
    users = factorization.fit_side(
        ratings, USER, mllib_model.itemFactors.toDF("product_id", "features"), reg=0.05
    )
    assert_same_vectors(
        vectors_by_id(users, "user_id"),
        vectors_by_id(mllib_model.userFactors, "id"),
        tolerance=1e-4,
    )


def test_training_recovers_synthetic_low_rank_matrix(spark):
    rng = np.random.default_rng(3)
    scores = 3 + rng.normal(size=(70, 2)) @ rng.normal(size=(2, 50)) / 2
    ratings = [
        (2**40 + user, -item, float(score))
        for (user, item), score in np.ndenumerate(scores)
    ]
    test_mask = rng.random(len(ratings)) < 0.3
    train_rows, test_rows = (
        [row for row, is_test in zip(ratings, test_mask) if is_test == split]
        for split in (False, True)
    )
    model = factorization.train(
        make_ratings(spark, train_rows), ModelSettings(rank=3, iterations=6, reg=1e-4)
    )
    assert rmse(test_rows, *collect_model_vectors(model)) < 0.02 * scores.std()


def test_implicit_training_includes_all_unrated_pairs(spark, triples):
    users, products = collect_model_vectors(
        factorization.train_implicit(
            make_ratings(spark, triples).limit(900), SMALL_MODEL, confidence=3
        )
    )
    design_matrix = np.array(list(users.values()))
    penalty = (
        SMALL_MODEL.reg
        * np.square(design_matrix).sum()
        / SMALL_MODEL.rank
        * np.eye(SMALL_MODEL.rank)
    )
    pairs = [triple[:2] for triple in triples]
    for item in list(products)[:20]:
        counts = np.array([pairs.count((user, item)) for user in users])
        weighted = design_matrix.T * (1 + 3 * np.log2(1 + counts))
        np.testing.assert_allclose(
            products[item],
            np.linalg.solve(
                weighted @ design_matrix + penalty, weighted @ (counts > 0)
            ),
            atol=1e-5,
        )


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        ModelSettings(reg=0)
