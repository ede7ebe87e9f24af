"""Tests that long-running jobs clean up checkpoint and shuffle files as they run."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest

from shelfwise.operators import factorization
from shelfwise.runtime import Workspace, materialize, get_checkpoint_folder
from shelfwise.settings import ModelSettings
from tests.by_hand import assert_same_vectors, vectors_by_id

SMALL_MODEL = ModelSettings(rank=4, iterations=2)


@pytest.fixture
def ratings(spark):
    columns = (
        "id % 41 AS user_id",
        "id % 37 AS product_id",
        "double(1 + id % 5) AS score",
        "id AS rated_at",
    )
    return spark.range(600).selectExpr(*columns)


def list_checkpoints(spark):
    return set(Path(urlparse(get_checkpoint_folder(spark)).path).glob("rdd-*"))


def active_shuffle_ids(spark):
    shuffle_statuses = (
        spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    )
    return set(shuffle_statuses.keys().mkString(" ").split())


def test_workspace_cleans_up_only_its_own_files(spark, ratings):
    source_df = materialize(ratings)
    workspace = Workspace()
    checkpoints_before = list_checkpoints(spark)
    shuffles_before = active_shuffle_ids(spark)
    checkpointed_dfs = [
        workspace.keep(source_df),
        workspace.keep(source_df.groupBy("user_id").count()),
    ]
    assert [len(df.collect()) for df in checkpointed_dfs] == [
        600,
        41,
    ] and active_shuffle_ids(spark) <= shuffles_before
    workspace.close()
    assert list_checkpoints(spark) <= checkpoints_before and source_df.count() == 600


@pytest.mark.parametrize("train", [factorization.train, factorization.train_implicit])
def test_training_leaves_only_the_model_on_disk(spark, ratings, train):
    checkpoints_before = list_checkpoints(spark)
    shuffles_before = active_shuffle_ids(spark)
    model = train(ratings, replace(SMALL_MODEL, iterations=3))
    assert (
        len(list_checkpoints(spark) - checkpoints_before) == 2
        and len(active_shuffle_ids(spark) - shuffles_before) <= 8
    )
    assert (model.users.count(), model.products.count()) == (41, 37)


def test_solving_blocks_in_waves_matches_single_pass(spark, ratings, monkeypatch):
    blocks = factorization.RatingBlocks(
        factorization.aggregate_rating_pairs(ratings), SMALL_MODEL.rank, block_pairs=30
    )
    single_pass_model = blocks.fit(SMALL_MODEL)
    waves = []
    original_solve = factorization._solve_blocks
    monkeypatch.setattr(factorization, "core_count", lambda _: 10)
    monkeypatch.setattr(factorization, "WAVE_BYTES_PER_CORE", 1)
    monkeypatch.setattr(
        factorization,
        "_solve_blocks",
        lambda wave, *args: waves.append(wave) or original_solve(wave, *args),
    )
    multi_wave_model = blocks.fit(SMALL_MODEL)
    assert set(waves) == {range(10), range(10, 20)}
    assert_same_vectors(
        *(
            vectors_by_id(model.products, "product_id")
            for model in (multi_wave_model, single_pass_model)
        ),
        tolerance=1e-5
    )
