"""Tests that jobs on materialized blocks minimize shuffles and transfers of vectors and recommendation lists."""

from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.operators import factorization, recommending, sweeps, tiles
from shelfwise.settings import ModelSettings
from tests.by_hand import assert_same_vectors, vectors_by_id
from tests.support import executed_plan, collect_sorted_rows
from tests.test_disk_use import list_checkpoints
from tests.test_vector_search import TINY_BLOCKS, make_model, random_vectors


def test_task_sends_its_block_to_python_once(spark, monkeypatch):
    input_df = spark.range(40).selectExpr("int(id % 4) AS block", "id")
    blocks = sweeps.materialize_blocks(
        input_df, 4, lambda block: (np.asarray(block["id"]),)
    )
    arrow_inputs = []
    map_in_arrow = type(input_df).mapInArrow
    monkeypatch.setattr(
        type(input_df),
        "mapInArrow",
        lambda df, *args: arrow_inputs.append(df) or map_in_arrow(df, *args),
    )

    def count_pairs(queries, item_blocks):
        yield {"pairs": [sum(len(queries[0]) * len(items[0]) for items in item_blocks)]}

    assert [
        row.pairs
        for row in sweeps.map_block_pairs(
            blocks, blocks, 1, count_pairs, "pairs bigint"
        ).collect()
    ] == [400] * 4
    assert sum(row.data is not None for row in arrow_inputs[0].collect()) == 4


def test_top_k_lists_built_in_one_task_are_not_shuffled(spark):
    model = make_model(
        spark, random_vectors(90, 8, seed=1), random_vectors(130, 8, seed=2)
    )
    recs = recommending.top_product_lists(model, sizes=TINY_BLOCKS)
    assert "Exchange" not in executed_plan(recs) and collect_sorted_rows(
        recs
    ) == collect_sorted_rows(recommending.top_product_lists(model))


@pytest.mark.parametrize("implicit", [False, True])
def test_training_on_stored_vectors_gives_same_model_without_vector_shuffle(
    spark, monkeypatch, implicit
):
    columns = (
        "if(id < 150, 0, id % 41) AS user_id",
        "id % 151 AS product_id",
        "double(1 + id % 5) AS score",
    )
    pairs = factorization.aggregate_rating_pairs(spark.range(500).selectExpr(*columns))

    def fit_product_vectors():
        with closing(
            factorization.RatingBlocks(pairs, 4, "double", block_pairs=200)
        ) as blocks:
            model = blocks.fit(ModelSettings(rank=4, iterations=2), implicit=implicit)
        return vectors_by_id(model.products, "product_id")

    baseline_vectors = fit_product_vectors()
    checkpoints_before = list_checkpoints(spark)
    monkeypatch.setattr(factorization, "MAX_SHUFFLED_VECTOR_BYTES", 0)
    monkeypatch.setattr(
        factorization, "_solve_blocks", lambda *_: pytest.fail("Vectors were shuffled.")
    )
    assert_same_vectors(fit_product_vectors(), baseline_vectors, tolerance=1e-9)
    assert len(list_checkpoints(spark) - checkpoints_before) <= 3


@pytest.mark.parametrize("train", [factorization.train, factorization.train_implicit])
def test_training_task_uses_single_python_worker(spark, monkeypatch, train):
    ratings = spark.range(200).selectExpr(
        "id % 41 AS user_id", "id % 7 AS product_id", "double(1 + id % 5) AS score"
    )
    arrow_inputs = []
    map_in_arrow = type(ratings).mapInArrow
    monkeypatch.setattr(
        type(ratings),
        "mapInArrow",
        lambda df, *args: arrow_inputs.append(df) or map_in_arrow(df, *args),
    )
    monkeypatch.setattr(factorization, "MAX_SHUFFLED_VECTOR_BYTES", 0)
    assert train(ratings, ModelSettings(rank=4, iterations=1)).products.count() == 7
    assert arrow_inputs and not any(
        "EvalPython" in df._jdf.queryExecution().optimizedPlan().toString()
        for df in arrow_inputs
    )
