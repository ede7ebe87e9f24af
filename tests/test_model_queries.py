"""Tests for model training queries. With no SQL equivalent, they are checked by brute force or for accuracy."""

from collections import defaultdict

import numpy as np
import pytest

from shelfwise.jobs import offline
from shelfwise.operators.model import FactorModel
from shelfwise.operators.ranking import explode_recs
from shelfwise.settings import ModelSettings
from shelfwise.sources import tables
from shelfwise.sources.store import Store
from shelfwise.sources.streams import FolderStream
from shelfwise.sources.tables import RATINGS
from shelfwise.streaming import model as streaming_model
from shelfwise.streaming.running import StreamRun
from tests.by_hand import (
    assert_same_vectors,
    reference_top_k,
    reference_refit,
    load_stored_vectors,
    vectors_by_id,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def load_valid_ratings(data_dir, table="ratings"):
    condition = "user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(score)"
    return collect_sorted_rows(
        run_sql(
            f"SELECT user_id, product_id, score FROM {table} WHERE {condition}",
            data_dir,
        )
    )


def swap_user_and_item(triples):
    return [(item, user, score) for user, item, score in triples]


def score_stddev(triples):
    return np.std([score for _, _, score in triples])


def group_by_kind(rows, value_fn):
    return [
        {row.owner_id: value_fn(row) for row in rows if row.kind == kind}
        for kind in ("user", "product")
    ]


def vectors_from_coordinates(df, id_column):
    vectors = defaultdict(list)
    for owner_id, dim, weight in collect_sorted_rows(
        df.select(id_column, "dim", "weight")
    ):
        assert dim == len(vectors[owner_id])
        vectors[owner_id].append(weight)
    return vectors


def lists_by_user(rows):
    recs_by_user = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.pos):
        recs_by_user[row.user_id].append(row)
    for recs in recs_by_user.values():
        assert [row.pos for row in recs] == list(
            range(1, len({row.product_id for row in recs}) + 1)
        )
        assert all(
            previous.score >= current.score for previous, current in zip(recs, recs[1:])
        )
    return recs_by_user


def published_vectors(store):
    model = offline.read_model(store)
    return vectors_by_id(model.users, "user_id"), vectors_by_id(
        model.products, "product_id"
    )


def assert_lists_match_brute_force(store):
    """Assert that stored user and product lists match brute force. Return (kind, owner, pos, product, score) rows."""
    users, products = published_vectors(store)
    actual = collect_sorted_rows(
        explode_recs(
            FactorModel(
                *store.read_all(tables.USER_RECS, tables.PRODUCT_RECS)
            ).stacked()
        )
    )
    unit_vectors = {
        item: vector / np.linalg.norm(vector)
        for item, vector in products.items()
        if vector.any()
    }
    similar_products = reference_top_k(
        unit_vectors,
        unit_vectors,
        None,
        {(item, item) for item in unit_vectors},
        above=0.6,
    )
    expected = [("product", *row) for row in similar_products] + [
        ("user", *row) for row in reference_top_k(users, products)
    ]
    assert_same_rows(actual, expected)
    return actual


def test_heavy_user_history_is_read_only_once(spark, odd, store, tmp_path, monkeypatch):
    monkeypatch.setattr(streaming_model, "BUSY_RATINGS", 15)
    store.replace_all(
        *(
            (table, table.read(spark, odd))
            for table in (RATINGS, tables.PRODUCT_FACTORS)
        )
    )
    events = FolderStream(tables.RATING_EVENTS, str(tmp_path / "events"))
    batches = events.replay(tables.RATING_EVENTS.read(spark, odd), 2)
    next(batches)
    query = streaming_model.start_user_refits(
        events, store, StreamRun(str(tmp_path / "progress"), "1 second")
    )
    try:
        query.processAllAvailable()
        store.replace(RATINGS, store.read(RATINGS).filter("user_id <> 7"))
        next(batches)
        query.processAllAvailable()
    finally:
        query.stop()
    vectors = vectors_by_id(store.read(tables.LIVE_USER_FACTORS), "user_id")
    triples = [
        triple
        for triple in load_valid_ratings(odd) + load_valid_ratings(odd, "rating_events")
        if triple[0] in {7, *vectors}
    ]
    assert_same_vectors(
        vectors, reference_refit(triples, load_stored_vectors(spark, odd)[1])
    )


def test_model_publish_is_atomic_on_write_failure(spark, odd, store, monkeypatch):
    store.replace(RATINGS, RATINGS.read(spark, odd))
    offline.rebuild_recommendations(store, ModelSettings(rank=3, iterations=1))
    original_write = Store._write

    def fail_on_product_recs(store, table, df, kind):
        if table is tables.PRODUCT_RECS:
            raise ConnectionError("power cut")
        return original_write(store, table, df, kind)

    monkeypatch.setattr(Store, "_write", fail_on_product_recs)
    with pytest.raises(ConnectionError):
        offline.rebuild_recommendations(store, ModelSettings(rank=4, iterations=1))
    assert {
        len(vector)
        for factors in published_vectors(store)
        for vector in factors.values()
    } == {3}
    assert_lists_match_brute_force(store)
