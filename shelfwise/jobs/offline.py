"""Batch jobs that train the factor model and publish its recommendations."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from shelfwise.jobs.loading import load_files
from shelfwise.jobs.statistics import rebuild_statistics
from shelfwise.operators import factorization, tuning
from shelfwise.operators.approximate import (
    approximate_similar_product_lists,
    approximate_top_product_lists,
)
from shelfwise.operators.co_rating import co_rated_products
from shelfwise.operators.model import FactorModel
from shelfwise.operators.ranking import nest_recs
from shelfwise.operators.recommending import compute_list_updates, top_product_lists
from shelfwise.operators.similarity import (
    lists_with_new_products,
    similar_product_lists,
)
from shelfwise.runtime import materialize
from shelfwise.settings import (
    LIST_LENGTH,
    PRODUCTION_MODEL,
    SIMILARITY_THRESHOLD,
    TUNING_RANKS,
    TUNING_REGS,
    ModelSettings,
)
from shelfwise.sources import tables
from shelfwise.sources.store import Store


def read_model(store: Store) -> FactorModel:
    """Read the factor model from the store."""
    return FactorModel(*store.read_all(tables.USER_FACTORS, tables.PRODUCT_FACTORS))


def write_model(
    store: Store, model: FactorModel, *rec_tables: tuple[tables.Table, DataFrame]
) -> FactorModel:
    """Overwrite both factor tables together with any given recommendation tables, and return the model."""
    store.replace_all(
        (tables.USER_FACTORS, model.users),
        (tables.PRODUCT_FACTORS, model.products),
        *rec_tables
    )
    return model


def train_model(
    store: Store, settings: ModelSettings = PRODUCTION_MODEL
) -> FactorModel:
    """Train a model on all stored ratings and save it."""
    return write_model(store, factorization.train(store.read(tables.RATINGS), settings))


def retrain_model(
    store: Store, settings: ModelSettings = PRODUCTION_MODEL
) -> FactorModel:
    """Train a model on the stored ratings, warm-starting from the stored product factors, and save it."""
    ratings = store.read(tables.RATINGS)
    initial_factors = store.read(tables.PRODUCT_FACTORS)
    return write_model(
        store, factorization.continue_training(ratings, initial_factors, settings)
    )


def fold_in_users(store: Store, reg: float = PRODUCTION_MODEL.reg) -> DataFrame:
    """Append and return factors for users who have ratings but are missing from the stored model."""
    return _fold_in(store, factorization.USER, tables.USER_FACTORS, reg)


def fold_in_products(store: Store, reg: float = PRODUCTION_MODEL.reg) -> DataFrame:
    """Append and return factors for products that have ratings but are missing from the stored model."""
    return _fold_in(store, factorization.PRODUCT, tables.PRODUCT_FACTORS, reg)


def publish_user_lists(
    store: Store, limit: int = LIST_LENGTH, approximate: bool = False
) -> DataFrame:
    """Overwrite user recommendations with each user's exact or approximate top products from the stored model."""
    search_fn = approximate_top_product_lists if approximate else top_product_lists
    return store.replace(tables.USER_RECS, search_fn(read_model(store), limit))


def publish_unrated_lists(store: Store, limit: int = LIST_LENGTH) -> DataFrame:
    """Overwrite the table of each user's top products, excluding those they have already rated."""
    recs = top_product_lists(
        read_model(store), limit, exclude=store.read(tables.RATINGS)
    )
    return store.replace(tables.UNRATED_RECS, recs)


def publish_similar_products(
    store: Store, threshold: float = SIMILARITY_THRESHOLD, approximate: bool = False
) -> DataFrame:
    """Overwrite the similar-product lists using exact or approximate neighbour search on the stored product factors."""
    search_fn = (
        approximate_similar_product_lists if approximate else similar_product_lists
    )
    return store.replace(
        tables.PRODUCT_RECS, search_fn(store.read(tables.PRODUCT_FACTORS), threshold)
    )


def rebuild_recommendations(
    store: Store, settings: ModelSettings = PRODUCTION_MODEL, approximate: bool = False
) -> None:
    """Train a model on all ratings and atomically publish its factors, user recommendations and similar products.

    Exact similar-product lists are stored ``with_vectors`` to avoid a join when reading lists and vectors together.
    """
    model = factorization.train(store.read(tables.RATINGS), settings)
    if approximate:
        user_recs = approximate_top_product_lists(model)
        product_recs_output = tables.PRODUCT_RECS, approximate_similar_product_lists(
            model.products
        )
    else:
        user_recs = top_product_lists(model)
        product_recs_output = tables.PRODUCT_RECS, similar_product_lists(
            model.products, with_vectors=True
        )
    write_model(store, model, (tables.USER_RECS, user_recs), product_recs_output)


def publish_new_products(store: Store, reg: float = PRODUCTION_MODEL.reg) -> DataFrame:
    """Fold in rated products missing from the model, update recommendations incrementally and return the new factors.

    The lists match a full rebuild, but existing pairs are not rescored and only changed lists are
    written. Factors and lists are committed together, so the job is idempotent.
    """
    user_factors, product_factors, user_recs, product_recs = store.read_all(
        tables.USER_FACTORS,
        tables.PRODUCT_FACTORS,
        tables.USER_RECS,
        tables.PRODUCT_RECS,
    )
    new_factors = factorization.fold_in(
        _read_all_ratings(store),
        FactorModel(user_factors, product_factors),
        factorization.PRODUCT,
        reg,
    )
    if not new_factors.isEmpty():
        store.add_all(
            (tables.PRODUCT_FACTORS, new_factors),
            (
                tables.USER_RECS,
                compute_list_updates(
                    user_recs,
                    top_product_lists(FactorModel(user_factors, new_factors)),
                    LIST_LENGTH,
                ),
            ),
            (
                tables.PRODUCT_RECS,
                lists_with_new_products(product_recs, product_factors, new_factors),
            ),
        )
    return new_factors


def publish_co_rated_products(store: Store, limit: int = LIST_LENGTH) -> DataFrame:
    """Overwrite the lists of products rated by the same users, and return the scored product pairs."""
    pairs = materialize(co_rated_products(store.read(tables.RATINGS), limit))
    recs = nest_recs(
        pairs.selectExpr("product_id AS owner_id", "other_id AS product_id", "score"),
        ["owner_id"],
    )
    store.replace(tables.CO_RATED_RECS, recs.toDF("product_id", "recs"))
    return pairs


def rebuild_from_files(
    store: Store,
    products_path: str,
    ratings_path: str,
    settings: ModelSettings = PRODUCTION_MODEL,
    time_zone: str = "UTC",
    approximate: bool = False,
) -> None:
    """Load the files, then rebuild statistics and recommendations from the loaded tables.

    Every stage overwrites whole tables, so an interrupted job is safe to rerun.
    """
    load_files(store, products_path, ratings_path)
    rebuild_statistics(store, time_zone)
    rebuild_recommendations(store, settings, approximate)


def tune_model(
    store: Store,
    ranks: Sequence[int] = TUNING_RANKS,
    regs: Sequence[float] = TUNING_REGS,
    settings: ModelSettings = PRODUCTION_MODEL,
) -> DataFrame:
    """Grid-search rank and regularization on the stored ratings, and save the error for each combination."""
    return store.replace(
        tables.TUNING_RESULTS,
        tuning.search_grid(store.read(tables.RATINGS), ranks, regs, settings),
    )


def publish_tuned_lists(
    store: Store,
    regs: Sequence[float] = TUNING_REGS,
    settings: ModelSettings = PRODUCTION_MODEL,
) -> DataFrame:
    """Select the regularization by held-out error, retrain on all ratings and publish user recommendations."""
    best_result = (
        tune_model(store, [settings.rank], regs, settings).filter("is_best").first()
    )
    model = factorization.train(
        store.read(tables.RATINGS), replace(settings, reg=best_result.reg)
    )
    write_model(store, model, (tables.USER_RECS, top_product_lists(model)))
    return store.read(tables.USER_RECS)


def _read_all_ratings(store: Store) -> DataFrame:
    return store.read(tables.RATINGS).union(
        tables.RATINGS.conform(store.read_or_empty(tables.RATING_EVENTS))
    )


def _fold_in(store: Store, side: str, table: tables.Table, reg: float) -> DataFrame:
    new_factors = factorization.fold_in(
        _read_all_ratings(store), read_model(store), side, reg
    )
    store.append(table, new_factors)
    return new_factors
