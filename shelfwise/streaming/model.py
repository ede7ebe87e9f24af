"""Monitor the stored factor model's error and incrementally update user factors between training runs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwise.jobs.offline import read_model
from shelfwise.jobs.statistics import add_to_totals
from shelfwise.operators.accuracy import daily_error_totals
from shelfwise.operators.cleaning import filter_valid_ratings
from shelfwise.operators.factorization import (
    USER,
    update_normal_equations,
    fit_side,
    solve_normal_equations,
)
from shelfwise.operators.skew import KeySet, lookup_join
from shelfwise.runtime import materialize
from shelfwise.settings import PRODUCTION_MODEL
from shelfwise.sources import tables
from shelfwise.sources.store import Store
from shelfwise.sources.streams import Stream
from shelfwise.streaming.intake import read_events
from shelfwise.streaming.running import StreamRun

# Above this rating count, a user's normal equations need less storage than their rating history.
BUSY_RATINGS = 1_000


def start_error_monitor(source: Stream, store: Store, run: StreamRun) -> StreamingQuery:
    """Maintain daily totals of the stored model's error on incoming ratings, upserting the days that change."""
    model = read_model(store)

    def update_error_totals(batch_df: DataFrame, label: str) -> None:
        add_to_totals(
            store,
            tables.DAILY_ERROR_TOTALS,
            materialize(daily_error_totals(batch_df, model)),
            label,
        )

    return run.each_batch(read_events(store.spark, source), update_error_totals)


def start_user_refits(
    source: Stream, store: Store, run: StreamRun, reg: float = PRODUCTION_MODEL.reg
) -> StreamingQuery:
    """Refit a user's factors on their stored and streamed ratings whenever they rate a product that has factors.

    A heavy user's history is read only once. Their normal equations are then stored and updated with each batch.
    """
    product_factors = store.read(tables.PRODUCT_FACTORS)

    def refit_users(batch_df: DataFrame, label: str) -> None:
        events = store.append(tables.FOLDED_RATINGS, batch_df, label)
        events = materialize(
            lookup_join(
                events, product_factors.select("product_id"), "product_id", "left_semi"
            )
        )
        stored_equations = store.read_or_empty(
            tables.USER_EQUATIONS, KeySet(events, USER)
        )
        uncached_users = KeySet(
            events.select(USER).distinct().join(stored_equations, USER, "left_anti"),
            USER,
        )
        histories = store.read_or_empty(tables.RATINGS, uncached_users).union(
            store.read(tables.FOLDED_RATINGS, uncached_users)
        )
        new_heavy_users = materialize(
            histories.groupBy(USER).count().filter(f"count > {BUSY_RATINGS}")
        )

        user_factors = fit_side(
            lookup_join(histories, new_heavy_users, USER, "left_anti"),
            USER,
            product_factors,
            reg,
        )
        heavy_user_ratings = lookup_join(
            histories, new_heavy_users, USER, "left_semi"
        ).union(lookup_join(events, stored_equations, USER, "left_semi"))
        if not heavy_user_ratings.isEmpty():
            equations = store.upsert(
                tables.USER_EQUATIONS,
                update_normal_equations(
                    stored_equations, heavy_user_ratings, product_factors
                ),
            )
            user_factors = user_factors.union(solve_normal_equations(equations, reg))
        store.upsert(tables.LIVE_USER_FACTORS, user_factors, label)

    # Reset the stored equations: they depend on the product factors, which may have changed since the last run.
    store.replace(tables.USER_EQUATIONS, tables.USER_EQUATIONS.empty(store.spark))
    return run.each_batch(
        filter_valid_ratings(read_events(store.spark, source)), refit_users
    )
