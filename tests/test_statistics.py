"""Tests for time zone handling and for sketch-based statistics against exact counts."""

from collections import Counter
from math import ceil, floor

import numpy as np
import pytest
from shelfwise.operators import leaders
from shelfwise.plans.registry import QUERIES
from shelfwise.sources import tables
from tests.support import make_df, collect_sorted_rows, run_sql

RATINGS = [
    (1, 10, 5.0, 1704067200),
    (2, 10, 3.0, 1706720400),
    (2, 10, 4.0, 1706745600),
    (1, 11, 2.0, 1706745600),
]


@pytest.mark.parametrize("extracts", ["sample", "odd", "empty"])
def test_approx_rater_counts_are_within_tolerance(spark, request, extracts):
    data_dir = request.getfixturevalue(extracts)
    exact_sql = """
        SELECT product_id, yearmonth, count(*) AS ratings, count(DISTINCT user_id) AS raters
        FROM (
            SELECT *, unnest([0, strftime(make_timestamp(rated_at * 1000000), '%Y%m')::INT]) AS yearmonth FROM ratings
            WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rated_at BETWEEN 0 AND 9999999999
        ) GROUP BY ALL"""
    estimates = collect_sorted_rows(QUERIES["approx_monthly_raters"](spark, data_dir))
    for (*actual, estimate), (*expected, exact_count) in zip(
        estimates, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert (
            actual == expected
            and estimate >= 1
            and abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
        )


def test_popularity_sketch_respects_capacity_and_error_bound(spark):
    rng, capacity, counters, exact_counts = np.random.default_rng(1), 25, [], Counter()
    for step in range(6):
        batch = ((rng.zipf(1.4, 400) + 40 * (step // 2)) % 300).tolist()
        exact_counts.update(batch)
        sketch = make_df(spark, tables.POPULARITY_SKETCH, counters)
        counters = collect_sorted_rows(
            leaders.update_sketch(
                sketch, make_df(spark, "product_id bigint", zip(batch)), capacity
            )
        )
        max_error = exact_counts.total() / capacity
        assert len(counters) == capacity
        assert all(
            lower <= exact_counts[item] <= upper <= lower + max_error
            for item, lower, upper in counters
        )
        assert {item for item, count in exact_counts.items() if count > max_error} <= {
            row[0] for row in counters
        }
