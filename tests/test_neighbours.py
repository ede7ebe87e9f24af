"""Tests for similarity graph and tag set operators on worst-case inputs."""

import random
from fractions import Fraction

import pytest

from shelfwise.operators import tag_similarity
from shelfwise.operators.catalog import summarize_tags
from shelfwise.operators.components import connected_components
from shelfwise.operators.tag_similarity import find_tag_neighbours
from shelfwise.plans.sql import load_statements
from shelfwise.sources.tables import PRODUCT_RECS, PRODUCTS, RATINGS
from tests.support import (
    assert_matches_sql,
    executed_plan,
    make_df,
    collect_sorted_rows,
)

STATEMENTS = load_statements()


@pytest.mark.parametrize("links_per_task", [0, 40, 1_000])
def test_connected_components_of_chain_and_star_graphs(spark, links_per_task):
    chain = [(node, node + 1) for node in range(300)]
    star = [(-1, -leaf) for leaf in range(2, 200)]
    components = dict(
        collect_sorted_rows(
            connected_components(
                make_df(spark, "a bigint, b bigint", chain + star), links_per_task
            )
        )
    )
    assert components == dict.fromkeys(range(301), 0) | dict.fromkeys(
        range(-199, 0), -199
    )


@pytest.mark.parametrize("many_tags", [1, 7])
def test_tag_statistics_match_sql_with_bulk_rater_counting(spark, odd, many_tags):
    summary = summarize_tags(
        RATINGS.read(spark, odd), PRODUCTS.read(spark, odd), many_tags
    )
    assert_matches_sql(summary, STATEMENTS["tag_statistics"], odd)


def test_tag_neighbours_exclude_pairs_sharing_three_of_five_tags(spark):
    tags_by_product = {1: "abcde", 2: "abcfg", 3: "abch"}
    tags = make_df(
        spark,
        "product_id bigint, tag string",
        [
            (item, tag)
            for item, item_tags in tags_by_product.items()
            for tag in item_tags
        ],
    )
    assert [row[:2] for row in collect_sorted_rows(find_tag_neighbours(tags))] == [
        (1, 3),
        (2, 3),
        (3, 1),
        (3, 2),
    ]


def test_tag_set_matches_are_unique_and_candidate_pairs_are_not_shuffled(spark):
    tag_sets = spark.range(30).selectExpr(
        "array(100 + id, 1L, 2L, 3L, 4L) AS tokens", "id AS set_id", "1L AS holders"
    )
    matches = tag_similarity._find_similar_sets(
        tag_sets, Fraction(3, 5), shard_size=7
    ).select("set_id", "other_set_id")
    assert collect_sorted_rows(matches) == [
        (set_id, other_set_id) for set_id in range(30) for other_set_id in range(30)
    ]
    assert (
        "Exchange"
        not in executed_plan(matches).partition("Generate explode(other_members")[0]
    )
