"""Graph operations on similar-product lists, modelled as directed edges (product_id, other_id, sim)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.lists import SCORE_PRECISION_FACTOR, score_sort_keys
from shelfwise.functions.ratings import is_positive_rating
from shelfwise.operators.cleaning import filter_valid_ratings
from shelfwise.operators.components import connected_components
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.skew import lookup_join, repartition_by_keys
from shelfwise.runtime import materialize
from shelfwise.settings import CANDIDATE_COUNT, SIMILARITY_THRESHOLD

EDGE_KEYS = ["product_id", "other_id"]

# Target number of raters per shard when joining a product's raters to its edges.
RATERS_PER_SHARD = 2_000


def recs_to_edges(product_recs: DataFrame) -> DataFrame:
    """Explode lists into edges: product_id, other_id, the 1-based list position ``pos``, and ``sim``."""
    entries = product_recs.select("product_id", F.posexplode("recs"))
    return entries.selectExpr(
        "product_id", "col.product_id AS other_id", "pos + 1 AS pos", "col.score AS sim"
    )


def with_reverse_sims(edges: DataFrame) -> DataFrame:
    """Add ``reverse_sim``, the similarity of the reverse edge, or 0 if there is none."""
    reverse_edges = edges.selectExpr(
        "other_id AS product_id", "product_id AS other_id", "sim AS reverse_sim"
    )
    return edges.join(reverse_edges, EDGE_KEYS, "left").fillna({"reverse_sim": 0.0})


def diff_neighbour_lists(old_recs: DataFrame, new_recs: DataFrame) -> DataFrame:
    """Count kept, added and dropped neighbours per product, with the largest score change among those kept."""
    old_edges = recs_to_edges(old_recs).selectExpr(*EDGE_KEYS, "sim AS old_sim")
    new_edges = recs_to_edges(new_recs).selectExpr(*EDGE_KEYS, "sim AS new_sim")
    max_shift = F.expr("max(abs(new_sim - old_sim))")
    return (
        old_edges.join(new_edges, EDGE_KEYS, "full")
        .groupBy("product_id")
        .agg(
            F.expr("count(old_sim, new_sim) AS kept_count"),
            F.expr("count_if(old_sim IS NULL) AS added_count"),
            F.expr("count_if(new_sim IS NULL) AS dropped_count"),
            F.when(max_shift < 1 / SCORE_PRECISION_FACTOR, 0.0)
            .otherwise(max_shift)
            .alias("max_shift"),
        )
    )


def find_two_hop_neighbours(
    product_recs: DataFrame,
    limit: int = CANDIDATE_COUNT,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return two-hop neighbours (product_id, pos, other_id, score) to pad short lists up to ``limit`` entries.

    Only edges above ``threshold`` are used. A path's score is the product of its two edge similarities.
    """
    filtered_recs = product_recs.withColumn(
        "recs", F.filter("recs", lambda entry: entry["score"] > threshold)
    )
    first_hops = (
        filtered_recs.filter(f"size(recs) < {limit}")
        .withColumn("known", F.array_append("recs.product_id", F.col("product_id")))
        .selectExpr("product_id", "known", "inline(recs) AS (via_id, first_sim)")
    )

    # A list with d edges needs limit - d additions and excludes at most d of a neighbour's edges, so only a
    # neighbour's top ``limit`` edges are needed. Also keep edges that could tie with those after rounding.
    top_edges = (
        filtered_recs.withColumn(
            "last_needed",
            F.expr(f"coalesce(get(sort_array(recs.score, false), {limit - 1}), 0)"),
        )
        .selectExpr(
            "product_id AS via_id", "last_needed", "inline(recs) AS (other_id, sim)"
        )
        .filter(f"(last_needed - sim) * {threshold}D <= {2 / SCORE_PRECISION_FACTOR}D")
    )
    second_hops = top_n_per_group(
        top_edges, ["via_id", "sim"], ["other_id"], limit
    ).select("via_id", "other_id", "sim")

    candidates = (
        lookup_join(first_hops, second_hops, "via_id")
        .filter("NOT array_contains(known, other_id)")
        .groupBy(*EDGE_KEYS)
        .agg(
            F.expr("max(first_sim * sim) AS score"),
            F.expr(f"{limit} + 1 - max(size(known)) AS room"),
        )
    )
    ranked = top_n_per_group(
        candidates, ["product_id"], score_sort_keys(item="other_id"), limit
    )
    return ranked.filter("pos <= room").select("product_id", "pos", "other_id", "score")


def co_rating_support(
    edges: DataFrame, ratings: DataFrame, shard_size: int = RATERS_PER_SHARD
) -> DataFrame:
    """For each edge, count users who rated and who liked both products, and compute the rater-set cosine similarity.

    Each product pair is counted once, by joining the smaller rater set to the larger one. This avoids
    generating all pairs of each user's ratings. Raters of popular products are sharded to mitigate
    join skew.
    """
    by_pair = filter_valid_ratings(ratings).groupBy("product_id", "user_id")
    raters = materialize(by_pair.agg(F.bool_or(is_positive_rating()).alias("likes")))
    rater_counts = materialize(
        raters.groupBy("product_id").agg(F.count("*").alias("raters"))
    )

    edge_stats = lookup_join(
        edges.select(*EDGE_KEYS, "sim"), rater_counts, "product_id", "left"
    )
    edge_stats = lookup_join(
        edge_stats, rater_counts.toDF("other_id", "other_raters"), "other_id", "left"
    )
    is_smaller = (
        "raters < other_raters OR (raters = other_raters AND product_id < other_id)"
    )
    edge_stats = materialize(
        edge_stats.selectExpr(
            "*",
            f"if({is_smaller}, product_id, other_id) AS small_id",
            f"if({is_smaller}, other_id, product_id) AS big_id",
        )
    )

    shard_keys = ["small_id", "shard"]
    replicated_pairs = (
        edge_stats.filter("raters IS NOT NULL AND other_raters IS NOT NULL")
        .selectExpr(
            "small_id",
            "big_id",
            f"ceil(least(raters, other_raters) / {shard_size}) AS shards",
        )
        .distinct()
        .selectExpr("small_id", "big_id", "explode(sequence(0, shards - 1)) AS shard")
    )
    sharded_raters = lookup_join(raters, rater_counts, "product_id").selectExpr(
        "product_id AS small_id",
        f"pmod(xxhash64(user_id), ceil(raters / {shard_size})) AS shard",
        "user_id",
        "likes",
    )
    candidate_raters = repartition_by_keys(sharded_raters, *shard_keys).join(
        replicated_pairs, shard_keys
    )
    overlap = (
        lookup_join(
            candidate_raters,
            raters.toDF("big_id", "user_id", "likes_big"),
            ["big_id", "user_id"],
        )
        .groupBy("small_id", "big_id")
        .agg(
            F.expr("count(*) AS common_raters"),
            F.expr("count_if(likes AND likes_big) AS common_likers"),
        )
    )
    support = edge_stats.join(overlap, ["small_id", "big_id"], "left").fillna(
        0, ["common_raters", "common_likers"]
    )
    cosine_expr = "common_raters / sqrt(double(raters) * other_raters) AS rater_cosine"
    return support.selectExpr(
        *EDGE_KEYS, "sim", "common_raters", "common_likers", cosine_expr
    )


def find_similarity_components(
    product_recs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Label each product with its connected component's minimum id and size, using edges above ``threshold``."""
    edges = recs_to_edges(product_recs)
    products = (
        product_recs.select("product_id").union(edges.select("other_id")).distinct()
    )
    components = connected_components(
        edges.filter(f"sim > {threshold}D").select(*EDGE_KEYS)
    )
    members = materialize(
        products.join(
            components.withColumnRenamed("node", "product_id"), "product_id", "left"
        ).selectExpr("product_id", "coalesce(component, product_id) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, "component").drop("component")
