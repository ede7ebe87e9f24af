"""Exact cosine similarity join on product tag sets that avoids comparing all products with a frequent tag.

Uses the prefix and positional filters of Bayardo et al. (2007) and Xiao et al. (2008). With each
set sorted by ascending tag frequency, the overlap of two sets is bounded by the shorter of their
suffixes starting at the first shared tag. Frequent tags sort last, where the suffix is too short to
reach the threshold, so they generate almost no candidates. Candidates are verified in the task that
generates them, and only matches are emitted.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.lists import score_sort_keys
from shelfwise.operators.ranking import collect_sorted
from shelfwise.operators.skew import lookup_join, add_row_numbers, repartition_by_keys
from shelfwise.runtime import materialize
from shelfwise.settings import SIMILARITY_THRESHOLD

# Target shard size when comparing sets with the same prefix signature.
SETS_PER_SHARD = 500


def find_tag_neighbours(
    tags: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shard_size: int = SETS_PER_SHARD,
) -> DataFrame:
    """Return all ordered product pairs whose tag cosine similarity exceeds the threshold, using exact arithmetic.

    ``tags`` holds distinct (product_id, tag) pairs. The result has product_id, other_id, ``pos`` (the rank in the
    product's list), shared_tags and score. Identical tag sets are deduplicated before comparison.
    """
    # Encode tags as integers for faster set intersection. Materialize to keep the generated ids stable.
    vocabulary = materialize(
        tags.groupBy("tag").count().withColumn("token", F.monotonically_increasing_id())
    )
    tokens_by_frequency = collect_sorted(
        F.col("token"), [F.col("count"), F.col("token")]
    )
    products = materialize(
        lookup_join(tags, vocabulary, "tag")
        .groupBy("product_id")
        .agg(tokens_by_frequency.alias("tokens"))
    )
    tag_sets = materialize(
        products.groupBy("tokens").agg(
            F.min("product_id").alias("set_id"), F.count("*").alias("holders")
        )
    )

    matches = _find_similar_sets(tag_sets, Fraction(str(threshold)), shard_size)
    set_products = lookup_join(products, tag_sets, "tokens").select(
        "set_id", "holders", "product_id"
    )
    pairs = _expand_group_pairs(matches, set_products, shard_size).filter(
        "product_id <> other_product_id"
    )
    scored_pairs = materialize(
        pairs.selectExpr(
            "product_id", "other_product_id AS other_id", "shared_tags", "score"
        )
    )
    ranked_pairs = add_row_numbers(
        scored_pairs, ["product_id"], score_sort_keys(item="other_id")
    )
    return ranked_pairs.selectExpr(
        "product_id", "other_id", "int(pos) AS pos", "shared_tags", "score"
    )


def _find_similar_sets(
    tag_sets: DataFrame, threshold: Fraction, shard_size: int
) -> DataFrame:
    """Return ordered pairs of similar sets, including self-pairs, with shared_tags and score."""

    def exceeds_threshold(overlap: str, size: str, other_size: str) -> str:
        squared = threshold**2
        return f"{squared.denominator}L * {overlap} * {overlap} > {squared.numerator}L * {size} * {other_size}"

    # `start` is a prefix signature: a possible first shared tag, the set size, and the suffix length from that tag.
    signatures = (
        tag_sets.selectExpr(
            "struct(*) AS member",
            "size(tokens) AS size",
            "posexplode(tokens) AS (place, token)",
        )
        .filter(exceeds_threshold("(size - place)", "size", "(size - place)"))
        .selectExpr("member", "struct(token, size, size - place AS left) AS start")
    )
    signature_counts = materialize(
        signatures.groupBy("start").agg(F.count("*").alias("sets"))
    )
    same_tag = F.expr("start.token = other_start.token AND start <= other_start")
    signature_pairs = signature_counts.join(
        _add_other_prefix(signature_counts), same_tag
    ).filter(
        exceeds_threshold(
            "least(start.left, other_start.left)", "start.size", "other_start.size"
        )
    )
    candidates = _expand_group_pairs(
        signature_pairs,
        lookup_join(signatures, signature_counts, "start").select(
            "start", "sets", "member"
        ),
        shard_size,
    )
    # A pair can appear for several tags, and in both orders if signatures are equal. Deduplicate on the first shared tag.
    verified_pairs = (
        candidates.filter(
            "start <> other_start OR member.set_id <= other_member.set_id"
        )
        .selectExpr(
            "start.token",
            "member.*",
            *(f"other_member.{name} AS other_{name}" for name in tag_sets.columns),
        )
        .withColumn("shared", F.array_intersect("tokens", "other_tokens"))
        .withColumn("shared_tags", F.size("shared"))
        .filter(exceeds_threshold("shared_tags", "size(tokens)", "size(other_tokens)"))
        .filter("get(shared, 0) = token")
    )
    pair_cols = "set_id, holders, other_set_id, other_holders"
    swapped_cols = "other_set_id, other_holders, set_id, holders"
    return verified_pairs.selectExpr(
        f"stack(2, true, {pair_cols}, set_id <> other_set_id, {swapped_cols}) AS (is_new, {pair_cols})",
        "shared_tags",
        "shared_tags / sqrt(double(size(tokens)) * size(other_tokens)) AS score",
    ).filter("is_new")


def _expand_group_pairs(
    group_pairs: DataFrame, members: DataFrame, shard_size: int
) -> DataFrame:
    """Expand group pairs into the cross product of their members, one pair of shards at a time.

    ``members`` has three columns: group key, group size and member. ``group_pairs`` has the first two, both
    with and without the ``other_`` prefix. The result adds the member column in both forms.
    """
    group_col, size_col, member_col = members.columns
    shard_id = F.expr(
        f"pmod(xxhash64({member_col}), ceil({size_col} / {shard_size})) AS shard"
    )
    shards = members.groupBy(group_col, shard_id).agg(
        F.collect_list(member_col).alias("members")
    )
    for prefix, lookup_df in (("", shards), ("other_", _add_other_prefix(shards))):
        shard_ids = F.expr(
            f"explode(sequence(0, ceil({prefix}{size_col} / {shard_size}) - 1))"
        )
        join_keys = [prefix + group_col, prefix + "shard"]
        group_pairs = lookup_join(
            group_pairs.withColumn(prefix + "shard", shard_ids), lookup_df, join_keys
        )
    return (
        repartition_by_keys(
            group_pairs, group_col, "shard", f"other_{group_col}", "other_shard"
        )
        .withColumn(member_col, F.explode("members"))
        .withColumn(f"other_{member_col}", F.explode("other_members"))
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
