"""Size-limited stratified sampling of whole labelled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.expressions import hash_to_uniform, sanitized_text
from shelfwise.operators.skew import lookup_join
from shelfwise.runtime import materialize

MAX_LABELS = 512
MAX_TEXT_BYTES = 8 << 20

# Per-row overhead added to the text size, so that the byte limit also bounds the row count.
ROW_BYTES = 100


def stratified_sample(
    docs: DataFrame, labels: DataFrame, bytes_per_label: int, seed: int
) -> pa.Table:
    """Return a random sample (text, label, weight) of at most ``bytes_per_label`` per label, or all rows if they fit.

    ``labels`` has columns doc_id and label. Null ids, null labels and ids with conflicting labels are ignored. If none
    of a label's texts fits, its shortest is used, up to ``MAX_TEXT_BYTES``. ``weight`` is the number of labelled
    documents each sampled one represents. The rows and their order depend on the seed, but not on partitioning.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.expr("if(min(label) = max(label), min(label), NULL) AS label"))
        .dropna()
    )
    costs = docs.groupBy("doc_id").agg(
        F.sum(F.octet_length(sanitized_text()) + ROW_BYTES).alias("cost")
    )
    level = F.when(
        F.col("cost") <= bytes_per_label,
        F.floor(8 * F.log2(hash_to_uniform("doc_id", seed=seed))),
    )
    candidates = lookup_join(
        costs.filter(F.col("cost") <= max(bytes_per_label, MAX_TEXT_BYTES)),
        valid_labels,
        "doc_id",
    )
    candidates = materialize(
        candidates.select("doc_id", "label", "cost", level.otherwise(0).alias("level"))
    )

    # Each label has at most about 400 sampling levels. Include them in ascending order while they fit the byte budget.
    cutoffs = materialize(
        candidates.groupBy("label", "level")
        .agg(
            F.sum("cost").alias("cost"),
            F.count("*").alias("ids"),
            F.expr("min((cost, doc_id)) AS shortest"),
        )
        .withColumn(
            "fits",
            F.sum("cost").over(Window.partitionBy("label").orderBy("level"))
            <= bytes_per_label,
        )
        .groupBy("label")
        .agg(
            F.expr("max(level) FILTER (WHERE fits) AS last_level"),
            F.expr("min(shortest).doc_id AS shortest_id"),
            F.expr("sum(ids) / greatest(sum(ids) FILTER (WHERE fits), 1) AS weight"),
        )
    )
    if cutoffs.count() > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} different labels.")
    selected = candidates.join(F.broadcast(cutoffs), "label").filter(
        "coalesce(level <= last_level, doc_id = shortest_id)"
    )
    sample = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(selected), "doc_id"
    )
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("order")
    return (
        sample.select("text", "label", "weight", sort_key)
        .toArrow()
        .sort_by("order")
        .drop_columns("order")
    )
