"""Mix a corpus's sources to target word proportions using weighted sampling without replacement.

Each source is first repeated for as many full epochs as fit in its target. Each document then draws
an exponential sampling key divided by its quality, and the documents with the lowest keys fill the
remainder. This favours high quality without excluding any document (Efraimidis and Spirakis, 2006).
Only sizes and keys are sorted, and a large source is sorted across many tasks. The result is one
cutoff key per source, so the text does not need to be shuffled.

Implemented entirely with built-in DataFrame functions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.expressions import (
    let,
    hash_to_uniform,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    extract_words,
)
from shelfwise.llm.quality import SYMBOL_PATTERN
from shelfwise.operators.skew import (
    broadcast_if_small,
    lookup_join,
    add_row_numbers,
    add_running_total,
)
from shelfwise.runtime import materialize
from shelfwise.settings import SEED

MIN_QUALITY = 1e-6

# Takes a DataFrame with one row per source and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name. Null and unlisted sources get ``default_weight``."""
    weight_cases = (
        F.when(F.col("source") == name, float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*weight_cases, F.lit(float(default_weight)))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(sources, [], [F.asc_nulls_last("source")])
        index = ((F.col("pos") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns,
            F.lit([float(weight) for weight in weights])[index].alias("weight")
        )

    return assign_weights


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add ``size`` (word count) and ``quality``, a score of at most 1 that penalizes repetition and symbols."""

    def build_metrics(words: Column) -> Column:
        diversity = F.log(F.size(F.array_distinct(words)) + 2) / F.log(
            F.size(words) + 2
        )
        symbol_ratio = F.regexp_count(sanitized_text(), F.lit(SYMBOL_PATTERN)) / (
            F.size(words) + 1
        )
        return F.struct(
            F.size(words).cast("bigint").alias("size"),
            ((diversity / (1 + symbol_ratio)) ** 2).alias("quality"),
        )

    return with_struct_fields(docs, let(extract_words(sanitized_text()), build_metrics))


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Add source_size, target, copies and taken (copies * size), overwriting existing columns with these names.

    ``docs`` has doc_id, source, size and quality. The budget, ``budget_fraction`` of the total size, is split by weight.
    Each target is capped at ``max_epochs`` times its source's size; the excess is redistributed by weight.
    Documents are sampled whole, so a source misses its target by at most half a document.

    A null source is treated as its own source. A null or negative size counts as 0, and a null, NaN or
    non-positive quality as ``MIN_QUALITY``. Duplicate rows get the same sampling key, and rows with equal keys
    are sampled together as one document. The result doesn't depend on partitioning or row order.
    """
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    quality = F.greatest(
        F.nanvl(F.col("quality").cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
    )
    sampling_key = -F.log(hash_to_uniform("doc_id", size, seed=seed)) / quality

    sizes_by_key = materialize(
        docs.groupBy("source", sampling_key.alias("key")).agg(F.sum(size).alias("size"))
    )
    sources = materialize(
        weighting(
            sizes_by_key.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
    )
    targets = sources.withColumn(
        "target", _capped_target(sources, budget_fraction, max_epochs)
    )
    quota_name = unique_column_name(docs, "quota")
    quotas = broadcast_if_small(
        _compute_quotas(sizes_by_key, targets).select(F.struct("*").alias(quota_name))
    )
    quota = F.col(quota_name)

    copies = quota["epochs"] + F.when(sampling_key <= quota["cutoff"], 1).otherwise(0)
    new_columns = {
        "source_size": quota["source_size"],
        "target": quota["target"],
        "copies": copies,
        "taken": copies * size,
    }
    return (
        docs.join(quotas, F.col("source").eqNullSafe(quota["source"]))
        .withColumns(new_columns)
        .drop(quota_name)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    return mixed_docs.filter("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(0, copies - 1))")
    )


def _capped_target(
    sources: DataFrame, budget_fraction: float, max_epochs: int
) -> Column:
    """Compute targets by water-filling: increase the words per unit weight until uncapped sources absorb the excess."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.greatest("weight", F.lit(0.0))
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        remaining_budget = F.sum("source_size") * float(budget_fraction) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            return F.least(weight * rate, cap)
        rate = next_rate


def _compute_quotas(sizes_by_key: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's size, target, number of full epochs, and the highest key sampled for an extra copy."""
    join_key = F.struct("source").alias(
        "boxed_source"
    )  # Wrap in a struct to make the join null-safe.
    epochs = targets.withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = epochs.select(
        join_key, F.expr("target - epochs * source_size AS remainder")
    )
    running_totals = add_running_total(
        sizes_by_key, ["source"], ["key"], "size"
    ).select(join_key, "key", "size", "running_total")
    cutoffs = (
        lookup_join(running_totals, remainders, "boxed_source")
        .filter("running_total - size / 2 < remainder")
        .groupBy("boxed_source")
        .agg(F.max("key").alias("cutoff"))
    )
    quotas = epochs.select("*", join_key).join(cutoffs, "boxed_source", "left")
    return quotas.select("source", "source_size", "target", "epochs", "cutoff")
