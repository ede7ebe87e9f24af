"""Quality rules with cutoffs calibrated to bound the false rejection rate.

A rule rejects a document if one signal, such as symbols per word, exceeds a cutoff. The cutoffs are
chosen per stratum on a labelled holdout. Its n good documents divide the signal space into n + 1
statistically equivalent blocks (Tukey, 1947), and R cutoffs that each reject at most k documents exclude
at most R(k + 1) blocks. The probability that the rules together reject more than a fraction ``risk`` of all
good documents is therefore at most P[Bin(n, risk) < R(k + 1)]. This bound holds simultaneously for all rules
and candidate cutoffs, and a Bonferroni correction extends it to all strata. Among the cutoffs that satisfy
it, those with the fewest errors are used, so a stricter cutoff is chosen only if it reduces errors.

Implemented entirely with built-in DataFrame functions.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.expressions import (
    WORD_PATTERN,
    let,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    extract_words,
)
from shelfwise.operators.skew import KeySet, broadcast_if_small, lookup_join
from shelfwise.runtime import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"

# Thresholds for the base rules, which need no labels.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Signals used by the calibrated rules. Higher is worse.
SIGNALS = {
    "symbols": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "capitals": "n_capitals / word_chars",
    "long_words": "word_chars / n_words",
    "short_words": "n_words / word_chars",
}

# The candidate cutoffs are 2 ** (step / STEPS_PER_DOUBLING), from about 0.001 to 1000.
STEPS_PER_DOUBLING = 8
MAX_CUTOFF_STEP = 10 * STEPS_PER_DOUBLING


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the quality metrics and ``base_failed``, overwriting existing columns with these names.

    The metrics are n_words, word_chars (code points in words), n_symbols, n_capitals, n_lines (lines with a word),
    n_dup_lines (duplicates of an earlier line) and n_repeat_words (words in a trigram that occurs more than
    once). Null or empty text gets 0 for every metric and fails the base rules.
    """
    text = sanitized_text()

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_metrics(words, lines)),
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_struct_fields(docs, metrics).withColumn(
        "base_failed", F.expr(failure_condition)
    )


def calibrate_cutoffs(
    doc_metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return calibrated cutoffs as (pooled, stratum, holdout_size, cutoffs), with one ``cutoffs`` field per signal.

    With probability ``confidence``, simultaneously across all returned strata, the cutoffs reject at most a fraction
    ``risk`` of the good documents that pass the base rules. Null is treated as its own stratum, and the ``pooled``
    row treats all documents as one stratum. Strata with too few good labels for the guarantee are omitted,
    and a rule that wouldn't reduce the error count has a null cutoff.

    ``labels`` has doc_id and quality, which is 1 for good and 0 for bad. Null ids and labels are ignored.
    Rows are deduplicated by id, taking the worst value of each signal; a document is good if any of its labels is 1.
    """
    holdout = _holdout_histogram(doc_metrics, labels, stratum)
    group_cols = ["pooled", "stratum"]
    holdout_sizes = materialize(
        holdout.groupBy(*group_cols).agg(
            F.expr(f"sum(good) div {len(SIGNALS)} AS holdout_size")
        )
    )
    max_blocks = _binomial_tolerance_rank(
        F.col("holdout_size"), risk, (1 - confidence) / max(holdout_sizes.count(), 1)
    )
    block_limits = holdout_sizes.select(
        F.struct(*group_cols).alias("group"), "holdout_size", max_blocks.alias("blocks")
    )
    rule_window = Window.partitionBy(*group_cols, "rule")
    higher_steps_window = rule_window.orderBy("step").rowsBetween(
        1, Window.unboundedFollowing
    )

    # Each row represents all cutoffs from its step up to the next step observed in the holdout.
    candidates = holdout.select(
        F.struct(*group_cols).alias("group"),
        "rule",
        "step",
        F.lead("step").over(rule_window.orderBy("step")).alias("next_step"),
        F.coalesce(F.sum("good").over(higher_steps_window), F.lit(0)).alias(
            "good_rejected"
        ),
        F.coalesce(F.sum("bad").over(higher_steps_window), F.lit(0)).alias(
            "bad_rejected"
        ),
    )
    valid_candidates = candidates.join(block_limits, "group").filter(
        f"(good_rejected + 1) * {len(SIGNALS)} <= blocks"
    )

    midpoint_expr = f"pow(2, (step + next_step - 1) / {2 * STEPS_PER_DOUBLING})"
    best_cutoffs = valid_candidates.groupBy(
        "group.pooled", "group.stratum", "holdout_size", "rule"
    ).agg(
        F.expr(
            f"max_by({midpoint_expr}, (bad_rejected - good_rejected, step)) AS cutoff"
        )
    )
    cutoff_fields = (
        F.max(F.when(F.col("rule") == name, F.col("cutoff"))).alias(name)
        for name in SIGNALS
    )
    return best_cutoffs.groupBy(*group_cols, "holdout_size").agg(
        F.struct(*cutoff_fields).alias("cutoffs")
    )


def apply_cutoffs(
    doc_metrics: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``failed_rules``, ``guarantee`` and ``kept``, overwriting existing columns with these names.

    A signal equal to its cutoff passes. A stratum without its own cutoffs falls back to the pooled ones, whose bound
    holds only over all strata combined; omit the pooled row from ``cutoffs`` to disable this fallback. ``guarantee``
    records which cutoffs were used: 'stratum', 'pooled', or null if there were none and only the base rules applied.
    """
    cutoffs = broadcast_if_small(cutoffs)
    pooled = cutoffs.filter("pooled").select("cutoffs.*").first()
    cutoffs_name = unique_column_name(doc_metrics, "own_cutoffs")
    stratum_cutoffs = cutoffs.filter("NOT pooled").select(
        F.struct("stratum", "cutoffs").alias(cutoffs_name)
    )
    has_stratum_cutoffs = F.col(cutoffs_name).isNotNull()

    def evaluate_rule(name: str) -> Column:
        cutoff = F.when(
            has_stratum_cutoffs, F.col(cutoffs_name)["cutoffs"][name]
        ).otherwise(pooled and pooled[name])
        return F.when(F.expr(f"if(base_failed, NULL, {SIGNALS[name]})") > cutoff, name)

    return (
        doc_metrics.join(
            stratum_cutoffs,
            F.col(stratum).eqNullSafe(F.col(cutoffs_name)["stratum"]),
            "left",
        )
        .withColumn(
            "failed_rules", F.array_compact(F.array(*map(evaluate_rule, SIGNALS)))
        )
        .withColumn(
            "guarantee",
            F.when(has_stratum_cutoffs, "stratum").otherwise(pooled and "pooled"),
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop(cutoffs_name)
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate on the labelled documents, then run ``with_quality_metrics`` and ``apply_cutoffs`` on every row."""
    labelled_docs = KeySet(labels, "doc_id").restrict(
        docs.select("doc_id", "text", stratum)
    )
    return apply_cutoffs(
        with_quality_metrics(docs),
        calibrate_cutoffs(
            with_quality_metrics(labelled_docs), labels, stratum, risk, confidence
        ),
        stratum,
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_trigrams) - 1),
            lambda i: sorted_trigrams[i].key == sorted_trigrams[i - 1].key,
        )
        starts = F.flatten(
            F.transform(
                duplicate_indices,
                lambda i: F.array(
                    sorted_trigrams[i - 1].start, sorted_trigrams[i].start
                ),
            )
        )
        word_indices = F.transform(
            F.array_distinct(starts), lambda start: F.array(start, start + 1, start + 2)
        )
        return F.size(F.array_distinct(F.flatten(word_indices)))

    def count_repeated_words(trigrams: Column) -> Column:
        indexed_trigrams = F.transform(
            trigrams,
            lambda key, start: F.struct(key.alias("key"), start.alias("start")),
        )
        has_duplicates = F.size(F.array_distinct(trigrams)) < F.size(trigrams)
        return F.when(
            has_duplicates, let(F.sort_array(indexed_trigrams), count_covered_words)
        ).otherwise(0)

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(
        F.transform(
            first_words,
            lambda word, i: F.concat_ws(" ", word, words[i + 1], words[i + 2]),
        ),
        count_repeated_words,
    )


def _holdout_histogram(
    doc_metrics: DataFrame, labels: DataFrame, stratum: str
) -> DataFrame:
    """Count the good and bad labelled documents by stratum, rule and the lowest candidate cutoff that they pass."""
    deduplicated_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    signals = (
        doc_metrics.filter("NOT base_failed")
        .groupBy("doc_id")
        .agg(
            F.min(stratum).alias("stratum"),
            *(F.expr(f"max({signal}) AS {name}") for name, signal in SIGNALS.items()),
        )
    )
    step_expr = f"least(greatest(ceil(log2(signal) * {STEPS_PER_DOUBLING}), {-MAX_CUTOFF_STEP}), {MAX_CUTOFF_STEP + 1}) AS step"
    return materialize(
        lookup_join(signals, deduplicated_labels, "doc_id")
        .unpivot(["stratum", "quality"], list(SIGNALS), "rule", "signal")
        .selectExpr("*", "explode(array(false, true)) AS pooled")
        .groupBy(
            "pooled",
            F.expr("if(pooled, NULL, stratum) AS stratum"),
            "rule",
            F.expr(step_expr),
        )
        .agg(
            F.expr("count_if(quality = 1) AS good"),
            F.expr("count_if(quality = 0) AS bad"),
        )
    )


def _binomial_tolerance_rank(trials: Column, risk: float, alpha: float) -> Column:
    """Return the largest m with P[Bin(trials, risk) < m] <= alpha, using the exact binomial CDF in log space."""
    if not (0 < risk < 1 and 0 < alpha < 0.5):
        raise ValueError(
            "risk must lie between 0 and 1, and confidence between 0.5 and 1."
        )

    def build_state(log_term: Column, log_sum: Column, blocks: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), log_sum.alias("log_sum"), blocks.alias("blocks")
        )

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc.log_term + F.log(
            (trials - count + 1) / count * (risk / (1 - risk))
        )
        log_sum = log_term + F.log1p(F.exp(acc.log_sum - log_term))
        return build_state(
            log_term, log_sum, acc.blocks + (acc.log_sum <= math.log(alpha)).cast("int")
        )

    log_prob_zero = trials * math.log1p(-risk)
    counts = F.sequence(F.lit(1), F.greatest(F.ceil(trials * risk), F.lit(1)))
    return F.aggregate(
        counts, build_state(log_prob_zero, log_prob_zero, F.lit(0)), add_term
    ).blocks
