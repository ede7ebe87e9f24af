"""Score documents by their marginal probability under a unigram model of subword pieces (Kudo, 2018).

The pieces come from an existing vocabulary and stay fixed. Its scores are the prior for the piece probabilities,
which expectation maximization (EM) fits to the training word counts. No piece spans two words, so a document's
lattice is a chain of word lattices, and the forward algorithm runs once per distinct word.

A smoothed word unigram score is also computed as a baseline. Counts for the most frequent words are broadcast, up to
a fixed limit. The remaining words are looked up with a join, which therefore has no significant key skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.expressions import sanitized_text
from shelfwise.llm.lattice import Vocabulary
from shelfwise.llm.ragged import to_list_array, parent_indices, segment_sums
from shelfwise.llm.words import split_batches, split_words
from shelfwise.operators.skew import lookup_join, repartition_by_keys
from shelfwise.runtime import broadcast_with_code, stage

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

# Limits on the number and length of broadcast words: under 12 MB including their counts and scores.
MAX_FREQUENT_WORDS = 200_000
FREQUENT_WORD_BYTES = 40

# Prior strength: the total pseudo-count, in pieces, given to the vocabulary's original scores.
PRIOR_PIECES = 10_000

_LOG_10 = math.log(10)


@dataclass(frozen=True)
class LatticeModel:
    """The fitted vocabulary, the (word, count) table of training tokens, and the total and distinct token counts."""

    vocabulary: Vocabulary
    word_counts: DataFrame
    token_total: int
    distinct_tokens: int


def fit_lattice_model(
    docs: DataFrame, vocabulary: Vocabulary, passes: int = 2
) -> LatticeModel:
    """Fit the model on the full ASCII-lowercased ``text`` of every row. Duplicate rows are counted each time.

    If ``passes`` is 0 or ``docs`` is empty, the vocabulary's scores are used unchanged.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = split_words(pc.ascii_lower(chunk["text"]))
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )
            yield pa.record_batch({"word": [END_TOKEN], "count": [len(chunk)]})

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_words, "word string, count bigint"
    )
    word_counts = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    token_total, distinct_tokens = word_counts.agg(F.sum("count"), F.count("*")).first()

    prior = PRIOR_PIECES * np.exp(vocabulary.log_probs)
    for _ in range(passes):
        counts = prior + _expected_piece_counts(word_counts, vocabulary)
        vocabulary = replace(vocabulary, log_probs=np.log(counts / counts.sum()))
    return LatticeModel(vocabulary, word_counts, token_total or 0, distinct_tokens)


def score_documents(
    docs: DataFrame, model: LatticeModel, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, train_tokens, base_score and score for each row, ignoring other columns.

    Tokens are a text's words plus the end-of-text token, so a null or empty text has one. ``score`` is the text's
    log10 probability over all segmentations. ``base_score`` is its log10 probability under a word unigram model with
    add-one smoothing, and n_known counts the tokens seen in training. ``max_frequent_words`` only affects performance.
    """
    partial_scores = _scores_without_rare_counts(docs, model, max_frequent_words)
    partial_scores = stage(
        partial_scores.withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )
    rare_word_totals = (
        lookup_join(
            partial_scores.select("row", F.explode("rare_words").alias("word")),
            model.word_counts,
            "word",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.expr("sum(log10(count + 1)) AS rare_logs"),
        )
    )
    log_denominator = math.log10(model.token_total + model.distinct_tokens + 1)
    return partial_scores.join(rare_word_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("known + coalesce(rare_known, 0) AS n_known"),
        F.lit(model.token_total).cast("bigint").alias("train_tokens"),
        (
            F.expr("logs + coalesce(rare_logs, 0)")
            - F.col("n_tokens") * log_denominator
        ).alias("base_score"),
        "score",
    )


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(vocabulary.log_probs))
        for batch in batches:
            is_word = np.asarray(pc.not_equal(batch["word"], END_TOKEN))
            counts = np.asarray(batch["count"])
            piece_counts += vocabulary.expected_counts(
                batch["word"].filter(is_word), counts[is_word]
            )
            piece_counts[-1] += counts[~is_word].sum()
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partial_counts = repartition_by_keys(word_counts, "word").mapInArrow(
        run_e_step, "piece bigint, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(totals["piece"], totals["uses"], len(vocabulary.log_probs))


def _most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent words, plus the end token. A histogram gives the count cutoff."""
    short_words = word_counts.filter(F.octet_length("word") <= FREQUENT_WORD_BYTES)
    bucket = F.floor(4 * F.log2("count")).alias("level")
    histogram = sorted(
        short_words.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    )
    excluded_buckets = (
        level
        for (level, _), total in zip(histogram, np.cumsum([n for _, n in histogram]))
        if total > limit
    )
    return short_words.filter(
        (bucket > next(excluded_buckets, -1)) | (F.col("word") == END_TOKEN)
    ).toArrow()


def _scores_without_rare_counts(
    docs: DataFrame, model: LatticeModel, max_frequent_words: int
) -> DataFrame:
    """Return each text's lattice score, baseline sums over its frequent tokens, and the ``rare_words`` to look up."""
    vocabulary = model.vocabulary
    frequent_table = _most_frequent_words(model.word_counts, max_frequent_words)
    frequent_words = frequent_table["word"].combine_chunks()
    counts = np.asarray(frequent_table["count"])
    end_count = counts[np.asarray(pc.equal(frequent_words, END_TOKEN))].sum()
    # Append a sentinel entry for rare words, which map to index -1.
    lookups = (
        frequent_words,
        np.append(counts, 0),
        np.append(vocabulary.log_likelihoods(frequent_words), 0.0),
    )
    broadcast_model = broadcast_with_code(docs.sparkSession, (vocabulary, *lookups))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, frequent_words, counts, log_probs = broadcast_model.value
        for chunk in split_batches(batches):
            distinct, codes, offsets = split_words(pc.ascii_lower(chunk["text"]))
            indices = np.asarray(pc.index_in(distinct, frequent_words).fill_null(-1))
            word_log_probs = log_probs[indices]
            is_rare = (indices < 0)[codes]
            word_log_probs[indices < 0] = vocabulary.log_likelihoods(
                distinct.filter(indices < 0)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(offsets) + 1,
                    "known": segment_sums(~is_rare, offsets) + (end_count > 0),
                    "logs": segment_sums(np.log10(counts[indices] + 1)[codes], offsets)
                    + np.log10(end_count + 1),
                    "score": (
                        segment_sums(word_log_probs[codes], offsets)
                        + vocabulary.log_probs[-1]
                    )
                    / _LOG_10,
                    "rare_words": to_list_array(
                        parent_indices(offsets)[is_rare],
                        len(chunk),
                        distinct.take(codes[is_rare]),
                    ),
                }
            )

    schema = "doc_id bigint, n_tokens bigint, known bigint, logs double, score double, rare_words array<string>"
    return docs.select(F.col("doc_id").cast("bigint"), sanitized_text()).mapInArrow(
        score_batches, schema
    )
