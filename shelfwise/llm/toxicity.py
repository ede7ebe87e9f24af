"""A fastText-style toxicity classifier on bags of character n-grams (Joulin, Grave, Bojanowski and Mikolov, 2017).

A text's n-gram embeddings are averaged and passed to a linear softmax layer, and both are trained jointly.
An unseen misspelling shares most of its n-grams with the original word, so it gets a similar embedding.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.expressions import sanitized_text
from shelfwise.llm.features import Bags, normalize_words, character_ngrams
from shelfwise.llm.optimize import minimize
from shelfwise.llm.ragged import lengths_to_offsets, parent_indices, segment_sums
from shelfwise.llm.sampling import stratified_sample
from shelfwise.llm.words import split_batches, split_words
from shelfwise.runtime import broadcast_with_code
from shelfwise.settings import SEED

NGRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 21
DIMENSIONS = 8

# Pseudo-count of neutral n-grams added when averaging a bag, so that one unusual word can't dominate a short text.
PRIOR_NGRAMS = 1_000

# An n-gram's embedding stays zero unless the absolute log ratio of its smoothed per-label counts exceeds the minimum.
RATIO_SMOOTHING = 10
MIN_LOG_RATIO = 1.0

SAMPLE_BYTES_PER_LABEL = 8 << 20
PENALTY = 0.02
ITERATIONS = 40


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model: the selected hash ``buckets``, their ``embeddings``, and the softmax ``output`` and ``bias``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict each text's probability of label 1."""
        # Averaging commutes with the output layer, so project each n-gram embedding to its two logits first.
        logits = np.zeros((1 << BUCKET_BITS, 2), np.float32)
        logits[self.buckets] = self.embeddings @ self.output
        words, ngrams, sizes = _build_bags(texts)
        return np.exp(
            _log_softmax(
                words.total(ngrams.total(logits).astype(np.float64)) / sizes + self.bias
            )
        )[:, 1]


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes_per_label: int = SAMPLE_BYTES_PER_LABEL,
    seed: int = SEED,
) -> SubwordClassifier:
    """Train on a random sample of whole texts, with at most ``sample_bytes_per_label`` per class (toxic, non-toxic).

    ``labels`` has columns doc_id and toxic (0 or 1). Other values, nulls and ids with conflicting labels are ignored.
    With no labels every text scores 0.5, and with only one class all scores are biased towards that class.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) AS label"
    )
    sample = stratified_sample(docs, valid_labels, sample_bytes_per_label, seed)
    texts = sample["text"].combine_chunks()
    return fit_classifier(
        texts, np.asarray(sample["label"]), np.asarray(sample["weight"]), seed
    )


def score_toxicity(
    docs: DataFrame, classifier: SubwordClassifier, threshold: float = 0.3
) -> DataFrame:
    """Return doc_id, ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold) for each row of ``docs``.

    The score depends only on the text; other columns are ignored. Null or empty texts are scored from the bias alone.
    """
    model_bc = broadcast_with_code(docs.sparkSession, classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model_bc.value.probabilities(batch["text"]),
                }
            )

    scores = docs.select(F.col("doc_id").cast("bigint"), sanitized_text()).mapInArrow(
        score, "doc_id bigint, score double"
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_classifier(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray, seed: int = SEED
) -> SubwordClassifier:
    """Jointly train the embeddings and softmax layer on in-memory texts by minimizing weighted cross-entropy."""
    words, ngrams, sizes = _build_bags(texts)
    targets, weights = (
        np.eye(2)[labels],
        (weights * len(weights) / max(weights.sum(), 1))[:, None],
    )
    feature_scores = _excess_log_ratios(words, ngrams, targets)
    buckets = np.flatnonzero(feature_scores)
    ngrams = _filter_features(
        ngrams, feature_scores > 0, np.cumsum(feature_scores > 0) - 1
    )
    words = _filter_features(
        words, np.diff(ngrams.offsets) > 0, np.arange(len(ngrams.offsets))
    )
    # An embedding is its parameters times this scale, so the L2 penalty shrinks the least informative n-grams most.
    scales = (PRIOR_NGRAMS / 100 * feature_scores[buckets, None]).astype(np.float32)

    def objective(vectors: np.ndarray, output: np.ndarray, bias: np.ndarray):
        log_probs = _log_softmax(
            words.total(ngrams.total(scales * (vectors @ output))) / sizes + bias
        )
        errors = weights * (np.exp(log_probs) - targets)
        ngram_grads = scales * ngrams.scatter(
            words.scatter(errors / sizes, len(ngrams.offsets) - 1), len(buckets)
        )
        params = (vectors, output, bias)
        grads = (ngram_grads @ output.T, vectors.T @ ngram_grads, errors.sum(axis=0))
        squared_norm = sum(float(np.vdot(param, param)) for param in params)
        loss = PENALTY / 2 * squared_norm - (weights * targets * log_probs).sum()
        return loss, [grad + PENALTY * param for grad, param in zip(grads, params)]

    output = np.random.default_rng(seed).normal(size=(DIMENSIONS, 2))
    initial_params = [np.zeros((len(buckets), DIMENSIONS)), output, np.zeros(2)]
    vectors, output, bias = minimize(objective, initial_params, ITERATIONS)
    return SubwordClassifier(buckets, scales * vectors, output, bias)


def _build_bags(texts: pa.Array) -> tuple[Bags, Bags, np.ndarray]:
    """Return each text's words, each word's n-grams, and a column of smoothed per-text n-gram counts for averaging."""
    distinct, codes, offsets = split_words(texts)
    normalized = normalize_words(distinct).dictionary_encode()
    words = Bags(np.asarray(normalized.indices)[codes], offsets)
    ngrams = character_ngrams(normalized.dictionary, BUCKET_BITS, NGRAM_SIZES)
    return words, ngrams, words.total(np.diff(ngrams.offsets)[:, None]) + PRIOR_NGRAMS


def _excess_log_ratios(words: Bags, ngrams: Bags, targets: np.ndarray) -> np.ndarray:
    """Return how far each bucket's absolute log-count ratio between the labels exceeds ``MIN_LOG_RATIO``, or 0.

    Only a few words out of thousands are predictive. Scaling features by their count ratio lets a linear model
    learn them from few examples (Wang and Manning, 2012). Each word is counted once per text.
    """
    word_count = len(ngrams.offsets) - 1
    pair_keys = np.sort(parent_indices(words.offsets) * word_count + words.features)
    text_ids, word_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], max(word_count, 1)
    )
    doc_freqs = Bags(
        word_ids, np.searchsorted(text_ids, np.arange(len(targets) + 1))
    ).scatter(targets, word_count)
    counts = ngrams.scatter(doc_freqs, 1 << BUCKET_BITS)
    label_shares = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    rates = counts / label_shares + RATIO_SMOOTHING
    return np.maximum(np.abs(np.log(rates[:, 1] / rates[:, 0])) - MIN_LOG_RATIO, 0)


def _filter_features(
    bags: Bags, is_selected: np.ndarray, index_map: np.ndarray
) -> Bags:
    mask = is_selected[bags.features]
    return Bags(
        index_map[bags.features[mask]],
        lengths_to_offsets(segment_sums(mask, bags.offsets)),
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
