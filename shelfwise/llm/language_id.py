"""Identify the language of each word to support code-switching, and aggregate the results into a document label.

A linear-chain conditional random field (CRF) uses each word's affixes, character n-grams and lexicon membership.
Documents have only one label, so training sequences are synthesized by splicing runs of their words. The transition
weights learn from these that language switches are rare, so context can disambiguate short and shared words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.chain_crf import ChainCrf, FeatureGroup, fit_crf
from shelfwise.llm.expressions import sanitized_text
from shelfwise.llm.features import Bags, normalize_words, character_ngrams, to_buckets
from shelfwise.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from shelfwise.llm.sampling import stratified_sample
from shelfwise.llm.words import CHUNK_BYTES, EncodedWords, split_batches, split_words
from shelfwise.runtime import broadcast_with_code
from shelfwise.settings import SEED

UNDETERMINED = "und"

# Sizes include the word boundary marker, so together they cover prefixes and suffixes of one to four letters.
NGRAM_SIZES = (1, 2, 3)
AFFIX_SIZES = (4, 5)
BUCKET_BITS = 18

# Each language's lexicon contains its most frequent words, excluding those seen only once.
LEXICON_WORDS = 2_000

SAMPLE_BYTES_PER_LANGUAGE = 256 << 10
MEAN_RUN_WORDS = 12
RUNS_PER_SEQUENCE = 4
PENALTY = 1.0
ITERATIONS = 25

_SPANS_TYPE = "array<struct<lang: string, first_word: bigint, last_word: bigint>>"


@dataclass(frozen=True)
class Lexicons:
    """The ``words`` of all lexicons, each with one membership feature per lexicon that contains it."""

    words: pa.Array
    memberships: Bags

    @classmethod
    def of(
        cls, words: EncodedWords, labels: np.ndarray, language_count: int
    ) -> "Lexicons":
        """Build the lexicons from words labelled with a language index."""
        membership = np.zeros((len(words.distinct), language_count), bool)
        for language in range(language_count):
            counts = np.bincount(
                words.codes[labels == language], minlength=len(membership)
            )
            top_words = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
            membership[top_words, language] = counts[top_words] > 1
        in_lexicon = membership.any(axis=1)
        features = to_buckets(np.nonzero(membership)[1], BUCKET_BITS, salt=1)
        return cls(
            words.distinct.filter(in_lexicon),
            Bags(features, lengths_to_offsets(membership[in_lexicon].sum(axis=1))),
        )

    def views(self, words: EncodedWords) -> list[FeatureGroup]:
        """Build the CRF feature groups for ``words``: character n-grams and lexicon membership."""
        indices = np.asarray(
            pc.index_in(words.distinct, self.words).fill_null(len(self.words))
        )
        features, offsets = self.memberships
        counts = np.append(np.diff(offsets), 0)[indices]
        lexicon_features = Bags(
            features[concat_ranges(offsets[indices], counts)],
            lengths_to_offsets(counts),
        )
        ngram_features = character_ngrams(
            words.distinct, BUCKET_BITS, NGRAM_SIZES, AFFIX_SIZES
        )
        return [
            FeatureGroup(ngram_features, words.codes),
            FeatureGroup(lexicon_features, words.codes),
        ]


@dataclass(frozen=True)
class LanguageTagger:
    """A word-level language tagger: the language labels in code point order, their lexicons and the trained CRF."""

    languages: Sequence[str]
    lexicons: Lexicons
    crf: ChainCrf

    def tag(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the lang_pred, score and spans columns described in ``identify_languages``."""
        words, positions = _extract_alphabetic_words(texts)
        marginals = self.crf.marginals(self.lexicons.views(words), words.offsets)
        counts = np.diff(words.offsets)
        mean_probs = (
            segment_sums(marginals.astype(np.float64), words.offsets)
            / np.maximum(counts, 1)[:, None]
        )
        label_names = pa.array([*self.languages, UNDETERMINED])
        predicted = label_names.take(
            np.where(counts > 0, mean_probs.argmax(axis=1), len(self.languages))
        )

        labels = marginals.argmax(axis=1)
        doc_indices = parent_indices(words.offsets)
        starts = np.flatnonzero(
            np.diff(doc_indices * len(label_names) + labels, prepend=-1)
        )
        ends = np.append(starts, len(labels))[1:] - 1
        spans = {
            "lang": label_names.take(labels[starts]),
            "first_word": positions[starts],
            "last_word": positions[ends],
        }
        return {
            "lang_pred": predicted,
            "score": pc.if_else(
                pc.equal(predicted, UNDETERMINED),
                0.0,
                np.minimum(mean_probs.max(axis=1), 1),
            ),
            "spans": to_list_array(
                doc_indices[starts],
                len(texts),
                pa.record_batch(spans).to_struct_array(),
            ),
        }


def train_language_tagger(
    docs: DataFrame,
    sample_bytes_per_language: int = SAMPLE_BYTES_PER_LANGUAGE,
    seed: int = SEED,
) -> LanguageTagger:
    """Fit on a stratified sample of whole texts, at most ``sample_bytes_per_language`` for each non-null ``lang``.

    If there is no training data, the tagger labels every text as undetermined.
    """
    sample = stratified_sample(
        docs,
        docs.selectExpr("doc_id", "string(lang) AS label"),
        sample_bytes_per_language,
        seed,
    )
    languages = sorted(sample["label"].unique().to_pylist()) or [UNDETERMINED]
    words, _ = _extract_alphabetic_words(sample["text"].combine_chunks())
    labels = np.asarray(pc.index_in(sample["label"], pa.array(languages)))[
        parent_indices(words.offsets)
    ]
    lexicons = Lexicons.of(words, labels, len(languages))

    order, offsets = _shuffle_word_runs(words.offsets, np.random.default_rng(seed))
    feature_groups = lexicons.views(
        EncodedWords(words.distinct, words.codes[order], offsets)
    )
    crf = fit_crf(
        feature_groups,
        offsets,
        labels[order],
        (1 << BUCKET_BITS, len(languages)),
        PENALTY,
        ITERATIONS,
    )
    return LanguageTagger(languages, lexicons, crf)


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return doc_id, lang_pred, score and spans for each row of ``docs``. Predictions depend only on the text.

    lang_pred is the language with the highest expected fraction of the words containing a letter, and ``score`` is
    that fraction. Ties are broken by code point order. ``spans`` lists runs of words with the same most probable
    language as (lang, first_word, last_word), using zero-based positions among all words. A text that is null or has
    no letters gets 'und', score 0 and no spans.
    """
    broadcast_tagger = broadcast_with_code(docs.sparkSession, tagger)
    chunk_bytes = CHUNK_BYTES * 8 // max(len(tagger.languages), 8)

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, max_bytes=chunk_bytes):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **broadcast_tagger.value.tag(chunk["text"])}
            )

    schema = f"doc_id bigint, lang_pred string, score double, spans {_SPANS_TYPE}"
    return docs.select(F.col("doc_id").cast("bigint"), sanitized_text()).mapInArrow(
        tag_batches, schema
    )


def _extract_alphabetic_words(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    """Return the normalized words that contain a letter, and their original word positions within each text."""
    distinct, codes, offsets = split_words(texts)
    normalized = normalize_words(distinct).dictionary_encode()
    codes = np.asarray(normalized.indices)[codes]
    has_letter = np.asarray(pc.match_substring_regex(normalized.dictionary, r"\p{L}"))[
        codes
    ]
    positions = concat_ranges(0, np.diff(offsets))[has_letter]
    return (
        EncodedWords(
            normalized.dictionary,
            codes[has_letter],
            lengths_to_offsets(segment_sums(has_letter, offsets)),
        ),
        positions,
    )


def _shuffle_word_runs(
    offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into short runs and shuffle them into new sequences. Return the word order and sequence offsets."""
    boundaries = np.union1d(
        offsets, np.flatnonzero(rng.random(offsets[-1]) < 1 / MEAN_RUN_WORDS)
    )
    runs = rng.permutation(len(boundaries) - 1)
    lengths = np.diff(boundaries)[runs]
    return concat_ranges(boundaries[runs], lengths), np.append(
        lengths_to_offsets(lengths)[:-1:RUNS_PER_SEQUENCE], offsets[-1]
    )
