"""Test the lattice model against brute-force segmentation, and its unigram baseline against word counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import queries
from shelfwise.llm.language_model import fit_lattice_model, score_documents
from shelfwise.llm.lattice import Vocabulary
from tests.llm.corpus import make_documents, make_edge_case_rows, random_text, words
from tests.support import assert_same_rows, make_df, collect_sorted_rows

WEIGHTS = {
    b" ": 3,
    b" a": 5,
    b"a": 4,
    b"b": 2,
    b"ab": 6,
    b"aba": 1,
    b" abab": 2,
    "é".encode(): 1,
    b"": 0.5,
}
PIECES = dict.fromkeys((bytes([byte]) for byte in range(256)), 0.5) | WEIGHTS


def segmentations(remaining: bytes):
    if not remaining:
        yield []
    for piece in (
        remaining[:length]
        for length in range(1, len(remaining) + 1)
        if remaining[:length] in PIECES
    ):
        yield from (
            [piece, *suffix_pieces]
            for suffix_pieces in segmentations(remaining[len(piece) :])
        )


def probability(pieces):
    return math.prod(PIECES[piece] / sum(PIECES.values()) for piece in pieces)


def marginal(word):
    return sum(map(probability, segmentations(f" {word}".encode())))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_likelihoods_and_expected_counts_match_brute_force():
    counts = {"abab": 2, "a": 1, "ababaé": 3, "茶b": 1}
    small_vocab = Vocabulary.from_weights(WEIGHTS)
    word_array = pa.array(list(counts))
    assert small_vocab.log_likelihoods(word_array) == pytest.approx(
        np.log([marginal(word) for word in counts])
    )

    piece_counts = dict.fromkeys(PIECES, 0.0)
    for word, count in counts.items():
        for pieces in segmentations(f" {word}".encode()):
            for piece in pieces:
                piece_counts[piece] += count * probability(pieces) / marginal(word)
    assert small_vocab.expected_counts(
        word_array, np.array(list(counts.values()))
    ) == pytest.approx(list(piece_counts.values()))


def test_document_score_is_log_likelihood_of_words_and_end_token(spark):
    rows = make_edge_case_rows("ABab a ababaé")
    model = fit_lattice_model(
        make_documents(spark, []), Vocabulary.from_weights(WEIGHTS), passes=1
    )
    scores = score_documents(make_documents(spark, rows, clashing=True), model)
    end_prob = probability([b""])
    expected = [
        (doc_id, math.log10(end_prob * math.prod(map(marginal, words(text, True)))))
        for doc_id, text in rows
    ]
    expected = make_df(spark, "doc_id bigint, score double", expected)
    assert_same_rows(
        collect_sorted_rows(scores.select("doc_id", "score")),
        collect_sorted_rows(expected),
    )
    assert collect_sorted_rows(
        scores.select("n_known", "train_tokens", "base_score").distinct()
    ) == [(0, 0, 0.0)]
    assert score_documents(make_documents(spark, []), model).collect() == []


def test_baseline_counts_all_words_regardless_of_broadcast_limit(spark, vocabulary):
    rows = make_edge_case_rows(
        "x" * 100_000,
        random_text(150_000, 1),
        *(random_text(200, seed) for seed in range(20)),
    )
    training_rows = rows[:-9]
    counts = Counter(
        token for _, text in training_rows for token in [*words(text, True), None]
    )
    denominator = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words(text, True), None]]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                counts.total(),
                base_score,
            )
        )

    model = fit_lattice_model(
        make_documents(spark, training_rows), vocabulary, passes=1
    )
    full_broadcast_df, partial_broadcast_df = (
        score_documents(make_documents(spark, rows), model, limit)
        for limit in (1_000_000, 30)
    )
    baseline_df = partial_broadcast_df.drop("score")
    assert_same_rows(
        collect_sorted_rows(baseline_df),
        collect_sorted_rows(
            make_df(
                spark, baseline_df.schema.toDDL().replace(" NOT NULL", ""), expected
            )
        ),
    )
    assert_same_rows(
        collect_sorted_rows(partial_broadcast_df),
        collect_sorted_rows(full_broadcast_df),
    )
    assert all(-math.inf < row.score < 0 for row in partial_broadcast_df.collect())


def test_fitting_increases_likelihood_of_unseen_in_domain_text(spark, vocabulary):
    adapted = fit_lattice_model(
        make_documents(spark, [(1, random_text(30_000, 1))]), vocabulary
    ).vocabulary
    in_domain = pa.array(words(random_text(500, 2)))
    out_of_domain = pa.array(words(random_text(500, 2, ["qx", "zw", "yj", "vh"])))
    assert np.exp(adapted.log_probs).sum() == pytest.approx(1)
    assert (
        adapted.log_likelihoods(in_domain).sum()
        > 0.8 * vocabulary.log_likelihoods(in_domain).sum()
    )
    assert (
        adapted.log_likelihoods(out_of_domain).sum()
        < vocabulary.log_likelihoods(out_of_domain).sum()
    )


def test_query_fits_on_training_split_only(spark, sample):
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.lattice_likelihoods(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts
    }
    training_tokens = sum(
        len(words(texts[row.doc_id])) + 1 for row in rows if not row.held_out
    )
    assert {row.train_tokens for row in rows} == {training_tokens}
    assert all(row.held_out or row.n_known == row.n_tokens for row in rows)
