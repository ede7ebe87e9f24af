"""Test that packing round-trips the reference tokenizer's IDs exactly, and check its planner against known optima."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm import cutting_stock, queries
from shelfwise.llm.packing import assemble_sequences, pack_documents
from shelfwise.llm.tokenizing import WordwiseTokenizer
from tests.llm.corpus import make_documents, make_edge_case_rows, random_text

FRAGMENTS = [*" \n\t\x85\xa0\u2003\u3000aé7!,.«—。", "  ", "'s", "...", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return WordwiseTokenizer.load()


@pytest.fixture(scope="module")
def plain_ids():
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting that IDs and offsets are contiguous and lengths fit the capacity."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        set(lengths) == set(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return lengths


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
@settings(max_examples=400, deadline=None)
def test_wordwise_encoding_matches_reference_tokenizer(tokenizer, plain_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:], np.dtype("<u2"))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        plain_ids(text) for text in texts
    ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        WordwiseTokenizer.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_lp_relaxation_reaches_textbook_optimum():
    demand = np.bincount([45, 36, 31, 14], [97, 610, 395, 211], minlength=101).astype(
        int
    )
    patterns, amounts = cutting_stock.solve_relaxation(demand)
    assert amounts @ patterns == pytest.approx(demand, abs=1e-3)
    assert amounts.sum() == pytest.approx(452.25, rel=cutting_stock.OPTIMALITY_GAP)
    assert (
        sum(layout.repeats for layout in cutting_stock.solve_integer_patterns(demand))
        <= 454
    )


def test_lp_relaxation_converges_on_dense_histogram():
    lengths = (
        np.random.default_rng(0).lognormal(7, 0.5, 250_000).astype(int) % 2_048 + 1
    )
    demand = np.bincount(-(-lengths // 8))
    assert (
        cutting_stock.solve_relaxation(demand)[1].sum()
        < 1.01 * demand @ np.arange(257) / 256
    )


def test_patterns_outperform_first_fit_decreasing():
    layouts = cutting_stock.build_exact_patterns(
        {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}, 102
    )
    assert sum(layout.repeats for layout in layouts) <= 9 * 10**9


@given(
    st.sampled_from([1, 7, 64, 300]), st.sampled_from([0, 0.02, math.inf]), st.data()
)
@settings(max_examples=150, deadline=None)
def test_slot_plan_assigns_each_piece_once_without_gaps(capacity, max_padding, data):
    counts = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 30), max_size=8)
    )
    ranks = defaultdict(list)
    used_offsets = defaultdict(list)
    for length, first_rank, count, first_position, stride in cutting_stock.plan_slots(
        counts, capacity, max_padding
    ):
        ranks[length] += range(first_rank, first_rank + count)
        for start in range(first_position, first_position + count * stride, stride):
            assert max_padding < math.inf or start % capacity + length <= capacity
            for position in range(start, start + length):
                used_offsets[position // capacity].append(position % capacity)
    assert ranks == {
        length: list(range(1, count + 1)) for length, count in counts.items()
    }
    assert all(
        sorted(used_offsets[sequence_id])
        == list(range(len(used_offsets[sequence_id])))
        != []
        for sequence_id in range(len(used_offsets))
    )
    token_count = sum(map(len, used_offsets.values()))
    padded_count = sum(
        cutting_stock.padded_length(len(offsets), capacity)
        for offsets in used_offsets.values()
    )
    assert not token_count or padded_count < token_count * (1 + max_padding) + capacity


@pytest.mark.parametrize(("capacity", "end_id"), [(64, 1), (2_048, 70_000)])
def test_packs_every_token_exactly_once(spark, tokenizer, plain_ids, capacity, end_id):
    rows = make_edge_case_rows(
        random_text(60_000, 0),
        *[random_text(17, 1)] * 40,
        *(random_text(seed, seed) for seed in range(60)),
    )
    packed_df = pack_documents(
        make_documents(spark, rows, clashing=True), tokenizer, capacity, end_id
    )
    pieces = packed_df.collect()
    expected = [(doc_id, [*plain_ids(text), end_id]) for doc_id, text in rows]
    assert Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    ) == Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece.ids, "<u4", piece.length).tolist(), piece.start
        )
    )

    lengths = sequence_lengths(pieces, capacity)
    sequences = dict(
        assemble_sequences(packed_df, capacity).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )
    for sequence_id, length in lengths.items():
        assert sequences[sequence_id][4 * length :] == bytes(
            4 * (cutting_stock.padded_length(length, capacity) - length)
        )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_documents(make_documents(spark, []), tokenizer).collect() == []


def test_query_limits_padding_and_document_splits(spark, sample, plain_ids):
    docs = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids = {doc_id: np.array([*plain_ids(text), 1], "<u4") for doc_id, text in docs}
    pieces = queries.packed_pieces(spark, sample).collect()
    assert all(
        piece.ids_crc32 == zlib.crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    lengths = sequence_lengths(pieces, 2_048)
    assert sum(map(len, ids.values())) == lengths.total() > 0.99 * 2_048 * len(lengths)
    assert len(pieces) <= 1.02 * sum(
        math.ceil(len(tokens) / 2_048) for tokens in ids.values()
    )
