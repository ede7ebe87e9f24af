"""Token ids of whole documents, by an existing byte-level BPE tokenizer."""

import json
import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.expressions import sanitized_text
from shelfwise.llm.ragged import (
    to_byte_buffers,
    from_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from shelfwise.llm.words import split_batches
from shelfwise.runtime import broadcast_with_code

# The more text a task takes at a time, the fewer of its words are new.
CHUNK_BYTES = 28 << 20

# Words per text, and texts per call, that are handed to the tokenizer.
_CALL_WORDS = 32

# Bytes with which no white space begins in UTF-8.
_STARTS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


class WordwiseTokenizer:
    """Gives the ids that a byte-level tokenizer gives, but asks it about each distinct word only once.

    Such a tokenizer always cuts before a space that starts a word, and before a comma or full stop that ends one,
    so the stretches between these places can be encoded apart. The strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        splitter = settings["pre_tokenizer"] or {}
        changes_text = settings["normalizer"] or splitter.get("add_prefix_space")
        if (
            splitter.get("type") != "ByteLevel"
            or not splitter.get("use_regex", True)
            or changes_text
        ):
            raise ValueError(
                "The tokenizer must be byte-level, split at words and leave the text as it is."
            )
        settings.update(added_tokens=[], truncation=None, padding=None)
        self._tokenizer = Tokenizer.from_str(json.dumps(settings))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self.id_count = len(self._token_bytes)

    @classmethod
    def load(cls, path: str | None = None) -> "WordwiseTokenizer":
        """Read a tokenizer file; by default byte_bpe_50k.json in $TOKENIZER_DIR. Executors don't need the file."""
        return cls(
            Path(path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").read_text(
                encoding="utf-8"
            )
        )

    def encode(self, texts: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets between the texts."""
        data, offsets = to_byte_buffers(texts)
        cuts = np.concatenate(
            [_word_starts(data, offsets), _word_ends(data), offsets], dtype=np.int32
        )
        cuts.sort(kind="stable")
        words = from_byte_buffers(data, cuts).dictionary_encode()
        ids = self._encode_words(words.dictionary, dtype).take(words.indices)
        return np.asarray(ids.values), np.asarray(ids.offsets)[
            np.searchsorted(cuts, offsets)
        ].astype(np.int64)

    def _encode_words(self, words: pa.Array, dtype: np.dtype) -> pa.ListArray:
        """Encode runs of words as one text each, and divide the ids again by the bytes that they stand for."""
        data, offsets = to_byte_buffers(words)
        opens_run = ~np.isin(offsets, _word_starts(data, offsets))
        opens_run[::_CALL_WORDS] = True
        calls = batched(
            from_byte_buffers(data, offsets[opens_run]).to_pylist(), _CALL_WORDS
        )
        answers = (
            self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)
            for runs in calls
        )
        ids = np.fromiter(
            chain.from_iterable(
                encoding.ids for answer in answers for encoding in answer
            ),
            dtype,
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)


def tokenize(
    docs: DataFrame, tokenizer: WordwiseTokenizer, end_id: int, max_length: int
) -> DataFrame:
    """Each text's ids and ``end_id``, cut after every ``max_length``: (doc_id, doc_tokens, start, length, ids).

    ``ids`` holds little-endian unsigned integers: of 16 bits if all ids fit, and of 32 otherwise.
    """
    dtype = np.dtype("<u2" if max(tokenizer.id_count - 1, end_id) < 1 << 16 else "<u4")
    shared = broadcast_with_code(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # A task has one core.
        for chunk in split_batches(batches, max_bytes=CHUNK_BYTES):
            ids, offsets = shared.value.encode(chunk["text"], dtype)
            ids = np.insert(ids, offsets[1:], end_id)
            totals = np.diff(offsets) + 1
            counts = -(-totals // max_length)
            rows = np.repeat(np.arange(len(chunk)), counts)
            starts = concat_ranges(0, counts) * max_length
            lengths = np.minimum(totals[rows] - starts, max_length)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "doc_tokens": totals[rows],
                    "start": starts,
                    "length": lengths,
                    "ids": from_byte_buffers(
                        ids, lengths_to_offsets(lengths) * dtype.itemsize, pa.binary()
                    ),
                }
            )

    schema = "doc_id bigint, doc_tokens bigint, start bigint, length bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), sanitized_text()).mapInArrow(
        encode, schema
    )


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The places of the spaces that are followed, within their text, by something other than white space."""
    is_space = data == ord(" ")
    is_space[offsets[offsets > 0] - 1] = False
    spaces = np.flatnonzero(is_space)
    return spaces[_STARTS_WORD[data[spaces + 1]]]


def _word_ends(data: np.ndarray) -> np.ndarray:
    """The places of the commas and full stops that follow one of the letters a to z."""
    marks = 1 + np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return marks[(data[marks - 1] >= ord("a")) & (data[marks - 1] <= ord("z"))]
