"""Vectorized tokenization for use inside tasks. Words are dictionary-encoded so each distinct word is processed once."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfwise.llm.ragged import lengths_to_offsets, slice_by_budget

# Bytes of text a task processes at a time. Intermediate arrays can take about 20x as much memory.
CHUNK_BYTES = 6 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index into ``distinct``, and ``offsets`` mark the text boundaries in ``codes``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` in ``column``. An oversized value gets its own slice."""
    for batch in batches:
        for row_slice in slice_by_budget(
            np.asarray(pc.binary_length(batch[column])), max_bytes
        ):
            yield batch[row_slice]
    # Python workers are reused across tasks and would otherwise hold on to unused Arrow pool memory.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts on ASCII whitespace and dictionary-encode the words. ``texts`` must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = np.asarray(pc.binary_length(tokens.values)) > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        np.asarray(encoded.indices),
        lengths_to_offsets(is_word)[np.asarray(tokens.offsets)],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
