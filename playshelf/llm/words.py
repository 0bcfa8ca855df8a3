"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from playshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_bytes,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# UTF-8 lead byte and sequence length of the punctuation and symbols in U+0080 to U+00BF and U+2000 to U+2FFF.
_SYMBOL_BLOCKS = ((0xC2, 2), (0xE2, 3))


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating ASCII whitespace and control characters as delimiters."""
    return data > ord(" ")


def alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating whitespace and punctuation as delimiters."""
    mask = _IS_WORD_BYTE[data]
    for lead_byte, length in _SYMBOL_BLOCKS:
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


def hash_words(
    texts: pa.Array, word_mask_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lowercased word, and the offsets at which each text's words start."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    starts, stops = (
        np.flatnonzero(np.diff(word_mask_fn(data), prepend=False)).reshape(-1, 2).T
    )
    return hash_byte_ranges(data, starts, stops), np.searchsorted(starts, offsets)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Ranges must be non-empty."""
    lengths = stops - starts
    windows = sliding_uint64(data)
    hashes = mix_hash64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_ranges = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_ranges] - 1) // 8
    range_idx = np.repeat(long_ranges, chunk_counts)
    chunk_offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
    tail_chunks = (
        windows[starts[range_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - chunk_offsets, 8)]
    )
    hashes[long_ranges] += np.add.reduceat(
        mix_hash64(tail_chunks + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts)[:-1],
    )
    return mix_hash64(hashes)


def split_words(texts: pa.Array, word_chars: str) -> tuple[pa.Array, np.ndarray]:
    """Return the runs of ``word_chars`` and non-ASCII characters, and each text's offset. Only A-Z is lowercased."""
    translation_table = bytes(
        byte if byte > 127 or chr(byte) in word_chars else 0
        for byte in bytes(range(256)).lower()
    )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    mask = data > 0
    starts, stops = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    return to_binary_array(
        data[mask], lengths_to_offsets(stops - starts)
    ), np.searchsorted(starts, offsets)


class WordCache:
    """Memoizes an expensive function per distinct word, caching about ``capacity`` results across batches."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.RecordBatch], capacity: int = 2**20
    ):
        self.compute, self.capacity = compute, capacity
        self.words = pa.array([], pa.binary())
        self.results = compute(self.words)

    def rows_of(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the row index in ``results`` of each word delimited by ``offsets``. Valid until the next call."""
        if len(self.words) > self.capacity or self.words.nbytes > 32 * self.capacity:
            # Evict the newer half, since frequent words tend to be seen first.
            half = len(self.words) // 2
            self.words, self.results = self.words[:half], self.results[:half]
        encoded = to_binary_array(data, offsets).dictionary_encode()
        row_indices = np.full(len(encoded.dictionary) + 1, -1, np.int32)
        row_indices[
            pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(self.words))
        misses = np.flatnonzero(row_indices[:-1] < 0)
        row_indices[misses], new_words = len(self.words) + np.arange(
            len(misses)
        ), encoded.dictionary.take(misses)
        self.results = pa.concat_batches([self.results, self.compute(new_words)])
        self.words = pa.concat_arrays([self.words, new_words])
        return row_indices[encoded.indices.to_numpy()]


def cache_per_worker(spark: SparkSession, factory: Callable) -> Callable:
    """Return a getter that calls ``factory`` once per Python worker. Relies on workers keeping broadcasts across tasks."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create():
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
