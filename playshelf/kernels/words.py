"""Dictionary encoding and term counting for per-game word lists.

A list holds either words or word ids. Null marks a gap that bigrams cannot span. Between tasks, id lists are
serialized as varints: each id plus 1, or 0 for a gap, in base 128 with the continuation bit set on every byte but
the last. The most frequent words therefore take one byte, and nearly all others two.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from playshelf.kernels.arrays import chunk_slices, expand_ranges


def pack_ids(ids: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Varint-encode the ``ids`` between each pair of consecutive offsets into one binary value."""
    values = ids.fill_null(-1).to_numpy().astype(np.int64) + 1
    sizes = 1 + np.searchsorted(128 ** np.arange(1, 5), values, "right")
    value_idx, byte_idx = expand_ranges(np.zeros_like(sizes), sizes)
    data = (
        values[value_idx] >> 7 * byte_idx & 127
        | 128 * (byte_idx + 1 < sizes[value_idx])
    ).astype(np.uint8)
    starts = np.append(0, np.cumsum(sizes))[offsets].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]
    )


def unpack_ids(encoded: pa.Array) -> pa.ListArray:
    """Decode the output of ``pack_ids``. Null decodes to an empty list."""
    encoded = encoded.fill_null(b"")
    data = np.frombuffer(
        b"".join(encoded.to_numpy(zero_copy_only=False)), np.uint8
    ).astype(np.int64)
    varint_ends = np.flatnonzero(data < 128)
    value_idx, byte_idx = expand_ranges(
        np.zeros_like(varint_ends), np.diff(varint_ends, prepend=-1)
    )
    ids = np.bincount(value_idx, (data & 127) << 7 * byte_idx).astype(np.int64) - 1
    offsets = varint_ends.searchsorted(
        np.append(0, np.cumsum(pc.binary_length(encoded).to_numpy()))
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.array(ids, pa.int32(), mask=ids < 0)
    )


def encode_word_ids(games: pa.Table, entries: pa.Table) -> pa.Table:
    """Encode each game's ``text`` as packed ``word_id``s from the vocabulary ``entries``.

    Each run of out-of-vocabulary words collapses into one gap. Games with no in-vocabulary words are dropped.
    """
    sizes = pc.count_substring(games["text"], " ").fill_null(0).to_numpy() + 1
    return pa.concat_tables(
        _encode_chunk(games[chunk], entries) for chunk in chunk_slices(sizes)
    )


def _encode_chunk(games: pa.Table, entries: pa.Table) -> pa.Table:
    words = pc.split_pattern(games["text"].combine_chunks(), " ")
    entry_idx = pc.index_in(words.flatten(), entries["word"].combine_chunks())
    game_idx = words.value_parent_indices().to_numpy()
    in_vocab = entry_idx.is_valid().to_numpy(zero_copy_only=False)
    keep_mask = in_vocab.copy()
    keep_mask[1:] |= in_vocab[:-1] & (game_idx[1:] == game_idx[:-1])
    rows, starts = np.unique(game_idx[keep_mask], return_index=True)
    ids = entries["word_id"].combine_chunks().take(entry_idx.filter(keep_mask))
    return pa.table(
        {
            "game_id": games["game_id"].take(rows),
            "words": pack_ids(ids, np.append(starts, len(ids))),
        }
    )


def get_word_lists(games: pa.Table) -> pa.ListArray:
    """Return each row's ``words``. If a ``term_words`` column exists, use it, falling back to unpacked ``words``."""
    words = games["words"].combine_chunks()
    if "term_words" not in games.column_names:
        return words
    sizes = pc.binary_length(words).fill_null(0).to_numpy()
    ids = pa.concat_arrays([unpack_ids(words[chunk]) for chunk in chunk_slices(sizes)])
    return pc.coalesce(
        games["term_words"].combine_chunks().cast(pa.list_(pa.int32())), ids
    )


class TermCounts:
    """Per-game unigram and bigram counts, limited to terms that occur in a game flagged in ``is_vocab_source``.

    The layout is CSR-like: ``codes`` and ``counts`` hold the games' entries consecutively, and ``lengths`` gives the
    number of entries per game. Codes are less than ``size``. A row flagged in ``is_term`` represents the single term
    formed by its words.
    """

    def __init__(
        self, words: pa.ListArray, is_vocab_source: np.ndarray, is_term: np.ndarray
    ):
        encoded = words.flatten().dictionary_encode()
        self._words = encoded.dictionary
        word_ids = encoded.indices.fill_null(-1).to_numpy()
        sizes = words.value_lengths().fill_null(0).to_numpy()
        vocab_chunks = [
            pc.unique(terms)
            for _, terms in _iter_term_occurrences(
                np.flatnonzero(is_vocab_source), word_ids, sizes, is_term
            )
        ]
        self._terms = pc.unique(pa.chunked_array(vocab_chunks))

        index = pd.Index(self._terms.to_numpy())
        parts = []
        self.lengths, self.size = np.zeros(len(words), np.int64), len(self._terms)
        for game_idx, terms in _iter_term_occurrences(
            np.arange(len(words)), word_ids, sizes, is_term
        ):
            codes = index.get_indexer(terms)
            cells, counts = np.unique(
                (game_idx << 32 | codes)[codes >= 0], return_counts=True
            )
            np.add.at(self.lengths, cells >> 32, 1)
            parts.append(np.array([cells & 0xFFFFFFFF, counts], np.int32))
        self.codes, self.counts = np.concatenate(parts, axis=1)

    def words_of(self, codes: np.ndarray) -> dict[str, pa.Array]:
        """Decode term codes into ``word`` and ``next_word`` columns. ``next_word`` is null for unigrams."""
        columns = zip(
            ("word", "next_word"), np.divmod(self._terms.to_numpy()[codes], 2**32)
        )
        return {
            name: self._words.take(pa.array(word_ids - 1, mask=word_ids == 0))
            for name, word_ids in columns
        }


def _iter_term_occurrences(
    games: np.ndarray, words: np.ndarray, sizes: np.ndarray, is_term: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the game index and term of every term occurrence in ``games``, in bounded-size chunks."""
    starts = np.cumsum(sizes) - sizes
    for chunk in chunk_slices(sizes[games]):
        row, positions = expand_ranges(starts[games[chunk]], sizes[games[chunk]])
        game_idx = games[chunk][row]
        word_ids = words[positions].astype(np.int64) + 1
        is_unigram = (word_ids > 0) & ~(is_term[game_idx] & (sizes[game_idx] > 1))
        is_bigram = (
            (word_ids[:-1] > 0) & (word_ids[1:] > 0) & (game_idx[:-1] == game_idx[1:])
        )
        terms = np.concatenate(
            [
                word_ids[is_unigram] << 32,
                (word_ids[:-1] << 32 | word_ids[1:])[is_bigram],
            ]
        )
        yield np.concatenate([game_idx[is_unigram], game_idx[1:][is_bigram]]), terms
