"""SentencePiece encoding into the n best segmentations of each text, and decoding back to text."""

from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playshelf.llm.arrays import (
    Batches,
    to_binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
)
from playshelf.llm.documents import select_texts
from playshelf.llm.lattice import SPACE_MARK, Lattice, PieceTrie
from playshelf.llm.words import WordCache, cache_per_worker

_BATCH_BYTES = 2**21
_LATTICE_BYTES = 2**17
_DECODE_BATCH_IDS = 2**17


class Segmenter:
    """Segments texts using a SentencePiece model file, which is read on the driver and shipped to the executors.

    A segmentation's score is the sum of its piece scores, which are log probabilities in a unigram model. A BPE
    model stores negated merge ranks instead, whose sum favours many short pieces. With ``ranked``, these are
    converted to log probabilities using Zipf's law. The best path is then about as short as the result of greedy BPE
    merging, though not always identical.
    Out-of-vocabulary characters use byte fallback if the model has byte pieces, and the unknown piece otherwise.
    """

    def __init__(self, model_file: str, ranked: bool = False):
        self.definition = Path(model_file).read_bytes()
        model = SentencePieceProcessor(model_proto=self.definition)
        self.pieces = PieceTrie(model, ranked)
        # The trailing empty surface form is the fallback for invalid ids.
        self.surfaces = pa.array(
            [*(_piece_to_bytes(model, i) for i in range(model.get_piece_size())), b""]
        )
        self.adds_space = model.normalize("a").startswith(SPACE_MARK)

    def encode(self, docs: DataFrame, n: int = 4) -> DataFrame:
        """Return up to ``n`` best segmentations of each row's full text.

        Columns: ``doc_id``, 1-based ``rank``, ``score``, ``ids``, and ``round_trip``: whether the ids decode to
        exactly the original text. An empty text has one segmentation with no ids. Tie-breaking depends only on
        the text, so duplicate rows get the same segmentations.
        """
        if n < 1:
            raise ValueError("n must be at least 1")
        get_cache = cache_per_worker(
            docs.sparkSession, lambda: WordCache(self._best_paths, capacity=2**19)
        )
        return select_texts(docs).mapInArrow(
            lambda batches: self._encode(batches, n, get_cache()),
            "doc_id bigint, rank int, score double, ids array<int>, round_trip boolean",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of piece ids to text. A null array returns null; null and invalid ids are skipped.

        As in SentencePiece itself, a literal space marker U+2581 in the original text decodes to a space.
        """

        def decode_ids(column: pa.Array) -> pa.Array:
            return self._decode(column)

        return F.make_valid_utf8(F.arrow_udf(decode_ids, "binary")(ids).cast("string"))

    def _decode(self, column: pa.Array) -> pa.Array:
        id_offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        chunks = [pa.array([], pa.binary())]
        for start, stop in pairwise(run_offsets(id_offsets[:-1] // _DECODE_BATCH_IDS)):
            ids = (
                column[start:stop].flatten().fill_null(-1).to_numpy().astype(np.uint64)
            )
            data, offsets = flatten_bytes(
                self.surfaces.take(np.minimum(ids, len(self.surfaces) - 1))
            )
            chunks.append(
                to_binary_array(
                    data, offsets[id_offsets[start : stop + 1] - id_offsets[start]]
                )
            )
        decoded = pa.concat_arrays(chunks)
        if self.adds_space:
            decoded = pc.if_else(
                pc.starts_with(decoded, " "),
                pc.binary_replace_slice(decoded, 0, 1, b""),
                decoded,
            )
        return pc.if_else(column.is_valid(), decoded, None)

    def _encode(
        self, batches: Batches, n: int, cache: WordCache
    ) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=self.definition)
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            data, offsets = flatten_bytes(
                pa.array([model.normalize(text) for text in batch["text"].to_pylist()])
            )
            boundaries = _find_word_boundaries(data, offsets)
            cache_rows = cache.rows_of(data, boundaries)
            segmentations = self._n_best(
                to_binary_array(data, boundaries),
                cache.results.take(cache_rows),
                np.searchsorted(boundaries, offsets),
                n,
            )
            text_idx, ranks, scores, ids = zip(*segmentations)
            source_rows, ids = batch.take(np.array(text_idx)), to_list_array(
                np.concatenate(ids), lengths_to_offsets([len(path) for path in ids])
            )
            yield pa.record_batch(
                {
                    "doc_id": source_rows["doc_id"],
                    "rank": np.array(ranks, np.int32),
                    "score": np.array(scores),
                    "ids": ids,
                    "round_trip": pc.equal(
                        self._decode(ids), source_rows["text"].cast(pa.binary())
                    ),
                }
            )

    def _best_paths(self, words: pa.Array) -> pa.RecordBatch:
        chunks = [
            chunk["word"]
            for chunk in split_batches_by_bytes(
                [pa.record_batch({"word": words})], "word", _LATTICE_BYTES
            )
        ]
        return pa.concat_batches(
            [Lattice(self.pieces, chunk).best() for chunk in chunks or [words]]
        )

    def _n_best(
        self,
        words: pa.Array,
        best_paths: pa.RecordBatch,
        word_offsets: np.ndarray,
        n: int,
    ) -> Iterator[tuple]:
        """Yield the text index, rank, score and ids for each text's n best segmentations.

        Deviating from a word's best path costs at least its margin, so the n best differ only in the n - 1 words with
        the smallest margins. The backward search covers only those words; all others keep their best path.
        """
        margins = best_paths["margin"].to_numpy()
        scores = best_paths["score"].to_numpy()
        ids = best_paths["ids"].values.to_numpy()
        id_offsets = best_paths["ids"].offsets.to_numpy()
        candidates_by_text = [
            start + _argsort_smallest(margins[start:stop], n - 1)
            for start, stop in pairwise(word_offsets)
        ]
        lattice = Lattice(self.pieces, words.take(np.concatenate(candidates_by_text)))
        lattice_offset = 0
        for text_idx, (start, stop) in enumerate(pairwise(word_offsets)):
            candidates, best_score = (
                candidates_by_text[text_idx].tolist(),
                scores[start:stop].sum(),
            )
            fixed_ranges = zip(
                [start, *(word_idx + 1 for word_idx in candidates)], [*candidates, stop]
            )
            fixed_ids = [
                ids[id_offsets[begin] : id_offsets[end]] for begin, end in fixed_ranges
            ]
            for rank, (loss, paths) in enumerate(
                islice(
                    lattice.paths(lattice_offset, lattice_offset + len(candidates) - 1),
                    n,
                ),
                1,
            ):
                parts = [part for pair in zip(fixed_ids, paths) for part in pair]
                yield text_idx, rank, best_score - loss, np.concatenate(
                    [*parts, fixed_ids[-1]], dtype=np.int32
                )
            lattice_offset += len(candidates)


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    """Return the bytes that a piece decodes to."""
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return piece.replace(SPACE_MARK, " ").encode()


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of the start of each run of space markers. No piece crosses these."""
    first, second, third = SPACE_MARK.encode()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-3] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary[3:] &= ~is_boundary[:-3]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _argsort_smallest(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` smallest values, in index order. Ties are broken by lowest index."""
    if len(values) <= count:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, count)[count])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:count]])
