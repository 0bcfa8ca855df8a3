"""Tokenize a DataFrame of texts using a ``tokenizers`` file."""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from playshelf.llm.arrays import (
    Batches,
    to_binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from playshelf.llm.words import WordCache, cache_per_worker

_BATCH_BYTES = 2**22
_WORDS_PER_CALL = 1024

# Normalizers and split pattern used by word-level BPE tokenizers. None of them depends on context across whitespace.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class TextEncoder:
    """Encodes texts without adding special tokens, then appends ``end_id`` to each.

    The tokenizer file is read on the driver and sent to the executors. ``id_type`` is the narrowest dtype for its ids.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        config = json.loads(self.definition)
        vocabulary = config["model"]["vocab"]
        added_ids = [token["id"] for token in config["added_tokens"]]
        max_id = max(
            end_id,
            *added_ids,
            (
                max(vocabulary.values())
                if isinstance(vocabulary, dict)
                else len(vocabulary)
            )
        )
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self.by_word = _splits_before_spaces(config)
        self.drops_spaces = _drops_spaces(config)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column, which must not be null, with binary ``ids``: token ids packed as ``id_type``."""
        schema = df.drop("text").selectExpr("*", "CAST(NULL AS binary) AS ids").schema
        return df.mapInArrow(self.for_tasks(df.sparkSession), schema)

    def for_tasks(
        self, spark: SparkSession
    ) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
        """Return ``encode`` as a function over Arrow batches, for callers that process the ids in the same task."""
        return partial(self._encode, tokenizing=cache_per_worker(spark, self._load))

    def _load(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Load the tokenizer and return a function that maps texts to concatenated token ids and their offsets."""
        # Each task has a single core, and extra threads would only increase memory usage.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.drops_spaces:
            return partial(
                _encode_with_word_cache,
                cache=WordCache(
                    partial(_encode_words_separately, tokenizer, self.id_type)
                ),
            )
        if not self.by_word:
            return partial(_encode_full_texts, tokenizer=tokenizer)
        # Byte-level tokens use one character per byte, so their string length equals their byte length.
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        id_to_token |= {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        return partial(
            _encode_with_word_cache,
            cache=WordCache(
                partial(_encode_words, tokenizer, token_bytes, self.id_type)
            ),
        )

    def _encode(
        self, batches: Batches, tokenizing: Callable
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            ids, offsets = tokenizing()(batch["text"])
            terminated_ids = np.insert(
                ids.astype(self.id_type, copy=False), offsets[1:], self.end_id
            )
            yield batch.drop_columns("text").append_column(
                "ids",
                to_binary_array(terminated_ids, offsets + np.arange(len(offsets))),
            )
        # Otherwise an idle worker retains the memory allocated for its last batches.
        pa.default_memory_pool().release_unused()


def _splits_before_spaces(config: dict) -> bool:
    """Return whether the tokenizer encodes a word and its leading space independently of context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and _added_tokens_are_word_local(config)
    )


def _drops_spaces(config: dict) -> bool:
    """Return whether the tokenizer keeps only runs of letters, digits and symbols, and encodes each independently."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_step
        == {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and _added_tokens_are_word_local(config)
    )


def _added_tokens_are_word_local(config: dict) -> bool:
    return not any(
        token["rstrip"]
        or token["lstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" .,")
        for token in config["added_tokens"]
    )


def _encode_full_texts(
    strings: pa.Array, tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32
        )
        for text in strings
    ]
    return np.concatenate(encoded), lengths_to_offsets([len(ids) for ids in encoded])


def _encode_with_word_cache(
    strings: pa.Array, cache: WordCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same ids as ``_encode_full_texts``, several times faster, by encoding each distinct word once."""
    data, offsets = flatten_bytes(strings)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    # Never split a run of whitespace. In UTF-8, non-ASCII whitespace has the lead byte C2 or E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punct + 1] = (data[before_punct] >= ord("a")) & (
        data[before_punct] <= ord("z")
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    cache_indices = cache.rows_of(data, boundaries)
    encoded = cache.results["ids"].take(cache_indices)
    return (
        encoded.values.to_numpy(),
        encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
    )


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, id_type: np.dtype, words: pa.Array
) -> pa.RecordBatch:
    id_chunks = [np.empty(0, id_type)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        word_batch = (
            words[start : start + _WORDS_PER_CALL]
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        (encoding,) = tokenizer.encode_batch_fast(
            [word_batch], is_pretokenized=True, add_special_tokens=False
        )
        id_chunks.append(np.array(encoding.ids, id_type))
    ids, (_, word_offsets) = np.concatenate(id_chunks), flatten_bytes(words)
    token_offsets = lengths_to_offsets(token_bytes[ids])
    if token_offsets[-1] != word_offsets[-1]:
        raise ValueError("The byte-level tokenizer lacks a token for some byte")
    return pa.record_batch(
        {"ids": to_list_array(ids, np.searchsorted(token_offsets, word_offsets))}
    )


def _encode_words_separately(
    tokenizer: Tokenizer, id_type: np.dtype, words: pa.Array
) -> pa.RecordBatch:
    """Like ``_encode_words``, but for tokenizers whose token lengths don't sum to the word's byte length."""
    id_chunks = [np.empty(0, id_type)]
    word_indices = [np.empty(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        word_batch = (
            words[start : start + _WORDS_PER_CALL]
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        )
        id_chunks.append(np.array(encoding.ids, id_type))
        word_indices.append(start + np.array(encoding.word_ids, np.int64))
    offsets = np.searchsorted(np.concatenate(word_indices), np.arange(len(words) + 1))
    return pa.record_batch({"ids": to_list_array(np.concatenate(id_chunks), offsets)})
