"""Locality-sensitive hashing (LSH) keys for weighted word vectors."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playshelf.kernels.arrays import MAX_DENSE_CELLS

# Number of MinHash samples drawn from each vector. Each key combines a few of them.
NUM_DRAWS = 192

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GAMES_PER_CHUNK = 512


class BucketKeys(NamedTuple):
    """LSH keys for a batch of ``games``: each key's row index in the batch, bucket and lead (its rarest word)."""

    games: pa.RecordBatch
    rows: np.ndarray
    buckets: np.ndarray
    leads: np.ndarray


class BucketPartitioner(NamedTuple):
    """Maps buckets to packs. Buckets are co-located by lead, so a game is in far fewer packs than buckets.

    Most leads are hash-partitioned across the ``shared`` packs. ``own`` maps the rest to their number of dedicated
    packs. ``crowded`` lists the hot buckets, which are too large for any pack.
    """

    shared: int
    own: dict[int, int]
    crowded: np.ndarray


def generate_common_word_keys(
    batches: Iterator[pa.RecordBatch], keys: int, key_words: int
) -> Iterator[BucketKeys]:
    """Generate ``keys`` LSH keys of ``key_words`` words per game, dropping those that contain a rare word.

    A game's rare words are the first ``rare_words`` entries of its ``words``. Words are sampled by weighted MinHash
    on squared weights (Moulton and Jiang, 2018). A word gets the same random value in every vector, so the more
    weight two vectors share, the more likely their samples are to collide.
    """
    rng = np.random.default_rng(0)
    salts = rng.integers(0, 2**63, NUM_DRAWS, np.uint64)
    bands = np.array(
        [rng.choice(NUM_DRAWS, key_words, replace=False) for _ in range(keys)]
    )
    for batch in batches:
        for start in range(0, len(batch), _GAMES_PER_CHUNK):
            games = batch[start : start + _GAMES_PER_CHUNK]
            words, weights = (
                games["words"].flatten().to_numpy().view(np.uint64),
                games["weights"].flatten().to_numpy(),
            )
            offsets = np.append(0, np.cumsum(games["words"].value_lengths()))
            samples = np.array(
                [
                    a + _weighted_minhash(words[a:b], weights[a:b], salts)
                    for a, b in pairwise(offsets)
                ]
            )
            rarest = samples[:, bands.T].min(axis=1)
            rows, band_idx = np.nonzero(
                rarest >= (offsets[:-1] + games["rare_words"].to_numpy())[:, None]
            )
            buckets = band_idx.astype(np.uint64)
            for draws in bands.T:
                buckets = _mix_hash(buckets + words[samples[rows, draws[band_idx]]])
            yield BucketKeys(
                games,
                rows,
                buckets.view(np.int64),
                words[rarest[rows, band_idx]].view(np.int64),
            )


def keys_to_batch(keys: BucketKeys) -> pa.RecordBatch:
    """Return one row per key with its ``bucket``, its ``lead`` and the ``size`` of its game's vector."""
    sizes = keys.games["words"].value_lengths().take(keys.rows)
    return pa.record_batch({"bucket": keys.buckets, "lead": keys.leads, "size": sizes})


def assign_to_packs(keys: BucketKeys, packing: BucketPartitioner) -> pa.RecordBatch:
    """Return one row per game and ``pack``, with the game's ``buckets`` in that pack. Hot buckets are excluded."""
    is_regular = ~_isin_sorted(keys.buckets, packing.crowded)
    rows = keys.rows[is_regular]
    buckets = keys.buckets[is_regular]
    leads = keys.leads[is_regular]
    unique_leads, lead_idx = np.unique(leads, return_inverse=True)
    num_dedicated = np.array(
        [packing.own.get(lead, 0) for lead in unique_leads.tolist()], np.int64
    )[lead_idx]
    packs = np.where(
        num_dedicated > 0,
        leads + buckets % np.maximum(num_dedicated, 1),
        leads % packing.shared,
    )
    order = np.lexsort((packs, rows))
    rows, packs = rows[order], packs[order]
    group_starts = np.flatnonzero(np.diff([rows, packs], prepend=-1).any(axis=0))
    bucket_lists = pa.ListArray.from_arrays(
        np.append(group_starts, len(rows)).astype(np.int32), buckets[order]
    )
    games = keys.games.take(rows[group_starts])
    return games.append_column("pack", pa.array(packs[group_starts])).append_column(
        "buckets", bucket_lists
    )


def list_hot_bucket_members(
    keys: BucketKeys, packing: BucketPartitioner
) -> pa.RecordBatch:
    """Return a ``game_id, bucket`` row for each hot bucket that a game belongs to."""
    is_hot = _isin_sorted(keys.buckets, packing.crowded)
    return pa.record_batch(
        {
            "game_id": keys.games["game_id"].take(keys.rows[is_hot]),
            "bucket": keys.buckets[is_hot],
        }
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.searchsorted(values) < sorted_values.searchsorted(
        values, "right"
    )


def _weighted_minhash(
    words: np.ndarray, weights: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    samples = []
    for salt_chunk in np.array_split(
        salts, len(words) * len(salts) // MAX_DENSE_CELLS + 1
    ):
        uniforms = (
            (_mix_hash(salt_chunk[:, None] ^ words) >> 11).view(np.int64) + 0.5
        ) / 2**53
        samples.append((np.log(uniforms) / weights**2).argmax(axis=1))
    return np.concatenate(samples)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> 32) * _HASH_MULTIPLIER
