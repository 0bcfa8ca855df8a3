"""Find games with similar descriptions across the catalog without comparing all pairs.

Each vector's words are sorted by ascending document frequency. If w is the rarest word two games share, their
cosine similarity depends only on their suffixes starting at w, and is bounded by the product of the suffix norms.
A game is therefore bucketed only under words whose suffix norm still reaches the threshold, which prunes the
buckets of common words. This is the length-bounded prefix filter of Bayardo, Ma and Srikant (2007) and of
Anastasiu and Karypis (2014). It has no false negatives, but at a low threshold its buckets grow with the catalog,
so by default it is applied only to rare words. Pairs that share no rare word are found by bucketing on several
common words, sampled by weight. Those buckets are much smaller, but miss a few percent of the pairs.
All reported similarities are exact.

Games whose vectors match on every word used by more than one game are duplicates. Only the canonical game
(``original``), the one with the lowest id, is searched.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.functions.numbers import from_millionths_sql, to_millionths_sql
from playshelf.kernels import cosine as kernels
from playshelf.kernels.arrays import MILLION
from playshelf.kernels.sampling import (
    BucketKeys,
    BucketPartitioner,
    generate_common_word_keys,
    list_hot_bucket_members,
    assign_to_packs,
    keys_to_batch,
)
from playshelf.operators.catalog_vectors import catalog_weights
from playshelf.operators.graphs.components import connected_components
from playshelf.operators.skew import (
    fan_out,
    lookup_join,
    hint_shuffle,
    hint_by_size,
    get_shuffle_partitions,
    top_n,
)
from playshelf.scratch import materialize, materialize_with_metrics

_FINGERPRINT_COLUMNS = ["print_1", "print_2"]
_NEIGHBOR_SCHEMA = "game_id bigint, other_id bigint, similarity bigint"

# Multiplier for the rows per block. Only common words produce large buckets, and their suffixes are short.
_BLOCK_SCALE = 4

# Bucket keys per game and sampled words per key. Recall is about 97% for a cosine similarity of 0.5 or more.
KEYS, KEY_WORDS = 640, 4

# Maximum document frequency of a rare word.
RARE_GAMES = 256

# Packs are planned on a sample of the games, sized so that a full block has about this many sampled rows.
_PLANNING_ROWS = 128


def find_nearest_games(
    documents: DataFrame, min_similarity: float = 0.5, n: int = 10, exact: bool = False
) -> DataFrame:
    """Return each game's ``n`` nearest neighbors with a similarity of at least ``min_similarity``."""
    threshold = round(min_similarity * MILLION)
    canonical_mapping, canonical_vectors = _deduplicate_vectors(documents)
    kernel = partial(kernels.find_top_neighbors, threshold=threshold, count=n)
    matches = _search_buckets(
        _bucket_by_prefix(canonical_vectors, threshold, only_rare=not exact),
        kernel,
        _NEIGHBOR_SCHEMA,
    )
    if not exact:
        matches = matches.unionByName(
            _search_by_sampled_words(canonical_vectors, threshold, n)
        )
    self_pairs = canonical_vectors.selectExpr(
        "game_id", "game_id AS other_id", "copy_similarity AS similarity"
    )
    # A pair can occur in several buckets. In its rarest word's bucket, the suffix dot product is the full cosine.
    canonical_pairs = (
        matches.unionByName(self_pairs.filter(f"similarity >= {threshold}"))
        .groupBy(*named_exprs(original="game_id", partner="other_id"))
        .agg(*named_exprs(similarity="max(similarity)"))
    )
    # Keep n + 1 neighbors, because duplicates share one list and each removes itself from it.
    order = "similarity DESC, other_id"
    lowest_ids = top_n(canonical_mapping, ["original"], "game_id", n + 1).selectExpr(
        "original AS partner", "game_id AS other_id"
    )
    neighbors = top_n(
        lookup_join(canonical_pairs, lowest_ids, ["partner"]),
        ["original"],
        order,
        n + 1,
    ).drop("rank")
    pairs = lookup_join(canonical_mapping, neighbors, ["original"]).filter(
        "game_id != other_id"
    )
    return top_n(pairs, ["game_id"], order, n).selectExpr(
        "game_id",
        "other_id",
        "rank",
        f"{from_millionths_sql('similarity')} AS similarity",
    )


def find_game_families(
    games: DataFrame, documents: DataFrame, min_similarity: float = 0.8
) -> DataFrame:
    """Assign each of the distinct ``games`` to a family: its connected component in the similarity graph."""
    threshold = round(min_similarity * MILLION)
    canonical_mapping, canonical_vectors = _deduplicate_vectors(documents)
    kernel = partial(kernels.find_spanning_edges, threshold=threshold)
    components = connected_components(
        _search_buckets(
            _bucket_by_prefix(canonical_vectors, threshold),
            kernel,
            "low bigint, high bigint",
        )
    )
    non_root_members = materialize(
        lookup_join(
            canonical_mapping,
            components.withColumnRenamed("node", "original"),
            ["original"],
            "left",
        )
        .filter(f"root IS NOT NULL OR copy_similarity >= {threshold}")
        .selectExpr("game_id", "coalesce(root, original) AS family_id")
        .filter("game_id != family_id")
    )
    family_sizes = non_root_members.groupBy("family_id").agg(
        *named_exprs(family_size="count(*) + 1")
    )
    members = games.join(non_root_members, "game_id", "left")
    members = members.selectExpr("game_id", "coalesce(family_id, game_id) AS family_id")
    return lookup_join(members, family_sizes, ["family_id"], "left").fillna(
        1, ["family_size"]
    )


def _build_shared_word_vectors(documents: DataFrame) -> DataFrame:
    """Build each game's vector of words shared with other games, rarest first, and its 128-bit fingerprint.

    Each element of ``entries`` holds the hashed ``word``, its ``weight`` and the suffix norm, ``rest``.
    """
    suffix_window = (
        "PARTITION BY game_id ORDER BY df DESC, word DESC ROWS UNBOUNDED PRECEDING"
    )
    words_sql = "entries.word"
    weights_sql = "CAST(entries.weight AS array<decimal(13, 12)>)"
    return (
        catalog_weights(documents)
        .filter("df > 1")
        .selectExpr("game_id", "df", "xxhash64(word) AS word", "weight")
        .selectExpr("*", f"sqrt(sum(weight * weight) OVER ({suffix_window})) AS rest")
        .groupBy("game_id")
        .agg(
            *named_exprs(
                entries="sort_array(collect_list(struct(df, word, weight, rest)))"
            )
        )
        .selectExpr(
            "*",
            f"xxhash64({words_sql}, {weights_sql}) AS print_1",
            f"xxhash64({weights_sql}, {words_sql}) AS print_2",
        )
    )


def _deduplicate_vectors(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the game-to-``original`` mapping and the canonical vectors, both with ``copy_similarity``."""
    vectors = materialize(_build_shared_word_vectors(documents))
    distinct_vectors = vectors.groupBy(*_FINGERPRINT_COLUMNS).agg(
        *named_exprs(game_id="min(game_id)", entries="min_by(entries, game_id)")
    )
    canonical_vectors = materialize(
        fan_out(distinct_vectors, "game_id").selectExpr(
            *_FINGERPRINT_COLUMNS,
            "game_id",
            "entries.word AS words",
            "entries.weight AS weights",
            "entries.rest AS rests",
            f"size(filter(entries.df, df -> df <= {RARE_GAMES})) AS rare_words",
            f"{to_millionths_sql('pow(entries[0].rest, 2)')} AS copy_similarity",
        )
    )
    canonical_mapping = lookup_join(
        vectors,
        canonical_vectors.selectExpr(
            *_FINGERPRINT_COLUMNS, "game_id AS original", "copy_similarity"
        ),
        _FINGERPRINT_COLUMNS,
    )
    return (
        canonical_mapping.select("game_id", "original", "copy_similarity"),
        canonical_vectors,
    )


def _deduplicate_buckets(entries: DataFrame) -> DataFrame:
    """Return the first ``bucket`` and its ``size`` for each distinct set of two or more games.

    Without deduplication, a few long, similar texts would be compared once for each of their words.
    """
    fingerprint_exprs = {
        "print_1": "bit_xor(xxhash64(game_id))",
        "print_2": "bit_xor(xxhash64(0, game_id))",
    }
    return (
        entries.groupBy("bucket")
        .agg(
            *named_exprs(**fingerprint_exprs, size="count(*)", position="min(position)")
        )
        .filter("size > 1")
        .groupBy(*fingerprint_exprs, "size")
        .agg(*named_exprs(bucket="min_by(bucket, position)"))
        .select("bucket", "size")
    )


def _search_by_sampled_words(
    canonical_vectors: DataFrame, threshold: int, n: int
) -> DataFrame:
    """Find each game's top neighbors in those of its ``KEYS`` buckets that are keyed on common words.

    Games that are similar on common words alone are very likely to share such a bucket. Each vector is shuffled
    once per pack of buckets.
    """
    vectors = canonical_vectors.selectExpr(
        "game_id", "words", "weights", "rare_words", "get(rests, rare_words) AS rest"
    )
    vectors = vectors.filter(f"rest >= {(threshold - 1) / MILLION}D")
    partitioner = _plan_packs(vectors)
    schema = vectors.selectExpr(
        "*", "bigint(NULL) AS pack", "CAST(NULL AS array<bigint>) AS buckets"
    ).schema
    packs = fan_out(
        _map_bucket_keys(
            vectors, partial(assign_to_packs, packing=partitioner), schema
        ),
        "pack",
    ).groupBy("pack")
    kernel = partial(kernels.best_partners_in_pack, threshold=threshold, count=n)
    matches = packs.applyInArrow(lambda pack: kernel(pack), _NEIGHBOR_SCHEMA)
    if not len(partitioner.crowded):
        return matches
    hot_bucket_members = _map_bucket_keys(
        vectors,
        partial(list_hot_bucket_members, packing=partitioner),
        "game_id bigint, bucket bigint",
    )
    entries = (
        materialize(hot_bucket_members)
        .selectExpr("*", "bucket AS position")
        .join(hint_shuffle(vectors), "game_id")
    )
    return matches.unionByName(
        _search_buckets(
            entries,
            partial(kernels.find_top_neighbors, threshold=threshold, count=n),
            _NEIGHBOR_SCHEMA,
        )
    )


def _plan_packs(vectors: DataFrame) -> BucketPartitioner:
    """Estimate bucket and pack sizes from a sample. This affects partitioning, not which buckets are searched."""
    block_rows = _BLOCK_SCALE * settings.TILE_ROWS.of(vectors)
    pack_words = settings.PACK_WORDS.of(vectors)
    sample_step = max(block_rows // _PLANNING_ROWS, 1)
    sample = vectors.filter(f"pmod(xxhash64(game_id, 'plan'), {sample_step}) = 0")
    keys, metrics = materialize_with_metrics(
        _map_bucket_keys(sample, keys_to_batch, "bucket bigint, lead bigint, size int"),
        words=f"{sample_step} * coalesce(sum(size), 0)",
    )
    hot_leads = (
        keys.groupBy("lead")
        .agg(*named_exprs(words=f"{sample_step} * sum(size)"))
        .filter(f"words > {pack_words}")
    )
    hot_buckets = (
        keys.groupBy("bucket").count().filter(f"{sample_step} * count > {block_rows}")
    )
    return BucketPartitioner(
        shared=get_shuffle_partitions(vectors) + metrics["words"] // pack_words,
        own=dict(
            hot_leads.selectExpr(
                "lead", f"ceil(words / {_BLOCK_SCALE * pack_words})"
            ).collect()
        ),
        crowded=np.sort(hot_buckets.select("bucket").toArrow()["bucket"].to_numpy()),
    )


def _map_bucket_keys(
    vectors: DataFrame,
    to_batch: Callable[[BucketKeys], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    generate_keys = partial(generate_common_word_keys, keys=KEYS, key_words=KEY_WORDS)
    return vectors.mapInArrow(
        lambda batches: map(to_batch, generate_keys(batches)), schema
    )


def _bucket_by_prefix(
    vectors: DataFrame, threshold: int, only_rare: bool = False
) -> DataFrame:
    """Bucket each vector's suffixes by their first word, so every pair reaching ``threshold`` shares a bucket.

    With ``only_rare``, this is guaranteed only for pairs that share a rare word.
    """
    suffix_norms_sql = "slice(rests, 1, rare_words)" if only_rare else "rests"
    prefix_filter_sql = (
        f"filter({suffix_norms_sql}, rest -> rest >= {(threshold - 1) / MILLION}D)"
    )
    return vectors.selectExpr(
        "*", f"posexplode({prefix_filter_sql}) AS (position, rest)"
    ).selectExpr(
        "game_id",
        "position",
        "rest",
        "words[position] AS bucket",
        "slice(words, position + 1, size(words)) AS words",
        "slice(weights, position + 1, size(words)) AS weights",
    )


def _search_buckets(
    entries: DataFrame, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Partition the entries into tiles that cover every pair within a bucket, and run ``kernel`` on each tile."""
    bucket_sizes, metrics = materialize_with_metrics(
        _deduplicate_buckets(entries),
        buckets="count(*)",
        entries="coalesce(sum(size), 0)",
    )

    # Small buckets are packed together. Large buckets are split into blocks, with one tile per pair of blocks.
    tile_rows = settings.TILE_ROWS.of(entries)
    num_packs = metrics["entries"] // tile_rows + 1
    block_rows = _BLOCK_SCALE * tile_rows
    block_counts = hint_by_size(
        bucket_sizes.selectExpr("bucket", f"ceil(size / {block_rows}) AS blocks"),
        metrics["buckets"],
    )
    tiles = (
        lookup_join(entries, block_counts, ["bucket"])
        .selectExpr("*", "pmod(xxhash64(game_id), blocks) AS block")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .selectExpr(
            *entries.columns,
            "block",
            f"if(blocks > 1, bucket, pmod(bucket, {num_packs})) AS pack",
            "least(block, other) * blocks + greatest(block, other) AS block_pair",
        )
    )
    grouped_tiles = fan_out(tiles, "pack", "block_pair").groupBy("pack", "block_pair")
    return grouped_tiles.applyInArrow(lambda tile: kernel(tile), schema)
