"""Find users with largely overlapping libraries using MinHash LSH, then verify the candidate pairs exactly.

Users with identical libraries are duplicates. Only the canonical user (``original``), the one with the lowest id,
is searched and verified.
"""

import math

from pyspark.sql import DataFrame

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.operators.skew import count_co_occurrences, fan_out, lookup_join
from playshelf.schemas import LIBRARY_KEY
from playshelf.scratch import materialize

MIN_GAMES = 10
MIN_JACCARD = 0.5

# MinHash functions per band. Each selects the game with the lowest hash value in a library.
HASHES_PER_BAND = 4

# Skip bands with fewer distinct games than this, or a game that everyone owns would create hot buckets.
# Even for the smallest libraries, USABLE_BAND_FRACTION of the matching bands remain.
MIN_DISTINCT_HASHES = 3
USABLE_BAND_FRACTION = 0.85

# False negative rate for a pair exactly at the threshold. It is much lower for more similar pairs.
MISS_RATE = 0.01
NUM_BANDS = math.ceil(
    math.log(MISS_RATE)
    / math.log1p(-USABLE_BAND_FRACTION * MIN_JACCARD**HASHES_PER_BAND)
)


def find_overlapping_users(library: DataFrame) -> DataFrame:
    """Return pairs ``user_id < other_id`` with a Jaccard index of at least ``MIN_JACCARD``, with exact counts."""
    owned_games = library.select(*LIBRARY_KEY)
    users = _with_canonical_users(owned_games)
    canonical_libraries = lookup_join(
        owned_games, users.filter("user_id = original"), ["user_id"]
    )

    duplicate_user_buckets = users.filter("copies > 1").selectExpr(
        "user_id", "xxhash64(original) AS bucket"
    )
    candidate_pairs = count_co_occurrences(
        _assign_lsh_buckets(canonical_libraries).unionByName(duplicate_user_buckets),
        "bucket",
        "user_id",
    ).drop("shared")
    for side in ("low", "high"):
        user_attrs = users.selectExpr(
            f"user_id AS {side}",
            f"games AS {side}_games",
            f"original AS {side}_original",
        )
        candidate_pairs = lookup_join(candidate_pairs, user_attrs, [side])
    candidate_pairs = materialize(
        candidate_pairs.filter(
            f"least(low_games, high_games) >= {MIN_JACCARD} * greatest(low_games, high_games)"
        )
    )

    similar_pairs = _verify_candidate_pairs(
        candidate_pairs.filter("low_original != high_original"), owned_games
    )
    for side in ("low", "high"):
        canonical_mapping = users.selectExpr(
            f"original AS {side}_original", f"user_id AS {side}"
        )
        similar_pairs = lookup_join(
            canonical_mapping, similar_pairs, [f"{side}_original"]
        )
    identical_pairs = candidate_pairs.filter("low_original = high_original").selectExpr(
        "*", "low_games AS shared", "1D AS jaccard"
    )
    return similar_pairs.unionByName(identical_pairs).selectExpr(
        "least(low, high) AS user_id",
        "greatest(low, high) AS other_id",
        "shared",
        "jaccard",
    )


def _with_canonical_users(owned_games: DataFrame) -> DataFrame:
    """Return users with at least ``MIN_GAMES`` games, their canonical id (``original``) and group size (``copies``)."""
    fingerprint_exprs = {
        "games": "count(*)",
        "print_1": "bit_xor(xxhash64(game_id))",
        "print_2": "bit_xor(xxhash64(0, game_id))",
    }
    users = materialize(
        owned_games.groupBy("user_id")
        .agg(*named_exprs(**fingerprint_exprs))
        .filter(f"games >= {MIN_GAMES}")
    )
    canonical_users = users.groupBy(*fingerprint_exprs).agg(
        *named_exprs(original="min(user_id)", copies="count(*)")
    )
    return materialize(
        lookup_join(users, canonical_users, list(fingerprint_exprs)).select(
            "user_id", "games", "original", "copies"
        )
    )


def _assign_lsh_buckets(owned_games: DataFrame) -> DataFrame:
    """Assign each user a ``bucket`` per band. Two users' MinHash collision probability is their Jaccard index."""
    minhashes_sql = ", ".join(
        f"min_by(game_id, xxhash64(mixed + {hash_index}))"
        for hash_index in range(HASHES_PER_BAND)
    )
    salt_sql = f"pmod(xxhash64(game_id), ceil(games * {NUM_BANDS} / {settings.GROUP_ROWS.of(owned_games)}))"
    return (
        fan_out(
            owned_games.selectExpr(*LIBRARY_KEY, f"{salt_sql} AS part"),
            "user_id",
            "part",
        )
        .selectExpr(*LIBRARY_KEY, f"explode(sequence(1, {NUM_BANDS})) AS band")
        .selectExpr("*", "shiftright(xxhash64(game_id, band), 1) AS mixed")
        .groupBy("user_id", "band")
        .agg(*named_exprs(draws=f"array({minhashes_sql})"))
        .filter(f"size(array_distinct(draws)) >= {MIN_DISTINCT_HASHES}")
        .selectExpr("user_id", "xxhash64(band, draws) AS bucket")
    )


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, owned_games: DataFrame
) -> DataFrame:
    """Compute exact ``shared`` and ``jaccard`` values for canonical user pairs and keep those reaching the threshold."""
    return (
        lookup_join(
            candidate_pairs, owned_games.withColumnRenamed("user_id", "low"), ["low"]
        )
        .join(
            owned_games.withColumnRenamed("user_id", "high"),
            ["high", "game_id"],
            "left_semi",
        )
        .groupBy("low_original", "high_original", "low_games", "high_games")
        .agg(
            *named_exprs(
                shared="count(*)",
                jaccard="count(*) / (low_games + high_games - count(*))",
            )
        )
        .filter(f"jaccard >= {MIN_JACCARD}D")
    )
