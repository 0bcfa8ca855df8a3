"""Partition a taste profile's games into tiles (seed block x candidate block) and run a kernel on each tile."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.kernels import taste
from playshelf.kernels.pack import CANDIDATE, MODEL_TERM, SEED, Pack, lots
from playshelf.operators.matching.dictionary import EncodedDocuments, term_word_ids_sql
from playshelf.operators.seeds import TASTE_KEY
from playshelf.operators.skew import get_shuffle_partitions

GAME_KEY = [*TASTE_KEY, "game_id"]
RULE_COLUMNS = ["seeds", "min_df", "max_df", "k", "k_if_seed"]

IS_SEED = f"role = {SEED}"
IS_CANDIDATE = f"role = {CANDIDATE}"


class Kernel(NamedTuple):
    """A function mapping a pack of tiles to rows of ``GAME_KEY`` plus ``columns``; {word} is the token's SQL type."""

    function: Callable[[Pack], Iterator[pa.Table]]
    columns: str


NEIGHBOR_SUMS_KERNEL = Kernel(
    taste.compute_neighbor_sums,
    "k bigint, matched bigint, total bigint, closest array<bigint>, similarities array<bigint>",
)
RANKED_PAIRS_KERNEL = Kernel(
    taste.rank_pairs, "k bigint, seed_id bigint, similarity bigint, rank bigint"
)
SHARED_TERMS_KERNEL = Kernel(
    taste.find_shared_terms,
    "k bigint, seed_id bigint, word {word}, next_word {word}, product double",
)
TERM_WEIGHTS_KERNEL = Kernel(
    taste.vectors, "is_seed boolean, word {word}, next_word {word}, weight double"
)


def block_count_aggregates(games: DataFrame) -> dict[str, str]:
    """Return SQL aggregates for a taste profile's seed and candidate block counts and total rows across its tiles."""
    seed_count = f"count_if({IS_SEED})"
    candidate_count = f"count_if({IS_CANDIDATE})"
    seed_blocks = f"greatest(ceil({seed_count} / {settings.TILE_SEEDS.of(games)}), 1)"
    candidate_blocks = (
        f"greatest(ceil({candidate_count} / {settings.TILE_ROWS.of(games)}), 1)"
    )
    return {
        "seed_blocks": seed_blocks,
        "candidate_blocks": candidate_blocks,
        "tiled_rows": f"{seed_count} * {candidate_blocks} + {candidate_count} * {seed_blocks}",
    }


def place(games: DataFrame, floor: str = "0L") -> DataFrame:
    """Hash each seed or candidate to a block and replicate it for every block of the opposite side."""
    other_blocks_sql = (
        f"explode(sequence(0, if({IS_SEED}, candidate_blocks, seed_blocks) - 1))"
    )
    return games.selectExpr("*", f"{other_blocks_sql} AS other").selectExpr(
        *GAME_KEY,
        *RULE_COLUMNS,
        "role",
        f"{floor} AS floor",
        "0D AS idf",
        f"if({IS_SEED}, other, pmod(xxhash64(game_id), candidate_blocks)) AS candidate_block",
        f"if({IS_SEED}, pmod(xxhash64(game_id), seed_blocks), other) AS seed_block",
    )


def run(
    kernel: Kernel, tiles: DataFrame, documents: EncodedDocuments, tiled_rows: int
) -> DataFrame:
    """Join the tiled games to their tokens and run ``kernel``. For model terms, ``game_id`` is the dictionary id.

    Most tiles are tiny, so they are batched into packs, with a user's tiles co-located. A pack receives each game's
    tokens and counts its terms only once, however many of its users own the game. Python loads a whole pack into
    memory, so the pack count is chosen to bound both tokens and rows per pack; rows dominate for short texts.
    """
    num_partitions = get_shuffle_partitions(tiles)
    num_full_packs = max(
        tiled_rows * documents.words_per_game // settings.PACK_WORDS.of(tiles),
        tiled_rows // settings.PACK_ROWS.of(tiles),
    )
    num_packs = num_partitions * (1 + num_full_packs // num_partitions)
    pack_sql = f"int(pmod(xxhash64(user_id, candidate_block, seed_block), {num_packs})) AS pack"
    assignments = tiles.selectExpr(
        pack_sql, "game_id", f"role = {MODEL_TERM} AS is_term", "struct(*) AS place"
    )

    def group_by_pack_and_game(df: DataFrame, **extra_aggregates: str) -> DataFrame:
        by_game = df.repartitionById(num_partitions, "pack").groupBy(
            "pack", "game_id", "is_term"
        )
        return by_game.agg(
            *named_exprs(places="collect_list(place)", **extra_aggregates)
        )

    if documents.table.is_small:
        games = documents.table.attach(group_by_pack_and_game(assignments), "left")
    else:
        # Join only the distinct (pack, game) keys to the tokens, so tile assignments shuffle directly to their pack.
        game_tokens = documents.table.attach(
            assignments.filter("NOT is_term").drop("place").distinct()
        )
        games = group_by_pack_and_game(
            assignments.unionByName(game_tokens, allowMissingColumns=True),
            words="any_value(words, true)",
        )
    if documents.dictionary:
        games = games.selectExpr(
            "*", f"if(is_term, {term_word_ids_sql('game_id')}, NULL) AS term_words"
        )
    columns = kernel.columns.format(word="int" if documents.dictionary else "string")
    kernel_fn = kernel.function
    schema = f"user_id bigint, strategy string, game_id bigint, {columns}"

    def run_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in lots(pa.Table.from_batches(batches)):
            for result in kernel_fn(chunk):
                yield from result.to_batches()
        # Python workers are reused across tasks, so release memory that Arrow's pool would otherwise retain.
        pa.default_memory_pool().release_unused()

    return (
        games.drop("game_id", "is_term").groupBy("pack").applyInArrow(run_pack, schema)
    )
