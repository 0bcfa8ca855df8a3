"""Strategies for selecting the seed games that make up a user's taste profile and fitting a model on them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.operators.library import (
    TOP_PLAYTIME_PERCENT,
    completed,
    filter_recently_played,
    filter_top_playtime,
)
from playshelf.operators.skew import (
    LookupTable,
    lookup_join,
    hint_by_size,
    get_shuffle_partitions,
)
from playshelf.scratch import run_concurrently, materialize, materialize_with_metrics

# Each user has one taste profile per strategy. Profiles are independent of each other.
TASTE_KEY = ("user_id", "strategy")

# Percentage of the seeds used as nearest neighbors when scoring a candidate.
NEIGHBOR_PERCENT = 10

# Approximate size of a short word, used to estimate word counts from text sizes.
_WORD_BYTES = 4


@dataclass(frozen=True)
class Strategy:
    """A seed selection rule and its model parameters.

    A term is kept if its document frequency is between ``min_df_pct`` and ``max_df_pct`` percent of the seeds.
    With ``min_neighbors`` above 0, users with only a few seeds still get scores. Users with fewer than
    ``min_seeds`` seeds get no recommendations.
    """

    name: str
    select_seeds: Callable[[DataFrame], DataFrame]
    min_df_pct: int
    max_df_pct: int
    min_neighbors: int = 0
    min_seeds: int = 0

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"A strategy's name must be a plain word, not {self.name!r}"
            )


def make_playtime_strategy(percent: int = TOP_PLAYTIME_PERCENT) -> Strategy:
    return Strategy(
        "playtime",
        lambda library: materialize(filter_top_playtime(library, percent)),
        10,
        80,
    )


BY_PLAYTIME = make_playtime_strategy()
BY_COMPLETED = Strategy("completed", completed, 5, 50)
BY_RECENT = Strategy(
    "recent", filter_recently_played, 5, 50, min_neighbors=1, min_seeds=1
)
STRATEGIES = (BY_PLAYTIME, BY_COMPLETED, BY_RECENT)


def get_strategy(name: str) -> Strategy:
    for strategy in STRATEGIES:
        if strategy.name == name:
            return strategy
    raise ValueError(
        f"Unknown strategy {name!r}; choose from {[s.name for s in STRATEGIES]}"
    )


def select_seeds(
    library: DataFrame, strategies: Sequence[Strategy] = STRATEGIES
) -> DataFrame:
    """Return one row per user, strategy and seed game."""
    seed_dfs = (
        s.select_seeds(library).selectExpr(
            "user_id", f"'{s.name}' AS strategy", "game_id", "playtime_forever"
        )
        for s in strategies
    )
    return reduce(DataFrame.unionByName, seed_dfs)


def explode_strategies(df: DataFrame, strategies: Sequence[Strategy]) -> DataFrame:
    """Repeat each row once per strategy, adding a ``strategy`` column."""
    names_sql = ", ".join(f"'{strategy.name}'" for strategy in strategies)
    return df.selectExpr("*", f"explode(array({names_sql})) AS strategy")


def count_seeds(seeds: DataFrame) -> DataFrame:
    return seeds.groupBy(*TASTE_KEY).agg(*named_exprs(seeds="count(*)"))


def aggregate_seed_texts(
    seeds: DataFrame,
    texts: DataFrame,
    text_bytes_sql: str,
    count: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Join the seeds to their profile's ``seeds`` count and to ``texts``, then aggregate them with ``count``.

    The second argument to ``count`` says whether each profile is in a single partition, so that counting its words
    needs no further shuffle. This holds for profiles that fit in one task. Larger profiles are split across
    partitions and aggregated in a second call.
    """
    metric_exprs = {
        "tastes": "count(*)",
        "seeds": "coalesce(sum(seeds), 0)",
        "largest": "coalesce(max(seeds), 0)",
    }
    text_lookup, (seed_counts, metrics) = run_concurrently(
        seeds.sparkSession,
        lambda: LookupTable(texts, ["game_id"], text_bytes_sql),
        lambda: materialize_with_metrics(count_seeds(seeds), **metric_exprs),
    )
    seeds_with_counts = lookup_join(
        seeds.select(*TASTE_KEY, "game_id"),
        hint_by_size(seed_counts, metrics["tastes"]),
        TASTE_KEY,
    )
    max_seeds = min(
        settings.TILE_SEEDS.of(seeds), metrics["seeds"] // get_shuffle_partitions(seeds)
    )
    min_tasks = (
        metrics["seeds"]
        * text_lookup.row_bytes
        // (_WORD_BYTES * settings.PACK_WORDS.of(seeds))
    )
    small_profile_counts = count(
        text_lookup.attach(
            seeds_with_counts.filter(f"seeds <= {max_seeds}"),
            partition_by=TASTE_KEY,
            min_tasks=min_tasks,
        ),
        True,
    )
    if metrics["largest"] <= max_seeds:
        return small_profile_counts
    large_profile_texts = text_lookup.attach(
        seeds_with_counts.filter(f"seeds > {max_seeds}"),
        partition_by=(*TASTE_KEY, "game_id"),
        min_tasks=min_tasks,
    )
    return small_profile_counts.unionByName(count(large_profile_texts, False))


def with_strategy_params(
    profiles: DataFrame, strategies: Sequence[Strategy]
) -> DataFrame:
    """Add the model parameters derived from each profile's strategy and ``seeds`` count.

    ``min_df`` and ``max_df`` bound a term's document frequency among the seeds. ``k`` is a candidate's number of
    neighbors, or ``k_if_seed`` if the candidate is itself a seed. ``idle_score`` is the score when it has none.
    """

    def param_sql(field: str) -> str:
        cases = " ".join(
            f"WHEN '{s.name}' THEN {getattr(s, field):d}" for s in strategies
        )
        return f"(CASE strategy {cases} END)"

    def neighbor_count_sql(seed_count_sql: str) -> str:
        return f"least({seed_count_sql}, greatest({param_sql('min_neighbors')}, {seed_count_sql} * {NEIGHBOR_PERCENT} div 100))"

    return profiles.selectExpr(
        "*",
        f"greatest((seeds * {param_sql('min_df_pct')} + 99) div 100, 1) AS min_df",
        f"seeds * {param_sql('max_df_pct')} div 100 AS max_df",
        f"{neighbor_count_sql('seeds')} AS k",
        f"{neighbor_count_sql('greatest(seeds - 1, 0)')} AS k_if_seed",
        f"if({param_sql('min_neighbors')} > 0, 0D, NULL) AS idle_score",
        f"seeds >= {param_sql('min_seeds')} AS gets_list",
    )
