"""Market basket analysis of completed games. A basket is the set of games that one user has completed."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.functions.numbers import from_millionths_sql, to_millionths_sql
from playshelf.operators.library import completed
from playshelf.operators.skew import (
    LookupTable,
    count_co_occurrences,
    fan_out,
    lookup_join,
    hint_shuffle,
    hint_by_size,
    top_n,
)
from playshelf.schemas import LIBRARY_KEY
from playshelf.scratch import materialize, materialize_with_metrics

MIN_SHARED_COMPLETERS = 2

PAIR = ("low", "high")
TRIPLE = ("first", "second", "third")


class Baskets:
    """Mines frequent games, pairs and triples from the non-empty baskets of a library."""

    def __init__(self, library: DataFrame):
        self.items = completed(library).select(*LIBRARY_KEY)
        basket_sizes = self.items.groupBy("user_id").agg(*named_exprs(size="count(*)"))
        self.count, self._largest = basket_sizes.selectExpr(
            "count(*)", "coalesce(max_by(user_id, size), 0)"
        ).first()

    def games(self, min_users: int) -> DataFrame:
        """Return the games in at least ``min_users`` baskets, with their count and whether the largest contains them."""
        return _measured(self._counted(min_users))

    def twins(self, min_users: int) -> DataFrame:
        """Return ``games`` with the ``lowest`` game id that has the same set of baskets, compared by a 128-bit hash."""
        fingerprints = {
            "print_1": "bit_xor(xxhash64(user_id))",
            "print_2": "bit_xor(xxhash64(0, user_id))",
        }
        games = materialize(self._counted(min_users, **fingerprints))
        join_keys = ["users", *fingerprints]
        return lookup_join(
            games,
            games.groupBy(*join_keys).agg(*named_exprs(lowest="min(game_id)")),
            join_keys,
        ).drop(*fingerprints)

    def _counted(self, min_users: int, **aggregates: str) -> DataFrame:
        agg_exprs = named_exprs(
            users="count(*)",
            in_largest=f"bool_or(user_id = {self._largest})",
            **aggregates,
        )
        return (
            self.items.groupBy("game_id")
            .agg(*agg_exprs)
            .filter(f"users >= {min_users}")
        )

    def pairs(self, games: DataFrame, min_users: int) -> DataFrame:
        """Return the pairs ``low < high`` of ``games`` in at least ``min_users`` baskets. Requires ``min_users >= 2``."""
        return self._with_largest(
            count_co_occurrences(self._others(games), "user_id", "game_id"),
            PAIR,
            games,
            min_users,
        )

    def triples(self, games: DataFrame, pairs: DataFrame, min_users: int) -> DataFrame:
        """Return the triples ``first < second < third`` that occur in at least ``min_users`` baskets.

        A triple is counted only if all three of its pairs are in ``pairs``. Identical baskets are expanded once.
        A basket is shuffled once per chunk of its games, which spreads a large basket across multiple tasks.
        """
        adjacency_lists = pairs.groupBy("low").agg(
            *named_exprs(later="collect_list(high)")
        )
        adjacency_lookup = LookupTable(adjacency_lists, ["low"], "8 * size(later)")
        chunk_size = settings.CHUNK_ITEMS.of(pairs)
        chunks = (
            self._others(games)
            .groupBy("user_id")
            .agg(*named_exprs(basket="sort_array(collect_list(game_id))"))
            .filter("size(basket) > 2")
            .groupBy("basket")
            .agg(*named_exprs(copies="count(*)"))
            .selectExpr(
                "*", f"explode(sequence(1, size(basket), {chunk_size})) AS start"
            )
        )
        prefix_pairs = (
            adjacency_lookup.attach(
                fan_out(chunks).selectExpr(
                    "*", f"explode(slice(basket, start, {chunk_size})) AS low"
                )
            )
            .selectExpr(
                "copies", "low AS first", "array_intersect(later, basket) AS basket"
            )
            .selectExpr("*", "explode_outer(basket) AS low")
        )
        triples = (
            adjacency_lookup.attach(prefix_pairs)
            .selectExpr(
                "copies",
                "first",
                "low AS second",
                "explode(array_intersect(later, basket)) AS third",
            )
            .groupBy(*TRIPLE)
            .agg(*named_exprs(shared="sum(copies)"))
        )
        return self._with_largest(triples, TRIPLE, games, min_users)

    def _others(self, games: DataFrame) -> DataFrame:
        """Return the basket items that are in ``games``, excluding the largest basket.

        Any itemset shared by two baskets also occurs outside the largest one. The largest basket, which could produce
        more itemsets than all others combined, is therefore never expanded: it only adds one to existing counts.
        """
        return lookup_join(
            self.items.filter(f"user_id != {self._largest}"),
            games,
            ["game_id"],
            "left_semi",
        )

    @staticmethod
    def _with_largest(
        itemsets: DataFrame,
        item_cols: tuple[str, ...],
        games: DataFrame,
        min_users: int,
    ) -> DataFrame:
        """Return the itemsets that reach ``min_users`` once the largest basket is counted, with per-item counts."""
        itemsets = itemsets.filter(f"shared >= {min_users - 1}")
        for item_col in item_cols:
            itemsets = lookup_join(
                itemsets,
                games.toDF(item_col, f"{item_col}_users", f"{item_col}_in_largest"),
                [item_col],
            )
        in_largest = " AND ".join(f"{item_col}_in_largest" for item_col in item_cols)
        itemsets = itemsets.selectExpr(
            "* EXCEPT (shared)", f"shared + int({in_largest}) AS shared"
        )
        return itemsets.filter(f"shared >= {min_users}")


def find_co_completed_games(library: DataFrame, n: int = 10) -> DataFrame:
    """Return each game's top ``n`` neighbors by cosine similarity of the sets of users who completed them.

    Games completed by exactly the same users, such as those owned by only a few collectors, form an equivalence class.
    Pairs are computed only for the lowest game id in each class, and the other members reuse its neighbor list.
    """
    baskets = Baskets(library)
    game_classes = materialize(baskets.twins(MIN_SHARED_COMPLETERS))
    pairs = baskets.pairs(
        _measured(game_classes.filter("game_id = lowest").drop("lowest")),
        MIN_SHARED_COMPLETERS,
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, low, high, high, low) AS (lowest, partner)",
        "shared",
        f"{from_millionths_sql(to_millionths_sql('shared / sqrt(double(low_users) * high_users)'))} AS similarity",
    )
    self_pairs = game_classes.filter("game_id = lowest").selectExpr(
        "lowest", "lowest", "users", "1D"
    )

    # Keep n + 1 candidates, because each game is later removed from its own copy of the class's neighbor list.
    order_by = "similarity DESC, other_id"
    class_members = top_n(game_classes, ["lowest"], "game_id", n + 1).selectExpr(
        "lowest AS partner", "game_id AS other_id"
    )
    nearest_classes = top_n(
        symmetric_pairs.union(self_pairs), ["lowest"], "similarity DESC, partner", n + 1
    ).drop("rank")
    class_neighbors = top_n(
        lookup_join(nearest_classes, class_members, ["partner"]),
        ["lowest"],
        order_by,
        n + 1,
    ).drop("rank")
    neighbors = lookup_join(
        game_classes.select("game_id", "lowest"),
        hint_shuffle(class_neighbors),
        ["lowest"],
    ).filter("game_id != other_id")
    return top_n(neighbors, ["game_id"], order_by, n).select(
        "game_id", "rank", "other_id", "shared", "similarity"
    )


def _measured(games: DataFrame) -> DataFrame:
    games, metrics = materialize_with_metrics(games, rows="count(*)")
    return hint_by_size(games, metrics["rows"])


def recommend_unowned_games(
    library: DataFrame, neighbors: DataFrame, n: int = 10
) -> DataFrame:
    """Return each user's top ``n`` unowned games, scored by summed similarity to the user's completed games."""
    candidates = (
        lookup_join(completed(library).select(*LIBRARY_KEY), neighbors, ["game_id"])
        .groupBy("user_id", *named_exprs(game_id="other_id"))
        .agg(
            *named_exprs(
                score=from_millionths_sql(f"sum({to_millionths_sql('similarity')})"),
                votes="count(*)",
            )
        )
        .join(library, list(LIBRARY_KEY), "left_anti")
    )
    return top_n(candidates, ["user_id"], "score DESC, game_id", n).select(
        "user_id", "rank", "game_id", "score", "votes"
    )


def find_frequent_itemsets(
    library: DataFrame, min_users: int = 3, min_support: float = 0.002
) -> DataFrame:
    """Return the pairs and triples in at least ``min_users`` baskets and a ``min_support`` fraction of all, with lift.

    The number of frequent games is at most the mean basket size divided by ``min_support``. This bounds the size
    of the arrays used to find triples, regardless of the number of users.
    """
    if min_users < 2 or min_support <= 0:
        raise ValueError(
            "A frequent set needs at least two baskets and a share above 0"
        )
    baskets = Baskets(library)
    min_count = max(min_users, math.ceil(baskets.count * Fraction(str(min_support))))
    games = baskets.games(min_count)
    pairs = materialize(baskets.pairs(games, min_count))

    def summarize_itemsets(itemsets: DataFrame, *item_cols: str) -> DataFrame:
        expected_support = " * ".join(
            f"({item_col}_users / {baskets.count})" for item_col in item_cols
        )
        return itemsets.selectExpr(
            f"array_join(array({', '.join(item_cols)}), ',') AS games",
            f"{len(item_cols)} AS size",
            "shared AS users",
            f"shared / {baskets.count} / ({expected_support}) AS lift",
        )

    return summarize_itemsets(pairs, *PAIR).unionByName(
        summarize_itemsets(baskets.triples(games, pairs, min_count), *TRIPLE)
    )
