"""Label propagation that infers genres for unlabeled games by averaging vectors between games and their players.

Labeled games never change, so their contribution is computed once. The iterations use only the edges to
unlabeled games, which are a small fraction of all edges.
"""

from pyspark.sql import DataFrame

from playshelf.functions import named_exprs
from playshelf.functions.predicates import PLAYED
from playshelf.functions.text import parse_genres
from playshelf.operators.catalog import deduplicate_games
from playshelf.operators.skew import (
    NARROW_ROW_BYTES,
    LookupTable,
    lookup_join,
    hint_by_size,
)
from playshelf.scratch import run_concurrently, materialize, materialize_with_metrics

GENRES_PER_ROW = 32


class _GenreVectorLayout:
    """Layout of a genre vector as array chunks, one row per ``part``. A genre's ``slot`` is its index in the chunk.

    Every broadcast passes through the driver, so vectors are broadcast only if their combined size across all
    ``trips`` (propagation joins) fits the broadcast limit.
    """

    def __init__(self, games: DataFrame, trips: int):
        genres = games.selectExpr("explode(genres) AS genre").distinct()
        num_genres = genres.count()
        self._parts = num_genres // GENRES_PER_ROW + 1
        self._trips = trips
        bucketed = genres.selectExpr(
            "genre", f"pmod(xxhash64(genre), {self._parts}) AS part"
        )
        slots, metrics = materialize_with_metrics(
            bucketed.selectExpr(
                "*", "row_number() OVER (PARTITION BY part ORDER BY genre) - 1 AS slot"
            ),
            width="coalesce(max(slot), 0) + 1",
        )
        self.slots = hint_by_size(slots, num_genres)
        self._width = metrics["width"]

    def summed(
        self, rows: DataFrame, key: str, share: str = "mix[{slot}] * weight"
    ) -> DataFrame:
        """Build one ``mix`` array per key and part by summing the SQL template ``share`` for each slot."""
        sums_sql = ", ".join(
            f"sum({share.format(slot=slot)})" for slot in range(self._width)
        )
        return rows.groupBy(key, "part").agg(*named_exprs(mix=f"array({sums_sql})"))

    def along(
        self, edges: DataFrame, vectors: DataFrame, sources: LookupTable
    ) -> DataFrame:
        """Join each edge to the genre vector of its endpoint in ``sources``."""
        hinted = hint_by_size(
            vectors,
            sources.rows * self._parts * self._trips,
            NARROW_ROW_BYTES + 8 * self._width,
        )
        return lookup_join(edges, hinted, sources.keys)


def propagate_genre_labels(
    library: DataFrame, catalog: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return the propagated ``share`` of each ``genre`` for every played game that has no genres."""
    games = deduplicate_games(catalog, "genre").select(
        "game_id", parse_genres("genre").alias("genres")
    )
    labeled = LookupTable(
        games.filter("size(genres) > 0"), ["game_id"], "octet_length(string(genres))"
    )
    edges = labeled.attach(library.filter(PLAYED).select("user_id", "game_id"), "left")
    unlabeled_edges = edges.filter("genres IS NULL")
    degrees = edges.groupBy("user_id").agg(
        *named_exprs(games="count(*)", unknown="count_if(genres IS NULL)")
    )
    users, unlabeled, layout = run_concurrently(
        library.sparkSession,
        lambda: LookupTable(degrees.filter("unknown > 0"), ["user_id"]),
        lambda: LookupTable(
            unlabeled_edges.groupBy("game_id").agg(*named_exprs(players="count(*)")),
            ["game_id"],
        ),
        lambda: _GenreVectorLayout(labeled.table, trips=2 * max(iterations, 1)),
    )
    unlabeled_edges = materialize(
        unlabeled.attach(users.attach(unlabeled_edges)).select(
            "user_id", "game_id", "games", "players"
        )
    )

    def propagate_to_games(user_vectors: DataFrame) -> DataFrame:
        return layout.along(unlabeled_edges, user_vectors, users).selectExpr(
            "game_id", "part", "mix", "1 / players AS weight"
        )

    user_labels = users.attach(edges).selectExpr(
        "user_id", "size(genres) * games AS among", "explode(genres) AS genre"
    )
    user_labels = layout.summed(
        lookup_join(user_labels, layout.slots, ["genre"]),
        "user_id",
        "if(slot = {slot}, 1 / among, 0)",
    )
    vectors = base_vectors = materialize(
        layout.summed(propagate_to_games(user_labels), "game_id")
    )
    for _ in range(iterations - 1):
        user_messages = layout.along(unlabeled_edges, vectors, unlabeled).selectExpr(
            "*", "1 / games AS weight"
        )
        game_messages = propagate_to_games(layout.summed(user_messages, "user_id"))
        vectors = materialize(
            layout.summed(
                game_messages.unionByName(base_vectors.selectExpr("*", "1D AS weight")),
                "game_id",
            )
        )

    shares = vectors.selectExpr(
        "game_id", "part", "posexplode(mix) AS (slot, share)"
    ).filter("share > 0")
    return lookup_join(shares, layout.slots, ["part", "slot"]).select(
        "game_id", "genre", "share"
    )
