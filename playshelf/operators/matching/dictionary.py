"""Encodings used to send game documents to the tiles.

A document is sent as its token sequence. Bigrams are adjacent tokens, so the sequence determines every term and is
far smaller than a list of term counts. A catalog too large to broadcast is dictionary-encoded as 32-bit ids.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.kernels.words import encode_word_ids
from playshelf.operators.keys import KeySet
from playshelf.operators.skew import LookupTable, fan_out, rank_across_partitions
from playshelf.scratch import run_concurrently, run_in_background, materialize

# Average storage overhead per word in an array, excluding its characters.
_WORD_OVERHEAD_BYTES = 12


class TermDictionary:
    """Maps the words of a corpus to dense 32-bit ids. ``entries`` has columns ``word``, ``word_id`` and ``games``.

    Ids start at 0 and are ordered by descending document frequency, then by word. A term id holds the first word's id
    in its upper 32 bits, and the second word's id plus 1 (or 0 for a unigram) in its lower 32 bits. Bigrams, which
    far outnumber words, therefore need no entries.
    """

    def __init__(self, documents: DataFrame):
        words = documents.selectExpr("explode(array_distinct(tokens)) AS word")
        doc_frequencies = words.groupBy("word").agg(
            *named_exprs(games="count(*)", everything="0")
        )
        ranked = rank_across_partitions(
            doc_frequencies, ["everything"], [F.desc("games"), F.asc("word")]
        )
        entries = ranked.selectExpr("int(rank - 1) AS word_id", "word", "games")
        self._by_word = LookupTable(entries, ["word"], "octet_length(word)")
        self.entries = self._by_word.table

    def encode(self, documents: DataFrame, words_per_game: int) -> DataFrame:
        """Encode each game's tokens as packed ids in ``words``, dropping out-of-vocabulary tokens.

        Each task groups its games into bounded batches (the ``shelf`` column). Only a batch's distinct words are
        joined to the dictionary, and the batch is then encoded as a whole. This avoids shuffling one row per token
        occurrence and keeps frequent words from becoming hot keys.
        """
        batch_size = max(settings.PACK_WORDS.of(documents) // words_per_game, 1)
        batch_id_sql = f"monotonically_increasing_id() div {batch_size} AS shelf"
        batches = materialize(
            documents.selectExpr(
                batch_id_sql, "game_id", "array_join(tokens, ' ') AS text"
            )
        )
        batch_words = batches.selectExpr(
            "shelf AS asking", "explode(split(text, ' ')) AS word"
        ).distinct()
        entries = self._by_word.attach(batch_words).drop("games")
        cogrouped = (
            fan_out(batches, "shelf")
            .groupBy("shelf")
            .cogroup(entries.groupBy("asking"))
        )
        return cogrouped.applyInArrow(encode_word_ids, "game_id bigint, words binary")

    def with_term_ids(self, df: DataFrame) -> DataFrame:
        """Add the ``term_id`` of each row's ``term``. All of the term's words must be in the dictionary."""
        encoded = df.selectExpr("*", "0L AS term_id")
        for position, id_bits_sql in (
            (1, "shiftleft(bigint(word_id), 32)"),
            (2, "coalesce(word_id + 1L, 0)"),
        ):
            encoded = self._by_word.attach(
                encoded.selectExpr("*", f"split_part(term, ' ', {position}) AS word"),
                "left",
            )
            encoded = encoded.selectExpr(
                *df.columns, f"term_id + {id_bits_sql} AS term_id"
            )
        return encoded

    def with_words(self, df: DataFrame, *columns: str) -> DataFrame:
        """Decode the word ids in ``columns`` back to words."""
        by_id = LookupTable(
            self.entries.selectExpr("word_id", "word AS letters"),
            ["word_id"],
            "octet_length(letters)",
        )
        for column in columns:
            joined = by_id.attach(df.withColumn("word_id", F.col(column)), "left")
            df = joined.withColumn(column, F.col("letters")).select(*df.columns)
        return df


def term_word_ids_sql(term_id: str) -> str:
    """Return SQL that unpacks a term id into an array of one or two word ids."""
    return f"array_remove(array(int(shiftright({term_id}, 32)), int(({term_id} & {2**32 - 1}) - 1)), -1)"


class EncodedDocuments(NamedTuple):
    """A lookup ``table`` of each game's ``words``: packed ids if there is a ``dictionary``, otherwise raw tokens."""

    table: LookupTable
    words_per_game: int
    dictionary: TermDictionary | None = None

    def spelled_out(self, df: DataFrame) -> DataFrame:
        """Replace the ``word`` and ``next_word`` columns with the decoded ``term``."""
        if self.dictionary:
            df = self.dictionary.with_words(df, "word", "next_word")
        df = df.withColumn("word", F.concat_ws(" ", "word", "next_word"))
        return df.drop("next_word").withColumnRenamed("word", "term")


class GameTexts:
    """Each game's ``tokens`` from ``load_documents``, computed once in the background while seeds are selected."""

    def __init__(self, spark: SparkSession, load_documents: Callable[[], DataFrame]):
        row_bytes_sql = f"{_WORD_OVERHEAD_BYTES} * size(words) + octet_length(array_join(words, ''))"
        self._table = run_in_background(
            spark,
            lambda: LookupTable(
                load_documents().selectExpr("game_id", "tokens AS words"),
                ["game_id"],
                row_bytes_sql,
            ),
        )

    @property
    def documents(self) -> DataFrame:
        return self._table.result().table.withColumnRenamed("words", "tokens")

    def wording(
        self, games: DataFrame, seeds: DataFrame, needs_ids: bool = False
    ) -> EncodedDocuments:
        """Prepare the documents of ``games`` for comparison with ``seeds``, a subset of those games.

        A small catalog is broadcast unencoded. Otherwise, or if ``needs_ids`` is set, a dictionary is built from the
        seeds' vocabulary. Other words can't appear in any taste's model, so they are dropped before tiling.
        """
        table = self._table.result()
        documents = self.documents
        words_per_game = table.row_bytes // _WORD_OVERHEAD_BYTES
        if table.is_small and not needs_ids:
            return EncodedDocuments(table, words_per_game)
        dictionary, game_documents = run_concurrently(
            games.sparkSession,
            lambda: TermDictionary(KeySet(seeds, "game_id").sieve(documents)),
            lambda: KeySet(games, "game_id").sieve(documents),
        )
        encoded = LookupTable(
            dictionary.encode(game_documents, words_per_game),
            ["game_id"],
            "length(words)",
        )
        return EncodedDocuments(encoded, words_per_game, dictionary)
