"""Filter a large table by a set of keys without shuffling the non-matching rows."""

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from playshelf import settings
from playshelf.functions import named_exprs
from playshelf.operators.skew import LookupTable, lookup_join, hint_shuffle
from playshelf.scratch import materialize

# These give the Bloom filter a false positive rate of about 1 in 250.
_BITS_PER_KEY = 16
_NUM_HASHES = 6

# Number of 64-bit words per row of the Bloom filter table.
_PAGE_WORDS = 64

# Adaptive skew handling doesn't apply to streaming joins, so each key is salted across this many tasks.
_NUM_SALTS = 16


class BloomFilter:
    """A blocked Bloom filter over ``count`` keys, stored as a table of at most ``settings.BLOOM_FILTER_BYTES``.

    Each key sets a few bits in one word, so a membership test takes a single probe. Exceeding the filter's capacity
    only raises the false positive rate.
    """

    def __init__(self, keys: DataFrame, column: str, count: int):
        num_pages = 1 + min(
            count * _BITS_PER_KEY // 8, settings.BLOOM_FILTER_BYTES.of(keys)
        ) // (8 * _PAGE_WORDS)
        key_sql = (
            f"try_cast(`{column}` AS {keys.schema[column].dataType.simpleString()})"
        )
        bit_masks = (
            f"shiftleft(1L, int(shiftright(xxhash64({key_sql}, 2), {6 * i}) & 63))"
            for i in range(_NUM_HASHES)
        )
        self._word = f"pmod(xxhash64({key_sql}, 1), {num_pages * _PAGE_WORDS})"
        self._mask = f"({' | '.join(bit_masks)})"
        dense_words_sql = f"transform(sequence(0L, {_PAGE_WORDS - 1}), word -> coalesce(try_element_at(words, word), 0L))"
        self._pages = materialize(
            keys.groupBy(*named_exprs(word=self._word))
            .agg(*named_exprs(bits=f"bit_or({self._mask})"))
            .groupBy(*named_exprs(_page=f"word div {_PAGE_WORDS}"))
            .agg(
                *named_exprs(
                    words=f"map_from_entries(collect_list(struct(word % {_PAGE_WORDS}, bits)))"
                )
            )
            .selectExpr("_page", f"{dense_words_sql} AS _words")
        )

    def sieve(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives, without a shuffle."""
        masked_bits_sql = f"_words[int({self._word} % {_PAGE_WORDS})] & {self._mask}"
        might_contain = F.expr(
            f"{self._word} div {_PAGE_WORDS} = _page AND ({masked_bits_sql}) = {self._mask}"
        )
        return rows.join(self._pages.hint("broadcast"), might_contain, "left_semi")


class KeySet:
    """The distinct non-null values of ``column``, with a filtering strategy chosen by key count.

    A short list of ids is pushed down to the scan as a predicate. Larger sets are broadcast. For sets too large to
    broadcast, a Bloom filter is applied before the join so that very few non-matching rows are shuffled.
    """

    def __init__(self, rows: DataFrame, column: str):
        keys = rows.select(column).dropna().distinct()
        is_integral = isinstance(keys.schema[0].dataType, IntegralType)
        self._keys = LookupTable(
            keys, [column], "0" if is_integral else f"octet_length(string(`{column}`))"
        )
        self.column, self.table, self.size = column, self._keys.table, self._keys.rows
        self.is_short = self.size <= settings.MAX_PUSHDOWN_IDS.of(rows)
        self.has_ids = is_integral and (self.is_short or self._keys.is_small)
        self._is_listed = is_integral and self.is_short

    @cached_property
    def ids(self) -> np.ndarray:
        """The keys in ascending order. Requires ``has_ids``: integer keys, few enough to push down or broadcast."""
        if not self.has_ids:
            raise ValueError("These keys can't be listed")
        return np.sort(np.array([key for (key,) in self.table.collect()], np.int64))

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter a batch or streaming DataFrame to the rows whose ``column`` is in the key set."""
        prefiltered = self.sieve(rows)
        if self._is_listed or self._keys.is_small:
            return prefiltered
        if not rows.isStreaming:
            return self._keys.attach(prefiltered, "left_semi")
        salted = prefiltered.selectExpr(
            "*", f"spark_partition_id() % {_NUM_SALTS} AS _salt"
        )
        keys = self.table.selectExpr(
            "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS _salt"
        )
        return lookup_join(
            salted, hint_shuffle(keys), [self.column, "_salt"], "left_semi"
        ).drop("_salt")

    def sieve(self, rows: DataFrame) -> DataFrame:
        """Filter like ``narrow``, but without a shuffle. Very large key sets may yield a few false positives."""
        if self._is_listed:
            return rows.filter(
                f"`{self.column}` IN ({', '.join(f'{key}L' for key in self.ids) or 'NULL'})"
            )
        return (
            self._keys.attach(rows, "left_semi")
            if self._keys.is_small
            else self._filter.sieve(rows)
        )

    @cached_property
    def _filter(self) -> BloomFilter:
        return BloomFilter(self.table, self.column, self.size)
