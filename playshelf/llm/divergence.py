"""Source divergence audit: compare each source's term distribution with those of other sources in its language.

Texts are deduplicated within each language, keeping a copy count per source. Each distinct text is tokenized once,
and its term counts and document frequencies are weighted by those copy counts.

The chi-square divergence between two sources is a sum over the whole vocabulary, but each source uses only a small
part of it. It is therefore computed sparsely, in three parts: a baseline that assumes every term is absent from both
sources; an adjustment for each source's own terms, which needs only a histogram of its shares; and a correction for
shared terms.
"""

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions import named_exprs
from playshelf.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from playshelf.llm.documents import CLEAN_TEXT_SQL
from playshelf.llm.words import split_words
from playshelf.operators.skew import (
    LookupTable,
    fan_out,
    lookup_join,
    rank_within_groups,
    hint_shuffle,
    top_n,
)
from playshelf.scratch import materialize

# Shares (relative term frequencies) are fixed-point integers, in parts per billion.
SCALE = 10**9

_GROUP_KEYS = ["lang", "member"]
_PAIR_KEYS = [*_GROUP_KEYS, "other"]

# Batch size limits within a task: bytes of text, and rows of counts or pairs.
_BATCH_BYTES = 2**23
_BATCH_ROWS = 2**20


def audit_sources(
    docs: DataFrame, min_docs: int = 3, top_terms: int = 200, block_sources: int = 256
) -> DataFrame:
    """Compute pairwise source divergences and each source's most overrepresented terms.

    Reads ``text``, ``lang`` and ``source`` from ``docs`` and returns ``lang, source, part, item, value, rank``.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A language's vocabulary is the V terms that
    appear in at least ``min_docs`` of its documents. In a source or language with N occurrences of vocabulary terms,
    a term occurring n times has the smoothed share ``1 + floor(SCALE * (n + 1) / (N + V))``. The divergence of a
    source's share p from another share q is ``floor((p - q) ** 2 / q)``. All arithmetic is exact.

    - Part 'pair' lists every other source in the language, with the divergence summed over the vocabulary.
    - Part 'term' lists the top ``top_terms`` terms that occur in the source with a higher share than in its language.

    Ranks start at 1 and are ordered by descending value, with ties broken by the item's byte order. Nulls in the three
    input columns are treated as '', and no other column is read. Texts are never truncated, and duplicate rows count
    as separate documents. A source with no terms still gets pair rows, with value 0 if the language's vocabulary is
    empty. Empty input returns no rows.

    Sources are processed in blocks of ``block_sources``, which bounds array sizes without affecting the result.
    """
    if min(min_docs, top_terms, block_sources) < 1:
        raise ValueError("min_docs, top_terms and block_sources must be at least 1")
    label_exprs = (
        f"coalesce(CAST({name} AS string), '') AS {name}" for name in ("lang", "source")
    )
    hashed_docs = docs.selectExpr(*label_exprs, f"{CLEAN_TEXT_SQL} AS text").selectExpr(
        "*", "unhex(sha2(text, 256)) AS digest"
    )
    copy_counts = materialize(
        hashed_docs.groupBy("lang", "digest", "source").agg(
            *named_exprs(copies="count(*)")
        )
    )
    source_index = _build_source_index(copy_counts, block_sources)

    term_counts = materialize(
        _count_weighted_terms(hashed_docs, source_index.attach(copy_counts))
    )
    vocabulary = term_counts.groupBy("lang", "term").agg(
        *named_exprs(lang_uses="sum(uses)", docs="sum(docs)")
    )
    vocabulary = materialize(vocabulary.filter(f"docs >= {min_docs:d}").drop("docs"))
    in_vocab_counts = materialize(
        lookup_join(
            term_counts.drop("docs"), hint_shuffle(vocabulary), ["lang", "term"]
        )
    )

    source_totals = _compute_source_totals(
        source_index.table, in_vocab_counts, vocabulary
    )
    shares = source_totals.attach(in_vocab_counts).selectExpr(
        "*",
        f"{smoothed_share_sql('uses', 'mass')} AS p",
        f"{smoothed_share_sql('lang_uses', 'lang_mass')} AS q",
    )
    overrepresented_terms = shares.filter("p > q").selectExpr(
        "lang", "source", "term AS item", f"{_chi_square_term_sql('p', 'q')} AS value"
    )
    pair_divergences = materialize(
        _compute_pair_divergences(shares, source_totals.table)
    )
    ranked_by_part = {
        "pair": rank_within_groups(
            pair_divergences, ["lang", "source"], [F.desc("value"), F.asc("item")]
        ),
        "term": top_n(
            overrepresented_terms, ["lang", "source"], "value DESC, item", top_terms
        ),
    }
    pair_rows, term_rows = (
        ranked.selectExpr(
            "lang", "source", f"'{part}' AS part", "item", "value", "int(rank) AS rank"
        )
        for part, ranked in ranked_by_part.items()
    )
    return pair_rows.union(term_rows)


def smoothed_share_sql(uses: str, mass: str) -> str:
    """Return SQL for a term's smoothed share, falling back to decimals where the product would overflow 64 bits."""
    bigint_sql, decimal_sql = (
        f"CAST({uses} + 1 AS {sql_type}) * {SCALE} div {mass}"
        for sql_type in ("bigint", "decimal(20)")
    )
    return f"1 + if({uses} < {2**63 // SCALE}, {bigint_sql}, {decimal_sql})"


def _chi_square_term_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _build_source_index(copies: DataFrame, block_sources: int) -> LookupTable:
    """Assign each source a per-language index (``member``), its ``block`` and the language's ``last_block``."""
    indexed_sources = rank_within_groups(
        copies.select("lang", "source").distinct(), ["lang"], [F.asc("source")]
    ).selectExpr(
        "lang",
        "source",
        "int(rank - 1) AS member",
        f"int((rank - 1) div {block_sources:d}) AS block",
        f"int((group_size - 1) div {block_sources:d}) AS last_block",
    )
    return LookupTable(
        indexed_sources, ["lang", "source"], "octet_length(lang || source)"
    )


def _count_weighted_terms(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """Compute term frequency (``uses``) and document frequency (``docs``) per source from the deduplicated texts."""
    text_keys = ["lang", "digest"]
    sources_by_text = copies.groupBy(*text_keys, "block").agg(
        *named_exprs(holders="collect_list(struct(member, copies))")
    )
    deduplicated = (
        rows.drop("source")
        .dropDuplicates(text_keys)
        .join(hint_shuffle(sources_by_text), text_keys)
    )
    partial_counts = deduplicated.select("lang", "text", "holders").mapInArrow(
        _count_terms, "lang string, member int, term string, uses bigint, docs bigint"
    )
    return partial_counts.groupBy(*_GROUP_KEYS, "term").agg(
        *named_exprs(uses="sum(uses)", docs="sum(docs)")
    )


def _compute_source_totals(
    groups: DataFrame, kept: DataFrame, vocabulary: DataFrame
) -> LookupTable:
    """Compute per-source totals: ``terms`` (V), ``mass`` and ``lang_mass`` (N + V), and an ``absent`` term's share."""
    source_counts = kept.groupBy(*_GROUP_KEYS).agg(*named_exprs(uses="sum(uses)"))
    lang_counts = vocabulary.groupBy("lang").agg(
        *named_exprs(terms="count(*)", lang_mass="sum(lang_uses + 1)")
    )
    totals = (
        lookup_join(
            groups.join(hint_shuffle(source_counts), _GROUP_KEYS, "left"),
            hint_shuffle(lang_counts),
            ["lang"],
            "left",
        )
        .fillna(0, ["uses", "terms"])
        .selectExpr("* EXCEPT (uses)", "greatest(uses + terms, 1) AS mass")
        .selectExpr("*", f"{smoothed_share_sql('0', 'mass')} AS absent")
    )
    return LookupTable(totals, _GROUP_KEYS, "octet_length(lang || source)")


def _compute_pair_divergences(shares: DataFrame, source_totals: DataFrame) -> DataFrame:
    partial_sums = _compute_disjoint_sums(shares, source_totals).unionByName(
        _compute_shared_term_corrections(shares), allowMissingColumns=True
    )
    return partial_sums.groupBy(*_PAIR_KEYS).agg(
        *named_exprs(source="max(source)", item="max(item)", value="sum(value)")
    )


def _compute_disjoint_sums(shares: DataFrame, source_totals: DataFrame) -> DataFrame:
    """Return two partial sums per ordered pair, which add up to its divergence if the sources share no terms.

    A source's shares sum to about ``SCALE``, so its histogram has fewer than 45,000 distinct values.
    """
    histograms = (
        shares.groupBy(*_GROUP_KEYS, "p")
        .agg(*named_exprs(n="count(*)"))
        .groupBy(*_GROUP_KEYS)
        .agg(*named_exprs(histogram="collect_list(struct(p, n))"))
    )
    sources_by_block = source_totals.groupBy("lang", "block").agg(
        *named_exprs(
            roster="collect_list(struct(member AS other, source AS item, absent AS theirs))"
        )
    )
    replicated_sources = source_totals.join(
        hint_shuffle(histograms), _GROUP_KEYS, "left"
    ).selectExpr("* EXCEPT (block)", "explode(sequence(0, last_block)) AS block")

    def build_delta_sql(present_sql: str, absent_sql: str) -> str:
        return f"coalesce(aggregate(histogram, 0L, (total, bar) -> total + bar.n * ({present_sql} - {absent_sql})), 0)"

    forward_sql = f"terms * {_chi_square_term_sql('absent', 'theirs')} + {build_delta_sql(_chi_square_term_sql('bar.p', 'theirs'), _chi_square_term_sql('absent', 'theirs'))}"
    reverse_sql = build_delta_sql(
        _chi_square_term_sql("theirs", "bar.p"),
        _chi_square_term_sql("theirs", "absent"),
    )
    stack_sql = f"stack(2, member, other, source, item, {forward_sql}, other, member, NULL, NULL, {reverse_sql})"
    return (
        fan_out(
            lookup_join(
                replicated_sources, hint_shuffle(sources_by_block), ["lang", "block"]
            ),
            *_GROUP_KEYS,
            "block",
        )
        .selectExpr("* EXCEPT (roster)", "inline(roster)")
        .filter("other != member")
        .selectExpr("lang", f"{stack_sql} AS (member, other, source, item, value)")
    )


def _compute_shared_term_corrections(shares: DataFrame) -> DataFrame:
    """Compute the corrections for terms shared by both sources of a pair, grouping sources by term and block pair."""
    block_pairs = (
        shares.selectExpr("*", "explode(sequence(0, last_block)) AS visited")
        .groupBy(
            "lang",
            "term",
            *named_exprs(low="least(block, visited)", high="greatest(block, visited)"),
        )
        .agg(
            *named_exprs(
                users="collect_list(struct(member, block, visited, p, absent))"
            )
        )
        .filter("size(users) > 1")
    )
    return block_pairs.select("lang", "users").mapInArrow(
        _compute_batch_corrections, "lang string, member int, other int, value bigint"
    )


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        words, offsets = split_words(batch["text"], ascii_lowercase)
        words = words.dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        doc_term_keys = (
            np.repeat(np.arange(batch.num_rows) << 32, np.diff(offsets))
            | words.indices.to_numpy()
        )
        doc_term_keys, term_counts = np.unique(doc_term_keys, return_counts=True)
        source_ids, copy_counts = (
            field.to_numpy() for field in batch["holders"].flatten().flatten()
        )
        for key_idx, source_idx in _explode_in_chunks(
            doc_term_keys >> 32, batch["holders"]
        ):
            keys = {
                "lang": langs.indices.take(doc_term_keys[key_idx] >> 32),
                "member": source_ids[source_idx],
            }
            keys["term"] = doc_term_keys[key_idx].astype(np.int32)
            sums = _sum_by_keys(
                keys,
                uses=term_counts[key_idx] * copy_counts[source_idx],
                docs=copy_counts[source_idx],
            )
            sums["lang"] = langs.dictionary.take(sums["lang"])
            yield pa.record_batch(
                sums | {"term": words.dictionary.take(sums["term"]).cast(pa.string())}
            )


def _compute_batch_corrections(batches: Batches) -> Iterator[pa.RecordBatch]:
    def chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        parent_rows = batch["users"].value_parent_indices().to_numpy()
        source_ids, blocks, target_blocks, shares, absent_shares = (
            field.to_numpy() for field in batch["users"].flatten().flatten()
        )
        for left, right in _explode_in_chunks(parent_rows, batch["users"]):
            is_valid_pair = (left != right) & (target_blocks[left] == blocks[right])
            left = left[is_valid_pair]
            right = right[is_valid_pair]
            p, q, p_absent, q_absent = (
                shares[left],
                shares[right],
                absent_shares[left],
                absent_shares[right],
            )
            keys = {
                "lang": langs.indices.take(parent_rows[left]),
                "member": source_ids[left],
                "other": source_ids[right],
            }
            sums = _sum_by_keys(
                keys,
                value=chi_square_term(p, q)
                - chi_square_term(p, q_absent)
                - chi_square_term(p_absent, q)
                + chi_square_term(p_absent, q_absent),
            )
            yield pa.record_batch(sums | {"lang": langs.dictionary.take(sums["lang"])})


def _explode_in_chunks(
    rows: np.ndarray, lists: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each position in ``rows`` with the flattened indices of that row's list elements, in bounded chunks."""
    lengths = lists.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[rows]
    lengths = lengths[rows]
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(lengths)[:-1] // _BATCH_ROWS)
    ):
        yield np.repeat(np.arange(start, stop), lengths[start:stop]), concat_ranges(
            starts[start:stop], lengths[start:stop]
        )


def _sum_by_keys(keys: dict, **values: np.ndarray) -> dict[str, pa.Array]:
    grouped = pa.table(keys | values).group_by(list(keys), use_threads=False)
    sums = grouped.aggregate([(name, "sum") for name in values])
    return {
        name: sums[name if name in keys else f"{name}_sum"].combine_chunks()
        for name in keys | values
    }
