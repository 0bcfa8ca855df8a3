"""Queries that run the operators on a directory of Parquet tables with production settings.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each as ``<name>.parquet``.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from playshelf.llm import perplexity, warc
from playshelf.llm.divergence import audit_sources
from playshelf.llm.documents import filter_by_doc_ids
from playshelf.llm.exact_search import top_inner_products
from playshelf.llm.graph_search import NeighbourGraph
from playshelf.llm.near_duplicates import find_duplicate_classes
from playshelf.llm.packing import pack
from playshelf.llm.repeats import remove_repeats
from playshelf.llm.resampling import sample_by_weight, compute_importance_weights
from playshelf.llm.segmentation import Segmenter
from playshelf.llm.token_store import TokenStore
from playshelf.llm.tokens import TextEncoder
from playshelf.llm.toxicity import ToxicityFilter
from playshelf.operators.skew import lookup_join, hint_shuffle
from playshelf.scratch import materialize, new_scratch_path

# Selects the 20% of documents held out from toxicity training so that accuracy can be measured.
IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"

# Selects the query vectors for nearest-neighbour search.
IS_QUERY = "vec_id % 20 = 0"

# DuckDB reference queries for validating ``exact_neighbours`` and ``archived_pages`` on small tables.
EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.v, c.v), lambda z: z[1] * z[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

# DuckDB reference query for ``source_divergences``. It evaluates every retained term for every pair of sources.
SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), kept AS (
    SELECT lang, term, 1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), shares AS (
    SELECT lang, source, term, q, count(doc) AS n,
           1 + 1000000000 * (count(doc) + 1) // sum(count(doc) + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY lang, source, term, q
), findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce(sum((own.p - other.p) * (own.p - other.p) // other.p), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares own ON own.lang = a.lang AND own.source = a.source
    LEFT JOIN shares other ON other.lang = b.lang AND other.source = b.source AND other.term = own.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 200
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id among its near duplicates."""
    return find_duplicate_classes(table(spark, data_dir, "documents"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th vector, with components rounded down to multiples of 1/64."""
    vectors = table(spark, data_dir, "embeddings").selectExpr(
        "vec_id",
        "transform(embedding, x -> if(abs(x) < double('inf'), floor(64 * double(x)), NULL)) AS embedding",
    )
    return top_inner_products(vectors.filter(IS_QUERY), vectors, k=20)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th vector, using graph search."""
    vectors = table(spark, data_dir, "embeddings")
    return NeighbourGraph(vectors).search(vectors.filter(IS_QUERY), k=20)


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences of 1,024 byte-level BPE tokens and return the pieces with checksums of their ids."""
    encoder = TextEncoder(
        _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), end_id=0
    )
    return pack(docs, encoder, length=1024, portion=64).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing all sources into training sequences."""
    return pack_for_training(table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata.

    A revisit record takes the payload size and digest computed while reading the response it refers to.
    ``archive_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    captures = table(spark, data_dir, "pages").selectExpr(
        "page_id AS capture_id",
        "url",
        "current_timestamp() AS fetched_at",
        "'text/html; charset=utf-8' AS media_type",
        "CAST(html AS binary) AS payload",
    )
    index = warc.write_archives(
        warc.build_record_chunks(captures), archive_dir or new_scratch_path(spark)
    )
    last_chunks = warc.read_archives(index).filter("is_last")
    last_chunks = materialize(
        last_chunks.select(
            "record_id", "record_type", "refers_to", "payload_bytes", "digest_so_far"
        )
    )
    payloads = last_chunks.filter("refers_to IS NULL").selectExpr(
        "record_id AS holder", "payload_bytes", "digest_so_far"
    )
    records = last_chunks.selectExpr(
        "record_id",
        "record_type",
        "refers_to",
        "coalesce(refers_to, record_id) AS holder",
    )
    return lookup_join(records, hint_shuffle(payloads), ["holder"]).selectExpr(
        f"{warc.capture_id_sql('record_id')} AS page_id",
        "payload_bytes",
        "digest_so_far AS payload_digest",
        "record_type",
        f"{warc.capture_id_sql('refers_to')} AS refers_to",
    )


def train_toxicity_filter(docs: DataFrame, labels: DataFrame) -> ToxicityFilter:
    """Train a toxicity filter on all labels outside the held-out set."""
    return ToxicityFilter(docs, labels.filter(f"NOT {IS_HELD_OUT}"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with flags for reaching 0.5 and its language's threshold."""
    docs = table(spark, data_dir, "documents")
    scored_docs = train_toxicity_filter(docs, table(spark, data_dir, "labels")).judge(
        docs
    )
    return scored_docs.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "threshold",
        "rejected",
    )


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and flag ``docs`` by perplexity under a language model trained on those labelled high quality."""
    trusted_ids = labels.filter("quality = 1").select("doc_id")
    model = perplexity.train(filter_by_doc_ids(docs, trusted_ids))
    return perplexity.judge(
        perplexity.compute_perplexities(docs, model, trained_on=trusted_ids),
        trusted_ids,
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity, its language's threshold, and whether it passes the filter."""
    return evaluate_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )


def best_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the top four segmentations of each document, and whether each round-trips to the original text."""
    segmenter = Segmenter(
        _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model"), ranked=True
    )
    return segmenter.encode(table(spark, data_dir, "documents"), n=4)


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once, and summarize the result per document.

    Most passages of just over 50 words are shorter than 400 bytes. ``n_removed_with_passages`` and ``text`` give
    the number of bytes removed and the remaining text when those duplicate passages are also removed.
    """
    return remove_repeats(
        table(spark, data_dir, "documents"), min_bytes=400, min_words=51
    ).selectExpr(
        "doc_id",
        "bigint(n_bytes) AS n_bytes",
        "bigint(n_bytes - length(by_bytes.kept)) AS n_removed",
        "bigint(size(by_bytes.removed)) AS n_spans",
        "sha2(by_bytes.kept, 256) AS kept_sha256",
        "bigint(n_bytes - length(kept)) AS n_removed_with_passages",
        "text",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise term divergences between same-language sources, and each source's 200 most distinctive terms."""
    return audit_sources(table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    shard_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' word-level BPE ids to wavelet matrices, read them back, and summarize each document.

    ``shard_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    encoder = TextEncoder(
        _get_tokenizer_path(tokenizer_dir, "word_bpe_49k.json"), end_id=2
    )
    store = TokenStore.write(
        table(spark, data_dir, "documents"),
        encoder,
        shard_dir or new_scratch_path(spark),
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 10% sample."""
    weights = compute_importance_weights(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    sampled = sample_by_weight(weights, percent=10, min_words=20, seed=2024)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def _get_tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
