"""Shared helpers for document operators: selecting cleaned text and filtering documents by id."""

from pyspark.sql import DataFrame

from playshelf.operators.skew import hint_by_size
from playshelf.scratch import materialize_with_metrics

# Cleaned document text: null becomes '', and invalid UTF-8 bytes are replaced with U+FFFD.
CLEAN_TEXT_SQL = "make_valid_utf8(coalesce(CAST(text AS string), ''))"


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, cleaned ``text`` and the SQL expressions ``extra_exprs`` from rows with a non-null id."""
    return docs.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"{CLEAN_TEXT_SQL} AS text", *extra_exprs
    )


def filter_by_doc_ids(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with ``selected_docs`` on ``doc_id``. Texts are shuffled only if the id set is large."""
    ids, metrics = materialize_with_metrics(
        selected_docs.selectExpr("doc_id AS chosen_id"), rows="count(*)"
    )
    return docs.join(
        hint_by_size(ids, metrics["rows"]),
        docs["doc_id"] == ids["chosen_id"],
        "left_semi",
    )
