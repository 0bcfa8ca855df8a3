"""TF-IDF vectors of game descriptions, computed over the whole catalog rather than one user's seed games."""

from pyspark.sql import DataFrame

from playshelf.functions import named_exprs
from playshelf.operators.skew import LookupTable, fan_out
from playshelf.scratch import materialize_with_metrics


def catalog_weights(documents: DataFrame, max_df_percent: int = 50) -> DataFrame:
    """Return each game's L2-normalized TF-IDF ``weight`` per ``word``, with the word's document frequency ``df``.

    Words that occur in more than ``max_df_percent`` percent of all games are excluded.
    """
    documents, metrics = materialize_with_metrics(documents, games="count(*)")
    doc_frequencies = (
        documents.selectExpr("explode(array_distinct(tokens)) AS word")
        .groupBy("word")
        .agg(*named_exprs(df="count(*)"))
        .filter(f"100 * df <= {metrics['games'] * max_df_percent:d}")
    )
    term_frequencies = (
        fan_out(documents, "game_id")
        .selectExpr("game_id", "explode(tokens) AS word")
        .groupBy("game_id", "word")
        .agg(*named_exprs(tf="count(*)"))
    )
    l2_norm = "sqrt(sum(product * product) OVER (PARTITION BY game_id))"
    return (
        LookupTable(doc_frequencies, ["word"], "octet_length(word)")
        .attach(term_frequencies)
        .selectExpr("*", f"tf * (ln({1 + metrics['games']} / (1 + df)) + 1) AS product")
        .selectExpr("game_id", "word", "df", f"product / {l2_norm} AS weight")
    )
