"""Compare and merge a stored library with an incoming snapshot.

Both sides have one row per user and game, so joins on that key are not skewed. The stored library
is bucketed by that key, so only the incoming side is shuffled.
"""

from pyspark.sql import DataFrame

from playshelf.operators.skew import LookupTable, lookup_join, hint_shuffle
from playshelf.schemas import LIBRARY, LIBRARY_KEY, MUTABLE_COLUMNS

_VALUE_COLUMNS = [column for column in LIBRARY if column not in LIBRARY_KEY]


def _join_snapshots(stored: DataFrame, incoming: DataFrame, how: str) -> DataFrame:
    def with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        value_exprs = (f"{column} AS {column}_{suffix}" for column in _VALUE_COLUMNS)
        return df.selectExpr(*LIBRARY_KEY, f"true AS is_{suffix}", *value_exprs)

    return with_suffix(stored, "existing").join(
        hint_shuffle(with_suffix(incoming, "new")), list(LIBRARY_KEY), how
    )


def compare_snapshots(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Full outer join the two libraries, returning every key with the values from both sides.

    ``user_refreshed`` distinguishes a removed game from one that is missing because the user's fetch failed.
    """
    refreshed_users = (
        incoming.select("user_id").distinct().selectExpr("user_id", "true AS refreshed")
    )
    return (
        LookupTable(refreshed_users, ["user_id"])
        .attach(_join_snapshots(stored, incoming, "full"), "left")
        .selectExpr(
            *LIBRARY_KEY,
            """CASE WHEN is_new IS NULL THEN 'left_only'
                WHEN is_existing IS NULL THEN 'right_only' ELSE 'both' END AS side""",
            "refreshed IS NOT NULL AS user_refreshed",
            *(
                f"{column}_{suffix}"
                for column in _VALUE_COLUMNS
                for suffix in ("existing", "new")
            ),
        )
    )


def find_new_games(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows whose key is not in the stored library."""
    return incoming.join(stored, list(LIBRARY_KEY), "left_anti")


def find_cell_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per cell that a merge would update, with its old and new values as strings."""
    stack_args = ", ".join(
        f"'{column}', string({column}_existing), string({column}_new)"
        for column in MUTABLE_COLUMNS
    )
    return (
        _join_snapshots(stored, incoming, "inner")
        .filter(_any_change_sql())
        .selectExpr(
            *LIBRARY_KEY,
            f"stack({len(MUTABLE_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def merge_library(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the incoming rows into the stored library and label each row with its ``action``.

    Rows are never deleted, and existing games keep their icon.
    """

    def merge_column_sql(column: str) -> str:
        preferred, fallback = (
            ("new", "existing") if column in MUTABLE_COLUMNS else ("existing", "new")
        )
        return (
            f"if(is_{preferred}, {column}_{preferred}, {column}_{fallback}) AS {column}"
        )

    return _join_snapshots(stored, incoming, "full").selectExpr(
        *LIBRARY_KEY,
        *map(merge_column_sql, _VALUE_COLUMNS),
        f"""CASE WHEN is_existing IS NULL THEN 'inserted'
                 WHEN is_new IS NULL THEN 'kept'
                 WHEN {_any_change_sql()} THEN 'updated' ELSE 'unchanged' END AS action""",
    )


def replace_users(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace all rows of the users in ``incoming``, keeping the stored rows of other users."""
    retained_rows = lookup_join(
        stored, incoming.select("user_id").distinct(), ["user_id"], "left_anti"
    )
    return incoming.unionByName(retained_rows)


def _any_change_sql() -> str:
    return " OR ".join(
        f"NOT {column}_existing <=> {column}_new" for column in MUTABLE_COLUMNS
    )
