"""Jobs that maintain the stored library, ``owned_games``. Each job is safe to rerun."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playshelf.functions import named_exprs
from playshelf.operators import edits, replies, sync
from playshelf.operators.keys import KeySet
from playshelf.operators.library import compute_catalog_coverage
from playshelf.operators.replies import ICON_BASE_URL
from playshelf.operators.skew import LookupTable, lookup_join
from playshelf.operators.status_lists import with_status_flags, parse_status_lines
from playshelf.plans.catalog import backfill_catalog
from playshelf.schemas import HOLDING
from playshelf.scratch import run_concurrently, materialize, write_scratch
from playshelf.sources.store import Store

# Status-line columns needed to set the flags. The full record is kept only for invalid lines, for reporting.
_FLAG_INPUT_COLUMNS = ("user_id", "game_id", "status", "valid")
_NARROW_LINE_COLUMNS = (*_FLAG_INPUT_COLUMNS, "if(valid, NULL, struct(*)) AS line")

# Default edit-report columns for tables with long text fields.
_DISPLAY_COLUMNS = {"game_details": ("name", "genre", "is_free", "metacritic_score")}


def build_fresh_library(store: Store, icon_base: str = ICON_BASE_URL) -> DataFrame:
    """Build the library from each user's latest usable response and current status lists."""
    return _build_flagged_library(store, icon_base)[0]


def _build_flagged_library(
    store: Store, icon_base: str, users: KeySet | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the flagged rows for all or selected users, and the ``get_latest_libraries`` result they derive from."""
    latest_libraries, status_lines = run_concurrently(
        store.spark,
        lambda: replies.build_current_libraries(
            store.table("owned_responses").read(only=users)
        ),
        lambda: materialize(
            parse_status_lines(store.status_files(users)).select(*_FLAG_INPUT_COLUMNS)
        ),
    )
    return (
        with_status_flags(
            replies.explode_games(latest_libraries, "user_id", icon_base=icon_base),
            status_lines,
        ),
        latest_libraries,
    )


def _read_stored_library(store: Store, users: KeySet | None = None) -> DataFrame:
    return store.table("owned_games").read(missing_ok=True, only=users)


def refresh_libraries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    icon_base: str = ICON_BASE_URL,
) -> DataFrame:
    """Run the main pipeline: rebuild, export and store the libraries, backfill the catalog, and report coverage.

    Users with a usable response have their rows replaced by its games; all other users keep their stored rows.
    Overwrites ``owned_games``, ``library_export``, ``unusable_owned_replies`` and ``invalid_list_lines``,
    and appends to ``game_details`` and ``dead_letters``. Returns one row of counts per user.
    """
    store = Store(spark, data_dir, store_dir)
    game_lists, status_lines = run_concurrently(
        spark,
        lambda: materialize(
            replies.prune_outdated_lists(
                replies.parse_game_lists(store.read("owned_responses"))
            )
        ),
        lambda: materialize(
            parse_status_lines(store.status_files()).selectExpr(*_NARROW_LINE_COLUMNS)
        ),
    )
    fresh_library, *_ = run_concurrently(
        spark,
        lambda: materialize(
            with_status_flags(
                replies.explode_games(game_lists, "user_id", icon_base=icon_base),
                status_lines,
            )
        ),
        lambda: store.replace(
            "unusable_owned_replies",
            game_lists.filter("problem IS NOT NULL").drop("games"),
        ),
        lambda: store.replace(
            "invalid_list_lines", status_lines.filter("NOT valid").select("line.*")
        ),
    )
    library, _ = run_concurrently(
        spark,
        lambda: store.replace(
            "owned_games",
            sync.replace_users(_read_stored_library(store), fresh_library),
        ),
        lambda: store.replace("library_export", fresh_library),
    )
    backfill_catalog(store, library)

    refreshed_users = game_lists.filter("problem IS NULL").selectExpr(
        "user_id", "true AS refreshed"
    )
    return (
        compute_catalog_coverage(
            library, store.read("game_details"), store.read("dead_letters")
        )
        .join(refreshed_users, "user_id", "left")
        .selectExpr(
            "user_id",
            "refreshed IS NOT NULL AS refreshed",
            "* EXCEPT (user_id, refreshed)",
        )
    )


def refresh_users(
    store: Store, users: KeySet, icon_base: str = ICON_BASE_URL
) -> DataFrame:
    """Rebuild the given users' libraries, reading and writing only their rows.

    Writes users without a usable response to ``users_not_refreshed``. Returns the libraries with a ``refreshed`` flag.
    """
    (rebuilt_library, latest_libraries), stored_library = run_concurrently(
        store.spark,
        lambda: _build_flagged_library(store, icon_base, users),
        lambda: materialize(_read_stored_library(store, users)),
    )
    stale_rows = lookup_join(
        stored_library,
        latest_libraries.filter("games IS NOT NULL").select("user_id"),
        ["user_id"],
        "left_semi",
    )
    skipped_users = (
        users.table.join(latest_libraries, "user_id", "left")
        .filter("games IS NULL")
        .drop("games")
    )
    fresh_library, _ = run_concurrently(
        store.spark,
        lambda: store.table("owned_games").upsert(rebuilt_library, clear=stale_rows),
        lambda: store.replace("users_not_refreshed", skipped_users),
    )
    snapshots = (
        df.selectExpr("*", f"{flag} AS refreshed")
        for df, flag in ((stored_library, False), (fresh_library, True))
    )
    return materialize(sync.replace_users(*snapshots))


def build_library(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    icon_base: str = ICON_BASE_URL,
) -> DataFrame:
    """Build a library snapshot with status flags from each user's latest usable response and status lists.

    Writes users whose responses are all unusable to ``users_without_library``.
    """
    store = Store(spark, data_dir, store_dir)
    library, latest_libraries = _build_flagged_library(store, icon_base)
    store.replace(
        "users_without_library", latest_libraries.filter("games IS NULL").drop("games")
    )
    return library


def upsert_library(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    icon_base: str = ICON_BASE_URL,
) -> DataFrame:
    """Upsert the fresh snapshots into ``owned_games`` without deletes. Returns the table with each row's action."""
    store = Store(spark, data_dir, store_dir)
    merged = sync.merge_library(
        _read_stored_library(store), build_fresh_library(store, icon_base)
    )
    return store.table("owned_games").replace(merged, "action", joined_on_key=True)


def append_new_games(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    icon_base: str = ICON_BASE_URL,
) -> DataFrame:
    """Append newly acquired games to ``owned_games`` without rewriting it. Returns the appended rows."""
    store = Store(spark, data_dir, store_dir)
    return store.table("owned_games").append(
        sync.find_new_games(
            _read_stored_library(store), build_fresh_library(store, icon_base)
        )
    )


def diff_snapshots(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    icon_base: str = ICON_BASE_URL,
) -> DataFrame:
    """Compare the stored and fresh libraries, showing which games are added, removed or present in both."""
    store = Store(spark, data_dir, store_dir)
    return sync.compare_snapshots(
        _read_stored_library(store), materialize(build_fresh_library(store, icon_base))
    )


def changed_cells(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every cell that ``upsert_library`` would change, with its old and new values."""
    store = Store(spark, data_dir, store_dir)
    return sync.find_cell_changes(
        _read_stored_library(store), build_fresh_library(store)
    )


def retag_library(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute the flags in ``owned_games`` from the current status lists, without reading API responses."""
    store = Store(spark, data_dir, store_dir)
    flagged = with_status_flags(
        store.read("owned_games"), parse_status_lines(store.status_files())
    )
    return store.table("owned_games").replace(flagged, joined_on_key=True)


def apply_cell_edits(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the latest valid edit to each cell of ``owned_games``. Returns the table with each row's ``cells_set``.

    Persists only changed rows. Writes invalid edits and edits that match no row to ``ignored_edits``.
    """
    store = Store(spark, data_dir, store_dir)
    return _apply_edits(
        store, "owned_games", edits.LIBRARY_EDITABLE_CELLS, store.read("cell_edits")
    )


def edit_stored_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    table: str = "game_details",
    key: Sequence[str] = (),
    requests: DataFrame | None = None,
    shown: Sequence[str] = (),
) -> DataFrame:
    """Apply the latest type-compatible edit to each cell of any stored table.

    ``key`` defaults to the table's key, and ``requests`` to ``cell_edits``. No rows are inserted or deleted. Writes
    invalid edits and edits with unmatched keys to ``ignored_edits``. Returns one row per key, with the columns in
    ``shown``, the row count as ``copies``, and ``cells_set``.

    Only changed rows are written, unless the first ``key`` column is not part of the table's key.
    """
    store = Store(spark, data_dir, store_dir)
    layout = store.table(table).layout
    editable_cells = edits.infer_editable_cells(
        dict(store.read(table).dtypes), key or layout.key, layout.required
    )
    edited_df = _apply_edits(
        store,
        table,
        editable_cells,
        store.read("cell_edits") if requests is None else requests,
    )
    shown = ", ".join(
        f"`{column}`"
        for column in shown or _DISPLAY_COLUMNS.get(table, editable_cells.fits)
    )
    return (
        edited_df.groupBy(*editable_cells.key)
        .agg(
            *named_exprs(
                shown=f"min(struct({shown}))",
                copies="count(*)",
                cells_set="max(cells_set)",
            )
        )
        .select(*editable_cells.key, "shown.*", "copies", "cells_set")
    )


def _apply_edits(
    store: Store, name: str, editable_cells: edits.EditableCells, requests: DataFrame
) -> DataFrame:
    """Write the rows changed by the edits, and return the full table with ``cells_set``."""
    table = store.table(name)
    latest_edits, candidate_rows = run_concurrently(
        store.spark,
        lambda: write_scratch(editable_cells.latest(editable_cells.valid(requests))),
        lambda: table.read(only=KeySet(requests, editable_cells.key[0])),
    )

    def write_changes() -> None:
        key = table.layout.key if editable_cells.key[0] in table.layout.key else None
        changed_keys = LookupTable(
            editable_cells.altered(candidate_rows, latest_edits)
            .select(*key or editable_cells.key)
            .distinct(),
            key or editable_cells.key,
        )
        if changed_keys.rows and key:
            table.upsert(
                editable_cells.apply_changes(
                    changed_keys.attach(candidate_rows, "left_semi"), latest_edits
                )
            )
        elif changed_keys.rows:
            table.replace(
                editable_cells.apply_changes(table.read(), latest_edits).drop(
                    "cells_set"
                )
            )

    ignored_edits = editable_cells.ignored(candidate_rows, requests)
    run_concurrently(
        store.spark,
        write_changes,
        lambda: store.replace("ignored_edits", ignored_edits),
    )
    return editable_cells.with_cells_set(table.read(), latest_edits)


def export_library_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite ``library_export`` with CSV lines that can be pasted into status lists. Returns the rows read back."""
    store = Store(spark, data_dir, store_dir)
    return store.replace("library_export", store.read("owned_games")).select(*HOLDING)
