"""Validate and apply cell-level edits to a table. Values are treated as data and never interpolated into SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions.csv import DIGITS_PATTERN
from playshelf.operators.skew import lookup_join
from playshelf.schemas import FLAGS, LIBRARY, LIBRARY_KEY, Columns

EDIT_ORDER = ("edited_at", "edit_id")

# Validation predicate for ``new_value`` by column type. Columns of other types are not editable.
_TYPE_CHECKS = {
    "string": "new_value IS NOT NULL",
    "boolean": "new_value IN ('true', 'false')",
    **{
        dtype: rf"new_value RLIKE r'\A[0-9]+\z' AND try_cast(new_value AS {dtype}) IS NOT NULL"
        for dtype in ("tinyint", "smallint", "int", "bigint")
    },
}


@dataclass(frozen=True)
class EditableCells:
    """Edit rules for a table with the given ``columns``. ``fits`` maps each editable column to a SQL validation rule.

    An edit has the ``key`` columns, ``column_name``, ``new_value`` and the columns of ``EDIT_ORDER``.
    """

    columns: Columns
    key: tuple[str, ...]
    fits: dict[str, str]

    def valid(self, edits: DataFrame) -> DataFrame:
        """Return the edits that set an editable column to a valid value."""
        return edits.filter(self._value_fits())

    def latest(self, edits: DataFrame, order: Sequence[str] = EDIT_ORDER) -> DataFrame:
        """Return the latest edit per key and column as ``set_<column>``, or null if there is none. Supports streaming."""
        edit_struct = F.struct(*order, "new_value")
        agg_exprs = (
            F.max(F.when(F.col("column_name") == name, edit_struct)).alias(
                f"set_{name}"
            )
            for name in self.fits
        )
        return edits.groupBy(*self.key).agg(*agg_exprs)

    def apply_changes(
        self, df: DataFrame, latest_edits: DataFrame, *, changed_only: bool = False
    ) -> DataFrame:
        """Apply ``latest_edits`` to ``df`` and add each row's number of edited cells as ``cells_set``."""
        joined = lookup_join(
            df, latest_edits, self.key, "inner" if changed_only else "left"
        )
        return joined.selectExpr(
            *(f"{self._new_value(name)} AS `{name}`" for name in self.columns),
            self._cells_set(),
        )

    def altered(self, df: DataFrame, latest_edits: DataFrame) -> DataFrame:
        """Return the original rows in which ``latest_edits`` would change at least one value."""
        has_changes = " OR ".join(
            f"NOT `{name}` <=> {self._new_value(name)}" for name in self.fits
        )
        return (
            lookup_join(df, latest_edits, self.key)
            .filter(has_changes)
            .select(*(df[f"`{name}`"] for name in self.columns))
        )

    def with_cells_set(self, df: DataFrame, latest_edits: DataFrame) -> DataFrame:
        """Add each row's number of edited cells as ``cells_set``, without applying the edits."""
        return lookup_join(
            df, latest_edits.selectExpr(*self.key, self._cells_set()), self.key, "left"
        ).fillna(0, ["cells_set"])

    def ignored(self, df: DataFrame, edits: DataFrame) -> DataFrame:
        """Return the distinct edits that can't be applied, labeled 'unknown_column', 'bad_value' or 'unknown_key'."""
        existing_keys = (
            df.select(*self.key).distinct().selectExpr("*", "true AS stored")
        )
        problem = (
            F.when(~F.col("column_name").isin(*self.fits), "unknown_column")
            .when(~self._value_fits(), "bad_value")
            .when(F.isnull("stored"), "unknown_key")
        )
        labeled_edits = lookup_join(edits, existing_keys, self.key, "left").select(
            *edits.columns, problem.alias("problem")
        )
        return labeled_edits.filter("problem IS NOT NULL").distinct()

    def _new_value(self, name: str) -> str:
        if name not in self.fits:
            return f"`{name}`"
        return f"if(`set_{name}` IS NULL, `{name}`, CAST(`set_{name}`.new_value AS {self.columns[name]}))"

    def _cells_set(self) -> str:
        return (
            " + ".join(f"int(`set_{name}` IS NOT NULL)" for name in self.fits)
            + " AS cells_set"
        )

    def _value_fits(self) -> Column:
        cases = (
            F.when(F.col("column_name") == name, F.expr(rule))
            for name, rule in self.fits.items()
        )
        return F.coalesce(*cases, F.lit(False))


def infer_editable_cells(
    columns: Columns, key: Sequence[str], required: Sequence[str] = ()
) -> EditableCells:
    """Infer type-based edit rules for non-key string, boolean and integer columns. Null is valid unless ``required``."""
    validation_rules = {
        name: (
            _TYPE_CHECKS[dtype]
            if name in required
            else f"new_value IS NULL OR {_TYPE_CHECKS[dtype]}"
        )
        for name, dtype in columns.items()
        if name not in key and dtype in _TYPE_CHECKS
    }
    if not key or not validation_rules:
        raise ValueError(
            "Editing a table takes a key, and a column outside of it that can be edited"
        )
    return EditableCells(columns, tuple(key), validation_rules)


LIBRARY_EDITABLE_CELLS = EditableCells(
    LIBRARY,
    LIBRARY_KEY,
    {
        "name": "true",
        **dict.fromkeys(
            ("playtime_2weeks", "playtime_forever"),
            f"new_value RLIKE r'{DIGITS_PATTERN}'",
        ),
        **dict.fromkeys(FLAGS, "new_value IN ('0', '1')"),
    },
)
