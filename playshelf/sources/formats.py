"""File formats for stored tables, configured so that values survive a write/read round trip."""

from pyspark.sql import DataFrame, DataFrameReader

from playshelf.schemas import CSV_HEADERS, Columns, to_ddl


class Parquet:
    suffix = "parquet"

    def load(
        self, reader: DataFrameReader, paths: list[str], columns: Columns | None
    ) -> DataFrame:
        return (reader.schema(to_ddl(columns)) if columns else reader).parquet(*paths)

    def save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


class Csv:
    """Spreadsheet-style CSV with readable headers. Doubles quotes and preserves leading and trailing whitespace."""

    suffix = "csv"
    dialect = {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    # Multiline CSV files are not splittable across tasks, so keep them small.
    lines_per_file = 1_000_000

    def load(
        self, reader: DataFrameReader, paths: list[str], columns: Columns
    ) -> DataFrame:
        csv_columns = {CSV_HEADERS[name]: dtype for name, dtype in columns.items()}
        df = reader.options(**self.dialect).csv(
            paths,
            to_ddl(csv_columns),
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        return df.withColumnsRenamed({CSV_HEADERS[name]: name for name in columns})

    def save(self, df: DataFrame, path: str) -> None:
        writer = df.withColumnsRenamed(CSV_HEADERS).write
        writer.options(
            **self.dialect, emptyValue="", maxRecordsPerFile=self.lines_per_file
        ).csv(path)


class JsonLines:
    """JSON Lines format that writes the JSON string in ``payload`` as a nested value rather than a quoted string."""

    suffix = "json"

    def load(
        self, reader: DataFrameReader, paths: list[str], columns: Columns
    ) -> DataFrame:
        return reader.json(paths, to_ddl(columns), mode="FAILFAST")

    def save(self, df: DataFrame, path: str) -> None:
        other_columns = ", ".join(name for name in df.columns if name != "payload")
        prefix_expr = (
            f"regexp_replace(to_json(struct({other_columns})), '}}$', ',\"payload\":')"
        )
        # In valid JSON, line breaks only occur between tokens, so they can safely be replaced with spaces.
        df.selectExpr(
            rf"concat({prefix_expr}, translate(payload, '\r\n', '  '), '}}')"
        ).write.text(path)


FileFormat = Parquet | Csv | JsonLines

PARQUET = Parquet()
CSV = Csv()
JSON_LINES = JsonLines()
