"""Permissive parsing of single CSV lines. Malformed lines never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with inner quotes escaped by doubling, or extends to the next comma.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'

# Up to 18 digits always fit in a bigint.
DIGITS_PATTERN = r"\A[0-9]{1,18}\z"


def split_csv_line(line: str) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    return F.expr(f"""transform(
            regexp_extract_all(concat({line}, ','), r'{_FIELD_PATTERN}'),
            field -> if(startswith(field, '"') AND endswith(field, '"'),
                        replace(substr(field, 2, length(field) - 2), '""', '"'),
                        field))""")


def first_bigint_field_sql(line: str) -> str:
    """Return SQL that parses the first field like ``bigint_field_sql``, without splitting the rest of the line."""
    return rf"""try_cast(regexp_extract({line}, r'\A("?) *([0-9]{{1,18}}) *\1(,|\z)', 2) AS bigint)"""


def string_field_sql(fields: str, position: int) -> str:
    """Return SQL for the field at a 0-based position, or null if it is missing or empty."""
    return f"nullif(get({fields}, {position}), '')"


def bigint_field_sql(fields: str, position: int) -> str:
    """Return SQL that casts the field to bigint, or null unless the trimmed field contains only digits."""
    field = f"trim(get({fields}, {position}))"
    return f"bigint(if({field} RLIKE r'{DIGITS_PATTERN}', {field}, NULL))"
