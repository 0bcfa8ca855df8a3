"""Free-text release date parsing, and UTC time bucketing that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_DAY_PATTERN = "[0-9]{1,2}"
_MONTH_PATTERN = f"(?i:{'|'.join(MONTHS)})"
_YEAR_PATTERN = "(?:19|[2-9][0-9])[0-9]{2}"

MICROS_PER_SECOND = 1_000_000


def detect_date_granularity(text: str) -> Column:
    """Return 'day' for '7 Mar, 2019' or 'Mar 7, 2019', 'month' for 'Mar 2019', 'year' for '2019', else null."""
    return F.expr(
        rf"""CASE WHEN trim({text}) RLIKE r'\A({_DAY_PATTERN} {_MONTH_PATTERN}|{_MONTH_PATTERN} {_DAY_PATTERN}), {_YEAR_PATTERN}\z' THEN 'day'
                  WHEN trim({text}) RLIKE r'\A{_MONTH_PATTERN} {_YEAR_PATTERN}\z' THEN 'month'
                  WHEN trim({text}) RLIKE r'\A{_YEAR_PATTERN}\z' THEN 'year' END"""
    )


def parse_period_start(text: str, granularity: str) -> Column:
    """Parse a date string of the given granularity to the first day of its period, or null if the date is invalid."""
    month = f"find_in_set(lower(regexp_extract({text}, '[A-Za-z]+', 0)), '{','.join(MONTHS)}')"
    day = f"if({granularity} = 'day', regexp_extract({text}, '[0-9]+', 0), '1')"
    iso_date = (
        f"concat_ws('-', right(trim({text}), 4), string(greatest({month}, 1)), {day})"
    )
    return F.expr(f"if({granularity} IS NULL, NULL, try_cast({iso_date} AS date))")


def period_index_sql(timestamp: str, seconds: int) -> str:
    """Return SQL for the number of whole periods of the given length since the epoch."""
    micros = f"unix_micros({timestamp})"
    period_micros = f"{seconds * MICROS_PER_SECOND}L"
    return f"(({micros} - pmod({micros}, {period_micros})) div {period_micros})"


def utc_date_sql(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_index_sql(timestamp, 86_400)}))"


def utc_hour_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the UTC hour."""
    return f"timestamp_seconds({period_index_sql(timestamp, 3_600)} * 3600)"
