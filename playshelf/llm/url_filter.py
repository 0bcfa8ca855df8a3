"""Point-in-time URL filtering: each capture is checked against the list entries in effect when it was fetched.

Uses only DataFrame and SQL functions. A pattern is a domain, which also matches its subdomains, with an optional
path, which also matches its subpaths: ``example.com`` or ``example.com/forum/ads``. Matching ignores the scheme,
user info, port, query, fragment and empty path segments, and is case-insensitive for hosts.
"""

from pyspark.sql import DataFrame

from playshelf.functions import named_exprs
from playshelf.operators.skew import LookupTable, lookup_join, hint_shuffle
from playshelf.scratch import materialize, materialize_with_metrics

# Times are compared in microseconds. Open-ended entries end at this sentinel, later than any valid timestamp.
_MAX_TIMESTAMP = 2**63 - 1

# A pattern's entries are bucketed into periods of 2**_PERIOD_BITS microseconds (about 3 days), each sorted by one task.
_PERIOD_BITS = 38

_URL_PATTERN = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped entries into the validity intervals during which a list blocks or allows a pattern.

    Each entry has a ``list_name``, a ``pattern``, an ``action`` (``block``, ``allow`` or ``remove``), an
    ``effective_at`` time and a nullable ``expires_at`` time. It is valid from its effective time (inclusive) until
    it expires or the next entry for that list and pattern takes effect. For entries with the same effective time,
    the precedence is block, allow, remove, with ties broken by the latest expiry. A null ``effective_at`` means no
    lower bound. Entries with no host or an unknown action are ignored, and duplicates are dropped.

    Output columns: ``list_name``, the normalized ``pattern``, ``action``, and ``valid_from`` and ``valid_until``
    in epoch microseconds.
    """
    parsed = _with_url_parts(
        entries.select("list_name", "pattern", "action", "effective_at", "expires_at"),
        "pattern",
    )
    parsed = parsed.filter(
        "size(labels) > 0 AND action IN ('block', 'allow', 'remove')"
    ).selectExpr(
        "list_name",
        f"{_pattern_sql('labels', 'segments')} AS pattern",
        f"coalesce(unix_micros(timestamp(effective_at)), -{_MAX_TIMESTAMP}) AS valid_from",
        "array_position(array('remove', 'allow', 'block'), action) AS strength",
        f"coalesce(unix_micros(timestamp(expires_at)), {_MAX_TIMESTAMP}) AS expiry",
        "action",
    )
    changes = materialize(
        parsed.groupBy("list_name", "pattern", "valid_from")
        .agg(*named_exprs(winner="max(struct(strength, expiry, action))"))
        .selectExpr("*", f"shiftright(valid_from, {_PERIOD_BITS}) AS period")
    )
    period_keys = ["list_name", "pattern", "period"]
    next_period_starts = changes.groupBy(*period_keys).agg(
        *named_exprs(
            after_period="lead(min(valid_from)) OVER (PARTITION BY list_name, pattern ORDER BY period)"
        )
    )
    next_in_period_sql = f"lead(valid_from) OVER (PARTITION BY {', '.join(period_keys)} ORDER BY valid_from)"
    intervals = lookup_join(changes, next_period_starts, period_keys).selectExpr(
        "list_name",
        "pattern",
        "winner.action",
        "valid_from",
        f"least({next_in_period_sql}, after_period, winner.expiry) AS valid_until",
    )
    return intervals.filter("action != 'remove' AND valid_from < valid_until")


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture by matching its ``url`` against the lists as of its ``fetched_at``.

    Among the active patterns that match the URL, the most specific wins: the one with the most host labels, then
    the most path segments. Ties go to block entries, then to the first list by name. The result has one row per
    input row: ``capture`` (a struct of the input columns), ``blocked``, and the winning entry's ``list_name``,
    ``pattern`` and ``listed_at``. The last three are null if no entry matches, for example when the URL or fetch
    time is null. Unmatched captures are not blocked.
    """
    # An interval's level sets the width of the time bins it is indexed by. Each level's bins are 16 times wider.
    level_sql = "least(4 * int(log2(CAST(valid_until AS decimal(20)) - valid_from) / 4), 60) AS level"
    intervals, max_lengths = materialize_with_metrics(
        build_validity_intervals(entries).selectExpr("*", level_sql),
        labels="coalesce(max(size(split(substring_index(pattern, '/', 1), '[.]'))), 1)",
        segments="coalesce(max(size(split(pattern, '/'))) - 1, 0)",
    )
    rows = captures.select(
        *named_exprs(
            capture="struct(*)",
            url="string(url)",
            time="unix_micros(timestamp(fetched_at))",
        )
    )
    matches = _as_of_join(
        _explode_matching_patterns(rows.select("url", "time"), **max_lengths), intervals
    )
    best_match_sql = "min(struct(-host_labels, -depth, action != 'block', list_name, pattern, action, valid_from))"
    best_matches = matches.groupBy("url", "time").agg(
        *named_exprs(entry=best_match_sql)
    )
    return lookup_join(
        rows, hint_shuffle(best_matches), ["url", "time"], "left"
    ).selectExpr(
        "capture",
        "entry.action <=> 'block' AS blocked",
        "entry.list_name",
        "entry.pattern",
        f"timestamp_micros(nullif(entry.valid_from, -{_MAX_TIMESTAMP})) AS listed_at",
    )


def filter_unblocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that were not blocked at fetch time, preserving all input columns."""
    return (
        classify_captures(captures, entries).filter("NOT blocked").select("capture.*")
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe row to the intervals for its ``pattern`` that contain its ``time``, using only equi-joins.

    Each interval is exploded into the time bins it overlaps at its level, at most 17. A list's intervals for a
    pattern are disjoint and at least one bin wide, so a probe joins to at most two of them per level, regardless
    of the length of the pattern's history. No step shuffles all of a host's captures into a single task.
    """
    levels = LookupTable(
        intervals.select("pattern", "level").distinct(),
        ["pattern"],
        "octet_length(pattern)",
    )
    bins_sql = "explode(sequence(shiftright(valid_from, level), shiftright(valid_until - 1, level))) AS cell"
    binned_probes = levels.attach(probes).selectExpr(
        "*", "shiftright(time, level) AS cell"
    )
    candidates = lookup_join(
        binned_probes,
        hint_shuffle(intervals.selectExpr("*", bins_sql)),
        ["pattern", "level", "cell"],
    )
    return candidates.filter("valid_from <= time AND time < valid_until")


def _explode_matching_patterns(
    rows: DataFrame, labels: int, segments: int
) -> DataFrame:
    """Explode each URL into every matching ``pattern``, up to ``labels`` host labels and ``segments`` path segments."""
    parsed = _with_url_parts(rows.filter("time IS NOT NULL"), "url")
    pattern_sql = _pattern_sql(
        "slice(labels, -host_labels, host_labels)", "slice(segments, 1, depth)"
    )
    label_counts_sql = (
        f"if(size(labels) > 0, sequence(1, least(size(labels), {labels:d})), NULL)"
    )
    return (
        parsed.selectExpr("*", f"explode({label_counts_sql}) AS host_labels")
        .selectExpr(
            "*", f"explode(sequence(0, least(size(segments), {segments:d}))) AS depth"
        )
        .selectExpr("*", f"{pattern_sql} AS pattern")
        .drop("labels", "segments")
    )


def _with_url_parts(rows: DataFrame, url_col: str) -> DataFrame:
    """Parse ``url_col`` and add its host ``labels`` and path ``segments`` as columns."""
    return rows.selectExpr(
        "*",
        f"array_remove(split(lower(regexp_extract({url_col}, r'{_URL_PATTERN}', 1)), '[.]'), '') AS labels",
        f"array_remove(split(regexp_extract({url_col}, r'{_URL_PATTERN}', 2), '/'), '') AS segments",
    )


def _pattern_sql(labels: str, segments: str) -> str:
    return f"concat_ws('/', array_join({labels}, '.'), {segments})"
