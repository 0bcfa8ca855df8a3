"""Tests for URL filtering. All hosts and list entries are synthetic."""

import random

from playshelf.llm.url_filter import (
    classify_captures,
    filter_unblocked,
    build_validity_intervals,
)
from tests.support import timestamp_at

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "id long, url string, fetched_at timestamp"
ACTION_PRIORITY = {"remove": 0, "allow": 1, "block": 2}


def collect_verdicts(spark, captures, entries):
    captures_df = spark.createDataFrame(
        [(i, *capture) for i, capture in enumerate(captures)], CAPTURES_SCHEMA
    )
    rows = (
        classify_captures(captures_df, spark.createDataFrame(entries, ENTRIES_SCHEMA))
        .orderBy("capture.id")
        .collect()
    )
    return [(row.blocked, row.list_name, row.pattern) for row in rows]


def reference_verdict(url: str, fetched_at, entries):
    """Compute the expected verdict by replaying all list entries up to the capture time."""
    latest_entries = {}
    for entry in sorted(
        entries,
        key=lambda entry: (
            entry[3],
            ACTION_PRIORITY[entry[2]],
            entry[4] or timestamp_at(10**10),
        ),
    ):
        if entry[3] <= fetched_at:
            latest_entries[entry[:2]] = entry
    host, _, path = url.partition("/")
    matches = []
    for list_name, pattern, action, _, expires_at in latest_entries.values():
        domain, slash, prefix = pattern.partition("/")
        is_active = action != "remove" and (
            expires_at is None or fetched_at < expires_at
        )
        if (
            is_active
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(prefix + slash)
        ):
            matches.append(
                (-len(domain), -len(prefix), action != "block", list_name, pattern)
            )
    return (not min(matches)[2], *min(matches)[3:]) if matches else (False, None, None)


def test_verdicts_match_reference_replay(spark, any_limits):
    rng = random.Random(0)
    hosts = ["a.example", "b.a.example", "ba.example", "c.b.a.example"]
    paths = ["", "/x", "/xy", "/x/y"]
    timestamps = [
        timestamp_at(
            rng.choice([-1, 1]) * rng.randrange(10) * 10.0 ** rng.randrange(-6, 9)
        )
        for _ in range(60)
    ]
    urls = [host + path for host in hosts for path in paths]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(urls),
            rng.choice([*ACTION_PRIORITY, "remove"]),
            start,
            rng.choice([None, end]),
        )
        for start, end in zip(
            rng.choices(timestamps, k=300), rng.choices(timestamps, k=300)
        )
    ]
    captures = [(url, fetched_at) for url in urls for fetched_at in timestamps]

    verdicts = collect_verdicts(
        spark,
        [(f"https://{url}", fetched_at) for url, fetched_at in captures],
        entries * 2,
    )
    assert verdicts == [reference_verdict(*capture, entries) for capture in captures]
    assert 100 < sum(blocked for blocked, _, _ in verdicts) < len(verdicts) - 100


def test_url_normalization_and_missing_values(spark):
    entries = [
        (None, "HTTP://Spam.Example./", "block", None, None),
        ("p", "[::1]/ads", "block", timestamp_at(0), None),
        *(
            ("p", pattern, "block", timestamp_at(0), None)
            for pattern in (None, "", "/path")
        ),
        *(
            ("p", "fine.example", action, timestamp_at(0), None)
            for action in (None, "unknown")
        ),
    ]
    blocked = [
        " https://me:secret@WWW.spam.example.:8080/a?b#c",
        "spam.example",
        "//spam.example?x",
    ]
    blocked += [
        "ftp://[::1]:21//ads/",
        "https://" + "a." * 50_000 + "spam.example" + "/b" * 50_000,
    ]
    allowed = [
        "https://fine.example/spam.example",
        "https://spam.example@fine.example/path",
        "notspam.example",
        "",
        None,
    ]
    verdicts = collect_verdicts(
        spark,
        [
            *((url, timestamp_at(5)) for url in blocked + allowed),
            ("spam.example", None),
        ],
        entries,
    )

    assert [verdict[0] for verdict in verdicts] == [True] * len(blocked) + [False] * (
        len(allowed) + 1
    )


def test_intervals_end_at_next_entry_or_expiry(spark):
    changes = [
        ("block", 0, None),
        ("remove", 10, None),
        ("block", 10**6, 10**6 + 5),
        ("allow", 10**7, 10**8),
    ]
    entries = [
        ("p", "a.example", action, timestamp_at(start), end and timestamp_at(end))
        for action, start, end in changes
    ]
    intervals = (
        build_validity_intervals(spark.createDataFrame(entries, ENTRIES_SCHEMA))
        .orderBy("valid_from")
        .collect()
    )

    assert [
        (row.action, (row.valid_until - row.valid_from) // 10**6) for row in intervals
    ] == [
        ("block", 10),
        ("block", 5),
        ("allow", 9 * 10**7),
    ]


def test_filter_preserves_rows_and_avoids_python_udfs_and_cross_joins(spark, capsys):
    rows = [
        (1, "a.example", timestamp_at(1)),
        (1, "a.example", timestamp_at(1)),
        (None, "a.example", timestamp_at(3)),
    ]
    captures_df = spark.createDataFrame(rows, CAPTURES_SCHEMA).selectExpr(
        "*", "1 AS blocked", "2 AS pattern", "3 AS capture"
    )
    entries_df = spark.createDataFrame(
        [("p", "a.example", "block", timestamp_at(2), None)], ENTRIES_SCHEMA
    ).selectExpr("*", "1 AS labels")
    unblocked_df = filter_unblocked(captures_df, entries_df)
    unblocked_df.explain()
    plan = capsys.readouterr().out

    assert unblocked_df.collect() == captures_df.filter("id = 1").collect()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
    assert filter_unblocked(captures_df, entries_df.limit(0)).count() == 3
    assert filter_unblocked(captures_df.limit(0), entries_df).count() == 0
