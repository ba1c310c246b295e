"""Tests for URL blocklists and allowlists. All URLs and lists are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, lit

from loglathe.llm.url_lists import (
    SCOPES,
    flag_blocked_captures,
    build_validity_intervals,
)
from loglathe.llm.urls import canonical_url
from loglathe.operators.local import create_local_df
from tests.comparing import assert_rows_equal

CHANGES_SCHEMA = "list_name string, verdict string, scope string, pattern string, action string, changed_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"
# Each case is (scope, pattern, indices of the matching URLS).
LIST_ENTRY_CASES = [
    ("domain", "a.example", {0, 1, 2, 3, 4}),
    ("domain", "WWW.a.example.", {1, 2, 3, 4}),
    ("host", "a.example", {0}),
    ("prefix", "www.a.example/", {1, 2, 3, 4}),
    ("prefix", "https://www.a.example/shop/", {1, 2, 4}),
    ("url", "www.a.example/shop/x?b=2&a=1", {2}),
]
URLS = [
    "http://a.example",
    "https://www.a.example/shop",
    "HTTP://user@WWW.A.example:8080/shop/x?a=1&utm_source=z&b=2#top",
    "https://www.a.example/shopping",
    "https://www.a.example/other/../shop/x",
    "https://nota.example/shop",
    "a.example/shop",
    "",
    None,
]


def day(offset):
    return (
        None
        if offset is None
        else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def test_canonicalizes_urls(spark):
    expected_by_url = {
        " HTTP://Me@A.Example.:80 ": "http://a.example/",
        "https://a.example:443/x/./y/../Z?utm_medium=m&b=1&&a=2#part": "https://a.example/x/Z?a=2&b=1",
        "https://a.example:80/../../x/y/..?gclid=1": "https://a.example:80/x/",
        "http://[::1]:81//x/": "http://[::1]:81//x/",
        "/relative": None,
        "http://": None,
        None: None,
    }
    urls_df = create_local_df(spark, [(url,) for url in expected_by_url], "url string")
    assert_rows_equal(
        urls_df.select("url", canonical_url(col("url"))), list(expected_by_url.items())
    )


def test_builds_validity_intervals_from_changelog(spark):
    history = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 2),
        ("remove", 3),
        ("add", 4),
        ("remove", 4),
        ("add", 6),
    ]
    history += [("add", None), (None, 7), ("pause", 8)]
    changes = [
        ("spam", "block", "host", "A.example", action, day(change_day))
        for action, change_day in history
    ]
    result_df = build_validity_intervals(
        create_local_df(spark, changes, CHANGES_SCHEMA)
    ).select("target", "valid_from", "valid_to")
    assert_rows_equal(
        result_df, [("a.example", day(1), day(3)), ("a.example", day(6), None)]
    )


def test_point_in_time_verdicts_match_changelog_replay(spark, no_broadcast):
    rng = random.Random(0)
    verdict_by_list = {"ads": "block", "spam": "block", "trusted": "allow"}
    history = [
        (
            rng.choice(list(verdict_by_list)),
            rng.randrange(len(LIST_ENTRY_CASES)),
            rng.random() < 0.6,
            rng.randrange(40),
        )
        for _ in range(150)
    ]
    fetches = [
        (url_idx, fetch_day)
        for url_idx in range(len(URLS))
        for fetch_day in (None, 7, *range(-1, 42))
    ]

    def compute_expected_verdict(url_idx, fetch_day):
        state = {}
        for list_name, entry_idx, is_removal, change_day in sorted(
            history, key=lambda change: (change[3], change[2])
        ):
            if (
                fetch_day is not None
                and change_day <= fetch_day
                and url_idx in LIST_ENTRY_CASES[entry_idx][2]
            ):
                state[list_name, entry_idx] = not is_removal
        active_entries = sorted(
            (-entry_idx, verdict_by_list[list_name] == "block", list_name)
            for (list_name, entry_idx), is_listed in state.items()
            if is_listed
        )
        return (
            *(active_entries[0][1:] if active_entries else (False, None)),
            len(active_entries),
        )

    assert [scope for scope, _, _ in LIST_ENTRY_CASES] == sorted(
        (scope for scope, _, _ in LIST_ENTRY_CASES), key=SCOPES.index
    )
    changes = [
        (
            list_name,
            verdict_by_list[list_name],
            *LIST_ENTRY_CASES[entry_idx][:2],
            "remove" if is_removal else "add",
            day(change_day),
        )
        for list_name, entry_idx, is_removal, change_day in history
    ]
    captures_df = create_local_df(
        spark,
        [(URLS[url_idx], day(fetch_day)) for url_idx, fetch_day in fetches],
        CAPTURES_SCHEMA,
    )
    captures_df = captures_df.withColumns(
        dict.fromkeys(["at", "host", "blocked", "target"], lit("mine"))
    )
    result_df = flag_blocked_captures(
        captures_df, create_local_df(spark, [*changes, (None,) * 6], CHANGES_SCHEMA)
    )
    expected = [
        (
            URLS[url_idx],
            day(fetch_day),
            "mine",
            *compute_expected_verdict(url_idx, fetch_day),
        )
        for url_idx, fetch_day in fetches
    ]
    assert_rows_equal(
        result_df.select(
            "url", "fetched_at", "host", "blocked", "list_name", "n_entries"
        ),
        expected,
    )


def test_handles_empty_tables(spark):
    captures_df = create_local_df(spark, [(URLS[0], day(1))], CAPTURES_SCHEMA)
    changes_df = create_local_df(spark, [], CHANGES_SCHEMA)
    assert_rows_equal(
        flag_blocked_captures(captures_df, changes_df).select("blocked", "n_entries"),
        [(False, 0)],
    )
    assert flag_blocked_captures(captures_df.limit(0), changes_df).count() == 0
