"""Test point-in-time verdicts against a replay of the URL list up to each capture's fetch time."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from riskframe.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals

# All URLs in this module are synthetic test data.
ENTRIES_SCHEMA = (
    "pattern string, action string, listed_at timestamp, expires_at timestamp"
)
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp, verdict string"


def timestamp_at_hour(hour_offset):
    return datetime(1969, 12, 20, tzinfo=UTC) + timedelta(hours=hour_offset)


def get_capture_verdicts(table, entries, captures):
    captures_df = table(CAPTURES_SCHEMA, [(*capture, "stale") for capture in captures])
    return classify_captures(
        captures_df, build_validity_intervals(table(ENTRIES_SCHEMA, entries))
    ).collect()


def get_expected_verdict(entries, host, path, fetched_at):
    action_by_pattern = {}
    for pattern, action, listed_at, expires_at in sorted(
        entries,
        key=lambda entry: (
            entry[2],
            ACTIONS.index(entry[1]),
            entry[3] or timestamp_at_hour(10**6),
        ),
    ):
        if listed_at <= fetched_at:
            action_by_pattern[pattern] = (
                "remove" if expires_at and expires_at <= fetched_at else action
            )
    matches = [(0, 0, "unlisted")]
    for pattern, action in action_by_pattern.items():
        domain, slash, path_prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{path_prefix}/"
        )
        if is_match and action != "remove":
            matches.append((len(domain), len(path_prefix), action))
    return max(matches)[2]


@pytest.mark.usefixtures("any_scale")
def test_verdicts_match_point_in_time_replay(table):
    rng = random.Random(0)
    hosts = ["a.test", "a.test", "www.a.test", "x.www.a.test", "aa.test", "b.test"]
    paths = ["", "", "/en", "/en/1", "/end"]
    entries = []
    for _ in range(300):
        start_hour = rng.choice([rng.randrange(30), rng.randrange(1000)])
        expires_at = (
            timestamp_at_hour(start_hour + rng.randrange(-2, 60))
            if rng.random() < 0.3
            else None
        )
        pattern = rng.choice(hosts[:-1]) + rng.choice(paths)
        entries.append(
            (pattern, rng.choice(ACTIONS), timestamp_at_hour(start_hour), expires_at)
        )
    fetch_times = [entry[2] for entry in entries] + [
        timestamp_at_hour(rng.randrange(-9, 1100)) for _ in range(900)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), fetched_at) for fetched_at in fetch_times
    ]

    captures = [
        (n, f"https://{host}{path}", fetched_at)
        for n, (host, path, fetched_at) in enumerate(fetches)
    ]
    actual = sorted(get_capture_verdicts(table, entries + entries[:20], captures))
    assert [row.verdict for row in actual] == [
        get_expected_verdict(entries, *fetch) for fetch in fetches
    ]
    assert all(row.kept == (row.verdict != "block") for row in actual)


def test_normalizes_urls_and_handles_edge_case_rows(table):
    entries = [
        ("HTTP://Bad.test/", "Block", timestamp_at_hour(0), None),
        ("bad.test/ok", "allow", timestamp_at_hour(0), timestamp_at_hour(9)),
        (None, "block", timestamp_at_hour(0), None),
        ("test", "block", None, None),
        ("test", None, timestamp_at_hour(0), None),
    ]
    expected_verdicts = {
        " https://someone@WWW.BAD.TEST.:8080//x?y#z ": "block",
        "bad.test": "block",
        "https://bad.test/ok/?page=2": "allow",
        "https://bad.test/okay": "block",
        "https://bad.test@good.test/bad.test?bad.test": "unlisted",
        "http://[::1]/": "unlisted",
        "https://" + "a." * 5000 + "bad.test" + "/b" * 100_000: "block",
        "not a url": "invalid",
        "https://": "invalid",
        "": "invalid",
        None: "invalid",
    }
    captures = [(None, url, timestamp_at_hour(1)) for url in expected_verdicts] * 2 + [
        (1, "http://bad.test/ok", None)
    ]
    actual = get_capture_verdicts(table, entries, captures)
    assert len(actual) == len(captures)
    assert {row.url: row.verdict for row in actual} == {
        **expected_verdicts,
        "http://bad.test/ok": "block",
    }


def test_handles_empty_entries_or_captures(table):
    assert [
        row.verdict
        for row in get_capture_verdicts(
            table, [], [(1, "a.test", timestamp_at_hour(0))]
        )
    ] == ["unlisted"]
    assert (
        get_capture_verdicts(
            table, [("a.test", "block", timestamp_at_hour(0), None)], []
        )
        == []
    )
