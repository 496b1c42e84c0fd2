"""Tests that each capture is matched against the URL list as of its fetch time."""

import random
import re
from datetime import timedelta

from pitchwork.llm.url_lists import flag_blocked_captures, validity_intervals
from tests.llm.support import documents, capture_physical_plans
from tests.support import assert_same_rows, at

ENTRIES_SCHEMA = "pattern string, action string, category string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def timestamp_at_hour(hour):
    return at("2024-01-01") + timedelta(hours=hour)


def replay_url_list(entries, host, path, as_of):
    """Replay the list up to `as_of` and return the most specific matching (pattern, action)."""
    state = {}
    for pattern, action, _, listed_at, expires_at in sorted(
        entries, key=lambda entry: entry[3]
    ):
        if listed_at <= as_of:
            state[pattern] = (
                action if expires_at is None or as_of < expires_at else "remove"
            )
    matches = [
        (len(domain), len(pattern), pattern, action)
        for pattern, action in state.items()
        if action != "remove"
        and f".{host}".endswith("." + (domain := pattern.partition("/")[0]))
        and f"{domain}{path}/".startswith(f"{pattern}/")
    ]
    return max(matches, default=(0, 0, None, None))[2:]


def test_converts_entries_to_validity_intervals(spark):
    entries = [
        ("A.example.", "BLOCK", "spam", timestamp_at_hour(0), None),
        ("a.example", "block", "spam", timestamp_at_hour(0), timestamp_at_hour(1)),
        ("a.example", "allow", "tie", timestamp_at_hour(0), None),
        ("https://a.example/", "remove", None, timestamp_at_hour(5), None),
        ("a.example", "block", "again", timestamp_at_hour(100), timestamp_at_hour(200)),
        ("a.example", "allow", "cleared", timestamp_at_hour(150), None),
        (
            "b.example/x",
            "block",
            "never held",
            timestamp_at_hour(3),
            timestamp_at_hour(3),
        ),
        *(
            (pattern, "block", "odd", timestamp_at_hour(0), None)
            for pattern in (None, "", "/path")
        ),
        *(
            ("c.example", action, "odd", timestamp_at_hour(0), None)
            for action in (None, "ponder")
        ),
        ("c.example", "block", "odd", None, None),
    ]
    assert_same_rows(
        validity_intervals(documents(spark, entries * 2, ENTRIES_SCHEMA)),
        [
            ("a.example", "block", "spam", timestamp_at_hour(0), timestamp_at_hour(5)),
            (
                "a.example",
                "block",
                "again",
                timestamp_at_hour(100),
                timestamp_at_hour(150),
            ),
            ("a.example", "allow", "cleared", timestamp_at_hour(150), None),
        ],
    )


def test_flags_match_list_replay_without_python_udfs(spark):
    rng = random.Random(7)
    hosts = [
        "a.example",
        "a.example",
        "www.a.example",
        "x.www.a.example",
        "ba.example",
        "example",
    ]
    paths = ["", "", "/en", "/en/1", "/english"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(["block", "allow", "remove", "remove"]),
            None,
            timestamp_at_hour(listed_hour),
            rng.choice([None, timestamp_at_hour(listed_hour + rng.randint(0, 60))]),
        )
        for listed_hour in rng.sample(range(500), 200)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), timestamp_at_hour(n % 520 - 5))
        for n in range(1_500)
    ]
    captures_df = documents(
        spark, [(f"http://{h}{p}?q=1", t) for h, p, t in fetches], CAPTURES_SCHEMA
    )
    results = []

    def collect_flagged_captures():
        flagged_df = flag_blocked_captures(
            captures_df, documents(spark, entries, ENTRIES_SCHEMA)
        )
        columns = [
            "url",
            "fetched_at",
            "list_entry.pattern",
            "list_entry.action",
            "blocked",
        ]
        results.append(flagged_df.select(*columns).toArrow())

    plans = capture_physical_plans(collect_flagged_captures, spark)
    assert "Join" in plans and not re.search(
        "EvalPython|InArrow|InPandas|NestedLoop", plans
    )
    expected = [
        (f"http://{h}{p}?q=1", t, *replay_url_list(entries, h, p, t))
        for h, p, t in fetches
    ]
    assert_same_rows(results[0], [(*row, row[-1] == "block") for row in expected])


def test_handles_edge_case_captures(spark):
    blocked_urls = [
        " HTTPS://user:pw@WWW.Bad.Example.:8443/ADS/1#top",
        "bad.example//%61ds",
        "http://good.example@bad.example\\ads",
        f"http://{'sub.' * 20_000}bad.example/ads{'/deep' * 20_000}/%zz",
        "http://[2001:db8::1]:80/",
    ]
    unblocked_urls = [
        None,
        "",
        "://",
        "http://bad.example@good.example/ads",
        "http://bad.example/adsl",
    ]
    rows = [
        *((url, timestamp_at_hour(1)) for url in blocked_urls * 2 + unblocked_urls),
        (blocked_urls[0], None),
    ]
    patterns = ["bad.example/ads", "[2001:db8::1]"]
    entries = [
        (pattern, "block", None, timestamp_at_hour(1), None) for pattern in patterns
    ]
    captures_df = documents(spark, rows, CAPTURES_SCHEMA).withColumnRenamed(
        "size", "blocked"
    )
    flagged_df = flag_blocked_captures(
        captures_df, documents(spark, entries, ENTRIES_SCHEMA)
    )
    assert flagged_df.columns == [*captures_df.columns, "list_entry"]
    expected = [
        (url, url in blocked_urls and bool(fetched_at)) for url, fetched_at in rows
    ]
    assert_same_rows(flagged_df.select("url", "blocked"), expected)


def test_empty_tables(spark):
    captures = [("http://a.example", timestamp_at_hour(1))]
    entries = [("a.example", "block", "", timestamp_at_hour(0), None)]
    no_entries_df = flag_blocked_captures(
        documents(spark, captures, CAPTURES_SCHEMA),
        documents(spark, [], ENTRIES_SCHEMA),
    )
    assert_same_rows(no_entries_df.select("list_entry", "blocked"), [(None, False)])
    no_captures_df = flag_blocked_captures(
        documents(spark, [], CAPTURES_SCHEMA), documents(spark, entries, ENTRIES_SCHEMA)
    )
    assert no_captures_df.isEmpty()
