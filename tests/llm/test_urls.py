"""Tests for the temporal allowlist/blocklist join against a per-capture replay. All hosts and lists are synthetic."""

import posixpath
import random
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import lit

from storepulse.llm import urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, from_epoch_millis

ENTRIES_SCHEMA = "list_name STRING, pattern STRING, action STRING, listed_at TIMESTAMP, expires_at TIMESTAMP"


def judge(spark, captures, entries):
    def convert_timestamps(rows, ts_start):
        return [
            (
                *row[:ts_start],
                *(
                    None if ms is None else from_epoch_millis(ms)
                    for ms in row[ts_start:]
                ),
            )
            for row in rows
        ]

    captures = create_df(
        spark,
        "page_id BIGINT, url STRING, fetched_at TIMESTAMP",
        convert_timestamps(captures, 2),
    )
    intervals_df = urls.build_validity_intervals(
        with_conflicting_columns(
            create_df(spark, ENTRIES_SCHEMA, convert_timestamps(entries, 3))
        )
    )
    return urls.evaluate_captures(
        with_conflicting_columns(captures), intervals_df
    ).collect()


def expected_decision(entries, address, as_of_ms):
    """Return the expected decision and number of active matching entries for ``host/path`` at ``as_of_ms``."""
    host, *segments = address.split("/")
    history = [
        (listed_at, urls.ACTIONS.index(action), expiry or urls.MAX_VALID_TO_MS, rule)
        for *rule, action, listed_at, expiry in entries
    ]
    latest = {
        tuple(rule): (rank, expiry)
        for listed_at, rank, expiry, rule in sorted(history)
        if listed_at <= as_of_ms
    }
    active = []
    for (_, pattern), (rank, expiry) in latest.items():
        domain, *prefix = pattern.split("/")
        if (
            rank
            and as_of_ms < expiry
            and f".{host}".endswith(f".{domain}")
            and segments[: len(prefix)] == prefix
        ):
            active.append((len(domain), len(prefix), urls.ACTIONS[rank]))
    return max(active)[2] if active else "unlisted", len(active)


def test_decisions_match_list_history_replay(spark):
    rng = random.Random(3)
    hosts = ("a.test", "www.a.test", "xa.test", "b.test", "test")
    addresses = [host + path for host in hosts for path in ("", "/x", "/x/y", "/xy")]
    timestamps = [
        int(rng.lognormvariate(15, 4)) * rng.choice((1, -1)) or 1 for _ in range(60)
    ]
    choices = ("12", addresses, urls.ACTIONS, timestamps, timestamps + [None] * 60)
    entries = [tuple(map(rng.choice, choices)) for _ in range(400)]
    captures = [
        (n, rng.choice(addresses), rng.choice(timestamps) + rng.choice((-1, 0, 1)))
        for n in range(2000)
    ]
    rows = judge(
        spark,
        [(n, f"https://{address}?q=/x", ms) for n, address, ms in captures],
        entries + entries[:50],
    )
    actual = {row.page_id: (row.decision, row.n_active) for row in rows}
    assert actual == {
        n: expected_decision(entries, address, ms) for n, address, ms in captures
    }
    assert {(row.decision, row.kept) for row in rows} == {
        ("block", False),
        ("allow", True),
        ("unlisted", True),
    }


def test_edge_case_rows_get_expected_decisions(spark):
    entries = [
        (None, "*.Bad.test.", " BLOCK ", 10),
        ("old", "once.test", "block", 10, 20),
        ("ip", "0.1", "block", 0),
    ]
    entries += [
        ("x", None, "block", 0),
        ("x", "ok.test", None, 0),
        ("x", "ok.test", "block", None),
    ]
    cases = [
        (1, "HTTP://user:pw@WWW.BAD.TEST.:8080/a#b", 15, "block"),
        (2, "http://bad.test@ok.test/bad.test", 15, "unlisted"),
        (3, "bad.test:80" + "/x" * 200_000, None, "block"),
        (4, "once.test", None, "unlisted"),
        (5, "http://10.0.0.1/", 15, "unlisted"),
        (6, None, 15, "invalid"),
        (7, "", None, "invalid"),
        (8, "http://" + "a." * 100_000, 15, "invalid"),
        (None, "once.test", 15, "block"),
        (None, "once.test", 15, "block"),
    ]
    rows = judge(spark, [case[:3] for case in cases], entries)
    assert len(rows) == len(cases) and {
        row.page_id: row.decision for row in rows
    } == dict(case[::3] for case in cases)
    assert {(row.pattern, row.valid_to is None) for row in rows if row.pattern} == {
        ("bad.test", 1),
        ("once.test", 0),
    }


def test_equivalent_urls_get_same_decision(spark):
    rng = random.Random(5)
    rules = [
        ("a.test", "block"),
        ("a.test/x", "allow"),
        ("a.test/x/y", "block"),
        ("a.test/é/c+", "allow"),
    ]
    entries = [("list", pattern, action, 0, None) for pattern, action in rules]
    segment_variants = (
        "x",
        "%78",
        "y",
        "é",
        "%c3%A9",
        "c+",
        "c%2B",
        "c%20",
        ".",
        "..",
        "%2e%2E",
        "",
    )
    paths = [
        "/".join(rng.choices(segment_variants, k=rng.randrange(7))) for _ in range(1500)
    ]
    paths.append("x/" * 50_000 + "../" * 49_999 + "y")
    rows = judge(
        spark,
        [(n, f"http://%61.test/{path}", 5) for n, path in enumerate(paths)],
        entries,
    )
    normalized_paths = [
        posixpath.normpath(f"/./{unquote(path)}").rstrip("/") for path in paths
    ]
    expected = {
        n: expected_decision(entries, f"a.test{path}", 5)
        for n, path in enumerate(normalized_paths)
    }
    assert {row.page_id: (row.decision, row.n_active) for row in rows} == expected


def test_patterns_are_normalized_and_invalid_escapes_match_literally(spark):
    entries = [
        ("list", f"a.test/{path}", "block", 0) for path in ("%FF", "100%", "q/../%7Ez")
    ]
    cases = {
        "%FF": "block",
        "%FE": "unlisted",
        "100%": "block",
        "~z/1": "block",
        "q": "unlisted",
    }
    rows = judge(spark, [(1, f"a.test/{path}", 5) for path in cases], entries)
    assert {row.url.removeprefix("a.test/"): row.decision for row in rows} == cases


@pytest.mark.parametrize("captures", [[], [(1, "a.test", 0)]])
def test_empty_lists_leave_all_captures_unlisted(spark, captures):
    assert [row.decision for row in judge(spark, captures, [])] == ["unlisted"] * len(
        captures
    )


def test_extracts_top_directory_from_url(spark):
    directories = [
        urls.extract_top_directory(lit(url))
        for url in ("http://a.test/en/1.html", "a.test/1.html?x=/y/")
    ]
    assert spark.range(1).select(directories).first() == ("en", "")
