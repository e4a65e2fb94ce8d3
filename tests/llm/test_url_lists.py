"""Test dated URL lists against a replay of their history for each capture. All URLs and credentials are made up."""

import random
from datetime import UTC, date, datetime, timedelta

import pytest

from scorebox.llm import steps, url_lists
from scorebox.session import overrides
from scorebox.sources.scratch import materialize, create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import uses_python_worker, with_conflicting_columns


def date_at(day_offset: int | None) -> date | None:
    return None if day_offset is None else date(2024, 1, 1) + timedelta(day_offset)


def make_intervals_df(spark, entries):
    rows = [
        (name, pattern, action, date_at(dated), date_at(expires))
        for name, pattern, action, dated, expires in entries
    ]
    schema = "list_name string, pattern string, action string, dated date, expires date"
    return url_lists.validity_intervals(
        with_conflicting_columns(
            create_small_df(spark, rows, schema), "parts", "strength"
        )
    )


def make_captures_df(spark, captures):
    start = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (capture_id, url, None if days is None else start + timedelta(days))
        for capture_id, (url, days) in enumerate(captures)
    ]
    return materialize(
        create_small_df(spark, rows, "id int, url string, fetched_at timestamp")
    )


def get_blocked_flags(spark, entries, captures) -> list[bool]:
    result_df = url_lists.apply_url_lists(
        make_captures_df(spark, captures), make_intervals_df(spark, entries)
    )
    return [
        is_blocked for _, is_blocked in collect_sorted_rows(result_df, "id", "blocked")
    ]


def test_entries_become_half_open_intervals(spark):
    entries = [
        *[("spam", "HTTP://A.test./", "block", 1, None)] * 2,
        ("spam", "a.test", "remove", 5, None),
        ("spam", "a.test", "block", 5, None),
        ("spam", "a.test", "block", 9, 12),
        ("spam", "a.test", "block", 9, 11),
        ("spam", "a.test", "allow", 20, None),
        (None, "a.test", "block", 3, None),
        ("spam", "stillborn.test", "block", 3, 3),
        *[("spam", pattern, "block", 1, None) for pattern in (None, "", "/path")],
        *[
            ("spam", "a.test", action, dated, None)
            for action, dated in ((None, 2), ("ban", 2), ("remove", None))
        ],
    ]
    assert collect_sorted_rows(
        make_intervals_df(spark, entries),
        "list_name",
        "pattern",
        "valid_from",
        "valid_to",
        "action",
    ) == [
        (None, "a.test", date_at(3), None, "block"),
        ("spam", "a.test", date_at(1), date_at(5), "block"),
        ("spam", "a.test", date_at(9), date_at(12), "block"),
        ("spam", "a.test", date_at(20), None, "allow"),
    ]


def test_day_boundaries_use_utc_regardless_of_session_timezone(spark):
    captures = [("a.test", days) for days in (0.999, 1, 4.999, 5, None)]
    with overrides(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert get_blocked_flags(
            spark, [("spam", "a.test", "block", 1, 5)], captures
        ) == [False, True, True, False, False]


def test_patterns_match_whole_host_labels_and_path_segments_of_normalized_urls(spark):
    entries = [
        ("spam", pattern, "block", 0, None)
        for pattern in ("bad.test", "shared.test/~eve", "10.0.0.1", "0.2", "[::1]")
    ]
    blocked_urls = [
        " HTTPS://user:secret@WWW.Bad.Test.:8443/x?y#z",
        "//bad.test?q=1",
        "http://shared.test//%7Eeve/./page",
        "http://shared.test/other/../../~eve",
        "http://10.0.0.1/",
        "http://[::1]:80/",
        "http://" + "a." * 5_000 + "bad.test" + "/b" * 50_000,
    ]
    unmatched_urls = [
        "http://notbad.test/",
        "http://bad.test.example/",
        "http://bad.test@good.test/bad.test?bad.test",
        "http://shared.test/~everyone",
        "http://shared.test/~eve/..",
        "http://shared.test/%zz",
        "http://10.0.0.2/",
        "",
        None,
    ]
    actual = get_blocked_flags(
        spark, entries, [(url, 1) for url in blocked_urls + unmatched_urls]
    )
    assert actual == [True] * len(blocked_urls) + [False] * len(unmatched_urls)


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_random_histories_match_reference_replay(spark, monkeypatch, broadcast):
    monkeypatch.setattr(steps, "BROADCAST_VALUES", broadcast)
    rng = random.Random(broadcast)
    host_paths = [
        (host, path)
        for host in ("test", "a.test", "b.a.test", "c.test")
        for path in ("", "/p", "/p/q")
    ]
    history = {
        (rng.choice("xy"), rng.choice(host_paths), dated): (
            rng.choice(url_lists.ACTIONS),
            rng.choice([None, dated + 4]),
        )
        for dated in rng.choices(range(40), k=90)
    }
    captures = [(rng.choice(host_paths), rng.randrange(-2, 50)) for _ in range(500)]

    def is_blocked(host: str, path: str, fetch_day: int) -> bool:
        latest_entries = {
            key[:2]: history[key] for key in sorted(history) if key[2] <= fetch_day
        }
        match_priorities = [
            (entry_host.count("."), len(entry_path), action == "allow")
            for (_, (entry_host, entry_path)), (
                action,
                expires,
            ) in latest_entries.items()
            if f".{host}".endswith(f".{entry_host}") and path.startswith(entry_path)
            if action != "remove" and (expires is None or fetch_day < expires)
        ]
        return bool(match_priorities) and not max(match_priorities)[2]

    entries = [
        (name, "".join(host_path), action, dated, expires)
        for (name, host_path, dated), (action, expires) in history.items()
    ]
    expected = [is_blocked(*host_path, fetch_day) for host_path, fetch_day in captures]
    assert 50 < sum(expected) < 450
    assert (
        get_blocked_flags(
            spark,
            entries,
            [
                (f"http://{host}{path}", fetch_day)
                for (host, path), fetch_day in captures
            ],
        )
        == expected
    )


def test_preserves_rows_and_columns_and_adds_highest_priority_entry(spark):
    entries = [
        ("later", "a.test", "block", 0, 9),
        ("earlier", "a.test", "block", 1, None),
    ]
    input_df = with_conflicting_columns(
        make_captures_df(spark, [("a.test", 2)] * 2 + [("b.test", 2)]).drop("id"),
        "day",
        "pattern",
        "verdict",
    )
    result_df = url_lists.apply_url_lists(input_df, make_intervals_df(spark, entries))
    assert not uses_python_worker(result_df)
    assert collect_sorted_rows(
        result_df,
        "url",
        "day",
        "verdict",
        "blocked",
        "list_name",
        "pattern",
        "valid_from",
    ) == [
        *[("a.test", "mine", "mine", True, "earlier", "a.test", date_at(1))] * 2,
        ("b.test", "mine", "mine", False, None, None, None),
    ]


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    assert get_blocked_flags(spark, [], [("a.test", 1)]) == [False]
    assert get_blocked_flags(spark, [("spam", "a.test", "block", 0, None)], []) == []
