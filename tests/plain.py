"""Plain Python helpers that read the input tables for brute-force reference implementations of the queries."""

from collections import defaultdict
from datetime import date

import numpy as np

from tests.builders import read_table


def get_nested(value: dict | None, path: str):
    """Return the value at a dotted path, or None if any level is missing or None."""
    for key in path.split("."):
        value = None if value is None else value.get(key)
    return value


def get_match_date(doc: dict) -> date | None:
    return min(filter(None, get_nested(doc, "info.dates") or []), default=None)


def get_deliveries(innings: dict | None, max_overs: int | None = None) -> list:
    return [
        ball
        for over in (get_nested(innings, "overs") or [])[:max_overs]
        for ball in get_nested(over, "deliveries") or []
    ]


def compute_innings_score(
    innings: dict | None, max_overs: int | None = None
) -> tuple[int, int]:
    """Return the total runs and number of wicket entries in an innings, or in its first `max_overs` overs."""
    balls = get_deliveries(innings, max_overs)
    return sum(get_nested(ball, "runs.total") or 0 for ball in balls), sum(
        len(get_nested(ball, "wickets") or []) for ball in balls
    )


def is_legal(ball: dict | None) -> bool:
    return not get_nested(ball, "extras.wides") and not get_nested(
        ball, "extras.noballs"
    )


def read_valid_batting_events(data_dir: str) -> list[dict]:
    """Read the events with a non-null batsman and 0 to 6 runs off the bat."""
    events = read_table(data_dir, "ball_events")
    return [
        ball
        for ball in events
        if ball["batsman"] is not None and ball["runs_batter"] in range(7)
    ]


def compute_batting_profiles(data_dir: str) -> dict[str, np.ndarray]:
    """Return the shares of balls scoring 0, 1, 2-3, 4-5 and 6 runs for each batsman with at least 60 valid events."""
    counts = defaultdict(lambda: np.zeros(5))
    for ball in read_valid_batting_events(data_dir):
        counts[ball["batsman"]][(0, 1, 2, 2, 3, 3, 4)[ball["runs_batter"]]] += 1
    return {
        batsman: bucket_counts / bucket_counts.sum()
        for batsman, bucket_counts in counts.items()
        if bucket_counts.sum() >= 60
    }
