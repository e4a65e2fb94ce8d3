"""Sample tables with deliberately corrupted rows added. All corruption is synthetic and generated for the tests."""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import make_message, read_table, write_tables
from tests.plain import get_nested

EDGE_CASE_TEXTS = (
    "",
    " ",
    "007",
    "7",
    "a/b:c%d=e",
    "Zo\u00eb",
    "Zoe\u0308",
    "\U0001f3cf",
    "\uffee",
    "null",
    "x" * 300,
)
EDGE_CASE_NUMBERS = (-1, 0, 4, 6, 63, 64, 99, 2**31 - 1, -(2**31))
EDGE_CASE_JSON_VALUES = (None, "four", "1", 3.5, True, 2**40, [], {})
MALFORMED_PAYLOADS = (
    "",
    " ",
    "[]",
    "null",
    "42",
    "not json",
    "<html></html>",
    '{"over": 1',
    '{"over": 1} x',
    "{}{}",
)
# Payloads that would parse if embedded in an array inside a JSON object.
MALFORMED_PAYLOADS += (
    '{"over":1}],"x":[',
    '{"over":1}],"closed":true} junk',
    '{"over":1},{}]}',
    '{"over":1},{}],"x":[0',
)

_SYNTHETIC_ID_START = 10**12


def _corrupt_values(value: object, rng: random.Random, probability: float) -> object:
    """Return a copy with random nulls, edge-case values and duplicate list items injected at any depth."""
    if rng.random() < probability:
        edge_cases = {
            str: EDGE_CASE_TEXTS,
            int: EDGE_CASE_NUMBERS[:-2],
            list: ([],),
        }.get(type(value), ())
        return rng.choice(edge_cases) if edge_cases and rng.random() < 0.5 else None
    if isinstance(value, dict):
        return {
            key: _corrupt_values(item, rng, probability) for key, item in value.items()
        }
    if isinstance(value, list):
        return [
            _corrupt_values(item, rng, probability)
            for item in value
            for _ in range(1 + (rng.random() < probability))
        ]
    return value


def _inject_schema_violation(value: object, rng: random.Random) -> object:
    """Return a copy of a JSON value with one element removed or replaced by a value of a random type."""
    if not value or not isinstance(value, dict | list) or rng.random() < 0.1:
        return rng.choice(EDGE_CASE_JSON_VALUES)
    corrupted = value.copy()
    key = rng.choice(
        list(corrupted) if isinstance(corrupted, dict) else range(len(corrupted))
    )
    if rng.random() < 0.1:
        del corrupted[key]
    else:
        corrupted[key] = _inject_schema_violation(corrupted[key], rng)
    return corrupted


def _make_edge_case_events(events: list[dict], rng: random.Random) -> list[dict]:
    corrupted_events = [
        row | {field: _corrupt_values(row[field], rng, 0.1) for field in make_message()}
        for row in rng.choices(events, k=600)
    ]
    extreme_events = [
        rng.choice(events) | {field: number}
        for field in ("over", "ball")
        for number in EDGE_CASE_NUMBERS
    ]
    return [
        *corrupted_events,
        *corrupted_events[:50],
        *extreme_events,
        {"event_time": events[0]["event_time"]},
    ]


def _make_edge_case_records(records: list[dict], rng: random.Random) -> list[dict]:
    messages = [
        make_message(rng.choice((0, 1, 4, 6)), over=n // 6 % 9, ball=n % 6 + 1)
        for n in range(150)
    ]
    json_strings = [
        json.dumps(_corrupt_values(message, rng, 0.08), ensure_ascii=rng.random() < 0.5)
        for message in messages
    ]
    json_strings += [
        json.dumps(_inject_schema_violation(message, rng)) for message in messages
    ]
    json_strings += [
        json.dumps(make_message(number, match_id="8", runs_extras=number))
        for number in EDGE_CASE_NUMBERS
    ]
    payloads = [
        text.encode()
        for text in (*json_strings, *json_strings[:20], *MALFORMED_PAYLOADS, "{}")
    ] + [None, b'{"inning": "\xff"}']
    rng.shuffle(payloads)
    last_record = records[-1]
    return [
        {
            "record_offset": last_record["record_offset"] + index,
            "broker_time": last_record["broker_time"]
            + timedelta(minutes=index + rng.choice((0, 0, 0, -3, -11, 10, -600))),
            "payload": payload,
        }
        for index, payload in enumerate(payloads, 1)
    ]


def _find_first_unique_number(docs: list[dict]) -> int:
    match_numbers = [get_nested(doc, "info.event.match_number") for doc in docs]
    return next(
        number
        for number in match_numbers
        if number and match_numbers.count(number) == 1
    )


def _make_edge_case_documents(docs: list[dict], rng: random.Random) -> list[dict]:
    corrupted_docs = [
        _corrupt_values(doc, rng, probability) or {}
        for probability in (0.01, 0.08)
        for doc in docs
    ]
    # Keep one match number unique so that the match can still be reconciled with its feed.
    corrupted_docs = [
        doc
        for doc in corrupted_docs
        if get_nested(doc, "info.event.match_number") != _find_first_unique_number(docs)
    ]
    return [
        doc | {"doc_id": _SYNTHETIC_ID_START + index}
        for index, doc in enumerate(corrupted_docs)
    ]


def _make_edge_case_files(files: list[dict], rng: random.Random) -> list[dict]:
    texts = (file["body"] for file in files)
    match = next(
        json.loads(text)
        for text in texts
        if text.rstrip().endswith("}") and "innings" in text
    )
    match["innings"] = [
        innings | {"overs": innings["overs"][:2]} for innings in match["innings"]
    ]
    sections = rng.choices(("meta", "info", "innings"), (1, 2, 6), k=120)
    bodies = [
        json.dumps(match | {section: _inject_schema_violation(match[section], rng)})
        for section in sections
    ]
    return [
        rng.choice(files)
        | {"file_id": _SYNTHETIC_ID_START + index, "body": body}
        | ({"doc_id": index // 4} if index % 3 else {})
        for index, body in enumerate([*bodies, *bodies[:5], *MALFORMED_PAYLOADS, "{}"])
    ]


def write_edge_case_tables(sample_dir: Path, output_dir: Path, seed: int = 1) -> str:
    """Copy the five sample tables to the output directory, appending edge-case rows to each."""
    rng = random.Random(seed)
    row_factories = {
        "ball_events": _make_edge_case_events,
        "ball_arrivals": _make_edge_case_events,
        "feed_records": _make_edge_case_records,
        "match_docs": _make_edge_case_documents,
        "match_files": _make_edge_case_files,
    }
    tables = {name: read_table(sample_dir, name) for name in row_factories}
    return write_tables(
        output_dir,
        **{name: rows + row_factories[name](rows, rng) for name, rows in tables.items()}
    )
