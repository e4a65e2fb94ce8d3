"""JSON handling for feed messages and match files. The malformed inputs are synthetic."""

import json

import pytest

from scorebox import schemas
from scorebox.operators import events, quality
from tests.builders import (
    make_df,
    make_match_file,
    make_message,
    make_record,
    collect_sorted_rows,
)
from tests.oddities import MALFORMED_PAYLOADS


def make_records_df(spark, *payloads):
    return make_df(
        spark,
        (make_record(offset, payload) for offset, payload in enumerate(payloads)),
        schemas.RECORD,
    )


def decode_payloads(spark, *payloads) -> list[dict | None]:
    """Return each payload's non-null fields, or None if it cannot be parsed."""
    rows = (
        events.decode(make_records_df(spark, *payloads))
        .orderBy("record_offset")
        .collect()
    )
    field_names = schemas.EVENT.names
    return [
        (
            {name: row[name] for name in field_names if row[name] is not None}
            if row.readable
            else None
        )
        for row in rows
    ]


def test_decode_requires_single_well_formed_json_object(spark):
    lenient_payloads = (
        "{'over': 1}",
        '{"over": 1,}',
        '{"over": 01}',
        '{"over": NaN}',
        '[{"over": 1}]',
        '{"over": 1},{"ball": 2}',
    )
    payloads = (None, b"\xff\xfe", *MALFORMED_PAYLOADS, *lenient_payloads)
    assert decode_payloads(spark, *payloads) == [None] * len(payloads)


def test_invalid_integer_becomes_null_without_affecting_other_fields(spark):
    values = (
        '"1"',
        '"four"',
        '""',
        "1.0",
        "1e1",
        "2147483648",
        "true",
        "null",
        "[1]",
        '{"ball": 9}',
    )
    payloads = [f'{{"inning": "Reds", "over": {value}, "ball": 2}}' for value in values]
    assert decode_payloads(spark, *payloads) == [{"inning": "Reds", "ball": 2}] * len(
        values
    )


def test_string_field_accepts_any_json_value_as_text(spark):
    payloads = [
        f'{{"match_id": {value}}}'
        for value in ("58", '"007"', "true", "2.5", "[1,2]", '"Zo\\u00eb"')
    ]
    assert [event["match_id"] for event in decode_payloads(spark, *payloads)] == [
        "58",
        "007",
        "true",
        "2.5",
        "[1,2]",
        "Zoë",
    ]


def test_string_field_preserves_number_formatting(spark):
    numbers = ("1.50", "1e2", "-0", "0.12345678901234567890123", "1E+2")
    payloads = [
        f'{{"inning" : {number} , "over": {number}, "team": "\\"inning\\": 1.50,"}}'
        for number in numbers
    ]
    actual = [
        (event["inning"], event["team"]) for event in decode_payloads(spark, *payloads)
    ]
    assert actual == [(number, '"inning": 1.50,') for number in numbers]
    assert (
        decode_payloads(spark, '{"inning": 01.5}', '{"inning": 1.}', '{"inning": 1.5x}')
        == [None] * 3
    )


def test_decode_reads_only_top_level_fields_by_exact_name(spark):
    payload = (
        ' {"Over": 1, "review": {"over": 77}, "ball": 1, "_fault": "x", "ball": 2}\r\n'
    )
    assert decode_payloads(spark, payload, "{}") == [{"ball": 2}, {}]


def test_encoded_message_has_all_fields_and_numeric_match_id(spark):
    message = make_message(non_striker=None, batsman='Zoë "Z"')
    payload = (
        make_df(spark, [message], schemas.EVENT)
        .select(events.encode_event())
        .first()[0]
    )
    assert json.loads(payload) == message | {"match_id": 7}


def test_schema_drift_infers_types_from_raw_json(spark):
    payloads = (
        '{"over": 1, "ball": "1", "speed": 3.0, "size": 2e3, "huge": 123456789012345678901234567890}',
        '{"over": "x", "over": -12, "note": "a \\"b\\": 5", ": 5": null, "x2": {"ball": 1}, "": [], "ok": false}',
        '{"over": 01}',
        '{"ball": "raw\ttab"}',
        "{}",
    )
    assert collect_sorted_rows(
        quality.detect_schema_drift(make_records_df(spark, *payloads)),
        "field",
        "json_type",
        "records",
        "expected",
    ) == [
        (None, "unreadable", 2, False),
        ("", "array", 1, False),
        (": 5", "null", 1, False),
        ("ball", "string", 1, False),
        ("huge", "integer", 1, False),
        ("note", "string", 1, False),
        ("ok", "boolean", 1, False),
        ("over", "integer", 2, True),
        ("size", "real", 1, False),
        ("speed", "real", 1, False),
        ("x2", "object", 1, False),
    ]


def make_match_files_df(spark, *bodies: str):
    return make_df(
        spark,
        (make_match_file(index, body) for index, body in enumerate(bodies, 1)),
        schemas.MATCH_FILE,
    )
