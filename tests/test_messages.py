import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.schema import to_column_name
from cardsieve.sources.messages import (
    parse_valid_events,
    extract_raw_features,
    parse_messages,
)
from tests import brute_force
from tests.builders import as_bytes, make_messages_df
from tests.compare import collect_rows, collect_values

# Synthetic test payloads, most of them intentionally malformed.
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " \t\r\n",
        "\x0b",
        "{}",
        " {\n} \r\n",
        "null",
        "5",
        '"text"',
        "[]",
        "[{}]",
        "{",
    ),
    *(
        '{"V1": 1} x',
        '{"V1": 1}}',
        '{"V1": 1}{"V1": 1}',
        '{"V1": 1},{"V1": 1}',
        '{"V1": 1}]}',
    ),
    *(
        "{'V1': 1}",
        "{V1: 1}",
        '{"V1": 1,}',
        '{"V1": 01}',
        '{"V1": +1}',
        '{"V1": .5}',
        "﻿{}",
    ),
    *(
        '{"V1": NaN}',
        '{"V1": -Infinity}',
        '{"V1": nan}',
        '{"V1": +Infinity}',
        '{"x": -INF}',
    ),
    *('{"V1": "NaN"}', '{"V1": "Na\\u004e"}', '{"V1": "-Infinity"}', '{"V1": "+INF"}'),
    *(
        '{"V1": "1"}',
        '{"V1": ""}',
        '{"V1": true}',
        '{"V1": []}',
        '{"V9": {}, "V2": "x"}',
    ),
    *(
        '{"v1": "x"}',
        '{"x": {"V1": "x"}}',
        '{"x": "} INF +I NaN", "V1": NaN}',
        '{"V1": 1e999}',
    ),
    *(
        '{"_unparsed": "x"}',
        '{"x": "a\tb"}',
        '{"x": "\\q"}',
        b'{"x": "\xff"}',
        b"\x00\x01",
    ),
]
JSON_FRAGMENTS = [
    *'{}[]",: \\e-0',
    "NaN",
    "null",
    '"V2"',
    '"NaN"',
    "1.5",
    "Infinity",
    "é",
]


def get_parse_faults(spark, payloads):
    parsed_df = parse_messages(make_messages_df(spark, payloads))
    return [row[1:] for row in collect_rows(parsed_df, "msg_id", "fault", "bad_field")]


def test_parse_faults_match_strict_json_parser(spark):
    expected = [brute_force.fault(as_bytes(payload)) for payload in EDGE_CASE_PAYLOADS]
    actual = get_parse_faults(spark, EDGE_CASE_PAYLOADS)
    assert dict(zip(EDGE_CASE_PAYLOADS, actual)) == dict(
        zip(EDGE_CASE_PAYLOADS, expected)
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_fuzzed_payload_faults_match_strict_json_parser(spark, rng):
    def mutate(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", *JSON_FRAGMENTS])
            + text[pos + rng.randrange(4) :]
        )

    valid_payloads = [
        '{"V1": 1.5, "V3": NaN, "Class": 0}',
        '{"V1": 1.5, "x": {"y": [1, "}"]}}',
    ]
    payloads = [mutate(rng.choice(valid_payloads)) for _ in range(2000)]
    expected = {payload: brute_force.fault(payload.encode()) for payload in payloads}
    assert dict(zip(payloads, get_parse_faults(spark, payloads))) == expected


def test_fields_are_typed_and_missing_values_are_null(spark):
    payloads = [
        {"V1": 2, "Amount": 1e-7, "Class": 1.0},
        {"V1": math.nan, "Amount": math.inf, "Class": 2},
        {"v1": 3, "nested": {"V1": 4}, "Amount": None, "Class": 0},
    ]
    events_df = parse_valid_events(make_messages_df(spark, payloads))
    assert collect_rows(events_df, "msg_id", "v1", "amount", "is_fraud") == [
        (0, 2.0, 1e-7, 1),
        (1, None, None, None),
        (2, None, None, 0),
    ]


def test_transaction_ids_are_preserved_verbatim(spark):
    expected_ids = {
        '" A "': " A ",
        '""': "",
        '"\\u00e9\\n"': "é\n",
        "null": None,
        '"1.0"': "1.0",
    }
    expected_ids |= {
        text: text
        for text in ("5", "1.50", "1e3", "-0", "NaN", "true", "[1]", "9" * 30)
    }
    events_df = parse_valid_events(
        make_messages_df(
            spark, [f'{{"transaction_id": {text}}}' for text in expected_ids]
        )
    )
    assert collect_values(events_df, "transaction_id", "msg_id") == list(
        expected_ids.values()
    )


def test_extra_feature_with_wrong_type_is_null_without_rejecting_message(spark):
    payloads = [
        {"speed.1h": value, "V1": 1} for value in (7, "7", {"a": {}}, [1], "NaN")
    ]
    events_df = parse_valid_events(make_messages_df(spark, payloads), ["speed.1h"])
    assert collect_values(events_df, to_column_name("speed.1h"), "msg_id") == [
        7.0,
        None,
        None,
        None,
        None,
    ]
    assert collect_values(events_df, "v1") == [1.0] * 5


def test_raw_features_are_null_when_absent_and_nan_when_invalid(spark):
    payloads = [
        {"age": 3},
        {},
        {"memo": "null", "x": {"age": 1}},
        {"age": None},
        {"age": "3"},
    ]
    raw_features_df = extract_raw_features(make_messages_df(spark, payloads), ["age"])
    ages = [age for [age] in collect_values(raw_features_df, "sent", "msg_id")]
    assert json.dumps(ages) == "[3.0, null, null, NaN, NaN]"


def test_transaction_id_is_rejected_as_feature(spark):
    with pytest.raises(ValueError, match="cannot be a model feature"):
        parse_messages(make_messages_df(spark, []), ["transaction_id"])
