"""Test decoding and validation against Python's JSON parser, using synthetic, corrupted messages."""

import json
import random
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadreflow.operators.codec import dead_letters, decode, encode
from cadreflow.operators.validation import (
    filter_valid_messages,
    is_valid_after_curation,
    filter_rejected_messages,
    validate,
)
from cadreflow.plans.message_audits import message_schema_drift
from cadreflow.schemas import CURATED_TOPIC, FIELDS, RAW_TOPIC
from tests.awkward import NON_OBJECT_PAYLOADS, EDGE_CASE_JSON_MEMBERS
from tests.builders import (
    make_dataframe,
    make_message,
    make_raw_message,
    collect_sorted_rows,
)

EDGE_CASE_JSON_OBJECTS = [
    f'{{"staffid": 1, {members}}}' for members in EDGE_CASE_JSON_MEMBERS
]


def topic(spark, payloads):
    return make_dataframe(
        spark, RAW_TOPIC, [make_raw_message(*entry) for entry in enumerate(payloads)]
    )


def python_verdict(value):
    def reject_constant(constant):
        raise ValueError(constant)

    if value is None:
        return "null_value"
    if not value.strip(" \t\r\n"):
        return "blank"
    try:
        return (
            None
            if isinstance(json.loads(value, parse_constant=reject_constant), dict)
            else "not_object"
        )
    except ValueError:
        return "malformed"


def test_decode_keeps_valid_json_objects_and_dead_letters_the_rest(spark):
    rng = random.Random(3)
    tokens = [
        *'{}[]",:\\ \t\n-+.e01a',
        "null",
        "true",
        '"staffid"',
        '"damaged"',
        "]}",
        "",
        "",
    ]
    seed_payloads = ['{"staffid": 1, "a": [1.5, {"b": "c\\n"}], "age": null}']
    seed_payloads += ["{}", '[1, "a"]', '"a"', "12"]
    payloads = [*NON_OBJECT_PAYLOADS, *EDGE_CASE_JSON_OBJECTS]
    for _ in range(20_000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(payload))
            payload = (
                payload[:pos] + rng.choice(tokens) + payload[pos + rng.randint(0, 1) :]
            )
        payloads.append(payload)

    messages_df = topic(spark, payloads)
    expected = list(enumerate(map(python_verdict, payloads)))
    assert collect_sorted_rows(dead_letters(messages_df), "msg_offset", "cause") == [
        row for row in expected if row[1]
    ]
    assert collect_sorted_rows(decode(messages_df), "msg_offset") == [
        (offset,) for offset, cause in expected if not cause
    ]


@pytest.mark.parametrize(
    ("value", "field", "decoded", "reasons"),
    [
        ('{"staffid": 1, "age": 34}', "age", "34", None),
        ('{"staffid": 1, "age": [1, {"a": true}]}', "age", '[1,{"a":true}]', None),
        ('{"staffid": 1, "age": "x", "age": null}', "age", None, None),
        ('{"staffid": 1, "Age": "34", "other": {"age": "34"}}', "age", None, None),
        ('{"staffid": " +07 "}', "staffid", 7, None),
        ('{"staffid": 7.0}', "staffid", None, "int:staffid"),
        ("{}", "staffid", None, "null:staffid"),
        (
            '{"staffid": 1, "pretestscore": 2147483648}',
            "pretestscore",
            None,
            "int:pretestscore",
        ),
        ('{"staffid": 1, "quarters": "😀😀😀😀"}', "quarters", "😀😀😀😀", None),
        (
            '{"reg_date": "soon", "quarters": "Q1   ", "pretestscore": ""}',
            "reg_date",
            "soon",
            "int:pretestscore,length:quarters,null:staffid,time:reg_date",
        ),
    ],
)
def test_lenient_decoding_and_strict_validation(spark, value, field, decoded, reasons):
    messages_df = topic(spark, [value])
    assert collect_sorted_rows(decode(messages_df), field) == [(decoded,)]
    assert collect_sorted_rows(validate(messages_df), "reasons") == [(reasons,)]


def test_decode_keeps_messages_with_oversized_values(spark):
    oversized_fields = {
        "pretestscore": "9" * 5000,
        "unknown": "[" * 5000 + "]" * 5000,
        "k" * 60_000: '"' + "x" * 1_000_000 + '"',
    }
    payloads = [
        f'{{"staffid": 1, "{key}": {value}}}' for key, value in oversized_fields.items()
    ]
    assert (
        collect_sorted_rows(decode(topic(spark, payloads)), "staffid", "pretestscore")
        == [(1, None)] * 3
    )


def test_string_fields_preserve_numbers_and_nested_keys_verbatim(spark):
    long_key = "é" * 60_000
    literals = [
        "123456700.5",
        "12345678901234567890.5",
        "1e999",
        "-0",
        "-0.50E+01",
        "-7",
    ]
    literals += [
        '[1.10,"1.10",{"a\\"2.50,":2e3}]',
        f'{{"{long_key}":0.10,"b":"{long_key}"}}',
    ]
    payloads = [
        f'{{"staffid": 1, "sex": "1.50]", "nrc": {literal} }}' for literal in literals
    ]
    actual = collect_sorted_rows(
        decode(topic(spark, payloads)), "msg_offset", "staffid", "sex", "nrc"
    )
    assert actual == [
        (offset, 1, "1.50]", literal) for offset, literal in enumerate(literals)
    ]


def test_emoji_in_nested_values_are_escaped_losslessly(spark):
    nested = {"😀" * 30_000: "😀"}
    [(text,)] = collect_sorted_rows(
        decode(make_dataframe(spark, RAW_TOPIC, [make_message(0, 1, nrc=nested)])),
        "nrc",
    )
    assert text.isascii() and json.loads(text) == nested


def test_long_keys_do_not_affect_dead_letter_classification(spark):
    key = "k" * 60_000
    payloads = [
        f'{{"{key}": 1}}',
        f'[{{"{key}": 1}}]',
        f'["{key}": 1]',
        f'{{"a": "{key}": 1}}',
    ]
    dead_letter_rows = collect_sorted_rows(
        dead_letters(topic(spark, [*payloads, "{1.5: 2}"])), "msg_offset", "cause"
    )
    assert dead_letter_rows == [
        (1, "not_object"),
        (2, "malformed"),
        (3, "malformed"),
        (4, "malformed"),
    ]


def test_schema_drift_reports_original_keys(spark):
    payload = rf'{{"a\u0022 b": 1e999, "\\u0022 c": "1.5", "{"k" * 60_000}": [0.5]}}'
    drift_df = message_schema_drift(
        spark, {RAW_TOPIC: topic(spark, [payload]), CURATED_TOPIC: topic(spark, [])}
    )
    json_types = dict(collect_sorted_rows(drift_df, "field_name", "json_kind"))
    assert json_types == {
        'a" b': "number",
        r"\u0022 c": "string",
        "k" * 60_000: "array",
    }


def test_every_message_is_either_accepted_or_rejected(spark):
    payloads = [*NON_OBJECT_PAYLOADS, *EDGE_CASE_JSON_OBJECTS]
    validated_df = validate(topic(spark, payloads))
    valid_rows = collect_sorted_rows(filter_valid_messages(validated_df), "msg_offset")
    rejected_rows = collect_sorted_rows(filter_rejected_messages(validated_df))
    assert sorted(valid_rows + [row[:1] for row in rejected_rows]) == [
        (offset,) for offset in range(len(payloads))
    ]
    assert rejected_rows[: len(NON_OBJECT_PAYLOADS)] == [
        (*entry, "malformed") for entry in enumerate(NON_OBJECT_PAYLOADS)
    ]


def test_accepted_records_are_typed(spark):
    message = make_message(0, "5", reg_date="2025-01-02", pretestscore=" 7 ")
    valid_df = filter_valid_messages(
        validate(make_dataframe(spark, RAW_TOPIC, [message]))
    )
    assert collect_sorted_rows(valid_df, "staffid", "reg_date", "pretestscore") == [
        (5, datetime(2025, 1, 2), 7)
    ]


def test_is_valid_after_curation_matches_validating_curated_messages(spark):
    messages_df = topic(spark, [*NON_OBJECT_PAYLOADS, *EDGE_CASE_JSON_OBJECTS])
    predicted_df = validate(messages_df).filter(is_valid_after_curation())
    actual_df = filter_valid_messages(validate(encode(decode(messages_df))))
    assert collect_sorted_rows(
        predicted_df, "msg_offset", *FIELDS
    ) == collect_sorted_rows(actual_df, "msg_offset", *FIELDS)


def test_schema_drift_distinguishes_strings_from_other_json_types(spark):
    payload = r'{"a": "7", "b": 7, "c": "[1]", "d": ["s"], "e:": "\":\\", "s": "x", "s": false}'
    drift_df = message_schema_drift(
        spark, {RAW_TOPIC: topic(spark, [payload]), CURATED_TOPIC: topic(spark, [])}
    )
    json_types = dict(collect_sorted_rows(drift_df, "field_name", "json_kind"))
    string_fields = dict.fromkeys(["a", "c", "e:"], "string")
    assert json_types == string_fields | {"b": "number", "d": "array", "s": "boolean"}


RECORD_STRATEGY = st.fixed_dictionaries(
    {
        "staffid": st.none() | st.integers(-(2**63), 2**63 - 1),
        "fullname": st.none() | st.text(),
        "reg_date": st.none() | st.text(),
        "pretestscore": st.none() | st.integers(-(2**31), 2**31 - 1),
    }
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(RECORD_STRATEGY, min_size=25, max_size=50))
def test_decode_encode_round_trip_preserves_values(spark, records):
    messages_df = topic(spark, map(json.dumps, records))
    encoded_rows = collect_sorted_rows(
        encode(decode(messages_df)), "msg_offset", "msg_value"
    )
    assert [json.loads(value) for _, value in encoded_rows] == [
        dict.fromkeys(FIELDS) | r for r in records
    ]
