"""Small synthetic edge-case datasets for every table, with deliberately invalid values.

The data is skewed: one staff id accounts for a third of the messages and pre-tests, and one
facility, NRC number and timestamp each account for a third of the registrations. Ids and offsets
include negative or very large values, any column may be null, and timestamps fall on period
boundaries, before 1970 and in a daylight-saving gap.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from cadreflow.schemas import (
    ASSESSMENTS,
    CURATED_TOPIC,
    LOOKUPS,
    PRE_TEST,
    RAW_TOPIC,
    REPORTING_TABLE,
    SCORE_FIELDS,
    TEXT_LIMITS,
    TIME_FIELDS,
)

HOT_KEY_ID = 7
IDS = [-(2**63), -5, 0, *range(1, 56), 2**31, 2**63 - 1]
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2023, 9, 30),
    datetime(2024, 9, 30, 23, 59, 59, 999999),
    datetime(2024, 10, 1),
    datetime(2024, 10, 31),
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31, 23, 59, 59, 120000),
    datetime(2025, 4, 1),
    datetime(2025, 12, 1),
    datetime(2025, 12, 1, 0, 0, 0, 1),
]
TEXTS = [
    None,
    "",
    " ",
    "Yes",
    " yes ",
    "YES\t",
    "f",
    "Male",
    'say "hi"\\\n',
    "é",
    "é",
    "😀",
]
AGES = [
    None,
    "34",
    " 034 ",
    "+7",
    "-1",
    "99",
    "100",
    "34.5",
    "٣٤",
    "7\n",
    "",
    "2147483648",
]
NRC_NUMBERS = [
    None,
    "N/A",
    "000/00/0",
    "12/3",
    "1-2-3",
    "0123",
    "٣",
    *map(str, range(900, 920)),
]
NAMES = [None, " ", "Ann", " ANN ", "ann a", "a bel", "Bel", "x" * 254]
PROVINCES = [
    None,
    "",
    "Lusaka",
    " lusaka ",
    "north-western",
    "Southern\t",
    "😀" * 128,
    "p" * 129,
]

NON_OBJECT_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "\x0c",
    "null",
    " 42 ",
    '"text"',
    '""',
    "true",
    "[]",
    '[{"staffid": 1}]',
    "{bad",
    "1 2",
    "NaN",
    '{"staffid": 1',
    '{"staffid": 1,}',
    "{'staffid': 1}",
    '{"staffid": 01}',
    '{"staffid": NaN}',
    '{"staffid": 1} x',
    '{"staffid": 1}}',
    '{"staffid": 1}]}',
    '{"staffid": 1},',
    '{"staffid": 1}{"staffid": 2}',
    '{"staffid": 1},{"staffid": 2}',
    '{"staffid": 1}],"x":[1',
    '{"staffid": 1, "other": [1,,2]}',
    '{"staffid": 1, "other": "\\x"}',
    '{"staffid": 1, "sex": "a\tb"}',
    '{"staffid": 1 /* note */}',
    '﻿{"staffid": 1}',
]
EDGE_CASE_JSON_MEMBERS = [
    '"staffid": null',
    '"staffid": " +007 "',
    '"staffid": "7\\n"',
    '"staffid": 7.0',
    '"staffid": 9223372036854775808',
    '"st\\u0061ffid": 3',
    '"STAFFID": 4',
    '"": 1',
    '"damaged": "no"',
    '"seal": {"staffid": 9, "s": ["]}"]}',
    '"pretestscore": "x", "pretestscore": "5"',
    '"pretestscore": 2147483648',
    '"posttestscore": true, "mgr_pretestscore": ""',
    '"posttestscore": [1], "quarters": "Q1   "',
    '"age": 34, "decision": false, "job_role": ["a", {"b": null}]',
    '"age": 34.5',
    '"quarters": "😀😀😀😀"',
    '"reg_date": "2024-02-29"',
    '"reg_date": "2025-02-29"',
    '"reg_date": "0000-01-01"',
    '"pretestdate": "2025-03-09T02:30:00.5"',
    '"pretestdate": "2025-01-01 24:00:00"',
    '"pretestdate": "2025-01-01 00:00:00.1234567"',
    '"posttestdate": "2025-01-01 00:00:00Z", "sex": "seventeen letters"',
    '"posttestdate": ""',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = random.Random(seed)
    tables = {"registration": [_generate_registration(rng, staffid) for staffid in IDS]}
    for lookup in LOOKUPS:
        tables[lookup.table] = [
            {"id": lookup_id, lookup.name_column: name}
            for lookup_id, name in enumerate(PROVINCES)
        ]
    for assessment in ASSESSMENTS:
        staff_ids = rng.choices([*IDS, None, 999], k=50)
        staff_ids += [HOT_KEY_ID] * (25 if assessment == PRE_TEST else 2)
        papers = [
            _generate_paper(rng, staffid, assessment.questions) for staffid in staff_ids
        ]
        tables[assessment.table] = papers + rng.choices(papers, k=8)
    tables[RAW_TOPIC], tables[CURATED_TOPIC] = _generate_topic_messages(
        rng, clean=0
    ), _generate_topic_messages(rng, clean=130)
    tables[REPORTING_TABLE] = [
        _generate_record(rng, staffid)
        | {"inserted_at": rng.choice(TIMES[:3]), "updated_at": rng.choice(TIMES[:8])}
        for staffid in [*IDS[::2], *range(100, 400)]
    ]
    return tables


def _biased_choice(rng: random.Random, hot_value: object, candidates: list) -> object:
    return hot_value if rng.random() < 1 / 3 else rng.choice(candidates)


def _generate_registration(rng: random.Random, staffid: int) -> dict:
    text_columns = "decision training_type staff_type sex role education used_smartcare currently_using"
    return {
        "id": staffid,
        "first_name": rng.choice(NAMES),
        "last_name": rng.choice(NAMES),
        "reg_date": _biased_choice(rng, TIMES[4], TIMES),
        "nrc": _biased_choice(rng, "555/5", NRC_NUMBERS),
        "age": rng.choice(AGES),
        **{name: rng.choice(TEXTS) for name in text_columns.split()},
        **{
            lookup.foreign_key: _biased_choice(rng, 2, [None, *range(9)])
            for lookup in LOOKUPS
        },
    }


def _generate_paper(
    rng: random.Random, staffid: int | None, num_questions: int
) -> dict:
    row = {"id": staffid, "test_date": rng.choice(TIMES)}
    for k in range(1, num_questions + 1):
        row[f"question_{k}"] = _biased_choice(
            rng, "A", [None, "", "a", "A ", " A", "B", "É", "😀", "ｚ"]
        )
        row[f"answer_{k}"] = rng.choice(["A", "A", "A", "é", "", None])
    return row | {"answer_2": None}


def _generate_record(rng: random.Random, staffid: int) -> dict:
    return {
        "staffid": staffid,
        **{name: rng.choice(TEXTS) for name in TEXT_LIMITS},
        **{name: rng.choice(TIMES) for name in TIME_FIELDS},
        **{name: rng.choice([None, -1, 0, 3, 8, 9, 11]) for name in SCORE_FIELDS},
        "age": rng.choice(AGES),
        "province_name": rng.choice(PROVINCES[:-1]),
        "financialyear": _biased_choice(rng, "2025", [None, "", "2024", "2025 "]),
        "quarters": rng.choice([None, "", "Q1", "Q2"]),
        "isocode": _biased_choice(rng, "LSK", [None, "", "lsk", "other", "a/b=c"]),
    }


def _generate_topic_messages(rng: random.Random, clean: int) -> list[dict]:
    """Generate 450 shuffled messages, of which the first `clean` by offset are all valid."""
    templates = [_generate_record(rng, 0) for _ in range(4)]

    def make_valid_payload() -> str:
        record = _biased_choice(rng, templates[0], templates) | {
            "staffid": _biased_choice(rng, HOT_KEY_ID, IDS)
        }
        return json.dumps(record, default=str, ensure_ascii=rng.random() < 0.5)

    mixed_payloads = [*NON_OBJECT_PAYLOADS, "{}", f" \n{make_valid_payload()}\r\n"]
    mixed_payloads += [
        f"{make_valid_payload()[:-1]}, {members}}}"
        for members in EDGE_CASE_JSON_MEMBERS
    ]
    mixed_payloads += [
        make_valid_payload() for _ in range(450 - clean - len(mixed_payloads))
    ]
    rng.shuffle(mixed_payloads)

    rows, offset = [], -200
    for payload in [*(make_valid_payload() for _ in range(clean)), *mixed_payloads]:
        offset += rng.choice([1, 1, 1, 4])
        day = rng.choice(
            [datetime(1969, 12, 31), datetime(2025, 3, 9), datetime(2025, 8, 1)]
        )
        delay = timedelta(
            minutes=5 * rng.randrange(300), microseconds=rng.choice([0, 0, 1])
        )
        rows.append(
            {"msg_offset": offset, "msg_time": day + delay, "msg_value": payload}
        )
    rng.shuffle(rows)
    return rows
