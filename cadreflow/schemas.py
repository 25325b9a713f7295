"""Schemas for the source tables, the messages and the reporting table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(types: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns, in the order of the mapping."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


@dataclass(frozen=True)
class Lookup:
    """A lookup table and the registration foreign key that references its ``id``."""

    table: str
    foreign_key: str
    name_column: str

    @property
    def schema(self) -> StructType:
        return build_schema({"id": BIGINT, self.name_column: TEXT})


@dataclass(frozen=True)
class Assessment:
    """One of the four tests, with its attempts table and its columns in a training record."""

    table: str
    prefix: str
    questions: int

    @property
    def date(self) -> str:
        return f"{self.prefix}date"

    @property
    def score(self) -> str:
        return f"{self.prefix}score"

    @property
    def question_numbers(self) -> range:
        return range(1, self.questions + 1)

    @property
    def schema(self) -> StructType:
        response_types = {f"question_{k}": TEXT for k in self.question_numbers}
        answer_types = {f"answer_{k}": TEXT for k in self.question_numbers}
        return build_schema(
            {"id": BIGINT, "test_date": TIME, **response_types, **answer_types}
        )


@dataclass(frozen=True)
class Track:
    """A course with a pre-test and a post-test."""

    name: str
    pre: Assessment
    post: Assessment


LOOKUPS = (
    Lookup("facility", "facility_id", "facility_name"),
    Lookup("district", "district_id", "district_name"),
    Lookup("province", "province_id", "province_name"),
    Lookup("stakeholders", "stakeholder_id", "stakeholder_name"),
)

PRE_TEST = Assessment("pre_test", "pretest", 10)
POST_TEST = Assessment("post_test", "posttest", 10)
MANAGER_PRE_TEST = Assessment("manager_test", "mgr_pretest", 8)
MANAGER_POST_TEST = Assessment("manager_post_test", "mgr_posttest", 8)
ASSESSMENTS = (PRE_TEST, POST_TEST, MANAGER_PRE_TEST, MANAGER_POST_TEST)
TRACKS = (
    Track("staff", PRE_TEST, POST_TEST),
    Track("manager", MANAGER_PRE_TEST, MANAGER_POST_TEST),
)

KEY = "staffid"

# A training record is the staff profile followed by the date and score of each test.
PROFILE_TYPES = {
    "staffid": BIGINT,
    "fullname": TEXT,
    "reg_date": TIME,
    "decision": TEXT,
    "training_type": TEXT,
    "staff_type": TEXT,
    "nrc": TEXT,
    "sex": TEXT,
    "age": TEXT,
    "job_role": TEXT,
    "education": TEXT,
    "used_smartcare": TEXT,
    "currently_using": TEXT,
    "stakeholder_name": TEXT,
    "facility_name": TEXT,
    "province_name": TEXT,
    "district_name": TEXT,
    "financialyear": TEXT,
    "quarters": TEXT,
    "isocode": TEXT,
}
RECORD_TYPES = PROFILE_TYPES | {
    name: dtype
    for test in ASSESSMENTS
    for name, dtype in ((test.date, TIME), (test.score, INT))
}

PROFILE_FIELDS = tuple(PROFILE_TYPES)
FIELDS = tuple(RECORD_TYPES)
RESULT_FIELDS = FIELDS[len(PROFILE_FIELDS) :]
VALUE_FIELDS = tuple(name for name in FIELDS if name != KEY)
TIME_FIELDS = tuple(name for name in FIELDS if RECORD_TYPES[name] == TIME)
SCORE_FIELDS = tuple(test.score for test in ASSESSMENTS)
INTEGER_FIELDS = (KEY, *SCORE_FIELDS)

# Maximum length, in code points, of each text column in the reporting table.
TEXT_LIMITS = {
    "fullname": 255,
    "decision": 64,
    "training_type": 128,
    "staff_type": 128,
    "nrc": 64,
    "sex": 16,
    "age": 64,
    "job_role": 128,
    "education": 128,
    "used_smartcare": 32,
    "currently_using": 32,
    "stakeholder_name": 255,
    "facility_name": 255,
    "province_name": 128,
    "district_name": 128,
    "financialyear": 8,
    "quarters": 4,
    "isocode": 8,
}

REGISTRATION_SCHEMA = build_schema(
    {
        "id": BIGINT,
        "first_name": TEXT,
        "last_name": TEXT,
        "reg_date": TIME,
        "decision": TEXT,
        "training_type": TEXT,
        "staff_type": TEXT,
        "nrc": TEXT,
        "sex": TEXT,
        "age": TEXT,
        "role": TEXT,
        "education": TEXT,
        "used_smartcare": TEXT,
        "currently_using": TEXT,
        "province_id": BIGINT,
        "district_id": BIGINT,
        "facility_id": BIGINT,
        "stakeholder_id": BIGINT,
    }
)
MESSAGE_SCHEMA = build_schema(
    {"msg_offset": BIGINT, "msg_time": TIME, "msg_value": TEXT}
)
MESSAGE_COLUMNS = tuple(MESSAGE_SCHEMA.names)

# Each topic partition has its own offsets. Unpartitioned topics use partition 0.
PARTITION = "partition_no"
TOPIC_SCHEMA = StructType([*MESSAGE_SCHEMA, StructField(PARTITION, INT)])

# The reporting table has two schemas, which differ only in the type of age.
_REPORTING_TYPES = RECORD_TYPES | {"inserted_at": TIME, "updated_at": TIME}
REPORTING_SCHEMA = build_schema(_REPORTING_TYPES)
INTEGER_AGE_SCHEMA = build_schema(_REPORTING_TYPES | {"age": INT})

RAW_TOPIC = "training_raw"
CURATED_TOPIC = "training_curated"
TOPICS = (RAW_TOPIC, CURATED_TOPIC)
REPORTING_TABLE = "capacity_building"

LOOKUP_TABLES = tuple(lookup.table for lookup in LOOKUPS)
PAPER_TABLES = tuple(test.table for test in ASSESSMENTS)
SOURCE_TABLES = ("registration", *LOOKUP_TABLES, *PAPER_TABLES)

TABLE_SCHEMAS = {
    "registration": REGISTRATION_SCHEMA,
    **{lookup.table: lookup.schema for lookup in LOOKUPS},
    **{test.table: test.schema for test in ASSESSMENTS},
    RAW_TOPIC: MESSAGE_SCHEMA,
    CURATED_TOPIC: MESSAGE_SCHEMA,
    REPORTING_TABLE: REPORTING_SCHEMA,
}
