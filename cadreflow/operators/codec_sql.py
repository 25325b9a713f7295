"""DuckDB SQL for decoding and validating messages, shared by the ``*_sql`` modules.

Each query builder takes a message table name or a parenthesized subquery and returns a query.
"""

from cadreflow.schemas import (
    FIELDS,
    INTEGER_FIELDS,
    KEY,
    TEXT_LIMITS,
    TIME_FIELDS,
    VALUE_FIELDS,
)

FIELD_LIST_SQL = ", ".join(FIELDS)
VALUE_FIELD_LIST_SQL = ", ".join(VALUE_FIELDS)

# DuckDB's parser accepts trailing commas, NaN and Infinity, so check for them outside strings.
IS_STANDARD_JSON_SQL = r"""coalesce(json_valid(msg_value) AND NOT regexp_matches(
    regexp_replace(msg_value, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'), false)"""
IS_OBJECT_SQL = rf"({IS_STANDARD_JSON_SQL} AND regexp_matches(msg_value, '^\s*\{{'))"

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
)


def integer_sql(expr: str, sql_type: str) -> str:
    """Build an expression that casts `expr` to the integer type `sql_type`, or null if invalid."""
    return f"if(regexp_full_match({expr}, ' *[-+]?[0-9]+ *'), try_cast({expr} AS {sql_type}), NULL)"


def _integer_field_sql(name: str) -> str:
    return integer_sql(name, "BIGINT" if name == KEY else "INTEGER")


def _timestamp_field_sql(name: str) -> str:
    is_valid_sql = (
        f"regexp_full_match({name}, '{_TIMESTAMP_PATTERN}') AND {name} >= '0001'"
    )
    return f"if({is_valid_sql}, try_cast({name} AS TIMESTAMP), NULL)"


def members_sql(messages: str) -> str:
    """Build a query for the last value of each top-level key in each JSON object message."""
    return f"""
    SELECT msg_offset, member.key AS field_name, member.value ->> '$' AS content,
           member.type AS kind
    FROM {messages}, json_each(CASE WHEN {IS_OBJECT_SQL} THEN msg_value ELSE '{{}}' END) AS member
    QUALIFY row_number() OVER (PARTITION BY msg_offset, member.key ORDER BY member.id DESC) = 1"""


def _raw_fields_sql(messages: str) -> str:
    fields = ", ".join(
        f"max(content) FILTER (field_name = '{name}') AS {name}" for name in FIELDS
    )
    return f"""
    SELECT *, {IS_OBJECT_SQL} AS is_object FROM {messages}
    LEFT JOIN (SELECT msg_offset, {fields} FROM ({members_sql(messages)}) GROUP BY msg_offset)
    USING (msg_offset)"""


def decoded_sql(messages: str) -> str:
    """Build a query for the offset and leniently decoded fields of each JSON object message."""
    fields = ", ".join(
        f"{_integer_field_sql(n)} AS {n}" if n in INTEGER_FIELDS else n for n in FIELDS
    )
    return f"SELECT msg_offset, {fields} FROM ({_raw_fields_sql(messages)}) WHERE is_object"


def curated_messages_sql(messages: str) -> str:
    """Build a query that decodes `messages` and re-encodes them as curated messages."""
    return f"""
    SELECT msg_offset, NULL::TIMESTAMP AS msg_time,
           to_json(struct_pack({FIELD_LIST_SQL}))::VARCHAR AS msg_value
    FROM ({decoded_sql(messages)})"""


def validated_sql(messages: str) -> str:
    """Build a query for each message with its typed fields and any rejection reasons."""
    error_exprs = [
        f"if({KEY} IS NULL, 'null:{KEY}', NULL)",
        *(
            f"if({n} NOTNULL AND {_integer_field_sql(n)} ISNULL, 'int:{n}', NULL)"
            for n in INTEGER_FIELDS
        ),
        *(
            f"if({n} NOTNULL AND {_timestamp_field_sql(n)} ISNULL, 'time:{n}', NULL)"
            for n in TIME_FIELDS
        ),
        *(
            f"if(length({n}) > {max_length}, 'length:{n}', NULL)"
            for n, max_length in TEXT_LIMITS.items()
        ),
    ]
    cast_exprs = [f"{_integer_field_sql(n)} AS {n}" for n in INTEGER_FIELDS]
    cast_exprs += [f"{_timestamp_field_sql(n)} AS {n}" for n in TIME_FIELDS]
    return f"""
    SELECT * EXCLUDE (is_object) REPLACE ({", ".join(cast_exprs)}),
           if(is_object, list_aggregate(list_sort([{", ".join(error_exprs)}]), 'string_agg', ','),
              'malformed') AS reasons
    FROM ({_raw_fields_sql(messages)})"""


def accepted_sql(messages: str) -> str:
    """Build a query for the messages accepted into the reporting table, with typed fields."""
    return f"SELECT * EXCLUDE (reasons) FROM ({validated_sql(messages)}) WHERE reasons IS NULL"


def differing_fields_sql(left: str, right: str) -> str:
    """Build an expression listing two records' differing fields, comma-separated; null if none."""
    diff_exprs = (
        f"if({left}.{n} IS DISTINCT FROM {right}.{n}, '{n}', NULL)"
        for n in VALUE_FIELDS
    )
    return f"list_aggregate(list_sort([{', '.join(diff_exprs)}]), 'string_agg', ',')"
