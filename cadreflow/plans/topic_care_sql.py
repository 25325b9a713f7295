"""DuckDB SQL equivalents of the topic inspection and maintenance jobs."""

from cadreflow.operators.codec_sql import (
    IS_OBJECT_SQL,
    IS_STANDARD_JSON_SQL,
    accepted_sql,
    validated_sql,
)

FIRST_MESSAGES_SQL = """
(SELECT 'training_raw' AS topic, * FROM training_raw ORDER BY msg_offset LIMIT 3)
UNION ALL
(SELECT 'training_curated', * FROM training_curated ORDER BY msg_offset LIMIT 3)"""

DEAD_LETTERS_SQL = rf"""
SELECT *, CASE WHEN msg_value IS NULL THEN 'null_value'
               WHEN regexp_full_match(msg_value, '[ \t\r\n]*') THEN 'blank'
               WHEN {IS_STANDARD_JSON_SQL} THEN 'not_object'
               ELSE 'malformed' END AS cause
FROM training_raw WHERE NOT {IS_OBJECT_SQL}"""

QUARANTINE_SQL = f"""
SELECT msg_offset, msg_value, reasons FROM ({validated_sql("training_curated")})
WHERE reasons IS NOT NULL"""

COMPACTED_TOPIC_SQL = f"""
SELECT staffid, msg_offset, msg_time, msg_value, count(*) OVER person - 1 AS superseded
FROM ({accepted_sql("training_curated")})
WINDOW person AS (PARTITION BY staffid)
QUALIFY msg_offset = max(msg_offset) OVER person"""
