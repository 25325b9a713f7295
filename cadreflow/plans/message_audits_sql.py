"""DuckDB reference queries for the message audits."""

from cadreflow.operators.codec_sql import (
    IS_OBJECT_SQL,
    accepted_sql,
    integer_sql,
    members_sql,
    curated_messages_sql,
    validated_sql,
)
from cadreflow.schemas import FIELDS, INTEGER_FIELDS

_CURATED = f"({curated_messages_sql('training_raw')})"

SCHEMA_DRIFT_SQL = f"""
SELECT topic, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_kind,
       count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       field_name IN {FIELDS} AS in_schema
FROM (SELECT 'training_raw' AS topic, * FROM ({members_sql("training_raw")})
      UNION ALL
      SELECT 'training_curated', * FROM ({members_sql("training_curated")}))
GROUP BY ALL"""

FIELD_LOSS_SQL = f"""
WITH outcomes AS (
    SELECT field_name, CASE
        WHEN kind = 'NULL' THEN 'json_null'
        WHEN field_name NOT IN {INTEGER_FIELDS} THEN if(kind = 'VARCHAR', 'intact', 'converted')
        WHEN {integer_sql("content", "BIGINT")} IS NULL THEN 'lost'
        WHEN field_name <> 'staffid' AND {integer_sql("content", "INTEGER")} IS NULL THEN 'lost'
        ELSE if(kind = 'VARCHAR', 'converted', 'intact') END AS outcome
    FROM ({members_sql("training_raw")}))
SELECT field_name,
       (SELECT count(*) FROM training_raw WHERE {IS_OBJECT_SQL}) - count(outcome) AS absent,
       count(*) FILTER (outcome = 'json_null') AS json_null,
       count(*) FILTER (outcome = 'lost') AS lost,
       count(*) FILTER (outcome = 'converted') AS converted,
       count(*) FILTER (outcome = 'intact') AS intact
FROM (SELECT unnest({list(FIELDS)}) AS field_name) LEFT JOIN outcomes USING (field_name)
GROUP BY field_name"""

BATCH_LOG_SQL = f"""
SELECT batch_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, count(reasons) AS rejected,
       min(msg_offset) FILTER (reasons IS NOT NULL) AS first_rejected_offset,
       count(DISTINCT staffid) FILTER (reasons IS NULL) AS distinct_staff
FROM (SELECT *, (row_number() OVER (ORDER BY msg_offset) + 99) // 100 AS batch_no
      FROM ({validated_sql("training_curated")}))
GROUP BY batch_no"""

STAGE_COUNTS_SQL = f"""
WITH kept AS ({validated_sql(_CURATED)}),
written AS (SELECT DISTINCT staffid FROM kept WHERE reasons IS NULL)
SELECT raw_messages, raw_messages - kept_messages AS dropped, rejected,
       kept_messages - rejected - inserted - updated AS superseded, inserted, updated,
       stored_rows + inserted AS final_rows
FROM (SELECT
    (SELECT count(*) FROM training_raw) AS raw_messages,
    (SELECT count(*) FROM kept) AS kept_messages,
    (SELECT count(reasons) FROM kept) AS rejected,
    (SELECT count(*) FROM written ANTI JOIN capacity_building USING (staffid)) AS inserted,
    (SELECT count(*) FROM written SEMI JOIN capacity_building USING (staffid)) AS updated,
    (SELECT count(*) FROM capacity_building) AS stored_rows)"""

BYPASS_DIFFERENCE_SQL = f"""
FROM (SELECT staffid, max(msg_offset) AS curated_offset
      FROM ({accepted_sql(_CURATED)}) GROUP BY staffid)
FULL JOIN (SELECT staffid, max(msg_offset) AS bypass_offset
           FROM ({accepted_sql("training_raw")}) GROUP BY staffid) USING (staffid)
WHERE curated_offset IS DISTINCT FROM bypass_offset"""

REJECTION_SUMMARY_SQL = f"""
SELECT topic, reason, count(*) AS messages, count(DISTINCT staffid) AS staff,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (SELECT 'training_raw' AS topic, * FROM ({validated_sql("training_raw")})
      UNION ALL
      SELECT 'training_curated', * FROM ({validated_sql("training_curated")})),
     unnest(string_split(reasons, ',')) AS listed(reason)
GROUP BY topic, reason"""

BLOCKED_STAFF_SQL = f"""
SELECT staffid, msg_offset AS rejected_offset, reasons,
       max(msg_offset) FILTER (reasons IS NULL) OVER person AS accepted_offset
FROM ({validated_sql("training_curated")})
WHERE staffid IS NOT NULL
WINDOW person AS (PARTITION BY staffid)
QUALIFY msg_offset = max(msg_offset) OVER person AND reasons IS NOT NULL"""
