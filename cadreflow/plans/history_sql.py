"""DuckDB reference queries for the history jobs."""

from cadreflow.operators.codec_sql import (
    FIELD_LIST_SQL,
    VALUE_FIELD_LIST_SQL,
    accepted_sql,
    differing_fields_sql,
)

_RECORD = f"struct_pack({VALUE_FIELD_LIST_SQL}) AS record"
_ACCEPTED_RECORDS_SQL = f"SELECT *, {_RECORD} FROM ({accepted_sql('training_curated')})"
_STAFF_OFFSET_WINDOW = "(PARTITION BY staffid ORDER BY msg_offset)"

CHANGE_FEED_SQL = f"""
WITH paired AS (
    SELECT msg_offset, staffid, m.record,
           coalesce(lag(m.record) OVER {_STAFF_OFFSET_WINDOW}, t.record) AS earlier
    FROM ({_ACCEPTED_RECORDS_SQL}) m
    LEFT JOIN (SELECT staffid, {_RECORD} FROM capacity_building) t USING (staffid))
SELECT msg_offset, staffid,
       CASE WHEN earlier IS NULL THEN 'insert'
            WHEN earlier IS DISTINCT FROM record THEN 'update'
            ELSE 'unchanged' END AS effect,
       if(effect = 'update', {differing_fields_sql("record", "earlier")}, NULL) AS changed_columns
FROM paired"""

STAFF_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, record IS DISTINCT FROM lag(record) OVER {_STAFF_OFFSET_WINDOW} AS changed FROM ({_ACCEPTED_RECORDS_SQL})),
numbered AS (SELECT *, count(*) FILTER (changed) OVER {_STAFF_OFFSET_WINDOW} AS version_no FROM marked)
SELECT {FIELD_LIST_SQL}, version_no, min(msg_offset) AS from_offset,
       arg_min(msg_time, msg_offset) AS from_time,
       lead(min(msg_offset)) OVER (PARTITION BY staffid ORDER BY version_no) AS to_offset,
       count(*) AS messages
FROM numbered GROUP BY {FIELD_LIST_SQL}, version_no"""

TABLE_AS_OF_SQL = f"""
FROM (SELECT {FIELD_LIST_SQL}, msg_offset AS source_offset FROM ({_ACCEPTED_RECORDS_SQL})
      WHERE msg_time < TIMESTAMP '2025-08-01'
      UNION ALL
      SELECT {FIELD_LIST_SQL}, NULL FROM capacity_building)
QUALIFY row_number() OVER (PARTITION BY staffid ORDER BY source_offset DESC NULLS LAST) = 1"""

STALE_OVERWRITES_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY staffid ORDER BY msg_offset DESC) AS by_offset,
           row_number() OVER (PARTITION BY staffid ORDER BY msg_time DESC, msg_offset DESC)
           AS by_time
    FROM ({_ACCEPTED_RECORDS_SQL}))
SELECT staffid, w.msg_offset AS winner_offset, w.msg_time AS winner_time,
       n.msg_offset AS newest_offset, n.msg_time AS newest_time,
       w.record IS DISTINCT FROM n.record AS values_differ
FROM (FROM ranked WHERE by_offset = 1) w JOIN (FROM ranked WHERE by_time = 1) n USING (staffid)
WHERE w.msg_time < n.msg_time"""
