"""DuckDB reference queries for the standard and custom exports."""

from cadreflow.operators.enrich_sql import TRAINING_RECORDS_SQL
from cadreflow.plans.table_care_sql import SOURCE_TARGET_MISMATCHES_SQL
from cadreflow.schemas import ASSESSMENTS, PAPER_TABLES, TIME_FIELDS


def _format_timestamp_sql(name: str) -> str:
    return f"replace(strftime({name}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS {name}"


_TEST_SORT_KEYS = ", ".join(
    f"{test.date} NULLS FIRST, {test.score}" for test in ASSESSMENTS
)
_NUMBERED_RECORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY reg_date NULLS FIRST, staffid, {_TEST_SORT_KEYS}) AS row_no, *
FROM ({TRAINING_RECORDS_SQL})"""

ENRICHED_REGISTRATIONS_SQL = TRAINING_RECORDS_SQL

EXPORTED_MESSAGES_SQL = f"""
SELECT row_no - 1 AS msg_offset, (row_no - 1) // 5000 + 1 AS page_no,
       * EXCLUDE (row_no) REPLACE ({", ".join(map(_format_timestamp_sql, TIME_FIELDS))})
FROM ({_NUMBERED_RECORDS_SQL})"""

MIDDLE_PAGE_SQL = f"""
SELECT * FROM ({_NUMBERED_RECORDS_SQL})
QUALIFY (row_no - 1) // 5000 = (count(*) OVER () + 4999) // 5000 // 2"""

PAGE_LOG_SQL = f"""
WITH numbered AS ({_NUMBERED_RECORDS_SQL}),
pages AS (
    SELECT unnest(generate_series(1, count(*) // 5000 + 1)) AS page_no, count(*) AS total
    FROM numbered)
SELECT page_no, count(row_no) AS rows_sent, least(total, page_no * 5000) AS total_sent,
       first(staffid ORDER BY row_no) AS first_staffid,
       first(reg_date ORDER BY row_no) AS first_reg_date,
       last(staffid ORDER BY row_no) AS last_staffid,
       last(reg_date ORDER BY row_no) AS last_reg_date
FROM pages LEFT JOIN numbered ON (row_no - 1) // 5000 + 1 = page_no
GROUP BY page_no, total"""

_PAPER_DATES = " UNION ALL ".join(
    f"SELECT id, test_date FROM {name}" for name in PAPER_TABLES
)
DUE_RECORDS_SQL = f"""
SELECT * FROM ({TRAINING_RECORDS_SQL})
WHERE staffid IN (
    SELECT id FROM (SELECT id, reg_date AS dated FROM registration UNION ALL {_PAPER_DATES})
    WHERE dated <= TIMESTAMP '2025-12-01'
      AND dated > (SELECT coalesce(max(updated_at), '-infinity') FROM capacity_building))"""

STALE_RECORDS_SQL = f"""
SELECT * FROM ({TRAINING_RECORDS_SQL}) SEMI JOIN ({SOURCE_TARGET_MISMATCHES_SQL}) USING (staffid)"""

RECENT_REGISTRATIONS_SQL = f"""
SELECT id AS staffid, {_format_timestamp_sql("reg_date")}, training_type, role AS job_role, facility_id
FROM registration
WHERE registration.reg_date >= TIMESTAMP '2024-10-01'"""
