"""DuckDB SQL equivalents of the reporting table's validation and maintenance jobs."""

from cadreflow.operators.codec_sql import differing_fields_sql, integer_sql
from cadreflow.operators.enrich_sql import (
    LATEST_RECORDS_SQL,
    PROVINCE_CODE_SQL,
    QUARTER_LABEL_SQL,
    YEAR_LABEL_SQL,
)
from cadreflow.schemas import TRACKS

FIRST_ROWS_SQL = """
SELECT staffid, fullname, financialyear, quarters, isocode, count(*) OVER () AS total_rows
FROM capacity_building ORDER BY staffid LIMIT 10"""

PROVINCE_QUARTER_ROWS_SQL = """
FROM capacity_building
WHERE financialyear = '2025' AND isocode = 'LSK'
  AND reg_date >= TIMESTAMP '2025-01-01' AND reg_date < TIMESTAMP '2025-04-01'"""

IMPOSSIBLE_RESULTS_SQL = " UNION ALL ".join(
    f"""SELECT staffid, '{test.prefix}' AS test_name, '{finding}' AS finding
        FROM capacity_building WHERE {condition}"""
    for track in TRACKS
    for test in (track.pre, track.post)
    for finding, condition in {
        "score_null": f"{test.score} IS NULL",
        "score_range": f"{test.score} < 0 OR {test.score} > {test.questions}",
        "score_without_date": f"{test.score} > 0 AND {test.date} IS NULL",
        "before_registration": f"{test.date} < reg_date",
        "before_pretest": f"{test.date} < {track.pre.date}",
    }.items()
)

SOURCE_TARGET_MISMATCHES_SQL = f"""
FROM (SELECT coalesce(s.staffid, t.staffid) AS staffid,
             CASE WHEN t.staffid IS NULL THEN 'missing' WHEN s.staffid IS NULL THEN 'extra'
                  ELSE 'differs' END AS status,
             if(status = 'differs', {differing_fields_sql("s", "t")}, NULL) AS differing_columns
      FROM ({LATEST_RECORDS_SQL}) s FULL JOIN capacity_building t ON s.staffid = t.staffid)
WHERE status <> 'differs' OR differing_columns IS NOT NULL"""

REPAIRED_ROWS_SQL = f"""
SELECT staffid, due[1] AS financialyear, due[2] AS quarters, due[3] AS isocode,
       due IS DISTINCT FROM held AS repaired,
       if(repaired, TIMESTAMP '2025-12-01', updated_at) AS updated_at
FROM (SELECT staffid, updated_at, [financialyear, quarters, isocode] AS held,
             [{YEAR_LABEL_SQL}, {QUARTER_LABEL_SQL}, {PROVINCE_CODE_SQL}] AS due
      FROM capacity_building)"""

CONVERTED_AGES_SQL = f"""
SELECT staffid, age_text, {integer_sql("age_text", "INTEGER")} AS age,
       if(age_text IS NULL, 'missing', if(age IS NULL, 'invalid', 'converted')) AS status
FROM (SELECT staffid, age AS age_text FROM capacity_building)"""

DELETED_STAFF_SQL = (
    "FROM capacity_building WHERE staffid NOT IN (SELECT id FROM registration)"
)
