"""DuckDB SQL equivalents of the source audits."""

from cadreflow.operators.enrich_sql import (
    PROVINCE_CODE_SQL,
    STAFF_PROFILES_SQL,
    TRAINING_RECORDS_SQL,
    YEAR_LABEL_SQL,
)
from cadreflow.schemas import (
    LOOKUPS,
    PAPER_TABLES,
    REGISTRATION_SCHEMA,
    TEXT,
    TEXT_LIMITS,
)

_DUPLICATE_IDS_SQL = " UNION ".join(
    f"SELECT id AS staffid FROM {name} GROUP BY id HAVING count(id) > 1"
    for name in PAPER_TABLES
)
DUPLICATE_PAPERS_SQL = f"""
SELECT staffid,
       (SELECT count(*) FROM pre_test WHERE id = staffid) AS pre_rows,
       (SELECT count(*) FROM post_test WHERE id = staffid) AS post_rows,
       (SELECT count(*) FROM manager_test WHERE id = staffid) AS mgr_pre_rows,
       (SELECT count(*) FROM manager_post_test WHERE id = staffid) AS mgr_post_rows,
       (SELECT count(*) FROM ({TRAINING_RECORDS_SQL}) e WHERE e.staffid = r.staffid) AS export_rows
FROM ({_DUPLICATE_IDS_SQL}) r"""

OVERLONG_VALUES_SQL = f"WITH profiles AS ({STAFF_PROFILES_SQL}) " + " UNION ALL ".join(
    f"""SELECT staffid, '{name}' AS field_name, length({name})::INTEGER AS actual_length,
               {limit} AS max_length
        FROM profiles WHERE length({name}) > {limit}"""
    for name, limit in TEXT_LIMITS.items()
)

_FOREIGN_KEYS = [
    ("registration", lookup.foreign_key, lookup.table) for lookup in LOOKUPS
]
_FOREIGN_KEYS += [(name, "id", "registration") for name in PAPER_TABLES]
UNMATCHED_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, r.{column} AS missing_id,
               count(*) AS row_count
        FROM {table} r WHERE NOT EXISTS (FROM {parent} t WHERE t.id = r.{column})
        GROUP BY r.{column}"""
    for table, column, parent in _FOREIGN_KEYS
)

UNMAPPED_PROVINCES_SQL = f"""
SELECT province_id, province_name,
       CASE WHEN province_id IS NULL THEN 'no_id' WHEN p.id IS NULL THEN 'unknown_id'
            WHEN province_name IS NULL THEN 'no_name' ELSE 'unknown_name' END AS cause,
       count(*) AS registrations, count(*) / (SELECT count(*) FROM registration) AS share
FROM registration LEFT JOIN province p ON p.id = province_id
WHERE {PROVINCE_CODE_SQL} IS NULL
GROUP BY province_id, province_name, cause"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""(WITH top AS (SELECT {name} AS v, count(*) AS n FROM registration WHERE v IS NOT NULL
                      GROUP BY v ORDER BY n DESC, v LIMIT 1)
         SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
                count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
                count(DISTINCT {name}) AS distinct_count,
                max(length({name}))::INTEGER AS max_length, (SELECT v FROM top) AS top_value,
                coalesce((SELECT n FROM top), 0) AS top_count
         FROM registration)"""
    for name in REGISTRATION_SCHEMA.names
    if REGISTRATION_SCHEMA[name].dataType == TEXT
)

YEAR_LABEL_AUDIT_SQL = f"""
SELECT financialyear, actual_year, count(*) AS registrations, min(reg_date) AS first_reg_date,
       max(reg_date) AS last_reg_date,
       coalesce(financialyear::INTEGER = actual_year, false) AS label_correct
FROM (SELECT reg_date, {YEAR_LABEL_SQL} AS financialyear,
             year(reg_date + INTERVAL 3 MONTH)::INTEGER AS actual_year
      FROM registration)
GROUP BY financialyear, actual_year"""
