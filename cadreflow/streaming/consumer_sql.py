"""DuckDB SQL for the reporting table produced by each consumer mode."""

from cadreflow.operators.codec_sql import (
    FIELD_LIST_SQL,
    accepted_sql,
    integer_sql,
    validated_sql,
)

_CLOCK = "TIMESTAMP '2025-12-01'"


def build_upsert_sql(
    source_sql: str,
    target_table: str = "capacity_building",
    inserted: str = _CLOCK,
    updated: str = _CLOCK,
) -> str:
    """Build a query for `target_table` after upserting the records from `source_sql`.

    `inserted` and `updated` are the SQL expressions for ``inserted_at`` and ``updated_at``.
    """
    return f"""
    WITH winners AS (
        SELECT {FIELD_LIST_SQL}, {inserted} AS inserted_at, {updated} AS updated_at FROM ({source_sql})
        QUALIFY row_number() OVER (PARTITION BY staffid ORDER BY msg_offset DESC) = 1)
    SELECT w.* REPLACE (if(t.staffid IS NULL, w.inserted_at, t.inserted_at) AS inserted_at)
    FROM winners w LEFT JOIN {target_table} t ON t.staffid = w.staffid
    UNION ALL
    SELECT * FROM {target_table} ANTI JOIN winners USING (staffid)"""


CURATED_ACCEPTED_SQL = accepted_sql("training_curated")

UPSERTED_TABLE_SQL = build_upsert_sql(CURATED_ACCEPTED_SQL)

REPLAYED_TABLE_SQL = build_upsert_sql(
    CURATED_ACCEPTED_SQL, updated="TIMESTAMP '2025-12-02'"
)

BYPASS_TABLE_SQL = build_upsert_sql(
    accepted_sql("training_raw"), "(FROM capacity_building LIMIT 0)"
)

_AGE = integer_sql("sent.age", "INTEGER")
INTEGER_AGE_TABLE_SQL = build_upsert_sql(
    f"""SELECT * REPLACE ({_AGE} AS age) FROM ({validated_sql("training_curated")}) sent
        WHERE (reasons IS NULL OR reasons = 'length:age')
          AND (sent.age ISNULL OR {_AGE} NOTNULL)""",
    "(SELECT * REPLACE (0 AS age) FROM capacity_building LIMIT 0)",
)

HALTED_TABLE_SQL = build_upsert_sql(f"""
    WITH batched AS (
        SELECT *, (row_number() OVER (ORDER BY msg_offset) - 1) // 100 AS batch
        FROM ({validated_sql("training_curated")})),
    halt AS (FROM batched WHERE reasons IS NOT NULL ORDER BY msg_offset LIMIT 1)
    FROM batched m WHERE NOT EXISTS (
        FROM halt
        WHERE if(halt.reasons = 'malformed',
                 m.msg_offset >= halt.msg_offset, m.batch >= halt.batch))
""")
