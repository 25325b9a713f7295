"""DuckDB SQL for the reporting table produced by the end-to-end pipeline."""

from cadreflow.operators.codec_sql import (
    FIELD_LIST_SQL,
    accepted_sql,
    curated_messages_sql,
)
from cadreflow.operators.enrich_sql import LATEST_RECORDS_SQL
from cadreflow.schemas import TEXT_LIMITS
from cadreflow.streaming.consumer_sql import CURATED_ACCEPTED_SQL, build_upsert_sql

_RAW_ACCEPTED = accepted_sql(f"({curated_messages_sql('training_raw')})")
TABLE_FROM_RAW_SQL = build_upsert_sql(_RAW_ACCEPTED)

_WITHIN_TEXT_LIMITS = " AND ".join(
    f"coalesce(length({name}), 0) <= {max_length}"
    for name, max_length in TEXT_LIMITS.items()
)
_EXPORT_ACCEPTED = (
    f"SELECT *, 0 AS msg_offset FROM ({LATEST_RECORDS_SQL}) WHERE {_WITHIN_TEXT_LIMITS}"
)
TABLE_FROM_SOURCE_SQL = build_upsert_sql(_EXPORT_ACCEPTED)

_SOURCES_OLDEST_FIRST = {
    "curated": CURATED_ACCEPTED_SQL,
    "raw": _RAW_ACCEPTED,
    "export": _EXPORT_ACCEPTED,
}
_QUEUED_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT {FIELD_LIST_SQL}, '{origin}' AS origin, [{rank}, msg_offset] AS msg_offset FROM ({sql})"
    for rank, (origin, sql) in enumerate(_SOURCES_OLDEST_FIRST.items())
)
CAUGHT_UP_TABLE_SQL = f"""
WITH queued AS ({_QUEUED_RECORDS_SQL})
SELECT t.*, coalesce(origin, 'stored') AS origin
FROM ({build_upsert_sql("FROM queued")}) t
LEFT JOIN (SELECT staffid, arg_max(origin, msg_offset) AS origin FROM queued GROUP BY staffid)
USING (staffid)"""
