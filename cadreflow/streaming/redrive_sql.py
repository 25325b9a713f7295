"""DuckDB SQL for the reporting table after a load and a quarantine redrive."""

from cadreflow.operators.codec_sql import validated_sql
from cadreflow.schemas import TEXT_LIMITS
from cadreflow.streaming.consumer_sql import build_upsert_sql

_CLOCK = "TIMESTAMP '2025-12-02'"
_NULLIFY_OVERLONG_SQL = ", ".join(
    f"if(length({name}) > {max_length}, NULL, {name}) AS {name}"
    for name, max_length in TEXT_LIMITS.items()
)

REDRIVEN_TABLE_SQL = f"""
WITH judged AS ({validated_sql("training_curated")}),
loaded AS ({build_upsert_sql("FROM judged WHERE reasons IS NULL")}),
redriven AS (
    SELECT * REPLACE ({_NULLIFY_OVERLONG_SQL}) FROM judged WHERE staffid IS NOT NULL
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY staffid) AND reasons IS NOT NULL)
SELECT t.*, r.msg_offset AS redriven_offset, r.reasons AS redriven_reasons
FROM ({build_upsert_sql("FROM redriven", "loaded", _CLOCK, _CLOCK)}) t
LEFT JOIN redriven r USING (staffid)"""
