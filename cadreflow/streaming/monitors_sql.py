"""DuckDB SQL for the monitor tables after the entire raw topic has been processed."""

from cadreflow.operators.codec_sql import decoded_sql

INGEST_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, msg_time) AS window_start, count(*) AS messages,
       count(*) - count(kept.msg_offset) AS dropped,
       count(kept.msg_offset) - count(staffid) AS without_key,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS total_bytes
FROM training_raw sent
LEFT JOIN ({decoded_sql("training_raw")}) kept ON kept.msg_offset = sent.msg_offset
GROUP BY window_start"""

EXPORT_RUNS_SQL = """
WITH gaps AS (
    SELECT *, epoch_us(msg_time) - lag(epoch_us(msg_time)) OVER (ORDER BY msg_time) AS gap
    FROM training_raw),
runs AS (SELECT *, count(*) FILTER (gap > 900000000) OVER (ORDER BY msg_time) AS run FROM gaps)
SELECT min(msg_time) AS run_start, max(msg_time) AS run_end, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM runs GROUP BY run"""
