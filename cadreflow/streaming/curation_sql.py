"""DuckDB SQL for the curated records after the entire raw topic has been processed."""

from cadreflow.operators.codec_sql import VALUE_FIELD_LIST_SQL, decoded_sql

CURATED_RECORDS_SQL = decoded_sql("training_raw")

CHANGED_RECORDS_SQL = f"""
SELECT * FROM ({CURATED_RECORDS_SQL})
WHERE staffid IS NOT NULL
QUALIFY struct_pack({VALUE_FIELD_LIST_SQL}) IS DISTINCT FROM
        lag(struct_pack({VALUE_FIELD_LIST_SQL})) OVER (PARTITION BY staffid ORDER BY msg_offset)"""
