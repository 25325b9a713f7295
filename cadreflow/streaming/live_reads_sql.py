"""DuckDB SQL for the results of the three filtered queries after each of four batches."""

from cadreflow.operators.codec_sql import validated_sql

_OUTPUT_COLUMNS = "staffid, fullname, reg_date, financialyear, quarters, isocode"

READS_PER_BATCH_SQL = f"""
WITH batched AS (
    SELECT *, (row_number() OVER (ORDER BY msg_offset) - 1) // ((count(*) OVER () + 3) // 4) + 1
              AS written_in
    FROM ({validated_sql("training_curated")})),
states AS (
    SELECT {_OUTPUT_COLUMNS}, updated_at, 0 AS written_in, 0 AS msg_offset FROM capacity_building
    UNION ALL
    SELECT {_OUTPUT_COLUMNS}, TIMESTAMP '2025-12-01', written_in, msg_offset
    FROM batched WHERE reasons IS NULL),
seen AS (
    FROM (SELECT DISTINCT written_in AS batch_no FROM batched) JOIN states ON written_in <= batch_no
    QUALIFY row_number() OVER (
        PARTITION BY batch_no, staffid ORDER BY written_in DESC, msg_offset DESC) = 1)
SELECT batch_no, read_by, {_OUTPUT_COLUMNS}, updated_at
FROM seen, (VALUES ('financialyear'), ('isocode'), ('reg_date')) AS reads(read_by)
WHERE CASE read_by WHEN 'financialyear' THEN financialyear = '2024'
                   WHEN 'isocode' THEN isocode = 'LSK'
                   ELSE reg_date >= '2025-01-01' AND reg_date < '2025-04-01' END"""
