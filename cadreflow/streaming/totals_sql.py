"""DuckDB reference query for the regional totals over the entire curated topic."""

from cadreflow.operators.codec_sql import accepted_sql

REGION_TOTALS_SQL = f"""
SELECT financialyear, isocode, count(*) AS trainees,
       count(posttestscore) FILTER (posttestdate IS NOT NULL) AS post_tested,
       avg(posttestscore) FILTER (posttestdate IS NOT NULL) AS mean_post
FROM (FROM ({accepted_sql("training_curated")})
      QUALIFY row_number() OVER (PARTITION BY staffid ORDER BY msg_offset DESC) = 1)
GROUP BY ALL"""
