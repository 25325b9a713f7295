"""DuckDB SQL for the final results of the streaming jobs on the source tables."""

from cadreflow.operators.enrich_sql import STAFF_PROFILES_SQL, score_sql
from cadreflow.schemas import POST_TEST, PRE_TEST

ARRIVED_PROFILES_SQL = STAFF_PROFILES_SQL

PAPER_PAIRS_SQL = f"""
SELECT *, posttestscore - pretestscore AS gain
FROM (SELECT id, test_date, {score_sql(PRE_TEST)} FROM pre_test)
     AS earlier(staffid, pretestdate, pretestscore)
JOIN (SELECT id, test_date, {score_sql(POST_TEST)} FROM post_test)
     AS later(staffid, posttestdate, posttestscore) USING (staffid)
WHERE posttestdate BETWEEN pretestdate AND pretestdate + INTERVAL 30 DAY"""
