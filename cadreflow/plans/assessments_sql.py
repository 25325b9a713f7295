"""DuckDB reference queries for the assessment reports."""

from cadreflow.operators.enrich_sql import LATEST_RECORDS_SQL, score_sql
from cadreflow.schemas import ASSESSMENTS

_RESULTS = ", ".join(f"""{test.date}, {test.score},
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {test.table}) WHERE id = staffid)
        AS {test.prefix}attempts""" for test in ASSESSMENTS)
LATEST_ATTEMPTS_SQL = f"SELECT staffid, {_RESULTS} FROM ({LATEST_RECORDS_SQL})"

_NORMALIZE_TEMPLATE = "rtrim(lower({}), ' ')"
LENIENT_SCORES_SQL = " UNION ALL ".join(
    f"""SELECT '{test.table}' AS test_name, id AS staffid, test_date,
               {score_sql(test)} AS exact_score, {score_sql(test, _NORMALIZE_TEMPLATE)} AS loose_score
        FROM {test.table} WHERE exact_score <> loose_score""" for test in ASSESSMENTS
)

SCORE_DISTRIBUTION_SQL = " UNION ALL ".join(
    f"""(WITH marked AS (SELECT {score_sql(test)} AS points
                         FROM (SELECT DISTINCT * FROM {test.table}))
         SELECT '{test.table}' AS test_name, mark::INTEGER AS score,
                (SELECT count(*) FROM marked WHERE points = mark) AS papers,
                (SELECT avg((points >= mark)::INTEGER) FROM marked) AS share_at_least
         FROM generate_series(0, {test.questions}) AS marks(mark))"""
    for test in ASSESSMENTS
)

QUESTION_STATISTICS_SQL = " UNION ALL ".join(
    f"""(WITH marked AS (SELECT question_{k} AS reply, if(question_{k} = answer_{k}, 1, 0) AS mark,
                                {score_sql(test)} AS points
                         FROM (SELECT DISTINCT * FROM {test.table}))
         SELECT '{test.table}' AS test_name, {k} AS question_no, count(*) AS papers,
                count(*) FILTER (mark = 1) AS correct, count(*) - count(reply) AS unanswered,
                (SELECT reply FROM marked WHERE mark = 0 AND reply IS NOT NULL
                 GROUP BY reply ORDER BY count(*) DESC, reply LIMIT 1) AS top_wrong_reply,
                if(count(DISTINCT mark) > 1 AND count(DISTINCT points - mark) > 1,
                   corr(mark, points - mark), NULL) AS discrimination
         FROM marked)"""
    for test in ASSESSMENTS
    for k in test.question_numbers
)
