"""DuckDB SQL for predicting post-test scores."""

PREDICTED_POST_SCORES_SQL = """
WITH starters AS (
    SELECT staffid, nullif(lower(trim(training_type, ' ')), '') AS training_type, pretestscore AS x,
           if(posttestdate IS NULL, NULL, posttestscore) AS y
    FROM capacity_building WHERE pretestdate IS NOT NULL AND pretestscore IS NOT NULL),
fitted AS (
    SELECT training_type AS kind, avg(x) AS mean_x, avg(y) AS mean_y,
           if(min(x) = max(x), 0, covar_pop(x, y) / var_pop(x)) AS slope
    FROM starters WHERE y IS NOT NULL GROUP BY kind)
SELECT staffid, training_type, y IS NOT NULL AS in_training,
       mean_y + slope * (x - mean_x) AS predicted_post
FROM starters LEFT JOIN fitted ON kind IS NOT DISTINCT FROM training_type"""
