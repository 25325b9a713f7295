"""DuckDB reference queries for the programme reports."""

PERIOD_REGION_TOTALS_SQL = """
SELECT (3 - grouping(financialyear) - grouping(quarters) - grouping(isocode))::INTEGER AS depth,
       financialyear, quarters, isocode, count(*) AS trainees,
       count(coalesce(pretestdate, mgr_pretestdate)) AS pre_tested,
       count(coalesce(posttestdate, mgr_posttestdate)) AS post_tested,
       count(DISTINCT facility_name) AS facilities
FROM capacity_building
GROUP BY ROLLUP (financialyear, quarters, isocode)
HAVING count(*) > 0"""

LEARNING_GAIN_SQL = """
WITH pairs(track, isocode, kind, pre_date, pre, post_date, post) AS (
    SELECT 'staff', isocode, training_type, pretestdate, pretestscore, posttestdate, posttestscore
    FROM capacity_building
    UNION ALL
    SELECT 'manager', isocode, training_type,
           mgr_pretestdate, mgr_pretestscore, mgr_posttestdate, mgr_posttestscore
    FROM capacity_building)
SELECT track, isocode, nullif(lower(trim(kind, ' ')), '') AS training_type, count(*) AS pairs,
       count(*) FILTER (post > pre) AS improved, avg(pre) AS mean_pre, avg(post) AS mean_post,
       avg(post::BIGINT - pre) AS mean_gain, stddev_samp(post::BIGINT - pre) AS sd_gain
FROM pairs
WHERE pre_date IS NOT NULL AND post_date IS NOT NULL AND pre IS NOT NULL AND post IS NOT NULL
GROUP BY ALL"""

SPONSOR_FUNNEL_SQL = """
SELECT stakeholder_name, financialyear, count(*) AS registered,
       count(coalesce(pretestdate, mgr_pretestdate)) AS started,
       count(*) FILTER (staff_done OR manager_done) AS completed,
       count(*) FILTER (staff_done AND posttestscore > pretestscore
                        OR manager_done AND mgr_posttestscore > mgr_pretestscore) AS improved,
       completed / nullif(started, 0) AS completion_rate
FROM (SELECT *, pretestdate IS NOT NULL AND posttestdate IS NOT NULL AS staff_done,
             mgr_pretestdate IS NOT NULL AND mgr_posttestdate IS NOT NULL AS manager_done
      FROM capacity_building)
GROUP BY stakeholder_name, financialyear"""

WEAKEST_FACILITIES_SQL = """
SELECT isocode, (row_number() OVER weakest_first)::INTEGER AS rank_no,
       facility_name, tested, mean_post
FROM (SELECT isocode, facility_name, count(posttestscore) AS tested, avg(posttestscore) AS mean_post
      FROM capacity_building
      WHERE isocode IS NOT NULL AND facility_name IS NOT NULL AND posttestdate IS NOT NULL
      GROUP BY ALL HAVING tested >= 5)
WINDOW weakest_first AS (PARTITION BY isocode ORDER BY mean_post, tested DESC, facility_name)
QUALIFY rank_no <= 10"""

FACILITY_COVERAGE_SQL = """
SELECT f.id AS facility_id, facility_name, count(r.id) AS registrations,
       count(*) FILTER (finished) AS post_tested,
       count(*) FILTER (lower(trim(used_smartcare, ' ')) = 'yes') AS used_before,
       count(*) FILTER (lower(trim(currently_using, ' ')) = 'yes') AS using_now,
       max(reg_date) AS last_reg_date
FROM facility f
LEFT JOIN (SELECT *, id IN (SELECT id FROM post_test UNION SELECT id FROM manager_post_test)
                     AS finished
           FROM registration) r ON r.facility_id = f.id
GROUP BY f.id, facility_name"""

DEMOGRAPHICS_SQL = """
WITH cleaned AS (
    SELECT financialyear,
           CASE WHEN lower(trim(sex, ' ')) IN ('f', 'female') THEN 'female'
                WHEN lower(trim(sex, ' ')) IN ('m', 'male') THEN 'male'
                ELSE 'other_or_unknown' END AS sex_group,
           if(regexp_full_match(trim(age, ' '), '[0-9]+'), try_cast(age AS INTEGER), NULL) AS aged,
           nullif(lower(trim(education, ' ')), '') AS education
    FROM capacity_building)
SELECT financialyear, sex_group, if(aged < 100, aged // 10 * 10, NULL) AS age_band, education,
       count(*) AS trainees,
       count(*) / sum(count(*)) OVER (PARTITION BY financialyear) AS share_of_year
FROM cleaned GROUP BY financialyear, sex_group, age_band, education"""

MONTHLY_TREND_SQL = """
WITH monthly AS (
    SELECT isocode, date_trunc('month', reg_date)::DATE AS month_start, count(*) AS registrations
    FROM capacity_building WHERE reg_date IS NOT NULL GROUP BY ALL)
SELECT m.*, m.registrations - coalesce(earlier.registrations, 0) AS month_change,
       sum(m.registrations) OVER (PARTITION BY m.isocode, year(m.month_start + INTERVAL 3 MONTH)
                                  ORDER BY m.month_start)::BIGINT AS year_to_date
FROM monthly m
LEFT JOIN monthly earlier ON earlier.isocode IS NOT DISTINCT FROM m.isocode
                         AND earlier.month_start + INTERVAL 1 MONTH = m.month_start"""
