"""DuckDB SQL for finding duplicate card numbers and clustering registrations by person."""

_REGISTRATIONS_WITH_CARD_SQL = """
SELECT *, regexp_replace(nrc, '[^0-9]', '', 'g') AS card_number FROM registration
WHERE regexp_matches(nrc, '[1-9]')"""

REPEATED_CARDS_SQL = f"""
SELECT card_number, count(*) AS registrations, count(DISTINCT facility_id) AS facilities,
       first(id ORDER BY reg_date NULLS FIRST, id) AS first_staffid,
       last(id ORDER BY reg_date NULLS FIRST, id) AS last_staffid,
       min(reg_date) AS first_reg_date, max(reg_date) AS last_reg_date
FROM ({_REGISTRATIONS_WITH_CARD_SQL}) GROUP BY card_number HAVING count(*) > 1"""

PERSON_CLUSTERS_SQL = f"""
WITH RECURSIVE named AS (
    SELECT id, facility_id, lower(trim(first_name, ' ')) AS given,
           lower(trim(last_name, ' ')) AS surname
    FROM registration WHERE facility_id IS NOT NULL AND given <> '' AND surname <> ''),
links(a, b) AS (
    SELECT id, min(id) OVER (PARTITION BY card_number) FROM ({_REGISTRATIONS_WITH_CARD_SQL})
    UNION SELECT id, min(id) OVER (PARTITION BY facility_id, given, surname) FROM named),
arcs(a, b) AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(staffid, origin) AS (
    SELECT id, id FROM registration WHERE id NOT IN (SELECT a FROM arcs WHERE b < a)
    UNION SELECT b, origin FROM reached JOIN arcs ON a = staffid WHERE b > origin)
SELECT *, count(*) OVER (PARTITION BY person_id) AS registrations
FROM (SELECT staffid, min(origin) AS person_id FROM reached GROUP BY staffid)"""
