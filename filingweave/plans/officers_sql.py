"""Reference SQL (DuckDB dialect) for the analyses of ``filingweave.plans.officers``."""

from __future__ import annotations

from filingweave.plans.officers import OFFICE_RELATIONS
from filingweave.plans.sql_checks import PERSON_NODES_SQL

_TERMS = """
SELECT * FROM officer_records QUALIFY row_number() OVER (
  PARTITION BY gpdm, name, title, startdate ORDER BY announced_at DESC, record_id DESC) = 1
"""

OFFICER_TURNOVER_SQL = f"""
WITH terms AS ({_TERMS}),
years AS (SELECT unnest(range(2004, 2021)) AS year),
serving AS (
  SELECT DISTINCT gpdm, name, year FROM terms JOIN years
  ON startdate <= make_date(year, 12, 31) AND (enddate IS NULL OR enddate >= make_date(year, 12, 31))),
now_and_before AS (
  SELECT coalesce(n.gpdm, b.gpdm) AS gpdm, coalesce(n.year, b.year + 1) AS year, n.name AS now, b.name AS before
  FROM serving n FULL JOIN serving b ON n.gpdm = b.gpdm AND n.name = b.name AND n.year = b.year + 1)
SELECT gpdm, CAST(year AS INTEGER) AS year, count(now) AS serving,
  count(*) FILTER (WHERE before IS NULL) AS joined, count(*) FILTER (WHERE now IS NULL) AS departed
FROM now_and_before WHERE year BETWEEN 2005 AND 2020 GROUP BY ALL
"""

DATE_OFFICER_EDGES_SQL = f"""
WITH terms AS ({_TERMS}),
dated AS (
  SELECT md5(gpdm || name) AS startnode, title, min(startdate) AS first_day,
    CASE WHEN count(*) = count(enddate) THEN max(enddate) END AS last_day
  FROM terms GROUP BY ALL),
officers AS (
  SELECT DISTINCT uid, relation, startnode, endnode, title, startdate, enddate
  FROM graph_edges WHERE relation IN {OFFICE_RELATIONS})
SELECT uid, relation, o.startnode, endnode, o.title,
  CASE WHEN d.title IS NULL THEN startdate ELSE CAST(first_day AS VARCHAR) END AS startdate,
  CASE WHEN d.title IS NULL THEN enddate ELSE CAST(last_day AS VARCHAR) END AS enddate
FROM officers o LEFT JOIN dated d ON d.startnode = o.startnode AND d.title = o.title
"""

PERSON_PROFILES_SQL = f"""
WITH people AS ({PERSON_NODES_SQL}),
records AS (SELECT md5(gpdm || name) AS uid, * EXCLUDE (name) FROM officer_records),
known AS (
  SELECT uid,
    first(sex ORDER BY announced_at DESC, record_id DESC) FILTER (WHERE sex IS NOT NULL) AS sex,
    first(birthdate ORDER BY announced_at DESC, record_id DESC) FILTER (WHERE birthdate IS NOT NULL) AS born,
    first(resume ORDER BY announced_at DESC, record_id DESC) FILTER (WHERE resume IS NOT NULL) AS resume
  FROM records GROUP BY uid)
SELECT p.uid, p.name, k.sex,
  CASE WHEN born <= DATE '2020-12-31' THEN CAST(2020 - year(born) AS VARCHAR) END AS age, k.resume
FROM people p LEFT JOIN known k USING (uid)
"""

OFFICER_QUERY_SQL = {
    "officer_turnover": OFFICER_TURNOVER_SQL,
    "date_officer_edges": DATE_OFFICER_EDGES_SQL,
    "person_profiles": PERSON_PROFILES_SQL,
}
