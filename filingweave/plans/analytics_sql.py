"""Reference SQL (DuckDB dialect) for the analyses of ``filingweave.plans.analytics``.

Each builds on the reference SQL of the staging, node and edge tables, used
as subqueries, and states what one analysis returns.
"""

from __future__ import annotations

from filingweave.plans.sql_checks import (
    CLEAN_COUNTERPARTIES_SQL, COMPANY_CUSTOMEROF_COMPANY_SQL, COMPANY_NODES_SQL, COMPANY_SHAREHOLDEROF_COMPANY_SQL,
    COMPANY_SUPPLIEROF_COMPANY_SQL, CUSTOMER_INFO_SQL, KEYDIRECTOR_INFO_SQL, SHAREHOLDER_INFO_SQL,
    SUPPLIER_INFO_SQL,
)

_TRADE = f"""
WITH company_nodes AS ({COMPANY_NODES_SQL}),
trade AS (
  SELECT 'supplier' AS role, * FROM ({COMPANY_SUPPLIEROF_COMPANY_SQL})
  UNION ALL SELECT 'customer' AS role, * FROM ({COMPANY_CUSTOMEROF_COMPANY_SQL}))
"""

SUPPLIER_CONCENTRATION_SQL = f"""
SELECT gpdm, role, bgnd, count(*) AS named, count(bl) AS with_percent, max(bl) AS top1, sum(bl) AS top5
FROM (SELECT 'customer' AS role, * FROM ({CUSTOMER_INFO_SQL})
      UNION ALL SELECT 'supplier' AS role, * FROM ({SUPPLIER_INFO_SQL}))
GROUP BY gpdm, role, bgnd
"""

COUNTERPARTY_REACH_SQL = _TRADE + """
SELECT t.startnode, any_value(n.name) AS name, t.role, t.reportdate,
  count(DISTINCT t.endnode) AS companies, avg(t.ratio) AS mean_ratio
FROM trade t LEFT JOIN company_nodes n ON n.uid = t.startnode
GROUP BY t.startnode, t.role, t.reportdate
"""

CROSS_HOLDINGS_SQL = f"""
WITH company_nodes AS ({COMPANY_NODES_SQL}),
e AS ({COMPANY_SHAREHOLDEROF_COMPANY_SQL})
SELECT x.startnode AS a, x.endnode AS b, na.name AS a_name, nb.name AS b_name,
  x.ratio AS a_in_b, y.ratio AS b_in_a
FROM e x JOIN e y ON y.startnode = x.endnode AND y.endnode = x.startnode
LEFT JOIN company_nodes na ON na.uid = x.startnode
LEFT JOIN company_nodes nb ON nb.uid = x.endnode
WHERE x.startnode <= x.endnode
"""

TWO_WAY_TRADE_SQL = _TRADE + """
SELECT s.startnode AS counterparty, s.endnode AS company, s.reportdate, n.name AS counterparty_name,
  s.ratio AS supplier_ratio, c.ratio AS customer_ratio
FROM trade s JOIN trade c
  ON s.role = 'supplier' AND c.role = 'customer'
 AND s.startnode = c.startnode AND s.endnode = c.endnode AND s.reportdate = c.reportdate
LEFT JOIN company_nodes n ON n.uid = s.startnode
"""

LISTED_COUNTERPARTIES_SQL = _TRADE + """
SELECT t.role, l.code AS counterparty_code, c.code AS company_code, t.reportdate, t."order", t.ratio
FROM trade t
JOIN company_nodes l ON l.uid = t.startnode AND l.isipo = '是'
LEFT JOIN company_nodes c ON c.uid = t.endnode
"""

ANALYTICS_QUERY_SQL = {
    "supplier_concentration": SUPPLIER_CONCENTRATION_SQL,
    "counterparty_reach": COUNTERPARTY_REACH_SQL,
    "cross_holdings": CROSS_HOLDINGS_SQL,
    "two_way_trade": TWO_WAY_TRADE_SQL,
    "listed_counterparties": LISTED_COUNTERPARTIES_SQL,
}

INTERLOCKING_OFFICERS_SQL = f"""
WITH k AS (SELECT * FROM ({KEYDIRECTOR_INFO_SQL}) WHERE name IS NOT NULL AND name <> ''),
per_company AS (SELECT name, gpdm, list_sort(list(DISTINCT zwdm)) AS roles FROM k GROUP BY name, gpdm),
spread AS (SELECT name, count(*) AS companies FROM per_company GROUP BY name HAVING count(*) >= 2)
SELECT p.name, p.gpdm, p.roles, s.companies FROM per_company p JOIN spread s USING (name)
"""

ANALYTICS_QUERY_SQL["interlocking_officers"] = INTERLOCKING_OFFICERS_SQL

SUPPLIER_CHURN_SQL = f"""
WITH c AS ({CLEAN_COUNTERPARTIES_SQL}),
ranked AS (SELECT gpdm, role, bgnd, mc, min("order") AS o FROM c GROUP BY ALL),
years AS (SELECT DISTINCT gpdm, role, bgnd FROM ranked),
pairs AS (SELECT a.gpdm, a.role, a.bgnd AS y FROM years a
          JOIN years b ON b.gpdm = a.gpdm AND b.role = a.role AND b.bgnd = a.bgnd + 1),
names AS (SELECT DISTINCT p.gpdm, p.role, p.y, r.mc FROM pairs p
          JOIN ranked r ON r.gpdm = p.gpdm AND r.role = p.role AND r.bgnd IN (p.y, p.y + 1))
SELECT n.gpdm, n.role, CAST(n.y AS INTEGER) AS from_year, CAST(n.y + 1 AS INTEGER) AS to_year, n.mc,
  CASE WHEN f.o IS NULL THEN 'appeared' WHEN t.o IS NULL THEN 'disappeared'
       WHEN f.o <> t.o THEN 'rank_changed' ELSE 'unchanged' END AS change,
  f.o AS from_order, t.o AS to_order
FROM names n
LEFT JOIN ranked f ON f.gpdm = n.gpdm AND f.role = n.role AND f.mc = n.mc AND f.bgnd = n.y
LEFT JOIN ranked t ON t.gpdm = n.gpdm AND t.role = n.role AND t.mc = n.mc AND t.bgnd = n.y + 1
"""

ANALYTICS_QUERY_SQL["supplier_churn"] = SUPPLIER_CHURN_SQL

SIMILAR_SUPPLY_BASES_SQL = f"""
WITH e AS ({COMPANY_SUPPLIEROF_COMPANY_SQL}),
m AS (SELECT DISTINCT endnode AS c, startnode AS s FROM e),
sizes AS (SELECT c, count(*) AS n FROM m GROUP BY c HAVING count(*) >= 3),
k AS (SELECT m.c, m.s, sizes.n FROM m JOIN sizes USING (c)),
shared AS (
  SELECT x.c AS a, y.c AS b, count(*) AS inter, any_value(x.n) AS na, any_value(y.n) AS nb
  FROM k x JOIN k y ON x.s = y.s AND x.c < y.c GROUP BY x.c, y.c)
SELECT a, b, inter / (na + nb - inter) AS jaccard FROM shared WHERE inter / (na + nb - inter) >= 0.5
"""

ANALYTICS_QUERY_SQL["similar_supply_bases"] = SIMILAR_SUPPLY_BASES_SQL

HEAVY_COUNTERPARTIES_SQL = f"""
WITH c AS ({CLEAN_COUNTERPARTIES_SQL}),
f AS (SELECT role, mc, count(*) AS f FROM c GROUP BY role, mc),
n AS (SELECT role, count(*) AS n FROM c GROUP BY role)
SELECT role, mc, f / n AS share FROM f JOIN n USING (role) WHERE f / n >= 0.01
"""

ANALYTICS_QUERY_SQL["approx_heavy_counterparties"] = HEAVY_COUNTERPARTIES_SQL

SHAREHOLDER_CONCENTRATION_SQL = f"""
WITH s AS (SELECT * FROM ({SHAREHOLDER_INFO_SQL}) WHERE name IS NOT NULL AND name <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY gpdm ORDER BY gdcgbl DESC NULLS LAST, "order") AS rk FROM s)
SELECT gpdm, count(*) AS holders, count(gdcgbl) AS with_percent, max(gdcgbl) AS top1,
  sum(gdcgbl) FILTER (WHERE rk <= 3) AS top3, sum(gdcgbl) FILTER (WHERE rk <= 10) AS top10,
  sum((gdcgbl / 100.0) * (gdcgbl / 100.0)) AS hhi
FROM r GROUP BY gpdm
"""

ANALYTICS_QUERY_SQL["shareholder_concentration"] = SHAREHOLDER_CONCENTRATION_SQL

HOLDER_OVERLAP_SQL = f"""
WITH e AS ({COMPANY_SHAREHOLDEROF_COMPANY_SQL}),
m AS (SELECT DISTINCT endnode AS c, startnode AS s FROM e WHERE ratio >= 5)
SELECT x.c AS a, y.c AS b, count(*) AS shared
FROM m x JOIN m y ON x.s = y.s AND x.c < y.c
GROUP BY x.c, y.c HAVING count(*) >= 2
"""

ANALYTICS_QUERY_SQL["holder_overlap"] = HOLDER_OVERLAP_SQL
