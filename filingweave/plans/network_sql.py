"""Reference SQL (DuckDB dialect, recursive CTEs keyed by node) for the
network analyses of ``filingweave.plans.network`` over the stored graph."""

from __future__ import annotations

from filingweave.plans.stored import HUB
from filingweave.plans.stored_sql import with_stored_graph


def _recursive(body: str) -> str:
    sql = with_stored_graph(body, HUB).lstrip()
    return "WITH RECURSIVE" + sql[len("WITH"):]


HOPS_FROM_HUB_SQL = _recursive("""
, links AS (
  SELECT DISTINCT startnode AS src, endnode AS dst FROM edges
  WHERE relation IN ('company_supplierof_company', 'company_customerof_company',
                     'company_shareholderof_company')
), bfs(uid, hops) USING KEY (uid) AS (
  SELECT uid, 0 FROM hub
  UNION
  SELECT l.dst, min(b.hops + 1) FROM bfs b JOIN links l ON l.src = b.uid
  LEFT JOIN recurring.bfs r ON r.uid = l.dst
  WHERE r.uid IS NULL OR r.hops > b.hops + 1
  GROUP BY l.dst
)
SELECT uid, CAST(hops AS INTEGER) AS hops FROM bfs
""")

CORPORATE_GROUPS_SQL = _recursive("""
, companies AS (SELECT uid FROM nodes WHERE label = 'company'),
links AS (
  SELECT startnode AS a, endnode AS b FROM edges WHERE relation = 'company_shareholderof_company'
  UNION SELECT endnode, startnode FROM edges WHERE relation = 'company_shareholderof_company'
), cc(uid, comp) USING KEY (uid) AS (
  SELECT uid, uid FROM companies
  UNION
  SELECT l.b, min(c.comp) FROM cc c JOIN links l ON l.a = c.uid
  JOIN recurring.cc r ON r.uid = l.b
  GROUP BY l.b HAVING min(c.comp) < any_value(r.comp)
)
SELECT uid, comp AS group_uid, CAST(count(*) OVER (PARTITION BY comp) AS BIGINT) AS group_size FROM cc
""")

NETWORK_QUERY_SQL = {
    "hops_from_hub": HOPS_FROM_HUB_SQL,
    "corporate_groups": CORPORATE_GROUPS_SQL,
}

ULTIMATE_CONTROLLER_SQL = _recursive("""
, holds AS (
  SELECT * FROM (
    SELECT startnode, endnode, relation, ratio,
      row_number() OVER (PARTITION BY startnode, endnode ORDER BY loaded_at DESC, uid DESC) AS rn
    FROM edges WHERE relation IN ('company_shareholderof_company', 'person_shareholderof_company') AND startnode <> endnode)
  WHERE rn = 1 AND ratio >= 20
), holders AS (
  SELECT startnode, endnode, relation, ratio FROM holds
), top AS (
  SELECT endnode AS child, startnode AS parent, split_part(relation, '_', 1) AS parent_label FROM (
    SELECT *, row_number() OVER (PARTITION BY endnode ORDER BY ratio DESC, startnode) AS rn FROM holders)
  WHERE rn = 1
), walk(uid, node, node_label, depth, seen) USING KEY (uid) AS (
  SELECT child, parent, parent_label, 1, [child, parent] FROM top WHERE child <> parent
  UNION
  SELECT w.uid, t.parent, t.parent_label, w.depth + 1, list_append(w.seen, t.parent)
  FROM walk w JOIN top t ON t.child = w.node
  WHERE NOT list_contains(w.seen, t.parent)
)
SELECT uid, node AS controller, node_label AS controller_label, CAST(depth AS INTEGER) AS depth FROM walk
""")

GROUP_TRADE_EXPOSURE_SQL = _recursive("""
, companies AS (SELECT uid FROM nodes WHERE label = 'company'),
links AS (
  SELECT startnode AS a, endnode AS b FROM edges WHERE relation = 'company_shareholderof_company'
  UNION SELECT endnode, startnode FROM edges WHERE relation = 'company_shareholderof_company'
), cc(uid, comp) USING KEY (uid) AS (
  SELECT uid, uid FROM companies
  UNION
  SELECT l.b, min(c.comp) FROM cc c JOIN links l ON l.a = c.uid
  JOIN recurring.cc r ON r.uid = l.b
  GROUP BY l.b HAVING min(c.comp) < any_value(r.comp)
), trade AS (
  SELECT CASE WHEN relation = 'company_supplierof_company' THEN 'supplier' ELSE 'customer' END AS role,
    startnode, endnode, reportdate, ratio, gs.comp = ge.comp AS inside
  FROM edges JOIN cc gs ON gs.uid = startnode JOIN cc ge ON ge.uid = endnode
  WHERE relation IN ('company_supplierof_company', 'company_customerof_company')
), sums AS (
  SELECT endnode AS uid, role, reportdate, count(*) AS edges, count(*) FILTER (WHERE inside) AS group_edges,
    sum(ratio) AS total_ratio, coalesce(sum(ratio) FILTER (WHERE inside), 0.0) AS group_ratio
  FROM trade GROUP BY endnode, role, reportdate
)
SELECT uid, role, reportdate, edges, group_edges, total_ratio, group_ratio,
  CASE WHEN total_ratio > 0 THEN group_ratio / total_ratio END AS group_share
FROM sums
""")

NETWORK_QUERY_SQL.update({
    "ultimate_controller": ULTIMATE_CONTROLLER_SQL,
    "group_trade_exposure": GROUP_TRADE_EXPOSURE_SQL,
})
