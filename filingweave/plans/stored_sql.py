"""Reference SQL (DuckDB dialect) for the jobs over the stored graph.

Each constant states, over the raw ``graph_nodes`` and ``graph_edges``
tables (and, for the jobs that add a newly built graph, ``disclosure_sheet``),
what one job of ``filingweave.plans.stored`` returns with its default
parameters. The tests run both and compare the results as multisets.
"""

from __future__ import annotations

from filingweave.plans import sql_checks
from filingweave.plans.sql_checks import (
    COMPANY_NODES_SQL, INDUSTRY_NODES_SQL, PERSON_NODES_SQL, PRODUCT_NODES_SQL,
)
from filingweave.plans.stored import HUB

_NODE_PROPS = ("name, isipo, code, exchange, type, opendate, scope, regcapamount, regcapcurrency, "
               "enterprisestatus, province, city, regaddress, oaaddress, upper_name, upper_code")

_STORED = """
WITH nodes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY label, uid ORDER BY loaded_at DESC, load_batch DESC) AS rn
    FROM graph_nodes) WHERE rn = 1
), distinct_edges AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY loaded_at) AS rn FROM graph_edges) WHERE rn = 1
), edges AS (
  SELECT e.* FROM distinct_edges e
  WHERE EXISTS (SELECT 1 FROM nodes n WHERE n.label = split_part(e.relation, '_', 1) AND n.uid = e.startnode)
    AND EXISTS (SELECT 1 FROM nodes n WHERE n.label = split_part(e.relation, '_', 3) AND n.uid = e.endnode)
), hub AS (
  SELECT uid FROM nodes WHERE label = 'company' AND name = '{hub}'
)
"""


def with_stored_graph(body: str, hub: str = HUB) -> str:
    return _STORED.replace("{hub}", hub.replace("'", "''")) + body


def _members(node_filter: str, edge_filter: str) -> str:
    return with_stored_graph(f"""
SELECT label AS name, 'node' AS kind, count(*) AS count FROM nodes WHERE {node_filter} GROUP BY label
UNION ALL
SELECT relation, 'edge', count(*) FROM edges WHERE {edge_filter} GROUP BY relation
""")


ADD_EDGES_SQL = """
WITH nodes AS (SELECT DISTINCT label, uid FROM graph_nodes),
edges AS (SELECT DISTINCT uid, relation, startnode, endnode FROM graph_edges),
flagged AS (
  SELECT e.*,
    EXISTS (SELECT 1 FROM nodes n WHERE n.label = split_part(e.relation, '_', 1) AND n.uid = e.startnode) AS s,
    EXISTS (SELECT 1 FROM nodes n WHERE n.label = split_part(e.relation, '_', 3) AND n.uid = e.endnode) AS t
  FROM edges e)
SELECT uid, relation, startnode, endnode,
  CASE WHEN s AND t THEN 'loaded' WHEN t THEN 'missing_start' WHEN s THEN 'missing_end'
       ELSE 'missing_both' END AS status
FROM flagged
"""

DELETE_NODES_DETACH_SQL = _members(
    "label <> 'product'",
    "split_part(relation, '_', 1) <> 'product' AND split_part(relation, '_', 3) <> 'product'")

DELETE_EDGES_BY_TYPE_SQL = _members("TRUE", "relation <> 'company_hasproductof_product'")

DELETE_NODES_GUARDED_SQL = with_stored_graph("""
, counts AS (
  SELECT count(*) AS nodes,
    count(*) FILTER (WHERE EXISTS (
      SELECT 1 FROM edges e
      WHERE (split_part(e.relation, '_', 1) = 'industry' AND e.startnode = n.uid)
         OR (split_part(e.relation, '_', 3) = 'industry' AND e.endnode = n.uid))) AS attached
  FROM nodes n WHERE label = 'industry')
SELECT 'industry' AS label, nodes, attached, CASE WHEN attached = 0 THEN nodes ELSE 0 END AS deleted
FROM counts
""")

SCAN_NODES_SQL = with_stored_graph("""
SELECT uid, name AS company_name, code AS stock_code FROM nodes WHERE label = 'company'
ORDER BY uid LIMIT 100
""")

TRIPLETS_SQL = with_stored_graph("""
SELECT e.uid, s.uid AS src_uid, s.name AS src_name, s.isipo AS src_isipo, 'shareholderof' AS type,
  t.uid AS dst_uid, t.name AS dst_name, t.code AS dst_code, e."order", e.ratio
FROM edges e
JOIN nodes s ON s.label = 'company' AND s.uid = e.startnode
JOIN nodes t ON t.label = 'company' AND t.uid = e.endnode
WHERE e.relation = 'company_shareholderof_company'
""")

NEIGHBORS_SQL = with_stored_graph("""
SELECT n.uid, n.name, count(*) AS edges
FROM edges e JOIN nodes n ON n.label = 'company' AND n.uid = e.endnode
WHERE e.relation = 'company_customerof_company' AND e.startnode IN (SELECT uid FROM hub)
GROUP BY n.uid, n.name
""")

PATHS_SQL = with_stored_graph("""
SELECT e1.startnode AS start, e2.startnode AS finish,
  [e1.startnode, e1.endnode, e2.startnode] AS nodes, [e1.uid, e2.uid] AS edges, 2 AS length
FROM edges e1 JOIN edges e2 ON e2.endnode = e1.endnode
WHERE e1.relation = 'company_customerof_company' AND e1.startnode IN (SELECT uid FROM hub)
  AND e2.relation = 'company_supplierof_company' AND e2.uid <> e1.uid
""")

SUBGRAPH_SQL = with_stored_graph("""
, x AS (SELECT uid FROM nodes WHERE label = 'company' AND name = '中原重型装备集团有限公司'),
touching AS (
  SELECT * FROM edges
  WHERE (split_part(relation, '_', 1) = 'company' AND startnode IN (SELECT uid FROM x))
     OR (split_part(relation, '_', 3) = 'company' AND endnode IN (SELECT uid FROM x)))
SELECT DISTINCT 'edge' AS kind, relation AS name, uid FROM touching
UNION
SELECT 'node', split_part(relation, '_', 1), startnode FROM touching
UNION
SELECT 'node', split_part(relation, '_', 3), endnode FROM touching
""")

MERGE_NODES_SQL = f"""
SELECT uid, label,
  {", ".join(f"arg_max({p}, {{'t': loaded_at, 'b': load_batch}}) FILTER (WHERE {p} IS NOT NULL) AS {p}"
             for p in _NODE_PROPS.split(", "))},
  count(DISTINCT loaded_at) AS sightings, min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
FROM graph_nodes GROUP BY label, uid
"""

MERGE_EDGES_SQL = """
SELECT first.uid, relation, startnode, endnode, reportdate, first."order", first.amount, first.ratio,
  first.title, first.startdate, first.enddate, first.loaded_at, loads
FROM (
  SELECT relation, startnode, endnode, reportdate,
    arg_min({'uid': uid, 'order': "order", 'amount': amount, 'ratio': ratio, 'title': title,
             'startdate': startdate, 'enddate': enddate, 'loaded_at': loaded_at},
            {'t': loaded_at, 'u': uid}) AS first,
    count(DISTINCT uid) AS loads
  FROM graph_edges GROUP BY relation, startnode, endnode, reportdate)
"""

STORED_QUERY_SQL = {
    "add_edges": ADD_EDGES_SQL,
    "delete_nodes_detach": DELETE_NODES_DETACH_SQL,
    "delete_nodes_guarded": DELETE_NODES_GUARDED_SQL,
    "delete_edges_by_type": DELETE_EDGES_BY_TYPE_SQL,
    "scan_nodes": SCAN_NODES_SQL,
    "triplets": TRIPLETS_SQL,
    "neighbors": NEIGHBORS_SQL,
    "paths": PATHS_SQL,
    "subgraph": SUBGRAPH_SQL,
    "merge_nodes": MERGE_NODES_SQL,
    "merge_edges": MERGE_EDGES_SQL,
}


# Jobs that combine the stored graph with the graph built from the sheet.

def _built_sightings() -> str:
    nulls = ", ".join(f"NULL AS {p}" for p in ("isipo", "code", "exchange", "type"))
    rest = ("CAST(NULL AS DATE) AS opendate, NULL AS scope, CAST(NULL AS DOUBLE) AS regcapamount, "
            "NULL AS regcapcurrency, NULL AS enterprisestatus, NULL AS province, NULL AS city, "
            "NULL AS regaddress, NULL AS oaaddress")
    batch = "CAST(5 AS BIGINT) AS load_batch, TIMESTAMP '2021-01-01 00:00:00' AS loaded_at"
    return f"""
SELECT uid, 'company' AS label, {_NODE_PROPS.replace(", upper_name, upper_code", "")},
  NULL AS upper_name, NULL AS upper_code, {batch} FROM ({COMPANY_NODES_SQL})
UNION ALL
SELECT uid, 'person', name, {nulls}, {rest}, NULL, NULL, {batch} FROM ({PERSON_NODES_SQL})
UNION ALL
SELECT uid, 'product', name, {nulls}, {rest}, NULL, NULL, {batch} FROM ({PRODUCT_NODES_SQL})
UNION ALL
SELECT uid, 'industry', name, NULL, code, NULL, NULL, {rest}, upper_name, upper_code, {batch}
FROM ({INDUSTRY_NODES_SQL})
"""


def _built_links() -> str:
    parts = []
    for relation in ("person_shareholderof_company", "person_supplierof_company",
                     "person_customerof_company", "person_legalof_company",
                     "company_shareholderof_company", "company_supplierof_company",
                     "company_customerof_company", "company_hasproductof_product",
                     "company_hasindustryof_industry"):
        sql = getattr(sql_checks, relation.upper() + "_SQL")
        parts.append(f"SELECT '{relation}' AS relation, startnode, endnode, reportdate FROM ({sql})")
    for relation in ("person_chairmanof_company", "person_executiveof_company",
                     "person_managerof_company"):
        sql = getattr(sql_checks, relation.upper() + "_SQL")
        parts.append(f"SELECT '{relation}' AS relation, startnode, endnode, "
                     f"CAST(NULL AS VARCHAR) AS reportdate FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


def _merged(sightings: str) -> str:
    return f"""
SELECT label, uid,
  {", ".join(f"arg_max({p}, {{'t': loaded_at, 'b': load_batch}}) FILTER (WHERE {p} IS NOT NULL) AS {p}"
             for p in _NODE_PROPS.split(", "))},
  max(loaded_at) AS last_seen
FROM ({sightings}) GROUP BY label, uid
"""


ADD_NODES_SQL = f"""
SELECT * FROM graph_nodes
UNION ALL
SELECT * FROM ({_built_sightings()}) WHERE label = 'company'
"""

MERGE_GRAPH_UPDATE_SQL = _merged(f"SELECT * FROM graph_nodes UNION ALL {_built_sightings()}")

CHANGE_COUNTS_SQL = f"""
WITH before AS ({_merged("SELECT * FROM graph_nodes")}),
after AS ({MERGE_GRAPH_UPDATE_SQL}),
nodes AS (
  SELECT count(*) FILTER (WHERE b.uid IS NULL) AS nodes_created,
         count(*) FILTER (WHERE a.uid IS NULL) AS nodes_deleted,
         sum(CASE WHEN a.uid IS NOT NULL AND b.uid IS NOT NULL THEN
           {" + ".join(f"CAST(a.{p} IS DISTINCT FROM b.{p} AS INTEGER)" for p in _NODE_PROPS.split(", "))}
           ELSE 0 END) AS properties_set
  FROM before b FULL OUTER JOIN after a ON a.label = b.label AND a.uid = b.uid
),
old_links AS (SELECT DISTINCT relation, startnode, endnode, reportdate FROM graph_edges),
new_links AS (SELECT DISTINCT * FROM ({_built_links()})),
links AS (
  SELECT count(*) AS relationships_created FROM new_links n
  WHERE NOT EXISTS (SELECT 1 FROM old_links o WHERE o.relation = n.relation
    AND o.startnode = n.startnode AND o.endnode = n.endnode
    AND o.reportdate IS NOT DISTINCT FROM n.reportdate)
)
SELECT nodes_created, nodes_deleted, CAST(coalesce(properties_set, 0) AS BIGINT) AS properties_set,
  relationships_created, CAST(0 AS BIGINT) AS relationships_deleted
FROM nodes, links
"""

STORED_QUERY_SQL.update({
    "add_nodes": ADD_NODES_SQL,
    "merge_graph_update": MERGE_GRAPH_UPDATE_SQL,
    "change_counts": CHANGE_COUNTS_SQL,
})
