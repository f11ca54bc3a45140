"""Reference SQL (DuckDB dialect) for the summaries the whole jobs of
``filingweave.plans.jobs`` return: rows written per table, and edges loaded
or rejected per relation.
"""

from __future__ import annotations

from filingweave.plans import sql_checks
from filingweave.plans.build import LABELS, RELATIONS
from filingweave.plans.staging import STAGING_BUILDERS


def _sql(name: str) -> str:
    return getattr(sql_checks, name.upper() + "_SQL")


def _count(name: str, sql: str, where: str = "TRUE") -> str:
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) WHERE {where}"


STAGE_DISCLOSURES_SQL = "\nUNION ALL\n".join(_count(name, _sql(name)) for name in STAGING_BUILDERS)

BUILD_GRAPH_TABLES_SQL = "\nUNION ALL\n".join(
    [_count("cleaned_supplier", sql_checks.CLEAN_COUNTERPARTIES_SQL, "role = 'supplier'"),
     _count("cleaned_customer", sql_checks.CLEAN_COUNTERPARTIES_SQL, "role = 'customer'")]
    + [_count(label, _sql(f"{label}_nodes")) for label in LABELS]
    + [_count(relation, _sql(relation)) for relation in RELATIONS])

_NODES = "\nUNION ALL\n".join(f"SELECT '{label}' AS label, uid FROM ({_sql(f'{label}_nodes')})"
                              for label in LABELS)
_EDGES = "\nUNION ALL\n".join(f"SELECT '{rel}' AS relation, startnode, endnode FROM ({_sql(rel)})"
                              for rel in RELATIONS)

LOAD_GRAPH_SQL = f"""
WITH nodes AS ({_NODES}), edges AS ({_EDGES}),
checked AS (
  SELECT e.relation,
    EXISTS (SELECT 1 FROM nodes n WHERE n.label = split_part(e.relation, '_', 1) AND n.uid = e.startnode)
    AND EXISTS (SELECT 1 FROM nodes n WHERE n.label = split_part(e.relation, '_', 3) AND n.uid = e.endnode)
      AS ok
  FROM edges e)
SELECT label AS name, 'node' AS kind, CAST(count(*) AS BIGINT) AS loaded, CAST(0 AS BIGINT) AS rejected
FROM nodes GROUP BY label
UNION ALL
SELECT relation, 'edge', CAST(count(*) FILTER (WHERE ok) AS BIGINT),
  CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT)
FROM checked GROUP BY relation
"""

EXPORT_GRAPH_TSV_SQL = "\nUNION ALL\n".join(
    f"SELECT table_name, row_count, TRUE AS same FROM ({_count(name, _sql(sql_name))})"
    for name, sql_name in [(label, f"{label}_nodes") for label in LABELS] + [(r, r) for r in RELATIONS])

JOB_QUERY_SQL = {
    "stage_disclosures": STAGE_DISCLOSURES_SQL,
    "build_graph_tables": BUILD_GRAPH_TABLES_SQL,
    "load_graph": LOAD_GRAPH_SQL,
    "refresh_graph": LOAD_GRAPH_SQL,
    "export_graph_tsv": EXPORT_GRAPH_TSV_SQL,
}
