"""Reference SQL (DuckDB dialect) for the graph build's tables.

Each constant states, in plain SQL over the raw input tables
(``disclosure_sheet``, ``graph_nodes``, ``graph_edges`` registered as views),
what one DataFrame job returns. Tests run both and compare the results as
multisets. The SQL is written independently of the DataFrame code; only the
word lists are shared, from ``filingweave.rules``.
"""

from __future__ import annotations

from filingweave.rules import (
    BOARD_TITLES, MANAGER_TITLES, STOCK_CODE_PATTERN, SUPERVISOR_TITLES, KindRules, NameRules,
)
from filingweave.schemas import HOLDER_SLOTS, RANKS, ROLE_COLUMNS, SHEET_SCHEMA, YEARS


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_NR = NameRules()
_KR = KindRules()


def _clean_expr() -> tuple[str, str, str]:
    x = "mc"
    for m in _NR.cut_markers:
        x = f"split_part({x}, {_q(m)}, 1)"
    cut = x
    x = "v"
    for sep in _NR.label_separators:
        x = f"CASE WHEN contains({x}, {_q(sep)}) THEN split_part({x}, {_q(sep)}, 2) ELSE {x} END"
    labelled = x
    x = "v"
    for t in _NR.boilerplate:
        x = f"replace({x}, {_q(t)}, '')"
    return cut, labelled, x


_CUT, _LABELLED, _STRIPPED = _clean_expr()
_SPLIT = "|".join(_NR.splitters)
_STOP = ", ".join(_q(s) for s in _NR.stoplist)

_SHEET_CTE = f"""
current_sheet AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY gpdm ORDER BY exported_at DESC, source_file DESC) AS rn
    FROM disclosure_sheet
    WHERE regexp_matches(gpdm, {_q(STOCK_CODE_PATTERN)})
  ) WHERE rn = 1
),
company_basic_info AS (
  SELECT gpdm, gpjc, gpywjc, ssb, cxzt, gsmc, gssx,
    CASE WHEN clrq = floor(clrq) AND clrq BETWEEN 10000101 AND 99991231
      THEN CAST(try_strptime(CAST(CAST(clrq AS BIGINT) AS VARCHAR), '%Y%m%d') AS DATE) END AS clrq,
    zczb, fddbr, jyfw, zycp, sf, cs, zcdz, bgdz, xydm, hymc, hydm
  FROM current_sheet
),
keydirector_info AS (
  SELECT gpdm, zwdm, unnest(string_split(val, ',')) AS name FROM (
    {" UNION ALL ".join(f"SELECT gpdm, {_q(r)} AS zwdm, {r} AS val FROM current_sheet" for r in ROLE_COLUMNS)}
  ) WHERE val IS NOT NULL
),
shareholder_info AS (
  SELECT gpdm, CAST(pos - 1 AS INTEGER) AS "order", name,
    CASE WHEN pos <= {HOLDER_SLOTS} THEN [{", ".join(f"gdcg{i}" for i in range(1, HOLDER_SLOTS + 1))}][pos] END AS gdcg,
    CASE WHEN pos <= {HOLDER_SLOTS} THEN [{", ".join(f"gdcgbl{i}" for i in range(1, HOLDER_SLOTS + 1))}][pos] END AS gdcgbl
  FROM (
    SELECT *, unnest(string_split(gdmc, ';')) AS name,
      unnest(range(1, len(string_split(gdmc, ';')) + 1)) AS pos
    FROM current_sheet WHERE gdmc IS NOT NULL
  )
),
customer_info AS (
  {" UNION ALL ".join(f"SELECT gpdm, kh{y}_{r} AS mc, {y} AS bgnd, {r} AS \"order\", khbl{y}_{r} AS bl FROM current_sheet WHERE kh{y}_{r} IS NOT NULL" for y in YEARS for r in RANKS)}
),
supplier_info AS (
  {" UNION ALL ".join(f"SELECT gpdm, gys{y}_{r} AS mc, {y} AS bgnd, {r} AS \"order\", gysbl{y}_{r} AS bl FROM current_sheet WHERE gys{y}_{r} IS NOT NULL" for y in YEARS for r in RANKS)}
),
industry_info AS (
  SELECT gpdm,
    split_part(hymc, '-', 1) AS hymc1,
    replace(hydm, '--', '') AS hydm_x,
    CASE WHEN strpos(hymc, '-') > 0 THEN substr(hymc, strpos(hymc, '-') + 1) END AS hymc2
  FROM current_sheet
),
industry_info_final AS (
  SELECT gpdm, hymc1, split_part(hydm_x, '-', 1) AS hydm1, hymc2,
    CASE WHEN strpos(hydm_x, '-') > 0 THEN substr(hydm_x, strpos(hydm_x, '-') + 1) END AS hydm2
  FROM industry_info
),
product_info AS (
  SELECT gpdm, unnest(string_split(zycp, '、')) AS zycp FROM current_sheet WHERE zycp IS NOT NULL
),
trade_raw AS (
  SELECT 'customer' AS role, * FROM customer_info
  UNION ALL SELECT 'supplier' AS role, * FROM supplier_info
),
trade_kept AS (
  SELECT role, gpdm, bgnd, "order", bl, {_CUT} AS v FROM trade_raw
  WHERE mc IS NOT NULL AND mc <> 'null'
    AND regexp_matches(mc, {_q(_NR.letters)})
    AND NOT regexp_full_match(mc, {_q(_NR.masked.replace(chr(92) + "A", "").replace(chr(92) + "z", ""))})
    AND NOT regexp_matches(mc, {_q("^" + _NR.rank_placeholder.replace(chr(92) + "A", ""))})
),
trade_labelled AS (SELECT role, gpdm, bgnd, "order", bl, {_LABELLED} AS v FROM trade_kept),
trade_stripped AS (SELECT role, gpdm, bgnd, "order", bl, {_STRIPPED} AS v FROM trade_labelled),
trade_pieces AS (
  SELECT role, gpdm, bgnd, "order", bl, unnest(regexp_split_to_array(v, {_q(_SPLIT)})) AS piece
  FROM trade_stripped WHERE regexp_matches(v, {_q(_NR.letters)})
),
clean_counterparties AS (
  SELECT role, trim(piece, ' ') AS mc, gpdm, bgnd, "order", bl FROM trade_pieces
  WHERE piece <> '' AND piece <> 'null' AND piece NOT IN ({_STOP}) AND trim(piece, ' ') <> ''
),
shareholder_kind AS (
  SELECT *, (strlen(name) > {_KR.max_person_bytes}
    {"".join(f" OR suffix(name, {_q(s)})" for s in _KR.company_suffixes)}
    {"".join(f" OR contains(name, {_q(w)})" for w in _KR.company_words)}
    OR name IN ({", ".join(_q(n) for n in _KR.company_names)})) AS is_company
  FROM shareholder_info WHERE name IS NOT NULL
),
listed AS (SELECT * FROM company_basic_info WHERE gsmc IS NOT NULL)
"""


def _with(body: str) -> str:
    return "WITH " + _SHEET_CTE.strip() + "\n" + body


COMPANY_BASIC_INFO_SQL = _with("SELECT * FROM company_basic_info")
KEYDIRECTOR_INFO_SQL = _with("SELECT * FROM keydirector_info")
SHAREHOLDER_INFO_SQL = _with("SELECT * FROM shareholder_info")
CUSTOMER_INFO_SQL = _with("SELECT * FROM customer_info")
SUPPLIER_INFO_SQL = _with("SELECT * FROM supplier_info")
INDUSTRY_INFO_SQL = _with("SELECT gpdm, hymc1, hydm1, hymc2, hydm2 FROM industry_info_final")
PRODUCT_INFO_SQL = _with("SELECT * FROM product_info")
CLEAN_COUNTERPARTIES_SQL = _with("SELECT * FROM clean_counterparties")

COUNTERPARTY_KINDS_SQL = _with(f"""
, names AS (
  SELECT mc AS name, 1 AS cp, 0 AS sh FROM clean_counterparties
  UNION ALL SELECT name, 0, 1 FROM shareholder_info WHERE name IS NOT NULL
), seen AS (SELECT name, max(cp) AS cp, max(sh) AS sh FROM names GROUP BY name)
SELECT s.name, CAST(strlen(s.name) AS INTEGER) AS bytes,
  CASE WHEN strlen(s.name) > {_KR.max_person_bytes} THEN 'company' ELSE 'person' END AS as_counterparty,
  CASE WHEN (strlen(s.name) > {_KR.max_person_bytes}
    {"".join(f" OR suffix(s.name, {_q(x)})" for x in _KR.company_suffixes)}
    {"".join(f" OR contains(s.name, {_q(w)})" for w in _KR.company_words)}
    OR s.name IN ({", ".join(_q(n) for n in _KR.company_names)})) THEN 'company' ELSE 'person' END AS as_shareholder,
  CASE WHEN cp = 1 AND sh = 1 THEN 'both' WHEN cp = 1 THEN 'counterparty' ELSE 'shareholder' END AS source
FROM seen s
""")

_COMPANY_CTES = f"""
, listed_nodes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT md5(gsmc) AS uid, gsmc AS name, '是' AS isipo, gpdm AS code,
      CASE WHEN suffix(gpdm, 'SZ') THEN '深交所' WHEN suffix(gpdm, 'SH') THEN '上交所' END AS exchange,
      gssx AS type, clrq AS opendate, jyfw AS scope, zczb AS regcapamount, '人民币' AS regcapcurrency,
      cxzt AS enterprisestatus, sf AS province, cs AS city, zcdz AS regaddress, bgdz AS oaaddress,
      row_number() OVER (PARTITION BY md5(gsmc) ORDER BY gpdm) AS rn
    FROM listed) WHERE rn = 1
), name_only AS (
  SELECT DISTINCT name FROM (
    SELECT mc AS name FROM clean_counterparties WHERE strlen(mc) > {_KR.max_person_bytes}
    UNION ALL SELECT name FROM shareholder_kind WHERE is_company)
), company_nodes AS (
  SELECT * FROM listed_nodes
  UNION ALL
  SELECT md5(name), name, '否', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM name_only WHERE md5(name) NOT IN (SELECT uid FROM listed_nodes)
)
"""
COMPANY_NODES_SQL = _with(_COMPANY_CTES + "SELECT * FROM company_nodes")

PERSON_NODES_SQL = _with(f"""
, cands AS (
  SELECT gpdm, name FROM keydirector_info
  UNION ALL SELECT gpdm, fddbr FROM company_basic_info
  UNION ALL SELECT gpdm, mc FROM clean_counterparties WHERE strlen(mc) <= {_KR.max_person_bytes}
  UNION ALL SELECT min(gpdm), name FROM shareholder_kind WHERE NOT is_company GROUP BY name
)
SELECT DISTINCT md5(gpdm || name) AS uid, name, CAST(NULL AS VARCHAR) AS sex,
  CAST(NULL AS VARCHAR) AS age, CAST(NULL AS VARCHAR) AS resume
FROM cands WHERE name IS NOT NULL
""")

PRODUCT_NODES_SQL = _with("""
SELECT md5(zycp) AS uid, zycp AS name, CAST(NULL AS VARCHAR) AS describe
FROM (SELECT DISTINCT zycp FROM product_info)
""")

INDUSTRY_NODES_SQL = _with("""
SELECT uid, name, code, upper_name, upper_code FROM (
  SELECT md5(hymc2) AS uid, hymc2 AS name, hydm2 AS code, hymc1 AS upper_name, hydm1 AS upper_code,
    row_number() OVER (PARTITION BY hymc2 ORDER BY hydm2 NULLS LAST, hymc1 NULLS LAST,
      hydm1 NULLS LAST) AS rn
  FROM industry_info_final WHERE hymc2 IS NOT NULL) WHERE rn = 1
""")


def _eid(relation: str, *keys: str) -> str:
    parts = ", ".join(f"coalesce(CAST({k} AS VARCHAR), chr(2))" for k in keys)
    return f"md5(concat_ws(chr(1), {_q(relation)}, {parts}))"


def _best(relation: str, inner: str, key: tuple[str, ...], order: str, cols: str) -> str:
    return _with(f"""
SELECT {_eid(relation, *key)} AS uid, {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY {order}) AS rn FROM ({inner})
) WHERE rn = 1
""")


_PAIR = ("startnode", "endnode")
_HOLD_COLS = "startnode, endnode, CAST(NULL AS VARCHAR) AS reportdate, \"order\", amount, ratio"
_TRADE_COLS = "startnode, endnode, reportdate, \"order\", ratio"
_OFFICE_COLS = ("startnode, endnode, CAST(NULL AS VARCHAR) AS startdate, "
                "CAST(NULL AS VARCHAR) AS enddate, title")

PERSON_SHAREHOLDEROF_COMPANY_SQL = _best(
    "person_shareholderof_company",
    "SELECT md5(s.gpdm || s.name) AS startnode, md5(l.gsmc) AS endnode, s.\"order\", "
    "s.gdcg AS amount, s.gdcgbl AS ratio FROM shareholder_kind s JOIN listed l USING (gpdm) "
    "WHERE NOT s.is_company",
    _PAIR, "\"order\"", _HOLD_COLS)

COMPANY_SHAREHOLDEROF_COMPANY_SQL = _best(
    "company_shareholderof_company",
    "SELECT md5(s.name) AS startnode, md5(l.gsmc) AS endnode, s.gpdm, s.\"order\", "
    "s.gdcg AS amount, s.gdcgbl AS ratio FROM shareholder_kind s JOIN listed l USING (gpdm) "
    "WHERE s.is_company",
    _PAIR, "\"order\", gpdm", _HOLD_COLS)


def _person_trade(role: str, relation: str) -> str:
    return _best(
        relation,
        "SELECT md5(c.gpdm || c.mc) AS startnode, md5(l.gsmc) AS endnode, "
        "CAST(c.bgnd AS VARCHAR) AS reportdate, c.\"order\", c.bl AS ratio "
        f"FROM clean_counterparties c JOIN listed l USING (gpdm) WHERE c.role = '{role}' "
        f"AND strlen(c.mc) <= {_KR.max_person_bytes}",
        _PAIR, "reportdate DESC, \"order\", ratio DESC NULLS LAST", _TRADE_COLS)


def _company_trade(role: str, relation: str) -> str:
    return _best(
        relation,
        "SELECT md5(c.mc) AS startnode, md5(l.gsmc) AS endnode, c.gpdm, "
        "CAST(c.bgnd AS VARCHAR) AS reportdate, c.\"order\", c.bl AS ratio "
        f"FROM clean_counterparties c JOIN listed l USING (gpdm) WHERE c.role = '{role}' "
        f"AND strlen(c.mc) > {_KR.max_person_bytes}",
        ("startnode", "endnode", "reportdate"), "\"order\", ratio DESC NULLS LAST, gpdm",
        _TRADE_COLS)


PERSON_SUPPLIEROF_COMPANY_SQL = _person_trade("supplier", "person_supplierof_company")
PERSON_CUSTOMEROF_COMPANY_SQL = _person_trade("customer", "person_customerof_company")
COMPANY_SUPPLIEROF_COMPANY_SQL = _company_trade("supplier", "company_supplierof_company")
COMPANY_CUSTOMEROF_COMPANY_SQL = _company_trade("customer", "company_customerof_company")


def _office(relation: str, titles: tuple[tuple[str, str], ...]) -> str:
    title = " ".join(f"WHEN {_q(c)} THEN {_q(t)}" for c, t in titles)
    rank = " ".join(f"WHEN {_q(c)} THEN {i}" for i, (c, _) in enumerate(titles))
    codes = ", ".join(_q(c) for c, _ in titles)
    return _best(
        relation,
        f"SELECT md5(k.gpdm || k.name) AS startnode, md5(l.gsmc) AS endnode, "
        f"CASE k.zwdm {title} END AS title, CASE k.zwdm {rank} END AS rk "
        f"FROM keydirector_info k JOIN listed l USING (gpdm) WHERE k.zwdm IN ({codes}) "
        "AND k.name IS NOT NULL",
        _PAIR, "rk", _OFFICE_COLS)


PERSON_CHAIRMANOF_COMPANY_SQL = _office("person_chairmanof_company", BOARD_TITLES)
PERSON_EXECUTIVEOF_COMPANY_SQL = _office("person_executiveof_company", SUPERVISOR_TITLES)
PERSON_MANAGEROF_COMPANY_SQL = _office("person_managerof_company", MANAGER_TITLES)


def _plain(relation: str, inner: str) -> str:
    return _with(f"""
SELECT {_eid(relation, *_PAIR)} AS uid, startnode, endnode, CAST(NULL AS VARCHAR) AS reportdate
FROM (SELECT DISTINCT startnode, endnode FROM ({inner}))
""")


PERSON_LEGALOF_COMPANY_SQL = _plain(
    "person_legalof_company",
    "SELECT md5(gpdm || fddbr) AS startnode, md5(gsmc) AS endnode FROM listed "
    "WHERE fddbr IS NOT NULL")
COMPANY_HASPRODUCTOF_PRODUCT_SQL = _plain(
    "company_hasproductof_product",
    "SELECT md5(l.gsmc) AS startnode, md5(p.zycp) AS endnode "
    "FROM product_info p JOIN listed l USING (gpdm)")
COMPANY_HASINDUSTRYOF_INDUSTRY_SQL = _plain(
    "company_hasindustryof_industry",
    "SELECT md5(l.gsmc) AS startnode, md5(i.hymc2) AS endnode "
    "FROM industry_info_final i JOIN listed l USING (gpdm) WHERE i.hymc2 IS NOT NULL")

VALIDATE_SHEET_SQL = f"""
WITH checks AS (
  SELECT gpdm, source_file, count(*) AS copies, max(exported_at) AS exported_at,
    bool_or(gsmc IS NULL OR gsmc = '') AS no_name,
    bool_or(clrq IS NOT NULL AND NOT (clrq = floor(clrq) AND clrq BETWEEN 10000101 AND 99991231
      AND try_strptime(CAST(CAST(clrq AS BIGINT) AS VARCHAR), '%Y%m%d') IS NOT NULL)) AS bad_date,
    bool_or({" OR ".join(f"(khbl{y}_{r} IS NOT NULL AND kh{y}_{r} IS NULL) OR (gysbl{y}_{r} IS NOT NULL AND gys{y}_{r} IS NULL)" for y in YEARS for r in RANKS)}) AS orphan
  FROM disclosure_sheet GROUP BY gpdm, source_file
), flagged AS (
  SELECT *, regexp_matches(gpdm, {_q(STOCK_CODE_PATTERN)}) AS ok,
    EXISTS (SELECT 1 FROM checks c2 WHERE c2.gpdm = c.gpdm AND (c2.exported_at > c.exported_at
      OR (c2.exported_at = c.exported_at AND c2.source_file > c.source_file))) AS superseded
  FROM checks c
)
SELECT gpdm, source_file, exported_at, copies,
  CASE WHEN NOT ok THEN ['footer'] ELSE list_filter([
    CASE WHEN copies > 1 THEN 'repeated' END, CASE WHEN superseded THEN 'superseded' END,
    CASE WHEN no_name THEN 'no_name' END, CASE WHEN bad_date THEN 'bad_date' END,
    CASE WHEN orphan THEN 'orphan_percent' END], lambda x: x IS NOT NULL) END AS reasons
FROM flagged
WHERE NOT ok OR copies > 1 OR superseded OR no_name OR bad_date OR orphan
"""

PRODUCT_HASINDUSTRYOF_INDUSTRY_SQL = _with("""
, votes AS (
  SELECT zycp, hymc2, count(DISTINCT gpdm) AS votes FROM product_info JOIN industry_info_final USING (gpdm)
  WHERE hymc2 IS NOT NULL AND hymc2 <> '-' GROUP BY ALL)
SELECT md5('product_hasindustryof_industry' || chr(1) || md5(zycp)) AS uid, md5(zycp) AS startnode,
  md5(hymc2) AS endnode, CAST(NULL AS VARCHAR) AS reportdate
FROM votes QUALIFY row_number() OVER (PARTITION BY zycp ORDER BY votes DESC, hymc2) = 1
""")

_COMPARED = [(f.name, f.dataType.typeName() == "string") for f in SHEET_SCHEMA
             if f.name not in ("gpdm", "source_file", "exported_at", "received_at")]
SHEET_REVISIONS_SQL = f"""
WITH kept AS (
  SELECT DISTINCT ON (gpdm, source_file) * FROM disclosure_sheet WHERE regexp_matches(gpdm, {_q(STOCK_CODE_PATTERN)})
), pairs AS (
  SELECT gpdm, source_file, exported_at, kept AS new, lag(kept) OVER (PARTITION BY gpdm ORDER BY exported_at, source_file) AS old
  FROM kept)
""" + " UNION ALL ".join(
    f"SELECT gpdm, source_file, exported_at, '{c}' AS column_name, "
    + (f"old.{c} AS old_text, new.{c} AS new_text, NULL::DOUBLE AS old_number, NULL::DOUBLE AS new_number" if is_text
       else f"NULL::VARCHAR, NULL::VARCHAR, old.{c}, new.{c}")
    + f" FROM pairs WHERE old IS NOT NULL AND old.{c} IS DISTINCT FROM new.{c}" for c, is_text in _COMPARED)

QUERY_SQL = {
    "company_basic_info": COMPANY_BASIC_INFO_SQL,
    "keydirector_info": KEYDIRECTOR_INFO_SQL,
    "shareholder_info": SHAREHOLDER_INFO_SQL,
    "customer_info": CUSTOMER_INFO_SQL,
    "supplier_info": SUPPLIER_INFO_SQL,
    "industry_info": INDUSTRY_INFO_SQL,
    "product_info": PRODUCT_INFO_SQL,
    "clean_counterparties": CLEAN_COUNTERPARTIES_SQL,
    "counterparty_kinds": COUNTERPARTY_KINDS_SQL,
    "company_nodes": COMPANY_NODES_SQL,
    "person_nodes": PERSON_NODES_SQL,
    "product_nodes": PRODUCT_NODES_SQL,
    "industry_nodes": INDUSTRY_NODES_SQL,
    "person_shareholderof_company": PERSON_SHAREHOLDEROF_COMPANY_SQL,
    "person_supplierof_company": PERSON_SUPPLIEROF_COMPANY_SQL,
    "person_customerof_company": PERSON_CUSTOMEROF_COMPANY_SQL,
    "person_chairmanof_company": PERSON_CHAIRMANOF_COMPANY_SQL,
    "person_executiveof_company": PERSON_EXECUTIVEOF_COMPANY_SQL,
    "person_managerof_company": PERSON_MANAGEROF_COMPANY_SQL,
    "person_legalof_company": PERSON_LEGALOF_COMPANY_SQL,
    "company_shareholderof_company": COMPANY_SHAREHOLDEROF_COMPANY_SQL,
    "company_supplierof_company": COMPANY_SUPPLIEROF_COMPANY_SQL,
    "company_customerof_company": COMPANY_CUSTOMEROF_COMPANY_SQL,
    "company_hasproductof_product": COMPANY_HASPRODUCTOF_PRODUCT_SQL,
    "company_hasindustryof_industry": COMPANY_HASINDUSTRYOF_INDUSTRY_SQL,
    "validate_sheet": VALIDATE_SHEET_SQL,
    "product_hasindustryof_industry": PRODUCT_HASINDUSTRYOF_INDUSTRY_SQL,
    "sheet_revisions": SHEET_REVISIONS_SQL,
}
