"""Ready-made jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder that holds
``disclosure_sheet.parquet``, ``graph_nodes.parquet`` and
``graph_edges.parquet``, and returns the job's result as a DataFrame. Jobs
that write datasets put them under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingweave import schemas
from filingweave.operators.graph import PropertyGraph
from filingweave.plans import (
    aliases, analytics, build, cleaning, dossiers, history, jobs, learning, network, officers, sheet, staging, statistics, stored,
)
from filingweave.plans.edges import product_hasindustryof_industry as industry_of_products
from filingweave.rules import BuildOptions
from filingweave.sources.store import RunStore, new_run_id, shared_dir
from filingweave.sources.tables import (
    read_graph_edges, read_graph_files, read_graph_nodes, read_officer_records, read_sheet, read_workbook_files,
)


def _graph(spark: SparkSession, data_dir: str) -> build.GraphTables:
    """Every table of the graph build, as plans that read only the columns they need of the sheet."""
    return build.graph_from_sheet(read_sheet(spark, data_dir))


def _whole_graph(spark: SparkSession, data_dir: str) -> build.GraphTables:
    """The same for jobs that use every table: the current sheet and the cleaned names are written once."""
    store, run = RunStore(spark, f"{_base(spark)}/graph_inputs"), new_run_id()
    # Private intermediates: written to fresh folders, not committed.
    store.write(sheet.current_sheet(read_sheet(spark, data_dir)), "current_sheet", run)
    staged = staging.staging_tables(store.read("current_sheet", run))
    store.write(build.graph_tables(staged).cleaned, "cleaned", run)
    return build.graph_tables(staged, cleaned=store.read("cleaned", run))


def _staged(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    current = sheet.current_sheet(read_sheet(spark, data_dir))
    return staging.STAGING_BUILDERS[name](current)


# Staging tables ------------------------------------------------------------

def company_basic_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed company of the current sheet, founding date parsed."""
    return _staged(spark, data_dir, "company_basic_info")


def keydirector_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company, officer role and named person."""
    return _staged(spark, data_dir, "keydirector_info")


def shareholder_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten holders paired with shares and percent by position."""
    return _staged(spark, data_dir, "shareholder_info")


def customer_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five customers per company and report year."""
    return _staged(spark, data_dir, "customer_info")


def supplier_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five suppliers per company and report year."""
    return _staged(spark, data_dir, "supplier_info")


def industry_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-level industry name and code per company."""
    return _staged(spark, data_dir, "industry_info")


def product_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company and named main product."""
    return _staged(spark, data_dir, "product_info")


# Cleaning and kinds --------------------------------------------------------

def clean_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customer and supplier entity names with role, rank and percent.

    Writes the cleaned supplier and customer tables and returns both, read back.
    """
    g = _graph(spark, data_dir)
    out = jobs.write_tables({"cleaned_supplier": g.cleaned_role("supplier"),
                             "cleaned_customer": g.cleaned_role("customer")},
                            RunStore(spark, f"{_base(spark)}/cleaned"))
    return out["cleaned_customer"].unionByName(out["cleaned_supplier"])


def counterparty_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned counterparty and shareholder name under both kind rules."""
    g = _graph(spark, data_dir)
    return cleaning.counterparty_kinds(g.cleaned, g.staging["shareholder_info"])


# Node tables ---------------------------------------------------------------

def company_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed and name-only company nodes."""
    return _graph(spark, data_dir).nodes["company"]


def person_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person nodes scoped to a listed company."""
    return _graph(spark, data_dir).nodes["person"]


def product_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One node per distinct product name."""
    return _graph(spark, data_dir).nodes["product"]


def industry_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One node per child industry."""
    return _graph(spark, data_dir).nodes["industry"]


# Edge tables ---------------------------------------------------------------

def _edge(spark: SparkSession, data_dir: str, relation: str) -> DataFrame:
    return _graph(spark, data_dir).edges[relation]


def person_shareholderof_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person holders to the companies they hold."""
    return _edge(spark, data_dir, "person_shareholderof_company")


def person_supplierof_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person suppliers to the companies that disclose them, across years."""
    return _edge(spark, data_dir, "person_supplierof_company")


def person_customerof_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person customers to the companies that disclose them, across years."""
    return _edge(spark, data_dir, "person_customerof_company")


def person_chairmanof_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board members to their companies, titled by role."""
    return _edge(spark, data_dir, "person_chairmanof_company")


def person_executiveof_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supervisors to their companies."""
    return _edge(spark, data_dir, "person_executiveof_company")


def person_managerof_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers and board secretaries to their companies, titled by role."""
    return _edge(spark, data_dir, "person_managerof_company")


def person_legalof_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal representatives to their companies."""
    return _edge(spark, data_dir, "person_legalof_company")


def company_shareholderof_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company holders to the companies they hold, loops included."""
    return _edge(spark, data_dir, "company_shareholderof_company")


def company_supplierof_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company suppliers per report year."""
    return _edge(spark, data_dir, "company_supplierof_company")


def company_customerof_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company customers per report year."""
    return _edge(spark, data_dir, "company_customerof_company")


def company_hasproductof_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed companies to their main products."""
    return _edge(spark, data_dir, "company_hasproductof_product")


def company_hasindustryof_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed companies to their child industry."""
    return _edge(spark, data_dir, "company_hasindustryof_industry")


def product_hasindustryof_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to the child industry most common among the companies that name them."""
    current = sheet.current_sheet(read_sheet(spark, data_dir).select("gpdm", "zycp", "hymc", "hydm", "exported_at", "source_file"))
    return industry_of_products(staging.product_info(current), staging.industry_info(current))


# Sheet checks --------------------------------------------------------------

def sheet_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a later export changed about a listed company, old and new."""
    return sheet.sheet_revisions(read_sheet(spark, data_dir))


def validate_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sheet rows that break an export rule, with their reasons.

    Writes the quarantine list, and beside it the current rows that break no
    rule, ready for staging. Returns the list read back.
    """
    return jobs.check_sheet(read_sheet(spark, data_dir), RunStore(spark, f"{_base(spark)}/quarantine"))["quarantine"]


# Stored graph ----------------------------------------------------------------

def _graph_versions(spark: SparkSession) -> RunStore:
    return RunStore(spark, f"{_base(spark)}/stored_graph")


def _stored(spark: SparkSession, data_dir: str) -> PropertyGraph:
    return PropertyGraph.from_stored(read_graph_nodes(spark, data_dir), read_graph_edges(spark, data_dir))


def add_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored node sightings plus the built company nodes as load 5."""
    return stored.add_nodes(read_graph_nodes(spark, data_dir), _graph(spark, data_dir))


def add_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored edge with loaded or missing-endpoint status.

    Loaded edges and rejected rows are written side by side, by status.
    """
    checked = stored.add_edges(read_graph_nodes(spark, data_dir), read_graph_edges(spark, data_dir))
    out = jobs.write_checked_edges(checked, RunStore(spark, f"{_base(spark)}/edge_loads"))
    return out.select("uid", "relation", "startnode", "endnode", "status")


def delete_nodes_detach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members left after removing product nodes and their edges; the reduced graph is written."""
    reduced = _stored(spark, data_dir).delete_nodes("product", detach=True)
    return jobs.write_graph(reduced, _graph_versions(spark)).counts()


def delete_nodes_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded delete report for industry nodes.

    When no industry node has an edge the reduced graph is written;
    otherwise an error is logged, nothing is written and the report shows
    ``deleted = 0``.
    """
    return jobs.delete_unattached(_stored(spark, data_dir), "industry", _graph_versions(spark))


def delete_edges_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members left after removing all product edges; the reduced graph is written."""
    reduced = _stored(spark, data_dir).delete_edges("company_hasproductof_product")
    return jobs.write_graph(reduced, _graph_versions(spark)).counts()


def scan_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 100 company nodes by uid, renamed for clients."""
    return stored.scan_nodes(_stored(spark, data_dir))


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company shareholding edges with both endpoints' properties."""
    return stored.triplets(_stored(spark, data_dir))


def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the hub company group, sorted by name."""
    return stored.neighbors(_stored(spark, data_dir))


def paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-then-fellow-supplier paths from the hub company group."""
    return stored.paths(_stored(spark, data_dir))


def subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes and edges around one company."""
    return stored.subgraph(read_graph_nodes(spark, data_dir), read_graph_edges(spark, data_dir))


def merge_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node sightings merged into one node each."""
    return stored.merge_nodes(read_graph_nodes(spark, data_dir))


def merge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges loaded more than once merged into one per link."""
    return stored.merge_edges(read_graph_edges(spark, data_dir))


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged nodes as JSON records without null properties."""
    return stored.export_records(stored.merge_nodes(read_graph_nodes(spark, data_dir)))


def _updated_graph(spark: SparkSession, data_dir: str, folder: str) -> dict[str, DataFrame]:
    """Stored ``nodes`` and ``edges`` upserted with the built graph, written to ``folder`` as one committed run."""
    tables = _whole_graph(spark, data_dir)
    return jobs.write_tables({"nodes": stored.updated_nodes(read_graph_nodes(spark, data_dir), tables),
                              "edges": stored.updated_edges(read_graph_edges(spark, data_dir), tables)},
                             RunStore(spark, f"{_base(spark)}/{folder}"))


def merge_graph_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored nodes upserted with the graph built from the sheet.

    The merged nodes and edges are written as one committed run.
    """
    return _updated_graph(spark, data_dir, "merged_graph")["nodes"]


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What upserting the built graph changes in the stored graph, which stays as it is."""
    after = _updated_graph(spark, data_dir, "graph_preview")
    return stored.change_counts(stored.merge_nodes(read_graph_nodes(spark, data_dir)), after["nodes"],
                                stored.merge_edges(read_graph_edges(spark, data_dir)), after["edges"])


def graph_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored node's properties through time, one row per period; the history is written.

    ``plans.history.graph_at`` restores the whole graph of any moment from it.
    """
    written = jobs.write_tables({"node_history": history.node_history(read_graph_nodes(spark, data_dir))},
                                RunStore(spark, f"{_base(spark)}/graph_history"))
    return written["node_history"]


# Analyses --------------------------------------------------------------------

def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1 and top-5 percent of customers and suppliers per company and year."""
    g = _graph(spark, data_dir)
    return analytics.supplier_concentration(g.staging["customer_info"], g.staging["supplier_info"])


def counterparty_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed companies reached by each counterparty company per role and year."""
    return analytics.counterparty_reach(_graph(spark, data_dir))


def cross_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual and self shareholdings."""
    return analytics.cross_holdings(_graph(spark, data_dir))


def two_way_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparties that are both supplier and customer in one year."""
    return analytics.two_way_trade(_graph(spark, data_dir))


def listed_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade links between two listed companies."""
    return analytics.listed_counterparties(_graph(spark, data_dir))


# Whole jobs that write -------------------------------------------------------

def _base(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/filingweave"


def _staged_run(spark: SparkSession, data_dir: str) -> tuple[RunStore, str]:
    stage_store, _, _ = jobs.stores(spark, _base(spark))
    run = new_run_id()
    jobs.stage_disclosures(read_sheet(spark, data_dir), stage_store, run)
    return stage_store, run


def _built_run(spark: SparkSession, data_dir: str) -> tuple[RunStore, str]:
    stage_store, run = _staged_run(spark, data_dir)
    _, table_store, _ = jobs.stores(spark, _base(spark))
    build_run = new_run_id()
    jobs.build_graph_tables(jobs.staged_tables(stage_store, run), table_store, run_id=build_run)
    return table_store, build_run


def stage_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven staging tables from the sheet; rows written per table."""
    stage_store, _, _ = jobs.stores(spark, _base(spark))
    return jobs.stage_disclosures(read_sheet(spark, data_dir), stage_store)


def import_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a table of exported workbooks; the state of each file and what it gave."""
    return jobs.import_workbooks(read_workbook_files(spark, data_dir), RunStore(spark, f"{_base(spark)}/workbooks"))


def kind_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that become companies once customers and suppliers are judged like shareholders.

    Writes the node and edge tables built from the workbooks under that rule.
    """
    store, run = RunStore(spark, f"{_base(spark)}/workbooks"), new_run_id()
    jobs.import_workbooks(read_workbook_files(spark, data_dir), store, run)
    tables, built = RunStore(spark, f"{_base(spark)}/tables_by_holder_rule"), new_run_id()
    jobs.build_graph_tables(jobs.staged_tables(store, run), tables, BuildOptions(partners_as_holders=True), built)
    cleaned = tables.read("cleaned_customer", built).unionByName(tables.read("cleaned_supplier", built))
    return cleaning.kind_changes(cleaned)


def load_graph_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table of delimited node and edge files as a graph; its nodes and edges with all their properties."""
    return jobs.load_graph_files(read_graph_files(spark, data_dir), RunStore(spark, f"{_base(spark)}/file_graph"))


def merge_company_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company node and the one that stands for all spellings of its name; the merged tables are written."""
    return jobs.merge_aliases(_whole_graph(spark, data_dir), RunStore(spark, f"{_base(spark)}/merged_companies"))


def misspelt_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names that differ from another one in a single character."""
    companies = _graph(spark, data_dir).nodes["company"].select("uid", "name", "isipo", "code")
    written = jobs.write_tables({"company_names": companies}, RunStore(spark, f"{_base(spark)}/name_checks"))
    return aliases.misspelt_names(written["company_names"])


def build_graph_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sheet, then write cleaned, node and edge tables; rows per table."""
    stage_store, run = _staged_run(spark, data_dir)
    _, table_store, _ = jobs.stores(spark, _base(spark))
    return jobs.build_graph_tables(jobs.staged_tables(stage_store, run), table_store)


def load_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph tables and load them as a fresh graph; loaded and rejected counts."""
    table_store, build_run = _built_run(spark, data_dir)
    _, _, graph_store = jobs.stores(spark, _base(spark))
    nodes, edges = jobs.graph_table_frames(table_store, build_run)
    return jobs.load_graph(nodes, edges, graph_store)


def company_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the graph afresh and gather what it knows about each listed company."""
    table_store, build_run = _built_run(spark, data_dir)
    _, _, graph_store = jobs.stores(spark, _base(spark))
    load_run = new_run_id()
    jobs.load_graph(*jobs.graph_table_frames(table_store, build_run), graph_store, load_run)
    return dossiers.company_dossiers(jobs.loaded_graph(graph_store, load_run))


def refresh_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run from the sheet to a loaded graph."""
    return jobs.refresh_graph(spark, read_sheet(spark, data_dir), _base(spark))


def export_graph_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sixteen node and edge tables as TSV folders and check the read-back."""
    table_store, build_run = _built_run(spark, data_dir)
    nodes, edges = jobs.graph_table_frames(table_store, build_run)
    tsv_store = RunStore(spark, f"{_base(spark)}/tsv")
    layouts = {**schemas.NODE_SCHEMAS, **schemas.EDGE_SCHEMAS}
    return jobs.export_graph_tsv({**nodes, **edges}, layouts, tsv_store)


# Network analyses of the stored graph -----------------------------------------

def corporate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of companies linked by shareholdings."""
    return network.corporate_groups(_stored(spark, data_dir))


def ultimate_controller(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holder at the top of each company's chain of largest shareholders."""
    return network.ultimate_controller(_stored(spark, data_dir))


def trade_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of companies in the trade network."""
    return network.trade_pagerank(_stored(spark, data_dir))


def hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest links from the hub company to every company it reaches."""
    return network.hops_from(_stored(spark, data_dir), stored.HUB)


def circular_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of companies that hold shares in each other."""
    return network.circular_holdings(_stored(spark, data_dir))


def beneficial_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who ultimately has 5 percent or more of each company, over all chains of holdings."""
    return network.beneficial_owners(_stored(spark, data_dir))


def approx_companies_within_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many companies each company reaches over at most three links."""
    return network.companies_within(_stored(spark, data_dir))


def failure_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that fail after the hub company group, round by round."""
    return network.failure_cascade(read_graph_edges(spark, data_dir), "华夏能源网络集团有限公司")


# Summaries ---------------------------------------------------------------------

def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct counterparty names per role and report year."""
    return statistics.approx_distinct_counterparties(_graph(spark, data_dir).cleaned)


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and upper percentiles of disclosed percents."""
    g = _graph(spark, data_dir)
    return statistics.approx_ratio_quantiles(g.staging["customer_info"], g.staging["supplier_info"])


def approx_heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparty names that fill at least 1% of their role's cleaned rows."""
    return statistics.heavy_counterparties(_graph(spark, data_dir).cleaned)


def similar_supply_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of listed companies with largely overlapping company suppliers."""
    return statistics.similar_supply_bases(_graph(spark, data_dir).edges["company_supplierof_company"])


# Learned classifiers -------------------------------------------------------------

def learn_entity_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person or company for held-out node names and every cleaned counterparty name."""
    return learning.learn_entity_kind(read_graph_nodes(spark, data_dir), _graph(spark, data_dir).cleaned)


def infer_missing_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level industry predicted for held-out and industry-less companies."""
    return learning.infer_missing_industry(sheet.current_sheet(read_sheet(spark, data_dir)))


def interlocking_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officer names serving at two or more listed companies, with their roles at each."""
    return analytics.interlocking_officers(_graph(spark, data_dir).staging["keydirector_info"])


def supplier_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparties that appear, disappear or change rank between consecutive report years."""
    return analytics.counterparty_churn(_graph(spark, data_dir).cleaned)


def group_trade_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each company's disclosed trade inside its own shareholding group."""
    return network.group_trade_exposure(_stored(spark, data_dir))


def shareholder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1, top-3 and top-10 holdings and the Herfindahl index per listed company."""
    return analytics.shareholder_concentration(_staged(spark, data_dir, "shareholder_info"))


def holder_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of listed companies sharing two or more company holders of 5% or more."""
    return statistics.shared_holder_pairs(_graph(spark, data_dir).edges["company_shareholderof_company"])


# Officers ------------------------------------------------------------------------

def officer_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers in office at each year's end per listed company, and those who joined and left."""
    return officers.officer_turnover(read_officer_records(spark, data_dir))


def date_officer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored officer edges with start and end dates from the announced terms."""
    return officers.dated_officer_edges(read_graph_edges(spark, data_dir), read_officer_records(spark, data_dir))


def person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person nodes with sex, age and resume from the officer announcements."""
    return officers.person_profiles(person_nodes(spark, data_dir), read_officer_records(spark, data_dir))
