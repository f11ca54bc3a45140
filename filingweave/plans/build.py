"""The graph build as one lazy chain: sheet -> staging -> cleaned -> nodes and edges.

``GraphTables`` builds each DataFrame on first access and keeps it, so a job
that needs one edge table analyses only the plans behind that table, and
jobs that need several share the same DataFrame objects (and, within one
plan, Spark's exchange reuse shares their shuffles).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingweave.plans import cleaning, edges, nodes, staging
from filingweave.plans.sheet import current_sheet
from filingweave.rules import DEFAULT_OPTIONS, BuildOptions

LABELS = ("company", "person", "product", "industry")
RELATIONS = (
    "person_shareholderof_company", "person_supplierof_company", "person_customerof_company",
    "person_chairmanof_company", "person_executiveof_company", "person_managerof_company",
    "person_legalof_company", "company_shareholderof_company", "company_supplierof_company",
    "company_customerof_company", "company_hasproductof_product", "company_hasindustryof_industry",
)


class LazyTables(Mapping[str, DataFrame]):
    """A fixed set of named DataFrames, each built on first access."""

    def __init__(self, names: tuple[str, ...], make: Callable[[str], DataFrame]):
        self._names = names
        self._make = make
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._make(name)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class GraphTables:
    """Staging, cleaned counterparties, four node tables and twelve edge tables."""

    def __init__(self, staged: Mapping[str, DataFrame], options: BuildOptions = DEFAULT_OPTIONS,
                 cleaned: DataFrame | None = None):
        self.staging = staged
        self.options = options
        self._cleaned = cleaned
        self.nodes = LazyTables(LABELS, self._node)
        self.edges = LazyTables(RELATIONS, self._edge)

    @property
    def cleaned(self) -> DataFrame:
        if self._cleaned is None:
            self._cleaned = cleaning.clean_counterparties(
                self.staging["customer_info"], self.staging["supplier_info"], self.options.names)
        return self._cleaned

    def cleaned_role(self, role: str) -> DataFrame:
        return self.cleaned.filter(F.col("role") == role)

    def _node(self, label: str) -> DataFrame:
        s, o = self.staging, self.options
        if label == "company":
            return nodes.company_nodes(s["company_basic_info"], self.cleaned, s["shareholder_info"], o)
        if label == "person":
            return nodes.person_nodes(s["keydirector_info"], s["company_basic_info"], self.cleaned,
                                      s["shareholder_info"], o)
        if label == "product":
            return nodes.product_nodes(s["product_info"])
        return nodes.industry_nodes(s["industry_info"])

    def _edge(self, relation: str) -> DataFrame:
        s, o = self.staging, self.options
        basic = s["company_basic_info"]
        build = getattr(edges, relation)
        if relation.endswith("shareholderof_company"):
            return build(s["shareholder_info"], basic, o)
        if "supplierof" in relation or "customerof" in relation:
            return build(self.cleaned, basic, o)
        if relation == "person_legalof_company":
            return build(basic, o)
        if relation == "company_hasproductof_product":
            return build(s["product_info"], basic, o)
        if relation == "company_hasindustryof_industry":
            return build(s["industry_info"], basic, o)
        return build(s["keydirector_info"], basic, o)


def graph_tables(staged: Mapping[str, DataFrame], options: BuildOptions = DEFAULT_OPTIONS,
                 cleaned: DataFrame | None = None) -> GraphTables:
    """The cleaned, node and edge tables over the seven staging tables.

    ``cleaned`` may pass counterparties that were already cleaned (for
    instance re-read from their written table) instead of cleaning again.
    """
    return GraphTables(staged, options, cleaned)


def graph_from_sheet(sheet: DataFrame, options: BuildOptions = DEFAULT_OPTIONS) -> GraphTables:
    """Whole build from the raw sheet, lazily; nothing runs until an action."""
    current = current_sheet(sheet)
    staged = LazyTables(tuple(staging.STAGING_BUILDERS),
                        lambda name: staging.STAGING_BUILDERS[name](current))
    return GraphTables(staged, options)
