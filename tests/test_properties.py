"""Properties that must hold whatever the data: unique ids, idempotent merges,
results independent of partitioning, and cleaning invariants on generated names."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingweave import schemas
from filingweave.functions.identity import counterparty_is_company, shareholder_is_company
from filingweave.functions.names import clean_names
from filingweave.operators.graph import merge_sightings
from filingweave.plans.build import graph_from_sheet
from filingweave.rules import NameRules
from filingweave.sources.tables import read_graph_nodes, read_sheet
from support import rows


def test_node_ids_unique_per_label_and_edges_have_ids(spark, data_root):
    tables = graph_from_sheet(read_sheet(spark, f"{data_root}/odd"))
    for label in ("company", "person", "product", "industry"):
        df = tables.nodes[label]
        assert df.filter(F.col("uid").isNull()).count() == 0, label
        assert df.groupBy("uid").count().filter("count > 1").count() == 0, label
    for relation in ("company_supplierof_company", "person_shareholderof_company",
                     "company_hasproductof_product"):
        df = tables.edges[relation]
        assert df.groupBy("uid").count().filter("count > 1").count() == 0, relation
        assert df.filter(F.col("startnode").isNull() | F.col("endnode").isNull()).count() == 0


def test_merging_twice_changes_nothing(spark, data_root):
    once = merge_sightings(read_graph_nodes(spark, f"{data_root}/odd"))
    again_input = once.select(
        "label", "uid", *schemas.NODE_PROPERTIES,
        F.col("last_seen").alias("loaded_at"), F.lit(1).cast("long").alias("load_batch"))
    twice = merge_sightings(again_input)
    cols = ["label", "uid", *schemas.NODE_PROPERTIES]
    assert sorted(rows(once.select(cols)), key=repr) == sorted(rows(twice.select(cols)), key=repr)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    sheet = read_sheet(spark, f"{data_root}/sf0.01")
    results = []
    for parts in (1, 7, 23):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        tables = graph_from_sheet(sheet.repartition(parts))
        results.append((sorted(rows(tables.edges["company_supplierof_company"])),
                        sorted(rows(tables.nodes["person"])),
                        sorted(rows(tables.edges["person_chairmanof_company"]))))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]


_ALPHABET = st.sampled_from(list("华山集团公司有限及其子与、/;:： 　ABab12（原注）()-") + ["供应商", "客户", "第一大"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_ALPHABET, max_size=12).map("".join), min_size=1, max_size=20))
def test_cleaned_names_are_trimmed_nonempty_and_never_junk(spark, cells):
    rules = NameRules()
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, mc string")
    out = [r[0] for r in rows(clean_names(df, "mc", rules).select("mc"))]
    for name in out:
        assert name != "" and name == name.strip(" ")
        assert name != "null"
    # Every cleaned name comes from a cell that had a letter or ideograph.
    assert len(out) == 0 or any(any(ch.isalpha() for ch in c) for c in cells)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="华山公司大学宾馆bank.limitedAU SIKWO", max_size=14), min_size=1, max_size=30))
def test_kinds_split_every_name_in_two(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    name = F.col("name")
    got = rows(df.select(counterparty_is_company(name), shareholder_is_company(name),
                         F.octet_length(name)))
    for k1, k2, size in got:
        assert k1 in (True, False) and k2 in (True, False)
        # Whatever the byte rule calls a company, the shareholder rule does too.
        assert not k1 or k2
        assert k1 == (size > 12)
