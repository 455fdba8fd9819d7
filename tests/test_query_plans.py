"""Test physical plan properties that only matter at scale."""

import re

from pyspark.sql import DataFrame

from tests.building import (
    create_df,
    create_graph,
    create_links_df,
    numbered,
    collect_sorted,
    write_tables,
)
from theragraph.graph import Graph
from theragraph.operators import traversal
from theragraph.operators.ingest import check_edges
from theragraph.operators.joins import fan_out, lookup
from theragraph.plans import audits, candidates, counts, curation, estimates
from theragraph.plans.profiles import (
    describe_diseases,
    build_first_release_profile_store,
)
from theragraph.sources.tables import SCHEMAS
from theragraph.sources.workspace import materialize_all
from theragraph.vocabulary import TREATMENTS, TRIPLE


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_top_compounds_pushes_down_filters_and_avoids_full_sort(spark, small_dir):
    plan = explain_plan(counts.top_compounds(spark, small_dir))
    assert "StringStartsWith(source,Compound::)" in plan and "In(metaedge" in plan
    assert "ReadSchema: struct<source:string,metaedge:string,target:string>" in plan
    assert (
        "TakeOrderedAndProject" in plan
        and plan.count("Arguments: hashpartitioning") == 2
    )


def test_ranked_candidates_applies_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        explain_plan(candidates.ranked_candidates(spark, small_dir)),
    )


def test_stored_graph_prunes_partitions_by_metaedge_and_label(spark, small_dir):
    plan = explain_plan(
        candidates.build_first_release_rule_store(spark, small_dir)
        .graph()
        .pairs(TREATMENTS)
    )
    assert re.search(r"PartitionFilters: .*metaedge.* IN \(CtD,CpD\)", plan)
    assert re.search(r"PartitionFilters: .*label.* = Disease", plan)


def test_profile_lookup_uses_single_filtered_scan(spark, small_dir):
    plan = explain_plan(
        describe_diseases(
            build_first_release_profile_store(spark, small_dir), ["Disease::1"]
        )
    )
    assert "EqualTo(disease_id,Disease::1)" in plan
    assert "Exchange" not in plan


def test_large_tables_are_never_broadcast(strained_spark, small_dir):
    assert "Broadcast" not in explain_plan(
        candidates.match_regulation_paths(strained_spark, small_dir)
    )


def test_count_opposing_compounds_avoids_join_explosion_on_anatomy_hub(spark):
    size = 100_000
    ids = spark.range(size).selectExpr(
        "concat('d', id) as d", "concat('g', id) as g", "concat('c', id) as c"
    )
    nodes = ids.selectExpr(
        "stack(4, d, 'Disease', g, 'Gene', c, 'Compound', 'hub', 'Anatomy')"
    )
    edges = ids.selectExpr(
        "stack(4, d, 'DlA', 'hub', 'hub', 'AuG', g, c, 'CdG', g, c, 'CtD', d)"
    )
    opposing_counts = candidates.count_opposing_compounds(
        Graph(*materialize_all(nodes.toDF("id", "kind"), edges.toDF(*TRIPLE)))
    )
    assert collect_sorted(
        opposing_counts.groupBy("opposing_compounds", "recovered").count()
    ) == [(size, 1, size)]


def test_large_edge_tables_are_repartitioned_before_deduplication(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        300_000 // spark.sparkContext.defaultParallelism,
    )
    edges = (
        session.range(1000)
        .selectExpr("string(id % 10)", "'GiG'", "string(id % 500)")
        .toDF(*TRIPLE)
    )
    quantiles = estimates.estimate_degree_quantiles(edges)
    assert "REPARTITION_BY_NUM" in explain_plan(quantiles)
    assert collect_sorted(quantiles) == [
        ("GiG", "in", 500, 1, 1, 1, 1),
        ("GiG", "out", 10, 50, 50, 50, 50),
    ]


def test_repair_edges_joins_only_invalid_edges(spark, monkeypatch):
    edges = [("Compound::1", "CbG", f"Gene::{gene}") for gene in range(50)] + [
        ("Gene::0", "cbg", "Compound::1")
    ]
    edge_types = create_df(
        spark, [("CbG", "Compound", "binds", "Gene")], SCHEMAS["edge_types"]
    )
    input_counts = []
    monkeypatch.setattr(
        curation,
        "lookup",
        lambda df, *args: input_counts.append(df.count()) or lookup(df, *args),
    )
    assert collect_sorted(
        curation.repair_edges(create_graph(spark, edges), edge_types)
    ) == [(*edges[-1], *edges[0], True, False)]
    assert set(input_counts) == {1}


def test_induced_links_prunes_unrelated_links_before_fan_out(spark, monkeypatch):
    members = create_links_df(spark, [(vertex // 2, vertex) for vertex in range(40)])
    links = create_links_df(
        spark, [(src, dst) for dst in range(40) for src in range(dst)]
    )
    input_counts = []
    monkeypatch.setattr(
        traversal,
        "fan_out",
        lambda df, *args: input_counts.append(df.count()) or fan_out(df, *args),
    )
    assert collect_sorted(traversal.induced_links(members, links)) == [
        (owner, 2 * owner, 2 * owner + 1) for owner in range(20)
    ]
    assert max(input_counts) < 40


def test_edge_schema_violations_cleans_only_invalid_edges(spark, tmp_path, monkeypatch):
    edges = (
        [("c", "CbG", "g")] * 50 + [("g", "CbG", "c")] * 2 + [("c", "CbG", "unknown")]
    )
    tables = {
        "raw_nodes": numbered([("c", "", "Compound"), ("g", "", "Gene")]),
        "raw_edges": numbered(edges),
    }
    data_dir = write_tables(
        tmp_path, tables | {"edge_types": [("CbG", "Compound", "binds", "Gene")]}
    )
    input_counts, clean_edges = [], Graph.clean_edges
    monkeypatch.setattr(
        Graph,
        "clean_edges",
        lambda graph: input_counts.append(graph.edges.count()) or clean_edges(graph),
    )
    assert collect_sorted(audits.edge_schema_violations(spark, data_dir)) == [
        ("g", "CbG", "c", "reversed")
    ]
    assert input_counts == [3]


def test_check_edges_validates_endpoints_without_sorting(strained_spark):
    graph = create_graph(
        strained_spark, [("a", "GiG", "a"), ("a", "GiG", "b")], [("a", "", "Gene")]
    )
    checked_edges = check_edges(
        *materialize_all(graph.edges.select(*TRIPLE), graph.nodes)
    )
    assert "Sort" not in explain_plan(checked_edges)
    assert collect_sorted(checked_edges) == [
        ("a", "GiG", "a", None),
        ("a", "GiG", "b", "target_missing"),
    ]
