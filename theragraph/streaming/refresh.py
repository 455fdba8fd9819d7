"""Incremental refresh of precomputed profiles and candidates as edges arrive. Nodes come from the seed graph only."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from theragraph.concurrency import run_concurrently
from theragraph.graph import Graph
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.degrees import count_rows
from theragraph.operators.filters import edges_of_type, nodes_of_kind, sign_edges
from theragraph.operators.ingest import filter_well_typed_edges
from theragraph.operators.joins import (
    fan_out,
    hashed,
    semi_join,
    lookup,
    filter_new_rows,
)
from theragraph.operators.nesting import assemble_profiles, profile_entries
from theragraph.operators.traversal import join_opposing
from theragraph.plans.candidates import (
    RULE_RELATIONS,
    count_opposing_and_agreeing_genes,
    build_regulation_layers,
)
from theragraph.sources.folds import aggregate_by_key
from theragraph.sources.profile_store import DISEASE_PROFILE, profile_table
from theragraph.sources.store import Table, Transaction
from theragraph.sources.tables import (
    LOAD_ORDER_TYPE,
    read_first_release,
    with_load_order,
)
from theragraph.sources.workspace import materialize, materialize_all, new_scratch_dir
from theragraph.streaming.job import SeededStreamJob
from theragraph.streaming.replay import Backlog, replay
from theragraph.vocabulary import (
    ANATOMY_REGULATION,
    BODY_SITES,
    COMPOUND,
    COMPOUND_REGULATION,
    DISEASE,
    PAIR,
    TREATMENTS,
    TRIPLE,
    Relation,
)

_RULE_KINDS = sorted(
    {
        kind
        for relation in RULE_RELATIONS
        for kind in (relation.source_kind, relation.target_kind)
    }
)
_MAX_EXPANDED_ROWS_PER_EDGE = 8


class ProfileRefreshJob(SeededStreamJob):
    """Rebuilds only the profiles affected by a micro-batch. `ProfileStore` reads them from the job's tables.

    Each entry is stored with its earliest load order, so late-arriving rows are still ordered correctly.
    """

    ENTITIES = Table("entities", "id string, name string, kind string")
    ENTRIES = Table(
        "entries",
        f"anchor string, list_name string, id string, name string, relation string, ord {LOAD_ORDER_TYPE}",
        fold=aggregate_by_key(
            ["anchor", "list_name", "id", "name", "relation"], ord="min"
        ),
    )
    PROFILES = profile_table(DISEASE_PROFILE)

    def apply_seed(self, graph: Graph, txn: Transaction) -> None:
        entities = txn.replace(self.ENTITIES, graph.entities())
        entries = txn.replace(
            self.ENTRIES,
            profile_entries(entities, with_load_order(graph.edges), DISEASE_PROFILE),
        )
        txn.replace(
            self.PROFILES, assemble_profiles(entities, entries, DISEASE_PROFILE)
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        entities = self.store.read(self.ENTITIES)
        incoming_entries = txn.append(
            self.ENTRIES,
            profile_entries(entities, with_load_order(batch), DISEASE_PROFILE),
        )
        existing_entries = semi_join(
            self.store.read(self.ENTRIES), incoming_entries, ["anchor"]
        )
        affected_entities = semi_join(
            entities, incoming_entries.selectExpr("anchor as id"), ["id"]
        )
        entries = self.ENTRIES.fold(existing_entries.unionByName(incoming_entries))
        txn.append(
            self.PROFILES,
            assemble_profiles(affected_entities, entries, DISEASE_PROFILE),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.PROFILES)


class CandidateRefreshJob(SeededStreamJob):
    """Recomputes opposing gene counts for diseases and compounds affected by new edges, writing only changed counts.

    Edges are append-only, so a pair's maximum count is its current count. A treatment edge permanently withdraws
    its pair, whether it arrives before or after the pair's paths. Seeding assigns each node a numeric surrogate key,
    which the other tables use because it is much cheaper to join and shuffle than a string ID.
    """

    NODES = Table("nodes", "id string, number bigint, kind string", partition_by="kind")
    EDGES = Table(
        "edges",
        "source bigint, target bigint, metaedge string",
        partition_by="metaedge",
    )
    CANDIDATES = Table(
        "candidate_counts",
        "disease_id bigint, compound_id bigint, opposing_genes bigint, withdrawn boolean",
        fold=aggregate_by_key(PAIR, opposing_genes="max", withdrawn="max"),
    )
    COUNT_VERSIONS = dataclasses.replace(CANDIDATES, fold=None)

    def apply_seed(self, graph: Graph, txn: Transaction) -> None:
        node_ids = distinct_rows(
            graph.nodes.filter(col("kind").isin(*_RULE_KINDS)), ["id", "kind"]
        )
        nodes = txn.replace(
            self.NODES, node_ids.withColumn("number", monotonically_increasing_id())
        )
        edges = txn.replace(
            self.EDGES,
            filter_well_typed_edges(graph.edges, nodes, RULE_RELATIONS, "number"),
        )
        self._record(
            _count_opposing_genes(*materialize_all(*_build_rule_tables(edges))),
            edges,
            txn,
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        existing_edges = self.store.read(self.EDGES)
        incoming_edges = filter_well_typed_edges(
            batch, self.store.read(self.NODES), RULE_RELATIONS, "number"
        )
        new_edges = txn.append(
            self.EDGES,
            filter_new_rows(incoming_edges, existing_edges, TRIPLE).hint(
                "rebalance", "metaedge"
            ),
        )
        counts = _count_opposing_genes(
            *_materialize_affected_rule_tables(
                existing_edges.unionByName(new_edges), new_edges
            )
        )
        existing_counts = hashed(self.store.read(self.COUNT_VERSIONS))
        self._record(
            counts.join(existing_counts, counts.columns, "anti"), new_edges, txn
        )

    def result(self) -> DataFrame:
        candidates = self.store.read(self.CANDIDATES).filter("not withdrawn")
        nodes = self.store.read(self.NODES)
        for join_key, kind in zip(PAIR, (DISEASE, COMPOUND), strict=True):
            id_lookup = hashed(
                nodes_of_kind(nodes, kind).withColumnRenamed("number", join_key)
            )
            candidates = (
                lookup(candidates, id_lookup, join_key)
                .withColumn(join_key, col("id"))
                .drop("id")
            )
        return candidates.select(*PAIR, "opposing_genes")

    def _record(
        self, counts: DataFrame, new_edges: DataFrame, txn: Transaction
    ) -> None:
        count_updates = counts.selectExpr(*PAIR, "opposing_genes", "false as withdrawn")
        withdrawals = edges_of_type(new_edges, TREATMENTS.codes).selectExpr(
            "target as disease_id",
            "source as compound_id",
            "0 as opposing_genes",
            "true as withdrawn",
        )
        txn.append(
            self.CANDIDATES,
            self.CANDIDATES.fold(count_updates.unionByName(withdrawals)),
        )


def stream_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored disease profiles from a stream of edges."""
    job = ProfileRefreshJob(spark, new_scratch_dir(spark, "profile-refresh")).seed(
        read_first_release(spark, data_dir)
    )
    return replay(job, Backlog.of_table(spark, data_dir, "edge_updates"))


def stream_candidate_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the precomputed candidates from a stream of edges, withdrawing those that become treatments."""
    job = CandidateRefreshJob(spark, new_scratch_dir(spark, "candidate-refresh")).seed(
        read_first_release(spark, data_dir)
    )
    return replay(job, Backlog.of_table(spark, data_dir, "edge_updates"))


def _count_opposing_genes(
    sites: DataFrame, site_signs: DataFrame, compound_signs: DataFrame
) -> DataFrame:
    """Compute `(disease_id, compound_id, opposing_genes)` from materialized rule tables.

    Diseases are joined directly to their genes if that produces only a few rows per edge. With a higher fan-out,
    such as when many diseases link to one hub site, shared gene layers are used instead, at the cost of extra stages.
    """
    site_degrees = count_rows(sites, ["anatomy_id"], "diseases").join(
        count_rows(site_signs, ["anatomy_id"], "genes"), "anatomy_id"
    )
    if site_degrees.selectExpr(
        f"sum(double(diseases) * genes) > {_MAX_EXPANDED_ROWS_PER_EDGE} * sum(diseases + genes)"
    ).first()[0]:
        gene_counts = count_opposing_and_agreeing_genes(
            *build_regulation_layers(sites, site_signs, compound_signs), compound_signs
        )
        return gene_counts.select(*PAIR, "opposing_genes")

    def deduplicate_and_flag_signs(
        signs: DataFrame, key_column: str, flag_column: str
    ) -> DataFrame:
        sign_ranges = signs.groupBy(key_column, "gene_id").agg(
            F.min("sign").alias("low"), F.max("sign").alias("high")
        )
        return sign_ranges.selectExpr(
            key_column,
            "gene_id",
            f"low < high as {flag_column}",
            "explode(sequence(low, high, 2)) as sign",
        )

    disease_signs = deduplicate_and_flag_signs(
        fan_out(site_signs, sites, "anatomy_id"), "disease_id", "sites_have_both"
    )
    matches = join_opposing(
        disease_signs,
        deduplicate_and_flag_signs(compound_signs, "compound_id", "compound_has_both"),
    )
    # A gene that both sides regulate in both directions matches twice in the join, so count it only once.
    return count_rows(
        matches.filter("sign = 1 or not (sites_have_both and compound_has_both)"),
        PAIR,
        "opposing_genes",
    )


def _materialize_affected_rule_tables(
    edges: DataFrame, new_edges: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the rule tables for the diseases and compounds that may have a path through a new edge."""
    sites, site_signs, compound_signs = _build_rule_tables(edges)
    new_sites, new_site_signs, new_compound_signs = _build_rule_tables(new_edges)

    def filter_by_keys(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
        distinct_keys = materialize(distinct_rows(keys_df, [join_key]))
        return lookup(df, hashed(distinct_keys), join_key, "semi")

    def materialize_disease_tables() -> tuple[DataFrame, DataFrame]:
        affected_site_signs = filter_by_keys(
            site_signs, new_compound_signs, "gene_id"
        ).unionByName(new_site_signs)
        affected_sites = filter_by_keys(
            sites, affected_site_signs, "anatomy_id"
        ).unionByName(new_sites)
        disease_sites = materialize(filter_by_keys(sites, affected_sites, "disease_id"))
        return disease_sites, materialize(
            filter_by_keys(site_signs, disease_sites, "anatomy_id")
        )

    def materialize_compound_table() -> DataFrame:
        affected_site_signs = filter_by_keys(
            site_signs, new_sites, "anatomy_id"
        ).unionByName(new_site_signs)
        affected_compound_signs = filter_by_keys(
            compound_signs, affected_site_signs, "gene_id"
        ).unionByName(new_compound_signs)
        return materialize(
            filter_by_keys(compound_signs, affected_compound_signs, "compound_id")
        )

    disease_tables, compound_table = run_concurrently(
        edges.sparkSession, materialize_disease_tables, materialize_compound_table
    )
    return *disease_tables, compound_table


def _build_rule_tables(edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the same tables as `candidates.build_rule_tables` from already deduplicated and validated edges."""
    sites = (
        edges_of_type(edges, BODY_SITES.codes)
        .select("source", "target")
        .toDF(*BODY_SITES.columns)
    )
    return (
        sites,
        _get_signed_edges(edges, ANATOMY_REGULATION),
        _get_signed_edges(edges, COMPOUND_REGULATION),
    )


def _get_signed_edges(edges: DataFrame, relation: Relation) -> DataFrame:
    return (
        sign_edges(edges, *relation.codes)
        .select("source", "target", "sign")
        .toDF(*relation.columns, "sign")
    )
