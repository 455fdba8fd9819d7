"""Drug repurposing based on the opposing-regulation rule.

A compound *opposes* a disease on a gene if a body site of the disease and the compound regulate that gene in
opposite directions. It is a *candidate* if it opposes the disease on at least one gene and does not already
treat or palliate it.

Paths far outnumber pairs, so rows are deduplicated between the two joins. When only pairs are needed, each body
site's compounds are computed once and reused for all its diseases. When counting genes, hub sites are aggregated
once, and each disease adds only the contribution of its small sites. Names are joined last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit, struct

from theragraph.functions import layouts
from theragraph.graph import Graph
from theragraph.operators.dedup import distinct_rows, compute_net_signs
from theragraph.operators.degrees import count_rows
from theragraph.operators.joins import fan_out, hub_threshold, semi_join, lookup
from theragraph.operators.lookups import LookupKeys, attach_names, lookup_by_id
from theragraph.operators.overlap import (
    join_common_items,
    find_identical_sets,
    split_unions_into_layers,
)
from theragraph.operators.ranking import sort_by_name, top_k_per_group
from theragraph.operators.traversal import (
    Hop,
    exclude_linked,
    flag_linked,
    join_opposing,
    match_path,
)
from theragraph.sources.candidate_store import CandidateStore
from theragraph.sources.folds import keep_latest
from theragraph.sources.graph_store import GraphStore
from theragraph.sources.store import Store, Table
from theragraph.sources.tables import read_first_release, read_latest_release
from theragraph.sources.workspace import materialize, materialize_all, new_scratch_dir
from theragraph.vocabulary import (
    ANATOMY_REGULATION,
    BODY_SITES,
    COMPOUND,
    COMPOUND_REGULATION,
    DISEASE,
    PAIR,
    TREATMENTS,
)

RULE_RELATIONS = (BODY_SITES, ANATOMY_REGULATION, COMPOUND_REGULATION, TREATMENTS)

# Static text for candidate listings.
LISTING_TITLE = "Candidate compounds (not already treating/palliating):"
NO_CANDIDATES = "No new candidate compounds found."

CANDIDATE_PAIRS = Table(
    "candidate_pairs",
    "disease_id string, compound_id string, status string",
    fold=keep_latest(PAIR),
)

_SIGNED_GENE_COLUMNS = ("gene_id", "sign")


def find_opposing_regulation(graph: Graph) -> DataFrame:
    """Return one row per disease, opposing compound, gene and body site sign."""
    sites, site_signs, compound_signs = build_rule_tables(graph)
    opposed_signs = semi_join(
        site_signs, _negate_signs(compound_signs), _SIGNED_GENE_COLUMNS
    )
    disease_signs = distinct_rows(
        fan_out(sites, opposed_signs, "anatomy_id"),
        ["disease_id", *_SIGNED_GENE_COLUMNS],
    )
    return join_opposing(disease_signs, compound_signs)


def build_rule_tables(
    graph: Graph, disease_ids: LookupKeys = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the given diseases' `(disease_id, anatomy_id)`, their sites' signed genes and all compounds' signed genes."""
    sites = materialize(
        lookup_by_id(graph.pairs(BODY_SITES), "disease_id", disease_ids)
    )
    site_signs = semi_join(graph.signed_pairs(ANATOMY_REGULATION), sites, "anatomy_id")
    return sites, site_signs, graph.signed_pairs(COMPOUND_REGULATION)


def find_opposing_pairs(
    sites: DataFrame, site_signs: DataFrame, compound_signs: DataFrame
) -> DataFrame:
    """Return distinct opposing `(disease_id, compound_id)` pairs, given tables like those from `build_rule_tables`."""
    site_compounds = distinct_rows(
        join_opposing(site_signs, compound_signs), ["anatomy_id", "compound_id"]
    )
    return distinct_rows(fan_out(site_compounds, sites, "anatomy_id"), PAIR)


def candidate_pairs(graph: Graph, disease_ids: LookupKeys = None) -> DataFrame:
    """Return the distinct `(disease_id, compound_id)` pairs that satisfy the candidate rule."""
    return exclude_linked(
        find_opposing_pairs(*build_rule_tables(graph, disease_ids)),
        graph.edges,
        TREATMENTS,
    )


def filter_opposing_pairs(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Filter distinct `(disease_id, compound_id)` pairs to the opposing ones, without generating any other pairs."""
    sites, site_signs, compound_signs = build_rule_tables(
        graph, pairs.select("disease_id")
    )
    pair_sites, *sign_tables = materialize_all(
        fan_out(pairs, sites, "disease_id"), site_signs, _negate_signs(compound_signs)
    )
    join_keys = ["anatomy_id", "compound_id"]
    matched = distinct_rows(
        join_common_items(
            distinct_rows(pair_sites, join_keys), *sign_tables, _SIGNED_GENE_COLUMNS
        ),
        join_keys,
    )
    return distinct_rows(lookup(pair_sites, matched, join_keys, "semi"), PAIR)


def count_opposing_compounds(graph: Graph, disease_ids: LookupKeys = None) -> DataFrame:
    """Count each opposed disease's `opposing_compounds` and the known drugs `recovered` among them.

    Pairs are not enumerated, so this stays cheap when many diseases share a body site that most compounds oppose.
    Similarly, hub genes are joined to their compounds once for all sites that regulate the same set of hubs.
    """
    sites, site_signs, compound_signs = build_rule_tables(graph, disease_ids)
    site_signs, compound_signs = materialize_all(site_signs, compound_signs)
    compound_counts = count_rows(
        _negate_signs(compound_signs), _SIGNED_GENE_COLUMNS, "compounds"
    )
    hubs = compound_counts.filter(
        col("compounds") > hub_threshold(sites.sparkSession)
    ).drop("compounds")
    hub_signs = materialize(lookup(site_signs, hubs, _SIGNED_GENE_COLUMNS, "semi"))
    canonical_sites = materialize(
        find_identical_sets(
            hub_signs.select("anatomy_id", struct(*_SIGNED_GENE_COLUMNS))
        )
    )

    non_hub_signs = lookup(site_signs, hubs, _SIGNED_GENE_COLUMNS, "anti").withColumn(
        "set_id", expr("concat('a', anatomy_id)")
    )
    hub_sets = canonical_sites.selectExpr(
        "owner as anatomy_id",
        "concat('h', original) as set_id",
        "owner = original as leads",
    )
    set_signs = non_hub_signs.unionByName(
        lookup(hub_signs, hub_sets.filter("leads").drop("leads"), "anatomy_id")
    )
    non_hub_sets = sites.selectExpr("disease_id", "concat('a', anatomy_id) as set_id")
    disease_sets = non_hub_sets.unionByName(
        distinct_rows(lookup(sites, hub_sets, "anatomy_id"), non_hub_sets.columns)
    )
    set_compounds = distinct_rows(
        join_opposing(set_signs, compound_signs), ["set_id", "compound_id"]
    )
    disease_layers, layers = split_unions_into_layers(
        *materialize_all(disease_sets, set_compounds)
    )

    disease_layers = disease_layers.toDF("disease_id", "layer")
    layers = layers.toDF("layer", "compound_id")
    layer_sizes = lookup(disease_layers, count_rows(layers, ["layer"], "size"), "layer")
    opposing_counts = layer_sizes.groupBy("disease_id").agg(
        F.sum("size").alias("opposing_compounds")
    )
    recovered = lookup(
        lookup(graph.pairs(TREATMENTS), disease_layers, "disease_id"),
        layers,
        layers.columns,
        "semi",
    )
    return opposing_counts.join(
        count_rows(recovered, ["disease_id"], "recovered"), "disease_id", "left"
    ).fillna(0)


def find_named_candidates(graph: Graph, disease_ids: LookupKeys = None) -> DataFrame:
    """Return the candidate pairs with their `compound_name`."""
    return attach_names(
        candidate_pairs(graph, disease_ids),
        graph.nodes,
        "compound_id",
        COMPOUND,
        "compound_name",
    )


def find_candidates(graph: Graph, disease_ids: LookupKeys = None) -> DataFrame:
    """Return the candidates with their `compound_name` and alphabetical `position` within each disease."""
    return sort_by_name(
        find_named_candidates(graph, disease_ids),
        "compound_name",
        "compound_id",
        within=["disease_id"],
    )


def precompute_candidates(
    graph_store: GraphStore, candidate_store: CandidateStore
) -> CandidateStore:
    """Recompute and overwrite the stored candidate listings for all diseases."""
    diseases = graph_store.nodes().filter(col("label") == DISEASE).select("id", "name")
    candidate_store.write(diseases, find_named_candidates(graph_store.graph()))
    return candidate_store


def render_candidate_listing(
    graph_store: GraphStore, disease_ids: DataFrame
) -> DataFrame:
    """Render `(disease_id, line_no, line)` rows for each id in a single-column DataFrame, including unknown ids."""
    requested_ids = disease_ids.toDF("disease_id").distinct()
    candidates = find_candidates(graph_store.graph(), requested_ids)
    lines = candidates.select(
        "disease_id",
        col("position").alias("line_no"),
        layouts.CANDIDATE.line().alias("line"),
    )
    unmatched_ids = requested_ids.join(
        lines.filter("line_no = 1"), "disease_id", "anti"
    )
    return lines.unionByName(
        unmatched_ids.withColumns({"line_no": lit(1), "line": lit(NO_CANDIDATES)})
    )


def read_candidate_pairs(store: Store) -> DataFrame:
    """Read the current candidate pairs written by `refresh_candidate_pairs`."""
    return store.read(CANDIDATE_PAIRS).filter("status = 'gained'").select(*PAIR)


def refresh_candidate_pairs(store: Store, release: Graph) -> DataFrame:
    """Sync the stored pairs with a release, writing and returning only the gained and lost pairs."""
    new_pairs = candidate_pairs(release).withColumn("delta", lit(1))
    old_pairs = read_candidate_pairs(store).withColumn("delta", lit(-1))
    changes = (
        new_pairs.unionByName(old_pairs)
        .groupBy(*PAIR)
        .agg(F.sum("delta").alias("delta"))
        .filter("delta != 0")
    )
    with store.transaction() as txn:
        return txn.append(
            CANDIDATE_PAIRS,
            changes.withColumn("status", expr("if(delta > 0, 'gained', 'lost')")),
        )


def build_regulation_layers(
    sites: DataFrame, site_signs: DataFrame, compound_signs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the genes each disease's sites regulate, as `(disease_id, layer)` and disjoint `(layer, gene_id, sign)`.

    Genes that no compound regulates are excluded. Each remaining gene also gets one row with sign 0, which matches
    compounds that regulate it in both directions. Each gene thus counts once, and counts are additive across layers.
    """
    relevant_signs = semi_join(site_signs, compound_signs, "gene_id")
    with_zero_signs = relevant_signs.withColumn(
        "sign", explode(array("sign", lit(0)))
    ).distinct()
    members = materialize(
        with_zero_signs.select(
            "anatomy_id", struct(*_SIGNED_GENE_COLUMNS).alias("item")
        )
    )
    disease_layers, layers = split_unions_into_layers(sites, members)
    return disease_layers.toDF("disease_id", "layer"), layers.select("layer", "item.*")


def count_opposing_and_agreeing_genes(
    disease_layers: DataFrame, layers: DataFrame, compound_signs: DataFrame
) -> DataFrame:
    """Count `opposing_genes` and `agreeing_genes` per opposing pair, given the output of `build_regulation_layers`."""
    match_signs = compute_net_signs(compound_signs).selectExpr(
        "compound_id",
        "gene_id",
        "stack(2, -sign, true, sign, false) as (sign, opposes)",
    )
    layer_counts = (
        fan_out(layers, materialize(match_signs), _SIGNED_GENE_COLUMNS)
        .groupBy("layer", "compound_id")
        .agg(
            expr("count_if(opposes) as opposing"),
            expr("count_if(not opposes) as agreeing"),
        )
    )
    gene_counts = (
        fan_out(layer_counts, disease_layers, "layer")
        .groupBy(*PAIR)
        .agg(
            expr("sum(opposing) as opposing_genes"),
            expr("sum(agreeing) as agreeing_genes"),
        )
    )
    return gene_counts.filter("opposing_genes > 0")


def shortlist_candidates(graph: Graph, k: int = 10) -> DataFrame:
    """Return the top `k` candidates per disease, scored by opposing minus agreeing gene count."""
    sites, *sign_tables = build_rule_tables(graph)
    site_signs, compound_signs = materialize_all(*sign_tables)
    gene_counts = count_opposing_and_agreeing_genes(
        *build_regulation_layers(sites, site_signs, compound_signs), compound_signs
    )
    candidates = exclude_linked(gene_counts, graph.edges, TREATMENTS)
    scored = candidates.withColumn("score", expr("opposing_genes - agreeing_genes"))
    shortlist = top_k_per_group(
        scored,
        ["disease_id"],
        [desc("score"), desc("opposing_genes"), "compound_id"],
        k,
    )
    return shortlist.select(
        "disease_id", "rank", "compound_id", "opposing_genes", "agreeing_genes", "score"
    )


def evaluate_candidate_rule(graph: Graph) -> DataFrame:
    """Compute the rule's recall and precision per disease, counting known drugs that oppose it as true positives."""
    drug_counts = count_rows(graph.pairs(TREATMENTS), ["disease_id"], "known_drugs")
    counts = (
        graph.ids(DISEASE)
        .join(drug_counts, "disease_id", "left")
        .join(count_opposing_compounds(graph), "disease_id", "left")
    )
    return counts.fillna(0).selectExpr(
        "*",
        "try_divide(recovered, known_drugs) as rule_recall",
        "try_divide(recovered, opposing_compounds) as rule_precision",
    )


def regulation_paths(graph: Graph) -> DataFrame:
    """Return every disease -> body site -> gene -> compound path, whether opposing or not."""
    hops = [
        Hop.along(BODY_SITES),
        Hop.along(ANATOMY_REGULATION, code="anatomy_code"),
        Hop.against(COMPOUND_REGULATION, code="compound_code"),
    ]
    site_up = col("anatomy_code") == ANATOMY_REGULATION.codes[0]
    compound_up = col("compound_code") == COMPOUND_REGULATION.codes[0]
    paths = match_path(graph, graph.ids(DISEASE), hops).withColumn(
        "opposing", site_up != compound_up
    )
    return flag_linked(paths, graph.edges, TREATMENTS, "known_drug")


def build_first_release_rule_store(spark: SparkSession, data_dir: str) -> GraphStore:
    """Build a graph store in the workspace from the first release's nodes and the edge types used by the rule."""
    store = GraphStore(spark, new_scratch_dir(spark, "graph"))
    store.load(read_first_release(spark, data_dir).restricted_to(*RULE_RELATIONS))
    return store


def build_first_release_candidate_store(
    spark: SparkSession, data_dir: str
) -> CandidateStore:
    """Build a candidate store in the workspace with the first release's listings."""
    candidate_store = CandidateStore(spark, new_scratch_dir(spark, "candidates"))
    return precompute_candidates(
        build_first_release_rule_store(spark, data_dir), candidate_store
    )


def repurposing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and store the candidate compounds for every disease."""
    return build_first_release_candidate_store(spark, data_dir).numbered()


def candidate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first release's candidates, refresh from the latest release, and return the gained and lost pairs."""
    store = Store(spark, new_scratch_dir(spark, "candidates"))
    refresh_candidate_pairs(store, read_first_release(spark, data_dir))
    return refresh_candidate_pairs(store, read_latest_release(spark, data_dir))


def ranked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten candidates for every disease."""
    return shortlist_candidates(read_first_release(spark, data_dir))


def candidate_rule_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the rule recovers known treatments."""
    return evaluate_candidate_rule(read_first_release(spark, data_dir))


def match_regulation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regulation paths underlying the candidates, as evidence for curators."""
    return regulation_paths(read_first_release(spark, data_dir))


def opposing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join body sites to the compounds that regulate the same gene in the opposite direction."""
    graph = read_first_release(spark, data_dir)
    pairs = join_opposing(
        graph.signed_pairs(ANATOMY_REGULATION), graph.signed_pairs(COMPOUND_REGULATION)
    )
    return pairs.selectExpr(
        "anatomy_id", "compound_id", "gene_id", "sign as anatomy_sign"
    )


def _negate_signs(df: DataFrame) -> DataFrame:
    return df.withColumn("sign", -col("sign"))
