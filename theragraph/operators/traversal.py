"""Fixed-length path matching, implemented as chained joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from theragraph.functions.signatures import (
    might_contain,
    might_overlap,
    bloom_signature,
)
from theragraph.graph import Graph
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.filters import edges_of_type
from theragraph.operators.joins import anti_join, fan_out, lookup
from theragraph.vocabulary import Relation


@dataclass(frozen=True)
class Hop:
    """A traversal step from the node in column `start` to a neighbor, stored in the new column `end`.

    `types` filters edge codes and `kind` filters destination nodes; None disables the filter. If `code` is
    set, the edge code is stored in that column and each distinct code produces a separate path.
    """

    start: str
    end: str
    direction: Literal["out", "in"] = "out"
    types: Sequence[str] | None = None
    kind: str | None = None
    code: str | None = None

    @classmethod
    def along(cls, relation: Relation, code: str | None = None) -> "Hop":
        """Create a forward hop from a relation's sources to its targets."""
        source, target = relation.columns
        return cls(source, target, "out", relation.codes, relation.target_kind, code)

    @classmethod
    def against(cls, relation: Relation, code: str | None = None) -> "Hop":
        """Create a reverse hop from a relation's targets to its sources."""
        source, target = relation.columns
        return cls(target, source, "in", relation.codes, relation.source_kind, code)


def expand(paths: DataFrame, graph: Graph, hop: Hop) -> DataFrame:
    """Extend each of the distinct input paths by one hop along every matching edge."""
    edges = (
        graph.edges.filter("metaedge != ''")
        if hop.types is None
        else edges_of_type(graph.edges, hop.types)
    )
    from_col, to_col = (
        ("source", "target") if hop.direction == "out" else ("target", "source")
    )
    aliases = {from_col: hop.start, to_col: hop.end} | (
        {"metaedge": hop.code} if hop.code else {}
    )
    hop_edges = graph.having_kind(
        distinct_rows(edges, list(aliases)).toDF(*aliases.values()), hop.end, hop.kind
    )
    return fan_out(paths, hop_edges, hop.start).select(
        *paths.columns, *filter(None, [hop.code, hop.end])
    )


def match_path(graph: Graph, start: DataFrame, hops: Sequence[Hop]) -> DataFrame:
    """Return one row per path that begins at a row of `start` and follows all `hops`."""
    paths = start
    for hop in hops:
        paths = expand(paths, graph, hop)
    return paths


def induced_links(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return `(owner, *link)` for the `src`-`dst` links with both endpoints in an owner's distinct (owner, id) rows.

    Each link is joined on the endpoint with fewer owners, so a hub's links are not replicated for all of its
    owners. Bloom signatures of each endpoint's owners prune most links and candidate rows before the shuffle.
    """
    members = members.toDF("owner", "id")
    owner_stats = members.groupBy("id").agg(count("*"), bloom_signature("owner"))
    with_stats = links
    for endpoint in ("src", "dst"):
        with_stats = lookup(
            with_stats,
            owner_stats.toDF(endpoint, f"{endpoint}_owners", f"{endpoint}_signature"),
            endpoint,
        )
    oriented = with_stats.filter(
        might_overlap("src_signature", "dst_signature")
    ).selectExpr(
        *links.columns,
        "if(src_owners <= dst_owners, src, dst) as id",
        "if(src_owners <= dst_owners, dst, src) as other",
        "if(src_owners <= dst_owners, dst_signature, src_signature) as other_signature",
    )
    candidates = fan_out(oriented, members, "id").filter(
        might_contain("other_signature", "owner")
    )
    return lookup(
        candidates, members.toDF("owner", "other"), ["owner", "other"], "semi"
    ).select("owner", *links.columns)


def join_opposing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join rows with the same `gene_id` and opposite `sign`, keeping the left sign."""
    return fan_out(left, right.withColumn("sign", -col("sign")), ["gene_id", "sign"])


def exclude_linked(pairs: DataFrame, edges: DataFrame, relation: Relation) -> DataFrame:
    """Drop node pairs that are already connected by an edge of the relation."""
    return anti_join(pairs, _get_linked_pairs(edges, relation), relation.columns)


def flag_linked(
    pairs: DataFrame, edges: DataFrame, relation: Relation, output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each node pair is connected by an edge of the relation."""
    linked = (
        _get_linked_pairs(edges, relation).distinct().withColumn(output_col, lit(True))
    )
    flagged = lookup(pairs, linked, relation.columns, "left")
    return flagged.select(*pairs.columns, isnotnull(output_col).alias(output_col))


def _get_linked_pairs(edges: DataFrame, relation: Relation) -> DataFrame:
    return (
        edges_of_type(edges, relation.codes)
        .select("source", "target")
        .toDF(*relation.columns)
    )
