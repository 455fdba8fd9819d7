"""The raw input graph and the cleaned views that jobs use."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from theragraph.operators.dedup import distinct_rows, keep_last
from theragraph.operators.filters import (
    add_reverse_links,
    edges_of_type,
    nodes_of_kind,
    sign_edges,
)
from theragraph.operators.ingest import (
    clean_edges,
    clean_nodes,
    drop_dangling_edges,
    node_ids,
)
from theragraph.operators.joins import anti_join, semi_join
from theragraph.vocabulary import INTERACTIONS, Relation, id_column


@dataclass(frozen=True)
class Graph:
    """Node rows `(ord, id, name, kind)` and edge rows `(ord, source, metaedge, target)`.

    Rows may be duplicated, conflict with each other or contain nulls. `ord` is any sortable value that gives
    the row order. An id has every kind that appears in any of its rows, so it can have several.
    """

    nodes: DataFrame
    edges: DataFrame

    def ids(self, kind: str) -> DataFrame:
        """Return the distinct ids of a kind, in a column named after the kind."""
        return node_ids(nodes_of_kind(self.nodes, kind)).toDF(id_column(kind))

    def all_ids(self) -> DataFrame:
        """Return the distinct ids of all kinds as `(id)`."""
        return node_ids(self.nodes)

    def having_kind(self, df: DataFrame, column: str, kind: str | None) -> DataFrame:
        """Filter to rows whose `column` references a node of this kind, or of any kind if `kind` is None."""
        nodes = self.nodes if kind is None else nodes_of_kind(self.nodes, kind)
        return semi_join(df, nodes.selectExpr(f"id as {column}"), column)

    def entities(self) -> DataFrame:
        """Return the latest `(id, name, kind)` record for each id, with nulls replaced by empty strings."""
        latest = keep_last(
            self.nodes.filter("id is not null"), ["id"], ["name", "kind"]
        )
        return latest.fillna("", ["name", "kind"])

    def clean_nodes(self) -> DataFrame:
        """Return the cleaned nodes to load: `(label, id, name)`."""
        return clean_nodes(self.nodes)

    def clean_edges(self) -> DataFrame:
        """Return the cleaned edges to load: distinct `(source, metaedge, target)` between known ids."""
        return clean_edges(self.edges, self.nodes)

    def coded_links(self) -> DataFrame:
        """Return `(src, dst)` for edges with a metaedge code, leaving endpoint validation to a later join."""
        return self.edges.filter("metaedge != ''").selectExpr(
            "source as src", "target as dst"
        )

    def links(self) -> DataFrame:
        """Return the `(src, dst)` endpoints of the cleaned edges. Pairs are not deduplicated."""
        edges = drop_dangling_edges(self.edges.filter("metaedge != ''"), self.nodes)
        return edges.selectExpr("source as src", "target as dst")

    def pairs(self, relation: Relation) -> DataFrame:
        """Return a relation's distinct node pairs whose endpoints have the expected kinds."""
        endpoints = distinct_rows(
            edges_of_type(self.edges, relation.codes), ["source", "target"]
        )
        return self._with_checked_ends(endpoints, relation)

    def new_pairs(self, later_edges: DataFrame, relation: Relation) -> DataFrame:
        """Return a relation's pairs of existing nodes that appear in `later_edges` but not in this graph."""
        return anti_join(
            Graph(self.nodes, later_edges).pairs(relation),
            self.pairs(relation),
            relation.columns,
        )

    def signed_pairs(self, relation: Relation) -> DataFrame:
        """Like `pairs`, with a `sign` of 1 for up and -1 for down. A pair with both has two rows."""
        signed = distinct_rows(
            sign_edges(self.edges, *relation.codes), ["source", "target", "sign"]
        )
        return self._with_checked_ends(signed, relation)

    def interactions(self) -> DataFrame:
        """Return the undirected gene network: `(src, dst)` in both directions, without self-loops."""
        links = (
            edges_of_type(self.edges, INTERACTIONS.codes)
            .select("source", "target")
            .toDF("src", "dst")
        )
        return self._with_checked_ends(
            add_reverse_links(links.filter("src != dst")).distinct(), INTERACTIONS
        )

    def adjacency(self) -> DataFrame:
        """Return the whole graph as an untyped edge list: `(src, dst)` in both directions, without self-loops."""
        return add_reverse_links(self.links().filter("src != dst")).distinct()

    def restricted_to(self, *relations: Relation) -> "Graph":
        """Return a graph with the same nodes and only the edges whose code belongs to these relations."""
        codes = [code for relation in relations for code in relation.codes]
        return Graph(self.nodes, edges_of_type(self.edges, codes))

    def _with_checked_ends(self, links: DataFrame, relation: Relation) -> DataFrame:
        """Rename the first two columns after the relation, and keep rows whose endpoints have the expected kinds."""
        source, target = relation.columns
        renamed = links.toDF(source, target, *links.columns[2:])
        return self.having_kind(
            self.having_kind(renamed, source, relation.source_kind),
            target,
            relation.target_kind,
        )
