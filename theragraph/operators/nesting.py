"""Build profiles: one row per node of a given kind, with ordered lists of its neighbours.

Processing runs on flat entries, which partition evenly. Entries are collected into arrays only in the last step,
after duplicates and unknown neighbours are dropped, so each group holds no more data than its output row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    from_json,
    inline,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from theragraph.operators.dedup import keep_first
from theragraph.operators.filters import classify_edges, nodes_of_kind, orient_edges
from theragraph.operators.joins import lookup
from theragraph.vocabulary import id_column

NO_NEIGHBORS = "(none)"


@dataclass(frozen=True)
class NeighborList:
    """Specification of a profile's list column: the node's neighbours via outgoing (or incoming) edges with `codes`."""

    name: str
    codes: tuple[str, ...]
    incoming: bool = False

    @property
    def fields(self) -> tuple[str, ...]:
        """The struct fields of an entry. `relation` is omitted if the list has only one code."""
        return ("id", "name", "relation") if len(self.codes) > 1 else ("id", "name")

    @property
    def data_type(self) -> str:
        """The list's data type as a DDL string."""
        return (
            "array<struct<"
            + ",".join(f"{field}:string" for field in self.fields)
            + ">>"
        )


@dataclass(frozen=True)
class ProfileShape:
    """Specification of a profile: its node kind and neighbour lists."""

    kind: str
    lists: tuple[NeighborList, ...]

    @property
    def key(self) -> str:
        """The name of the id column."""
        return id_column(self.kind)

    @property
    def list_names(self) -> list[str]:
        """The names of the list columns."""
        return [spec.name for spec in self.lists]

    @property
    def schema(self) -> str:
        """The profile schema as a DDL string."""
        lists_ddl = ", ".join(f"{spec.name} {spec.data_type}" for spec in self.lists)
        return f"{self.key} string, name string, {lists_ddl}"


def enrich_neighbors(oriented_edges: DataFrame, entities: DataFrame) -> DataFrame:
    """Replace `neighbor` with its `id` and `name`, dropping rows whose neighbour is not in `entities`."""
    renamed = oriented_edges.withColumnsRenamed(
        {"neighbor": "id", "metaedge": "relation"}
    )
    return lookup(renamed, entities.select("id", "name"), "id")


def profile_entries(
    entities: DataFrame, edges: DataFrame, shape: ProfileShape
) -> DataFrame:
    """Return one `(anchor, list_name, ord, id, name, relation)` row per list entry, keeping its first `ord`."""
    classified = classify_edges(edges, {spec.name: spec.codes for spec in shape.lists})
    oriented = orient_edges(
        classified,
        [code for spec in shape.lists if spec.incoming for code in spec.codes],
    )
    entries = enrich_neighbors(
        keep_first(oriented, ["anchor", "edge_class", "neighbor", "metaedge"]), entities
    )
    anchors = nodes_of_kind(entities, shape.kind).select(col("id").alias("anchor"))
    valid_entries = lookup(entries, anchors, "anchor", "semi")
    return valid_entries.select(
        "anchor", col("edge_class").alias("list_name"), "ord", "id", "name", "relation"
    )


def nest_neighbors(entries: DataFrame, shape: ProfileShape) -> DataFrame:
    """Aggregate entries by `anchor` into one array per list, ordered by first occurrence."""

    def collect_entries(spec: NeighborList) -> Column:
        entry = struct("ord", struct(*spec.fields).alias("entry"))
        sorted_entries = sort_array(
            collect_list(when(col("list_name") == spec.name, entry))
        )
        return sorted_entries["entry"].alias(spec.name)

    return entries.groupBy("anchor").agg(*map(collect_entries, shape.lists))


def attach_lists(
    anchors: DataFrame, neighbor_lists: DataFrame, shape: ProfileShape
) -> DataFrame:
    """Join each `(id, name)` anchor to its neighbour lists. Lists with no entries are empty, not null."""
    joined = anchors.join(
        neighbor_lists.withColumnRenamed("anchor", "id"), "id", "left"
    )
    list_cols = (
        coalesce(spec.name, array().cast(spec.data_type)).alias(spec.name)
        for spec in shape.lists
    )
    return joined.select(col("id").alias(shape.key), "name", *list_cols)


def assemble_profiles(
    entities: DataFrame, entries: DataFrame, shape: ProfileShape
) -> DataFrame:
    """Build a profile for every entity of kind `shape.kind`."""
    return attach_lists(
        nodes_of_kind(entities, shape.kind), nest_neighbors(entries, shape), shape
    )


def neighbor_names(profiles: DataFrame, list_cols: Sequence[str]) -> DataFrame:
    """Replace each list with an array of its entries' names, preserving order and duplicates."""
    empty_array = array().cast("array<string>")
    return profiles.withColumns(
        {name: coalesce(f"{name}.name", empty_array) for name in list_cols}
    )


def summarize_lists(df: DataFrame, list_cols: Sequence[str]) -> DataFrame:
    """Format each list of names as a comma-separated string, or `NO_NEIGHBORS` if it is empty."""
    return df.withColumns(
        {
            name: when(size(name) > 0, array_join(name, ", ")).otherwise(NO_NEIGHBORS)
            for name in list_cols
        }
    )


def to_documents(profiles: DataFrame, shape: ProfileShape) -> DataFrame:
    """Serialize each profile to a single-line JSON `document` keyed by `_id`, returned with the key column."""
    document = to_json(struct(col(shape.key).alias("_id"), "name", *shape.list_names))
    return profiles.select(shape.key, document.alias("document"))


def from_documents(documents: DataFrame, shape: ProfileShape) -> DataFrame:
    """Parse the JSON `document` column into profile columns, keeping `document` as the last column."""
    parsed = from_json(
        "document", shape.schema.replace(shape.key, "_id", 1), {"mode": "FAILFAST"}
    )
    profiles = documents.select(inline(array(parsed)), "document")
    return profiles.withColumnRenamed("_id", shape.key)
