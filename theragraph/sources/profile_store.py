"""Storage for precomputed profiles, denormalized so that lookups need no join."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size

from theragraph.graph import Graph
from theragraph.operators.lookups import LookupKeys, lookup_by_name
from theragraph.operators.nesting import (
    NeighborList,
    ProfileShape,
    assemble_profiles,
    profile_entries,
)
from theragraph.sources.folds import keep_latest
from theragraph.sources.store import Store, Table
from theragraph.sources.workspace import materialize
from theragraph.vocabulary import (
    BODY_SITES,
    COMPOUND,
    COMPOUND_GENES,
    DISEASE,
    DISEASE_GENES,
    SIDE_EFFECTS,
    TREATMENTS,
)

DISEASE_PROFILE = ProfileShape(
    DISEASE,
    (
        NeighborList("drugs", TREATMENTS.codes, incoming=True),
        NeighborList("genes", DISEASE_GENES.codes),
        NeighborList("anatomies", BODY_SITES.codes),
    ),
)
COMPOUND_PROFILE = ProfileShape(
    COMPOUND,
    (
        NeighborList("diseases", TREATMENTS.codes),
        NeighborList("genes", COMPOUND_GENES.codes),
        NeighborList("side_effects", SIDE_EFFECTS.codes),
    ),
)

# Maps each array column of a disease profile to its count column.
LENGTH_COLUMNS = {
    "drugs": "drug_count",
    "genes": "gene_count",
    "anatomies": "anatomy_count",
}


def list_lengths() -> list[Column]:
    """Return a size column for each disease profile array. Sizes are null when the profile is missing."""
    return [
        array_size(name).cast("bigint").alias(count_col)
        for name, count_col in LENGTH_COLUMNS.items()
    ]


def profile_table(shape: ProfileShape) -> Table:
    """Return the table definition for a profile shape."""
    return Table(
        f"{shape.kind.lower()}_profiles", shape.schema, fold=keep_latest([shape.key])
    )


class ProfileStore:
    """Stores profiles range-partitioned and sorted by key, so a lookup by id reads only a few pages of one file."""

    def __init__(
        self, spark: SparkSession, folder: str, shape: ProfileShape = DISEASE_PROFILE
    ):
        self.folder = folder
        self.shape = shape
        self._store = Store(spark, folder)
        self._directory = Table(
            f"{shape.kind.lower()}_names", f"name string, {shape.key} string"
        )

    def read(self) -> DataFrame:
        """Read all profiles."""
        return self._store.read(profile_table(self.shape))

    def write(self, profiles: DataFrame) -> DataFrame:
        """Overwrite all profiles, even if the input is empty, and return the stored result."""
        return self._store.replace(
            profile_table(self.shape), profiles.orderBy(self.shape.key)
        )

    def rebuild(self, graph: Graph) -> DataFrame:
        """Rebuild all profiles from a graph and return the stored result."""
        entities = materialize(graph.entities())
        entries = profile_entries(entities, graph.edges, self.shape)
        return self.write(assemble_profiles(entities, entries, self.shape))

    def index_names(self) -> None:
        """Write a sorted name index of the current profiles, so `ids_named` reads only a few pages."""
        entries = self.read().select("name", self.shape.key).filter("name is not null")
        with self._store.transaction() as txn:
            txn.replace(self._directory, entries.orderBy(*entries.columns))
            txn.notes[self._directory.name] = self._edition()

    def ids_named(self, names: LookupKeys) -> DataFrame:
        """Look up profile ids by name, falling back to a full scan if the index is missing or stale."""
        is_indexed = self._store.notes.get(self._directory.name) == self._edition()
        entries = (
            self._store.read(self._directory)
            if is_indexed
            else self.read().filter("name is not null")
        )
        return lookup_by_name(entries, names).select(self.shape.key)

    def _edition(self) -> list[str]:
        """Return the profile table's data directory names, which identify its version and change on every write."""
        return [
            folder.rpartition("/")[2]
            for folder in self._store.folders(profile_table(self.shape))
        ]
