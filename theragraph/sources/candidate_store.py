"""Storage for precomputed drug candidates, optimized for lookup by disease id or name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr

from theragraph.concurrency import run_concurrently
from theragraph.operators.lookups import LookupKeys, collect_keys_if_small, lookup_by_id
from theragraph.operators.ranking import name_order, number_runs, sort_into_runs
from theragraph.sources.store import Store, Table

LISTINGS = Table(
    "candidate_listings",
    "disease_id string, compound_id string, compound_name string, "
    "_run struct<_task:int,disease_id:string>, _row bigint",
)
# Lookup index with two rows per disease: one keyed by id and one by name.
DIRECTORY = Table(
    "disease_directory",
    "term string, is_name boolean, disease_id string, disease_name string",
)


class CandidateStore:
    """Candidate listings and their disease index, both globally sorted for data skipping via Parquet statistics."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder)

    @property
    def exists(self) -> bool:
        """Whether listings have been written to the store."""
        return bool(self._store.folders(LISTINGS))

    def write(self, diseases: DataFrame, candidates: DataFrame) -> None:
        """Overwrite both tables from diseases `(id, name)` and candidates `(disease_id, compound_id, compound_name)`."""
        listings = sort_into_runs(
            candidates, ["disease_id"], name_order("compound_name", "compound_id")
        )
        terms = diseases.toDF("disease_id", "disease_name").selectExpr(
            "*", "stack(2, disease_id, false, disease_name, true) as (term, is_name)"
        )
        with self._store.transaction() as txn:
            run_concurrently(
                self._store.spark,
                lambda: txn.replace(LISTINGS, listings),
                lambda: txn.replace(
                    DIRECTORY,
                    terms.filter("term is not null").orderBy("term", "disease_id"),
                ),
            )

    def listings(self, disease_ids: LookupKeys = None) -> DataFrame:
        """Return `(disease_id, compound_id, compound_name)` for the requested diseases."""
        return lookup_by_id(
            self._store.read(LISTINGS).drop("_run", "_row"), "disease_id", disease_ids
        )

    def numbered(self, disease_ids: LookupKeys = None) -> DataFrame:
        """Return the rows of `listings` with their alphabetical `position` within each disease."""
        matched = lookup_by_id(self._store.read(LISTINGS), "disease_id", disease_ids)
        return number_runs(matched, ["disease_id"], "position").withColumn(
            "position", col("position").cast("int")
        )

    def answer(self, keys: LookupKeys, by_name: bool = False) -> DataFrame:
        """Look up `(disease_id, disease_name, candidates)` by disease id or name. `candidates` may be empty."""
        index = self._store.read(DIRECTORY).filter(col("is_name") == by_name)
        matched = lookup_by_id(index, "term", keys).select("disease_id", "disease_name")
        ids = matched.select("disease_id")
        if isinstance(keys, (list, tuple)):
            ids = collect_keys_if_small(ids)
        sorted_sql = "sort_array(collect_list((compound_name is null, compound_name as name, compound_id as id)))"
        candidates_col = expr(
            f"transform({sorted_sql}, each -> (each.id as id, each.name as name)) as candidates"
        )
        lists = self.listings(ids).groupBy("disease_id").agg(candidates_col)
        return matched.join(lists, "disease_id", "left").withColumn(
            "candidates", coalesce("candidates", array())
        )
