"""Five-stage pipeline from raw documents to training shards. Each stage is materialized before the next one reads it.

Every stage takes `(doc_id, text, lang, source)` and passes through any extra columns, regardless of name. Stages accept
nulls in any column, duplicate rows and texts of any length. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from theragraph.llm.corpus import read_corpus
from theragraph.llm.decontamination import drop_contaminated
from theragraph.llm.language_id import filter_by_language, train_language_model
from theragraph.llm.mixing import mix_sources
from theragraph.llm.queries import TRAINING_MIXTURE
from theragraph.llm.sharding import shard_documents
from theragraph.llm.simhash import drop_near_duplicates
from theragraph.sources.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and keep documents written mainly in a known language.

    Filtering uses the prediction, not the document's label, which may be null. Null texts and texts without letters
    are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID in each group. Texts without words form a single group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its temperature-scaled weight. Null is treated as its own source."""
    return mix_sources(docs, TRAINING_MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row, including duplicates, overwriting any columns with those names."""
    return shard_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output to the shared checkpoint directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
