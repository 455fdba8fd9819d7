"""Queries that run each corpus operator on a full table with production settings. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    struct,
)

from theragraph.llm.capture_index import build_capture_index
from theragraph.llm.corpus import read_corpus
from theragraph.llm.decontamination import mark_leaks
from theragraph.llm.html_extraction import (
    extract_articles,
    label_pages,
    train_extractor,
)
from theragraph.llm.language_id import identify_languages, train_language_model
from theragraph.llm.mixing import MixtureConfig, schedule_mixture, word_count
from theragraph.llm.quality import evaluate_quality
from theragraph.llm.sharding import plan_shards, record_size
from theragraph.llm.simhash import near_duplicate_groups
from theragraph.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from theragraph.llm.warc import write_archives
from theragraph.sources.workspace import new_scratch_dir

SITE_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
TRAINING_MIXTURE = MixtureConfig(entropy=0.98, max_epochs=2.0, budget=0.8)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id among its exact and near duplicates."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards balanced by byte size, co-locating identical texts.

    `law` names the balancing metric. `grown_shard` is null because balancing by bytes gives no guarantee about
    assignments when a shard is added. A null text is treated as empty, so its checksum is 0.
    """
    item = struct(
        "doc_id", crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    )
    plan = plan_shards(
        read_corpus(spark, data_dir, "documents"), item, col("text"), record_size()
    )
    return plan.selectExpr(
        "item.doc_id",
        "size",
        "item.text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back to build a capture index by URL key and timestamp."""
    archive_dir = new_scratch_dir(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_index(spark, archive_dir).select(
        *record_cols, "position", "url_key", "capture_no", "captures"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and flag it as kept if it passes the base rules and is not an outlier for its source."""
    return evaluate_quality(read_corpus(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to the URL term blocklist."""
    classified = classify_urls(read_corpus(spark, data_dir, "pages"), SITE_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, the number of matched items and the closest match."""
    annotated = mark_leaks(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    best_match = [
        f"get(leaks, 0).{field} as {field}"
        for field in ("item_id", "similarity", "distance", "first_word")
    ]
    return annotated.selectExpr(
        "doc_id",
        "size(leaks) > 0 as contaminated",
        "bigint(size(leaks)) as n_items",
        *best_match,
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document sample in a mixture whose sources are rebalanced by temperature sampling."""
    sampled = schedule_mixture(
        read_corpus(spark, data_dir, "documents"), TRAINING_MIXTURE
    )
    token_count = word_count().alias("n_tokens")
    return sampled.select(
        "doc_id",
        "source",
        token_count,
        "epoch",
        "turn",
        "progress",
        "weight",
        "exponent",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page, removing boilerplate such as menus, notices and comments."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extract_articles(pages, train_extractor(label_pages(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages. A quarter of the documents are `held_out` from training to measure accuracy.

    Documents with a null id are excluded from both the training set and the holdout set.
    """
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 = 2")
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("not held_out"))
    )
    mixture_expr = "array_join(transform(languages, each -> concat(each.lang, ':', each.share)), ',') as mixture"
    return predictions.selectExpr(
        "doc_id", "held_out is true as held_out", "lang_pred", "score", mixture_expr
    )
