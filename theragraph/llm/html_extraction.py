"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

Each block is labelled as preceding, belonging to, interrupting or following the article. This lets the model learn
that an article occupies a single region of the page, and that prose after it is most likely a user comment.
Parsing, feature extraction and decoding run on the executors without a shuffle. The model is fit on a bounded sample.
"""

import difflib
import random
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length
from pyspark.sql.pandas.types import from_arrow_schema

from theragraph.llm.batches import make_text_udf
from theragraph.llm.block_features import (
    NUM_TRANSITION_TYPES,
    extract_block_features,
    extract_article_by_markup,
)
from theragraph.llm.crf import Chain, Crf, fit_crf, viterbi
from theragraph.llm.dom import parse_page
from theragraph.llm.page_layouts import generate_page
from theragraph.llm.rows import training_sample
from theragraph.operators.joins import repartition_evenly

BLOCK_SEPARATOR = "\n\n"
BEFORE, ARTICLE, BETWEEN, AFTER = LABELS = range(4)

# Larger pages are excluded from training to bound the sample size. These limits do not apply to extraction.
MAX_TRAINING_CHARS = 200_000
MAX_TRAINING_BLOCKS = 400

_CHAIN_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "steps": pa.list_(pa.int8()),
        "labels": pa.list_(pa.int8()),
    }
)
_PLACEHOLDER_TEXT = "lorem ipsum dolor sit amet consectetur adipiscing elit"


def label_pages(
    pages_df: DataFrame, max_pages: int = 200, layouts: int = 1000, seed: int = 0
) -> DataFrame:
    """Build labelled `(html, text)` training rows from an unlabelled crawl.

    Samples up to `max_pages` pages and labels those whose markup identifies the article. Their text is also used to
    generate `layouts` synthetic pages, where the article is known by construction.
    """
    label_udf = make_text_udf(_extract_articles_by_markup, pa.string())
    sample_df = training_sample(pages_df.select("html"), max_pages).where(
        length("html") <= MAX_TRAINING_CHARS
    )
    examples = sorted(
        tuple(row)
        for row in sample_df.withColumn("text", label_udf("html")).collect()
        if row.text
    )
    rng = random.Random(seed)
    articles = [text.split() for _, text in examples] or [_PLACEHOLDER_TEXT.split()]
    examples += [generate_page(rng.choice(articles), rng) for _ in range(layouts)]
    columns = {
        name: pa.array([row[i] for row in examples], pa.string())
        for i, name in enumerate(("html", "text"))
    }
    return pages_df.sparkSession.createDataFrame(pa.table(columns))


def train_extractor(labelled_df: DataFrame, max_pages: int = 2000) -> Crf:
    """Fit the CRF on up to `max_pages` rows of `html` and its main `text`, skipping rows where either is null."""
    valid_df = (
        labelled_df.select("html", "text")
        .dropna()
        .where(length("html") <= MAX_TRAINING_CHARS)
    )
    chains_df = repartition_evenly(training_sample(valid_df, max_pages)).mapInArrow(
        _labelled_chains, from_arrow_schema(_CHAIN_SCHEMA)
    )
    return fit_crf(
        sorted(Chain(**row) for row in chains_df.toArrow().to_pylist()),
        len(LABELS),
        NUM_TRANSITION_TYPES,
    )


def extract_main_text(html: Column | str, model: Crf) -> Column:
    """Return the blocks classified as article text, joined by `BLOCK_SEPARATOR` in document order."""

    def extract_batch(sources: list[str]) -> list[str]:
        pages = [parse_page(source) for source in sources]
        predictions = viterbi(
            model, [Chain(*extract_block_features(page)) for page in pages]
        )
        return [
            BLOCK_SEPARATOR.join(
                block.text
                for block, label in zip(page.blocks, labels.tolist())
                if label == ARTICLE
            )
            for page, labels in zip(pages, predictions)
        ]

    return make_text_udf(extract_batch, pa.string())(html)


def extract_articles(pages_df: DataFrame, model: Crf) -> DataFrame:
    """Add or replace the `text` column by applying `extract_main_text` to each row's full `html`.

    The text is empty if the page is null, empty or has no article. Malformed HTML is parsed on a best-effort basis.
    Duplicate rows get the same text, label ties are broken in `LABELS` order, and empty input returns no rows.
    """
    return pages_df.withColumn("text", extract_main_text("html", model))


def _extract_articles_by_markup(sources: list[str]) -> list[str]:
    return [
        BLOCK_SEPARATOR.join(extract_article_by_markup(parse_page(source)))
        for source in sources
    ]


def _labelled_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chains = []
        for row in batch.to_pylist():
            page = parse_page(row["html"])
            if 0 < len(page.blocks) <= MAX_TRAINING_BLOCKS:
                labels = _align_labels(
                    [block.text for block in page.blocks],
                    row["text"].split(BLOCK_SEPARATOR),
                )
                chains.append(Chain(*extract_block_features(page), labels)._asdict())
        yield pa.RecordBatch.from_pylist(chains, _CHAIN_SCHEMA)


def _align_labels(page_blocks: list[str], article_blocks: list[str]) -> list[int]:
    """Label the page's blocks by sequence alignment with the article's blocks."""
    matches = difflib.SequenceMatcher(
        None, page_blocks, article_blocks, autojunk=False
    ).get_matching_blocks()
    matched_indices = {
        i for match in matches for i in range(match.a, match.a + match.size)
    }
    first = min(matched_indices, default=len(page_blocks))
    last = max(matched_indices, default=0)
    return [
        (
            ARTICLE
            if i in matched_indices
            else BEFORE if i < first else BETWEEN if i < last else AFTER
        )
        for i in range(len(page_blocks))
    ]
