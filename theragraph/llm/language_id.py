"""Language identification that treats each document as a mixture of languages (after Lui, Lau and Baldwin, 2014).

Each language is modelled by character n-gram probabilities, which give a likelihood for every word. Expectation-
maximisation (EM) estimates the language proportions that best fit a document. Languages are selected greedily, one
at a time, and only if they improve the log-likelihood by more than a penalty logarithmic in the document length.
"""

import functools
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from theragraph.llm.batches import (
    TokenizedTexts,
    start_offsets,
    split_words,
    chunk_texts,
    make_text_udf,
)
from theragraph.llm.rows import unique_column_name, with_fields
from theragraph.operators.ranking import top_k_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Interpolation weight of the background n-gram distribution, pooled over all languages.
_SMOOTHING = 0.01
# Probability that a word carries no language signal, such as a name or code.
_NOISE = 1e-3
_TOLERANCE = 1e-3
# Spark applies a per-group limit before the shuffle only if the limit is 1000 or less.
_TEXTS_PER_SALT = 250

_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(_LANGUAGE_SHARE_TYPE),
    }
)


class LanguageModel(NamedTuple):
    """Log-probabilities of hashed n-grams, indexed by n-gram length, bucket and language."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(
    labelled_df: DataFrame, documents_per_language: int = 2000
) -> LanguageModel:
    """Train on `text` and `lang`, using the full text of up to `documents_per_language` rows per language.

    Rows are sampled by a hash of `doc_id`. Rows with a null text or language are skipped, and texts are deduplicated
    within each language. The model uses 1 MiB per language.
    """
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    keyed_df = labelled_df.filter("lang is not null").select(
        "lang", "text", sample_key.alias("draw")
    )
    # Per-language sampling threshold that keeps roughly the requested number of rows, and at least one.
    threshold = greatest(documents_per_language / count("*"), F.min("draw"))
    thresholds = dict(
        keyed_df.groupBy("lang").agg(threshold).orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = list(thresholds)
    counts = np.zeros((_MAX_NGRAM_LENGTH << _BUCKET_BITS, len(languages)))
    if languages:
        language_idx = array_position(lit(languages), col("lang")).cast("int") - 1
        candidates_df = keyed_df.filter(
            col("draw") <= get(lit([*thresholds.values()]), language_idx)
        )
        sample_df = _limit_per_language(
            candidates_df.select(language_idx.alias("language"), "text")
            .dropna()
            .distinct(),
            documents_per_language,
        )
        partial_counts_df = sample_df.mapInArrow(
            _count_ngrams, "language long, ngram long, count long"
        )
        totals = (
            partial_counts_df.groupBy("language", "ngram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts[totals["ngram"].to_numpy(), totals["language"].to_numpy()] = totals[
            "count"
        ].to_numpy()
    return _build_smoothed_model(
        languages, counts.reshape(_MAX_NGRAM_LENGTH, 1 << _BUCKET_BITS, len(languages))
    )


def detect_language(
    text: Column | str, model: LanguageModel, penalty: float = 2.0
) -> Column:
    """Return a struct of the primary language `lang_pred`, its `score`, and all detected `languages` with shares.

    The score is the primary language's share of the words, times the probability that no excluded language fits the
    text better. Ties are broken by language name, and texts are never truncated. The result is `UNDETERMINED` with a
    score of 0 and no languages if the text is null or has no letters, or if the model has no languages.
    """
    return make_text_udf(
        functools.partial(_predict_batch, model=model, penalty=penalty),
        _PREDICTION_TYPE,
    )(text)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the `detect_language` fields to every row, including duplicates, replacing columns of the same name."""
    return with_fields(docs_df, detect_language("text", model))


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose primary language is in `languages` (default: all in the model) and scores at least `min_score`."""
    temp_col = unique_column_name(docs_df, "language")
    is_target_language = col(temp_col)["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    is_confident = col(temp_col)["score"] >= min_score
    return (
        docs_df.withColumn(temp_col, detect_language("text", model))
        .filter(is_target_language & is_confident)
        .drop(temp_col)
    )


def fit_proportions(
    likelihoods: np.ndarray, lengths: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM to convergence and return each document's language proportions and log-likelihood.

    `likelihoods` has shape (languages, words), with all documents concatenated, and `lengths` holds the word count of
    each document. `allowed` is a (languages, documents) mask of the languages each document may contain.
    """
    proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
    active_idx = np.arange(len(lengths))
    active_likelihoods = likelihoods
    active_lengths = lengths
    while len(active_idx):
        responsibilities = np.repeat(proportions[:, active_idx], active_lengths, axis=1)
        responsibilities *= active_likelihoods
        responsibilities /= responsibilities.sum(axis=0)
        updated = (
            np.add.reduceat(responsibilities, start_offsets(active_lengths), axis=1)
            / active_lengths
        )
        unconverged = (
            np.abs(updated - proportions[:, active_idx]).max(axis=0) > _TOLERANCE
        )
        proportions[:, active_idx] = updated
        if not unconverged.all():
            active_idx, (active_likelihoods, active_lengths) = active_idx[
                unconverged
            ], _select_documents(active_likelihoods, active_lengths, unconverged)
    mixture_likelihoods = (np.repeat(proportions, lengths, axis=1) * likelihoods).sum(
        axis=0
    )
    return proportions, np.add.reduceat(
        np.log(mixture_likelihoods), start_offsets(lengths), dtype=np.float64
    )


def select_languages(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select languages and return each document's proportions and score. See `fit_proportions` for inputs."""
    doc_idx = np.arange(len(lengths))
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), start_offsets(lengths), axis=1, dtype=np.float64
    )
    loglik = monolingual_loglik.max(axis=0)
    proportions = np.zeros(monolingual_loglik.shape)
    proportions[monolingual_loglik.argmax(axis=0), doc_idx] = 1
    min_gain = penalty * np.log1p(lengths)
    # The mixture of all languages ranks the candidates and gives an upper bound on any subset's log-likelihood.
    full_proportions, max_loglik = fit_proportions(
        likelihoods, lengths, np.ones(monolingual_loglik.shape, bool)
    )
    for candidates in np.argsort(-full_proportions, axis=0, kind="stable"):
        can_improve = (max_loglik - loglik > min_gain) & (
            proportions[candidates, doc_idx] == 0
        )
        if can_improve.any():
            allowed = proportions > 0
            allowed[candidates, doc_idx] = True
            trial_proportions, trial_loglik = fit_proportions(
                *_select_documents(likelihoods, lengths, can_improve),
                allowed[:, can_improve],
            )
            accepted = trial_loglik - loglik[can_improve] > min_gain[can_improve]
            accepted_idx = doc_idx[can_improve][accepted]
            proportions[:, accepted_idx], loglik[accepted_idx] = (
                trial_proportions[:, accepted],
                trial_loglik[accepted],
            )
    excluded_odds = np.exp(
        monolingual_loglik - loglik,
        where=proportions == 0,
        out=np.zeros(monolingual_loglik.shape),
    ).sum(axis=0)
    return proportions, proportions.max(axis=0) / (1 + excluded_odds)


def _limit_per_language(texts: DataFrame, limit: int) -> DataFrame:
    """Cap each language at `limit` rows, even if all share an id and thus a sample key. Salt the key to avoid skew."""
    num_salts = math.ceil(limit / _TEXTS_PER_SALT)
    salted_df = texts.withColumn("lane", pmod(xxhash64("text"), lit(num_salts)))
    return top_k_per_group(
        salted_df, ["language", "lane"], [xxhash64("text")], limit // num_salts
    ).select(*texts.columns)


def _select_documents(
    likelihoods: np.ndarray, lengths: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return likelihoods.compress(np.repeat(mask, lengths), axis=1), lengths[mask]


def _tokenize(texts: Sequence[str]) -> TokenizedTexts:
    return split_words([text.lower() for text in texts], np.char.isalpha)


def _ngram_buckets(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """For each n, yield the hash bucket of the n-gram ending at each character. N-grams never span two words."""
    within_word = words.points != 0
    hashes = np.zeros_like(words.points)
    for _ in range(_MAX_NGRAM_LENGTH):
        hashes = (
            np.roll((hashes ^ hashes >> 15) * within_word, 1) + words.points
        ) * _HASH_MULTIPLIER
        yield hashes >> 32 - _BUCKET_BITS


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            counts = counts_by_language.setdefault(
                language, np.zeros((_MAX_NGRAM_LENGTH, 1 << _BUCKET_BITS), np.int64)
            )
            for texts in chunk_texts(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                for length_idx, buckets in enumerate(_ngram_buckets(_tokenize(texts))):
                    counts[length_idx] += np.bincount(
                        buckets, minlength=1 << _BUCKET_BITS
                    )
    for language, counts in counts_by_language.items():
        ngram_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(ngram_idx), language),
                "ngram": ngram_idx,
                "count": counts.ravel()[ngram_idx],
            }
        )


def _build_smoothed_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """Interpolate each language with the pooled background distribution so that unseen n-grams favour no language."""
    has_data = counts.any(axis=(0, 1))
    frequencies = counts[:, :, has_data] / counts[:, :, has_data].sum(
        axis=1, keepdims=True
    )
    background = (frequencies.sum(axis=2, keepdims=True) + 0.5**_BUCKET_BITS) / (
        has_data.sum() + 1
    )
    log_probs = np.ascontiguousarray(
        np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING * background), np.float32
    )
    return LanguageModel(
        [name for name, is_trained in zip(languages, has_data) if is_trained], log_probs
    )


def _word_likelihoods(words: TokenizedTexts, model: LanguageModel) -> np.ndarray:
    """Return a (languages, words) array of likelihoods, relative to each word's most likely language.

    Log-probabilities are averaged over the n-gram lengths because every length covers the same characters.
    """
    char_log_probs = np.zeros((len(words.points), len(model.languages)), np.float32)
    for log_probs, buckets in zip(model.log_probabilities, _ngram_buckets(words)):
        char_log_probs += log_probs.take(buckets, axis=0)
    word_log_probs = (
        np.ascontiguousarray(np.add.reduceat(char_log_probs, words.starts).T)
        / _MAX_NGRAM_LENGTH
    )
    return np.exp(word_log_probs - word_log_probs.max(axis=0)) + _NOISE


def _predict_batch(
    texts: list[str], model: LanguageModel, penalty: float
) -> list[tuple]:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    words = _tokenize(texts)
    nonempty_idx = np.flatnonzero(words.per_text)
    if model.languages and len(nonempty_idx):
        proportions, scores = select_languages(
            _word_likelihoods(words, model), words.per_text[nonempty_idx], penalty
        )
        for text_idx, shares, score in zip(
            nonempty_idx, proportions.T.round(4).tolist(), scores.round(4).tolist()
        ):
            ranked = sorted(
                (pair for pair in zip(model.languages, shares) if pair[1]),
                key=lambda pair: -pair[1],
            )
            predictions[text_idx] = (ranked[0][0], score, ranked)
    return predictions
