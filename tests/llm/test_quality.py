"""Test text statistics against brute force, and robust covariance against an in-memory reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import (
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from theragraph.llm.numerics import chi_square_cdf
from theragraph.llm.quality import evaluate_quality, text_statistics
from theragraph.llm.queries import quality_verdicts
from theragraph.llm.robust_covariance import distance_quantile, fit_mcd, with_distances

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_mcd_distances(points: np.ndarray, support: float = 0.75) -> np.ndarray:
    """Return squared Mahalanobis distances from a minimum covariance determinant (MCD) fit.

    Runs concentration steps with exact ranks from multiple random starts, then the standard reweighting step.
    """
    rng, (n_samples, n_features) = np.random.default_rng(0), points.shape

    def distances(subset: np.ndarray, fraction: float) -> np.ndarray:
        cov = (
            np.cov(subset.T, bias=True)
            * fraction
            / chi_square_cdf(distance_quantile(fraction, n_features), n_features + 2)
        )
        centered = points - subset.mean(axis=0)
        return (centered @ np.linalg.inv(cov) * centered).sum(axis=1)

    subsets = [
        points[rng.choice(n_samples, n_features + 2, replace=False)] for _ in range(15)
    ]
    for _ in range(25):
        subsets = [
            points[
                np.argsort(distances(candidate, support))[: int(support * n_samples)]
            ]
            for candidate in subsets
        ]
    best_subset = min(subsets, key=lambda candidate: np.linalg.det(np.cov(candidate.T)))
    return distances(
        points[distances(best_subset, support) <= distance_quantile(0.975, n_features)],
        0.975,
    )


@pytest.mark.parametrize(
    "share, degrees, tabulated",
    [(0.95, 1, 3.841), (0.975, 2, 7.378), (0.5, 5, 4.351), (0.999, 6, 22.458)],
)
def test_chi_square_quantiles(share, degrees, tabulated):
    assert distance_quantile(share, degrees) == pytest.approx(tabulated, abs=1e-3)


def test_statistics_of_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "A ",
        "b\n",
        "\n",
        " \r\n",
        "#|\t",
        "😀\xa0 ",
        "a a a a\n",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(70)))) for i in range(400)
    ]
    rows += [(1000 + count, "x " * count) for count in (7, 8, 9)]
    stats_df = text_statistics(table(spark, rows))
    assert "Python" not in stats_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, stats_df.select(*BASE_COLUMNS).collect())) == [
        reference_statistics(*row) for row in rows
    ]


def test_per_stratum_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    correlated = rng.multivariate_normal(
        [0, 0, 0], [[1, 0.95, 0], [0.95, 1, 0], [0, 0, 4]], 800
    )
    strata = [
        np.vstack([correlated, rng.normal([4, -4, 0], 0.5, (200, 3))]),
        rng.normal(50, 3, (600, 3)),
    ]
    rows = [
        (stratum, i, *point)
        for stratum, points in enumerate(strata)
        for i, point in enumerate(points.tolist())
    ]
    points = table(
        spark, rows, "stratum long, place long, x0 double, x1 double, x2 double"
    )
    distances_df = with_distances(points, fit_mcd(points, [0.01] * 3), 3).orderBy(
        "stratum", "place"
    )
    actual = np.array([row.distance for row in distances_df.collect()])
    expected = np.concatenate(
        [reference_mcd_distances(stratum_points) for stratum_points in strata]
    )
    assert np.sqrt(actual) == pytest.approx(np.sqrt(expected), rel=0.03, abs=0.05)
    assert actual[800:1000].min() > distance_quantile(0.9999, 3)


def test_quality_is_evaluated_per_source(spark):
    rng = random.Random(2)

    def pipe_delimit(text: str) -> str:
        return text.replace(" ", " | ")

    rows = [
        (i, generate_text(rng, rng.randint(30, 400)), "aa", "news") for i in range(100)
    ]
    rows += [
        (100 + i, pipe_delimit(generate_text(rng, 80 + i)), "aa", "tables")
        for i in range(31)
    ]
    rows += [
        (200, generate_text(rng, 100), "aa", "tiny"),
        (201, pipe_delimit(generate_text(rng, 100, "bb")), "bb", "news"),
    ]
    outliers = [
        (pipe_delimit(generate_text(rng, 100)), "news"),
        (generate_text(rng, 100).upper(), "tiny"),
    ]
    outliers += [(generate_text(rng, 100).upper(), "news")] * 300
    rows += [(300 + i, text, "aa", source) for i, (text, source) in enumerate(outliers)]
    verdicts = {
        row.doc_id: row for row in evaluate_quality(table(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in verdicts.items() if row.kept} == {
        row[0] for row in rows if row[0] < 300
    }
    assert verdicts[201].distance is None and not any(
        row.base_failed for row in verdicts.values()
    )


def test_edge_case_rows(strained_spark):
    rows = edge_case_documents()
    verdicts = evaluate_quality(
        with_conflicting_columns(table(strained_spark, rows)), min_documents=10
    ).collect()
    assert Counter(row[:6] for row in verdicts) == Counter(
        reference_statistics(*row[:2]) for row in rows
    )
    assert all(
        row.kept == (row.n_words >= 20) and row.base_failed != row.kept
        for row in verdicts
    )


def test_quality_verdicts_on_sample_data(spark, medium_dir):
    verdicts = quality_verdicts(spark, medium_dir).collect()
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    assert sorted(row[:6] for row in verdicts) == sorted(
        reference_statistics(*row[:2]) for row in docs
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in verdicts
    )
    labels = {
        row.doc_id: row.quality
        for row in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()
    }
    assert (
        np.mean(
            [
                row.kept
                for row in verdicts
                if labels.get(row.doc_id) == 1 and not row.base_failed
            ]
        )
        > 0.97
    )
    assert np.mean([row.kept for row in verdicts if labels.get(row.doc_id) == 0]) < 0.2


def test_empty_input(spark):
    assert evaluate_quality(table(spark, [])).count() == 0
