"""Test sampling exponent selection and how closely the sampled rows match the target source weights."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.made_up import edge_case_documents, table, with_conflicting_columns
from theragraph.llm.mixing import (
    MixtureConfig,
    choose_exponent,
    mix_sources,
    schedule_mixture,
)
from theragraph.llm.queries import source_mixture

SIZES = np.array([10.0, 100.0, 5000.0])
SOURCES = np.array([2.0, 1.0, 1.0])


def skewed_documents() -> list[tuple]:
    rng = random.Random(1)
    sources = ["web"] * 3000 + ["books"] * 600 + [None] * 150
    return [
        (i, "w " * rng.randint(1, 20), "aa", source) for i, source in enumerate(sources)
    ]


def temperature_weights(exponent: float) -> np.ndarray:
    scaled_sizes = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return scaled_sizes / scaled_sizes.sum()


def test_exponent_achieves_target_entropy():
    weights = temperature_weights(
        choose_exponent(SIZES, SOURCES, MixtureConfig(entropy=0.7, max_epochs=1000))
    )
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.7 * math.log(4))


def test_max_epochs_overrides_target_entropy():
    weights = temperature_weights(
        choose_exponent(
            SIZES, SOURCES, MixtureConfig(entropy=1, max_epochs=3, budget=0.5)
        )
    )
    assert weights[0] * 0.5 * 5120 / 10 == pytest.approx(3)


def test_exponent_bounds_and_infeasible_budget():
    assert choose_exponent(SIZES, SOURCES, MixtureConfig(entropy=0.01)) == 1
    assert choose_exponent(
        SIZES, SOURCES, MixtureConfig(entropy=1, max_epochs=1000)
    ) == pytest.approx(0, abs=1e-6)
    with pytest.raises(ValueError):
        choose_exponent(SIZES, SOURCES, MixtureConfig(max_epochs=2, budget=3))


def test_each_source_meets_token_quota_in_permuted_blocks(spark):
    rows = skewed_documents()
    token_counts = {row[0]: len(row[1].split()) for row in rows}
    sampled_rows = schedule_mixture(
        table(spark, rows), MixtureConfig(entropy=0.9, max_epochs=5)
    ).collect()
    sizes = {
        source: sum(token_counts[row[0]] for row in rows if row[3] == source)
        for source in ("web", "books", None)
    }
    scaled_sizes = {
        source: size ** sampled_rows[0].exponent for source, size in sizes.items()
    }
    for source, size in sizes.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        quota = round(
            scaled_sizes[source] / sum(scaled_sizes.values()) * sum(sizes.values())
        )
        assert 0 <= sum(token_counts[row.doc_id] for row in source_rows) - quota < 20
        assert sum(
            token_counts[row.doc_id] for row in source_rows if row.progress < 0.5
        ) == pytest.approx(quota / 2, rel=0.1)
        doc_counts = Counter(row.doc_id for row in source_rows)
        assert {doc_counts[row[0]] for row in rows if row[3] == source} == {
            quota // size,
            quota // size + 1,
        }

    blocks = defaultdict(set)
    for row in (row for row in sampled_rows if row.source is None):
        blocks[row.epoch, row.turn].add(row.doc_id)
    first, second = (
        [frozenset(blocks[key]) for key in sorted(blocks) if key[0] == epoch]
        for epoch in (0, 1)
    )
    assert first != second and set(first) == set(second)


def test_sampling_depends_on_seed_not_execution_plan(spark, strained_spark):
    def count_sampled_docs(docs, seed: int) -> Counter:
        return Counter(
            row.doc_id for row in mix_sources(docs, MixtureConfig(seed=seed)).collect()
        )

    rows = skewed_documents()
    repartitioned = table(strained_spark, rows[::-1]).repartition(5)
    assert (
        count_sampled_docs(repartitioned, 0)
        == count_sampled_docs(table(spark, rows), 0)
        != count_sampled_docs(table(spark, rows), 1)
    )


def test_full_epochs_preserve_edge_case_rows(spark):
    docs = with_conflicting_columns(
        table(spark, edge_case_documents() + [(900, None, "aa", "wordless")])
    )
    mixed = mix_sources(docs, MixtureConfig(entropy=0, budget=2))
    assert mixed.columns == docs.columns
    assert Counter(map(str, mixed.collect())) == Counter(
        str(row) for row in 2 * docs.collect() if row.doc_id != 900
    )


def test_custom_token_counts_and_conflicting_output_columns(spark):
    docs = with_conflicting_columns(
        table(
            spark, [(i, "same", "aa", "big" if i > 9 else "small") for i in range(40)]
        )
    )
    sampled_rows = schedule_mixture(
        docs, MixtureConfig(entropy=1), tokens=lit(7)
    ).collect()
    assert Counter((row.source, row.epoch) for row in sampled_rows) == {
        ("big", 0): 20,
        ("small", 0): 10,
        ("small", 1): 10,
    }


def test_query_meets_token_budget_without_shuffling_texts(spark, medium_dir):
    mixture = source_mixture(spark, medium_dir)
    assert (
        "Exchange hashpartitioning"
        not in mixture._jdf.queryExecution().executedPlan().toString()
    )
    total_tokens = sum(
        len(row.text.split())
        for row in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    )
    assert 0.8 <= mixture.agg(F.sum("n_tokens")).first()[0] / total_tokens < 0.85


def test_empty_input(spark):
    assert mix_sources(table(spark, [])).count() == 0
