"""Test the pipeline end to end on injected cases, and each stage on edge cases and empty input."""

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.made_up import (
    ITEM_SCHEMA,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from theragraph.sources.workspace import materialize

STAGE_NAMES = [name for name, _ in STAGES]


def test_each_stage_handles_its_injected_cases(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    table(spark, [(0, benchmark_text)], ITEM_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    clean = [
        (i, generate_text(rng, 900, lang), lang, "web" if i % 5 else "books")
        for i, lang in enumerate(["aa", "bb"] * 50)
    ]
    injected = [
        (200, "123 456 !!!", "aa", "web"),
        (201, clean[0][1], "aa", "web"),
        (202, clean[2][1].upper() + " ka", "aa", "web"),
        (
            203,
            f"{generate_text(rng, 200)} {benchmark_text.upper()} {generate_text(rng, 200)}",
            "aa",
            "web",
        ),
    ]
    docs, results = table(spark, clean + injected), []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    for rows, remaining_ids in zip(results, ([201, 202, 203], [203], [])):
        assert sorted(row.doc_id for row in rows) == [*range(100), *remaining_ids]
    mixed, sharded = results[3:]
    assert Counter(row.source for row in mixed) == {"web": 47, "books": 34}
    assert Counter(row[:4] for row in sharded) == Counter(map(tuple, mixed))
    assert len({(row.shard, row.slot) for row in sharded}) == len(mixed)


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_edge_case_rows_pass_through_unchanged(spark, small_dir, name):
    docs = with_conflicting_columns(table(spark, edge_case_documents()))
    result = materialize(dict(STAGES)[name](spark, docs, small_dir))
    assert result.columns == docs.columns
    overwritten_columns = ("shard", "slot") if name == "sharding" else ()
    rows = set(map(str, result.drop(*overwritten_columns).collect()))
    assert len(rows) > 20 and rows <= set(
        map(str, docs.drop(*overwritten_columns).collect())
    )


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_empty_input(spark, small_dir, name):
    assert dict(STAGES)[name](spark, table(spark, []), small_dir).collect() == []


def test_pipeline_on_sample_data(spark, small_dir):
    result = run(spark, small_dir)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert result.select("shard").distinct().count() == 40
