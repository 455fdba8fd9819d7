"""Test benchmark leak detection against a brute-force search that fingerprints and compares every window-item pair."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import (
    ITEM_SCHEMA,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from theragraph.llm.batches import to_bits
from theragraph.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    hash_shingles,
    mark_leaks,
    compute_shingle_weights,
)
from theragraph.llm.hamming_index import HammingIndex
from theragraph.llm.queries import benchmark_leaks


def reference_leaks(text: str, items: list, config: MatchConfig) -> list[tuple]:
    shingle_weights = {
        shingle: weight
        for item in items
        for shingle, weight in zip(item.shingles, item.weights)
    }

    def sum_weights(shingles) -> int:
        return sum(shingle_weights.get(shingle, 256) for shingle in shingles)

    def compute_simhash(shingles: list[int]) -> np.ndarray:
        return (
            np.array([sum_weights([shingle]) for shingle in shingles])
            @ (2 * to_bits(np.array(shingles)).astype(int) - 1)
            > 0
        )

    shingles = hash_shingles([text], config.shingle_words)[0].view(np.int64).tolist()
    leaks = []
    for item in items if shingles else []:
        matches = []
        for start in range(max(len(shingles) - len(item.shingles), 0) + 1):
            window = shingles[start : start + len(item.shingles)]
            distance = int(
                (compute_simhash(window) != compute_simhash(item.shingles)).sum()
            )
            overlap = Counter(window) & Counter(item.shingles)
            similarity = (
                2
                * sum_weights(overlap.elements())
                / sum_weights(window + item.shingles)
            )
            if distance <= config.radius and similarity >= config.min_similarity:
                matches.append((similarity, item.item_id, start, distance))
        leaks += sorted(matches, key=lambda match: -match[0])[:1]
    return sorted(leaks, reverse=True)


@pytest.mark.parametrize(
    "count, radius",
    [(0, 3), (50, 0), (50, 2), (300, 7), (300, 20), (9000, 11), (70_000, 9)],
)
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(count, radius):
    rng = random.Random(count + radius)
    queries = [rng.getrandbits(64) for _ in range(5)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), radius + rng.randint(0, 1)))
        for _ in range(count)
    )
    stored = [rng.choice(queries) ^ mask for mask in flip_masks]
    index = HammingIndex(np.array(stored, np.uint64), np.arange(count) % 2, radius)
    pairs = (
        (q, s, (query ^ stored[s]).bit_count())
        for q, query in enumerate(queries)
        for s in range(1, count, 2)
    )
    assert index.near(np.array(queries, np.uint64), 1) == {
        pair for pair in pairs if pair[2] <= radius
    }


def test_shingles_ignore_case_punctuation_and_adjacent_texts():
    texts = [
        "",
        "Größe: eins, zwei\n(3) ﬁn",
        "too short",
        "GRÖSSE!! EINS ZWEI 3 FIN.",
        "eins Größe zwei 3 fin",
    ]
    empty, first, short, second, reordered = (
        hashes.tolist() for hashes in hash_shingles(texts, 5)
    )
    assert empty == short == [] and len(first) == 1
    assert first == second == hash_shingles(texts[1:2], 5)[0].tolist() != reordered


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(3, 0.5, 14, index_shingles=120)]
)
def test_edited_and_truncated_leaks_match_brute_force(spark, matching):
    rng = random.Random(1)
    preamble = generate_text(rng, 12)
    items = [
        f"{preamble * (i % 2)} {generate_text(rng, size)}"
        for i, size in enumerate((9, 20, 32, 20, 55, 41))
    ]
    items.append("la " * 30)
    texts = []
    for _ in range(60):
        words = [
            rng.choices((word, "other"), (25, 1))[0]
            for word in rng.choice(items).split()
        ]
        words = words[rng.choice((0, 0, 3, 9)) :]
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.choice((0, 15))),
                    *words,
                    generate_text(rng, rng.choice((0, 15))),
                ]
            )
        )
    texts += [f"{generate_text(rng, 250)} {items[0]} {items[2]} {items[0]}", preamble]
    benchmark = table(spark, list(enumerate(items)), ITEM_SCHEMA)
    weighted_items = compute_shingle_weights(
        benchmark, matching.shingle_words
    ).collect()
    marked = (
        mark_leaks(table(spark, list(enumerate(texts))), benchmark, matching)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.leaks)) for row in marked] == [
        reference_leaks(text, weighted_items, matching) for text in texts
    ]
    assert (
        15 < sum(bool(row.leaks) for row in marked) < 60 and len(marked[-2].leaks) == 2
    )


def test_shingle_weights_discount_shared_instructions_but_not_duplicate_items(spark):
    items = [
        (1, "pick one answer below cats"),
        (2, "pick one answer below dogs"),
        (3, "pick one answer below dogs"),
    ]
    for item in compute_shingle_weights(table(spark, items, ITEM_SCHEMA), 4).collect():
        assert item.weights == [162, 256]


def test_edge_case_rows(strained_spark):
    rows = edge_case_documents()
    suffix = " ".join(next(row[1] for row in rows if row[0] == 105).split()[-30:])
    items = [
        (None, suffix),
        (1, rows[0][1]),
        (1, rows[0][1]),
        (2, None),
        (3, ""),
        (4, "Ka"),
    ]
    docs = with_conflicting_columns(table(strained_spark, rows))
    benchmark = table(strained_spark, items, ITEM_SCHEMA)
    marked = mark_leaks(docs, with_conflicting_columns(benchmark)).filter(
        "size(leaks) > 0"
    )
    assert sorted(map(tuple, marked.select("doc_id", "leaks.item_id").collect())) == [
        (0, [1])
    ] * 3 + [(105, [None])]
    assert drop_contaminated(docs, benchmark).collect() == [
        row for row in docs.collect() if row.doc_id not in (0, 105)
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            table(spark, [(1, "a b c d e f")]), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        mark_leaks(
            table(spark, []), table(spark, [(1, "a b c d e f")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_finds_verbatim_leaks_in_sample_data_without_shuffle(spark, medium_dir):
    items = [
        row.text.casefold()
        for row in spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()
    ]
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    expected_ids = {
        row.doc_id for row in docs if any(item in row.text.casefold() for item in items)
    }
    leaks = benchmark_leaks(spark, medium_dir)
    plan = leaks._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("evaluate(") == 1
    assert (
        expected_ids
        and {row.doc_id for row in leaks.collect() if row.contaminated} == expected_ids
    )
