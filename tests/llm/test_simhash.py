"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import itertools
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from tests.llm.made_up import (
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from theragraph.llm.covering import covering_masks, group_fingerprints, spanning_links
from theragraph.llm.queries import near_duplicates
from theragraph.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from theragraph.llm.union_find import find_component_roots

ALL_BITS = (1 << 64) - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pieces(vertices: set[int], edges) -> set[frozenset[int]]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def reference_groups(fingerprints: set[int], radius: int) -> set[frozenset[int]]:
    pairs = itertools.combinations(fingerprints, 2)
    return pieces(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= radius),
    )


def reference_components(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    group_by_fp = {
        fp: group
        for group in reference_groups({fp for _, fp in doc_fingerprints}, 4)
        for fp in group
    }
    min_doc_ids = {}
    for doc_id, fp in sorted(pair for pair in doc_fingerprints if pair[0] is not None):
        min_doc_ids.setdefault(group_by_fp[fp], doc_id)
    return Counter(
        (doc_id, fp, min_doc_ids.get(group_by_fp[fp]))
        for doc_id, fp in doc_fingerprints
    )


def generate_fingerprint_cluster(
    rng: random.Random, count: int, max_flips: int
) -> set[int]:
    center = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips)))
        for _ in range(count)
    )
    return {(center ^ mask) - (1 << 63) for mask in flip_masks}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = covering_masks(radius)
    masks_by_bit = [
        sum(1 << i for i, mask in enumerate(masks) if mask >> bit & 1)
        for bit in range(64)
    ]
    mismatch_bitsets = {0}
    for _ in range(radius):
        mismatch_bitsets = {
            acc | bitset for acc in mismatch_bitsets for bitset in masks_by_bit
        }
    assert (1 << len(masks)) - 1 not in mismatch_bitsets


def test_two_mask_levels_bound_bucket_size():
    assert (
        min(
            refined.bit_count()
            for mask in covering_masks(4)
            for refined in covering_masks(4, mask)
        )
        >= 48
    )


@pytest.mark.parametrize("crowded_bucket", [5, 10_000])
def test_spanning_links_match_all_pairs_components(spark, crowded_bucket):
    rng = random.Random(2)
    fingerprints = generate_fingerprint_cluster(
        rng, 900, 7
    ) | generate_fingerprint_cluster(rng, 200, 4)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    edges = spanning_links(
        table(session, [(fp,) for fp in fingerprints], "fingerprint long"),
        4,
        crowded_bucket,
    )
    assert pieces(fingerprints, edges.collect()) == reference_groups(fingerprints, 4)


def test_grouping_is_transitive_and_splits_at_hamming_distance_five(strained_spark):
    fingerprints = [(1 << bits) - 1 for bits in (0, 4, 8, 12, 16, 21, 25)]
    grouped = group_fingerprints(
        table(strained_spark, [(fp,) for fp in fingerprints], "fingerprint long"), 4
    )
    groups = [row.group_id for row in grouped.orderBy("fingerprint").collect()]
    assert groups == [groups[0]] * 5 + [groups[5]] * 2 and groups[0] != groups[5]


def test_components_that_span_many_tasks(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(-150, -1)] + [
        (1000, i) for i in range(1001, 1100)
    ]
    edges += [tuple(rng.sample(range(300), 2)) for _ in range(150)]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    roots = dict(
        find_component_roots(
            table(session, edges, "src long, dst long"), links_per_task=60
        ).collect()
    )
    actual = {
        frozenset(vertex for vertex in roots if roots[vertex] == root)
        for root in set(roots.values())
    }
    assert actual == pieces({endpoint for edge in edges for endpoint in edge}, edges)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    row = (
        table(spark, [(1, "  Über\tTHE Hill ")])
        .select(simhash("text"), xxhash64(lit("Über the hill")))
        .first()
    )
    assert row[0] == row[1]


def test_edge_case_rows(spark):
    rows = edge_case_documents()
    groups = near_duplicate_groups(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in groups
    )
    assert actual == reference_components(rows)


def test_near_duplicates_on_sample_data(spark, medium_dir):
    actual = Counter(
        (row[0], row[1], row[2]) for row in near_duplicates(spark, medium_dir).collect()
    )
    expected = reference_components(
        spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    )
    assert actual == Counter(
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in expected.elements()
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 3000)
    short_text = generate_text(rng, 40)
    null_id_text = generate_text(rng, 40)
    rows = [
        (None, long_text),
        (7, long_text + " end"),
        (9, long_text.upper()),
        *[(2, short_text)] * 2,
        *[(None, null_id_text)] * 2,
    ]
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted(deduplicated, key=str) == sorted(
        [docs.collect()[i] for i in (1, 3, 5)], key=str
    )


def test_empty_input(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0
