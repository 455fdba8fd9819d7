"""Test skew-resistant joins, row numbering and similarity joins against reference implementations."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number, spark_partition_id

from tests import brute_force
from tests.building import create_df, collect_sorted
from tests.comparing import select
from theragraph.functions.stats import with_overlap_p_value
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.degrees import with_count
from theragraph.operators.edit_distance import find_fuzzy_matches
from theragraph.operators.joins import (
    anti_join,
    fan_out,
    semi_join,
    lookup,
    prefilter_for_join,
    filter_new_rows,
)
from theragraph.operators.overlap import join_overlapping, find_similar_sets
from theragraph.operators.ranking import number_rows, sort_by_name
from theragraph.plans.requests import fuzzy_name_search
from theragraph.session import FORCE_SKEW_SPLIT

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)
keys = st.lists(st.sampled_from([0, 0, 0, 1, 2, None]), max_size=40)


def reference_lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


@few_examples
@given(left=keys, right=keys)
def test_fan_out_matches_inner_join(strained_spark, left, right):
    joined = fan_out(
        create_df(strained_spark, enumerate(left), "a int, key int"),
        create_df(strained_spark, enumerate(right), "b int, key int"),
        "key",
    )
    pairs = itertools.product(enumerate(left), enumerate(right))
    assert collect_sorted(joined) == sorted(
        (key, a, b)
        for (a, key), (b, other_key) in pairs
        if key is not None and key == other_key
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_fan_out_spreads_hot_key_across_partitions(request, session):
    df = create_df(
        request.getfixturevalue(session),
        [(i, "hub") for i in range(120)],
        "a int, key string",
    )
    partition_counts = (
        fan_out(df.distinct(), df.toDF("b", "key"), "key")
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [size for _, size in collect_sorted(partition_counts)]
    assert sum(sizes) == 120 * 120
    assert max(sizes) < 0.4 * sum(sizes)


@pytest.mark.parametrize("forced", ["true", "false"])
def test_chained_lookups_on_aggregates_split_hot_key(spark, forced):
    session = spark.newSession()
    session.conf.set(FORCE_SKEW_SPLIT, forced)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(0, 90_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, -1, id) as key"
    )
    joined = lookup(with_count(df, "key", "size"), df.groupBy("key").max("id"), "key")
    rows = joined.withColumn("task", spark_partition_id()).collect()
    hot_key_rows_per_task = Counter(row.task for row in rows if row.size == 30_000)
    assert hot_key_rows_per_task.total() == 30_000
    assert max(hot_key_rows_per_task.values()) <= 5000


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_semi_and_anti_joins_handle_duplicate_and_null_keys(request, session):
    spark = request.getfixturevalue(session)
    left = create_df(spark, [(1, "a"), (2, "b"), (3, None)], "n int, key string")
    right = create_df(spark, [("a",), ("a",), (None,)], "key string")
    assert collect_sorted(semi_join(left, right, "key")) == [(1, "a")]
    assert collect_sorted(anti_join(left, right, "key")) == [(2, "b"), (3, None)]


@pytest.mark.parametrize("group", [["key"], []])
def test_number_rows_matches_window_when_groups_span_partitions(scattered_spark, group):
    df = scattered_spark.range(3000).selectExpr(
        "xxhash64(id) as value", "nullif(greatest(id % 40, 20), 25) as key"
    )
    expected = df.withColumn(
        "n", row_number().over(Window.partitionBy(*group).orderBy(desc("value")))
    )
    assert collect_sorted(
        number_rows(df, group, [desc("value")], "n")
    ) == collect_sorted(expected)


def test_names_sort_by_code_point_with_nulls_last(spark):
    names = ["", "Z", "a", "a", "\N{FULLWIDTH LATIN SMALL LETTER Z}", "\N{PILL}", None]
    df = create_df(
        spark, reversed(list(enumerate(names, start=1))), "id int, name string"
    )
    assert all(
        row.position == row.id for row in sort_by_name(df, "name", "id").collect()
    )


@pytest.mark.parametrize(
    ("min_jaccard", "min_shared", "min_size"),
    [(0.5, 3, 1), (0.1, 3, 1), (0.5, 1, 5), (1, 1, 1)],
)
def test_find_similar_sets_matches_brute_force(
    spark, min_jaccard, min_shared, min_size
):
    rng = random.Random(1)
    sets = [
        {int(30 * rng.random() ** 3) for _ in range(rng.randrange(1, 25))}
        for _ in range(90)
    ]
    sets += sets[:4]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in itertools.combinations(enumerate(sets), 2)
        if len(set_a & set_b)
        >= max(min_shared, Fraction(str(min_jaccard)) * len(set_a | set_b))
        and min(len(set_a), len(set_b)) >= min_size
    ]
    members = create_df(
        spark,
        [(owner, item) for owner, items in enumerate(sets) for item in items],
        "owner int, item int",
    )
    assert (
        expected
        and collect_sorted(
            find_similar_sets(members, min_jaccard, min_shared, min_size)
        )
        == expected
    )


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_join_overlapping_is_complete_and_prunes_hub_only_pairs(spark, min_shared):
    left, right = (brute_force.random_links(25, 200, seed) for seed in (1, 2))
    tables = create_df(spark, left, "a int, item int"), create_df(
        spark, right, "b int, item int"
    )
    rows = collect_sorted(
        join_overlapping(*tables, ["item"], ["a", "b"], min_shared, hub_size=6).select(
            "a", "b", "item"
        )
    )
    actual_overlaps = brute_force.build_adjacency(((a, b), item) for a, b, item in rows)
    all_overlaps = brute_force.build_adjacency(
        ((a, b), item)
        for a, item in left
        for b, other_item in right
        if item == other_item
    )
    assert len(rows) == len(set(rows))
    assert all(items == all_overlaps[pair] for pair, items in actual_overlaps.items())
    assert all(
        pair in actual_overlaps
        for pair, items in all_overlaps.items()
        if len(items) >= min_shared
    )
    assert ({0} in actual_overlaps.values()) == (min_shared == 1)


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_matches_brute_force(spark, max_edits):
    # Generate random strings, plus variants of each with cumulative random edits.
    rng = random.Random(2)
    alphabet = "ab \N{LATIN SMALL LETTER E WITH ACUTE}\N{PILL}"
    texts = {""}
    for length in [*range(1, 28), 70]:
        text = "".join(rng.choices(alphabet, k=length))
        for _ in range(12):
            texts.add(text)
            position = rng.choice([0, len(text), *range(len(text))])
            text = (
                text[:position]
                + rng.choice(["", "", *alphabet])
                + text[position + rng.randrange(2) :]
            )
    candidate_pairs = (
        (a, b)
        for a, b in itertools.product(texts, repeat=2)
        if abs(len(a) - len(b)) <= max_edits
    )
    distances = ((a, b, brute_force.edit_distance(a, b)) for a, b in candidate_pairs)
    df = create_df(spark, zip(texts), "text string")
    assert collect_sorted(find_fuzzy_matches(df, df, max_edits)) == sorted(
        row for row in distances if row[2] <= max_edits
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_fuzzy_name_search(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    diseases = select(
        "id, name FROM entities WHERE kind = 'Disease' AND name <> ''", data_dir
    )
    expected = []
    for (search_term,) in select(
        "DISTINCT argument FROM requests WHERE command = 'name' AND argument <> ''",
        data_dir,
    ):
        candidates = [
            (
                search_term,
                disease_id,
                name,
                brute_force.edit_distance(
                    reference_lower_ascii(search_term), reference_lower_ascii(name)
                ),
            )
            for disease_id, name in diseases
            if abs(len(name) - len(search_term)) <= 2
        ]
        min_distance = min([2, *(row[3] for row in candidates)])
        expected += [row for row in candidates if row[3] == min_distance]
    assert collect_sorted(fuzzy_name_search(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize(
    ("population", "cases"),
    [
        (12, [(2, 3, 4), (12, 12, 12), (5, 7, 10), (2, 2, 2)]),
        (4000, [(2, 1500, 1500), (600, 1500, 1500), (40, 60, 50), (2, 21, 22)]),
        (10**10, [(2, 30, 5000), (9, 300, 10**8)]),
    ],
)
def test_overlap_p_values_match_exact_hypergeometric_tail(spark, population, cases):
    df = create_df(spark, cases, "hits bigint, draws bigint, marked bigint")
    for hits, draws, marked, p_value in with_overlap_p_value(
        df, *df.columns, population
    ).collect():
        tail_outcomes = sum(
            math.comb(marked, i) * math.comb(population - marked, draws - i)
            for i in range(hits, draws + 1)
        )
        assert p_value == pytest.approx(
            tail_outcomes / math.comb(population, draws), rel=1e-9, abs=0
        )


def test_prefilter_prunes_stored_rows_when_batch_exceeds_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    stored = session.range(100_000)
    batch = session.range(98_000, 102_000)
    prefiltered_ids = {
        row.id for row in prefilter_for_join(stored, batch, "id").collect()
    }
    assert (
        prefiltered_ids >= set(range(98_000, 100_000)) and len(prefiltered_ids) < 10_000
    )
    assert collect_sorted(filter_new_rows(batch, stored, ["id"])) == list(
        zip(range(100_000, 102_000))
    )
    assert (
        prefilter_for_join(stored, batch.selectExpr("int(id) as id"), "id")
        .filter("id >= 98000")
        .count()
        == 2000
    )


def test_bloom_filter_scales_with_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    prefiltered = prefilter_for_join(
        session.range(200_000), session.range(20_000), "id"
    )
    assert (
        prefiltered.filter("id < 20000").count() == 20_000
        and prefiltered.count() < 25_000
    )
