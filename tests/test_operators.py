"""Compare generic operators with brute-force results on skewed data with one hot key."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    sort_array,
    spark_partition_id,
)

from forecourt import limits
from forecourt.operators import itemsets, similar_sets
from forecourt.operators.components import connected_components
from forecourt.operators.itemsets import find_frequent_itemsets
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordered import OrderedGroups
from forecourt.operators.similar_sets import find_nearest_sets
from forecourt.operators.skew import SkewProfile, repartition_by_group
from forecourt.operators.terms import count_words, count_words_with_first_seen
from tests.comparing import assert_same_rows


def tasks_per_key(rows) -> dict:
    assignments_df = rows.select("key", spark_partition_id().alias("task"))
    return dict(assignments_df.groupBy("key").agg(count_distinct("task")).collect())


def test_repartition_by_group_splits_only_hot_key(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 50) AS key", "string(id) AS text"
    )
    repartitioned_df = repartition_by_group(df, ["key"], "text")
    task_counts = tasks_per_key(repartitioned_df)
    assert task_counts.pop(None) > 2
    assert set(task_counts.values()) == {1}
    assert (
        repartitioned_df.exceptAll(df).isEmpty() and repartitioned_df.count() == 30_000
    )


def test_repartition_by_group_splits_identical_rows(spark):
    duplicates_df = spark.range(30_000, numPartitions=1).selectExpr(
        "1 AS key", "'same' AS text"
    )
    assert tasks_per_key(repartition_by_group(duplicates_df, ["key"], "text"))[1] > 2


def test_repartition_by_group_is_independent_of_input_order(spark):
    def get_partition_assignments(ids_df):
        df = ids_df.selectExpr("1 AS key", "string(id % 700) AS text")
        return repartition_by_group(df, ["key"], "text").select(
            "text", spark_partition_id()
        )

    assert_same_rows(
        get_partition_assignments(spark.range(0, 3000, 1, 1)),
        get_partition_assignments(spark.range(2999, -1, -1, 1)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(any_spark, how):
    facts = any_spark.range(600, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 4, nullif(id % 50, 1)) AS key", "id"
    )
    lookup = any_spark.range(40).selectExpr(
        "int(nullif(id % 30, 2)) AS key", "-id AS value"
    )
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_lookup_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    large_scale_spark,
):
    facts = large_scale_spark.range(600, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 4, id) AS key"
    )
    assert (
        tasks_per_key(
            lookup_join(facts, large_scale_spark.range(600).toDF("key"), ["key"])
        )[4]
        > 2
    )


@pytest.mark.parametrize("skewed", [True, False])
def test_ordered_groups_match_sequential_reference(any_spark, skewed):
    rng = random.Random(7)
    keys = ["hot"] * 8 + ["a", "z", None]
    rows = [
        (rng.choice(keys), i, rng.randrange(4), i if i % 90 == 5 else None)
        for i in range(300)
    ]
    df = any_spark.createDataFrame(rows, "key string, at int, weight int, mark int")
    result = (
        OrderedGroups.of(df, ["key"], ["at"], skewed)
        .with_total(col("weight"), "total", before="before")
        .with_previous(col("mark"), "previous")
        .with_next(col("mark"), "next")
        .rows()
    )
    expected = []
    for key in set(keys):
        group = [row for row in rows if row[0] == key]
        weights = [row[2] for row in group]
        for position, row in enumerate(group):
            previous = next(
                (other[3] for other in reversed(group[:position]) if other[3]), None
            )
            following = next(
                (other[3] for other in group[position + 1 :] if other[3]), None
            )
            expected.append(
                (*row, sum(weights), sum(weights[:position]), previous, following)
            )
    assert_same_rows(result, expected)


def test_connected_components_handle_chain_star_and_cycles(any_spark):
    chain = random.Random(8).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, -1) for leaf in range(200, 280)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    components_df = connected_components(
        any_spark.createDataFrame(edges, "a bigint, b bigint")
    )
    members_df = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_same_rows(
        members_df, [(sorted(chain),), ([-1, *range(200, 280)],), ([300, 301],)]
    )


@pytest.mark.parametrize(
    "page_bytes", [64 << 20, 800], ids=["one page", "several pages"]
)
def test_frequent_itemsets_match_brute_force_subset_counts(
    spark, monkeypatch, page_bytes
):
    monkeypatch.setattr(itemsets, "_SMALLEST_PAGE_BYTES", 1)
    spark = spark.newSession()
    spark.conf.set(limits.BROADCAST_BYTES.key, page_bytes)
    rng = random.Random(9)
    baskets = [
        ["everywhere", *rng.sample("abcdefg", rng.randrange(6))] for _ in range(198)
    ] + [[], None]
    subsets = (
        combinations(sorted(basket or []), size)
        for basket in baskets
        for size in range(2, 8)
    )
    support_counts = Counter(
        subset for same_size_subsets in subsets for subset in same_size_subsets
    )
    result = find_frequent_itemsets(
        spark.createDataFrame([(basket,) for basket in baskets], "items array<string>"),
        0.07,
    )
    assert_same_rows(
        result,
        [
            (items, count, count / 200)
            for items, count in support_counts.items()
            if count >= 14
        ],
    )


def test_nearest_sets_match_all_pairs_jaccard_ranking(any_spark):
    rng = random.Random(10)
    sets = {
        f"o{i}": set(rng.sample("abcdefghijkl", rng.choice([1, 1, 2, 5, 11])))
        for i in range(50)
    }
    sets |= {f"twin{i}": {"a", "b"} for i in range(7)} | {"loner": {"z"}}
    expected = []
    for owner, items in sets.items():
        candidates = [
            (
                other,
                len(items & other_items),
                len(items & other_items) / len(items | other_items),
            )
            for other, other_items in sets.items()
        ]
        ranked = sorted(
            (entry for entry in candidates if entry[0] != owner and entry[1]),
            key=lambda e: (-e[2], e[0]),
        )
        expected += [
            (owner, rank, *entry) for rank, entry in enumerate(ranked[:3], start=1)
        ]
    members = [(owner, item) for owner, items in sets.items() for item in items]
    assert_same_rows(
        find_nearest_sets(
            any_spark.createDataFrame(members * 2, "owner string, item string"), 3
        ),
        expected,
    )


def test_candidate_pairs_scale_linearly_when_all_sets_share_an_item(spark, monkeypatch):
    session = spark.newSession()
    original_search = similar_sets._search
    pair_counts = Counter()
    session.conf.set(limits.MAX_ROWS_PER_TASK.key, 100)

    def counting_search(probe_df, index_df, k):
        probe_counts, index_counts = (
            Counter(side.select("block", "visited").collect())
            for side in (probe_df, index_df)
        )
        pair_counts[num_owners] += sum(
            count * index_counts[block_key] for block_key, count in probe_counts.items()
        )
        return original_search(probe_df, index_df, k)

    monkeypatch.setattr(similar_sets, "_search", counting_search)
    for num_owners in (200, 800):
        rng = random.Random(11)
        regional = [
            (owner, f"{owner // 20}/{item}")
            for owner in range(num_owners)
            for item in rng.sample(range(12), 8)
        ]
        members = regional + [
            (owner, item)
            for owner in range(num_owners)
            for item in ("popular", "common")
        ]
        find_nearest_sets(
            session.createDataFrame(members, "owner string, item string"), 3
        )
    assert pair_counts[800] < 6 * pair_counts[200]


def test_skew_profile_separates_hot_keys_without_splitting_groups(large_scale_spark):
    df = large_scale_spark.range(600).selectExpr(
        "IF(id % 3 = 0, NULL, id % 100) AS key"
    )
    regular_counts, hot_counts = (
        Counter(key for (key,) in side.collect())
        for side in SkewProfile.measure(df, ["key"]).parted(df)
    )
    assert hot_counts[None] == 200 and len(regular_counts) > 90
    assert (
        not regular_counts.keys() & hot_counts.keys()
        and (regular_counts + hot_counts).total() == 600
    )


def test_word_counts_split_only_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(15)
    texts = [
        (line % 50 if line % 3 else None, line, rng.choices(range(1000, 1040), k=3))
        for line in range(6000)
    ]
    counts, first_seen = Counter(), {}
    for key, line, words in texts:
        for position, word in enumerate([*map(str, words), None]):
            counts[key, word] += word is not None
            first_seen.setdefault((key, word), (line, position))
    rows = [
        (key, line, " ".join(map(str, words))) for key, line, words in reversed(texts)
    ]
    cars = session.createDataFrame(rows, "key int, line int, description string")

    counts_df = count_words(cars, ["key"])
    first_seen_df = count_words_with_first_seen(cars, ["key"], ["line"])
    assert_same_rows(counts_df, [(*pair, count) for pair, count in counts.items()])
    assert_same_rows(
        first_seen_df,
        [(*pair, count, first_seen[pair]) for pair, count in counts.items()],
    )
    for task_counts in map(tasks_per_key, (counts_df, first_seen_df)):
        assert task_counts.pop(None) > 2
        assert set(task_counts.values()) == {1}
