"""Test the generic operators against brute-force results, using both small-data and large-data plans."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import graphs
from tallyhouse.operators.as_of import lookup_as_of, build_timelines
from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.operators.dedup import first_per_key, last_per_key
from tallyhouse.operators.graphs import symmetrize_edges, connected_components, pagerank
from tallyhouse.operators.joins import lookup, left_join_for_aggregation, salted_lookup
from tallyhouse.operators.queues import allocate_fifo
from tallyhouse.operators.running import (
    running_maxima,
    running_sums,
    rank_distinct_values,
)
from tallyhouse.reports.baskets import find_frequent_itemsets, product_centrality
from tests.compare import assert_rows_equal
from tests.shops import make_df


@pytest.fixture(params=["spark", "large_scale_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def basket_contents(chance) -> list[list[int]]:
    """Return many small baskets, a few overlapping wide ones, an isolated pair and a single-item basket."""
    sizes = [1, 2, 2, 3, 4] * 6 + [9, 12, 12, 16]
    return [sorted(chance.sample(range(18), size)) for size in sizes] + [[50, 51], [60]]


def make_baskets(spark, contents: list[list[int]], tile: int) -> Baskets:
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(contents)
        for item in basket
    ]
    return Baskets(make_df(spark, "basket bigint, item bigint", rows), tile)


@pytest.mark.parametrize("join", [lookup, salted_lookup])
def test_lookups_are_null_safe_and_keep_unmatched_rows(session, join):
    rows = [(1, 1)] * 30 + [(None, 1), (1, None), (None, None), (0, 0), (2, 2)]
    lookup_rows = [(1, 1, "x"), (1, 1, "y"), (None, 1, "z"), (None, None, "n")]
    key_schema = "a bigint, b bigint"
    joined_df = join(
        make_df(session, key_schema, rows),
        make_df(session, f"{key_schema}, c string", lookup_rows),
        ["a", "b"],
    )
    assert_rows_equal(
        joined_df,
        [
            match
            for row in rows
            for match in [r for r in lookup_rows if r[:2] == row] or [(*row, None)]
        ],
    )


def test_salted_lookup_matches_int_and_bigint_keys(session):
    df = session.range(3).selectExpr("int(nullif(id, 2)) AS key")
    lookup_df = make_df(
        session, "key bigint, name string", [(1, "one"), (2**40, "too wide")]
    )
    assert_rows_equal(
        salted_lookup(df, lookup_df, ["key"]), [(0, None), (1, "one"), (None, None)]
    )


def test_salting_spreads_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(9000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(9000).toDF("key")

    def max_partition_rows(joined_df) -> int:
        return max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )

    assert max_partition_rows(lookup(skewed_df, lookup_df, ["key"])) > 4500
    assert max_partition_rows(salted_lookup(skewed_df, lookup_df, ["key"])) < 2500


def test_skewed_key_is_pre_aggregated_before_shuffle(large_scale_spark):
    skewed_df = large_scale_spark.range(900).selectExpr(
        "0L AS key", "id % 2 AS day", "1 AS amount"
    )
    joined_df = left_join_for_aggregation(
        skewed_df, make_df(large_scale_spark, "key bigint", [(0,)]), ["key"], by=["day"]
    )
    assert_rows_equal(joined_df, [(0, 0, 450), (0, 1, 450)])


def test_first_and_last_per_key_are_independent_of_partitioning(spark, chance):
    rows = [
        (key, position, None if position == 0 else position)
        for key in (None, 1)
        for position in range(9)
    ]
    shuffled_df = make_df(
        spark, "key bigint, place bigint, value bigint", chance.sample(rows, 18)
    ).repartition(5)
    assert_rows_equal(
        first_per_key(shuffled_df, ["key"], "place"), [(None, 0, None), (1, 0, None)]
    )
    assert_rows_equal(
        last_per_key(shuffled_df, ["key"], "place"), [(None, 8, 8), (1, 8, 8)]
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_sums_and_maxima_accumulate_across_partitions(session, chance, keys):
    rows = [
        (chance.choice([None, 1, 1, position]), position, chance.randrange(-9, 30))
        for position in range(60)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0] if keys else None].append(row)
    df = make_df(
        session,
        "key bigint, place bigint, value bigint",
        chance.sample(rows, len(rows)),
    )
    for operator, combine in [(running_sums, int.__add__), (running_maxima, max)]:
        expected = []
        for group in groups.values():
            cumulative = list(accumulate((row[2] for row in group), combine))
            expected += [
                (*row, value, cumulative[-1])
                for row, value in zip(group, cumulative, strict=True)
            ]
        assert_rows_equal(operator(df, keys, ["place"], "value"), expected)


def test_tied_values_have_same_rank(session, chance):
    values = [chance.choice([5, chance.randrange(12)]) for _ in range(50)]
    ranks_df = rank_distinct_values(
        make_df(session, "value bigint", [(value,) for value in values]),
        [],
        "value",
        descending=True,
    )
    assert_rows_equal(
        ranks_df,
        [
            (v, sum(other > v for other in values), values.count(v), 50)
            for v in set(values)
        ],
    )


def test_fifo_allocation_matches_per_unit_simulation(session, chance):
    entries = [
        (chance.choice([1, 1, 1, 2, 3]), chance.random() < 0.6, chance.randint(1, 6), n)
        for n in range(50)
    ]
    entries += [
        (4, True, 3, 0),
        (5, False, 3, 0),
        (6, True, 2, 0),
        (6, False, 2, 1),
        (6, True, 1, 2),
    ]
    queues = defaultdict(list)
    for key, is_demand, units, entry_id in entries:
        queues[key, is_demand] += [entry_id] * units
    expected = Counter(
        (key, demand_id, dict(enumerate(queues[key, False])).get(position))
        for key in range(1, 7)
        for position, demand_id in enumerate(queues[key, True])
    )
    entries_df = make_df(
        session, "key bigint, is_demand boolean, units bigint, number bigint", entries
    )
    allocations_df = allocate_fifo(
        entries_df.withColumn("entry", F.struct("number")), "key"
    )
    assert_rows_equal(
        allocations_df.select("key", "demand.number", "supply.number", "units"),
        [(*k, n) for k, n in expected.items()],
    )


def test_connected_components_handles_long_chains_and_hubs(spark, chance):
    chain = chance.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(1000, leaf) for leaf in range(1001, 1100)],
        (-1, -2),
        (-2, -1),
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        {-1, -2},
        set(chain),
        set(range(1000, 1100)),
    ]


def test_as_of_lookup_returns_latest_entry_on_or_before_day(spark):
    history_df = make_df(
        spark,
        "key bigint, day bigint",
        [(key, 2 * day) for key in range(10) for day in range(key)],
    )
    queries = [(key, day) for key in range(10) for day in (None, *range(-1, 18))]
    joined_df = make_df(spark, "key bigint, asked bigint", queries).join(
        build_timelines(history_df, "key"), "key", "left"
    )
    expected = [
        (key, day, None if day in (None, -1) or not key else 2 * min(day // 2, key - 1))
        for key, day in queries
    ]
    assert_rows_equal(
        joined_df.select("key", "asked", lookup_as_of("asked")["day"]), expected
    )


def test_pagerank_handles_split_hub_and_materializes_every_eight_iterations(
    large_scale_spark, monkeypatch
):
    calls = []
    original_walk = graphs._walk
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs, "_walk", lambda *args: calls.append("walk") or original_walk(*args)
    )
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df: calls.append("store") or original_materialize(df),
    )
    star_edges_df = symmetrize_edges(
        large_scale_spark.range(1, 100).selectExpr("0L AS a", "id AS b", "1 AS weight")
    )
    hub_score = (0.85 + 0.15 / 100) / 1.85
    expected = {0: hub_score} | dict.fromkeys(range(1, 100), (1 - hub_score) / 99)
    assert dict(pagerank(star_edges_df, edges_per_part=10).collect()) == pytest.approx(
        expected, rel=1e-3
    )
    assert calls.count("walk") == 8 * (calls.count("store") - 1)


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_frequent_pairs_are_exact_when_wide_baskets_are_deferred(
    spark, basket_contents, min_shared
):
    pair_counts = Counter(
        pair for basket in basket_contents for pair in combinations(basket, 2)
    )
    pairs_df = make_baskets(spark, basket_contents, tile=4).frequent_pairs(min_shared)
    assert_rows_equal(
        pairs_df,
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_shared],
    )


@pytest.fixture
def overlapping_contents(chance) -> list[list[int]]:
    """Return 40 wide baskets and many small ones, with heavily skewed item frequencies."""
    sizes = [60] * 40 + [2, 3] * 200
    return [
        sorted({int(150 * chance.random() ** 3) for _ in range(size)}) for size in sizes
    ] + [[140, 141]] * 60


def test_similar_pairs_are_exact_after_candidate_pruning(
    large_scale_spark, overlapping_contents
):
    item_counts = Counter(item for basket in overlapping_contents for item in basket)
    pair_counts = Counter(
        pair for basket in overlapping_contents for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n)
        for (a, b), n in pair_counts.items()
        if n >= 2 and 100 * n >= 30 * (item_counts[a] + item_counts[b] - n)
    ]
    baskets = make_baskets(large_scale_spark, overlapping_contents, tile=16)
    assert_rows_equal(baskets.similar_pairs(2, 30), expected)
    candidates_df, _ = baskets.similar_candidates(2, 30)
    assert (
        0
        < len(expected)
        <= candidates_df.count()
        < 0.7 * sum(n >= 2 for n in pair_counts.values())
    )


@pytest.mark.parametrize("tile", [16, 64])
def test_companion_scores_are_smoothed_shares_of_repeated_cooccurrences(
    spark, overlapping_contents, tile
):
    contents = (
        overlapping_contents + [list(range(200, 220))] * 2 + [[200, 201], [0, 202]]
    )
    pair_counts = Counter(
        pair for basket in contents for pair in permutations(basket, 2)
    )
    pair_counts = Counter({pair: n for pair, n in pair_counts.items() if n > 1})
    totals = Counter(a for a, _ in pair_counts.elements())
    expected = [
        (a, b, n, n / (totals[a] + 5))
        for (a, b), n in pair_counts.items()
        if n / (totals[a] + 5) >= 0.04
    ]
    assert_rows_equal(
        make_baskets(spark, contents, tile).companions(0.04, prior=5), expected
    )
    assert expected


def test_companions_handles_huge_baskets_without_enumerating_pairs(large_scale_spark):
    size = 50_000
    contents = (
        [[0, 1]] * 30 + [list(range(1, size))] + [list(range(size, 2 * size))] * 2
    )
    companions_df = make_baskets(large_scale_spark, contents, tile=64).companions(
        0.02, prior=10
    )
    assert_rows_equal(companions_df, [(0, 1, 30, 0.75), (1, 0, 30, 0.75)])


def test_neighbours_are_counted_once_for_items_in_same_wide_baskets(spark):
    size = 30_000
    contents = [
        list(range(start, start + size)) for start in (0, 0, size // 2, size)
    ] + [[0, 2 * size - 1], [0, 1]]
    degree_counts_df = (
        make_baskets(spark, contents, tile=64)
        .neighbour_counts()
        .groupBy("neighbours")
        .count()
    )
    assert_rows_equal(
        degree_counts_df, [(size - 1, size - 2), (size, 2), (size * 3 // 2 - 1, size)]
    )


def test_huge_basket_is_not_self_joined_or_replicated_per_tile(spark):
    size, wide_basket = 400_000, list(range(-10, 70))
    baskets = make_baskets(
        spark, [list(range(size)), wide_basket, [100, 101], [101, size]], tile=64
    )
    assert_rows_equal(
        baskets.frequent_pairs(2),
        [(*pair, 2) for pair in [*combinations(range(70), 2), (100, 101)]],
    )
    degree_counts_df = baskets.neighbour_counts().groupBy("neighbours").count()
    assert_rows_equal(
        degree_counts_df,
        [(size - 1, size - 71), (size + 9, 70), (size, 1), (79, 10), (1, 1)],
    )


def test_frequent_itemsets_are_exact_with_wide_baskets_and_relative_min_support(
    spark, basket_contents
):
    itemset_counts = Counter(
        items
        for basket in basket_contents
        for size in (2, 3)
        for items in combinations(basket, size)
    )
    itemsets_df = find_frequent_itemsets(
        make_baskets(spark, basket_contents, tile=4),
        min_baskets=2,
        min_share=0.1,
        max_size=3,
    )
    assert_rows_equal(
        itemsets_df,
        [
            (",".join(map(str, items)), len(items), count)
            for items, count in itemset_counts.items()
            if count >= 4
        ],
    )


@pytest.mark.parametrize("tile", [4, 64])
def test_centrality_matches_exact_pagerank_solution(spark, basket_contents, tile):
    items = sorted(
        {item for basket in basket_contents if len(basket) > 1 for item in basket}
    )
    pair_counts = Counter(
        pair for basket in basket_contents for pair in permutations(basket, 2)
    )
    weights = np.array([[pair_counts[a, b] for a in items] for b in items])
    teleport = np.full(len(items), 0.15 / len(items))
    expected_scores = np.linalg.solve(
        np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0), teleport
    )

    actual = sorted(
        product_centrality(make_baskets(spark, basket_contents, tile)).collect()
    )
    assert [row[:2] for row in actual] == list(
        zip(items, (weights > 0).sum(axis=0), strict=True)
    )
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-3)
    assert sum(row.score for row in actual) == pytest.approx(1)
