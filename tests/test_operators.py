"""Tests for the distributed operators, compared with brute-force results on skewed data."""

import random
import statistics
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    sort_array,
)

from reelyard.operators.components import connected_components
from reelyard.operators.frames import literal_table
from reelyard.operators.keyed import latest_per_key, top_per_key
from reelyard.operators.linear import solve, solve_two_sided
from reelyard.operators.ordered import exact_median, last_before, sum_before
from reelyard.operators.overlap import find_overlapping_pairs
from reelyard.operators.skew import HotKeys, lookup_join, salted_join
from tests.helpers import assert_same_rows, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return 300 rows where about half share one hot key and about a sixth have a null key."""
    rng = random.Random(2)
    rows = [
        (
            rng.choice([0, 0, 0, None, rng.randrange(40), 41]),
            n,
            rng.choice([None, 1, 2, 7]),
        )
        for n in range(300)
    ]
    return literal_table(
        spark, rng.sample(rows, len(rows)), "key int, place int, amount int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup_df = literal_table(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key int, label string",
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salting_splits_hot_and_null_keys(skewed):
    hot_keys = HotKeys(skewed, ["key"], rows_per_task=10)
    assert (
        hot_keys.split(skewed)
        .groupBy(*hot_keys.join_key)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 25
    )


def test_lookup_join_broadcasts_only_within_size_threshold(
    spark, as_if_large, skewed, monkeypatch
):
    monkeypatch.setattr("reelyard.operators.skew.MAX_BROADCAST_BYTES", 100)
    lookup_df = literal_table(spark, [(0, "a")], "key int, label string")
    assert "SortMergeJoin" not in get_executed_plan(
        lookup_join(skewed, lookup_df, ["key"], 100)
    )
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(skewed, lookup_df, ["key"], 101)
    )


def test_latest_and_top_per_key_reduce_rows_before_shuffle(skewed):
    assert (
        "partial_max"
        in get_executed_plan(latest_per_key(skewed, ["key"], ["place"])).split(
            "Exchange"
        )[-1]
    )
    assert (
        "WindowGroupLimit"
        in get_executed_plan(top_per_key(skewed, ["key"], [desc("place")], 3)).split(
            "Exchange"
        )[-1]
    )


def test_latest_per_key_breaks_ties_deterministically(spark):
    rows = [("a", 1, "x"), ("a", 1, "y"), ("a", None, "z")]
    for ordered_rows in (rows, rows[::-1]):
        assert latest_per_key(
            literal_table(spark, ordered_rows, "k string, n int, v string"),
            ["k"],
            ["n"],
        ).collect() == [rows[1]]


def test_running_aggregates_carry_across_range_partitions(as_if_large, skewed):
    prior_amounts = defaultdict(list)
    expected_sums = []
    expected_last_values = []
    for row in sorted(skewed.collect(), key=lambda row: row.place):
        expected_sums.append(row.asDict() | {"result": sum(prior_amounts[row.key])})
        expected_last_values.append(
            row.asDict() | {"result": (prior_amounts[row.key] or [None])[-1]}
        )
        prior_amounts[row.key] += [row.amount] * (row.amount is not None)
    assert_same_rows(
        sum_before(skewed, ["key"], ["place"], result=col("amount")), expected_sums
    )
    assert_same_rows(
        last_before(skewed, ["key"], ["place"], result=col("amount")),
        expected_last_values,
    )


def test_exact_median(as_if_large, skewed):
    values_df = skewed.select("key", (col("place") % 17).alias("value"))
    grouped_values = values_df.groupBy("key").agg(collect_list("value")).collect()
    medians_df = exact_median(values_df.groupBy("key", "value").count(), ["key"])
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in grouped_values
    }


@pytest.mark.parametrize("min_shared", [2, 3, 4])
def test_overlapping_pairs_match_brute_force(spark, as_if_large, min_shared):
    rng = random.Random(min_shared)
    sets = {
        n: {int(rng.paretovariate(0.6)) for _ in range(rng.randrange(14))}
        for n in range(60)
    }
    memberships_df = literal_table(
        spark,
        [(n, member) for n in sets for member in sets[n]],
        "set int, member bigint",
    )
    actual = [
        (*sorted(pair[:2]), pair.shared)
        for pair in find_overlapping_pairs(memberships_df, min_shared).collect()
    ]
    expected = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    assert sorted(actual) == [pair for pair in expected if pair[2] >= min_shared]


def test_overlapping_pairs_report_set_sizes_with_short_and_long_hub_lists(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("reelyard.operators.overlap.MAX_LISTED_HUBS", 3)
    rng = random.Random(5)
    sets = {
        f"s{n}": {int(rng.paretovariate(0.6)) for _ in range(rng.randrange(14))}
        for n in range(60)
    }
    memberships_df = literal_table(
        spark,
        [(n, member) for n in sets for member in sets[n]],
        "set string, member bigint",
    )
    pairs = find_overlapping_pairs(memberships_df, 2).collect()
    assert len(pairs) == sum(
        len(sets[a] & sets[b]) >= 2 for a, b in combinations(sets, 2)
    )
    for pair in pairs:
        left, right = sets[pair.left], sets[pair.right]
        assert (pair.shared, pair.left_size, pair.right_size) == (
            len(left & right),
            len(left),
            len(right),
        )


def test_members_common_to_all_sets_generate_no_candidate_pairs(spark):
    """An all-pairs comparison of these sets would produce five billion candidates."""
    members = explode(array(lit(-1), lit(-2), floor(col("id") / 2)))
    memberships_df = spark.range(100_000).select(
        col("id").alias("set"), members.alias("member")
    )
    assert find_overlapping_pairs(memberships_df, 3).groupBy(
        "shared"
    ).count().collect() == [(3, 50_000)]


def test_connected_components_on_chain_star_and_self_loop(spark, as_if_large):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(5000, 5001), (7000, 7000)]
    )
    labels_df = connected_components(literal_table(spark, edges, "node int, other int"))
    components = (
        labels_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        list(range(201)),
        list(range(1000, 1100)),
        [5000, 5001],
    ]


def test_connected_components_converges_on_chain_requiring_many_iterations(spark):
    chain_df = spark.range(20_000).select(
        col("id").alias("node"), (col("id") + 1).alias("other")
    )
    assert [
        row["count"]
        for row in connected_components(chain_df).groupBy("component").count().collect()
    ] == [20_001]


def test_solver_matches_dense_solution_or_raises_on_non_convergence(spark, as_if_large):
    rng = np.random.default_rng(3)
    weights = rng.integers(0, 3, (12, 4)).astype(float)
    weights[0] = 0
    strength = np.array([0.5, 0.1, -0.3, 1.0])
    target = rng.normal(size=12)
    matrix = -weights @ np.diag(strength) @ weights.T
    np.fill_diagonal(matrix, 1 + np.abs(matrix).sum(axis=1))

    nodes_df = literal_table(
        spark,
        zip(range(12), matrix.diagonal(), target),
        "node int, diagonal double, target double",
    )
    rows = [
        (node, group, weights[node, group], strength[group])
        for node, group in zip(*weights.nonzero())
    ]
    links_df = literal_table(
        spark, rows, "node int, group int, weight double, strength double"
    )
    assert [
        row.x for row in sorted(solve(nodes_df, links_df).collect())
    ] == pytest.approx(np.linalg.solve(matrix, target), abs=1e-8)
    with pytest.raises(ArithmeticError):
        solve(nodes_df, links_df, max_steps=1)


def test_two_sided_solver_matches_dense_solution_with_groups_split_across_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("reelyard.operators.linear.MAX_ROWS_PER_BLOCK", 10)
    rng = np.random.default_rng(4)
    weights = rng.integers(0, 3, (12, 4)).astype(float)
    target = rng.normal(size=16)
    weights[0], weights[:, 3] = 0, 0
    matrix = np.block(
        [
            [np.diag(5 + weights.sum(axis=1)), weights],
            [weights.T, np.diag(5 + weights.sum(axis=0))],
        ]
    )
    expected = np.linalg.solve(matrix, target)[:12]

    nodes_df = literal_table(
        spark,
        zip(range(12), matrix.diagonal(), target),
        "node int, diagonal double, target double",
    )
    rows = zip(
        range(4), matrix.diagonal()[12:], target[12:], np.count_nonzero(weights, axis=0)
    )
    groups_df = literal_table(
        spark, rows, "group int, diagonal double, target double, size long"
    )
    rows = [
        (node, group, weights[node, group]) for node, group in zip(*weights.nonzero())
    ]
    solution_df, totals_df = solve_two_sided(
        nodes_df,
        groups_df,
        literal_table(spark, rows, "node int, group int, weight double"),
    )
    assert [row.x for row in sorted(solution_df.collect())] == pytest.approx(
        expected, abs=1e-8
    )
    assert [row.total for row in sorted(totals_df.collect())] == pytest.approx(
        weights.T @ expected, abs=1e-7
    )
