"""Tests for exact-size sampling, the stratified split and the sampled report preview."""

import math
from collections import Counter

import pytest

from plyhouse.operators.sampling import (
    sample_by_quota,
    proportional_quotas,
    sample_exactly,
)
from plyhouse.plans import parsing, reports, training
from tests import brute_force
from tests.support import read_table_rows


def test_sampled_games_are_unmodified_and_uniformly_distributed(spark, archive):
    rows = sorted(tuple(row.values()) for row in read_table_rows(archive, "pgn_games"))
    sample = parsing.sample_games(spark, archive).collect()
    assert len(sample) == len(set(sample) & set(rows)) == min(1000, len(rows))
    decile_counts = Counter(10 * rows.index(row) // len(rows) for row in sample)
    assert all(
        abs(count - len(sample) / 10) <= 5 * math.sqrt(len(sample) / 10) + 3
        for count in decile_counts.values()
    )


@pytest.mark.parametrize("size", [0, 1, 777, 4999, 5000, 6000])
def test_sample_has_exact_size_and_is_independent_of_order_and_partitioning(
    spark, size
):
    ascending_df = spark.range(5000, numPartitions=1)
    descending_df = spark.range(4999, -1, -1, numPartitions=7)
    first, second = (
        sorted(sample_exactly(df, size, ["id"]).collect())
        for df in (ascending_df, descending_df)
    )
    assert first == second
    assert len(first) == min(size, 5000)


def test_histogram_refinement_and_bin_collection_select_same_rows(spark):
    df = spark.range(40_000).selectExpr("string(id) AS name", "int(id % 3 = 0) AS kind")
    samples = [
        sample_by_quota(
            df, ["name"], lambda _: {0: 20_001, 1: 5}, "kind", fetched_tickets=limit
        )
        for limit in (1, 1000)
    ]
    refined_rows, collected_rows = (
        set(df.filter(sample.is_drawn).collect()) for sample in samples
    )
    assert refined_rows == collected_rows
    assert Counter(row.kind for row in collected_rows) == {0: 20_001, 1: 5}


def test_quotas_use_largest_remainder_and_break_ties_by_lowest_stratum():
    assert proportional_quotas({0: 46, 1: 5, 2: 49}, 10) == {0: 5, 1: 0, 2: 5}
    assert proportional_quotas({2: 5, 1: 5, 0: 5}, 2) == {0: 1, 1: 1, 2: 0}


def test_stratified_split_covers_clean_games_in_exact_proportions(spark, archive):
    results_by_id = {
        game["id"]: game["result"] for game in brute_force.read_clean_games(archive)
    }
    quotas = proportional_quotas(
        Counter(results_by_id.values()), -(-len(results_by_id) // 10)
    )
    rows = training.stratified_split(spark, archive).collect()
    assert sorted(row[:2] for row in rows) == sorted(results_by_id.items())
    assert Counter(row.result for row in rows if row.split == "val") == Counter(quotas)
    assert all(row.class_val_rows == quotas[row.result] for row in rows)


def test_sampled_winrates_approximate_full_report(spark, archive):
    preview = {
        row.bucket: row for row in reports.sampled_winrates(spark, archive).collect()
    }
    for bucket, n_games, rate in reports.elo_diff_winrates(spark, archive).collect():
        _, n_sampled, n_estimated, sampled_rate, margin = preview[bucket]
        assert abs(n_sampled - n_games / 10) <= 1.5 * math.sqrt(n_games) + 2
        assert abs(sampled_rate - float(rate)) <= 2.5 / math.sqrt(n_sampled)
        assert (n_estimated, margin) == pytest.approx(
            (
                10 * n_sampled,
                1.96 * math.sqrt(sampled_rate * (1 - sampled_rate) / n_sampled),
            )
        )
