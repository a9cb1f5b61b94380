"""Test the ordering, point-in-time, keyed and sampling operators against brute-force implementations."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from firmline.operators import asof, keyed, ordering, ranking, sampling
from tests.compare import sort_rows, get_physical_plan, collect_sorted_rows


def random_date_near_epoch(rng, span=40):
    """Return a random date within `span` days of the Unix epoch, where day offsets change sign."""
    return date(1970, 1, 1) + timedelta(rng.randint(-span, span))


@pytest.fixture
def events():
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aaaabcdefgh"),
            random_date_near_epoch(rng, 4),
            rng.choice(["X", "Y", None]),
        )
        for _ in range(150)
    ]
    return rows + [rows[0]] * 60


@pytest.mark.parametrize("has_hot_keys", [False, True])
def test_with_previous_deduplicates_and_adds_previous_row_per_key(
    spark, events, configured, large_scale, has_hot_keys
):
    df = spark.createDataFrame(events, "key string, day date, value string")
    distinct_rows = sort_rows(set(events))
    previous_rows = [(None,) * 3, *distinct_rows]
    expected = [
        (*row, *(previous[1:] if previous[0] == row[0] else (None, None)))
        for previous, row in zip(previous_rows, distinct_rows)
    ]
    with configured(large_scale if has_hot_keys else {}):
        result_df = ordering.with_previous(df, "key", "day", ["value"])
    assert ("Union" in get_physical_plan(result_df)) == has_hot_keys
    assert collect_sorted_rows(result_df.select(*df.columns, "previous.*")) == expected


def test_row_numbering_is_consistent_for_hot_and_regular_keys(
    spark, events, as_if_large, monkeypatch
):
    monkeypatch.setattr(ordering, "COPIES_PER_RUN", 7)
    key_counts, expected = Counter(), []
    for row in sort_rows(events):
        key_counts[row[0]] += 1
        expected.append((*row, key_counts[row[0]]))
    df = spark.createDataFrame(events, "key string, day date, value string")
    assert (
        collect_sorted_rows(ordering.number_rows(df, "key", "day", ["value"], "number"))
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_aggregate_as_of_includes_events_up_to_or_from_each_date(spark, forward):
    rng = random.Random(2)
    event_rows = [
        (rng.choice("ab"), random_date_near_epoch(rng), rng.randint(0, 99))
        for _ in range(40)
    ] + [("a", None, -1)]
    probes = {(rng.choice("abc"), random_date_near_epoch(rng)) for _ in range(100)}

    def get_expected_min(key, day):
        values_in_range = (
            v
            for k, d, v in event_rows
            if k == key and d is not None and (d >= day if forward else d <= day)
        )
        return min(values_in_range, default=None)

    result_df = asof.aggregate_as_of(
        spark.createDataFrame([*probes, *probes, ("a", None)], "key string, day date"),
        spark.createDataFrame(event_rows, "key string, day date, value int"),
        ["key"],
        "day",
        {"value": F.min},
        forward,
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (*probe, get_expected_min(*probe)) for probe in probes
    )


@pytest.mark.parametrize("span", [6, 300, 700_000])
def test_point_in_time_join_returns_max_value_of_matching_intervals(
    spark, span, as_if_large
):
    rng = random.Random(span)
    keys = ["hot"] * 10 + [str(number) for number in range(30)] + [None]
    intervals = [
        (
            rng.choice(keys),
            random_date_near_epoch(rng, span),
            None if rng.random() < 0.1 else random_date_near_epoch(rng, span),
            rng.randrange(999),
        )
        for _ in range(300)
    ]
    boundary_probes = [
        (key, day + timedelta(offset))
        for key, *bounds, _ in intervals
        for day in bounds
        if day
        for offset in (-1, 0)
    ]
    probes = (
        [(rng.choice(keys), random_date_near_epoch(rng, span)) for _ in range(300)]
        + boundary_probes
        + [("hot", None)]
        + boundary_probes[:1] * 30
    )

    def get_expected_value(key, day):
        key_intervals = [
            interval[1:] for interval in intervals if key and day and interval[0] == key
        ]
        return max(
            (
                value
                for start, end, value in key_intervals
                if start <= day and (end is None or day < end)
            ),
            default=None,
        )

    result_df = asof.point_in_time_join(
        spark.createDataFrame(probes, "key string, day date"),
        spark.createDataFrame(
            intervals, "key string, valid_from date, valid_to date, value int"
        ),
        "key",
        "day",
        ["value"],
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (*probe, get_expected_value(*probe)) for probe in probes
    )


def test_max_row_per_key_ranks_nulls_lowest_and_breaks_ties(spark):
    rows = [("a", 1, "x"), ("a", None, "z"), ("a", 1, "y"), ("b", None, None)]
    df = spark.createDataFrame(rows, "key string, rank int, other string")
    assert collect_sorted_rows(keyed.get_max_row_per_key(df, ["key"], ["rank"])) == [
        ("a", 1, "y"),
        ("b", None, None),
    ]


def test_semi_join_anti_join_and_upsert_match_on_key(spark):
    existing_df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b"), (4, None)], "value int, key string"
    )
    incoming_df = spark.createDataFrame(
        [(5, "a"), (6, "a"), (7, "c")], "value int, key string"
    )
    assert collect_sorted_rows(keyed.semi_join(existing_df, incoming_df, ["key"])) == [
        (1, "a"),
        (2, "a"),
    ]
    assert collect_sorted_rows(keyed.anti_join(existing_df, incoming_df, ["key"])) == [
        (3, "b"),
        (4, None),
    ]
    assert [
        row[0]
        for row in collect_sorted_rows(
            keyed.upsert_by_key(existing_df, incoming_df, ["key"])
        )
    ] == [3, 4, 5, 6, 7]


def test_top_k_ranks_start_at_one(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 2), ("b", 9)], "key string, value int"
    )
    assert collect_sorted_rows(ranking.top_k(df, [F.desc("value")], 2)) == [
        (1, "b", 9),
        (2, "a", 3),
    ]
    assert collect_sorted_rows(ranking.top_k_per_group(df, "key", ["value"], 2)) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 1, 9),
    ]


def test_stratified_sample_has_exact_sizes_and_is_uniform_and_reproducible(spark):
    stratum = (
        F.when(F.col("id") < 1, "single")
        .when(F.col("id") < 101, "hundred")
        .otherwise("large")
    )
    population_df = spark.range(50_000).withColumn("stratum", stratum)

    def collect_sample(df, seed):
        return collect_sorted_rows(
            sampling.stratified_sample(df, "id", "stratum", 0.07, seed)
        )

    sample = collect_sample(population_df, 42)
    assert Counter(name for _, name in sample) == {
        "single": 1,
        "hundred": 7,
        "large": math.ceil(49_899 * 0.07),
    }
    assert all(
        280 < size < 420 for size in Counter(key // 5000 for key, _ in sample).values()
    )
    assert (
        collect_sample(population_df.orderBy(F.desc("id")).repartition(3), 42) == sample
    )
    assert len(set(collect_sample(population_df, 43)) & set(sample)) < len(sample) / 5
