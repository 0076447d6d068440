"""Tests for generic operators against brute-force results, using small chunks to hit edge cases."""

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from siltbed.metadata import create_metadata_df
from siltbed.operators.bloom import BloomTable
from siltbed.operators.dedup import keep_first, keep_last
from siltbed.operators.forecast import forecast_hours
from siltbed.operators.joins import absent_from, join_ranges, present_in
from siltbed.operators.sequences import (
    coalesce_intervals,
    distinct_until_changed,
    take_until,
    with_next,
    with_previous,
)
from siltbed.operators.sketches import (
    find_frequent_values,
    integer_quantiles,
    running_distinct_counts,
)
from siltbed.storage import Workspace
from tests.support.results import count_row_tuples

EVENT_SCHEMA = "entity INT, seq BIGINT, value STRING"


@pytest.fixture(scope="module")
def histories() -> dict:
    rng = random.Random(7)
    return {
        entity: [
            (seq, rng.choice([None, "a", "a", "a", "b"])) for seq in sorted(seq_numbers)
        ]
        for entity, size in [(None, 40), (1, 1), (2, 90), (3, 9)]
        for seq_numbers in [rng.sample(range(-50, 70), size)]
    }


@pytest.fixture
def events(spark, histories):
    rows = [
        (entity, *event) for entity, history in histories.items() for event in history
    ]
    return create_metadata_df(
        spark, random.Random(1).sample(rows, len(rows)), EVENT_SCHEMA
    )


@pytest.mark.parametrize("chunk_bits", [0, 2, 16])
def test_distinct_until_changed(spark, events, histories, chunk_bits):
    expected = Counter()
    for entity, history in histories.items():
        previous, remaining = None, len(history)
        for run_number, (value, run) in enumerate(
            groupby(history, key=lambda e: e[1]), start=1
        ):
            run = list(run)
            expected[entity, run[0][0], value, run_number, previous, remaining] += 1
            previous, remaining = value, remaining - len(run)
    duplicated_df = events.union(events)
    workspace = Workspace(spark)
    changes_df = distinct_until_changed(
        duplicated_df, ["entity"], "seq", "value", workspace, chunk_bits
    )
    assert count_row_tuples(changes_df) == expected


@pytest.mark.parametrize("chunk_bits", [0, 3, 16])
def test_with_previous(events, histories, chunk_bits):
    expected = Counter(
        (entity, event[0], previous[0])
        for entity, history in histories.items()
        for previous, event in pairwise([(None,), *history])
    )
    df = with_previous(
        events, ["entity"], ["seq"], F.shiftright("seq", chunk_bits), ["seq"]
    )
    assert (
        count_row_tuples(df.selectExpr("entity", "seq", "previous.seq AS before"))
        == expected
    )


def test_with_next(spark):
    df = create_metadata_df(
        spark, [(None, 1, "a"), (None, 2, None), (1, 1, "c")], EVENT_SCHEMA
    )
    result_df = with_next(df, ["entity"], "seq").selectExpr(
        "entity", "value", "next.seq"
    )
    assert count_row_tuples(result_df) == Counter(
        [(None, "a", 2), (None, None, None), (1, "c", None)]
    )


@pytest.mark.parametrize("keep_stop", [False, True])
def test_take_until(events, histories, keep_stop):
    expected = Counter()
    for entity, history in histories.items():
        stop_index = [*(value for _, value in history), "b"].index("b")
        expected.update((entity, *event) for event in history[: stop_index + keep_stop])
    assert (
        count_row_tuples(
            take_until(events, ["entity"], "seq", "value = 'b'", keep_stop)
        )
        == expected
    )


def test_coalesce_intervals_merges_nearby_and_contained_intervals(spark):
    intervals = [
        (1, 0, 10),
        (1, 2, 3),
        (1, 12, 12),
        (1, 12, 12),
        (1, 15, 16),
        (None, 11, 11),
    ]
    df = create_metadata_df(spark, intervals, "key INT, low INT, high INT")
    merged_df = coalesce_intervals(
        df, ["key"], ("low", "high"), F.lit(2), n=F.count("*")
    )
    assert count_row_tuples(merged_df) == Counter(
        [(1, 0, 12, 4), (1, 15, 16, 1), (None, 11, 11, 1)]
    )


def test_deduplication_preserves_whole_rows(events, histories):
    for dedup, index in ((keep_first, 0), (keep_last, -1)):
        expected = [(entity, *h[index], len(h)) for entity, h in histories.items()]
        assert count_row_tuples(
            dedup(events, ["entity"], ["seq"], n=F.count("*"))
        ) == Counter(expected)
    assert keep_first(events.select("entity"), ["entity"]).count() == len(histories)


def test_semi_and_anti_joins_are_null_safe(spark, events):
    keys_df = create_metadata_df(spark, [(None,), (None,), (3,)], "entity INT")
    assert present_in(events, keys_df, ["entity"]).count() == 49
    assert absent_from(events, keys_df, ["entity"]).count() == 91


@pytest.mark.parametrize("keep_unranged", [False, True])
def test_join_ranges(spark, keep_unranged):
    rng = random.Random(3)
    positions = [
        -(2**63),
        2**63 - 1,
        *(rng.randint(-(2**n), 2**n) for n in [*range(62)] * 2),
    ]
    points = [(rng.randrange(3), position) for position in positions]
    ranges = [(rng.randrange(2), *rng.choices(positions, k=2)) for _ in range(60)]
    ranges += [
        (0, -(2**63), 2**63 - 1),
        *((key, at, at + 1) for key, at in points[2:] if key < 2),
    ]
    expected = [
        (key, at, low, high)
        for key, at in points
        for range_key, low, high in ranges
        if key == range_key and low <= at < high
    ]
    expected += [
        (key, at, None, None) for key, at in points if key == 2 and keep_unranged
    ]
    joined_df = join_ranges(
        create_metadata_df(spark, points, "key INT, at BIGINT"),
        create_metadata_df(spark, ranges, "key INT, low BIGINT, high BIGINT"),
        ["key"],
        "at",
        ("low", "high"),
        keep_unranged,
    )
    assert count_row_tuples(joined_df) == Counter(expected)


def test_running_distinct_counts_deduplicates_across_periods(spark):
    df = spark.range(300_000).selectExpr(
        "0 AS key", "id div 100000 AS day", "id % 150000 AS v"
    )
    result = running_distinct_counts(df, ["key"], "day", "v").orderBy("day").collect()
    assert [row.in_period for row in result] == pytest.approx([100_000] * 3, rel=0.05)
    assert [row.so_far for row in result] == pytest.approx(
        [100_000, 150_000, 150_000], rel=0.05
    )


def test_quantiles_preserve_64_bit_precision(spark):
    df = spark.range(2**62 + 1, 2**62 + 800_001, 2).selectExpr("0 AS key", "id")
    (row,) = integer_quantiles(df, ["key"], "id", [0.25, 0.99]).collect()
    assert all(value % 2 == 1 for value in row.quantiles)
    assert [(v - 2**62) / 800_000 for v in row.quantiles] == pytest.approx(
        [0.25, 0.99], abs=0.005
    )


def test_finds_frequent_values_in_long_tailed_distribution(spark):
    case_sql = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 990 = 1 THEN -2 WHEN id % 2100 = 2 THEN -3"
    df = spark.range(990_000).selectExpr(f"{case_sql} ELSE id END AS v")
    estimates = {
        row.v: row.estimate for row in find_frequent_values(df, "v", 0.001).collect()
    }
    assert estimates == pytest.approx({-1: 330_000, -2: 1000}, abs=990_000 / 4000)


def test_frequent_values_with_empty_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert find_frequent_values(session.range(1), "id", 0.5).collect() == [(0, 1, 1)]


def test_reopened_bloom_table_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    keys_df = spark.range(200_000).selectExpr("id", "nullif(id % 5, 0) AS part")
    BloomTable.build(keys_df.where("id < 100000"), ["id", "part"], str(tmp_path))
    int_keys_df = keys_df.selectExpr("INT(id) AS id", "part")
    candidates_df = (
        BloomTable(spark, str(tmp_path)).probe(int_keys_df, "maybe").where("maybe")
    )
    assert candidates_df.where("id < 100000").count() == 100_000
    assert candidates_df.where("id >= 100000").count() < 500


def collect_predictions(spark, count_sql: str) -> dict[int, float]:
    counts_df = spark.range(5, 700).selectExpr(
        "'s' AS series", "id AS hour", f"{count_sql} AS n"
    )
    horizon_df = counts_df.where("hour >= 532").drop("n")
    forecast_df = forecast_hours(counts_df, "series", range(5, 532), horizon_df)
    return {row.hour: row.predicted for row in forecast_df.collect()}


def test_forecast_learns_weekly_seasonality_from_training_window_only(spark):
    seasonal_sql = "(10 + id % 24) * IF(id div 24 % 7 < 2, 1, 3)"
    expected = {
        h: (10 + h % 24) * (1 if h // 24 % 7 < 2 else 3) for h in range(532, 700)
    }
    assert collect_predictions(
        spark, f"IF(id < 532, {seasonal_sql}, 9999)"
    ) == pytest.approx(expected, rel=0.05)


def test_forecast_does_not_treat_outlier_day_as_seasonality(spark):
    predicted = collect_predictions(spark, "IF(id div 24 = 9, 5000, 10)")
    assert all(predicted[hour] == predicted[hour + 24] for hour in range(532, 676))
