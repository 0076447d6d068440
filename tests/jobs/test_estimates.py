"""Compare the estimation jobs with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

from siltbed.jobs import estimates
from siltbed.jobs.accounts_sql import (
    APPEND_DAY,
    MESSAGES_CTE,
    PENDING_CTE,
    STORED,
    same,
)
from tests.support.results import covers_jobs, sql_rows

HOUR = timedelta(hours=1)


def assert_near_rank(
    value: int, values: list[int], quantile: float, tolerance: float
) -> None:
    sorted_values = sorted(values)
    ranks = range(
        bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value) + 1
    )
    assert any(
        abs(rank - quantile * len(values)) <= tolerance * len(values) + 1
        for rank in ranks
    )


def pair_by_key(
    result: list[dict], expected_rows: list[dict], *key_columns: str
) -> list[tuple[dict, dict]]:
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in result}
    assert len(rows_by_key) == len(expected_rows) > 0
    return [
        (rows_by_key[tuple(expected[name] for name in key_columns)], expected)
        for expected in expected_rows
    ]


@covers_jobs(estimates.approx_distinct_ids)
def test_distinct_id_counts_are_within_tolerance(result, data_dir):
    exact_sql = f"""SELECT topic, {APPEND_DAY} AS append_day, list(id) AS ids FROM account_log
        WHERE NOT tombstone AND id IS NOT NULL GROUP BY ALL ORDER BY append_day"""
    seen_ids = defaultdict(set)
    for row, expected in pair_by_key(
        result, sql_rows(data_dir, exact_sql), "topic", "append_day"
    ):
        seen_ids[row["topic"]].update(expected["ids"])
        assert row["n_messages"] == len(expected["ids"])
        for column, ids in ("ids_that_day", set(expected["ids"])), (
            "ids_so_far",
            seen_ids[row["topic"]],
        ):
            assert abs(row[column] - len(ids)) <= max(2, 0.05 * len(ids))


@covers_jobs(estimates.approx_stored_id_screen)
def test_stored_id_filter_has_no_false_negatives_and_few_false_positives(
    result, data_dir
):
    exact_sql = f"""WITH {PENDING_CTE}
        SELECT *, EXISTS (FROM stored s WHERE {same("p", "s")}) AS is_stored
        FROM (SELECT group_id, id, count(*) AS n FROM pending WHERE NOT tombstone GROUP BY ALL) p"""
    pairs = pair_by_key(result, sql_rows(data_dir, exact_sql), "group_id", "id")
    assert all(row["n_messages"] == expected["n"] for row, expected in pairs)
    assert all(row["maybe_stored"] for row, expected in pairs if expected["is_stored"])
    false_positive_flags = [
        row["maybe_stored"] for row, expected in pairs if not expected["is_stored"]
    ]
    assert sum(false_positive_flags) <= max(10, 0.02 * len(false_positive_flags))


@covers_jobs(estimates.approx_arrival_delay)
def test_arrival_delay_percentiles_are_within_tolerance(result, data_dir):
    exact_sql = f"""WITH {MESSAGES_CTE}
        SELECT topic, {APPEND_DAY} AS append_day,
               list(epoch_us(appended_at) // 1000 - epoch_ms(last_visited)) AS delays
        FROM messages WHERE NOT tombstone AND last_visited IS NOT NULL GROUP BY ALL"""
    for row, expected in pair_by_key(
        result, sql_rows(data_dir, exact_sql), "topic", "append_day"
    ):
        assert row["n_messages"] == len(expected["delays"])
        for percentile in (50, 90, 99):
            assert_near_rank(
                row[f"p{percentile}_ms"], expected["delays"], percentile / 100, 0.005
            )


@covers_jobs(estimates.approx_hot_ids)
def test_detects_hot_ids_with_bounded_count_error(result, data_dir):
    messages = sql_rows(
        data_dir, "SELECT id FROM account_log WHERE NOT tombstone AND id IS NOT NULL"
    )
    counts = Counter(row["id"] for row in messages)
    total = len(messages)
    assert {row["id"] for row in result} >= {
        key for key, n in counts.items() if n > total / 1000
    }
    for row in result:
        assert row["n_total"] == total
        assert counts[row["id"]] >= total / 2000
        assert abs(row["approx_messages"] - counts[row["id"]]) <= total / 2000


@covers_jobs(estimates.approx_file_boundaries)
def test_file_boundaries_approximate_quartiles(result, data_dir):
    exact_sql = f"""WITH {STORED} SELECT *, unnest([1, 2, 3]) AS cut_no
        FROM (SELECT group_id, list(id) AS ids FROM stored WHERE id IS NOT NULL GROUP BY ALL)"""
    for row, expected in pair_by_key(
        result, sql_rows(data_dir, exact_sql), "group_id", "cut_no"
    ):
        assert row["n_rows"] == len(expected["ids"])
        assert_near_rank(row["boundary_id"], expected["ids"], row["cut_no"] / 4, 0.01)


@covers_jobs(estimates.arrival_forecast)
def test_forecast_error_on_holdout_week_against_hourly_mean_baseline(
    result, data_dir, sample_dir
):
    arrivals = sql_rows(
        data_dir, "SELECT topic, date_trunc('hour', appended_at) FROM account_log"
    )
    counts = Counter(tuple(row.values()) for row in arrivals)
    first_hour = min(hour for _, hour in counts)
    last_hour = max(hour for _, hour in counts)
    hours = [first_hour + n * HOUR for n in range((last_hour - first_hour) // HOUR + 1)]
    baseline_rows = [
        {
            "topic": topic,
            "hour_start": hour,
            "actual": counts[topic, hour],
            "predicted": fmean(
                counts[topic, h] for h in hours[:-168] if h.hour == hour.hour
            ),
        }
        for topic in {topic for topic, _ in counts}
        for hour in hours[-168:]
    ]
    pairs = pair_by_key(result, baseline_rows, "topic", "hour_start")
    assert all(
        row["actual"] == baseline["actual"] and row["predicted"] >= 0
        for row, baseline in pairs
    )
    model_sse, baseline_sse = (
        sum((r["predicted"] - r["actual"]) ** 2 for r in rows) for rows in zip(*pairs)
    )
    has_weekly_seasonality = data_dir == sample_dir
    assert model_sse <= baseline_sse * (0.9 if has_weekly_seasonality else 1.05)
