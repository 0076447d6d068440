"""Low-cost capacity planning estimates: growth, arrival delay, hot ids, file boundaries and load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.functions.times import HOUR_MICROS, time_bucket, utc_day
from siltbed.jobs.accounts import (
    RECORD_KEY,
    read_account_records,
    current_rows,
    read_pending_messages,
    cast_account_fields,
)
from siltbed.jobs.tables import read_table
from siltbed.operators.bloom import BloomTable
from siltbed.operators.forecast import forecast_hours
from siltbed.operators.sketches import (
    find_frequent_values,
    integer_quantiles,
    running_distinct_counts,
)
from siltbed.storage import Workspace

APPEND_DAY = f"{utc_day('appended_at')} AS append_day"


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct id counts per topic, to predict table growth."""
    records = read_account_records(spark, data_dir).where("id IS NOT NULL")
    daily_counts = running_distinct_counts(
        records.selectExpr("*", APPEND_DAY), ["topic"], "append_day", "id"
    )
    return daily_counts.toDF(
        "topic", "append_day", "n_messages", "ids_that_day", "ids_so_far"
    )


def approx_stored_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pending records against a persisted Bloom filter of the stored record keys.

    A record whose ``maybe_stored`` is false is guaranteed to be new and needs no table lookup.
    """
    location = Workspace(spark, "stored_ids").root
    bloom_filter = BloomTable.build(current_rows(spark, data_dir), RECORD_KEY, location)
    pending_keys = (
        read_pending_messages(spark, data_dir)
        .where("NOT tombstone")
        .groupBy("group_id", "id")
        .agg(F.count("*").alias("n_messages"))
    )
    return bloom_filter.probe(pending_keys, "maybe_stored")


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the visit-to-append delay in milliseconds, per topic and day."""
    delays = cast_account_fields(read_account_records(spark, data_dir)).selectExpr(
        "topic",
        APPEND_DAY,
        "unix_millis(appended_at) - unix_millis(last_visited) AS delay",
    )
    return integer_quantiles(
        delays, ["topic", "append_day"], "delay", [0.5, 0.9, 0.99]
    ).selectExpr(
        "topic",
        "append_day",
        "n_rows AS n_messages",
        "quantiles[0] AS p50_ms",
        "quantiles[1] AS p90_ms",
        "quantiles[2] AS p99_ms",
    )


def approx_hot_ids(
    spark: SparkSession, data_dir: str, min_support: float = 0.001
) -> DataFrame:
    """Find ids whose fraction of records exceeds ``min_support``, a sign of a looping producer."""
    hot_ids = find_frequent_values(
        read_account_records(spark, data_dir), "id", min_support
    )
    return hot_ids.toDF("id", "approx_messages", "n_total")


def approx_file_boundaries(
    spark: SparkSession, data_dir: str, n_files: int = 4
) -> DataFrame:
    """Estimate the id boundaries that split each group into ``n_files`` balanced, sorted files."""
    probabilities = [i / n_files for i in range(1, n_files)]
    return (
        integer_quantiles(
            current_rows(spark, data_dir), ["group_id"], "id", probabilities
        )
        .selectExpr("*", "posexplode(quantiles) AS (place, boundary_id)")
        .selectExpr("group_id", "place + 1 AS cut_no", "n_rows", "boundary_id")
    )


def arrival_forecast(
    spark: SparkSession, data_dir: str, horizon_hours: int = 168
) -> DataFrame:
    """Backtest each topic's hourly load forecast, holding out the log's last ``horizon_hours``."""
    counts = Workspace(spark).save(
        read_table(spark, data_dir, "account_log")
        .groupBy("topic", F.expr(f"{time_bucket('appended_at', HOUR_MICROS)} AS hour"))
        .agg(F.count("*").alias("n"))
    )
    first_hour, last_hour = counts.selectExpr(
        "coalesce(min(hour), 0)", "coalesce(max(hour), 0)"
    ).first()
    holdout_start = last_hour + 1 - horizon_hours
    topics = counts.select("topic").distinct()
    holdout_hours = topics.selectExpr(
        "topic", f"explode(sequence({holdout_start}L, {last_hour}L)) AS hour"
    )
    return (
        forecast_hours(counts, "topic", range(first_hour, holdout_start), holdout_hours)
        .join(counts, ["topic", "hour"], "left")
        .selectExpr(
            "topic",
            f"timestamp_micros(hour * {HOUR_MICROS}) AS hour_start",
            "coalesce(n, 0) AS actual",
            "predicted",
        )
    )
