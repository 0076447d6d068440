"""Consumer lag, commit coverage and delivery audits.

``commits`` is an offset commit history, as returned by ``FileOffsetStore.history``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltbed.metadata import broadcast_if_small, pinned
from siltbed.operators.joins import join_ranges
from siltbed.plans.ranges import (
    HIGHEST_OFFSET,
    LOWEST_OFFSET,
    PARTITION,
    POSITION_COLUMNS,
)
from siltbed.sources.offsets import get_latest_positions
from siltbed.storage import Workspace

CONSUMER_PARTITION_KEY = ["consumer_group", *PARTITION]
COMMIT_KEY = ["commit_id", *CONSUMER_PARTITION_KEY]


def compute_consumer_lag(
    messages: DataFrame, commits: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Compute each consumer's lag in offsets, messages and time, and flag out-of-range offsets.

    Each consumer is reported for all ``partitions`` of every topic it has committed offsets for.
    """
    committed_offsets = get_latest_positions(commits)
    consumer_partitions = pinned(
        committed_offsets.select("consumer_group", "topic")
        .distinct()
        .join(partitions.select(*PARTITION).distinct(), "topic")
        .join(committed_offsets, CONSUMER_PARTITION_KEY, "left")
    )
    is_pending = "coalesce(log_offset >= next_offset, true)"
    backlog_stats = (
        messages.join(broadcast_if_small(consumer_partitions), PARTITION)
        .groupBy(*CONSUMER_PARTITION_KEY)
        .agg(
            F.expr("min(log_offset) AS log_start"),
            F.expr("max(log_offset) + 1 AS log_end"),
            F.expr(f"count_if({is_pending}) AS n_pending"),
            F.expr(f"min(IF({is_pending}, appended_at, NULL)) AS oldest_pending_at"),
        )
    )
    return (
        consumer_partitions.join(backlog_stats, CONSUMER_PARTITION_KEY, "left")
        .fillna(0, ["log_start", "log_end", "n_pending"])
        .selectExpr(
            *CONSUMER_PARTITION_KEY,
            "next_offset AS committed",
            "greatest(log_end - greatest(log_start, next_offset), 0) AS offset_lag",
            "n_pending",
            "oldest_pending_at",
            """CASE WHEN next_offset IS NULL THEN 'uncommitted'
                    WHEN next_offset < log_start THEN 'before_start'
                    WHEN next_offset > log_end THEN 'past_end'
                    WHEN next_offset = log_end THEN 'caught_up'
                    ELSE 'behind' END AS lag_state""",
        )
    )


def compute_commit_coverage(
    messages: DataFrame, commits: DataFrame, record_id_expr: str
) -> DataFrame:
    """Report each commit's offset movement, message and id counts, and oldest message timestamp.

    ``record_id_expr`` is a SQL expression; ``n_ids`` counts its distinct non-null values.
    """
    offset_changes = _with_previous_offset(commits)
    commit_ranges = offset_changes.where("previous_offset IS NOT NULL").selectExpr(
        *COMMIT_KEY,
        "least(previous_offset, next_offset) AS low",
        "greatest(previous_offset, next_offset) AS high",
    )
    message_offsets = messages.selectExpr(
        *POSITION_COLUMNS, "appended_at", f"{record_id_expr} AS record_id"
    )
    coverage = (
        join_ranges(
            message_offsets, commit_ranges, PARTITION, "log_offset", ("low", "high")
        )
        .groupBy(*COMMIT_KEY)
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("count(DISTINCT record_id) AS n_ids"),
            F.expr("min(appended_at) AS oldest_at"),
        )
    )
    return offset_changes.join(coverage, COMMIT_KEY, "left").selectExpr(
        *COMMIT_KEY,
        "previous_offset",
        "next_offset",
        """CASE WHEN previous_offset IS NULL THEN 'first'
                WHEN next_offset > previous_offset THEN 'advance'
                WHEN next_offset = previous_offset THEN 'stall'
                ELSE 'rewind' END AS movement""",
        "coalesce(n_messages, 0) AS n_messages",
        "coalesce(n_ids, 0) AS n_ids",
        "oldest_at",
    )


def count_deliveries(
    messages: DataFrame, commits: DataFrame, workspace: Workspace
) -> DataFrame:
    """Count a single consumer's commits covering each message, to detect redeliveries and skips.

    Counts are computed from the commits alone, for each range between committed offsets. Each
    message joins to at most one range, which avoids join fan-out and aggregating the log.
    """
    delivery_ranges = workspace.save(_build_delivery_ranges(commits))
    message_offsets = messages.select(*POSITION_COLUMNS)
    bounds = ("low", "high")
    joined = join_ranges(
        message_offsets,
        delivery_ranges,
        PARTITION,
        "log_offset",
        bounds,
        keep_unranged=True,
    )
    return joined.selectExpr(
        *POSITION_COLUMNS,
        "coalesce(n_deliveries, 0) AS n_deliveries",
        "first_commit_id",
        """CASE WHEN coalesce(log_offset >= next_offset, true) THEN 'pending'
                WHEN n_deliveries IS NULL THEN 'skipped'
                WHEN n_deliveries = 1 THEN 'once'
                ELSE 'repeated' END AS delivery""",
    )


def _build_delivery_ranges(commits: DataFrame) -> DataFrame:
    """Split each partition in ``commits`` at every committed offset and count deliveries per range."""
    boundaries = commits.selectExpr(
        *PARTITION, f"explode(array({LOWEST_OFFSET}L, next_offset)) AS low"
    ).distinct()
    delivery_counts = (
        join_ranges(
            boundaries,
            _with_previous_offset(commits),
            PARTITION,
            "low",
            ("previous_offset", "next_offset"),
        )
        .groupBy(*PARTITION, "low")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.min("commit_id").alias("first_commit_id"),
        )
    )
    next_boundary = F.lead("low", 1, HIGHEST_OFFSET).over(
        Window.partitionBy(*PARTITION).orderBy("low")
    )
    return (
        boundaries.withColumn("high", next_boundary)
        .join(delivery_counts, [*PARTITION, "low"], "left")
        .join(get_latest_positions(commits), PARTITION)
    )


def _with_previous_offset(commits: DataFrame) -> DataFrame:
    """Add ``previous_offset``. Each window has one row per run, regardless of log size."""
    commit_window = Window.partitionBy(*CONSUMER_PARTITION_KEY).orderBy("commit_id")
    return commits.withColumn(
        "previous_offset", F.lag("next_offset").over(commit_window)
    )
