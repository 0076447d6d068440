"""Ingestion planning jobs: topic validation, offset ranges and run schedules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.jobs.accounts import (
    FLAT_COLUMNS,
    LOADER_CONSUMER_GROUP,
    open_account_log,
    read_consumer_commits,
    cast_account_fields,
)
from siltbed.jobs.site import JobEnvironment
from siltbed.jobs.tables import read_table
from siltbed.metadata import create_metadata_df, pinned
from siltbed.plans.ranges import (
    PARTITION,
    POSITION_COLUMNS,
    RANGE_SCHEMA,
    split_backlog,
    collect_ranges,
    create_ranges_df,
    with_message_counts,
)
from siltbed.plans.topics import (
    TopicSpec,
    plan_settings_table,
    plan_topics,
    validate_specs,
)
from siltbed.sources.log import TableLog
from siltbed.sources.offsets import commit_ranges, get_latest_positions


def validate_configured_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured topics with their validation results."""
    return validate_specs(
        read_table(spark, data_dir, "topic_specs"),
        read_table(spark, data_dir, "broker_partitions"),
        read_table(spark, data_dir, "account_log").schema,
    )


def plan_configured_topics(
    spark: SparkSession, data_dir: str, log: TableLog
) -> DataFrame:
    """Plan the next offset range for each broker partition of the validly configured topics."""
    return plan_settings_table(
        validate_configured_topics(spark, data_dir).where("verdict = 'ok'"),
        create_ranges_df(spark, log.all_extents(listed_only=True)),
        get_latest_positions(read_table(spark, data_dir, "offset_commits")),
    )


def topic_spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's validation result with its partition and message counts."""
    message_counts = read_table(spark, data_dir, "account_log").groupBy("topic").count()
    return (
        validate_configured_topics(spark, data_dir)
        .join(message_counts, "topic", "left")
        .selectExpr(
            "topic", "verdict", "n_partitions", "coalesce(count, 0) AS n_messages"
        )
    )


def offset_range_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all topics' next offset ranges, each with its start offset origin and message count."""
    log = open_account_log(spark, data_dir)
    plan = plan_configured_topics(spark, data_dir, log).selectExpr(
        "*", "until_offset - from_offset span"
    )
    return with_message_counts(pinned(plan), log.messages)


def read_topic_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next batch of all topics as typed records, without committing offsets."""
    log = open_account_log(spark, data_dir)
    messages = log.read(collect_ranges(plan_configured_topics(spark, data_dir, log)))
    return cast_account_fields(
        messages.where("NOT tombstone").select(*POSITION_COLUMNS, *FLAT_COLUMNS)
    )


def capped_run_schedule(
    spark: SparkSession, data_dir: str, cap: int = 100
) -> DataFrame:
    """List the runs the loader needs to catch up, each limited to ``cap`` offsets per partition."""
    committed_offsets = get_latest_positions(read_consumer_commits(spark, data_dir))
    return split_backlog(
        read_table(spark, data_dir, "account_log"), committed_offsets, cap
    )


def commit_and_replan(
    spark: SparkSession, data_dir: str, cutoff_time: str = "2025-03-22T00:00:00Z"
) -> DataFrame:
    """Plan and commit offsets three times as the log grows, each time resuming from the last commit.

    The first plan sees the log as of ``cutoff_time``. The other two see the full log, so the third
    is empty. Committed offsets are the only state shared between plans.
    """
    env = JobEnvironment(spark, data_dir)
    env.restore_offsets()
    messages = env.source("account_log")
    is_before_cutoff = F.col("appended_at") < F.to_timestamp(F.lit(cutoff_time))
    offset_bounds = pinned(
        messages.groupBy(*PARTITION).agg(
            F.min("log_offset").alias("from_offset"),
            (F.max(F.when(is_before_cutoff, F.col("log_offset"))) + 1).alias(
                "early_end"
            ),
            (F.max("log_offset") + 1).alias("full_end"),
        )
    )
    cutoff_extents, full_extents = (
        collect_ranges(
            offset_bounds.selectExpr(
                "*", f"coalesce({end_column}, from_offset) AS until_offset"
            )
        )
        for end_column in ("early_end", "full_end")
    )
    specs = [
        TopicSpec(topic, LOADER_CONSUMER_GROUP)
        for topic in {extent.topic for extent in full_extents}
    ]
    plan_rows = []
    for round_no, extents in enumerate(
        [cutoff_extents, full_extents, full_extents], start=1
    ):
        offset_store = env.offsets()
        ranges = plan_topics(
            spark, specs, extents, offset_store.positions, rewind_to_end=False
        )
        commit_ranges(offset_store, specs, ranges)
        plan_rows += [(round_no, *r) for r in ranges]
    plans = create_metadata_df(spark, plan_rows, f"round_no INT, {RANGE_SCHEMA}")
    return with_message_counts(plans, messages)
