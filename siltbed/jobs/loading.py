"""Ingestion jobs that load a message log into a versioned table."""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from siltbed.functions.times import DAY_MICROS, utc_day, utc_week_micros
from siltbed.ingestion import Decoder
from siltbed.jobs.accounts import (
    ACCOUNT_FIELDS,
    SUMMARY_COLUMNS,
    FLAT_COLUMNS,
    ID_COLUMNS,
    LOADER_CONSUMER_GROUP,
    RECORD_KEY,
    TOPIC,
    read_account_records,
    account_schema,
    open_account_log,
    read_consumer_commits,
    decode_accounts,
    compute_group_totals,
    cast_account_fields,
    with_preference_entries,
)
from siltbed.jobs.payments import BASE_FIELDS, payment_schema
from siltbed.jobs.planning import plan_configured_topics, validate_configured_topics
from siltbed.jobs.site import JobEnvironment, restore_job_environment
from siltbed.metadata import (
    collect_metadata,
    broadcast_if_small,
    create_metadata_df,
    pinned,
)
from siltbed.operators.dedup import keep_first
from siltbed.operators.joins import absent_from, join_null_safe
from siltbed.plans.ranges import (
    PARTITION,
    POSITION_COLUMNS,
    OffsetRange,
    collect_ranges,
    create_ranges_df,
)
from siltbed.plans.topics import TopicSpec
from siltbed.records.bodies import JsonBodies
from siltbed.records.frames import decode_frames
from siltbed.session import run_concurrently
from siltbed.settings import Settings
from siltbed.sinks.messages import table_sink
from siltbed.sources.offsets import get_latest_positions
from siltbed.sources.registry import TableRegistry
from siltbed.table.merge import insert_new
from siltbed.table.spec import VERSION_COLUMN
from siltbed.table.versioned import VersionedTable

RUNS_PER_BACKLOG = 4


def ingest_topic_once(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Merge the account topic's new messages into the table, commit offsets, and return the table.

    The number of files per directory scales with its data size, up to ``max_files``.
    """
    env, table = restore_job_environment(
        spark, data_dir, open_account_log(spark, data_dir), max_files=max_files
    )
    env.loader(table).run_once()
    return with_preference_entries(table.read())


def ingest_capped_run(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Ingest at most ``cap`` offsets per partition, simulating a frequently scheduled run.

    The batch is tiny relative to the table, so existing rows are copied without a shuffle. Returns
    each group's version and totals after the merge.
    """
    env, table = restore_job_environment(spark, data_dir, copy_stored_rows=True)
    env.loader(table, max_messages=cap).run_once()
    return compute_group_totals(table, total_payed="sum(amount_payed)")


def ingest_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the account table and run an initial load of all topics from the earliest offsets."""
    env = JobEnvironment(spark, data_dir)
    table = env.create_table("accounts", account_schema())
    topic_specs = [
        TopicSpec(topic, LOADER_CONSUMER_GROUP) for topic in env.account_log.topics()
    ]
    env.account_run(topic_specs, table_sink(table)).run_once()
    return table.read().select(*FLAT_COLUMNS, VERSION_COLUMN)


def ingest_wire_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge binary frames into the account table, quarantining those that fail to decode."""
    env = JobEnvironment(spark, data_dir)
    table = env.restore_accounts()
    env.raw_run(
        "wire_log", build_frame_decoder(env.source("writer_schemas"), table), table
    ).run_once()
    return table.read().select(
        *SUMMARY_COLUMNS, "personal_record.email", "country_code"
    )


def build_frame_decoder(writer_schemas: DataFrame, table: VersionedTable) -> Decoder:
    """Build a decoder that uses the writer schemas to convert binary frames to the table schema."""
    return partial(
        decode_frames, registry=TableRegistry(writer_schemas), target=table.schema()
    )


def ingest_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ``profiles`` topic using only settings, as the CLI does.

    No columns are configured, so the table is created with the schema of the topic's first record,
    and later schema versions are conformed to it.
    """
    env = JobEnvironment(spark, data_dir)
    feed_config = {
        "topic": "profiles",
        "consumer_group": LOADER_CONSUMER_GROUP,
        "quarantine": env.workspace.url("quarantine"),
        "table": asdict(env.table_spec("profiles")),
    }
    settings = Settings(
        spark,
        {
            "log": {"path": f"{data_dir}/wire_log.parquet"},
            "registry": {"path": f"{data_dir}/writer_schemas.parquet"},
            "offsets": {"path": env.workspace.url("offsets")},
            "feeds": {"profiles": feed_config},
        },
    )
    settings.ingestion("profiles").run_once()
    profiles = settings.table("profiles").read()
    return profiles.selectExpr(
        "id",
        "BIGINT(group_id) AS group_id",
        VERSION_COLUMN,
        "last_visited",
        "country_code",
    )


def ingest_evolving_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments of all schema versions into one nested table, partitioned by payment date."""
    env = JobEnvironment(spark, data_dir)
    fields = [*BASE_FIELDS, "lines", "method"]
    table = env.create_table(
        "payments",
        payment_schema(*fields).add("paid_day", DateType()),
        identity=["payment_id", "stage"],
        partition_by=["paid_day"],
    )
    registry = TableRegistry(env.source("writer_schemas"))

    def decode(messages: DataFrame) -> DataFrame:
        payments = JsonBodies(messages, registry).conform(payment_schema(*fields))
        return payments.withColumn("paid_day", F.expr(utc_day("paid_at")))

    env.raw_run("payment_log", decode, table).run_once()
    return table.read().selectExpr(
        "payment_id",
        "stage",
        "paid_day",
        VERSION_COLUMN,
        "account_id",
        "paid_at",
        "amount",
        "array_size(lines) AS n_lines",
        """CASE WHEN method.member0 IS NOT NULL THEN 'card'
                WHEN method.member1 IS NOT NULL THEN 'transfer'
                WHEN method.member2 IS NOT NULL THEN 'voucher' END AS method_kind""",
    )


def ingest_configured_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one batch of each validly configured topic into its own table and report on all topics.

    All topics are validated and planned together, then ingested concurrently. A topic that fails
    validation reports only its validation result and does not block the others.
    """
    env = JobEnvironment(spark, data_dir, open_account_log(spark, data_dir))
    env.restore_offsets()
    specs = pinned(validate_configured_topics(spark, data_dir))
    valid_specs = collect_metadata(specs.where("verdict = 'ok'"))
    ranges = collect_ranges(plan_configured_topics(spark, data_dir, env.account_log))
    run_stats = run_concurrently(
        spark,
        [partial(_ingest_configured_topic, env, spec, ranges) for spec in valid_specs],
    )
    remaining_counts = (
        env.source("account_log")
        .join(
            broadcast_if_small(create_ranges_df(spark, ranges), len(ranges)), PARTITION
        )
        .groupBy("topic")
        .agg(F.expr("count_if(log_offset >= until_offset) AS n_left"))
    )
    stats_schema = "topic STRING, n_read BIGINT, n_stored BIGINT, n_groups BIGINT"
    report = (
        create_metadata_df(spark, run_stats, stats_schema)
        .join(remaining_counts, "topic", "left")
        .fillna({"n_left": 0})
    )
    return specs.select("topic", "verdict").join(report, "topic", "left")


def _ingest_configured_topic(
    site: JobEnvironment, spec: Row, ranges: list[OffsetRange]
) -> tuple[str, int, int, int]:
    # Casting can make distinct values equal, so key columns outside RECORD_KEY are also stored raw.
    key_columns = {
        c if c in RECORD_KEY else f"raw_{c}": F.col(c) for c in spec.identity_columns
    }

    def decode(messages: DataFrame) -> DataFrame:
        return decode_accounts(messages.withColumns(key_columns))

    stored_columns = dict.fromkeys([*ACCOUNT_FIELDS, *key_columns])
    schema = decode(site.account_log.messages).select(*stored_columns).schema
    table = site.create_table("topic", schema, identity=list(key_columns))
    ingestion = site.account_run(
        [TopicSpec(spec.topic, spec.consumer_group)], table_sink(table)
    )
    report = replace(ingestion, decode=decode).run(
        [r for r in ranges if r.topic == spec.topic]
    )
    row_counts = table.count_by_key(table.read())
    return spec.topic, report.n_messages, sum(row_counts.values()), len(row_counts)


def ingest_drain_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the loader's backlog in four capped runs, each merging and committing its batch."""
    env, table = restore_job_environment(spark, data_dir)
    max_lag = max((r.span for r in env.loader(table).plan()), default=0)
    env.loader(table, max_messages=max(1, -(-max_lag // RUNS_PER_BACKLOG))).drain()
    return table.read().select(*SUMMARY_COLUMNS)


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the account topic from the earliest offsets and report restored records per group.

    ``n_restored`` counts the inserted records whose offsets the loader had already committed.
    """
    env, table = restore_job_environment(spark, data_dir)
    rows_before = table.read()
    totals_before = compute_group_totals(table).toDF(
        "group_id", "old_version", "rows_before"
    )
    earliest_offsets = {
        r.log_partition: r.from_offset for r in env.account_log.extents(TOPIC)
    }
    backfill = env.loader(table, initial_offsets=earliest_offsets)
    records = backfill.records(backfill.run_once().ranges).select(
        *POSITION_COLUMNS, *RECORD_KEY
    )
    restored_counts = (
        absent_from(
            keep_first(records, ID_COLUMNS, POSITION_COLUMNS), rows_before, RECORD_KEY
        )
        .join(
            broadcast_if_small(
                get_latest_positions(read_consumer_commits(spark, data_dir))
            ),
            PARTITION,
        )
        .groupBy("group_id")
        .agg(F.expr("count_if(log_offset < next_offset) AS n_restored"))
    )
    joined_totals = join_null_safe(
        compute_group_totals(table), totals_before, ["group_id"], "left"
    )
    return join_null_safe(
        joined_totals, restored_counts, ["group_id"], "left"
    ).selectExpr(
        "group_id",
        "old_version",
        f"{VERSION_COLUMN} AS new_version",
        "coalesce(rows_before, 0) AS rows_before",
        "n_rows AS rows_after",
        "coalesce(n_restored, 0) AS n_restored",
    )


def ingest_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weekly batches into a table partitioned by visit date.

    A late-arriving record triggers a rewrite of its partition.
    """
    table = JobEnvironment(spark, data_dir).create_table(
        "visits",
        account_schema().add("visit_day", DateType()),
        partition_by=["visit_day"],
    )
    records = cast_account_fields(read_account_records(spark, data_dir))
    visits = records.withColumn("visit_day", F.expr(utc_day("last_visited")))
    weeks = records.selectExpr(utc_week_micros("appended_at")).distinct()
    for (week_start_micros,) in sorted(collect_metadata(weeks)):
        weekly_batch = visits.where(
            f"appended_at >= timestamp_micros({week_start_micros}) "
            f"AND appended_at < timestamp_micros({week_start_micros + 7 * DAY_MICROS})"
        )
        insert_new(table, weekly_batch, order_by=POSITION_COLUMNS)
    return table.read().select(
        "visit_day", "id", VERSION_COLUMN, "group_id", "last_visited", "amount_payed"
    )


def ingest_topics_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all account topics into the same table concurrently.

    The runs share only storage and the catalog. The table's writer lock serializes their writes,
    so each builds on the versions that the others registered.
    """
    env, table = restore_job_environment(spark, data_dir)
    runs = [
        env.account_run([TopicSpec(topic, LOADER_CONSUMER_GROUP)], table_sink(table))
        for topic in env.account_log.topics()
    ]
    run_concurrently(spark, [run.run_once for run in runs])
    return table.read().select("id", "group_id", VERSION_COLUMN, "amount_payed")
