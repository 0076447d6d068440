"""Merge jobs beyond standard ingestion, and reports on how a merge handles its batch."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.audits.merges import (
    dry_run,
    find_ignored_changes,
    classify_message_outcomes,
)
from siltbed.functions.partition_paths import (
    to_partition_value,
    is_valid_partition_value,
)
from siltbed.jobs.accounts import (
    ACCOUNT_FIELDS,
    SUMMARY_COLUMNS,
    GROUP,
    ID_COLUMNS,
    RECORD_KEY,
    TOPIC,
    load_account_inventory,
    current_rows,
    read_pending_messages,
    cast_account_fields,
)
from siltbed.jobs.site import JobEnvironment, restore_job_environment
from siltbed.operators.dedup import keep_last
from siltbed.plans.ranges import ARRIVAL_ORDER
from siltbed.storage import Workspace
from siltbed.table.merge import delete_matching, insert_new, upsert
from siltbed.table.spec import VERSION_COLUMN


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what the loader's next run would do to each group, without writing anything."""
    records = _read_pending_records(spark, data_dir)
    inventory = load_account_inventory(spark, data_dir)
    return dry_run(
        records,
        inventory.current_rows(),
        inventory.current_versions(),
        ID_COLUMNS,
        GROUP,
    )


def merge_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pending message as inserted, already stored, a duplicate or a tombstone."""
    pending_messages = read_pending_messages(spark, data_dir)
    existing_rows = current_rows(spark, data_dir)
    return classify_message_outcomes(
        pending_messages, existing_rows, ID_COLUMNS, GROUP
    ).drop("topic")


def merge_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the updates that the insert-only merge would drop, with their changed fields."""
    records = cast_account_fields(_read_pending_records(spark, data_dir))
    existing_rows = current_rows(spark, data_dir)
    return find_ignored_changes(
        records, existing_rows, RECORD_KEY, Workspace(spark)
    ).drop("topic")


def merge_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader, upserting the latest message for each record key."""
    env, table = restore_job_environment(spark, data_dir)
    sinks = [lambda records: upsert(table, records, order_by=ARRIVAL_ORDER)]
    replace(env.loader(table), sinks=sinks).run_once()
    return table.read().select(*SUMMARY_COLUMNS)


def merge_tombstone_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete ids whose latest message in the topic is a tombstone, across all groups."""
    env = JobEnvironment(spark, data_dir)
    table = env.restore_accounts()
    keyed_messages = (
        env.source("account_log")
        .where(f"topic = '{TOPIC}' AND msg_key = STRING(try_cast(msg_key AS BIGINT))")
        .selectExpr("try_cast(msg_key AS BIGINT) AS id", *ARRIVAL_ORDER, "tombstone")
    )
    delete_matching(
        table,
        keep_last(keyed_messages, ["id"], ARRIVAL_ORDER)
        .where("tombstone")
        .select("id"),
    )
    return table.read().select(*SUMMARY_COLUMNS)


def repartition_by_text_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate accounts to a table partitioned by country and segment, then merge pending records.

    Returns each partition's version and row count. Keys such as ``007``, ``a/b`` or ``null``
    round-trip exactly through partition paths. A key that cannot be used in a directory name is
    replaced by its hash, and only then is the original value stored in the rows.
    """
    key_exprs = {"country_code": "country_code", "segment": "preferences['segment']"}
    key_exprs = {name: f"nullif({expr}, '')" for name, expr in key_exprs.items()}
    columns = {"key_order": F.struct(*map(F.expr, key_exprs.values()))}
    for name, expr in key_exprs.items():
        columns[f"full_{name}"] = F.expr(
            f"IF({is_valid_partition_value(name, expr)}, NULL, {expr})"
        )
        columns[name] = F.expr(to_partition_value(name, expr))
    batches = [
        df.select(*ACCOUNT_FIELDS).withColumns(columns)
        for df in (
            current_rows(spark, data_dir),
            cast_account_fields(_read_pending_records(spark, data_dir)),
        )
    ]
    schema = batches[0].drop("key_order").schema
    table = JobEnvironment(spark, data_dir).create_table(
        "segments", schema, partition_by=[*key_exprs]
    )
    for batch in batches:
        insert_new(table, batch, order_by=["key_order"])
    return (
        table.read()
        .groupBy(
            *(F.coalesce(f"full_{name}", name).alias(name) for name in key_exprs),
            VERSION_COLUMN,
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(id) AS min_id"),
            F.expr("max(id) AS max_id"),
        )
    )


def merge_any_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two overlapping extracts of line items into an ORC table with composite keys.

    The merge accepts any DataFrame and does not require a message log.
    """
    env = JobEnvironment(spark, data_dir)
    line_items = env.source("lineitem").selectExpr("*", "year(l_shipdate) AS ship_year")
    key_columns = ["l_orderkey", "l_linenumber"]
    partition_columns = ["ship_year", "l_returnflag"]
    table = env.create_table(
        "lines",
        line_items.schema,
        identity=key_columns,
        partition_by=partition_columns,
        sort_by=key_columns,
        file_format="orc",
        max_files=4,
    )
    for predicate in (
        "l_shipdate < TIMESTAMP_NTZ '1998-07-01'",
        "l_shipdate >= TIMESTAMP_NTZ '1997-01-01' OR l_shipdate IS NULL",
    ):
        insert_new(
            table,
            line_items.where(predicate),
            ["l_shipdate", "l_returnflag", "l_extendedprice"],
        )
    return table.read().select(
        *partition_columns,
        *key_columns,
        VERSION_COLUMN,
        "l_shipdate",
        "l_extendedprice",
    )


def _read_pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pending_messages(spark, data_dir).where("NOT tombstone")
