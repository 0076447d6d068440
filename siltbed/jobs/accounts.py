"""Schema and shared helpers for account records, their topic and the versioned target table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltbed.audits.tables import Inventory, with_group_stats
from siltbed.functions.compare import sorted_entries
from siltbed.functions.sql import literal
from siltbed.jobs.tables import ACCOUNT_COLUMNS, read_table
from siltbed.metadata import collect_metadata
from siltbed.plans.ranges import (
    HIGHEST_OFFSET,
    LOWEST_OFFSET,
    OffsetRange,
    select_ranges,
)
from siltbed.records.conform import UnpackedConformer
from siltbed.records.schema import parse_schema
from siltbed.sources.log import TableLog
from siltbed.sources.offsets import get_latest_positions
from siltbed.table.folders import PartitionKey
from siltbed.table.spec import VERSION_COLUMN
from siltbed.table.versioned import VersionedTable

TOPIC = "accounts"
LOADER_CONSUMER_GROUP = "loader"
ID_COLUMNS = ["id"]
GROUP = ["group_id"]
RECORD_KEY = [*ID_COLUMNS, *GROUP]
DISTINCT_ID_COUNT = "count(DISTINCT id) + max(INT(id IS NULL))"
SUMMARY_COLUMNS = [
    "id",
    "group_id",
    VERSION_COLUMN,
    "account_level",
    "last_visited",
    "amount_payed",
]
FLAT_COLUMNS = [
    "id",
    "group_id",
    "has_account",
    "account_level",
    "last_visited",
    "amount_payed",
    "registration_date",
    "country_code",
]

# Schema contract for producers of account records, with fields in table column order.
ACCOUNT_RECORD = parse_schema("""{"type": "record", "name": "account", "fields": [
    {"name": "id", "type": "long"},
    {"name": "has_account", "type": "boolean"},
    {"name": "match_precision_float", "type": "float"},
    {"name": "match_precision_double", "type": "double"},
    {"name": "account_level", "type": ["null", "int"]},
    {"name": "last_visited", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    {"name": "amount_payed",
     "type": {"type": "bytes", "logicalType": "decimal", "precision": 8, "scale": 2}},
    {"name": "registration_date", "type": {"type": "int", "logicalType": "date"}},
    {"name": "fingertips", "type": {"type": "fixed", "name": "print", "size": 16}},
    {"name": "friends_ids", "type": {"type": "array", "items": "long"}},
    {"name": "preferences", "type": {"type": "map", "values": "string"}},
    {"name": "personal_record", "type": {"type": "record", "name": "person", "fields": [
        {"name": "name", "type": "string"},
        {"name": "surname", "type": "string"},
        {"name": "email", "type": "string"}]}},
    {"name": "country_code",
     "type": {"type": "enum", "name": "country", "symbols": ["US", "CA", "UK"]}},
    {"name": "group_id", "type": "long"}]}""")
ACCOUNT_FIELDS = [name for name, _ in ACCOUNT_RECORD.fields]


def account_schema() -> StructType:
    """Return the schema of the account table's record columns."""
    return StructType.fromDDL(ACCOUNT_COLUMNS)


def cast_account_fields(messages: DataFrame) -> DataFrame:
    """Cast any raw account fields present to the table's types. Invalid values become null."""
    target_schema = account_schema()
    return messages.selectExpr(
        *(
            (
                f"{UnpackedConformer().conform_field('', ACCOUNT_RECORD, target_schema[name])} AS {name}"
                if name in ACCOUNT_FIELDS
                else name
            )
            for name in messages.columns
        )
    )


def decode_accounts(messages: DataFrame) -> DataFrame:
    """Decode account messages into the format that :class:`Ingestion` expects."""
    return cast_account_fields(messages).selectExpr(
        "*", "IF(tombstone, 'tombstone', 'ok') AS outcome"
    )


def with_preference_entries(df: DataFrame) -> DataFrame:
    """Convert ``preferences`` to entries sorted by key, since maps cannot be compared or sorted."""
    return df.withColumn("preferences", F.expr(sorted_entries("preferences")))


def read_account_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages of all account topics, excluding tombstones."""
    return read_table(spark, data_dir, "account_log").where("NOT tombstone")


def open_account_log(spark: SparkSession, data_dir: str) -> TableLog:
    """Open the account log with the broker's partition metadata. Unknown topics are rejected."""
    messages = read_table(spark, data_dir, "account_log")
    return TableLog(messages, read_table(spark, data_dir, "broker_partitions"))


def read_consumer_commits(
    spark: SparkSession, data_dir: str, consumer_group: str = LOADER_CONSUMER_GROUP
) -> DataFrame:
    commits = read_table(spark, data_dir, "offset_commits")
    return commits.where(f"consumer_group = {literal(consumer_group)}")


def read_pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's raw messages not yet consumed by the loader. The scan prunes the rest."""
    return filter_from_offsets(
        read_table(spark, data_dir, "account_log"),
        dict(_get_committed_offsets(spark, data_dir)),
    )


def filter_from_offsets(
    log_df: DataFrame, start_offsets: Mapping[int, int]
) -> DataFrame:
    """Return the topic's messages from ``start_offsets`` onward, and all of unlisted partitions."""
    ranges = [
        OffsetRange(TOPIC, partition, offset, HIGHEST_OFFSET)
        for partition, offset in start_offsets.items()
    ]
    messages = log_df.where(f"topic = '{TOPIC}'")
    return select_ranges(messages, ranges, keep_unranged=True) if ranges else messages


def read_consumed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's raw messages that precede the loader's committed offsets."""
    ranges = [
        OffsetRange(TOPIC, partition, LOWEST_OFFSET, offset)
        for partition, offset in _get_committed_offsets(spark, data_dir)
    ]
    return select_ranges(read_table(spark, data_dir, "account_log"), ranges)


def _get_committed_offsets(spark: SparkSession, data_dir: str) -> list[Row]:
    positions = get_latest_positions(
        read_consumer_commits(spark, data_dir).where(f"topic = '{TOPIC}'")
    )
    return collect_metadata(positions.select("log_partition", "next_offset"))


def load_account_inventory(spark: SparkSession, data_dir: str) -> Inventory:
    """Load the dump of the account table's folders and catalog entries."""
    files = read_table(spark, data_dir, "account_files")
    return Inventory(
        files, read_table(spark, data_dir, "account_catalog"), ID_COLUMNS, GROUP
    )


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the table dump that are currently visible to readers."""
    return load_account_inventory(spark, data_dir).current_rows()


def compute_group_totals(table: VersionedTable, **aggregates: str) -> DataFrame:
    """Return the current version, ``n_rows`` and ``aggregates`` for each registered group."""
    folders = table.current().values()
    return with_group_stats(
        table.read_folders(folders), table.folder_frame(folders), **aggregates
    )


def summarize_stage(table: VersionedTable, stage: str) -> DataFrame:
    """Return :func:`compute_group_totals` with distinct ids, total amounts and a stage label."""
    totals = compute_group_totals(
        table, n_ids=DISTINCT_ID_COUNT, total_payed="sum(amount_payed)"
    )
    return totals.selectExpr(f"'{stage}' AS stage", "*").fillna({"n_ids": 0})


def is_even_group(key: PartitionKey) -> bool:
    """Check for an even, non-null group id, which selects about half of the partitions."""
    (group_id,) = key
    return group_id is not None and int(group_id) % 2 == 0
