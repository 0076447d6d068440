"""Account table audits: folders, version history, and reconciliation with the log and mirror."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.audits.tables import compare_with_mirror, with_group_stats
from siltbed.functions import partition_paths
from siltbed.jobs.accounts import (
    load_account_inventory,
    read_consumed_messages,
    current_rows,
)
from siltbed.jobs.tables import read_table
from siltbed.storage import Workspace
from siltbed.table.spec import VERSION_COLUMN


def catalog_listing_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a warehouse's raw partition listing into partition keys and their current versions.

    Malformed paths are quarantined in the job's workspace.
    """
    listing_df = read_table(spark, data_dir, "catalog_listing")
    is_valid_path = partition_paths.is_version_path("partition_path")
    Workspace(spark).save(listing_df.where(f"NOT {is_valid_path}"), "malformed_paths")
    return (
        listing_df.where(is_valid_path)
        .groupBy(
            "table_name",
            F.expr(f"{partition_paths.extract_key_path('partition_path')} AS key_path"),
        )
        .agg(
            F.expr(
                f"max({partition_paths.extract_version('partition_path')}) AS current_version"
            ),
            F.expr("count(*) AS n_registered"),
        )
        .selectExpr(
            "table_name",
            "key_path",
            f"{partition_paths.key_names('key_path')} AS key_names",
            f"{partition_paths.key_values('key_path')} AS key_values",
            "current_version",
            "n_registered",
        )
    )


def version_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare storage with the catalog to find old, double-registered, orphaned or empty folders."""
    return load_account_inventory(spark, data_dir).folder_states()


def version_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes between each group's versions to detect insert-only violations."""
    changes_df = load_account_inventory(spark, data_dir).version_changes()
    return changes_df.select("group_id", "to_version", "id", "from_version", "change")


def partition_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's row count, share of the table and min/max values to detect skew."""
    inventory = load_account_inventory(spark, data_dir)
    snapshot_df = inventory.current_rows()
    aggregations = {
        "min_id": "min(id)",
        "max_id": "max(id)",
        "first_visit": "min(last_visited)",
        "last_visit": "max(last_visited)",
        "total_payed": "sum(amount_payed)",
    }
    row_share = F.try_divide(
        "n_rows", snapshot_df.selectExpr("count(*)").scalar()
    ).alias("row_share")
    return (
        with_group_stats(
            snapshot_df, inventory.current_versions(), n_ids="count(id)", **aggregations
        )
        .withColumn("n_null_ids", F.expr("n_rows - coalesce(n_ids, 0)"))
        .select(
            "group_id", VERSION_COLUMN, "n_rows", "n_null_ids", row_share, *aggregations
        )
    )


def ids_in_several_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs stored in more than one group, which a per-group merge does not deduplicate."""
    cross_group_df = (
        load_account_inventory(spark, data_dir)
        .scattered_identities()
        .where("id IS NOT NULL")
    )
    return cross_group_df.selectExpr("id", "groups.group_id AS group_ids", "n_rows")


def reconcile_log_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records committed by the loader but missing from the table, with offsets to replay."""
    consumed_df = read_consumed_messages(spark, data_dir).where("NOT tombstone")
    missing_df = load_account_inventory(spark, data_dir).missing_records(consumed_df)
    return missing_df.select(
        "group_id", "id", "finding", "n_messages", "log_partition", "log_offset"
    )


def reconcile_table_with_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the table with its relational mirror to find missing, extra and mismatched rows."""
    mirror_df = read_table(spark, data_dir, "account_mirror")
    return compare_with_mirror(
        current_rows(spark, data_dir), mirror_df, key=["group_id", "id"]
    )
