"""Read and maintenance jobs for the stored account table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.functions.times import utc_day
from siltbed.jobs.accounts import (
    SUMMARY_COLUMNS,
    GROUP,
    DISTINCT_ID_COUNT,
    RECORD_KEY,
    current_rows,
    compute_group_totals,
    is_even_group,
    summarize_stage,
    with_preference_entries,
)
from siltbed.jobs.site import JobEnvironment, restore_job_environment
from siltbed.operators.joins import join_null_safe
from siltbed.session import run_concurrently
from siltbed.table.maintenance import (
    compact,
    count_files,
    purge_repeats,
    roll_back,
    vacuum,
)
from siltbed.table.spec import VERSION_COLUMN
from siltbed.table.summary import refresh_summary
from siltbed.table.transfer import (
    export_table,
    move_partitions,
    read_export,
    relocate,
    restore_table,
)

FILE_FORMATS = ("parquet", "orc", "json", "csv")


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account table's current snapshot as its readers see it, ordered by ID."""
    return with_preference_entries(
        _sort_by_id(JobEnvironment(spark, data_dir).restore_accounts().read())
    )


def snapshot_read_where(
    spark: SparkSession, data_dir: str, group_id: int = 7
) -> DataFrame:
    """Return one group's paying accounts, ordered by ID. No other partition is listed or read."""
    table = JobEnvironment(spark, data_dir).restore_accounts()
    paying_df = table.read_partitions(f"group_id = {group_id}").where(
        "amount_payed > 0"
    )
    return _sort_by_id(
        paying_df.selectExpr(
            *RECORD_KEY,
            VERSION_COLUMN,
            "amount_payed",
            "personal_record.email",
            "preferences['theme'] AS theme",
            "array_size(friends_ids) AS n_friends",
        )
    )


def _sort_by_id(df: DataFrame) -> DataFrame:
    """Sort by ID, breaking ties by input partition so that a hot key can be split across tasks."""
    with_partition_id_df = df.withColumn("_input", F.spark_partition_id())
    return with_partition_id_df.orderBy(F.asc_nulls_last("id"), "_input").drop("_input")


def version_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back each group's last rewrite, updating only the catalog, and return the table."""
    table = JobEnvironment(spark, data_dir).restore_accounts()
    roll_back(table)
    return table.read().select(*SUMMARY_COLUMNS)


def vacuum_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacuum old and orphaned folders from the job's copy of the table and report on each folder.

    Every group retains its current version and its rollback target.
    """
    env = JobEnvironment(spark, data_dir)
    table = env.restore_accounts()
    counts_before = table.count_by_folder(table.read_storage())
    removed = dict.fromkeys(vacuum(table, env.workspace), 1)
    counts_after = table.count_by_folder(table.read_storage())
    report_df = table.folder_frame(
        counts_before,
        removed=removed,
        rows_before=counts_before,
        rows_after=counts_after,
    )
    return report_df.selectExpr(
        "group_id", VERSION_COLUMN, "removed = 0 AS kept", "rows_before", "rows_after"
    )


def compact_small_files(
    spark: SparkSession, data_dir: str, max_files: int = 1
) -> DataFrame:
    """Compact groups with too many files, sorting by ID, and return before/after stats per group.

    Each file is written by one task, so increase ``max_files`` if a group may be too large for one.
    """
    env = JobEnvironment(spark, data_dir)
    table = restore_table(
        env.table_spec("accounts", max_files=max_files),
        env.source("account_files"),
        env.source("account_catalog"),
        file_column="file_name",
    )
    before_df = table.folder_frame(
        table.current().values(), files_before=count_files(table)
    )
    compact(table)
    after_df = table.folder_frame(
        table.current().values(), files_after=count_files(table)
    )
    report_df = compute_group_totals(table, min_id="min(id)", max_id="max(id)").drop(
        VERSION_COLUMN
    )
    for file_counts_df, version_alias in (
        (before_df, "old_version"),
        (after_df, "new_version"),
    ):
        report_df = join_null_safe(
            report_df,
            file_counts_df.withColumnRenamed(VERSION_COLUMN, version_alias),
            ["group_id"],
            "inner",
        )
    return report_df.select(
        "group_id",
        "old_version",
        "new_version",
        "files_before",
        "files_after",
        "n_rows",
        "min_id",
        "max_id",
    )


def purge_stored_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each group by ID and return the table with the number of rows removed per ID."""
    table = JobEnvironment(spark, data_dir).restore_accounts()
    duplicate_counts_df = (
        table.read().groupBy(*RECORD_KEY).agg(F.expr("count(*) - 1 AS n_removed"))
    )
    purge_repeats(table)
    return join_null_safe(
        table.read(), duplicate_counts_df, RECORD_KEY, "inner"
    ).select("group_id", "id", VERSION_COLUMN, "n_removed", "amount_payed")


def move_table_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the table to new storage in two steps, with an ingestion run between them.

    Returns, per stage and group, the totals visible to readers and the storage root in the catalog.
    """
    env, original_table = restore_job_environment(spark, data_dir)
    table = relocate(original_table, env.workspace.url("new_root"))
    new_root = f"{table.storage.qualified_root()}/"

    def build_stage_report(stage: str) -> DataFrame:
        moved_flags = {
            folder: int(folder.location.startswith(new_root))
            for folder in table.current().values()
        }
        moved_flags_df = table.folder_frame(moved_flags, moved=moved_flags).drop(
            VERSION_COLUMN
        )
        return join_null_safe(
            summarize_stage(table, stage), moved_flags_df, GROUP, "inner"
        ).selectExpr(
            "stage",
            "group_id",
            VERSION_COLUMN,
            "IF(moved = 1, 'new', 'old') AS storage_root",
            "n_rows",
            "n_ids",
            "total_payed",
        )

    move_partitions(table, list(filter(is_even_group, table.current())))
    report_dfs = [build_stage_report("half_moved")]
    env.loader(table).run_once()
    report_dfs.append(build_stage_report("ingested"))
    move_partitions(table)
    return reduce(DataFrame.union, [*report_dfs, build_stage_report("moved")])


def refresh_stored_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize totals by group and visit day, ingest, then refresh the totals incrementally."""
    env, table = restore_job_environment(spark, data_dir)

    def compute_daily_totals(df: DataFrame, refreshed: bool = False) -> DataFrame:
        day_col = F.expr(utc_day("last_visited"))
        version_col = F.col(VERSION_COLUMN).alias("source_version")
        return df.groupBy("group_id", day_col.alias("visit_day"), version_col).agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"{DISTINCT_ID_COUNT} AS n_ids"),
            F.expr("sum(amount_payed) AS total_payed"),
            F.lit(refreshed).alias("refreshed"),
        )

    schema = compute_daily_totals(table.read_folders([])).schema
    summary_table = env.create_table("summary", schema, identity=["visit_day"])
    refresh_summary(summary_table, table, compute_daily_totals)
    env.loader(table).run_once()
    refresh_summary(summary_table, table, partial(compute_daily_totals, refreshed=True))
    return summary_table.read().select(schema.names)


def table_format_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flattened current rows in each file format, then read back and union the exports."""
    env = JobEnvironment(spark, data_dir)
    flat_df = current_rows(spark, data_dir).selectExpr(
        *RECORD_KEY,
        VERSION_COLUMN,
        "match_precision_double",
        "last_visited",
        "amount_payed",
        "registration_date",
        "personal_record.email",
        "preferences['motto'] AS motto",
    )

    def export_and_read(file_format: str) -> DataFrame:
        table = export_table(
            env.table_spec(file_format, file_format=file_format), flat_df
        )
        return read_export(table, flat_df.schema).selectExpr(
            f"'{file_format}' AS file_format", "*"
        )

    export_dfs = run_concurrently(
        spark, [partial(export_and_read, file_format) for file_format in FILE_FORMATS]
    )
    return reduce(DataFrame.union, export_dfs)
