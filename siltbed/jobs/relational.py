"""Jobs that load a relational database from the message log and the versioned table.

The JDBC URL comes from the session's ``spark.siltbed.jdbc.url``. Other settings with that prefix,
such as ``user`` and ``password``, are passed as connection options. If no URL is set, a local
session uses Spark's bundled Derby in memory; that database is not visible to other processes.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltbed.ingestion import Ingestion
from siltbed.jobs.accounts import (
    FLAT_COLUMNS,
    ID_COLUMNS,
    LOADER_CONSUMER_GROUP,
    RECORD_KEY,
    TOPIC,
    current_rows,
    compute_group_totals,
)
from siltbed.jobs.site import JobEnvironment, restore_job_environment
from siltbed.jobs.tables import TABLE_SCHEMAS, read_table
from siltbed.operators.dedup import keep_first
from siltbed.operators.joins import join_null_safe
from siltbed.plans.ranges import POSITION_COLUMNS
from siltbed.plans.topics import TopicSpec
from siltbed.session import is_single_process
from siltbed.sinks.jdbc import JdbcTable, MissingTableError
from siltbed.sinks.messages import relational_sink
from siltbed.storage import unique_name
from siltbed.table.spec import VERSION_COLUMN

MIRROR_CONSUMER_GROUP = "mirror"

_LOG = logging.getLogger(__name__)
_JDBC_CONF_PREFIX = "spark.siltbed.jdbc."
_EMBEDDED_JDBC_URL = "jdbc:derby:memory:siltbed;create=true"


def new_relational_table(spark: SparkSession, label: str) -> JdbcTable:
    """Return a handle to a uniquely named table in the session's database, without creating it."""
    options = {
        key.removeprefix(_JDBC_CONF_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(_JDBC_CONF_PREFIX)
    }
    if url := options.pop("url", None):
        return JdbcTable(spark, url, unique_name(label), options)
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {_JDBC_CONF_PREFIX}url to a database that all executors can reach"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return JdbcTable(spark, _EMBEDDED_JDBC_URL, unique_name(label), max_connections=2)


def relational_append_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the table's current rows to its relational mirror, without deduplication."""
    mirror = _restore_mirror(spark, data_dir)
    mirror.append(current_rows(spark, data_dir).select(*FLAT_COLUMNS))
    return mirror.read()


def mirror_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the records missing from the mirror. Runs twice; the second append is a no-op."""
    mirror = _restore_mirror(spark, data_dir)
    snapshot_df = current_rows(spark, data_dir).select(*FLAT_COLUMNS).distinct()
    for _ in range(2):
        mirror.append_missing(snapshot_df, RECORD_KEY)
    return mirror.read()


def topic_to_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the account records not yet read by consumer group ``mirror``, then commit offsets."""
    ingestion, target = build_mirror_ingestion(spark, data_dir)
    ingestion.run_once()
    return target.read()


def build_mirror_ingestion(
    spark: SparkSession, data_dir: str
) -> tuple[Ingestion, JdbcTable]:
    """Return the ingestion for consumer group ``mirror`` and its new, empty JDBC target table."""
    env = JobEnvironment(spark, data_dir)
    env.restore_offsets()
    target = new_relational_table(spark, "accounts")
    target.create(_flat_schema())
    sink = relational_sink(target, FLAT_COLUMNS, MIRROR_CONSUMER_GROUP)
    return env.account_run([TopicSpec(TOPIC, MIRROR_CONSUMER_GROUP)], sink), target


def ingest_to_both_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one batch to the versioned table and a JDBC table, retrying after a failed attempt.

    The JDBC table does not exist at first, so the first attempt merges and then fails without
    committing offsets. The retry has no new records to merge but still appends the whole batch.
    Returns per-group totals for both sinks.
    """
    env, table = restore_job_environment(spark, data_dir)
    target = new_relational_table(spark, "accounts")

    def append_batch(records_df: DataFrame) -> None:
        deduped_df = keep_first(
            records_df.select(*POSITION_COLUMNS, *FLAT_COLUMNS),
            ID_COLUMNS,
            POSITION_COLUMNS,
        )
        relational_sink(target, FLAT_COLUMNS, LOADER_CONSUMER_GROUP)(deduped_df)

    def run_ingestion() -> None:
        loader = env.loader(table)
        replace(loader, sinks=[*loader.sinks, append_batch]).run_once()

    try:
        run_ingestion()
    except MissingTableError as error:
        _LOG.warning("nothing committed: %s", error)
    target.create(_flat_schema())
    run_ingestion()

    relational_totals_df = (
        target.read()
        .groupBy("group_id")
        .agg(F.count("*").alias("n"), F.sum("amount_payed").alias("relational_payed"))
    )
    return join_null_safe(
        compute_group_totals(table), relational_totals_df, ["group_id"], "left"
    ).selectExpr(
        "group_id",
        VERSION_COLUMN,
        "n_rows AS table_rows",
        "coalesce(n, 0) AS relational_rows",
        "relational_payed",
    )


def _flat_schema() -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS["account_mirror"])


def _restore_mirror(spark: SparkSession, data_dir: str) -> JdbcTable:
    mirror = new_relational_table(spark, "mirror")
    mirror.create(_flat_schema())
    mirror.append(read_table(spark, data_dir, "account_mirror"))
    return mirror
