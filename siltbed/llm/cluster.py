"""Cluster utilities for the corpus operators: code distribution to executors and shared storage."""

import io
import zipfile
from collections.abc import Sequence
from itertools import accumulate
from math import ceil
from pathlib import Path
from threading import Lock

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltbed.functions.sql import quoted
from siltbed.metadata import collect_metadata, broadcast_if_small, create_metadata_df
from siltbed.session import unless_set
from siltbed.storage import Workspace, unique_name

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_DISTRIBUTION_LOCK = Lock()
_MAX_BUCKETS = 100_000
_MAX_BROADCAST_ROWS = 500_000
# Each key's salts are tracked in a bitmask that must fit in one long.
_NUM_SALTS = 64

# Shuffle files can be cleaned up because they are never read again once a checkpoint is written.
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return F.col(quoted(name))


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so tasks can import it even if it is not installed."""
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        workspace = Workspace(spark, "code")
        workspace.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(workspace.url(_ARCHIVE_NAME))


def resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``url`` to a PyArrow filesystem and path for use inside a task."""
    if url.startswith("file:"):
        return fs.LocalFileSystem(), "/" + url.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(url)


def compute_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the number of tasks needed to stay within ``max_per_task`` and use every core."""
    return max(ceil(total_size / max_per_task), spark.sparkContext.defaultParallelism)


class CheckpointStore(Workspace):
    """A workspace for an operator's intermediate tables."""

    def save(
        self, df: DataFrame, label: str = "saved", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        with unless_set(self.spark, _CHECKPOINT_CONF):
            return super().save(df, label, partition_by)

    def save_bucketed(self, df: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Like :meth:`save`, but bucketed so later aggregations by ``key`` avoid a shuffle."""
        name = unique_name("bucketed")
        n_buckets = min(n_buckets, _MAX_BUCKETS)
        writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
        with unless_set(self.spark, _CHECKPOINT_CONF):
            writer.saveAsTable(name, format="parquet", path=self.url(name))
        try:
            return self.spark.table(name)
        finally:
            # The table is external, so its files survive and the DataFrame keeps its bucketing.
            self.spark.sql(f"DROP TABLE {name}")


def with_key_aggregates(
    df: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add the aliased per-key ``aggregates`` to each row, dropping rows with a null key.

    Unlike a window function, this does not shuffle all of a key's rows to one task. Rows are salted
    by ``salt_by`` and aggregates are replicated only to the salts a key uses, so rare keys need no
    extra copies. AQE can split a skewed salt further, as both sides are shuffled for the join itself.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("int")
    )
    aggregated = salted.groupBy(key).agg(
        F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"), *aggregates
    )
    salts = F.expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    replicated = aggregated.withColumn("_salt", F.explode(salts)).drop("_salts")
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def with_join_hint(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a join hint to a narrow, checkpointed DataFrame that will be joined with text data.

    Uses a broadcast join if it is small, otherwise a shuffle hash join to avoid sorting the texts.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return df.hint("broadcast" if n_rows <= _MAX_BROADCAST_ROWS else "shuffle_hash")


def exclude_ids(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Anti-join ``df`` against the single-column ``ids``. Rows with a null id are kept."""
    join_key = unique_name("id")
    return df.join(
        with_join_hint(ids.toDF(join_key)),
        column(id_col) == F.col(join_key),
        "left_anti",
    )


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, based on the hash of ``key``."""
    key_hash, n_buckets = F.xxhash64(key), 1 << 40
    fraction = min(1.0, 1.2 * max_rows / max(df.count(), 1))
    return (
        df.where(F.pmod(key_hash, F.lit(n_buckets)) < fraction * n_buckets)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    name: str,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows, avoiding a single-partition window."""
    spark = df.sparkSession
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = checkpoints.save(partitioned, "ranges")
    totals = sorted(
        collect_metadata(partitioned.groupBy("_range").agg(F.sum(value_col)))
    )
    offsets = zip(
        (partition_id for partition_id, _ in totals),
        accumulate((n for _, n in totals), initial=0),
    )
    offsets_df = create_metadata_df(spark, offsets, "_range INT, _base BIGINT")
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast_if_small(offsets_df, len(totals)), "_range")
        .withColumn(
            name,
            F.col("_base") + F.sum(value_col).over(running_window) - F.col(value_col),
        )
        .drop("_range", "_base")
    )
