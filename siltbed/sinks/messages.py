"""Ingestion sinks. Each must be idempotent because messages can be replayed after a crash."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.metadata import collect_metadata, broadcast_if_small, create_metadata_df
from siltbed.plans.ranges import PARTITION, POSITION_COLUMNS
from siltbed.sinks.jdbc import JdbcTable, Stretch
from siltbed.table.merge import insert_new
from siltbed.table.versioned import VersionedTable

_LOG = logging.getLogger(__name__)

Sink = Callable[[DataFrame], object]


def table_sink(table: VersionedTable) -> Sink:
    """Return a sink that runs an insert-only merge, keeping the first message for each key."""
    return lambda df: insert_new(table, df, order_by=POSITION_COLUMNS)


def relational_sink(
    target: JdbcTable, columns: Sequence[str], consumer_group: str
) -> Sink:
    """Return a sink that appends each message exactly once, even if the offset commit is lost.

    Along with the rows, the database stores the offset ranges written for each log partition. Only
    those ranges are skipped, so a backfill can add earlier offsets and fill gaps. A topic whose
    offsets restart needs a new consumer group.
    """

    def append(df: DataFrame) -> None:
        df = df.withColumn(
            "_source", F.concat_ws("/", F.lit(consumer_group), *PARTITION)
        )
        bounds_df = df.groupBy("_source").agg(
            F.min("log_offset"), F.max("log_offset") + 1
        )
        batch_ranges = [Stretch(*row) for row in collect_metadata(bounds_df)]
        gaps = target.uncovered(batch_ranges)
        if gaps != batch_ranges:
            _LOG.warning("of %s, %s lacks only %s", batch_ranges, target.name, gaps)
            gaps_df = create_metadata_df(
                target.spark, gaps, "_source STRING, _start BIGINT, _stop BIGINT"
            )
            joined_df = df.join(broadcast_if_small(gaps_df, len(gaps)), "_source")
            df = joined_df.where("log_offset >= _start AND log_offset < _stop")
        target.append_once(df.select(*columns), gaps)

    return append
