"""Message log audits: offset gaps, replay offsets, duplicates and write amplification.

Logs have few partitions and some hot keys, so to avoid skew no window spans all messages of a
partition or key. ``records`` are the non-tombstone messages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltbed.functions.compare import fingerprint
from siltbed.functions.sql import quoted, quoted_list
from siltbed.functions.times import time_bucket, utc_day
from siltbed.operators.dedup import keep_first
from siltbed.operators.joins import join_ranges
from siltbed.operators.sequences import chunk_id, with_previous
from siltbed.plans.ranges import ARRIVAL_ORDER, PARTITION, POSITION_COLUMNS
from siltbed.storage import Workspace
from siltbed.table.spec import VERSION_COLUMN, record_key

# Offsets are aggregated hierarchically; each chunk merges at most 2 ** 14 from the level below.
_GAP_CHUNK_BITS = (14, 28)
_RESEND_CHUNK_MICROS = 60_000_000


def find_offset_gaps(
    messages: DataFrame, partition: Sequence[str] = PARTITION
) -> DataFrame:
    """Report offset gaps and broker timestamp regressions for each log partition.

    Adjacent messages are compared within offset chunks first, then across chunk boundaries.
    """
    offset_ranges = messages.selectExpr(
        *partition,
        "log_offset AS start_offset",
        "log_offset + 1 AS end_offset",
        "1L AS n_messages",
        "0L AS n_gaps",
        "0L AS n_missing",
        "0L AS largest_gap",
        "0L AS n_clock_steps",
        "appended_at AS first_at",
        "appended_at AS last_at",
    )
    for bits in _GAP_CHUNK_BITS:
        chunked = offset_ranges.withColumn("chunk", chunk_id("start_offset", bits))
        offset_ranges = _merge_offset_ranges(chunked, ["chunk", *partition])
    return _merge_offset_ranges(offset_ranges, partition).drop("first_at", "last_at")


def _merge_offset_ranges(
    offset_ranges: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's offset ranges, counting the gaps and timestamp regressions between them."""
    offset_window = Window.partitionBy(*key_columns).orderBy("start_offset")
    return (
        offset_ranges.withColumns(
            {
                "gap": F.col("start_offset") - F.lag("end_offset").over(offset_window),
                "stepped": F.col("first_at") < F.lag("last_at").over(offset_window),
            }
        )
        .groupBy(*key_columns)
        .agg(
            F.expr("min(start_offset) AS start_offset"),
            F.expr("max(end_offset) AS end_offset"),
            F.expr("sum(n_messages) AS n_messages"),
            F.expr("sum(n_gaps) + count_if(gap > 0) AS n_gaps"),
            F.expr("sum(n_missing + coalesce(gap, 0)) AS n_missing"),
            F.expr("max(greatest(largest_gap, gap)) AS largest_gap"),
            F.expr("sum(n_clock_steps) + count_if(stepped) AS n_clock_steps"),
            F.expr("min_by(first_at, start_offset) AS first_at"),
            F.expr("max_by(last_at, start_offset) AS last_at"),
        )
    )


def compute_replay_offsets(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute each partition's starting offset and message count for a replay from each day.

    Timestamps can be out of order, so the starting offset is the minimum over that day and all
    later days. Each message is counted once, under the latest replay that would read it, and a
    running sum gives the totals.
    """
    latest_first_window = Window.partitionBy(*PARTITION).orderBy(F.desc("replay_day"))
    daily_offsets = workspace.save(
        messages.groupBy(
            *PARTITION, F.expr(f"{utc_day('appended_at')} AS replay_day")
        ).agg(
            F.expr("min(log_offset) AS day_start"),
            F.expr("max(log_offset) + 1 AS day_end"),
        )
    )
    replay_ranges = workspace.save(
        daily_offsets.groupBy(*PARTITION)
        .agg(F.max("day_end").alias("log_end"))
        .withColumn("days", daily_offsets.agg(F.collect_set("replay_day")).scalar())
        .selectExpr(*PARTITION, "log_end", "explode(days) AS replay_day")
        .join(daily_offsets, [*PARTITION, "replay_day"], "left")
        .withColumn(
            "initial_offset",
            F.min(F.coalesce("day_start", "log_end")).over(latest_first_window),
        )
        .withColumn(
            "next_start",
            F.coalesce(F.lag("initial_offset").over(latest_first_window), "log_end"),
        )
        .select("replay_day", *PARTITION, "initial_offset", "next_start")
    )
    range_counts = (
        join_ranges(
            messages,
            replay_ranges,
            PARTITION,
            "log_offset",
            ("initial_offset", "next_start"),
        )
        .groupBy("replay_day", *PARTITION)
        .count()
    )
    return replay_ranges.join(range_counts, ["replay_day", *PARTITION], "left").select(
        "replay_day",
        *PARTITION,
        "initial_offset",
        F.expr("sum(coalesce(count, 0))")
        .over(latest_first_window)
        .alias("n_to_replay"),
    )


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions of a topic and so have no ordering guarantee.

    ``first_differs`` and ``last_differs`` indicate whether ordering by broker timestamp gives a
    different first or last message than ordering by partition and offset.
    """
    arrival_order = f"struct({quoted_list(ARRIVAL_ORDER)})"
    position_order = "struct(log_partition, log_offset)"
    return (
        messages.where("msg_key IS NOT NULL")
        .groupBy("msg_key", "topic")
        .agg(
            F.expr("min(log_partition) AS lowest_partition"),
            F.expr("max(log_partition) AS highest_partition"),
            F.expr("count(*) AS n_messages"),
            F.expr(
                f"min_by({arrival_order}, {position_order}) <> min({arrival_order}) AS first_differs"
            ),
            F.expr(
                f"max_by({arrival_order}, {position_order}) <> max({arrival_order}) AS last_differs"
            ),
        )
        .where("lowest_partition < highest_partition")
    )


def deduplicate_with_counts(
    records: DataFrame, identity: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Return the first record per topic and identity, with ``n_copies`` and ``n_groups`` counts."""
    key_columns = [*record_key(identity, partition_by), "topic"]
    first_per_group = keep_first(
        records, key_columns, POSITION_COLUMNS, n_copies=F.count("*")
    )
    aggregates = {"n_copies": F.sum("n_copies"), "n_groups": F.count("*")}
    return keep_first(
        first_per_group, [*identity, "topic"], POSITION_COLUMNS, **aggregates
    )


def count_resends(
    records: DataFrame,
    identity: Sequence[str],
    partition_by: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Count first sends, moves between groups, exact duplicates and updates per topic and day.

    Each record is compared with the previous one for its identity using a hash of
    ``compare_columns``, which avoids shuffling full records.
    """
    key_columns = [*identity, "topic"]
    hashed_records = records.selectExpr(
        *map(quoted, key_columns),
        *ARRIVAL_ORDER,
        f"struct({quoted_list(partition_by)}) AS place",
        f"{fingerprint(records.schema, compare_columns)} AS digest",
    )
    chunk_expr = F.expr(time_bucket("appended_at", _RESEND_CHUNK_MICROS))
    return (
        with_previous(
            hashed_records,
            key_columns,
            ARRIVAL_ORDER,
            chunk_expr,
            carry=["place", "digest"],
        )
        .groupBy("topic", F.expr(f"{utc_day('appended_at')} AS append_day"))
        .agg(
            F.expr("count_if(previous IS NULL) AS n_first"),
            F.expr("count_if(place <> previous.place) AS n_moved"),
            F.expr(
                "count_if(place = previous.place AND digest = previous.digest) AS n_identical"
            ),
            F.expr(
                "count_if(place = previous.place AND digest <> previous.digest) AS n_changed"
            ),
        )
    )


def estimate_rewrite_costs(
    records: DataFrame, identity: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Estimate write amplification (rows written per new row) of daily runs, per group and day."""
    cumulative_window = Window.partitionBy(*partition_by).orderBy("append_day")
    return (
        records.groupBy(*record_key(identity, partition_by))
        .agg(F.min("appended_at").alias("first_at"))
        .groupBy(*partition_by, F.expr(f"{utc_day('first_at')} AS append_day"))
        .agg(F.count("*").alias("n_fresh"))
        .select(
            *partition_by,
            "append_day",
            F.row_number().over(cumulative_window).alias(VERSION_COLUMN),
            "n_fresh",
            F.sum("n_fresh").over(cumulative_window).alias("rows_written"),
        )
        .selectExpr("*", "rows_written / n_fresh AS amplification")
    )
