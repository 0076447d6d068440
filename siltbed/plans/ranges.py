"""Plan offset ranges and filter messages by them."""

import math
from collections.abc import Collection, Iterable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.functions.sql import literal_list, quoted
from siltbed.metadata import collect_metadata, broadcast_if_small, create_metadata_df

PARTITION = ["topic", "log_partition"]
POSITION_COLUMNS = [*PARTITION, "log_offset"]
ARRIVAL_ORDER = ["appended_at", "log_partition", "log_offset"]
RANGE_SCHEMA = (
    "topic STRING, log_partition INT, from_offset BIGINT, until_offset BIGINT"
)
IN_RANGE = "log_offset >= from_offset AND log_offset < until_offset"
LOWEST_OFFSET = -(2**63)
HIGHEST_OFFSET = 2**63 - 1

# More terms would make the scan's generated method too long for the JVM to compile.
_MAX_PREDICATE_TERMS = 16


class OffsetRange(NamedTuple):
    """The half-open offset range ``[from_offset, until_offset)`` of one topic partition."""

    topic: str
    log_partition: int
    from_offset: int
    until_offset: int

    @property
    def span(self) -> int:
        """The number of offsets, which exceeds the message count if there are gaps."""
        return self.until_offset - self.from_offset


def create_ranges_df(spark: SparkSession, ranges: Iterable[OffsetRange]) -> DataFrame:
    return create_metadata_df(spark, ranges, RANGE_SCHEMA)


def collect_ranges(plan: DataFrame) -> list[OffsetRange]:
    """Collect a plan to the driver so that reads and commits use the same offsets."""
    return sorted(
        OffsetRange(*row) for row in collect_metadata(plan.select(*OffsetRange._fields))
    )


def plan_ranges(partitions: DataFrame, rewind_to_end: bool = True) -> DataFrame:
    """Compute the next offset range for each row of ``partitions``.

    Each row has a partition's ``log_start`` and ``log_end``, the committed ``next_offset``, and
    the settings ``initial_offset``, ``offset_mode`` and ``max_messages``. The start comes from the
    initial offset, the committed offset or the mode, in that order; ``origin`` records which. The
    range ends at the log end, or earlier if ``capped``.

    A start below ``log_start`` is clamped to it. A start past ``log_end`` is also clamped, to
    handle log truncation. Disable ``rewind_to_end`` to skip the latter for a lagging replica.
    """
    start = "coalesce(initial_offset, next_offset, IF(offset_mode = 'latest', log_end, log_start))"
    if rewind_to_end:
        start = f"least({start}, log_end)"
    capped = "coalesce(log_end - from_offset > max_messages, false)"
    return partitions.selectExpr(
        "*", f"greatest({start}, log_start) AS from_offset"
    ).selectExpr(
        *PARTITION,
        """CASE WHEN initial_offset IS NOT NULL THEN 'initial'
                WHEN next_offset IS NOT NULL THEN 'commit'
                ELSE 'reset' END AS origin""",
        "from_offset",
        f"IF({capped}, from_offset + max_messages, greatest(from_offset, log_end)) AS until_offset",
        f"{capped} AS capped",
    )


def select_ranges(
    messages: DataFrame, ranges: Sequence[OffsetRange], keep_unranged: bool = False
) -> DataFrame:
    """Filter messages to the given offset ranges (at most one range per partition).

    The ranges are pushed down as a predicate, so the scan skips files and row groups by their
    statistics. With many ranges, those with similar start offsets share a term and a join applies
    the exact bounds. With ``keep_unranged``, partitions without a range are kept in full if their
    topic appears in ``ranges``.
    """
    non_empty = sorted((r for r in ranges if r.span > 0), key=lambda r: r.from_offset)
    ranges_per_term = math.ceil(len(non_empty) / _MAX_PREDICATE_TERMS) or 1
    terms = [_enclosing(group) for group in batched(non_empty, ranges_per_term)]
    if keep_unranged:
        for topic in sorted({r.topic for r in ranges}):
            terms.append(
                _partition_predicate([r for r in ranges if r.topic == topic], "NOT IN")
            )
    prefiltered = messages.where(" OR ".join(terms) or "false")
    if ranges_per_term == 1:
        return prefiltered
    bounds = broadcast_if_small(
        create_ranges_df(messages.sparkSession, ranges), len(ranges)
    )
    return (
        prefiltered.join(bounds, PARTITION, "left")
        .where(f"coalesce({IN_RANGE}, {keep_unranged})")
        .select(*map(quoted, messages.columns))
    )


def _enclosing(ranges: Collection[OffsetRange]) -> str:
    low = min(r.from_offset for r in ranges)
    high = max(r.until_offset for r in ranges)
    return f"{_partition_predicate(ranges)} AND log_offset >= {low}L AND log_offset < {high}L"


def _partition_predicate(ranges: Collection[OffsetRange], operator: str = "IN") -> str:
    partition_ids = ", ".join(map(str, sorted({r.log_partition for r in ranges})))
    topics = literal_list(sorted({r.topic for r in ranges}))
    return f"log_partition {operator} ({partition_ids}) AND topic IN ({topics})"


def split_backlog(
    messages: DataFrame, positions: DataFrame, max_offsets: int
) -> DataFrame:
    """Split a consumer's backlog into ranges of at most ``max_offsets`` per partition and run.

    Each message's run is computed from its offset, so offset gaps add no cost. Empty runs still
    consume a ``run_no`` but produce no row.
    """
    backlog = (
        messages.groupBy(*PARTITION)
        .agg(
            F.expr("min(log_offset) AS log_start"),
            F.expr("max(log_offset) + 1 AS until_offset"),
        )
        .join(positions, PARTITION, "left")
        .selectExpr(
            *PARTITION,
            "greatest(log_start, next_offset) AS from_offset",
            "until_offset",
        )
    )
    return (
        messages.join(broadcast_if_small(backlog), PARTITION)
        .where(IN_RANGE)
        .selectExpr("*", f"(log_offset - from_offset) div {max_offsets} + 1 AS run_no")
        .groupBy(*PARTITION, "run_no", "from_offset", "until_offset")
        .count()
        .selectExpr(
            *PARTITION,
            "run_no",
            f"from_offset + {max_offsets} * (run_no - 1) AS from_offset",
            f"least(from_offset + {max_offsets} * run_no, until_offset) AS until_offset",
            "count AS n_messages",
        )
    )


def with_message_counts(ranges: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``n_messages``, each range's actual message count. Assumes few ranges per partition."""
    range_cols = list(OffsetRange._fields)
    counts = (
        messages.select(*POSITION_COLUMNS)
        .join(broadcast_if_small(ranges.select(*range_cols).distinct()), PARTITION)
        .where(IN_RANGE)
        .groupBy(*range_cols)
        .agg(F.count("*").alias("n_messages"))
    )
    return ranges.join(counts, range_cols, "left").selectExpr(
        *ranges.columns, "coalesce(n_messages, 0) AS n_messages"
    )
