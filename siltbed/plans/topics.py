"""Per-topic settings, their validation, and offset range planning."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from siltbed.functions.sql import literal_list
from siltbed.metadata import create_metadata_df
from siltbed.plans.ranges import PARTITION, OffsetRange, collect_ranges, plan_ranges

OFFSET_MODES = ("earliest", "latest")


@dataclass(frozen=True)
class TopicSpec:
    """Consumer settings for one topic.

    Attributes:
        topic: The topic name.
        consumer_group: The consumer group under which offsets are committed.
        offset_mode: Reset policy when no offset is committed: ``earliest`` or ``latest``.
        max_messages: Maximum number of offsets to read per partition per run; None for no limit.
        initial_offsets: Starting offsets by partition, overriding any committed offsets.
    """

    topic: str
    consumer_group: str
    offset_mode: str = "earliest"
    max_messages: int | None = None
    initial_offsets: Mapping[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.offset_mode not in OFFSET_MODES:
            raise ValueError(f"{self.topic}: offset_mode must be one of {OFFSET_MODES}")
        if self.max_messages is not None and self.max_messages < 1:
            raise ValueError(f"{self.topic}: max_messages must be at least 1")


def plan_topics(
    spark: SparkSession,
    specs: Iterable[TopicSpec],
    extents: Sequence[OffsetRange],
    get_positions: Callable[[str, str], Mapping[int, int]],
    rewind_to_end: bool = True,
) -> list[OffsetRange]:
    """Plan and collect the next range for each partition, given available offsets in ``extents``.

    ``get_positions`` returns a consumer group's committed offsets for a topic, by partition.
    """
    rows = []
    for spec in specs:
        positions = get_positions(spec.consumer_group, spec.topic)
        for extent in (extent for extent in extents if extent.topic == spec.topic):
            starts = (
                offsets.get(extent.log_partition)
                for offsets in (positions, spec.initial_offsets)
            )
            rows.append((*extent, *starts, spec.offset_mode, spec.max_messages))
    schema = """topic STRING, log_partition INT, log_start BIGINT, log_end BIGINT,
        next_offset BIGINT, initial_offset BIGINT, offset_mode STRING, max_messages BIGINT"""
    return collect_ranges(
        plan_ranges(create_metadata_df(spark, rows, schema), rewind_to_end)
    )


def plan_settings_table(
    specs: DataFrame, extents: DataFrame, positions: DataFrame
) -> DataFrame:
    """Plan offset ranges like :func:`plan_topics`, for all topics in a settings table at once."""
    matching_entries = (
        "filter(initial_offsets, entry -> entry.log_partition = log_partition)"
    )
    return plan_ranges(
        extents.selectExpr(
            *PARTITION, "from_offset AS log_start", "until_offset AS log_end"
        )
        .join(specs, "topic")
        .join(positions, ["consumer_group", *PARTITION], "left")
        .selectExpr("*", f"get({matching_entries}, 0).log_offset AS initial_offset")
    )


def validate_specs(
    specs: DataFrame, partitions: DataFrame, message_schema: StructType
) -> DataFrame:
    """Add ``verdict`` to each row of a settings table: its first validation error, or ``ok``.

    ``partitions`` lists the broker's topic partitions, which are counted in ``n_partitions``.
    Identity columns must be scalar columns of ``message_schema``.
    """
    scalar_cols = [f.name for f in message_schema if isinstance(f.dataType, AtomicType)]
    broker_topics = partitions.groupBy("topic").agg(
        F.collect_set("log_partition").alias("_existing")
    )
    return specs.join(broker_topics, "topic", "left").selectExpr(
        "* EXCEPT (_existing)",
        "CAST(IF(_existing IS NULL, 0, size(_existing)) AS BIGINT) AS n_partitions",
        f"""CASE
            WHEN partitions_count = 0 THEN 'zero_partitions'
            WHEN size(identity_columns) = 0
              OR size(array_except(identity_columns, array({literal_list(scalar_cols)}))) > 0
              THEN 'bad_identity'
            WHEN offset_mode NOT IN ({literal_list(OFFSET_MODES)}) THEN 'bad_mode'
            WHEN max_messages < 1 THEN 'bad_cap'
            WHEN _existing IS NULL THEN 'no_such_topic'
            WHEN exists(initial_offsets, entry -> entry.log_offset IS NULL)
              OR size(array_intersect(initial_offsets.log_partition, _existing))
                 < size(initial_offsets)
              THEN 'bad_initial_offsets'
            ELSE 'ok' END AS verdict""",
    )
