"""Operators on each entity's events, ordered by an integer sequence number.

A window partitioned by entity would put its whole history into one task. To avoid that skew, these
operators process chunks of adjacent sequence numbers and link them with one summary row per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltbed.functions.sql import quoted, quoted_list
from siltbed.operators.joins import join_null_safe
from siltbed.storage import Workspace

CHUNK_BITS = 16


def chunk_id(sequence_col: str, chunk_bits: int = CHUNK_BITS) -> Column:
    """Return a row's chunk ID, where each chunk spans ``2 ** chunk_bits`` sequence numbers."""
    return F.shiftright(sequence_col, chunk_bits)


def distinct_until_changed(
    events: DataFrame,
    entity_cols: Sequence[str],
    sequence_col: str,
    value_col: str,
    workspace: Workspace,
    chunk_bits: int = CHUNK_BITS,
) -> DataFrame:
    """Keep each entity's first event and every event where ``value_col`` changes.

    Rows with the same entity and sequence number must be exact duplicates, and are deduplicated.
    Comparisons are null-safe. The result has the input columns plus:

    * ``change_no``: the event's 1-based position among the entity's retained events
    * ``previous``: the value before the change, or null for the first event
    * ``events_left``: the entity's remaining event count, including this event
    """
    chunk_keys = [*entity_cols, "_chunk"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(sequence_col)
    run_starts = workspace.save(
        events.distinct()
        .withColumn("_chunk", chunk_id(sequence_col, chunk_bits))
        .withColumns(
            {
                "_place": F.row_number().over(chunk_window),
                "_size": F.count("*").over(Window.partitionBy(*chunk_keys)),
                "_before": F.lag(value_col).over(chunk_window),
            }
        )
        .where(f"_place = 1 OR NOT ({quoted(value_col)} <=> _before)")
        .withColumn("_head_no", F.row_number().over(chunk_window))
    )
    return (
        join_null_safe(
            run_starts,
            _chunk_context(run_starts, entity_cols, value_col),
            chunk_keys,
            "inner",
        )
        .where("_place > 1 OR _continues = 0")
        .selectExpr(
            *map(quoted, events.columns),
            "_changes_before + _head_no - _continues AS change_no",
            "IF(_place = 1, _carried, _before) AS previous",
            "_events_left - _place + 1 AS events_left",
        )
    )


def _chunk_context(
    run_starts: DataFrame, entity_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each chunk's running totals and whether it continues the previous chunk's value."""
    entity_window = Window.partitionBy(*entity_cols).orderBy("_chunk")
    n_changes = F.expr("_n_heads - _continues")
    is_continuation = F.expr("CAST(_chunk_no > 1 AND _first <=> _carried AS INT)")
    n_events = F.sum("_size").over(Window.partitionBy(*entity_cols))
    return (
        run_starts.groupBy(*entity_cols, "_chunk")
        .agg(
            F.count("*").alias("_n_heads"),
            F.max("_size").alias("_size"),
            F.min_by(value_col, "_place").alias("_first"),
            F.max_by(value_col, "_place").alias("_last"),
        )
        .withColumn("_chunk_no", F.row_number().over(entity_window))
        .withColumn("_carried", F.lag("_last").over(entity_window))
        .withColumn("_continues", is_continuation)
        .select(
            *entity_cols,
            "_chunk",
            "_carried",
            "_continues",
            (F.sum(n_changes).over(entity_window) - n_changes).alias("_changes_before"),
            (n_events - F.sum("_size").over(entity_window) + F.col("_size")).alias(
                "_events_left"
            ),
        )
    )


def with_previous(
    df: DataFrame,
    entity_cols: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the ``carry`` columns from the entity's previous row, if any.

    ``order_by`` must define a total order in which ``chunk`` is non-decreasing. Only the first and
    last rows of each chunk are shuffled into the entity-wide window partition.
    """
    lagged = F.lag(F.struct(*carry))
    chunk_window = Window.partitionBy(*entity_cols, "_chunk").orderBy(*order_by)
    is_interior = "previous IS NOT NULL AND _followed"
    boundary_window = Window.partitionBy(*entity_cols, "_inner_chunk").orderBy(
        *order_by
    )
    return (
        df.withColumn("_chunk", chunk)
        .withColumns(
            {
                "previous": lagged.over(chunk_window),
                "_followed": F.lead(F.lit(True)).over(chunk_window),
            }
        )
        .withColumn("_inner_chunk", F.expr(f"IF({is_interior}, _chunk, NULL)"))
        .select(
            *df.columns,
            F.coalesce("previous", lagged.over(boundary_window)).alias("previous"),
        )
    )


def with_next(df: DataFrame, entity_cols: Sequence[str], index_col: str) -> DataFrame:
    """Add ``next``, the entity's following row as a struct, or null for its last row.

    ``index_col`` must number each entity's rows without gaps, so adjacent rows group into pairs.
    """
    row_struct = (
        f"struct({quoted_list(name for name in df.columns if name not in entity_cols)})"
    )
    return (
        df.selectExpr(
            "*",
            f"explode(array({quoted(index_col)}, {quoted(index_col)} - 1)) AS _slot",
        )
        .groupBy("_slot", *entity_cols)
        .agg(
            F.expr(
                f"first({row_struct}) FILTER (WHERE _slot = {quoted(index_col)}) AS _own"
            ),
            F.expr(
                f"first({row_struct}) FILTER (WHERE _slot < {quoted(index_col)}) AS next"
            ),
        )
        .where("_own IS NOT NULL")
        .select(*entity_cols, "_own.*", "next")
    )


def take_until(
    events: DataFrame,
    entity_cols: Sequence[str],
    sequence_col: str,
    stop_condition: str,
    keep_stop: bool = False,
) -> DataFrame:
    """Return each entity's events before the first match of the SQL predicate ``stop_condition``.

    No ordered window is needed: stop positions are aggregated to one row per entity and joined
    back, and AQE handles skewed entities in that join.
    """
    stops = (
        events.where(stop_condition)
        .groupBy(*entity_cols)
        .agg(F.min(sequence_col).alias("_stop"))
    )
    return (
        join_null_safe(events, stops, entity_cols, "left")
        .where(
            f"_stop IS NULL OR {quoted(sequence_col)} {'<=' if keep_stop else '<'} _stop"
        )
        .drop("_stop")
    )


def coalesce_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    bound_cols: tuple[str, str],
    max_gap: Column,
    **aggregations: Column,
) -> DataFrame:
    """Merge each key's closed intervals that overlap or are at most ``max_gap`` apart.

    ``aggregations`` combines the other columns. One task processes all intervals of a key, so
    include a chunk ID in ``keys`` or pre-aggregate the input to one interval per time bucket.
    """
    start, end = bound_cols
    key_window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_opens", F.col(start) > prev_max_end + max_gap)
        .withColumn("_island", F.count_if("_opens").over(key_window))
        .groupBy(*keys, "_island")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(agg.alias(name) for name, agg in aggregations.items()),
        )
        .drop("_island")
    )
