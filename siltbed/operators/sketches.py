"""Single-pass approximations using mergeable sketches, with fixed-size state per group and task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltbed.functions.sql import quoted

_FREQUENT_ITEM_SHARDS = 256


def running_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    precision_bits: int = 14,
) -> DataFrame:
    """Estimate per-period (``in_period``) and cumulative (``so_far``) distinct counts by key.

    ``n_rows`` is the period's row count. The cumulative count merges per-period HyperLogLog
    sketches, so each row is read once. The default precision has a standard error of 0.8%.
    """
    running_sketch = F.hll_union_agg("_sketch").over(
        Window.partitionBy(*keys).orderBy(period_col)
    )
    return (
        df.groupBy(*keys, period_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(value_col, precision_bits).alias("_sketch"),
        )
        .select(
            *keys,
            period_col,
            "n_rows",
            F.hll_sketch_estimate("_sketch").alias("in_period"),
            F.hll_sketch_estimate(running_sketch).alias("so_far"),
        )
    )


def integer_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    sketch_size: int = 2048,
) -> DataFrame:
    """Compute each key's non-null count (``n_rows``) and approximate ``quantiles``.

    Each probability yields an observed value. ``percentile_approx`` uses doubles and loses
    precision above 2^53; a KLL sketch keeps all 64 bits. The default rank error is about 0.15%.
    """
    sketch = f"kll_sketch_agg_bigint({quoted(value_col)}, {sketch_size})"
    ranks = ", ".join(f"{probability}D" for probability in probabilities)
    return (
        df.where(f"{quoted(value_col)} IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(
                f"kll_sketch_get_quantile_bigint({sketch}, array({ranks})) AS quantiles"
            ),
        )
    )


def find_frequent_values(df: DataFrame, value_col: str, support: float) -> DataFrame:
    """Return values whose relative frequency exceeds ``support``, with ``estimate`` and ``n_rows``.

    All values above ``support`` are reported, and none below ``support / 2``. The frequency error
    is under ``support / 4``. Sketches are merged in two stages, so no task receives all of them.
    """
    max_tracked = math.ceil(16 / support)
    top_k = math.ceil(2 / support)
    shard = F.expr(f"pmod(spark_partition_id(), {_FREQUENT_ITEM_SHARDS})")
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_tracked}), {top_k})"
    )
    return (
        df.where(f"{quoted(value_col)} IS NOT NULL")
        .select(value_col, shard.alias("_shard"))
        .groupBy("_shard")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(
                f"approx_top_k_accumulate({quoted(value_col)}, {max_tracked}) AS _sketch"
            ),
        )
        # Without a grouping key, a task with no input would fail to serialize its empty sketch.
        .groupBy(F.lit("all"))
        .agg(F.sum("n_rows").alias("n_rows"), F.expr(f"{top_k_expr} AS _top"))
        .selectExpr(f"inline(_top) AS ({quoted(value_col)}, estimate)", "n_rows")
        .where(f"estimate > {0.75 * support}D * n_rows")
    )
