"""Deduplicate DataFrames by key, keeping one complete row per key.

These operators use aggregations instead of ranking windows. Partial aggregation runs before the
shuffle, so even a key with a billion duplicates shuffles at most one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltbed.functions.sql import quoted_list


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order_by``, with nulls first and ties broken arbitrarily.

    Null keys are grouped like any other value. ``aggregates`` adds named aggregate columns computed
    over all rows for the key.
    """
    return _deduplicate_by("min_by", df, keys, order_by, aggregates)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by``. Otherwise the same as :func:`keep_first`."""
    return _deduplicate_by("max_by", df, keys, order_by, aggregates)


def _deduplicate_by(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    columns = [name for name in df.columns if name not in aggregates]
    value_cols = quoted_list(name for name in columns if name not in keys)
    sort_key = f"struct({quoted_list(order_by)})" if order_by else "0"
    return (
        df.groupBy(*keys)
        .agg(
            F.expr(f"{agg_func}(struct({value_cols}), {sort_key}) AS _kept"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_kept.*", *aggregates)
    )
