"""Dry run of an insert-only merge, using only the key columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.table.spec import record_key


def plan_inserts(
    batch: DataFrame,
    existing: DataFrame,
    identity_cols: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Compute ``n_stored``, ``n_batch`` and ``n_fresh`` for each partition in either input.

    ``n_fresh`` counts distinct identity keys not yet in the partition, using null-safe equality.
    The inputs are unioned and aggregated instead of joined, so duplicate keys combine map-side.
    """
    key_cols = record_key(identity_cols, partition_by)
    return (
        batch.select(*key_cols, F.lit(False).alias("_stored"))
        .union(existing.select(*key_cols, F.lit(True)))
        .groupBy(*key_cols)
        .agg(
            F.expr("count_if(_stored) AS _held"),
            F.expr("count_if(NOT _stored) AS _sent"),
        )
        .groupBy(*partition_by)
        .agg(
            F.expr("sum(_held) AS n_stored"),
            F.expr("sum(_sent) AS n_batch"),
            F.expr("count_if(_held = 0) AS n_fresh"),
        )
    )
