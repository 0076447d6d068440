"""Streaming results that late-arriving rows can still update.

Watermarks finalize results by dropping late rows. When every row must be included, earlier output
has to be retracted instead, so these results are stored as a changelog.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StructField, StructType

from siltbed.metadata import collect_metadata
from siltbed.operators.joins import prefilter_by_keys
from siltbed.streaming.changelog import Changelog

SIGN_COLUMN = "change_sign"


class Fold:
    """Incrementally aggregates a stream by key into a stored table of distinct rows.

    For each batch, ``pre_aggregate`` produces partial results, and ``combine`` merges them with the
    stored rows for the same ``keys``. Only the delta is written: inserts with sign 1 and
    retractions with sign -1. The stored table is the state, so none is held in executor memory and
    both functions may use any DataFrame operation. ``pre_aggregate`` must preserve the keys, and
    ``combine`` must be idempotent.

    State is hash-partitioned by key into ``n_shards`` folders. A batch reads only the shards for
    its keys, and a small batch filters for those keys during the scan, without a shuffle. Use more
    shards than there are keys per batch, and keep the count fixed for the lifetime of the stream.
    """

    def __init__(
        self,
        stream: DataFrame,
        location: str,
        keys: Sequence[str],
        pre_aggregate: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 24,
        n_shards: int = 16,
    ) -> None:
        self._stream = stream
        self._keys = keys
        self._summarise = pre_aggregate
        self._combine = combine
        self._shard = F.pmod(F.xxhash64(*keys), F.lit(n_shards))
        self._log = create_signed_changelog(
            pre_aggregate(stream), location, snapshot_every, self._shard
        )

    def writer(self) -> DataStreamWriter:
        return self._stream.writeStream.foreachBatch(self.apply)

    def read(self) -> DataFrame:
        """Return the result as of the latest batch."""
        return self._log.read().drop(SIGN_COLUMN)

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's inserts and retractions, for incremental downstream consumers."""
        return self._log.changes(batch_id)

    def stored_for(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the state before ``batch_id`` for the keys in ``df``."""
        counts = (
            dict(collect_metadata(df.groupBy(self._shard).count())) if batch_id else {}
        )
        state = self._log.before(batch_id, counts)
        return net(prefilter_by_keys(state, df, self._keys, sum(counts.values()))).drop(
            SIGN_COLUMN
        )

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch idempotently and return the previous state for its keys."""
        before = self.stored_for(batch, batch_id)
        after = self._combine(before.unionByName(self._summarise(batch)))
        self._log.record(
            net(signed(before, -1).unionByName(signed(after, 1))), batch_id
        )
        return before


def create_signed_changelog(
    df: DataFrame, location: str, snapshot_every: int = 24, shard: Column | None = None
) -> Changelog:
    """Create a changelog of inserts and retractions for rows with the schema of ``df``."""
    schema = StructType([*df.schema, StructField(SIGN_COLUMN, IntegerType())])
    return Changelog(df.sparkSession, location, schema, net, snapshot_every, shard)


def signed(df: DataFrame, sign: int) -> DataFrame:
    return df.selectExpr("*", f"{sign} AS {SIGN_COLUMN}")


def net(df: DataFrame) -> DataFrame:
    """Sum the signs of identical rows, dropping those whose inserts and retractions cancel out."""
    columns = [name for name in df.columns if name != SIGN_COLUMN]
    totals = df.groupBy(*columns).agg(
        F.expr(f"CAST(sum({SIGN_COLUMN}) AS INT) AS {SIGN_COLUMN}")
    )
    return totals.where(f"{SIGN_COLUMN} <> 0")
