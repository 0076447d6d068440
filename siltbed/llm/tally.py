"""Corpus-wide aggregation by fingerprint, with results joined back to blocks of texts.

A corpus has about as many shingles or anchors as words, so the overhead of one Spark row each would
far exceed the data itself. Instead, texts are hash-partitioned into blocks. Each block deduplicates
its fingerprints and emits one packed row per *bucket*, a range of the hash space. Each bucket
returns one result row per input row, and the results are cogrouped with the block's texts. This
limits skew: a bucket receives even the most common fingerprint at most once per block.

Fingerprints are truncated to their bucket plus 32 bits for the shuffle. Occasional collisions are
expected and are consistent across blocks, so use the aggregates only to guide later work, never to
determine final results.
"""

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltbed.llm.arrays import to_binary_array, flatten_to_bytes, is_run_start
from siltbed.llm.cluster import CheckpointStore, distribute_package, compute_task_count

_BYTES_PER_BLOCK = 4 << 20
_BLOCKS_PER_TASK = 6
_FINGERPRINTS_PER_BUCKET = 1_000_000
_BYTES_PER_ROW = 32

type Ask = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
type Combine = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class TextBlocks:
    """Rows with an ``id`` and a binary ``text``, shuffled once into a bucketed table in ``store``.

    Later passes read them block by block, in the same order, without another shuffle.
    """

    def __init__(self, texts: DataFrame, store: CheckpointStore) -> None:
        distribute_package(texts.sparkSession)
        self._n_bytes = (
            texts.agg(F.sum(F.length("text") + _BYTES_PER_ROW)).first()[0] or 0
        )
        n_tasks = compute_task_count(
            store.spark, self._n_bytes, _BYTES_PER_BLOCK * _BLOCKS_PER_TASK
        )
        block_id = F.pmod(F.xxhash64("id"), F.lit(n_tasks * _BLOCKS_PER_TASK))
        self._rows = store.save_bucketed(
            texts.withColumn("block", block_id), "block", n_tasks
        )

    def tally(
        self, map_fn: Ask, reduce_fn: Combine, bytes_per_fingerprint: float
    ) -> DataFrame:
        """Aggregate values by fingerprint and return per-block results for :meth:`with_answers`.

        ``map_fn`` returns a block's distinct fingerprints in ascending order and a value for each.
        ``reduce_fn(values, block_ids, starts)`` receives a bucket's values as rows of bytes, sorted
        by fingerprint and block, and returns one aggregate per fingerprint. ``starts`` holds the
        index of each fingerprint's first value.
        """
        n_buckets = ceil(
            (self._n_bytes + 1) / bytes_per_fingerprint / _FINGERPRINTS_PER_BUCKET
        )

        def map_block(block: pa.Table) -> pa.Table:
            fingerprints, values = map_fn(_sort_block(block))
            buckets = (fingerprints >> np.uint64(32)) * np.uint64(
                n_buckets
            ) >> np.uint64(32)
            starts = np.flatnonzero(is_run_start(buckets))
            offsets = np.append(starts, len(buckets))
            return pa.table(
                {
                    "block": pa.repeat(block["block"][0], len(starts)),
                    "bucket": buckets[starts].view(np.int64),
                    "keys": to_binary_array(fingerprints.astype(np.uint32), offsets),
                    "facts": to_binary_array(values, offsets),
                }
            )

        def reduce_bucket(bucket: pa.Table) -> pa.Table:
            bucket = bucket.sort_by("block")
            keys, offsets = flatten_to_bytes(bucket["keys"])
            keys, offsets = keys.view(np.uint32), offsets // 4
            sort_keys = keys.astype(np.uint64) << np.uint64(32) | np.arange(
                len(keys), dtype="u8"
            )
            sort_keys.sort()
            order = sort_keys.astype(np.uint32)
            is_start = is_run_start(sort_keys >> np.uint64(32))
            values = (
                flatten_to_bytes(bucket["facts"])[0]
                .reshape(len(keys), -1)
                .take(order, axis=0)
            )
            block_ids = np.repeat(bucket["block"].to_numpy(), np.diff(offsets))[order]
            aggregates = reduce_fn(values, block_ids, np.flatnonzero(is_start))
            results = np.empty(len(keys), aggregates.dtype)
            results[order] = aggregates[np.cumsum(is_start) - 1]
            packed = to_binary_array(results, offsets)
            return bucket.select(["block", "bucket"]).append_column("answers", packed)

        key_ddl = "block BIGINT, bucket BIGINT"
        mapped_df = self._blocks().applyInArrow(
            map_block, f"{key_ddl}, keys BINARY, facts BINARY"
        )
        return mapped_df.groupBy("bucket").applyInArrow(
            reduce_bucket, f"{key_ddl}, answers BINARY"
        )

    def with_answers(
        self,
        results_df: DataFrame,
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its :meth:`tally` result bytes, in fingerprint order."""

        def apply_to_block(block: pa.Table, results: pa.Table) -> pa.Table:
            return func(
                block, flatten_to_bytes(results.sort_by("bucket")["answers"])[0]
            )

        return self.meet(results_df, apply_to_block, schema)

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Cogroup the texts with ``other_df`` by block and apply ``func`` to each pair of groups.

        ``carried`` lists additional columns to include with the texts.
        """
        cogrouped = self._blocks(*carried).cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, other: func(_sort_block(block), other), schema
        )

    def _blocks(self, *carried: str) -> GroupedData:
        return self._rows.select("block", "id", "text", *carried).groupBy("block")


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort by id and text so that row order is deterministic across passes and task retries."""
    return block.sort_by([("id", "ascending"), ("text", "ascending")])
