"""Sharded storage for a tokenized corpus, with random access, token counts and search.

A shard is one Zstandard-compressed Arrow file holding document ids, document lengths and the bit
planes of a wavelet matrix over the tokens. The Parquet table ``manifest`` lists the shards and
their offsets in the corpus. Files missing from the manifest are orphans left by failed tasks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.llm import arrays
from siltbed.llm.cluster import (
    CheckpointStore,
    column,
    resolve_filesystem,
    distribute_package,
    compute_task_count,
    to_utf8_bytes,
    with_exclusive_prefix_sum,
)
from siltbed.llm.tokens import BYTES_PER_BATCH, Encoder
from siltbed.llm.wavelet import BitPlane, WaveletMatrix
from siltbed.storage import unique_name

_MANIFEST_SCHEMA = (
    "file STRING, first_id BIGINT, number INT, n_docs BIGINT, n_tokens BIGINT"
)
_TOKENS_PER_TASK = 16 << 20
_LOOKUP_BATCH_SIZE = 1 << 16


class Shard(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def read(cls, url: str) -> Self:
        fs, path = resolve_filesystem(url)
        with fs.open_input_file(path) as source:
            columns = pa.ipc.open_file(source).get_batch(0).columns
        doc_ids, lengths, planes = (col.values.to_numpy(False) for col in columns)
        n_tokens = int(lengths.sum())
        matrix = WaveletMatrix(
            [BitPlane(plane, n_tokens) for plane in planes], n_tokens
        )
        return cls(doc_ids, lengths, matrix)

    def write(self, url: str) -> None:
        planes = [plane.content for plane in self.tokens.planes]
        columns = {
            "doc_ids": [self.doc_ids],
            "lengths": [self.lengths],
            "planes": [planes],
        }
        batch = pa.record_batch(columns)
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        fs, path = resolve_filesystem(url)
        fs.create_dir(path.rpartition("/")[0])
        with (
            fs.open_output_stream(path) as sink,
            pa.ipc.new_file(sink, batch.schema, options=options) as writer,
        ):
            writer.write(batch)


class TokenShards:
    """The token shards stored in ``folder``. Positions are corpus-wide token offsets."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start BIGINT").parquet(
            f"{folder}/manifest"
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: Encoder,
        shard_tokens: int = 1 << 20,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> Self:
        """Tokenize documents without truncation and write shards in ascending document id order.

        Documents are never split across shards, and a shard is flushed once it reaches
        ``shard_tokens`` tokens. A null or empty text encodes to just the end token. Rows with
        duplicate ids are all written, ordered by text. Rows with a null id cannot be ordered and
        are dropped, and other columns are ignored. Fails if ``folder`` already has a manifest.
        """
        spark = docs.sparkSession
        distribute_package(spark)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_index, shard in enumerate(
                _build_shards(batches, encoder, shard_tokens)
            ):
                filename = f"{unique_name('shard')}.wavelet"
                shard.write(f"{folder}/{filename}")
                yield pa.record_batch(
                    {
                        "file": [filename],
                        "first_id": shard.doc_ids[:1],
                        "number": pa.array([shard_index], pa.int32()),
                        "n_docs": [len(shard.doc_ids)],
                        "n_tokens": [shard.tokens.length],
                    }
                )

        texts = docs.select(
            column(id_col).cast("long").alias("id"),
            to_utf8_bytes(text_col).alias("text"),
        )
        partitioned_df = texts.where("id IS NOT NULL").repartitionByRange("id")
        shards_df = partitioned_df.sortWithinPartitions("id", "text").mapInArrow(
            write_shards, _MANIFEST_SCHEMA
        )
        with CheckpointStore(spark, "shards") as store:
            saved_df = store.save(shards_df)
            manifest = with_exclusive_prefix_sum(
                saved_df, ["first_id", "number"], "n_tokens", "start", store
            )
            manifest.write.parquet(f"{folder}/manifest")
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

        ``ids`` holds the token ids packed as little-endian unsigned 32-bit integers.
        """

        def decode(shard: Shard, start: int) -> Iterator[dict]:
            offsets = arrays.lengths_to_offsets(shard.lengths)
            yield {
                "doc_id": shard.doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": shard.lengths,
                "ids": arrays.to_binary_array(
                    shard.tokens.to_array().astype("<u4"), offsets
                ),
            }

        return self._each_shard(
            decode, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each corpus ``position``, reading only the shards needed."""
        requested = np.unique(np.array(positions, np.int64))

        def get_positions_in_range(start: int, n_tokens: int) -> np.ndarray:
            return requested[
                slice(*np.searchsorted(requested, (start, start + n_tokens)))
            ]

        def lookup(shard: Shard, start: int) -> Iterator[dict]:
            in_shard = get_positions_in_range(start, shard.tokens.length)
            yield {"position": in_shard, "token": shard.tokens.access(in_shard - start)}

        return self._each_shard(
            lookup,
            "position BIGINT, token BIGINT",
            lambda *span: len(get_positions_in_range(*span)) > 0,
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each requested ``token``."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count(shard: Shard, start: int) -> Iterator[dict]:
            yield {"token": unique_tokens, "count": shard.tokens.count(unique_tokens)}

        shard_counts = self._each_shard(count, "token BIGINT, count BIGINT")
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def locate(shard: Shard, start: int) -> Iterator[dict]:
            offsets = arrays.lengths_to_offsets(shard.lengths)
            ranks = np.arange(shard.tokens.count(np.array([token]))[0])
            for i in range(0, len(ranks), _LOOKUP_BATCH_SIZE):
                local_positions = shard.tokens.select(
                    token, ranks[i : i + _LOOKUP_BATCH_SIZE]
                )
                doc_indices = np.searchsorted(offsets, local_positions, "right") - 1
                yield {
                    "position": start + local_positions,
                    "doc_id": shard.doc_ids[doc_indices],
                    "offset": local_positions - offsets[doc_indices],
                }

        return self._each_shard(locate, "position BIGINT, doc_id BIGINT, offset BIGINT")

    def _each_shard(
        self,
        func: Callable[[Shard, int], Iterator[dict]],
        schema: str,
        shard_filter: Callable[[int, int], bool] | None = None,
    ) -> DataFrame:
        spark = self.manifest.sparkSession
        folder = self.folder
        distribute_package(spark)

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    if shard_filter is None or shard_filter(
                        entry["start"], entry["n_tokens"]
                    ):
                        shard = Shard.read(f"{folder}/{entry['file']}")
                        yield from map(pa.record_batch, func(shard, entry["start"]))

        n_tokens = self.manifest.agg(F.sum("n_tokens")).first()[0] or 0
        partitioned_df = self.manifest.repartition(
            compute_task_count(spark, n_tokens, _TOKENS_PER_TASK)
        )
        return partitioned_df.mapInArrow(scan_shards, schema)


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[Shard]:
    def flush() -> Shard:
        doc_ids, lengths, tokens = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return Shard(doc_ids, lengths, WaveletMatrix.of(tokens))

    buffer: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for batch in arrays.split_batches_by_bytes(
        batches, "text", min(BYTES_PER_BATCH, 4 * shard_tokens)
    ):
        tokens, offsets = encoder(batch["text"])
        buffer.append((batch["id"].to_numpy().copy(), np.diff(offsets), tokens))
        if sum(len(tokens) for *_, tokens in buffer) >= shard_tokens:
            yield flush()
    if buffer:
        yield flush()
