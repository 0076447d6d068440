"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Only the length histogram is collected to the driver. It is used to build a bin-packing plan, which
gives the number of sequences for each configuration. The plan allocates a range of numbered slots
to each length, and a piece is assigned its slot by its rank among the pieces of that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltbed.llm import arrays
from siltbed.llm.cluster import (
    CheckpointStore,
    column,
    distribute_package,
    to_utf8_bytes,
)
from siltbed.llm.cutting_stock import Configuration, plan_bins
from siltbed.llm.tokens import BYTES_PER_BATCH, Encoder
from siltbed.metadata import collect_metadata, broadcast_if_small, create_metadata_df

_PIECES_PER_LOT = 2_000
# Ranks within each length are bucketed into slices, so a piece joins only its slice's placements.
_NUM_SLICES = 32
_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_PLACEMENT_SCHEMA = """length BIGINT, slice BIGINT, from_rank BIGINT, until_rank BIGINT,
    first_sequence BIGINT, offset BIGINT"""


def split_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens.

    Only the first piece of a document may be shorter. The output columns are ``doc_id``, ``piece``
    (0-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian
    uint32 token ids). A null or empty text yields only the end-of-document token. Rows with null or
    duplicate ids are processed too; other columns are ignored.
    """
    distribute_package(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text", BYTES_PER_BATCH):
            tokens, offsets = encoder(batch["text"])
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = arrays.ranges(np.zeros_like(n_pieces), n_pieces)
            bounds = np.append(
                0, offsets[doc_idx + 1] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": bounds[:-1] - offsets[doc_idx],
                    "length": np.diff(bounds),
                    "ids": arrays.to_binary_array(
                        tokens.astype("<u4", copy=False), bounds
                    ),
                }
            )

    texts_df = docs.select(
        column(id_col).cast("long").alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    return texts_df.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a ``sequence_id`` and an ``offset`` in it.

    Each piece must have a ``length`` from 1 to ``capacity``. Existing ``sequence_id`` and
    ``offset`` columns are replaced; other columns are preserved. Sequences are numbered from 0 and
    have no gaps. Pieces of equal length are assigned by a hash of ``key``, so packing is
    deterministic. Duplicate rows each get their own slot.
    """
    spark = pieces.sparkSession
    pieces = CheckpointStore(spark, "pieces").save(pieces.drop("sequence_id", "offset"))
    length_counts_df = pieces.groupBy(F.coalesce("length", F.lit(0))).count()
    demand = dict(collect_metadata(length_counts_df, capacity))
    placements = list(_iter_placements(plan_bins(demand, capacity), demand))
    placed_df = (
        _rank_pieces(pieces, demand, key)
        .withColumn("slice", F.expr(f"rank * {_NUM_SLICES} DIV n_alike"))
        .join(
            broadcast_if_small(
                create_metadata_df(spark, placements, _PLACEMENT_SCHEMA),
                len(placements),
            ),
            ["length", "slice"],
        )
        .where("rank >= from_rank AND rank < until_rank")
    )
    # Select the length column used for ranking, so later filters on it are pushed down to the scan.
    input_cols = [
        F.col(name) if name == "length" else F.col("row")[name]
        for name in pieces.columns
    ]
    placement_cols = F.expr("first_sequence + rank - from_rank"), "offset"
    return placed_df.select(*input_cols, *placement_cols).toDF(
        *pieces.columns, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, capacity: int) -> DataFrame:
    """Concatenate packed pieces from :func:`split_documents` into one row per sequence.

    Besides ``n_tokens`` and ``ids``, each row lists the ``doc_ids``, ``starts`` and ``lengths`` of
    its pieces, from which a trainer builds the attention mask. Full-length pieces are not shuffled
    again.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    length = F.col("length")
    full_pieces = packed.where(length == capacity).select(
        "sequence_id", length, F.array(piece)
    )
    grouped_pieces = packed.where(length < capacity).groupBy("sequence_id")
    grouped_pieces = grouped_pieces.agg(
        F.sum(length), F.sort_array(F.collect_list(piece))
    )
    return (
        full_pieces.union(grouped_pieces)
        .toDF("sequence_id", "n_tokens", "pieces")
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.start AS starts",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
        )
    )


def _iter_placements(
    plan: Mapping[Configuration, int], demand: Mapping[int, int]
) -> Iterator[tuple]:
    n_placed, first_sequence = Counter(), 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length in configuration:
            start, stop = n_placed[length], n_placed[length] + n_sequences
            first_slice, last_slice = (
                rank * _NUM_SLICES // demand[length] for rank in (start, stop - 1)
            )
            for slice_id in range(first_slice, last_slice + 1):
                yield length, slice_id, start, stop, first_sequence, offset
            n_placed[length] = stop
            offset += length
        first_sequence += n_sequences


def _rank_pieces(
    pieces: DataFrame, demand: Mapping[int, int], key: Sequence[str]
) -> DataFrame:
    """Assign each piece a 0-based rank among the pieces of the same length.

    Frequent lengths are salted into small buckets (the ``lot`` column) to avoid skew.
    """
    bucket_specs = [
        (length, n, -(-n // _PIECES_PER_LOT)) for length, n in demand.items()
    ]
    bucket_specs_df = create_metadata_df(
        pieces.sparkSession, bucket_specs, "length LONG, n_alike LONG, n_lots LONG"
    )
    key_hash = F.xxhash64(*map(column, key))
    bucketed_df = (
        pieces.select(
            F.col("length").cast("long"),
            key_hash.alias("draw"),
            F.struct("*").alias("row"),
        )
        .join(broadcast_if_small(bucket_specs_df, len(bucket_specs)), "length")
        .withColumn("lot", F.pmod("draw", "n_lots"))
    )
    bucket_sizes_df = bucketed_df.groupBy("length", "lot").count()
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    base_ranks_df = bucket_sizes_df.select(
        "length", "lot", (running_count - F.col("count")).alias("base")
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lot").orderBy("draw", "row"))
        - 1
    )
    joined_df = bucketed_df.join(
        broadcast_if_small(base_ranks_df, sum(n for *_, n in bucket_specs)),
        ["length", "lot"],
    )
    return joined_df.select(
        "length", "n_alike", (F.col("base") + rank_in_bucket).alias("rank"), "row"
    )
