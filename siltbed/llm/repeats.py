"""Exact substring deduplication: use suffix sorting to remove passages seen in earlier documents.

A *window* is a substring of ``min_bytes`` bytes. Suffixes are sorted per shard, so all occurrences
of a window must be routed to the same shard:

1. Each window has an *anchor* (minimizer), a substring selected by content alone and usually shared
   with adjacent windows. Windows whose anchor is unique in the corpus are filtered out.
2. Every other anchor is assigned to a *cell*: a short byte range at its first occurrence. Adjacent
   windows with the same cell form a *piece*, so all copies of a passage are split the same way.
3. Pieces are sharded by cell. A Burrows-Wheeler transform is built column-wise over each shard's
   distinct pieces, and its common prefixes identify the first document containing each window.
   Pieces are short, so the number of rounds does not depend on document length.

Hashes are only used to route pieces; removal is decided by exact byte comparison.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltbed.llm import arrays
from siltbed.llm.bwt import START_SENTINEL, build_bwt, min_label_per_window
from siltbed.llm.cluster import (
    CheckpointStore,
    column,
    compute_task_count,
    to_utf8_bytes,
    with_key_aggregates,
)
from siltbed.llm.tally import TextBlocks

# Intermediate spans use byte offsets into the concatenated texts of their block.
_SPAN_SCHEMA = "block BIGINT, start INT, end INT"
_RESULT_SCHEMA = "repeats ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"
_OCCURRENCE_DTYPE = np.dtype([("cell", "<u4"), ("count", "<u2")])
_WINDOWS_PER_SLICE = 1 << 16
_BYTES_PER_SHARD = 3 << 20
_PIECES_PER_SLICE = 4_000


def extract_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_characters: bool = False,
    crowded_above: int = 30_000,
) -> DataFrame:
    """Replace the text column with ``repeats`` (duplicate spans) and ``kept`` (remaining bytes).

    A byte is repeated if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs in a
    document with a smaller id. ``repeats`` lists the maximal half-open ranges of such bytes in
    ascending order. With ``whole_characters``, the ranges are extended to character boundaries.

    An anchor that occurs more than ``crowded_above`` times is a hot key that would overload a
    shard. Its pieces are split into single windows, distributed across all tasks and compared
    directly, which gives the same result.

    All rows and other columns are preserved, except that existing ``repeats`` and ``kept`` columns
    are replaced. A null text is treated as empty. Rows with a null id are excluded from matching,
    and rows with the same id are never deduplicated against each other.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    windows = _Windows(min_bytes)
    other_cols = [
        name for name in docs.columns if name not in (text_col, "repeats", "kept")
    ]
    input_df = docs.select(
        column(id_col).cast("long"),
        to_utf8_bytes(text_col),
        F.struct(*map(column, other_cols)),
    )
    input_df = input_df.toDF("id", "text", "row")
    blocks = TextBlocks(
        input_df.where("id IS NOT NULL"),
        result_store := CheckpointStore(spark, "repeats"),
    )

    with CheckpointStore(spark, "pieces") as temp_store:
        assign_cells = partial(_assign_cells, crowded_above)
        cells_df = temp_store.save(
            blocks.tally(windows.sightings, assign_cells, 0.7 * windows.choices)
        )
        schema = f"{_SPAN_SCHEMA}, id BIGINT, cell BIGINT, piece BINARY"
        pieces_df = temp_store.save(
            blocks.with_answers(cells_df, windows.pieces, schema)
        )
        spans_df = result_store.save(
            _find_repeated_spans(pieces_df, min_bytes, temp_store), "spans"
        )

    schema = StructType(
        [input_df.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]
    ).toNullable()
    remove_spans = partial(
        _remove_block_spans, to_arrow_schema(schema), whole_characters
    )
    null_id_df = input_df.where("id IS NULL").selectExpr("row", "array()", "text")
    result_df = blocks.meet(spans_df, remove_spans, schema, carried=["row"]).union(
        null_id_df
    )
    return result_df.select("row.*", "repeats", "kept")


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove the spans found by :func:`extract_repeats` and drop rows whose entire text is removed.

    Only whole characters are removed, so texts remain valid UTF-8. Other columns are unchanged, as
    are texts that were already null or empty.
    """
    other_cols = [column(name) for name in docs.columns if name != text_col]
    text = column(text_col)
    wrapped_df = docs.select(column(id_col), text, text.isNull(), F.struct(other_cols))
    wrapped_df = wrapped_df.toDF("doc_id", "text", "is_null", "others")
    deduped_df = extract_repeats(wrapped_df, min_bytes, whole_characters=True)
    output_cols = {name: F.col("others")[name] for name in docs.columns}
    output_cols[text_col] = F.expr("IF(is_null, NULL, CAST(kept AS STRING))")
    retained_df = deduped_df.where("length(kept) > 0 OR size(repeats) = 0")
    return retained_df.select(
        [value.alias(name) for name, value in output_cols.items()]
    )


class _Runs(NamedTuple):
    """Runs of consecutive windows or bytes, with one value per run."""

    starts: np.ndarray
    sizes: np.ndarray
    values: np.ndarray

    @classmethod
    def where(cls, mask: np.ndarray, offsets: np.ndarray) -> Self:
        """Return the maximal runs of true values in ``mask``, split at ``offsets``."""
        is_boundary = np.append(arrays.is_run_start(mask), True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return cls(bounds[:-1], np.diff(bounds), np.zeros_like(bounds[1:])).take(
            mask[bounds[:-1]]
        )

    def take(self, indexer: np.ndarray | slice) -> Self:
        return _Runs(*(field[indexer] for field in self))

    def cut(self, max_size: int) -> Self:
        """Split the runs so that each has at most ``max_size`` windows."""
        n_parts = -(-self.sizes // max_size)
        parents = self.take(np.repeat(np.arange(len(n_parts)), n_parts))
        part_offsets = max_size * arrays.ranges(np.zeros_like(n_parts), n_parts)
        return _Runs(
            parents.starts + part_offsets,
            np.minimum(parents.sizes - part_offsets, max_size),
            parents.values,
        )


@dataclass(frozen=True)
class _Windows:
    """Extracts anchors and pieces from the sliding ``width``-byte windows of a block of texts."""

    width: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: long enough to rarely match by chance, short enough to serve many windows."""
        return min(self.width, 8 * min(max(self.width // 10, 1), 7))

    @property
    def choices(self) -> int:
        return self.width - self.anchor_bytes + 1

    @property
    def cell_bytes(self) -> int:
        """Cell size: smaller cells duplicate more bytes in overlaps; larger need more BWT rounds."""
        return self.width + 14

    def sightings(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct anchor hashes, with the first cell and count of each.

        An anchor that repeats only within one text counts once, as such repeats are not removed.
        """
        data, offsets = arrays.flatten_to_bytes(block["text"])
        runs = self._anchored(data, offsets)
        order = np.argsort(runs.values)
        starts = np.flatnonzero(arrays.is_run_start(runs.values[order]))
        occurrences = np.empty(len(starts), _OCCURRENCE_DTYPE)
        first = np.minimum.reduceat(order, starts)
        last = np.maximum.reduceat(order, starts)
        doc_idx = _expand_to_runs(np.arange(len(block)), runs, offsets)
        counts = np.minimum(np.diff(starts, append=len(order)), 0xFFFF)
        occurrences["cell"] = runs.starts[first] // self.cell_bytes
        occurrences["count"] = np.where(doc_idx[first] == doc_idx[last], 1, counts)
        return runs.values[order[starts]], occurrences

    def pieces(self, block: pa.Table, anchor_cells: np.ndarray) -> pa.Table:
        """Build the block's pieces from the cell assigned to each anchor.

        Single windows of hot anchors have a null ``cell``. Duplicates already found within the
        block have both a null ``cell`` and a null ``piece``.
        """
        data, offsets = arrays.flatten_to_bytes(block["text"])
        runs = self._anchored(data, offsets)
        cells = anchor_cells.view(np.int64)[
            np.unique(runs.values, return_inverse=True)[1]
        ]
        starts, sizes, cells = runs._replace(values=cells).take(cells != 0)
        is_boundary = arrays.is_run_start(cells)
        is_boundary[1:] |= starts[1:] != starts[:-1] + sizes[:-1]
        first_runs = np.flatnonzero(is_boundary)
        pieces = _Runs(
            starts[first_runs], np.add.reduceat(sizes, first_runs), cells[first_runs]
        )

        writer = _PieceWriter(block, data, offsets, self.width)
        pieces = writer.without_copies(pieces.cut(self.cell_bytes + self.choices))
        hot_pieces = pieces.take(pieces.values < 0)
        tables = [writer.rows(pieces.take(pieces.values > 0))]
        for start in range(0, len(hot_pieces.starts), _PIECES_PER_SLICE):
            windows = hot_pieces.take(slice(start, start + _PIECES_PER_SLICE)).cut(1)
            tables.append(writer.rows(writer.without_copies(windows)))
        return pa.concat_tables([*tables, writer.copies()])

    def _anchored(self, data: np.ndarray, offsets: np.ndarray) -> _Runs:
        """Group each text's windows into runs that share an anchor, with its hash as the value."""
        byte_ngrams = arrays.sliding_uint64(data)
        if self.width < 8:
            byte_ngrams = byte_ngrams << np.uint64(64 - 8 * self.width)
        n_windows = max(len(data) - self.width + 1, 0)
        ngrams_per_window = max(self.width - 7, 1)
        bounds = np.sort(np.concatenate([offsets, offsets - self.width + 1]))
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.int64)]
        for low in range(0, n_windows, _WINDOWS_PER_SLICE):
            high = min(low + _WINDOWS_PER_SLICE, n_windows)
            minimizers = _select_minimizers(
                byte_ngrams[low : high + ngrams_per_window - 1],
                ngrams_per_window,
                self.choices,
            )
            is_boundary = arrays.is_run_start(minimizers)
            is_boundary[bounds[slice(*np.searchsorted(bounds, (low, high)))] - low] = (
                True
            )
            first_windows = np.flatnonzero(is_boundary)
            starts.append(low + first_windows)
            anchors.append(low + minimizers[first_windows].astype(np.int64))

        starts = np.concatenate(starts)
        runs = _Runs(starts, np.diff(starts, append=n_windows), np.concatenate(anchors))
        runs = runs.take(
            starts + self.width <= _expand_to_runs(offsets[1:], runs, offsets)
        )
        hashes = np.zeros(len(runs.starts), np.uint64)
        for byte_offset in range(0, self.anchor_bytes, 8):
            hashes = arrays.mix64(hashes + byte_ngrams[runs.values + byte_offset])
        return runs._replace(values=hashes)


def _expand_to_runs(values: np.ndarray, runs: _Runs, offsets: np.ndarray) -> np.ndarray:
    """Repeat each text's value once for every run that starts in that text."""
    return np.repeat(values, np.diff(np.searchsorted(runs.starts, offsets)))


def _select_minimizers(
    values: np.ndarray, window_size: int, n_candidates: int
) -> np.ndarray:
    """Select one of the first ``n_candidates`` positions in each window of ``window_size`` values.

    The position is the offset of the minimum hash modulo ``n_candidates``, which changes less often
    than the minimum over the candidates alone. See Groot Koerkamp and Pibiri, "The mod-minimizer"
    (2024).
    """
    sort_keys = values * arrays.GOLDEN_GAMMA
    sort_keys &= np.uint64(0xFFFFFFFF00000000)
    sort_keys |= np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        covered += step
    min_idx = sort_keys.astype(np.uint32)
    return (
        min_idx
        - (min_idx - np.arange(len(min_idx), dtype=np.uint32))
        // n_candidates
        * n_candidates
    )


def _assign_cells(
    crowded_above: int, facts: np.ndarray, block_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each anchor's cell id: 0 if the anchor is unique, negated if it is a hot key."""
    occurrences = facts.view(_OCCURRENCE_DTYPE).ravel()
    counts = np.add.reduceat(occurrences["count"].astype(np.int64), starts)
    cells = (block_ids[starts] << 32) + occurrences["cell"][starts] + 1
    return np.select([counts == 1, counts > crowded_above], [0, -cells], cells)


class _PieceWriter:
    """Converts a block's runs to rows, deduplicating pieces locally before the shuffle."""

    def __init__(
        self, block: pa.Table, data: np.ndarray, offsets: np.ndarray, width: int
    ) -> None:
        self._ids = block["id"].to_numpy()
        self._number = block["block"][0]
        self._data = data
        self._offsets = offsets
        self._width = width
        self._copied = np.zeros(len(data), bool)

    def without_copies(self, runs: _Runs) -> _Runs:
        """Record and drop pieces that also occur in this block under a smaller document id."""
        doc_ids = self._ids_at(runs.starts)
        encoded = self._content(runs).dictionary_encode()
        piece_ids = encoded.indices.to_numpy()
        is_duplicate = (
            doc_ids
            > _min_by_group(doc_ids, piece_ids, len(encoded.dictionary))[piece_ids]
        )
        self._copied[
            arrays.ranges(runs.starts[is_duplicate], runs.sizes[is_duplicate])
        ] = True
        return runs.take(~is_duplicate)

    def rows(self, runs: _Runs) -> pa.Table:
        return self._table(runs, self._content(runs))

    def copies(self) -> pa.Table:
        """Return the recorded duplicates, merged into as few rows as possible."""
        runs = _Runs.where(self._copied, self._offsets)
        return self._table(runs, pa.nulls(len(runs.starts), pa.binary()))

    def _ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[np.searchsorted(self._offsets, positions, "right") - 1]

    def _content(self, runs: _Runs) -> pa.Array:
        lengths = runs.sizes + self._width - 1
        content = self._data[arrays.ranges(runs.starts, lengths)]
        return arrays.to_binary_array(content, arrays.lengths_to_offsets(lengths))

    def _table(self, runs: _Runs, content: pa.Array) -> pa.Table:
        return pa.table(
            {
                "block": pa.repeat(self._number, len(runs.starts)),
                "start": runs.starts.astype(np.int32),
                "end": (runs.starts + runs.sizes + self._width - 1).astype(np.int32),
                "id": self._ids_at(runs.starts),
                "cell": pa.array(runs.values, mask=runs.values <= 0),
                "piece": content,
            }
        )


def _min_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    minima = np.full(n_groups, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minima, group_ids, values)
    return minima


def _find_repeated_spans(
    pieces: DataFrame, width: int, temp_store: CheckpointStore
) -> DataFrame:
    """Return the spans of ``pieces`` whose windows also occur in a document with a smaller id."""
    assigned_df = pieces.where("cell IS NOT NULL")
    temp_dir = temp_store.root
    n_bytes = assigned_df.selectExpr("sum(end - start)").first()[0] or 0
    n_shards = compute_task_count(pieces.sparkSession, n_bytes, _BYTES_PER_SHARD)
    suffix_spans_df = temp_store.save(
        assigned_df.withColumn(
            "shard", F.pmod(F.xxhash64("cell"), F.lit(n_shards)).cast("int")
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _search_shard(shard, width, temp_dir), _SPAN_SCHEMA)
    )
    hot_windows_df = pieces.where("cell IS NULL AND piece IS NOT NULL")
    min_id = F.min("id").alias("first")
    hot_spans_df = with_key_aggregates(hot_windows_df, "piece", "block", min_id).where(
        "id > first"
    )
    local_spans_df = pieces.where("piece IS NULL")
    span_cols = suffix_spans_df.columns
    return suffix_spans_df.union(hot_spans_df.select(span_cols)).union(
        local_spans_df.select(span_cols)
    )


def _search_shard(shard: pa.Table, width: int, temp_dir: str) -> pa.Table:
    encoded = shard["piece"].combine_chunks().dictionary_encode()
    data, offsets = arrays.flatten_to_bytes(encoded.dictionary)
    piece_ids = encoded.indices.to_numpy()
    lengths = np.diff(offsets)
    doc_ranks = np.unique(shard["id"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )

    bwt = build_bwt(np.minimum(data, START_SENTINEL - 1), offsets, temp_dir)
    piece_min_ranks = _min_by_group(doc_ranks, piece_ids, len(lengths))
    window_min_ranks = min_label_per_window(bwt, lengths, piece_min_ranks, width)

    n_windows = lengths - width + 1
    window_idx = arrays.ranges(
        arrays.lengths_to_offsets(n_windows)[piece_ids], n_windows[piece_ids]
    )
    is_repeated = window_min_ranks[window_idx] < np.repeat(
        doc_ranks, n_windows[piece_ids]
    )
    bounds = arrays.lengths_to_offsets(n_windows[piece_ids])
    runs = _Runs.where(is_repeated, bounds)
    row_idx = np.searchsorted(bounds, runs.starts, "right") - 1
    starts = shard["start"].to_numpy()[row_idx] + runs.starts - bounds[row_idx]
    return pa.table(
        {
            "block": shard["block"].take(row_idx),
            "start": starts.astype(np.int32),
            "end": (starts + runs.sizes + width - 1).astype(np.int32),
        }
    )


def _remove_block_spans(
    schema: pa.Schema, whole_characters: bool, block: pa.Table, spans: pa.Table
) -> pa.Table:
    data, offsets = arrays.flatten_to_bytes(block["text"])
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, starts, np.int32(1))
    np.add.at(coverage_deltas, ends, np.int32(-1))
    is_repeated = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    runs = _Runs.where(is_repeated, offsets)
    run_offsets = np.searchsorted(runs.starts, offsets)
    starts = runs.starts - np.repeat(offsets[:-1], np.diff(run_offsets))
    repeats = pa.StructArray.from_arrays(
        [starts, starts + runs.sizes], ["start", "end"]
    )
    deduped_texts = arrays.to_binary_array(
        data[~is_repeated], offsets - arrays.lengths_to_offsets(runs.sizes)[run_offsets]
    )
    columns = [
        block["row"],
        pa.ListArray.from_arrays(run_offsets.astype(np.int32), repeats),
        deduped_texts,
    ]
    return pa.table(columns, names=schema.names).cast(schema)
