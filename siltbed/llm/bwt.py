"""Column-wise construction of the Burrows-Wheeler transform (BWT) of a string collection.

The strings are right-aligned. Iteration ``j`` merges each string's suffix of length ``j`` into the
shorter suffixes, in one sequential pass from the previous iteration's file to a new one. Each row
represents a suffix and stores its preceding symbol and the length of its longest common prefix
(LCP) with the previous row. The same pass computes the next iteration's insertion positions.

See Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very large collections
of strings" (2016).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from siltbed.llm.arrays import lengths_to_offsets
from siltbed.llm.cluster import resolve_filesystem
from siltbed.storage import unique_name

# Prepended to each string. This byte never occurs in valid UTF-8.
START_SENTINEL = 0xFF

_ROWS_PER_READ = 1 << 16
_SYMBOLS = np.arange(256, dtype=np.uint8)


class BurrowsWheelerTransform(NamedTuple):
    """BWT symbols and LCP array, with one row per sorted suffix. Empty suffixes come first."""

    symbols: np.ndarray
    common: np.ndarray


class _InsertionBatch(NamedTuple):
    """One iteration's new rows in ascending order, with their LCPs to the rows above and below."""

    rows: np.ndarray
    symbols: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_bwt(
    data: np.ndarray, offsets: np.ndarray, scratch_dir: str
) -> BurrowsWheelerTransform:
    """Build the BWT of the strings delimited by ``offsets``, spilling to ``scratch_dir``."""
    filesystem, work_dir = resolve_filesystem(f"{scratch_dir}/{unique_name('rounds')}")
    n_strings = len(offsets) - 1
    max_length = int(np.diff(offsets).max())
    delimited = np.insert(data, offsets[:-1], START_SENTINEL)
    cursors = offsets[1:] + np.arange(n_strings)
    zero_lcp = np.zeros(n_strings, np.min_scalar_type(max_length + 1))
    batch = _InsertionBatch(
        np.arange(n_strings), delimited[cursors], zero_lcp, zero_lcp
    )
    n_rows = 0

    filesystem.create_dir(work_dir)
    try:
        filesystem.open_output_stream(f"{work_dir}/0").close()
        for iteration in range(max_length + 1):
            n_rows += len(batch.rows)
            with (
                filesystem.open_input_stream(f"{work_dir}/{iteration}") as source,
                filesystem.open_output_stream(f"{work_dir}/{iteration + 1}") as target,
            ):
                scan = _insert_rows(batch, n_rows, source, target)
            filesystem.delete_file(f"{work_dir}/{iteration}")

            active = np.argsort(batch.symbols, kind="stable")[
                : (batch.symbols != START_SENTINEL).sum()
            ]
            rows = (
                n_strings + lengths_to_offsets(scan.counts)[batch.symbols] + scan.ranks
            )
            cursors = cursors[active] - 1
            lcp_above, lcp_below = (
                lcp[active].astype(zero_lcp.dtype) for lcp in scan.extended()
            )
            batch = _InsertionBatch(
                rows[active], delimited[cursors], lcp_above, lcp_below
            )
        with filesystem.open_input_stream(f"{work_dir}/{max_length + 1}") as source:
            return _unpack(np.frombuffer(source.read(), f"<u{2 * zero_lcp.itemsize}"))
    finally:
        filesystem.delete_dir(work_dir)


def min_label_per_window(
    transform: BurrowsWheelerTransform,
    lengths: np.ndarray,
    labels: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the minimum label among the strings containing each window of ``width`` symbols.

    Results are ordered by string, then by position. Every string must be at least ``width`` long.
    """
    n_strings = len(lengths)
    n_rows = len(transform.symbols)
    lf_mapping = np.empty(n_rows, np.int32)
    lf_mapping[np.argsort(transform.symbols, kind="stable")] = np.arange(
        n_strings, n_strings + n_rows, dtype=np.int32
    )
    # Suffixes that start with the same window are adjacent, so they get the same group id.
    group_ids = np.cumsum(transform.common < width, dtype=np.int32)

    n_windows = lengths - width + 1
    offsets = lengths_to_offsets(n_windows)
    window_groups = np.empty(offsets[-1], np.int32)
    string_ids = rows = np.arange(n_strings)
    for length in range(1, lengths.max() + 1):
        is_active = lengths[string_ids] >= length
        string_ids = string_ids[is_active]
        rows = lf_mapping[rows[is_active]]
        if length >= width:
            window_groups[offsets[string_ids] + lengths[string_ids] - length] = (
                group_ids[rows]
            )

    min_labels = np.full(group_ids[-1] + 1, labels.max())
    np.minimum.at(min_labels, window_groups, np.repeat(labels, n_windows))
    return min_labels[window_groups]


def _unpack(packed: np.ndarray) -> BurrowsWheelerTransform:
    return BurrowsWheelerTransform(
        packed.astype(np.uint8), (packed >> 8).astype(f"u{packed.itemsize // 2}")
    )


def _insert_rows(
    batch: _InsertionBatch, n_rows: int, source: pa.NativeFile, target: pa.NativeFile
) -> "_Scan":
    """Merge ``source`` and the batch's rows into ``target``, and return a scan of the output."""
    row_dtype = np.dtype(f"<u{2 * batch.above.itemsize}")
    inserted = batch.above.astype(row_dtype) << 8 | batch.symbols
    successors = batch.rows + 1
    scan = _Scan(len(batch.rows))
    for start in range(0, n_rows, _ROWS_PER_READ):
        end = min(start + _ROWS_PER_READ, n_rows)
        batch_start, batch_end = np.searchsorted(batch.rows, (start, end))
        new_rows = batch.rows[batch_start:batch_end] - start
        is_existing = np.ones(end - start, bool)
        is_existing[new_rows] = False

        packed = np.empty(end - start, row_dtype)
        n_existing = len(packed) - len(new_rows)
        packed[is_existing] = np.frombuffer(
            source.read(n_existing * row_dtype.itemsize), row_dtype
        )
        updates = slice(*np.searchsorted(successors, (start, end)))
        next_rows = successors[updates] - start
        packed[next_rows] = (
            batch.below[updates].astype(row_dtype) << 8 | packed[next_rows] & 0xFF
        )
        packed[new_rows] = inserted[batch_start:batch_end]

        target.write(packed.data)
        scan.advance(_unpack(packed), is_existing, new_rows, batch_start)
    return scan


class _Scan:
    """Computes each new row's rank and LCPs among rows with the same symbol, chunk by chunk.

    Prepending the same symbol to suffixes preserves their order (LF mapping). A new row's rank
    therefore determines its position in the next iteration, where its neighbours are the nearest
    rows with the same symbol. Its LCP with each is the minimum LCP between the two rows, plus one.
    """

    _NO_ROW = -1

    def __init__(self, n_new: int) -> None:
        self.counts = np.zeros(256, np.int64)
        self.ranks = np.empty(n_new, np.int64)
        self._above = np.empty(n_new, np.int32)
        self._below = np.full(n_new, self._NO_ROW, np.int32)
        self._least_since = np.full(256, self._NO_ROW, np.int32)
        self._waiting = np.full(256, self._NO_ROW)

    def extended(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCPs above and below each new suffix after extending it by one symbol."""
        return self._above + 1, self._below + 1

    def advance(
        self,
        chunk: BurrowsWheelerTransform,
        is_existing: np.ndarray,
        new_rows: np.ndarray,
        batch_start: int,
    ) -> None:
        """Process the next chunk, whose ``new_rows`` are batch entries from ``batch_start`` on."""
        symbols, lcp = chunk
        order = np.argsort(symbols, kind="stable")
        bounds = np.append(np.searchsorted(symbols, _SYMBOLS, sorter=order), len(order))
        present = np.flatnonzero(np.diff(bounds))
        first_rows = order[bounds[present]]
        last_rows = order[bounds[present + 1] - 1]
        lcp = np.append(lcp, np.array(np.iinfo(lcp.dtype).max, lcp.dtype))

        carry_lcp = self._least_since.copy()
        carry_lcp[present] = np.minimum(
            carry_lcp[present], _range_min(lcp, np.zeros_like(first_rows), first_rows)
        )
        resolved = present[self._waiting[present] != self._NO_ROW]
        self._below[self._waiting[resolved]] = carry_lcp[resolved]

        sorted_idx = np.flatnonzero(~is_existing.take(order))
        batch_idx = batch_start + np.argsort(symbols[new_rows], kind="stable")
        rows = order[sorted_idx]
        new_symbols = symbols[rows].astype(np.intp)
        is_first = sorted_idx == bounds[new_symbols]
        is_last = sorted_idx == bounds[new_symbols + 1] - 1
        range_starts = np.where(is_first, rows, order[sorted_idx - 1] + 1)
        range_ends = np.where(is_last, rows, order.take(sorted_idx + 1, mode="clip"))
        self.ranks[batch_idx] = (
            self.counts[new_symbols] + sorted_idx - bounds[new_symbols]
        )
        self._above[batch_idx] = np.where(
            is_first, carry_lcp[new_symbols], _range_min(lcp, range_starts, rows)
        )
        self._below[batch_idx] = _range_min(lcp, rows + 1, range_ends)
        self._below[batch_idx[is_last]] = self._NO_ROW

        self._waiting[present] = self._NO_ROW
        self._waiting[new_symbols[is_last]] = batch_idx[is_last]
        np.minimum(self._least_since, lcp.min(), out=self._least_since)
        self._least_since[present] = _range_min(
            lcp, last_rows + 1, np.full_like(first_rows, len(order) - 1)
        )
        self.counts += np.diff(bounds)


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of each inclusive range, or the value at its start if it is empty."""
    # Reverse the ranges so that NumPy does not also reduce the gaps between them.
    bounds = np.empty(2 * len(starts), np.intp)
    bounds[0::2], bounds[1::2] = starts[::-1], ends[::-1] + 1
    return np.minimum.reduceat(values, bounds)[-2::-2]
