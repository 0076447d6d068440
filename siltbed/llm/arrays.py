"""Vectorized NumPy helpers that process a batch of texts as one contiguous byte buffer."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def flatten_to_bytes(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, from 0 to the total length."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of text each. An oversized row gets its own batch."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            end = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            end = max(int(end), start + 1)
            yield batch.slice(start, end - start)
            start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return 64-bit word hashes and each text's offset into them."""
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    blocks = sliding_uint64(data)
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        byte_pos = 8 * ranges(np.ones_like(long_words), n_tail_blocks)
        tail = (
            blocks[starts[word_idx] + byte_pos]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_pos, 8)]
        )
        tail = mix64(mix64(tail) + byte_pos.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_words] += np.add.reduceat(
            tail, lengths_to_offsets(n_tail_blocks)[:-1]
        )
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
    return hashes, np.searchsorted(starts, offsets)
