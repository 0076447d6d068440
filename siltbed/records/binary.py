"""Vectorized Avro binary decoding within a task, one field at a time for a whole Arrow batch.

Spark's ``from_avro`` needs an extra package, takes a single writer schema and does not validate
encoded lengths. Here each record in a batch has a cursor, and NumPy advances all cursors together,
so the Python overhead is per field rather than per record.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import copy

import numpy as np
import pyarrow as pa

from siltbed.records.schema import AvroType
from siltbed.records.skipping import MAX_VARINT_BYTES, MalformedRecordError, Cursor

# Approximate break-even row count between vectorized and row-by-row decoding.
_MIN_VECTORIZED_ROWS = 32
_MAX_SPARK_ARRAY_LENGTH = 2**31 - 16


class BatchReader:
    """Reads records that share a writer schema from a ``large_binary`` array.

    ``broken`` flags records that are truncated or have an invalid length, enum or union index.
    Methods take ``rows``, the ascending indices of the records to advance, and return one value per
    record. Column types cannot be recursive, so a record nested in its own type is read as null.
    """

    def __init__(self, records: pa.LargeBinaryArray, skip_bytes: int = 0) -> None:
        offsets, data = _get_buffers(records)
        self._data = np.concatenate([data, np.zeros(MAX_VARINT_BYTES, np.uint8)])
        self._at = offsets[:-1] + skip_bytes
        self._end = offsets[1:]
        self._is_wanted = True
        self.broken = np.zeros(len(records), bool)

    def read_fields(
        self, schema: AvroType, field_names: Collection[str]
    ) -> dict[str, pa.Array]:
        """Read every record in full and return the requested top-level fields."""
        rows, values = np.arange(len(self.broken)), {}
        for name, field in schema.fields:
            self._is_wanted = name in field_names
            values[name] = self._read(field, rows)
        return {name: values[name] for name in field_names}

    def _read(self, schema: AvroType, rows: np.ndarray) -> pa.Array:
        match schema.kind:
            case "boolean":
                return pa.array(self._fixed_width(rows, "u1") == 1)
            case "int":
                values = self._longs(rows)
                return pa.array(
                    values.astype(np.int32), mask=values != values.astype(np.int32)
                )
            case "long":
                return pa.array(self._longs(rows))
            case "float" | "double":
                return pa.array(
                    self._fixed_width(rows, "<f4" if schema.kind == "float" else "<f8")
                )
            case "bytes":
                return self._bytes(rows, self._longs(rows))
            case "fixed":
                return self._bytes(rows, np.full(len(rows), schema.size))
            case "string":
                return _decode_utf8(self._bytes(rows, self._longs(rows)))
            case "enum":
                indices = self._choices(rows, len(schema.symbols))
                return pa.array(schema.symbols, pa.string()).take(
                    pa.array(indices, mask=indices < 0)
                )
            case "record":
                return _build_struct_array(
                    {name: self._read(f, rows) for name, f in schema.fields}, len(rows)
                )
            case "union":
                return self._union(schema, rows)
            case "array" | "map":
                return self._collection(schema, rows)
            case "recursive":
                for row in rows:
                    with self._cursor(row) as cursor:
                        cursor.skip(schema)
            case "unknown":
                self._fail(rows)
        return pa.nulls(len(rows), pa.bool_())

    def _union(self, schema: AvroType, rows: np.ndarray) -> pa.Array:
        branch_indices = self._choices(rows, len(schema.branches))
        members = {}
        for i, branch in enumerate(schema.branches):
            if branch.kind != "null":
                mask = branch_indices == i
                members[f"member{len(members)}"] = scatter(
                    self._read(branch, rows[mask]), mask
                )
        return (
            members["member0"]
            if len(members) == 1
            else _build_struct_array(members, len(rows))
        )

    def _collection(self, schema: AvroType, rows: np.ndarray) -> pa.Array:
        """Read array or map items in lockstep while enough rows are active, then batch the rest."""
        item_type = schema.item
        if not item_type.takes_space:
            return self._empty_items(item_type, rows)
        parent_chunks, item_chunks = [], []
        active = np.arange(len(rows))
        remaining = np.zeros(len(rows), np.int64)
        while len(active) >= _MIN_VECTORIZED_ROWS:
            between_blocks = active[remaining[active] == 0]
            remaining[between_blocks] = self._block_sizes(rows[between_blocks])
            active = active[(remaining[active] > 0) & ~self.broken[rows[active]]]
            if item_type.kind == "long":
                counts, values = self._long_runs(rows[active], remaining[active])
            else:
                counts = 1
                values = self._read(item_type, rows[active])
            parent_chunks.append(np.repeat(active, counts))
            item_chunks.append(values)
            remaining[active] -= counts
        counts, values = self._remaining_items(
            item_type, rows[active], remaining[active]
        )
        parents = np.concatenate([*parent_chunks, np.repeat(active, counts)])
        flat = pa.concat_arrays([*item_chunks, values]).take(
            np.argsort(parents, kind="stable")
        )
        offsets = _offsets(np.bincount(parents, minlength=len(rows))).astype(np.int32)
        if schema.kind == "map":
            return pa.MapArray.from_arrays(
                offsets, flat.field("key"), flat.field("value")
            )
        return pa.ListArray.from_arrays(offsets, flat)

    def _remaining_items(
        self, item_type: AvroType, rows: np.ndarray, remaining_in_block: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Scan the few unfinished collections for item offsets, then read the items as a batch."""
        starts, counts = [], np.zeros(len(rows), np.int64)
        for i, (row, remaining) in enumerate(zip(rows, remaining_in_block.tolist())):
            n_before = len(starts)
            with self._cursor(row) as cursor:
                for element_type in cursor.items(item_type, remaining):
                    start = cursor.at
                    cursor.skip(element_type)
                    starts.append(start)
            counts[i] = len(starts) - n_before
        reader = copy(self)
        reader._at, reader._end = np.array(starts, np.int64), np.repeat(
            self._end[rows], counts
        )
        reader.broken = np.zeros(len(starts), bool)
        values = reader._read(item_type, np.arange(len(starts)))
        self._fail(np.repeat(rows, counts)[reader.broken])
        return counts, values

    def _empty_items(self, item_type: AvroType, rows: np.ndarray) -> pa.Array:
        """Read arrays of zero-byte items. The items are identical, so only block counts matter."""
        counts = np.zeros(len(rows), np.int64)
        for i, row in enumerate(rows):
            with self._cursor(row) as cursor:
                count = sum(iter(cursor.block_size, 0)) * self._is_wanted
                if count > _MAX_SPARK_ARRAY_LENGTH:
                    raise MalformedRecordError
                counts[i] = count
        value = self._read(item_type, rows[:1])
        flat = pa.repeat(value[0], counts.sum()) if len(rows) else value
        return pa.ListArray.from_arrays(pa.array(_offsets(counts), pa.int32()), flat)

    @contextmanager
    def _cursor(self, row: int) -> Iterator[Cursor]:
        """Yield a cursor for one record, then save its position or flag the record as malformed."""
        cursor = Cursor(self._data.data, int(self._at[row]), int(self._end[row]))
        try:
            yield cursor
            self._at[row] = cursor.at
        except MalformedRecordError:
            self._fail(row)

    def _block_sizes(self, rows: np.ndarray) -> np.ndarray:
        """Read the next blocks' item counts. A negative count is followed by the size in bytes."""
        counts = self._longs(rows)
        self._longs(rows[counts < 0])
        counts = np.abs(counts)
        self._fail(rows[(counts < 0) | (counts > self._end[rows] - self._at[rows])])
        return counts

    def _long_runs(
        self, rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Decode whole blocks of longs at once. Each varint ends at the next byte below 128."""
        starts = self._at[rows]
        scan_sizes = np.minimum(counts * MAX_VARINT_BYTES, self._end[rows] - starts)
        offsets, lookahead = _get_buffers(self._slices(starts, scan_sizes))
        value_ends = np.flatnonzero(lookahead < 0x80) + 1
        first_indices = np.searchsorted(value_ends, offsets, side="right")
        self._fail(rows[np.diff(first_indices) < counts])
        counts = np.where(self.broken[rows], 0, counts)
        parents = np.repeat(np.arange(len(rows)), counts)
        indices = np.arange(len(parents)) - _offsets(counts)[parents]
        ends = (
            value_ends[first_indices[parents] + indices]
            - offsets[parents]
            + starts[parents]
        )
        values, widths = self._varints(
            np.where(indices == 0, starts[parents], np.roll(ends, 1))
        )
        is_last = indices == counts[parents] - 1
        self._at[rows[parents[is_last]]] = ends[is_last]
        self._fail(rows[parents[widths < 0]])
        return counts, pa.array(values)

    def _choices(self, rows: np.ndarray, n_choices: int) -> np.ndarray:
        indices = self._longs(rows)
        out_of_range = (indices < 0) | (indices >= n_choices)
        self._fail(rows[out_of_range])
        return np.where(out_of_range, -1, indices)

    def _longs(self, rows: np.ndarray) -> np.ndarray:
        values, widths = self._varints(self._at[rows])
        self._advance(rows, widths)
        return np.where(self.broken[rows], 0, values)

    def _varints(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the zigzag varints at ``starts`` and their byte widths (-1 if unterminated)."""
        bits = np.zeros(len(starts), np.uint64)
        widths = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        for byte_index in range(MAX_VARINT_BYTES):
            byte = self._data[starts[active] + byte_index]
            bits[active] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * byte_index)
            widths[active] = byte_index + 1
            active = active[byte >= 0x80]
            if not len(active):
                break
        widths[active] = -1
        return (bits >> np.uint64(1)).view(np.int64) ^ -(
            bits.view(np.int64) & 1
        ), widths

    def _fixed_width(self, rows: np.ndarray, dtype: str) -> np.ndarray:
        width = np.dtype(dtype).itemsize
        starts, _ = self._advance(rows, np.full(len(rows), width))
        return self._data[starts[:, None] + np.arange(width)].view(dtype).ravel()

    def _bytes(self, rows: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
        return self._slices(*self._advance(rows, sizes)).cast(pa.binary())

    def _slices(self, starts: np.ndarray, sizes: np.ndarray) -> pa.LargeBinaryArray:
        """Extract byte slices by viewing the buffer as alternating slices and gaps."""
        bounds = np.append(np.column_stack([starts, starts + sizes]), len(self._data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self._data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        return segments.take(np.arange(0, len(segments), 2))

    def _advance(
        self, rows: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the cursors and return their old positions and read sizes (0 if invalid)."""
        starts = self._at[rows]
        in_bounds = (sizes >= 0) & (sizes <= self._end[rows] - starts)
        sizes = np.where(in_bounds, sizes, 0)
        self._at[rows] = starts + sizes
        self._fail(rows[~in_bounds])
        return starts, sizes

    def _fail(self, rows: np.ndarray) -> None:
        self.broken[rows] = True
        self._at[rows] = self._end[rows]


def scatter(values: pa.Array, present: np.ndarray) -> pa.Array:
    """Scatter ``values`` to the positions where ``present`` is true, with nulls elsewhere."""
    return values.take(pa.array(np.cumsum(present) - 1, mask=~present))


def _get_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    sliced_offsets = np.frombuffer(offsets, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return sliced_offsets, np.frombuffer(data or b"", np.uint8)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _build_struct_array(fields: dict[str, pa.Array], n_rows: int) -> pa.StructArray:
    if not fields:
        return pa.repeat(pa.scalar({}, pa.struct([])), n_rows)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _decode_utf8(values: pa.BinaryArray) -> pa.StringArray:
    """Decode UTF-8, using slower per-value replacement only for batches with invalid sequences."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in values.to_pylist()], pa.string()
        )
