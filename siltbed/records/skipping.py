"""Skip Avro values one record at a time, as a fallback when decoding cannot be vectorized."""

from collections.abc import Iterator

from siltbed.records.schema import AvroType

MAX_VARINT_BYTES = 10

_FIXED_WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}


class MalformedRecordError(ValueError):
    """The record is truncated or has an invalid length, enum index or union index."""


class Cursor:
    """A read position within a single binary-encoded record."""

    def __init__(self, data: memoryview, start: int, end: int) -> None:
        self._data, self.at, self._end = data, start, end

    def items(
        self, item_type: AvroType, remaining_in_block: int = 0
    ) -> Iterator[AvroType]:
        """Yield ``item_type`` at the start of each array or map item, omitting zero-byte items."""
        count = remaining_in_block or self.block_size()
        while count:
            if item_type.takes_space:
                yield from (item_type for _ in range(count))
            count = self.block_size()

    def skip(self, avro: AvroType) -> None:
        """Skip one value, supporting recursive types nested to any depth."""
        stack, recursion_offsets = [iter([avro])], {}
        while stack:
            if (avro := next(stack[-1], None)) is None:
                stack.pop()
                continue
            match avro.kind:
                case "string" | "bytes":
                    self._advance(self._long())
                case "int" | "long":
                    self._long()
                case "record":
                    stack.append(field for _, field in avro.fields)
                case "union":
                    stack.append(
                        iter([avro.branches[self._choice(len(avro.branches))]])
                    )
                case "array" | "map":
                    stack.append(self.items(avro.item))
                case "enum":
                    self._choice(len(avro.symbols))
                case "recursive" if recursion_offsets.get(avro.name) != self.at:
                    recursion_offsets[avro.name] = self.at
                    stack.append(iter([avro.scope[avro.name]]))
                case "fixed":
                    self._advance(avro.size)
                case kind:
                    self._advance(_FIXED_WIDTHS.get(kind, -1))

    def block_size(self) -> int:
        """Read a block's item count, skipping the byte size that follows a negative count."""
        if (count := self._long()) < 0:
            self._long()
        return abs(count)

    def _choice(self, num_choices: int) -> int:
        if not 0 <= (index := self._long()) < num_choices:
            raise MalformedRecordError
        return index

    def _long(self) -> int:
        bits = 0
        for index in range(min(MAX_VARINT_BYTES, self._end - self.at)):
            byte = self._data[self.at + index]
            bits |= (byte & 0x7F) << 7 * index
            if byte < 0x80:
                self.at += index + 1
                return (bits % 2**64 >> 1) ^ -(bits & 1)
        raise MalformedRecordError

    def _advance(self, size: int) -> None:
        if not 0 <= size <= self._end - self.at:
            raise MalformedRecordError
        self.at += size
