"""Decode Confluent wire format messages: a zero magic byte, a 4-byte schema id and Avro binary."""

import sys
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from siltbed.functions.sql import quoted
from siltbed.plans.ranges import POSITION_COLUMNS
from siltbed.records.binary import BatchReader, scatter
from siltbed.records.conform import UnpackedConformer
from siltbed.records.schema import AvroType, table_schema, unpacked_type
from siltbed.records.skipping import Cursor
from siltbed.records.versions import (
    case_by_schema_id,
    first_schema_id,
    is_known_schema,
    record_columns,
)
from siltbed.sources.registry import SchemaRegistry

HEADER_BYTES = 5

# The columns of a decoded message that are not fields of its record.
ENVELOPE_COLUMNS = (
    *POSITION_COLUMNS,
    "appended_at",
    "msg_key",
    "frame",
    "schema_id",
    "outcome",
)

# Pickle these modules by value with the UDF so executors do not need the package installed.
for _module in (
    AvroType.__module__,
    Cursor.__module__,
    BatchReader.__module__,
    __name__,
):
    cloudpickle.register_pickle_by_value(sys.modules[_module])


def frame_schema_id(frame: str) -> str:
    """Return SQL for the signed schema id in a frame's header, or null if the header is invalid."""
    unsigned_id = f"CAST(conv(hex(substring({frame}, 2, 4)), 16, 10) AS BIGINT)"
    is_valid = f"length({frame}) >= {HEADER_BYTES} AND substring({frame}, 1, 1) = X'00'"
    return f"IF({is_valid}, shiftright(shiftleft({unsigned_id}, 32), 32), NULL)"


def decode_frames(
    messages: DataFrame, registry: SchemaRegistry, target: StructType | None = None
) -> DataFrame:
    """Decode the ``frame`` column using each message's writer schema, without a shuffle.

    Returns one row per message, adding ``schema_id``, ``outcome`` and the target columns. Target
    columns are null unless the outcome is ``ok``. The raw frame is retained only for the other
    outcomes: ``tombstone``, ``bad_header``, ``unknown_schema`` and ``bad_body``.

    If ``target`` is omitted, it is inferred from the first message with a known schema. A target
    column that already exists in ``messages``, such as ``log_offset``, keeps its input value.
    """
    with_id_df = messages.selectExpr("*", f"{frame_schema_id('frame')} AS schema_id")
    schemas = registry.schemas_for(with_id_df)
    if target is None:
        first_id = first_schema_id(with_id_df.where(is_known_schema(schemas)))
        writer = schemas.get(first_id, AvroType("record"))
        target = table_schema(writer, reserved=[*ENVELOPE_COLUMNS, *with_id_df.columns])
    target = record_columns(target, with_id_df)
    outcome = f"""CASE
        WHEN frame IS NULL THEN 'tombstone'
        WHEN schema_id IS NULL THEN 'bad_header'
        WHEN NOT {is_known_schema(schemas)} THEN 'unknown_schema'
        WHEN NOT _unpacked.readable THEN 'bad_body'
        ELSE 'ok' END AS outcome"""
    failed_frame = F.expr("IF(_unpacked.readable, NULL, frame) AS frame")
    passthrough = [
        failed_frame if name == "frame" else quoted(name) for name in with_id_df.columns
    ]
    unpacked_df = with_id_df.withColumn(
        "_unpacked", _make_unpack_udf(schemas, target)("frame", "schema_id")
    )
    return unpacked_df.select(
        *passthrough, F.expr(outcome), *(_conform_column(c, schemas) for c in target)
    )


def _conform_column(column: StructField, schemas: Mapping[int, AvroType]) -> Column:
    """Build a target column, preserving comments so derived tables keep the same field mapping."""
    exprs_by_id = {
        schema_id: UnpackedConformer().conform_field(
            f"_unpacked.{_slot(schema_id)}", writer, column
        )
        for schema_id, writer in schemas.items()
        if writer.source_of(column)
    }
    value = F.expr(case_by_schema_id(exprs_by_id, column.dataType)).cast(
        column.dataType
    )
    return value.alias(column.name, metadata=column.metadata)


def _make_unpack_udf(
    schemas: Mapping[int, AvroType], target: StructType
) -> Callable[..., Column]:
    """Build an Arrow UDF returning ``readable`` and the target's source fields per schema."""
    fields_by_id = {
        schema_id: dict(filter(None, map(writer.source_of, target)))
        for schema_id, writer in schemas.items()
    }
    result_type = StructType().add("readable", BooleanType())
    for schema_id, fields in fields_by_id.items():
        if fields:
            pruned_schema = AvroType("record", fields=tuple(fields.items()))
            result_type.add(_slot(schema_id), unpacked_type(pruned_schema))

    def unpack_avro(frames: pa.Array, schema_ids: pa.Array) -> pa.Array:
        readable = np.zeros(len(frames), bool)
        structs = []
        for schema_id, writer in schemas.items():
            row_mask = np.array(pc.equal(schema_ids, schema_id).fill_null(False))
            reader = BatchReader(
                frames.filter(row_mask).cast(pa.large_binary()), HEADER_BYTES
            )
            fields = reader.read_fields(writer, fields_by_id[schema_id])
            readable[row_mask] = ~reader.broken
            if fields:
                records = pa.StructArray.from_arrays(
                    list(fields.values()), list(fields), mask=pa.array(reader.broken)
                )
                structs.append(scatter(records, row_mask))
        return pa.StructArray.from_arrays(
            [pa.array(readable), *structs], result_type.names
        )

    # Mark as nondeterministic so the optimizer does not rerun the UDF for a filter on the outcome.
    return F.arrow_udf(unpack_avro, result_type).asNondeterministic()


def _slot(schema_id: int) -> str:
    return f"schema_{schema_id}".replace("-", "minus_")
