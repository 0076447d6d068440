"""Extract field metadata from Avro schemas stored in a column of a registry table."""

import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from siltbed.records.schema import column_type, parse_schema

# Pickle these modules by value with the UDF so executors do not need the package installed.
for _module in (parse_schema.__module__, __name__):
    cloudpickle.register_pickle_by_value(sys.modules[_module])

_FIELD_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "field_no": pa.int32(),
            "field_name": pa.string(),
            "column_type": pa.string(),
            "is_nullable": pa.bool_(),
            "name_clash": pa.bool_(),
        }
    )
)


def describe_fields(schema_column: str) -> Column:
    """Return an array column describing the top-level fields of each Avro record schema."""

    def describe(schemas: pa.Array) -> pa.Array:
        return pa.array(
            [_fields(schema) for schema in schemas.to_pylist()], _FIELD_LIST_TYPE
        )

    return F.arrow_udf(describe, from_arrow_type(_FIELD_LIST_TYPE))(schema_column)


def _fields(schema_json: str) -> list[tuple]:
    fields = parse_schema(schema_json).fields
    name_counts = Counter(name.lower() for name in dict(fields))
    rows = []
    for position, (name, field) in enumerate(fields, start=1):
        data_type = column_type(field)
        type_name = None if data_type is None else data_type.simpleString()
        rows.append(
            (position, name, type_name, field.nullable, name_counts[name.lower()] > 1)
        )
    return rows
