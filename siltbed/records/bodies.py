"""Decode messages that have a ``schema_id`` and a ``body`` in Avro's JSON encoding."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField, StructType

from siltbed.functions.sql import literal, quoted
from siltbed.records.conform import AvroJsonConformer
from siltbed.records.versions import case_by_schema_id, is_known_schema, record_columns
from siltbed.sources.registry import SchemaRegistry

# Spark's parser ignores trailing content after a top-level value but rejects it inside an array.
# Parse the body as the first of two array elements, and accept it only if it is a single object.
_PARSE_BODY_EXPR = r"""transform(array(try_parse_json(concat('[', body, ',0]'))), list -> IF(
    startswith(trim(LEADING ' \t\r\n' FROM body), '{')
        AND try_variant_get(list, '$[1]') IS NOT NULL
        AND try_variant_get(list, '$[2]') IS NULL,
    list, NULL))"""


class JsonBodies:
    """Parses JSON message bodies once so they can be conformed to any target schema.

    Duplicate keys are allowed, and the last value is used. Spark controls this with a session-level
    setting that is read at execution time, so the constructor enables it on the messages' session.
    """

    def __init__(self, messages: DataFrame, registry: SchemaRegistry) -> None:
        messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self.schemas = registry.schemas_for(messages)
        envelope_cols = map(quoted, messages.drop("body").columns)
        self._carried = [
            *envelope_cols,
            "IF(outcome = 'ok', NULL, body) AS body",
            "outcome",
        ]
        # The generator blocks predicate pushdown, which would re-parse the body for each filter.
        self._parsed = messages.selectExpr(
            "*", f"explode_outer({_PARSE_BODY_EXPR}) AS _parsed"
        ).selectExpr(
            "*",
            f"""CASE
                WHEN body IS NULL THEN 'tombstone'
                WHEN NOT {is_known_schema(self.schemas)} THEN 'unknown_schema'
                WHEN _parsed IS NULL THEN 'bad_body'
                ELSE 'ok' END AS outcome""",
        )

    def outcomes(self) -> DataFrame:
        """Return every message with its ``outcome``: tombstone, unknown_schema, bad_body or ok.

        The body is kept only for messages that fail to decode, so they can be quarantined.
        """
        return self._parsed.selectExpr(*self._carried)

    def conform(self, target: StructType, **extra_exprs: str) -> DataFrame:
        """Return :meth:`outcomes` plus the target columns and per-message ``extra_exprs``.

        The target columns are null unless the outcome is ``ok``. No shuffle is required.
        """
        columns = {
            f.name: self._value(f) for f in record_columns(target, self._parsed)
        } | extra_exprs
        aliased_exprs = (f"{expr} AS {quoted(name)}" for name, expr in columns.items())
        return self._parsed.selectExpr(*self._carried, *aliased_exprs)

    def is_given(self, field_name: str) -> str:
        """Build a :meth:`conform` expression testing if the producer sent a value for the field."""
        exprs_by_schema_id = {
            schema_id: f"schema_of_variant({_raw_field_expr(writer_field[0])}) <> 'VOID'"
            for schema_id, writer_schema in self.schemas.items()
            if (writer_field := writer_schema.field(field_name))
        }
        return (
            f"coalesce({case_by_schema_id(exprs_by_schema_id, BooleanType())}, false)"
        )

    def _value(self, column: StructField) -> str:
        exprs_by_schema_id = {}
        for schema_id, writer_schema in self.schemas.items():
            if writer_field := writer_schema.source_of(column):
                name, field_type = writer_field
                exprs_by_schema_id[schema_id] = AvroJsonConformer().conform(
                    _raw_field_expr(name), field_type, column.dataType
                )
        return case_by_schema_id(exprs_by_schema_id, column.dataType)


def _raw_field_expr(name: str) -> str:
    return f"try_variant_get(_parsed, {literal(f'$[0]["{name}"]')})"
