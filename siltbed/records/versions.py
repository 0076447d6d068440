"""Helpers for batches that contain messages with different schema versions."""

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from siltbed.functions.sql import typed_null, quoted_list
from siltbed.plans.ranges import POSITION_COLUMNS


def is_known_schema(schema_ids: Collection[int]) -> str:
    """Return a SQL predicate, never null, that checks if ``schema_id`` is in ``schema_ids``."""
    return (
        f"coalesce(schema_id IN ({', '.join(map(str, schema_ids)) or 'NULL'}), false)"
    )


def case_by_schema_id(exprs_by_id: Mapping[int, str], data_type: DataType) -> str:
    """Build a CASE that selects the expression for the row's ``schema_id``, defaulting to null.

    Versions with the same expression share a branch, so plan size grows with the number of schema
    changes rather than the number of versions.
    """
    id_groups = defaultdict(list)
    for schema_id, expr in exprs_by_id.items():
        id_groups[expr].append(str(schema_id))
    cases = [
        f"WHEN schema_id IN ({', '.join(ids)}) THEN {expr}"
        for expr, ids in id_groups.items()
    ]
    return f"CASE {' '.join(cases)} END" if cases else typed_null(data_type)


def record_columns(target: StructType, messages: DataFrame) -> StructType:
    """Return the target columns to decode, excluding ``outcome`` and those in ``messages``."""
    reserved = {"outcome", *(name.lower() for name in messages.columns)}
    return StructType(
        [field for field in target if field.name.lower() not in reserved]
    ).toNullable()


def first_schema_id(messages: DataFrame) -> int | None:
    """Return the ``schema_id`` of the message with the lowest log position, if any."""
    return messages.selectExpr(
        f"min_by(schema_id, struct({quoted_list(POSITION_COLUMNS)}))"
    ).first()[0]
