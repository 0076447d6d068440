"""Jobs that convert raw messages into typed records and validate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.functions.compare import sorted_entries
from siltbed.functions.sql import literal, quoted, quoted_list
from siltbed.ingestion import IS_RECORD
from siltbed.jobs.accounts import (
    ACCOUNT_FIELDS,
    ACCOUNT_RECORD,
    read_account_records,
    account_schema,
    cast_account_fields,
    with_preference_entries,
)
from siltbed.jobs.payments import BASE_FIELDS, payment_schema
from siltbed.jobs.tables import read_table
from siltbed.metadata import create_metadata_df
from siltbed.plans.ranges import POSITION_COLUMNS
from siltbed.records.bodies import JsonBodies
from siltbed.records.frames import decode_frames
from siltbed.records.schema import table_schema
from siltbed.records.validation import validation_errors_expr
from siltbed.records.versions import first_schema_id
from siltbed.sources.log import repartition_for_decoding
from siltbed.sources.registry import TableRegistry
from siltbed.storage import Workspace


def conform_account_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each account record's timestamps, dates and amounts. Invalid values become null."""
    records = read_account_records(spark, data_dir).select(
        *POSITION_COLUMNS, *ACCOUNT_FIELDS
    )
    return with_preference_entries(cast_account_fields(records))


def validate_account_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and write valid account records; quarantine invalid ones raw with all their errors.

    Both outputs are written in a single pass over the log. Returns each message's validation
    result, read back from those outputs.
    """
    errors_expr = validation_errors_expr(ACCOUNT_RECORD)
    validated = (
        read_account_records(spark, data_dir)
        .selectExpr(*POSITION_COLUMNS, *ACCOUNT_FIELDS, f"{errors_expr} AS faults")
        .selectExpr("*", "size(faults) = 0 AS accepted")
        .selectExpr(
            "*", f"IF(accepted, NULL, struct({quoted_list(ACCOUNT_FIELDS)})) AS raw"
        )
    )
    return _write_or_quarantine(cast_account_fields(validated), "accounts").select(
        *POSITION_COLUMNS, "accepted", "faults"
    )


def decode_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each binary frame's outcome and, if decodable, its record in the account schema."""
    frames = repartition_for_decoding(
        read_table(spark, data_dir, "wire_log").select(*POSITION_COLUMNS, "frame")
    )
    decoded = decode_frames(frames, _registry(spark, data_dir), account_schema())
    return with_preference_entries(
        decoded.select(*POSITION_COLUMNS, "outcome", "schema_id", *ACCOUNT_FIELDS)
    )


def conform_evolved_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment message's outcome and base fields across all writer schema versions."""
    payments = _load_payment_bodies(spark, data_dir).conform(
        payment_schema(*BASE_FIELDS)
    )
    return payments.select(*POSITION_COLUMNS, "outcome", *BASE_FIELDS)


def conform_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each decoded payment's line items element by element, without exploding the array."""
    payments = _load_payment_bodies(spark, data_dir).conform(payment_schema("lines"))
    return payments.where(IS_RECORD).select(*POSITION_COLUMNS, "lines")


def conform_payment_unions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded payment's method as a struct with only the selected union branch set."""
    payments = _load_payment_bodies(spark, data_dir).conform(payment_schema("method"))
    return payments.where(IS_RECORD).select(*POSITION_COLUMNS, "method")


def conform_string_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded payment's tags. Payments with a non-string tag are quarantined."""
    bodies = _load_payment_bodies(spark, data_dir)
    validated = (
        bodies.conform(
            payment_schema("tags"), has_tags=bodies.is_given("tags"), sent="body"
        )
        .where(IS_RECORD)
        .selectExpr("*", "tags IS NOT NULL OR NOT has_tags AS accepted")
        .selectExpr(
            *POSITION_COLUMNS, "accepted", "tags", "IF(accepted, NULL, sent) AS body"
        )
    )
    stored = _write_or_quarantine(validated, "tags")
    return stored.selectExpr(
        *POSITION_COLUMNS, "accepted", f"{sorted_entries('tags')} AS tags"
    )


def conform_to_first_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all payments in the first record's schema; count non-nulls per field and version.

    This is how a batch is read when no target table defines its schema.
    """
    bodies = _load_payment_bodies(spark, data_dir)
    batch_schema_id = first_schema_id(bodies.outcomes().where(IS_RECORD))
    if batch_schema_id is None:
        return create_metadata_df(
            spark,
            [],
            "schema_id BIGINT, field_no INT, field_name STRING, batch_schema_id BIGINT, "
            "n_messages BIGINT, n_filled BIGINT",
        )
    writer_schema = bodies.schemas[batch_schema_id]
    target_schema = table_schema(
        writer_schema, reserved=bodies.outcomes().columns, text_maps=True
    )
    conformed = bodies.conform(target_schema).where(IS_RECORD).drop("body", "outcome")
    field_counts = ", ".join(
        f"struct({field_no}, {literal(name)}, count({quoted(column)}))"
        for field_no, ((name, _), column) in enumerate(
            zip(writer_schema.fields, target_schema.names), start=1
        )
    )
    return (
        Workspace(spark)
        .save(conformed, "payments")
        .groupBy("schema_id")
        .agg(
            F.expr("count(*) AS n_messages"), F.expr(f"array({field_counts}) AS fields")
        )
        .selectExpr("*", "inline(fields) AS (field_no, field_name, n_filled)")
        .selectExpr(
            "schema_id",
            "field_no",
            "field_name",
            f"{batch_schema_id}L AS batch_schema_id",
            "n_messages",
            "n_filled",
        )
    )


def _write_or_quarantine(validated: DataFrame, label: str) -> DataFrame:
    """Write ``accepted`` and quarantined rows to separate partitions, then read both back."""
    routed = validated.selectExpr(
        "*", "IF(accepted, 'accepted', 'quarantine') AS destination"
    )
    return Workspace(validated.sparkSession).save(
        routed, label, partition_by=["destination"]
    )


def _registry(spark: SparkSession, data_dir: str) -> TableRegistry:
    return TableRegistry(read_table(spark, data_dir, "writer_schemas"))


def _load_payment_bodies(spark: SparkSession, data_dir: str) -> JsonBodies:
    messages = repartition_for_decoding(read_table(spark, data_dir, "payment_log"))
    return JsonBodies(messages, _registry(spark, data_dir))
