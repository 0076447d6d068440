"""Reports on the schema registry and on schema usage in the binary and JSON logs."""

from pyspark.sql import DataFrame, SparkSession

from siltbed.audits.schemas import compute_schema_drift, build_field_mappings
from siltbed.jobs.tables import read_table
from siltbed.records.frames import frame_schema_id


def writer_schema_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every schema's fields to column types, flagging those that cannot be stored."""
    schemas_df = read_table(spark, data_dir, "writer_schemas")
    return build_field_mappings(schemas_df, _read_schema_usage(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage of each schema version and its missing or extra fields vs. the latest."""
    return compute_schema_drift(
        read_table(spark, data_dir, "writer_schemas"),
        _read_schema_usage(spark, data_dir),
    )


def _read_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary and JSON messages that have a schema ID."""
    binary_df = read_table(spark, data_dir, "wire_log").selectExpr(
        "topic", "appended_at", f"{frame_schema_id('frame')} AS schema_id"
    )
    json_df = read_table(spark, data_dir, "payment_log").select(*binary_df.columns)
    return binary_df.union(json_df).where("schema_id IS NOT NULL")
