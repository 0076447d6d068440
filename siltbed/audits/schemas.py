"""Schema registry audits: field mappings, version usage and schema drift.

``schemas`` has the columns ``schema_id``, ``subject``, ``schema_version`` and ``schema_text``.
``messages`` are matched by schema id; their payloads are not decoded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltbed.functions.times import utc_day
from siltbed.records.describe import describe_fields


def build_field_mappings(schemas: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the column mapping for each schema field, with the number of messages affected.

    ``column_type`` is null for unsupported types, and ``name_clash`` flags names that collide
    under case-insensitive matching.
    """
    return (
        schemas.select("schema_id", F.inline(describe_fields("schema_text")))
        .join(messages.groupBy("schema_id").count(), "schema_id", "left")
        .selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS n_messages")
    )


def compute_schema_drift(schemas: DataFrame, messages: DataFrame) -> DataFrame:
    """Report each version's share per topic and day, and its drift from the subject's latest."""
    field_names_expr = (
        "from_json(schema_text, 'fields ARRAY<STRUCT<name: STRING>>').fields.name"
    )
    schema_fields = schemas.selectExpr(
        "*", f"transform({field_names_expr}, name -> lower(name)) AS names"
    )
    latest_fields = schema_fields.groupBy("subject").agg(
        F.expr("max_by(names, struct(schema_version, schema_id)) AS newest_names")
    )
    day_total = F.sum("n_messages").over(Window.partitionBy("topic", "append_day"))
    return (
        messages.groupBy(
            "topic", F.expr(f"{utc_day('appended_at')} AS append_day"), "schema_id"
        )
        .agg(F.count("*").alias("n_messages"))
        .withColumn("day_total", day_total)
        .join(schema_fields.join(latest_fields, "subject"), "schema_id", "left")
        .selectExpr(
            "topic",
            "append_day",
            "schema_id",
            "schema_version",
            "n_messages",
            "n_messages / day_total AS day_share",
            "sort_array(array_except(newest_names, names)) AS missing_fields",
            "sort_array(array_except(names, newest_names)) AS extra_fields",
        )
    )
