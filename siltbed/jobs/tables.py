"""Schemas and a reader for the data directory's tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from siltbed.sources.offsets import COMMIT_SCHEMA

_MESSAGE_COLUMNS = (
    "topic STRING, log_partition INT, log_offset BIGINT, appended_at TIMESTAMP"
)

ACCOUNT_COLUMNS = """
    id BIGINT, has_account BOOLEAN, match_precision_float FLOAT, match_precision_double DOUBLE,
    account_level INT, last_visited TIMESTAMP, amount_payed DECIMAL(8,2), registration_date DATE,
    fingertips BINARY, friends_ids ARRAY<BIGINT>, preferences MAP<STRING, STRING>,
    personal_record STRUCT<name: STRING, surname: STRING, email: STRING>, country_code STRING,
    group_id BIGINT"""

TABLE_SCHEMAS = {
    "account_log": f"""{_MESSAGE_COLUMNS}, msg_key STRING, tombstone BOOLEAN,
        id BIGINT, has_account BOOLEAN, group_id BIGINT, match_precision_float FLOAT,
        match_precision_double DOUBLE, account_level INT, last_visited BIGINT, amount_payed BINARY,
        registration_date INT, fingertips BINARY, friends_ids ARRAY<BIGINT>,
        preferences MAP<STRING, STRING>,
        personal_record STRUCT<name: STRING, surname: STRING, email: STRING>,
        country_code STRING""",
    "wire_log": f"{_MESSAGE_COLUMNS}, msg_key STRING, frame BINARY",
    "payment_log": f"{_MESSAGE_COLUMNS}, schema_id BIGINT, body STRING",
    "writer_schemas": "schema_id BIGINT, subject STRING, schema_version INT, schema_text STRING",
    "broker_partitions": "topic STRING, log_partition INT",
    "topic_specs": """topic STRING, consumer_group STRING, offset_mode STRING,
        partitions_count INT, identity_columns ARRAY<STRING>, max_messages INT,
        initial_offsets ARRAY<STRUCT<log_partition: INT, log_offset: BIGINT>>""",
    "offset_commits": COMMIT_SCHEMA,
    "account_catalog": "group_id BIGINT, partition_version INT, registered_at TIMESTAMP",
    "account_files": f"{ACCOUNT_COLUMNS}, partition_version INT, file_name STRING",
    "account_mirror": """id BIGINT, group_id BIGINT, has_account BOOLEAN, account_level INT,
        last_visited TIMESTAMP, amount_payed DECIMAL(8,2), registration_date DATE,
        country_code STRING""",
    "catalog_listing": "table_name STRING, partition_path STRING, registered_at TIMESTAMP",
    "app_polls": """app_id BIGINT, poll_no BIGINT, polled_at TIMESTAMP, app_name STRING,
        app_namespace STRING, poll_error STRING,
        status STRUCT<
            application_state: STRUCT<state: STRING, error_message: STRING>,
            submission_attempts: INT, last_submission_attempt_time: STRING,
            termination_time: STRING, spark_application_id: STRING, execution_attempts: INT,
            driver_info: STRUCT<pod_name: STRING, web_ui_port: INT, web_ui_service_name: STRING>
        >""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema, if any, to skip inference."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")
