"""DuckDB reference query for the schema drift report."""

from siltbed.jobs.accounts_sql import APPEND_DAY

SCHEMA_DRIFT_REPORT = f"""
WITH uses AS (
    SELECT topic, appended_at, schema_id FROM payment_log WHERE schema_id IS NOT NULL
    UNION ALL
    SELECT topic, appended_at,
           (CAST('0x' || hex(frame)[3:10] AS BIGINT) + 2147483648) % 4294967296 - 2147483648
    FROM wire_log WHERE octet_length(frame) >= 5 AND hex(frame) LIKE '00%'),
daily AS (
    SELECT topic, {APPEND_DAY} AS append_day, schema_id, count(*) AS n_messages
    FROM uses GROUP BY ALL),
named AS (
    SELECT *, list_sort(list_distinct(
        [lower(name) FOR name IN json_extract_string(schema_text, '$.fields[*].name')])) AS own
    FROM writer_schemas),
compared AS (
    SELECT *, first_value(own) OVER (
        PARTITION BY subject ORDER BY schema_version DESC, schema_id DESC) AS newest
    FROM named)
SELECT topic, append_day, schema_id, schema_version, n_messages,
       n_messages / sum(n_messages) OVER (PARTITION BY topic, append_day) AS day_share,
       [name FOR name IN newest IF NOT list_contains(own, name)] AS missing_fields,
       [name FOR name IN own IF NOT list_contains(newest, name)] AS extra_fields
FROM daily LEFT JOIN compared USING (schema_id)
"""
