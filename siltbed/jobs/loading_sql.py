"""DuckDB reference queries for the expected output of the ingestion jobs."""

from siltbed.jobs.accounts_sql import (
    ACCOUNT_FIELDS,
    MERGED_CTE,
    SUMMARY_COLUMNS,
    FLAT_COLUMNS,
    MESSAGES_CTE,
    PENDING_CTE,
    build_merge_cte,
    same,
)
from siltbed.jobs.planning_sql import IN_RANGE, PLAN_CTE

INGEST_TOPIC_ONCE = (
    f"WITH {MERGED_CTE} SELECT {ACCOUNT_FIELDS}, partition_version FROM merged"
)

INGEST_CAPPED_RUN = f"""
WITH {PENDING_CTE},
starts AS (
    SELECT log_partition, greatest(min(log_offset), max(next_offset)) AS low
    FROM followed GROUP BY ALL),
capped AS (
    SELECT pending.* FROM pending JOIN starts USING (log_partition) WHERE log_offset - low < 100),
{build_merge_cte("merged", "FROM capped")}
SELECT v.group_id, v.partition_version, count(r.partition_version) AS n_rows,
       sum(r.amount_payed)::DECIMAL(18,2) AS total_payed
FROM merged_versions v LEFT JOIN merged r ON {same("v", "r", "group_id")}
GROUP BY v.group_id, v.partition_version
"""

INGEST_FIRST_LOAD = f"""
WITH {MESSAGES_CTE}
SELECT {FLAT_COLUMNS}, 1 AS partition_version FROM messages WHERE NOT tombstone
QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic, log_partition, log_offset) = 1
"""

INGEST_CONFIGURED_TOPICS = f"""
WITH {PLAN_CTE},
batch AS (SELECT m.*, to_json(m) AS fields FROM account_log m JOIN plan p ON {IN_RANGE}),
kept AS (
    FROM batch JOIN topic_specs USING (topic) WHERE NOT tombstone
    QUALIFY row_number() OVER (
        PARTITION BY topic, [json_extract_string(fields, name) FOR name IN identity_columns]
        ORDER BY log_partition, log_offset) = 1),
runs AS (
    SELECT topic,
           (SELECT count(*) FROM batch WHERE topic = v.topic) AS n_read,
           (SELECT count(*) FROM kept WHERE topic = v.topic) AS n_stored,
           (SELECT count(DISTINCT [group_id]) FROM kept WHERE topic = v.topic) AS n_groups,
           (SELECT count(*) FROM account_log JOIN plan USING (topic, log_partition)
            WHERE topic = v.topic AND log_offset >= until_offset) AS n_left
    FROM verdicts v WHERE verdict = 'ok')
SELECT topic, verdict, n_read, n_stored, n_groups, n_left FROM verdicts LEFT JOIN runs USING (topic)
"""

INGEST_DRAIN_BACKLOG = f"""
WITH {PENDING_CTE},
backlog AS (
    SELECT log_partition, greatest(min(log_offset), max(next_offset)) AS low,
           max(log_offset) + 1 AS high
    FROM followed GROUP BY ALL),
cut AS (
    SELECT pending.*,
           (log_offset - low) // (SELECT greatest(1, (max(high - low) + 3) // 4) FROM backlog) AS k
    FROM pending JOIN backlog USING (log_partition)),
{build_merge_cte("run0", "FROM cut WHERE k = 0")},
{build_merge_cte("run1", "FROM cut WHERE k = 1", "run0", "run0_versions")},
{build_merge_cte("run2", "FROM cut WHERE k = 2", "run1", "run1_versions")},
{build_merge_cte("run3", "FROM cut WHERE k = 3", "run2", "run2_versions")}
SELECT {SUMMARY_COLUMNS} FROM run3
"""

INGEST_BACKFILL = f"""
WITH {PENDING_CTE}, {build_merge_cte("merged", "FROM followed")}
SELECT n.group_id, o.partition_version AS old_version, n.partition_version AS new_version,
       (SELECT count(*) FROM stored r WHERE {same("r", "n", "group_id")}) AS rows_before,
       (SELECT count(*) FROM merged r WHERE {same("r", "n", "group_id")}) AS rows_after,
       (SELECT count(*) FROM merged_fresh r
        WHERE {same("r", "n", "group_id")} AND log_offset < next_offset) AS n_restored
FROM merged_versions n LEFT JOIN versions o ON {same("n", "o", "group_id")}
"""

INGEST_SCHEDULED_RUNS = f"""
WITH {MESSAGES_CTE},
kept AS (
    SELECT *, date_trunc('week', timezone('UTC', appended_at)) AS week,
           CAST(timezone('UTC', last_visited) AS DATE) AS visit_day
    FROM messages WHERE NOT tombstone
    QUALIFY row_number() OVER (
        PARTITION BY week, id ORDER BY topic, log_partition, log_offset) = 1),
added AS (FROM kept QUALIFY row_number() OVER (PARTITION BY visit_day, id ORDER BY week) = 1)
SELECT visit_day, id, count(DISTINCT week) OVER (PARTITION BY visit_day)::INT AS partition_version,
       group_id, last_visited, amount_payed
FROM added
"""
