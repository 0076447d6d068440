"""DuckDB reference queries for the expected output of the log audits and summaries."""

from siltbed.jobs.accounts_sql import ACCOUNT_FIELDS, APPEND_DAY, MESSAGES_CTE

OFFSET_GAP_AUDIT = """
WITH logs AS (
    SELECT 'account_log' AS source_table, topic, log_partition, log_offset, appended_at
    FROM account_log
    UNION ALL SELECT 'wire_log', topic, log_partition, log_offset, appended_at FROM wire_log
    UNION ALL SELECT 'payment_log', topic, log_partition, log_offset, appended_at FROM payment_log),
compared AS (
    SELECT *, coalesce(log_offset - lag(log_offset) OVER ordered - 1, 0) AS gap,
           appended_at < lag(appended_at) OVER ordered AS stepped
    FROM logs
    WINDOW ordered AS (PARTITION BY source_table, topic, log_partition ORDER BY log_offset))
SELECT source_table, topic, log_partition, min(log_offset) AS start_offset,
       max(log_offset) + 1 AS end_offset, count(*) AS n_messages,
       count(*) FILTER (gap > 0) AS n_gaps, sum(gap)::BIGINT AS n_missing, max(gap) AS largest_gap,
       count(*) FILTER (stepped) AS n_clock_steps
FROM compared GROUP BY ALL
"""

REPLAY_OFFSETS_BY_DAY = f"""
WITH starts AS (
    SELECT replay_day, topic, log_partition,
           coalesce(min(log_offset) FILTER ({APPEND_DAY} >= replay_day), max(log_offset) + 1)
               AS initial_offset
    FROM (SELECT topic, log_partition, log_offset, appended_at,
                 unnest((SELECT list(DISTINCT {APPEND_DAY}) FROM account_log)) AS replay_day
          FROM account_log)
    GROUP BY ALL)
SELECT *, (SELECT count(*) FROM account_log m
           WHERE m.topic = s.topic AND m.log_partition = s.log_partition
             AND log_offset >= initial_offset) AS n_to_replay
FROM starts s
"""

KEY_ORDER_AUDIT = """
WITH ranked AS (
    SELECT msg_key, topic, log_partition,
           row_number() OVER (own ORDER BY log_partition, log_offset) AS by_position,
           row_number() OVER (own ORDER BY appended_at, log_partition, log_offset) AS by_time
    FROM account_log WHERE msg_key IS NOT NULL
    WINDOW own AS (PARTITION BY msg_key, topic))
SELECT msg_key, topic, min(log_partition) AS lowest_partition,
       max(log_partition) AS highest_partition, count(*) AS n_messages,
       arg_min(by_time, by_position) <> 1 AS first_differs,
       arg_max(by_time, by_position) <> count(*) AS last_differs
FROM ranked GROUP BY msg_key, topic HAVING count(DISTINCT log_partition) > 1
"""

LATEST_MESSAGE_PER_KEY = f"""
WITH {MESSAGES_CTE}
SELECT topic, log_partition, msg_key, log_offset, id, group_id, last_visited, amount_payed,
       count(*) OVER own - 1 AS n_superseded
FROM messages WHERE msg_key IS NOT NULL
WINDOW own AS (PARTITION BY topic, log_partition, msg_key)
QUALIFY log_offset = max(log_offset) OVER own AND NOT tombstone
"""

DEDUP_BATCH_BY_ID = f"""
WITH {MESSAGES_CTE}
SELECT topic, id, log_partition, log_offset, group_id, last_visited, amount_payed,
       count(*) OVER own AS n_copies, count(DISTINCT [group_id]) OVER own AS n_groups
FROM messages WHERE NOT tombstone
WINDOW own AS (PARTITION BY topic, id)
QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY log_partition, log_offset) = 1
"""

RESEND_REPORT = f"""
WITH sends AS (
    SELECT topic, id, group_id, appended_at, log_partition, log_offset,
           struct_pack({ACCOUNT_FIELDS}) AS record
    FROM (SELECT * REPLACE (list_sort(map_entries(preferences)) AS preferences) FROM account_log)
    WHERE NOT tombstone AND id IS NOT NULL),
judged AS (
    SELECT topic, {APPEND_DAY} AS append_day,
           CASE WHEN row_number() OVER sent = 1 THEN 'first'
                WHEN group_id IS DISTINCT FROM lag(group_id) OVER sent THEN 'moved'
                WHEN record IS NOT DISTINCT FROM lag(record) OVER sent THEN 'identical'
                ELSE 'changed' END AS kind
    FROM sends
    WINDOW sent AS (PARTITION BY topic, id ORDER BY appended_at, log_partition, log_offset))
SELECT topic, append_day, count(*) FILTER (kind = 'first') AS n_first,
       count(*) FILTER (kind = 'moved') AS n_moved,
       count(*) FILTER (kind = 'identical') AS n_identical,
       count(*) FILTER (kind = 'changed') AS n_changed
FROM judged GROUP BY ALL
"""

REWRITE_COST_BY_DAY = f"""
WITH firsts AS (
    SELECT group_id, id, min({APPEND_DAY}) AS append_day FROM account_log WHERE NOT tombstone
    GROUP BY ALL),
days AS (SELECT group_id, append_day, count(*) AS n_fresh FROM firsts GROUP BY ALL)
SELECT group_id, append_day, (row_number() OVER so_far)::INT AS partition_version, n_fresh,
       (sum(n_fresh) OVER so_far)::BIGINT AS rows_written, rows_written / n_fresh AS amplification
FROM days WINDOW so_far AS (PARTITION BY group_id ORDER BY append_day)
"""
