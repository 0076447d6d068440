"""DuckDB reference queries for the final stored output of the streaming jobs."""

from siltbed.jobs.accounts_sql import MESSAGES_CTE
from siltbed.jobs.status_sql import POLL_WINDOW, POLLS_CTE, STATUS_CHANGED

STREAM_UPSERT_LATEST = f"""
WITH {MESSAGES_CTE}
SELECT topic, msg_key, log_partition, log_offset, id, group_id, last_visited, amount_payed
FROM messages WHERE msg_key IS NOT NULL
QUALIFY NOT tombstone AND row_number() OVER (
    PARTITION BY topic, msg_key ORDER BY appended_at DESC, log_partition DESC, log_offset DESC) = 1
"""

STREAM_RETRY_BURSTS = """
WITH flagged AS (
    SELECT topic, id, appended_at,
           epoch_us(appended_at) - epoch_us(lag(appended_at) OVER sent) > 3600000000 AS opens
    FROM account_log WHERE NOT tombstone AND id IS NOT NULL
    WINDOW sent AS (PARTITION BY topic, id ORDER BY appended_at)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY topic, id ORDER BY appended_at) AS burst
    FROM flagged)
SELECT topic, id, min(appended_at) AS first_at, max(appended_at) AS last_at, count(*) AS n_messages
FROM numbered GROUP BY topic, id, burst
"""

STREAM_RELATIONAL_APPEND = f"""
WITH {MESSAGES_CTE}
SELECT topic, log_partition, log_offset, id, group_id, last_visited, amount_payed
FROM messages WHERE NOT tombstone
"""

STREAM_TOPIC_THROUGHPUT = """
SELECT topic, timezone('UTC', date_trunc('hour', timezone('UTC', appended_at))) AS hour_start,
       count(*) AS n_messages, count(*) FILTER (tombstone) AS n_tombstones,
       count(*) FILTER (
           NOT tombstone AND epoch_us(appended_at) - last_visited::HUGEINT * 1000 > 3600000000)
           AS n_late,
       count(DISTINCT [group_id]) FILTER (NOT tombstone) AS n_groups
FROM account_log GROUP BY ALL
"""

STREAM_STATUS_CHANGES = f"""
WITH {POLLS_CTE}
SELECT app_id, poll_no, polled_at, state, status.submission_attempts AS submission_attempts
FROM answered {POLL_WINDOW} QUALIFY {STATUS_CHANGED}
"""

STREAM_UNTIL_RUNNING = f"""
WITH {POLLS_CTE}
SELECT app_id, poll_no, polled_at, state
FROM answered {POLL_WINDOW} QUALIFY count(*) FILTER (state = 'RUNNING') OVER ordered = 0
"""
