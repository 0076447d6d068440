"""DuckDB reference queries for the consumer audit jobs."""

from siltbed.jobs.accounts_sql import POSITIONS_CTE

_COMMIT_MOVES_CTE = """
moves AS (
    SELECT *, lag(next_offset) OVER (
        PARTITION BY consumer_group, topic, log_partition ORDER BY commit_id) AS previous_offset
    FROM offset_commits)"""

CONSUMER_LAG = f"""
WITH {POSITIONS_CTE},
lags AS (
    SELECT consumer_group, topic, log_partition, next_offset,
           coalesce(min(log_offset), 0) AS low, coalesce(max(log_offset) + 1, 0) AS high,
           count(log_offset) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS n_pending,
           min(appended_at) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS oldest
    FROM (SELECT DISTINCT consumer_group, topic FROM offset_commits)
    JOIN (SELECT DISTINCT * FROM broker_partitions) USING (topic)
    LEFT JOIN positions USING (consumer_group, topic, log_partition)
    LEFT JOIN account_log USING (topic, log_partition)
    GROUP BY ALL)
SELECT consumer_group, topic, log_partition, next_offset AS committed,
       greatest(0, high - greatest(low, next_offset)) AS offset_lag,
       n_pending, oldest AS oldest_pending_at,
       CASE WHEN next_offset IS NULL THEN 'uncommitted' WHEN next_offset < low THEN 'before_start'
            WHEN next_offset > high THEN 'past_end' WHEN next_offset = high THEN 'caught_up'
            ELSE 'behind' END AS lag_state
FROM lags
"""

COMMIT_HISTORY_AUDIT = f"""
WITH {_COMMIT_MOVES_CTE}
SELECT commit_id, previous_offset, next_offset,
       CASE sign(next_offset - previous_offset)
            WHEN 1 THEN 'advance' WHEN 0 THEN 'stall' WHEN -1 THEN 'rewind'
            ELSE 'first' END AS movement,
       count(log_offset) AS n_messages, count(DISTINCT id) FILTER (NOT tombstone) AS n_ids,
       min(appended_at) AS oldest_at
FROM moves c LEFT JOIN account_log m
  ON m.topic = c.topic AND m.log_partition = c.log_partition
 AND log_offset >= least(previous_offset, next_offset)
 AND log_offset < greatest(previous_offset, next_offset)
GROUP BY commit_id, previous_offset, next_offset
"""

MESSAGE_DELIVERY_AUDIT = f"""
WITH {_COMMIT_MOVES_CTE}, {POSITIONS_CTE},
covered AS (
    SELECT m.topic, m.log_partition, log_offset,
           count(commit_id) AS n_deliveries, min(commit_id) AS first_commit_id
    FROM account_log m LEFT JOIN moves c
      ON consumer_group = 'loader' AND m.topic = c.topic AND m.log_partition = c.log_partition
     AND log_offset >= previous_offset AND log_offset < next_offset
    GROUP BY ALL)
SELECT covered.*,
       CASE WHEN next_offset IS NULL OR log_offset >= next_offset THEN 'pending'
            WHEN n_deliveries = 0 THEN 'skipped' WHEN n_deliveries = 1 THEN 'once'
            ELSE 'repeated' END AS delivery
FROM covered LEFT JOIN (FROM positions WHERE consumer_group = 'loader') USING (topic, log_partition)
"""
