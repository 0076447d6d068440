"""DuckDB reference queries for the expected output of the planning jobs."""

from siltbed.jobs.accounts_sql import FLAT_COLUMNS, MESSAGES_CTE, POSITIONS_CTE

_VERDICTS_CTE = """
verdicts AS (
    SELECT *, CASE
        WHEN partitions_count = 0 THEN 'zero_partitions'
        WHEN len(identity_columns) = 0 OR len(identity_columns) > (
            SELECT count(*) FROM unnest(identity_columns) i(name) WHERE name IN (
                'topic', 'log_partition', 'log_offset', 'appended_at', 'msg_key', 'tombstone', 'id',
                'has_account', 'group_id', 'match_precision_float', 'match_precision_double',
                'account_level', 'last_visited', 'amount_payed', 'registration_date', 'fingertips',
                'country_code')) THEN 'bad_identity'
        WHEN offset_mode NOT IN ('earliest', 'latest') THEN 'bad_mode'
        WHEN max_messages < 1 THEN 'bad_cap'
        WHEN topic NOT IN (SELECT topic FROM broker_partitions) THEN 'no_such_topic'
        WHEN len(initial_offsets) > (
            SELECT count(DISTINCT b.log_partition)
            FROM unnest(initial_offsets) i(entry)
            JOIN broker_partitions b ON b.log_partition = entry.log_partition
            WHERE b.topic = s.topic AND entry.log_offset IS NOT NULL) THEN 'bad_initial_offsets'
        ELSE 'ok' END AS verdict
    FROM topic_specs s)"""

# Defines the CTEs `verdicts` (validated topic specs) and `plan` (valid topics' next offset ranges).
PLAN_CTE = f"""{_VERDICTS_CTE}, {POSITIONS_CTE},
extents AS (
    SELECT topic, log_partition, coalesce(min(log_offset), 0) AS low,
           coalesce(max(log_offset) + 1, 0) AS high
    FROM broker_partitions LEFT JOIN account_log USING (topic, log_partition) GROUP BY ALL),
initial AS (SELECT topic, unnest(initial_offsets, recursive := true) FROM topic_specs),
plan AS (
    SELECT topic, log_partition,
           CASE WHEN log_offset IS NOT NULL THEN 'initial'
                WHEN next_offset IS NOT NULL THEN 'commit' ELSE 'reset' END AS origin,
           least(high, greatest(low, coalesce(log_offset, next_offset,
               CASE offset_mode WHEN 'earliest' THEN low ELSE high END))) AS from_offset,
           least(high, from_offset + max_messages) AS until_offset,
           until_offset < high AS capped
    FROM extents JOIN verdicts USING (topic)
    LEFT JOIN positions USING (consumer_group, topic, log_partition)
    LEFT JOIN initial USING (topic, log_partition)
    WHERE verdict = 'ok')"""

IN_RANGE = """m.topic = p.topic AND m.log_partition = p.log_partition
    AND m.log_offset >= p.from_offset AND m.log_offset < p.until_offset"""

_LOADER_START_OFFSETS_CTE = f"""{POSITIONS_CTE},
starts AS (
    SELECT topic, log_partition, greatest(min(log_offset), max(next_offset)) AS low,
           max(log_offset) + 1 AS high,
           max(log_offset) FILTER (appended_at < TIMESTAMPTZ '2025-03-22 00:00:00+00') + 1 AS early
    FROM account_log
    LEFT JOIN (FROM positions WHERE consumer_group = 'loader') USING (topic, log_partition)
    GROUP BY ALL)"""

TOPIC_SPEC_VALIDATION = f"""
WITH {_VERDICTS_CTE}
SELECT topic, verdict,
       (SELECT count(DISTINCT log_partition) FROM broker_partitions b WHERE b.topic = v.topic)
           AS n_partitions,
       (SELECT count(*) FROM account_log m WHERE m.topic = v.topic) AS n_messages
FROM verdicts v
"""

OFFSET_RANGE_PLAN = f"""
WITH {PLAN_CTE}
SELECT *, until_offset - from_offset AS span,
       (SELECT count(*) FROM account_log m WHERE {IN_RANGE}) AS n_messages
FROM plan p
"""

READ_TOPIC_BATCH = f"""
WITH {PLAN_CTE}, {MESSAGES_CTE}
SELECT m.topic, m.log_partition, log_offset, {FLAT_COLUMNS}
FROM messages m JOIN plan p ON {IN_RANGE} WHERE NOT tombstone
"""

CAPPED_RUN_SCHEDULE = f"""
WITH {_LOADER_START_OFFSETS_CTE},
runs AS (
    SELECT topic, log_partition, low, high, (log_offset - low) // 100 + 1 AS run_no, count(*) AS n
    FROM account_log JOIN starts USING (topic, log_partition) WHERE log_offset >= low GROUP BY ALL)
SELECT topic, log_partition, run_no, low + 100 * (run_no - 1) AS from_offset,
       least(low + 100 * run_no, high) AS until_offset, n AS n_messages
FROM runs
"""

COMMIT_AND_REPLAN = f"""
WITH {_LOADER_START_OFFSETS_CTE},
plans (round_no, topic, log_partition, from_offset, until_offset) AS (
    SELECT 1, topic, log_partition, low, greatest(low, early) FROM starts
    UNION ALL SELECT 2, topic, log_partition, greatest(low, early), greatest(low, high) FROM starts
    UNION ALL SELECT 3, topic, log_partition, greatest(low, high), greatest(low, high) FROM starts)
SELECT *, (SELECT count(*) FROM account_log m WHERE {IN_RANGE}) AS n_messages FROM plans p
"""
