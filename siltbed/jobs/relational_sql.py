"""DuckDB reference queries for the jobs that load a relational database."""

from siltbed.jobs.accounts_sql import (
    MERGED_CTE,
    FLAT_COLUMNS,
    MESSAGES_CTE,
    POSITIONS_CTE,
    STORED,
    same,
)

RELATIONAL_APPEND_SNAPSHOT = f"""
WITH {STORED}
SELECT {FLAT_COLUMNS} FROM account_mirror UNION ALL SELECT {FLAT_COLUMNS} FROM stored
"""

MIRROR_CATCH_UP = f"""
WITH {STORED}
SELECT {FLAT_COLUMNS} FROM account_mirror
UNION ALL
SELECT DISTINCT {FLAT_COLUMNS} FROM stored s
WHERE NOT EXISTS (FROM account_mirror m WHERE {same("s", "m")})
"""

TOPIC_TO_RELATIONAL = f"""
WITH {MESSAGES_CTE}, {POSITIONS_CTE}
SELECT {FLAT_COLUMNS} FROM messages
LEFT JOIN (FROM positions WHERE consumer_group = 'mirror') USING (topic, log_partition)
WHERE topic = 'accounts' AND NOT tombstone AND (next_offset IS NULL OR log_offset >= next_offset)
"""

INGEST_TO_BOTH_SINKS = f"""
WITH {MERGED_CTE}
SELECT group_id, partition_version,
       (SELECT count(*) FROM merged r WHERE {same("r", "v", "group_id")}) AS table_rows,
       (SELECT count(*) FROM merged_batch r WHERE {same("r", "v", "group_id")}) AS relational_rows,
       (SELECT sum(amount_payed)::DECIMAL(18,2) FROM merged_batch r
        WHERE {same("r", "v", "group_id")}) AS relational_payed
FROM merged_versions v
"""
