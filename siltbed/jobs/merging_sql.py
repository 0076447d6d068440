"""DuckDB reference queries for the expected output of the merge jobs and reports."""

from siltbed.jobs.accounts_sql import (
    ACCOUNT_FIELDS,
    MERGED_CTE,
    SUMMARY_COLUMNS,
    PENDING_CTE,
    STORED,
    same,
)

MERGE_DRY_RUN = f"""
WITH {MERGED_CTE},
counted AS (
    SELECT n.group_id, o.partition_version AS old_version, n.partition_version AS new_version,
           (SELECT count(*) FROM stored r WHERE {same("r", "n", "group_id")}) AS n_current,
           (SELECT count(*) FROM merged_batch r WHERE {same("r", "n", "group_id")}) AS n_batch,
           (SELECT count(*) FROM merged_fresh r WHERE {same("r", "n", "group_id")}) AS n_fresh
    FROM merged_versions n LEFT JOIN versions o ON {same("n", "o", "group_id")})
SELECT group_id,
       CASE WHEN old_version IS NULL THEN 'create' WHEN n_fresh > 0 THEN 'rewrite'
            WHEN n_batch > 0 THEN 'skip' ELSE 'absent' END AS merge_action,
       old_version, new_version, n_current, n_batch, n_fresh,
       CASE WHEN merge_action IN ('create', 'rewrite') THEN n_current + n_fresh ELSE 0 END
           AS rows_to_write
FROM counted
"""

MERGE_MESSAGE_OUTCOMES = f"""
WITH {PENDING_CTE}
SELECT log_partition, log_offset, id, group_id,
       CASE WHEN tombstone THEN 'tombstone'
            WHEN row_number() OVER (
                PARTITION BY id, tombstone ORDER BY log_partition, log_offset) > 1 THEN 'repeat'
            WHEN EXISTS (FROM stored s WHERE {same("p", "s")}) THEN 'stored'
            ELSE 'inserted' END AS outcome
FROM pending p
"""

_UNMATCHED_FIELDS = ", ".join(
    f"CASE WHEN NOT bool_or({same('p', 's', name)}) THEN '{name}' END"
    for name in sorted(map(str.strip, ACCOUNT_FIELDS.split(",")))
)

MERGE_IGNORED_CHANGES = f"""
WITH {PENDING_CTE},
compared AS (
    SELECT log_partition, log_offset, p.id, p.group_id, [{_UNMATCHED_FIELDS}] AS names
    FROM pending p JOIN stored s ON {same("p", "s")} WHERE NOT tombstone GROUP BY ALL)
SELECT * EXCLUDE (names), [name FOR name IN names IF name IS NOT NULL] AS changed_fields
FROM compared WHERE list_count(names) > 0
"""

MERGE_UPSERT_LATEST = f"""
WITH {PENDING_CTE},
winners AS (
    SELECT {ACCOUNT_FIELDS} FROM pending WHERE NOT tombstone
    QUALIFY row_number() OVER (PARTITION BY group_id, id
                               ORDER BY appended_at DESC, log_partition DESC, log_offset DESC) = 1),
old_rows AS (SELECT {ACCOUNT_FIELDS} FROM stored),
new_rows AS (
    FROM old_rows s WHERE NOT EXISTS (FROM winners w WHERE {same("s", "w")})
    UNION ALL FROM winners),
changed AS (
    SELECT group_id, 1 FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION SELECT group_id, 1 FROM (FROM new_rows EXCEPT ALL FROM old_rows)),
new_versions AS (
    SELECT group_id AS versioned, sum(partition_version)::INT AS partition_version
    FROM (FROM versions UNION ALL FROM changed) GROUP BY ALL)
SELECT {SUMMARY_COLUMNS} FROM new_rows JOIN new_versions ON group_id IS NOT DISTINCT FROM versioned
"""

MERGE_TOMBSTONE_DELETES = f"""
WITH {STORED},
deleted AS (
    SELECT msg_key FROM account_log WHERE topic = 'accounts'
    QUALIFY tombstone AND row_number() OVER (
        PARTITION BY msg_key ORDER BY appended_at DESC, log_partition DESC, log_offset DESC) = 1),
marked AS (SELECT *, EXISTS (FROM deleted WHERE msg_key = id::VARCHAR) AS doomed FROM stored)
SELECT id, group_id,
       partition_version + (bool_or(doomed) OVER (PARTITION BY group_id))::INT AS partition_version,
       account_level, last_visited, amount_payed
FROM marked QUALIFY NOT doomed
"""

REPARTITION_BY_TEXT_KEYS = f"""
WITH {PENDING_CTE},
batches AS (
    SELECT 1 AS batch, id, country_code, preferences FROM stored
    UNION ALL SELECT 2, id, country_code, preferences FROM pending WHERE NOT tombstone),
keyed AS (
    SELECT batch, id, nullif(country_code, '') AS country_code,
           nullif([e.value FOR e IN preferences IF e.key = 'segment'][1], '') AS segment
    FROM batches),
kept AS (
    FROM keyed QUALIFY row_number() OVER (
        PARTITION BY batch, id ORDER BY country_code NULLS FIRST, segment NULLS FIRST) = 1),
added AS (SELECT country_code, segment, id, min(batch) AS batch FROM kept GROUP BY ALL)
SELECT country_code, segment, count(DISTINCT batch)::INT AS partition_version, count(*) AS n_rows,
       min(id) AS min_id, max(id) AS max_id
FROM added GROUP BY ALL
"""

MERGE_ANY_FRAME = """
WITH lines AS (SELECT * REPLACE (nullif(l_returnflag, '') AS l_returnflag) FROM lineitem),
batches AS (
    SELECT 1 AS batch, * FROM lines WHERE l_shipdate < '1998-07-01'
    UNION ALL SELECT 2, * FROM lines WHERE l_shipdate >= '1997-01-01' OR l_shipdate IS NULL),
kept AS (
    SELECT *, year(l_shipdate)::INT AS ship_year FROM batches
    QUALIFY row_number() OVER (
        PARTITION BY batch, l_orderkey, l_linenumber
        ORDER BY l_shipdate NULLS FIRST, l_returnflag NULLS FIRST, l_extendedprice NULLS FIRST
    ) = 1),
added AS (
    FROM kept QUALIFY row_number() OVER (
        PARTITION BY ship_year, l_returnflag, l_orderkey, l_linenumber ORDER BY batch) = 1)
SELECT ship_year, l_returnflag, l_orderkey, l_linenumber,
       count(DISTINCT batch) OVER (PARTITION BY ship_year, l_returnflag)::INT AS partition_version,
       l_shipdate, l_extendedprice
FROM added
"""
