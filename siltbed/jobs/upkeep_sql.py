"""DuckDB reference queries for the table read and maintenance jobs."""

from siltbed.jobs.accounts_sql import (
    ACCOUNT_FIELDS,
    MERGED_CTE,
    STORED,
    same,
    build_stage_summary_sql,
)

_EARLIER_VERSIONS_CTE = f"""{STORED},
retained AS (
    SELECT *, (SELECT max(partition_version) FROM files f
               WHERE {same("f", "v", "group_id")} AND f.partition_version < v.partition_version)
              AS earlier
    FROM versions v)"""

SNAPSHOT_READ = f"""
WITH {STORED} SELECT {ACCOUNT_FIELDS}, partition_version FROM stored ORDER BY id NULLS LAST
"""

SNAPSHOT_READ_WHERE = f"""
WITH {STORED}
SELECT id, group_id, partition_version, amount_payed, personal_record.email AS email,
       [e.value FOR e IN preferences IF e.key = 'theme'][1] AS theme,
       len(friends_ids)::INT AS n_friends
FROM stored WHERE group_id = 7 AND amount_payed > 0 ORDER BY id NULLS LAST
"""

VERSION_ROLLBACK = f"""
WITH {_EARLIER_VERSIONS_CTE}
SELECT id, f.group_id, f.partition_version, account_level, last_visited, amount_payed
FROM files f JOIN retained v
  ON {same("f", "v", "group_id")} AND f.partition_version = coalesce(earlier, v.partition_version)
"""

VACUUM_OLD_VERSIONS = f"""
WITH {_EARLIER_VERSIONS_CTE},
folders AS (SELECT group_id, partition_version, count(*) AS n FROM files GROUP BY ALL)
SELECT f.group_id, f.partition_version,
       coalesce(f.partition_version IN (v.partition_version, earlier), false) AS kept,
       n AS rows_before, CASE WHEN kept THEN n ELSE 0 END AS rows_after
FROM folders f LEFT JOIN retained v ON {same("f", "v", "group_id")}
"""

COMPACT_SMALL_FILES = f"""
WITH {STORED}
SELECT v.group_id, v.partition_version AS old_version,
       v.partition_version + (count(DISTINCT file_name) > 1)::INT AS new_version,
       count(DISTINCT file_name) AS files_before, least(1, count(file_name)) AS files_after,
       count(file_name) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM versions v LEFT JOIN files f ON {same("v", "f", "group_id", "partition_version")}
GROUP BY v.group_id, v.partition_version
"""

TABLE_FORMAT_EXPORT = f"""
WITH {STORED}
SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS file_format, id, group_id, partition_version,
       match_precision_double, last_visited, amount_payed, registration_date,
       personal_record.email AS email,
       [e.value FOR e IN preferences IF e.key = 'motto'][1] AS motto
FROM stored
"""

MOVE_TABLE_STORAGE = f"""
WITH {MERGED_CTE}
SELECT stage, group_id, partition_version,
       CASE WHEN stage = 'moved' OR group_id % 2 = 0 THEN 'new'
            WHEN EXISTS (FROM versions v WHERE {same("s", "v", "group_id", "partition_version")})
            THEN 'old' ELSE 'new' END AS storage_root,
       n_rows, n_ids, total_payed
FROM ({build_stage_summary_sql("half_moved", "stored", "versions")}
    UNION ALL {build_stage_summary_sql("ingested", "merged", "merged_versions")}
    UNION ALL {build_stage_summary_sql("moved", "merged", "merged_versions")}) s
"""

REFRESH_STORED_SUMMARY = f"""
WITH {MERGED_CTE},
totals AS (
    SELECT group_id, CAST(timezone('UTC', last_visited) AS DATE) AS visit_day,
           partition_version AS source_version, count(*) AS n_rows, count(DISTINCT [id]) AS n_ids,
           sum(amount_payed)::DECIMAL(18,2) AS total_payed
    FROM merged GROUP BY ALL)
SELECT *, EXISTS (FROM merged_fresh f WHERE {same("t", "f", "group_id")}) AS refreshed FROM totals t
"""
