"""DuckDB reference queries for the account table audits."""

from siltbed.jobs.accounts_sql import (
    ACCOUNT_FIELDS,
    FLAT_COLUMNS,
    PENDING_CTE,
    STORED,
    same,
)


def _percent_decode(expr: str) -> str:
    return f"""coalesce(array_to_string([
        CASE WHEN length(token) = 3 THEN chr(CAST('0x' || token[2:] AS INT)) ELSE token END
        FOR token IN regexp_extract_all({expr}, '(?s)%[0-9A-Fa-f]{{2}}|.')], ''), '')"""


CATALOG_LISTING_PARSE = f"""
WITH parts AS (
    SELECT table_name, regexp_extract(partition_path,
        '^([^/=]+=[^/]*(?:/[^/=]+=[^/]*)*)/partition_version=([0-9]{{1,9}})$',
        ['head', 'number']) AS part
    FROM catalog_listing),
keys AS (
    SELECT table_name, part.head AS key_path, max(part.number::INT) AS current_version,
           count(*) AS n_registered
    FROM parts WHERE part.number <> '' GROUP BY ALL)
SELECT table_name, key_path,
       [{_percent_decode("split_part(step, '=', 1)")} FOR step IN split(key_path, '/')] AS key_names,
       [CASE WHEN spelled <> '__HIVE_DEFAULT_PARTITION__' THEN {_percent_decode("spelled")} END
        FOR spelled IN [step[strpos(step, '=') + 1:] FOR step IN split(key_path, '/')]]
           AS key_values,
       current_version, n_registered
FROM keys
"""

VERSION_FOLDER_AUDIT = f"""
WITH {STORED},
folders AS (
    SELECT group_id, partition_version FROM files
    UNION SELECT group_id, partition_version FROM account_catalog)
SELECT d.group_id, d.partition_version,
       CASE WHEN d.partition_version = v.partition_version THEN 'current'
            WHEN v.partition_version IS NULL OR d.partition_version > v.partition_version
            THEN 'stray'
            WHEN c.registered_at IS NOT NULL THEN 'shadowed' ELSE 'superseded' END AS folder_state,
       count(file_name) AS n_rows, count(DISTINCT [id]) FILTER (file_name IS NOT NULL) AS n_ids,
       count(DISTINCT file_name) AS n_files
FROM folders d
LEFT JOIN versions v ON {same("d", "v", "group_id")}
LEFT JOIN account_catalog c ON {same("d", "c", "group_id", "partition_version")}
LEFT JOIN files f ON {same("d", "f", "group_id", "partition_version")}
GROUP BY ALL
"""

VERSION_CHANGE_FEED = f"""
WITH {STORED},
taken AS (
    SELECT f.group_id, f.partition_version FROM files f JOIN versions v
      ON {same("f", "v", "group_id")} AND f.partition_version < v.partition_version
    UNION FROM versions),
steps AS (
    SELECT group_id, partition_version AS to_version,
           lag(partition_version) OVER (PARTITION BY group_id ORDER BY partition_version)
               AS from_version
    FROM taken QUALIFY from_version IS NOT NULL),
contents AS (
    SELECT group_id, partition_version, id,
           list_sort(list(DISTINCT struct_pack({ACCOUNT_FIELDS}))) AS records
    FROM files GROUP BY ALL),
sides AS (
    SELECT s.group_id, to_version, id, from_version,
           first(records) FILTER (partition_version = from_version) AS earlier,
           first(records) FILTER (partition_version = to_version) AS later
    FROM steps s JOIN contents c
      ON {same("s", "c", "group_id")} AND partition_version IN (from_version, to_version)
    GROUP BY ALL)
SELECT group_id, to_version, id, from_version,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM sides WHERE earlier IS DISTINCT FROM later
"""

PARTITION_STATISTICS = f"""
WITH {STORED}
SELECT v.group_id, v.partition_version, count(s.partition_version) AS n_rows,
       count(s.partition_version) - count(id) AS n_null_ids,
       count(s.partition_version) / (SELECT nullif(count(*), 0) FROM stored) AS row_share,
       min(id) AS min_id, max(id) AS max_id, min(last_visited) AS first_visit,
       max(last_visited) AS last_visit, sum(amount_payed)::DECIMAL(18,2) AS total_payed
FROM versions v LEFT JOIN stored s ON {same("v", "s", "group_id")}
GROUP BY v.group_id, v.partition_version
"""

IDS_IN_SEVERAL_GROUPS = f"""
WITH {STORED}
SELECT id, list_sort(list(DISTINCT group_id), 'ASC', 'NULLS FIRST') AS group_ids, count(*) AS n_rows
FROM stored WHERE id IS NOT NULL GROUP BY id HAVING len(group_ids) > 1
"""

RECONCILE_LOG_WITH_TABLE = f"""
WITH {PENDING_CTE}
SELECT group_id, id,
       CASE WHEN EXISTS (FROM stored s WHERE {same("m", "s", "id")}) THEN 'other_group'
            WHEN EXISTS (FROM files f WHERE {same("m", "f")}) THEN 'other_version'
            ELSE 'lost' END AS finding,
       count(*) OVER (PARTITION BY group_id, id) AS n_messages, log_partition, log_offset
FROM followed m
WHERE log_offset < next_offset AND NOT tombstone
  AND NOT EXISTS (FROM stored s WHERE {same("m", "s")})
QUALIFY row_number() OVER (PARTITION BY group_id, id ORDER BY log_partition, log_offset) = 1
"""

_ROWS_PER_RECORD = f"""
SELECT group_id, id, count(*) AS n, list_sort(list(DISTINCT struct_pack({FLAT_COLUMNS}))) AS records
"""

RECONCILE_TABLE_WITH_MIRROR = f"""
WITH {STORED},
t AS ({_ROWS_PER_RECORD} FROM stored GROUP BY ALL),
m AS ({_ROWS_PER_RECORD} FROM account_mirror GROUP BY ALL)
SELECT coalesce(t.group_id, m.group_id) AS group_id, coalesce(t.id, m.id) AS id,
       coalesce(t.n, 0) AS n_table, coalesce(m.n, 0) AS n_mirror,
       CASE WHEN m.n IS NULL THEN 'table_only' WHEN t.n IS NULL THEN 'mirror_only'
            WHEN t.records IS NOT DISTINCT FROM m.records THEN 'equal' ELSE 'differs' END AS verdict
FROM t FULL JOIN m ON {same("t", "m")}
"""
