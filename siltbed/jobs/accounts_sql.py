"""DuckDB common table expressions shared by the account jobs' reference queries."""

ACCOUNT_FIELDS = """id, has_account, match_precision_float, match_precision_double, account_level,
    last_visited, amount_payed, registration_date, fingertips, friends_ids, preferences,
    personal_record, country_code, group_id"""
SUMMARY_COLUMNS = (
    "id, group_id, partition_version, account_level, last_visited, amount_payed"
)
FLAT_COLUMNS = """id, group_id, has_account, account_level, last_visited, amount_payed,
    registration_date, country_code"""
APPEND_DAY = "CAST(timezone('UTC', appended_at) AS DATE)"


def same(left: str, right: str, *columns: str) -> str:
    """Build a null-safe join condition between two aliases, by default on the record key."""
    join_keys = columns or ("id", "group_id")
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in join_keys
    )


# messages: the account log cast to the table's types, with preferences as sorted entries.
MESSAGES_CTE = """
signed AS (
    SELECT *, hex(amount_payed) >= '8' AS negative,
           ltrim(hex(amount_payed), CASE WHEN negative THEN 'F' ELSE '0' END) AS digits
    FROM account_log),
valued AS (
    SELECT *, CASE WHEN octet_length(amount_payed) > 0 AND length(digits) <= 8
                   THEN CAST('0x0' || digits AS BIGINT) - (negative::BIGINT << 4 * length(digits))
              END AS cents
    FROM signed),
messages AS (
    SELECT * EXCLUDE (negative, digits, cents) REPLACE (
        CASE WHEN last_visited BETWEEN -62135596800000 AND 253402300799999
             THEN make_timestamptz(last_visited * 1000) END AS last_visited,
        CASE WHEN abs(cents) <= 99999999 THEN (cents * 0.01)::DECIMAL(8,2) END AS amount_payed,
        CASE WHEN registration_date BETWEEN -719162 AND 2932896
             THEN DATE '1970-01-01' + registration_date END AS registration_date,
        list_sort(map_entries(preferences)) AS preferences)
    FROM valued)"""

# positions: the latest committed offset per consumer group and partition.
POSITIONS_CTE = """
positions AS (
    SELECT consumer_group, topic, log_partition, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits GROUP BY ALL)"""

# versions, stored: the account table's current versions and rows.
STORED = f"""
versions AS (
    SELECT group_id, max(partition_version) AS partition_version FROM account_catalog GROUP BY ALL),
files AS (SELECT * REPLACE (list_sort(map_entries(preferences)) AS preferences) FROM account_files),
stored AS (
    SELECT f.* EXCLUDE (file_name) FROM files f
    JOIN versions v ON {same("f", "v", "group_id", "partition_version")})"""

# followed, pending: the account topic joined to the loader's offsets, and its unconsumed messages.
PENDING_CTE = f"""{MESSAGES_CTE}, {POSITIONS_CTE}, {STORED},
followed AS (
    SELECT m.*, p.next_offset FROM messages m
    LEFT JOIN (FROM positions WHERE consumer_group = 'loader') p USING (topic, log_partition)
    WHERE topic = 'accounts'),
pending AS (FROM followed WHERE next_offset IS NULL OR log_offset >= next_offset)"""


def build_merge_cte(
    name: str, source_query: str, target: str = "stored", versions: str = "versions"
) -> str:
    """Build the CTEs for merge result ``<name>`` and its ``_batch``, ``_fresh`` and ``_versions``."""
    return f"""
{name}_batch AS (
    FROM ({source_query}) WHERE NOT tombstone
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic, log_partition, log_offset) = 1),
{name}_fresh AS (
    FROM {name}_batch b WHERE NOT EXISTS (FROM {target} s WHERE {same("b", "s")})),
{name}_versions AS (
    SELECT group_id, sum(partition_version)::INT AS partition_version
    FROM (FROM {versions} UNION ALL SELECT DISTINCT group_id, 1 FROM {name}_fresh) GROUP BY ALL),
{name} AS (
    SELECT r.* REPLACE (v.partition_version AS partition_version)
    FROM (FROM {target} UNION ALL BY NAME FROM {name}_fresh) r
    JOIN {name}_versions v ON {same("r", "v", "group_id")})"""


def build_stage_summary_sql(
    stage: str, rows: str, versions: str, group_filter: str = "true"
) -> str:
    """Build a query that summarizes each registered group's visible rows at a job stage."""
    return f"""
SELECT '{stage}' AS stage, v.group_id, v.partition_version, count(r.partition_version) AS n_rows,
       count(DISTINCT [r.id]) FILTER (r.partition_version IS NOT NULL) AS n_ids,
       sum(r.amount_payed)::DECIMAL(18,2) AS total_payed
FROM {versions} v LEFT JOIN {rows} r ON {same("v", "r", "group_id")}
WHERE {group_filter} GROUP BY v.group_id, v.partition_version"""


MERGED_CTE = f"{PENDING_CTE}, {build_merge_cte('merged', 'FROM pending')}"
