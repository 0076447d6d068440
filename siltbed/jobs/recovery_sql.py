"""DuckDB reference queries for the expected output of the failure recovery jobs."""

from siltbed.jobs.accounts_sql import (
    MERGED_CTE,
    PENDING_CTE,
    build_merge_cte,
    build_stage_summary_sql,
)
from siltbed.jobs.relational_sql import TOPIC_TO_RELATIONAL

RESTART_BEFORE_SWAP = f"""
WITH {MERGED_CTE}
{build_stage_summary_sql("stopped", "stored", "versions")}
UNION ALL {build_stage_summary_sql("restarted", "merged", "merged_versions")}
"""

RESTART_DURING_SWAP = f"""
WITH {MERGED_CTE}
{build_stage_summary_sql("stopped", "merged", "merged_versions", "v.group_id % 2 = 0")}
UNION ALL {build_stage_summary_sql("stopped", "stored", "versions", "v.group_id % 2 IS DISTINCT FROM 0")}
UNION ALL {build_stage_summary_sql("restarted", "merged", "merged_versions")}
"""

RESTART_BEFORE_COMMIT = f"""
WITH {PENDING_CTE},
first_half AS (
    FROM pending WINDOW own AS (PARTITION BY log_partition)
    QUALIFY log_offset - min(log_offset) OVER own <= max(log_offset) OVER own - log_offset),
{build_merge_cte("run1", "FROM first_half")},
{build_merge_cte("run2", "FROM pending", "run1", "run1_versions")},
{build_merge_cte("run3", "FROM pending", "run2", "run2_versions")}
{build_stage_summary_sql("stopped", "run1", "run1_versions")}
UNION ALL {build_stage_summary_sql("restarted", "run2", "run2_versions")}
UNION ALL {build_stage_summary_sql("replayed", "run3", "run3_versions")}
"""

MERGE_DEADLINE_TAKEOVER = f"""
WITH {MERGED_CTE}
SELECT * EXCLUDE (n_ids), IF(stage = 'expired', (SELECT count(*) FROM pending), 0) AS n_pending
FROM ({build_stage_summary_sql("expired", "stored", "versions")}
    UNION ALL {build_stage_summary_sql("taken_over", "merged", "merged_versions")}
    UNION ALL {build_stage_summary_sql("woken", "merged", "merged_versions")})
"""

# A restarted append produces the same result as a single uninterrupted run.
RESTART_RELATIONAL_APPEND = TOPIC_TO_RELATIONAL
