"""DuckDB reference queries for the application status jobs."""

# Defines `polls` (deduplicated polls) and `answered` (successful polls only).
POLLS_CTE = """
polls AS (SELECT DISTINCT *, status.application_state.state AS state FROM app_polls),
answered AS (FROM polls WHERE poll_error IS NULL)"""

POLL_WINDOW = "WINDOW ordered AS (PARTITION BY app_id ORDER BY poll_no)"
STATUS_CHANGED = (
    "row_number() OVER ordered = 1 OR status IS DISTINCT FROM lag(status) OVER ordered"
)

APP_LAUNCH_WATCH = f"""
WITH {POLLS_CTE},
watched AS (FROM polls {POLL_WINDOW} QUALIFY count(poll_error) OVER ordered = 0),
kept AS (FROM watched {POLL_WINDOW} QUALIFY {STATUS_CHANGED}),
phased AS (
    SELECT *, bool_or(state IS NOT DISTINCT FROM 'RUNNING') OVER ordered AS has_run
    FROM kept {POLL_WINDOW})
SELECT app_id, poll_no, polled_at,
       CASE WHEN has_run THEN 'running' ELSE 'waiting' END AS phase, state
FROM phased {POLL_WINDOW}
QUALIFY NOT bool_or(has_run AND state IS DISTINCT FROM 'RUNNING') OVER ordered
"""

STATUS_CHANGES = f"""
WITH {POLLS_CTE}, kept AS (FROM answered {POLL_WINDOW} QUALIFY {STATUS_CHANGED})
SELECT app_id, poll_no, row_number() OVER ordered AS change_no, polled_at, state,
       lag(state) OVER ordered AS previous_state, status.driver_info.pod_name AS pod_name
FROM kept {POLL_WINDOW}
"""

APP_STATE_DURATIONS = f"""
WITH {POLLS_CTE},
flagged AS (
    SELECT *, row_number() OVER ordered = 1 OR state IS DISTINCT FROM lag(state) OVER ordered
              AS opens
    FROM answered {POLL_WINDOW}),
numbered AS (SELECT *, count(*) FILTER (opens) OVER ordered AS spell_no FROM flagged {POLL_WINDOW}),
spells AS (
    SELECT app_id, spell_no, state, count(*) AS n_polls, arg_min(polled_at, poll_no) AS began_at
    FROM numbered GROUP BY ALL)
SELECT *, lead(state) OVER ordered AS next_state,
       epoch_us(lead(began_at) OVER ordered) - epoch_us(began_at) AS duration_micros
FROM spells WINDOW ordered AS (PARTITION BY app_id ORDER BY spell_no)
"""

APP_RUN_OUTCOMES = f"""
WITH {POLLS_CTE},
counted AS (
    SELECT app_id, count(*) AS n_polls, count(poll_error) AS n_failed_polls
    FROM polls GROUP BY ALL),
summed AS (
    SELECT app_id, last(state ORDER BY poll_no) FILTER (status IS NOT NULL) AS last_state,
           max(status.submission_attempts) AS submission_attempts,
           epoch_us(first(polled_at ORDER BY poll_no) FILTER (state = 'RUNNING'))
               - epoch_us(first(polled_at ORDER BY poll_no)) AS wait_micros,
           last(status.application_state.error_message ORDER BY poll_no)
               FILTER (status.application_state.error_message <> '') AS last_error
    FROM answered GROUP BY ALL)
FROM counted LEFT JOIN summed USING (app_id)
"""

EVENTS_UNTIL_FIRST_ERROR = """
SELECT user_id, event_id, event_type FROM events
QUALIFY count(*) FILTER (event_type = 'error') OVER (PARTITION BY user_id ORDER BY event_id) = 0
"""
