"""Jobs that track submitted applications using their polled statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.jobs.tables import read_table
from siltbed.operators.sequences import distinct_until_changed, take_until, with_next
from siltbed.storage import Workspace

APP_KEY = ["app_id"]
POLL_COLUMNS = ["app_id", "poll_no", "polled_at"]
STATE_COLUMN = "status.application_state.state"
POLL_SUCCEEDED = "poll_error IS NULL"


def app_launch_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's status changes during its waiting and running phases.

    Tracking ends at the first failed poll, or when the application first stops running.
    """
    polls_df = read_table(spark, data_dir, "app_polls").selectExpr(
        *POLL_COLUMNS, f"struct({POLL_SUCCEEDED} AS succeeded, status) AS answer"
    )
    changes_df = distinct_until_changed(
        polls_df, APP_KEY, "poll_no", "answer", Workspace(spark)
    ).selectExpr(
        *POLL_COLUMNS,
        "answer.succeeded",
        f"answer.{STATE_COLUMN} AS state",
        f"answer.{STATE_COLUMN} <=> 'RUNNING' AS running",
        f"previous.{STATE_COLUMN} <=> 'RUNNING' AS was_running",
    )
    tracked_df = take_until(
        changes_df, APP_KEY, "poll_no", "NOT succeeded OR (was_running AND NOT running)"
    )
    return tracked_df.selectExpr(
        *POLL_COLUMNS, "IF(running, 'running', 'waiting') AS phase", "state"
    )


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful polls whose status differs in any field from the previous one."""
    polls_df = (
        read_table(spark, data_dir, "app_polls")
        .where(POLL_SUCCEEDED)
        .select(*POLL_COLUMNS, "status")
    )
    return distinct_until_changed(
        polls_df, APP_KEY, "poll_no", "status", Workspace(spark)
    ).selectExpr(
        "app_id",
        "poll_no",
        "change_no",
        "polled_at",
        f"{STATE_COLUMN} AS state",
        "previous.application_state.state AS previous_state",
        "status.driver_info.pod_name",
    )


def app_state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's state intervals with their poll count, duration and next state."""
    polls_df = (
        read_table(spark, data_dir, "app_polls")
        .where(POLL_SUCCEEDED)
        .select(*POLL_COLUMNS, STATE_COLUMN)
    )
    intervals_df = distinct_until_changed(
        polls_df, APP_KEY, "poll_no", "state", Workspace(spark)
    )
    return with_next(
        intervals_df.drop("poll_no", "previous"), APP_KEY, "change_no"
    ).selectExpr(
        "app_id",
        "change_no AS spell_no",
        "state",
        "events_left - coalesce(next.events_left, 0) AS n_polls",
        "polled_at AS began_at",
        "next.state AS next_state",
        "unix_micros(next.polled_at) - unix_micros(polled_at) AS duration_micros",
    )


def app_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each application's polls, last state, attempts, startup wait and last error."""
    polls_df = read_table(spark, data_dir, "app_polls").selectExpr(
        *POLL_COLUMNS,
        f"{POLL_SUCCEEDED} AS ok",
        "status IS NOT NULL AS reported",
        "status.application_state.*",
        "status.submission_attempts AS attempts",
    )
    first_poll_micros = "min_by(unix_micros(polled_at), poll_no)"
    return (
        polls_df.distinct()
        .groupBy("app_id")
        .agg(
            F.expr("count(*) AS n_polls"),
            F.expr("count_if(NOT ok) AS n_failed_polls"),
            F.expr(
                "max_by(state, poll_no) FILTER (WHERE ok AND reported) AS last_state"
            ),
            F.expr("max(attempts) FILTER (WHERE ok) AS submission_attempts"),
            F.expr(
                f"{first_poll_micros} FILTER (WHERE ok AND state = 'RUNNING') "
                f"- {first_poll_micros} FILTER (WHERE ok) AS wait_micros"
            ),
            F.expr(
                "max_by(error_message, poll_no) FILTER (WHERE ok AND error_message <> '') "
                "AS last_error"
            ),
        )
    )


def events_until_first_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's events before their first error."""
    events_df = read_table(spark, data_dir, "events").select(
        "user_id", "event_id", "event_type"
    )
    return take_until(events_df, ["user_id"], "event_id", "event_type = 'error'")
