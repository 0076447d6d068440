"""Check invariants for jobs that have more than one valid result."""

from collections import Counter

from siltbed.jobs import loading, upkeep
from siltbed.jobs.accounts_sql import PENDING_CTE, STORED
from tests.support.results import collect_rows, covers_jobs, sql_rows, count_row_tuples

VALUE_COLUMNS = "group_id, id, amount_payed"


def sql_tuples(data_dir: str, sql: str) -> Counter:
    return Counter(tuple(row.values()) for row in sql_rows(data_dir, sql))


def assert_merge_invariants(
    result, data_dir: str, incoming_rows: Counter, max_runs: int
) -> None:
    """Assert that existing rows remain, new keys are inserted once, and only their groups get new versions."""
    existing_rows = sql_tuples(
        data_dir, f"WITH {STORED} SELECT {VALUE_COLUMNS} FROM stored"
    )
    previous_versions = dict(
        sql_tuples(data_dir, f"WITH {STORED} FROM versions").keys()
    )
    merged_rows = count_row_tuples(result, "group_id", "id", "amount_payed")
    new_keys = {row[:2] for row in incoming_rows} - {row[:2] for row in existing_rows}
    inserted_rows = merged_rows - existing_rows
    assert not existing_rows - merged_rows
    assert inserted_rows.keys() <= incoming_rows.keys()
    assert Counter(row[:2] for row in inserted_rows.elements()) == Counter(new_keys)
    versions = count_row_tuples(result, "group_id", "partition_version")
    assert len(versions) == len(dict(versions.keys()))
    for group_id, version in versions:
        version_delta = version - previous_versions.get(group_id, 0)
        assert (
            1 <= version_delta <= max_runs
            if group_id in dict(new_keys)
            else version_delta == 0
        )


@covers_jobs(loading.ingest_topics_concurrently)
def test_concurrent_topic_ingestion_loses_no_rows(result, data_dir):
    deduplicated_sql = f"""WITH {PENDING_CTE}
        SELECT {VALUE_COLUMNS} FROM messages
        LEFT JOIN (FROM positions WHERE consumer_group = 'loader') USING (topic, log_partition)
        WHERE NOT tombstone AND coalesce(log_offset >= next_offset, true)
        QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY log_partition, log_offset) = 1"""
    n_topics = len(sql_rows(data_dir, "SELECT DISTINCT topic FROM account_log"))
    assert_merge_invariants(
        result, data_dir, sql_tuples(data_dir, deduplicated_sql), n_topics
    )


@covers_jobs(upkeep.purge_stored_repeats)
def test_purge_keeps_one_existing_row_per_key(result, data_dir):
    allowed_rows = sql_tuples(
        data_dir,
        f"""WITH {STORED},
        counted AS (SELECT *, count(*) OVER (PARTITION BY group_id, id) - 1 AS surplus FROM stored)
        SELECT group_id, id, partition_version + sign(max(surplus) OVER (PARTITION BY group_id)),
               surplus, amount_payed
        FROM counted""",
    )
    actual_rows = count_row_tuples(result)
    assert not actual_rows - allowed_rows
    assert Counter(row[:2] for row in actual_rows.elements()) == Counter(
        {row[:2] for row in allowed_rows}
    )


def test_snapshots_are_sorted_by_id(spark, awkward_dir):
    for job in (upkeep.snapshot_read, upkeep.snapshot_read_where):
        ids = [row["id"] for row in collect_rows(job(spark, awkward_dir))]
        assert ids and ids == sorted(ids, key=lambda value: (value is None, value))
