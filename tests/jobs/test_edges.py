"""Test edge cases that the shared datasets do not cover."""

from hashlib import sha256

import pytest

from siltbed.jobs import conforming, estimates, loading, merging, schemas, upkeep
from siltbed.jobs.merging_sql import REPARTITION_BY_TEXT_KEYS
from siltbed.table.folders import NULL_PARTITION_NAME
from tests.support.awkward import START, write_tables
from tests.support.results import assert_same_rows, covers_jobs, sql_rows

JOBS_WITHOUT_SQL = [
    conforming.decode_wire_records,
    conforming.conform_payment_lines,
    conforming.conform_string_maps,
    conforming.conform_to_first_schema,
    estimates.approx_arrival_delay,
    estimates.approx_distinct_ids,
    estimates.approx_file_boundaries,
    estimates.approx_hot_ids,
    estimates.approx_stored_id_screen,
    estimates.arrival_forecast,
    loading.ingest_evolving_payments,
    loading.ingest_topics_concurrently,
    loading.ingest_wire_topic,
    schemas.writer_schema_columns,
    upkeep.purge_stored_repeats,
]


@pytest.mark.parametrize(
    "data_dir",
    [
        pytest.param("empty", marks=covers_jobs(job), id=job.__name__)
        for job in JOBS_WITHOUT_SQL
    ],
    indirect=True,
)
def test_empty_input_returns_no_rows(result, data_dir):
    assert result == []


def test_preserves_partition_values_that_are_invalid_folder_names(spark, tmp_path):
    partition_values = [
        NULL_PARTITION_NAME,
        None,
        "a\0b",
        "%" * 64,
        "x" * 20_000,
        "x" * 20_000 + "y",
        "z",
    ]
    partition_values += [
        "%" * 81,
        "k" * 65,
        "k" * 242,
        "k" * 243,
        "~" + sha256(b"k" * 243).hexdigest(),
    ]
    records = [
        {"id": record_id, "country_code": value, "preferences": [("segment", value)]}
        for index, value in enumerate(partition_values)
        for record_id in (index, index + 1, index + 100)
    ]
    message = {
        "topic": "accounts",
        "log_partition": 0,
        "appended_at": START,
        "tombstone": False,
    }
    data_dir = write_tables(
        tmp_path,
        account_files=[record | {"partition_version": 1} for record in records[::2]],
        account_catalog=[{"partition_version": 1}],
        account_log=[
            message | record | {"log_offset": n} for n, record in enumerate(records)
        ],
    )
    result_df = merging.repartition_by_text_keys(spark, data_dir)
    assert_same_rows(result_df, sql_rows(data_dir, REPARTITION_BY_TEXT_KEYS))
    assert {row.segment for row in result_df.collect()} == set(partition_values)
    for unhashed_value in ("k" * 65, "k" * 242):
        partition_path = f"/country_code={unhashed_value}/segment={unhashed_value}/"
        assert any(partition_path in file_path for file_path in result_df.inputFiles())
