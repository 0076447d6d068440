"""Tests for the relational sink, using the embedded Derby database bundled with Spark."""

import pytest
from siltbed.jobs import relational, relational_sql
from tests.support.results import assert_same_rows, sql_rows
from tests.support.tables import DERBY_URL, batch


@pytest.fixture
def rows(spark):
    return batch(
        spark, (-(2**63), 1, ""), (None, None, None), (5, 1, "ü\n"), (5, 1, "ü\n")
    )


def list_table_names(spark) -> set[str]:
    tables_df = spark.read.jdbc(DERBY_URL, "SYS.SYSTABLES").select("TABLENAME")
    return {name for (name,) in tables_df.collect()}


def test_jobs_use_jdbc_url_from_session_config(spark, sample_dir):
    session = spark.newSession()
    tables_before = list_table_names(spark)
    session.conf.set("spark.siltbed.jdbc.url", DERBY_URL)
    result_df = relational.mirror_catch_up(session, sample_dir)
    assert_same_rows(result_df, sql_rows(sample_dir, relational_sql.MIRROR_CATCH_UP))
    assert len(list_table_names(spark) - tables_before) == 1
