"""Tests for physical plans on skewed data with automatic broadcast joins disabled."""

import pytest

from siltbed import metadata
from siltbed.jobs import consumers, planning, table_audits
from siltbed.operators.dedup import keep_first
from siltbed.operators.joins import absent_from, prefilter_by_keys, present_in
from siltbed.operators.sequences import take_until


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast disabled and AQE thresholds scaled to test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    return session


@pytest.fixture
def events(session):
    """Return skewed events in which a third of the rows have a null entity key."""
    entity_sql = "IF(id % 3 = 0, NULL, id div 10) AS entity"
    return session.range(0, 150_000, 1, 8).selectExpr(entity_sql, "xxhash64(id) AS seq")


@pytest.fixture
def executed_plan(capsys):
    def execute_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: take_until(df, ["entity"], "seq", "seq % 5 = 0"),
        lambda df: absent_from(df, df.where("seq > 0"), ["entity"]),
        lambda df: present_in(df, df.where("seq > 0"), ["entity"]),
    ],
    ids=["take_until", "absent_from", "present_in"],
)
def test_shuffle_joins_split_skewed_partitions(events, executed_plan, operator):
    assert "skew=true" in executed_plan(operator(events))


def test_deduplication_uses_partial_aggregation_before_shuffle(events, executed_plan):
    plan = executed_plan(keep_first(events, ["entity"], ["seq"]))
    assert "partial_min_by" in plan.partition("Exchange")[2]


def test_prefilter_by_keys_avoids_shuffle(events, executed_plan):
    filtered_df = prefilter_by_keys(
        events, events.where("entity = 5"), ["entity"], n_others=10
    )
    assert "hashpartitioning" not in executed_plan(filtered_df)
    assert {row.entity for row in filtered_df.collect()} == {5}


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    session, events, executed_plan, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(metadata, "MAX_LOOKUP_ROWS", limit)
    joined_df = events.join(
        metadata.broadcast_if_small(session.range(3).toDF("entity")), "entity"
    )
    assert ("BroadcastHashJoin" in executed_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 20


@pytest.mark.parametrize(
    "job",
    [
        consumers.message_delivery_audit,
        planning.capped_run_schedule,
        planning.read_topic_batch,
        table_audits.ids_in_several_groups,
    ],
)
def test_partition_metadata_joins_avoid_sort_merge_join(
    session, sample_dir, executed_plan, job
):
    assert "SortMergeJoin" not in executed_plan(job(session, sample_dir))
