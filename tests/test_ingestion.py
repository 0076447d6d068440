"""Tests for planning, reading and committing offsets."""

from dataclasses import replace

import pytest

from siltbed import (
    BatchFolder,
    FileOffsetStore,
    Ingestion,
    OffsetRange,
    TableLog,
    TopicSpec,
)
from siltbed.metadata import create_metadata_df
from siltbed.plans.ranges import select_ranges
from siltbed.sources.log import UnknownTopicError
from siltbed.sources.offsets import get_latest_positions
from siltbed.table.lock import DeadlineError


@pytest.fixture
def received() -> list[int]:
    return []


@pytest.fixture
def ingestion(spark, tmp_path, received):
    """Return an Ingestion factory for a single-partition topic. Offset 13 fails to decode."""

    def collect_offsets(records_df) -> None:
        # Batches arrive in order, but row order within a batch is not guaranteed.
        received.extend(sorted(row.log_offset for row in records_df.collect()))

    def make_ingestion(offsets, topic: str = "t", **settings) -> Ingestion:
        rows = [("t", 0, offset) for offset in offsets]
        log = TableLog(
            create_metadata_df(
                spark, rows, "topic STRING, log_partition INT, log_offset BIGINT"
            ),
            create_metadata_df(spark, [("t", 0)], "topic STRING, log_partition INT"),
        )
        return Ingestion(
            spark,
            [TopicSpec(topic, "reader", **settings)],
            log,
            FileOffsetStore(spark, str(tmp_path / "offsets")),
            decode=lambda df: df.selectExpr(
                "*", "IF(log_offset = 13, 'bad', 'ok') AS outcome"
            ),
            sinks=[collect_offsets],
        )

    return make_ingestion


def get_offset_range(report) -> tuple[int, int]:
    (offset_range,) = report.ranges
    return offset_range.from_offset, offset_range.until_offset


def test_run_resumes_from_last_committed_offset(ingestion, received):
    assert get_offset_range(ingestion([]).run_once()) == (0, 0)
    assert get_offset_range(ingestion(range(2)).run_once()) == (0, 2)
    assert get_offset_range(ingestion(range(4)).run_once()) == (2, 4)
    assert get_offset_range(ingestion(range(4)).run_once()) == (4, 4)
    assert received == [0, 1, 2, 3]


def test_extents_does_not_scan_other_topics(spark, tmp_path):
    schema = "topic STRING, log_partition INT, log_offset BIGINT"
    messages_df = create_metadata_df(spark, [("t", 0, 4), ("t", 0, 9)], schema)
    messages_df.write.parquet(str(tmp_path / "log"), partitionBy="topic")
    # Write a corrupt file so the test fails if the other topic is scanned.
    (tmp_path / "log/topic=other").mkdir()
    (tmp_path / "log/topic=other/part.parquet").write_text("not Parquet")

    log = TableLog(spark.read.schema(schema).parquet(str(tmp_path / "log")))
    assert log.extents("t") == [OffsetRange("t", 0, 4, 10)]
    with pytest.raises(UnknownTopicError):
        log.extents("absent")


def test_capped_runs_read_each_message_once(ingestion, received):
    reports = ingestion(range(10), max_messages=2).drain()
    assert [report.n_messages for report in reports] == [2] * 5
    assert received == list(range(10))


def test_report_includes_committed_offsets_and_backlog(ingestion):
    first, last = (ingestion(range(5), max_messages=3).run_once() for _ in range(2))
    assert (first.capped, first.committed, first.backlog) == (
        True,
        {("t", 0): 3},
        [("t", 0, 3, 5)],
    )
    assert (last.capped, last.committed) == (False, {("t", 0): 5})


def test_exceeded_deadline_does_not_commit_offsets(ingestion):
    pipeline = replace(ingestion(range(3)), deadline_seconds=0.001)
    with pytest.raises(DeadlineError):
        pipeline.run_once()
    assert pipeline.offsets.positions("reader", "t") == {}


def test_max_messages_limits_offset_span_and_report_counts_messages(ingestion):
    report = ingestion([5, 9, 10], max_messages=5).run_once()
    assert (get_offset_range(report), report.n_messages) == ((5, 10), 2)


def test_latest_offset_mode_skips_only_initial_backlog(ingestion, received):
    ingestion(range(5), offset_mode="latest").run_once()
    ingestion(range(7), offset_mode="latest").run_once()
    assert received == [5, 6]


def test_initial_offsets_override_committed_offsets_once_per_drain(ingestion, received):
    ingestion(range(6)).run_once()
    ingestion(range(6), initial_offsets={0: 3}, max_messages=2).drain()
    assert received == [*range(6), 3, 4, 5]


def test_out_of_range_offsets_are_clamped_to_log_bounds(ingestion):
    assert get_offset_range(ingestion([20, 21], initial_offsets={0: 3}).run_once()) == (
        20,
        22,
    )
    assert get_offset_range(ingestion([0, 1]).run_once()) == (2, 2)


def test_sink_failure_does_not_commit_offsets(ingestion):
    pipeline = ingestion(range(3))
    with pytest.raises(ZeroDivisionError):
        replace(pipeline, sinks=[lambda df: 1 / 0]).run_once()
    assert pipeline.offsets.positions("reader", "t") == {}


def test_malformed_messages_require_quarantine_and_are_quarantined_once(
    spark, ingestion, received, tmp_path
):
    pipeline = ingestion([12, 13])
    with pytest.raises(ValueError, match="quarantine"):
        pipeline.run_once()
    pipeline = replace(
        pipeline, quarantine=BatchFolder(spark, str(tmp_path / "quarantine"))
    )
    pipeline.deliver(pipeline.plan())
    assert pipeline.run_once().outcomes == {"ok": 1, "bad": 1}
    assert pipeline.quarantine.read(pipeline.log.messages.schema).collect() == [
        ("t", 0, 13)
    ]
    assert received == [12, 12]


@pytest.mark.parametrize("settings", [{"topic": "absent"}, {"initial_offsets": {4: 0}}])
def test_rejects_unknown_topics_and_partitions(ingestion, settings):
    with pytest.raises(UnknownTopicError):
        ingestion(range(3), **settings).run_once()


@pytest.mark.parametrize("settings", [{"offset_mode": "Latest"}, {"max_messages": 0}])
def test_rejects_invalid_topic_settings(settings):
    with pytest.raises(ValueError):
        TopicSpec("t", "reader", **settings)


def test_offset_store_isolates_consumers_and_records_rewinds(spark, tmp_path):
    store = FileOffsetStore(spark, str(tmp_path))
    store.commit("../other", "t", {0: 99})
    store.commit("reader", "t", {1: 2**40})
    for offset in [*range(1, 12), 4]:
        store.commit("reader", "t", {0: offset})
        assert store.positions("reader", "t") == {0: offset, 1: 2**40}
    assert sorted(get_latest_positions(store.history()).collect()) == [
        ("../other", "t", 0, 99),
        ("reader", "t", 0, 4),
        ("reader", "t", 1, 2**40),
    ]


@pytest.mark.parametrize("n_partitions", [3, 200])
def test_select_ranges_filters_messages_with_predicate_pushdown(
    spark, tmp_path, n_partitions
):
    spark.range(n_partitions * 10).selectExpr(
        "'it\\'s' AS topic", "INT(id div 10) AS log_partition", "id % 10 AS log_offset"
    ).write.parquet(str(tmp_path / "log"))
    ranges = [OffsetRange("it's", n, 1 + n % 3, 5) for n in range(n_partitions)]
    selected_df = select_ranges(spark.read.parquet(str(tmp_path / "log")), ranges)
    assert selected_df.count() == sum(r.span for r in ranges)
    scan = selected_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert "GreaterThanOrEqual(log_offset,1)" in scan.metadata().apply("PushedFilters")
