from collections import Counter

from pyspark.sql import functions as F

from siltbed.llm.cluster import with_key_aggregates
from tests.llm.support import frame, collect_tuples

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_joins_aggregates_once_to_each_row_with_non_null_key(spark):
    rows = [(1, "a"), (1, "a"), (7, "a"), (None, "a"), (2, "b"), (3, None)]
    min_doc_id = F.min("doc_id").alias("first")
    n_rows = F.count("*").alias("n_rows")
    assert collect_tuples(
        with_key_aggregates(frame(spark, rows), "text", "doc_id", min_doc_id, n_rows)
    ) == [
        ("a", 1, 1, 4),
        ("a", 1, 1, 4),
        ("a", 7, 1, 4),
        ("a", None, 1, 4),
        ("b", 2, 2, 1),
    ]


def test_avoids_hot_key_skew_without_broadcast_or_adaptive_execution(spark):
    session = spark.newSession()
    for name, value in SHUFFLE_JOIN_CONF.items():
        session.conf.set(name, value)
    skewed_df = session.range(9_000).selectExpr("id", "if(id % 3 = 0, id, -1) AS key")
    joined_df = with_key_aggregates(skewed_df, "key", "id", F.min("id").alias("first"))
    result_rows = joined_df.select(
        "id", "first", F.spark_partition_id().alias("task")
    ).collect()

    assert sorted(row[:2] for row in result_rows) == [
        (n, 1 if n % 3 else n) for n in range(9_000)
    ]
    assert max(Counter(row.task for row in result_rows).values()) < len(result_rows) / 4
