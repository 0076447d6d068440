"""Tests that streaming results match batch results regardless of arrival order or batch replay."""

from pathlib import Path

import pytest
from siltbed.streaming.fold import Fold

SHUFFLE_ORDER_EXPR = "hash(entity, seq)"


@pytest.fixture
def events(spark):
    df = spark.range(600).where("pmod(hash(id, 1), 9) > 0")
    df = df.selectExpr(
        "nullif(id % 5, 0) AS entity",
        "id div 5 AS seq",
        "nullif(pmod(hash(id div 35), 4), 0) AS value",
    )
    return df.union(df.where("seq % 7 = 0"))


def test_batch_reads_only_state_shards_for_its_keys(spark, tmp_path):
    df = spark.range(200)
    distinct = type(df).distinct
    fold = Fold(df, str(tmp_path), ["id"], distinct, distinct, n_shards=8)
    fold.apply(df, 0)
    previous_state_df = fold.apply(spark.range(5, 6), 1)
    assert previous_state_df.collect() == [(5,)]
    assert len({Path(path).parent for path in previous_state_df.inputFiles()}) == 1
    assert len({Path(path).parent for path in fold.read().inputFiles()}) == 8
