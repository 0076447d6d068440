"""Tests for long write sequences: random writes against a reference model, crashes at each step."""

import random
from dataclasses import replace

import pytest

from siltbed import (
    VersionedTable,
    delete_matching,
    insert_new,
    upsert,
)
from tests.support.tables import batch, collect_current_rows


def inserted(stored: dict, rows: list[tuple]) -> dict:
    first_by_id = {
        row[0]: row for row in sorted(rows, key=lambda row: row[2], reverse=True)
    }
    return {row[:2]: row[2] for row in first_by_id.values()} | stored


def upserted(stored: dict, rows: list[tuple]) -> dict:
    return stored | {row[:2]: row[2] for row in sorted(rows, key=lambda row: row[2])}


def deleted(stored: dict, rows: list[tuple]) -> dict:
    ids_to_delete = {row[0] for row in rows} - {None}
    return {key: note for key, note in stored.items() if key[0] not in ids_to_delete}


WRITE_OPERATIONS = {
    inserted: lambda table, df: insert_new(table, df, order_by=["note"]),
    upserted: lambda table, df: upsert(table, df, order_by=["note"]),
    deleted: lambda table, df: delete_matching(table, df.select("id")),
}


def test_random_writes_match_reference_model(spark, new_table):
    rng = random.Random(5)
    table = new_table(rows_per_file=12)
    model, versions = {}, dict.fromkeys([None, 1, 2], 0)
    for operation, batch_size in zip(
        [inserted, upserted, inserted, deleted] * 4, [90, 2, 3] * 6
    ):
        rows = [
            (
                rng.choice([None, *range(40)]),
                rng.choice([None, 1, 1, 2]),
                str(rng.random()),
            )
            for _ in range(batch_size)
        ]
        previous_model, model = model, operation(model, rows)
        for group_id in {key[1] for key, _ in previous_model.items() ^ model.items()}:
            versions[group_id] += 1
        table.spec = replace(table.spec, copy_stored_rows=batch_size < 90)
        WRITE_OPERATIONS[operation](table, batch(spark, *rows))
        expected = [(*key, versions[key[1]], note) for key, note in model.items()]
        assert sorted(collect_current_rows(table, "note"), key=str) == sorted(
            expected, key=str
        )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""
