"""Preview the effects of an insert-only merge. ``target`` holds the table's current rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.compare import fingerprint
from siltbed.functions.sql import literal, quoted
from siltbed.operators.dedup import keep_first
from siltbed.operators.joins import join_null_safe, prefilter_by_keys, present_in
from siltbed.plans.inserts import plan_inserts
from siltbed.plans.ranges import POSITION_COLUMNS
from siltbed.storage import Workspace
from siltbed.table.spec import VERSION_COLUMN, record_key


def dry_run(
    records: DataFrame,
    target: DataFrame,
    versions: DataFrame,
    identity: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Report whether the merge would create, rewrite or skip each group, and the rows to write.

    ``versions`` holds the current version of each registered group.
    """
    group_stats = (
        plan_inserts(
            _kept(records, identity, partition_by), target, identity, partition_by
        )
        .unionByName(versions, allowMissingColumns=True)
        .groupBy(*partition_by)
        .agg(
            F.expr(f"max({VERSION_COLUMN}) AS old_version"),
            F.expr("coalesce(max(n_stored), 0) AS n_current"),
            F.expr("coalesce(max(n_batch), 0) AS n_batch"),
            F.expr("coalesce(max(n_fresh), 0) AS n_fresh"),
        )
    )
    return group_stats.selectExpr(
        *map(quoted, partition_by),
        """CASE WHEN old_version IS NULL THEN 'create'
                WHEN n_fresh > 0 THEN 'rewrite'
                WHEN n_batch > 0 THEN 'skip'
                ELSE 'absent' END AS merge_action""",
        "old_version",
        "coalesce(old_version, 0) + INT(n_fresh > 0) AS new_version",
        "n_current",
        "n_batch",
        "n_fresh",
        "IF(n_fresh > 0, n_current + n_fresh, 0) AS rows_to_write",
    )


def classify_message_outcomes(
    messages: DataFrame,
    target: DataFrame,
    identity: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Classify each message's ``outcome``: inserted, already stored, duplicate or tombstone.

    Outcomes are joined back on log position, which unlike identity is not prone to skew.
    """
    key_columns = record_key(identity, partition_by)
    existing_keys = (
        target.select(*key_columns).distinct().withColumn("verdict", F.lit("stored"))
    )
    deduplicated = _kept(messages.where("NOT tombstone"), identity, partition_by)
    outcomes = join_null_safe(
        deduplicated, existing_keys, key_columns, "left"
    ).selectExpr(*POSITION_COLUMNS, "coalesce(verdict, 'inserted') AS verdict")
    outcome_expr = "IF(tombstone, 'tombstone', coalesce(verdict, 'repeat')) AS outcome"
    return messages.join(outcomes, POSITION_COLUMNS[::-1], "left").select(
        *POSITION_COLUMNS, *key_columns, F.expr(outcome_expr)
    )


def find_ignored_changes(
    records: DataFrame,
    target: DataFrame,
    key_columns: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Find records whose key exists in ``target`` with different values, listing ``changed_fields``.

    A field counts as changed if no target row with that key has the same value. Values are looked
    up per field to avoid a many-to-many join when a key is duplicated on both sides. Rows are
    prefiltered to the keys present on both sides before hashing.
    """
    compare_columns = [
        name
        for name in target.columns
        if name in records.columns and name not in key_columns
    ]
    hash_entries = (
        f"{literal(name)}, {fingerprint(target.schema, [*key_columns, name])}"
        for name in compare_columns
    )
    field_hashes_expr = F.expr(
        f"explode(map({', '.join(hash_entries)})) AS (field, digest)"
    )
    common_keys = workspace.save(
        present_in(records.select(*key_columns).distinct(), target, key_columns)
    )
    n_keys = common_keys.count()
    source_hashes = prefilter_by_keys(records, common_keys, key_columns, n_keys).select(
        *POSITION_COLUMNS, *key_columns, field_hashes_expr
    )
    target_hashes = (
        prefilter_by_keys(target, common_keys, key_columns, n_keys)
        .select(field_hashes_expr)
        .select("digest", "field")
    )
    changed = (
        source_hashes.join(target_hashes.distinct(), target_hashes.columns, "left_anti")
        .groupBy(*key_columns, *POSITION_COLUMNS)
        .agg(F.expr("sort_array(collect_list(field)) AS changed_fields"))
    )
    # The hash-based prefilter can return false positives, so drop keys that are not in the target.
    return present_in(changed, common_keys, key_columns).select(
        *POSITION_COLUMNS, *key_columns, "changed_fields"
    )


def _kept(
    records: DataFrame, identity: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by identity as the merge would, returning only the position and key columns."""
    keys = records.select(*POSITION_COLUMNS, *record_key(identity, partition_by))
    return keep_first(keys, identity, POSITION_COLUMNS)
