"""Versioned table audits: folder states, version history and reconciliation with logs and mirrors."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltbed.functions.compare import fingerprint
from siltbed.functions.sql import quoted, quoted_list
from siltbed.metadata import broadcast_if_small
from siltbed.operators.dedup import keep_first
from siltbed.operators.joins import join_null_safe
from siltbed.plans.ranges import POSITION_COLUMNS
from siltbed.table.spec import VERSION_COLUMN, record_key
from siltbed.table.versioned import VersionedTable

FILE_NAME = "file_name"


@dataclass(frozen=True)
class Inventory:
    """A table's stored data and catalog entries.

    Attributes:
        files: Rows from every folder, registered or not, with their version and ``file_name``.
        registrations: The partition columns and version of every folder in the catalog.
    """

    files: DataFrame
    registrations: DataFrame
    identity: Sequence[str]
    partition_by: Sequence[str]

    @classmethod
    def of(cls, table: VersionedTable) -> Self:
        files = table.read_storage().withColumn(FILE_NAME, F.input_file_name())
        registrations = table.folder_frame(table.registered())
        return cls(files, registrations, table.spec.identity, table.spec.partition_by)

    def current_versions(self) -> DataFrame:
        """Return the highest registered version of each group in the catalog."""
        return self.registrations.groupBy(*self.partition_by).agg(
            F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
        )

    def current_rows(self) -> DataFrame:
        """Return the rows visible to readers of the table."""
        all_rows = self.files.drop(FILE_NAME)
        return join_null_safe(
            all_rows,
            broadcast_if_small(self.current_versions()),
            self._folder,
            "left_semi",
        )

    def folder_states(self) -> DataFrame:
        """Return each folder's ``folder_state`` and its row, identity and file counts.

        A folder older than the ``current`` version is ``shadowed`` if still registered and
        ``superseded`` otherwise. A newer folder, or one in an unregistered group, is ``stray``.
        """
        identity_struct = F.struct(*self.identity).alias("_identity")
        folder_stats = (
            self.files.select(*self._folder, FILE_NAME, identity_struct)
            .unionByName(
                self.registrations.select(*self._folder), allowMissingColumns=True
            )
            .groupBy(*self._folder)
            .agg(
                F.expr(f"bool_or({FILE_NAME} IS NULL) AS registered"),
                F.expr(f"count({FILE_NAME}) AS n_rows"),
                F.expr("count(DISTINCT _identity) AS n_ids"),
                F.expr(f"count(DISTINCT {FILE_NAME}) AS n_files"),
            )
        )
        current_version = F.expr(f"max(IF(registered, {VERSION_COLUMN}, NULL))")
        with_current_version = folder_stats.withColumn(
            "highest", current_version.over(Window.partitionBy(*self.partition_by))
        )
        return with_current_version.selectExpr(
            *map(quoted, self._folder),
            f"""CASE WHEN {VERSION_COLUMN} = highest THEN 'current'
                     WHEN {VERSION_COLUMN} < highest THEN IF(registered, 'shadowed', 'superseded')
                     ELSE 'stray' END AS folder_state""",
            "n_rows",
            "n_ids",
            "n_files",
        )

    def version_changes(self) -> DataFrame:
        """Return the identities added, removed or changed between consecutive retained versions.

        Any change other than ``added`` violates the insert-only invariant. Row hashes are
        aggregated under the transitions to and from their version, which avoids a self-join.
        """
        compare_columns = self.files.drop(VERSION_COLUMN, FILE_NAME).columns
        hash_expr = F.expr(
            f"{fingerprint(self.files.schema, compare_columns)} AS digest"
        )
        hashed_rows = self.files.select(*self._key, VERSION_COLUMN, hash_expr)
        transition_key = [*self._key, "from_version", "to_version"]
        change_expr = """CASE WHEN NOT bool_or(before) THEN 'added'
                         WHEN NOT bool_or(after) THEN 'removed'
                         WHEN bool_or(before <> after) THEN 'changed' END"""
        return (
            join_null_safe(
                hashed_rows,
                broadcast_if_small(self._version_steps()),
                self._folder,
                "inner",
            )
            .groupBy(*transition_key, "digest")
            .agg(
                F.expr(f"bool_or({VERSION_COLUMN} = from_version) AS before"),
                F.expr(f"bool_or({VERSION_COLUMN} = to_version) AS after"),
            )
            .groupBy(*transition_key)
            .agg(F.expr(f"{change_expr} AS change"))
            .where("change IS NOT NULL")
        )

    def scattered_identities(self) -> DataFrame:
        """Find identities with current rows in multiple groups, which a merge does not prevent.

        ``groups`` is a sorted array with one struct per group, regardless of the row count.
        """
        groups_expr = (
            f"sort_array(collect_set(struct({quoted_list(self.partition_by)})))"
        )
        return (
            self.current_rows()
            .groupBy(*self.identity)
            .agg(F.expr(f"{groups_expr} AS groups"), F.expr("count(*) AS n_rows"))
            .where("size(groups) > 1")
        )

    def missing_records(self, consumed: DataFrame) -> DataFrame:
        """Return the ``consumed`` keys missing from the table, with the position to replay from.

        ``finding`` is ``other_group`` if the identity is current in another group,
        ``other_version`` if it is only in a non-current version of its own group, or else ``lost``.
        """
        key = self._key
        consumed_keys = keep_first(
            consumed.select(*key, *POSITION_COLUMNS),
            key,
            POSITION_COLUMNS,
            n_messages=F.count("*"),
        )
        current_versions = broadcast_if_small(
            self.current_versions().withColumn("_current", F.lit(True))
        )
        stored_keys = (
            join_null_safe(self.files, current_versions, self._folder, "left")
            .groupBy(*key)
            .agg(F.expr("count(_current) > 0 AS _current"))
        )
        current_identities = stored_keys.where("_current").select(
            *self.identity, F.expr("true AS _elsewhere")
        )
        missing_keys = join_null_safe(consumed_keys, stored_keys, key, "left").where(
            "_current IS NOT TRUE"
        )
        finding_expr = """CASE WHEN _elsewhere THEN 'other_group'
                          WHEN NOT _current THEN 'other_version'
                          ELSE 'lost' END AS finding"""
        return join_null_safe(
            missing_keys, current_identities.distinct(), self.identity, "left"
        ).select(*key, F.expr(finding_expr), "n_messages", *POSITION_COLUMNS)

    @property
    def _folder(self) -> list[str]:
        return [*self.partition_by, VERSION_COLUMN]

    @property
    def _key(self) -> list[str]:
        return record_key(self.identity, self.partition_by)

    def _version_steps(self) -> DataFrame:
        """Return transitions between consecutive retained versions, with one row for each side."""
        current_versions = self.current_versions()
        upper_bounds = current_versions.withColumnRenamed(
            VERSION_COLUMN, "current_version"
        )
        stored_versions = self.files.select(*self._folder).distinct()
        retained_versions = (
            join_null_safe(stored_versions, upper_bounds, self.partition_by, "inner")
            .where(f"{VERSION_COLUMN} < current_version")
            .select(*self._folder)
            .union(current_versions)
        )
        version_window = Window.partitionBy(*self.partition_by).orderBy(VERSION_COLUMN)
        return (
            retained_versions.withColumn(
                "from_version", F.lag(VERSION_COLUMN).over(version_window)
            )
            .where("from_version IS NOT NULL")
            .withColumnRenamed(VERSION_COLUMN, "to_version")
            .selectExpr(
                "*", f"explode(array(from_version, to_version)) AS {VERSION_COLUMN}"
            )
        )


def with_group_stats(
    df: DataFrame, versions: DataFrame, **aggregates: str
) -> DataFrame:
    """Add ``n_rows`` and the SQL ``aggregates``, computed from ``df``, to each group in ``versions``."""
    partition_by = versions.drop(VERSION_COLUMN).columns
    agg_exprs = (F.expr(sql).alias(name) for name, sql in aggregates.items())
    group_stats = df.groupBy(*partition_by).agg(
        F.expr("count(*) AS n_rows"), *agg_exprs
    )
    return join_null_safe(versions, group_stats, partition_by, "left").fillna(
        {"n_rows": 0}
    )


def compare_with_mirror(
    table: DataFrame, mirror: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Report each key's row count on both sides and whether the rows match on the mirror's columns.

    Uses a union and aggregation instead of a join, so duplicate keys do not cause fan-out.
    """
    status_expr = """CASE WHEN sum(_there) = 0 THEN 'table_only'
                      WHEN sum(_here) = 0 THEN 'mirror_only'
                      WHEN bool_and(_here > 0 AND _there > 0) THEN 'equal'
                      ELSE 'differs' END AS verdict"""
    return (
        table.select(*mirror.columns, F.expr("true AS _in_table"))
        .union(mirror.select("*", F.lit(False)))
        .groupBy(*mirror.columns)
        .agg(
            F.expr("count_if(_in_table) AS _here"),
            F.expr("count_if(NOT _in_table) AS _there"),
        )
        .groupBy(*key)
        .agg(
            F.expr("sum(_here) AS n_table"),
            F.expr("sum(_there) AS n_mirror"),
            F.expr(status_expr),
        )
    )
