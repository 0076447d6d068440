"""An external catalog table whose last partition column is a version.

Files are never modified or deleted. Updates are copy-on-write: the whole partition is written to
its next version folder, which then replaces the old one in the catalog. Readers use the highest
registered version, so each partition update is atomic even if a run is interrupted.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from siltbed.functions.nested import resolve_field_by_name
from siltbed.functions.sql import literal, quoted, quoted_list, type_name
from siltbed.metadata import collect_metadata, broadcast_if_small, create_metadata_df
from siltbed.operators.joins import join_null_safe
from siltbed.session import FILE_LISTING_CONF, unless_set
from siltbed.storage import Storage
from siltbed.table.catalog import list_partitions
from siltbed.table.folders import (
    NULL_PARTITION_NAME,
    PartitionFolder,
    PartitionKey,
    get_latest_versions,
)
from siltbed.table.formats import format_options, decode_column
from siltbed.table.lock import WriterLock
from siltbed.table.spec import VERSION_COLUMN, TableSpec

_PARTITIONS_PER_STATEMENT = 500
_SKIP_TYPE_VALIDATION_CONF = {
    "spark.sql.legacy.skipTypeValidationOnAlterPartition": "true"
}


class VersionedTable:
    """Reads and registers partition versions. Instantiate with :meth:`create` or :meth:`open`."""

    def __init__(self, spark: SparkSession, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.storage = Storage(spark, spec.location)

    @classmethod
    def create(cls, spark: SparkSession, spec: TableSpec, columns: StructType) -> Self:
        """Create an empty table. The schema ``columns`` must include the partition columns."""
        table = cls(spark, spec)
        table.claim_location()
        columns_ddl = columns.toNullable().toDDL()
        options = {**format_options(spec.file_format), "path": spec.location}
        spark.sql(
            f"CREATE TABLE {spec.name} ({columns_ddl}, {VERSION_COLUMN} INT) USING {spec.file_format} "
            f"OPTIONS ({', '.join(f'{literal(k)} {literal(v)}' for k, v in options.items())}) "
            f"PARTITIONED BY ({quoted_list(spec.partition_by)}, {VERSION_COLUMN})"
        )
        return table

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, identity: Sequence[str], **spec_options
    ) -> Self:
        """Open a table, reading its location, format and partition columns from the catalog.

        ``spec_options`` holds additional :class:`TableSpec` settings. Hive tables are assumed to
        be Parquet unless ``file_format`` is given.
        """
        describe_sql = "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON"
        metadata = json.loads(spark.sql(describe_sql, {"name": name}).first()[0])
        *partition_by, last_column = metadata.get("partition_columns") or [None]
        if last_column != VERSION_COLUMN:
            raise ValueError(
                f"the last partition column of {name} is not {VERSION_COLUMN}"
            )
        if metadata["type"] != "EXTERNAL":
            raise ValueError(
                f"{name} is not external, so unregistering would delete its files"
            )
        if metadata["provider"] != "hive":
            spec_options["file_format"] = metadata["provider"]
        return cls(
            spark,
            TableSpec(
                name, metadata["location"], identity, partition_by, **spec_options
            ),
        )

    def claim_location(self) -> None:
        """Create the table's root folder, raising if it already contains partitions.

        Such partitions belong to another table and would be moved aside by later writes.
        """
        if self.storage.modified_at("*=*"):
            location = self.spec.location
            raise FileExistsError(
                f"{location} holds partitions; is this the right catalog?"
            )
        self.storage.make_folder()

    def schema(self, with_partition_columns: bool = True) -> StructType:
        """Return the current schema in catalog order, excluding the version column."""
        excluded = (
            {VERSION_COLUMN}
            if with_partition_columns
            else {VERSION_COLUMN, *self.spec.partition_by}
        )
        fields = self.spark.table(self.spec.name).schema
        return StructType([field for field in fields if field.name not in excluded])

    def add_columns(self, columns_ddl: str) -> None:
        """Add columns from DDL without rewriting files. They read as null for existing rows."""
        self.spark.sql(f"ALTER TABLE {self.spec.name} ADD COLUMNS ({columns_ddl})")

    def align(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Align ``df`` to the table schema by case-insensitive name, including nested fields.

        Missing columns become null, and extra columns are dropped unless listed in ``keep``.
        Partition values that are indistinguishable from null in a path, such as empty strings,
        are normalized to null.
        """
        schema = self.schema()
        input_columns = {name.lower() for name in df.columns}
        if missing := [
            name for name in self.spec.record_key if name.lower() not in input_columns
        ]:
            raise ValueError(
                f"rows for {self.spec.name} lack the key columns {missing}"
            )
        select_exprs = []
        for field in schema:
            expr = resolve_field_by_name("", df.schema, field)
            if field.name in self.spec.partition_by and isinstance(
                field.dataType, StringType
            ):
                expr = f"IF({expr} IN ('', '{NULL_PARTITION_NAME}'), NULL, {expr})"
            select_exprs.append(f"{expr} AS {quoted(field.name)}")
        table_columns = {name.lower() for name in schema.names}
        return df.selectExpr(
            *select_exprs, *(quoted(n) for n in keep if n.lower() not in table_columns)
        )

    def lock(self) -> WriterLock:
        """Return the lock a writer must hold from reading the catalog until it has published."""
        return WriterLock(self.storage, self.spec.deadline_seconds)

    def registered(
        self, keys: Collection[PartitionKey] | None = None
    ) -> list[PartitionFolder]:
        """List the folders registered in the catalog for all partitions, or those in ``keys``.

        An interrupted version switch leaves two folders for a partition. Raises if the same key and
        version are registered under different string representations, as neither is authoritative.
        """
        if keys is None:
            folders = self._list(None)
        else:
            key_batches = map(set, batched(keys, _PARTITIONS_PER_STATEMENT))
            folders = [
                f for batch in key_batches for f in self._list(batch) if f.key in batch
            ]
        if duplicates := [folder for folder, n in Counter(folders).items() if n > 1]:
            raise ValueError(
                f"{self.spec.name} has {duplicates[0]} under several spellings"
            )
        return folders

    def current(
        self, keys: Collection[PartitionKey] | None = None
    ) -> dict[PartitionKey, PartitionFolder]:
        """Return the latest registered folder for each partition, or for those in ``keys``."""
        return get_latest_versions(self.registered(keys))

    def register(self, folders: Iterable[PartitionFolder]) -> None:
        for batch in batched(folders, _PARTITIONS_PER_STATEMENT):
            clauses = " ".join(
                self._partition_clause(folder)
                + (f" LOCATION {literal(folder.location)}" if folder.location else "")
                for folder in batch
            )
            self.spark.sql(f"ALTER TABLE {self.spec.name} ADD IF NOT EXISTS {clauses}")

    def unregister(self, folders: Iterable[PartitionFolder]) -> None:
        """Drop folders from the catalog. Their files are retained because the table is external."""
        for batch in batched(folders, _PARTITIONS_PER_STATEMENT):
            clauses = ", ".join(map(self._partition_clause, batch))
            self._alter_as_spelled(f"DROP IF EXISTS {clauses}", batch)

    def set_location(
        self, location: str, folder: PartitionFolder | None = None
    ) -> None:
        """Set the catalog location of ``folder``, or of the table if no folder is given."""
        clause = self._partition_clause(folder) if folder else ""
        self._alter_as_spelled(
            f"{clause} SET LOCATION {literal(location)}", filter(None, [folder])
        )

    def read(self, keys: Collection[PartitionKey] | None = None) -> DataFrame:
        """Read the current rows of all partitions, or of those in ``keys``.

        The result is a snapshot of the current folders; later changes do not affect it.
        """
        return self.read_folders(self.current(keys).values())

    def read_partitions(self, predicate: str) -> DataFrame:
        """Read the current rows of the partitions whose key matches a SQL predicate.

        Other partitions are pruned before file listing.
        """
        current = self.current()
        matching_partitions = self.by_key(
            self.folder_frame(current.values()).where(predicate)
        )
        return self.read_folders([current[key] for key in matching_partitions])

    def read_folders(self, folders: Iterable[PartitionFolder]) -> DataFrame:
        """Read the given folders, including any at custom locations. Raises if one is missing."""
        urls_by_root, dfs = defaultdict(list), []
        for folder in folders:
            url = self.url(folder)
            root = url.removesuffix(f"/{folder.path(self.spec.partition_by)}")
            if root == url:
                dfs.append(self._load(url, [url], folder))
            else:
                urls_by_root[root].append(url)
        dfs += [self._load(root, urls) for root, urls in urls_by_root.items()]
        if not dfs:
            return create_metadata_df(
                self.spark, [], f"{self.schema().toDDL()}, {VERSION_COLUMN} INT"
            )
        return reduce(DataFrame.union, dfs)

    def url(self, folder: PartitionFolder) -> str:
        return folder.location or self.storage.url(folder.path(self.spec.partition_by))

    def read_storage(self) -> DataFrame:
        """Read every folder under the table location, whether current, superseded or orphaned."""
        return self._load(self.storage.root, [self.storage.root])

    def stored_folders(self) -> set[PartitionFolder]:
        """Return the non-empty folders under the table location."""
        location_expr = (
            "regexp_replace(replace(input_file_name(), ':///', ':/'), '/[^/]*$', '')"
        )
        folders_df = (
            self.read_storage()
            .selectExpr(self._key_text(), VERSION_COLUMN, location_expr)
            .distinct()
        )
        return {
            PartitionFolder(tuple(key), version, unquote(url))
            for key, version, url in folders_df.toLocalIterator()
        }

    def folder_frame(
        self,
        folders: Iterable[PartitionFolder],
        **counts: Mapping[PartitionFolder, int],
    ) -> DataFrame:
        """Return one row per folder with its typed key, version and any ``counts`` (default 0)."""
        schema = self.schema()
        partition_columns = self.spec.partition_by
        rows = [
            (*f.key, f.version, *(n.get(f, 0) for n in counts.values()))
            for f in folders
        ]
        column_defs = [f"{quoted(name)} STRING" for name in partition_columns]
        column_defs += [f"{VERSION_COLUMN} INT", *(f"{name} BIGINT" for name in counts)]
        return create_metadata_df(self.spark, rows, ", ".join(column_defs)).selectExpr(
            *(
                f"CAST({quoted(c)} AS {type_name(schema[c].dataType)}) AS {quoted(c)}"
                for c in partition_columns
            ),
            VERSION_COLUMN,
            *counts,
        )

    def by_key(self, summary_df: DataFrame) -> dict[PartitionKey, Row]:
        """Collect a DataFrame with one row per partition into a dict indexed by partition key."""
        values_expr = f"* EXCEPT ({quoted_list(self.spec.partition_by)})"
        rows = collect_metadata(summary_df.selectExpr(self._key_text(), values_expr))
        return {tuple(row[0]): row for row in rows}

    def count_by_key(
        self, df: DataFrame, having: str = "true"
    ) -> dict[PartitionKey, int]:
        """Count the rows in each partition that satisfies the aggregate predicate ``having``."""
        counts_df = df.groupBy(*self.spec.partition_by).agg(
            F.expr("count(*) AS _n"), F.expr(f"{having} AS _wanted")
        )
        return {
            key: row["_n"]
            for key, row in self.by_key(counts_df.where("_wanted")).items()
        }

    def count_by_folder(
        self, df: DataFrame, count: str = "count(*)"
    ) -> dict[PartitionFolder, int]:
        """Compute the ``count`` aggregate per folder. ``df`` must include the version column."""
        counts_df = df.groupBy(*self.spec.partition_by, VERSION_COLUMN).agg(
            F.expr(f"{count} AS _n")
        )
        rows = collect_metadata(
            counts_df.selectExpr(self._key_text(), VERSION_COLUMN, "_n")
        )
        return {PartitionFolder(tuple(key), version): n for key, version, n in rows}

    def rows_in(self, df: DataFrame, keys: Collection[PartitionKey]) -> DataFrame:
        """Filter ``df`` to the partitions in ``keys``."""
        keys_df = self.folder_frame(PartitionFolder(key, 0) for key in keys).drop(
            VERSION_COLUMN
        )
        return join_null_safe(
            df,
            broadcast_if_small(keys_df, len(keys)),
            self.spec.partition_by,
            "left_semi",
        )

    def _load(
        self, root: str, urls: list[str], folder: PartitionFolder | None = None
    ) -> DataFrame:
        """Load ``urls``, taking key and version from ``folder`` or the paths under ``root``."""
        spec, schema = self.spec, self.schema().add(VERSION_COLUMN, IntegerType())
        folder_columns = [*spec.partition_by, VERSION_COLUMN]
        column_exprs = {
            f.name: (
                quoted(f.name)
                if f.name in folder_columns
                else decode_column(spec.file_format, f)
            )
            for f in schema
        }
        if folder:
            for name, value in zip(
                folder_columns, [*folder.key, str(folder.version)], strict=True
            ):
                column_exprs[name] = (
                    f"CAST({literal(value)} AS {type_name(schema[name].dataType)})"
                )
            schema = StructType(
                [field for field in schema if field.name not in folder_columns]
            )
        options = {"basePath": root, **format_options(spec.file_format)}
        with unless_set(
            self.spark, FILE_LISTING_CONF if self.storage.mounted_path() else {}
        ):
            df = self.spark.read.load(urls, spec.file_format, schema, **options)
        return df.selectExpr(
            *(f"{value} AS {quoted(name)}" for name, value in column_exprs.items())
        )

    def _alter_as_spelled(
        self, action: str, folders: Iterable[PartitionFolder]
    ) -> None:
        """Run ``ALTER TABLE`` with partition values exactly as stored in the catalog.

        Spark would otherwise normalize non-canonical values by type and miss the catalog entry.
        """
        has_noncanonical_key = any(
            (folder.spelling or folder.key) != folder.key for folder in folders
        )
        with unless_set(
            self.spark, _SKIP_TYPE_VALIDATION_CONF if has_noncanonical_key else {}
        ):
            self.spark.sql(f"ALTER TABLE {self.spec.name} {action}")

    def _list(
        self, filter_keys: Collection[PartitionKey] | None
    ) -> list[PartitionFolder]:
        partition_columns = [name.lower() for name in self.spec.partition_by]
        predicate = filter_keys and self._enclosing(filter_keys)
        raw_folders = []
        for values, location in list_partitions(self.spark, self.spec.name, predicate):
            key = tuple(
                None if values[name] == NULL_PARTITION_NAME else values[name]
                for name in partition_columns
            )
            raw_folders.append(
                PartitionFolder(
                    key, int(values[VERSION_COLUMN]), location, spelling=key
                )
            )
        canonical_keys = (
            self.folder_frame(raw_folders).selectExpr(self._key_text()).collect()
            if raw_folders
            else []
        )
        return [
            replace(f, key=tuple(key))
            for f, (key,) in zip(raw_folders, canonical_keys, strict=True)
        ]

    def _enclosing(self, keys: Collection[PartitionKey]) -> str:
        """Build a predicate for metastore pushdown that matches a superset of ``keys``."""
        schema, predicates = self.schema(), []
        for name, values in zip(
            self.spec.partition_by, map(set, zip(*keys)), strict=True
        ):
            data_type = type_name(schema[name].dataType)
            typed_literals = ", ".join(
                f"CAST({literal(value)} AS {data_type})" for value in values
            )
            predicate = f"{quoted(name)} IN ({typed_literals})"
            predicates.append(
                f"({predicate} OR {quoted(name)} IS NULL)"
                if None in values
                else predicate
            )
        return " AND ".join(predicates)

    def _key_text(self) -> str:
        values = ", ".join(
            f"CAST({quoted(name)} AS STRING)" for name in self.spec.partition_by
        )
        return f"array({values})"

    def _partition_clause(self, folder: PartitionFolder) -> str:
        pairs = zip(self.spec.partition_by, folder.spelling or folder.key, strict=True)
        partition_spec = ", ".join(
            f"{quoted(name)} = {literal(value)}" for name, value in pairs
        )
        return f"PARTITION ({partition_spec}, {VERSION_COLUMN} = {folder.version})"
