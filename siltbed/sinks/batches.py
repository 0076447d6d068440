"""A Parquet table made of named batches, each written exactly once."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from siltbed.metadata import create_metadata_df
from siltbed.storage import Storage, unique_name

_SHARD_COLUMN = "batch_shard"


class BatchFolder:
    """An idempotent sink for quarantines, landing tables and other output that may be replayed.

    Each batch is written to a hidden staging directory and renamed on completion. Writing a batch
    that already exists is a no-op.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._storage = Storage(spark, location)
        self._storage.make_folder()

    def has(self, batch_id: int | str) -> bool:
        return self._storage.exists(f"batch-{batch_id}/_SUCCESS")

    def names(self) -> list[str]:
        """Return the names of all committed batches."""
        markers = self._storage.modified_at("batch-*/_SUCCESS")
        return [
            marker.removeprefix("batch-").removesuffix("/_SUCCESS")
            for marker in markers
        ]

    def write(
        self, df: DataFrame, batch_id: int | str, shard: Column | None = None
    ) -> None:
        """Write a batch, optionally partitioned by ``shard`` so shards can be read separately."""
        if self.has(batch_id):
            return
        staging_dir = unique_name("_draft")
        writer = df.write
        if shard is not None:
            sharded_df = df.withColumn(_SHARD_COLUMN, shard).hint(
                "rebalance", _SHARD_COLUMN
            )
            writer = sharded_df.write.partitionBy(_SHARD_COLUMN)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.parquet(self._storage.url(staging_dir))
        # Object store renames are not atomic, so only the _SUCCESS marker proves completion.
        self._storage.set_aside(f"batch-{batch_id}")
        self._storage.move(staging_dir, f"batch-{batch_id}")
        self._storage.touch(f"batch-{batch_id}/_SUCCESS")

    def read(
        self,
        schema: StructType,
        batch_ids: Iterable[int | str] | None = None,
        shards: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the stored batches, optionally restricted to ``batch_ids`` and ``shards``."""
        spark = self._storage.spark
        paths = (
            [""]
            if batch_ids is None
            else [f"batch-{batch_id}" for batch_id in batch_ids]
        )
        if shards is not None:
            shard_glob = f"{_SHARD_COLUMN}={{{','.join(map(str, shards))}}}"
            patterns = (f"{batch_dir or 'batch-*'}/{shard_glob}" for batch_dir in paths)
            paths = [
                path
                for pattern in patterns
                for path in self._storage.modified_at(pattern)
            ]
        if not paths:
            return create_metadata_df(spark, [], schema.toDDL())
        locations = map(self._storage.url, paths)
        return spark.read.schema(schema).parquet(*locations, recursiveFileLookup=True)
