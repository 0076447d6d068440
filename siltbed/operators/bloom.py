"""A Bloom filter stored as a table, so that it can scale beyond a single machine's memory."""

import json
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.functions.sql import quoted, type_name
from siltbed.storage import Storage

_BITS_PER_KEY = 6
_LAYOUT_FILE = "layout.json"


class BloomTable:
    """A persisted Bloom filter. Lookups can return false positives but never false negatives.

    All bits of a key fall in one 64-bit word, and each word is a row. Building is one aggregation
    and probing is one equi-join. Three keys per word give a false positive rate of about 0.2%.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        """Open a Bloom filter saved by :meth:`build`."""
        self._storage = Storage(spark, location)
        self._layout = json.loads(self._storage.read_text(_LAYOUT_FILE))

    @classmethod
    def build(
        cls, df: DataFrame, keys: Sequence[str], location: str, keys_per_word: int = 3
    ) -> Self:
        storage = Storage(df.sparkSession, location)
        layout = {
            "key_types": {name: type_name(df.schema[name].dataType) for name in keys},
            "n_words": df.count() // keys_per_word + 1,
        }
        words = df.selectExpr(*_word_and_mask_exprs(**layout)).groupBy("_word")
        words.agg(F.bit_or("_mask").alias("_bits")).write.parquet(storage.url("words"))
        storage.write_text(_LAYOUT_FILE, json.dumps(layout))
        return cls(df.sparkSession, location)

    def probe(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the boolean column ``output_col``, which is false only for keys not in the set."""
        reader = self._storage.spark.read.schema("_word BIGINT, _bits BIGINT")
        return (
            df.selectExpr("*", *_word_and_mask_exprs(**self._layout))
            .join(reader.parquet(self._storage.url("words")), "_word", "left")
            .withColumn(output_col, F.expr("(_bits & _mask) <=> _mask"))
            .drop("_word", "_mask", "_bits")
        )


def _word_and_mask_exprs(key_types: dict[str, str], n_words: int) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and bit mask.

    Spark's hash functions skip nulls, so a null flag is hashed along with each column.
    """
    hash_args = ", ".join(
        f"CAST({quoted(name)} AS {key_type}), {quoted(name)} IS NULL"
        for name, key_type in key_types.items()
    )
    bits = (
        f"shiftleft(1L, INT(shiftright(xxhash64('bits', {hash_args}), {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return (
        f"pmod(xxhash64({hash_args}), {n_words}L) AS _word",
        f"{' | '.join(bits)} AS _mask",
    )
