"""Helpers that build small DataFrames for the corpus tests. All test text is synthetic."""

import random
import struct
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from siltbed.llm.jobs import EOS_TOKEN_ID
from siltbed.llm.tokens import tokenizer_path
from siltbed.metadata import create_metadata_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_metadata_df(spark, rows, schema)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "odd.name"))
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abdeghiknoprsé", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    """Encode the full text in a single ``tokenizers`` call and append the EOS token ID."""
    return [
        *_tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def as_bytes(token_ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
